"""Rank all documents for each of many queries by the terms they share.

Every task indexes its documents a few thousand at a time. The posting list of a
term is cut into blocks of similar documents, and a block keeps the greatest value
that any of them has for each term. From these follows the highest score that a
query can reach in the block; a block is skipped only if that is below the lowest
score that the query's list still needs. So the ranking is exact.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tiffin.llm import words
from tiffin.llm.frames import checkpointed

TOP = 20
# Terms of the queries that are searched for at once, repeats included.
BLOCK_TERMS = 1 << 15
# Bytes of the value table that a task holds: one number for each document and term.
TABLE_BYTES = 32 << 20
_MOST_DOCS = 4096
_PIVOTS = 64


def text_terms(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """For blocks of whole texts: the bytes with A-Z in lower case, begin, end and
    fingerprint of each term, and the index of each text's first term."""
    for _, _, data, offsets in words.text_blocks(texts):
        data = words.LOWER[data]
        begins, ends, first = words.word_spans(data, offsets, words.IS_BREAK)
        yield data, begins, ends, words.word_hashes(data, begins, ends), first


def query_terms(text: str | None) -> list[bytes]:
    """All terms of a text in order, repeats included."""
    return [data[a:b].tobytes() for data, begins, ends, _, _ in text_terms(pa.array([text], pa.string()))
            for a, b in zip(begins, ends, strict=True)]


class _Vocabulary:
    """Numbers the terms of some queries and finds them in texts."""

    def __init__(self, terms: set[bytes]):
        listed = sorted(terms)
        joined = np.frombuffer(b"".join(listed), np.uint8)
        ends = np.cumsum([len(t) for t in listed], dtype=np.int64)
        sizes = np.diff(ends, prepend=0)
        prints = words.word_hashes(joined, ends - sizes, ends) if listed else np.zeros(0, np.uint64)
        order = np.argsort(prints, kind="stable")
        self.terms = [listed[i] for i in order]
        self.prints = prints[order]
        self.sizes = sizes[order]

    def numbers(self, prints: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """The number of each term, or -1. Terms are told apart by fingerprint and length."""
        if not len(self.prints):
            return np.full(len(prints), -1)
        at = np.minimum(np.searchsorted(self.prints, prints), len(self.prints) - 1)
        return np.where((self.prints[at] == prints) & (self.sizes[at] == sizes), at, -1)


def _count_terms(docs: DataFrame, vocabulary: _Vocabulary) -> DataFrame:
    """(doc_id, n_terms, terms, counts): each text's number of terms, and the
    vocabulary's terms in it with their counts."""

    @F.arrow_udf("struct<n_terms: long, terms: array<int>, counts: array<int>>")
    def count(texts: pa.Array) -> pa.Array:
        n_terms, edges, terms, counts = [np.zeros(0, np.int64)], [np.zeros(1, np.int64)], [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        for _, begins, ends, prints, first in text_terms(texts):
            n_terms.append(np.diff(first))
            number = vocabulary.numbers(prints, ends - begins)
            owner = np.repeat(np.arange(len(first) - 1), n_terms[-1])
            pairs, found = np.unique((owner * (len(vocabulary.terms) + 1) + number)[number >= 0], return_counts=True)
            owner, number = np.divmod(pairs, len(vocabulary.terms) + 1)
            edges.append(edges[-1][-1] + np.searchsorted(owner, np.arange(len(first) - 1), "right"))
            terms.append(number)
            counts.append(found)
        edges = pa.array(np.concatenate(edges), pa.int32())
        lists = [pa.ListArray.from_arrays(edges, pa.array(np.concatenate(x), pa.int32())) for x in (terms, counts)]
        return pa.StructArray.from_arrays([pa.array(np.concatenate(n_terms)), *lists], ["n_terms", "terms", "counts"])

    return docs.select("doc_id", count("text").alias("found")).select("doc_id", "found.*")


class _Segment:
    """Some documents, with the value of each term (rows) in each of them (columns)."""

    def __init__(self, values: np.ndarray, weights: np.ndarray):
        vectors = values.astype(np.float32)
        vectors *= weights[:, None].astype(np.float32)
        vectors /= np.maximum(np.linalg.norm(vectors, axis=0), np.float32(1e-9))
        pivots = vectors[:, ::max(1, vectors.shape[1] // _PIVOTS)]
        nearest = np.argmax(pivots.T @ vectors, axis=0)
        self.order = np.argsort(nearest, kind="stable")
        self.cluster = nearest[self.order]
        self.values = values[:, self.order]
        self.highest = self.values.max(axis=1)
        self.blocks: dict[int, tuple[np.ndarray, np.ndarray, np.ndarray]] = {}
        self.held = 0

    def block_list(self, term: int, together: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """A term's documents, the begin of each block of them, and each block's
        greatest value of every term in ``together``."""
        if term not in self.blocks:
            docs = np.flatnonzero(self.values[term])
            begins = np.flatnonzero(np.diff(self.cluster[docs], prepend=-1))
            tops = np.maximum.reduceat(self.values[np.ix_(together, docs)], begins, axis=1)
            self.held += tops.nbytes
            if self.held > TABLE_BYTES:
                self.blocks, self.held = {}, tops.nbytes
            self.blocks[term] = docs, begins, tops
        return self.blocks[term]

    def search(self, terms: np.ndarray, weights: np.ndarray, together: list[np.ndarray], least: int, top: int) -> tuple[np.ndarray, np.ndarray]:
        """Documents with their scores, among them all of the ``top`` best that score
        ``least`` or more; ``together`` names the terms in the summaries of each term."""
        reach = weights * self.highest[terms]
        left, seen = int(reach.sum()), np.zeros(self.values.shape[1], dtype=bool)
        found, scores = np.zeros(0, np.int64), np.zeros(0, np.int64)
        for k in np.argsort(-reach, kind="stable").tolist():
            if left < least or not reach[k]:
                break  # a document without any of the terms before cannot score enough
            left -= int(reach[k])
            docs, begins, tops = self.block_list(int(terms[k]), together[k])
            bounds = weights @ tops[np.searchsorted(together[k], terms)].astype(np.int64)
            docs = docs[np.repeat(bounds >= least, np.diff(np.append(begins, len(docs))))]
            docs = docs[~seen[docs]]
            if len(docs):
                seen[docs] = True
                found = np.concatenate([found, docs])
                scores = np.concatenate([scores, weights @ self.values[np.ix_(terms, docs)].astype(np.int64)])
                if len(scores) >= top:
                    least = max(least, int(np.partition(scores, -top)[-top]))
        good = scores >= least
        return self.order[found[good]], scores[good]


def _best(rows: list[tuple], top: int) -> list[tuple]:
    """The ``top`` best of (score, document id), missing ids before others at a tie."""
    return sorted(rows, key=lambda row: (-row[0], row[1] is not None, row[1]))[:top]


def _rank_block(docs: DataFrame, queries: list[list[bytes]], top: int) -> DataFrame:
    """(query, doc_id, score): the best documents for each of ``queries``, by number."""
    vocabulary = _Vocabulary({term for query in queries for term in query})
    size = len(vocabulary.terms)
    counted = checkpointed(_count_terms(docs, vocabulary).where("n_terms > 0"))
    n_docs, all_terms = counted.agg(F.count("*"), F.coalesce(F.sum("n_terms"), F.lit(0))).first()
    holding = np.zeros(size, dtype=np.int64)
    for term, n in counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        holding[term] = n
    rarity = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * n + 1))) for n in holding.tolist()], dtype=np.int64)

    number = {term: i for i, term in enumerate(vocabulary.terms)}
    asked = []
    for query in queries:
        repeats = Counter(number[term] for term in query)
        terms = np.array(sorted(repeats), dtype=np.int64)
        asked.append((terms, rarity[terms] * np.array([repeats[t] for t in terms.tolist()], dtype=np.int64)))
    users = [[] for _ in range(size)]
    for i, (terms, _) in enumerate(asked):
        for term in terms.tolist():
            users[term].append(i)
    width = max(1, min(_MOST_DOCS, TABLE_BYTES // (4 * max(1, size))))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best: list[list[tuple]] = [[] for _ in asked]
        together = {}
        ids = None
        for batch in batches:
            ids = batch["doc_id"].type
            for at in range(0, batch.num_rows, width):
                part = batch.slice(at, width)
                sizes = pc.list_value_length(part["terms"]).to_numpy(zero_copy_only=False)
                terms, counts = (part[c].flatten().to_numpy().astype(np.int64) for c in ("terms", "counts"))
                length = 75 + 25 * part["n_terms"].to_numpy() * n_docs // all_terms
                owner = np.repeat(np.arange(part.num_rows), sizes)
                values = np.zeros((size, part.num_rows), dtype=np.int32)
                values[terms, owner] = 1_000_000_000 * counts // (1000 * counts + 12 * length[owner])
                segment = _Segment(values, rarity)
                place = np.empty(part.num_rows, dtype=np.int64)
                place[pc.sort_indices(part["doc_id"], null_placement="at_start").to_numpy()] = np.arange(part.num_rows)
                for i, (terms, weights) in enumerate(asked):
                    for term in terms.tolist():
                        if term not in together:
                            together[term] = np.unique(np.concatenate([asked[user][0] for user in users[term]]))
                    least = best[i][-1][0] if len(best[i]) == top else 1
                    found, scores = segment.search(terms, weights, [together[t] for t in terms.tolist()], least, top)
                    kept = np.lexsort((place[found], -scores))[:top]
                    if len(kept):
                        names = part["doc_id"].take(pa.array(found[kept])).to_pylist()
                        best[i] = _best([*best[i], *zip(scores[kept].tolist(), names, strict=True)], top)
        rows = [(i, doc_id, score) for i, listed in enumerate(best) for score, doc_id in listed]
        if rows:
            yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), (pa.int32(), ids, pa.int64()), strict=True)],
                                  names=["query", "doc_id", "score"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    found = counted.mapInArrow(search, f"query int, doc_id {kind}, score long")
    order = Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_first("doc_id"))
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)


def rank_documents(docs: DataFrame, queries: DataFrame, top: int = TOP, block_terms: int = BLOCK_TERMS) -> DataFrame:
    """(item_id, rank, doc_id, score): the ``top`` documents with the highest score
    above zero for each row of ``queries`` (item_id, text), or all if there are fewer.

    A document scores for each term of the query, repeats included, more for
    rare terms and for terms that make up much of a short text. Equal scores are
    ranked by doc_id, missing ids first. Texts without a term, null ones included,
    are neither found nor counted. Repeated rows are documents of their own.

    Queries are searched in blocks of about ``block_terms`` terms. Each block is sent
    to all tasks and reads the documents once.
    """
    spark, blocks, waiting, size = docs.sparkSession, [], [], 0
    named = queries.select("item_id", "text")

    def flush() -> None:
        found = _rank_block(docs, [terms for _, terms in waiting], top)
        names = spark.createDataFrame([(i, item) for i, (item, _) in enumerate(waiting)],
                                      f"query int, item_id {named.schema['item_id'].dataType.simpleString()}")
        blocks.append(checkpointed(found.join(names, "query").select("item_id", "rank", "doc_id", "score")))
        waiting.clear()

    for item, text in named.toLocalIterator():
        terms = query_terms(text)
        if terms:
            waiting.append((item, terms))
            size += len(terms)
        if size >= block_terms:
            flush()
            size = 0
    if waiting or not blocks:
        flush()
    out = blocks[0]
    for block in blocks[1:]:
        out = out.union(block)
    return out
