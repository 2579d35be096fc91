"""Remove long word sequences that occur in an earlier document.

The corpus is read as a de Bruijn graph of word k-mers. Of the k-mers of every
window the one with the least hash is its node, so windows that are equal have
equal nodes, and neighbouring windows mostly share one. The windows around a
node in a text form a path. Where a path repeats whole, it is settled at once;
only where paths through a node branch are their windows compared one by one.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tiffin.llm.frames import checkpointed, match_documents
from tiffin.llm.words import RollingHash, text_blocks, word_hashes, word_spans

WINDOW_WORDS = 50
KMER_WORDS = 12


def _sliding_least(values: np.ndarray, width: int) -> np.ndarray:
    """The least of every ``width`` consecutive values."""
    span = 1
    while 2 * span <= width:
        values = np.minimum(values[:-span], values[span:])
        span *= 2
    return np.minimum(values[:len(values) - (width - span)], values[width - span:])


def _block_paths(data: np.ndarray, offsets: np.ndarray, window: int) -> dict[str, np.ndarray]:
    """Runs of windows with one node: row, first window, number of windows, and the
    fingerprints of the node and of all words in the run."""
    begins, ends, first = word_spans(data, offsets)
    starts = len(begins) - window + 1
    if starts < 1:
        return {}
    rolling = RollingHash(word_hashes(data, begins, ends))
    places = np.arange(len(begins) - KMER_WORDS + 1)
    kmers = rolling.spans(places, places + KMER_WORDS)
    ranked = (kmers & np.uint64(0xFFFFFFFF00000000)) | places.astype(np.uint64)
    node_at = (_sliding_least(ranked, window - KMER_WORDS + 1) & np.uint64(0xFFFFFFFF)).astype(np.int64)
    own = np.repeat(np.arange(len(offsets) - 1), np.diff(first))
    inside = np.flatnonzero(own[:starts] == own[window - 1:])  # windows do not reach into the next text
    if not len(inside):
        return {}
    fresh = np.append(True, (node_at[inside[1:]] != node_at[inside[:-1]]) | (own[inside[1:]] != own[inside[:-1]]))
    run = inside[fresh]
    windows = np.diff(np.append(np.flatnonzero(fresh), len(inside)))
    return {"row": own[run], "begin": run - first[own[run]], "windows": windows,
            "node": kmers[node_at[run]].view(np.int64), "path": rolling.spans(run, run + windows - 1 + window).view(np.int64)}


def document_paths(texts: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """(doc_id, text_hash, begin, windows, node, path) for the runs of windows of
    every text; texts shorter than a window have none."""

    def paths(batches):
        for batch in batches:
            for row, _, data, offsets in text_blocks(batch["text"]):
                found = _block_paths(data, offsets, window)
                if found:
                    rows = pa.array(found.pop("row") + row)
                    yield pa.record_batch({"doc_id": batch["doc_id"].take(rows), "text_hash": batch["text_hash"].take(rows),
                                           "begin": found["begin"].astype(np.int32), "windows": found["windows"].astype(np.int32),
                                           "node": found["node"], "path": found["path"]})

    id_type = texts.schema["doc_id"].dataType.simpleString()
    return texts.mapInArrow(paths, f"doc_id {id_type}, text_hash long, begin int, windows int, node long, path long")


def _window_hashes(window: int):
    kind = T.ArrayType(T.StructType().add("begin", "integer").add("node", "long").add("window", "long"))

    @F.arrow_udf(kind)
    def hashes(texts: pa.Array, runs: pa.Array) -> pa.Array:
        out = []
        runs = runs.to_pylist()
        for row, after, data, offsets in text_blocks(texts):
            begins, ends, first = word_spans(data, offsets)
            rolling = RollingHash(word_hashes(data, begins, ends))
            for i in range(row, after):
                found = []
                for run in runs[i]:
                    at = np.arange(run["begin"], run["begin"] + run["windows"])
                    prints = rolling.spans(at + first[i - row], at + first[i - row] + window).view(np.int64)
                    found += [{"begin": b, "node": run["node"], "window": w} for b, w in zip(at.tolist(), prints.tolist(), strict=True)]
                out.append(found)
        return pa.array(out, type=pa.list_(pa.struct({"begin": pa.int32(), "node": pa.int64(), "window": pa.int64()})))

    return hashes


@F.arrow_udf(T.StructType().add("text", "string").add("n_words", "long").add("n_removed", "long"))
def _without(texts: pa.Array, spans: pa.Array) -> pa.Array:
    out = []
    for text, found in zip(texts.to_pylist(), spans.to_pylist(), strict=True):
        words = (text or "").encode().split()
        kept = words
        if found:
            edges = np.zeros(len(words) + 1, dtype=np.int64)
            np.add.at(edges, [s["begin"] for s in found], 1)
            np.add.at(edges, [s["end"] for s in found], -1)
            keep = np.cumsum(edges) == 0
            kept = [w for w, k in zip(words, keep.tolist(), strict=False) if k]
        out.append({"text": b" ".join(kept).decode(), "n_words": len(words), "n_removed": len(words) - len(kept)})
    return pa.array(out, type=pa.struct({"text": pa.string(), "n_words": pa.int64(), "n_removed": pa.int64()}))


def remove_repeated_spans(docs: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """(doc_id, text, n_words, n_removed) for each row: its words joined by single
    spaces, without those in a window of ``window`` words (``KMER_WORDS`` or more)
    that also stands in a document with a smaller doc_id.

    All windows are judged on the texts as they come. The first document with a
    passage keeps it, and repeats within a document stay. Documents without an
    id neither lose words nor cost others any; rows that repeat an id are not
    earlier than each other. Null and empty texts have no words.

    Fingerprints of 64 bits stand for the words of paths and windows. They are
    compared only among those that share a node, at their source coordinates.
    """
    if window < KMER_WORDS:
        raise ValueError(f"a window must have {KMER_WORDS} words or more")
    texts = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), "text")
    runs = document_paths(texts.where("doc_id is not null"), window)
    paths = runs.groupBy("node", "path").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"))
    nodes = paths.groupBy("node").agg(F.count("*").alias("ways"), F.min("first").alias("node_first"), F.max("last").alias("node_last")) \
        .where("node_first < node_last").select("node", "ways")
    shared = paths.join(nodes, "node").select("node", "path", "first", "ways")
    met = runs.join(shared, ["node", "path"]).where("first < doc_id or ways > 1") \
        .select("doc_id", "text_hash", "begin", "windows", "node", (F.col("first") < F.col("doc_id")).alias("whole"))
    met = checkpointed(met)
    repeated = met.where("whole") \
        .select("doc_id", "text_hash", "begin", (F.col("begin") + F.col("windows") + (window - 1)).alias("end"))

    # Paths that branch: one document's windows stand for each path. The texts are
    # dealt out once, here and for the result.
    branching = met.where("not whole").groupBy("doc_id", "text_hash") \
        .agg(F.collect_list(F.struct("begin", "windows", "node")).alias("runs"))
    windows = match_documents(texts, branching, "inner") \
        .select("doc_id", "text_hash", F.explode(_window_hashes(window)("text", "runs")).alias("w")).select("doc_id", "text_hash", "w.*")
    earliest = windows.groupBy("node", "window").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")) \
        .where("first < last").select("node", "window", "first")
    # Without coalesce, a filter on doc_id would reach this scan alone, and the texts be dealt out again.
    parts = windows.join(earliest, ["node", "window"]).where("coalesce(first < doc_id, false)") \
        .select("doc_id", "text_hash", "begin", (F.col("begin") + window).alias("end"))

    spans = repeated.union(parts).groupBy("doc_id", "text_hash").agg(F.collect_list(F.struct("begin", "end")).alias("spans"))
    return match_documents(texts, spans, "left").select("doc_id", _without("text", "spans").alias("left")).select("doc_id", "left.*")
