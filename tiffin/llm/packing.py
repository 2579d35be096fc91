"""Pack tokenised documents into sequences of one length.

Documents are laid end to end in stored order and cut every ``length`` tokens.
Where a document lies follows from two passes: the first counts the tokens of
each partition, the second adds up those before it.
"""

from __future__ import annotations

import itertools
import os
import string
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiffin.llm import words
from tiffin.llm.frames import checkpointed

SEQUENCE_TOKENS = 2048
END_TOKEN = 1
_KNOWN_WORDS = 1_000_000  # a worker remembers at most this number of words, to bound its memory
_MARK = "|"


class WordTokenizer:
    """Token ids of texts by a tokenizer that drops white space and never joins
    what it parts. So a text's ids are those of its words, and a word is encoded
    once, however often it occurs. Words are found by fingerprint, a block of
    texts at a time, and their bytes are compared. A-Z are in lower case where
    the tokenizer makes no difference."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        self.dtype = np.dtype("<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        self.mark = self._ids(_MARK)
        letters = " ".join(string.ascii_uppercase)
        self.caseless = self._ids(letters).tobytes() == self._ids(letters.lower()).tobytes()
        self._forget()

    def _forget(self) -> None:
        self.prints, self.numbers = np.zeros(0, np.uint64), np.zeros(0, np.int32)  # of each word, by fingerprint
        self.ids, self.id_ends = np.zeros(0, self.dtype), np.zeros(1, np.int64)
        self.spelling, self.spelling_ends = np.zeros(0, np.uint8), np.zeros(1, np.int64)

    def _ids(self, text: str) -> np.ndarray:
        found, = self.tokenizer.encode_batch_fast([text], add_special_tokens=False)
        return np.array(found.ids, dtype=self.dtype)

    def _encode_words(self, new: tuple[bytes, ...]) -> list[np.ndarray]:
        """Encode many words in one call, parted by a mark that none of them holds."""
        mark = _MARK.encode()
        if not any(mark in word for word in new):
            ids = self._ids((b" " + mark + b" ").join(new).decode())
            cuts = np.flatnonzero(ids == self.mark[0])
            if len(self.mark) == 1 and len(cuts) == len(new) - 1:
                return [ids[a:b] for a, b in zip([0, *(cuts + 1).tolist()], [*cuts.tolist(), len(ids)], strict=True)]
        return [self._ids(word.decode()) for word in new]

    def _learn(self, prints: np.ndarray, spelled: list[bytes]) -> None:
        marked = [mark for mark in spelled if _MARK.encode() in mark]
        odd = dict(zip(marked, self._encode_words(tuple(marked)), strict=True)) if marked else {}
        plain = [word for word in spelled if word not in odd]
        ids = iter([x for some in itertools.batched(plain, 1024) for x in self._encode_words(some)])
        found = [odd[word] if word in odd else next(ids) for word in spelled]
        all_prints = np.concatenate([self.prints, prints])
        order = np.argsort(all_prints, kind="stable")
        self.numbers = np.concatenate([self.numbers, np.arange(len(self.prints), len(order), dtype=np.int32)])[order]
        self.prints = all_prints[order]
        self.ids = np.concatenate([self.ids, *found])
        self.id_ends = np.concatenate([self.id_ends, self.id_ends[-1] + np.cumsum([len(x) for x in found])])
        self.spelling = np.concatenate([self.spelling, np.frombuffer(b"".join(spelled), np.uint8)])
        self.spelling_ends = np.concatenate([self.spelling_ends, self.spelling_ends[-1] + np.cumsum([len(x) for x in spelled])])

    def _numbers(self, data: np.ndarray, begins: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """The number of each word, those included that are learnt now. When too many
        would be known, all are forgotten first."""
        codes, distinct = pd.factorize(words.word_hashes(data, begins, ends))
        found, order = np.full(len(distinct), -1), np.argsort(distinct)
        if len(self.prints):
            at = np.minimum(np.searchsorted(self.prints, distinct[order]), len(self.prints) - 1)
            found[order] = np.where(self.prints[at] == distinct[order], self.numbers[at], -1)
        if (found < 0).any():
            if len(self.prints) + int((found < 0).sum()) > _KNOWN_WORDS:
                self._forget()
                found[:] = -1
            new = np.flatnonzero(found < 0)
            first = np.flatnonzero(np.diff(np.maximum.accumulate(codes), prepend=-1))[new]
            found[new] = len(self.prints) + np.arange(len(new))
            self._learn(distinct[new], [data[a:b].tobytes() for a, b in zip(begins[first], ends[first], strict=True)])
        return found[codes]

    def encode(self, texts: pa.Array) -> Iterator[bytes]:
        """Each text's ids as little-endian bytes of ``dtype``."""
        for _, _, data, offsets in words.text_blocks(texts):
            data = words.LOWER[data] if self.caseless else data
            begins, ends, first = words.word_spans(data, offsets)
            number = self._numbers(data, begins, ends)
            spelling = _joined(self.spelling, self.spelling_ends, number)[0]
            if not np.array_equal(spelling, data[~words.IS_SPACE[data]]):  # two words share a fingerprint
                yield from (self._ids(data[a:b].tobytes().decode()).tobytes() for a, b in itertools.pairwise(offsets))
                continue
            ids, edges = _joined(self.ids, self.id_ends, number)
            yield from (ids[a:b].tobytes() for a, b in itertools.pairwise(edges[first]))


def _joined(values: np.ndarray, ends: np.ndarray, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The values of many entries one after another, and where each entry's begin;
    entry k has those from ``ends[k]`` to ``ends[k + 1]``."""
    begins = ends[numbers]
    sizes = ends[numbers + 1] - begins
    edges = np.concatenate([[0], np.cumsum(sizes)])
    return values[np.repeat(begins - edges[:-1], sizes) + np.arange(edges[-1])], edges


_tokenizers: dict[str, WordTokenizer] = {}


def _tokenizer(path: str) -> WordTokenizer:
    if path not in _tokenizers:
        _tokenizers[path] = WordTokenizer(path)
    return _tokenizers[path]


def tokenised(docs: DataFrame, tokenizer: str, end_token: int = END_TOKEN) -> DataFrame:
    """(doc_id, tokens): each document's ids and the end token, as little-endian
    bytes, two for each id, or four if the vocabulary needs them."""

    @F.arrow_udf("binary")
    def encode(texts: pa.Array) -> pa.Array:
        known = _tokenizer(tokenizer)
        end = np.array([end_token], dtype=known.dtype).tobytes()
        return pa.array([ids + end for ids in known.encode(texts)], type=pa.binary())

    return docs.select("doc_id", encode("text").alias("tokens"))


def pack(docs: DataFrame, tokenizer: str, length: int = SEQUENCE_TOKENS, end_token: int = END_TOKEN) -> DataFrame:
    """Pieces of documents in sequences of ``length`` tokens, of which only the last
    can be shorter: doc_id, start (its document's ids before it), length, ids,
    ids_crc32 (of the ids as unsigned 32-bit little-endian numbers), doc_tokens
    (with the end token), sequence_id and offset (the place in the sequence).

    ``tokenizer`` is the path of a tokenizer file that every executor can read.
    A null or empty text is only its end token. Every row is packed, repeated
    ones and those without an id too; other columns are ignored.
    """
    width = WordTokenizer(tokenizer).dtype.itemsize
    tokens = checkpointed(tokenised(docs, tokenizer, end_token).withColumn("part", F.spark_partition_id()))
    totals = tokens.groupBy("part").agg(F.sum(F.octet_length("tokens") / width).cast("long")).orderBy("part").collect()
    before = dict(zip([part for part, _ in totals], itertools.accumulate([n for _, n in totals], initial=0), strict=False))

    def cut(batches):
        at = None
        for batch in batches:
            if at is None and batch.num_rows:
                at = before[batch["part"][0].as_py()]
            rows = []
            for doc_id, raw in zip(batch["doc_id"].to_pylist(), batch["tokens"].to_pylist(), strict=True):
                ids = np.frombuffer(raw, dtype=f"<u{width}").astype("<u4")
                edges = [0, *range(length - at % length, len(ids), length), len(ids)]
                for a, b in itertools.pairwise(edges):
                    piece = ids[a:b].tobytes()
                    rows.append((doc_id, a, b - a, piece, zlib.crc32(piece), len(ids), (at + a) // length, (at + a) % length))
                at += len(ids)
                if len(rows) >= 4096:
                    yield _pieces(rows, batch.schema.field("doc_id").type)
                    rows = []
            if rows:
                yield _pieces(rows, batch.schema.field("doc_id").type)

    kind = tokens.schema["doc_id"].dataType.simpleString()
    return tokens.mapInArrow(cut, f"doc_id {kind}, start long, length long, ids binary, ids_crc32 long, "
                                  "doc_tokens long, sequence_id long, offset long")


def _pieces(rows: list[tuple], id_type: pa.DataType) -> pa.RecordBatch:
    kinds = [id_type, pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64(), pa.int64()]
    names = ["doc_id", "start", "length", "ids", "ids_crc32", "doc_tokens", "sequence_id", "offset"]
    return pa.record_batch([pa.array(c, type=t) for c, t in zip(zip(*rows, strict=True), kinds, strict=True)], names=names)
