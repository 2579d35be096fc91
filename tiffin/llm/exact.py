"""Find documents whose texts are equal but for white space.

Texts are compared in two passes. Each task first merges the copies it meets,
so that a text copied into a third of all rows leaves it as one row; then equal
digests are brought together and merged again. Both passes look a text up in a
cuckoo filter of the digests they hold and compare the texts behind every hit.
"""

from __future__ import annotations

import hashlib
import itertools
from array import array
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tiffin.llm import words
from tiffin.llm.frames import match_documents, packed_rows

# Bytes of text that a task holds for comparison, besides the latest text.
HELD_BYTES = 32 << 20
_ROWS = 1024  # rows that are normalised at once
_SLOTS = 4
_MOST_MOVES = 200


class CuckooIndex:
    """Entries under 64-bit keys. An entry lies in one of the two buckets that its
    key allows, under a 16-bit fingerprint. Looking a key up can yield entries
    of other keys, but never misses one of its own."""

    def __init__(self, buckets: int = 256):
        self.keys: dict[int, int] = {}
        self._clear(buckets)

    def _clear(self, buckets: int) -> None:
        self.buckets = buckets
        self.marks = array("H", bytes(2 * _SLOTS * buckets))
        self.entries = array("q", bytes(8 * _SLOTS * buckets))

    def _other(self, bucket: int, mark: int) -> int:
        return bucket ^ (mark * 0x5BD1E995 & self.buckets - 1)

    def _slots(self, key: int) -> Iterator[tuple[int, int]]:
        """The fingerprint of ``key`` with each slot that it may take."""
        mark, bucket = (key >> 48) or 1, key & self.buckets - 1
        for place in {bucket, self._other(bucket, mark)}:
            for slot in range(_SLOTS * place, _SLOTS * place + _SLOTS):
                yield mark, slot

    def find(self, key: int) -> list[int]:
        return [self.entries[slot] for mark, slot in self._slots(key) if self.marks[slot] == mark]

    def add(self, key: int, entry: int) -> None:
        self.keys[entry] = key
        if not self._place(key, entry):
            self._grow()

    def remove(self, entry: int) -> None:
        for mark, slot in self._slots(self.keys.pop(entry)):
            if self.marks[slot] == mark and self.entries[slot] == entry:
                self.marks[slot] = 0

    def _place(self, key: int, entry: int) -> bool:
        """Put an entry into a free slot, moving others to their second bucket to
        free one. False if none came free; then one entry is left without a slot."""
        for mark, slot in self._slots(key):
            if not self.marks[slot]:
                self.marks[slot], self.entries[slot] = mark, entry
                return True
        for move in range(_MOST_MOVES):
            slot = slot // _SLOTS * _SLOTS + move % _SLOTS
            (mark, self.marks[slot]), (entry, self.entries[slot]) = (self.marks[slot], mark), (self.entries[slot], entry)
            bucket = self._other(slot // _SLOTS, mark)
            for slot in range(_SLOTS * bucket, _SLOTS * bucket + _SLOTS):
                if not self.marks[slot]:
                    self.marks[slot], self.entries[slot] = mark, entry
                    return True
        return False

    def _grow(self) -> None:
        """Deal all entries into twice the buckets by their stored keys."""
        self._clear(2 * self.buckets)
        while not all(self._place(key, entry) for entry, key in self.keys.items()):
            self._clear(2 * self.buckets)


def normalised_texts(texts: pa.Array) -> Iterator[bytes]:
    """Each text as UTF-8 with every run of white space as one space; a null text is empty."""
    for _, _, data, offsets in words.text_blocks(texts):
        space = words.IS_SPACE[data]
        kept = ~space
        kept[1:] |= ~space[:-1]
        kept[offsets[:-1][offsets[:-1] < len(data)]] = True
        ends = np.concatenate([[0], np.cumsum(kept)])[offsets].tolist()
        raw = np.where(space, np.uint8(0x20), data)[kept].tobytes()
        yield from (raw[a:b] for a, b in itertools.pairwise(ends))


@F.arrow_udf(T.BinaryType())
def text_digest(texts: pa.Array) -> pa.Array:
    """SHA-256 of each normalised text."""
    return pa.array([hashlib.sha256(text).digest() for text in normalised_texts(texts)], pa.binary())


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows of one copy each from (doc_id, text)."""
    for batch in (whole.slice(at, _ROWS) for whole in batches for at in range(0, whole.num_rows, _ROWS)):
        texts = list(normalised_texts(batch["text"]))
        yield pa.record_batch({"digest": pa.array([hashlib.sha256(text).digest() for text in texts], pa.binary()),
                               "text": pa.array(texts, pa.binary()), "first_id": batch["doc_id"],
                               "copies": pa.array([1] * len(texts), pa.int64())})


def _merge_copies(held_bytes: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Merge rows of equal texts: the least id and the sum of copies of each. The
    oldest texts leave the index when more than ``held_bytes`` are held, so a
    text that comes again later than that makes another row."""

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index, live, held, number, schema = CuckooIndex(), {}, 0, itertools.count(), None
        for batch in batches:
            schema, done = batch.schema, []
            for digest, text, first_id, copies in zip(*[column.to_pylist() for column in batch.columns], strict=True):
                key = int.from_bytes(digest[:8], "big")
                same = next((live[entry] for entry in index.find(key) if live[entry][1] == text), None)
                if same:
                    same[2] = min((i for i in (same[2], first_id) if i is not None), default=None)
                    same[3] += copies
                    continue
                entry = next(number)
                index.add(key, entry)
                live[entry] = [digest, text, first_id, copies]
                held += len(text)
                while held > held_bytes and len(live) > 1:
                    oldest = next(iter(live))
                    index.remove(oldest)
                    done.append(live.pop(oldest))
                    held -= len(done[-1][1])
            if done:
                yield _rows(done, schema)
        if live:
            yield _rows(list(live.values()), schema)

    return merge


def _rows(rows: list[list], schema: pa.Schema) -> pa.RecordBatch:
    return pa.record_batch([pa.array(column, type=field.type) for column, field in zip(zip(*rows, strict=True), schema, strict=True)],
                           schema=schema)


def distinct_texts(docs: DataFrame, held_bytes: int = HELD_BYTES) -> DataFrame:
    """One row per distinct text: digest (SHA-256 of the normalised text), text
    (its UTF-8), first_id (the least doc_id that is not null) and copies."""
    merge = _merge_copies(held_bytes)
    columns = f"digest binary, text binary, first_id {docs.schema['doc_id'].dataType.simpleString()}, copies long"
    merged = docs.select("doc_id", "text").mapInArrow(lambda batches: merge(_read(batches)), columns)
    # Once sorted, equal texts are neighbours, so none leaves the index between two copies.
    return merged.repartition("digest").sortWithinPartitions("digest").mapInArrow(merge, columns)


def exact_duplicates(docs: DataFrame, held_bytes: int = HELD_BYTES) -> DataFrame:
    """One row per row of ``docs``: doc_id, text_hash, digest, keep_id (the least
    doc_id among documents of an equal text), group_size and kept (whether it is
    that document).

    Null and empty texts are equal; a text of white space alone is one space. Rows
    without an id are never the one that stays, unless none of the group has
    an id. Repeated rows count each and are kept or dropped alike.
    """
    groups = distinct_texts(docs, held_bytes).select("digest", F.col("first_id").alias("keep_id"), F.col("copies").alias("group_size"))
    marks = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), text_digest("text").alias("digest"))
    return marks.join(groups, "digest").select("doc_id", "text_hash", "digest", "keep_id", "group_size",
                                               F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"))


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with one document of each text, all its columns as they are."""
    kept = exact_duplicates(docs).where("kept").groupBy("digest").agg(F.min(F.struct("doc_id", "text_hash")).alias("kept"))
    return match_documents(packed_rows(docs), kept.select("kept.*"), "left_semi").dropDuplicates(["doc_id", "text_hash"]).select("doc.*")
