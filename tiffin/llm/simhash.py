"""Near-duplicate groups of documents by SimHash fingerprints.

Fingerprints within the radius of each other are found exactly: cut into
radius + 1 blocks of bits, such a pair shares at least one block, so only
fingerprints that share a block are compared. Each such bucket is compared in
tiles with exclusive-or and bit counts; pairs of tiles whose population counts
differ by more than the radius are skipped.
"""

from __future__ import annotations

import functools

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiffin.llm import words
from tiffin.llm.components import connected_components
from tiffin.llm.frames import checkpointed, match_documents, packed_rows

SHINGLE_WORDS = 4
RADIUS = 4
# Fingerprints that one comparison of two halves of a bucket holds at most, on average.
TILE_ROWS = 4096
_STRIP = 256


def _majority_bits(hashes: np.ndarray) -> int:
    """The 64 bits that are set in over half of the hashes."""
    ones = np.zeros(64, dtype=np.int64)
    for at in range(0, len(hashes), 255 * 64):  # counts up to 255 fit the bytes of a word
        part = hashes[at:at + 255 * 64]
        bits = np.unpackbits(part.astype(">u8").view(np.uint8)).view(np.uint64).reshape(-1, 8)
        for row in range(0, len(bits), 255):
            ones += bits[row:row + 255].sum(axis=0).view(np.uint8)
    return int.from_bytes(np.packbits(2 * ones > len(hashes)).tobytes(), "big")


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """SimHash of a lower-cased text over the XXH64 hashes of its word shingles."""
    tokens = text.split()
    if not tokens:
        return 0
    joined = b" ".join(tokens)
    sizes = np.fromiter(map(len, tokens), dtype=np.int64, count=len(tokens)) + 1
    ends = np.cumsum(sizes)
    begins = ends - sizes
    last = ends[min(shingle_words, len(tokens)) - 1:] - 1
    shingles = map(joined.__getitem__, map(slice, begins[:len(last)].tolist(), last.tolist()))
    hashes = map(functools.partial(xxhash.xxh64_intdigest, seed=42), shingles)
    return _majority_bits(np.fromiter(hashes, dtype=np.uint64, count=len(last)))


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """(doc_id, text_hash, fingerprint) of every row, the fingerprint as a signed
    64-bit number. A text without words, or null, has fingerprint zero."""

    @F.arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        out = []
        for _, _, data, offsets in words.text_blocks(texts):
            lowered = words.LOWER[data].tobytes()
            out += [fingerprint(lowered[a:b], shingle_words) for a, b in zip(offsets[:-1], offsets[1:], strict=True)]
        return pa.array(np.array(out, dtype=np.uint64).view(np.int64))

    return docs.select("doc_id", F.xxhash64("text").alias("text_hash"), simhash("text").alias("fingerprint"))


def _nearest_labels(values: np.ndarray, radius: int) -> np.ndarray:
    """For each value the least index that it reaches through values within the
    radius. ``values`` are sorted by population count."""
    ones = np.bitwise_count(values).astype(np.int64)
    labels = np.arange(len(values))
    while True:
        before = labels.copy()
        for at in range(0, len(values), _STRIP):
            rows = slice(at, at + _STRIP)
            near = slice(*np.searchsorted(ones, [ones[at] - radius, ones[rows][-1] + radius + 1]))
            linked = np.bitwise_count(values[rows, None] ^ values[None, near]) <= radius
            labels[rows] = np.where(linked, labels[None, near], len(values)).min(axis=1)
        labels = labels[labels]
        if (labels == before).all():
            return labels


def _bucket_links(radius: int):
    """Links that join up each bucket's fingerprints, at most one for each."""

    def links(table: pa.Table) -> pa.Table:
        bucket = table["bucket"].to_numpy()
        values = table["fingerprint"].to_numpy().view(np.uint64)
        order = np.lexsort((np.bitwise_count(values), bucket))
        bucket, values = bucket[order], values[order]
        edges = np.flatnonzero(np.diff(bucket)) + 1
        low, high = [], []
        for a, b in zip([0, *edges], [*edges, len(values)], strict=True):
            if b - a > 1:
                labels = _nearest_labels(values[a:b], radius)
                moved = np.flatnonzero(labels != np.arange(b - a))
                low.append(values[a:b][labels[moved]])
                high.append(values[a:b][moved])
        pair = [np.concatenate([np.zeros(0, np.uint64), *x]).view(np.int64) for x in (low, high)]
        return pa.table({"a": pair[0], "b": pair[1]})

    return links


def fingerprint_links(distinct: DataFrame, radius: int = RADIUS, tile_rows: int = TILE_ROWS) -> DataFrame:
    """Links (a, b) that connect all distinct fingerprints within ``radius`` bits,
    directly or through others."""
    edges = [-(-64 * block // (radius + 1)) for block in range(radius + 2)]
    blocks = F.array(*[F.shiftrightunsigned("fingerprint", at).bitwiseAND((1 << (end - at)) - 1)
                       for at, end in zip(edges[:-1], edges[1:], strict=True)])
    keyed = distinct.select("fingerprint", F.posexplode(blocks).alias("block", "bits"))
    sizes = keyed.groupBy("block", "bits").agg(F.count("*").alias("rows")).where(F.col("rows") > tile_rows) \
        .select("block", "bits", F.ceil(F.col("rows") / tile_rows).cast("int").alias("tiles"))
    # A large bucket is dealt into tiles, and every two of its tiles meet once.
    tiled = keyed.join(sizes, ["block", "bits"], "left").fillna(1, ["tiles"]) \
        .withColumn("tile", F.pmod(F.xxhash64("fingerprint"), F.col("tiles"))) \
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)))
    units = tiled.select("fingerprint", F.xxhash64(
        "block", "bits", F.least("tile", "other"), F.greatest("tile", "other")).alias("bucket"))
    groups = max(1, -(-distinct.count() * (radius + 1) // (2 * tile_rows)))
    return units.groupBy(F.pmod("bucket", F.lit(groups)).alias("part")) \
        .applyInArrow(_bucket_links(radius), "a long, b long").distinct()


def near_duplicate_groups(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, radius: int = RADIUS) -> DataFrame:
    """One row per row of ``docs``: doc_id, text_hash, fingerprint and component_id,
    the smallest doc_id among the documents that it reaches through fingerprints
    at most ``radius`` bits apart, itself included.

    Null, empty and blank texts share fingerprint zero and are linked like any
    other. A component whose documents all lack an id has a null component_id.
    """
    marks = checkpointed(fingerprints(docs, shingle_words))
    distinct = checkpointed(marks.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")))
    roots = connected_components(fingerprint_links(distinct.select("fingerprint"), radius))
    rooted = distinct.join(roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left") \
        .select("fingerprint", "first_id", F.coalesce("root", "fingerprint").alias("root"))
    ids = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    labels = rooted.join(ids, "root").select("fingerprint", "root", "component_id")
    return marks.join(labels, "fingerprint").select("doc_id", "text_hash", "fingerprint", "root", "component_id")


def keep_one_of_each_group(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, radius: int = RADIUS) -> DataFrame:
    """``docs`` with one document of each near-duplicate group: the one with the
    smallest doc_id (missing ids come first; then the smallest text hash)."""
    groups = near_duplicate_groups(docs, shingle_words, radius)
    kept = groups.groupBy("root").agg(F.min(F.struct("doc_id", "text_hash")).alias("kept")).select("kept.*")
    return match_documents(packed_rows(docs), kept, "left_semi").dropDuplicates(["doc_id", "text_hash"]).select("doc.*")
