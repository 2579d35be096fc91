"""Draw the documents that resemble a target most, with a chance for all others.

Every run of one to three words is hashed into a bucket. A document's weight adds
up how much likelier each of its buckets is in the target than in the corpus, and
random noise of the Gumbel distribution turns the highest scores into a draw
without replacement in proportion to these likelihoods.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tiffin.llm import words
from tiffin.llm.frames import checkpointed, match_documents, packed_rows
from tiffin.operators.ranking import add_row_number

BUCKETS = 10_000
LONGEST_RUN = 3
LEAST_WORDS = 20
# Rank error of the quantile sketch, as one part of this number.
SKETCH_ACCURACY = 10_000
# Rows of a bracket that are sorted at once; a larger one is narrowed again.
BRACKET_ROWS = 100_000

_ONES = np.uint32(0xFFFFFFFF)


def _checksum_tables() -> tuple[np.ndarray, np.ndarray]:
    """CRC-32 of single bytes, and what n further zero bytes make of each byte of
    a checksum, for n from 0 to 255."""
    single = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        single = np.where(single & 1, single >> 1 ^ 0xEDB88320, single >> 1).astype(np.uint32)
    after = np.zeros((256, 4, 256), dtype=np.uint32)
    after[0] = np.arange(256, dtype=np.uint32) << (8 * np.arange(4, dtype=np.uint32)[:, None])
    for n in range(1, 256):
        after[n] = single[after[n - 1] & 255] ^ after[n - 1] >> 8
    return single, after


_SINGLE, _AFTER = _checksum_tables()
_BYTE_AFTER = _AFTER[:, 0, _SINGLE & 255] ^ _AFTER[:, 1, _SINGLE >> 8 & 255] ^ _AFTER[:, 2, _SINGLE >> 16 & 255] ^ _AFTER[:, 3, _SINGLE >> 24]


def _shifted(sums: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """What checksums become when ``lengths`` bytes follow, before those are added."""
    step = np.minimum(lengths, 255)
    out = _AFTER[step, 0, sums & 255] ^ _AFTER[step, 1, sums >> 8 & 255] ^ _AFTER[step, 2, sums >> 16 & 255] ^ _AFTER[step, 3, sums >> 24]
    longer = np.flatnonzero(lengths > 255)
    if len(longer):
        out[longer] = _shifted(out[longer], lengths[longer] - 255)
    return out


def _word_checksums(data: np.ndarray, begins: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """CRC-32 of each word's bytes."""
    if not len(begins):
        return np.zeros(0, np.uint32)
    sizes = ends - begins
    left = np.repeat(ends, np.diff(np.append(begins, len(data)))) - np.arange(begins[0], len(data)) - 1
    parts = np.where(left >= 0, _BYTE_AFTER[np.clip(left, 0, 255), data[begins[0]:]], 0).astype(np.uint32)
    sums = np.bitwise_xor.reduceat(parts, begins - begins[0]) ^ _shifted(np.full(len(sizes), _ONES), sizes) ^ _ONES
    for k in np.flatnonzero(sizes > 256):
        sums[k] = zlib.crc32(data[begins[k]:ends[k]].tobytes())
    return sums


def text_features(texts: pa.Array, buckets: int = BUCKETS) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For blocks of whole texts in order: the number of words of each, the text
    of each feature and the feature's bucket."""
    for _, _, data, offsets in words.text_blocks(texts):
        data = words.LOWER[data]
        begins, ends, first = words.word_spans(data, offsets, words.IS_BREAK)
        counts, sizes = np.diff(first), ends - begins
        owner = np.repeat(np.arange(len(counts)), counts)
        word = _word_checksums(data, begins, ends)
        spaced = _shifted(np.full(len(word), zlib.crc32(b" "), np.uint32), sizes) ^ word
        run, owners, found = word, [owner], [word % buckets]
        for n in range(1, LONGEST_RUN):
            run = _shifted(run[:-1], sizes[n:] + 1) ^ spaced[n:]
            whole = owner[n:] == owner[:len(run)]
            owners.append(owner[n:][whole])
            found.append(run[whole] % buckets)
        yield counts, np.concatenate(owners), np.concatenate(found)


def feature_counts(docs: DataFrame, buckets: int = BUCKETS) -> np.ndarray:
    """The number of features of all texts in each bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, dtype=np.int64)
        for batch in batches:
            for _, _, found in text_features(batch["text"], buckets):
                total += np.bincount(found, minlength=buckets)
        held = np.flatnonzero(total)
        yield pa.record_batch({"bucket": held, "features": total[held]})

    counts = np.zeros(buckets, dtype=np.int64)
    for bucket, n in docs.select("text").mapInArrow(count, "bucket long, features long").groupBy("bucket").sum("features").collect():
        counts[bucket] = n
    return counts


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """A thousand times the logarithm of how much likelier a feature of each bucket
    is in the target, rounded down; every bucket counts one feature more than seen."""
    s_all, t_all = int(corpus.sum()) + len(corpus), int(target.sum()) + len(target)
    return np.array([math.floor(1000 * math.log(float(t + 1) * s_all / (float(s + 1) * t_all)))
                     for s, t in zip(corpus.tolist(), target.tolist(), strict=True)], dtype=np.int64)


def importance_weights(docs: DataFrame, target: DataFrame, buckets: int = BUCKETS) -> DataFrame:
    """One row per row of ``docs``: doc_id, text_hash, n_words, n_features and weight."""
    gains = bucket_gains(feature_counts(docs, buckets), feature_counts(target, buckets))

    @F.arrow_udf("struct<n_words: long, n_features: long, weight: long>")
    def weigh(texts: pa.Array) -> pa.Array:
        n_words, n_features, weights = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        for counts, owners, found in text_features(texts, buckets):
            n_words.append(counts)
            n_features.append(np.bincount(owners, minlength=len(counts)))
            weights.append(np.rint(np.bincount(owners, gains[found], minlength=len(counts))).astype(np.int64))
        return pa.StructArray.from_arrays([np.concatenate(x) for x in (n_words, n_features, weights)],
                                          ["n_words", "n_features", "weight"])

    found = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), weigh("text").alias("found"))
    return found.select("doc_id", "text_hash", "found.*")


def _noise(seed: int) -> Column:
    """A thousandfold Gumbel draw that follows from the seed and the document's id."""
    name = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit("")))
    h = F.conv(F.substring(F.sha2(name, 256), 1, 8), 16, 10).cast("double")
    return F.floor(-1000 * F.log(-F.log((h + 0.5) / 4294967296.0)))


def nth_highest(df: DataFrame, column: str, n: int, accuracy: int = SKETCH_ACCURACY, bracket_rows: int = BRACKET_ROWS) -> int:
    """The ``n``-th highest value of a whole-number column that has as many or more.

    A quantile sketch proposes a bracket around it. The exact number of rows above
    and inside shows whether the value lies in it; if not, the bracket is widened.
    Only the rows of a small bracket are sorted; a larger one is narrowed anew.
    """
    rows, value = df.where(F.col(column).isNotNull()), F.col(column)
    total, slack = rows.count(), 2.0
    while total > bracket_rows:
        at = 1 - n / total
        ends = [min(1.0, max(0.0, at + side * slack / accuracy)) for side in (-1, 1)]
        low, high = rows.agg(F.percentile_approx(value, ends, accuracy)).first()[0]
        above, inside = rows.agg(F.count_if(value > high), F.count_if(value.between(low, high))).first()
        if not above < n <= above + inside:
            slack *= 4
            continue
        rows, n = rows.where(value.between(low, high)), n - above
        if low == high:
            return low
        if inside == total:
            break
        total, slack = inside, 2.0
    for value, copies in rows.groupBy(column).count().orderBy(F.desc(column)).toLocalIterator():
        n -= copies
        if n <= 0:
            return value
    raise ValueError("fewer values than asked for")


def importance_ranks(docs: DataFrame, target: DataFrame, percent: int = 5, seed: int = 42,
                     least_words: int = LEAST_WORDS, buckets: int = BUCKETS) -> DataFrame:
    """One row per row of ``docs``: doc_id, text_hash, n_words, n_features, weight,
    score, and rank (from 1) if it is drawn.

    Of the documents with at least ``least_words`` words, ``percent`` in a hundred are
    drawn, rounded down. A null text has no words and weight 0. Of equal scores the
    smaller doc_id is drawn first, and missing ids before all others. Repeated rows
    take part each. Only text of ``target`` is read; an empty one is allowed.
    """
    scored = checkpointed(importance_weights(docs, target, buckets).withColumn("score", F.col("weight") + _noise(seed)))
    able = F.col("n_words") >= least_words
    drawn = percent * scored.where(able).count() // 100
    if not drawn:
        return scored.withColumn("rank", F.lit(None).cast("long"))
    inside = able & (F.col("score") >= nth_highest(scored.where(able), "score", drawn))
    order = [F.desc("score"), F.asc_nulls_first("doc_id"), F.asc("text_hash")]
    ranked = add_row_number(scored.where(inside), order, "rank")
    rank = F.when(F.col("rank") <= drawn, F.col("rank").cast("long")).alias("rank")
    return ranked.select(*scored.columns, rank).union(scored.where(~inside).withColumn("rank", F.lit(None).cast("long")))


def resample(docs: DataFrame, target: DataFrame, percent: int = 5, seed: int = 42) -> DataFrame:
    """The drawn documents, all columns as they are. Rows equal in doc_id and text
    are drawn together."""
    drawn = importance_ranks(docs, target, percent, seed).where("rank is not null").select("doc_id", "text_hash")
    return match_documents(packed_rows(docs), drawn, "left_semi").select("doc.*")
