"""Tell the language of whole texts by their nearest centroid.

A text is a vector of its letter trigrams, hashed into a fixed number of
features, weighted by TF-IDF and scaled to length one. Each language has several
centroids, clustered from a sample of its texts; the centroid with the largest
cosine names the language. A text farther from it than the sample ever was is
rejected.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tiffin.llm.words import LOWER, text_blocks

FEATURES = 1 << 13
# Labelled texts of each language, at most about this many, that centroids are clustered from.
SAMPLE_TEXTS = 2000
CENTROIDS = 4
UNDETERMINED = "und"
# A text is rejected below this part of the least cosine in the sample.
REJECT_BELOW = 0.2

# Letters in lower case; every other ASCII byte parts words. Bytes beyond ASCII count as letters.
_LETTERS = LOWER.copy()
_LETTERS[:97] = np.where((np.arange(97) >= 65) & (np.arange(97) < 91), LOWER[:97], 32)
_LETTERS[123:128] = 32


def _trigram_counts(texts: pa.Array) -> Iterator[np.ndarray]:
    """Counts of hashed trigrams, a row for each text, some texts at a time."""
    for row, after, data, offsets in text_blocks(texts, rows=512):
        letters = np.full(len(data) + 2, 32, dtype=np.uint32)
        letters[1:-1] = _LETTERS[data]
        grams = (letters[:-2] << 16 | letters[1:-1] << 8 | letters[2:]) * np.uint32(0x9E3779B1) >> np.uint32(19)
        own = np.repeat(np.arange(after - row), np.diff(offsets))
        inside = letters[1:-1] != 32  # a trigram counts where its middle is a letter
        counts = np.bincount(own[inside] * FEATURES + grams[inside], minlength=(after - row) * FEATURES)
        yield counts.reshape(after - row, FEATURES)


def _vectors(counts: np.ndarray, weights: np.ndarray) -> np.ndarray:
    found = np.log1p(counts, dtype=np.float32) * weights
    return found / np.maximum(np.linalg.norm(found, axis=1, keepdims=True), 1e-9)


def feature_weights(docs: DataFrame) -> np.ndarray:
    """Inverse document frequency of each trigram feature over all ``docs``."""

    def count(batches):
        texts, total = 0, np.zeros(FEATURES, dtype=np.int64)
        for batch in batches:
            texts += batch.num_rows
            for counts in _trigram_counts(batch["text"]):
                total += (counts > 0).sum(axis=0)
        yield pa.record_batch({"feature": np.arange(-1, FEATURES), "texts": np.append(texts, total)})

    rows = docs.select("text").mapInArrow(count, "feature long, texts long") \
        .groupBy("feature").agg(F.sum("texts").alias("texts")).collect()
    found = np.zeros(FEATURES + 1)
    for feature, texts in rows:
        found[feature] = texts  # -1, the number of texts, comes last
    return (np.log((1 + found[-1]) / (1 + found[:-1])) + 1).astype(np.float32)


def _cluster(vectors: np.ndarray, k: int, rounds: int = 12) -> tuple[np.ndarray, np.ndarray]:
    """Centroids by cosine, and the least cosine of each one's own vectors."""
    centres = vectors[:1]
    while len(centres) < min(k, len(vectors)):  # next, the vector farthest from those chosen
        centres = np.vstack([centres, vectors[np.argmin((vectors @ centres.T).max(axis=1))]])
    for _ in range(rounds):
        nearest = (vectors @ centres.T).argmax(axis=1)
        sums = np.stack([vectors[nearest == c].sum(axis=0) for c in np.unique(nearest)])
        centres = sums / np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1e-9)
    cosines = vectors @ centres.T
    nearest = cosines.argmax(axis=1)
    return centres, np.array([cosines[nearest == c, c].min(initial=1.0) for c in range(len(centres))])


class LanguageModel:
    """Centroids and feature weights; ``detect`` applies them to a text column."""

    def __init__(self, languages: list[str], centroids: np.ndarray, limits: np.ndarray, weights: np.ndarray):
        self.languages, self.centroids, self.limits, self.weights = languages, centroids, limits, weights

    def detect(self, text: Column) -> Column:
        """A struct of lang, score (the cosine, 0 to 1) and rejected. A text that is
        null or has no letter is ``und`` with score 0, and rejected."""
        names, centroids, limits, weights = np.array([*self.languages, UNDETERMINED]), self.centroids, self.limits, self.weights

        @F.arrow_udf("lang string, score double, rejected boolean")
        def nearest(texts: pa.Array, has_letter: pa.Array) -> pa.Array:
            best, score = [np.zeros(0, np.int64)], [np.zeros(0)]
            for counts in _trigram_counts(texts):
                cosines = _vectors(counts, weights) @ centroids.T
                best.append(cosines.argmax(axis=1))
                score.append(cosines.max(axis=1))
            best, score = np.concatenate(best), np.clip(np.concatenate(score).astype(np.float64), 0, 1)
            letters = has_letter.to_numpy(zero_copy_only=False).astype(bool)
            rejected = ~letters | (score < limits[best])
            lang = names[np.where(letters, best, len(names) - 1)]
            return pa.StructArray.from_arrays(
                [pa.array(lang, type=pa.string()), pa.array(np.where(letters, score, 0.0)), pa.array(rejected)],
                names=["lang", "score", "rejected"])

        return nearest(text, F.coalesce(text.rlike(r"\p{L}"), F.lit(False)))


def fit(labelled: DataFrame, sample_texts: int = SAMPLE_TEXTS, centroids: int = CENTROIDS) -> LanguageModel:
    """Learn from the text and lang of ``labelled``; rows without either are passed over.

    Feature weights count all rows. The centroids are clustered from a sample
    of about ``sample_texts`` texts of each language, drawn by hash. Languages
    are taken to be few: their names and counts pass through the driver. Without a
    labelled text the model calls every text ``und`` and rejects those without a letter.
    """
    rows = labelled.where("lang is not null and text is not null and text rlike '\\\\p{L}'")
    counts = {lang: n for lang, n in rows.groupBy("lang").count().collect()}
    if not counts:
        return LanguageModel([UNDETERMINED], np.zeros((1, FEATURES), np.float32), np.zeros(1), np.zeros(FEATURES, np.float32))
    weights = feature_weights(rows)
    share = F.create_map(*[F.lit(x) for lang, n in counts.items() for x in (lang, min(1.0, sample_texts / n))])
    place = F.pmod(F.xxhash64("text"), F.lit(1 << 30)) / (1 << 30)
    sample = rows.where(place < share[F.col("lang")]).select("lang", "text")

    def cluster(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        vectors = np.vstack([_vectors(c, weights) for c in _trigram_counts(table["text"].combine_chunks())])
        centres, least = _cluster(vectors, centroids)
        return pa.table({"lang": [key[0].as_py()] * len(centres), "centroid": [c.astype("<f4").tobytes() for c in centres],
                         "least": least.astype(np.float64)})

    found = sorted(sample.groupBy("lang").applyInArrow(cluster, "lang string, centroid binary, least double").collect())
    return LanguageModel([r.lang for r in found], np.stack([np.frombuffer(r.centroid, "<f4") for r in found]),
                         REJECT_BELOW * np.array([r.least for r in found]), weights)


def drop_unknown_languages(docs: DataFrame) -> DataFrame:
    """``docs`` without the documents that no language's centroids are near to,
    judged by a model of its own labelled rows. All columns stay as they are."""
    judged = docs.select(F.struct("*").alias("doc"), fit(docs).detect(F.col("text")).alias("found"))
    return judged.where(~F.col("found.rejected")).select("doc.*")
