"""One job for each corpus operator: ``job(spark, folder)`` reads
``<folder>/<table>.parquet`` and returns a small digest row for each document."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tiffin.llm import (decontamination, exact, language, language_model, licenses, lines, packing, quality, resampling, search,
                        simhash, substrings, urls)


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document consists of benchmark passages, and of which items."""
    found = decontamination.find_contamination(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", "n_items",
                        F.sha2(F.concat_ws(",", "item_ids"), 256).alias("items_sha256"), "contaminated")


def passage_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Each document without the passages of several lines that stand earlier in the corpus."""
    return lines.remove_repeated_passages(_table(spark, folder, "documents")).drop("doc")


def _id_hash(parts: int) -> Column:
    """A number from 0 to ``parts`` - 1 that follows from the document's id alone."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts, F.lit(0))


def detected_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of each document, by a model that never saw the held-out quarter."""
    docs = _table(spark, folder, "documents").withColumn("held_out", _id_hash(4) == 2)
    model = language.fit(docs.where("not held_out"))
    found = docs.select("doc_id", "held_out", model.detect(F.col("text")).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score", "found.rejected")


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The probability of each document by a model that never saw the held-out seventh."""
    docs = _table(spark, folder, "documents").select("doc_id", "text", (_id_hash(7) == 2).alias("held_out"))
    scored = language_model.score_texts(docs, ~F.col("held_out"))
    return scored.select("doc.*", "n_tokens", "n_known", "train_tokens", "base_score", "score")


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's text measures and whether it is good enough to keep."""
    judged = quality.judge_quality(_table(spark, folder, "documents"))
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         failed.alias("base_failed"), (~failed & F.col("good")).alias("kept"), "quality")


def substring_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document stand in passages of 50 words of an earlier one."""
    left = substrings.remove_repeated_spans(_table(spark, folder, "documents"))
    return left.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """The license notices in each document."""
    return licenses.find_licenses(_table(spark, folder, "documents"), licenses.notice_templates(spark)).drop("text_hash")


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page's url is allowed or blocked, and by which listed rule."""
    return urls.judge_urls(_table(spark, folder, "pages"))


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's SimHash fingerprint and near-duplicate group."""
    groups = simhash.near_duplicate_groups(_table(spark, folder, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def packed_sequences(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Where each piece of each document lies in sequences of 2048 tokens."""
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return packing.pack(_table(spark, folder, "documents"), tokenizer).drop("ids")


def ranked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The twenty documents that share most with each benchmark item's terms."""
    return search.rank_documents(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def target_resample(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's likeness to the benchmark, and its rank if it is among the drawn twentieth."""
    ranks = resampling.importance_ranks(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
    return ranks.select("doc_id", "n_features", "weight", "score", "rank")


def exact_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's group of equal texts and whether it is the one that stays."""
    groups = exact.exact_duplicates(_table(spark, folder, "documents"))
    return groups.select("doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"))
