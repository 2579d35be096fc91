"""Prepare a corpus for training: from raw documents to packed sequences.

Each stage takes (spark, docs, folder) and returns a DataFrame. Its result is
written out, and the next stage works on what it kept.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from tiffin.llm import decontamination, language, lines, packing, simhash
from tiffin.session import shared_dir
from tiffin.sources.runs import new_run_id


def identify_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents in none of the corpus's languages, those without a letter included."""
    return language.drop_unknown_languages(docs)


def remove_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut passages of several lines that stand in an earlier document."""
    return lines.drop_repeated_passages(docs)


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return simhash.keep_one_of_each_group(docs)


def remove_benchmark_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold passages of ``<folder>/benchmark.parquet``."""
    return decontamination.drop_contaminated(docs, spark.read.parquet(f"{folder.rstrip('/')}/benchmark.parquet"))


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Tokenise with the tokenizer in the folder TOKENIZER_DIR and pack the ids."""
    return packing.pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("language identification", identify_language),
    ("line deduplication", remove_repeated_lines),
    ("near-duplicate removal", remove_near_duplicates),
    ("benchmark decontamination", remove_benchmark_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to ``<folder>/documents.parquet``. Each stage's result is
    written to a new folder under the cluster's shared one."""
    out = f"{shared_dir(spark)}/corpus/{new_run_id()}"
    docs = spark.read.parquet(f"{folder.rstrip('/')}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{out}/{number}")
        docs = spark.read.parquet(f"{out}/{number}")
    return docs
