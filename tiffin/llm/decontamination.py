"""Find and remove documents that hold passages of a benchmark.

A broadcast hash table of the benchmark's word windows is probed at every word
of every document; a hit counts once the words themselves are equal.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tiffin.llm.frames import checkpointed, match_documents, packed_rows

WINDOW_WORDS = 13
# Bytes of window text up to which the windows are sent to every executor.
BROADCAST_BYTES = 64 << 20
# Words are runs of digits, letters and all characters beyond ASCII.
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def normalised_words(text: Column) -> Column:
    """The words of a text with A-Z in lower case; none for a null text."""
    ascii_only = F.octet_length(text) == F.length(text)
    lowered = F.when(ascii_only, F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase))
    return F.coalesce(F.array_remove(F.split(lowered, BETWEEN_WORDS), ""), F.array().cast("array<string>"))


def benchmark_windows(benchmark: DataFrame, width: int = WINDOW_WORDS) -> DataFrame:
    """Each item's windows of ``width`` words: (item_id, window, window_hash). An
    item with fewer words, but not none, is one window."""
    items = benchmark.select("item_id", normalised_words(F.col("text")).alias("words")).where(F.size("words") > 0)
    begins = F.sequence(F.lit(1), F.greatest(F.size("words") - width + 1, F.lit(1)))
    windows = items.select("item_id", "words", F.explode(begins).alias("begin"))
    return windows.select("item_id", F.slice("words", F.col("begin"), width).alias("window")) \
        .distinct().withColumn("window_hash", F.xxhash64("window"))


def find_contamination(docs: DataFrame, benchmark: DataFrame, width: int = WINDOW_WORDS,
                       hit_one_in: int = 20) -> DataFrame:
    """One row per document: doc_id, text_hash, n_words, n_hit (words inside any
    occurrence of a benchmark window), n_items and item_ids (sorted; the items
    with an occurring window) and contaminated (n_hit is above zero and at least
    one in ``hit_one_in`` of n_words).

    Null and empty texts have no words and are never contaminated. Rows that
    repeat are judged alike. Items without an id count as hits but are not
    listed. Only doc_id and text of ``docs`` and item_id and text of
    ``benchmark`` are read.
    """
    windows = checkpointed(benchmark_windows(benchmark, width))
    grams = windows.select("window", "window_hash").distinct()
    lengths = [row[0] for row in grams.select(F.size("window")).distinct().collect()]
    size = grams.agg(F.sum(F.octet_length(F.concat_ws(" ", "window")) + 16)).first()[0] or 0
    grams = F.broadcast(grams) if size <= BROADCAST_BYTES else grams.hint("merge")

    texts = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), normalised_words(F.col("text")).alias("words"))
    places = texts.select("doc_id", "text_hash", "words", F.posexplode("words").alias("begin", "word"))
    if len(lengths) > 1:
        places = places.withColumn("length", F.explode(F.array(*map(F.lit, sorted(lengths)))))
    else:
        places = places.withColumn("length", F.lit(lengths[0] if lengths else width))
    here = F.slice("words", F.col("begin") + 1, F.col("length"))
    hits = places.withColumn("window_hash", F.xxhash64(here)) \
        .join(grams, "window_hash").where(F.col("window") == here) \
        .select("doc_id", "text_hash", "begin", (F.col("begin") + F.size("window")).alias("end"), "window_hash", "window")
    hits = checkpointed(hits)

    earlier = Window.partitionBy("doc_id", "text_hash").orderBy("begin", "end") \
        .rowsBetween(Window.unboundedPreceding, -1)
    reached = F.greatest("begin", F.coalesce(F.max("end").over(earlier), F.lit(0)))
    covered = hits.select("doc_id", "text_hash", "begin", "end").distinct() \
        .withColumn("fresh", F.greatest(F.col("end") - reached, F.lit(0))) \
        .groupBy("doc_id", "text_hash").agg(F.sum("fresh").alias("n_hit"))
    found = hits.select("doc_id", "text_hash", "window_hash", "window").distinct() \
        .join(windows, ["window_hash", "window"]) \
        .groupBy("doc_id", "text_hash").agg(F.sort_array(F.collect_set("item_id")).alias("item_ids"))

    counts = texts.select("doc_id", "text_hash", F.size("words").cast("long").alias("n_words"))
    joined = match_documents(match_documents(counts, covered, "left"), found, "left")
    n_hit = F.coalesce("n_hit", F.lit(0)).cast("long")
    item_ids = F.coalesce("item_ids", F.array().cast("array<string>"))
    return joined.select(
        "doc_id", "text_hash", "n_words", n_hit.alias("n_hit"), F.size(item_ids).cast("long").alias("n_items"),
        item_ids.alias("item_ids"), ((n_hit > 0) & (hit_one_in * n_hit >= F.col("n_words"))).alias("contaminated"))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, width: int = WINDOW_WORDS,
                      hit_one_in: int = 20) -> DataFrame:
    """``docs`` without its contaminated documents; all columns stay as they are."""
    bad = find_contamination(docs, benchmark, width, hit_one_in).where("contaminated") \
        .select("doc_id", "text_hash").distinct()
    return match_documents(packed_rows(docs), bad, "left_anti").select("doc.*")
