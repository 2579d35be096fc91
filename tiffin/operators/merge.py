"""Keyed upsert merge of arriving batches into a Parquet table.

Each batch is joined with the last finished table, and the result is written as
one plain Parquet table, which takes its place once it is complete. Nothing is
deleted or overwritten, so a failed merge leaves the table before it readable,
replaying a batch writes the same rows again, and a resumed run skips batches
that are already merged.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tiffin.session import shared_dir
from tiffin.sources.runs import latest_run, new_run_id, record_run, run_log, run_path

POSITION = "stored_position"  # grows with the stored order of staged rows


def committed_batches(spark: SparkSession, target: str) -> set[int]:
    """Batch ids already merged into ``target``."""
    log = run_log(spark, target)
    return set() if log is None else {int(r.tag) for r in log.where("tag != ''").select("tag").distinct().collect()}


def read_target(spark: SparkSession, target: str) -> DataFrame | None:
    """The last finished table of ``target``."""
    run = latest_run(spark, target)
    return None if run is None else spark.read.parquet(run_path(target, run))


def merge_batch(spark: SparkSession, batch: DataFrame, target: str, key: str, batch_id: int | None = None) -> None:
    """Insert rows with new keys and replace rows with existing keys.

    Of rows that share a key, the one with the highest ``stored_position`` counts;
    without that column, rows that share a key must be copies.
    """
    columns = [c for c in batch.columns if c != POSITION]
    if POSITION in batch.columns:
        batch = batch.groupBy(F.col(key).alias("merge_key")).agg(F.max_by(F.struct(*columns), POSITION).alias("row")).select("row.*")
    else:  # written down, because it is read twice and must be the same each time
        shared_dir(spark)
        batch = batch.dropDuplicates([key]).checkpoint()
    current = read_target(spark, target)
    merged = batch if current is None else current.join(batch.select(key), key, "left_anti").unionByName(batch)
    run = new_run_id()
    merged.write.parquet(run_path(target, run))
    record_run(spark, target, run, "" if batch_id is None else str(batch_id))


def _batch_bounds(staged: DataFrame, batches: int) -> list[int]:
    """First position of each batch, of nearly equal numbers of rows; none is empty."""
    part = F.shiftright(POSITION, 33)  # positions count from zero in each input partition
    sizes = staged.groupBy(part.alias("part")).count().orderBy("part").collect()
    total = sum(n for _, n in sizes)
    bounds, before = [], 0
    starts = [k * total // min(batches, total) for k in range(min(batches, total))]
    for number, n in sizes:
        bounds += [(number << 33) + start - before for start in starts if before <= start < before + n]
        before += n
    return bounds


def merge_in_batches(spark: SparkSession, rows: DataFrame, target: str, key: str, batches: int) -> DataFrame:
    """Merge ``rows`` into ``target`` in ``batches`` stored-order batches (fewer only
    if there are fewer rows) and return the current target.

    The first run on a target writes the rows down with their order and logs the
    bounds of the batches. A later run on it takes both from there, whatever the
    partitions of ``rows`` are by then, and goes on after the last merged batch.
    """
    arrived = f"{target.rstrip('/')}/arrived"
    if run_log(spark, arrived) is None:
        run, placed = new_run_id(), rows.withColumn(POSITION, F.monotonically_increasing_id())
        placed.write.parquet(run_path(arrived, run))
        record_run(spark, arrived, run, json.dumps(_batch_bounds(spark.read.parquet(run_path(arrived, run)), batches)))
    run, bounds = run_log(spark, arrived).orderBy("run_id").select("run_id", "tag").first()
    staged = spark.read.parquet(run_path(arrived, run))
    bounds, done = json.loads(bounds), committed_batches(spark, target)
    for batch_id, (begin, end) in enumerate(zip(bounds, [*bounds[1:], None], strict=True)):
        if batch_id not in done:
            batch = staged.where((F.col(POSITION) >= begin) & (F.lit(True) if end is None else F.col(POSITION) < end))
            merge_batch(spark, batch, target, key, batch_id)
    merged = read_target(spark, target)
    return rows.limit(0) if merged is None else merged.select(*rows.columns)


# DuckDB SQL stating the merged targets: one row per key, which under the
# promise that rows sharing a key are copies equals the distinct rows.
ORDERS_UPSERT_MERGE_SQL = "SELECT DISTINCT * FROM food_orders"
DELIVERIES_UPSERT_MERGE_SQL = "SELECT DISTINCT * FROM deliveries"
