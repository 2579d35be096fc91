"""Running daily-delivered and per-partner tables maintained from streams.

Rows may arrive late (weeks after later-dated rows) and more than once. A
repeated key is dropped by streaming de-duplication, whose state lives in the
query's checkpoint, so a restart neither loses nor double-counts rows; no
watermark is used because every row must count however late it arrives.
The aggregate is written whole after each micro-batch (complete mode) into
a new snapshot folder that is logged once written; readers take the latest
logged snapshot, so a replayed batch only adds an identical snapshot and no
earlier file is deleted.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tiffin.functions.numeric import double_mean, round_half_up
from tiffin.operators.facts import delivered
from tiffin.sources.runs import latest_run, new_run_id, record_run, run_path
from tiffin.sources.tables import DELIVERIES, FOOD_ORDERS


def daily_delivered(orders: DataFrame) -> DataFrame:
    """Per order date: distinct delivered orders and their revenue (works on a
    stream or a batch frame)."""
    o = delivered(orders).filter(F.col("order_date").isNotNull()).dropDuplicates(["order_id"])
    return o.groupBy("order_date").agg(F.count(F.lit(1)).alias("delivered_orders"),
                                       F.sum("order_value").alias("revenue_exact"))


def daily_delivered_output(agg: DataFrame) -> DataFrame:
    return agg.select("order_date", "delivered_orders",
                      round_half_up("revenue_exact", 2).alias("revenue"))


def partner_ratings(deliveries: DataFrame) -> DataFrame:
    """Per partner: distinct deliveries, rated deliveries, rating sum (stream or batch)."""
    d = deliveries.filter(F.col("partner_id").isNotNull()).dropDuplicates(["delivery_id"])
    return d.groupBy("partner_id").agg(F.count(F.lit(1)).alias("deliveries"),
                                       F.count("delivery_rating").alias("rated"),
                                       F.sum("delivery_rating").alias("rating_sum"))


def partner_ratings_output(agg: DataFrame) -> DataFrame:
    return agg.select("partner_id", "deliveries", "rated",
                      double_mean("rating_sum", "rated").alias("avg_rating"))


def _snapshot_each_batch(out_path: str) -> Callable[[DataFrame, int], None]:
    def write(batch: DataFrame, batch_id: int) -> None:
        run = f"{batch_id:012d}-{new_run_id()}"
        batch.write.mode("errorifexists").parquet(run_path(out_path, run))
        record_run(batch.sparkSession, out_path, run)
    return write


def read_snapshot(spark: SparkSession, out_path: str) -> DataFrame:
    """The latest snapshot of a running table."""
    run = latest_run(spark, out_path)
    if run is None:
        raise FileNotFoundError(f"no snapshot under {out_path}")
    return spark.read.parquet(run_path(out_path, run))


def start_running_table(spark: SparkSession, source_path: str, schema, build: Callable[[DataFrame], DataFrame],
                        out_path: str, checkpoint_path: str, max_files_per_trigger: int | None = None,
                        available_now: bool = True) -> StreamingQuery:
    """Start a stream from Parquet files at ``source_path`` that keeps the
    aggregate ``build(stream)`` written at ``out_path``."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    stream = reader.parquet(source_path)
    writer = (build(stream).writeStream.outputMode("complete")
              .option("checkpointLocation", checkpoint_path)
              .foreachBatch(_snapshot_each_batch(out_path)))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def run_to_end(spark: SparkSession, source_path: str, schema, build, out_path: str,
               checkpoint_path: str, max_files_per_trigger: int | None = None) -> None:
    """Process everything available at ``source_path`` and stop."""
    q = start_running_table(spark, source_path, schema, build, out_path, checkpoint_path,
                            max_files_per_trigger)
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()


def delivered_orders_stream(spark: SparkSession, source_path: str, out_path: str,
                            checkpoint_path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Run the daily delivered-orders stream over ``source_path`` to the end and
    return the running table."""
    run_to_end(spark, source_path, FOOD_ORDERS, daily_delivered, out_path, checkpoint_path,
               max_files_per_trigger)
    return daily_delivered_output(read_snapshot(spark, out_path))


def partner_rating_stream(spark: SparkSession, source_path: str, out_path: str,
                          checkpoint_path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Run the per-partner rating stream over ``source_path`` to the end and
    return the running table."""
    run_to_end(spark, source_path, DELIVERIES, partner_ratings, out_path, checkpoint_path,
               max_files_per_trigger)
    return partner_ratings_output(read_snapshot(spark, out_path))


# DuckDB SQL stating what the tables hold once every stored row has arrived.
DELIVERED_ORDERS_STREAM_SQL = """
WITH o AS (SELECT DISTINCT * FROM food_orders WHERE order_status = 'Delivered' AND order_date IS NOT NULL)
SELECT order_date, count(DISTINCT order_id) AS delivered_orders, CAST(round(sum(order_value), 2) AS DOUBLE) AS revenue
FROM o GROUP BY order_date
"""

PARTNER_RATING_STREAM_SQL = """
WITH d AS (SELECT DISTINCT * FROM deliveries WHERE partner_id IS NOT NULL)
SELECT partner_id, count(DISTINCT delivery_id) AS deliveries, count(delivery_rating) AS rated,
       CAST(sum(delivery_rating) AS DOUBLE) / CAST(NULLIF(count(delivery_rating), 0) AS DOUBLE) AS avg_rating
FROM d GROUP BY partner_id
"""
