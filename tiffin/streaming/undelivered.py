"""Report orders that did not reach the customer in time, while rows still arrive.

One stream reads orders, deliveries and their times at the door, whichever comes
first. Each micro-batch is kept as plain rows, and the orders that it touches are
looked at again, with all that is known of them. Then the running table is written
anew: the orders without an arrival in time. An arrival that comes late takes its
order off that table again.

Rows count however late they come, so no order is forgotten. What is known lies in
stored rows and not in the stream's state, so it needs no memory.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tiffin.functions.time import TIME_PATTERN, clock_micros
from tiffin.session import shared_dir
from tiffin.sources.runs import new_run_id, record_run, run_log, run_path
from tiffin.sources.tables import DELIVERIES, DELIVERY_TIMES, FOOD_ORDERS

CANCELLED = "Cancelled"
# An order, a delivery that names its order, or a delivery's time at the door, which names none.
_ROWS = "order_id string, order_status string, placed_at timestamp_ntz, delivery_id string, delivered_at timestamp_ntz"
_MINUTE = 60_000_000  # microseconds


def placed_orders(orders: DataFrame) -> DataFrame:
    """order_id, order_status and placed_at of orders with a date and a well-formed time."""
    valid = F.col("order_date").isNotNull() & F.col("order_time").rlike(TIME_PATTERN)
    placed = F.to_timestamp_ntz(F.concat_ws(" ", "order_date", "order_time"), F.lit("yyyy-MM-dd HH:mm:ss"))
    return orders.where(valid).select("order_id", "order_status", placed.alias("placed_at"))


def known_orders(placed: DataFrame, arrivals: DataFrame) -> DataFrame:
    """One row per order_id: its status, when it was placed and first arrived.
    Repeated rows change nothing."""
    none = F.lit(None)
    rows = placed.withColumn("delivered_at", none.cast("timestamp_ntz")).unionByName(
        arrivals.select("order_id", none.cast("string").alias("order_status"), none.cast("timestamp_ntz").alias("placed_at"), "delivered_at"))
    return rows.groupBy("order_id").agg(F.max("order_status").alias("order_status"), F.max("placed_at").alias("placed_at"),
                                        F.min("delivered_at").alias("delivered_at"))


def _missed(limit_minutes: int) -> Column:
    """Whether an order that was not cancelled has no arrival within the limit."""
    in_time = clock_micros("delivered_at") <= clock_micros("placed_at") + limit_minutes * _MINUTE
    return F.col("placed_at").isNotNull() & ~F.coalesce(in_time, F.lit(False)) & ~F.col("order_status").eqNullSafe(CANCELLED)


def _latest(spark: SparkSession, out_path: str) -> tuple[str, int] | None:
    """The folder of the running table, and when the latest order known to it was placed."""
    log = run_log(spark, out_path)
    last = None if log is None else log.orderBy(F.desc("run_id")).first()
    return None if last is None else (run_path(out_path, last.run_id), int(last.tag))


def _arrivals(rows: DataFrame) -> DataFrame:
    """order_id and delivered_at of the deliveries whose order and time are both known."""
    deliveries = rows.where("order_id is not null and delivery_id is not null").select("delivery_id", "order_id").distinct()
    times = rows.where("order_id is null").groupBy("delivery_id").agg(F.min("delivered_at").alias("delivered_at"))
    return deliveries.join(times, "delivery_id").groupBy("order_id").agg(F.min("delivered_at").alias("delivered_at"))


def _touched(rows: DataFrame, new: DataFrame) -> DataFrame:
    """The order_id of each order that ``new`` rows tell something about, also by a delivery known before."""
    timed = new.where("order_id is null").select("delivery_id")
    by_time = rows.where("order_id is not null").join(timed, "delivery_id", "left_semi").select("order_id")
    return new.where("order_id is not null").select("order_id").unionAll(by_time).distinct()


def _of_orders(rows: DataFrame, orders: DataFrame) -> DataFrame:
    """What ``rows`` tell about some orders, and the times of all their deliveries."""
    named = rows.where("order_id is not null").join(orders, "order_id", "left_semi").select(rows.columns)
    return named.unionByName(rows.where("order_id is null").join(named.select("delivery_id"), "delivery_id", "left_semi").select(rows.columns))


def _update(out_path: str, limit_minutes: int):
    """Keep the rows of a micro-batch and replace the orders that it touches. Doing so twice gives the same table."""
    rows_path = f"{out_path}/rows"

    def write(batch: DataFrame, number: int) -> None:
        spark = batch.sparkSession
        batch.write.mode("append").parquet(f"{rows_path}/batch={number}")
        rows = spark.read.schema(_ROWS + ", batch long").parquet(rows_path)
        new, rows = rows.where(F.col("batch") == number).drop("batch"), rows.drop("batch")
        last = _latest(spark, f"{out_path}/table")
        newest = new.agg(F.max(clock_micros("placed_at"))).first()[0]
        newest = max(x for x in (newest, last and last[1], -1 << 62) if x is not None)
        if last:
            shared_dir(spark)
            touched = _touched(rows, new).checkpoint()
            rows = _of_orders(rows, touched)
        placed = rows.where("placed_at is not null").select("order_id", "order_status", "placed_at")
        table = known_orders(placed, _arrivals(rows)).where(_missed(limit_minutes))
        if last:
            table = table.unionByName(spark.read.parquet(last[0]).join(touched, "order_id", "left_anti"))
        run = new_run_id()
        table.write.parquet(run_path(f"{out_path}/table", run))
        record_run(spark, f"{out_path}/table", run, str(newest))

    return write


def read_undelivered(spark: SparkSession, out_path: str, limit_minutes: int = 60) -> DataFrame:
    """The running table's orders that are due: placed ``limit_minutes`` or more before the latest order."""
    last = _latest(spark, out_path)
    if last is None:
        return spark.createDataFrame([], "order_id string, order_status string, placed_at timestamp_ntz, delivered_at timestamp_ntz")
    due = clock_micros("placed_at") + limit_minutes * _MINUTE <= last[1]
    return spark.read.parquet(last[0]).where(due).select("order_id", "order_status", "placed_at", "delivered_at")


def undelivered_orders_stream(spark: SparkSession, orders_path: str, deliveries_path: str, times_path: str, out_path: str,
                              checkpoint_path: str, limit_minutes: int = 60, max_files_per_trigger: int | None = None) -> DataFrame:
    """Run the stream over all that has arrived and return the orders that are due
    and did not arrive in time. A later call with the same folders goes on from there."""
    reader = spark.readStream
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    placed = placed_orders(reader.schema(FOOD_ORDERS).parquet(orders_path))
    deliveries = reader.schema(DELIVERIES).parquet(deliveries_path).where("order_id is not null").select("delivery_id", "order_id")
    times = reader.schema(DELIVERY_TIMES).parquet(times_path).where("delivered_at is not null").select("delivery_id", "delivered_at")
    names = [column.split()[0] for column in _ROWS.split(", ")]
    rows = placed.unionByName(deliveries, allowMissingColumns=True).unionByName(times, allowMissingColumns=True).select(names)
    out_path = out_path.rstrip("/")
    rows.writeStream.foreachBatch(_update(out_path, limit_minutes)).option("checkpointLocation", f"{checkpoint_path}/rows") \
        .trigger(availableNow=True).start().awaitTermination()
    return read_undelivered(spark, f"{out_path}/table", limit_minutes)


# DuckDB SQL stating the report once every stored row has arrived.
UNDELIVERED_ORDERS_STREAM_SQL = """
WITH o AS (SELECT DISTINCT order_id, order_status, order_date + CAST(order_time AS TIME) AS placed_at FROM food_orders
           WHERE order_date IS NOT NULL AND regexp_full_match(order_time, '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]')),
a AS (SELECT order_id, min(delivered_at) AS delivered_at FROM deliveries JOIN delivery_times USING (delivery_id) GROUP BY order_id)
SELECT order_id, order_status, placed_at, delivered_at FROM o LEFT JOIN a USING (order_id)
WHERE placed_at + INTERVAL 60 MINUTE <= (SELECT max(placed_at) FROM o) AND order_status IS DISTINCT FROM 'Cancelled'
      AND (delivered_at IS NULL OR delivered_at > placed_at + INTERVAL 60 MINUTE)
"""
