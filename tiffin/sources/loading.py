"""Keyed load of the marketplace tables: de-duplicate, check keys, write parents first."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tiffin.sources.runs import new_run_id, record_run, run_path
from tiffin.sources.tables import CORE_TABLES, FOREIGN_KEYS, PRIMARY_KEYS


def load_summary(spark: SparkSession, tables: dict[str, DataFrame], out_folder: str) -> DataFrame:
    """Write each table's distinct rows into a new run folder under
    ``out_folder`` (parents first; the run is logged as latest once all five
    are written, which replaces earlier output without deleting it) and
    report what the load found.

    One row per table: rows_read, rows_written (distinct rows, counted from the
    written files), duplicate_rows, key_violations (distinct rows whose key is
    NULL or shared with another distinct row) and orphan_rows (distinct rows
    with a non-null foreign key naming no parent row; each row counted once).
    """
    run = new_run_id()
    for name in CORE_TABLES:
        tables[name].distinct().write.mode("errorifexists").parquet(f"{run_path(out_folder, run)}/{name}")
    record_run(spark, out_folder, run)
    parts = []
    for name in CORE_TABLES:
        df = tables[name]
        key = PRIMARY_KEYS[name]
        written = spark.read.parquet(f"{run_path(out_folder, run)}/{name}")
        key_n = written.groupBy(key).agg(F.count(F.lit(1)).alias("n"))
        key_viol = key_n.agg(F.coalesce(F.sum(F.when(F.col(key).isNull() | (F.col("n") > 1), F.col("n"))),
                                        F.lit(0)).cast("bigint").alias("key_violations"))
        orphan = F.lit(False)
        checked = written
        for i, (child, col, parent, pcol) in enumerate(FOREIGN_KEYS):
            if child != name:
                continue
            keys = tables[parent].select(F.col(pcol).alias(f"__p{i}")).distinct() \
                .withColumn(f"__hit{i}", F.lit(True))
            checked = checked.join(keys, checked[col] == keys[f"__p{i}"], "left")
            orphan = orphan | (F.col(col).isNotNull() & F.col(f"__hit{i}").isNull())
        orphans = checked.agg(F.count_if(orphan).alias("orphan_rows"))
        counts = df.agg(F.count(F.lit(1)).alias("rows_read")).crossJoin(
            written.agg(F.count(F.lit(1)).alias("rows_written")))
        parts.append(counts.crossJoin(key_viol).crossJoin(orphans).select(
            F.lit(name).alias("table_name"), "rows_read", "rows_written",
            (F.col("rows_read") - F.col("rows_written")).alias("duplicate_rows"),
            "key_violations", "orphan_rows"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# DuckDB SQL stating what the keyed load reports.
LOAD_MARKETPLACE_TABLES_SQL = """
WITH c AS (SELECT DISTINCT * FROM customers), r AS (SELECT DISTINCT * FROM restaurants),
p AS (SELECT DISTINCT * FROM delivery_partners), o AS (SELECT DISTINCT * FROM food_orders),
d AS (SELECT DISTINCT * FROM deliveries)
SELECT 'customers' AS table_name, (SELECT count(*) FROM customers) AS rows_read, (SELECT count(*) FROM c) AS rows_written,
       (SELECT count(*) FROM customers) - (SELECT count(*) FROM c) AS duplicate_rows,
       (SELECT count(*) FROM (SELECT customer_id, count(*) OVER (PARTITION BY customer_id) AS n FROM c)
        WHERE customer_id IS NULL OR n > 1) AS key_violations, CAST(0 AS BIGINT) AS orphan_rows
UNION ALL
SELECT 'restaurants', (SELECT count(*) FROM restaurants), (SELECT count(*) FROM r),
       (SELECT count(*) FROM restaurants) - (SELECT count(*) FROM r),
       (SELECT count(*) FROM (SELECT restaurant_id, count(*) OVER (PARTITION BY restaurant_id) AS n FROM r)
        WHERE restaurant_id IS NULL OR n > 1), 0
UNION ALL
SELECT 'delivery_partners', (SELECT count(*) FROM delivery_partners), (SELECT count(*) FROM p),
       (SELECT count(*) FROM delivery_partners) - (SELECT count(*) FROM p),
       (SELECT count(*) FROM (SELECT partner_id, count(*) OVER (PARTITION BY partner_id) AS n FROM p)
        WHERE partner_id IS NULL OR n > 1), 0
UNION ALL
SELECT 'food_orders', (SELECT count(*) FROM food_orders), (SELECT count(*) FROM o),
       (SELECT count(*) FROM food_orders) - (SELECT count(*) FROM o),
       (SELECT count(*) FROM (SELECT order_id, count(*) OVER (PARTITION BY order_id) AS n FROM o)
        WHERE order_id IS NULL OR n > 1),
       (SELECT count(*) FROM o WHERE (customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM customers))
                                  OR (restaurant_id IS NOT NULL AND restaurant_id NOT IN (SELECT restaurant_id FROM restaurants)))
UNION ALL
SELECT 'deliveries', (SELECT count(*) FROM deliveries), (SELECT count(*) FROM d),
       (SELECT count(*) FROM deliveries) - (SELECT count(*) FROM d),
       (SELECT count(*) FROM (SELECT delivery_id, count(*) OVER (PARTITION BY delivery_id) AS n FROM d)
        WHERE delivery_id IS NULL OR n > 1),
       (SELECT count(*) FROM d WHERE (order_id IS NOT NULL AND order_id NOT IN (SELECT order_id FROM food_orders))
                                  OR (partner_id IS NOT NULL AND partner_id NOT IN (SELECT partner_id FROM delivery_partners)))
"""
