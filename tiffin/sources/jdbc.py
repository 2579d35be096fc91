"""Load the marketplace tables into a relational database and read them back.

The database must be reachable from every executor (a real database server
on a cluster). Tables are written parents first, so a database that enforces
the declared foreign keys accepts every row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tiffin.sources.csv_io import multiset_mismatches
from tiffin.sources.tables import CORE_TABLES, SCHEMAS


def _column_types(table: str) -> str:
    return ", ".join(f"{f.name} {f.dataType.simpleString().upper().replace('STRING', 'VARCHAR(32000)')}"
                     for f in SCHEMAS[table].fields)


def write_jdbc(tables: dict[str, DataFrame], url: str, properties: dict[str, str] | None = None,
               batch_size: int = 10_000) -> None:
    """Write each table's distinct rows, parents first, replacing earlier rows."""
    for name in CORE_TABLES:
        (tables[name].distinct().write.mode("overwrite")
         .option("createTableColumnTypes", _column_types(name))
         .option("batchsize", str(batch_size))
         .jdbc(url, name, properties=properties or {}))


def read_jdbc(spark: SparkSession, url: str, table: str,
              properties: dict[str, str] | None = None) -> DataFrame:
    """Read a table back and give it the declared types."""
    from tiffin.sources.tables import conform
    return conform(spark.read.jdbc(url, table, properties=properties or {}), table)


def database_roundtrip(spark: SparkSession, tables: dict[str, DataFrame], url: str,
                       properties: dict[str, str] | None = None) -> DataFrame:
    """Load then read back every table; one row per table with rows_loaded,
    rows_read_back and mismatched_rows."""
    write_jdbc(tables, url, properties)
    parts = []
    for name in CORE_TABLES:
        loaded = tables[name].distinct()
        back = read_jdbc(spark, url, name, properties)
        parts.append(loaded.agg(F.count(F.lit(1)).alias("rows_loaded"))
                     .crossJoin(back.agg(F.count(F.lit(1)).alias("rows_read_back")))
                     .crossJoin(multiset_mismatches(loaded, back))
                     .select(F.lit(name).alias("table_name"), "rows_loaded", "rows_read_back",
                             "mismatched_rows"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
