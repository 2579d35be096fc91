"""Register the marketplace tables under one catalog namespace."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tiffin.sources.tables import CORE_TABLES

# Marks the tables that register_tables defined and may point elsewhere.
OWN_PROPERTY = "tiffin.registered"


def _quote(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def register_tables(spark: SparkSession, folder: str, namespace: str,
                    namespace_location: str | None = None) -> list[str]:
    """Create ``namespace`` if missing and define the five tables in it.

    Each table is an external Parquet table over ``{folder}/{table}.parquet``,
    so nothing is copied. Rerunning points tables that this function registered
    at the new folder. If any table of these names has another origin, nothing
    is changed and a ValueError names it. Returns the qualified table names.
    """
    ns = _quote(namespace)
    loc = f" LOCATION '{namespace_location}'" if namespace_location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {ns}{loc}")
    names = []
    existing = {t for t in CORE_TABLES if spark.catalog.tableExists(f"{ns}.{_quote(t)}")}
    for table in sorted(existing):
        properties = {r["key"] for r in spark.sql(f"SHOW TBLPROPERTIES {ns}.{_quote(table)}").collect()}
        if OWN_PROPERTY not in properties:
            raise ValueError(f"table {namespace}.{table} exists and was not registered here; it is left as it is")
    for table in CORE_TABLES:
        qualified = f"{ns}.{_quote(table)}"
        if table in existing:  # an external table of our own: only its catalog entry goes
            spark.sql(f"DROP TABLE {qualified}")
        spark.sql(f"CREATE TABLE {qualified} USING parquet TBLPROPERTIES ('{OWN_PROPERTY}' = 'true') "
                  f"LOCATION '{folder.rstrip('/')}/{table}.parquet'")
        names.append(f"{namespace}.{table}")
    return names


def scan_registered(spark: SparkSession, namespace: str) -> DataFrame:
    """Row count of each registered table, read back by its qualified name."""
    parts = [spark.table(f"{_quote(namespace)}.{_quote(t)}").agg(F.count(F.lit(1)).alias("row_count"))
             .select(F.lit(t).alias("table_name"), "row_count") for t in CORE_TABLES]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# DuckDB SQL stating the row counts read back by name.
REGISTER_TABLES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, count(*) AS row_count FROM {t}" for t in CORE_TABLES)
