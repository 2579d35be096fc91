"""Report jobs that write many result tables in one run.

Each run writes its tables into a fresh run folder and only then records the
run as the latest, so a failing analysis never leaves a half-written table
behind the latest pointer, and a rerun replaces every table at once.
"""

from __future__ import annotations

import functools
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tiffin.sources.runs import latest_run, new_run_id, record_run, run_path


def write_run(spark: SparkSession, out_folder: str, outputs: dict[str, Callable[[], DataFrame]],
              name_column: str = "table_name") -> DataFrame:
    """Write each output to ``{out_folder}/runs/{run}/{name}``, then mark the run
    latest. Returns one row per output with its written row count."""
    run = new_run_id()
    base = run_path(out_folder, run)
    for name, build in outputs.items():
        build().write.mode("errorifexists").parquet(f"{base}/{name}")
    record_run(spark, out_folder, run)
    counts = [spark.read.parquet(f"{base}/{name}").agg(F.count("*").alias("row_count")).select(F.lit(name).alias(name_column), "row_count")
              for name in outputs]
    return functools.reduce(DataFrame.unionByName, counts)


def read_latest(spark: SparkSession, out_folder: str, name: str) -> DataFrame:
    """Read output ``name`` of the latest completed run under ``out_folder``."""
    run = latest_run(spark, out_folder)
    if run is None:
        raise FileNotFoundError(f"no completed run under {out_folder}")
    return spark.read.parquet(f"{run_path(out_folder, run)}/{name}")


def row_count_sql(queries: dict[str, str], name_column: str) -> str:
    """DuckDB SQL listing the row count of each named query."""
    return "\nUNION ALL\n".join(
        f"SELECT '{name}' AS {name_column}, (SELECT count(*) FROM ({sql})) AS row_count"
        for name, sql in queries.items())
