"""Append-only run folders: replace output without deleting anything.

Each run writes into a fresh folder named by a time-ordered run id and, only
after every write has succeeded, appends that id to the ``_runs`` log of the
output folder. Readers take the latest logged run, so a rerun replaces the
output atomically, a failed run leaves nothing visible, and no earlier file
is ever removed or overwritten.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

LOG = "_runs"


def new_run_id() -> str:
    """A unique id that sorts by creation time."""
    return f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def run_path(folder: str, run_id: str) -> str:
    return f"{folder.rstrip('/')}/runs/{run_id}"


def record_run(spark: SparkSession, folder: str, run_id: str, tag: str = "") -> None:
    """Mark ``run_id`` complete by appending it to the folder's run log."""
    spark.createDataFrame([(run_id, tag)], "run_id string, tag string") \
        .coalesce(1).write.mode("append").parquet(f"{folder.rstrip('/')}/{LOG}")


def run_log(spark: SparkSession, folder: str) -> DataFrame | None:
    try:
        return spark.read.parquet(f"{folder.rstrip('/')}/{LOG}")
    except AnalysisException:
        return None


def latest_run(spark: SparkSession, folder: str) -> str | None:
    """The latest completed run id under ``folder``, or None."""
    log = run_log(spark, folder)
    if log is None:
        return None
    return log.agg(F.max("run_id")).first()[0]
