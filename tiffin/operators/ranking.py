"""Global row numbers and ranks that scale past one task.

A window with ``orderBy`` but no ``partitionBy`` moves every row to a single
partition. Here the rows are range-partitioned and sorted by Spark instead, and
the sorted partitions are written to the checkpoint folder, which fixes their
order for re-reads. A row's number is its partition's offset plus its position
inside the partition, so only one row per partition passes through a global
window.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tiffin.session import shared_dir

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the row position in the low 33 bits


def add_row_number(df: DataFrame, order: Sequence[Column], name: str = "row_number") -> DataFrame:
    """Add ``name`` = 1 ... N in the global order ``order``.

    The order should be total (end it with a unique key) for a repeatable result.
    """
    shared_dir(df.sparkSession)
    placed = df.orderBy(*order).checkpoint().withColumn("__mid", F.monotonically_increasing_id()) \
        .withColumn("__pid", F.shiftright("__mid", _LOCAL_BITS))
    sizes = placed.groupBy("__pid").agg(F.count("*").alias("__n"))
    offsets = sizes.select("__pid", (F.sum("__n").over(Window.orderBy("__pid")) - F.col("__n")).alias("__offset"))
    place = F.col("__mid").bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1))
    return placed.join(F.broadcast(offsets), "__pid").select(*df.columns, (F.col("__offset") + place + 1).alias(name))


def add_rank(df: DataFrame, value: str, tiebreak: Sequence[str], descending: bool = True, name: str = "rank") -> DataFrame:
    """Add ``name`` = 1 + the number of rows with a strictly better ``value``.

    Ties share a rank and leave gaps; NULL values rank after all others. The
    rank of a value is the row number of its first row, found with a grouped
    minimum (partial aggregation absorbs a hot value) joined back null-safely.
    """
    by_value = F.col(value).desc_nulls_last() if descending else F.col(value).asc_nulls_last()
    numbered = add_row_number(df, [by_value, *(F.col(c).asc_nulls_last() for c in tiebreak)], "__rn")
    firsts = numbered.groupBy(F.col(value).alias("__v")).agg(F.min("__rn").alias("__first"))
    return (numbered.join(firsts, numbered[value].eqNullSafe(firsts["__v"]))
            .select(*[numbered[c] for c in df.columns], F.col("__first").cast("int").alias(name)))
