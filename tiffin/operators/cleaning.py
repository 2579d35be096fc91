"""De-duplication, median imputation and NULL filtering."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiffin.session import stored

# Metadata of a key column whose table holds no repeated rows.
_ONCE = "rows_kept_once"


def keep_once(df: DataFrame, key: str) -> DataFrame:
    """The distinct rows of a table whose rows sharing ``key`` are identical copies,
    stored for several analyses. The functions below know such a table by its
    key column and do not de-duplicate it again.

    Repeated keys are found from the key column alone, so only rows that are
    repeated are shuffled whole.
    """
    repeated = stored(df.groupBy(key).agg(F.count(F.lit(1)).alias("n")).where(F.col(key).isNotNull() & (F.col("n") > 1)).select(key))
    single = df.where(F.col(key).isNotNull()).join(repeated, key, "left_anti").select(df.columns)
    again = df.join(repeated, key, "left_semi").select(df.columns).unionAll(df.where(F.col(key).isNull()))
    return stored(single.unionAll(again.distinct()).withMetadata(key, {_ONCE: True}))


def _is_kept_once(df: DataFrame, key: str) -> bool:
    return _ONCE in df.schema[key].metadata


def deduplicate(df: DataFrame) -> DataFrame:
    """Keep one row of each group of rows identical in every column.

    NULL compares equal to NULL and text is compared byte for byte. Spark runs
    this as a partial (map-side) aggregate followed by one shuffle, so copies
    are collapsed before they cross the network.
    """
    return df if _is_kept_once(df, df.columns[0]) else df.distinct()


def distinct_by_key(df: DataFrame, key: str) -> DataFrame:
    """Distinct rows of a table whose rows sharing ``key`` are identical copies.

    Equivalent to :func:`deduplicate` under that promise, but shuffles on the
    single key column, which leaves the result hash-partitioned by ``key`` so
    a following join or aggregate on it needs no second exchange.
    """
    return df if _is_kept_once(df, key) else df.dropDuplicates([key])


def distinct_columns(df: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    """Distinct rows of ``df`` restricted to ``key`` and ``columns``.

    Rows sharing ``key`` are identical copies, so distinct (key, columns)
    tuples are exactly the needed columns of the distinct rows. Grouping on
    the columns themselves keeps the aggregate hash-based (keeping text
    columns beside a key would need a sort-based aggregate) and reads only the
    needed columns from Parquet.
    """
    rows = df.select(key, *[c for c in columns if c != key])
    return rows if _is_kept_once(df, key) else rows.distinct()


def distinct_orders_by_id(orders: DataFrame, columns: Sequence[str] = ()) -> DataFrame:
    """Distinct orders (order_id and ``columns``), hash-partitioned by order_id.

    Rows sharing an order_id are copies, so one row per order_id is kept. The
    aggregate is partial on the map side, so even an order copied into a third
    of all rows reaches the shuffle as one row per task, and its output is
    already partitioned by order_id for a join on it.
    """
    return distinct_by_key(orders.select("order_id", *[c for c in columns if c != "order_id"]), "order_id")


def distinct_deliveries_by_order(deliveries: DataFrame, columns: Sequence[str] = ()) -> DataFrame:
    """Distinct delivery rows with a non-null order_id (order_id, delivery_id
    and ``columns``; all columns when none are given).

    Copies are collapsed by a partial (map-side) aggregate before any shuffle,
    so a delivery copied into a large share of the rows cannot overload one
    task; a join on order_id then shuffles only distinct rows. Rows with a
    NULL order_id match no order and are dropped first.
    """
    cols = [c for c in columns if c not in ("order_id", "delivery_id")]
    if not columns:
        cols = [c for c in deliveries.columns if c not in ("order_id", "delivery_id")]
    rows = deliveries.filter(F.col("order_id").isNotNull()).select("order_id", "delivery_id", *cols)
    return rows if _is_kept_once(deliveries, "delivery_id") else rows.distinct()


def duplicate_count(df: DataFrame) -> DataFrame:
    """One row, ``duplicates``: rows beyond the first among identical rows."""
    return (df.groupBy(*df.columns).count()
            .agg(F.coalesce(F.sum(F.col("count") - 1), F.lit(0)).cast("bigint")
                 .alias("duplicates")))


def median_value(df: DataFrame, column: str) -> DataFrame:
    """One row, ``median``: the exact interpolated median of non-null values.

    Computed on doubles so an even count averages the two middle values
    (a half-tenth can appear). NULL when the column has no values.
    """
    return df.agg(F.median(F.col(column).cast("double")).alias("median"))


def impute_median(df: DataFrame, column: str, widen_to: str | None = None) -> DataFrame:
    """Fill NULLs in ``column`` with the exact median of its non-null values.

    The median is a one-row aggregate cross-joined (broadcast) onto the rows,
    so no global window pulls the table into one partition. ``widen_to`` lets
    the caller widen a decimal column so a median ending in .x5 fits.
    """
    target_type = widen_to or df.schema[column].dataType.simpleString()
    med = median_value(df, column).select(F.col("median").cast(target_type).alias("__median"))
    filled = F.coalesce(F.col(column).cast(target_type), F.col("__median")).alias(column)
    return (df.crossJoin(F.broadcast(med))
            .select(*[filled if c == column else F.col(c) for c in df.columns]))


def drop_nulls(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop rows with a NULL in any of ``columns``."""
    return df.dropna(subset=list(columns))


# DuckDB SQL stating the results of de-duplication and median imputation.
DEDUPLICATE_ROWS_SQL = "SELECT DISTINCT * FROM food_orders"

IMPUTE_MEDIAN_SQL = """
WITH d0 AS (SELECT DISTINCT * FROM deliveries),
med AS (SELECT median(CAST(delivery_time_minutes AS DOUBLE)) AS m FROM d0)
SELECT delivery_id, order_id, partner_id, distance_km,
       COALESCE(CAST(delivery_time_minutes AS DECIMAL(6,2)), CAST((SELECT m FROM med) AS DECIMAL(6,2)))
       AS delivery_time_minutes, delivery_rating, restaurant_rating
FROM d0
"""
