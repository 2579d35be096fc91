"""Min-max scaling and weighted scores."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tiffin.functions.numeric import round_half_even


def min_max_scale(df: DataFrame, columns: Sequence[str], invert: Sequence[str] = (),
                  suffix: str = "_n") -> DataFrame:
    """Add ``<col><suffix>`` = (x - min) / (max - min) for each column.

    The bounds come from one aggregate over the non-null values, broadcast to
    every row. A constant column scales to 0 (inverted: 1); NULL stays NULL.
    Differences are taken in the column's own type (exact for decimals) and
    divided as doubles.
    """
    bounds = df.agg(*[F.min(c).alias(f"__lo_{c}") for c in columns],
                    *[F.max(c).alias(f"__hi_{c}") for c in columns])
    joined = df.crossJoin(F.broadcast(bounds))
    out = [F.col(c) for c in df.columns]
    for c in columns:
        lo, hi = F.col(f"__lo_{c}"), F.col(f"__hi_{c}")
        span = (hi - lo).cast("double")
        scaled = F.when(F.col(c).isNull(), F.lit(None).cast("double")) \
            .when(span == 0, F.lit(0.0)) \
            .otherwise((F.col(c) - lo).cast("double") / span)
        if c in invert:
            scaled = F.lit(1.0) - scaled
        out.append(scaled.alias(f"{c}{suffix}"))
    return joined.select(*out)


def weighted_score(weights: Mapping[str, float], places: int | None = 4) -> Column:
    """Sum of weight × column, in the given order, rounded half to even.

    NULL when any part is NULL. Rounding happens before any ranking so that
    ties at the rounded value are broken by the caller's tie-break.
    """
    expr = None
    for col, w in weights.items():
        term = F.lit(float(w)) * F.col(col)
        expr = term if expr is None else expr + term
    return round_half_even(expr, places) if places is not None else expr


# DuckDB SQL stating min-max scaled restaurant rating and inverted prep time.
MIN_MAX_SCALE_SQL = """
WITH b AS (SELECT min(rating) AS r0, max(rating) AS r1, min(avg_prep_time_minutes) AS p0,
                  max(avg_prep_time_minutes) AS p1 FROM restaurants)
SELECT restaurant_id,
       CASE WHEN rating IS NULL THEN NULL WHEN r1 = r0 THEN 0.0
            ELSE CAST(rating - r0 AS DOUBLE) / CAST(r1 - r0 AS DOUBLE) END AS rating_n,
       1.0 - CASE WHEN avg_prep_time_minutes IS NULL THEN NULL WHEN p1 = p0 THEN 0.0
                  ELSE CAST(avg_prep_time_minutes - p0 AS DOUBLE) / CAST(p1 - p0 AS DOUBLE) END AS prep_n
FROM restaurants, b
"""
