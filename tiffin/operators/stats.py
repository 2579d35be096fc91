"""Least-squares trend lines, equal-width histograms and exact medians.

The regression keeps its sufficient statistics (n, Σx, Σy, Σxy, Σx²) as exact
decimal sums, so partial aggregates merged in any order give the same slope
and intercept; only the final quotient is taken in double precision.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType
from pyspark.sql.window import Window


def _as_decimal(c: str, df: DataFrame):
    dtype = df.schema[c].dataType.simpleString()
    return F.col(c) if dtype.startswith("decimal") else F.col(c).cast("decimal(38,10)")


def regression_sums(df: DataFrame, x: str, y: str) -> DataFrame:
    """One row of exact sums over rows where both x and y are non-null."""
    pts = df.filter(F.col(x).isNotNull() & F.col(y).isNotNull())
    xd, yd = _as_decimal(x, pts), _as_decimal(y, pts)
    return pts.agg(F.count(F.lit(1)).alias("n"), F.sum(xd).alias("sx"), F.sum(yd).alias("sy"),
                   F.sum(xd * yd).alias("sxy"), F.sum(xd * xd).alias("sxx"),
                   F.min(x).alias("x_min"), F.max(x).alias("x_max"))


def linear_trend(df: DataFrame, x: str, y: str) -> DataFrame:
    """One row: n_points, slope, intercept, x_min, x_max of y = slope·x + intercept.

    Slope and intercept are NULL when fewer than two distinct x values exist.
    """
    s = regression_sums(df, x, y)
    n = F.col("n").cast("decimal(20,0)")
    den = n * F.col("sxx") - F.col("sx") * F.col("sx")
    slope_num = n * F.col("sxy") - F.col("sx") * F.col("sy")
    icpt_num = F.col("sy") * F.col("sxx") - F.col("sx") * F.col("sxy")
    ok = den != 0
    return s.select(
        F.col("n").alias("n_points"),
        F.when(ok, slope_num.cast("double") / den.cast("double")).alias("slope"),
        F.when(ok, icpt_num.cast("double") / den.cast("double")).alias("intercept"),
        F.col("x_min").cast("double").alias("x_min"),
        F.col("x_max").cast("double").alias("x_max"))


def bin_index(value: str, lo: str, hi: str, bins: int, exact: bool = True):
    """Equal-width bin 0 … bins-1 of column ``value`` over [lo, hi], the last bin closed.

    For whole numbers and decimals this is the integral division
    ((v - lo) · bins) div (hi - lo), so a value on an edge always falls in the bin
    that starts there. Floating-point values (``exact`` false) are divided and
    rounded down.
    """
    scaled = f"({value} - {lo}) * {int(bins)}"
    idx = F.expr(f"({scaled}) div ({hi} - {lo})" if exact else f"floor(({scaled}) / ({hi} - {lo}))").cast("int")
    return F.least(idx, F.lit(bins - 1))


def histogram(df: DataFrame, column: str, bins: int = 10, extra_aggs=()) -> DataFrame:
    """Equal-width histogram of the non-null values of ``column``, empty bins kept.

    Bin i holds lo + i·w ≤ v < lo + (i+1)·w with w = (hi - lo) / bins; the last
    bin also holds hi. When every value is equal the range is widened by 0.5
    on each side. The data is read twice: one aggregate finds lo and hi (and
    any ``extra_aggs``, which are repeated on every output row), then a
    partial aggregate counts rows per bin. No rows when there are no values. NaN is
    not a value.
    """
    exact = not isinstance(df.schema[column].dataType, (DoubleType, FloatType))
    vals = df.select(F.col(column).alias("v")).filter(F.col("v").isNotNull())
    if not exact:
        vals = vals.filter(~F.isnan("v"))
    extra = [e for e in extra_aggs]
    rng = vals.agg(F.min("v").alias("mn"), F.max("v").alias("mx"), *extra) \
        .filter(F.col("mn").isNotNull())
    extra_names = [c for c in rng.columns if c not in ("mn", "mx")]
    half = F.lit("0.5").cast("decimal(2,1)")
    rng = rng.select(
        F.when(F.col("mn") == F.col("mx"), F.col("mn") - half).otherwise(F.col("mn")).alias("lo"),
        F.when(F.col("mn") == F.col("mx"), F.col("mx") + half).otherwise(F.col("mx")).alias("hi"),
        *extra_names)
    binned = vals.crossJoin(F.broadcast(rng.select("lo", "hi"))).select(
        bin_index("v", "lo", "hi", bins, exact).alias("bin"))
    counts = binned.groupBy("bin").agg(F.count(F.lit(1)).alias("count"))
    spine = df.sparkSession.range(bins).select(F.col("id").cast("int").alias("bin"))
    width = (F.col("hi").cast("double") - F.col("lo").cast("double")) / F.lit(float(bins))
    edges = spine.crossJoin(F.broadcast(rng)).select(
        "bin",
        (F.col("lo").cast("double") + F.col("bin") * width).alias("bin_start"),
        (F.col("lo").cast("double") + (F.col("bin") + 1) * width).alias("bin_end"),
        *extra_names)
    return (edges.join(counts, "bin", "left")
            .select("bin", "bin_start", "bin_end",
                    F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count"), *extra_names)
            .orderBy("bin"))


def trend_points(fit: DataFrame, points: int = 100) -> DataFrame:
    """Evaluate a fitted line at ``points`` even steps from x_min to x_max.

    ``fit`` is the one-row output of :func:`linear_trend`; no rows when the
    slope is NULL.
    """
    steps = fit.sparkSession.range(points).select(F.col("id").cast("int").alias("point"))
    f = fit.filter(F.col("slope").isNotNull())
    step = (F.col("x_max") - F.col("x_min")) / F.lit(float(points - 1))
    x = F.col("x_min") + F.col("point") * step
    return (steps.crossJoin(F.broadcast(f))
            .select("point", x.alias("distance_km"),
                    (F.col("slope") * x + F.col("intercept")).alias("fitted_minutes"),
                    "slope", "intercept")
            .orderBy("point"))


def share_of_total(df: DataFrame, column: str, name: str = "pct") -> DataFrame:
    """Add ``name`` = 100 × column / total of column (unrounded double).

    Meant for grouped results with few rows (segments, cuisines, payment
    methods): the total is a window over those rows, so the grouped input is
    planned once instead of again for a separate total branch.
    """
    total = F.sum(column).over(Window.partitionBy())
    return df.withColumn(name, F.try_divide(F.col(column).cast("double") * 100.0, total.cast("double")))


# DuckDB SQL stating the regression and histogram of raw delivery distances.
LINEAR_TREND_SQL = """
WITH pts AS (SELECT distance_km AS x, delivery_time_minutes AS y FROM deliveries
             WHERE distance_km IS NOT NULL AND delivery_time_minutes IS NOT NULL),
s AS (SELECT CAST(count(*) AS HUGEINT) AS n, CAST(sum(x) * 100 AS HUGEINT) AS sx, CAST(sum(y) * 10 AS HUGEINT) AS sy,
             CAST(sum(x * y) * 1000 AS HUGEINT) AS sxy, CAST(sum(x * x) * 10000 AS HUGEINT) AS sxx,
             CAST(min(x) AS DOUBLE) AS x_min, CAST(max(x) AS DOUBLE) AS x_max FROM pts)
SELECT CAST(n AS BIGINT) AS n_points,
       CASE WHEN n * sxx - sx * sx <> 0 THEN CAST(n * sxy - sx * sy AS DOUBLE) / CAST(n * sxx - sx * sx AS DOUBLE) * 10 END
       AS slope,
       CASE WHEN n * sxx - sx * sx <> 0 THEN CAST(sy * sxx - sx * sxy AS DOUBLE) / CAST(n * sxx - sx * sx AS DOUBLE) / 10 END
       AS intercept,
       x_min, x_max
FROM s
"""

HISTOGRAM_SQL = """
WITH v AS (SELECT distance_km AS v FROM deliveries WHERE distance_km IS NOT NULL),
r0 AS (SELECT min(v) AS mn, max(v) AS mx, count(*) AS n FROM v),
r AS (SELECT CASE WHEN mn = mx THEN mn - 0.5 ELSE mn END AS lo, CASE WHEN mn = mx THEN mx + 0.5 ELSE mx END AS hi
      FROM r0 WHERE n > 0),
b AS (SELECT least(CAST(CAST((v.v - r.lo) * 100 AS BIGINT) * 10 // CAST((r.hi - r.lo) * 100 AS BIGINT) AS INTEGER), 9)
             AS bin FROM v, r),
c AS (SELECT bin, count(*) AS cnt FROM b GROUP BY bin)
SELECT CAST(s.i AS INTEGER) AS bin,
       CAST(r.lo AS DOUBLE) + s.i * ((CAST(r.hi AS DOUBLE) - CAST(r.lo AS DOUBLE)) / 10.0) AS bin_start,
       CAST(r.lo AS DOUBLE) + (s.i + 1) * ((CAST(r.hi AS DOUBLE) - CAST(r.lo AS DOUBLE)) / 10.0) AS bin_end,
       COALESCE(c.cnt, 0) AS count
FROM range(10) s(i) CROSS JOIN r LEFT JOIN c ON c.bin = s.i ORDER BY bin
"""
