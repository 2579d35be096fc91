"""Rule-based labels: value segments, rating tiers, distance bands."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Value segment rules: (label, minimum order count, minimum spend), first match
# wins; a customer matching none is 'At Risk'.
SEGMENT_RULES = (("High Value", 10, 3000), ("Regular", 5, 1500), ("Occasional", 2, None))
SEGMENT_FALLBACK = "At Risk"

# Rating tiers: right-closed bins over these edges, with these labels.
RATING_TIER_EDGES = (0, 3.0, 3.7, 4.3, 5.0)
RATING_TIER_LABELS = ("Poor", "Average", "Good", "Excellent")


def value_segment(frequency: Column | str, monetary: Column | str) -> Column:
    """Segment a customer by order count and spend; NULL spend fails spend tests."""
    freq = F.col(frequency) if isinstance(frequency, str) else frequency
    money = F.col(monetary) if isinstance(monetary, str) else monetary
    expr = None
    for label, min_count, min_spend in SEGMENT_RULES:
        cond = freq >= F.lit(min_count)
        if min_spend is not None:
            cond = cond & (money >= F.lit(min_spend))
        cond = F.coalesce(cond, F.lit(False))
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(SEGMENT_FALLBACK))


def cut_right_closed(value: Column | str, edges: Sequence[float],
                     labels: Sequence[str]) -> Column:
    """Label ``value`` with bins (e0, e1], (e1, e2], ...; outside or NULL gives NULL.

    Edges are compared as exact decimals so 3.0 stays in the bin it closes.
    """
    if len(labels) != len(edges) - 1:
        raise ValueError("need one label per pair of consecutive edges")
    v = F.col(value) if isinstance(value, str) else value
    expr = None
    for lo, hi, label in zip(edges[:-1], edges[1:], labels):
        cond = ((v > F.lit(str(lo)).cast("decimal(20,6)"))
                & (v <= F.lit(str(hi)).cast("decimal(20,6)")))
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr


def cut_left_closed(value: Column | str, edges: Sequence[float],
                    labels: Sequence[str]) -> Column:
    """Label with bins [e0, e1), [e1, e2), ..., the last closed on both sides."""
    if len(labels) != len(edges) - 1:
        raise ValueError("need one label per pair of consecutive edges")
    v = F.col(value) if isinstance(value, str) else value
    expr = None
    last = len(labels) - 1
    for i, (lo, hi, label) in enumerate(zip(edges[:-1], edges[1:], labels)):
        lo_c = F.lit(str(lo)).cast("decimal(20,6)")
        hi_c = F.lit(str(hi)).cast("decimal(20,6)")
        cond = (v >= lo_c) & ((v <= hi_c) if i == last else (v < hi_c))
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr


# DuckDB SQL stating the right-closed rating tiers of the stored partner ratings.
CUT_BINS_SQL = """
SELECT partner_id, CAST(avg_rating AS DOUBLE) AS avg_rating,
       CASE WHEN avg_rating > 0 AND avg_rating <= 3.0 THEN 'Poor'
            WHEN avg_rating > 3.0 AND avg_rating <= 3.7 THEN 'Average'
            WHEN avg_rating > 3.7 AND avg_rating <= 4.3 THEN 'Good'
            WHEN avg_rating > 4.3 AND avg_rating <= 5.0 THEN 'Excellent' END AS tier
FROM delivery_partners
"""
