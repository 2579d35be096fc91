"""Rounding, guarded division and exact means."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round_half_up(c: Column | str, places: int) -> Column:
    """Round half away from zero and return a double.

    Use on exact decimals (sums of decimal columns, or decimal quotients) so the
    rounding decision is made on the exact value, not on a binary double.
    """
    return F.round(_col(c), places).cast("double")


def round_half_even(c: Column | str, places: int) -> Column:
    """Round a double half to even on its scaled value: rint(x * 10^n) / 10^n."""
    scale = float(10 ** places)
    return F.rint(_col(c).cast("double") * F.lit(scale)) / F.lit(scale)


def exact_mean(total: Column | str, count: Column | str) -> Column:
    """Exact decimal quotient ``total / count``; NULL when count is 0 or NULL."""
    return F.try_divide(_col(total), _col(count).cast("decimal(20,0)"))


def double_mean(total: Column | str, count: Column | str) -> Column:
    """Unrounded mean as a double: double(total) / count, NULL at count 0."""
    return F.try_divide(_col(total).cast("double"), _col(count).cast("double"))


def rounded_mean(total: Column | str, count: Column | str, places: int) -> Column:
    """Mean of a decimal column rounded half away from zero, as a double."""
    return round_half_up(exact_mean(total, count), places)


def share_pct(part: Column | str, whole: Column | str) -> Column:
    """100 × part / whole as a double; NULL when whole is 0."""
    return F.try_divide(_col(part).cast("double") * F.lit(100.0), _col(whole).cast("double"))


# Indian money units used in report labels.
LAKH = 100_000
CRORE = 10_000_000


def money_label(c: Column | str, unit: str = "lakh", places: int = 1) -> Column:
    """Money as a label in lakhs ('14.2 L'), crores ('2.75 Cr') or thousands ('549.9 K')."""
    divisor, suffix = {"lakh": (LAKH, "L"), "crore": (CRORE, "Cr"), "thousand": (1000, "K")}[unit]
    value = _col(c).cast("double") / F.lit(float(divisor))
    return F.when(value.isNotNull(), F.concat(F.format_number(value, places), F.lit(f" {suffix}")))
