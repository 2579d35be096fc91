"""Order-time and calendar features.

``order_time`` is stored as text meant as ``HH:mm:ss``. Only an exact match
with hour 00-23 and minute and second 00-59 yields an hour; anything else
(``24:10:00``, ``7:05:3``, ``noon``, empty) gives NULL rather than an error.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Strict HH:mm:ss with hour 00-23, minute and second 00-59.
TIME_PATTERN = r"^([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\z"

# Full English weekday names, Monday first.
WEEKDAYS_MONDAY_FIRST = ("Monday", "Tuesday", "Wednesday", "Thursday", "Friday",
                         "Saturday", "Sunday")


def order_hour(time_col: str = "order_time") -> Column:
    """Hour 0-23 of a strictly formatted time string, else NULL."""
    t = F.col(time_col)
    return F.when(t.rlike(TIME_PATTERN), F.substring(t, 1, 2).cast("int"))


def month_key(date_col: str = "order_date") -> Column:
    """'yyyy-MM' of a date."""
    return F.date_format(F.col(date_col), "yyyy-MM")


def weekday_name(date_col: str = "order_date") -> Column:
    """Full English weekday name ('Monday' ... 'Sunday')."""
    return F.date_format(F.col(date_col), "EEEE")


def weekday_index(date_col: str = "order_date") -> Column:
    """0 for Monday through 6 for Sunday."""
    return F.weekday(F.col(date_col))


def sunday_first_index(date_col: str = "order_date") -> Column:
    """1 for Sunday through 7 for Saturday."""
    return F.dayofweek(F.col(date_col))


def clock_micros(time_col: str) -> Column:
    """Microseconds from 1970 to a clock time without a zone, whatever the session's zone."""
    t = F.col(time_col)
    minutes = F.unix_date(t.cast("date")).cast("long") * 1440 + F.hour(t) * 60 + F.minute(t)
    return minutes * 60_000_000 + (F.extract(F.lit("SECOND"), t) * 1_000_000).cast("long")
