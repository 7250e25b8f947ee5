"""Sunday-start week labels.

Reports number weeks from Sunday: the week of a date is the week of the Sunday on
or before it, and week 1 of a year starts at its first Sunday (days before it
belong to the last week of the previous year).  Two labels are in use:

* ``calendar_week_label``: calendar year of the date, '-', two-digit week
  (``2024-01-01`` -> ``2024-53``; early January shares a label with late December).
* ``week_year_label``: year of that Sunday, 'W', two-digit week (``2024-01-01`` -> ``2023W53``).

Spark's ``weekofyear`` is ISO-8601 and ``date_format`` has no week pattern, so
the labels are composed from ``dayofweek`` and ``dayofyear``.  NULL stays NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def sunday_of(ts: Column) -> Column:
    """The Sunday on or before the date of ``ts``."""
    d = F.to_date(ts)
    return F.date_sub(d, F.dayofweek(d) - 1)


def sunday_week_number(ts: Column) -> Column:
    """Week number 1..53 of the Sunday week containing ``ts``."""
    return (F.floor((F.dayofyear(sunday_of(ts)) - 1) / 7) + 1).cast("int")


def _two_digits(n: Column) -> Column:
    return F.lpad(n.cast("string"), 2, "0")


def calendar_week_label(ts: Column) -> Column:
    """'YYYY-WW' with the calendar year of the date."""
    return F.concat(F.year(F.to_date(ts)).cast("string"), F.lit("-"), _two_digits(sunday_week_number(ts)))


def week_year_label(ts: Column) -> Column:
    """'YYYYWww' with the year of the week's Sunday."""
    return F.concat(F.year(sunday_of(ts)).cast("string"), F.lit("W"), _two_digits(sunday_week_number(ts)))


def report_week(ts: Column, style: str) -> Column:
    """Sunday-week label in one of the two report styles: 'calendar_year' ('2024-53') or 'week_year' ('2023W53')."""
    if style == "calendar_year":
        return calendar_week_label(ts)
    if style == "week_year":
        return week_year_label(ts)
    raise ValueError(f"unknown week style {style!r}")
