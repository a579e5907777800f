"""Date parsing and date arithmetic."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Default as-of date for tenure and checks.
DEFAULT_AS_OF = dt.date(2019, 7, 1)

# Two-digit years from this value up are read as 19xx, lower ones as 20xx.
TWO_DIGIT_PIVOT = 70


def as_date(value) -> Column:
    """A date literal from a ``date``, an ISO string or a Column."""
    if isinstance(value, Column):
        return value
    if isinstance(value, str):
        value = dt.date.fromisoformat(value)
    return F.lit(value)


def parse_flexible_date(col: Column | str) -> Column:
    """Text in M/d/yyyy, yyyy-MM-dd or M/d/yy to a date.

    The layout is chosen from the text itself (a dash means ISO; otherwise
    the length of the last slash-separated piece tells four-digit from
    two-digit years), so each value is parsed once by Spark's strict date
    parser. Two-digit years at or above the pivot are 19xx, below it 20xx.
    Text that fits no layout, or names no real calendar day
    (``2/30/2011``), gives NULL.
    """
    t = F.trim(F.col(col) if isinstance(col, str) else col)
    year_piece = F.length(F.substring_index(t, "/", -1))
    short = F.try_to_date(t, "M/d/yy")
    pivoted = F.when(F.year(short) >= 2000 + TWO_DIGIT_PIVOT, F.add_months(short, -1200)).otherwise(short)
    return (F.when(t.contains("-"), F.try_to_date(t, "yyyy-MM-dd"))
            .when(t.contains("/") & (year_piece == 4), F.try_to_date(t, "M/d/yyyy"))
            .when(t.contains("/") & (year_piece == 2), pivoted))


def move_future_back(date_col: Column, as_of=DEFAULT_AS_OF) -> Column:
    """Dates after ``as_of`` move back one century (two-digit birth years)."""
    return F.when(date_col > as_date(as_of), F.add_months(date_col, -1200)).otherwise(date_col)


def days_between(start: Column | str, end: Column | str) -> Column:
    """Signed whole days from ``start`` to ``end``."""
    s = F.col(start) if isinstance(start, str) else start
    e = F.col(end) if isinstance(end, str) else end
    return F.datediff(e, s)


def tenure_years(hire: Column | str, termination: Column | str | None = None,
                 as_of=DEFAULT_AS_OF, basis: str = "service") -> Column:
    """Years of service.

    ``service``: (termination or as_of) - hire, over 365 days.
    ``exit``: termination - hire, over 365 (NULL while employed).
    ``calendar``: as_of - hire over 365.25 days, even for leavers.
    """
    h = F.col(hire) if isinstance(hire, str) else hire
    t = F.col(termination) if isinstance(termination, str) else termination
    end = as_date(as_of)
    if basis == "service":
        return F.datediff(F.coalesce(t, end), h) / F.lit(365.0)
    if basis == "exit":
        return F.datediff(t, h) / F.lit(365.0)
    if basis == "calendar":
        return F.datediff(end, h) / F.lit(365.25)
    raise ValueError(f"unknown tenure basis: {basis}")
