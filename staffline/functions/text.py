"""Text cleaning expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading or trailing white space of any kind: spaces, tabs, line breaks.
_OUTER_WHITESPACE = r"^\s+|\s+$"


def strip_spaces(col: Column | str) -> Column:
    """Remove leading and trailing space characters only; tabs stay."""
    return F.trim(F.col(col) if isinstance(col, str) else col)


def strip_whitespace(col: Column | str) -> Column:
    """Remove leading and trailing white space of every kind, tabs included."""
    c = F.col(col) if isinstance(col, str) else col
    return F.regexp_replace(c, _OUTER_WHITESPACE, "")


def blank_to_null(col: Column | str) -> Column:
    """Empty text becomes NULL; anything else is kept exactly as read."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(c == "", F.lit(None).cast("string")).otherwise(c)


def flip_name(col: Column | str) -> Column:
    """``Last, First`` to ``<second piece> <first piece>``, untrimmed.

    Pieces after the second are dropped and a value without a comma gives
    NULL, so ``"Doe, Jo, Jr"`` becomes ``" Jo Doe"`` and ``"Doe"`` NULL.
    """
    c = F.col(col) if isinstance(col, str) else col
    parts = F.split(c, ",", -1)
    return F.when(F.size(parts) >= 2,
                  F.concat(F.get(parts, 1), F.lit(" "), F.get(parts, 0)))


def fold_case(col: Column | str) -> Column:
    """Lower-case text for case-insensitive comparison."""
    c = F.col(col) if isinstance(col, str) else col
    return F.lower(c)
