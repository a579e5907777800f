"""Display text for money, percentages and years; applied last, on request."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def dollars(col: Column | str) -> Column:
    """'$62,506': rounded half up to whole dollars with thousands separators."""
    c = F.round(_c(col).cast("decimal(20,2)"), 0)
    text = F.format_number(F.abs(c), 0)
    return F.when(c.isNotNull(),
                  F.concat(F.when(c < 0, F.lit("-$")).otherwise(F.lit("$")), text))


def one_decimal(col: Column | str) -> Column:
    """Exactly one decimal place, no separators: '3.0'; NULL stays NULL."""
    c = _c(col)
    return F.when(c.isNotNull(), F.format_string("%.1f", c))


def percent_text(col: Column | str) -> Column:
    """One decimal and a percent sign: '34.2%'; NULL stays NULL."""
    c = _c(col)
    return F.when(c.isNotNull(), F.format_string("%.1f%%", c))
