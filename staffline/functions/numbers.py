"""Number parsing, exact rounding and money arithmetic."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Whole numbers, optionally written with a zero fraction such as "39.0".
_INTEGER_TEXT = r"^[+-]?[0-9]+(\.0+)?$"
# Money: digits with at most two decimals.
_MONEY_TEXT = r"^[+-]?[0-9]+(\.[0-9]{1,2})?$"
# Plain decimal numbers, optionally in exponent form.
_NUMBER_TEXT = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def parse_integer(col: Column | str, type_name: str = "bigint") -> Column:
    """Integer text, or decimal text with a zero fraction, to an integer.

    Text of any other shape, or out of range for ``type_name``, gives NULL.
    """
    c = F.trim(_c(col))
    # Plain digits cast directly; only text with a decimal point needs the
    # pattern check before its zero fraction is dropped.
    whole = F.regexp_replace(c, r"\.0+$", "")
    return (F.when(~c.contains("."), c.try_cast(type_name))
            .when(c.rlike(_INTEGER_TEXT), whole.try_cast(type_name)))


def parse_money(col: Column | str, precision: int = 10, scale: int = 2) -> Column:
    """Money text with at most ``scale`` decimals to ``decimal(precision, scale)``."""
    c = F.trim(_c(col))
    return F.when(c.rlike(_MONEY_TEXT), c.try_cast(f"decimal({precision},{scale})"))


def parse_double(col: Column | str) -> Column:
    """Number text to a double; other text gives NULL."""
    c = F.trim(_c(col))
    return F.when(c.rlike(_NUMBER_TEXT), c.try_cast("double"))


def nan_to_null(col: Column | str) -> Column:
    """Treat a floating NaN as a missing value."""
    c = _c(col)
    return F.when(~F.isnan(c), c)


def pct_half_up(numerator: Column, denominator: Column, places: int = 1) -> Column:
    """100 * numerator / denominator for whole counts, rounded half up exactly.

    Integer arithmetic avoids the binary-fraction ties that rounding a double
    can get wrong. NULL when the denominator is 0 or NULL; counts are >= 0.
    """
    scale = 10 ** places
    num = numerator.cast("bigint") * F.lit(200 * scale) + denominator.cast("bigint")
    den = denominator.cast("bigint") * F.lit(2)
    whole = (num - F.pmod(num, den)) / den
    return F.when(denominator > 0, whole / F.lit(float(scale)))


def pct(numerator: Column, denominator: Column) -> Column:
    """Unrounded 100 * numerator / denominator; NULL when dividing by zero."""
    return F.try_divide(numerator.cast("double") * F.lit(100.0), denominator.cast("double"))


def round_money(col: Column, places: int = 2, precision: int = 14) -> Column:
    """Round a decimal half up and fix its type to ``decimal(precision, places)``."""
    return F.round(col, places).cast(f"decimal({precision},{places})")


def rate_per_day(salary: Column, workdays: int = 260) -> Column:
    """Exact decimal daily rate of an annual salary."""
    return salary / F.lit(workdays).cast("decimal(10,0)")


def mean_half_up(col: Column | str, places: int, input_scale: int = 0) -> Column:
    """Exact mean of a decimal column, rounded half up once to ``places``.

    Spark's own decimal average is already rounded a few places further on, and
    rounding that again can lift a mean just below a tie. Here the exact sum is
    divided by the count in whole numbers. Values have at most ``input_scale``
    decimals; halves round away from zero.
    """
    value = _c(col).cast(f"decimal({18 + input_scale},{input_scale})")
    whole = "decimal(38,0)"
    total = (F.sum(value) * F.lit(10 ** input_scale)).cast("decimal(28,0)")
    count = (F.count(value) * F.lit(10 ** input_scale)).cast("decimal(28,0)")
    twice = (F.abs(total) * F.lit(2 * 10 ** places).cast("decimal(9,0)") + count).cast(whole)
    double = (count * F.lit(2).cast("decimal(1,0)")).cast(whole)
    steps = F.try_divide(twice - F.pmod(twice, double), double).cast("decimal(28,0)")
    return (F.signum(total).cast("decimal(1,0)") * steps / F.lit(10 ** places).cast("decimal(9,0)")).cast(f"decimal(28,{places})")


def avg_half_up(col: Column | str, places: int, input_scale: int = 0) -> Column:
    """``mean_half_up`` as a double."""
    return mean_half_up(col, places, input_scale).cast("double")


def ratio_half_up(numerator: Column, denominator: Column, places: int) -> Column:
    """numerator / denominator of whole numbers as an exact decimal, rounded
    half up to ``places``; NULL when the denominator is 0 or NULL."""
    num = numerator.cast("decimal(20,0)")
    den = denominator.cast("decimal(20,0)")
    return F.round(F.try_divide(num, den), places).cast("double")
