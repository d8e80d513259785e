"""Numeric column expressions and report formatting."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal integer with an optional sign.
INTEGER_TEXT = r"^[+-]?[0-9]+$"
# A decimal number: optional sign, digits, optional point and fraction.
DECIMAL_TEXT = r"^[+-]?[0-9]+(\.[0-9]+)?$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def int32_or_null(c: Column | str) -> Column:
    """The text as a 32-bit integer, or NULL when it is not one or overflows."""
    c = _col(c)
    return F.when(c.rlike(INTEGER_TEXT), c.try_cast("int"))


def double_or_null(c: Column | str) -> Column:
    """The text as a double when it is a plain decimal number, else NULL."""
    c = _col(c)
    return F.when(c.rlike(DECIMAL_TEXT), c.try_cast("double"))


def tenths_c_to_f(c: Column | str) -> Column:
    """Tenths of a degree Celsius to Fahrenheit: ``x * 0.1 * (9.0 / 5.0) + 32``.

    Evaluated left to right in double precision, as written.
    """
    return _col(c).cast("double") * F.lit(0.1) * (F.lit(9.0) / F.lit(5.0)) + F.lit(32.0)


def two_decimals(c: Column | str) -> Column:
    """A double printed with two decimals, rounding half to even on its exact
    binary value (so 0.125 prints 0.12 and 2.675 prints 2.67); a negative value
    that rounds to zero prints '-0.00'. No thousands separators."""
    return F.regexp_replace(F.format_number(_col(c), 2), ",", "")


def safe_ratio(num: Column | str, den: Column | str) -> Column:
    """num / den as a double, NULL when den is 0."""
    return F.try_divide(_col(num).cast("double"), _col(den).cast("double"))


def cast_columns(df, types: dict[str, str]):
    """Casts the named columns; text that does not parse becomes NULL."""
    return df.withColumns({c: F.col(c).try_cast(t) for c, t in types.items()})


def percent(c: Column | str, decimals: int = 2) -> Column:
    """A ratio printed as a percentage, e.g. 0.5643 -> '56.43%'."""
    return F.concat(two_decimals(_col(c) * 100) if decimals == 2
                    else F.format_number(_col(c) * 100, decimals), F.lit("%"))
