"""Column expressions for exact decimal parsing and report arithmetic."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from indicator_mart.model import REPORT_VALUE_TYPE, VALUE_TYPE

_MANTISSA = r"\A *+[+-]?(?:\d++\.?\d*+|\.\d++)"
_PLAIN_NUMBER = _MANTISSA + r" *\z"
_NUMBER = _MANTISSA + r"(?:[eE][+-]?\d++)? *\z"
_COMMA_NUMBER = r"\A *[+-]?(?:\d+|\d{1,3}(?:\.\d{3})++),\d+ *\z"


def is_number(text: Column) -> Column:
    """Check whether ``text`` is an ASCII number in plain or scientific notation, ignoring surrounding spaces."""
    return text.rlike(_NUMBER)


def parse_value(text: Column) -> Column:
    """Parse ``text`` to three decimal places, rounding half away from zero; null if non-numeric or too large."""
    value = text.try_cast(VALUE_TYPE)
    scientific_value = F.when(
        _is_effectively_zero(text), F.lit(0).cast(VALUE_TYPE)
    ).otherwise(value)
    return F.when(text.rlike(_PLAIN_NUMBER), value).when(
        is_number(text), scientific_value
    )


def _is_effectively_zero(number: Column) -> Column:
    """Detect effective zeros such as ``0e99`` and ``1e-999999999``, whose casts fail or take minutes."""
    exponent = F.regexp_extract(number, r"[eE]([+-]?\d+)", 1).try_cast("double")
    return number.rlike(r"\A[^1-9]*[eE]") | (exponent < -F.length(number) - 3)


def parse_comma_value(text: Column) -> Column:
    """Parse a decimal-comma number such as ``85,5`` or ``1.234,5``; return null for any other text."""
    return F.when(
        text.rlike(_COMMA_NUMBER), F.translate(text, ",.", ".").try_cast(VALUE_TYPE)
    )


def ratio(numerator: Column, denominator: Column) -> Column:
    """Return the quotient as a double, or null if the denominator is null or zero."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))


def percent_change(value: Column, base: Column) -> Column:
    """Return the percent change from ``base`` as a double, or null if ``base`` is null or zero."""
    return ratio((value - base) * 100, base)


def change_or_zero(value: Column, previous: Column) -> Column:
    """Return the report's percent change as a double, or 0 if ``previous`` is null or zero."""
    return F.coalesce(percent_change(value, previous), F.lit(0.0))


def decimal_change(value: Column, previous: Column) -> Column:
    """Compute ``change_or_zero`` as a decimal with scale 13, so that sums don't depend on row order."""
    return F.coalesce(F.try_divide((value - previous) * 100, previous), F.lit(0))


def round_for_report(number: Column) -> Column:
    """Round half away from zero to two decimal places, failing on overflow.

    The last digit of a ``decimal_change`` is rounded off first because it contains the division error,
    which could otherwise make an exact tie round in the wrong direction.
    """
    return F.round(number, 12).cast(REPORT_VALUE_TYPE)
