"""Parse, divide and format numbers without floating-point rounding errors."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from nightaudit.functions.text import WHITE_SPACE
from nightaudit.schemas import AMOUNT_TYPE, TOTAL_TYPE

_DIGITS = r"[+-]?[0-9]++"
_DECIMAL = r"[+-]?(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)"
_SCIENTIFIC = rf"{_DECIMAL}(?:[eE]{_DIGITS})?"


def _padded_pattern(pattern: str) -> str:
    return rf"^{WHITE_SPACE}*+({pattern}){WHITE_SPACE}*+\z"


def is_integer_text(text: Column) -> Column:
    """Return whether the text is ASCII digits, with an optional sign and surrounding whitespace."""
    return text.rlike(_padded_pattern(_DIGITS))


def is_number_text(text: Column) -> Column:
    """Like :func:`is_integer_text`, but a decimal point and an exponent are allowed."""
    return text.rlike(_padded_pattern(_SCIENTIFIC))


def parse_integer(text: Column | str) -> Column:
    """Parse a string as a 64-bit integer, or return null."""
    return F.regexp_extract(text, _padded_pattern(_DIGITS), 1).try_cast("bigint")


def parse_double(text: Column) -> Column:
    """Parse a string as the nearest double, or return null. Rejects ``NaN``, ``inf`` and ``1d``."""
    return F.regexp_extract(text, _padded_pattern(_SCIENTIFIC), 1).try_cast("double")


def parse_amount(text: Column) -> Column:
    """Parse an amount, rounding half away from zero to cents; return null on overflow."""
    plain_amount = F.regexp_extract(text, _padded_pattern(_DECIMAL), 1).try_cast(
        AMOUNT_TYPE
    )
    # A cast would expand an exponent such as 1e-999999999 digit by digit.
    magnitude = F.abs(parse_double(text))
    scientific_text = F.when(magnitude < 0.001, "0").when(
        magnitude < 1e17, F.regexp_extract(text, _padded_pattern(_SCIENTIFIC), 1)
    )
    return F.coalesce(plain_amount, scientific_text.try_cast(AMOUNT_TYPE))


def total(amount: Column | str) -> Column:
    """Aggregate monetary amounts into an exact sum."""
    return F.sum(amount).cast(TOTAL_TYPE)


def ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """Return the unrounded quotient as a double, or null if the denominator is 0."""
    return F.try_divide(F.call_function("double", numerator), denominator)


def rounded_ratio(numerator: Column, denominator: Column, decimals: int = 0) -> Column:
    """Return the exact quotient rounded half away from zero as a double; null on division by zero.

    The numerator must be an integer or decimal and the denominator an integer. Rounding uses
    integer division, so ties such as 0.575 always round correctly.
    """
    scale_factor = 10**decimals
    divisor = F.nullif(F.abs(denominator), F.lit(0))

    def divide_and_round(doubled: Column) -> Column:
        rounding_offset = F.when(doubled < 0, -divisor).otherwise(divisor)
        return F.call_function(
            "div", doubled + rounding_offset, F.nullif(denominator, F.lit(0)) * 2
        )

    # Dividing 64-bit integers is many times faster than dividing decimals, and the fraction
    # truncated by the cast cannot change the result.
    doubled = numerator * (2 * scale_factor)
    fits_bigint = doubled.between(-(2**62), 2**62)
    return (
        F.when(fits_bigint, divide_and_round(doubled.try_cast("bigint"))).otherwise(
            divide_and_round(doubled)
        )
        / scale_factor
    )


def format_two_decimals(number: Column) -> Column:
    """Format a number like ``-1310.00``, with no exponent, thousands separator or negative zero."""
    return number.cast(TOTAL_TYPE).cast("string")


def format_trimmed_decimals(number: Column) -> Column:
    """Like :func:`format_two_decimals`, minus one trailing zero: ``0.25``, ``310.5``, ``104.0``."""
    return F.regexp_replace(format_two_decimals(number), "0$", "")
