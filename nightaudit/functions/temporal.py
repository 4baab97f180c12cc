"""Expressions for dates and timezone-naive timestamps.

Format strings use the ``strftime`` directives ``%Y %m %d %H %M %S %f`` and ``%%``. Spark's built-in
pattern functions convert through the session time zone, which shifts wall-clock times that fall
in a daylight-saving gap, so this module applies formats to ISO strings instead.
"""

from __future__ import annotations

import re
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from nightaudit.functions.text import literal_pattern
from nightaudit.schemas import TIMESTAMP_TYPE

DATE_FORMAT = "%Y-%m-%d"
TIMESTAMP_FORMAT = "%Y-%m-%d %H:%M:%S.%f"


class _Directive(NamedTuple):
    pattern: str
    default: str
    iso_position: int
    width: int


_DIRECTIVES = {
    "%Y": _Directive("(?!0000)[0-9]{4}", "1900", 1, 4),
    "%m": _Directive("[0-9]{1,2}", "1", 6, 2),
    "%d": _Directive("[0-9]{1,2}", "1", 9, 2),
    "%H": _Directive("[0-9]{1,2}", "0", 12, 2),
    "%M": _Directive("[0-9]{1,2}", "0", 15, 2),
    "%S": _Directive("[0-9]{1,2}", "0", 18, 2),
    "%f": _Directive("[0-9]{1,6}", "0", 21, 6),
}


def _pieces(fmt: str) -> list[str]:
    """Tokenize a format string into directives and literal text."""
    tokens = re.findall("%.?|[^%]+", fmt, flags=re.DOTALL)
    for token in tokens:
        if token.startswith("%") and token not in (*_DIRECTIVES, "%%"):
            raise ValueError(f"unsupported directive {token!r} in {fmt!r}")
    return ["%" if token == "%%" else token for token in tokens]


def _to_iso_text(text: Column | str, fmt: str) -> Column:
    """Rewrite text in ISO field order if it matches ``fmt`` exactly, else return an empty string."""
    tokens = _pieces(fmt)
    body = "".join(
        (
            f"(?<{token[1]}>{_DIRECTIVES[token].pattern})"
            if token in _DIRECTIVES
            else literal_pattern(token)
        )
        for token in tokens
    )
    pattern = rf"^{body}\z"
    matched = F.regexp_extract(text, pattern, 0)
    if fmt in (DATE_FORMAT, TIMESTAMP_FORMAT):
        return matched
    replacement = TIMESTAMP_FORMAT
    for name, directive in _DIRECTIVES.items():
        replacement = replacement.replace(
            name, f"${{{name[1]}}}" if name in tokens else directive.default
        )
    return F.regexp_replace(matched, pattern, replacement)


def parse_timestamp(text: Column | str, fmt: str = TIMESTAMP_FORMAT) -> Column:
    """Parse a timestamp that matches ``fmt`` exactly, or return null."""
    return _to_iso_text(text, fmt).try_cast(TIMESTAMP_TYPE)


def parse_date(text: Column | str, fmt: str = DATE_FORMAT) -> Column:
    """Parse a date that matches ``fmt`` exactly, or return null."""
    return parse_timestamp(text, fmt).cast("date")


def format_temporal(value: Column, fmt: str) -> Column:
    """Format a date or timestamp using ``fmt``, with zero-padded fields."""
    iso_text = value.cast(TIMESTAMP_TYPE).cast("string")

    def format_token(token: str) -> Column:
        if token not in _DIRECTIVES:
            return F.lit(token)
        _, _, position, width = _DIRECTIVES[token]
        return F.rpad(F.substring(iso_text, position, width), width, "0")

    return F.concat(*map(format_token, _pieces(fmt)))


def timestamp_ntz_lit(timestamp: datetime) -> Column:
    """Create a timezone-naive timestamp literal. ``lit`` alone would apply the system time zone."""
    return F.lit(timestamp.replace(tzinfo=None).isoformat(" ")).cast(TIMESTAMP_TYPE)


def month_start(value: Column | str) -> Column:
    """Truncate a date or timestamp to the first day of its month."""
    return F.trunc(F.to_date(value), "month")


def seconds_between(start: Column, end: Column) -> Column:
    """Return the exact seconds between two timezone-naive timestamps as a decimal."""
    return (end - start).cast("decimal(18,6)")


def count_days_inclusive(start: Column | str, end: Column | str) -> Column:
    """Count the days from ``start`` to ``end`` inclusive; 0 if the range is reversed."""
    return F.greatest(F.datediff(end, start) + 1, F.lit(0))


def explode_date_range(start: Column | str, end: Column | str) -> Column:
    """Generate one row per day from ``start`` to ``end`` inclusive; none for a reversed range."""
    return F.explode(F.when(F.datediff(end, start) >= 0, F.sequence(start, end)))
