"""Field-level validation rules for raw records.

A check converts a field's raw variant to a typed value or the error code of its first failure:

``missing``       the key is absent, or the record is not an object
``wrong_type``    the JSON type is incompatible; JSON null counts as a separate type
``blank``         the string is empty or only whitespace
``not_allowed``   the value is well formed but not permitted
``bad_format``    the string cannot be parsed as the target type
``out_of_range``  the value is out of bounds or overflows its column type
``not_storable``  the string cannot be stored in its integer column

:mod:`nightaudit.operators.field_checks` applies checks to tables.
"""

from __future__ import annotations

import re
from abc import ABC, abstractmethod
from dataclasses import KW_ONLY, dataclass
from datetime import date, datetime
from typing import ClassVar

from pyspark.sql import Column
from pyspark.sql import functions as F

from nightaudit.functions import numbers, temporal
from nightaudit.functions.json_values import is_string, json_type
from nightaudit.functions.text import is_blank, strip
from nightaudit.schemas import TIMESTAMP_TYPE


def _text(raw: Column) -> Column:
    return raw.try_cast("string")


def _string_or_null(raw: Column) -> Column:
    return F.when(is_string(raw), _text(raw))


def _text_for_format(fmt: str, raw: Column) -> Column:
    """Return the text to parse with ``fmt``. Only number-like formats need a JSON type check."""
    return _string_or_null(raw) if re.fullmatch(r"(%\w|[.\d])*", fmt) else _text(raw)


def _range_violations(
    value: Column, minimum: object, maximum: object
) -> list[tuple[Column, str]]:
    below_min = [] if minimum is None else [(value < minimum, "out_of_range")]
    above_max = [] if maximum is None else [(value > maximum, "out_of_range")]
    return below_min + above_max


@dataclass(frozen=True)
class Check(ABC):
    """Validation rule for ``field``. An ``optional`` key may be absent, but not null."""

    field: str
    _: KW_ONLY
    optional: bool = False

    json_types: ClassVar[tuple[str, ...]] = ("string",)

    @abstractmethod
    def read(self, raw: Column) -> Column:
        """Parse the typed value without applying constraints; return null if parsing fails.

        This runs for every value, while the cause of a null is only computed for failures.
        """

    def error_code(self, raw: Column, value: Column) -> Column:
        """Return the first error code, or null. ``value`` is the result of :meth:`read`."""
        parse_error = (
            F.when(F.isnull(raw), None if self.optional else "missing")
            .when(json_type(raw).isin(*self.json_types), self._why_unreadable(raw))
            .otherwise("wrong_type")
        )
        code = F.when(F.isnull(value), parse_error)
        for is_violated, violation_code in self._limits(raw, value):
            code = code.when(is_violated, violation_code)
        return code

    def _why_unreadable(self, raw: Column) -> Column:
        return F.lit("bad_format")

    def _limits(self, raw: Column, value: Column) -> list[tuple[Column, str]]:
        """Return (violation condition, error code) pairs for a successfully parsed value."""
        return []


@dataclass(frozen=True, kw_only=True)
class StringCheck(Check):
    """Validate a JSON string. ``allowed`` is matched exactly, without trimming or case folding."""

    allow_blank: bool = False
    allowed: tuple[str, ...] | None = None

    def read(self, raw: Column) -> Column:
        return _string_or_null(raw)

    def _limits(self, raw: Column, value: Column) -> list[tuple[Column, str]]:
        violations = [] if self.allow_blank else [(is_blank(value), "blank")]
        if self.allowed is not None:
            violations.append((~value.isin(*self.allowed), "not_allowed"))
        return violations


@dataclass(frozen=True, kw_only=True)
class NumericIdCheck(Check):
    """Validate an id that is encoded as a JSON string and stored as a 64-bit integer."""

    def read(self, raw: Column) -> Column:
        return numbers.parse_integer(_string_or_null(raw))

    def _why_unreadable(self, raw: Column) -> Column:
        return F.when(is_blank(_text(raw)), "blank").otherwise("not_storable")


@dataclass(frozen=True, kw_only=True)
class IntegerCheck(Check):
    """Validate a 32-bit integer within inclusive bounds.

    Accepts an integer string or a JSON number, which is truncated toward zero.
    """

    minimum: int | None = None
    maximum: int | None = None

    json_types = ("number", "string")

    def read(self, raw: Column) -> Column:
        truncated = F.when(json_type(raw) == "number", raw.try_cast("bigint"))
        return F.coalesce(numbers.parse_integer(_text(raw)), truncated).try_cast("int")

    def _why_unreadable(self, raw: Column) -> Column:
        is_overflow = (json_type(raw) == "number") | numbers.is_integer_text(_text(raw))
        return F.when(is_overflow, "out_of_range").otherwise("bad_format")

    def _limits(self, raw: Column, value: Column) -> list[tuple[Column, str]]:
        return _range_violations(value, self.minimum, self.maximum)


@dataclass(frozen=True, kw_only=True)
class NumberCheck(Check):
    """Validate a finite number or numeric string and round it to cents.

    Constraints apply to the unrounded value.
    """

    minimum: float | None = None
    maximum: float | None = None
    allow_whole: bool = True

    json_types = ("number", "string")

    def read(self, raw: Column) -> Column:
        return numbers.parse_amount(_text(raw))

    def _why_unreadable(self, raw: Column) -> Column:
        is_overflow = (json_type(raw) == "number") | numbers.is_number_text(_text(raw))
        return F.when(is_overflow, "out_of_range").otherwise("bad_format")

    def _limits(self, raw: Column, value: Column) -> list[tuple[Column, str]]:
        unrounded = numbers.parse_double(_text(raw))
        violations = [] if self.allow_whole else [(unrounded % 1 == 0, "not_allowed")]
        return violations + _range_violations(unrounded, self.minimum, self.maximum)


@dataclass(frozen=True, kw_only=True)
class BooleanCheck(Check):
    """Validate a JSON boolean or a ``true``/``false`` string, ignoring case and padding."""

    json_types = ("boolean", "string")

    def read(self, raw: Column) -> Column:
        normalized = F.lower(strip(_text(raw)))
        return F.try_element_at(F.expr("map('true', true, 'false', false)"), normalized)


@dataclass(frozen=True, kw_only=True)
class DateCheck(Check):
    """Validate a calendar date within inclusive bounds.

    Accepts a typed date or a string matching one of the formats in ``forms``.
    """

    forms: tuple[str, ...] = (temporal.DATE_FORMAT,)
    minimum: date | None = None
    maximum: date | None = None

    json_types = ("string", "date")

    def read(self, raw: Column) -> Column:
        candidates = (
            temporal.parse_date(_text_for_format(fmt, raw), fmt) for fmt in self.forms
        )
        return F.coalesce(
            *candidates, F.when(json_type(raw) == "date", raw.try_cast("date"))
        )

    def _limits(self, raw: Column, value: Column) -> list[tuple[Column, str]]:
        return _range_violations(value, self.minimum, self.maximum)


@dataclass(frozen=True, kw_only=True)
class TimestampCheck(Check):
    """Validate a timezone-naive timestamp within inclusive bounds.

    Accepts a typed timestamp or a string matching one of the formats in ``forms``.
    """

    forms: tuple[str, ...] = (temporal.TIMESTAMP_FORMAT,)
    minimum: datetime | None = None
    maximum: datetime | None = None

    json_types = ("string", "timestamp")

    def read(self, raw: Column) -> Column:
        candidates = (
            temporal.parse_timestamp(_text_for_format(fmt, raw), fmt)
            for fmt in self.forms
        )
        return F.coalesce(
            *candidates,
            F.when(json_type(raw) == "timestamp", raw.try_cast(TIMESTAMP_TYPE)),
        )

    def _limits(self, raw: Column, value: Column) -> list[tuple[Column, str]]:
        lower_bound, upper_bound = (
            None if bound is None else temporal.timestamp_ntz_lit(bound)
            for bound in (self.minimum, self.maximum)
        )
        return _range_violations(value, lower_bound, upper_bound)
