"""String expressions that handle all Unicode whitespace; Spark's ``trim`` only strips spaces."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

WHITE_SPACE = r"\p{IsWhite_Space}"

_QUOTED_FIELD = '"(?:[^"]++|"")*+"'


def is_blank(text: Column | str) -> Column:
    """Return whether the text is empty or only whitespace."""
    return F.regexp_like(text, F.lit(rf"^{WHITE_SPACE}*+\z"))


def strip(text: Column | str) -> Column:
    """Remove leading and trailing whitespace."""
    return F.regexp_replace(
        text, rf"^{WHITE_SPACE}++|(?<!{WHITE_SPACE}){WHITE_SPACE}++\z", ""
    )


def literal_pattern(text: str) -> str:
    """Escape ``text`` for use as a literal in a Java regular expression."""
    return "".join(char if char.isalnum() else f"\\{char}" for char in text)


def split_fields(line: Column | str, separator: str) -> Column:
    """Split a delimited line into an array, ignoring separators inside double quotes.

    Unlike ``from_csv``, this needs no fixed schema and distinguishes missing fields from empty
    ones. Fields keep their quotes; see :func:`unquote`.
    """
    field_pattern = rf"(?s)\G({_QUOTED_FIELD}|.*?){literal_pattern(separator)}"
    fields = F.regexp_extract_all(
        F.concat(line, F.lit(separator)), F.lit(field_pattern), 1
    )
    has_quotes = F.contains(line, F.lit('"'))
    return F.when(has_quotes, fields).otherwise(
        F.split(line, literal_pattern(separator))
    )


def unquote(field: Column) -> Column:
    """Return the unescaped content of a double-quoted field. Other fields are unchanged."""
    content = F.replace(
        F.substring(field, 2, F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    is_quoted = field.startswith('"') & field.rlike(rf"^{_QUOTED_FIELD}\z")
    return F.when(is_quoted, content).otherwise(field)
