"""JSON parsing beyond standard parser limits on nesting depth, length and numeric precision.

Only documents and records that need this fallback use it, so one outlier value has no impact on
its file or on other records.
"""

from __future__ import annotations

import json
import re
import sys
from collections.abc import Callable, Iterator
from decimal import ROUND_DOWN, Context, Decimal

from nightaudit.session import register_pickle_by_value

register_pickle_by_value(__name__)

# Matches numbers that may lose precision as a double. Also valid as a Java regex.
INEXACT_NUMBER = r"[:,\[]\s*+-?(?:[\d.]{16}|[\d.]++[eE][+-]?\d{3})"

# Key and string length limits for Spark's parser, and a nesting depth no validation rule exceeds.
_MAX_KEY = 12_000
_MAX_STRING = 9_000_000
_MAX_DEPTH = 64

_SPACE = re.compile(r"[ \t\r\n]*")
_SCALAR = re.compile(
    r"-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?|true|false|null"
)
# Text after a parse error that more input may fix: a partial escape, number, literal or string.
_TRUNCATED_TOKEN = re.compile(r'.{0,12}|"(?:[^"\\]++|\\.?)*+', re.DOTALL)


def _reject_constant(constant: str) -> None:
    raise ValueError(f"{constant} is not JSON")


def escape_surrogates(text: str) -> str:
    """Escape lone surrogates, which JSON allows but UTF-8 cannot encode."""
    return text if text.isascii() else text.encode(errors="backslashreplace").decode()


def quote_string(text: str) -> str:
    return escape_surrogates(json.dumps(text, ensure_ascii=False))


class _JsonReader:
    """Non-recursive reader for standard JSON. Raises ValueError on any other input."""

    def __init__(self, text: str) -> None:
        self._text, self._at = text, 0
        self._skipper = json.JSONDecoder(
            object_hook=len,
            parse_int=len,
            parse_float=len,
            parse_constant=_reject_constant,
        )

    def tell(self) -> int:
        return self._at

    def peek(self) -> str:
        self._at = _SPACE.match(self._text, self._at).end()
        return self._text[self._at : self._at + 1]

    def take(self, expected: str) -> None:
        if self.peek() != expected:
            raise ValueError(f"expected {expected!r} at {self._at}")
        self._at += 1

    def string(self) -> str:
        self.take('"')
        value, self._at = json.decoder.scanstring(self._text, self._at)
        return value

    def keys(self) -> Iterator[str | None]:
        """Iterate over an object or array, yielding the key (None in arrays) before each value."""
        opening, closing = "{}" if self.peek() == "{" else "[]"
        self.take(opening)
        has_next = self.peek() != closing
        while has_next:
            key = None
            if opening == "{":
                key = self.string()
                self.take(":")
            yield key
            if has_next := self.peek() == ",":
                self.take(",")
        self.take(closing)

    def source(self) -> str:
        """Consume the next value and return its raw JSON text."""
        self.peek()
        start = self._at
        try:
            self._at = self._skipper.raw_decode(self._text, start)[1]
        except RecursionError:
            self.respelled(max_depth=0)
        return self._text[start : self._at]

    def respelled(
        self,
        number: Callable[[str], str] = str,
        max_depth: int = sys.maxsize,
        max_key_length: int = sys.maxsize,
        max_string_length: int = sys.maxsize,
    ) -> str:
        """Return the next value with sorted keys and uniform spacing, dropping over-limit parts."""
        stack: list[tuple] = []
        keys, key, members = iter(()), None, []
        while True:
            first_char = self.peek()
            if first_char in ("{", "["):
                stack.append((keys, key, members))
                keys = self.keys()
                members = {} if first_char == "{" else []
                value = None
            elif first_char == '"':
                text = self.string()
                value = quote_string(text) if len(text) <= max_string_length else "null"
            elif scalar := _SCALAR.match(self._text, self._at):
                value, self._at = (
                    scalar[0] if first_char.isalpha() else number(scalar[0])
                ), scalar.end()
            else:
                raise ValueError(f"expected a value at {self._at}")
            while True:
                if not stack:
                    return value
                if value is not None and len(stack) <= max_depth:
                    if key is None:
                        members.append(value)
                    elif len(key) <= max_key_length:
                        members[key] = value
                if (key := next(keys, StopIteration)) is not StopIteration:
                    break
                value = (
                    serialize_object(members)
                    if isinstance(members, dict)
                    else f"[{', '.join(members)}]"
                )
                keys, key, members = stack.pop()


def serialize_object(members: dict[str, str]) -> str:
    """Build a JSON object with sorted keys from already serialized values."""
    return (
        "{"
        + ", ".join(f"{quote_string(key)}: {members[key]}" for key in sorted(members))
        + "}"
    )


def respell(text: str, number: Callable[[str], str] = str) -> str:
    """Normalize valid JSON: sort keys, use uniform spacing and format numbers with ``number``."""
    return _JsonReader(text).respelled(number)


def iter_members(text: str) -> Iterator[tuple[str | None, str]]:
    """Yield (key, raw value) pairs from text containing exactly one object or array."""
    reader = _JsonReader(text)
    for key in reader.keys():
        yield key, reader.source()
    if reader.peek():
        raise ValueError("there is more than one value")


def list_under(
    document: str, key: str, transform: Callable[[str], str] = str
) -> list[str] | None:
    """Return the raw elements of the array at ``key`` in a single JSON object, otherwise None.

    ``transform`` maps each element's raw text to the value returned for it.
    """
    reader, elements = _JsonReader(document), None
    try:
        for name in reader.keys():
            if name == key and reader.peek() == "[":
                elements = [transform(reader.source()) for _ in reader.keys()]
            else:
                reader.source()
                elements = None if name == key else elements
    except ValueError:
        return None
    return None if reader.peek() else elements


def decode_bytewise(content: bytes) -> str:
    """Decode UTF-8 bytes as Latin-1 (one character per byte), which preserves JSON syntax.

    The result can be split at any offset, and a single emoji does not quadruple its memory use.
    """
    return content.decode("latin-1")


def decoded(text: str) -> str:
    """Decode the output of :func:`decode_bytewise` as UTF-8."""
    return text if text.isascii() else text.encode("latin-1").decode()


class _IncrementalScanner:
    """Scans one JSON object in chunks, buffering only the incomplete element or scalar."""

    def __init__(self, key: str) -> None:
        self._key = key
        self._rest = bytearray()
        self._retry_at = 0
        self._closings = []
        self._is_first = True
        self._is_broken = False
        self._member, self._listed = 0, None

    def listed(self) -> int | None:
        """After the last chunk, return the array's member number, or None if absent or invalid."""
        return None if self._is_broken or self._closings else self._listed

    def read(self, piece: bytes, is_last: bool) -> list[tuple[int, str]]:
        """Scan a chunk and return new (member number, element) pairs from any array at the key."""
        if self._is_broken:
            return []
        self._rest += piece
        if len(self._rest) < self._retry_at and not is_last:
            return []
        text = decode_bytewise(self._rest)
        elements = []
        consumed = 0
        reader = _JsonReader(text)
        try:
            while reader.peek():
                if element := self._step(reader):
                    elements.append((self._member, element))
                consumed = reader.tell()
        except ValueError as error:
            error_pos = getattr(error, "pos", reader.tell())
            self._is_broken = is_last or not _TRUNCATED_TOKEN.fullmatch(text, error_pos)
        del self._rest[:consumed]
        # Wait for the buffer to double so a long element is not reparsed on every chunk.
        self._retry_at = 2 * len(self._rest)
        return elements

    def _step(self, reader: _JsonReader) -> str | None:
        """Consume a bracket or value; return it if it is an element. Errors leave state intact."""
        if not self._closings:
            if not self._is_first:
                raise ValueError("there is more than one value")
            reader.take("{")
            self._closings.append("}")
            return None
        depth = len(self._closings)
        closing = self._closings[-1]
        name = None
        element = None
        if reader.peek() == closing:
            reader.take(self._closings.pop())
            self._is_first = False
            return None
        if not self._is_first:
            reader.take(",")
        if closing == "}":
            name = reader.string()
            reader.take(":")
        first_char = reader.peek()
        is_element = depth == 2 and self._listed == self._member
        if enters_container := first_char in ("{", "[") and not is_element:
            reader.take(first_char)
            self._closings.append("}" if first_char == "{" else "]")
        else:
            raw_value = reader.source()
            # A number could continue in the next chunk unless a delimiter follows it.
            if reader.peek() not in (",", closing):
                raise ValueError(f"expected ',' or {closing!r} at {reader.tell()}")
            element = decoded(raw_value) if is_element else None
        self._is_first = enters_container
        if depth == 1:
            self._member += 1
            if name == self._key:
                self._listed = self._member if first_char == "[" else None
        return element


class ChunkedListParser:
    """Two-pass version of :func:`list_under` for ``count`` UTF-8 chunks, supplied once per pass.

    Whether the document is valid, and which array applies, is only known at its end. The first
    pass determines both, so the second can stream elements as they are parsed.
    """

    def __init__(self, key: str, count: int) -> None:
        self._judge = _IncrementalScanner(key)
        self._splitter = _IncrementalScanner(key)
        self._count, self._turn, self._given = count, 0, 0

    def read(
        self, sequence_no: int, piece: bytes
    ) -> tuple[int, list[str] | None] | None:
        """Return the start position and raw text of new elements, or None if there are none.

        An empty or missing array is reported once, at position 0, as [] or None respectively.
        """
        if sequence_no != self._turn:
            raise RuntimeError(
                f"piece {sequence_no} of a document came in place of piece {self._turn}"
            )
        self._turn += 1
        is_last = self._turn % self._count == 0
        if sequence_no < self._count:
            self._judge.read(piece, is_last)
            return None
        if (target_member := self._judge.listed()) is None:
            return (0, None) if is_last else None
        elements = [
            text
            for member, text in self._splitter.read(piece, is_last)
            if member == target_member
        ]
        position, self._given = self._given, self._given + len(elements)
        return (position, elements) if elements or (is_last and not position) else None


def normalize_for_spark(text: str) -> str:
    """Rewrite valid JSON so that Spark can parse it, preserving field validation results.

    The only exception is a string longer than ``_MAX_STRING``, which becomes null.
    """
    bracket_count = text.count("[") + text.count("{")
    if (
        len(text) < _MAX_KEY
        and bracket_count < _MAX_DEPTH
        and not re.search(INEXACT_NUMBER, f"[{text}")
    ):
        return text
    return _JsonReader(text).respelled(
        _normalize_number, _MAX_DEPTH, _MAX_KEY, _MAX_STRING
    )


def _normalize_number(written: str) -> str:
    """Return a plain decimal (exact in a variant), or the nearest double if no column fits it."""
    if len(written) <= 38 and "e" not in written.lower():
        return written
    approx = float(written)
    if abs(approx) >= 1e19:
        return repr(max(min(approx, sys.float_info.max), -sys.float_info.max))
    if abs(approx) < 1e-18:
        return repr(approx)
    context = Context(prec=38, rounding=ROUND_DOWN)
    return (
        f"{context.quantize(Decimal(written), Decimal('1e-18')).normalize(context):f}"
    )
