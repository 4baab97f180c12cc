"""Content hashes: SHA-256 over canonical JSON.

Canonical JSON is the output of Python's encoder with sorted keys and unescaped Unicode. Stored
hashes were computed from that format and Spark's ``to_json`` cannot reproduce it (it turns ``2.0``
into ``2``), so canonicalization is the only validation step that runs outside the JVM.
"""

from __future__ import annotations

import json
import math
import re
from collections.abc import Callable, Sequence

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from nightaudit.functions.unusual_json import (
    INEXACT_NUMBER,
    escape_surrogates,
    iter_members,
    respell,
    serialize_object,
)
from nightaudit.session import register_pickle_by_value

register_pickle_by_value(__name__)

_CANONICAL_ENCODER = json.JSONEncoder(
    sort_keys=True, ensure_ascii=False, check_circular=False
)
_INEXACT_NUMBER = re.compile(INEXACT_NUMBER)
_MAX_NESTING_DEPTH = 400


def _serialize(value: object) -> str:
    return escape_surrogates(_CANONICAL_ENCODER.encode(value))


def _can_use_stdlib_json(text: str) -> bool:
    depth_upper_bound = text.count("[") + text.count("{")
    return (
        text[0] == "{"
        and depth_upper_bound < _MAX_NESTING_DEPTH
        and not _INEXACT_NUMBER.search(text)
    )


def _canonicalize_number(written: str) -> str:
    """Format a number as Python's encoder does. Values that overflow a double are unchanged."""
    if written.lstrip("-").isdigit():
        return "0" if written == "-0" else written
    return repr(float(written)) if math.isfinite(float(written)) else written


def _canonicalize(text: str) -> str:
    if _can_use_stdlib_json(text):
        return _serialize(json.loads(text))
    return respell(text, _canonicalize_number)


def _split_at_placeholder(serialized: str, list_key: str, entries: list[str]) -> dict:
    """Split at the list's NaN placeholder, which is unambiguous as valid JSON has no bare NaN."""
    key_prefix = f"{_serialize(list_key)}: "
    head, _, tail = serialized.partition(f"{key_prefix}NaN")
    return {"head": head + key_prefix, "entries": entries, "tail": tail}


def _split_canonical_fallback(
    text: str, list_key: str, labels: Sequence[str], format_number: Callable[[str], str]
) -> dict:
    members = dict(iter_members(text))
    entries = []
    # The list makes up most of a large record, so reserialize its entries one at a time.
    if (list_json := members.pop(list_key, ""))[:1] == "[":
        entries = [
            respell(entry, format_number) for _, entry in iter_members(list_json)
        ]
    members = {key: respell(value, format_number) for key, value in members.items()}
    parts = _split_at_placeholder(
        serialize_object(members | {list_key: "NaN"}), list_key, entries
    )
    for label in labels:
        if (value := members.get(label, "null")) != "null":
            parts[label] = (
                escape_surrogates(json.loads(value)) if value[0] == '"' else value
            )
    return parts


def _split_canonical(
    text: str | None, list_key: str, labels: Sequence[str]
) -> dict | None:
    if not text or text[0] != "{":
        return None
    if not _can_use_stdlib_json(text):
        any_number_changed = False

        def format_number(written: str) -> str:
            nonlocal any_number_changed
            canonical = _canonicalize_number(written)
            any_number_changed |= canonical != written
            return canonical

        parts = _split_canonical_fallback(text, list_key, labels, format_number)
        if any_number_changed:
            parts["written"] = _split_canonical_fallback(text, list_key, (), str)
        return parts
    record = json.loads(text)
    list_value = record.get(list_key)
    entries = list(map(_serialize, list_value)) if isinstance(list_value, list) else []
    parts = _split_at_placeholder(
        _serialize(record | {list_key: math.nan}), list_key, entries
    )
    for label in labels:
        if (value := record.get(label)) is not None:
            parts[label] = (
                escape_surrogates(value)
                if isinstance(value, str)
                else _serialize(value)
            )
    return parts


def canonical_json(json_text: Column | str) -> Column:
    """Convert a valid JSON string to canonical form."""

    def canonicalize_batch(batch: pa.Array) -> pa.Array:
        return pa.array(
            [text and _canonicalize(text) for text in batch.to_pylist()], pa.string()
        )

    return F.arrow_udf(canonicalize_batch, "string")(json_text)


def canonical_parts(
    json_text: Column | str, list_key: str, labels: Sequence[str] = ()
) -> Column:
    """Split an object's canonical JSON so that Spark can replace the list at ``list_key``.

    Returns a struct of ``head``, the list's ``entries`` and ``tail``; see
    :func:`assemble_canonical_json`. Each key in ``labels`` adds its value as a string field. If
    canonicalization may round a number, ``written`` holds the same three parts with the original
    numeric literals. Returns null if the input is not an object.
    """
    base_fields = {
        "head": pa.string(),
        "entries": pa.list_(pa.string()),
        "tail": pa.string(),
    }
    result_type = pa.struct(
        base_fields
        | dict.fromkeys(labels, pa.string())
        | {"written": pa.struct(base_fields)}
    )

    def split_batch(batch: pa.Array) -> pa.Array:
        return pa.array(
            [_split_canonical(text, list_key, labels) for text in batch.to_pylist()],
            result_type,
        )

    return F.arrow_udf(split_batch, from_arrow_type(result_type))(json_text)


def assemble_canonical_json(parts: Column, entries: Column) -> Column:
    """Reassemble :func:`canonical_parts`, using the JSON strings in ``entries`` as the list."""
    return F.concat(
        parts["head"],
        F.lit("["),
        F.array_join(entries, ", "),
        F.lit("]"),
        parts["tail"],
    )


def fingerprint(canonical: Column) -> Column:
    """Return the lowercase SHA-256 hex digest of canonical JSON."""
    return F.sha2(canonical, 256)
