"""Parse semi-structured JSON as variants, which distinguish missing from null and 1 from "1"."""

from __future__ import annotations

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from nightaudit.functions.unusual_json import (
    INEXACT_NUMBER,
    ChunkedListParser,
    decode_bytewise,
    normalize_for_spark,
    decoded,
    list_under,
)
from nightaudit.session import PYTHON_BATCH_BYTES

VARIANT_ARRAY = "array<variant>"

_PIECE_BYTES = PYTHON_BATCH_BYTES // 2

# Maps the prefix of a variant's SQL type to its JSON type. Dates and timestamps occur only in
# variants built from typed columns.
_SCALAR_TYPES = """map(
    'STR', 'string', 'BIG', 'number', 'DEC', 'number', 'DOU', 'number', 'FLO', 'number',
    'BOO', 'boolean', 'VOI', 'null', 'DAT', 'date', 'TIM', 'timestamp')"""


def allow_duplicate_keys(spark: SparkSession) -> None:
    """Allow duplicate keys, keeping the last value. By default Spark rejects the document."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def _end_sentinel(text: Column | str) -> Column:
    """Return a sentinel that the text cannot contain.

    Spark's parsers stop after the first value, silently dropping the second of two concatenated
    documents. The text is therefore wrapped in an array ending with the sentinel, which is parsed
    as the second element only if exactly one value precedes it.
    """
    return F.hex(F.xxhash64(text))


def _let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once however often it is referenced."""
    return F.get(F.transform(F.array(value), func), 0)


def read_json(
    text: Column | str, key: str | None = None, as_type: str = "variant"
) -> Column:
    """Parse exactly one JSON value and cast it, or its ``key`` field; return null on failure."""
    wrapped = F.concat(F.lit("["), text, F.lit(',"'), _end_sentinel(text), F.lit('"]'))
    path = f"$[0]['{key}']" if key else "$[0]"

    def unwrap(parsed: Column) -> Column:
        is_valid = F.try_variant_get(parsed, "$[1]", "string") == _end_sentinel(text)
        return F.when(is_valid, F.try_variant_get(parsed, path, as_type))

    return _let(F.try_parse_json(wrapped), unwrap)


def read_list(text: Column, key: str, as_text: bool = False) -> Column:
    """Parse the list at ``key`` in a JSON object as variants or JSON strings; null on failure.

    Each element is a separate value, so the text may exceed the variant size limit. Input that is
    rejected here or would not parse losslessly is left to :func:`with_fallback_list`.
    """
    wrapped = F.concat(
        F.lit('{"list":['),
        text,
        F.lit(',{"seal":"'),
        _end_sentinel(text),
        F.lit('"}]}'),
    )
    array_type = "array<string>" if as_text else VARIANT_ARRAY
    schema = f"list array<struct<{key}: {array_type}, seal: string>>, malformed string"
    strict_options = {
        "allowSingleQuotes": "false",
        "allowNonNumericNumbers": "false",
        "columnNameOfCorruptRecord": "malformed",
    }

    def unwrap(parsed: Column) -> Column:
        document, sentinel = (F.get(parsed["list"], index) for index in (0, 1))
        is_valid = F.isnull(parsed["malformed"]) & (
            sentinel["seal"] == _end_sentinel(text)
        )
        if as_text:
            is_valid &= F.forall(document[key], lambda element: element.startswith("{"))
        return F.when(is_valid, document[key])

    # When read as text, a string element loses its quotes and could be mistaken for an object.
    fallback_pattern = INEXACT_NUMBER + r'|[,\[]\s*+"(?:\{|\\u007[bB])' * as_text
    return F.when(
        ~text.rlike(fallback_pattern),
        _let(F.from_json(wrapped, schema, strict_options), unwrap),
    )


def _chunk_struct(content: Column, turn: Column, count: Column) -> Column:
    return F.struct(content.alias("content"), turn.alias("turn"), count.alias("count"))


def _pieces(content: Column) -> Column:
    """Split content into chunks, repeated for the two passes of :class:`ChunkedListParser`.

    Content that fits in a single chunk is emitted only once.
    """
    count = F.greatest(F.ceil(F.length(content) / _PIECE_BYTES).cast("int"), F.lit(1))

    def build_chunk(turn: Column) -> Column:
        start = turn % count * _PIECE_BYTES + 1
        return _chunk_struct(F.substring(content, start, _PIECE_BYTES), turn, count)

    return F.transform(
        F.sequence(F.lit(0), F.when(count > 1, 2 * count - 1).otherwise(0)), build_chunk
    )


def _read_chunk(piece: Column, key: str) -> Column:
    """Return the ``elements`` completed by a chunk and the ``position`` of the first one.

    Returns null if the chunk produces no output. A document's chunks must be processed
    consecutively in the same task.
    """
    element_type = pa.struct({"written": pa.string(), "checkable": pa.string()})
    result_type = pa.struct(
        {"position": pa.int32(), "elements": pa.list_(element_type)}
    )
    parser = None

    def build_element(original: str) -> tuple[str, str | None]:
        normalized = normalize_for_spark(original)
        return original, None if normalized == original else normalized

    def parse_chunk(
        content: bytes | None, turn: int, count: int
    ) -> tuple[int, list | None] | None:
        nonlocal parser
        if count == 1:
            return 0, (
                None
                if content is None
                else list_under(decode_bytewise(content), key, decoded)
            )
        if turn == 0:
            parser = ChunkedListParser(key, count)
        return parser.read(turn, content)

    def process_chunk(piece: dict) -> tuple[int, list | None] | None:
        if (parsed := parse_chunk(**piece)) is None:
            return None
        position, texts = parsed
        return position, texts and list(map(build_element, texts))

    def process_batch(batch: pa.Array) -> pa.Array:
        return pa.array(list(map(process_chunk, batch.to_pylist())), result_type)

    return F.arrow_udf(
        process_batch, from_arrow_type(result_type)
    ).asNondeterministic()(piece)


def read_list_fallback(text: Column, key: str) -> Column:
    """Parse the list at an ASCII ``key`` of any standard JSON object in Python.

    Each element has its original text in ``written``, plus normalized text in ``checkable`` if
    Spark cannot handle the original. Documents are sent to Python unchunked; use
    :func:`with_fallback_list` if they may be large.
    """
    return _read_chunk(_chunk_struct(text.cast("binary"), F.lit(0), F.lit(1)), key)[
        "elements"
    ]


def with_fallback_list(df: DataFrame, name: str, text: Column, key: str) -> DataFrame:
    """Add a struct of ``elements`` (see :func:`read_list_fallback`) and their start ``position``.

    Batch size limits never split a single value, so a large document is sent to Python in chunks
    and its elements are returned across several rows. A row with no elements yields one row.
    """
    return (
        df.withColumn(name, F.explode_outer(_let(text.cast("binary"), _pieces)))
        .withColumn(name, _read_chunk(F.col(name), key))
        .where(F.isnotnull(name))
    )


def json_type(value: Column | str) -> Column:
    """Return 'object', 'array', 'string', 'number', 'boolean' or 'null'; SQL null if absent."""
    value = F.col(value) if isinstance(value, str) else value
    # Computing the schema of a deeply nested value would overflow the executor's stack.
    type_prefix = F.substring(F.schema_of_variant(value), 1, 3)
    return (
        F.when(F.isnotnull(value.try_cast("struct<>")), "object")
        .when(F.isnotnull(value.try_cast("array<struct<>>")), "array")
        .otherwise(F.try_element_at(F.expr(_SCALAR_TYPES), type_prefix))
    )


def is_string(value: Column | str) -> Column:
    return json_type(value) == "string"


def members(value: Column) -> Column:
    """Return an object's keys and values as a map, or null if the value is not an object."""
    return value.try_cast("map<string,variant>")


def get_field(value: Column | str, key: str, as_type: str = "variant") -> Column:
    """Return the value at ``key`` as ``as_type``; null if the key is absent or the cast fails."""
    return F.try_variant_get(value, f"$['{key}']", as_type)


def get_string_field(value: Column | str, key: str) -> Column:
    """Return the value at ``key`` if it is a JSON string, otherwise null."""
    field_value = get_field(value, key)
    return F.when(is_string(field_value), field_value.cast("string"))
