"""DataFrame utilities shared by the corpus operators."""

from __future__ import annotations

import gc
import os
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from itertools import pairwise
from pathlib import Path
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from nightaudit.sources import folders

CHUNK_BYTES = 2 << 20
MAX_BROADCAST_VALUES = 1_000_000

_STAGING_SETTINGS = {
    # Delete shuffle files as soon as a write finishes instead of waiting for garbage collection.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Limit the batch size: sending a batch to Python holds several copies of it off-heap.
    "spark.sql.execution.arrow.maxBytesPerBatch": str(CHUNK_BYTES),
}


def read_vocabulary_file(path: str | None, default_name: str) -> bytes:
    """Read ``path``, or ``default_name`` under ``$TOKENIZER_DIR`` if no path is given."""
    return Path(path or Path(os.environ["TOKENIZER_DIR"], default_name)).read_bytes()


def shuffle_partitions(rows: DataFrame) -> int:
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


@contextmanager
def _temporary_conf_defaults(
    spark: SparkSession, settings: dict[str, str]
) -> Iterator[None]:
    """Temporarily apply the settings that are not already set on the session."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def staged(rows: DataFrame, stage: folders.Stage = folders.materialize) -> DataFrame:
    """Write rows to shared scratch storage and read them back, so they survive executor loss."""
    with _temporary_conf_defaults(rows.sparkSession, _STAGING_SETTINGS):
        return stage(rows)


@contextmanager
def staging(spark: SparkSession) -> Iterator[folders.Stage]:
    """Yield a :func:`staged` function whose files are deleted when the context exits."""
    with folders.staging(spark) as stage:
        yield lambda rows: staged(rows, stage)


def is_small(rows: DataFrame, values_per_row: Column | int = 1) -> bool:
    """Return whether a staged DataFrame has few enough fixed-width values to broadcast."""
    return (
        rows.agg(F.sum(F.lit(values_per_row))).first()[0] or 0
    ) <= MAX_BROADCAST_VALUES


def broadcast_if_small(rows: DataFrame, values_per_row: Column | int = 1) -> DataFrame:
    """Broadcast a small DataFrame to avoid shuffling the texts on the other side of a join.

    Larger DataFrames are returned unchanged, for a shuffle join.
    """
    return F.broadcast(rows) if is_small(rows, values_per_row) else rows


def with_fields(rows: DataFrame, struct: Column, names: Iterable[str]) -> DataFrame:
    """Add the named struct fields as columns, evaluating the struct only once."""
    temp_col = "_" * (1 + max(map(len, rows.columns)))
    fields = {name: F.col(temp_col)[name] for name in names}
    return rows.withColumn(temp_col, struct).withColumns(fields).drop(temp_col)


def with_measures(
    rows: DataFrame,
    column: str,
    measure: Callable[[pa.Array], dict[str, Any]],
    schema: str,
) -> DataFrame:
    """Apply ``measure`` to a text column in chunks of a few megabytes and add its output columns.

    Null texts are passed to it as empty strings.
    """
    names = StructType.fromDDL(schema).names

    def measure_batch(texts: pa.Array) -> pa.Array:
        texts = texts.fill_null("")
        parts = (
            measure(texts[chunk]) for chunk in chunk_slices(pc.binary_length(texts))
        )
        return pa.concat_arrays(
            [pa.record_batch(p).select(names).to_struct_array() for p in parts]
        )

    # Mark the UDF nondeterministic so Spark does not re-evaluate it for every filter on its result.
    measure_udf = F.arrow_udf(measure_batch, schema).asNondeterministic()
    return with_fields(rows, measure_udf(column), names)


def chunk_slices(
    sizes: pa.Array | np.ndarray, limit: int = CHUNK_BYTES
) -> Iterator[slice]:
    """Yield slices of consecutive rows whose sizes total about ``limit``. Rows are never split."""
    sizes = np.asarray(sizes, np.int64)
    chunk_ids = (np.cumsum(sizes) - sizes) // limit
    starts = np.flatnonzero(np.diff(chunk_ids, prepend=-1)).tolist()
    for start, stop in pairwise([*starts, len(sizes)]):
        yield slice(start, stop)
        # Workers are reused across tasks, so release this memory for the executor's other work.
        pa.default_memory_pool().release_unused()


def split_batches(
    batches: Iterable[pa.RecordBatch], column: str = "text"
) -> Iterator[pa.RecordBatch]:
    """Split record batches into slices with a few megabytes of text in ``column`` each."""
    for batch in batches:
        for chunk in chunk_slices(pc.binary_length(batch[column]).fill_null(0)):
            yield batch[chunk]


class WorkerSingleton:
    """An object built once per Python worker from broadcast data and cached across tasks."""

    def __init__(
        self, spark: SparkSession, build: Callable[..., Any], *arguments: Any
    ) -> None:
        self._build = build
        self._shared = spark.sparkContext.broadcast({"arguments": arguments})

    def get(self) -> Any:
        state = self._shared.value
        if "built" not in state:
            state["built"] = self._build(*state["arguments"])
            del state["arguments"]
            # Free memory left over from initialization and from earlier jobs in this worker.
            gc.collect()
            pa.system_memory_pool().release_unused()
        return state["built"]
