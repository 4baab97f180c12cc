"""Per-group operations that stay distributed under heavy data skew."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

Filter = Callable[[DataFrame], DataFrame]

# Spark session config keys and their defaults.
MAX_WINDOW_ROWS = "spark.nightaudit.maxWindowRows"
MAX_BROADCAST_ROWS = "spark.nightaudit.maxBroadcastRows"
_DEFAULT_LIMITS = {MAX_WINDOW_ROWS: 100_000, MAX_BROADCAST_ROWS: 2_000_000}

# A skewed group is split into at most 2 ** _SEARCH_STEPS chunks, and usually half as many.
_SEARCH_STEPS = 11

# Maximum Bloom filter size, in 64-bit words.
_FILTER_WORDS = 1 << 20


def _limit(df: DataFrame, config_key: str) -> int:
    return int(df.sparkSession.conf.get(config_key, str(_DEFAULT_LIMITS[config_key])))


class SkewedKeys:
    """Keys whose row count in ``sized_by`` exceeds the limit for a single window partition.

    The counts are part of the query plan that uses them, so building the plan triggers no job, and
    key filters are pushed down to the count. The broadcast has at most one row per
    ``maxWindowRows`` input rows. If no keys are skewed, Spark prunes everything built on
    :meth:`within` at runtime.
    """

    def __init__(self, keys: Sequence[str], sized_by: DataFrame) -> None:
        self._keys = list(keys)
        sizes = sized_by.groupBy(*keys).agg(F.count("*").alias("_group_rows"))
        self._sizes = sizes.filter(
            F.col("_group_rows") > _limit(sized_by, MAX_WINDOW_ROWS)
        )
        self._large = F.broadcast(self._sizes.select(*keys))

    def outside(self, df: DataFrame) -> DataFrame:
        return df.join(self._large, self._keys, "left_anti")

    def within(self, df: DataFrame) -> DataFrame:
        return df.join(self._large, self._keys, "left_semi")

    def with_sizes(self, df: DataFrame) -> DataFrame:
        """Return the rows with skewed keys, adding their group size as ``_group_rows``."""
        return df.join(F.broadcast(self._sizes), self._keys)


def top_n_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], keep: int = 1
) -> DataFrame:
    """Return the first ``keep`` rows for each key.

    Spark plans this as a window group limit, which applies the limit within each input partition
    before the shuffle. This avoids sending all rows of a hot key to a single task.
    """
    # A leading hash lets the sort resolve nearly every comparison from its 8-byte prefix.
    row_num = F.row_number().over(
        Window.partitionBy(F.xxhash64(*keys), *keys).orderBy(*order_by)
    )
    return df.withColumn("_place", row_num).filter(f"_place <= {keep:d}").drop("_place")


def build_lookup_table(
    df: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Aggregate to one row per key, for joining to a DataFrame that may have skewed keys.

    Spark broadcasts the result if it is small enough. Otherwise it applies skew join optimization,
    but only if both sides come directly from the join's own shuffle. Adding the key hash to the
    grouping columns ensures that they do.
    """
    grouped = df.groupBy(F.xxhash64(*keys).alias("_key_hash"), *keys)
    return grouped.agg(F.lit(0).alias("_any"), *aggregates).drop("_key_hash", "_any")


def broadcast_if_small(df: DataFrame, sized_by: DataFrame) -> DataFrame:
    """Add a broadcast hint to a narrow DataFrame if ``sized_by`` is within the row limit.

    ``sized_by`` must have at least as many rows as ``df``.
    """
    return F.broadcast(df) if sized_by.count() <= _limit(df, MAX_BROADCAST_ROWS) else df


def build_key_filter(keys_df: DataFrame, keys: Sequence[str]) -> Filter:
    """Build a filter that keeps rows whose keys are in ``keys_df``, which can be of any size.

    The filter is a semi join on the distinct keys, for which Spark chooses a broadcast, a Bloom
    filter or a shuffle based on their size. Both sides must have the same key types.
    """
    aliases = [f"_wanted_{key}" for key in keys]
    distinct_keys = keys_df.select(*keys).distinct().toDF(*aliases)
    # Spark skips skew join optimization if downstream operators can reuse the join's partitioning.
    # Adding the hash to the join keys prevents that reuse.
    cond = [
        F.hash(*keys) == F.hash(*aliases),
        *(F.col(a) == F.col(b) for a, b in zip(keys, aliases)),
    ]
    return lambda df: df.join(distinct_keys, cond, "left_semi")


def rough_key_filter(keys_df: DataFrame, keys: Sequence[str]) -> Filter:
    """Build a Bloom filter that keeps all rows for keys in ``keys_df`` and for false-positive keys.

    Its size is bounded, so it is always broadcast and the filtered rows are never shuffled.
    False positives are rare until ``keys_df`` has tens of millions of keys. Both sides must have
    the same key types.
    """
    key_hash = F.xxhash64(*keys)
    word_index = F.pmod(key_hash, F.lit(_FILTER_WORDS))
    bit1, bit2, bit3 = (
        F.call_function("shiftleft", F.lit(1).cast("bigint"), bit_index.cast("int"))
        for bit_index in (
            F.shiftrightunsigned(key_hash, shift) % 64 for shift in (46, 52, 58)
        )
    )
    mask = bit1.bitwiseOR(bit2).bitwiseOR(bit3)
    bitmap = F.broadcast(
        keys_df.groupBy(word_index.alias("_word")).agg(F.bit_or(mask).alias("_bits"))
    )
    might_contain = [
        word_index == F.col("_word"),
        F.col("_bits").bitwiseAND(mask) == mask,
    ]
    return lambda df: df.join(bitmap, might_contain, "left_semi")


def exclude_existing_keys(
    df: DataFrame, existing: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows whose keys are not in ``existing``, which may be much larger than ``df``.

    A plain anti join would shuffle all of ``existing``; for a small batch, this only scans it.
    """
    key_filter = build_key_filter(df, keys)
    return df.join(
        key_filter(existing.select(*keys)).distinct(), list(keys), "left_anti"
    )


@dataclass(frozen=True)
class WindowMeasure:
    """A window function that can be computed per chunk of a group and merged across chunks."""

    in_chunk: Callable[[WindowSpec], Column]
    summarize: Callable[[Column], Column]
    from_other_chunks: Callable[[str, WindowSpec], Column]
    stitch: Callable[[Column, Column], Column]


def _cumulative_frame(window: WindowSpec, last: int = Window.currentRow) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, last)


def _unbounded_frame(window: WindowSpec) -> WindowSpec:
    return _cumulative_frame(window, Window.unboundedFollowing)


def running_sum(value: Column | str) -> WindowMeasure:
    """Return a measure for the cumulative sum, including the current row."""
    return WindowMeasure(
        in_chunk=lambda window: F.sum(value).over(_cumulative_frame(window)),
        summarize=lambda sort_key: F.sum(value),
        from_other_chunks=lambda summary, window: F.sum(summary).over(
            _cumulative_frame(window, -1)
        ),
        stitch=lambda local, offset: local + F.coalesce(offset, F.lit(0)),
    )


def position() -> WindowMeasure:
    """Return a measure for the 1-based row number within the group."""
    return running_sum(F.lit(1))


def group_sum(value: Column | str) -> WindowMeasure:
    """Return a measure for the sum over the entire group."""
    return WindowMeasure(
        in_chunk=lambda window: F.sum(value).over(_unbounded_frame(window)),
        summarize=lambda sort_key: F.sum(value),
        from_other_chunks=lambda summary, window: F.sum(summary).over(
            _unbounded_frame(window)
        ),
        stitch=lambda local, group_total: F.coalesce(group_total, local),
    )


def running_max(value: Column | str) -> WindowMeasure:
    """Return a measure for the cumulative maximum, including the current row."""
    return WindowMeasure(
        in_chunk=lambda window: F.max(value).over(_cumulative_frame(window)),
        summarize=lambda sort_key: F.max(value),
        from_other_chunks=lambda summary, window: F.max(summary).over(
            _cumulative_frame(window, -1)
        ),
        stitch=F.greatest,
    )


def previous_row(*columns: str) -> WindowMeasure:
    """Return a measure for a struct of the previous row's columns; null for a group's first row."""
    row = F.struct(*columns)
    return WindowMeasure(
        in_chunk=lambda window: F.lag(row).over(window),
        summarize=lambda sort_key: F.max_by(row, sort_key),
        from_other_chunks=lambda summary, window: F.lag(summary).over(window),
        stitch=F.coalesce,
    )


def next_row(*columns: str) -> WindowMeasure:
    """Return a measure for a struct of the next row's columns; null for a group's last row."""
    row = F.struct(*columns)
    return WindowMeasure(
        in_chunk=lambda window: F.lead(row).over(window),
        summarize=lambda sort_key: F.min_by(row, sort_key),
        from_other_chunks=lambda summary, window: F.lead(summary).over(window),
        stitch=F.coalesce,
    )


class ChunkedWindow:
    """Compute window functions over groups of any size in one lazy plan. Keys must not be null.

    Groups passed to :meth:`annotate` must be no larger than those in ``sized_by``. Groups of up to
    ``spark.nightaudit.maxWindowRows`` rows use a regular window. Larger groups are split into
    chunks at sampled range boundaries, and only one summary per chunk is combined across the
    group. Both paths produce the same result.
    """

    def __init__(self, keys: Sequence[str], sized_by: DataFrame) -> None:
        self._keys = list(keys)
        self._limit = _limit(sized_by, MAX_WINDOW_ROWS)
        self._large = SkewedKeys(keys, sized_by)

    def annotate(
        self, df: DataFrame, order_by: Sequence[str], **measures: WindowMeasure
    ) -> DataFrame:
        """Add one column per measure, with each group sorted by ``order_by`` ascending."""
        window = Window.partitionBy(*self._keys).orderBy(*order_by)
        window_cols = {
            name: measure.in_chunk(window) for name, measure in measures.items()
        }
        skewed_result = self._annotate_in_chunks(
            self._large.within(df), order_by, measures
        )
        return (
            self._large.outside(df).withColumns(window_cols).unionByName(skewed_result)
        )

    def _chunked(self, df: DataFrame, order_by: Sequence[str]) -> DataFrame:
        """Add ``_chunk``, derived only from row values so it is deterministic across task retries."""
        keyed = df.withColumn(
            "_place", F.struct(*order_by, F.xxhash64("*").alias("_hash"))
        )
        sample_interval = (
            f"greatest({self._limit}, _group_rows div {2 ** (_SEARCH_STEPS - 1)})"
        )
        boundaries = (
            self._large.with_sizes(keyed)
            .filter(f"_place._hash % {sample_interval} = 0")
            .groupBy(*self._keys)
            .agg(F.sort_array(F.collect_set("_place")).alias("_cuts"))
        )
        steps = ", ".join(str(2**power) for power in reversed(range(_SEARCH_STEPS)))
        binary_search = f"""aggregate(array({steps}), 0,
            (passed, step) -> passed + if(get(_cuts, passed + step - 1) <= _place, step, 0))"""
        joined = keyed.join(F.broadcast(boundaries), self._keys, "left")
        return joined.withColumn("_chunk", F.expr(binary_search)).drop(
            "_place", "_cuts"
        )

    def _annotate_in_chunks(
        self, df: DataFrame, order_by: Sequence[str], measures: dict[str, WindowMeasure]
    ) -> DataFrame:
        chunked = self._chunked(df, order_by)
        chunk_keys = ["_chunk", *self._keys]
        summaries = chunked.groupBy(*chunk_keys).agg(
            *(
                m.summarize(F.struct(*order_by)).alias(name)
                for name, m in measures.items()
            )
        )
        group_window = Window.partitionBy(*self._keys).orderBy("_chunk")
        cross_chunk_values = summaries.select(
            *chunk_keys,
            F.count("*").over(_unbounded_frame(group_window)).alias("_chunks"),
            *(
                m.from_other_chunks(name, group_window).alias(f"_{name}")
                for name, m in measures.items()
            ),
        ).filter("_chunks > 1")

        chunk_window = Window.partitionBy(*chunk_keys).orderBy(*order_by)
        merged_cols = {
            name: m.stitch(m.in_chunk(chunk_window), F.col(f"_{name}"))
            for name, m in measures.items()
        }
        return (
            chunked.join(cross_chunk_values, chunk_keys, "left")
            .withColumns(merged_cols)
            .select(*dict.fromkeys([*df.columns, *measures]))
        )


def exact_median(
    df: DataFrame, keys: Sequence[str], value: str, sized_by: DataFrame | None = None
) -> DataFrame:
    """Return the exact ``median`` of a decimal column per key, averaging the two middle values.

    Spark's ``median`` holds all values of a group in one task's memory. This uses cumulative value
    counts instead. See :class:`ChunkedWindow` for ``sized_by``.
    """
    counts = df.groupBy(*keys, value).agg(F.count("*").alias("times"))
    ranked = ChunkedWindow(keys, df if sized_by is None else sized_by).annotate(
        counts, [value], through=running_sum("times"), size=group_sum("times")
    )
    middle_values = ranked.filter(
        "2 * through >= size and 2 * (through - times) <= size"
    )
    return build_lookup_table(middle_values, keys, F.avg(value).alias("median"))
