"""Quality rules based on tokenizer fertility: low-quality text tokenizes differently from prose.

Each text is tokenized with two public vocabularies: a SentencePiece model with byte fallback and a
multilingual byte-level BPE. A text is rejected if a metric falls outside the expected band for its
stratum (language, script and length class). Bands are fitted from histograms over all documents.
"""

from __future__ import annotations

import base64
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tiktoken
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from nightaudit.llm.frames import (
    WorkerSingleton,
    broadcast_if_small,
    staged,
    read_vocabulary_file,
    with_measures,
)
from nightaudit.llm.words import (
    WordCache,
    DictionaryEncodedWords,
    hash_strings,
    sizes_to_offsets,
)
from nightaudit.operators.groups import build_lookup_table

# Unicode blocks containing each script's letters, as inclusive code point ranges.
SCRIPTS = {
    "latin": [(0x41, 0x5A), (0x61, 0x7A), (0xC0, 0x24F), (0x1E00, 0x1EFF)],
    "greek": [(0x370, 0x3FF), (0x1F00, 0x1FFF)],
    "cyrillic": [(0x400, 0x52F)],
    "armenian": [(0x530, 0x58F)],
    "hebrew": [(0x590, 0x5FF)],
    "arabic": [(0x600, 0x77F)],
    "indic": [(0x900, 0xDFF)],
    "southeast_asian": [(0xE00, 0x109F), (0x1780, 0x17FF)],
    "georgian": [(0x10A0, 0x10FF)],
    "ethiopic": [(0x1200, 0x139F)],
    "cjk": [(0x3040, 0x9FFF)],
    "hangul": [(0xAC00, 0xD7AF)],
}
# Fallback bands: metric ranges for prose in each script with the default vocabularies, widened by
# a safety margin and to allow for embedded Latin words.
_SCRIPT_MEASURES = (
    "chars_per_piece",
    "chars_per_token",
    "fallback_share",
    "token_entropy",
)
_SCRIPT_BANDS = {
    "latin": ((0.95, 6.0), (1.2, 6.0), (0.0, 0.2), (3.5, 12.0)),
    "greek": ((0.7, 1.9), (1.2, 3.5), (0.0, 0.2), (3.7, 7.5)),
    "cyrillic": ((0.9, 5.0), (0.9, 6.0), (0.0, 0.3), (4.0, 12.0)),
    "armenian": ((0.65, 1.8), (0.6, 1.7), (0.0, 0.3), (3.8, 7.5)),
    "hebrew": ((0.65, 2.3), (0.75, 3.3), (0.0, 0.3), (3.8, 7.5)),
    "arabic": ((0.55, 2.0), (0.7, 3.5), (0.0, 0.4), (3.4, 7.5)),
    "indic": ((0.27, 2.5), (0.27, 3.1), (0.0, 1.0), (2.9, 7.5)),
    "southeast_asian": ((0.27, 2.1), (0.27, 2.5), (0.0, 1.0), (2.9, 8.0)),
    "georgian": ((0.7, 1.9), (0.3, 0.8), (0.0, 0.2), (3.6, 7.5)),
    "ethiopic": ((0.27, 0.8), (0.27, 0.7), (0.0, 1.0), (3.3, 6.5)),
    "cjk": ((0.54, 2.4), (0.6, 2.8), (0.0, 0.5), (4.4, 12.0)),
    "hangul": ((0.53, 1.6), (0.85, 2.6), (0.0, 0.5), (4.3, 9.5)),
}
# Minimum number of distinct documents needed to estimate a language's offset within its script.
_MIN_OWN_PEERS = 5
_STRATUM_KEYS = ["lang", "script", "length_class"]

_SYMBOLS = b"#*$%&|<>"
_REPEAT_NGRAM_SIZE = 8
_CACHE_BYTES = 16 << 20
# Pre-tokenization pattern that byte-level BPE applies before merging.
_SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
_MEASURES_SCHEMA = (
    "n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, "
    "n_repeat_words bigint, script string, n_pieces bigint, chars_per_piece double, "
    "chars_per_token double, fallback_share double, token_entropy double"
)


@dataclass(frozen=True)
class Band:
    """The accepted range for a metric.

    A fitted band extends ``deviations`` robust standard deviations on each side of the median. Its
    half-width is at least ``least_share`` of the median plus ``least_reach``, so many identical
    documents cannot collapse it. ``growth`` is the maximum increase in the metric when the text
    length doubles. ``low`` and ``high`` are the fallback bounds for scripts with no fixed band.
    """

    measure: str
    low: float
    high: float
    least_share: float = 0.0
    least_reach: float = 0.0
    deviations: float = 4.5
    growth: float = 0.0


BANDS = (
    Band("chars_per_piece", low=0.7, high=8.0, least_share=0.15),
    Band("chars_per_token", low=1.2, high=8.0, least_share=0.15),
    Band("fallback_share", low=0.0, high=0.2, least_reach=0.1),
    Band("token_entropy", low=3.5, high=16.0, least_share=0.1, growth=1.0),
)


class _TextProfiler:
    """Computes text metrics, treating words as separated by single spaces."""

    def __init__(self, piece_model: bytes, byte_ranks: bytes) -> None:
        sp_model = sentencepiece.SentencePieceProcessor(model_proto=piece_model)
        lines = map(bytes.split, byte_ranks.splitlines())
        ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
        bpe = tiktoken.Encoding(
            "fertility",
            pat_str=_SPLIT_PATTERN,
            mergeable_ranks=ranks,
            special_tokens={},
        )
        self._is_byte = np.array(sp_model.is_byte(list(range(len(sp_model)))))
        self._pieces = WordCache(
            lambda words: sp_model.encode(words, num_threads=1), _CACHE_BYTES
        )
        self._tokens = WordCache(
            lambda words: [bpe.encode_ordinary(f" {word}") for word in words],
            _CACHE_BYTES,
        )
        self._script_names = pa.array(["none", *SCRIPTS])
        self._script_of = np.zeros(0x110000, np.uint8)
        for script_id, blocks in enumerate(SCRIPTS.values(), 1):
            for first, last in blocks:
                self._script_of[first : last + 1] = script_id

    def measure(self, texts: pa.Array) -> dict[str, object]:
        words = DictionaryEncodedWords.of(texts)
        hashes = hash_strings(words.distinct)
        lengths = pc.utf8_length(words.distinct).to_numpy()
        chars = words.totals(lengths[words.codes])
        token_counts = pc.list_value_length(
            self._tokens.ids(words.distinct, hashes)
        ).to_numpy()

        ids = words.joined(self._pieces.ids(words.distinct, hashes))
        n_pieces = np.diff(ids.offsets.to_numpy()).astype(np.int64)
        keys = np.repeat(np.arange(len(texts)), n_pieces) << 32 | ids.values.to_numpy()
        keys, counts = np.unique(keys, return_counts=True)
        text_indices = keys >> 32
        piece_ids = keys & 0xFFFFFFFF
        probabilities = counts / n_pieces[text_indices]

        def expected_value(per_piece: np.ndarray) -> np.ndarray:
            return np.bincount(
                text_indices, probabilities * per_piece, len(texts)
            ).astype(float)

        raw_texts = texts.cast(pa.binary()).to_pylist()
        return {
            "n_words": words.counts,
            "word_chars": chars,
            "n_symbols": [
                len(text) - len(text.translate(None, _SYMBOLS)) for text in raw_texts
            ],
            "n_dup_lines": [_count_duplicate_lines(text) for text in raw_texts],
            "n_repeat_words": words.totals(
                words.in_repeated_window(_REPEAT_NGRAM_SIZE)
            ),
            "script": self._main_scripts(words, lengths),
            "n_pieces": n_pieces,
            "chars_per_piece": chars / np.maximum(n_pieces, 1),
            "chars_per_token": chars
            / np.maximum(words.totals(token_counts[words.codes]), 1),
            "fallback_share": expected_value(self._is_byte[piece_ids]),
            "token_entropy": expected_value(np.log2(1 / probabilities)),
        }

    def _main_scripts(
        self, words: DictionaryEncodedWords, lengths: np.ndarray
    ) -> pa.Array:
        """Return each text's dominant script, weighting words by their character count."""
        joined = "".join(words.distinct.to_numpy(zero_copy_only=False))
        char_scripts = self._script_of[np.frombuffer(joined.encode("utf-32-le"), "<u4")]
        scripts = np.maximum.reduceat(char_scripts, sizes_to_offsets(lengths)[:-1])
        n_scripts = len(self._script_names)
        bins = words.text_numbers() * n_scripts + scripts[words.codes]
        chars = np.bincount(
            bins, (lengths * (scripts > 0))[words.codes], len(words) * n_scripts
        )
        return self._script_names.take(chars.reshape(-1, n_scripts).argmax(axis=1))


def _count_duplicate_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))


def measure(
    docs: DataFrame,
    piece_model_path: str | None = None,
    byte_ranks_path: str | None = None,
) -> DataFrame:
    """Add counts and fertility metrics for each full text. All are 0 for null and empty texts.

    Counts: ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` (non-blank lines that
    duplicate an earlier one), ``n_repeat_words`` (words in repeated 8-grams) and ``n_pieces``.
    Metrics: ``chars_per_piece``, ``fallback_share`` and ``token_entropy`` (in bits) from the
    SentencePiece model, and ``chars_per_token`` from the byte-level BPE. Also adds the dominant
    ``script``.
    """
    profiler = WorkerSingleton(
        docs.sparkSession,
        _TextProfiler,
        read_vocabulary_file(piece_model_path, "piece_bpe_32k.model"),
        read_vocabulary_file(byte_ranks_path, "byte_bpe_multi_50k.tiktoken"),
    )
    return with_measures(
        docs, "text", lambda texts: profiler.get().measure(texts), _MEASURES_SCHEMA
    )


def apply_quality_rules(
    metrics_df: DataFrame,
    bands: tuple[Band, ...] = BANDS,
    min_words: int = 20,
    max_repeat_percent: int = 30,
    min_peers: int = 50,
) -> DataFrame:
    """Add the ``base_failed``, ``out_of_band`` (names of failing metrics) and ``kept`` columns.

    Expects the output of :func:`measure` with a ``lang`` column. The input is staged to storage, so
    drop the text column first. Documents with too few words or too many repeated words fail the
    base rules. The rest are compared with their peers: documents of the same language and script
    whose word count is within a factor of two. A null language forms its own group.

    With fewer than ``min_peers`` distinct peers, the nearest length classes of that language and
    script are pooled. If that is still too few, the band is fitted on the whole script and shifted
    by the language's offset. A language with fewer than five documents is allowed the full range of
    offsets seen in its script. The fixed band applies only if the script has too few documents.
    """
    df = staged(metrics_df.drop("base_failed", "out_of_band", "kept")).select(
        F.struct("*").alias("row"),
        F.coalesce("lang", F.lit("")).alias("lang"),
        "script",
        F.length(F.bin("n_words")).alias("length_class"),
        (
            (F.col("n_words") < min_words)
            | (100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words"))
        ).alias("base_failed"),
    )
    fitted_bands = _fit_bands(df, bands, min_peers)

    violations = []
    for band in bands:
        value, (fixed_low, fixed_high) = F.col("row")[band.measure], _fixed_limits(band)
        low = F.coalesce(F.col(band.measure)["low"], fixed_low)
        high = F.coalesce(F.col(band.measure)["high"], fixed_high)
        violations.append(F.when(~value.between(low, high), band.measure))
    return (
        df.join(fitted_bands, _STRATUM_KEYS, "left")
        .select(
            "row.*",
            "base_failed",
            F.array_compact(F.array(*violations)).alias("out_of_band"),
        )
        .withColumn("kept", F.expr("not base_failed and size(out_of_band) = 0"))
    )


def _fixed_limits(band: Band) -> tuple[Column, Column]:
    """Return the fixed lower and upper bounds for each row's ``script``."""
    limits = F.lit([float(band.low), float(band.high)])
    if band.measure in _SCRIPT_MEASURES:
        metric_index = _SCRIPT_MEASURES.index(band.measure)
        script_limits = F.lit(
            [list(ranges[metric_index]) for ranges in _SCRIPT_BANDS.values()]
        )
        limits_by_script = F.map_from_arrays(F.lit(list(_SCRIPT_BANDS)), script_limits)
        limits = F.coalesce(F.try_element_at(limits_by_script, "script"), limits)
    return limits[0], limits[1]


def _fit_bands(df: DataFrame, bands: tuple[Band, ...], min_peers: int) -> DataFrame:
    """Fit each metric's ``low`` and ``high`` bounds for every stratum with enough peers."""
    histogram = staged(_histogram(df, [band.measure for band in bands]))
    language_pools = _nearest_pools(
        histogram, ["lang", "script"], min_peers
    ).withColumns(
        {"least_offset": F.lit(0.0), "greatest_offset": F.lit(0.0), "choice": F.lit(1)}
    )
    # Texts without a known script are not comparable across languages.
    script_pools = _script_pools(histogram.filter("script != 'none'"), min_peers)
    pools = language_pools.unionByName(script_pools.withColumn("choice", F.lit(2)))

    limits = []
    for band in bands:
        priority = F.when(F.col("measure") == band.measure, F.col("choice"))
        limits.append(F.min_by(_limits(band), priority).alias(band.measure))
    return build_lookup_table(pools, _STRATUM_KEYS, *limits)


def _histogram(df: DataFrame, metrics: list[str]) -> DataFrame:
    """Count distinct documents passing the base rules per stratum, ``measure`` and ``value``."""
    fields = (f"row.{name}" for name in ("word_chars", *metrics))
    distinct_docs = df.select(*_STRATUM_KEYS, "base_failed", *fields).distinct()
    # Spark's exact percentile counts each distinct value, so rounding bounds its state.
    values = F.map_from_arrays(
        F.lit(metrics), F.array(*(F.round(m, 2) for m in metrics))
    )
    exploded_metrics = F.explode(values.cast("map<string, double>")).alias(
        "measure", "value"
    )
    return (
        distinct_docs.select(*_STRATUM_KEYS, "base_failed", exploded_metrics)
        .groupBy(*_STRATUM_KEYS, "measure", "value")
        .agg(F.count_if(~F.col("base_failed")).alias("peers"))
    )


def _summary_aggregates() -> list[Column]:
    quartiles = F.percentile("value", [0.25, 0.5, 0.75], F.col("peers"))
    return [F.sum("peers").alias("pooled"), quartiles.alias("quartiles")]


def _nearest_pools(
    histogram: DataFrame, group_cols: list[str], min_peers: int
) -> DataFrame:
    """Compute ``quartiles`` per group and length class, pooling the nearest classes as needed.

    Classes are added until the pool has ``min_peers`` peers. ``longer_by`` is the mean length class
    of those peers minus the target length class.
    """
    keys = [*group_cols, "measure"]
    counts = histogram.groupBy(*keys, "length_class", "value").agg(
        F.sum("peers").alias("peers")
    )
    classes = counts.groupBy(*keys, F.col("length_class").alias("peer_class")).agg(
        F.sum("peers").alias("size"),
        F.collect_list(F.struct("value", "peers")).alias("values"),
    )
    gap = F.col("peer_class") - F.col("length_class")
    by_distance = Window.partitionBy(*keys, "length_class").orderBy(F.abs(gap))
    n_closer_peers = F.sum("size").over(
        by_distance.rangeBetween(Window.unboundedPreceding, -1)
    )
    return (
        classes.withColumn(
            "all", F.collect_list("peer_class").over(Window.partitionBy(*keys))
        )
        .withColumn("length_class", F.explode("all"))
        .withColumn("nearer", F.coalesce(n_closer_peers, F.lit(0)))
        .filter((gap == 0) | (F.col("nearer") < min_peers))
        .select(*keys, "length_class", gap.alias("gap"), F.inline("values"))
        .groupBy(*keys, "length_class")
        .agg(
            *_summary_aggregates(),
            F.expr("try_divide(sum(gap * peers), sum(peers)) as longer_by"),
        )
        .filter(F.col("pooled") >= max(min_peers, 1))
        .drop("pooled")
    )


def _script_pools(histogram: DataFrame, min_peers: int) -> DataFrame:
    """Return the script-level pool and the allowed range of language offsets for each stratum.

    Each language's offset is subtracted before pooling. Otherwise, variance between languages would
    widen the band until low-quality text passes, or a dominant language would make the others
    outliers.
    """
    pool_keys = ["script", "measure", "length_class"]
    lang_keys = ["lang", "script", "measure"]
    q1, median, q3 = (F.col("quartiles")[i] for i in range(3))
    # Use the value closest to zero in the interquartile range, so outliers do not shift the band.
    offset = F.greatest(q1, F.least(q3, F.lit(0.0)))
    offsets = staged(
        histogram.join(_nearest_pools(histogram, ["script"], min_peers), pool_keys)
        .withColumn("value", F.round(F.col("value") - median, 2))
        .groupBy(*lang_keys)
        .agg(*_summary_aggregates())
        .filter(F.col("pooled") >= _MIN_OWN_PEERS)
        .select(*lang_keys, offset.alias("offset"))
    )
    offset_ranges = offsets.groupBy("script", "measure").agg(
        F.min("offset").alias("least_offset"), F.max("offset").alias("greatest_offset")
    )
    with_offsets = histogram.join(offsets, lang_keys, "left")
    aligned = with_offsets.withColumn(
        "value", F.expr("round(value - coalesce(offset, 0), 2)")
    )
    bounds = {
        name: F.coalesce("offset", name, F.lit(0.0))
        for name in offset_ranges.columns[2:]
    }
    return (
        with_offsets.select(*_STRATUM_KEYS, "measure", "offset")
        .distinct()
        .join(_nearest_pools(aligned, ["script"], min_peers), pool_keys)
        .join(F.broadcast(offset_ranges), ["script", "measure"], "left")
        .withColumns(bounds)
        .drop("offset")
    )


def _limits(band: Band) -> Column:
    """Derive a stratum's ``low`` and ``high`` from its pool, adjusted for length and language."""
    q1, median, q3 = (F.col("quartiles")[i] for i in range(3))
    spread = band.deviations * ((q3 - q1) / 1.349)
    halvings, doublings = (
        F.greatest(sign * F.col("longer_by"), F.lit(0.0)) for sign in (1, -1)
    )

    def min_margin(centre: Column) -> Column:
        return band.least_share * centre + band.least_reach

    # Halving the word count doubles a metric's variance.
    scaled_spread = spread * F.pow(2.0, halvings / 2)
    min_centre = median + F.col("least_offset")
    max_centre = median + F.col("greatest_offset")
    low = min_centre - F.greatest(
        scaled_spread, min_margin(min_centre) + band.growth * halvings
    )
    high = max_centre + F.greatest(
        scaled_spread, min_margin(max_centre) + band.growth * doublings
    )

    # Clamp the adjusted bounds to the range spanned by the pool's unadjusted band and the fixed one.
    margin, (fixed_low, fixed_high) = F.greatest(
        spread, min_margin(median)
    ), _fixed_limits(band)
    return F.struct(
        F.greatest(low, F.least(median - margin, fixed_low)).alias("low"),
        F.least(high, F.greatest(median + margin, fixed_high)).alias("high"),
    )


def drop_rejected(docs: DataFrame, bands: tuple[Band, ...] = BANDS) -> DataFrame:
    """Return the rows that pass :func:`apply_quality_rules`.

    Rows with null or duplicate ids are evaluated independently.
    """
    join_key = F.struct("doc_id", F.xxhash64("text", "lang").alias("content"))
    metrics_df = measure(docs.select(join_key.alias("identity"), "lang", "text")).drop(
        "text"
    )
    rejected = staged(
        apply_quality_rules(metrics_df, bands)
        .filter("not kept")
        .select("identity")
        .distinct()
    )
    keyed_docs = docs.select(F.struct("*").alias("row"), join_key.alias("identity"))
    return keyed_docs.join(
        broadcast_if_small(rejected, 2), "identity", "left_anti"
    ).select("row.*")
