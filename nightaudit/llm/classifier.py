"""A quality classifier trained on graded ratings, using ordinal regression on hashed text features.

All grades share one weight vector, which gives each text a score. Ordered thresholds convert the
score into the probability of reaching each grade, and these sum to the expected grade.

The hashed features are word and stem frequencies, the fraction of each word shape (``Aa,`` or
``A!!``), the fraction of words in repeated n-grams, and a length bucket.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nightaudit.llm import ordinal
from nightaudit.llm.frames import staging, with_measures
from nightaudit.llm.ordinal import SparseRows
from nightaudit.llm.words import (
    DictionaryEncodedWords,
    hash_strings,
    mix64,
    sizes_to_offsets,
)

_HASH_BITS = 40
_PUNCTUATION = "!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~¡¿«»‘’“”„…–—"
# Scale up fraction features so that they can outweigh a word under the same regularization penalty.
_SHARE_SCALE = 20.0
# Normalize term counts by length so that a long text is not penalized more than a similar short
# one. Term frequency is damped for short texts and capped for the most common words.
_RATE_SCALE, _SHORT_TEXT = 400, 100
_STEM_CHARS = 5
# Minimum chi-square statistic for a feature's association with the grades.
_MIN_EVIDENCE = 15
_REPEAT_NGRAM_SIZES = (2, 5)


def _word_shapes(words: pa.Array) -> pa.Array:
    """Encode each word's case, whether it is alphabetic or numeric, and trailing punctuation."""
    trimmed = pc.utf8_trim(words, _PUNCTUATION)
    checks = (pc.utf8_is_lower, pc.utf8_is_upper, pc.utf8_is_alpha, pc.utf8_is_digit)
    flags = sum(
        check(trimmed).to_numpy(zero_copy_only=False) << bit
        for bit, check in enumerate(checks)
    )
    suffix = pc.utf8_slice_codeunits(words, -3)
    num_punct = pc.subtract(
        pc.utf8_length(suffix), pc.utf8_length(pc.utf8_rtrim(suffix, _PUNCTUATION))
    )
    last_punct = pc.if_else(
        pc.greater(num_punct, 0), pc.utf8_slice_codeunits(words, -1), ""
    )
    return pc.binary_join_element_wise(
        pc.cast(flags, "string"), pc.binary_repeat(last_punct, num_punct), " "
    )


def hashed_features(texts: pa.Array) -> SparseRows:
    """Return each text's features, sorted by row and hash. Texts without words have no features."""
    words = DictionaryEncodedWords.of(texts)
    text_idx = words.text_numbers()
    nonempty_rows = np.flatnonzero(words.counts)
    word_weight = _SHARE_SCALE / np.maximum(words.counts, 1)

    def pack_keys(rows: np.ndarray, hashes: np.ndarray) -> np.ndarray:
        return rows << _HASH_BITS | (hashes >> (64 - _HASH_BITS)).astype(np.int64)

    def count_features(features: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        encoded = features.dictionary_encode()
        hashes = hash_strings(encoded.dictionary)[encoded.indices.to_numpy()]
        return np.unique(pack_keys(text_idx, hashes[words.codes]), return_counts=True)

    normalized = pc.utf8_lower(pc.utf8_trim(words.distinct, _PUNCTUATION))
    stems = pc.binary_join_element_wise(
        pc.utf8_slice_codeunits(normalized, 0, _STEM_CHARS), "", " "
    )
    term_keys, term_counts = map(
        np.concatenate, zip(count_features(normalized), count_features(stems))
    )
    term_freqs = (
        term_counts
        * _RATE_SCALE
        / (words.counts + _SHORT_TEXT)[term_keys >> _HASH_BITS]
    )
    shape_keys, shape_counts = count_features(_word_shapes(words.distinct))
    length_hashes = mix64(np.log2(2 * words.counts[nonempty_rows]).astype(np.uint64))
    feature_groups = [
        (term_keys, np.minimum(term_freqs, _RATE_SCALE / _SHORT_TEXT)),
        (shape_keys, shape_counts * word_weight[shape_keys >> _HASH_BITS]),
        (pack_keys(nonempty_rows, length_hashes), np.ones(len(nonempty_rows))),
    ]
    for n in _REPEAT_NGRAM_SIZES:
        repetition = words.totals(words.in_repeated_window(n)) * word_weight
        feature_groups.append(
            (
                pack_keys(nonempty_rows, hash_strings(pa.array([f"repeat {n}"]))),
                repetition[nonempty_rows],
            )
        )
    keys, values = map(np.concatenate, zip(*feature_groups))
    order = np.argsort(keys, kind="stable")
    return SparseRows(*np.divmod(keys[order], 1 << _HASH_BITS), values[order])


def _restrict_to_features(x: SparseRows, features: np.ndarray) -> SparseRows:
    """Filter ``x`` to the sorted ``features`` and reindex its columns by position in that array."""
    column = (
        pc.index_in(x.column, pa.array(features, pa.int64())).fill_null(-1).to_numpy()
    )
    is_known = column >= 0
    return SparseRows(
        x.row[is_known], column[is_known].astype(np.int64), x.value[is_known]
    )


@dataclass(frozen=True)
class GradeModel:
    """An ordinal model: ``weights`` for hashed ``features`` and ascending grade ``thresholds``."""

    features: np.ndarray
    weights: np.ndarray
    thresholds: np.ndarray

    def tail_probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return one row per text, where column ``k`` is the probability of a grade above ``k``."""
        x = hashed_features(texts)
        known = _restrict_to_features(x, self.features)
        score = np.bincount(
            known.row, known.value * self.weights[known.column], len(texts)
        )
        score = np.where(np.bincount(x.row, minlength=len(texts)) > 0, score, -np.inf)
        return ordinal.sigmoid(score[:, None] - self.thresholds)

    def grade(
        self,
        docs: DataFrame,
        min_grade: int | None = None,
        min_probability: float = 0.5,
    ) -> DataFrame:
        """Add the ``expected_grade``, ``tail_probability`` and ``kept`` columns.

        ``tail_probability`` is the probability of a grade of at least ``min_grade``, which defaults
        to the highest grade. Each row is scored on its text alone, with no shuffle. Null texts and
        texts without words get the lowest grade.
        """
        min_grade = len(self.thresholds) if min_grade is None else min_grade
        if not 0 < min_grade <= len(self.thresholds):
            raise ValueError(f"min_grade must lie between 1 and {len(self.thresholds)}")

        def score_batch(texts: pa.Array) -> dict[str, np.ndarray]:
            tail_probs = self.tail_probabilities(texts)
            return {
                "expected_grade": tail_probs.sum(axis=1),
                "tail_probability": tail_probs[:, min_grade - 1],
                "kept": tail_probs[:, min_grade - 1] >= min_probability,
            }

        schema = "expected_grade double, tail_probability double, kept boolean"
        return with_measures(docs, "text", score_batch, schema)


def ratings_from_labels(labels: DataFrame) -> DataFrame:
    """Map ``quality`` and ``toxic`` flags to grades: 0 junk, 1 well-formed but toxic, 2 clean."""
    grade_expr = (
        "case when quality = 0 then 0 when quality = 1 then 2 - toxic end as grade"
    )
    return labels.selectExpr("doc_id", grade_expr)


def fit(
    docs: DataFrame,
    ratings: DataFrame,
    grades: int = 3,
    max_examples: int = 20_000,
    max_features: int = 2_048,
    max_entries: int = 2_000_000,
    penalty: float = 0.5,
) -> GradeModel:
    """Train a model on ``ratings``: ``doc_id`` and a ``grade`` from 0 (worst) to ``grades - 1``.

    Training uses at most ``max_examples`` rated documents, sampled by the hash of their IDs. Spark
    ranks their features by association with the grades and selects the top ones, up to
    ``max_features`` features and ``max_entries`` non-zero values in total.

    Ratings with nulls, out-of-range grades or no text are ignored. If a document has several
    ratings, the lowest is used. With no ratings, the model keeps every text that contains a word.
    """
    valid_df = ratings.filter(
        F.col("grade").between(0, grades - 1) & F.col("doc_id").isNotNull()
    )
    min_grades_df = valid_df.groupBy("doc_id").agg(
        F.min("grade").cast("int").alias("grade")
    )
    sample_df = min_grades_df.orderBy(F.xxhash64("doc_id")).limit(max_examples)
    texts = docs.select("doc_id", "text").join(F.broadcast(sample_df), "doc_id")
    featurized_df = with_measures(
        texts,
        "text",
        _extract_feature_arrays,
        "hashes array<bigint>, values array<float>",
    )

    with staging(docs.sparkSession) as stage:
        train_df = stage(
            featurized_df.filter("size(hashes) > 0")
            .drop("text")
            .dropDuplicates(["doc_id"])
        )
        label_table = train_df.select("doc_id", "grade").toArrow().sort_by("doc_id")
        doc_ids, y = (column.to_numpy() for column in label_table.columns)
        entries_df = train_df.select(
            "doc_id", "grade", F.inline(F.arrays_zip("hashes", "values"))
        )
        features = _select_top_features(entries_df, y, max_features, max_entries)
        x = _design_matrix(entries_df, doc_ids, features)
    pa.default_memory_pool().release_unused()
    return GradeModel(features, *ordinal.fit(x, y, len(features), grades, penalty))


def _design_matrix(
    entries_df: DataFrame, doc_ids: np.ndarray, features: np.ndarray
) -> SparseRows:
    """Collect the selected features as a sparse matrix, sorted to keep training deterministic."""
    rows_df, columns_df = (
        entries_df.sparkSession.createDataFrame(
            pa.table(
                {join_key: values, index_col: np.arange(len(values), dtype=np.int32)}
            )
        )
        for join_key, values, index_col in (
            ("doc_id", doc_ids, "row"),
            ("hashes", features, "column"),
        )
    )
    indexed_df = entries_df.join(F.broadcast(columns_df), "hashes").join(
        F.broadcast(rows_df), "doc_id"
    )
    matrix = indexed_df.select("row", "column", "values").toArrow()
    matrix = matrix.sort_by([("row", "ascending"), ("column", "ascending")])
    return SparseRows(*(column.to_numpy() for column in matrix.columns))


def _extract_feature_arrays(texts: pa.Array) -> dict[str, pa.Array]:
    x = hashed_features(texts)
    offsets = sizes_to_offsets(np.bincount(x.row, minlength=len(texts))).astype(
        np.int32
    )
    return {
        "hashes": pa.ListArray.from_arrays(offsets, x.column),
        "values": pa.ListArray.from_arrays(offsets, x.value.astype(np.float32)),
    }


def _select_top_features(
    entries_df: DataFrame, y: np.ndarray, max_features: int, max_entries: int
) -> np.ndarray:
    """Return the sorted hashes of the features whose variance is best explained by the grades."""
    if not len(y):
        return np.empty(0, np.int64)
    # Round to whole numbers so that sums are order-independent and the selection is deterministic.
    value = F.round(F.col("values") * 1000).cast("double")
    mean_sum_sq = F.sum(value) ** 2 / len(y)
    group_sum_sq = sum(
        F.sum(F.when(F.col("grade") == grade, value).otherwise(0)) ** 2 / num_examples
        for grade, num_examples in enumerate(np.bincount(y).tolist())
        if num_examples
    )
    explained_ratio = F.try_divide(
        group_sum_sq - mean_sum_sq, F.sum(value * value) - mean_sum_sq
    )
    ranked = (
        entries_df.groupBy("hashes")
        .agg(explained_ratio.alias("explained"), F.count("*").alias("entries"))
        .filter(f"entries > 1 and explained * {len(y)} > {_MIN_EVIDENCE}")
        .orderBy(F.desc("explained"), "hashes")
        .limit(max_features)
        .toArrow()
    )
    return np.sort(
        ranked["hashes"].to_numpy()[np.cumsum(ranked["entries"]) <= max_entries]
    )
