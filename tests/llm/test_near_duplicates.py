from __future__ import annotations

import random
from itertools import combinations, pairwise

import numpy as np
import pytest

from nightaudit.llm import near_duplicates, queries, sql
from nightaudit.llm.components import connected_components
from nightaudit.llm.frames import staged
from nightaudit.llm.odd_sketch import SimilarityConfig, hamming_distances
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    run_sql,
    with_clashing_columns,
    split_words,
)
from tests.support.compare import assert_same_rows, collect_tuples


def apply_random_edits(text: str, num_edits: int, seed: object) -> str:
    rng = random.Random(str(seed))
    words = text.split()
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"edit{rng.random()}"
    return " ".join(words)


def brute_force_groups(texts: list[str | None], width: int) -> list[tuple]:
    shingle_sets = []
    for text in texts:
        words = [word.encode().lower() for word in split_words(text)]
        starts = range(max(len(words) - width + 1, bool(words)))
        shingle_sets.append({tuple(words[start : start + width]) for start in starts})
    group_ids = list(range(len(texts)))
    for (i, left), (j, right) in combinations(enumerate(shingle_sets), 2):
        if left and 100 * len(left & right) >= 80 * len(left | right):
            low, high = sorted((group_ids[i], group_ids[j]))
            group_ids = [
                low if group_id == high else group_id for group_id in group_ids
            ]
    return [
        (i, len(shingle_sets[i]), group_ids[i], group_ids[i] == i)
        for i in range(len(texts))
    ]


def test_query_matches_reference_sql(spark, data_root):
    actual = queries.near_duplicate_groups(spark, str(data_root / "sf0.01"))
    assert_same_rows(actual, run_sql(sql.NEAR_DUPLICATE_GROUPS, data_root / "sf0.01"))


@pytest.mark.parametrize("width", [2, 5])
def test_near_threshold_groups_match_brute_force_with_small_comparison_blocks(
    spark, width
):
    variants = [
        apply_random_edits(generate_text("family"), 1 + seed % (24 // width), seed)
        for seed in range(150)
    ]
    chain = [generate_text("chain")]
    for step in range(12):
        chain.append(apply_random_edits(chain[-1], 10 // width, step))
    exactly_at_threshold = ["p q r s t", "p q r s t u", "P Q R S T"]
    long_text = generate_text("long", 20_000)
    texts = [
        *variants,
        *chain,
        *exactly_at_threshold,
        *EDGE_CASE_TEXTS * 2,
        long_text,
        f"{long_text} end",
    ]
    random.Random(width).shuffle(texts)
    actual = near_duplicates.duplicate_groups(
        documents(spark, texts), SimilarityConfig(width), meeting_shingles=9_000
    )
    assert collect_tuples(actual) == brute_force_groups(texts, width)


@pytest.mark.parametrize("shared", [800, 900, 980])
def test_odd_sketches_estimate_high_similarity_without_false_negatives(shared):
    config = SimilarityConfig()
    num_unique = (1000 - shared) // 2
    unions = np.random.default_rng(shared).integers(0, 2**64, (300, 1000), np.uint64)
    left, right = (
        config.minhashes([*sets])
        for sets in (unions[:, num_unique:], unions[:, :-num_unique])
    )
    estimates = config.estimate(
        hamming_distances(*map(config.odd_sketches, (left, right)))
    )
    assert estimates.mean() == pytest.approx(shared / 1000, abs=0.005)
    assert estimates.std() < 0.06 * (1 - shared / 1000) ** 0.5
    assert estimates.min() > config.lowest_estimate()
    assert (config.band_keys(left) == config.band_keys(right)).any(axis=1).all()


def test_connected_components_of_shuffled_path_and_star_graphs(spark):
    path = random.Random(0).sample(range(200), 200)
    edges = [
        *pairwise(path),
        *((999, leaf) for leaf in range(500, 900)),
        (7, 7),
        (999, 500),
    ]
    actual = connected_components(
        spark.createDataFrame(edges, "a bigint, b bigint"), staged
    )
    expected = [(node, 0) for node in range(1, 200)] + [
        (n, 500) for n in [*range(501, 900), 999]
    ]
    assert collect_tuples(actual) == expected


def test_keeps_one_row_per_group_and_preserves_columns(spark, either_join):
    text_a = generate_text(1)
    text_b = generate_text(2)
    texts = [
        text_a,
        apply_random_edits(text_a, 1, 0),
        text_a,
        text_b,
        text_b,
        None,
        None,
        text_a,
    ]
    docs = with_clashing_columns(documents(spark, texts, [5, 3, 9, 4, 4, 6, 7, None]))
    deduped = near_duplicates.drop_near_duplicates(docs)
    assert deduped.columns == docs.columns
    assert collect_tuples(deduped, "doc_id") == [(None,), (3,), (4,), (6,), (7,)]


def test_empty_input_returns_no_groups(spark):
    assert near_duplicates.duplicate_groups(documents(spark, [])).count() == 0
