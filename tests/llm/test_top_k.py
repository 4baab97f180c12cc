from __future__ import annotations

import math
import random

from nightaudit.llm import queries, sql, top_k
from tests.llm.corpus import run_sql, with_clashing_columns
from tests.support.compare import assert_same_rows, collect_tuples

EMBEDDINGS_SCHEMA = "vec_id bigint, embedding array<float>"


def test_nearest_vectors_matches_sql(spark, data_root):
    result_df = queries.nearest_vectors(spark, str(data_root / "sf0.1"))
    assert_same_rows(result_df, run_sql(sql.NEAREST_VECTORS, data_root / "sf0.1"))


def test_multi_block_search_matches_brute_force_on_sparse_vectors_with_ties(spark):
    rng = random.Random(1)
    values = [0.0, 0.0, 0.0, 0.25, -0.5, 2**-10, -(2**-10), 4096.0]
    vectors = {i: rng.choices(values, k=rng.randint(0, 6)) for i in range(-20, 100)}
    invalid_vectors = [None, [1.0, None], [math.nan], [math.inf], [-math.inf, 1.0]]
    rows = [
        *vectors.items(),
        (5, vectors[5]),
        (None, [1.0]),
        *enumerate(invalid_vectors, 200),
    ]
    sparse_df = top_k.quantize(
        with_clashing_columns(spark.createDataFrame(rows, EMBEDDINGS_SCHEMA))
    )
    result_df = top_k.search(
        sparse_df.filter("vec_id % 2 = 0"), sparse_df, k=4, block_postings=60
    )

    def compute_score(left_id: int, right_id: int) -> int:
        pairs = zip(vectors[left_id], vectors[right_id])
        return sum(math.floor(256 * x) * math.floor(256 * y) for x, y in pairs)

    expected = []
    for query_id in range(-20, 100, 2):
        neighbors = sorted(
            (-compute_score(query_id, vec_id), vec_id)
            for vec_id in vectors
            if vec_id != query_id
        )[:4]
        expected += [
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(neighbors, 1)
        ]
    assert collect_tuples(result_df) == expected


def test_search_handles_fewer_than_k_candidates_and_empty_inputs(spark):
    vectors_df = top_k.quantize(
        spark.createDataFrame([(0, [1.0]), (1, [-1.0])], EMBEDDINGS_SCHEMA)
    )
    assert collect_tuples(top_k.search(vectors_df, vectors_df, k=5)) == [
        (0, 1, 1, -65536),
        (1, 1, 0, -65536),
    ]
    assert top_k.search(vectors_df, vectors_df.limit(0), k=5).count() == 0
    assert top_k.search(vectors_df.limit(0), vectors_df, k=5).count() == 0
