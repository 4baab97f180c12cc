"""Exact top-k inner product search with term-at-a-time scoring.

Vectors are sparse rows: ``vec_id``, distinct ``terms`` and their integer ``weights``. Queries and
candidates are split into blocks of bounded size, and each task searches one pair of blocks. It
builds an inverted index of the candidates, accumulates each query's weighted postings into a dense
score array, and selects the top k with a partial sort. The per-block results are then merged.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from nightaudit.llm.frames import staged
from nightaudit.operators.groups import top_n_per_key

_HITS_SCHEMA = "query_id bigint, vec_id bigint, score bigint"


def quantize(embeddings: DataFrame, scale: int = 256) -> DataFrame:
    """Convert each ``embedding`` to a sparse vector with weights ``floor(scale * x)``.

    Vectors that are null or contain a null or non-finite component are dropped.
    """
    is_finite = F.forall("embedding", lambda x: F.abs(x) < float("inf"))

    def quantize_component(x: Column) -> Column:
        return F.floor(x.cast("double") * scale)

    terms = F.transform("dense", lambda value, term: F.when(value != 0, term))
    return (
        embeddings.filter(is_finite)
        .select("vec_id", F.transform("embedding", quantize_component).alias("dense"))
        .select(
            "vec_id",
            F.array_compact(terms).alias("terms"),
            F.array_remove("dense", 0).alias("weights"),
        )
    )


class _InvertedIndex:
    """An inverted index of one block of candidates."""

    def __init__(self, block: pa.Table) -> None:
        block = block.sort_by("vec_id").combine_chunks()
        terms = pc.list_flatten(block["terms"]).to_numpy()
        order = np.argsort(terms, kind="stable")
        rows = pc.list_parent_indices(block["terms"]).to_numpy()[order]
        weights = pc.list_flatten(block["weights"]).to_numpy()[order]
        distinct_terms, starts = np.unique(terms[order], return_index=True)
        posting_lists = zip(np.split(rows, starts[1:]), np.split(weights, starts[1:]))
        self._lists = dict(zip(distinct_terms.tolist(), posting_lists))
        self.ids = block["vec_id"].to_numpy()

    def scores(self, terms: list[int], weights: list[int]) -> np.ndarray:
        scores = np.zeros(len(self.ids), np.int64)
        for term, weight in zip(terms, weights):
            if term in self._lists:
                rows, values = self._lists[term]
                np.add.at(scores, rows, weight * values)
        return scores


def _top_k_indices(scores: np.ndarray, k: int) -> np.ndarray:
    """Return the indices of the ``k`` highest scores, breaking ties by lowest index."""
    if len(scores) <= k:
        return np.arange(len(scores))
    cutoff = np.partition(scores, -k)[-k]
    return np.concatenate(
        [np.flatnonzero(scores > cutoff), np.flatnonzero(scores == cutoff)]
    )[:k]


def _search_block(queries: pa.Table, candidates: pa.Table, k: int) -> pa.Table:
    index = _InvertedIndex(candidates)
    hits = [np.empty((3, 0), np.int64)]
    for query_id, terms, weights in zip(
        queries["vec_id"], queries["terms"], queries["weights"]
    ):
        scores = index.scores(terms.as_py(), weights.as_py())
        top_k = _top_k_indices(scores, k)
        hits.append(
            [np.full(len(top_k), query_id.as_py()), index.ids[top_k], scores[top_k]]
        )
    return pa.table(list(np.concatenate(hits, axis=1)), ["query_id", "vec_id", "score"])


def _prepare_blocks(vectors: DataFrame, block_postings: int) -> tuple[DataFrame, int]:
    """Return the non-null vectors, deduplicated by id, and the number of blocks they need."""
    valid_df = vectors.selectExpr(
        "bigint(vec_id) as vec_id", "terms", "cast(weights as array<bigint>) as weights"
    ).dropna()
    valid_df = staged(top_n_per_key(valid_df, ["vec_id"], ["terms", "weights"]))
    num_postings = valid_df.agg(F.sum(F.size("terms") + 1)).first()[0] or 1
    return valid_df, -(-num_postings // block_postings)


def search(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    exclude_self: bool = True,
    block_postings: int = 1 << 19,
) -> DataFrame:
    """Return the top ``k`` candidates per query as ``query_id``, ``rank``, ``vec_id``, ``score``.

    Every candidate is scored, with 0 if it shares no term with the query. Ranks start at 1 and ties
    are broken by lowest id. Scores are exact as long as they fit in 64 bits. Rows with a null
    column are dropped, ids are deduplicated, and the result is empty if either input is empty.
    """
    queries, query_blocks = _prepare_blocks(queries, block_postings)
    candidates, candidate_blocks = _prepare_blocks(candidates, block_postings)

    def assign_block(num_blocks: int) -> Column:
        return F.pmod(F.xxhash64("vec_id"), F.lit(num_blocks)).cast("int")

    def explode_blocks(num_blocks: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(num_blocks - 1)))

    blocked_queries = queries.select(
        "*",
        assign_block(query_blocks).alias("i"),
        explode_blocks(candidate_blocks).alias("j"),
    )
    blocked_candidates = candidates.select(
        "*",
        explode_blocks(query_blocks).alias("i"),
        assign_block(candidate_blocks).alias("j"),
    )
    hits = (
        blocked_queries.groupBy("i", "j")
        .cogroup(blocked_candidates.groupBy("i", "j"))
        .applyInArrow(
            lambda left, right: _search_block(left, right, k + exclude_self),
            _HITS_SCHEMA,
        )
    )
    if exclude_self:
        hits = hits.filter("query_id != vec_id")
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return hits.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= k
    )
