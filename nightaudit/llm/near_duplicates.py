"""Near-duplicate document detection and clustering.

Documents that share a MinHash band are candidates. Candidates are filtered with odd sketches, and
text is fetched only for those that pass, to confirm each match on the full shingle sets.

No step materializes all pairs in an LSH bucket. Identical shingle sets are deduplicated first. Each
document is then compared with the lowest-id document in each of its buckets, which connects even a
very large cluster of near duplicates in linear time. The remaining candidates are compared
exhaustively, in *comparison blocks* of bounded size that emit spanning edges.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nightaudit.llm.components import connected_components
from nightaudit.llm.frames import broadcast_if_small, split_batches, staged, staging
from nightaudit.llm.odd_sketch import SimilarityConfig, hamming_distances
from nightaudit.llm.words import sizes_to_offsets
from nightaudit.operators.groups import top_n_per_key, build_lookup_table
from nightaudit.sources.folders import Stage

_SKETCH_SCHEMA = (
    "doc_id bigint, text_hash bigint, n_shingles bigint, set_key binary, "
    "bands array<bigint>, sketch array<bigint>"
)
# Per-document overhead added to the shingle count, so blocks of short documents are bounded too.
_ROW_WEIGHT = 500

Batches = Iterator[pa.RecordBatch]


def duplicate_groups(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    meeting_shingles: int = 500_000,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each input row.

    Words are split on ASCII whitespace, and A-Z is lowercased. The component id is the smallest id
    in the connected component of matches, and the document with that id is kept. Null texts and
    texts without words match nothing. Rows with a null id are not compared: they are kept, with a
    null component. Duplicate input rows produce duplicate output rows. A task compares about twice
    ``meeting_shingles`` shingles at a time.
    """
    with staging(docs.sparkSession) as stage:
        texts = docs.selectExpr(
            "bigint(doc_id) as doc_id", "xxhash64(text) as text_hash", "text"
        )
        sketches = stage(
            texts.mapInArrow(partial(_compute_sketches, similarity), _SKETCH_SCHEMA)
        )
        eligible = sketches.filter("n_shingles > 0 and doc_id is not null")
        sets = stage(top_n_per_key(eligible, ["set_key"], ["doc_id", "text_hash"]))
        buckets = stage(_shared_buckets(sets))

        find_edges = _CandidateMatcher(
            texts, sets, similarity, meeting_shingles, stage
        ).links
        components = connected_components(
            find_edges(_hub_candidate_groups(buckets)), stage
        )
        extra_edges = find_edges(_unresolved_buckets(buckets, components, stage))
        if not extra_edges.isEmpty():
            components = connected_components(components.union(extra_edges), stage)

        set_components = _with_component(
            sets.select("set_key", "doc_id"), components
        ).drop("doc_id")
        ineligible = sketches.filter("n_shingles = 0 or doc_id is null")
        return staged(
            eligible.join(set_components, "set_key")
            .selectExpr("doc_id", "n_shingles", "component as component_id")
            .union(ineligible.select("doc_id", "n_shingles", "doc_id"))
            .withColumn("kept", F.expr("doc_id <=> component_id"))
        )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the rows that :func:`duplicate_groups` keeps, deduplicated by non-null ``doc_id``."""
    groups = duplicate_groups(docs, similarity).filter("doc_id is not null")
    by_id = groups.groupBy("doc_id").agg(
        F.max("kept").alias("kept"), F.count("*").alias("rows")
    )
    affected = staged(by_id.filter("not kept or rows > 1"))
    deduplicated = docs.join(
        broadcast_if_small(affected.select("doc_id")), "doc_id", "left_anti"
    )
    duplicate_ids = affected.filter("kept").select("doc_id")
    if not duplicate_ids.isEmpty():
        deduplicated = deduplicated.union(
            docs.join(duplicate_ids, "doc_id", "left_semi").dropDuplicates(["doc_id"])
        )
    return deduplicated.to(docs.schema)


def _compute_sketches(similarity: SimilarityConfig, batches: Batches) -> Batches:
    for batch in split_batches(batches):
        sets = similarity.shingle_sets(batch["text"])
        minhashes = similarity.minhashes(sets)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "text_hash": batch["text_hash"],
                "n_shingles": [len(shingles) for shingles in sets],
                "set_key": [xxhash.xxh3_128_digest(shingles) for shingles in sets],
                "bands": _to_list_array(similarity.band_keys(minhashes)),
                "sketch": _to_list_array(similarity.odd_sketches(minhashes)),
            }
        )


def _to_list_array(matrix: np.ndarray) -> pa.ListArray:
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def _shared_buckets(sets: DataFrame) -> DataFrame:
    """Return the members of each LSH ``bucket``, excluding its ``hub`` (the smallest id)."""
    members = sets.select("doc_id", F.explode("bands").alias("bucket"))
    hubs = build_lookup_table(
        members, ["bucket"], F.min("doc_id").alias("hub"), F.count("*").alias("n")
    )
    return members.join(hubs.filter("n > 1").drop("n"), "bucket").filter(
        "doc_id != hub"
    )


def _with_component(df: DataFrame, components: DataFrame) -> DataFrame:
    joined = df.join(components.toDF("doc_id", "component"), "doc_id", "left")
    return joined.withColumn("component", F.coalesce("component", "doc_id"))


def _hub_candidate_groups(buckets: DataFrame) -> DataFrame:
    """Group each hub with the members of all its buckets, marking the hub as the probe."""
    members = buckets.selectExpr(
        "hub as circle", "explode(array(hub, doc_id)) as doc_id"
    )
    return members.distinct().selectExpr(
        "*", "doc_id as component", "doc_id = circle as seeks"
    )


def _unresolved_buckets(
    buckets: DataFrame, components: DataFrame, stage: Stage
) -> DataFrame:
    """Return buckets that span multiple components. Members outside the largest are probes."""
    members = stage(
        _with_component(buckets.selectExpr("bucket as circle", "doc_id"), components)
    )
    unresolved = build_lookup_table(
        members.groupBy("circle", "component").count(),
        ["circle"],
        F.max(F.struct("count", "component"))["component"].alias("largest"),
        F.count("*").alias("components"),
    ).filter("components > 1")
    return members.join(unresolved, "circle").selectExpr(
        "circle", "doc_id", "component", "component != largest as seeks"
    )


class _CandidateMatcher:
    """Finds matching documents within each candidate group (``circle``).

    Each probe (a row with ``seeks`` set) is compared with all group members in other components.
    """

    def __init__(
        self,
        texts: DataFrame,
        sets: DataFrame,
        similarity: SimilarityConfig,
        limit: int,
        stage: Stage,
    ) -> None:
        self._texts = texts
        self._sets = sets.drop("set_key")
        self._similarity = similarity
        self._limit, self._stage = limit, stage

    def links(self, candidate_groups: DataFrame) -> DataFrame:
        blocks = self._meetings(
            self._stage(candidate_groups.join(self._sets, "doc_id"))
        )
        candidates = self._stage(self._hold(blocks, _filter_by_sketch, blocks.schema))
        candidate_ids = broadcast_if_small(candidates.select("doc_id"))
        texts = self._texts.join(candidate_ids, "doc_id", "left_semi")
        texts = top_n_per_key(texts, ["doc_id", "text_hash"], ["doc_id"])
        with_texts = candidates.join(texts, ["doc_id", "text_hash"])
        return self._stage(
            self._hold(with_texts, _verify_exact_similarity, "one bigint, other bigint")
        )

    def _hold(self, blocks: DataFrame, map_func: Callable, schema: object) -> DataFrame:
        partitioned = blocks.repartition("meeting").sortWithinPartitions(
            "meeting", "doc_id"
        )
        return partitioned.mapInArrow(partial(map_func, self._similarity), schema)

    def _meetings(self, members: DataFrame) -> DataFrame:
        """Hash probes and members into slices, with one block (``meeting``) per pair of slices."""
        weight = F.col("n_shingles") + _ROW_WEIGHT

        def count_slices(row_weight: Column) -> Column:
            return F.ceil(F.sum(row_weight) / self._limit)

        grid_sizes = build_lookup_table(
            members,
            ["circle"],
            count_slices(F.when(F.col("seeks"), weight)).alias("rows"),
            count_slices(weight).alias("columns"),
        )
        cells_expr = """array_union(
            transform(sequence(0, rows - 1), i -> i * columns + column),
            if(seeks, sequence(row * columns, row * columns + columns - 1), array()))"""
        return (
            members.join(grid_sizes, "circle")
            .withColumn("row", F.expr("pmod(xxhash64(doc_id), rows)"))
            .withColumn("column", F.expr("pmod(xxhash64(doc_id), columns)"))
            .withColumn("cell", F.explode(F.expr(cells_expr)))
            .selectExpr(
                "xxhash64(circle, cell) as meeting",
                "seeks and cell div columns = row as asks",
                "cell % columns = column as answers",
                *members.columns,
            )
        )


def _rebatch_by_group(batches: Iterable[pa.RecordBatch]) -> Batches:
    """Regroup sorted batches so that no comparison block is split across batches."""
    pending = []
    for batch in batches:
        block_ids = batch["meeting"].to_numpy()
        last_start = int(np.searchsorted(block_ids, block_ids[-1]))
        if last_start or (
            pending and pending[-1]["meeting"][-1].as_py() != block_ids[0]
        ):
            yield pa.concat_batches([*pending, batch[:last_start]])
            pending = []
        pending.append(batch[last_start:])
    if pending:
        yield pa.concat_batches(pending)


def _find_candidate_matches(
    similarity: SimilarityConfig, batch: pa.RecordBatch, components: np.ndarray
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each probe row with the rows in its block that pass the odd sketch filter.

    Rows in the same component are skipped. The caller may merge ``components`` while iterating.
    """
    (
        block_ids,
        group_ids,
        initial_components,
        is_probe,
        is_block_probe,
        is_block_target,
    ) = (
        batch[name].to_numpy(zero_copy_only=False)
        for name in ("meeting", "circle", "component", "seeks", "asks", "answers")
    )
    bands, sketches = (
        batch[name].flatten().to_numpy().reshape(len(batch), -1)
        for name in ("bands", "sketch")
    )
    starts = np.searchsorted(block_ids, block_ids)
    stops = np.searchsorted(block_ids, block_ids, "right")
    estimates = similarity.estimate(np.arange(similarity.sketch_bits + 1))
    passes_cutoff = estimates >= similarity.lowest_estimate()
    for row in np.flatnonzero(is_block_probe):
        candidates = np.arange(starts[row], stops[row])
        candidates = candidates[
            is_block_target[candidates] & (components[candidates] != components[row])
        ]
        candidates = candidates[
            passes_cutoff[hamming_distances(sketches[candidates], sketches[row])]
        ]
        if len(candidates):
            # Deduplicate pairs: two probes pair up twice, and a pair recurs in every shared bucket.
            band_index = np.argmax(bands[row] == group_ids[row])
            is_redundant = (
                bands[candidates, :band_index] == bands[row, :band_index]
            ).any(axis=1)
            is_redundant |= is_probe[candidates] & (
                initial_components[candidates] < initial_components[row]
            )
            if not is_redundant.all():
                yield row, candidates[~is_redundant]


def _filter_by_sketch(similarity: SimilarityConfig, batches: Batches) -> Batches:
    """Keep the rows in at least one candidate pair that passes the odd sketch filter."""
    for batch in _rebatch_by_group(batches):
        has_match = np.zeros(len(batch), bool)
        for row, candidates in _find_candidate_matches(
            similarity, batch, batch["component"].to_numpy()
        ):
            has_match[row] = has_match[candidates] = True
        yield batch.filter(has_match)


def _verify_exact_similarity(similarity: SimilarityConfig, batches: Batches) -> Batches:
    """Check exact Jaccard similarity on full shingle sets and emit one edge per component merge."""
    for batch in _rebatch_by_group(split_batches(batches)):
        sets = similarity.shingle_sets(batch["text"])
        sizes = np.array([len(shingles) for shingles in sets])
        shingles, codes = np.unique(np.concatenate(sets), return_inverse=True)
        sets = np.split(codes, sizes_to_offsets(sizes)[1:-1])
        probe_by_shingle = np.full(len(shingles), -1, np.int32)
        ids = batch["doc_id"].to_numpy()
        components = np.array(batch["component"])
        edges = []
        for row, candidates in _find_candidate_matches(similarity, batch, components):
            probe_by_shingle[sets[row]] = row
            overlap = np.array(
                [
                    np.count_nonzero(probe_by_shingle[sets[other]] == row)
                    for other in candidates
                ]
            )
            for other in candidates[
                similarity.is_reached(overlap, sizes[row] + sizes[candidates] - overlap)
            ]:
                if components[other] != components[row]:
                    components[components == components[other]] = components[row]
                    edges.append((ids[row], ids[other]))
        yield pa.record_batch(
            list(np.array(edges, np.int64).reshape(-1, 2).T), ["one", "other"]
        )
