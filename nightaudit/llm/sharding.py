"""Sharding by consistent hashing with bounded loads.

Each shard owns many virtual nodes on the ring, and a row maps to the first node after its key's
hash. If that shard is full, the row overflows clockwise to the next shard with spare capacity. All
rows in the hash range before a node, an *arc*, follow the same probe sequence, so overflow can be
computed from per-arc row counts.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from nightaudit.llm.words import mix64

_SPAN_COLUMNS = ("arc", "first_place", "rows", "shard", "first_slot")
# A multiple of the mean arc size. Random variation alone is very unlikely to reach it.
_SKEW_THRESHOLD = 32


class ConsistentHashRing:
    """A hash ring in which each shard's virtual node positions depend only on its id.

    Adding a shard leaves existing nodes in place. Arcs are numbered clockwise. The salt buckets of
    a skewed arc are numbered ``arc + salt * len(points)``.
    """

    def __init__(self, shards: int, virtual_nodes: int) -> None:
        if shards < 1 or virtual_nodes < 1:
            raise ValueError(
                "a ring needs at least one shard and one virtual node for each"
            )
        node, shard = np.divmod(np.arange(shards * virtual_nodes), shards)
        points = mix64(((shard + 1) << 32 | node).astype(np.uint64)).view(np.int64)
        self._seniority = np.argsort(points)
        self.shards = shards
        self.points, self.owners = points[self._seniority], shard[self._seniority]

    def arc_of(self, key: str, row_id: str, salt_buckets: np.ndarray) -> Column:
        points = self.points

        def find_arcs(key_hashes: pa.Array, id_hashes: pa.Array) -> pa.Array:
            arcs = np.searchsorted(points, key_hashes.to_numpy()) % len(points)
            return pa.array(
                arcs + len(points) * (id_hashes.to_numpy() % salt_buckets[arcs])
            )

        arc_udf = F.arrow_udf(find_arcs, "bigint").asNondeterministic()
        return arc_udf(F.xxhash64(key), F.xxhash64(row_id)).alias("arc")

    def capacities(self, num_rows: int, slack: float) -> list[int]:
        if slack > 0:
            return [math.ceil((1 + slack) * num_rows / self.shards)] * self.shards
        base_capacity, remainder = divmod(num_rows, self.shards)
        return [base_capacity + (shard < remainder) for shard in range(self.shards)]

    def spans(self, rows_by_arc: dict[int, int], slack: float) -> list[tuple[int, ...]]:
        """Map each arc's row ranges to shard slots, as tuples matching ``_SPAN_COLUMNS``."""
        capacities = self.capacities(sum(rows_by_arc.values()), slack)
        ring_size = len(self.points)
        loads = [0] * self.shards
        assigned = dict.fromkeys(rows_by_arc, 0)
        spans = []
        # Fill each shard from its lowest-numbered nodes so overflow stays in the same few arcs.
        pending_arcs = sorted(
            rows_by_arc, key=lambda arc: (self._seniority[arc % ring_size], arc)
        )
        probe_offset = 0
        while pending_arcs:
            for arc in pending_arcs:
                shard = int(self.owners[(arc + probe_offset) % ring_size])
                num_rows = min(
                    rows_by_arc[arc] - assigned[arc], capacities[shard] - loads[shard]
                )
                if num_rows:
                    spans.append((arc, assigned[arc], num_rows, shard, loads[shard]))
                    assigned[arc] += num_rows
                    loads[shard] += num_rows
            pending_arcs = [
                arc for arc in pending_arcs if assigned[arc] < rows_by_arc[arc]
            ]
            probe_offset += 1
        return spans


def assign_shards(
    df: DataFrame,
    shards: int,
    key: str = "doc_id",
    row_id: str = "doc_id",
    virtual_nodes: int = 512,
    slack: float = 0.0,
) -> DataFrame:
    """Assign each row a ``shard`` and a contiguous, zero-based ``slot`` within that shard.

    No shard gets more than ``1 + slack`` times the mean row count, rounded up. With zero slack,
    shard sizes differ by at most one; with positive slack, fewer rows move when a shard is added.

    Rows with duplicate or null keys hash to the same node and overflow like any others. Skewed
    arcs are salted by ``row_id`` to spread their rows across tasks. Both columns are evaluated
    multiple times and must be deterministic. Empty input yields an empty result.
    """
    ring = ConsistentHashRing(shards, virtual_nodes)

    def count_rows_by_arc(salt_buckets: np.ndarray) -> tuple[Column, dict[int, int]]:
        arc = ring.arc_of(key, row_id, salt_buckets)
        return arc, dict(
            df.select(arc).groupBy("arc").count().take(int(salt_buckets.sum()))
        )

    arc, rows_by_arc = count_rows_by_arc(np.ones(len(ring.points), np.int64))
    arc_sizes = np.array(
        [rows_by_arc.get(arc_id, 0) for arc_id in range(len(ring.points))]
    )
    salt_buckets = 1 + arc_sizes // math.ceil(
        _SKEW_THRESHOLD * max(arc_sizes.mean(), 1)
    )
    if salt_buckets.max() > 1:
        arc, rows_by_arc = count_rows_by_arc(salt_buckets)
    columns = (
        np.array(ring.spans(rows_by_arc, slack), np.int64)
        .reshape(-1, len(_SPAN_COLUMNS))
        .T
    )
    spans = df.sparkSession.createDataFrame(pa.table(dict(zip(_SPAN_COLUMNS, columns))))

    index_in_arc = (
        F.row_number().over(Window.partitionBy("arc").orderBy(F.xxhash64("key"), "id"))
        - 1
    )
    return (
        df.drop("shard", "slot")
        .select(
            F.struct("*").alias("row"),
            F.col(key).alias("key"),
            F.col(row_id).alias("id"),
            arc,
        )
        .withColumn("place", index_in_arc)
        .join(F.broadcast(spans), "arc")
        .filter("place >= first_place and place < first_place + rows")
        .selectExpr(
            "row.*", "int(shard) as shard", "first_slot + place - first_place as slot"
        )
    )


def write_shards(sharded_df: DataFrame, folder: str) -> None:
    """Write :func:`assign_shards` output to a new folder, partitioned by shard, sorted by slot."""
    sorted_df = sharded_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(folder)
