"""Connected components for graphs of any size, computed with iterative joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nightaudit.operators.groups import build_lookup_table
from nightaudit.sources.folders import Stage


def connected_components(pairs_df: DataFrame, stage: Stage) -> DataFrame:
    """Map each ``node`` to the ``smallest`` ID in its component, given edges as two ID columns.

    The smallest node of each component gets no row of its own.

    In each iteration, a node takes its smallest neighbour as its parent and is relinked to its
    grandparent (pointer jumping), while its other edges move to the parents of both endpoints. Path
    lengths halve each time, until only star graphs remain. The iterations use partial aggregates
    and joins that Spark can split, so a node may have any degree.
    """
    edges_df = _orient_edges(
        pairs_df.toDF("one", "other").withColumn("moved", F.lit(True))
    )
    while not edges_df.filter("moved").isEmpty():
        distinct_edges_df = build_lookup_table(edges_df, ["node", "neighbour"])
        parents_df = build_lookup_table(
            edges_df, ["node"], F.min("neighbour").alias("parent")
        )
        relinked_df = (
            distinct_edges_df.join(parents_df, "node")
            .join(parents_df.toDF("neighbour", "beyond"), "neighbour", "left")
            .selectExpr(
                "if(neighbour = parent, node, parent) as one",
                "coalesce(beyond, neighbour) as other",
                "neighbour != parent or beyond is not null as moved",
            )
        )
        edges_df = stage(_orient_edges(relinked_df))
    return edges_df.select("node", F.col("neighbour").alias("smallest"))


def _orient_edges(edges_df: DataFrame) -> DataFrame:
    return edges_df.filter("one != other").selectExpr(
        "greatest(one, other) as node", "least(one, other) as neighbour", "moved"
    )
