"""One ordered index of web captures, by an external merge of sorted runs.

Each task sorts its own captures into a run. Sampled splitters cut the order into parts of bounded
size, and the runs' stretches within one part are merged with a loser tree. The splitters are whole
keys, time and place included, so even the history of one URL can span many parts.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterable, Iterator, Sequence
from itertools import accumulate, pairwise
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nightaudit.llm.frames import staged
from nightaudit.operators.groups import build_lookup_table

_SAMPLES_PER_PARTITION = 16
# monotonically_increasing_id() holds the number of the task above this many bits.
_POSITION_BITS = 33


def url_key(url: Column | str) -> Column:
    """The sort-friendly form of a URL: ``org,example)/a?x=1&y=2``.

    The scheme, user, ``www``, default port, fragment, case and order of arguments do not matter.
    """
    pattern = (
        r"(?s)^(?:[a-z][a-z0-9+.-]*://)?(?:[^/?#]*@)?(?:www\d*\.)?"
        r"([^/?#]*?)\.?(?::(?:80|443)|(:\d+))?(/[^?#]*)?(?:\?([^#]*))?(?:#.*)?$"
    )
    lowered = F.lower(F.coalesce(url, F.lit("")))
    host, port, path, query = (
        F.regexp_extract(lowered, pattern, group) for group in range(1, 5)
    )
    return F.concat(
        F.array_join(F.reverse(F.split(host, r"\.")), ","),
        port,
        F.lit(")/"),
        F.substr(path, F.lit(2)),
        F.when(query != "", "?").otherwise(""),
        F.array_join(F.sort_array(F.split(query, "&")), "&"),
    )


def loser_tree_merge(runs: Sequence[Iterable[Any]]) -> Iterator[Any]:
    """Merge sorted runs of anything but None, with one comparison for each level of the tree."""
    sources = [iter(run) for run in runs]
    heads = [next(source, None) for source in sources]
    # Node i remembers the run that lost there. Its children are 2i and 2i + 1; runs follow the
    # nodes.
    losers: list[int | None] = [None] * len(runs)

    def replay(run: int) -> int | None:
        """Play a run's head towards the root. At first it waits at a node that has no one yet."""
        node = (len(runs) + run) // 2
        while node:
            rival = losers[node]
            if rival is None:
                losers[node] = run
                return None
            if heads[rival] is not None and (
                heads[run] is None or heads[rival] < heads[run]
            ):
                losers[node], run = run, rival
            node //= 2
        return run

    winner = None
    for run in range(len(runs)):
        winner = replay(run)
    while winner is not None and heads[winner] is not None:
        yield heads[winner]
        heads[winner] = next(sources[winner], None)
        winner = replay(winner)


def merge_index(captures: DataFrame, part_rows: int = 200_000) -> DataFrame:
    """Add each capture's ``url_key``, and its ``position`` (from 0) by URL key, then time.

    Takes the records of :func:`nightaudit.llm.warc.read_archives`, and drops their payloads. Ties
    fall to ``page_id``, then to the place in the archives. Nulls come first. No rows give no rows.
    """
    rows = captures.drop("payload", "position").withColumn("url_key", url_key("url"))
    keyed = rows.select(F.struct("*").alias("row"), _sort_key().alias("key"))
    runs = staged(
        keyed.sortWithinPartitions("key").withColumn(
            "place", F.monotonically_increasing_id()
        )
    )
    total = runs.count()
    parts = max(
        captures.sparkSession.sparkContext.defaultParallelism, -(-total // part_rows)
    )
    splitters = captures.sparkSession.sparkContext.broadcast(
        _sample_range_bounds(runs, total, parts)
    )

    def part_of(keys: pa.Array) -> pa.Array:
        return pa.array(
            [bisect_right(splitters.value, key) for key in keys.to_pylist()]
        )

    runs = runs.withColumn("part", F.arrow_udf(part_of, "bigint")("key"))
    sizes = sorted(runs.groupBy("part").count().take(len(splitters.value) + 1))
    starts = dict(
        zip((part for part, _ in sizes), accumulate((n for _, n in sizes), initial=0))
    )

    def merge(part: pa.Table) -> pa.Table:
        # The shuffle may interleave the runs; their places restore each one without comparing keys.
        part = part.sort_by("place")
        keys = part["key"].to_pylist()
        run = part["place"].to_numpy() >> _POSITION_BITS
        bounds = [*np.flatnonzero(np.diff(run, prepend=-1)).tolist(), len(keys)]
        stretches = [
            zip(keys[start:stop], range(start, stop))
            for start, stop in pairwise(bounds)
        ]
        order = [row for _, row in loser_tree_merge(stretches)]
        position = starts[part["part"][0].as_py()] + np.arange(len(order))
        return pa.table({"row": part["row"].take(order), "position": position})

    schema = runs.select("row", F.col("place").alias("position")).schema
    return runs.groupBy("part").applyInArrow(merge, schema).select("row.*", "position")


def capture_histories(index: DataFrame) -> DataFrame:
    """Add to a merged index each row's ``capture_no`` (from 1) among its URL's ``captures``."""
    index = staged(index.drop("capture_no", "captures"))
    urls = build_lookup_table(
        index,
        ["url_key"],
        F.min("position").alias("first"),
        F.count("*").alias("captures"),
    )
    return (
        index.select(F.struct("*").alias("row"), "url_key")
        .join(urls, "url_key")
        .selectExpr("row.*", "row.position - first + 1 as capture_no", "captures")
    )


def _sort_key() -> Column:
    """Bytes that sort like the URL key, the time, the page id and the place in the archives."""

    def sortable(number: str) -> Column:
        return F.lpad(F.hex(F.col(number).cast("bigint").bitwiseXOR(-(2**63))), 16, "0")

    time = F.col("captured_at").cast("string")
    fields = ["url_key", time, sortable("page_id"), "archive", sortable("offset")]
    return F.concat_ws("\0", *(F.coalesce(field, F.lit("")) for field in fields)).cast(
        "binary"
    )


def _sample_range_bounds(runs: DataFrame, total: int, parts: int) -> list[bytes]:
    one_in = max(total // (parts * _SAMPLES_PER_PARTITION), 1)
    sample = (
        runs.select("key")
        .filter(F.pmod(F.xxhash64("key"), F.lit(one_in)) == 0)
        .distinct()
    )
    keys = sorted(sample.toArrow()["key"].to_pylist())
    return [keys[len(keys) * part // parts] for part in range(1, parts) if keys]
