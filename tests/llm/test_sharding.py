from __future__ import annotations

from collections import Counter

from nightaudit.llm import queries, sharding
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, with_clashing_columns
from tests.support.compare import collect_tuples


def assert_balanced_and_contiguous(sharded, num_shards):
    assignments = collect_tuples(sharded, "shard", "slot")
    loads = Counter(shard for shard, _ in assignments)
    assert assignments == [
        (shard, slot) for shard in range(num_shards) for slot in range(loads[shard])
    ]
    assert max(loads.values()) - min(loads[shard] for shard in range(num_shards)) <= 1


def test_assigns_each_document_to_exactly_one_slot(spark, data_root):
    sharded = queries.document_shards(spark, str(data_root / "sf0.01"))
    assert_balanced_and_contiguous(sharded, 40)
    docs = queries.read_table(spark, str(data_root / "sf0.01"), "documents")
    sizes = [
        (i, len(text.encode()) + 16)
        for i, text in collect_tuples(docs, "doc_id", "text")
    ]
    assert collect_tuples(sharded, "doc_id", "size") == sizes


def test_clockwise_probing_skips_only_full_shards():
    ring = sharding.ConsistentHashRing(shards=5, virtual_nodes=8)
    spans = ring.spans({arc: 900 if arc == 3 else arc for arc in range(40)}, slack=0.1)
    loads = Counter()
    for _, _, row_count, shard, _ in spans:
        loads[shard] += row_count
    capacity = ring.capacities(loads.total(), 0.1)[0]
    assert max(loads.values()) == capacity
    for arc, _, _, shard, _ in spans:
        while ring.owners[arc % 40] != shard:
            assert loads[ring.owners[arc % 40]] == capacity
            arc += 1


def test_adding_a_shard_reassigns_few_rows(spark):
    df = spark.range(60_000).toDF("doc_id")
    for slack, max_moved_fraction in ((0.0, 0.14), (0.25, 0.105)):
        before, after = (
            collect_tuples(
                sharding.assign_shards(df, num_shards, slack=slack), "doc_id", "shard"
            )
            for num_shards in (10, 11)
        )
        moved = [new for old, new in zip(before, after) if old != new]
        assert len(moved) < max_moved_fraction * 60_000
    assert {shard for _, shard in moved} == {10}


def test_hot_and_null_keys_overflow_and_other_columns_are_preserved(spark, tmp_path):
    texts = EDGE_CASE_TEXTS * 10
    docs = with_clashing_columns(
        documents(spark, texts, [7] * 50 + [None] * 20 + [*range(30)])
    )
    sharding.write_shards(sharding.assign_shards(docs, 8), str(tmp_path / "shards"))
    written = spark.read.parquet(str(tmp_path / "shards"))
    assert_balanced_and_contiguous(written, 8)
    columns = ["doc_id", "text", "row", "arc"]
    assert collect_tuples(written, *columns) == collect_tuples(docs, *columns)


def test_empty_input_returns_no_rows(spark):
    assert sharding.assign_shards(documents(spark, []), 4).count() == 0


def test_splits_skewed_source_across_tasks_and_colocates_small_sources(
    spark, configure
):
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    df = spark.range(30_000).selectExpr(
        "id as doc_id", "if(id % 2 = 0, -1, id % 500) as source"
    )
    sharded = sharding.assign_shards(df, 10, key="source")
    assert_balanced_and_contiguous(sharded, 10)
    rows_per_task = (
        sharded.selectExpr("spark_partition_id() as task").groupBy("task").count()
    )
    assert max(count for _, count in collect_tuples(rows_per_task)) < 7_500
    assert (
        sharded.filter("source >= 0").select("source", "shard").distinct().count()
        <= 250 + 10
    )
