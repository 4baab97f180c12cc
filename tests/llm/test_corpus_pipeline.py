from __future__ import annotations

from pyspark.sql import functions as F

import corpus_pipeline
from nightaudit.llm import queries
from nightaudit.llm.frames import staged
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, with_clashing_columns
from tests.support.compare import collect_tuples


def test_pipeline_applies_every_stage_and_retains_clean_documents(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    source = queries.read_table(spark, data_dir, "documents")
    edge_cases = documents(spark, EDGE_CASE_TEXTS, [None, *range(-9, 0)])
    docs = source.union(source.filter("doc_id < 5")).unionByName(
        edge_cases, allowMissingColumns=True
    )
    results = [with_clashing_columns(docs)]
    for _, stage in corpus_pipeline.STAGES:
        results.append(staged(stage(spark, results[-1], data_dir)))
    raw, quality_filtered, fertility_filtered, stripped, deduped, packed = results

    assert all(result.dtypes == raw.dtypes for result in results[:-1])
    assert (
        raw.count()
        > quality_filtered.count()
        > fertility_filtered.count()
        >= stripped.count()
        > deduped.count()
    )
    chars_before, chars_after = (
        df.agg(F.sum("n_chars")).first()[0] for df in (fertility_filtered, stripped)
    )
    assert 0.9 * chars_before < chars_after < chars_before
    assert stripped.filter("n_chars != length(text)").isEmpty()
    assert deduped.count() == deduped.select("text").distinct().count()
    assert collect_tuples(packed.filter("piece = 0"), "doc_id") == collect_tuples(
        deduped, "doc_id"
    )

    labels = queries.read_table(spark, data_dir, "labels")
    is_clean = "quality = 1 and toxic = 0"
    retained = labels.join(fertility_filtered, "doc_id", "left_semi")
    assert retained.filter(f"not ({is_clean})").count() <= 1
    assert retained.filter(is_clean).count() > 0.95 * labels.filter(is_clean).count()


def test_empty_tables_return_no_rows(spark, data_root, tmp_path):
    for name in ("documents", "labels"):
        empty_df = queries.read_table(spark, str(data_root / "sf0.001"), name).limit(0)
        empty_df.write.parquet(str(tmp_path / f"{name}.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
