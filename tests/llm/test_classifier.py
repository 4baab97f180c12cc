from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from nightaudit.llm import classifier, ordinal, queries
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_clashing_columns,
)
from tests.support.compare import collect_rows, collect_tuples

RATINGS_SCHEMA = "doc_id bigint, grade int"


def test_ordinal_regression_recovers_weights_and_thresholds():
    rng = np.random.default_rng(0)
    x = rng.normal(size=(20_000, 3))
    weights = [2, -1, 0]
    thresholds = [-2, -0.5, 1, 3]
    grade = np.searchsorted(thresholds, x @ weights + rng.logistic(size=len(x)))
    features = ordinal.SparseRows(*np.nonzero(x), x.ravel())
    fitted = ordinal.fit(features, grade, columns=3, grades=5, penalty=0.5)
    assert np.concatenate(fitted) == pytest.approx([*weights, *thresholds], abs=0.08)


def test_predicts_grades_for_held_out_documents(spark, data_root):
    docs = queries.read_table(spark, str(data_root / "sf0.1"), "documents")
    labels = queries.read_table(spark, str(data_root / "sf0.1"), "labels")
    ratings = classifier.ratings_from_labels(labels)
    model = classifier.fit(docs, ratings.filter("doc_id % 3 > 0"))
    held_out = model.grade(docs.join(ratings.filter("doc_id % 3 = 0"), "doc_id"))
    means = held_out.groupBy("grade").agg(
        F.avg("expected_grade"), F.avg(F.col("kept").cast("int"))
    )
    low_quality, toxic, clean = collect_tuples(means)
    assert [low_quality[1], toxic[1], clean[1]] == pytest.approx([0, 1, 2], abs=0.1)
    assert low_quality[2] < 0.03 and toxic[2] < 0.05 and clean[2] > 0.99


def test_handles_edge_case_texts_and_ratings(spark):
    good = [generate_text(i) for i in range(30)]
    bad = [f"{generate_text(i + 50)} buy now" for i in range(30)]
    texts = [*good, *bad, *EDGE_CASE_TEXTS, generate_text("long", 50_000)]
    docs = with_clashing_columns(documents(spark, texts))
    edge_cases = [(None, 0), (0, None), (1, 7), (2, 1), (2, 1), (60, 1), (999, 0)]
    ratings = spark.createDataFrame(
        [*((i, int(i < 30)) for i in range(60)), *edge_cases], RATINGS_SCHEMA
    )
    graded = classifier.fit(docs.union(docs), ratings, grades=2).grade(docs)
    rows = sorted(collect_rows(graded), key=lambda row: row["doc_id"])
    assert [row["kept"] for row in rows[:63]] == [True] * 30 + [False] * 33
    assert [row["expected_grade"] for row in rows[60:63]] == [0, 0, 0]
    assert all(
        0 <= row["tail_probability"] <= 1 and row["row"] == "mine" for row in rows
    )


def test_keeps_all_non_blank_texts_when_ratings_are_empty(spark):
    docs = documents(spark, ["some words", None])
    model = classifier.fit(docs, spark.createDataFrame([], RATINGS_SCHEMA))
    assert collect_tuples(model.grade(docs), "doc_id", "kept") == [
        (0, True),
        (1, False),
    ]
    assert model.grade(documents(spark, [])).count() == 0
