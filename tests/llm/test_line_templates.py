from __future__ import annotations

import random
from collections import Counter, defaultdict

from nightaudit.llm.line_templates import TemplateTree
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_clashing_columns,
)
from tests.support.compare import collect_tuples


def test_masks_variable_fields_and_drops_matching_lines(spark):
    bodies = [
        f"{generate_text(i, 30)}\n\n{i} {i + 1} {i * 7}\n{generate_text(-i - 1, 9)}"
        for i in range(40)
    ]
    texts = [
        f"Posted by {generate_text(i, 1)}x{'y' * i} on 2026-05-{i} in the  daily news\r\n"
        f"{body}\nPage {i} of 40"
        for i, body in enumerate(bodies)
    ]
    docs = with_clashing_columns(documents(spark, [*texts, *EDGE_CASE_TEXTS]))
    templates = (
        TemplateTree().recurring_lines(docs).select("template", "texts").distinct()
    )
    expected = [("Page <*> of <*>", 40), ("Posted by <*> on <*> in the daily news", 40)]
    assert collect_tuples(templates) == expected
    cleaned = TemplateTree().drop_recurring(docs)
    assert collect_tuples(cleaned, "doc_id", "text", "n_dropped_lines", "lines") == [
        (i, text, 2 * (i < 40), "mine")
        for i, text in enumerate([*bodies, *EDGE_CASE_TEXTS])
    ]


def test_duplicates_count_once_and_keep_first_retains_lines_in_first_text(
    spark, either_join
):
    passage = generate_text("passage", 5_000)
    with_passage = [f"{generate_text(i, 10)}\n{passage}\n{passage}" for i in range(4)]
    texts = [*with_passage, passage, passage, *[generate_text("copied")] * 50]
    docs = documents(spark, texts, [None, 1, 2, 3, 4, 4, *range(10, 60)])
    cleaned = TemplateTree().drop_recurring(docs, keep_first=True)
    expected = [
        with_passage[0],
        *(generate_text(i, 10) for i in (1, 2, 3)),
        "",
        "",
        *[generate_text("copied")] * 50,
    ]
    assert collect_tuples(cleaned, "text") == sorted((text,) for text in expected)


def test_keeps_passages_over_fifty_words_only_in_first_text(spark, either_join):
    passage = generate_text("passage", 51)
    shorter = generate_text("shorter", 50)
    repeated = generate_text("refrain", 60)
    first = f"{generate_text(1, 9)}\n{passage}\n{shorter}"
    later = f"{shorter}\n\t{passage} \r\n{generate_text(2, 9)}\n{passage}"
    self_repeating = f"{repeated}\n{repeated}"
    docs = documents(
        spark,
        [first, later, later, self_repeating, self_repeating, first],
        [1, 2, 2, 3, 4, 5],
    )
    assert collect_tuples(
        TemplateTree().drop_recurring(docs), "doc_id", "text", "n_dropped_lines"
    ) == [
        (1, first, 0),
        *[(2, f"{shorter}\n{generate_text(2, 9)}", 2)] * 2,
        (3, self_repeating, 0),
        (4, self_repeating, 0),
        (5, first, 0),
    ]


def test_passage_deduplication_can_be_disabled(spark):
    texts = [f"{generate_text(i, 9)}\n{generate_text('passage', 80)}" for i in range(2)]
    cleaned = TemplateTree(passage_tokens=None).drop_recurring(documents(spark, texts))
    assert collect_tuples(cleaned, "doc_id", "text") == list(enumerate(texts))


def test_regular_and_oversized_leaves_match_reference_implementation(spark):
    rng = random.Random(4)

    def generate_line() -> tuple[str, ...]:
        return (
            "the",
            "same",
            *rng.choices("abcdefgh", range(8, 0, -1), k=rng.randint(0, 5)),
        )

    texts = list({tuple(generate_line() for _ in range(6)) for _ in range(300)})
    distinct_lines = {line for text in texts for line in text}
    support = Counter(
        (len(line), *field) for line in distinct_lines for field in enumerate(line)
    )

    def to_template(line: tuple[str, ...]) -> str:
        counts = [
            support[len(line), position, token] for position, token in enumerate(line)
        ]
        ranked = sorted(counts[2:], reverse=True)
        min_support = ranked[int(0.7 * len(ranked) + 0.5) - 1] if ranked else 0
        return " ".join(
            token if count >= min_support else "<*>"
            for token, count in zip(line, counts)
        )

    occurrences = defaultdict(list)
    for doc_id, text in enumerate(texts):
        for line_no, tokens in enumerate(text):
            occurrences[to_template(tokens)].append(
                (doc_id, line_no, to_template(tokens))
            )
    expected = [
        row
        for rows in occurrences.values()
        if len({r[0] for r in rows}) >= 5
        for row in rows
    ]
    docs = documents(spark, ["\n".join(map(" ".join, text)) for text in texts])
    actual = TemplateTree(max_leaf_tokens=1_650).recurring_lines(docs)
    assert collect_tuples(actual, "doc_id", "line_no", "template") == sorted(expected)


def test_empty_input_returns_no_rows(spark):
    assert TemplateTree().drop_recurring(documents(spark, [])).count() == 0
