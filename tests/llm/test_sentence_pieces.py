from __future__ import annotations

import random
from functools import cache

import pytest
import sentencepiece

from nightaudit.llm import queries, sentence_pieces
from nightaudit.llm.frames import read_vocabulary_file
from nightaudit.llm.piece_vocabulary import Vocabulary
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_clashing_columns,
)
from tests.support.compare import collect_tuples


@pytest.fixture(scope="module")
def model() -> bytes:
    return read_vocabulary_file(None, "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def library(model) -> sentencepiece.SentencePieceProcessor:
    return sentencepiece.SentencePieceProcessor(model_proto=model)


def test_query_token_ids_match_sentencepiece(spark, data_root, library):
    docs = queries.read_table(spark, str(data_root / "sf0.001"), "documents")
    actual = queries.sentence_piece_ids(spark, str(data_root / "sf0.001"))
    expected = [
        (i, library.encode(text), True)
        for i, text in collect_tuples(docs, "doc_id", "text")
    ]
    assert collect_tuples(actual, "doc_id", "ids", "round_trip") == expected


@pytest.mark.parametrize("broadcast_bytes", [0, 5_000])
def test_join_based_encoding_matches_sentencepiece_and_round_trips(
    spark, library, broadcast_bytes
):
    rng = random.Random(2)
    alphabets = ["al ", "es", " \t", "=-", "   x", ".)", "in\r;", "0f", "äß日🦜 "]
    overlapping = [
        "".join(rng.choices(alphabet, k=n)) for alphabet in alphabets for n in range(70)
    ]
    space_runs = [
        " " * size + suffix for size in range(1, 52) for suffix in ("", "a", "\n")
    ]
    texts = [*EDGE_CASE_TEXTS, *overlapping, *space_runs, generate_text(0, 20_000)]
    docs = with_clashing_columns(documents(spark, texts))
    encoded = sentence_pieces.encode(docs, broadcast_bytes=broadcast_bytes)
    assert collect_tuples(sentence_pieces.decode(encoded)) == [
        (i, None if text is None else library.encode(text), text)
        for i, text in enumerate(texts)
    ]


def test_unigram_segmentation_maximizes_total_score(spark, model, library):
    @cache
    def get_best_score(word: str) -> float:
        splits = (
            (library.piece_to_id(word[:n]), word[n:]) for n in range(1, len(word) + 1)
        )
        return max(
            (
                library.get_score(i) + get_best_score(suffix)
                for i, suffix in splits
                if i
            ),
            default=0,
        )

    word_counts = [(word, 1) for word in set(generate_text(0, 300).split())]
    words = spark.createDataFrame(word_counts, ["word", "uses"])
    segmented = sentence_pieces.segment(words, Vocabulary(model), "unigram")
    for word, ids in collect_tuples(segmented, "word", "ids"):
        assert "".join(library.id_to_piece(ids)) == word
        assert sum(library.get_score(ids)) == get_best_score(word)


def test_preserves_null_and_duplicate_doc_ids_and_space_marker_fails_round_trip(
    spark, library
):
    docs = documents(spark, ["one", "one", "a▁b"], [1, 1, None])
    expected = [
        (None, library.encode("a b"), False),
        *[(1, library.encode("one"), True)] * 2,
    ]
    actual = collect_tuples(
        sentence_pieces.encode(docs, verify=True, broadcast_bytes=0)
    )
    assert sorted(actual, key=lambda row: row[2]) == expected


def test_decode_handles_edge_case_token_ids(spark, library):
    word_ids = library.encode("word")
    lead_byte_id = library.piece_to_id("<0xE6>")
    id_lists = [
        [],
        None,
        [1, *word_ids, 2],
        [None, -1, 10**6, *word_ids],
        [*word_ids, lead_byte_id],
    ]
    df = spark.createDataFrame(list(enumerate(id_lists)), "n int, ids array<int>")
    texts = [
        text for _, text in collect_tuples(sentence_pieces.decode(df), "n", "text")
    ]
    assert texts == ["", None, "word", "word", "word�"]


def test_empty_input_returns_no_rows(spark):
    assert sentence_pieces.encode(documents(spark, [])).count() == 0
