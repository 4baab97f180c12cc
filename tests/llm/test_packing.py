from __future__ import annotations

import os
import struct
import zlib
from collections import Counter, defaultdict
from itertools import accumulate

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from nightaudit.llm import packing, queries
from nightaudit.llm.bin_plan import BinPlan
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_clashing_columns,
)
from tests.support.compare import collect_rows, collect_tuples


def get_bins(plan: BinPlan) -> list[list[int]]:
    bins = defaultdict(list)
    for length, _, num_items, first_bin, per_bin, base_offset in plan.placements:
        for item in range(num_items):
            contents = bins[first_bin + item // per_bin]
            assert sum(contents) == base_offset + item % per_bin * length
            contents.append(length)
    return [bins[bin_id] for bin_id in range(plan.bins)]


def min_bin_count(
    sizes: list[int], capacity: int, residuals: tuple[int, ...] = ()
) -> int:
    if not sizes:
        return len(residuals)
    next_states = {(*residuals, capacity - sizes[0])}
    for i, residual in enumerate(residuals):
        if residual >= sizes[0]:
            next_states.add(
                tuple(
                    sorted((*residuals[:i], residual - sizes[0], *residuals[i + 1 :]))
                )
            )
    return min(min_bin_count(sizes[1:], capacity, state) for state in next_states)


def best_fit_loads(sizes: list[int], capacity: int) -> list[int]:
    loads = []
    for size in sorted(sizes, reverse=True):
        best_load = max((load for load in loads if load + size <= capacity), default=0)
        if best_load:
            loads.remove(best_load)
        loads.append(best_load + size)
    return sorted(loads)


@settings(max_examples=400, deadline=None)
@given(st.lists(st.integers(1, 30), max_size=8))
def test_reduction_preserves_optimal_bin_count(sizes):
    plan = BinPlan(Counter(sizes), 30)
    remaining_sizes = sum(get_bins(plan)[plan.fixed_bins :], [])
    assert plan.fixed_bins + min_bin_count(remaining_sizes, 30) == min_bin_count(
        sizes, 30
    )


@settings(max_examples=200, deadline=None)
@given(st.lists(st.integers(1, 24), max_size=120))
def test_remaining_bins_match_best_fit_decreasing(sizes):
    plan = BinPlan(Counter(sizes), 40)
    bins = get_bins(plan)
    assert sorted(sum(bins, [])) == sorted(sizes) and all(
        0 < sum(items) <= 40 for items in bins
    )
    remaining_bins = bins[plan.fixed_bins :]
    assert sorted(map(sum, remaining_bins)) == best_fit_loads(
        sum(remaining_bins, []), 40
    )


def test_reduction_fixes_bins_with_one_two_or_three_items():
    plan = BinPlan(Counter([95, 70, 30, 50, 26, 22, 21, 20]), 100)
    assert get_bins(plan)[:3] == [[95], [70, 30], [50, 26, 22]] and plan.fixed_bins >= 3


def test_plan_size_does_not_grow_with_item_count():
    plan = BinPlan({size: 10**12 // size for size in range(1, 513)}, 512)
    assert len(plan.placements) < 5_000 and plan.bins < 1.0001 * 10**12


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_packed_sequences_preserve_document_tokens(spark, name):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    texts = [*EDGE_CASE_TEXTS, *(generate_text(seed, 3 + seed) for seed in range(60))]
    pieces = packing.tokenize_and_split(documents(spark, texts), path, capacity=64)
    actual = defaultdict(dict)
    for sequence in collect_rows(packing.assemble(packing.pack(pieces, capacity=64))):
        ids = struct.unpack(f"<{sequence['length']}I", sequence["ids"])
        assert len(ids) <= 64
        for piece in sequence["pieces"]:
            actual[piece["doc_id"]][piece["piece"]] = list(
                ids[piece["offset"] :][: piece["length"]]
            )
    tokenizer = Tokenizer.from_file(path)
    for doc_id, text in enumerate(texts):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        assert actual[doc_id] == {
            start // 64: ids[start : start + 64] for start in range(0, len(ids), 64)
        }


def test_manifest_packs_edge_case_rows_contiguously(spark):
    texts = [generate_text(0, 30_000), None, *["the same"] * 300]
    docs = with_clashing_columns(documents(spark, texts, [1, None, *[2] * 300]))
    manifest = queries.packing_manifest(docs)
    sequences = defaultdict(list)
    for sequence_id, offset, length in collect_tuples(
        manifest, "sequence_id", "offset", "length"
    ):
        sequences[sequence_id].append((offset, length))
    assert list(sequences) == list(range(len(sequences)))
    for offsets, lengths in (zip(*pieces) for pieces in sequences.values()):
        assert [*offsets, sum(lengths)] == [0, *accumulate(lengths)] and sum(
            lengths
        ) <= 4096
    assert manifest.filter("doc_id = 2").count() == 300
    eos_only = (0, 0, 1, zlib.crc32(struct.pack("<I", 1)))
    null_id_rows = manifest.filter("doc_id is null")
    assert collect_tuples(null_id_rows, "piece", "start", "length", "ids_crc32") == [
        eos_only
    ]


def test_empty_input_returns_empty_manifest(spark):
    assert queries.packing_manifest(documents(spark, [])).count() == 0
