"""Pack documents into training sequences, splitting only those that exceed the sequence length.

``tokenize_and_split`` tokenizes documents into pieces, ``pack`` assigns each piece a sequence and
offset, and ``assemble`` builds the sequences. Bin packing is global: it is planned on the histogram
of piece lengths, which has at most ``capacity`` entries, and each piece then looks up its placement
by its rank among pieces of the same length.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from nightaudit.llm.bin_plan import BinPlan, Placement
from nightaudit.llm.frames import (
    WorkerSingleton,
    split_batches,
    shuffle_partitions,
    staged,
    read_vocabulary_file,
)
from nightaudit.llm.words import (
    ID_LIST_TYPE,
    WordCache,
    DictionaryEncodedWords,
    hash_strings,
    sizes_to_offsets,
)

CAPACITY = 4096

_PIECE_SCHEMA = "doc_id bigint, piece int, start bigint, length bigint, ids binary"


class _Encoder:
    """Tokenizer wrapper that encodes and caches per word if the tokenizer ignores whitespace."""

    _PROBE = " One  word's,\n\tother 12 (wörds). "

    def __init__(self, tokenizer_json: bytes) -> None:
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_buffer(tokenizer_json)
        tokenizer.no_truncation()
        tokenizer.no_padding()

        def encode(texts: list[str]) -> list[list[int]]:
            return [
                encoding.ids
                for encoding in tokenizer.encode_batch_fast(
                    texts, add_special_tokens=False
                )
            ]

        text_ids, *ids_per_word = encode([self._PROBE, *self._PROBE.split()])
        is_word_separable = text_ids == [
            token for word_ids in ids_per_word for token in word_ids
        ]
        self._encode = encode
        self._cache = WordCache(encode) if is_word_separable else None

    def ids(self, texts: pa.Array) -> pa.ListArray:
        if self._cache is None:
            return pa.array(self._encode(texts.fill_null("").to_pylist()), ID_LIST_TYPE)
        words = DictionaryEncodedWords.of(texts)
        return words.joined(
            self._cache.ids(words.distinct, hash_strings(words.distinct))
        )


def _split_token_ids(
    doc_ids: pa.Array, ids: pa.ListArray, capacity: int, eos_id: int
) -> pa.RecordBatch:
    offsets = ids.offsets.to_numpy()
    tokens = np.insert(ids.values.to_numpy(), offsets[1:], eos_id).astype("<u4")
    doc_lengths = np.diff(offsets).astype(np.int64) + 1
    piece_counts = -(-doc_lengths // capacity)
    doc_index = np.repeat(np.arange(len(doc_lengths)), piece_counts)
    piece_index = np.arange(len(doc_index)) - sizes_to_offsets(piece_counts)[doc_index]
    lengths = np.minimum(doc_lengths[doc_index] - piece_index * capacity, capacity)
    buffers = [
        None,
        pa.py_buffer((4 * sizes_to_offsets(lengths)).astype(np.int32)),
        pa.py_buffer(tokens),
    ]
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_index),
            "piece": piece_index.astype(np.int32),
            "start": piece_index * capacity,
            "length": lengths,
            "ids": pa.Array.from_buffers(pa.binary(), len(lengths), buffers),
        }
    )


def tokenize_and_split(
    docs: DataFrame,
    tokenizer_path: str | None = None,
    capacity: int = CAPACITY,
    eos_id: int = 1,
) -> DataFrame:
    """Tokenize each document, append ``eos_id``, and split it every ``capacity`` tokens.

    Returns ``doc_id``, ``piece`` (zero-based), ``start`` (token offset), ``length`` and ``ids``
    (little-endian uint32 values). A null or empty text produces one piece with only the EOS token.
    Each row is treated as a separate document, even if its id is null or duplicated.
    """
    tokenizer_json = read_vocabulary_file(tokenizer_path, "word_bpe_49k.json")
    encoder = WorkerSingleton(docs.sparkSession, _Encoder, tokenizer_json)

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            yield _split_token_ids(
                batch["doc_id"], encoder.get().ids(batch["text"]), capacity, eos_id
            )

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(
        tokenize_batches, _PIECE_SCHEMA
    )


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Add ``sequence_id`` (consecutive from 0) and ``offset`` to :func:`tokenize_and_split` output.

    Only ``doc_id``, ``piece`` and ``length`` are required. Ties between pieces of equal length are
    broken by ``doc_id`` and ``piece``, so the result does not depend on row order. Duplicate rows
    each get their own placement, and empty input produces empty output.
    """
    spark = pieces.sparkSession
    pieces = staged(pieces.drop("sequence_id", "offset"))
    plan = BinPlan(dict(pieces.groupBy("length").count().take(capacity + 1)), capacity)
    columns = np.array(plan.placements, np.int64).reshape(-1, len(Placement._fields)).T
    placements = spark.createDataFrame(pa.table(dict(zip(Placement._fields, columns))))
    return (
        _number_within_length(pieces)
        .join(F.broadcast(placements), "length")
        .filter("item >= first_item and item < first_item + items")
        .selectExpr(
            "row.*",
            "first_bin + (item - first_item) div per_bin as sequence_id",
            "base + (item - first_item) % per_bin * length as offset",
        )
    )


def _number_within_length(pieces: DataFrame) -> DataFrame:
    """Number the pieces of each length from 0, salting with ``lane`` to avoid partition skew."""
    salt = F.pmod(
        F.xxhash64("doc_id", "piece"), F.lit(max(shuffle_partitions(pieces), 256))
    )
    salted = pieces.select(F.struct("*").alias("row"), "length", salt.alias("lane"))
    running_count = F.sum("count").over(Window.partitionBy("length").orderBy("lane"))
    salt_offsets = salted.groupBy("length", "lane").count()
    salt_offsets = salt_offsets.select(
        "length", "lane", (running_count - F.col("count")).alias("before")
    )
    row_number = F.row_number().over(
        Window.partitionBy("length", "lane").orderBy("row.doc_id", "row.piece")
    )
    return salted.join(salt_offsets, ["length", "lane"]).select(
        "row", "length", (F.col("before") + row_number - 1).alias("item")
    )


def assemble(packed: DataFrame) -> DataFrame:
    """Return one row per sequence with its ``ids``, ``length`` and ``pieces`` (for masking)."""
    sorted_pieces = F.array_sort(
        F.collect_list(F.struct("offset", "length", "doc_id", "piece"))
    )
    return packed.groupBy("sequence_id").agg(
        F.expr("listagg(ids) within group (order by offset)").alias("ids"),
        F.sum("length").alias("length"),
        sorted_pieces.alias("pieces"),
    )
