"""SentencePiece encoding over a lattice built in Spark SQL, and decoding.

Each distinct word in the corpus is segmented once, in SQL: its substrings are exploded and joined
to the piece table, the edges are grouped by word, and ``aggregate`` runs Viterbi over them.

For a unigram model, the best path maximizes the sum of scores. BPE instead always applies the
best-ranked remaining merge, leftmost first, so its result is the path whose sorted merges are
lexicographically smallest. Adding the same merges to two paths preserves their order, which is
the only property Viterbi requires, so the same aggregation reproduces the BPE token ids exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import Literal, NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nightaudit.llm.frames import (
    CHUNK_BYTES,
    WorkerSingleton,
    split_batches,
    chunk_slices,
    is_small,
    staged,
    staging,
    read_vocabulary_file,
)
from nightaudit.llm.piece_vocabulary import START_STEP, Vocabulary
from nightaudit.llm.words import ID_LIST_TYPE, Lexicon, hash_strings

Batches = Iterator[pa.RecordBatch]
Algorithm = Literal["bpe", "unigram"]

_DEFAULT_MODEL = "piece_bpe_32k.model"
_WORDS_PER_TASK = 30_000
_COUNTS_PER_MERGE = 500_000


class _PathScoreSql(NamedTuple):
    """SQL expressions that score the empty path, an edge, and a path extended by one edge."""

    of_nothing: str
    of_edge: str
    with_edge: str
    with_character: str


_PATH_SCORES = {
    "bpe": _PathScoreSql(
        "cast(array() as array<bigint>)",
        f"transform(merges, key -> -key - start * {START_STEP}L)",
        "sort_array(concat({}.gain, edge.gain), false)",
        "{}.gain",
    ),
    "unigram": _PathScoreSql(
        "0d", "coalesce(score, -1e12)", "{}.gain + edge.gain", "{}.gain + edge.gain"
    ),
}


def segment(
    words: DataFrame, vocabulary: Vocabulary, algorithm: Algorithm = "bpe"
) -> DataFrame:
    """Return the best token ``ids`` for each distinct, non-empty ``word``, preserving ``uses``."""
    score_sql = _PATH_SCORES[algorithm]
    pieces = words.sparkSession.createDataFrame(vocabulary.piece_table())
    if algorithm == "bpe":
        pieces = pieces.filter("merges is not null")
    max_piece_len = vocabulary.longest_piece
    byte_ids = f"""transform(
        regexp_extract_all(hex(piece), '..', 0),
        byte -> int(conv(byte, 16, 10)) + {vocabulary.first_byte_id})"""
    edges = (
        words.selectExpr("word", "uses", "explode(sequence(1, length(word))) as stop")
        .selectExpr(
            "*",
            f"explode(sequence(stop - 1, greatest(stop - {max_piece_len}, 0), -1)) as start",
        )
        .withColumn("piece", F.expr("substring(word, start + 1, stop - start)"))
        .join(F.broadcast(pieces), "piece", "left")
        .filter("id is not null or stop - start = 1")
        .selectExpr(
            "word",
            "uses",
            f"""struct(stop, stop - start as size, {score_sql.of_edge} as gain,
                       if(id is null, {byte_ids}, array(id)) as ids) as edge""",
        )
    )

    def extend_path(path: str, score_template: str) -> str:
        return f"struct({score_template.format(path)} as gain, concat({path}.ids, edge.ids) as ids)"

    # The accumulator holds the best path to the current position and to each earlier one. At each
    # position, the single-character edge sorts first and initializes the best path; paths ending
    # in longer edges are then compared against it.
    initial_path = extend_path("best.here", score_sql.with_character)
    candidate_path = extend_path(
        "best.earlier[edge.stop - edge.size]", score_sql.with_edge
    )
    empty_path = (
        f"struct({score_sql.of_nothing} as gain, cast(array() as array<int>) as ids)"
    )
    viterbi = f"""aggregate(
        sort_array(collect_list(edge)),
        struct({empty_path} as here, array_repeat({empty_path}, 0) as earlier),
        (best, edge) -> if(
            edge.size = 1,
            struct({initial_path} as here, array_append(best.earlier, best.here) as earlier),
            struct(greatest(best.here, {candidate_path}) as here, best.earlier as earlier)),
        best -> best.here.ids)"""
    grouped = edges.groupBy(F.xxhash64("word").alias("hash"), "word", "uses")
    return grouped.agg(F.expr(viterbi).alias("ids")).drop("hash")


def encode(
    docs: DataFrame,
    model_path: str | None = None,
    algorithm: Algorithm = "bpe",
    verify: bool = False,
    max_word_chars: int = 128,
    broadcast_bytes: int = 32 << 20,
) -> DataFrame:
    """Return each row's ``doc_id`` and token ``ids``; ``verify`` adds a ``round_trip`` check.

    Token ids for the most frequent words are broadcast, up to ``broadcast_bytes``. Ids for the
    remaining words are joined to the documents that contain them. The Viterbi aggregation is
    quadratic in word length, so words longer than ``max_word_chars`` are encoded directly by
    SentencePiece, which produces the same ids.

    Null text yields null, and empty text an empty array. Null and duplicate document ids are
    preserved. As in SentencePiece, U+2581 is treated as a space, so text containing it fails
    verification.
    """
    spark = docs.sparkSession
    model = read_vocabulary_file(model_path, _DEFAULT_MODEL)
    texts = docs.selectExpr(
        "bigint(doc_id) as doc_id", "xxhash64(doc_id, text) as key", "text"
    )
    steps = _TokenizerSteps(WorkerSingleton(spark, Vocabulary, model), max_word_chars)

    with staging(spark) as stage:
        partial_counts = texts.select("text").mapInArrow(
            steps.count_words, "word string, uses bigint"
        )
        words = stage(partial_counts.groupBy("word").agg(F.sum("uses").alias("uses")))
        num_partitions = max(
            spark.sparkContext.defaultParallelism, words.count() // _WORDS_PER_TASK
        )
        lexicon = stage(
            segment(
                words.repartition(num_partitions, "word"), Vocabulary(model), algorithm
            )
        )

        is_common = F.col("uses") >= _min_broadcast_frequency(lexicon, broadcast_bytes)
        common_words = lexicon.filter(is_common).mapInArrow(
            _hash_words, "hash bigint, ids array<int>"
        )
        steps.common = WorkerSingleton(
            spark, _build_lexicon, common_words.toArrow().combine_chunks()
        )
        rare_words = staged(
            texts.mapInArrow(steps.list_rare_words, "key bigint, word string")
            .join(lexicon.filter(~is_common).drop("uses"), "word")
            .groupBy("key")
            .agg(F.collect_set(F.struct("word", "ids")).alias("rare"))
        )

    if is_small(rare_words, F.size(F.flatten("rare.ids"))):
        texts_with_size = texts.withColumn("size", F.octet_length("text"))
        joined = texts_with_size.join(F.broadcast(rare_words), "key", "left")
    else:
        # Compress the texts before the join to halve the shuffle size.
        compressed = texts.mapInArrow(
            _compress, "doc_id bigint, key bigint, size int, text binary"
        )
        joined = compressed.join(rare_words, "key", "left")
    schema = "doc_id bigint, ids array<int>" + ", round_trip boolean" * verify
    return joined.mapInArrow(lambda batches: steps.assemble(batches, verify), schema)


def decode(df: DataFrame, model_path: str | None = None) -> DataFrame:
    """Decode each row's token ``ids`` into a ``text`` column.

    Null input yields null. Control ids and out-of-vocabulary ids are skipped, and invalid UTF-8
    bytes are replaced with U+FFFD.
    """
    model = read_vocabulary_file(model_path, _DEFAULT_MODEL)
    vocabulary = WorkerSingleton(df.sparkSession, Vocabulary, model)

    def decode_ids(ids: pa.Array) -> pa.Array:
        chunks = chunk_slices(pc.list_value_length(ids).fill_null(0))
        return pa.concat_arrays(
            [vocabulary.get().decode(ids[chunk]) for chunk in chunks]
        )

    return df.withColumn("text", F.arrow_udf(decode_ids, "string")("ids"))


def _min_broadcast_frequency(lexicon: DataFrame, budget_bytes: int) -> float:
    """Return the minimum word frequency that keeps the broadcast within ``budget_bytes``.

    A word needed by only one task is never worth broadcasting, regardless of corpus size.
    """
    log2_frequency = F.length(F.bin("uses")) - 1
    bucket_sizes = (
        lexicon.filter("uses > 1")
        .groupBy(log2_frequency)
        .agg(F.sum(16 + 4 * F.size("ids")))
        .take(64)
    )
    min_frequency = float("inf")
    for exponent, size in sorted(bucket_sizes, reverse=True):
        budget_bytes -= size
        if budget_bytes < 0:
            break
        min_frequency = 2**exponent
    return min_frequency


def _hash_words(batches: Batches) -> Batches:
    for batch in batches:
        hashes = hash_strings(batch["word"]).view(np.int64)
        yield pa.record_batch({"hash": hashes, "ids": batch["ids"]})


def _build_lexicon(entries: pa.Table) -> Lexicon:
    hashes = entries["hash"].to_numpy().view(np.uint64)
    return Lexicon().add(hashes, entries["ids"].combine_chunks())


def _compress(batches: Batches) -> Batches:
    compress = zstandard.ZstdCompressor(level=1).compress
    for batch in split_batches(batches):
        raw = batch["text"].cast(pa.binary()).to_pylist()
        compressed = pa.array([text and compress(text) for text in raw], pa.binary())
        columns = [
            batch["doc_id"],
            batch["key"],
            pc.binary_length(batch["text"]),
            compressed,
        ]
        yield pa.record_batch(columns, ["doc_id", "key", "size", "text"])


def _decompress_texts(texts: pa.Array) -> pa.Array:
    if pa.types.is_string(texts.type):
        return texts
    decompress = zstandard.ZstdDecompressor().decompress
    return pa.array(
        [text and decompress(text) for text in texts.to_pylist()], pa.string()
    )


class _TokenizerSteps:
    """Executor-side steps that extract words for segmentation and reassemble their ids in order."""

    def __init__(self, vocabulary: WorkerSingleton, max_word_chars: int) -> None:
        self._vocabulary = vocabulary
        self._max_word_chars = max_word_chars
        self.common: WorkerSingleton | None = None

    def _fit_lattice(self, words: pa.Array) -> np.ndarray:
        return pc.utf8_length(words).to_numpy() <= self._max_word_chars

    def count_words(self, batches: Batches) -> Batches:
        def merge_counts(counts: list[pa.RecordBatch]) -> list[pa.RecordBatch]:
            by_word = pa.Table.from_batches(counts).group_by("word", use_threads=False)
            sums = by_word.aggregate([("uses", "sum")])
            return sums.rename_columns(["word", "uses"]).to_batches()

        buffer = []
        for batch in split_batches(batches):
            words = self._vocabulary.get().split(batch["text"])
            counts = pa.record_batch(
                {"word": words.distinct, "uses": np.bincount(words.codes)}
            )
            buffer.append(counts.filter(self._fit_lattice(words.distinct)))
            if sum(map(len, buffer)) >= _COUNTS_PER_MERGE:
                yield from merge_counts(buffer)
                buffer = []
        yield from merge_counts(buffer) if buffer else []

    def list_rare_words(self, batches: Batches) -> Batches:
        for batch in split_batches(batches):
            words = self._vocabulary.get().split(batch["text"])
            is_rare = self.common.get().find(hash_strings(words.distinct)) < 0
            needs_join = (is_rare & self._fit_lattice(words.distinct))[words.codes]
            pairs = np.unique(
                words.text_numbers()[needs_join] << 32 | words.codes[needs_join]
            )
            key = batch["key"].take(pairs >> 32)
            word = words.distinct.take(pairs & 0xFFFFFFFF)
            yield pa.record_batch({"key": key, "word": word})

    def assemble(self, batches: Batches, verify: bool) -> Batches:
        for input_batch in batches:
            for chunk in chunk_slices(
                input_batch["size"].fill_null(0), CHUNK_BYTES // 2
            ):
                batch = input_batch[chunk]
                texts = _decompress_texts(batch["text"])
                ids = self._ids(texts, batch["rare"].flatten())
                columns = {"doc_id": batch["doc_id"], "ids": ids}
                if verify:
                    decoded = self._vocabulary.get().decode(ids)
                    columns["round_trip"] = pc.equal(decoded, texts).fill_null(True)
                yield pa.record_batch(columns)

    def _ids(self, texts: pa.Array, rare_words: pa.StructArray) -> pa.ListArray:
        vocabulary = self._vocabulary.get()
        words = vocabulary.split(texts)
        hashes = hash_strings(words.distinct)
        rare_lexicon = Lexicon().add(
            hash_strings(rare_words.field("word")), rare_words.field("ids")
        )

        def encode_missing(indices: np.ndarray) -> pa.ListArray:
            missing = words.distinct.take(indices)
            return rare_lexicon.ids(
                hashes[indices], lambda i: vocabulary.encode_directly(missing.take(i))
            )

        ids = words.joined(self.common.get().ids(hashes, encode_missing))
        return pa.ListArray.from_arrays(
            ids.offsets, ids.values, ID_LIST_TYPE, mask=texts.is_null()
        )
