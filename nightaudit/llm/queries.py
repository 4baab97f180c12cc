"""Queries that apply each corpus operator to the tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nightaudit.llm import (
    capture_index,
    classifier,
    fertility,
    main_text,
    near_duplicates,
    packing,
    sentence_pieces,
    sharding,
    top_k,
    warc,
)
from nightaudit.llm.line_templates import TemplateTree
from nightaudit.llm.odd_sketch import SimilarityConfig
from nightaudit.sources.folders import create_scratch_folder


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def packing_manifest(docs: DataFrame) -> DataFrame:
    """Return each piece's placement in 4,096-token sequences, with a checksum of its token ids."""
    pieces = (
        packing.tokenize_and_split(docs)
        .withColumn("ids_crc32", F.crc32("ids"))
        .drop("ids")
    )
    return packing.pack(pieces)


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the :func:`packing_manifest` for all documents."""
    return packing_manifest(read_table(spark, data_dir, "documents"))


def quality_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's expected grade, from 0 (junk) to 2 (clean), and whether it is kept."""
    docs = read_table(spark, data_dir, "documents")
    ratings = classifier.ratings_from_labels(read_table(spark, data_dir, "labels"))
    return (
        classifier.fit(docs, ratings).grade(docs.select("doc_id", "text")).drop("text")
    )


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page, with its length in code points."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url", "html")
    extracted = main_text.default_extractor().extract(pages)
    return extracted.selectExpr(
        "page_id", "url", "text", "bigint(length(text)) as n_chars"
    )


def sentence_piece_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece ids and whether they round-trip to the original text."""
    encoded = sentence_pieces.encode(
        read_table(spark, data_dir, "documents"), verify=True
    )
    return encoded.withColumn("n_tokens", F.array_size("ids").cast("bigint"))


def texts_without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove boilerplate lines whose template occurs in five or more distinct texts.

    A line of over 50 words shared by fewer texts is kept only in the first of them.
    """
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return TemplateTree().drop_recurring(docs)


def archived_captures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives in scratch space, read them back, and merge their index.

    The table has no fetch timestamp, so all records are dated to the Unix epoch.
    """
    pages = read_table(spark, data_dir, "pages").withColumn("captured_at", F.lit(None))
    archives = warc.write_archives(pages, create_scratch_folder(spark, "archives"))
    index = capture_index.merge_index(warc.read_archives(archives))
    return capture_index.capture_histories(index).select(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "url_key",
        "position",
        "capture_no",
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top five other vectors by inner product for each ``vec_id`` divisible by 50."""
    vectors = top_k.quantize(read_table(spark, data_dir, "embeddings"))
    return top_k.search(vectors.filter("vec_id % 50 = 0"), vectors, k=5)


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a slot in one of 40 shards whose row counts differ by at most one."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return sharding.assign_shards(docs, shards=40).selectExpr(
        "doc_id",
        "octet_length(coalesce(text, '')) + 16L as size",
        "crc32(coalesce(text, '')) as text_crc32",
        "'rows' as law",
        "shard",
        "slot",
        "int(null) as grown_shard",
    )


def fertility_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's counts, fertility metrics, and whether it passes the quality rules."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "lang", "text")
    evaluated = fertility.apply_quality_rules(fertility.measure(docs).drop("text"))
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    leading_cols = ["doc_id", *count_cols, "base_failed", "kept"]
    return evaluated.select(*leading_cols, *evaluated.drop(*leading_cols).columns)


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents, linking pairs whose word-bigram Jaccard similarity is at least 0.8."""
    docs = read_table(spark, data_dir, "documents")
    return near_duplicates.duplicate_groups(docs, SimilarityConfig(shingle_words=2))
