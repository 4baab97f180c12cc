"""Pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the data directory. Every stage but
the last returns the retained documents with the input schema.

The first stage drops null and empty texts, and long texts are never truncated. Documents are not
dropped for a null id, language or source. Duplicate rows are treated identically until near dedup
keeps one of them. Extra columns pass through regardless of name, and empty input produces empty
output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nightaudit.llm import classifier, fertility, near_duplicates
from nightaudit.llm.frames import staged
from nightaudit.llm.line_templates import TemplateTree
from nightaudit.llm.queries import packing_manifest, read_table


def keep_well_rated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a quality classifier on ``labels`` and drop empty or likely junk or toxic documents."""
    ratings = classifier.ratings_from_labels(read_table(spark, sf_dir, "labels"))
    graded_df = classifier.fit(docs, ratings).grade(
        docs.select(F.struct("*").alias("row"), "text")
    )
    return graded_df.filter("kept").select("row.*")


def keep_fertile(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop short or repetitive documents and per-language tokenizer fertility outliers."""
    return fertility.drop_rejected(docs)


def strip_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep each recurring line template in only one document, and drop documents left blank.

    Passages shared by only a few documents are preserved. Those documents are mostly
    near-duplicates, which the next stage drops but could not detect without their long lines.
    """
    wrapped_df = docs.select(F.struct("*").alias("row"), "doc_id", "text")
    stripped_df = TemplateTree(passage_tokens=None).drop_recurring(
        wrapped_df, keep_first=True
    )
    row = F.col("row").withField("text", F.col("text"))
    row = row.withField("n_chars", F.length("text").cast("bigint"))
    return (
        stripped_df.filter(F.col("text").rlike(r"\S"))
        .select(row.alias("row"))
        .select("row.*")
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents that share 80% of their five-word shingles, keeping the smallest id."""
    return near_duplicates.drop_near_duplicates(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document chunk a position in a 4,096-token sequence."""
    return packing_manifest(docs)


STAGES = [
    ("quality_classifier", keep_well_rated),
    ("quality_rules", keep_fertile),
    ("line_dedup", strip_boilerplate),
    ("near_dedup", keep_one_of_each_group),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet for the next stage."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir))
    return docs
