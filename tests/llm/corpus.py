"""Synthetic test texts and helpers for loading test data into Spark and DuckDB."""

from __future__ import annotations

import random
import re
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_SYLLABLES = (
    "an ber cal den es for gan her in lo man nor or per qui ran sto ter un ver".split()
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "word",
    "  two   words \n",
    "ÀÉÎ İstanbul ΟΔΟΣ straße é ́x",
    "日本語のテキスト 😀🦜 no break line\x1cseparator",
    "nul\x00byte <|endoftext|> <s> <0x41> it's 12.5%",
    "a" * 3_000,
    " " * 70 + "indented\r\n" + "=" * 61,
]

# Names that the operators use for output or intermediate columns.
CLASHING_COLUMNS = (
    "row key kept length lines identity arc place sequence_id shard leaf _".split()
)


def generate_text(seed: object, num_words: int = 120) -> str:
    rng = random.Random(str(seed))
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def documents(
    spark: SparkSession, texts: list[str | None], ids: list[int | None] | None = None
) -> DataFrame:
    ids = list(range(len(texts))) if ids is None else ids
    table = pa.table(
        {"doc_id": pa.array(ids, pa.int64()), "text": pa.array(texts, pa.string())}
    )
    return spark.createDataFrame(table).coalesce(3).withColumn("lang", F.lit("en"))


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit("mine") for name in CLASHING_COLUMNS})


def run_sql(statement: str, data_dir: Path) -> list[dict]:
    with duckdb.connect() as connection:
        for table_path in data_dir.glob("*.parquet"):
            files = table_path / "*.parquet" if table_path.is_dir() else table_path
            connection.read_parquet(str(files)).create_view(table_path.stem)
        result = connection.sql(statement)
        return [dict(zip(result.columns, row)) for row in result.fetchall()]
