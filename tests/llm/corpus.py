"""Helpers for building small test corpora. All words and texts are synthetic."""

import random
import re
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import table

TABLE_SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "labels": "doc_id long, quality int, toxic int",
    "benchmark": "item_id long, text string",
    "pages": "page_id long, url string, html string",
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "ONE",
    "one two",
    "no break wide\x1fspaces\x00",
    "Ünïcödé ÜNÏCÖDÉ 日本語 🙂 é",
    "12345 ... !!!",
]

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "row document place size score label count shard bucket draw copies words n_words copy_no"
    " source_key edit staying digest component_id kept payload record_id n_lines step"
).split()


def generate_words(rng: random.Random, count: int, vocabulary: int = 5000) -> list[str]:
    """Generate alphabetic words with a long-tailed frequency distribution."""
    word_ids = (int(vocabulary ** rng.random()) for _ in range(count))
    return [
        "w" + "".join(chr(ord("a") + int(digit)) for digit in str(n)) for n in word_ids
    ]


def apply_random_edits(
    rng: random.Random, words: list[str], num_edits: int
) -> list[str]:
    edited = list(words)
    for pos in rng.sample(range(len(words)), min(num_edits, len(words))):
        edited[pos] = f"edit{rng.randrange(10**9)}"
    return edited


def documents(
    spark: SparkSession, rows, schema: str = "doc_id long, text string"
) -> DataFrame:
    """Create a multi-partition DataFrame with extra columns to expose column name collisions."""
    df = table(spark, rows, schema).repartition(3)
    return df.withColumns(
        {n: lit("x") for n in CONFLICTING_COLUMN_NAMES if n not in df.columns}
    )


def split(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lowercase_ascii(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def read_sample_rows(folder: str, name: str, *columns: str) -> list[tuple]:
    arrow_table = pq.read_table(f"{folder}/{name}.parquet", columns=list(columns))
    return list(zip(*arrow_table.to_pydict().values()))


def find_contiguous_spans(positions: set[int]) -> list[tuple[int, int]]:
    """Return the maximal spans of consecutive positions as ``(start, end)``, end exclusive."""
    starts = sorted(pos for pos in positions if pos - 1 not in positions)
    return list(
        zip(starts, sorted(pos + 1 for pos in positions if pos + 1 not in positions))
    )


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def write_corpus(spark: SparkSession, folder: Path, **tables: list[tuple]) -> str:
    """Write each corpus table as Parquet. Tables not provided are written empty."""
    for name, schema in TABLE_SCHEMAS.items():
        table(spark, tables.get(name, []), schema).write.parquet(
            f"{folder}/{name}.parquet"
        )
    return str(folder)
