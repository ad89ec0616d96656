"""Materialized intermediate tables, plus join and sampling helpers shared by several operators."""

from collections.abc import Sequence
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    lit,
    shiftrightunsigned,
    xxhash64,
)

from keyweave.files import NewFolder, materialize, create_scratch_folder, write_once
from keyweave.operators.skew import find_hot_keys, join_many_to_one
from keyweave.session import setting

# Once a table is written to shared storage, its upstream shuffle files are no longer needed.
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


class ScratchSpace:
    """Context manager for temporary tables on shared storage, which survive executor loss."""

    def __init__(self, spark: SparkSession, label: str):
        self._spark = spark
        self._root = create_scratch_folder(spark, label)
        self._folders: list[NewFolder] = []

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_) -> None:
        for folder in self._folders:
            folder.remove()

    def table(self, rows: DataFrame, **options: str) -> DataFrame:
        """Materialize ``rows`` as Parquet and read them back, passing ``options`` to the writer."""
        path = f"{self._root}/table-{len(self._folders)}"
        with setting(self._spark, _SHUFFLE_CLEANUP_CONF, "true"):
            self._folders.append(write_once(rows, path, **options))
        return self._spark.read.schema(rows.schema).parquet(path)


def materialize_table(rows: DataFrame, label: str) -> DataFrame:
    """Like ``ScratchSpace.table``, but keep the table for the lifetime of the application."""
    with setting(rows.sparkSession, _SHUFFLE_CLEANUP_CONF, "true"):
        return materialize(rows, label)


def select_ids_and_texts(docs: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Select ``doc_id`` as a long, ``text`` (empty if null), and ``passthrough_cols``."""
    text = coalesce("text", lit("")).alias("text")
    return docs.select(col("doc_id").cast("long"), text, *passthrough_cols)


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    salt_by: str,
    how: str = "inner",
) -> DataFrame:
    """Join to a lookup table with one row per key, salting hot keys found by sampling ``df``."""
    return join_many_to_one(df, lookup, find_hot_keys(df, keys), salt_by, how)


def salted_join_pairs(pairs: DataFrame, left: DataFrame, right: DataFrame) -> DataFrame:
    """Apply a salted join to both sides of each pair, keyed on each lookup table's first column."""
    left_key = left.columns[0]
    right_key = right.columns[0]
    with_left = salted_join(pairs, left, [left_key], right_key)
    return join_many_to_one(
        with_left, right, find_hot_keys(pairs, [right_key]), left_key
    )


def sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, max_rows: int
) -> DataFrame:
    """Hash-sample up to ``max_rows`` labelled ids and return ``doc_id``, ``text`` and ``label``.

    ``labels`` has ``doc_id`` and ``label``. Labels other than 0 and 1 are ignored, and an id with
    both labels is treated as 1.
    """
    valid_labels = (
        labels.filter(col("doc_id").isNotNull() & col("label").cast("int").isin(0, 1))
        .groupBy(col("doc_id").cast("long").alias("doc_id"))
        .agg(F.max(col("label").cast("int")).alias("label"))
    )
    sample_key = shiftrightunsigned(xxhash64("doc_id"), 11) / 2.0**53
    # Pre-filter so that the input to the final top-N stays on the order of max_rows.
    fraction = (2 * max_rows + 100) / max(1, valid_labels.count())
    sample = (
        valid_labels.filter(sample_key < fraction)
        .orderBy(sample_key, "doc_id")
        .limit(max_rows)
    )
    return select_ids_and_texts(docs).join(broadcast(sample), "doc_id")
