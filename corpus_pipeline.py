"""Training data pipeline: toxicity filtering, line and document dedup, decontamination, mixing.

Each stage takes a SparkSession, the previous stage's output, and the directory containing the
``labels`` and ``benchmark`` tables. All stages except the last preserve the input columns.

Null and empty texts pass every filter, and long texts are not truncated. Documents are filtered by
id, so rows sharing an id are kept or dropped together, and rows with a null id are only subject to
line removal. Deduplication keeps the line or document with the smallest id. Extra columns pass
through unless an operator returns a column with the same name. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length, when

from keyweave.llm.contamination import find_contamination
from keyweave.llm.lines import remove_similar_lines
from keyweave.llm.near_duplicates import group_near_duplicates
from keyweave.llm.queries import MIX_BUDGET, score_toxicity, read, plan_training_mix
from keyweave.llm.tables import materialize_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by their nearest labelled neighbours."""
    scores = score_toxicity(docs, read(spark, sf_dir, "labels"))
    return _exclude_docs(docs, scores.filter(col("predicted") == 1))


def drop_similar_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicate lines and drop documents whose lines were all removed."""
    updated_n_chars = when(col("n_removed") > 0, length("text"))
    return (
        remove_similar_lines(docs)
        .filter((col("n_removed") < col("n_lines")) | (col("n_lines") == 0))
        .withColumn("n_chars", coalesce(updated_n_chars, "n_chars"))
        .select(docs.columns)
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each group of near duplicates."""
    return _exclude_docs(docs, group_near_duplicates(docs).filter(~col("kept")))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with at least 5% overlap with benchmark items."""
    overlap = find_contamination(docs, read(spark, sf_dir, "benchmark"))
    return _exclude_docs(docs, overlap.filter("contaminated"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents according to the training mix, numbering copies with ``copy_no``."""
    return plan_training_mix(docs).apply(docs, MIX_BUDGET)


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_similar_lines),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each stage's output."""
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize_table(stage(spark, docs, sf_dir), name)
    return docs


def _exclude_docs(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    # Materialize the ids so Spark knows if it can broadcast them and avoid shuffling the texts.
    rejected_ids = materialize_table(rejected.select("doc_id"), "rejected")
    return docs.join(rejected_ids, "doc_id", "left_anti").select(docs.columns)
