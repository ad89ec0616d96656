"""Queries that run each operator on a directory of tables with production settings.

The directory contains ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id,
quality, toxic), ``benchmark`` (item_id, text) and ``pages`` (page_id, url, html), each stored as
``NAME.parquet``.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    col,
    crc32,
    lit,
    sha2,
    size,
    sort_array,
    try_element_at,
)

from keyweave.files import create_scratch_folder
from keyweave.llm.contamination import find_contamination
from keyweave.llm.fingerprints import Fingerprinter
from keyweave.llm.language import fit_languages
from keyweave.llm.lines import remove_similar_lines
from keyweave.llm.minmax import MinMaxHasher
from keyweave.llm.mixing import MixPlan, plan_mix
from keyweave.llm.near_duplicates import group_near_duplicates
from keyweave.llm.passages import remove_repeated_passages
from keyweave.llm.quality import fit_quality, score_quality
from keyweave.llm.toxicity import fit_toxicity
from keyweave.llm.warc import archive_pages, describe_records, get_header, read_archives

TOXICITY_THRESHOLD = 0.7
QUALITY_THRESHOLD = 0.3
MIX_WEIGHTS = (5, 2, 1)
MIX_BUDGET = 1.5


def read(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a Parquet table from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def in_fold(fold: int, n_folds: int) -> Column:
    """Return whether a document's id hashes to ``fold`` out of ``n_folds``."""
    return (crc32(col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def score_toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Return toxicity scores and evidence, holding out a third of the labels for evaluation."""
    is_held_out = in_fold(1, 3)
    train_labels = labels.filter(~is_held_out).select(
        "doc_id", col("toxic").alias("label")
    )
    scores = fit_toxicity(docs, train_labels).score(docs)
    return scores.select(
        *_prediction_columns(is_held_out, TOXICITY_THRESHOLD), "terms", "neighbours"
    )


def plan_training_mix(docs: DataFrame) -> MixPlan:
    """Plan a mix of 1.5 times the corpus size, with at most two copies of each document."""
    return plan_mix(docs, MIX_WEIGHTS, [MIX_BUDGET], max_repeats=2)


def archive_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the pages to WARC files, read them back and return each record's metadata."""
    archive_dir = create_scratch_folder(spark, "archives")
    archive_pages(read(spark, sf_dir, "pages"), archive_dir, min_revisit_bytes=100)
    original_page_id = try_element_at("original_headers", lit("warc-page-id"))
    return describe_records(read_archives(spark, archive_dir)).select(
        get_header("warc-page-id").cast("long").alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        original_page_id.cast("long").alias("refers_to"),
    )


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove duplicate passages of 35+ words; return word counts and the remaining text's hash."""
    return remove_repeated_passages(
        read(spark, sf_dir, "documents"), min_words=35
    ).select(
        "doc_id", "n_words", "n_removed", sha2("kept_text", 256).alias("kept_sha256")
    )


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the training mix."""
    return (
        plan_training_mix(read(spark, sf_dir, "documents")).allocation().drop("budget")
    )


def similar_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove lines that are near duplicates of an earlier line from each document."""
    docs = read(spark, sf_dir, "documents").select("doc_id", "text")
    return remove_similar_lines(docs, 0.8)


def near_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cluster near duplicates by word bigrams and flag the document to keep in each cluster."""
    docs = read(spark, sf_dir, "documents")
    return group_near_duplicates(docs, 0.8, MinMaxHasher(shingle_words=2))


def benchmark_overlap(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's benchmark overlap and a hash of the matching item ids."""
    docs = read(spark, sf_dir, "documents")
    benchmark = read(spark, sf_dir, "benchmark")
    item_ids_csv = array_join(sort_array(col("item_ids").cast("array<string>")), ",")
    return find_contamination(docs, benchmark, window_words=13).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(item_ids_csv, 256).alias("items_sha256"),
        "contaminated",
    )


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document's toxicity from its nearest labelled neighbours."""
    return score_toxicity(
        read(spark, sf_dir, "documents"), read(spark, sf_dir, "labels")
    )


def document_fingerprints(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fingerprint each document so that later comparisons do not need to read the text."""
    fingerprint = Fingerprinter().fingerprint(col("text"))
    return read(spark, sf_dir, "documents").select(
        "doc_id", fingerprint.alias("fingerprint")
    )


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document's quality, holding out a fifth of the labels."""
    docs = read(spark, sf_dir, "documents")
    is_held_out = in_fold(0, 5)
    train_labels = read(spark, sf_dir, "labels").filter(~is_held_out)
    model = fit_quality(
        docs, train_labels.select("doc_id", col("quality").alias("label"))
    )
    return score_quality(docs, model).select(
        *_prediction_columns(is_held_out, QUALITY_THRESHOLD)
    )


def predicted_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's language, holding out a quarter of the documents."""
    docs = read(spark, sf_dir, "documents")
    is_held_out = in_fold(2, 4)
    predictions = fit_languages(docs.filter(~is_held_out)).predict(docs)
    return predictions.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score"
    )


def _prediction_columns(is_held_out: Column, threshold: float) -> list[Column | str]:
    predicted = (col("score") >= threshold).cast("int")
    return [
        "doc_id",
        is_held_out.alias("held_out"),
        "score",
        predicted.alias("predicted"),
    ]
