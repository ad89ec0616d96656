"""Archive job: write raw stream records exactly once, partitioned by topic and date."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, collect_set
from pyspark.sql.streaming import StreamingQuery

from keyweave.files import glob_exists, exists, empty_dataframe
from keyweave.functions.times import utc_date
from keyweave.operators.bitmaps import filter_probable_matches
from keyweave.operators.records import RECORD_ID
from keyweave.session import cached
from keyweave.sources.tables import RECORD_ID_SCHEMA, RECORDS_SCHEMA, read_table
from keyweave.streaming.runner import EVERY_MINUTE, JobFolder, Schedule, start_batches

_PARTITION_COLUMNS = ("topic", "record_date")

# With the default committer, completed task output from a crashed write stays hidden until the next
# write commits it, duplicating that write's records. With v2, each task commits its files directly.
_COMMIT_PER_TASK = {"mapreduce.fileoutputcommitter.algorithm.version": "2"}


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """Read the archived records, including their UTC ``record_date``."""
    schema = f"{RECORDS_SCHEMA}, record_date date"
    return (
        read_table(spark, path, schema)
        if exists(spark, path)
        else empty_dataframe(spark, schema)
    )


def start_archive(
    records: DataFrame, path: str, folder: JobFolder, schedule: Schedule = EVERY_MINUTE
) -> StreamingQuery:
    """Start a streaming query that appends each micro-batch to the archive at ``path``."""
    return start_batches(
        records, folder, lambda batch, _: archive_records(batch, path), schedule
    )


def archive_records(records: DataFrame, path: str) -> None:
    """Append the records that are not already in the archive.

    Deduplicating against the archive itself avoids unbounded state and handles arbitrarily late
    duplicates. A duplicate has the same timestamp as the original, so only the batch's date
    partitions are scanned. The same check lets a retry complete a partial write after a crash.
    """
    spark = records.sparkSession
    dated_records = records.distinct().withColumn("record_date", utc_date("record_ts"))
    if not exists(spark, path):
        _append_to_archive(dated_records, path)
        return
    with cached(dated_records) as batch:
        archived_ids = filter_probable_matches(
            _read_archived_ids(batch, path), batch.select(*RECORD_ID)
        )
        _append_to_archive(batch.join(archived_ids, list(RECORD_ID), "left_anti"), path)


def _read_archived_ids(batch: DataFrame, path: str) -> DataFrame:
    """Read archived record ids for the batch's dates without listing the rest of the archive."""
    spark = batch.sparkSession
    dates = batch.agg(collect_set(col("record_date").cast("string"))).first()[0]
    partition_glob = f"{path}/topic=*/record_date={{{','.join(dates)}}}"
    if not glob_exists(spark, partition_glob):
        return empty_dataframe(spark, RECORD_ID_SCHEMA)
    reader = spark.read.schema(RECORD_ID_SCHEMA).option("basePath", path)
    return reader.parquet(partition_glob).select(*RECORD_ID)


def _append_to_archive(df: DataFrame, path: str) -> None:
    # Rebalance to avoid small files while still splitting large partitions across tasks.
    sorted_df = df.hint("rebalance", *_PARTITION_COLUMNS).sortWithinPartitions(
        *_PARTITION_COLUMNS, *RECORD_ID
    )
    sorted_df.write.mode("append").options(**_COMMIT_PER_TASK).partitionBy(
        *_PARTITION_COLUMNS
    ).parquet(path)
