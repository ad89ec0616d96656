"""Emit each child key once, when it first appears in a stream."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, current_timestamp, min_by
from pyspark.sql.streaming import StreamingQuery

from keyweave.session import setting
from keyweave.sources.outputs import BatchLog
from keyweave.streaming.runner import EVERY_MINUTE, JobFolder, Schedule, start_updates

_STATE_STORE_PROVIDER_CONF = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


def get_new_keys_output(spark: SparkSession, folder: JobFolder) -> BatchLog:
    """Return the output log written by ``start_new_keys``."""
    schema = "record_key string, fk string, first_seq bigint, first_record_value int, first_ts timestamp"
    return BatchLog(spark, folder.result("new-keys"), schema)


def start_new_keys(
    children: DataFrame, folder: JobFolder, schedule: Schedule = EVERY_MINUTE
) -> StreamingQuery:
    """Append each key's first record in a stream to the log from ``get_new_keys_output``.

    ``dropDuplicates`` would keep an arbitrary record from the first batch and shuffle every row of
    a hot key. An aggregation keeps the first record and combines map-side. It emits every key that
    a batch updates; new keys are those whose first and last batch are the same.
    """
    batch_time = col("batch_time")
    first_records = (
        children.withColumn("batch_time", current_timestamp())
        .groupBy("record_key", "fk")
        .agg(
            F.min("seq").alias("first_seq"),
            min_by("record_value", "seq").alias("first_record_value"),
            min_by("record_ts", "seq").alias("first_ts"),
            (F.min(batch_time) == F.max(batch_time)).alias("is_first_batch"),
        )
    )
    spark = children.sparkSession
    output = get_new_keys_output(spark, folder)
    # Keys never expire, so use RocksDB to keep state on executor disks rather than in memory.
    with setting(spark, _STATE_STORE_PROVIDER_CONF, _ROCKSDB_PROVIDER):
        return start_updates(
            first_records.filter("is_first_batch"), folder, output.append, schedule
        )
