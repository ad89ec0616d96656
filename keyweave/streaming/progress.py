"""Track consumer group offsets and failover positions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit
from pyspark.sql.streaming import StreamingQuery

from keyweave.operators.failover import (
    CHECKPOINT_KEY,
    GROUP_TOPIC,
    failover_positions,
    translate_offsets,
)
from keyweave.operators.offsets import GROUP_PARTITION
from keyweave.operators.records import PARTITION
from keyweave.session import cached, run_concurrently
from keyweave.sources.keyed_table import KeyedTable
from keyweave.streaming.runner import (
    EVERY_MINUTE,
    JobFolder,
    Schedule,
    start_batches,
    start_updates,
)


def get_offsets_table(spark: SparkSession, folder: JobFolder) -> KeyedTable:
    """Return the table of the consumer group's next offsets, from which another job can start."""
    schema = (
        "group_id string, topic string, partition_id bigint, committed_offset bigint"
    )
    return KeyedTable(spark, folder.result("offsets"), schema, GROUP_PARTITION)


def start_offset_tracking(
    records: DataFrame,
    group_id: str,
    folder: JobFolder,
    schedule: Schedule = EVERY_MINUTE,
) -> StreamingQuery:
    """Upsert each partition's highest offset plus one into the table from ``get_offsets_table``.

    The maximum is kept in Spark's state store, so late or duplicate records never lower an offset.
    """
    end_offsets = records.groupBy(*PARTITION).agg(
        (F.max("log_offset") + 1).alias("committed_offset")
    )
    offsets_table = get_offsets_table(records.sparkSession, folder)
    commits = end_offsets.withColumn("group_id", lit(group_id))
    return start_updates(commits, folder, offsets_table.upsert, schedule)


def get_failover_positions_table(spark: SparkSession, folder: JobFolder) -> KeyedTable:
    """Return the table of failover positions per consumer group and topic."""
    schema = (
        "source_cluster string, group_id string, topic string, start_offset bigint,"
        " partition_count bigint"
    )
    return KeyedTable(spark, folder.result("positions"), schema, GROUP_TOPIC)


def start_failover_positions(
    checkpoints: DataFrame, folder: JobFolder, schedule: Schedule = EVERY_MINUTE
) -> StreamingQuery:
    """Update the failover positions table from mirror checkpoints, which may arrive out of order.

    The minimum offset can rise or fall, so it is recomputed over all partitions of a changed topic.
    """
    spark = checkpoints.sparkSession
    schema = (
        "source_cluster string, group_id string, topic string, partition_id bigint, seq bigint,"
        " upstream_offset bigint, downstream_offset bigint"
    )
    path = folder.state("translated")
    translated_table = KeyedTable(
        spark, path, schema, CHECKPOINT_KEY, bucket_by="group_id"
    )
    positions_table = get_failover_positions_table(spark, folder)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        stored = translated_table.read(
            before=batch_id, wanted=batch.select(*GROUP_TOPIC)
        )
        with cached(
            translate_offsets(batch.select(stored.columns).union(stored))
        ) as latest:
            run_concurrently(
                spark,
                lambda: translated_table.upsert(latest, batch_id),
                lambda: positions_table.upsert(failover_positions(latest), batch_id),
            )

    return start_batches(checkpoints, folder, process_batch, schedule)
