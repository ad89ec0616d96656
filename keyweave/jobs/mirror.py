"""Mirror job: replicate topics to a standby and translate consumer group offsets to match."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, current_timestamp, lit, zeroifnull

from keyweave.files import exists, spilled
from keyweave.operators.failover import mirrored_topic_name, with_source_names
from keyweave.operators.offsets import (
    build_offset_range_filter,
    filter_from_offsets,
    with_backlog,
)
from keyweave.operators.records import PARTITION, RECORD_COLUMNS, RECORD_ID, in_topics
from keyweave.operators.skew import broadcast_if_small, find_hot_keys, join_many_to_one
from keyweave.operators.timeline import Timeline, running_count
from keyweave.sources.keyed_table import KeyedTable
from keyweave.sources.outputs import BatchLog
from keyweave.sources.tables import CHECKPOINTS_SCHEMA, RECORDS_SCHEMA


class TopicMirror:
    """Replicates one cluster's topics to a ``standby`` directory and maintains a checkpoint log.

    Jobs read that directory like any other store, and the failover job reads ``checkpoint_log``.
    Each cluster needs its own log. A run is safe to retry after a crash at any point.
    """

    def __init__(
        self, spark: SparkSession, cluster: str, standby: str, checkpoint_log: str
    ):
        self._spark = spark
        self._cluster = cluster
        self._path = f"{standby}/from-{cluster}"
        self._copies = BatchLog(
            spark, self._path, f"{RECORDS_SCHEMA}, upstream_offset bigint"
        )
        self._checkpoints = BatchLog(spark, checkpoint_log, CHECKPOINTS_SCHEMA)
        schema = "topic string, partition_id bigint, upstream_end bigint, downstream_end bigint"
        self._ends = KeyedTable(spark, f"{self._path}/_ends", schema, PARTITION)

    def run(
        self, records: DataFrame, commits: DataFrame, topics: Sequence[str]
    ) -> None:
        """Append records past the last mirrored offset, then a checkpoint for each new commit.

        Invalid and resent records are mirrored too. Downstream offsets are consecutive from 0 in
        each partition. Tombstone commits, which delete an offset, get no checkpoint.
        """
        batch_id = self._note_ends()
        self._copies.append(
            self._new_copies(records.filter(in_topics(*topics))), batch_id
        )
        self._note_ends()
        offsets = commits.filter(
            in_topics(*topics) & col("committed_offset").isNotNull()
        )
        untranslated = offsets.join(self._checkpoints.read(), "seq", "left_anti")
        with spilled(untranslated, self._path) as new_commits:
            self._checkpoints.append(self._translated(new_commits), batch_id)

    def resume_points(self) -> DataFrame:
        """Return each checkpoint with the mirrored record its group would read next, if any."""
        log = self._checkpoints.read().withColumn(
            "log_offset", col("downstream_offset")
        )
        hot_keys = find_hot_keys(log, RECORD_ID)
        next_cols = (
            col(name).alias(f"next_{name}") for name in RECORD_COLUMNS[len(RECORD_ID) :]
        )
        mirrored = self._copies.read().select(*RECORD_ID, *next_cols)
        checkpoint_cols = (
            "seq",
            "group_id",
            *PARTITION,
            "upstream_offset",
            "downstream_offset",
        )
        joined = join_many_to_one(log, mirrored, hot_keys, spread_by="seq", how="left")
        return joined.select(*checkpoint_cols, *mirrored.drop(*RECORD_ID).columns)

    def _note_ends(self) -> int:
        """Upsert the end offsets of batches not yet recorded, and return the next batch id."""
        last_version = self._ends.last_version()
        batch_id = 0 if last_version is None else last_version + 1
        while exists(self._spark, f"{self._path}/batch_id={batch_id}"):
            batch = self._under_source_names().filter(col("batch_id") == batch_id)
            end_offsets = batch.groupBy(*PARTITION).agg(
                (F.max("upstream_offset") + 1).alias("upstream_end"),
                (F.max("log_offset") + 1).alias("downstream_end"),
            )
            self._ends.upsert(end_offsets, batch_id)
            batch_id += 1
        return batch_id

    def _new_copies(self, records: DataFrame) -> DataFrame:
        end_offsets = self._ends.read()
        offset = col("log_offset")
        new_records = filter_from_offsets(
            records.select(*RECORD_COLUMNS), end_offsets, "upstream_end"
        ).distinct()
        timeline = Timeline.in_blocks(self._spark, PARTITION, offset)
        numbered = timeline.scan(new_records, number=running_count())
        return self._on_standby(numbered).withColumns(
            {
                "upstream_offset": offset,
                "log_offset": col("downstream_end") + col("number") - 1,
            }
        )

    def _translated(self, commits: DataFrame) -> DataFrame:
        """Translate each commit to a downstream offset: the standby's end offset minus the lag."""
        offsets = commits.withColumn("log_offset", col("committed_offset"))
        upstream = self._under_source_names().withColumn(
            "log_offset", col("upstream_offset")
        )
        unread = upstream.filter(build_offset_range_filter(offsets, start="log_offset"))
        return self._on_standby(
            with_backlog(offsets, unread, spread_by="seq")
        ).withColumns(
            {
                "source_cluster": lit(self._cluster),
                "upstream_offset": col("committed_offset"),
                "downstream_offset": col("downstream_end") - col("unread_records"),
                "emitted_at": current_timestamp(),
            }
        )

    def _under_source_names(self) -> DataFrame:
        return with_source_names(self._copies.read(), self._cluster)

    def _on_standby(self, df: DataFrame) -> DataFrame:
        """Map source topics to their mirrored names and add each partition's ``downstream_end``."""
        end_offsets = broadcast_if_small(self._ends.read())
        return df.join(end_offsets, list(PARTITION), "left").withColumns(
            {
                "topic": concat(lit(mirrored_topic_name(self._cluster, "")), "topic"),
                "downstream_end": zeroifnull("downstream_end"),
            }
        )
