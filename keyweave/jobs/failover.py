"""Failover jobs: compute a consumer group's start offsets on the standby and resume its job."""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from keyweave.jobs.join import bootstrap_join_job, start_join_job
from keyweave.jobs.running_sum import start_sum_job
from keyweave.operators.failover import (
    failover_positions,
    mirrored_topic_name,
    matches_group,
    translate_offsets,
    upstream_commits,
)
from keyweave.operators.logs import combine_join_topics
from keyweave.operators.offsets import EARLIEST, LATEST, filter_before_offsets
from keyweave.operators.records import (
    Topics,
    decode_records,
    in_topics,
    normalize_topics,
)
from keyweave.sources.outputs import RunTable
from keyweave.sources.topics import StartPolicy, Topic
from keyweave.streaming.consumer import Consumer
from keyweave.streaming.sums import SumState


def plan_failover(
    checkpoints: DataFrame, cluster: str, group: str, output_dir: str
) -> DataFrame:
    """Write a group's offsets to the ``translated`` and ``starts`` tables under ``output_dir``.

    Returns each partition's ``translated_offset`` along with its topic's ``start_offset``.
    """
    spark = checkpoints.sparkSession
    base_schema = "source_cluster string, group_id string, topic string"
    translated_schema = f"{base_schema}, partition_id bigint, downstream_offset bigint"
    starts_schema = f"{base_schema}, start_offset bigint"

    latest_offsets = translate_offsets(
        checkpoints.filter(matches_group(cluster, group))
    )
    translated_offsets = RunTable(
        spark, f"{output_dir}/translated", translated_schema
    ).replace(latest_offsets)
    start_offsets = RunTable(spark, f"{output_dir}/starts", starts_schema).replace(
        failover_positions(translated_offsets)
    )
    return translated_offsets.join(start_offsets, "topic").select(
        "topic",
        "partition_id",
        col("downstream_offset").alias("translated_offset"),
        "start_offset",
    )


@dataclass(frozen=True)
class FailoverConsumer:
    """A consumer that resumes its group's job on the standby after a cluster failure.

    The job restores the group's state as of its last checkpoints and reads all partitions of each
    mirrored topic from the group's failover offset. On restart, it resumes from its own checkpoint.
    Specify topics by their names on the failed cluster.
    """

    consumer: Consumer
    cluster: str
    checkpoints: DataFrame
    """The mirror job's checkpoint log."""
    records: DataFrame
    """The failed cluster's records, such as its archive."""

    def start_join(
        self, left: Topics, right: Topics, output: Topic | None = None
    ) -> StreamingQuery:
        """Resume the join job. Topics without a failover offset start at the latest offset."""
        topics = combine_join_topics(left, right)
        bootstrap_join_job(self._history(topics), left, self.consumer.folder)
        consumer = self._positioned(self._copies(topics), LATEST)
        return start_join_job(consumer, self._copies(left), self._copies(right), output)

    def start_sum(self, topics: Sequence[str], output: Topic) -> StreamingQuery:
        """Resume the sum job. Topics without a failover offset start at the earliest offset."""
        spark = self.records.sparkSession
        folder = self.consumer.folder
        folder.check(spark)
        SumState(spark, folder).seed(decode_records(self._history(topics).distinct()))
        mirrored_topics = self._copies(topics)
        return start_sum_job(
            self._positioned(mirrored_topics, EARLIEST), mirrored_topics, output
        )

    def _translated(self) -> DataFrame:
        group_checkpoints = self.checkpoints.filter(
            matches_group(self.cluster, self.consumer.group)
        )
        return translate_offsets(group_checkpoints)

    def _copies(self, topics: Topics) -> list[str]:
        return [
            mirrored_topic_name(self.cluster, topic)
            for topic in normalize_topics(topics)
        ]

    def _history(self, topics: Sequence[str]) -> DataFrame:
        committed_offsets = upstream_commits(self._translated(), self.cluster)
        return filter_before_offsets(
            self.records.filter(in_topics(*topics)), committed_offsets
        )

    def _positioned(
        self, mirrored_topics: Sequence[str], offset_reset: str
    ) -> Consumer:
        partitions = self.consumer.source.list_partitions(mirrored_topics)
        start_offsets = partitions.join(failover_positions(self._translated()), "topic")
        committed_offsets = start_offsets.withColumnRenamed(
            "start_offset", "committed_offset"
        )
        return replace(
            self.consumer, start=StartPolicy(offset_reset, committed_offsets)
        )
