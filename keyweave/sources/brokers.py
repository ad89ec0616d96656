"""Kafka source and sink. Requires Spark's ``spark-sql-kafka-0-10`` package on the classpath."""

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, lit, struct

from keyweave.functions.wire import encode_text
from keyweave.operators.offsets import EARLIEST, LATEST
from keyweave.sources.topics import Messages, StartPolicy

# The connector's sentinel values for a partition's earliest and latest offsets.
_RESET_OFFSETS = {EARLIEST: -2, LATEST: -1}


@dataclass(frozen=True)
class Brokers:
    """A Kafka cluster accessed through Spark's Kafka connector."""

    cheap_to_reread = False
    delivers_in_order = True

    spark: SparkSession
    servers: str
    partition_counts: Mapping[str, int] = field(default_factory=dict)
    """Partitions per topic. To resume from commits, the connector needs every partition listed."""
    options: Mapping[str, str] = field(default_factory=dict)
    """Additional connector options, such as ``maxOffsetsPerTrigger`` or security settings."""

    def list_partitions(self, topics: Sequence[str]) -> DataFrame:
        """List the partitions of ``topics`` based on ``partition_counts``."""
        rows = [
            (topic, partition_id)
            for topic in topics
            for partition_id in self._partitions(topic)
        ]
        return self.spark.createDataFrame(rows, "topic string, partition_id bigint")

    def start_offsets(
        self, topics: Sequence[str], start_policy: StartPolicy
    ) -> DataFrame:
        """Return committed offsets. The connector applies the reset policy to other partitions."""
        return start_policy.committed_starts(self.spark, topics)

    def stream(self, topics: Sequence[str], start_policy: StartPolicy) -> DataFrame:
        """Stream ``topics`` in fetch order. An existing checkpoint overrides ``start_policy``."""
        source_options = {
            "subscribe": ",".join(topics),
            "startingOffsets": self._starting_offsets(topics, start_policy),
        }
        return self.load(self._connection() | source_options).select(
            "topic",
            col("partition").cast("bigint").alias("partition_id"),
            col("offset").alias("log_offset"),
            col("timestamp").alias("record_ts"),
            col("key").alias("key_bytes"),
            col("value").alias("value_bytes"),
        )

    def append(self, topic: str, messages: Messages) -> None:
        """Write each key's messages from one task, as Kafka only preserves order per producer."""
        headers = (
            struct(
                lit(name).alias("key"),
                encode_text(col(name).cast("string")).alias("value"),
            )
            for name in messages.headers
        )
        partitioned_df = messages.rows.repartition(messages.routing_hash)
        output_df = partitioned_df.sortWithinPartitions(*messages.order).select(
            messages.key_bytes.alias("key"),
            messages.value_bytes.alias("value"),
            array(*headers).alias("headers"),
        )
        self.save(output_df, self._connection() | {"topic": topic})

    def load(self, options: Mapping[str, str]) -> DataFrame:
        """Create a streaming DataFrame from the Kafka source."""
        return self.spark.readStream.format("kafka").options(**options).load()

    def save(self, df: DataFrame, options: Mapping[str, str]) -> None:
        """Write to the Kafka sink with at-least-once delivery."""
        df.write.format("kafka").options(**options).save()

    def _connection(self) -> dict[str, str]:
        return {**self.options, "kafka.bootstrap.servers": self.servers}

    def _partitions(self, topic: str) -> range:
        if topic not in self.partition_counts:
            raise ValueError(
                f"starting at given offsets needs the partition count of {topic}"
            )
        return range(self.partition_counts[topic])

    def _starting_offsets(
        self, topics: Sequence[str], start_policy: StartPolicy
    ) -> str:
        if start_policy.at is not None:
            raise ValueError("brokers can only be joined in the present")
        if start_policy.committed is None:
            return start_policy.reset
        reset_offset = _RESET_OFFSETS[start_policy.reset]
        offsets = {
            topic: dict.fromkeys(self._partitions(topic), reset_offset)
            for topic in topics
        }
        # Collect one row per subscribed partition; the connector takes offsets as a JSON option.
        for row in start_policy.committed_starts(self.spark, topics).collect():
            offsets[row.topic][row.partition_id] = row.start_offset
        return json.dumps(offsets)
