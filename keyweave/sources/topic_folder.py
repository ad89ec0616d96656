"""Topics stored as Parquet files in the record schema."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, pmod, struct, zeroifnull

from keyweave.files import exists, list_names, make_folder, spilled, write_once
from keyweave.operators.offsets import EARLIEST, get_partition_bounds
from keyweave.operators.records import PARTITION, in_topics
from keyweave.operators.skew import broadcast_if_small
from keyweave.operators.timeline import Timeline, running_count
from keyweave.sources.keyed_table import KeyedTable
from keyweave.sources.tables import RECORDS_SCHEMA, read_table, stream_table
from keyweave.sources.topics import Messages, StartPolicy

DEFAULT_PARTITIONS = 16

_TARGET_PARTITION = "_target_partition"


class TopicFolder:
    """Reads any Parquet file or folder tree of records, and appends to a folder per topic.

    ``partition_counts`` overrides ``DEFAULT_PARTITIONS`` for new topics. The count is persisted and
    cannot be changed, as that would move keys between partitions. Each topic supports only one
    writer at a time.
    """

    cheap_to_reread = True
    delivers_in_order = False

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partition_counts: Mapping[str, int] | None = None,
    ):
        self.spark = spark
        self.path = path
        self._partition_counts = partition_counts or {}
        self._ends: dict[str, KeyedTable] = {}

    def read(self, *topics: str, headers: str | None = None) -> DataFrame:
        """Read ``topics`` (all by default). To include headers, pass a schema as ``headers``."""
        schema = (
            f"{RECORDS_SCHEMA}, headers struct<{headers}>"
            if headers
            else RECORDS_SCHEMA
        )
        records = read_table(self.spark, self.path, schema)
        return records.filter(in_topics(*topics)) if topics else records

    def list_partitions(self, topics: Sequence[str]) -> DataFrame:
        """Return the non-empty partitions of ``topics``."""
        return self.read(*topics).select(*PARTITION).distinct()

    def start_offsets(self, topics: Sequence[str], start: StartPolicy) -> DataFrame:
        """Return committed offsets, falling back to end offsets under the ``latest`` policy."""
        committed = start.committed_starts(self.spark, topics)
        if start.reset == EARLIEST:
            return committed
        end_offsets = get_partition_bounds(self.read(*topics), start.at)
        return committed.join(end_offsets, list(PARTITION), "full").select(
            *PARTITION, coalesce("start_offset", "end_offset").alias("start_offset")
        )

    def stream(
        self, topics: Sequence[str], start: StartPolicy | None = None
    ) -> DataFrame:
        """Stream all of ``topics``. File sources cannot seek, so the consumer filters by offset."""
        return stream_table(self.spark, self.path, RECORDS_SCHEMA).filter(
            in_topics(*topics)
        )

    def append(self, topic: str, messages: Messages) -> None:
        """Append any messages as one segment, continuing from each partition's end offset."""
        partition = pmod(messages.routing_hash, self._partition_count(topic))
        segment_path, end_offsets = self._find_end(topic)
        with spilled(
            messages.rows.withColumn(_TARGET_PARTITION, partition),
            f"{self.path}/{topic}",
        ) as df:
            if df.isEmpty():
                # An empty segment would trigger jobs that read this store, possibly even this one.
                return
            # All rows of a fan-out share a sort key. Add the hash so they can still be split up.
            timeline = Timeline.per_key(
                df, [_TARGET_PARTITION], [*messages.order, messages.routing_hash]
            )
            numbered = timeline.scan(df, _number=running_count())
            end_offsets = broadcast_if_small(
                end_offsets.toDF(_TARGET_PARTITION, "_end")
            )
            records = numbered.join(end_offsets, _TARGET_PARTITION, "left").select(
                lit(topic).alias("topic"),
                col(_TARGET_PARTITION).alias("partition_id"),
                (zeroifnull("_end") + col("_number") - 1).alias("log_offset"),
                "record_ts",
                messages.key_bytes.alias("key_bytes"),
                messages.value_bytes.alias("value_bytes"),
                struct(*messages.headers).alias("headers"),
            )
            write_once(records, segment_path)

    def _partition_count(self, topic: str) -> int:
        """Return a topic's partition count, persisting it as a folder name on the first append."""
        folder = f"{self.path}/{topic}/_partitions"
        requested = self._partition_counts.get(topic)
        if not list_names(self.spark, folder):
            make_folder(self.spark, f"{folder}/{requested or DEFAULT_PARTITIONS}")
        count = int(list_names(self.spark, folder)[0])
        if requested not in (None, count):
            raise ValueError(
                f"{topic} has {count} partitions and cannot be written with {requested}"
            )
        return count

    def _find_end(self, topic: str) -> tuple[str, DataFrame]:
        """Return the path of a topic's next segment and the ``end_offset`` of each partition.

        End offsets are tracked in a metadata table, so an append scans only the previous segment.
        """
        folder = f"{self.path}/{topic}"
        schema = "partition_id bigint, end_offset bigint"
        if topic not in self._ends:
            self._ends[topic] = KeyedTable(
                self.spark, f"{folder}/_ends", schema, ["partition_id"]
            )
        end_offsets = self._ends[topic]
        last_version = end_offsets.last_version()
        segment_id = 0 if last_version is None else last_version + 1
        while exists(self.spark, segment_path := f"{folder}/segment-{segment_id:09d}"):
            end_offsets.upsert(
                get_partition_bounds(
                    read_table(self.spark, segment_path, RECORDS_SCHEMA)
                ),
                segment_id,
            )
            segment_id += 1
        return segment_path, end_offsets.read()
