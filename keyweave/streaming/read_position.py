"""Track a job's read position in each partition."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, lit

from keyweave.operators.bitmaps import (
    WORDS_SCHEMA,
    anti_join_bitmaps,
    pack_bitmaps,
    word_start,
)
from keyweave.operators.offsets import build_start_offset_filter
from keyweave.operators.ordering import with_effective_ts
from keyweave.operators.records import PARTITION, RECORD_COLUMNS
from keyweave.operators.skew import broadcast_if_small
from keyweave.sources.keyed_table import SEED_VERSION, KeyedTable
from keyweave.sources.tables import column_names
from keyweave.sources.topics import TopicStore
from keyweave.streaming.runner import JobFolder


class ReadPosition:
    """Each partition's start offset, next offset and stream time (``clock``), per micro-batch.

    Brokers deliver a partition in offset order, but file sources may not. For those, the job also
    records every consumed offset in a bitmap. The bitmap is checked only for records below the next
    offset, to distinguish duplicates, which are dropped, from late records, which are processed.
    """

    def __init__(self, source: TopicStore, folder: JobFolder):
        spark = source.spark
        partition_schema = "topic string, partition_id bigint"
        schema = f"{partition_schema}, start_offset bigint, next_offset bigint, clock timestamp"
        self._partitions = KeyedTable(
            spark, folder.state("partitions"), schema, PARTITION
        )
        # Batches that share a bitmap word each add their own row, avoiding a read-modify-write.
        path = folder.state("offsets-read")
        bitmap_schema = f"{partition_schema}, {WORDS_SCHEMA}"
        self._seen = KeyedTable(
            spark,
            path,
            bitmap_schema,
            column_names(bitmap_schema),
            bucket_by="word_start",
        )
        self._in_order = source.delivers_in_order

    def has_begun(self) -> bool:
        """Return whether the job has been started before."""
        return self._partitions.last_version() is not None

    def begin_at(self, start_offsets: DataFrame) -> None:
        """Set ``start_offset`` for the given partitions. All others are read from the beginning."""
        initial_state = {
            "next_offset": col("start_offset"),
            "clock": lit(None).cast("timestamp"),
        }
        self._partitions.upsert(start_offsets.withColumns(initial_state), SEED_VERSION)

    def maybe_unread(self) -> Column:
        """Return a pushdown filter that lets the scan skip records before the start offsets."""
        return build_start_offset_filter(self._partitions.read(), "start_offset")

    def unread(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """Return the batch's distinct records not seen in earlier batches, with ``effective_ts``."""
        positions = broadcast_if_small(self._partitions.read(before=batch_id))
        records = batch.join(positions, list(PARTITION), "left")
        records = records.filter(
            col("log_offset") >= coalesce("start_offset", "log_offset")
        )
        if batch_id > 0 and not self._in_order:
            records = self._without_repeats(records, batch_id)

        timestamped = with_effective_ts(records.select(*RECORD_COLUMNS))
        return timestamped.join(positions, list(PARTITION), "left").select(
            *RECORD_COLUMNS, greatest("effective_ts", "clock").alias("effective_ts")
        )

    def advance(self, records: DataFrame, batch_id: int) -> None:
        """Mark the records returned by ``unread`` as consumed."""
        batch_positions = records.select(
            *PARTITION,
            (col("log_offset") + 1).alias("next_offset"),
            col("effective_ts").alias("clock"),
        )
        max_positions = (
            batch_positions.unionByName(
                self._partitions.read(before=batch_id), allowMissingColumns=True
            )
            .groupBy(*PARTITION)
            .agg(
                *(
                    F.max(name).alias(name)
                    for name in ("start_offset", "next_offset", "clock")
                )
            )
        )
        self._partitions.upsert(max_positions, batch_id)
        if not self._in_order:
            self._seen.upsert(
                pack_bitmaps(records, col("log_offset"), PARTITION), batch_id
            )

    def as_commits(self, group_id: str) -> DataFrame:
        """Return the next offsets as commits for a consumer group."""
        commit_columns = {
            "group_id": lit(group_id),
            "committed_offset": col("next_offset"),
        }
        return self._partitions.read().withColumns(commit_columns)

    def _without_repeats(self, records: DataFrame, batch_id: int) -> DataFrame:
        offset = col("log_offset")
        is_behind = offset < coalesce("next_offset", offset)
        if records.filter(is_behind).isEmpty():
            return records
        lookup_keys = records.filter(is_behind).select(
            *PARTITION, word_start(offset).alias("word_start")
        )
        bitmaps = self._seen.read(before=batch_id, wanted=lookup_keys)
        late_records = anti_join_bitmaps(
            records.filter(is_behind).distinct(), offset, bitmaps, PARTITION
        )
        return records.filter(~is_behind).unionByName(late_records)
