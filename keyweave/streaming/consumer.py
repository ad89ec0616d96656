"""The ingestion layer shared by jobs that consume raw topics.

It starts at the consumer group's offsets, delivers each record exactly once in size-limited
batches, tracks effective timestamps per partition, quarantines invalid records and commits offsets.
"""

import logging
from collections.abc import Callable, Sequence
from contextlib import nullcontext
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, when
from pyspark.sql.streaming import StreamingQuery

from keyweave.files import spilled
from keyweave.operators.ordering import ARRIVAL_ORDER
from keyweave.operators.records import (
    PAYLOAD,
    RECORD_ID,
    build_record_rules,
    with_decoded_columns,
    with_rejection_reason,
)
from keyweave.operators.rules import enforce_rules
from keyweave.session import cached, run_concurrently
from keyweave.sources.outputs import BatchLog
from keyweave.sources.tables import RECORDS_SCHEMA
from keyweave.sources.topics import StartPolicy, TopicStore
from keyweave.streaming.backlog import Backlog
from keyweave.streaming.progress import get_offsets_table
from keyweave.streaming.read_position import ReadPosition
from keyweave.streaming.runner import EVERY_MINUTE, JobFolder, Schedule, start_batches

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Consumer:
    """Configuration for a topic consumer."""

    source: TopicStore
    group: str
    folder: JobFolder
    start: StartPolicy = StartPolicy()
    schedule: Schedule = EVERY_MINUTE
    strict: bool = False
    """Fail on an invalid record, before its batch writes anything, instead of quarantining it."""


def quarantine(spark: SparkSession, folder: JobFolder) -> BatchLog:
    """Return a job's table of rejected records, with their original bytes and a ``reason``."""
    return BatchLog(
        spark, folder.result("quarantine"), f"{RECORDS_SCHEMA}, reason string"
    )


def consume(
    consumer: Consumer,
    topics: Sequence[str],
    process_records: Callable[[DataFrame, int], None],
    child_topics: Sequence[str] = (),
) -> StreamingQuery:
    """Start a query that calls ``process_records`` with each batch's valid records and id.

    The records are decoded, cached and sortable by arrival order. The group's offsets are
    committed last, so they never run ahead of the published output.
    """
    spark = consumer.source.spark
    folder = consumer.folder
    position = ReadPosition(consumer.source, folder)
    quarantine_table = quarantine(spark, folder)
    offsets_table = get_offsets_table(spark, folder)
    batch_schema = f"{RECORDS_SCHEMA}, effective_ts timestamp"
    backlog = Backlog(
        spark, folder, batch_schema, ARRIVAL_ORDER, consumer.schedule.batch_records
    )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        with cached(
            _validate_and_decode(batch, child_topics, consumer.strict)
        ) as records:
            is_valid = col("reason").isNull()
            run_concurrently(
                spark,
                lambda: process_records(
                    records.filter(is_valid).drop("reason", *PAYLOAD), batch_id
                ),
                lambda: quarantine_table.append(records.filter(~is_valid), batch_id),
                lambda: position.advance(records, batch_id),
                lambda: _log_counts(records, consumer.group, batch_id),
            )
        offsets_table.upsert(position.as_commits(consumer.group), batch_id)

    def process_delivery(df: DataFrame, delivery_id: int) -> None:
        skip_spill = consumer.source.cheap_to_reread
        with (
            nullcontext(df) if skip_spill else spilled(df, folder.checkpoint)
        ) as delivery:
            for batch, batch_id in backlog.batches(
                delivery, delivery_id, position.unread
            ):
                process_batch(batch, batch_id)

    stream = consumer.source.stream(topics, consumer.start)
    folder.check(spark)
    if not position.has_begun():
        position.begin_at(consumer.source.start_offsets(topics, consumer.start))
    return start_batches(
        stream.filter(position.maybe_unread()),
        folder,
        process_delivery,
        consumer.schedule,
    )


def _validate_and_decode(
    records: DataFrame, child_topics: Sequence[str], strict: bool
) -> DataFrame:
    """Validate and decode records. Invalid ones keep their raw bytes and get a ``reason``."""
    if strict:
        records = enforce_rules(
            records, build_record_rules(child_topics), RECORD_ID, strict=True
        )
    payload_if_invalid = {
        name: when(col("reason").isNotNull(), col(name)) for name in PAYLOAD
    }
    return with_decoded_columns(
        with_rejection_reason(records, child_topics)
    ).withColumns(payload_if_invalid)


def _log_counts(records: DataFrame, group: str, batch_id: int) -> None:
    if _log.isEnabledFor(logging.INFO):
        total, invalid = records.agg(count("*"), count("reason")).first()
        _log.info(
            "%s, batch %d: %d records, %d of them quarantined",
            group,
            batch_id,
            total,
            invalid,
        )
