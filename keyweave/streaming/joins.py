"""Streaming foreign-key joins over typed updates, standalone or chained with sums and lookups.

Each job takes a streaming log from ``build_update_log``. Micro-batches are applied as they arrive,
with the rows of each in ``seq`` order. In-order input gives the same results as the batch
operators, regardless of batch boundaries; a late-arriving record is treated as the next upsert.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, max_by, when, zeroifnull
from pyspark.sql.streaming import StreamingQuery

from keyweave.functions.results import render_result
from keyweave.operators.logs import ENTRY_KEY, get_latest_entries, is_left, is_right
from keyweave.operators.lookups import (
    FOUND,
    REQUEST,
    resolve_lookups_as_of,
    get_requested_entry_keys,
    union_requests,
)
from keyweave.operators.timeline import Order
from keyweave.session import cached, run_concurrently
from keyweave.sources.keyed_table import KeyedTable
from keyweave.sources.outputs import BatchLog
from keyweave.streaming.backlog import start_ordered_batches
from keyweave.streaming.join_state import RESULT_SCHEMA, JoinState
from keyweave.streaming.runner import EVERY_MINUTE, JobFolder, Schedule
from keyweave.streaming.state import IS_NEW, union_state_and_batch, with_state
from keyweave.streaming.sums import SumState

_LOG_COLUMNS = ["seq", *ENTRY_KEY, "record_value"]


def get_changelog_output(spark: SparkSession, folder: JobFolder) -> BatchLog:
    """Return the output table of ``start_join`` and ``start_sum_then_join``."""
    schema = f"seq bigint, side string, {RESULT_SCHEMA}"
    return BatchLog(spark, folder.result("changelog"), schema)


def start_join(
    log: DataFrame, folder: JobFolder, schedule: Schedule = EVERY_MINUTE
) -> StreamingQuery:
    """Start a query that appends the join's changelog to the ``get_changelog_output`` table."""
    writer = _ChangelogWriter(log.sparkSession, folder)
    return start_ordered_batches(
        log.select(_LOG_COLUMNS), _log_order(), folder, writer.apply, schedule
    )


def start_sum_then_join(
    log: DataFrame, folder: JobFolder, schedule: Schedule = EVERY_MINUTE
) -> StreamingQuery:
    """Like ``start_join``, but treat child values as increments and join their 32-bit totals."""
    spark = log.sparkSession
    sum_state = SumState(spark, folder)
    writer = _ChangelogWriter(spark, folder)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        with cached(batch), sum_state.with_openings(
            batch.filter(is_left()), batch_id
        ) as batch_with_state:
            totals = (
                sum_state.emissions(batch_with_state)
                .withColumn("record_value", col("total"))
                .drop("total")
            )
            run_concurrently(
                spark,
                lambda: writer.apply(
                    totals.unionByName(batch.filter(is_right())), batch_id
                ),
                lambda: sum_state.save(batch_with_state, batch_id),
            )

    return start_ordered_batches(
        log.select(_LOG_COLUMNS), _log_order(), folder, process_batch, schedule
    )


def read_joined_totals(spark: SparkSession, folder: JobFolder) -> DataFrame:
    """Read the ``start_join_then_sum`` totals for parents that have both a value and children."""
    totals = _get_parent_totals_table(spark, folder).read()
    return totals.filter((col("child_count") > 0) & col("right_value").isNotNull())


def start_join_then_sum(
    log: DataFrame, folder: JobFolder, schedule: Schedule = EVERY_MINUTE
) -> StreamingQuery:
    """Incrementally maintain each parent's value, child count and exact sum of child values.

    A child update adds the delta from its stored value to the total, and a parent update changes
    one row. No update requires scanning all children of a parent.
    """
    spark = log.sparkSession
    state = JoinState(spark, folder)
    totals_table = _get_parent_totals_table(spark, folder)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        with cached(get_latest_entries(batch)) as updates:
            previous_entries = state.table.read(
                before=batch_id, wanted=updates.select(*ENTRY_KEY)
            )
            previous_totals = totals_table.read(
                before=batch_id, wanted=updates.select("fk")
            )
            run_concurrently(
                spark,
                lambda: totals_table.upsert(
                    _compute_updated_totals(previous_totals, updates, previous_entries),
                    batch_id,
                ),
                lambda: state.table.upsert(updates, batch_id),
            )

    return start_ordered_batches(
        log.select(_LOG_COLUMNS), _log_order(), folder, process_batch, schedule
    )


def get_lookup_output(spark: SparkSession, folder: JobFolder) -> BatchLog:
    """Return the output table of ``start_lookup_service``."""
    return BatchLog(
        spark, folder.result("answers"), "seq bigint, record_key string, result string"
    )


def start_lookup_service(
    log: DataFrame,
    requests: DataFrame,
    folder: JobFolder,
    schedule: Schedule = EVERY_MINUTE,
) -> StreamingQuery:
    """Resolve each streaming request against join state as of its ``seq``. Misses emit no row."""
    spark = log.sparkSession
    state = JoinState(spark, folder)
    output = get_lookup_output(spark, folder)
    is_request = col("side") == REQUEST

    def write_lookup_results(batch_with_state: DataFrame, batch_id: int) -> None:
        matched = resolve_lookups_as_of(batch_with_state, (IS_NEW, "seq")).filter(
            col("status") == FOUND
        )
        output.append(matched.withColumn("result", render_result()), batch_id)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        lookup_keys = get_requested_entry_keys(batch.filter(is_request)).select(
            *ENTRY_KEY
        )
        with cached(batch), with_state(
            batch, batch_id, state.table, lookup_keys
        ) as batch_with_state:
            run_concurrently(
                spark,
                lambda: write_lookup_results(batch_with_state, batch_id),
                lambda: state.save(batch.filter(~is_request), batch_id),
            )

    log_with_requests = union_requests(log.select(_LOG_COLUMNS), requests)
    return start_ordered_batches(
        log_with_requests, _log_order(), folder, process_batch, schedule
    )


class _ChangelogWriter:
    def __init__(self, spark: SparkSession, folder: JobFolder):
        self._state = JoinState(spark, folder)
        self._output = get_changelog_output(spark, folder)

    def apply(self, log: DataFrame, batch_id: int) -> None:
        with cached(log), self._state.with_partners(log, batch_id) as batch_with_state:
            run_concurrently(
                log.sparkSession,
                lambda: self._output.append(
                    self._state.emissions(batch_with_state), batch_id
                ),
                lambda: self._state.save(log, batch_id),
            )


def _log_order() -> Order:
    """Return the sort order: by ``seq``, with ties ordered as parent, child, then request."""
    return ["seq", when(is_right(), 0).when(is_left(), 1).otherwise(2)]


def _get_parent_totals_table(spark: SparkSession, folder: JobFolder) -> KeyedTable:
    schema = "fk string, child_count bigint, left_total bigint, right_value int"
    return KeyedTable(
        spark, folder.state("parent-totals"), schema, ["fk"], bucket_by="fk"
    )


def _compute_updated_totals(
    previous_totals: DataFrame, updates: DataFrame, previous_entries: DataFrame
) -> DataFrame:
    value = col("record_value")
    old_value = col("old_value")
    old_values = previous_entries.withColumnRenamed("record_value", "old_value")
    deltas = updates.join(old_values, list(ENTRY_KEY), "left").select(
        "fk",
        (is_left() & old_value.isNull()).cast("bigint").alias("child_count"),
        when(is_left(), value.cast("bigint") - zeroifnull(old_value)).alias(
            "left_total"
        ),
        when(is_right(), value).alias("right_value"),
    )
    right_value_priority = when(col("right_value").isNotNull(), col(IS_NEW))
    return (
        union_state_and_batch(previous_totals, deltas)
        .groupBy("fk")
        .agg(
            F.sum("child_count").alias("child_count"),
            F.sum("left_total").alias("left_total"),
            max_by("right_value", right_value_priority).alias("right_value"),
        )
    )
