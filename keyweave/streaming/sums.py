"""Compute per-key running sums over streams."""

from collections.abc import Sequence
from contextlib import AbstractContextManager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from keyweave.functions.wire import wrap_int32
from keyweave.operators.logs import SEQ_ORDER
from keyweave.operators.sums import running_totals
from keyweave.session import cached, run_concurrently
from keyweave.sources.keyed_table import SEED_VERSION, KeyedTable
from keyweave.sources.outputs import BatchLog
from keyweave.streaming.backlog import start_ordered_batches
from keyweave.streaming.runner import EVERY_MINUTE, JobFolder, Schedule
from keyweave.streaming.state import IS_NEW, with_state


class SumState:
    """The 32-bit running total per key, with increments ordered by ``order`` within each batch.

    A stored total is carried into the next batch as the first increment for its key.
    """

    def __init__(
        self, spark: SparkSession, folder: JobFolder, order: Sequence[str] = SEQ_ORDER
    ):
        path = folder.state("totals")
        schema = "record_key string, record_value int"
        self.table = KeyedTable(
            spark, path, schema, ["record_key"], bucket_by="record_key"
        )
        self._order = order

    def seed(self, history: DataFrame) -> None:
        """Initialize the state from historical increments. Call before the job first starts."""
        self.save(history, SEED_VERSION)

    def with_openings(
        self, batch: DataFrame, batch_id: int
    ) -> AbstractContextManager[DataFrame]:
        """Prepend the stored totals for a batch's keys to its increments."""
        return with_state(
            batch, batch_id, self.table, wanted=batch.select("record_key")
        )

    def emissions(self, batch_with_state: DataFrame) -> DataFrame:
        """Return the batch's increments, each with the resulting ``total`` for its key."""
        totals = running_totals(batch_with_state, (IS_NEW, *self._order))
        return totals.filter(IS_NEW).drop(IS_NEW, "true_total")

    def save(self, batch_with_state: DataFrame, batch_id: int) -> None:
        """Upsert each key's total as of the end of the batch."""
        final_total = wrap_int32(F.sum("record_value")).alias("record_value")
        self.table.upsert(
            batch_with_state.groupBy("record_key").agg(final_total), batch_id
        )


def get_totals_output(spark: SparkSession, folder: JobFolder) -> BatchLog:
    """Return the output log written by ``start_running_sum``."""
    return BatchLog(
        spark, folder.result("totals"), "seq bigint, record_key string, total int"
    )


def start_running_sum(
    increments: DataFrame, folder: JobFolder, schedule: Schedule = EVERY_MINUTE
) -> StreamingQuery:
    """For each increment, append its key's new total to the log from ``get_totals_output``."""
    spark = increments.sparkSession
    state = SumState(spark, folder)
    output = get_totals_output(spark, folder)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        with cached(batch), state.with_openings(batch, batch_id) as batch_with_state:
            run_concurrently(
                spark,
                lambda: output.append(state.emissions(batch_with_state), batch_id),
                lambda: state.save(batch_with_state, batch_id),
            )

    projected = increments.select("seq", "record_key", "record_value")
    return start_ordered_batches(projected, SEQ_ORDER, folder, process_batch, schedule)
