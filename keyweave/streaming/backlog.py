"""Backlog processing in size-limited batches, with the same result as one large batch.

Source rate limits split by file or offset, which would let one partition run ahead of another.
Instead, Spark delivers all available data and this module splits it in arrival order.
Each resulting batch has its own id, and the job saves its state after each one.
"""

import math
from collections.abc import Callable, Iterator

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, size
from pyspark.sql.streaming import StreamingQuery

from keyweave.files import exists, list_names, make_folder, spilled, write_once
from keyweave.functions.times import floor_div
from keyweave.operators.timeline import Order, Timeline, running_count
from keyweave.sources.outputs import BatchLog
from keyweave.streaming.runner import JobFolder, Schedule, start_batches

_DELIVERIES = "deliveries"


class Backlog:
    """Splits Spark micro-batches, called deliveries here, into job batches with ``schema``."""

    def __init__(
        self,
        spark: SparkSession,
        folder: JobFolder,
        schema: str,
        order: Order,
        batch_records: int,
    ):
        self._spark = spark
        self._path = folder.state(_DELIVERIES)
        self._schema = schema
        self._order = order
        self._batch_records = batch_records

    def batches(
        self,
        delivery: DataFrame,
        delivery_id: int,
        preprocess: Callable[[DataFrame, int], DataFrame] = lambda df, _: df,
    ) -> Iterator[tuple[DataFrame, int]]:
        """Split a delivery and yield ``(batch, batch_id)`` pairs.

        ``preprocess`` is called with the whole delivery and the first batch id before splitting.
        A batch is marked complete when the next one is requested. After a crash, a split delivery
        resumes after its last completed batch.
        """
        state_path = f"{self._path}/{delivery_id}"
        batch_ids = _read_batch_id_range(self._spark, state_path) or self._new_ids(
            delivery, delivery_id
        )
        if len(batch_ids) == 1:
            yield preprocess(delivery, batch_ids[0]), batch_ids[0]
            return
        completed_ids = set(map(int, list_names(self._spark, f"{state_path}/finished")))
        pending_ids = [n for n in batch_ids if n not in completed_ids]
        staging_path = f"{state_path}/records"
        staging_folder = None
        if pending_ids and not exists(self._spark, staging_path):
            with spilled(preprocess(delivery, batch_ids[0]), self._path) as records:
                staging_folder = write_once(
                    self._with_batch_ids(records, batch_ids), staging_path, ["batch_id"]
                )
        staged_records = BatchLog(self._spark, staging_path, self._schema).read()
        for batch_id in pending_ids:
            yield staged_records.filter(col("batch_id") == batch_id).drop(
                "batch_id"
            ), batch_id
            make_folder(self._spark, f"{state_path}/finished/{batch_id}")
        if staging_folder:
            staging_folder.remove()

    def _new_ids(self, delivery: DataFrame, delivery_id: int) -> range:
        """Allocate and persist ids up front, so retries reuse them even if batch size changes."""
        previous_ids = _read_batch_id_range(
            self._spark, f"{self._path}/{delivery_id - 1}"
        )
        start = previous_ids.stop if previous_ids else delivery_id
        stop = start + max(1, math.ceil(delivery.count() / self._batch_records))
        make_folder(
            self._spark, f"{self._path}/{delivery_id}/batches/{start}_until_{stop}"
        )
        return range(start, stop)

    def _with_batch_ids(self, records: DataFrame, batch_ids: range) -> DataFrame:
        """Add a ``batch_id`` column that splits the records evenly in arrival order."""
        batch_size = max(1, math.ceil(records.count() / len(batch_ids)))
        numbered = Timeline.few_keys(records, [], self._order).scan(
            records, number=running_count()
        )
        batch_id = floor_div(col("number") - 1, batch_size) + batch_ids[0]
        return numbered.select(*records.columns, batch_id.alias("batch_id"))


def start_ordered_batches(
    stream: DataFrame,
    order: Order,
    folder: JobFolder,
    process_batch: Callable[[DataFrame, int], None],
    schedule: Schedule,
) -> StreamingQuery:
    """Like ``start_batches``, but split deliveries over the schedule's batch size by ``order``."""
    schema = stream.schema.toDDL()
    backlog = Backlog(
        stream.sparkSession, folder, schema, order, schedule.batch_records
    )

    def process_delivery(delivery: DataFrame, delivery_id: int) -> None:
        for batch, batch_id in backlog.batches(delivery, delivery_id):
            process_batch(batch, batch_id)

    return start_batches(stream, folder, process_delivery, schedule)


def delivery_number(spark: SparkSession, folder: JobFolder) -> Column:
    """Return a column that maps an output row's ``batch_id`` to its 1-based delivery number."""
    path = folder.state(_DELIVERIES)
    id_ranges = (
        _read_batch_id_range(spark, f"{path}/{name}")
        for name in list_names(spark, path)
    )
    start_ids = lit([batch_ids[0] for batch_ids in id_ranges if batch_ids]).cast(
        "array<bigint>"
    )
    return size(F.filter(start_ids, lambda start_id: start_id <= col("batch_id")))


def _read_batch_id_range(spark: SparkSession, state_path: str) -> range | None:
    names = list_names(spark, f"{state_path}/batches")
    return range(*map(int, names[0].split("_until_"))) if names else None
