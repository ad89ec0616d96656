"""Start streaming queries that process micro-batches with batch operators."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from keyweave.files import list_names
from keyweave.session import cached

DEFAULT_INTERVAL_SECONDS = 60
DEFAULT_BATCH_RECORDS = 50_000_000


@dataclass(frozen=True)
class JobFolder:
    """The directory layout of a streaming job. Only ``checkpoint`` is needed to resume."""

    path: str

    @property
    def checkpoint(self) -> str:
        """The checkpoint location, which holds Spark's micro-batch log and the job's state."""
        return f"{self.path}/checkpoint"

    def state(self, name: str) -> str:
        """Return the path of a state table inside the checkpoint."""
        return f"{self.checkpoint}/tables/{name}"

    def result(self, name: str) -> str:
        """Return the path of an output table for downstream readers."""
        return f"{self.path}/{name}"

    def check(self, spark: SparkSession) -> None:
        """Reject output without a checkpoint, as new batches would be mistaken for replays."""
        names = list_names(spark, self.path)
        if names and "checkpoint" not in names:
            raise ValueError(
                f"{self.path} is not empty but has no checkpoint; use a new folder"
            )


@dataclass(frozen=True)
class Schedule:
    """Trigger settings that control when a job runs and checkpoints a micro-batch."""

    interval_seconds: int | None = DEFAULT_INTERVAL_SECONDS
    """The trigger interval. If None, process all currently available input, then stop."""
    batch_records: int = DEFAULT_BATCH_RECORDS
    """The maximum number of records a join or sum processes at once. The rest are queued."""

    def __post_init__(self) -> None:
        if self.batch_records < 1:
            raise ValueError(
                f"a batch must hold at least one record, not {self.batch_records}"
            )

    def trigger(self) -> dict[str, str | bool]:
        """Return the keyword arguments for ``DataStreamWriter.trigger``."""
        if self.interval_seconds is None:
            return {"availableNow": True}
        return {"processingTime": f"{self.interval_seconds} seconds"}


EVERY_MINUTE = Schedule()
CATCH_UP = Schedule(interval_seconds=None)


def start_batches(
    stream: DataFrame,
    folder: JobFolder,
    handler: Callable[[DataFrame, int], None],
    schedule: Schedule,
    output_mode: str = "append",
) -> StreamingQuery:
    """Call ``handler`` with each micro-batch and its ID. The last one is replayed after a crash."""
    folder.check(stream.sparkSession)
    return (
        stream.writeStream.foreachBatch(handler)
        .outputMode(output_mode)
        .option("checkpointLocation", folder.checkpoint)
        .trigger(**schedule.trigger())
        .start()
    )


def start_updates(
    aggregate: DataFrame,
    folder: JobFolder,
    handler: Callable[[DataFrame, int], None],
    schedule: Schedule,
) -> StreamingQuery:
    """Call ``handler`` with the rows of a streaming aggregation updated by each micro-batch."""

    def materialize_and_process(updates: DataFrame, batch_id: int) -> None:
        # The state store commits only what is computed, and ``handler`` may skip a replayed batch.
        with cached(updates):
            handler(updates, batch_id)

    return start_batches(
        aggregate, folder, materialize_and_process, schedule, output_mode="update"
    )
