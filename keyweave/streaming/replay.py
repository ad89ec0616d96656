"""Replay stored tables through a streaming query in several runs to test restarts on real data."""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.streaming import StreamingQuery

from keyweave.files import create_scratch_folder
from keyweave.session import run_concurrently
from keyweave.sources.outputs import BatchLog


def replay_in_runs(
    tables: Sequence[DataFrame],
    run_filters: Sequence[Column],
    start_query: Callable[..., StreamingQuery],
) -> None:
    """For each filter in turn, append the matching rows as input and run a query to completion.

    ``start_query`` receives one stream per table and must start a query that stops once it has
    caught up. Each run is a new query that resumes only from the checkpoint and processes its
    input as a single micro-batch: the first has batch ID 0, the second 1, and so on.
    """
    spark = tables[0].sparkSession
    input_logs = [
        BatchLog(spark, create_scratch_folder(spark, "inbox"), t.schema.toDDL())
        for t in tables
    ]
    for run_id, run_filter in enumerate(run_filters):
        append_tasks = (
            partial(input_log.append, table.filter(run_filter), run_id)
            for table, input_log in zip(tables, input_logs)
        )
        run_concurrently(spark, *append_tasks)
        start_query(
            *(input_log.stream() for input_log in input_logs)
        ).awaitTermination()
