"""Collect execution plans and metrics from the test session's Spark event log."""

import json
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field
from pathlib import Path

from pyspark.sql import SparkSession


@dataclass
class ExecutionMetrics:
    """Physical plans of all queries and micro-batches, plus input and shuffle row counts."""

    plans: list[str] = field(default_factory=list)
    rows_read: int = 0
    rows_shuffled_by_stage: Counter[int] = field(default_factory=Counter)

    def lines(self, prefix: str) -> list[str]:
        return [
            line
            for plan in self.plans
            for line in plan.splitlines()
            if line.startswith(prefix)
        ]


@contextmanager
def recording(spark: SparkSession) -> Iterator[ExecutionMetrics]:
    """Capture execution metrics for a ``with`` block. They are populated when the block exits."""
    wait_for_log = spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty
    (log_path,) = Path(spark.conf.get("spark.eventLog.dir")).glob("local-*")
    wait_for_log()
    start_offset = log_path.stat().st_size
    metrics = ExecutionMetrics()
    yield metrics
    wait_for_log()
    with log_path.open("rb") as log_file:
        log_file.seek(start_offset)
        complete_lines = (
            line
            for line in log_file
            if line.startswith(b'{"Event"') and line.endswith(b"\n")
        )
        for event in map(json.loads, complete_lines):
            if event["Event"].endswith("SQLExecutionStart"):
                metrics.plans.append(event["physicalPlanDescription"])
            elif event["Event"].endswith("TaskEnd") and "Task Metrics" in event:
                metrics.rows_read += event["Task Metrics"]["Input Metrics"][
                    "Records Read"
                ]
                shuffle = event["Task Metrics"]["Shuffle Write Metrics"]
                metrics.rows_shuffled_by_stage[event["Stage ID"]] += shuffle[
                    "Shuffle Records Written"
                ]
