"""Screening job: validate raw records and route each to an accepted or a quarantine table."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from keyweave.files import write_and_read
from keyweave.operators.records import RECORD_COLUMNS, with_rejection_reason


class ValidationResult(NamedTuple):
    """The accepted and quarantined tables written by ``validate_records``."""

    accepted: DataFrame
    quarantined: DataFrame


def validate_records(
    records: DataFrame, child_topics: Sequence[str], output_path: str
) -> ValidationResult:
    """Write ``outcome=accepted`` and ``outcome=quarantined`` partitions to a new ``output_path``.

    Both are written in one pass, so each record lands in exactly one, with its bytes unchanged.
    """
    outcome = when(col("reason").isNull(), "accepted").otherwise("quarantined")
    classified = with_rejection_reason(records.distinct(), child_topics).withColumn(
        "outcome", outcome
    )
    written = write_and_read(classified, output_path, partition_by=["outcome"])
    return ValidationResult(
        accepted=written.filter(col("outcome") == "accepted").select(*RECORD_COLUMNS),
        quarantined=written.filter(col("outcome") == "quarantined").drop("outcome"),
    )
