"""Queries on the fleet's raw topics."""

from pyspark.sql import DataFrame, SparkSession

from keyweave.files import materialize, create_scratch_folder
from keyweave.jobs.archive import read_archive, start_archive
from keyweave.jobs.screening import validate_records
from keyweave.operators.ordering import assign_arrival_seq
from keyweave.operators.records import compact_records, decode_records
from keyweave.operators.topic_audits import (
    audit_partitions,
    find_multi_partition_keys,
    find_strict_stop_offsets,
)
from keyweave.plans.fleet import (
    DEPOTS,
    JOB_TOPICS,
    UNITS,
    Fleet,
    create_temp_job_folder,
)
from keyweave.streaming.runner import CATCH_UP


def archive_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the input topics into an archive partitioned by topic and date, and read it back."""
    archive_path = f"{create_scratch_folder(spark, 'archive')}/records"
    records = Fleet(spark, data_dir).primary.stream(JOB_TOPICS)
    start_archive(
        records, archive_path, create_temp_job_folder(spark, "archiver"), CATCH_UP
    ).awaitTermination()
    return read_archive(spark, archive_path)


def decode_topics(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Deduplicate input topic records and decode them to string keys and integer values."""
    records = Fleet(spark, data_dir).primary.read(*JOB_TOPICS)
    return decode_records(records.distinct(), strict=strict)


def quarantine_bad_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the input topics and return the records that would fail a job in strict mode."""
    records = Fleet(spark, data_dir).primary.read(*JOB_TOPICS)
    output_path = f"{create_scratch_folder(spark, 'screening')}/records"
    return validate_records(records, [UNITS], output_path).quarantined


def strict_stop_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each input partition's strict-mode failure offset and blocked record count."""
    return find_strict_stop_offsets(
        Fleet(spark, data_dir).primary.read(*JOB_TOPICS), child_topics=[UNITS]
    )


def arrival_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign sequence numbers to unit and depot records in the join's processing order."""
    return assign_arrival_seq(Fleet(spark, data_dir).primary.read(UNITS, DEPOTS))


def compact_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write log-compacted copies of the unit and depot topics to speed up rebuilds."""
    compacted_df = compact_records(Fleet(spark, data_dir).primary.read(UNITS, DEPOTS))
    return materialize(compacted_df, "compacted-topics")


def partition_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicates, offset gaps and late records per partition of the primary cluster."""
    return audit_partitions(Fleet(spark, data_dir).primary.read())


def keys_split_across_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find keys in the input topics that were written to more than one partition."""
    return find_multi_partition_keys(Fleet(spark, data_dir).primary.read(*JOB_TOPICS))
