"""Tables, topics, consumer groups and reference dates for the fleet dataset.

Units are the child side of the join, depots are the parent side, and meters emit increments.
"""

from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from keyweave.files import create_scratch_folder
from keyweave.functions.wire import decode_text
from keyweave.operators.failover import mirrored_topic_name
from keyweave.operators.logs import build_update_log, validate_updates, build_left_log
from keyweave.sources import tables
from keyweave.sources.topic_folder import TopicFolder
from keyweave.streaming.runner import JobFolder

UNITS = "fleet.units"
RETRIED_UNITS = "fleet.units.retry"
DEPOTS = "fleet.depots"
METERS = "fleet.meters"
JOB_TOPICS = (UNITS, DEPOTS, METERS)
RESULTS_TOPIC = "fleet.results"
TOTALS_TOPIC = "fleet.totals"

PRIMARY_CLUSTER = "north"
STANDBY_UNITS = mirrored_topic_name(PRIMARY_CLUSTER, UNITS)
STANDBY_DEPOTS = mirrored_topic_name(PRIMARY_CLUSTER, DEPOTS)

JOIN_GROUP = "join-service"
SUM_GROUP = "sum-service"

# Reference dates in the four-week history: the midpoint, the start of the last week and the end.
MIDPOINT = datetime(2025, 3, 17, tzinfo=UTC)
LAST_WEEK = datetime(2025, 3, 24, tzinfo=UTC)
HISTORY_END = datetime(2025, 3, 31, tzinfo=UTC)

SCHEMAS = {
    "topic_records": tables.RECORDS_SCHEMA,
    "mirror_records": tables.RECORDS_SCHEMA,
    "left_updates": tables.UPDATES_SCHEMA,
    "right_updates": tables.UPDATES_SCHEMA,
    "counter_updates": tables.UPDATES_SCHEMA,
    "lookup_requests": tables.REQUESTS_SCHEMA,
    "group_commits": tables.COMMITS_SCHEMA,
    "mirror_checkpoints": tables.CHECKPOINTS_SCHEMA,
    "consumer_groups": tables.GROUPS_SCHEMA,
}


@dataclass(frozen=True)
class Fleet:
    """Reader for the fleet tables in a folder, each stored as ``NAME.parquet``."""

    spark: SparkSession
    folder: str

    def table(self, name: str) -> DataFrame:
        """Read a table as a batch DataFrame."""
        return tables.read_table(self.spark, self._path(name), SCHEMAS[name])

    def stream(self, name: str) -> DataFrame:
        """Read a table as a streaming DataFrame."""
        return tables.stream_table(self.spark, self._path(name), SCHEMAS[name])

    @property
    def primary(self) -> TopicFolder:
        """The raw topics of the primary cluster."""
        return TopicFolder(self.spark, self._path("topic_records"))

    @property
    def standby(self) -> TopicFolder:
        """The raw topics of the standby cluster."""
        return TopicFolder(self.spark, self._path("mirror_records"))

    def log(self) -> DataFrame:
        """Return the valid unit and depot updates as the join's input log."""
        return build_update_log(self.table("left_updates"), self.table("right_updates"))

    def streaming_log(self) -> DataFrame:
        """Return the streaming equivalent of ``log``."""
        return build_update_log(
            self.stream("left_updates"), self.stream("right_updates")
        )

    def children(self) -> DataFrame:
        """Return only the valid unit updates."""
        return build_left_log(self.table("left_updates"))

    def increments(self) -> DataFrame:
        """Return the valid meter updates."""
        return validate_updates(self.table("counter_updates"))

    def _path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"


def create_temp_job_folder(spark: SparkSession, label: str) -> JobFolder:
    """Create a temporary job folder so that each query run starts with empty state."""
    return JobFolder(create_scratch_folder(spark, label))


def create_temp_topic_folder(spark: SparkSession) -> TopicFolder:
    """Create an empty temporary topic store for a query to publish to."""
    return TopicFolder(spark, create_scratch_folder(spark, "topics"))


def read_deduplicated_output(sink: TopicFolder, topic: str) -> DataFrame:
    """Read and deduplicate a job's output, returning the triggering record ID, key and value."""
    records = sink.read(topic, headers=tables.RECORD_ID_SCHEMA)
    key = decode_text(col("key_bytes")).alias("record_key")
    return records.select("headers.*", key, "value_bytes").distinct()


def build_load_filters() -> list[Column]:
    """Return timestamp filters that split updates into weeks 1-2, week 3 and the remainder."""
    record_ts = col("record_ts")
    return [
        record_ts < MIDPOINT,
        (record_ts >= MIDPOINT) & (record_ts < LAST_WEEK),
        record_ts >= LAST_WEEK,
    ]
