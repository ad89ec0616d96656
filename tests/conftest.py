"""Fixtures shared by all tests."""

import itertools
import os

import pytest

from keyweave.session import SLICE_ROWS_CONF, session_builder, setting
from keyweave.sources.outputs import BatchLog
from keyweave.sources.tables import RECORDS_SCHEMA
from keyweave.sources.topic_folder import TopicFolder
from keyweave.sources.topics import Topic
from keyweave.streaming.consumer import Consumer
from keyweave.streaming.runner import CATCH_UP, JobFolder
from tests.awkward_fleet import write_edge_case_fleet
from tests.support import TINY_SLICE_ROWS, table

# These would make the event log many times larger, and no test reads them.
EXCLUDED_EVENTS = (
    "org.apache.spark.sql.execution.ui.SparkListenerSQLAdaptiveExecutionUpdate",
    "SparkListenerJobStart",
    "SparkListenerStageSubmitted",
    "SparkListenerStageCompleted",
    "SparkListenerTaskStart",
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        session_builder()
        .master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "4g")
        .config("spark.eventLog.enabled", "true")
        .config("spark.eventLog.dir", str(tmp_path_factory.mktemp("events")))
        .config("spark.eventLog.compress", "false")
        .config("spark.eventLog.rolling.enabled", "false")
        .config("spark.eventLog.excludedPatterns", ",".join(EXCLUDED_EVENTS))
        # Use a zone far from UTC to expose any dependence on the session time zone.
        .config("spark.sql.session.timeZone", "Pacific/Chatham")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root():
    """Return the directory containing the sample tables for each scale factor."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def awkward_fleet(tmp_path_factory):
    """Return a directory of small edge-case tables with ties, nulls, duplicates and gaps."""
    return write_edge_case_fleet(tmp_path_factory.mktemp("awkward"), seed=1)


@pytest.fixture
def tiny_slices(spark):
    """Reduce the slice size so that a key with a dozen rows is treated as a hot key."""
    with setting(spark, SLICE_ROWS_CONF, TINY_SLICE_ROWS):
        yield


@pytest.fixture
def folder(tmp_path):
    return JobFolder(str(tmp_path / "job"))


@pytest.fixture
def deliver(spark, tmp_path):
    input_log = BatchLog(spark, str(tmp_path / "in"), RECORDS_SCHEMA)
    batch_ids = itertools.count()
    return lambda *rows: input_log.append(
        table(spark, rows, RECORDS_SCHEMA), next(batch_ids)
    )


@pytest.fixture
def consumer(spark, tmp_path, folder):
    return Consumer(
        TopicFolder(spark, str(tmp_path / "in")), "g", folder, schedule=CATCH_UP
    )


@pytest.fixture
def output(spark, tmp_path):
    return Topic(TopicFolder(spark, str(tmp_path / "out"), {"results": 1}), "results")
