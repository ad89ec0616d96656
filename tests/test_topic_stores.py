import json
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import input_file_name, lit

from keyweave.jobs.publish import SEQ_HEADER, publish_updates
from keyweave.plans.fleet import Fleet
from keyweave.plans.jobs import REPLAY_TOPICS, publish_inputs_job
from keyweave.session import setting
from keyweave.sources.brokers import Brokers
from keyweave.sources.topic_folder import TopicFolder
from keyweave.sources.topics import Messages, StartPolicy, Topic
from tests.executions import recording
from tests.support import at, collect_multiset, record, table, create_updates_df

PUBLISHED_COLUMNS = (
    "topic",
    "seq",
    "partition_id",
    "log_offset",
    "key_bytes",
    "value_bytes",
)
CONNECTOR_SCHEMA = "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp"


def assert_well_formed(published):
    """Assert that offsets count up from 0 in ``seq`` order and each key maps to one partition."""
    offsets_by_partition = defaultdict(list)
    partitions_by_key = defaultdict(set)
    sorted_rows = sorted(published.elements(), key=lambda row: row[:2])
    for topic, _, partition, offset, key, _ in sorted_rows:
        offsets_by_partition[topic, partition].append(offset)
        if key is not None:
            partitions_by_key[topic, key].add(partition)
    assert all(
        offsets == list(range(len(offsets)))
        for offsets in offsets_by_partition.values()
    )
    assert all(len(partitions) == 1 for partitions in partitions_by_key.values())


@pytest.mark.usefixtures("tiny_slices")
def test_published_tables_round_trip(spark, awkward_fleet):
    published = collect_multiset(
        publish_inputs_job(spark, awkward_fleet), *PUBLISHED_COLUMNS
    )
    assert_well_formed(published)
    for table_name, topic in REPLAY_TOPICS.items():
        decoded = Counter(
            (
                seq,
                None if key is None else key.decode(),
                None if value is None else int.from_bytes(value, signed=True),
            )
            for record_topic, seq, _, _, key, value in published.elements()
            if record_topic == topic
        )
        assert decoded == collect_multiset(
            Fleet(spark, awkward_fleet).table(table_name).drop("record_ts")
        )


def test_offsets_are_contiguous_across_appends(spark, tmp_path):
    keys_per_append = ["abcdefgh", "a", "", "abcdefgh"]
    for batch_id, keys in enumerate(keys_per_append):
        events = [
            (10 * batch_id + index, "L", key, 1) for index, key in enumerate(keys)
        ]
        store = TopicFolder(spark, str(tmp_path), {"t": 3})
        publish_updates(create_updates_df(spark, events, "L"), Topic(store, "t"))
    published = collect_multiset(
        store.read(headers=SEQ_HEADER).select("*", "headers.seq"), *PUBLISHED_COLUMNS
    )
    assert published.total() == 17
    assert {row[2] for row in published} == {0, 1, 2}
    assert_well_formed(published)


def test_topic_partition_count_is_persisted_and_immutable(spark, tmp_path):
    updates = create_updates_df(
        spark, [(seq, "L", f"key {seq}", 1) for seq in range(40)], "L"
    )
    with recording(spark) as executions:
        for partition_counts in ({"t": 2}, {}):
            publish_updates(
                updates, Topic(TopicFolder(spark, str(tmp_path), partition_counts), "t")
            )
    assert set(
        collect_multiset(TopicFolder(spark, str(tmp_path)).read(), "partition_id")
    ) == {(0,), (1,)}
    assert executions.plans and not any(
        "InMemoryRelation" in plan for plan in executions.plans
    )
    with pytest.raises(ValueError, match="has 2 partitions"):
        publish_updates(
            updates, Topic(TopicFolder(spark, str(tmp_path), {"t": 3}), "t")
        )


def test_large_fan_out_assigns_offsets_across_multiple_tasks(spark, tmp_path):
    """All output rows for one parent record share a sort key and, here, a topic partition."""
    columns = (
        "string(id) AS record_key",
        "timestamp_seconds(0) AS record_ts",
        "7 AS seq",
    )
    messages = Messages(
        spark.range(100_000).selectExpr(*columns), lit(b""), ["seq"], ["seq"]
    )
    store = TopicFolder(spark, str(tmp_path), {"t": 1})
    with setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"):
        store.append("t", messages)
    assert set(collect_multiset(store.read(), "log_offset")) == {
        (offset,) for offset in range(100_000)
    }
    assert max(collect_multiset(store.read(), input_file_name()).values()) < 100_000 / 3


def test_publishing_empty_input_writes_no_data_files(spark, tmp_path):
    """Empty files would endlessly retrigger a job that publishes to its own source folder."""
    publish_updates(
        create_updates_df(spark, [], "L"), Topic(TopicFolder(spark, str(tmp_path)), "t")
    )
    assert not list(tmp_path.rglob("*.parquet"))


def test_rejects_unknown_offset_reset_policy():
    with pytest.raises(ValueError, match="earliest"):
        StartPolicy("newest")


@pytest.fixture
def connector(spark, monkeypatch):
    """Mock the Kafka connector and capture the arguments passed to it."""
    calls = {}

    def load(_, options):
        calls.update(options=options)
        return table(spark, [(b"k", bytes(4), "t", 2, 7, at(7))], CONNECTOR_SCHEMA)

    def save(_, df, options):
        calls.update(rows=df.collect(), options=options)

    monkeypatch.setattr(Brokers, "load", load)
    monkeypatch.setattr(Brokers, "save", save)
    return calls


def test_broker_stream_returns_record_schema(spark, connector):
    brokers = Brokers(spark, "host:9092", options={"maxOffsetsPerTrigger": "10"})
    records = brokers.stream(["t", "u"], StartPolicy("latest"))
    assert collect_multiset(records) == {record("t", 7, "k", 0, partition=2): 1}
    assert connector["options"] == {
        "kafka.bootstrap.servers": "host:9092",
        "maxOffsetsPerTrigger": "10",
        "subscribe": "t,u",
        "startingOffsets": "latest",
    }


@pytest.mark.parametrize(("reset", "code"), [("earliest", -2), ("latest", -1)])
def test_broker_stream_sets_starting_offset_for_every_partition(
    spark, connector, reset, code
):
    commits = [("t", 1, 2**40), ("unrelated", 0, 5)]
    committed_offsets = table(
        spark, commits, "topic string, partition_id bigint, committed_offset bigint"
    )
    Brokers(spark, "host:9092", {"t": 2}).stream(
        ["t"], StartPolicy(reset, committed_offsets)
    )
    assert json.loads(connector["options"]["startingOffsets"]) == {
        "t": {"0": code, "1": 2**40}
    }
    with pytest.raises(ValueError, match="partition count of t"):
        Brokers(spark, "host:9092").stream(["t"], StartPolicy(reset, committed_offsets))


def test_broker_publish_preserves_per_key_order_and_sets_headers(spark, connector):
    updates = create_updates_df(
        spark, [(seq, "L", "k", -seq) for seq in (3, 1, 2)], "L"
    )
    publish_updates(updates, Topic(Brokers(spark, "host:9092"), "out"))
    assert connector["options"] == {
        "kafka.bootstrap.servers": "host:9092",
        "topic": "out",
    }
    assert [
        (row.key, row.value.hex(), dict(row.headers)) for row in connector["rows"]
    ] == [
        (b"k", "ffffffff", {"seq": b"1"}),
        (b"k", "fffffffe", {"seq": b"2"}),
        (b"k", "fffffffd", {"seq": b"3"}),
    ]
