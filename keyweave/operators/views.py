"""Build the join view, track its history and compare it across clusters."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, count, max_by, struct, when

from keyweave.files import materialize
from keyweave.functions.results import parse_result
from keyweave.functions.wire import decode_text
from keyweave.operators.join import find_hot_parents, join_entries
from keyweave.operators.logs import (
    build_log_from_decoded,
    build_log_from_records,
    get_latest_entries,
    is_left,
)
from keyweave.operators.ordering import ARRIVAL_ORDER
from keyweave.operators.records import decode_records
from keyweave.operators.timeline import Timeline, following, previous, running_count
from keyweave.operators.upserts import latest_by_key

VALUE_COLUMNS = ("left_value", "right_value")


def build_view_from_topics(records: DataFrame, left_topic: str) -> DataFrame:
    """Build the final join view from all records of a child topic and a parent topic."""
    entries = get_latest_entries(
        build_log_from_records(records, left_topic), ARRIVAL_ORDER
    )
    hot_parents = find_hot_parents(
        build_log_from_decoded(decode_records(records), left_topic)
    )
    return join_entries(entries, hot_parents).select("record_key", "fk", *VALUE_COLUMNS)


def view_history(changelog: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history per child, collapsing consecutive emissions with equal values.

    Each numbered version is valid from ``valid_from_seq`` (inclusive) to ``valid_to_seq``
    (exclusive). ``valid_to_seq`` is null for the current version.
    """
    emissions = materialize(
        changelog.select("record_key", "seq", "side", *VALUE_COLUMNS), "emissions"
    )
    child_timeline = Timeline.per_key(emissions, ["record_key"], ["seq", is_left()])
    values = struct(*VALUE_COLUMNS)
    changes = (
        child_timeline.scan(emissions, earlier=previous(values))
        .filter(~values.eqNullSafe(col("earlier")))
        .drop("earlier")
    )
    return child_timeline.scan(
        changes, version_no=running_count(), valid_to_seq=following(col("seq"))
    ).select(
        "record_key",
        "version_no",
        *VALUE_COLUMNS,
        col("seq").alias("valid_from_seq"),
        "valid_to_seq",
    )


def compute_view_changes(log: DataFrame, is_old: Column) -> DataFrame:
    """Return rows inserted or updated relative to the view built from log rows matching ``is_old``.

    The old and new views are computed in a single aggregation and join.
    """
    old_value = max_by("record_value", when(is_old, col("seq")))
    joined = join_entries(
        get_latest_entries(log, old_value=old_value), find_hot_parents(log)
    )
    old_left = col("left_old_value")
    old_right = col("right_old_value")
    in_old_view = old_left.isNotNull() & old_right.isNotNull()
    has_changed = (old_left != col("left_value")) | (old_right != col("right_value"))
    return joined.filter(~in_old_view | has_changed).select(
        "record_key",
        when(in_old_view, "updated").otherwise("inserted").alias("change_type"),
        when(in_old_view, old_left).alias("old_left_value"),
        when(in_old_view, old_right).alias("old_right_value"),
        *_prefix_value_columns("new"),
    )


def compute_view_drift(primary: DataFrame, standby: DataFrame) -> DataFrame:
    """Return children that are ``missing``, ``extra`` or ``different`` in the standby view."""
    joined = primary.select("record_key", *_prefix_value_columns("primary")).join(
        standby.select("record_key", *_prefix_value_columns("standby")),
        "record_key",
        "full",
    )
    primary_columns = [f"primary_{name}" for name in VALUE_COLUMNS]
    standby_columns = [f"standby_{name}" for name in VALUE_COLUMNS]
    status = (
        when(col("standby_left_value").isNull(), "missing")
        .when(col("primary_left_value").isNull(), "extra")
        .when(array(*primary_columns) != array(*standby_columns), "different")
    )
    return joined.select(
        "record_key", status.alias("status"), *primary_columns, *standby_columns
    ).filter(col("status").isNotNull())


def parse_published_results(published: DataFrame) -> DataFrame:
    """Parse the join's output topic into typed rows, deduplicated to one per emission.

    Delivery is at-least-once. Duplicates of an emission share its key and its ``headers``, which
    identify the triggering record; ``deliveries`` counts how many times it was delivered.
    """
    delivery_counts = published.groupBy("headers", "key_bytes", "value_bytes").agg(
        count("*").cast("int").alias("deliveries")
    )
    return _parse_result_records(delivery_counts).select(
        "headers.*", "record_key", "fk", *VALUE_COLUMNS, "deliveries"
    )


def build_view_from_published(published: DataFrame) -> DataFrame:
    """Rebuild the join view using only the records of its output topic.

    Each key stays in one partition, and a retried batch is republished in full and in order, so the
    record at a key's highest offset is always its latest result.
    """
    records = published.select("key_bytes", "value_bytes", "log_offset")
    latest = latest_by_key(records, ["key_bytes"], ["log_offset"])
    return _parse_result_records(latest).select("record_key", "fk", *VALUE_COLUMNS)


def _parse_result_records(published: DataFrame) -> DataFrame:
    keyed = published.withColumn("record_key", decode_text(col("key_bytes")))
    return keyed.withColumns(
        parse_result(col("record_key"), decode_text(col("value_bytes")))
    )


def _prefix_value_columns(prefix: str) -> list[Column]:
    return [col(name).alias(f"{prefix}_{name}") for name in VALUE_COLUMNS]
