"""Consumer group offsets per partition. A committed offset is the next offset to read."""

from datetime import datetime
from functools import reduce
from itertools import batched
from operator import and_, or_

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bit_count,
    bit_or,
    bitwise_not,
    coalesce,
    col,
    explode,
    lit,
    when,
    zeroifnull,
)

from keyweave.files import materialize
from keyweave.operators.bitmaps import bit_mask, flag_probable_matches, word_start
from keyweave.operators.records import PARTITION, RECORD_ID
from keyweave.operators.skew import broadcast_if_small, find_hot_keys, join_many_to_one
from keyweave.operators.timeline import Timeline, previous, running_min, running_sum
from keyweave.operators.upserts import latest_by_key

GROUP_PARTITION = ("group_id", *PARTITION)

EARLIEST = "earliest"
LATEST = "latest"

# Literal offset filters only prune the scan before an exact join, so they can be approximate.
_MAX_LITERAL_BOUNDS = 64
_MAX_LITERAL_PARTITIONS = 4096
# Whole-stage codegen puts a scan and its filter in one Java method. Dozens of ranges make that
# method too large to JIT-compile, so the entire stage runs interpreted.
_MAX_PARTITION_RANGES = 8


def get_latest_commits(commits: DataFrame) -> DataFrame:
    """Return the latest commit per group and partition. A null commit clears earlier ones."""
    commit_log = commits.select(*GROUP_PARTITION, "seq", "committed_offset")
    latest_commits = latest_by_key(commit_log, GROUP_PARTITION, ["seq"])
    return latest_commits.filter(col("committed_offset").isNotNull()).drop("seq")


def get_partition_bounds(
    records: DataFrame, as_of: datetime | None = None
) -> DataFrame:
    """Return each partition's ``first_offset`` and ``end_offset`` (the next offset to be written).

    With ``as_of``, the end is the first offset with a timestamp at or after that time, if any.
    """
    end = F.max("log_offset") + 1
    if as_of is not None:
        end = coalesce(F.min(when(col("record_ts") >= as_of, col("log_offset"))), end)
    return records.groupBy(*PARTITION).agg(
        F.min("log_offset").alias("first_offset"), end.alias("end_offset")
    )


def resolve_start_offsets(
    groups: DataFrame, committed: DataFrame, records: DataFrame
) -> DataFrame:
    """Resolve each group's start offset, and its origin, for every subscribed partition."""
    subscriptions = groups.select(
        "group_id", "offset_reset", explode(array_distinct("topics")).alias("topic")
    )

    def select_by_origin(
        if_committed: Column, if_earliest: Column, otherwise: Column
    ) -> Column:
        return (
            when(col("committed_offset").isNotNull(), if_committed)
            .when(col("offset_reset") == EARLIEST, if_earliest)
            .otherwise(otherwise)
        )

    start = select_by_origin(
        col("committed_offset"), col("first_offset"), col("end_offset")
    )
    origin = select_by_origin(lit("commit"), lit(EARLIEST), lit(LATEST))
    return (
        subscriptions.join(get_partition_bounds(records), "topic")
        .join(committed, list(GROUP_PARTITION), "left")
        .select(*GROUP_PARTITION, start.alias("start_offset"), origin.alias("origin"))
    )


def build_start_offset_filter(start_offsets: DataFrame, offset_col: str) -> Column:
    """Build a literal predicate that keeps every record at or after its partition's start offset.

    Unlike a join, the predicate can be pushed down to the scan. Partitions without an offset are
    not filtered. When there are many partitions, adjacent ones share their minimum offset, which
    bounds the size of the predicate but may let earlier records through.
    """
    sorted_offsets = (
        start_offsets.select(*PARTITION, offset_col).dropna().orderBy(*PARTITION)
    )
    predicates = (
        (col("log_offset") >= min(row[offset_col] for row in group))
        | ~col("partition_id").between(group[0].partition_id, group[-1].partition_id)
        | (col("topic") != group[0].topic)
        for group in _group_partition_ranges(
            sorted_offsets.take(_MAX_LITERAL_PARTITIONS)
        )
    )
    return reduce(and_, predicates, lit(True))


def _group_partition_ranges(partitions: list[Row]) -> list[tuple[Row, ...]]:
    """Group sorted partitions into per-topic ranges of consecutive IDs, keeping the largest few."""
    runs: list[list[Row]] = []
    for prev, row in zip([None, *partitions], partitions):
        if (
            not prev
            or row.topic != prev.topic
            or row.partition_id > prev.partition_id + 1
        ):
            runs.append([])
        runs[-1].append(row)
    batch_size, groups = 1, [(row,) for row in partitions]
    while len(groups) > max(_MAX_PARTITION_RANGES, len(runs)):
        batch_size *= 2
        groups = [group for run in runs for group in batched(run, batch_size)]
    return sorted(groups, key=len, reverse=True)[:_MAX_PARTITION_RANGES]


def build_offset_range_filter(
    offsets: DataFrame, start: str | None = None, end: str | None = None
) -> Column:
    """Build a literal predicate for each listed topic's offsets in ``[min(start), max(end))``."""
    lower = F.min(start) if start else lit(-(2**63))
    upper = F.max(end) - 1 if end else lit(2**63 - 1)
    ranges = offsets.groupBy("topic").agg(lower, upper).take(_MAX_LITERAL_BOUNDS + 1)
    if len(ranges) > _MAX_LITERAL_BOUNDS:
        return col("log_offset").between(*offsets.agg(lower, upper).first())
    predicates = (
        (col("topic") == t) & col("log_offset").between(*bounds)
        for t, *bounds in ranges
    )
    return reduce(or_, predicates, lit(False))


def filter_from_offsets(
    records: DataFrame, start_offsets: DataFrame, offset_col: str
) -> DataFrame:
    """Keep each partition's records at or after its start offset, or all of them if it has none."""
    lower_bounds = broadcast_if_small(start_offsets.select(*PARTITION, offset_col))
    return (
        records.filter(build_start_offset_filter(lower_bounds, offset_col))
        .join(lower_bounds, list(PARTITION), "left")
        .filter(col("log_offset") >= coalesce(offset_col, "log_offset"))
        .select(records.columns)
    )


def filter_before_offsets(records: DataFrame, committed: DataFrame) -> DataFrame:
    """Keep the records before each committed offset, dropping partitions without a commit."""
    upper_bounds = broadcast_if_small(committed.select(*PARTITION, "committed_offset"))
    return (
        records.filter(build_offset_range_filter(upper_bounds, end="committed_offset"))
        .join(upper_bounds, list(PARTITION))
        .filter(col("log_offset") < col("committed_offset"))
        .select(records.columns)
    )


def with_backlog(positions: DataFrame, records: DataFrame, spread_by: str) -> DataFrame:
    """Add the count and oldest timestamp of records at or after each position's ``log_offset``.

    Joining positions to records would pair every consumer with every record. Instead, the two are
    unioned and aggregated with one reverse running sum per partition. Records that are not near a
    position are packed into 64-offset bitmap words, with one bit per record. Counting bits also
    deduplicates the rows.

    ``spread_by`` is the column used for salting, and distinguishes positions at the same offset.
    """
    offset = col("log_offset")
    position_words = positions.select(
        *PARTITION, word_start(offset).alias("word_start")
    )
    record_words = records.withColumn("word_start", word_start(offset))
    bucket = when(col("near_mark"), offset).otherwise(col("word_start"))
    bucket_stats = (
        flag_probable_matches(record_words, position_words, "near_mark")
        .select(
            *PARTITION,
            bucket.alias("log_offset"),
            bit_mask(offset).alias("bit"),
            "record_ts",
        )
        .unionByName(positions.select(*RECORD_ID), allowMissingColumns=True)
        .groupBy(*RECORD_ID)
        .agg(
            zeroifnull(bit_count(bit_or("bit"))).alias("records"),
            F.min("record_ts").alias("oldest_ts"),
        )
    )
    reverse_timeline = Timeline.in_blocks(
        records.sparkSession, PARTITION, bitwise_not(offset)
    )
    backlog = reverse_timeline.scan(
        bucket_stats,
        unread_records=running_sum(col("records")),
        oldest_unread_ts=running_min(col("oldest_ts")),
    )
    hot_keys = find_hot_keys(positions, RECORD_ID)
    return join_many_to_one(
        positions, backlog.drop("records", "oldest_ts"), hot_keys, spread_by
    )


def compute_consumer_lag(committed: DataFrame, records: DataFrame) -> DataFrame:
    """Compute the consumer lag of each committed offset, in both offsets and records."""
    offset = col("committed_offset")
    positions = materialize(committed, "commits").withColumn("log_offset", offset)
    lag = col("end_offset") - offset
    return (
        with_backlog(positions, records, spread_by="group_id")
        .join(
            broadcast_if_small(get_partition_bounds(records)), list(PARTITION), "left"
        )
        .select(
            *GROUP_PARTITION,
            "committed_offset",
            "end_offset",
            when(lag < 0, 0).otherwise(lag).alias("offset_lag"),
            "unread_records",
            "oldest_unread_ts",
        )
    )


def rewinds(commits: DataFrame, records: DataFrame) -> DataFrame:
    """Return the commits that moved an offset backwards, with the number of records replayed."""
    offset = col("committed_offset")
    commit_log = commits.select("seq", *GROUP_PARTITION, offset).filter(
        offset.isNotNull()
    )
    timeline = Timeline.per_key(commit_log, GROUP_PARTITION, ["seq"])
    transitions = timeline.scan(commit_log, previous_offset=previous(offset))
    rewound = materialize(
        transitions.filter(offset < col("previous_offset")), "rewinds"
    )

    endpoints = rewound.withColumn(
        "log_offset", explode(array(offset, "previous_offset"))
    )
    return (
        with_backlog(endpoints, records, spread_by="seq")
        .groupBy("seq", *GROUP_PARTITION, "previous_offset", "committed_offset")
        .agg(
            (F.max("unread_records") - F.min("unread_records")).alias("reread_records")
        )
    )
