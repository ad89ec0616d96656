"""Many-to-one join of two upsert logs.

Every record replaces the value of its key. A child record emits one row if its parent exists; a
parent record emits one row for each of its children seen so far. Unchanged values are re-emitted,
and there are no deletes or retractions. On ties in ``order``, the parent comes first.

Joined rows contain ``record_key`` and ``fk`` once and every other log column once per side, for
example ``left_seq`` and ``right_seq``, or ``left_value`` and ``right_value`` for ``record_value``.
"""

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    explode,
    greatest,
    inline,
    least,
    lit,
    rand,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
)

from keyweave.functions.keys import is_sampled
from keyweave.functions.times import floor_div
from keyweave.operators.logs import (
    ENTRY_KEY,
    LEFT,
    RIGHT,
    SEQ_ORDER,
    LogTimelines,
    get_latest_entries,
    is_left,
    is_right,
    order_parents_first,
)
from keyweave.operators.skew import (
    LANE,
    MIN_WAYS,
    HotKeys,
    broadcast_if_small,
    find_hot_keys,
    join_many_to_one,
    get_sample_fraction,
    find_hot_keys_by_cost,
)
from keyweave.operators.timeline import (
    following,
    last_non_null,
    running_count,
    total_count,
)
from keyweave.session import cached, get_shuffle_partitions, get_slice_rows

# Ratio of slice size to page size. By default a page holds 1,000 parent records.
_PAGES_PER_SLICE = 20
_PAGES_PER_STRIDE = 4096
# Exploding about this many output rows costs as much as shuffling and sorting one input row.
_EMISSIONS_PER_ROW = 4


class ForeignKeyJoin:
    """Computes every row the join emits when processing ``log`` in ``order``.

    The constructor samples the log for hot keys, so the log should be materialized or cached.
    Parent records should contain no nulls, as a null in any column is treated as "unchanged".
    """

    def __init__(self, log: DataFrame, order: Sequence[str] = SEQ_ORDER):
        self._log = log
        self._details = _details(log)
        with cached(_profile_log(log, order), eager=False) as profile:
            self._hot = _high_load_parents_from_profile(profile)
            sample = profile.filter(col("drawn_row").isNotNull()).select(
                "fk", inline(array_repeat("drawn_row", col("rows").cast("int")))
            )
            self._timelines = LogTimelines(
                log, order_parents_first(order), self._hot, sample
            )
        self._page_size = max(2, get_slice_rows(log.sparkSession) // _PAGES_PER_SLICE)

    def changelog(self) -> DataFrame:
        """Return every emitted row with its trigger's side and order, child key and both values."""
        return self._emissions(self.enriched(), LEFT, "left").unionByName(
            self._emissions(self.fanned_out(), RIGHT, "right")
        )

    def enriched(self) -> DataFrame:
        """Inner join each child record to the latest preceding record of its parent."""
        parent_columns = (_side_column_name("right", name) for name in self._details)
        matched = self._children.filter(col("right_value").isNotNull())
        return matched.select(
            "record_key",
            "fk",
            *_alias_side_columns("left", self._details),
            *parent_columns,
        )

    def fanned_out(self) -> DataFrame:
        """Join each parent record to the latest preceding record of each of its children.

        A range join would compare all child and parent records of a foreign key. Instead, each
        parent's records are numbered and grouped into pages. A child record is current for a span
        of those numbers, so it joins only the pages in its span and explodes the overlapping part.
        The cost scales with the output size, and the output itself is never shuffled.
        """
        spans = self._child_spans()
        pages = self._parent_pages()
        join_keys = ["fk", "page_no"]
        if self._hot:
            join_keys.append(LANE)
            # Repartition explicitly: Spark would size these tasks by their input, which may be tiny.
            num_partitions = get_shuffle_partitions(self._log.sparkSession)
            spans = spans.withColumn(LANE, self._hot.lane("record_key")).repartition(
                num_partitions, *join_keys
            )
            pages = self._copy_to_lanes(pages).repartition(num_partitions, *join_keys)

        page_start = col("page_no") * self._page_size
        start = greatest(col("span_start") - page_start, lit(0))
        end = least(col("span_end") - page_start, lit(self._page_size))
        records_in_span = F.slice(
            "page", (start + 1).cast("int"), (end - start).cast("int")
        )
        return (
            spans.join(pages, join_keys)
            .select(
                "record_key",
                "fk",
                *_alias_side_columns("left", self._details),
                inline(records_in_span),
            )
            .drop("parent_no")
        )

    @cached_property
    def _children(self) -> DataFrame:
        """Child records with the latest parent record and running and total parent record counts."""
        latest_parent = {
            _side_column_name("right", name): last_non_null(when(is_right(), col(name)))
            for name in self._details
        }
        counts = {
            "span_start": running_count(is_right()),
            "all_parents": total_count(is_right()),
        }
        timeline = self._timelines.per_parent
        df = self._timelines.rows
        return timeline.scan(df, reused=True, **latest_parent, **counts).filter(
            is_left()
        )

    def _child_spans(self) -> DataFrame:
        """Explode each child record into one row per parent page during which it is current."""
        spans = (
            self._timelines.per_child.scan(
                self._children, replaced=following(col("span_start"))
            )
            .withColumn("span_end", coalesce("replaced", "all_parents"))
            .filter(col("span_start") < col("span_end"))
        )
        first_page = floor_div(col("span_start"), self._page_size)
        last_page = floor_div(col("span_end") - 1, self._page_size)
        # Explode in two steps to keep the arrays small even if a span covers billions of records.
        strides = sequence(first_page, last_page, lit(_PAGES_PER_STRIDE))
        page_numbers = sequence(
            "stride", least(col("stride") + _PAGES_PER_STRIDE - 1, last_page)
        )
        with_strides = spans.withColumn("stride", explode(strides))
        return with_strides.withColumn("page_no", explode(page_numbers))

    def _parent_pages(self) -> DataFrame:
        """Collect each parent's records into sorted arrays of at most one page each."""
        parents = self._log.filter(is_right())
        numbered = self._timelines.per_parent.scan(parents, parent_no=running_count())
        page_no = floor_div(col("parent_no") - 1, self._page_size)
        record = struct("parent_no", *_alias_side_columns("right", self._details))
        slice_no = self._timelines.per_parent.slice_no if self._hot else lit(0)
        return numbered.groupBy("fk", page_no.alias("page_no")).agg(
            sort_array(collect_list(record)).alias("page"),
            F.max(slice_no).alias("page_closes"),
        )

    def _copy_to_lanes(self, pages: DataFrame) -> DataFrame:
        """Replicate each page of a hot parent to the salt buckets with a child by its last slice."""
        buckets = (
            self._log.filter(is_left() & self._hot.is_hot)
            .groupBy(
                col("fk").alias("lane_fk"), self._hot.lane("record_key").alias(LANE)
            )
            .agg(F.min(self._timelines.per_parent.slice_no).alias("lane_opens"))
        )
        join_condition = (col("fk") == col("lane_fk")) & (
            col("lane_opens") <= col("page_closes")
        )
        broadcast_buckets = broadcast_if_small(buckets)
        if broadcast_buckets is not buckets:
            return pages.join(broadcast_buckets, join_condition, "left").fillna(
                {LANE: 0}
            )
        # Salt the join: shuffling by parent alone would replicate a hot parent's pages in one task.
        salted = buckets.withColumn(
            "salt", explode(sequence(lit(0), lit(MIN_WAYS - 1)))
        )
        join_condition &= col("salt") == col("page_no") % MIN_WAYS
        return pages.join(salted, join_condition, "left").fillna({LANE: 0})

    def _emissions(self, joined: DataFrame, side: str, prefix: str) -> DataFrame:
        trigger_columns = (
            col(_side_column_name(prefix, name)).alias(name)
            for name in self._details
            if name != "record_value"
        )
        return joined.select(
            *trigger_columns,
            lit(side).alias("side"),
            "record_key",
            "fk",
            "left_value",
            "right_value",
        )


def find_hot_parents(log: DataFrame) -> HotKeys:
    """Find the foreign keys with too many child rows for one task."""
    return find_hot_keys(log.filter(is_left()), ["fk"])


def find_high_load_parents(log: DataFrame) -> HotKeys:
    """Find the foreign keys whose row count or fan-out is too large for one task."""
    return _high_load_parents_from_profile(_profile_log(log, order=()))


def _profile_log(log: DataFrame, order: Sequence[str]) -> DataFrame:
    """Compute the statistics needed to plan the join in a single scan of the log.

    A few thousand children and as many parent records are a small input but emit millions of rows,
    so the profile includes a child key sample and parent record counts as well as a row sample.
    """
    fraction = get_sample_fraction(log.sparkSession)
    sample_columns = {
        "drawn_row": when(
            rand(seed=0) < fraction, struct("side", "record_key", *order)
        ),
        "child": when(
            is_left() & is_sampled("record_key", fraction), xxhash64("record_key")
        ),
    }
    return (
        log.withColumns(sample_columns)
        .filter(col("drawn_row").isNotNull() | col("child").isNotNull() | is_right())
        .groupBy("fk", *sample_columns)
        .agg(count("drawn_row").alias("rows"), count_if(is_right()).alias("parents"))
    )


def _high_load_parents_from_profile(profile: DataFrame) -> HotKeys:
    fraction = get_sample_fraction(profile.sparkSession)
    row_count = F.sum("rows") / fraction
    fan_out = count_distinct("child") / fraction * F.sum("parents")
    cost = greatest(row_count, fan_out / _EMISSIONS_PER_ROW)
    return find_hot_keys_by_cost(profile, ["fk"], row_count, cost)


def join_entries(entries: DataFrame, hot_keys: HotKeys) -> DataFrame:
    """Join each child to its parent in a log that has one row per key."""
    detail_columns = _details(entries)
    children = entries.filter(is_left()).select(
        "record_key", "fk", *_alias_side_columns("left", detail_columns)
    )
    parents = entries.filter(is_right()).select(
        "fk", *_alias_side_columns("right", detail_columns)
    )
    return join_many_to_one(children, parents, hot_keys, spread_by="record_key")


def get_latest_results(log: DataFrame, order: Sequence[str] = SEQ_ORDER) -> DataFrame:
    """Return the join's *view*, the latest result per child, without computing the changelog."""
    return join_entries(get_latest_entries(log, order), find_hot_parents(log))


def _details(log: DataFrame) -> list[str]:
    return [name for name in log.columns if name not in ENTRY_KEY]


def _side_column_name(prefix: str, name: str) -> str:
    return f"{prefix}_{name.removeprefix('record_')}"


def _alias_side_columns(prefix: str, names: Sequence[str]) -> list[Column]:
    return [col(name).alias(_side_column_name(prefix, name)) for name in names]
