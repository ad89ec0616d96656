"""Ordered per-key window functions that distribute hot keys across tasks.

Spark evaluates each window partition in one task, and adaptive query execution cannot split it. A
``Timeline`` range-partitions each hot key into consecutive slices, evaluates the window within each
slice, and merges in one partial aggregate from each of the key's other slices. The result matches
that of a regular window. Other keys are not split and incur no extra cost.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    collect_list,
    count_if,
    from_json,
    get,
    greatest,
    lag,
    last,
    lead,
    least,
    lit,
    max_by,
    min_by,
    sequence,
    size,
    sort_array,
    struct,
    to_json,
    transform,
    when,
)

from keyweave.functions.times import floor_div
from keyweave.operators.skew import (
    HotKeys,
    broadcast_if_small,
    find_hot_keys,
    compute_split_count,
)
from keyweave.session import get_slice_rows

Order = Sequence[Column | str]

_SLICE = "_slice"
_UNSLICED = -1
_SAMPLES_PER_BOUNDARY = 32
# Boundaries need microsecond precision, or they could not split rows that share a timestamp.
_LOSSLESS_JSON_OPTIONS = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}


@dataclass(frozen=True)
class WindowAggregate:
    """A window function that can be evaluated per slice and then merged."""

    within: Callable[[WindowSpec], Column]
    """Evaluate the window function within one slice."""
    summarize: Callable[[Column], Column]
    """Compute a slice's partial aggregate, given each row's sort key."""
    across: Callable[[Column, WindowSpec], Column]
    """Compute the carry from other slices, as a window function over the partial aggregates."""
    combine: Callable[[Column, Column], Column]
    """Merge the ``within`` and ``across`` results. The latter is null if there is no carry."""


def running_sum(value: Column) -> WindowAggregate:
    """Return the sum of a non-null column up to and including each row."""
    return WindowAggregate(
        within=lambda window: F.sum(value).over(_cumulative_frame(window)),
        summarize=lambda sort_key: F.sum(value),
        across=lambda partial, window: F.sum(partial).over(_preceding_frame(window)),
        combine=lambda within, across: within + coalesce(across, lit(0)),
    )


def running_count(condition: Column | None = None) -> WindowAggregate:
    """Count all rows, or those matching ``condition``, up to and including each row."""
    return running_sum(lit(1) if condition is None else condition.cast("int"))


def total_count(condition: Column) -> WindowAggregate:
    """Count the rows matching ``condition`` over the key's entire window partition."""
    return WindowAggregate(
        within=lambda window: count_if(condition).over(_unbounded_frame(window)),
        summarize=lambda sort_key: count_if(condition),
        across=lambda partial, window: F.sum(partial).over(_unbounded_frame(window)),
        combine=lambda within, across: coalesce(across, within),
    )


def running_max(value: Column) -> WindowAggregate:
    """Return the maximum value up to and including each row."""
    return WindowAggregate(
        within=lambda window: F.max(value).over(_cumulative_frame(window)),
        summarize=lambda sort_key: F.max(value),
        across=lambda partial, window: F.max(partial).over(_preceding_frame(window)),
        combine=greatest,
    )


def running_min(value: Column) -> WindowAggregate:
    """Return the minimum value up to and including each row."""
    return WindowAggregate(
        within=lambda window: F.min(value).over(_cumulative_frame(window)),
        summarize=lambda sort_key: F.min(value),
        across=lambda partial, window: F.min(partial).over(_preceding_frame(window)),
        combine=least,
    )


def last_non_null(value: Column) -> WindowAggregate:
    """Return the latest non-null value up to and including each row (forward fill)."""
    return WindowAggregate(
        within=lambda window: last(value, ignorenulls=True).over(
            _cumulative_frame(window)
        ),
        summarize=lambda sort_key: max_by(value, when(value.isNotNull(), sort_key)),
        across=lambda partial, window: last(partial, ignorenulls=True).over(
            _preceding_frame(window)
        ),
        combine=coalesce,
    )


def previous(value: Column) -> WindowAggregate:
    """Return the previous row's value of a non-null column, or null for the key's first row."""
    return WindowAggregate(
        within=lambda window: lag(value).over(window),
        summarize=lambda sort_key: max_by(value, sort_key),
        across=lambda partial, window: lag(partial).over(window),
        combine=coalesce,
    )


def following(value: Column) -> WindowAggregate:
    """Return the next row's value of a non-null column, or null for the key's last row."""
    return WindowAggregate(
        within=lambda window: lead(value).over(window),
        summarize=lambda sort_key: min_by(value, sort_key),
        across=lambda partial, window: lead(partial).over(window),
        combine=coalesce,
    )


@dataclass(frozen=True)
class Timeline:
    """A window specification with non-null partition keys, an ordering and slicing for large keys.

    Slice assignment depends only on row values. A timeline planned on one DataFrame is therefore
    valid for any other with the same columns, and a retried task sees the same slice.
    """

    keys: Sequence[str]
    order: Order
    is_sliced: Column | None = None
    """Predicate for the keys to slice, or None if no keys are sliced."""
    slice_no: Column | None = None
    """Slice number for the rows of sliced keys, non-decreasing along ``order``."""

    @classmethod
    def per_key(cls, rows: DataFrame, keys: Sequence[str], order: Order) -> Timeline:
        """Detect the hot keys in ``rows`` and slice them."""
        return cls.splitting(find_hot_keys(rows, keys), rows, order)

    @classmethod
    def splitting(
        cls, hot_keys: HotKeys, rows: DataFrame, order: Order, fraction: float = 1
    ) -> Timeline:
        """Slice ``hot_keys`` at quantiles of ``order``. ``rows`` may be sampled at ``fraction``."""
        if not hot_keys:
            return cls(hot_keys.keys, order)
        slice_no = _assign_quantile_bucket(
            rows.filter(hot_keys.is_hot),
            order,
            hot_keys.estimated_rows * fraction,
            hot_keys.ways,
        )
        return cls(hot_keys.keys, order, hot_keys.is_hot, slice_no)

    @classmethod
    def few_keys(cls, rows: DataFrame, keys: Sequence[str], order: Order) -> Timeline:
        """Slice every key at quantiles of ``order``. With no keys, the window is global."""
        row_count = rows.count()
        slice_rows = get_slice_rows(rows.sparkSession)
        if keys and row_count <= slice_rows:
            return cls(keys, order)
        slice_no = _assign_quantile_bucket(
            rows, order, row_count, compute_split_count(row_count, slice_rows)
        )
        return cls(keys, order, lit(True), slice_no)

    @classmethod
    def in_blocks(
        cls, spark: SparkSession, keys: Sequence[str], counter: Column
    ) -> Timeline:
        """Slice every key into equal ranges of a counter such as a log offset, without sampling."""
        return cls(
            keys, [counter], lit(True), floor_div(counter, get_slice_rows(spark))
        )

    def scan(
        self, rows: DataFrame, reused: bool = False, **columns: WindowAggregate
    ) -> DataFrame:
        """Add the named window aggregates to ``rows``.

        Set ``reused`` to compute the partial aggregates eagerly rather than on each use.
        """
        if self.is_sliced is None:
            key_window = Window.partitionBy(*self.keys).orderBy(*self.order)
            return rows.withColumns(
                {name: agg.within(key_window) for name, agg in columns.items()}
            )

        slice_window = Window.partitionBy(*self.keys, _SLICE).orderBy(*self.order)
        merged_cols = (
            agg.combine(col(name), col(_carry_column_name(name))).alias(name)
            for name, agg in columns.items()
        )
        carry = self._carry(rows, columns)
        # Repartition before applying any function so scans of the same rows can reuse the shuffle.
        return (
            self._with_slice(rows)
            .repartition(*self.keys, _SLICE)
            .withColumns(
                {name: agg.within(slice_window) for name, agg in columns.items()}
            )
            .join(
                broadcast_if_small(carry) if reused else carry,
                [*self.keys, _SLICE],
                "left",
            )
            .select(*rows.columns, *merged_cols)
        )

    def _with_slice(self, rows: DataFrame) -> DataFrame:
        slice_no = coalesce(when(self.is_sliced, self.slice_no), lit(_UNSLICED))
        return rows.withColumn(_SLICE, slice_no)

    def _carry(self, rows: DataFrame, columns: dict[str, WindowAggregate]) -> DataFrame:
        """Return one row per slice with the values carried over from the key's other slices."""
        sort_key = _build_sort_key(self.order)
        cross_slice_window = Window.partitionBy(*self.keys).orderBy(_SLICE)
        carry_cols = (
            agg.across(col(name), cross_slice_window).alias(_carry_column_name(name))
            for name, agg in columns.items()
        )
        return (
            self._with_slice(rows.filter(self.is_sliced))
            .groupBy(*self.keys, _SLICE)
            .agg(
                *(agg.summarize(sort_key).alias(name) for name, agg in columns.items())
            )
            .select(*self.keys, _SLICE, *carry_cols)
        )


def _build_sort_key(order: Order) -> Column:
    """Combine the ``order`` columns into a single sort key with the same ordering."""
    columns = [col(column) if isinstance(column, str) else column for column in order]
    if len(columns) == 1:
        return columns[0]
    return struct(*(column.alias(f"by{index}") for index, column in enumerate(columns)))


def _assign_quantile_bucket(
    rows: DataFrame, order: Order, row_count: float, num_buckets: int
) -> Column:
    """Assign each row to one of ``num_buckets`` roughly equal-sized ranges of ``order``.

    Boundaries come from a sample of about ``_SAMPLES_PER_BOUNDARY`` rows per bucket, regardless of
    input size. They are embedded as a literal, and each row's bucket is found by binary search.
    """
    sort_key = _build_sort_key(order)
    fraction = min(1.0, _SAMPLES_PER_BOUNDARY * num_buckets / max(1, row_count))
    sample = rows.select(sort_key.alias("position")).sample(fraction, seed=0)
    ranked = sample.agg(sort_array(collect_list("position")).alias("ranked"))
    quantiles = transform(
        sequence(lit(1), lit(num_buckets - 1)),
        lambda index: get(
            "ranked", (size("ranked") * (index / num_buckets)).cast("int")
        ),
    )
    bounds_json = ranked.select(to_json(quantiles, _LOSSLESS_JSON_OPTIONS)).first()[0]
    bounds = from_json(
        lit(bounds_json), ranked.schema["ranked"].dataType, _LOSSLESS_JSON_OPTIONS
    )

    def bisect_right(value: Column) -> Column:
        def advance(index: Column, step: Column) -> Column:
            return when(get(bounds, index + step - 1) <= value, index + step).otherwise(
                index
            )

        step_sizes = [
            num_buckets >> level for level in range(1, num_buckets.bit_length())
        ]
        return aggregate(lit(step_sizes), lit(0), advance)

    # Wrap the sort key in a one-element array so it is evaluated once, not at every search step.
    return transform(array(sort_key), bisect_right)[0]


def _carry_column_name(name: str) -> str:
    return f"_carried_{name}"


def _cumulative_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _preceding_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _unbounded_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
