"""Deduplication of a changelog to one row per key.

Both operators use aggregation, so each input task emits at most one row per key and hot keys need
no special handling.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, max_by, min_by, struct


def latest_by_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Return the latest row per key, plus any named ``aggregates`` over all of the key's rows.

    An aggregate with the same name as a column replaces that column. ``order`` must be unique
    within each key and, if it is a single column, non-null.
    """
    return _deduplicate_by_key(max_by, rows, keys, order, aggregates)


def first_by_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Return the first row per key. See ``latest_by_key`` for the arguments."""
    return _deduplicate_by_key(min_by, rows, keys, order, aggregates)


def _deduplicate_by_key(
    agg_func: Callable[[str, Column], Column],
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    aggregates: dict[str, Column],
) -> DataFrame:
    # Aggregate each column separately to keep buffers fixed-width and avoid sort-based aggregation.
    sort_key = col(order[0]) if len(order) == 1 else struct(*order)
    column_aggs = {
        name: agg_func(name, sort_key) for name in rows.columns if name not in keys
    }
    return (
        rows.groupBy(*keys)
        .agg(
            *(column.alias(name) for name, column in (column_aggs | aggregates).items())
        )
        .select(*dict.fromkeys([*rows.columns, *aggregates]))
    )
