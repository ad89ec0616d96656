"""Hierarchy traversal over self-referencing foreign keys.

Traversal uses pointer doubling: each iteration doubles the distance from a node to its known
ancestor, so depth ``d`` takes about ``log2(d)`` iterations and tables have at most one row per id.
"""

from functools import reduce

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    explode,
    lit,
    struct,
    when,
)

from keyweave.files import materialize
from keyweave.functions.keys import child_id
from keyweave.operators.skew import HotKeys, find_hot_keys, join_many_to_one
from keyweave.operators.upserts import latest_by_key
from keyweave.session import get_slice_rows


def get_latest_links(children: DataFrame) -> DataFrame:
    """Return the latest ``parent_id`` and value for each ``child_id`` in a child log."""
    link_updates = children.select(
        child_id("record_key").alias("child_id"),
        col("fk").alias("parent_id"),
        "record_value",
        "seq",
    )
    return latest_by_key(link_updates, ["child_id"], ["seq"]).drop("seq")


def find_chain_roots(links: DataFrame) -> DataFrame:
    """Return each node's root and depth. Both are null if its chain ends in a cycle."""
    is_rooted = col("rooted")
    return _get_final_jumps(
        _build_jump_tables(links.select("child_id", "parent_id"))
    ).select(
        "child_id",
        "parent_id",
        when(is_rooted, col("ancestor_id")).alias("root_id"),
        when(is_rooted, col("steps")).alias("depth"),
    )


def aggregate_descendants(links: DataFrame) -> DataFrame:
    """Compute the count, total value and max depth of each node's descendants, excluding cycles.

    Every distance is a sum of distinct powers of two, so rolling subtotals up by 1, 2, 4, ...
    levels counts every node exactly once for each of its ancestors.
    """
    *jump_tables, last_table = _build_jump_tables(links)
    cyclic_ids = _filter_unrooted(last_table).select("child_id")
    totals = (
        (jump_tables or [last_table])[0]
        .join(cyclic_ids, "child_id", "left_anti")
        .groupBy(col("parent_id").alias("ancestor_id"))
        .agg(
            count("*").alias("descendant_count"),
            F.sum("record_value").alias("value_total"),
            lit(1).cast("bigint").alias("height"),
        )
    )
    return reduce(_add_to_ancestors, map(_filter_unrooted, jump_tables), totals)


def _build_jump_tables(links: DataFrame) -> list[DataFrame]:
    """Materialize one jump table per iteration, covering the nodes still unrooted at its start.

    In table ``k``, a node is either ``rooted`` or points to the ancestor exactly ``2**k`` levels
    up. Depths are contiguous, so once an iteration roots no nodes, all the rest lead into cycles.
    """
    initial_columns = {"ancestor_id": col("parent_id"), "steps": lit(1).cast("bigint")}
    jumps = links.withColumns(initial_columns).withColumn("rooted", lit(False))
    jump_tables, unrooted_count = [], None
    while True:
        observation = Observation()
        observed = jumps.observe(
            observation, count_if(~col("rooted")).alias("climbing")
        )
        jump_tables.append(materialize(observed, "ancestors"))
        previous_count = unrooted_count
        unrooted_count = observation.get["climbing"]
        if unrooted_count in (0, previous_count):
            return jump_tables
        jumps = _double_jumps(
            jump_tables,
            may_be_skewed=unrooted_count > get_slice_rows(links.sparkSession),
        )


def _double_jumps(jump_tables: list[DataFrame], may_be_skewed: bool) -> DataFrame:
    unrooted = _filter_unrooted(jump_tables[-1])
    ancestor_jumps = _get_final_jumps(jump_tables).select(
        col("child_id").alias("ancestor_id"),
        struct("ancestor_id", "steps", "rooted").alias("onward"),
    )
    hot_keys = (
        find_hot_keys(unrooted, ["ancestor_id"])
        if may_be_skewed
        else HotKeys(("ancestor_id",))
    )
    updated_columns = {
        "ancestor_id": coalesce("onward.ancestor_id", "ancestor_id"),
        "steps": col("steps") + coalesce("onward.steps", lit(0)),
        "rooted": coalesce("onward.rooted", lit(True)),
    }
    joined = join_many_to_one(
        unrooted, ancestor_jumps, hot_keys, spread_by="child_id", how="left"
    )
    return joined.withColumns(updated_columns).select(unrooted.columns)


def _filter_unrooted(jumps: DataFrame) -> DataFrame:
    return jumps.filter(~col("rooted"))


def _get_final_jumps(jump_tables: list[DataFrame]) -> DataFrame:
    """Return one row per node, from the last jump table that contains it."""
    rooted_earlier = (jumps.filter("rooted") for jumps in jump_tables[:-1])
    return reduce(DataFrame.unionByName, rooted_earlier, jump_tables[-1])


def _add_to_ancestors(totals: DataFrame, jumps: DataFrame) -> DataFrame:
    ancestor_jumps = jumps.select(
        col("child_id").alias("ancestor_id"),
        struct("ancestor_id", "steps").alias("above"),
    )
    self_jump = struct("ancestor_id", lit(0).cast("bigint").alias("steps"))
    return (
        totals.join(ancestor_jumps, "ancestor_id", "left")
        .withColumn("target", explode(array(self_jump, "above")))
        .filter(col("target").isNotNull())
        .groupBy(col("target.ancestor_id").alias("ancestor_id"))
        .agg(
            F.sum("descendant_count").alias("descendant_count"),
            F.sum("value_total").alias("value_total"),
            F.max(col("height") + col("target.steps")).alias("height"),
        )
    )
