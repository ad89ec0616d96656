"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    greatest,
    least,
    posexplode,
    when,
)

from keyweave.llm.tables import ScratchSpace, salted_join


def connected_components(pairs: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Map each non-root ``doc_id`` to its ``component_id``, the smallest id in its component.

    ``pairs`` is an edge list with two id columns. The iteration count is logarithmic in component
    size, and no iteration collects a node's neighbours in a single task.
    """
    src, dst = pairs.columns
    edges = scratch.table(_normalize_edges(pairs, greatest(src, dst), least(src, dst)))
    while True:
        needs_large_star, needs_small_star = _check_star_violations(edges)
        if not (needs_large_star or needs_small_star):
            return edges.toDF("doc_id", "component_id")
        if needs_large_star:
            edges = scratch.table(_large_star(edges))
        if needs_small_star:
            edges = scratch.table(_small_star(edges))


def _normalize_edges(df: DataFrame, high, low) -> DataFrame:
    return df.select(high, low).toDF("high", "low").filter("high != low").distinct()


def _check_star_violations(edges: DataFrame) -> tuple[bool, bool]:
    """Return whether any node has (both lower and higher neighbours, multiple lower neighbours)."""
    endpoints = edges.select(posexplode(array("high", "low")).alias("end", "node"))
    degrees = endpoints.groupBy("node").agg(
        count_if(col("end") == 0).alias("lower"),
        count_if(col("end") == 1).alias("higher"),
    )
    violations = degrees.selectExpr(
        "any(lower > 0 AND higher > 0)", "any(lower > 1)"
    ).first()
    return bool(violations[0]), bool(violations[1])


def _min_neighbours(edges: DataFrame, key_col: str) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low")).toDF(key_col, "lowest")


def _large_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node's higher neighbours to the lowest id in its neighbourhood."""
    joined = salted_join(edges, _min_neighbours(edges, "low"), ["low"], "high", "left")
    return _normalize_edges(joined, "high", coalesce("lowest", "low"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its lower neighbours to its lowest neighbour."""
    joined = salted_join(edges, _min_neighbours(edges, "high"), ["high"], "low")
    new_high = when(col("low") == col("lowest"), col("high")).otherwise(col("low"))
    return _normalize_edges(joined, new_high, "lowest")
