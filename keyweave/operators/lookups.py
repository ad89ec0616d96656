"""Lookups of the latest join result by child key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, explode, lit, when

from keyweave.functions.keys import foreign_key
from keyweave.operators.logs import LEFT, RIGHT, SEQ_ORDER, is_left, is_right
from keyweave.operators.skew import find_hot_keys, join_many_to_one
from keyweave.operators.timeline import Timeline, last_non_null

REQUEST = "Q"

FOUND = "found"
WAITING = "waiting"
UNKNOWN = "unknown"


def lookup_in_view(view: DataFrame, requests: DataFrame) -> DataFrame:
    """Left join requests to the view on ``record_key``."""
    hot_keys = find_hot_keys(requests, ["record_key"])
    return join_many_to_one(requests, view, hot_keys, spread_by="seq", how="left")


def get_requested_entry_keys(requests: DataFrame) -> DataFrame:
    """Return each request's ``seq`` with the ``side``, ``fk`` and key of the entries it references.

    A key with a foreign key references a child and its parent. Any other key references a parent.
    """
    key = col("record_key")
    fk = foreign_key(key)
    sides = when(fk.isNull(), lit([RIGHT])).otherwise(lit([LEFT, RIGHT]))
    entry_keys = requests.filter(key.isNotNull()).select(
        "seq", key, coalesce(fk, key).alias("fk"), explode(sides).alias("side")
    )
    return entry_keys.withColumn(
        "record_key", when(is_left(), key).otherwise(col("fk"))
    )


def union_requests(log: DataFrame, requests: DataFrame) -> DataFrame:
    """Union requests into a log as a third side. Supports batch and streaming DataFrames."""
    request_log = requests.withColumns(
        {
            "side": lit(REQUEST),
            "fk": foreign_key(col("record_key")),
            "record_value": lit(None).cast("int"),
        }
    )
    return log.unionByName(request_log.select(log.columns))


def resolve_lookups_as_of(
    log: DataFrame, order: Sequence[str] = SEQ_ORDER
) -> DataFrame:
    """Resolve each request in a log against the updates at or before its position in ``order``.

    ``status`` is ``unknown`` if the child has not been seen, ``waiting`` if its parent has not, and
    ``found`` otherwise. Only found requests have a ``left_value`` and a ``right_value``.
    """
    is_request = col("side") == REQUEST
    requests_last = [*order, is_request]
    value = col("record_value")

    children_and_requests = log.filter(~is_right())
    per_child = Timeline.per_key(
        children_and_requests, ["fk", "record_key"], requests_last
    )
    with_child = per_child.scan(
        children_and_requests, child=last_non_null(when(is_left(), value))
    )

    per_parent = Timeline.per_key(log.filter(~is_left()), ["fk"], requests_last)
    parents_and_requests = with_child.filter(is_request).unionByName(
        log.filter(is_right()), allowMissingColumns=True
    )
    enriched = per_parent.scan(
        parents_and_requests, parent=last_non_null(when(is_right(), value))
    )

    child, parent = col("child"), col("parent")
    status = (
        when(child.isNull(), UNKNOWN).when(parent.isNull(), WAITING).otherwise(FOUND)
    )
    return enriched.filter(is_request).select(
        *order,
        "record_key",
        "fk",
        status.alias("status"),
        when(status == FOUND, child).alias("left_value"),
        when(status == FOUND, parent).alias("right_value"),
    )
