"""Join input: both sides combined into one *log*, keyed by foreign key.

Children are on the left and have keys of the form ``ID:FK``. Parents are on the right, and their
whole key is the foreign key. A log has the non-null columns ``side``, ``record_key``, ``fk`` and
``record_value``, plus its ordering columns.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, when, xxhash64

from keyweave.functions.keys import has_foreign_key, extract_foreign_key
from keyweave.operators.ordering import with_effective_ts
from keyweave.operators.records import (
    Topics,
    decode_records,
    in_topics,
    normalize_topics,
)
from keyweave.operators.rules import enforce_rules
from keyweave.operators.skew import (
    HotKeys,
    find_hot_keys_in_sample,
    get_sample_fraction,
)
from keyweave.operators.timeline import Order, Timeline
from keyweave.operators.upserts import latest_by_key

LEFT = "L"
RIGHT = "R"
ENTRY_KEY = ("side", "fk", "record_key")
SEQ_ORDER = ("seq",)


def is_left() -> Column:
    """Return a predicate for child rows."""
    return col("side") == LEFT


def is_right() -> Column:
    """Return a predicate for parent rows."""
    return col("side") == RIGHT


def validate_updates(
    updates: DataFrame, strict: bool = False, needs_fk: bool = False
) -> DataFrame:
    """Return the typed updates that have a key, a value and, if ``needs_fk``, a foreign key."""
    key = col("record_key")
    rules = {
        "null_key": key.isNotNull(),
        "no_fk": has_foreign_key(key) if needs_fk else lit(True),
        "null_value": col("record_value").isNotNull(),
    }
    return enforce_rules(updates, rules, updates.columns, strict)


def build_left_log(updates: DataFrame, strict: bool = False) -> DataFrame:
    """Build a log from child updates. Invalid rows are dropped, or fail the job if ``strict``."""
    valid = validate_updates(updates, strict, needs_fk=True)
    return valid.withColumns(
        {"side": lit(LEFT), "fk": extract_foreign_key(col("record_key"))}
    )


def build_right_log(updates: DataFrame, strict: bool = False) -> DataFrame:
    """Build a log from parent updates. Invalid rows are dropped, or fail the job if ``strict``."""
    valid = validate_updates(updates, strict)
    return valid.withColumns({"side": lit(RIGHT), "fk": col("record_key")})


def build_update_log(
    left: DataFrame, right: DataFrame, strict: bool = False
) -> DataFrame:
    """Union child and parent updates into one log. Supports batch and streaming DataFrames."""
    return build_left_log(left, strict).unionByName(build_right_log(right, strict))


def build_log_from_decoded(records: DataFrame, left: Topics) -> DataFrame:
    """Build a log from valid, decoded records: children from ``left`` topics, parents otherwise."""
    is_child = in_topics(*normalize_topics(left))
    key = col("record_key")
    return records.withColumns(
        {
            "side": when(is_child, LEFT).otherwise(RIGHT),
            "fk": when(is_child, extract_foreign_key(key)).otherwise(key),
        }
    )


def build_log_from_records(records: DataFrame, left: Topics) -> DataFrame:
    """Decode stored child and parent records into a log that can be sorted in arrival order."""
    return build_log_from_decoded(
        decode_records(with_effective_ts(records), normalize_topics(left)), left
    )


def combine_join_topics(left: Topics, right: Topics) -> list[str]:
    """Return the child and parent topics as one list. No topic may be on both sides."""
    child_topics = normalize_topics(left)
    parent_topics = normalize_topics(right)
    if not child_topics or not parent_topics or set(child_topics) & set(parent_topics):
        raise ValueError(
            "children and parents must come from different topics, at least one each"
        )
    return child_topics + parent_topics


def get_latest_entries(
    log: DataFrame, order: Sequence[str] = SEQ_ORDER, **aggregates: Column
) -> DataFrame:
    """Return the latest row per side and key, plus named ``aggregates`` over the key's rows."""
    return latest_by_key(log, ENTRY_KEY, order, **aggregates)


def order_parents_first(order: Sequence[str] = SEQ_ORDER) -> Order:
    """Extend ``order`` with a tiebreaker that sorts parents before children."""
    # Nulls sort first. Hashing the child key lets many tied children be split across slices.
    return [*order, when(is_left(), xxhash64("record_key"))]


class LogTimelines:
    """Per-parent and per-child timelines for ordered scans of a log, given its hot foreign keys.

    Both are planned from a row sample. If provided, ``sample`` must use ``get_sample_fraction``.
    """

    def __init__(
        self,
        log: DataFrame,
        order: Order,
        hot_keys: HotKeys,
        sample: DataFrame | None = None,
    ):
        fraction = get_sample_fraction(log.sparkSession)
        child_key = ("fk", "record_key")
        sample = log.sample(fraction, seed=0) if sample is None else sample
        # Without hot keys, all scans of the log can share one shuffle.
        self.rows = log if hot_keys else log.repartition("fk")
        self.per_parent = Timeline.splitting(hot_keys, sample, order, fraction)
        # A child can only be hot if its parent is.
        hot_children = (
            find_hot_keys_in_sample(sample.filter(is_left()), child_key)
            if hot_keys
            else HotKeys(child_key)
        )
        self.per_child = Timeline.splitting(hot_children, sample, order, fraction)
