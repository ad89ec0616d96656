"""Lookup jobs: point and batch lookups against a join's materialized view and state."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from keyweave.functions.keys import extract_foreign_key
from keyweave.functions.results import render_result
from keyweave.operators.logs import ENTRY_KEY, LEFT, RIGHT
from keyweave.operators.lookups import get_requested_entry_keys, lookup_in_view
from keyweave.operators.skew import find_hot_keys, join_many_to_one
from keyweave.session import cached, run_concurrently
from keyweave.sources.outputs import RunTable
from keyweave.streaming.join_state import JoinState, get_view_table
from keyweave.streaming.runner import JobFolder


def lookup_key(spark: SparkSession, folder: JobFolder, key: str) -> str | None:
    """Return a key's result string as of the last completed batch, or None if not found."""
    candidates = (
        get_view_table(spark, folder).required().read(wanted=_single_key_df(spark, key))
    )
    rows = candidates.filter(col("record_key") == key).select(render_result()).collect()
    return rows[0][0] if rows else None


def lookup_entry(
    spark: SparkSession, folder: JobFolder, side: str, key: str
) -> int | None:
    """Return the state value for a child or parent key, matched or not, or None if not found."""
    if side not in (LEFT, RIGHT):
        raise ValueError(f"side must be {LEFT!r} or {RIGHT!r}, not {side!r}")
    fk = extract_foreign_key(col("record_key")) if side == LEFT else col("record_key")
    key_df = _single_key_df(spark, key).select(lit(side).alias("side"), fk.alias("fk"))
    candidates = JoinState(spark, folder).table.required().read(wanted=key_df)
    rows = candidates.filter(col("record_key") == key).collect()
    return rows[0].record_value if rows else None


def lookup_entries(requests: DataFrame, folder: JobFolder) -> DataFrame:
    """Look up each request's child and parent entries in the join state, omitting missing ones.

    Returns ``seq``, ``side``, ``state_key`` and ``record_value``, as of the last completed batch.
    """
    requested_keys = get_requested_entry_keys(requests)
    state = JoinState(requests.sparkSession, folder).table.required()
    entries = state.read(wanted=requested_keys.select(*ENTRY_KEY))
    matches = join_many_to_one(
        requested_keys,
        entries,
        find_hot_keys(requested_keys, ENTRY_KEY),
        spread_by="seq",
    )
    return matches.select(
        "seq", "side", col("record_key").alias("state_key"), "record_value"
    )


def run_batch_lookup(
    requests: DataFrame, folder: JobFolder, output_dir: str
) -> DataFrame:
    """Write lookup hits to ``output_dir/answered`` and misses to ``output_dir/unanswered``.

    Returns the hits. ``requests`` must have ``seq`` and ``record_key`` columns.
    """
    spark = requests.sparkSession
    request_schema = "seq bigint, record_key string"
    hits_table = RunTable(
        spark, f"{output_dir}/answered", f"{request_schema}, result string"
    )
    misses_table = RunTable(spark, f"{output_dir}/unanswered", request_schema)

    view = (
        get_view_table(spark, folder)
        .required()
        .read(wanted=requests.select("record_key"))
    )
    results = lookup_in_view(view, requests.select("seq", "record_key"))
    is_hit = col("result").isNotNull()
    with cached(
        results.select("seq", "record_key", render_result().alias("result"))
    ) as df:
        run_concurrently(
            spark,
            lambda: hits_table.replace(df.filter(is_hit)),
            lambda: misses_table.replace(df.filter(~is_hit)),
        )
    return hits_table.read()


def _single_key_df(spark: SparkSession, key: str) -> DataFrame:
    return spark.range(1, numPartitions=1).select(lit(key).alias("record_key"))
