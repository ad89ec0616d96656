"""Audit queries for the unit-to-depot join: state size, unmatched records, latency and load."""

from pyspark.sql import DataFrame, SparkSession

from keyweave.operators import join_audits
from keyweave.operators.chains import (
    find_chain_roots,
    aggregate_descendants,
    get_latest_links,
)
from keyweave.plans.fleet import HISTORY_END, Fleet

EXPIRY_DAYS = (1, 7, 14)


def unmatched_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return units with no matching depot and depots with no units."""
    return join_audits.find_unmatched_entries(Fleet(spark, data_dir).log())


def moved_children(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stale keys that still reference a unit's former depot."""
    return join_audits.find_stale_children(Fleet(spark, data_dir).log())


def join_state_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the join's state size and its input and output record counts per depot."""
    return join_audits.compute_load_per_parent(Fleet(spark, data_dir).log())


def first_join_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each unit's latency to its first depot match and its count of values never emitted."""
    return join_audits.compute_join_latency(Fleet(spark, data_dir).log())


def state_growth_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of new keys and the cumulative join state size per day and side."""
    return join_audits.daily_state_growth(Fleet(spark, data_dir).log())


def state_expiry_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the state freed and the output lost with a 1-, 7- or 14-day TTL on idle units."""
    return join_audits.expiry_impact(
        Fleet(spark, data_dir).log(), EXPIRY_DAYS, now=HISTORY_END
    )


def fk_chain_roots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ID's root in the depot hierarchy, or null if its chain contains a cycle."""
    return find_chain_roots(get_latest_links(Fleet(spark, data_dir).children()))


def fk_chain_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and total value of each depot's descendants at any depth."""
    return aggregate_descendants(get_latest_links(Fleet(spark, data_dir).children()))
