"""Batch queries on running totals."""

from pyspark.sql import DataFrame, SparkSession

from keyweave.operators.sums import (
    overflow_audit,
    audit_resend_inflation,
    running_parent_totals,
    running_totals,
)
from keyweave.plans.fleet import Fleet


def running_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each meter's running total per increment, both wrapped to int32 and exact."""
    totals = running_totals(Fleet(spark, data_dir).increments())
    return totals.select("seq", "record_key", "record_value", "total", "true_total")


def sum_overflow_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each meter's final total, int32 overflow count and first overflow ``seq``."""
    return overflow_audit(Fleet(spark, data_dir).increments())


def sum_resend_inflation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return meters whose totals include duplicate increments resent by producers."""
    return audit_resend_inflation(Fleet(spark, data_dir).increments())


def parent_running_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the depot's unit count and sum of unit values after each unit update."""
    totals = running_parent_totals(Fleet(spark, data_dir).children())
    return totals.select("seq", "fk", "child_count", "left_total")
