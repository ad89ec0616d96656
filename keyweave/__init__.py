"""Joins, sums, views and failover for keyed change streams, on Apache Spark."""

__version__ = "0.1.0"
