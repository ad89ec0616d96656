"""Catalog of the named queries available from the command line."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from keyweave.plans import (
    failover,
    jobs,
    join_audits,
    joins,
    offsets,
    sizing,
    streams,
    sums,
    topics,
)

Query = Callable[[SparkSession, str], DataFrame]


def discover_queries() -> dict[str, Query]:
    """Return all public functions defined in the query modules, keyed by name."""
    return {
        name: function
        for module in (
            jobs,
            topics,
            joins,
            sums,
            join_audits,
            offsets,
            failover,
            streams,
            sizing,
        )
        for name, function in vars(module).items()
        if inspect.getmodule(function) is module and not name.startswith("_")
    }
