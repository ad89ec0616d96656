"""Maintain state across micro-batches.

A stateful function grouped by key would send all records of a hot key, and all children of a hot
parent, to a single Python task. State is stored in a table instead. The state rows that a
micro-batch needs are prepended to it, then processed by the batch operators, which split hot keys.
"""

from collections.abc import Iterator
from contextlib import contextmanager, nullcontext

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from keyweave.session import cached
from keyweave.sources.keyed_table import KeyedTable

IS_NEW = "is_new"


def union_state_and_batch(state_df: DataFrame, batch: DataFrame) -> DataFrame:
    """Union state rows with a micro-batch. Ordering by ``is_new`` puts the state rows first."""
    return batch.withColumn(IS_NEW, lit(True)).unionByName(
        state_df.withColumn(IS_NEW, lit(False)), allowMissingColumns=True
    )


@contextmanager
def with_state(
    batch: DataFrame, batch_id: int, table: KeyedTable, wanted: DataFrame
) -> Iterator[DataFrame]:
    """Yield a cached micro-batch unioned with the ``wanted`` state rows, scanning state once."""
    state_df = table.read(before=batch_id, wanted=wanted, ranked=True)
    with (
        nullcontext(state_df) if table.last_version() is None else cached(state_df)
    ) as state_df:
        yield union_state_and_batch(state_df, batch)
