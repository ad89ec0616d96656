"""Streaming join state: the latest value of every child and parent key."""

from collections.abc import Sequence
from contextlib import AbstractContextManager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit, struct, when

from keyweave.operators.join import ForeignKeyJoin, find_hot_parents, join_entries
from keyweave.operators.logs import (
    ENTRY_KEY,
    LEFT,
    RIGHT,
    SEQ_ORDER,
    get_latest_entries,
    is_left,
)
from keyweave.operators.ordering import ARRIVAL_ORDER
from keyweave.operators.skew import find_hot_keys, join_many_to_one
from keyweave.session import cached, run_concurrently
from keyweave.sources.keyed_table import SEED_VERSION, KeyedTable
from keyweave.sources.outputs import RunTable
from keyweave.sources.tables import RECORD_ID_SCHEMA
from keyweave.streaming.runner import JobFolder
from keyweave.streaming.state import IS_NEW, with_state

ENTRY_SCHEMA = "side string, record_key string, fk string, record_value int"
RESULT_SCHEMA = "record_key string, fk string, left_value int, right_value int"

# A raw record's arrival-order sort key. Seeded history from any cluster sorts before live records.
_ARRIVAL = f"struct<is_live boolean, effective_ts timestamp, {RECORD_ID_SCHEMA}>"


def get_view_table(spark: SparkSession, folder: JobFolder) -> KeyedTable:
    """Return the materialized view of the latest join result for each child key."""
    # For each child, the row joining its latest record to its parent's latest record ranks highest.
    rank_schema = f"left_arrival {_ARRIVAL}, right_arrival {_ARRIVAL}"
    path = folder.result("view")
    keys = ["record_key", "fk"]
    return KeyedTable(
        spark, path, RESULT_SCHEMA, keys, bucket_by="record_key", rank=rank_schema
    )


def get_join_partner_keys(log: DataFrame) -> DataFrame:
    """Return the ``side`` and ``fk`` of the entries that the rows in ``log`` join with."""
    return log.select(when(is_left(), RIGHT).otherwise(LEFT).alias("side"), "fk")


class JoinState:
    """The left and right join state of one job. Updates are applied in ``order`` within a batch.

    With ``ARRIVAL_ORDER``, each entry stores its sort key and the latest arrival wins, so the state
    and the view are independent of batch boundaries. Otherwise the later batch wins.
    """

    def __init__(
        self, spark: SparkSession, folder: JobFolder, order: Sequence[str] = SEQ_ORDER
    ):
        path = folder.state("join")
        rank_schema = f"arrival {_ARRIVAL}"
        self.table = KeyedTable(
            spark, path, ENTRY_SCHEMA, ENTRY_KEY, ["side"], "fk", rank_schema
        )
        self._spark = spark
        self._order = order

    def seed(self, history: DataFrame) -> None:
        """Initialize state with the latest value per key in ``history``, before the first run."""
        entries = get_latest_entries(history, self._order)
        self.table.upsert(self._ranked(entries, is_live=False), SEED_VERSION)

    def with_partners(
        self, log: DataFrame, batch_id: int
    ) -> AbstractContextManager[DataFrame]:
        """Union a batch with the previously stored parents and children that it joins with."""
        return with_state(
            self._ranked(log), batch_id, self.table, wanted=get_join_partner_keys(log)
        )

    def emissions(self, batch_with_state: DataFrame) -> DataFrame:
        """Return the changelog rows produced by the batch."""
        join = ForeignKeyJoin(batch_with_state.drop("arrival"), (IS_NEW, *self._order))
        return join.changelog().filter(IS_NEW).drop(IS_NEW)

    def save(self, log: DataFrame, batch_id: int) -> None:
        """Upsert the latest value of each key in the batch."""
        self.table.upsert(self._ranked(get_latest_entries(log, self._order)), batch_id)

    def save_with_view(
        self, batch_with_state: DataFrame, view: KeyedTable, batch_id: int
    ) -> None:
        """Upsert the latest entries by arrival order, and the affected rows of ``view``."""
        df = batch_with_state.select(*ENTRY_KEY, "record_value", "arrival", IS_NEW)
        with cached(get_latest_entries(df, ["arrival"])) as entries:
            run_concurrently(
                self._spark,
                lambda: self.table.upsert(entries.filter(IS_NEW), batch_id),
                lambda: view.upsert(
                    join_entries(entries, find_hot_parents(entries)), batch_id
                ),
            )

    def export(self, path: str) -> DataFrame:
        """Export a stopped job's state, partitioned by side, with each parent's entry count."""
        entries = self.table.required().read()
        counts = entries.groupBy("fk").agg(count("*").alias("fk_entries"))
        entries_with_counts = join_many_to_one(
            entries, counts, find_hot_keys(entries, ["fk"]), "record_key"
        )
        schema = f"{ENTRY_SCHEMA}, fk_entries bigint"
        return RunTable(self._spark, path, schema, partition_by="side").replace(
            entries_with_counts
        )

    def _ranked(self, log: DataFrame, is_live: bool = True) -> DataFrame:
        if self._order != ARRIVAL_ORDER:
            return log
        return log.withColumn(
            "arrival", struct(lit(is_live).alias("is_live"), *ARRIVAL_ORDER)
        )
