"""A materialized join view that is correct regardless of the order in which input is loaded."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, when
from pyspark.sql.streaming import StreamingQuery

from keyweave.operators.join import find_hot_parents, join_entries
from keyweave.operators.logs import ENTRY_KEY, SEQ_ORDER, get_latest_entries
from keyweave.session import cached, run_concurrently
from keyweave.sources.keyed_table import KeyedTable
from keyweave.streaming.backlog import start_ordered_batches
from keyweave.streaming.join_state import ENTRY_SCHEMA, get_join_partner_keys
from keyweave.streaming.runner import EVERY_MINUTE, JobFolder, Schedule


class MergedView:
    """A materialized join of left and right tables that keep the highest ``seq`` per key.

    Loads can be periodic batches or streaming micro-batches. Stale or duplicate records never
    overwrite stored ones, so the view always matches a full rebuild from all data loaded so far.
    """

    def __init__(self, spark: SparkSession, folder: JobFolder):
        entries_schema = f"{ENTRY_SCHEMA}, seq bigint, first_load int, last_load int"
        view_schema = (
            "record_key string, fk string, left_seq bigint, left_value int, right_seq bigint,"
            " right_value int, inserted_load int, updated_load int"
        )
        self._entries = KeyedTable(
            spark,
            folder.state("entries"),
            entries_schema,
            ENTRY_KEY,
            ["side"],
            bucket_by="fk",
        )
        self._view = KeyedTable(
            spark,
            folder.result("view"),
            view_schema,
            ["record_key", "fk"],
            bucket_by="record_key",
        )

    def read(self) -> DataFrame:
        """Return the current view.

        ``inserted_load`` is the load that created a row; ``updated_load`` is the load that
        supplied its latest record.
        """
        return self._view.read()

    def merge(self, log: DataFrame, load_id: int) -> None:
        """Merge a log as load ``load_id``. IDs must increase; repeating one is a no-op."""
        with cached(self._affected_entries(log, load_id)) as entries:
            run_concurrently(
                log.sparkSession,
                lambda: self._entries.upsert(
                    entries.filter(col("last_load") == load_id), load_id
                ),
                lambda: self._view.upsert(_get_changed_rows(entries, load_id), load_id),
            )

    def _affected_entries(self, log: DataFrame, load_id: int) -> DataFrame:
        """Return the post-load entries for the log's keys and their join partners."""
        existing = self._entries.read(before=load_id, wanted=log.select(*ENTRY_KEY))
        partners = self._entries.read(before=load_id, wanted=get_join_partner_keys(log))
        incoming = log.withColumns(
            {"first_load": lit(load_id), "last_load": lit(load_id)}
        )

        stored_seq = F.max(when(col("last_load") < load_id, col("seq")))
        return get_latest_entries(
            incoming.select(existing.columns).union(existing).union(partners),
            first_load=F.min("first_load"),
            last_load=when(stored_seq == F.max("seq"), F.min("last_load")).otherwise(
                load_id
            ),
        )


def start_merged_view(
    log: DataFrame, folder: JobFolder, schedule: Schedule = EVERY_MINUTE
) -> StreamingQuery:
    """Merge a streaming log into the ``MergedView`` in ``folder``, one load per batch."""
    view = MergedView(log.sparkSession, folder)
    return start_ordered_batches(log, SEQ_ORDER, folder, view.merge, schedule)


def _get_changed_rows(entries: DataFrame, load_id: int) -> DataFrame:
    load_columns = {
        "inserted_load": greatest("left_first_load", "right_first_load"),
        "updated_load": greatest("left_last_load", "right_last_load"),
    }
    joined = join_entries(entries, find_hot_parents(entries)).withColumns(load_columns)
    return joined.filter(col("updated_load") == load_id)
