"""The common interface for topic stores, backed by either a folder or a broker cluster."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime
from functools import reduce
from itertools import groupby
from typing import Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, when, xxhash64

from keyweave.files import empty_dataframe
from keyweave.functions.wire import encode_text
from keyweave.operators.offsets import EARLIEST, LATEST
from keyweave.operators.records import PARTITION, in_topics


@dataclass(frozen=True)
class StartPolicy:
    """Where a job that has no checkpoint of its own begins to read."""

    reset: str = EARLIEST
    """``earliest`` or ``latest``, for partitions without a committed offset."""
    committed: DataFrame | None = None
    """The group's ``committed_offset`` per ``topic`` and ``partition_id``."""
    at: datetime | None = None
    """The time at which ``latest`` end offsets are resolved. Defaults to now."""

    def __post_init__(self) -> None:
        if self.reset not in (EARLIEST, LATEST):
            raise ValueError(
                f"reset must be {EARLIEST!r} or {LATEST!r}, not {self.reset!r}"
            )

    def committed_starts(self, spark: SparkSession, topics: Sequence[str]) -> DataFrame:
        """Return the ``start_offset`` of each partition of ``topics`` with a committed offset."""
        if self.committed is None:
            return empty_dataframe(
                spark, "topic string, partition_id bigint, start_offset bigint"
            )
        start_offset = col("committed_offset").alias("start_offset")
        return self.committed.filter(in_topics(*topics)).select(
            *PARTITION, start_offset
        )


@dataclass(frozen=True)
class Messages:
    """Rows with a ``record_key`` and a ``record_ts``, to be published in ``order``.

    The ``headers`` columns are attached to each record so that consumers can detect redeliveries.
    The value is a column expression so that a store can serialize it after sorting the rows.
    """

    rows: DataFrame
    value_bytes: Column
    order: Sequence[str]
    headers: Sequence[str]

    @property
    def key_bytes(self) -> Column:
        """The key in the wire format."""
        return encode_text(col("record_key"))

    @property
    def routing_hash(self) -> Column:
        """The partitioning hash, which co-locates equal keys and distributes null keys."""
        key = col("record_key")
        return when(key.isNull(), xxhash64(*self.order)).otherwise(xxhash64(key))


class TopicStore(Protocol):
    """A set of topics that can be read as a stream of records and appended to."""

    spark: SparkSession
    cheap_to_reread: bool
    """Whether rescanning a micro-batch is cheaper than materializing it."""
    delivers_in_order: bool
    """Whether each micro-batch is guaranteed to have higher offsets than earlier batches."""

    def list_partitions(self, topics: Sequence[str]) -> DataFrame:
        """Return the ``topic`` and ``partition_id`` of every partition of ``topics``."""

    def start_offsets(self, topics: Sequence[str], start: StartPolicy) -> DataFrame:
        """Return ``start_offset`` for partitions where ``stream`` may deliver earlier records."""

    def stream(self, topics: Sequence[str], start: StartPolicy) -> DataFrame:
        """Stream the records of ``topics``, beginning at or before ``start``."""

    def append(self, topic: str, messages: Messages) -> None:
        """Publish the messages at least once, preserving per-key order."""


@dataclass(frozen=True)
class Topic:
    """A single topic in a store."""

    store: TopicStore
    name: str

    def append(self, messages: Messages) -> None:
        """Publish the messages."""
        self.store.append(self.name, messages)


@dataclass(frozen=True)
class RoutedTopics:
    """Routes topics to stores by longest prefix match, falling back to ``default``."""

    default: TopicStore
    by_prefix: Mapping[str, TopicStore]

    @property
    def spark(self) -> SparkSession:
        """The Spark session shared by the stores."""
        return self.default.spark

    @property
    def cheap_to_reread(self) -> bool:
        """Whether every store is cheap to rescan."""
        return all(
            store.cheap_to_reread for store in (self.default, *self.by_prefix.values())
        )

    @property
    def delivers_in_order(self) -> bool:
        """Whether every store delivers micro-batches in offset order."""
        return all(
            store.delivers_in_order
            for store in (self.default, *self.by_prefix.values())
        )

    def list_partitions(self, topics: Sequence[str]) -> DataFrame:
        """Return the partitions of ``topics`` from their respective stores."""
        return self._from_each(
            topics, lambda store, names: store.list_partitions(names)
        )

    def start_offsets(self, topics: Sequence[str], start: StartPolicy) -> DataFrame:
        """Return the start offsets of ``topics`` from their respective stores."""
        return self._from_each(
            topics, lambda store, names: store.start_offsets(names, start)
        )

    def stream(self, topics: Sequence[str], start: StartPolicy) -> DataFrame:
        """Union the records of ``topics`` from their respective stores into one stream."""
        return self._from_each(topics, lambda store, names: store.stream(names, start))

    def append(self, topic: str, messages: Messages) -> None:
        """Publish to the topic's store."""
        self.by_prefix.get(self._prefix(topic), self.default).append(topic, messages)

    def _prefix(self, topic: str) -> str:
        return max(filter(topic.startswith, self.by_prefix), key=len, default="")

    def _from_each(
        self, topics: Sequence[str], fetch: Callable[[TopicStore, list[str]], DataFrame]
    ) -> DataFrame:
        # Checkpoints identify sources by position, so source order must not depend on topic order.
        groups = groupby(sorted(topics, key=self._prefix), self._prefix)
        dfs = [
            fetch(self.by_prefix.get(prefix, self.default), list(names))
            for prefix, names in groups
        ]
        return reduce(DataFrame.unionByName, dfs)
