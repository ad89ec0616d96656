"""Upserts into plain Parquet, for the materialized views and state of streaming jobs.

Tables are merge-on-read: each upsert writes the changed rows, and reads deduplicate them by key.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from keyweave.files import NewFolder, list_names, empty_dataframe, write_once
from keyweave.operators.upserts import latest_by_key
from keyweave.sources import buckets
from keyweave.sources.tables import column_names

# The version of seed rows, which are loaded before a stream's first micro-batch (batch 0).
SEED_VERSION = -1

_VERSION = "_version"
_FOLDER_NAME = re.compile(r"versions=(-?\d+)_to_(-?\d+)")
_FOLDERS_PER_MERGE = 8


class _VersionRange(NamedTuple):
    """The inclusive range of versions stored in one folder."""

    first: int
    last: int

    def covers(self, other: _VersionRange) -> bool:
        return self.first <= other.first and other.last <= self.last

    @property
    def width(self) -> int:
        return self.last - self.first + 1


class KeyedTable:
    """A table with one row per key, updated by versioned upserts from a single writer.

    Streams use the batch id as the version. A retried micro-batch then reads the snapshot from
    before that batch and writes nothing new, so each batch takes effect exactly once.

    Large tables are bucketed by the key column ``bucket_by``, so that reads can prune by key.
    ``rank`` is the schema of optional precedence columns: the highest-ranked row for a key wins,
    regardless of write order. Rows without these columns tie, so the latest version wins.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        partition_by: Sequence[str] = (),
        bucket_by: str | None = None,
        rank: str | None = None,
    ):
        self._spark = spark
        self._path = path
        self._columns = column_names(schema)
        self._rank = column_names(rank) if rank else []
        self._schema = ", ".join(filter(None, [schema, rank, f"{_VERSION} bigint"]))
        self._keys = keys
        self._partition_by = partition_by
        self._bucket_by = bucket_by
        self._written: dict[_VersionRange, NewFolder] = {}

    def read(
        self,
        before: int | None = None,
        wanted: DataFrame | None = None,
        ranked: bool = False,
    ) -> DataFrame:
        """Return the current snapshot, or the snapshot preceding version ``before``.

        ``wanted`` holds a subset of the key columns, including the partition and bucket columns.
        The result contains every matching row, but may also contain rows that do not match.
        Set ``ranked`` to include the rank columns.
        """
        rows = self._current(self._live_spans(before), wanted)
        return rows.select(*self._columns, *(self._rank if ranked else []))

    def last_version(self) -> int | None:
        """Return the latest version, or None if nothing has been written."""
        return max(
            (version_range.last for version_range in self._live_spans()), default=None
        )

    def required(self) -> KeyedTable:
        """Return this table, or raise if it is missing, so a mistyped path is not read as empty."""
        if self.last_version() is None:
            raise FileNotFoundError(f"nothing has been stored at {self._path}")
        return self

    def upsert(self, rows: DataFrame, version: int) -> None:
        """Write ``rows`` as ``version``, unless that version exists. Keys must be unique."""
        ranges = self._live_spans()
        if any(
            version_range.covers(_VersionRange(version, version))
            for version_range in ranges
        ):
            return
        if ranges and version < ranges[-1].last:
            raise ValueError(
                f"{self._path} is at version {ranges[-1].last}, beyond {version}"
            )
        # Exclude the new version from compaction: a retry needs the snapshot that precedes it.
        self._merge_small_folders(ranges)
        self._write(rows, _VersionRange(version, version))

    def _merge_small_folders(self, ranges: list[_VersionRange]) -> None:
        """Compact the latest folders once enough of them cover a similar number of versions.

        The folder count and write amplification both grow logarithmically with the number of
        versions. Superseded folders are retained until the next compaction, for in-flight readers.
        """
        if not _should_compact(ranges):
            return
        for stale_range in [
            written for written in self._written if written not in ranges
        ]:
            self._written.pop(stale_range).remove()
        while _should_compact(ranges):
            older = ranges[:-_FOLDERS_PER_MERGE]
            to_compact = ranges[-_FOLDERS_PER_MERGE:]
            compacted = _VersionRange(to_compact[0].first, to_compact[-1].last)
            self._write(self._current(to_compact), compacted)
            ranges = [*older, compacted]

    def _write(self, rows: DataFrame, version_range: _VersionRange) -> None:
        rank = [name for name in self._rank if name in rows.columns]
        rows = rows.select(
            *self._columns,
            *rank,
            lit(version_range.last).cast("bigint").alias(_VERSION),
        )
        partition_columns = list(self._partition_by)
        if self._bucket_by:
            rows = buckets.bucket_for_write(
                rows, self._bucket_by, self._partition_by, self._keys
            )
            partition_columns.append(buckets.BUCKET)
        if folder := write_once(
            rows,
            self._folder(version_range),
            partition_columns,
            **buckets.WRITE_OPTIONS,
        ):
            self._written[version_range] = folder

    def _current(
        self, ranges: list[_VersionRange], wanted: DataFrame | None = None
    ) -> DataFrame:
        """Read ``ranges`` and deduplicate by key, keeping the highest rank, then latest version."""
        if not ranges:
            return empty_dataframe(self._spark, self._schema)
        reader = self._spark.read.schema(f"{self._schema}, {buckets.LAYOUT_SCHEMA}")
        rows = reader.option("basePath", self._path).parquet(*map(self._folder, ranges))
        if wanted is not None and self._bucket_by:
            rows = buckets.prune_by_keys(
                rows, wanted, self._bucket_by, self._partition_by
            )
        rows = rows.select(*self._columns, *self._rank, _VERSION)
        return (
            latest_by_key(rows, self._keys, [*self._rank, _VERSION])
            if len(ranges) > 1
            else rows
        )

    def _live_spans(self, before: int | None = None) -> list[_VersionRange]:
        """Return the version ranges not superseded by compaction, oldest first."""
        matches = filter(
            None, map(_FOLDER_NAME.fullmatch, list_names(self._spark, self._path))
        )
        ranges = [_VersionRange(int(match[1]), int(match[2])) for match in matches]
        if before is not None:
            if any(
                version_range.first < before <= version_range.last
                for version_range in ranges
            ):
                raise ValueError(
                    f"{self._path} has merged version {before} with earlier ones"
                )
            ranges = [
                version_range for version_range in ranges if version_range.last < before
            ]
        live_ranges: list[_VersionRange] = []
        for version_range in sorted(ranges, key=lambda r: (r.first, -r.last)):
            if not live_ranges or not live_ranges[-1].covers(version_range):
                live_ranges.append(version_range)
        return live_ranges

    def _folder(self, version_range: _VersionRange) -> str:
        return f"{self._path}/versions={version_range.first}_to_{version_range.last}"


def _should_compact(ranges: list[_VersionRange]) -> bool:
    latest = ranges[-_FOLDERS_PER_MERGE:]
    return len(latest) == _FOLDERS_PER_MERGE and latest[0].width <= 2 * latest[-1].width
