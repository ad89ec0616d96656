"""Validation, decoding, counting and compaction of raw topic records.

A record is identified by its topic, partition and offset. Storage may contain exact duplicate rows
of a record. A producer resend gets a new offset and counts as a separate record.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_count, col, length

from keyweave.functions.keys import has_foreign_key
from keyweave.functions.wire import INT32_BYTES, decode_int32, decode_text
from keyweave.operators.bitmaps import pack_bitmaps
from keyweave.operators.rules import (
    Rules,
    enforce_rules,
    first_failure_reason,
    passes_rules,
)
from keyweave.operators.upserts import latest_by_key

PARTITION = ("topic", "partition_id")
RECORD_ID = (*PARTITION, "log_offset")
PAYLOAD = ("key_bytes", "value_bytes")
RECORD_COLUMNS = (*RECORD_ID, "record_ts", *PAYLOAD)

Topics = str | Sequence[str]


def normalize_topics(topics: Topics) -> list[str]:
    """Convert one or more topic names to a deduplicated list."""
    return [topics] if isinstance(topics, str) else list(dict.fromkeys(topics))


def in_topics(*topics: str) -> Column:
    """Return a predicate for rows whose topic exactly matches one of ``topics``."""
    return col("topic").isin(list(topics))


def build_record_rules(child_topics: Sequence[str] = ()) -> Rules:
    """Build the record validation rules. Keys in ``child_topics`` must contain a foreign key.

    A null value is invalid and is never treated as a tombstone.
    """
    key = col("key_bytes")
    value = col("value_bytes")
    return {
        "bad_length": value.isNull() | (length(value) == INT32_BYTES),
        "null_key": key.isNotNull(),
        "no_fk": ~in_topics(*child_topics) | has_foreign_key(key.cast("string")),
        "null_value": value.isNotNull(),
    }


def with_rejection_reason(
    records: DataFrame, child_topics: Sequence[str] = ()
) -> DataFrame:
    """Add the ``reason`` a record fails validation, or null if it is valid."""
    return records.withColumn(
        "reason", first_failure_reason(build_record_rules(child_topics))
    )


def with_decoded_columns(records: DataFrame) -> DataFrame:
    """Add ``record_key`` and ``record_value``; null where the bytes cannot be decoded."""
    key = decode_text(col("key_bytes"))
    value = decode_int32(col("value_bytes"))
    return records.withColumns({"record_key": key, "record_value": value})


def decode_records(
    records: DataFrame, child_topics: Sequence[str] = (), strict: bool = False
) -> DataFrame:
    """Return valid records with decoded payloads. If ``strict``, fail on any invalid record."""
    valid_records = enforce_rules(
        records, build_record_rules(child_topics), RECORD_ID, strict
    )
    return with_decoded_columns(valid_records).drop(*PAYLOAD)


def count_records(records: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count distinct ``records`` grouped by ``keys``.

    Offsets are dense, so packing them into bitmaps shuffles far less data than ``distinct``.
    """
    bitmaps = pack_bitmaps(
        records, col("log_offset"), list(dict.fromkeys([*PARTITION, *keys]))
    )
    return bitmaps.groupBy(*keys).agg(F.sum(bit_count("word")).alias("records"))


def compact_records(records: DataFrame) -> DataFrame:
    """Keep the latest decodable record per key and partition, preserving its offset."""
    decodable = records.filter(passes_rules(build_record_rules()))
    return latest_by_key(decodable, [*PARTITION, "key_bytes"], ["log_offset"])
