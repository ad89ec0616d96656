"""DuckDB reference SQL for the raw topic queries."""

from keyweave.plans.fleet_sql import (
    FOREIGN_KEY,
    IN_JOB_TOPICS,
    IN_JOIN_TOPICS,
    KEY_TEXT,
    PRIMARY,
    RECORD_DATE,
    effective_ts_sql,
    decoded_records_sql,
)

_WITH_REJECTION_REASON = f"""(
    SELECT * EXCLUDE (record_key),
           CASE WHEN octet_length(value_bytes) <> 4 THEN 'bad_length'
                WHEN key_bytes IS NULL THEN 'null_key'
                WHEN topic = 'fleet.units' AND {FOREIGN_KEY} IS NULL THEN 'no_fk'
                WHEN value_bytes IS NULL THEN 'null_value' END AS reason
    FROM (SELECT *, {KEY_TEXT} AS record_key FROM {PRIMARY} WHERE {IN_JOB_TOPICS}))"""

ARCHIVE_TOPICS = (
    f"SELECT *, {RECORD_DATE} AS record_date FROM {PRIMARY} WHERE {IN_JOB_TOPICS}"
)

DECODE_TOPICS = f"""
    SELECT topic, partition_id, log_offset, record_ts, record_key, record_value
    FROM {decoded_records_sql(PRIMARY)} WHERE {IN_JOB_TOPICS}"""

QUARANTINE_BAD_RECORDS = (
    f"SELECT * FROM {_WITH_REJECTION_REASON} WHERE reason IS NOT NULL"
)

STRICT_STOP_POSITIONS = f"""
    SELECT topic, partition_id, stop_offset, count(reason) AS bad_records,
           count(*) FILTER (stop_offset IS NULL OR log_offset < stop_offset) AS readable_records,
           count(*) FILTER (reason IS NULL AND log_offset > stop_offset) AS blocked_records
    FROM (SELECT *, min(log_offset) FILTER (reason IS NOT NULL)
                    OVER (PARTITION BY topic, partition_id) AS stop_offset
          FROM {_WITH_REJECTION_REASON})
    GROUP BY ALL"""

ARRIVAL_ORDER = f"""
    SELECT topic, partition_id, log_offset, effective_ts,
           row_number() OVER (ORDER BY effective_ts, topic, partition_id, log_offset) AS seq
    FROM {effective_ts_sql(PRIMARY)} WHERE {IN_JOIN_TOPICS}"""

COMPACT_TOPICS = f"""
    SELECT * FROM {PRIMARY}
    WHERE {IN_JOIN_TOPICS} AND key_bytes IS NOT NULL AND octet_length(value_bytes) = 4
    QUALIFY log_offset = max(log_offset) OVER (PARTITION BY topic, partition_id, key_bytes)"""

PARTITION_HEALTH = f"""
    SELECT topic, partition_id, count(*) AS row_count, count(DISTINCT log_offset) AS record_count,
           min(log_offset) AS first_offset, max(log_offset) AS last_offset,
           last_offset - first_offset + 1 - record_count AS missing_offsets,
           count(DISTINCT log_offset) FILTER (record_ts < effective_ts) AS late_records,
           max(epoch_us(effective_ts) - epoch_us(record_ts)) AS max_lateness_us
    FROM {effective_ts_sql("topic_records")} GROUP BY topic, partition_id"""

KEYS_SPLIT_ACROSS_PARTITIONS = f"""
    SELECT topic, record_key, count(*) AS partition_count, sum(records)::BIGINT AS record_count,
           first(partition_id ORDER BY records DESC, partition_id) AS main_partition_id,
           record_count - max(records) AS stray_records
    FROM (SELECT topic, partition_id, record_key, count(*) AS records
          FROM (SELECT *, {KEY_TEXT} AS record_key FROM {PRIMARY})
          WHERE {IN_JOB_TOPICS} AND key_bytes IS NOT NULL GROUP BY ALL)
    GROUP BY topic, record_key HAVING count(*) > 1"""
