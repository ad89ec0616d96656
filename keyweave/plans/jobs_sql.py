"""DuckDB reference SQL for the jobs run on the fleet topics."""

from keyweave.plans.fleet_sql import (
    IN_JOIN_TOPICS,
    LOG,
    MIDPOINT,
    PRIMARY,
    PRIMARY_LOG,
    RECORD_DATE,
    RESULT,
    STANDBY,
    changelog,
    effective_ts_sql,
    committed,
    decoded_records_sql,
    topic_log_sql,
    view,
    wrap_int32_sql,
)


def _with_midpoint_commit(group: str) -> str:
    commits = committed(f"group_id = '{group}' AND committed_at < {MIDPOINT}")
    return f"{PRIMARY} LEFT JOIN {commits} USING (topic, partition_id)"


def _published_totals_sql(records: str) -> str:
    return f"""
        SELECT partition_id, log_offset, record_key,
               {wrap_int32_sql("sum(record_value) OVER so_far")} AS total
        FROM {decoded_records_sql(effective_ts_sql(records))} WHERE topic = 'fleet.meters'
        WINDOW so_far AS (
            PARTITION BY record_key ORDER BY effective_ts, partition_id, log_offset)"""


FK_JOIN_JOB = f"""
    SELECT cause.topic, cause.partition_id, cause.log_offset, record_key, {RESULT} AS result
    FROM {changelog(PRIMARY_LOG)}"""

_LISTED_TOPICS = f"""(
    FROM {PRIMARY} WHERE topic IN ('fleet.units', 'fleet.units.retry', 'fleet.depots')
    UNION ALL FROM {STANDBY} WHERE topic IN ('north.fleet.units', 'north.fleet.depots'))"""

FK_JOIN_TOPIC_LISTS_JOB = f"""
    SELECT cause.topic, cause.partition_id, cause.log_offset, record_key, {RESULT} AS result
    FROM {changelog(topic_log_sql(_LISTED_TOPICS))}"""

FK_JOIN_VIEW_JOB = f"""
    SELECT record_key, fk, left_value, right_value, {RESULT} AS result FROM {view(PRIMARY_LOG)}"""

VIEW_FROM_JOIN_OUTPUT = (
    f"SELECT record_key, fk, left_value, right_value FROM {view(PRIMARY_LOG)}"
)

_READ_FROM_COMMITS = f"""(
    FROM {_with_midpoint_commit("join-service")} WHERE {IN_JOIN_TOPICS}
    QUALIFY log_offset >= coalesce(
        committed_offset,
        min(log_offset) FILTER (record_ts >= {MIDPOINT})
            OVER (PARTITION BY topic, partition_id)))"""

FK_JOIN_JOB_FROM_COMMITS = f"""
    SELECT record_key, fk, left_value, right_value FROM {view(topic_log_sql(_READ_FROM_COMMITS))}"""

FK_JOIN_BACKFILL = f"""
    SELECT topic, {RECORD_DATE} AS record_date, count(*) AS emission_count,
           count(DISTINCT record_key) AS key_count, sum(left_value)::BIGINT AS left_sum,
           sum(right_value)::BIGINT AS right_sum
    FROM (SELECT *, cause.topic, cause.record_ts FROM {changelog(PRIMARY_LOG)}) GROUP BY ALL"""

RUNNING_SUM_JOB = f"""
    SELECT *, unhex(printf('%08X', total::BIGINT & 4294967295)) AS value_bytes
    FROM ({_published_totals_sql(PRIMARY)})"""

RUNNING_SUM_JOB_FROM_COMMITS = _published_totals_sql(
    f"""(FROM {_with_midpoint_commit("sum-service")}
         WHERE committed_offset IS NULL OR log_offset >= committed_offset)"""
)

STATE_LOOKUP_JOB = f"""
    SELECT seq, record_key, {RESULT} AS result
    FROM lookup_requests JOIN {view(LOG)} USING (record_key)"""
