"""DuckDB reference SQL for the streaming queries on typed updates."""

from keyweave.plans.fleet_sql import (
    FOREIGN_KEY,
    LAST_WEEK,
    LOAD_NO,
    LOG,
    MIDPOINT,
    RESULT,
    changelog,
    current,
    view,
    wrap_int32_sql,
)
from keyweave.plans.joins_sql import LOOKUPS_AS_OF_REQUEST
from keyweave.plans.sums_sql import RUNNING_SUM

_JOIN_INPUTS = "(FROM left_updates UNION ALL FROM right_updates)"
_EMISSION_COLUMNS = "cause.seq, cause.side, record_key, fk, left_value, right_value"


def _first_seq_since_sql(table: str, cutoff_ts: str) -> str:
    return f"(SELECT min(seq) FROM {table} WHERE record_ts >= {cutoff_ts})"


FK_JOIN_RESTART = f"""
    SELECT {_EMISSION_COLUMNS},
           if(cause.seq >= {_first_seq_since_sql(_JOIN_INPUTS, MIDPOINT)}, 2, 1) AS run_no
    FROM {changelog(LOG)}"""

RUNNING_SUM_RESTART = f"""
    SELECT seq, record_key, total,
           if(seq >= {_first_seq_since_sql("counter_updates", MIDPOINT)}, 2, 1) AS run_no
    FROM ({RUNNING_SUM})"""

_DELIVERED_LOG = f"""(
    SELECT * REPLACE (row_number() OVER (ORDER BY {LOAD_NO}, step) AS step),
           {LOAD_NO} AS delivery_no
    FROM {LOG})"""

STREAM_CHANGELOG_AS_DELIVERED = f"""
    SELECT {_EMISSION_COLUMNS}, cause.delivery_no FROM {changelog(_DELIVERED_LOG)}"""

STREAM_VIEW_ANY_ORDER = f"""
    SELECT record_key, fk, l.seq AS left_seq, left_value, r.seq AS right_seq, right_value
    FROM {view(LOG)}"""

STREAM_NEW_KEYS = f"""
    SELECT record_key, fk, seq AS first_seq, record_value AS first_record_value,
           record_ts AS first_ts
    FROM {LOG} WHERE side = 'L' QUALIFY seq = min(seq) OVER (PARTITION BY record_key)"""

STREAM_JOIN_FROM_SNAPSHOT = f"""
    SELECT {_EMISSION_COLUMNS} FROM {changelog(LOG)}
    WHERE cause.seq >= {_first_seq_since_sql(_JOIN_INPUTS, LAST_WEEK)}"""

STREAM_JOIN_STATE_EXPORT = f"""
    SELECT side, record_key, fk, record_value, count(*) OVER (PARTITION BY fk) AS fk_entries
    FROM {current(LOG)}"""

STREAM_LOOKUP_SERVICE = f"""
    SELECT seq, record_key, {RESULT} AS result
    FROM (SELECT *, {FOREIGN_KEY} AS fk FROM ({LOOKUPS_AS_OF_REQUEST}) WHERE status = 'found')"""

STREAM_JOIN_THEN_SUM = f"""
    SELECT fk, count(*) AS child_count, sum(left_value)::BIGINT AS left_total, right_value
    FROM {view(LOG)} GROUP BY ALL"""

_SUMMED_LOG = f"""(
    SELECT * REPLACE (
        if(side = 'L', {wrap_int32_sql("sum(record_value) OVER so_far")}, record_value) AS record_value)
    FROM {LOG} WINDOW so_far AS (PARTITION BY side, record_key ORDER BY seq))"""

STREAM_SUM_THEN_JOIN = f"""
    SELECT cause.seq, cause.side, record_key, left_value AS left_total, right_value
    FROM {changelog(_SUMMED_LOG)}"""

STATE_ENTRY_LOOKUP_JOB = f"""
    SELECT asked.seq, side, record_key AS state_key, record_value
    FROM (SELECT seq, 'L' AS side, record_key FROM lookup_requests
          UNION ALL SELECT seq, 'R', coalesce({FOREIGN_KEY}, record_key) FROM lookup_requests) asked
    JOIN {current(LOG)} USING (side, record_key)"""
