"""DuckDB reference SQL for the batch join queries."""

from keyweave.plans.fleet_sql import (
    LAST_WEEK,
    LOAD_NO,
    LOG,
    RESULT,
    changelog,
    current,
    view,
)

KEY_BY_FOREIGN_KEY = f"SELECT side, seq, record_key, fk, record_value FROM {LOG}"

FK_JOIN_CHANGELOG = f"""
    SELECT cause.seq, cause.side, record_key, fk, left_value, right_value, {RESULT} AS result
    FROM {changelog(LOG)}"""

ENRICH_WITH_LATEST_PARENT = f"""
    SELECT l.seq, record_key, fk, left_value, r.seq AS right_seq, right_value
    FROM {changelog(LOG)} WHERE cause.side = 'L'"""

FAN_OUT_PARENT_UPDATES = f"""
    SELECT r.seq, record_key, fk, l.seq AS left_seq, left_value, right_value
    FROM {changelog(LOG)} WHERE cause.side = 'R'"""

_COUNTED_LOG = f"""(
    SELECT *, count(*) OVER (PARTITION BY side, record_key) AS version_count FROM {LOG})"""

CURRENT_INPUT_TABLES = f"""
    SELECT side, record_key, fk, seq, record_value, version_count FROM {current(_COUNTED_LOG)}"""

JOIN_SNAPSHOT = f"""
    SELECT record_key, fk, greatest(l.seq, r.seq) AS seq, left_value, right_value,
           {RESULT} AS result
    FROM {view(LOG)}"""

LOOKUPS_AS_OF_REQUEST = f"""
    WITH log AS {LOG}
    SELECT q.seq, q.record_key,
           CASE WHEN l.seq IS NULL THEN 'unknown' WHEN r.seq IS NULL THEN 'waiting' ELSE 'found' END
               AS status,
           if(r.seq IS NULL, NULL, l.record_value) AS left_value, r.record_value AS right_value
    FROM lookup_requests q
    ASOF LEFT JOIN (FROM log WHERE side = 'L') l ON q.record_key = l.record_key AND q.seq >= l.seq
    ASOF LEFT JOIN (FROM log WHERE side = 'R') r ON l.fk = r.fk AND q.seq >= r.seq"""

JOIN_VIEW_HISTORY = f"""
    WITH changes AS (
        SELECT record_key, cause.seq, cause.step, left_value, right_value FROM {changelog(LOG)}
        QUALIFY [left_value, right_value] IS DISTINCT FROM
                lag([left_value, right_value]) OVER (PARTITION BY record_key ORDER BY cause.step))
    SELECT record_key, row_number() OVER versions AS version_no, left_value, right_value,
           seq AS valid_from_seq, lead(seq) OVER versions AS valid_to_seq
    FROM changes WINDOW versions AS (PARTITION BY record_key ORDER BY step)"""

JOIN_VIEW_DIFF = f"""
    SELECT record_key, if(earlier.fk IS NULL, 'inserted', 'updated') AS change_type,
           earlier.left_value AS old_left_value, earlier.right_value AS old_right_value,
           later.left_value AS new_left_value, later.right_value AS new_right_value
    FROM {view(LOG)} later
    LEFT JOIN {view(f"(FROM {LOG} WHERE record_ts < {LAST_WEEK})")} earlier USING (record_key)
    WHERE old_left_value IS DISTINCT FROM new_left_value
       OR old_right_value IS DISTINCT FROM new_right_value"""

_LOADED_LOG = f"""(
    SELECT *, {LOAD_NO} AS load_no, min(load_no) OVER (PARTITION BY side, record_key) AS first_load
    FROM {LOG})"""

INCREMENTAL_VIEW_MERGE = f"""
    SELECT record_key, fk, left_value, right_value,
           greatest(l.first_load, r.first_load) AS inserted_load,
           greatest(l.load_no, r.load_no) AS updated_load
    FROM {view(_LOADED_LOG)}"""
