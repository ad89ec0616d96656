"""DuckDB reference SQL for the join audit queries."""

from keyweave.plans.fleet_sql import (
    CHILD_ID,
    HISTORY_END,
    LOG,
    RECORD_DATE,
    changelog,
    current,
)

_FIRST_RECORDS = (
    f"(FROM {LOG} QUALIFY step = min(step) OVER (PARTITION BY side, record_key))"
)

UNMATCHED_KEYS = f"""
    WITH log AS {LOG}
    SELECT side, record_key, fk, count(*) AS record_count, min(seq) AS first_seq,
           arg_max(record_value, seq) AS record_value
    FROM log WHERE fk IN (SELECT fk FROM log GROUP BY fk HAVING count(DISTINCT side) = 1)
    GROUP BY ALL"""

MOVED_CHILDREN = f"""
    SELECT record_key, child_id, fk AS stale_fk, current_fk, seq AS last_seq,
           fk IN (SELECT fk FROM {LOG} WHERE side = 'R') AS in_view
    FROM (SELECT *, {CHILD_ID} AS child_id,
                 arg_max(fk, seq) OVER (PARTITION BY child_id) AS current_fk
          FROM {current(LOG)} WHERE side = 'L')
    WHERE fk <> current_fk"""

JOIN_STATE_PROFILE = f"""
    SELECT fk, count(DISTINCT record_key) FILTER (side = 'L') AS left_keys,
           count(*) FILTER (side = 'L') AS left_records,
           count(*) FILTER (side = 'R') AS right_records,
           count(*) FILTER (emitted_by = 'L') AS left_emissions,
           count(*) FILTER (emitted_by = 'R') AS right_emissions
    FROM (SELECT fk, side, record_key FROM {LOG}
          UNION ALL BY NAME SELECT fk, cause.side AS emitted_by FROM {changelog(LOG)})
    GROUP BY fk"""

FIRST_JOIN_DELAY = f"""
    WITH firsts AS {_FIRST_RECORDS}
    SELECT l.record_key, l.seq AS first_seq,
           CASE WHEN r.step < l.step THEN l.seq ELSE r.seq END AS joined_seq,
           CASE WHEN r.step < l.step OR r.record_ts < l.record_ts THEN 0
                ELSE epoch_us(r.record_ts) - epoch_us(l.record_ts) END AS wait_us,
           CASE WHEN r.step < l.step THEN 0 WHEN r.step IS NULL THEN count(*)
                ELSE count(*) FILTER (own.step < r.step) - 1 END AS unseen_values
    FROM firsts l
    JOIN {LOG} own ON own.side = 'L' AND own.record_key = l.record_key
    LEFT JOIN (FROM firsts WHERE side = 'R') r ON r.fk = l.fk
    WHERE l.side = 'L'
    GROUP BY l.record_key, l.seq, l.step, l.record_ts, r.seq, r.step, r.record_ts"""

STATE_GROWTH_BY_DAY = f"""
    SELECT *, (sum(new_keys) OVER (PARTITION BY side ORDER BY seen_date))::BIGINT AS total_keys
    FROM (SELECT side, {RECORD_DATE} AS seen_date, count(*) AS new_keys
          FROM {_FIRST_RECORDS} GROUP BY ALL)"""

STATE_EXPIRY_IMPACT = f"""
    WITH keys AS (
        SELECT epoch_us({HISTORY_END}) - epoch_us(record_ts) AS age FROM {current(LOG)}
        WHERE side = 'L'
    ), pairs AS (
        SELECT epoch_us(r.record_ts) - epoch_us(l.record_ts) AS age FROM {changelog(LOG)}
        WHERE cause.side = 'R')
    SELECT expiry_days, (SELECT count(*) FROM keys) AS left_keys,
           (SELECT count(*) FROM keys WHERE age > expiry_days * 86400000000) AS expired_keys,
           (SELECT count(*) FROM pairs) AS fan_out_rows,
           (SELECT count(*) FROM pairs WHERE age > expiry_days * 86400000000) AS lost_rows
    FROM (VALUES (1), (7), (14)) settings(expiry_days)"""

# Traversing top-down from the roots never enters a cycle, so the recursion terminates.
_CHAIN_ROOTS_CTE = f"""
    WITH RECURSIVE links AS (
        SELECT {CHILD_ID} AS child_id, arg_max(fk, seq) AS parent_id,
               arg_max(record_value, seq) AS record_value
        FROM {LOG} WHERE side = 'L' GROUP BY 1
    ), rooted AS (
        SELECT child_id, parent_id AS root_id, 1::BIGINT AS depth FROM links
        WHERE parent_id NOT IN (SELECT child_id FROM links)
        UNION ALL
        SELECT links.child_id, root_id, depth + 1
        FROM rooted JOIN links ON links.parent_id = rooted.child_id)"""

FK_CHAIN_ROOTS = f"""{_CHAIN_ROOTS_CTE}
    SELECT child_id, parent_id, root_id, depth FROM links LEFT JOIN rooted USING (child_id)"""

FK_CHAIN_TOTALS = f"""{_CHAIN_ROOTS_CTE}, ancestry AS (
        SELECT parent_id AS ancestor_id, record_value, 1::BIGINT AS steps
        FROM links JOIN rooted USING (child_id)
        UNION ALL
        SELECT links.parent_id, ancestry.record_value, steps + 1
        FROM ancestry JOIN links ON links.child_id = ancestry.ancestor_id)
    SELECT ancestor_id, count(*) AS descendant_count, sum(record_value)::BIGINT AS value_total,
           max(steps) AS height
    FROM ancestry GROUP BY ancestor_id"""
