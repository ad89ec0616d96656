"""DuckDB reference SQL for the batch queries on running totals."""

from keyweave.plans.fleet_sql import INCREMENTS, LOG, wrap_int32_sql

RUNNING_SUM = f"""
    SELECT seq, record_key, record_value, {wrap_int32_sql("true_total")} AS total, true_total
    FROM (SELECT *, (sum(record_value) OVER (PARTITION BY record_key ORDER BY seq))::BIGINT
                    AS true_total
          FROM {INCREMENTS})"""

SUM_OVERFLOW_AUDIT = f"""
    SELECT record_key, count(*) AS record_count, arg_max(total, seq) AS total,
           arg_max(true_total, seq) AS true_total, count(*) FILTER (overflows) AS overflow_count,
           min(seq) FILTER (overflows) AS first_overflow_seq
    FROM (SELECT *, lag(total::BIGINT, 1, 0) OVER (PARTITION BY record_key ORDER BY seq)
                    + record_value
                    NOT BETWEEN -2147483648 AND 2147483647 AS overflows
          FROM ({RUNNING_SUM}))
    GROUP BY record_key"""

SUM_RESEND_INFLATION = f"""
    SELECT record_key, count(*) FILTER (attempt > 1) AS resent_records,
           sum(record_value)::BIGINT AS counted_total,
           (sum(record_value) FILTER (attempt = 1))::BIGINT AS intended_total
    FROM (SELECT *, row_number() OVER (PARTITION BY record_key, record_value, record_ts) AS attempt
          FROM {INCREMENTS})
    GROUP BY record_key HAVING resent_records > 0"""

PARENT_RUNNING_TOTALS = f"""
    SELECT seq, fk, count(*) FILTER (replaced IS NULL) OVER so_far AS child_count,
           (sum(record_value) OVER so_far - coalesce(sum(replaced) OVER so_far, 0))::BIGINT
               AS left_total
    FROM (SELECT *, lag(record_value) OVER (PARTITION BY record_key ORDER BY seq) AS replaced
          FROM {LOG} WHERE side = 'L')
    WINDOW so_far AS (PARTITION BY fk ORDER BY seq)"""
