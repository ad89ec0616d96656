"""DuckDB reference SQL for the consumer group queries."""

from keyweave.plans.fleet_sql import PRIMARY, committed

_PARTITION_BOUNDS = """(
    SELECT topic, partition_id, min(log_offset) AS first_offset, max(log_offset) + 1 AS end_offset
    FROM topic_records GROUP BY ALL)"""

GROUP_START_OFFSETS = f"""
    SELECT group_id, topic, partition_id,
           coalesce(committed_offset, if(offset_reset = 'earliest', first_offset, end_offset))
               AS start_offset,
           CASE WHEN committed_offset IS NOT NULL THEN 'commit'
                WHEN offset_reset = 'earliest' THEN 'earliest' ELSE 'latest' END AS origin
    FROM consumer_groups JOIN {_PARTITION_BOUNDS} ON list_contains(topics, topic)
    LEFT JOIN {committed()} USING (group_id, topic, partition_id)"""

CONSUMER_LAG = f"""
    SELECT group_id, topic, partition_id, committed_offset, max(log_offset) + 1 AS end_offset,
           if(end_offset < committed_offset, 0, end_offset - committed_offset) AS offset_lag,
           count(*) FILTER (log_offset >= committed_offset) AS unread_records,
           min(record_ts) FILTER (log_offset >= committed_offset) AS oldest_unread_ts
    FROM {committed()} LEFT JOIN {PRIMARY} USING (topic, partition_id)
    GROUP BY group_id, topic, partition_id, committed_offset"""

GROUP_REWINDS = f"""
    WITH rewinds AS (
        SELECT *, lag(committed_offset)
                  OVER (PARTITION BY group_id, topic, partition_id ORDER BY seq)
                  AS previous_offset
        FROM group_commits WHERE committed_offset IS NOT NULL
        QUALIFY committed_offset < previous_offset)
    SELECT seq, group_id, topic, partition_id, previous_offset, committed_offset,
           count(*) FILTER (log_offset >= committed_offset AND log_offset < previous_offset)
               AS reread_records
    FROM rewinds LEFT JOIN {PRIMARY} USING (topic, partition_id) GROUP BY ALL"""

STREAM_CONSUMER_PROGRESS = f"""
    SELECT 'progress-reader' AS group_id, topic, partition_id, end_offset AS committed_offset
    FROM {_PARTITION_BOUNDS}"""
