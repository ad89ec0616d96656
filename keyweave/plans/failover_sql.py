"""DuckDB reference SQL for the failover queries."""

from keyweave.plans.fleet_sql import (
    IN_JOB_TOPICS,
    IN_JOIN_TOPICS,
    PRIMARY,
    PRIMARY_LOG,
    STANDBY,
    TRANSLATED,
    effective_ts_sql,
    committed,
    decoded_records_sql,
    topic_log_sql,
    translated_offsets_sql,
    view,
    wrap_int32_sql,
)

_JOIN_OFFSETS = translated_offsets_sql("join-service")
_IN_MIRRORED_JOIN_TOPICS = "topic IN ('north.fleet.units', 'north.fleet.depots')"

MIRROR_TOPICS_JOB = f"""
    WITH copies AS (
        SELECT *, row_number() OVER (PARTITION BY topic, partition_id ORDER BY log_offset) AS number
        FROM {PRIMARY}),
    translated AS (
        SELECT c.*, coalesce(number, 0) AS downstream_offset
        FROM (FROM group_commits WHERE {IN_JOB_TOPICS} AND committed_offset IS NOT NULL) c
        ASOF LEFT JOIN copies r ON r.topic = c.topic AND r.partition_id = c.partition_id
         AND c.committed_offset > r.log_offset)
    SELECT seq, group_id, 'north.' || t.topic AS topic, t.partition_id,
           committed_offset AS upstream_offset, downstream_offset, record_ts AS next_record_ts,
           key_bytes AS next_key_bytes, value_bytes AS next_value_bytes
    FROM translated t LEFT JOIN copies r
      ON r.topic = t.topic AND r.partition_id = t.partition_id AND number = downstream_offset + 1"""

FAILOVER_JOB = f"""
    SELECT topic, partition_id, downstream_offset AS translated_offset,
           min(downstream_offset) OVER (PARTITION BY topic) AS start_offset
    FROM {_JOIN_OFFSETS}"""

TRANSLATE_GROUP_OFFSETS = f"""
    SELECT source_cluster, group_id, topic, partition_id, seq, upstream_offset, downstream_offset
    FROM {TRANSLATED}"""

STREAM_FAILOVER_POSITIONS = f"""
    SELECT source_cluster, group_id, topic, min(downstream_offset) AS start_offset,
           count(*) AS partition_count
    FROM {TRANSLATED} GROUP BY ALL"""

CHECKPOINT_STALENESS = f"""
    SELECT c.*, upstream_offset, committed_offset - upstream_offset AS offset_gap,
           CASE sign(offset_gap) WHEN 0 THEN 'current' WHEN 1 THEN 'behind' WHEN -1 THEN 'ahead'
                ELSE 'missing' END AS status
    FROM {committed()} c LEFT JOIN {TRANSLATED} t
      ON t.source_cluster = 'north' AND t.group_id = c.group_id
     AND t.topic = 'north.' || c.topic AND t.partition_id = c.partition_id"""

FAILOVER_REPLAY = f"""
    SELECT m.*, log_offset < downstream_offset AS reread
    FROM {STANDBY} m LEFT JOIN {_JOIN_OFFSETS} USING (topic, partition_id)
    WHERE log_offset >= (
        SELECT min(downstream_offset) FROM {_JOIN_OFFSETS} t WHERE t.topic = m.topic)"""

_CONTENT_MATCH_CONDITION = """
    s.topic = 'north.' || p.topic AND s.partition_id = p.partition_id AND s.record_ts = p.record_ts
    AND s.key_bytes IS NOT DISTINCT FROM p.key_bytes
    AND s.value_bytes IS NOT DISTINCT FROM p.value_bytes"""

FAILOVER_LOST_RECORDS = f"""
    WITH sent AS (
        SELECT p.*, coalesce(p.log_offset >= t.upstream_offset, true) AS unread
        FROM (FROM {PRIMARY} WHERE {IN_JOIN_TOPICS}) p
        LEFT JOIN {_JOIN_OFFSETS} t
          ON t.topic = 'north.' || p.topic AND t.partition_id = p.partition_id),
    numbered AS (
        SELECT *, count(*) OVER alike AS n, count(*) FILTER (unread) OVER alike AS n_unread
        FROM sent
        WINDOW alike AS (
            PARTITION BY topic, partition_id, record_ts, key_bytes, value_bytes
            ORDER BY log_offset))
    SELECT * EXCLUDE (unread, n, n_unread) FROM numbered p
    WHERE unread AND (
        n > (SELECT count(*) FROM {STANDBY} s WHERE {_CONTENT_MATCH_CONDITION})
        OR n_unread > (SELECT count(*) FROM ({FAILOVER_REPLAY}) s WHERE {_CONTENT_MATCH_CONDITION}))"""

FAILOVER_REREAD_COST = f"""
    SELECT source_cluster, group_id, topic, partition_count, start_offset,
           count(*) FILTER (log_offset >= start_offset AND log_offset < downstream_offset)
               AS reread_records,
           count(*) FILTER (log_offset >= downstream_offset) AS new_records
    FROM {TRANSLATED} JOIN ({STREAM_FAILOVER_POSITIONS}) USING (source_cluster, group_id, topic)
    LEFT JOIN {STANDBY} USING (topic, partition_id) GROUP BY ALL"""

_METERS_ACROSS_FAILOVER = f"""
    WITH offsets AS (FROM {translated_offsets_sql("sum-service")} WHERE topic = 'north.fleet.meters'),
    originals AS (FROM {decoded_records_sql(PRIMARY)} WHERE topic = 'fleet.meters'),
    read_before AS (
        SELECT record_key, record_value FROM originals JOIN offsets USING (partition_id)
        WHERE log_offset < upstream_offset),
    copies AS (
        FROM {STANDBY} WHERE topic = 'north.fleet.meters'
        AND log_offset >= coalesce((SELECT min(downstream_offset) FROM offsets), log_offset)),
    read_after AS {decoded_records_sql(effective_ts_sql("copies"))}"""

FAILOVER_SUM_DRIFT = f"""{_METERS_ACROSS_FAILOVER}
    SELECT record_key, sum(on_primary)::BIGINT AS primary_total,
           sum(on_failover)::BIGINT AS failover_total, failover_total - primary_total AS drift
    FROM (SELECT record_key, record_value AS on_primary, 0 AS on_failover FROM originals
          UNION ALL SELECT record_key, 0, record_value FROM read_before
          UNION ALL SELECT record_key, 0, record_value FROM read_after)
    GROUP BY record_key"""

FAILOVER_SUM_RESUME = f"""{_METERS_ACROSS_FAILOVER}
    SELECT partition_id, log_offset, record_key,
           {wrap_int32_sql("sum(record_value) OVER so_far")} AS total
    FROM (FROM read_before UNION ALL BY NAME FROM read_after)
    WINDOW so_far AS (
        PARTITION BY record_key ORDER BY effective_ts NULLS FIRST, partition_id, log_offset)
    QUALIFY log_offset IS NOT NULL"""

_READ_ON_PRIMARY = f"""(
    SELECT p.* FROM (FROM {PRIMARY} WHERE {IN_JOIN_TOPICS}) p JOIN {_JOIN_OFFSETS} t
      ON t.topic = 'north.' || p.topic AND t.partition_id = p.partition_id
    WHERE log_offset < upstream_offset)"""
_READ_ON_STANDBY = f"(FROM ({FAILOVER_REPLAY}) WHERE {_IN_MIRRORED_JOIN_TOPICS})"
_RESUMED_LOG = f"""(
    SELECT side, record_key, fk, record_value, [1, step] AS step FROM {topic_log_sql(_READ_ON_PRIMARY)}
    UNION ALL
    SELECT side, record_key, fk, record_value, [2, step] FROM {topic_log_sql(_READ_ON_STANDBY)})"""

FAILOVER_JOIN_RESUME = (
    f"SELECT record_key, left_value, right_value FROM {view(_RESUMED_LOG)}"
)

_STANDBY_LOG = topic_log_sql(f"(FROM {STANDBY} WHERE {_IN_MIRRORED_JOIN_TOPICS})")

STANDBY_VIEW_DRIFT = f"""
    SELECT record_key,
           CASE WHEN s.fk IS NULL THEN 'missing' WHEN p.fk IS NULL THEN 'extra' ELSE 'different' END
               AS status,
           p.left_value AS primary_left_value, p.right_value AS primary_right_value,
           s.left_value AS standby_left_value, s.right_value AS standby_right_value
    FROM {view(PRIMARY_LOG)} p FULL JOIN {view(_STANDBY_LOG)} s USING (record_key)
    WHERE p.left_value IS DISTINCT FROM s.left_value
       OR p.right_value IS DISTINCT FROM s.right_value"""

MIRROR_RECONCILIATION = f"""
    WITH originals AS (FROM {PRIMARY} WHERE {IN_JOB_TOPICS}),
    contents AS (SELECT * EXCLUDE (log_offset) FROM originals),
    copies AS (
        FROM (SELECT * EXCLUDE (log_offset) REPLACE (substr(topic, 7) AS topic) FROM {STANDBY}
              WHERE starts_with(topic, 'north.'))
        WHERE {IN_JOB_TOPICS}),
    copied AS (
        SELECT o.topic, o.partition_id, max(log_offset) AS last_copied
        FROM originals o JOIN copies c
          ON o.topic = c.topic AND o.partition_id = c.partition_id AND o.record_ts = c.record_ts
         AND o.key_bytes IS NOT DISTINCT FROM c.key_bytes
         AND o.value_bytes IS NOT DISTINCT FROM c.value_bytes
        GROUP BY ALL),
    findings AS (
        SELECT topic, partition_id, 'primary' AS kind FROM originals
        UNION ALL SELECT topic, partition_id, 'standby' FROM copies
        UNION ALL SELECT topic, partition_id, 'missing' FROM (FROM contents EXCEPT ALL FROM copies)
        UNION ALL SELECT topic, partition_id, 'surplus' FROM (FROM copies EXCEPT ALL FROM contents)
        UNION ALL SELECT topic, partition_id, 'tail'
        FROM originals LEFT JOIN copied USING (topic, partition_id)
        WHERE last_copied IS NULL OR log_offset > last_copied)
    SELECT topic, partition_id, count(*) FILTER (kind = 'primary') AS primary_records,
           count(*) FILTER (kind = 'standby') AS standby_records,
           count(*) FILTER (kind = 'missing') AS missing_records,
           count(*) FILTER (kind = 'surplus') AS surplus_records,
           count(*) FILTER (kind = 'tail') AS tail_records
    FROM findings GROUP BY ALL"""
