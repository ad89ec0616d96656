"""Shared SQL fragments for the DuckDB reference queries used in tests.

These favor simplicity, using windows over all rows of a key and range joins. They share no code
with the operators and are not intended for large datasets.
"""

MIDPOINT = "TIMESTAMPTZ '2025-03-17 00:00:00+00'"
LAST_WEEK = "TIMESTAMPTZ '2025-03-24 00:00:00+00'"
HISTORY_END = "TIMESTAMPTZ '2025-03-31 00:00:00+00'"

IN_JOIN_TOPICS = "topic IN ('fleet.units', 'fleet.depots')"
IN_JOB_TOPICS = "topic IN ('fleet.units', 'fleet.depots', 'fleet.meters')"

RECORD_DATE = "CAST(record_ts AT TIME ZONE 'UTC' AS DATE)"
LOAD_NO = f"CASE WHEN record_ts < {MIDPOINT} THEN 1 WHEN record_ts < {LAST_WEEK} THEN 2 ELSE 3 END"
RESULT = "format('lhs: ({},{}), rhs: ({},{})', record_key, left_value, fk, right_value)"
FOREIGN_KEY = "string_split(rtrim(record_key, ':'), ':')[2]"
CHILD_ID = "string_split(record_key, ':')[1]"

# Matches the longest prefix of a well-formed UTF-8 sequence, or else one byte, in hex-encoded input.
_UTF8_UNIT = (
    "(?:C[2-9A-F]|D.)[89AB]."
    "|(?:E0[AB].|ED[89].|E[1-9ABCEF][89AB].)(?:[89AB].)?"
    "|(?:F0[9AB].|F[1-3][89AB].|F48.)(?:[89AB].){0,2}"
    "|.."
)
KEY_TEXT = f"""coalesce(
    try(decode(key_bytes)),
    array_to_string(list_transform(
        regexp_extract_all(hex(key_bytes), '{_UTF8_UNIT}'),
        lambda unit: coalesce(try(decode(unhex(unit))), chr(65533))), ''))"""

PRIMARY = "(SELECT DISTINCT * FROM topic_records)"
STANDBY = "(SELECT DISTINCT * FROM mirror_records)"

INCREMENTS = (
    "(FROM counter_updates WHERE record_key IS NOT NULL AND record_value IS NOT NULL)"
)

# Valid typed updates from both join sides. `step` numbers them in processing order.
LOG = f"""(
    SELECT *, row_number() OVER (ORDER BY seq, side DESC) AS step
    FROM (SELECT 'L' AS side, *, {FOREIGN_KEY} AS fk FROM left_updates
          UNION ALL SELECT 'R', *, record_key FROM right_updates)
    WHERE fk IS NOT NULL AND record_value IS NOT NULL)"""

TRANSLATED = """(
    SELECT * EXCLUDE (emitted_at) FROM mirror_checkpoints
    QUALIFY seq = max(seq) OVER (PARTITION BY source_cluster, group_id, topic, partition_id))"""


def wrap_int32_sql(expression: str) -> str:
    """Return SQL that wraps an integer expression to the signed 32-bit range."""
    return f"CAST(((({expression}) + 2147483648) & 4294967295) - 2147483648 AS INT)"


def committed(condition: str = "true") -> str:
    """Return SQL for the current committed offsets, considering only commits matching ``condition``."""
    return f"""(
        SELECT group_id, topic, partition_id, committed_offset FROM group_commits WHERE {condition}
        QUALIFY seq = max(seq) OVER (PARTITION BY group_id, topic, partition_id)
            AND committed_offset IS NOT NULL)"""


def translated_offsets_sql(group: str) -> str:
    """Return SQL for the latest checkpoints of a consumer group on the primary cluster."""
    return f"(SELECT * FROM {TRANSLATED} WHERE source_cluster = 'north' AND group_id = '{group}')"


def effective_ts_sql(records: str) -> str:
    """Return SQL that adds each partition's running maximum timestamp to deduplicated records."""
    return f"""(
        SELECT *, max(record_ts) OVER (PARTITION BY topic, partition_id ORDER BY log_offset)
                  AS effective_ts
        FROM {records})"""


def decoded_records_sql(records: str) -> str:
    """Return SQL that decodes keys and values, dropping records that cannot be decoded."""
    return f"""(
        SELECT *, {KEY_TEXT} AS record_key,
               {wrap_int32_sql("TRY_CAST('0x' || hex(value_bytes) AS BIGINT)")} AS record_value
        FROM {records} WHERE key_bytes IS NOT NULL AND octet_length(value_bytes) = 4)"""


def topic_log_sql(records: str, order_by: str = "effective_ts") -> str:
    """Return SQL like ``LOG`` for deduplicated raw unit and depot records from either cluster."""
    return f"""(
        SELECT *, row_number() OVER (ORDER BY {order_by}, topic, partition_id, log_offset) AS step
        FROM (SELECT *, if(topic LIKE '%fleet.units%', 'L', 'R') AS side,
                     if(topic LIKE '%fleet.units%', {FOREIGN_KEY}, record_key) AS fk
              FROM {decoded_records_sql(effective_ts_sql(records))})
        WHERE fk IS NOT NULL)"""


def current(log: str) -> str:
    """Return SQL for the latest log row per side and key."""
    return f"(SELECT * FROM {log} QUALIFY step = max(step) OVER (PARTITION BY side, record_key))"


def view(log: str) -> str:
    """Return SQL that joins each child's latest row ``l`` to its parent's latest row ``r``."""
    return f"""(
        WITH entries AS {current(log)}
        SELECT l, r, l.record_key, l.fk, l.record_value AS left_value, r.record_value AS right_value
        FROM entries l JOIN entries r ON l.fk = r.fk AND l.side = 'L' AND r.side = 'R')"""


def changelog(log: str) -> str:
    """Return SQL that joins child rows ``l`` to parent rows ``r`` with overlapping validity.

    ``cause`` is the later of the two rows, which triggers the emission.
    """
    return f"""(
        WITH versions AS (
            SELECT *, lead(step, 1, 9223372036854775807)
                      OVER (PARTITION BY side, record_key ORDER BY step) AS replaced_at
            FROM {log})
        SELECT l, r, if(l.step > r.step, l, r) AS cause, l.record_key, l.fk,
               l.record_value AS left_value, r.record_value AS right_value
        FROM versions l JOIN versions r ON l.fk = r.fk AND l.side = 'L' AND r.side = 'R'
        WHERE l.step < r.replaced_at AND r.step < l.replaced_at)"""


PRIMARY_LOG = topic_log_sql(f"(SELECT * FROM {PRIMARY} WHERE {IN_JOIN_TOPICS})")
