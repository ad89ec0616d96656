"""Helpers for building small test inputs and comparing results."""

from collections import Counter
from datetime import UTC, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from keyweave.functions.wire import decode_int32
from keyweave.jobs.running_sum import start_sum_job
from keyweave.operators.logs import build_update_log
from keyweave.plans.fleet import SCHEMAS
from keyweave.sources.tables import RECORD_ID_SCHEMA, UPDATES_SCHEMA

EPOCH = datetime(2025, 1, 1, tzinfo=UTC)
INT_MAX = 2**31 - 1
INT_MIN = -(2**31)
TINY_SLICE_ROWS = 12


def at(hours: float) -> datetime:
    return EPOCH + timedelta(hours=hours)


def table(spark: SparkSession, rows, schema: str) -> DataFrame:
    """Create a DataFrame from tuples via Arrow, so no Python workers are needed."""
    spark_schema = StructType.fromDDL(schema)
    records = [dict(zip(spark_schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
    )


def collect_multiset(df: DataFrame, *columns) -> Counter:
    """Collect rows as a multiset of tuples, optionally selecting only ``columns``."""
    arrow_table = (df.select(*columns) if columns else df).toArrow()
    return Counter(zip(*(column.to_pylist() for column in arrow_table.columns)))


def create_updates_df(spark: SparkSession, events, side: str) -> DataFrame:
    """Create a typed updates DataFrame from one side's ``(seq, side, key, value)`` events."""
    rows = [
        (seq, key, value, at(seq))
        for seq, event_side, key, value in events
        if event_side == side
    ]
    return table(spark, rows, UPDATES_SCHEMA)


def create_changelog_df(spark: SparkSession, events) -> DataFrame:
    return build_update_log(
        create_updates_df(spark, events, "L"), create_updates_df(spark, events, "R")
    )


def record(
    topic: str, offset: int, key, value, hours=None, partition: int = 0
) -> tuple:
    """Build a raw record, encoding string keys and integer values. Bytes and None pass through."""
    key = key.encode() if isinstance(key, str) else key
    value = value.to_bytes(4, signed=True) if isinstance(value, int) else value
    return topic, partition, offset, at(offset if hours is None else hours), key, value


def create_fleet_database(data_dir: str, tables=SCHEMAS) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB database with a view for each of the ``tables`` in ``data_dir``."""
    conn = duckdb.connect()
    conn.sql("SET TimeZone = 'UTC'")
    for name in tables:
        path = Path(data_dir, f"{name}.parquet")
        files = path / "*.parquet" if path.is_dir() else path
        conn.sql(f"CREATE VIEW {name} AS FROM '{files}'")
    return conn


def fetch_sql_rows(data_dir: str, sql: str) -> list[tuple]:
    return create_fleet_database(data_dir).execute(sql).fetchall()


def assert_matches_sql(
    result: DataFrame, sql: str, data_dir: str, tables=SCHEMAS
) -> None:
    """Assert that ``result`` matches the query's columns, types and rows, including duplicates."""
    conn = create_fleet_database(data_dir, tables)
    conn.register("actual", result.toArrow())
    conn.sql(f"CREATE TABLE expected AS {sql}")
    actual, expected = conn.sql("FROM actual"), conn.sql("FROM expected")
    assert (actual.columns, actual.types) == (expected.columns, expected.types)
    unexpected = conn.sql("FROM actual EXCEPT ALL FROM expected").df()
    missing = conn.sql("FROM expected EXCEPT ALL FROM actual").df()
    assert (
        unexpected.empty and missing.empty
    ), f"surplus:\n{unexpected}\nmissing:\n{missing}"


def delete_last_commit(job_dir) -> None:
    """Delete the latest checkpoint commit to simulate a crash between batch write and commit."""
    commits_dir = Path(job_dir.checkpoint, "commits")
    last_batch_id = max(
        int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
    )
    (commits_dir / str(last_batch_id)).unlink()
    (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)


def read_published_records(output, decode):
    """Return ``(trigger offset, value)`` pairs ordered by output topic offset."""
    records = output.store.read(output.name, headers=RECORD_ID_SCHEMA)
    trigger_offset = col("headers.log_offset").alias("cause")
    rows = collect_multiset(
        records, "log_offset", trigger_offset, decode(col("value_bytes"))
    )
    return [row[1:] for row in sorted(rows.elements())]


def run_sum(consumer, output):
    start_sum_job(consumer, ["t"], output).awaitTermination()
    return read_published_records(output, decode_int32)
