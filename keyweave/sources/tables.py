"""Input table schemas, and readers that use explicit schemas instead of schema inference."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from keyweave.files import glob_exists, exists

RECORD_ID_SCHEMA = "topic string, partition_id bigint, log_offset bigint"
RECORDS_SCHEMA = (
    f"{RECORD_ID_SCHEMA}, record_ts timestamp, key_bytes binary, value_bytes binary"
)
UPDATES_SCHEMA = "seq bigint, record_key string, record_value int, record_ts timestamp"
REQUESTS_SCHEMA = "seq bigint, record_key string, requested_at timestamp"
COMMITS_SCHEMA = (
    "seq bigint, group_id string, topic string, partition_id bigint, committed_offset bigint,"
    " committed_at timestamp"
)
CHECKPOINTS_SCHEMA = (
    "seq bigint, source_cluster string, group_id string, topic string, partition_id bigint,"
    " upstream_offset bigint, downstream_offset bigint, emitted_at timestamp"
)
GROUPS_SCHEMA = "group_id string, topics array<string>, offset_reset string"


def read_table(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a Parquet file or folder tree, selecting exactly the columns in ``schema``."""
    columns = column_names(schema)
    reader = spark.read.schema(schema).options(
        **_get_layout_options(spark, path, columns)
    )
    return reader.parquet(path).select(columns)


def stream_table(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a table as a stream, like ``read_table``. A folder may start empty, but it must exist.

    Each micro-batch reads all files added since the previous one, so the order of rows and files
    that are available at the same time does not matter.
    """
    if not exists(spark, path):
        raise FileNotFoundError(f"there is nothing to stream at {path}")
    columns = column_names(schema)
    reader = spark.readStream.schema(schema).options(
        **_get_layout_options(spark, path, columns)
    )
    # Spark streams a literal path only if it is a folder, but a glob can also match a single file.
    parent, separator, name = path.rstrip("/").rpartition("/")
    return reader.parquet(f"{parent}{separator}{{{name}}}").select(columns)


def column_names(schema: str) -> list[str]:
    """Return the column names in a DDL schema string."""
    return StructType.fromDDL(schema).names


def _get_layout_options(
    spark: SparkSession, path: str, columns: list[str]
) -> dict[str, str]:
    """Choose partition discovery or recursive file lookup, as Spark cannot combine them."""
    if glob_exists(spark, f"{path}/{{{','.join(columns)}}}=*"):
        return {"basePath": path}
    return {"recursiveFileLookup": "true"}
