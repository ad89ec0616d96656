"""Helpers for directories and scratch space on the cluster's shared file system."""

import tempfile
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR = "spark.checkpoint.dir"


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = _resolve_filesystem(spark, path)
    return fs.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified ``path``, with the scheme and host that Spark would use."""
    fs, hadoop_path = _resolve_filesystem(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def glob_exists(spark: SparkSession, pattern: str) -> bool:
    """Return whether any file or directory matches a glob pattern."""
    fs, hadoop_path = _resolve_filesystem(spark, pattern)
    return bool(fs.globStatus(hadoop_path))


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Return the names of a directory's direct children, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve_filesystem(spark, path)
    if not fs.exists(hadoop_path):
        return []
    return [status.getPath().getName() for status in fs.listStatus(hadoop_path)]


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a directory and its parents if they do not exist."""
    fs, hadoop_path = _resolve_filesystem(spark, path)
    fs.mkdirs(hadoop_path)


def empty_dataframe(spark: SparkSession, schema: str) -> DataFrame:
    """Return a DataFrame that the optimizer recognizes as an empty relation."""
    return spark.createDataFrame([], schema).limit(0)


class NewFolder:
    """Handle to a directory written by this run. Directories are only deleted through a handle."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path = path

    def remove(self) -> None:
        """Delete the directory recursively."""
        fs, hadoop_path = _resolve_filesystem(self._spark, self._path)
        fs.delete(hadoop_path, True)


def write_once(
    rows: DataFrame, path: str, partition_by: Sequence[str] = (), **options: str | int
) -> NewFolder | None:
    """Write a Parquet directory atomically; do nothing if it already exists.

    The files are written to a hidden staging directory that is then renamed, so readers never see
    partial output and a retry after a crash needs no cleanup. Like Spark's own streaming
    checkpoints, this requires a file system with atomic rename.
    """
    spark = rows.sparkSession
    if exists(spark, path):
        return None
    fs, hadoop_path = _resolve_filesystem(spark, path)
    staging_path = f"{hadoop_path.getParent()}/_writing-{uuid.uuid4().hex}"
    rows.write.options(**options).partitionBy(*partition_by).parquet(staging_path)
    if exists(spark, path) or not fs.rename(
        _resolve_filesystem(spark, staging_path)[1], hadoop_path
    ):
        raise OSError(f"could not complete {path}; is another job writing to it?")
    return NewFolder(spark, path)


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """Create an empty directory shared by all executors and deleted on application exit."""
    path = f"{_get_scratch_root(spark)}/{label}-{uuid.uuid4().hex}"
    fs, hadoop_path = _resolve_filesystem(spark, path)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return path


def write_and_read(
    rows: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write a new Parquet table and read it back. Fails if ``path`` exists."""
    rows.write.partitionBy(*partition_by).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path).select(rows.columns)


def materialize(
    rows: DataFrame, label: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Materialize ``rows`` in a scratch table to truncate lineage and survive executor loss."""
    return write_and_read(
        rows, f"{create_scratch_folder(rows.sparkSession, label)}/table", partition_by
    )


@contextmanager
def spilled(rows: DataFrame, parent: str) -> Iterator[DataFrame]:
    """Materialize ``rows`` in a hidden table under ``parent``, deleted when the context exits.

    Unlike caching, this uses no memory and lets each reader prune columns.
    """
    path = f"{parent}/_writing-{uuid.uuid4().hex}"
    try:
        yield write_and_read(rows, f"{path}/table")
    finally:
        NewFolder(rows.sparkSession, path).remove()


def _get_scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if sc.master.split("[")[0] != "local":
        raise RuntimeError(f"set {CHECKPOINT_DIR} to a folder that all executors share")
    temp_dir = tempfile.mkdtemp(prefix="keyweave-")
    fs, hadoop_path = _resolve_filesystem(spark, temp_dir)
    fs.deleteOnExit(hadoop_path)
    sc.setCheckpointDir(temp_dir)
    return sc.getCheckpointDir()


def _resolve_filesystem(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
