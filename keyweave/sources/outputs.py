"""Output tables that support safe retries and reruns without deleting data."""

from pyspark.sql import DataFrame, SparkSession

from keyweave.files import glob_exists, list_names, empty_dataframe, write_once
from keyweave.sources.tables import column_names, read_table, stream_table


class BatchLog:
    """An append-only table partitioned by batch id. Appending a batch is idempotent."""

    def __init__(self, spark: SparkSession, path: str, schema: str):
        self._spark = spark
        self._path = path
        self._schema = schema

    def append(self, df: DataFrame, batch_id: int) -> None:
        """Append ``df`` atomically."""
        write_once(
            df.select(column_names(self._schema)), f"{self._path}/batch_id={batch_id}"
        )

    def read(self) -> DataFrame:
        """Return all rows, including the ``batch_id`` column."""
        schema = f"{self._schema}, batch_id bigint"
        if not glob_exists(self._spark, f"{self._path}/batch_id=*"):
            return empty_dataframe(self._spark, schema)
        return read_table(self._spark, self._path, schema)

    def stream(self) -> DataFrame:
        """Read the table as a stream for a downstream job."""
        return stream_table(self._spark, self._path, self._schema)


class RunTable:
    """The output of a batch job, in which each run supersedes the previous one.

    With ``partition_by``, a run supersedes only the partitions it writes. Readers switch to a run
    atomically when it completes. Superseded folders are left for the owner to archive or delete.

    Runs are stored in the ``_runs`` subfolder, which Parquet readers skip. Reading ``path``
    directly therefore fails instead of mixing rows from several runs.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        partition_by: str | None = None,
    ):
        self._spark = spark
        self._path = f"{path}/_runs"
        self._schema = schema
        self._partition_by = [partition_by] if partition_by else []

    def replace(self, df: DataFrame) -> DataFrame:
        """Write ``df`` as the next run and return the updated table."""
        run_id = max(self._runs(), default=0) + 1
        write_once(
            df.select(column_names(self._schema)),
            self._folder(run_id),
            self._partition_by,
        )
        return self.read()

    def read(self) -> DataFrame:
        """Return the rows that no later run has superseded."""
        folders = self._current_folders()
        if not folders:
            return empty_dataframe(self._spark, self._schema)
        reader = self._spark.read.schema(self._schema).option("basePath", self._path)
        return reader.parquet(*folders).select(column_names(self._schema))

    def _current_folders(self) -> list[str]:
        run_paths = [self._folder(run_id) for run_id in self._runs()]
        if not self._partition_by:
            return run_paths[-1:]
        latest_by_partition = {
            name: path
            for path in run_paths
            for name in list_names(self._spark, path)
            if "=" in name
        }
        return [f"{path}/{name}" for name, path in latest_by_partition.items()]

    def _runs(self) -> list[int]:
        names = list_names(self._spark, self._path)
        return sorted(
            int(name.removeprefix("run=")) for name in names if name.startswith("run=")
        )

    def _folder(self, run_id: int) -> str:
        return f"{self._path}/run={run_id}"
