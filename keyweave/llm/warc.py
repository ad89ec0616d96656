"""Read and write WARC archives as DataFrames of chunks, so no task buffers a whole record.

A payload consists of the rows with its ``record_id``, ordered by ``chunk_no``. Tasks stream
archives through PyArrow file systems, so a path may be local, on HDFS or in an object store.
"""

from collections.abc import Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import chain, groupby
from operator import itemgetter
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    btrim,
    coalesce,
    col,
    concat,
    explode,
    floor,
    greatest,
    isnull,
    length,
    lit,
    map_filter,
    map_from_arrays,
    md5,
    regexp_replace,
    sequence,
    sha2,
    struct,
    substring,
    to_json,
    try_element_at,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from keyweave.files import list_names, make_folder, qualify_path
from keyweave.llm.tables import ScratchSpace, salted_join, materialize_table
from keyweave.llm.warc_format import read_chunks, write_record

CHUNK_BYTES = 1 << 20

# Standard WARC profile for a revisit whose payload is identical to an earlier record's.
_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_HTTP_HEAD = (
    "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "
)

_BATCH_BYTES = 4 << 20
_BATCH_ROWS = 4096
_READ_SCHEMA = pa.schema(
    {
        "archive": pa.string(),
        "headers": pa.map_(pa.string(), pa.string()),
        "http_head": pa.binary(),
        "chunk_no": pa.int64(),
        "data": pa.binary(),
        "running_bytes": pa.int64(),
        "running_digest": pa.string(),
        "is_last": pa.bool_(),
    }
)


def read_archives(
    spark: SparkSession, path: str, chunk_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """Read all ``.warc`` and ``.warc.gz`` files under ``path``, with one row per payload chunk.

    Each row has ``record_id``, ``record_type``, ``archive``, ``headers`` (lowercase names),
    ``http_head``, ``chunk_no`` and up to ``chunk_bytes`` of the payload as ``data``.
    ``running_bytes`` and ``running_digest`` (SHA-256) are cumulative, so on the ``is_last`` row
    they cover the full payload. An empty payload produces one empty chunk, an empty directory
    produces no rows, and a corrupt archive fails the job.
    """
    archives = (
        spark.read.format("binaryFile")
        .options(pathGlobFilter="*.{warc,warc.gz}", recursiveFileLookup=True)
        .load(path)
        .select("path")
    )
    chunks = archives.mapInArrow(
        partial(_read_files, chunk_bytes), from_arrow_schema(_READ_SCHEMA)
    )
    return chunks.select(
        get_header("warc-record-id").alias("record_id"),
        get_header("warc-type").alias("record_type"),
        "*",
    )


def get_header(name: str) -> Column:
    """Return the value of ``name`` in the ``headers`` column, or null if it is missing."""
    return try_element_at("headers", lit(name.lower()))


def describe_records(chunks: DataFrame) -> DataFrame:
    """Return ``record_id``, ``record_type``, ``headers`` and payload metadata for each record.

    ``payload_bytes`` and ``payload_digest`` are computed from the data, not taken from the headers.
    A revisit inherits both from the record it refers to, and gets that record's headers as
    ``original_headers``; all three are null if that record is not in ``chunks``.
    """
    last_chunks = chunks.where("is_last").select(
        "record_id",
        "record_type",
        "headers",
        col("running_bytes").alias("payload_bytes"),
        col("running_digest").alias("payload_digest"),
    )
    records = materialize_table(last_chunks, "warc-records")
    is_revisit = col("record_type").eqNullSafe("revisit")
    non_revisits = records.where(~is_revisit)
    revisits = records.where(is_revisit).select(
        "record_id",
        "record_type",
        "headers",
        get_header("warc-refers-to").alias("original_id"),
    )
    originals = non_revisits.dropDuplicates(["record_id"]).select(
        col("record_id").alias("original_id"),
        "payload_bytes",
        "payload_digest",
        col("headers").alias("original_headers"),
    )
    resolved = salted_join(revisits, originals, ["original_id"], "record_id", "left")
    return resolved.drop("original_id").unionByName(
        non_revisits, allowMissingColumns=True
    )


def write_archives(records: DataFrame, chunks: DataFrame, path: str) -> int:
    """Write gzipped archives to a new or empty directory and return the number of records written.

    ``records`` has ``record_id``, ``headers`` (a map), ``http_head`` and ``payload_bytes``;
    ``chunks`` has ``record_id``, ``chunk_no`` and ``data``. Duplicate rows are dropped. Chunks are
    ignored if their record is missing or has no payload; otherwise their sizes must sum to
    ``payload_bytes``. Each shuffle partition is committed atomically as one archive, and task
    retries are idempotent.
    """
    spark = records.sparkSession
    if list_names(spark, path):
        raise FileExistsError(f"{path} is not empty")
    make_folder(spark, path)
    header_rows = records.select(
        "record_id",
        lit(-1).cast("long").alias("chunk_no"),
        col("http_head").alias("data"),
        "headers",
        "payload_bytes",
    )
    record_counts = (
        header_rows.unionByName(
            chunks.select("record_id", "chunk_no", "data"), allowMissingColumns=True
        )
        .repartition("record_id")
        .sortWithinPartitions("record_id", "chunk_no")
        .mapInArrow(partial(_write_file, qualify_path(spark, path)), "records long")
    )
    return record_counts.agg(F.sum("records")).first()[0] or 0


def archive_pages(
    pages: DataFrame,
    path: str,
    min_revisit_bytes: int = 100,
    chunk_bytes: int = CHUNK_BYTES,
    captured_at: datetime | None = None,
) -> int:
    """Write pages (``page_id``, ``url``, ``html``) to WARC archives, deduplicating payloads.

    Among pages with identical payloads of at least ``min_revisit_bytes``, the lowest id is written
    as a response and the rest as revisits of it. The id is stored in the ``WARC-Page-ID`` header.
    Null ids sort last, null html is treated as empty, and a null url falls back to the record id.
    Rows are deduplicated on all three columns, and other columns are ignored. Large pages are split
    into chunks, and empty input leaves the directory empty.
    """
    payload = coalesce("html", lit("")).cast("binary")
    record_key = to_json(struct("page_id", "url", xxhash64(payload).alias("payload")))
    uuid = regexp_replace(
        md5(record_key), "(.{8})(.{4})(.{4})(.{4})(.{12})", "$1-$2-$3-$4-$5"
    )
    captures = pages.select(
        concat(lit("<urn:uuid:"), uuid, lit(">")).alias("record_id"),
        col("page_id").cast("long"),
        "url",
        payload.alias("payload"),
    )
    last_chunk = floor(greatest(length("payload") - 1, lit(0)) / chunk_bytes)
    start = (col("chunk_no") * chunk_bytes + 1).cast("int")
    chunks = captures.withColumn(
        "chunk_no", explode(sequence(lit(0), last_chunk))
    ).select(
        "record_id", "chunk_no", substring("payload", start, chunk_bytes).alias("data")
    )
    metadata = captures.select(
        "record_id",
        "page_id",
        coalesce("url", btrim("record_id", lit("<>"))).alias("url"),
        length("payload").cast("long").alias("length"),
        sha2("payload", 256).alias("digest"),
    )
    with ScratchSpace(pages.sparkSession, "warc") as scratch:
        metadata = scratch.table(metadata)
        sort_key = struct(
            isnull("page_id").alias("unnumbered"), "page_id", "record_id", "url"
        )
        originals = scratch.table(
            metadata.where(col("length") >= min_revisit_bytes)
            .groupBy("digest")
            .agg(F.min(sort_key).alias("original"), F.count("*").alias("copies"))
            .where(col("copies") > 1)
        )
        joined = salted_join(metadata, originals, ["digest"], "record_id", "left")
        return write_archives(
            _build_page_records(joined, captured_at or datetime.now(UTC)), chunks, path
        )


def _build_page_records(pages: DataFrame, captured_at: datetime) -> DataFrame:
    is_revisit = col("original.record_id") != col("record_id")
    date = lit(captured_at.astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ"))
    fields = {
        "WARC-Type": when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": col("record_id"),
        "WARC-Date": date,
        "WARC-Target-URI": col("url"),
        "WARC-Page-ID": col("page_id").cast("string"),
        "WARC-Payload-Digest": concat(lit("sha256:"), "digest"),
        "WARC-Profile": when(is_revisit, _IDENTICAL_PAYLOAD_PROFILE),
        "WARC-Refers-To": when(is_revisit, col("original.record_id")),
        "WARC-Refers-To-Target-URI": when(is_revisit, col("original.url")),
        "WARC-Refers-To-Date": when(is_revisit, date),
        "Content-Type": lit("application/http; msgtype=response"),
    }
    headers = map_from_arrays(lit(list(fields)), array(*fields.values()))
    http_head = concat(lit(_HTTP_HEAD), col("length").cast("string"), lit("\r\n\r\n"))
    return pages.select(
        "record_id",
        map_filter(headers, lambda _, value: value.isNotNull()).alias("headers"),
        http_head.cast("binary").alias("http_head"),
        when(is_revisit, 0).otherwise(col("length")).alias("payload_bytes"),
    )


def _resolve_filesystem(path: str) -> tuple[FileSystem, str]:
    """Resolve a Hadoop path to a PyArrow file system and path.

    Hadoop leaves special characters unescaped, whereas PyArrow expects a percent-encoded URI.
    """
    return FileSystem.from_uri(quote(path, "/:@"))


def _write_file(
    folder: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Stream a partition's rows, sorted by record and chunk, into a single archive."""
    rows = (row for batch in batches for row in batch.to_pylist())
    first_row = next(rows, None)
    if first_row is None:
        return
    task = TaskContext.get()
    file_system, location = _resolve_filesystem(folder)
    temp_path = f"{location}/_writing-{task.taskAttemptId()}"
    count = 0
    with file_system.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    ) as out:
        for _, record_rows in groupby(
            chain([first_row], rows), itemgetter("record_id")
        ):
            chunks = (
                next(group) for _, group in groupby(record_rows, itemgetter("chunk_no"))
            )
            header_row = next(chunks)
            if header_row["headers"] is None:
                continue
            headers = {
                k: v for k, v in header_row["headers"] if k.lower() != "content-length"
            }
            payload = (chunk["data"] for chunk in chunks if header_row["payload_bytes"])
            block_bytes = len(header_row["data"]) + header_row["payload_bytes"]
            write_record(
                out, headers, block_bytes, chain([header_row["data"]], payload)
            )
            count += 1
    file_system.move(temp_path, f"{location}/archive-{task.partitionId():05d}.warc.gz")
    yield pa.record_batch({"records": pa.array([count], pa.int64())})


def _read_files(
    chunk_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Stream a partition's archives as record batches of bounded size."""
    buffer, buffered_bytes = [], 0
    for path in (path for batch in batches for path in batch["path"].to_pylist()):
        file_system, location = _resolve_filesystem(path)
        with file_system.open_input_file(location) as archive:
            for chunk in read_chunks(archive, chunk_bytes):
                buffer.append({"archive": path, **chunk})
                buffered_bytes += len(chunk["data"])
                if buffered_bytes >= _BATCH_BYTES or len(buffer) >= _BATCH_ROWS:
                    yield pa.RecordBatch.from_pylist(buffer, _READ_SCHEMA)
                    buffer, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(buffer, _READ_SCHEMA)
