"""Test WARC round trips, revisit records, third-party files and memory bounds."""

import gzip
import hashlib
import io
import tracemalloc
from collections import defaultdict

import pytest

from keyweave.llm import queries
from keyweave.llm.warc import archive_pages, describe_records, read_archives
from keyweave.llm.warc_format import read_chunks, write_record
from tests.llm.corpus import EDGE_CASE_TEXTS, documents
from tests.support import collect_multiset

PAGES_SCHEMA = "page_id long, url string, html string"
# Synthetic page content that mimics a WARC record boundary.
FAKE_WARC_HEADER = "\r\n\r\nWARC/1.1\r\nContent-Length: 5\r\n\r\n"


def sha256(data: bytes) -> str:
    return hashlib.sha256(data).hexdigest()


def test_chunks_reassemble_payload_and_include_running_digest(spark, tmp_path):
    htmls = [*EDGE_CASE_TEXTS, FAKE_WARC_HEADER, "x" * 1000, "é" * 150_000]
    urls = [None, "http://a.example/é b", "http://a.example/\r\nWARC-Type: revisit"]
    pages = [(n, urls[n % 3], html) for n, html in enumerate(htmls)]
    archive_dir = f"file:{tmp_path}/an archive 100%"
    assert archive_pages(
        documents(spark, pages, PAGES_SCHEMA), archive_dir, chunk_bytes=333
    ) == len(pages)
    by_page = defaultdict(list)
    for chunk in (
        read_archives(spark, archive_dir, chunk_bytes=500).orderBy("chunk_no").collect()
    ):
        by_page[int(chunk.headers["warc-page-id"])].append(chunk)
    for page_id, _, html in pages:
        payload, chunks = (html or "").encode(), by_page[page_id]
        assert b"".join(chunk.data for chunk in chunks) == payload
        assert [chunk.is_last for chunk in chunks] == [False] * (len(chunks) - 1) + [
            True
        ]
        for chunk_no, chunk in enumerate(chunks):
            assert (chunk.chunk_no, chunk.record_type) == (chunk_no, "response")
            assert chunk.running_digest == sha256(payload[: 500 * (chunk_no + 1)])


def test_duplicates_of_at_least_100_bytes_become_revisits_of_lowest_id(
    spark, tmp_path, tiny_slices
):
    large, small = "é" * 50, "x" * 99
    pages = [(n, f"http://a.example/{n}", large) for n in [*range(60, 4, -1), 7, None]]
    pages += [(1, None, small), (2, None, small), (3, None, None), (4, None, "")]
    documents(spark, pages, PAGES_SCHEMA).write.parquet(f"{tmp_path}/pages.parquet")
    result = queries.archive_round_trip(spark, str(tmp_path))
    assert collect_multiset(result) == dict.fromkeys(
        [
            *((n, 99, sha256(small.encode()), "response", None) for n in (1, 2)),
            *((n, 0, sha256(b""), "response", None) for n in (3, 4)),
            (5, 100, sha256(large.encode()), "response", None),
            *(
                (n, 100, sha256(large.encode()), "revisit", 5)
                for n in [*range(6, 61), None]
            ),
        ],
        1,
    )


def test_deduplicates_payloads_and_rejects_nonempty_output_directory(spark, tmp_path):
    pages = documents(
        spark, [(n, None, "marker" + "." * 200) for n in range(9)], PAGES_SCHEMA
    )
    archive_pages(pages, str(tmp_path))
    archive_bytes = b"".join(
        gzip.decompress(path.read_bytes()) for path in tmp_path.iterdir()
    )
    assert (
        archive_bytes.count(b"marker"),
        archive_bytes.count(b"WARC-Type: revisit"),
    ) == (1, 8)
    with pytest.raises(FileExistsError):
        archive_pages(pages, str(tmp_path))


def test_reads_uncompressed_third_party_archive_with_unresolved_revisit(
    spark, tmp_path
):
    (tmp_path / "other.warc").write_bytes(
        b"WARC/1.0\r\nwarc-type: resource\r\nWARC-Record-ID: <a>\r\nNote: two\r\n lines\r\n"
        b"Content-Length: 3\r\n\r\nabc\r\n\r\n"
        b"WARC/1.0\r\nWARC-Type: revisit\r\nWARC-Record-ID: <b>\r\nWARC-Refers-To: <gone>\r\n"
        b"Content-Length: 0\r\n\r\n\r\n\r\n"
    )
    records = describe_records(read_archives(spark, str(tmp_path)))
    assert set(
        collect_multiset(records, "record_id", "payload_digest", "headers.note")
    ) == {
        ("<a>", sha256(b"abc"), "two lines"),
        ("<b>", None, None),
    }


def test_large_record_round_trips_with_bounded_memory():
    block, archive = bytes(1 << 20), io.BytesIO()
    tracemalloc.start()
    write_record(archive, {"WARC-Type": "resource"}, 128 << 20, [block] * 128)
    archive.seek(0)
    sizes = [len(chunk["data"]) for chunk in read_chunks(archive, 1 << 20)]
    _, peak = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert sizes == [1 << 20] * 128
    assert peak < 10 << 20


@pytest.mark.parametrize(
    "damaged",
    # Deliberately corrupted archives.
    [b"no record", b"WARC/1.1\r\n\r\n", b"WARC/1.1\r\nContent-Length: 9\r\n\r\nabc"],
)
def test_read_raises_on_corrupt_archive(damaged):
    with pytest.raises((ValueError, EOFError)):
        list(read_chunks(io.BytesIO(damaged), 4))


def test_write_raises_on_content_length_mismatch():
    with pytest.raises(ValueError, match="3 bytes instead of 4"):
        write_record(io.BytesIO(), {}, 4, [b"abc"])
