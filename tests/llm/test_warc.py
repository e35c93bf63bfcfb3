import gzip
import hashlib
import io
import shutil
import zlib

import pytest
from pyspark.errors import PythonException

from doorstep.llm import queries, task_files
from doorstep.llm.definitions import ARCHIVED_PAGES_SQL
from doorstep.llm.warc import read_warc, write_warc
from doorstep.llm.warc_records import build_page_record, read_records
from doorstep.operators.frames import create_local_df
from tests.llm.corpus import (
    assert_matches_reference_sql,
    read_file_contents,
    generate_text,
    add_conflicting_columns,
)
from tests.support import collect_by_key

COLUMNS = {"page_id": "long", "url": "string", "html": "string"}
FILE_BYTES = 6_000

# Synthetic pages. One URL and one payload mimic WARC syntax to check they cannot corrupt a record.
PAGES = [
    (1, None, None),
    (2, "", ""),
    (3, "http://example.org/a b\r\nWARC-Type: revisit", "\r\n\r\nWARC/1.1\r\n\r\n"),
    (4, "http://example.org/ü", "é" * 500),
    (5, "http://example.org/5", "é" * 500),
    (6, "http://example.org/6", "e" * 999),
    (7, "http://example.org/7", "e" * 999),
    (8, "http://example.org/long", generate_text(50_000, 8)),
    *((n, "http://example.org/copy", generate_text(300, 0)) for n in range(-200, 1)),
    *((n, f"http://example.org/{n}", generate_text(200, n)) for n in range(10, 60)),
]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("warc")
    pages_df = create_local_df(
        spark, [*PAGES, PAGES[3], (None, "http://example.org", "x")], COLUMNS
    )
    write_warc(add_conflicting_columns(pages_df), str(output_dir), FILE_BYTES)
    return output_dir


def test_query_matches_reference_sql(spark, small_dir):
    assert_matches_reference_sql(
        queries.warc_archive(spark, small_dir), small_dir, ARCHIVED_PAGES_SQL
    )


def test_payloads_round_trip_and_large_duplicates_become_revisits(spark, folder):
    rows_by_id = collect_by_key(read_warc(spark, str(folder)), "page_id")
    revisits = {
        i: row.refers_to
        for i, row in rows_by_id.items()
        if row.record_type == "revisit"
    }
    assert revisits == {4: 5} | dict.fromkeys(range(-200, 0), 0)
    assert len(rows_by_id) == len(PAGES) and rows_by_id[1].url == "urn:page:1"
    for page_id, _, html in PAGES:
        payload, row = (html or "").encode(), rows_by_id[page_id]
        assert rows_by_id[revisits.get(page_id, page_id)].payload == payload
        assert row.payload_bytes == len(payload)
        assert row.payload_digest == hashlib.sha1(payload).hexdigest()


def test_files_are_sorted_and_rolled_by_size_with_one_gzip_member_per_record(
    spark, folder
):
    manifest = collect_by_key(task_files.read_manifest(spark, str(folder)), "file")
    records = []
    for name, content in read_file_contents(folder, "*.warc.gz").items():
        assert manifest[name].sha256 == hashlib.sha256(content).hexdigest()
        assert len(content) <= FILE_BYTES or manifest[name].n_records == 1
        while content:
            decompressor = zlib.decompressobj(31)
            ((headers, _),) = read_records(io.BytesIO(decompressor.decompress(content)))
            records.append(headers)
            content = decompressor.unused_data
    page_records = [record for record in records if record["warc-type"] != "warcinfo"]
    assert len(records) - len(page_records) == len(manifest) > 10
    assert [int(record["page-id"]) for record in page_records] == sorted(
        page[0] for page in PAGES
    )
    response_ids = {
        r["warc-record-id"] for r in page_records if r["warc-type"] == "response"
    }
    assert {
        r["warc-refers-to"] for r in page_records if r["warc-type"] == "revisit"
    } <= response_ids


def test_uncommitted_output_is_unreadable_and_retry_is_byte_identical(
    spark, folder, tmp_path
):
    # Simulate partial files left by a run that failed before committing.
    (tmp_path / "pages-000000-0000.warc.gz").write_bytes(b"half a file")
    (tmp_path / ".pages-000001-0000.warc.gz.lost.open").write_bytes(b"half a file")
    with pytest.raises(FileNotFoundError):
        read_warc(spark, str(tmp_path))
    pages_df = create_local_df(spark, PAGES[::-1], COLUMNS).repartition(3)
    write_warc(pages_df, str(tmp_path), FILE_BYTES)
    assert read_file_contents(tmp_path, "*.warc.gz") == read_file_contents(
        folder, "*.warc.gz"
    )
    with pytest.raises(FileExistsError):
        write_warc(pages_df, str(tmp_path), FILE_BYTES)


def test_detects_corrupted_records_and_files(spark, folder, tmp_path):
    # Both the record and the file are corrupted on purpose.
    record = gzip.decompress(
        build_page_record(1, None, b"payload", "2020-01-01T00:00:00Z", None)
    )
    for corrupted in (record.replace(b"payload", b"paylaod"), record[:-6]):
        with pytest.raises(ValueError):
            list(read_records(io.BytesIO(corrupted)))
    shutil.copytree(folder, tmp_path / "copy")
    (tmp_path / "copy/pages-000000-0000.warc.gz").write_bytes(b"")
    with pytest.raises(PythonException, match="not of the size"):
        read_warc(spark, f"{tmp_path}/copy").count()


def test_empty_input(spark, tmp_path):
    write_warc(create_local_df(spark, [], COLUMNS), str(tmp_path))
    assert read_warc(spark, str(tmp_path)).count() == 0
