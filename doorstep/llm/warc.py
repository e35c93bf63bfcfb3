"""Write and read pages as a sharded WARC archive that is byte-identical on any cluster."""

import hashlib
import io
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from itertools import batched

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, isnull, struct
from pyspark.sql.pandas.types import from_arrow_schema

from doorstep.llm import task_files, warc_records
from doorstep.llm.batches import slice_batches
from doorstep.llm.steps import (
    compute_range_boundaries,
    join_salted,
    deduplicate_by_id,
    range_partition_and_sort,
    checkpoint_and_clean_shuffle,
)

FILE_BYTES = 8 * 2**20
MIN_REVISIT_BYTES = 1000
DEFAULT_CAPTURE_TIME = datetime(1970, 1, 1, tzinfo=UTC)

# Target uncompressed size of each task's partition, as a multiple of the file size limit.
_RANGE_FACTOR = 4
_HEADER_BYTES = 500
_RECORDS_PER_BATCH = 256
_MANIFEST_SCHEMA = pa.schema(
    {
        "id_range": pa.int32(),
        "file": pa.string(),
        "first_page_id": pa.int64(),
        "last_page_id": pa.int64(),
        "n_records": pa.int64(),
        "n_bytes": pa.int64(),
        "sha256": pa.string(),
    }
)
_RECORD_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "record_type": pa.string(),
        "refers_to": pa.int64(),
        "payload": pa.binary(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "file": pa.string(),
    }
)


def write_warc(
    pages: DataFrame,
    folder: str,
    max_file_bytes: int = FILE_BYTES,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    captured_at: datetime = DEFAULT_CAPTURE_TIME,
) -> None:
    """Commit one record per page (``page_id``, ``url``, ``html``) to a new folder, sorted by id.

    The payload is the UTF-8 HTML, or empty if null; a missing URL defaults to ``urn:page:<id>``.
    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest
    id is stored and the others become revisit records. Files roll over before exceeding
    ``max_file_bytes``, so only a single-page file can be larger. Record ids, lengths and digests are
    derived from the content.
    """
    if max_file_bytes < 1:
        raise ValueError("file_bytes must be positive")
    uri = task_files.resolve_uri(pages.sparkSession, folder)
    date = captured_at.astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    columns = [
        "bigint(page_id) AS page_id",
        "url",
        "binary(ifnull(html, '')) AS payload",
    ]
    pages = deduplicate_by_id(pages.selectExpr(*columns), "page_id", "payload")
    is_revisit_candidate = f"length(payload) >= {min_revisit_bytes}"
    digests_df = checkpoint_and_clean_shuffle(
        pages.selectExpr(
            "page_id",
            "url",
            f"length(payload) + {_HEADER_BYTES}L AS record_bytes",
            f"if({is_revisit_candidate}, unhex(sha2(payload, 256)), NULL) AS digest",
        )
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in _write_rolling_files(
            _iter_gzip_members(batches, date), uri, max_file_bytes, date
        ):
            yield pa.record_batch([[value] for value in entry], _MANIFEST_SCHEMA)

    # Sort a marker row before each revisit instead of joining, so payloads are not shuffled twice.
    with_markers_df = pages.unionByName(
        _find_revisits(digests_df), allowMissingColumns=True
    )
    boundaries = compute_range_boundaries(
        digests_df, "page_id", "record_bytes", _RANGE_FACTOR * max_file_bytes
    )
    sorted_df = range_partition_and_sort(
        with_markers_df, "page_id", boundaries, isnull("refers_to")
    )
    task_files.commit_files(
        sorted_df.mapInArrow(write_partition, from_arrow_schema(_MANIFEST_SCHEMA)),
        folder,
    )


def read_warc(spark: SparkSession, folder: str) -> DataFrame:
    """Read the response and revisit records of a committed archive. A corrupt file fails the job.

    For revisit records, ``payload`` is null, and ``payload_bytes`` and ``payload_digest`` (hex
    SHA-1) describe the original page identified by ``refers_to``.
    """

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for entry in batch.to_pylist():
                for rows in batched(_read_file(entry), _RECORDS_PER_BATCH):
                    yield pa.record_batch(list(map(list, zip(*rows))), _RECORD_SCHEMA)

    manifest = task_files.repartition_by_id_range(
        task_files.read_manifest(spark, folder)
    )
    return manifest.mapInArrow(read_partition, from_arrow_schema(_RECORD_SCHEMA))


def _find_revisits(digests_df: DataFrame) -> DataFrame:
    """Return each revisit's ``page_id`` with the original page's ``url`` and id (``refers_to``)."""
    candidates_df = digests_df.where("digest IS NOT NULL")
    originals_df = checkpoint_and_clean_shuffle(
        candidates_df.groupBy("digest")
        .agg(count("*").alias("n"), F.max(struct("page_id", "url")).alias("original"))
        .where("n > 1")
    )
    return (
        join_salted(
            candidates_df.select("page_id", "digest"),
            originals_df,
            ["digest"],
            "n",
            by="page_id",
        )
        .where("page_id != original.page_id")
        .selectExpr("page_id", "original.url", "original.page_id AS refers_to")
    )


def _iter_gzip_members(
    batches: Iterable[pa.RecordBatch], date: str
) -> Iterator[tuple[int, int, bytes]]:
    """Yield the range id, page id and gzipped record for each page in a partition."""
    original = None
    for batch in slice_batches(batches, "payload"):
        columns = batch.select(
            ["id_range", "page_id", "url", "payload", "refers_to"]
        ).to_pydict()
        for id_range, page_id, url, payload, refers_to in zip(*columns.values()):
            if refers_to is not None:
                original = (refers_to, url)
                continue
            yield id_range, page_id, warc_records.build_page_record(
                page_id, url, payload, date, original
            )
            original = None


def _write_rolling_files(
    members: Iterator[tuple[int, int, bytes]],
    folder_uri: str,
    max_file_bytes: int,
    date: str,
) -> Iterator[tuple]:
    """Write one partition's records to size-limited files and yield a manifest row per file."""
    (id_range, page_id, member), part = next(members, (None, None, None)), 0
    while member:
        file_name = f"pages-{id_range:06d}-{part:04d}.warc.gz"
        warcinfo = warc_records.build_warcinfo_record(file_name, date)
        first_page_id = page_id
        n_records = 0
        n_bytes = len(warcinfo)
        digest = hashlib.sha256(warcinfo)
        with task_files.created(folder_uri, file_name) as file:
            file.write(warcinfo)
            while member and (not n_records or n_bytes + len(member) <= max_file_bytes):
                file.write(member)
                digest.update(member)
                last_page_id, n_records, n_bytes = (
                    page_id,
                    n_records + 1,
                    n_bytes + len(member),
                )
                _, page_id, member = next(members, (None, None, None))
        yield id_range, file_name, first_page_id, last_page_id, n_records, n_bytes, digest.hexdigest()
        part += 1


def _read_file(entry: dict) -> Iterator[tuple]:
    with task_files.open_input_file(entry["uri"]) as file:
        if file.size() != entry["n_bytes"]:
            raise ValueError(f"{entry['file']} is not of the size that was committed")
        stream = io.BufferedReader(pa.CompressedInputStream(file, "gzip"), 2**20)
        for fields, block in warc_records.read_records(stream):
            if fields["warc-type"] == "warcinfo":
                continue
            http_headers, payload = warc_records.parse_http_response(block)
            refers_to = fields.get(warc_records.REFERS_TO_PAGE_ID.lower())
            yield (
                int(fields[warc_records.PAGE_ID.lower()]),
                fields["warc-target-uri"],
                fields["warc-type"],
                int(refers_to) if refers_to else None,
                None if refers_to else payload,
                int(http_headers["content-length"]),
                warc_records.digest_to_hex(fields["warc-payload-digest"]),
                entry["file"],
            )
