"""Read and write web archives (WARC). Tasks stream whole files through Arrow's filesystem API."""

from __future__ import annotations

import hashlib
import io
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import chain
from string import punctuation
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import regexp_extract
from pyspark.sql.pandas.types import from_arrow_schema

from tickloom.functions.columns import aliased_columns, project
from tickloom.llm import warc_format
from tickloom.llm.corpus import join_by_id, deduplicate_by_id, null_to_empty
from tickloom.llm.scratch import ScratchSpace
from tickloom.operators.joins import join_skewed
from tickloom.storage import StoragePath

_RECORD_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "offset": pa.int64(),
        "record_id": pa.string(),
        "record_type": pa.string(),
        "url": pa.string(),
        "refers_to": pa.string(),
        "headers": pa.map_(pa.string(), pa.string()),
        "payload": pa.binary(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "fault": pa.string(),
    }
)
_BATCH_BYTES = 4 << 20
_BATCH_RECORDS = 2048
_BUFFER_BYTES = 1 << 20
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def write_archives(
    pages: DataFrame,
    output_dir: str,
    min_revisit_bytes: int = 1000,
    captured_at: datetime | None = None,
) -> int:
    """Write one record per (``page_id``, ``url``, ``html``) row to a new directory and return the record count.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the highest id becomes a
    response record, and the others become revisit records that refer to it and have no payload. Each task writes
    one hidden temporary file and renames it on completion, so task retries leave no partial or duplicate archives.

    Null html is treated as empty, a null or empty URL becomes ``about:blank``, and characters not allowed in a
    header are percent-encoded. Pages are deduplicated with ``deduplicate_by_id``, other columns are ignored, and
    empty input produces an empty directory. ``captured_at`` sets the record date and defaults to the current time.
    """
    target = StoragePath(pages.sparkSession, output_dir)
    if target.names():
        raise FileExistsError(f"{output_dir} is not empty")
    target.make_folder()
    uri, crawl_id = target.uri(), uuid.uuid4()
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in batches
            for i in range(0, len(batch), 64)
            for row in batch.slice(i, 64).to_pylist()
        )
        if (first_row := next(rows, None)) is None:
            return
        fs, path = FileSystem.from_uri(uri)
        temp_path = f"{path}/.{uuid.uuid4().hex}.part"
        count = 0
        with fs.open_output_stream(
            temp_path, compression=None, buffer_size=_BUFFER_BYTES
        ) as file:
            for count, page in enumerate(chain([first_row], rows), 1):
                file.write(_build_page_record(page, crawl_id, date))
        fs.move(
            temp_path, f"{path}/pages-{TaskContext.get().partitionId():06d}.warc.gz"
        )
        yield pa.record_batch({"record_cnt": [count]})

    pages = deduplicate_by_id(pages.select("page_id", "url", "html"), "page_id", "html")
    pages = pages.select(
        "page_id", "url", null_to_empty("html").cast("binary").alias("payload")
    )
    with ScratchSpace() as scratch:
        large_pages = pages.where(f"length(payload) >= {min_revisit_bytes}")
        digests = scratch.table(
            project(large_pages, "page_id", digest="unhex(sha2(payload, 256))")
        )
        originals = digests.groupBy("digest").agg(
            *aliased_columns(original="max(page_id)", copy_cnt="count(*)")
        )
        revisits = join_skewed(
            digests, originals.where("copy_cnt > 1"), ["digest"]
        ).where("page_id < original")
        records = join_by_id(
            pages,
            scratch.table(revisits.select("page_id", "original")),
            "left",
            "page_id",
        )
        return (
            records.mapInArrow(write_partition, "record_cnt long")
            .agg(F.sum("record_cnt"))
            .first()[0]
            or 0
        )


def read_archives(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read each ``*.warc.gz`` file in a directory sequentially, verify digests, and return one row per record.

    ``payload`` is the content after any HTTP header, or null for a revisit. ``payload_bytes`` and the
    hexadecimal ``payload_digest`` describe the full payload, even for revisits. Corrupt records are not skipped
    and do not fail the read: each produces a row whose ``fault`` is ``truncated``, ``bad_gzip``, ``bad_framing``,
    ``bad_block_digest`` or ``bad_payload_digest``. A directory with no archives returns an empty DataFrame.
    """
    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.warc.gz")
        .load(input_dir)
    )
    return files.select("_metadata.file_path").mapInArrow(
        _read_files, from_arrow_schema(_RECORD_SCHEMA)
    )


def extract_page_id(record_id: Column | str) -> Column:
    """Extract the page id from a record id generated by ``write_archives``; return null for other record ids."""
    return regexp_extract(record_id, r"#page=(-?\d+)>$", 1).try_cast("long")


def _build_page_record(page: dict, crawl_id: uuid.UUID, date: str) -> bytes:
    payload = page["payload"]
    original_id = page["original"]
    http_fields = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(payload),
    }
    http_header = warc_format.build_header_block("HTTP/1.1 200 OK", http_fields)
    fields = {
        "WARC-Type": "response" if original_id is None else "revisit",
        "WARC-Record-ID": f"<{crawl_id.urn}#page={page['page_id']}>",
        "WARC-Date": date,
        "WARC-Target-URI": quote(page["url"] or "about:blank", safe=punctuation),
        "WARC-Payload-Digest": warc_format.compute_digest(payload),
        "Content-Type": "application/http; msgtype=response",
    }
    if original_id is None:
        return warc_format.compress_record(fields, http_header + payload)
    fields |= {
        "WARC-Profile": _REVISIT_PROFILE,
        "WARC-Refers-To": f"<{crawl_id.urn}#page={original_id}>",
    }
    return warc_format.compress_record(fields, http_header)


def _read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows, buffered_bytes = [], 0
    for uri in chain.from_iterable(batch["file_path"].to_pylist() for batch in batches):
        fs, path = FileSystem.from_uri(uri)
        with io.BufferedReader(fs.open_input_file(path), _BUFFER_BYTES) as file:
            for record in warc_format.read_records(file):
                rows.append(_record_to_row(uri, record))
                buffered_bytes += len(record.payload or b"")
                if buffered_bytes >= _BATCH_BYTES or len(rows) >= _BATCH_RECORDS:
                    yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)
                    rows, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)


def _record_to_row(uri: str, record: warc_format.Record) -> dict:
    headers, payload = record.headers, record.payload
    if record.fault is None and "warc-payload-digest" in headers:
        digest = warc_format.parse_digest(headers["warc-payload-digest"])[1].hex()
    else:
        digest = None if payload is None else hashlib.sha1(payload).hexdigest()
    return {
        "file": uri,
        "offset": record.offset,
        "record_id": headers.get("warc-record-id"),
        "record_type": headers.get("warc-type"),
        "url": headers.get("warc-target-uri"),
        "refers_to": headers.get("warc-refers-to"),
        "headers": headers,
        "payload": payload,
        "payload_bytes": (
            warc_format.parse_content_length(record.http_headers)
            if payload is None
            else len(payload)
        ),
        "payload_digest": digest,
        "fault": record.fault,
    }
