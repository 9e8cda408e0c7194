"""Tests for WARC round trips and deliberately corrupted files. All pages are synthetic."""

import gzip
import hashlib
import io
import random

import pytest

from tests.compare import collect_sorted_tuples
from tests.llm.corpora import EDGE_CASE_TEXTS, table
from tickloom.llm.warc import extract_page_id, read_archives, write_archives
from tickloom.llm.warc_format import compress_record, compute_digest, read_records

SCHEMA = "page_id long, url string, html string"


def resource(payload: bytes, **headers) -> bytes:
    return compress_record({"WARC-Type": "resource", **headers}, payload)


def replace_in_gzip_member(member: bytes, old: bytes, new: bytes) -> bytes:
    return gzip.compress(gzip.decompress(member).replace(old, new))


def outcomes(data: bytes) -> list:
    return [record.fault or record.payload for record in read_records(io.BytesIO(data))]


def test_round_trip_stores_large_duplicates_as_revisits_of_last_copy(
    spark, tmp_path, as_if_large
):
    forged_record = "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n"
    html_bodies = [
        *EDGE_CASE_TEXTS,
        forged_record,
        random.Random(0).randbytes(3_000_000).hex(),
        *["é" * 500, "x" * 999] * 50,
    ]
    rows = [
        (page_id, f"https://example.com/{page_id}", html)
        for page_id, html in enumerate(html_bodies)
    ]
    output_dir = tmp_path / "with space"
    assert write_archives(
        table(spark, [*rows, rows[-1], (None, None, "no id")], SCHEMA), str(output_dir)
    ) == len(rows)

    def build_expected_row(page_id, html):
        payload = (html or "").encode()
        original_id = (
            len(rows) - 2 if len(payload) == 1000 and page_id < len(rows) - 2 else None
        )
        type_and_payload = ("revisit", None) if original_id else ("response", payload)
        return (
            page_id,
            original_id,
            *type_and_payload,
            len(payload),
            hashlib.sha1(payload).hexdigest(),
            None,
        )

    records_df = read_archives(spark, str(output_dir))
    records_df = records_df.withColumns(
        {"page": extract_page_id("record_id"), "original": extract_page_id("refers_to")}
    )
    actual = collect_sorted_tuples(
        records_df,
        "page",
        "original",
        "record_type",
        "payload",
        "payload_bytes",
        "payload_digest",
        "fault",
    )
    assert actual == [build_expected_row(page_id, html) for page_id, _, html in rows]
    assert len(set(collect_sorted_tuples(records_df, "file", "offset"))) == len(rows)
    assert all(
        gzip.decompress(file.read_bytes()).startswith(b"WARC/1.1\r\n")
        for file in output_dir.iterdir()
    )


def test_url_cannot_inject_headers(spark, tmp_path):
    rows = [(1, "http://example.com/é \r\nWARC-Type: revisit", "x"), (2, None, "x")]
    write_archives(table(spark, rows, SCHEMA), str(tmp_path))
    expected_urls = [
        "about:blank",
        "http://example.com/%C3%A9%20%0D%0AWARC-Type:%20revisit",
    ]
    assert collect_sorted_tuples(
        read_archives(spark, str(tmp_path)), "url", "record_type"
    ) == [(url, "response") for url in expected_urls]
    with pytest.raises(FileExistsError):
        write_archives(table(spark, rows, SCHEMA), str(tmp_path))


@pytest.mark.parametrize(
    ("damaged", "fault"),
    [
        (
            replace_in_gzip_member(resource(b"middle"), b"middle", b"muddle"),
            "bad_block_digest",
        ),
        (
            resource(b"middle", **{"WARC-Payload-Digest": compute_digest(b"other")}),
            "bad_payload_digest",
        ),
        (
            resource(b"middle", **{"WARC-Payload-Digest": "nonsense"}),
            "bad_payload_digest",
        ),
        (
            replace_in_gzip_member(resource(b"middle"), b"Length: 6", b"Length: 5"),
            "bad_framing",
        ),
        (
            replace_in_gzip_member(
                resource(b"middle"), b"Length: 6", b"Length: 99999999999999"
            ),
            "bad_framing",
        ),
        (gzip.compress(b"no record"), "bad_framing"),
        (resource(b"middle")[:-8] + bytes(8), "bad_gzip"),
        (b"junk" * 10_000, "bad_gzip"),
    ],
    ids=lambda value: value if isinstance(value, str) else "",
)
def test_reader_recovers_after_corrupt_record(damaged, fault):
    assert outcomes(resource(b"first") + damaged + resource(b"last")) == [
        b"first",
        fault,
        b"last",
    ]


def test_reader_reports_truncated_file(spark, tmp_path):
    (tmp_path / "cut.warc.gz").write_bytes(
        resource(b"whole") + resource(b"cut off")[:-3]
    )
    assert collect_sorted_tuples(
        read_archives(spark, str(tmp_path)), "fault", "payload"
    ) == [(None, b"whole"), ("truncated", None)]


def test_reader_accepts_folded_headers_hex_digests_and_multi_record_gzip_members():
    digest = hashlib.sha256(b"abc").hexdigest()
    record = f"WARC/1.0\r\nwarc-block-digest: sha-256:{digest}\r\nNote: a\r\n b\r\ncontent-length: 3\r\n\r\nabc\r\n\r\n"
    assert outcomes(gzip.compress(record.encode() * 3)) == [b"abc"] * 3


def test_empty_input(spark, tmp_path):
    assert write_archives(table(spark, [], SCHEMA), str(tmp_path)) == 0
    assert read_archives(spark, str(tmp_path)).collect() == []
