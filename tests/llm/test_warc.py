"""WARC read and write tests. All archives, including the corrupt ones, are synthetic."""

import base64
import gzip
import hashlib
import re
from pathlib import Path

import pytest

from lastro.llm.queries import archived_pages
from lastro.llm.warc import extract_http_payload, read_archives, write_archives
from tests.builders import read_rows
from tests.compare import assert_same_rows, collect_by_key, collect_rows

CHUNKED_RESPONSE_HEADERS = b"HTTP/1.1 200 OK\r\ntransfer-encoding: Chunked\r\n\r\n"


def record(record_id: str, block: bytes, **segment_fields) -> bytes:
    fields = {
        "WARC-Type": "continuation" if "Origin_ID" in segment_fields else "response",
        "warc-record-id": record_id,
    }
    fields |= {
        f"WARC-Segment-{name.replace('_', '-')}": value
        for name, value in segment_fields.items()
    }
    fields |= {
        "Content-Type": "application/http;\r\n\tmsgtype=response",
        "Content-Length": len(block),
    }
    header = "".join(f"{name}: {value}\r\n" for name, value in fields.items())
    return f"WARC/1.0\r\n{header}\r\n".encode() + block + b"\r\n\r\n"


@pytest.mark.parametrize("folder", ["sample_dir", "odd_corpus"])
def test_pages_round_trip_with_digests_and_revisit_records(
    spark, as_if_large, request, folder
):
    data_dir = request.getfixturevalue(folder)
    expected = []
    page_id_by_payload = {}
    for page in sorted(
        read_rows(data_dir, "pages"), key=lambda page: -(page["page_id"] or 0)
    ):
        payload = (page["html"] or "").encode()
        expected.append(
            {
                "page_id": page["page_id"],
                "payload_bytes": len(payload),
                "payload_digest": base64.b32encode(
                    hashlib.sha1(payload).digest()
                ).decode(),
                "record_type": (
                    "revisit" if payload in page_id_by_payload else "response"
                ),
                "refers_to": page_id_by_payload.get(payload),
            }
        )
        page_id_by_payload.setdefault(payload, page["page_id"])
    assert_same_rows(collect_rows(archived_pages(spark, data_dir)), expected)


def test_reassembles_segments_that_split_characters_and_span_files(spark, out_dir):
    html_by_id = {1: "é😀" * 90, 2: "ab", 3: "ab", 4: "longer", 5: "longer"}
    rows = [
        (page_id, "http://a.example/x y", html, "x")
        for page_id, html in html_by_id.items()
    ]
    pages_df = spark.createDataFrame(
        rows, "page_id int, url string, html string, payload string"
    )
    write_archives(
        pages_df,
        out_dir,
        least_revisit_bytes=3,
        segment_bytes=37,
        chunk_bytes=11,
        records_per_file=4,
    )
    files = [gzip.decompress(path.read_bytes()) for path in Path(out_dir).glob("*.gz")]
    assert len(files) > 6 and all(
        re.fullmatch(rb"WARC/1\.1\r\n.*\r\n\r\n", content, re.DOTALL)
        for content in files
    )

    records = collect_by_key(read_archives(spark, out_dir), "page_id")
    assert {
        page_id: row["payload"].decode() for page_id, row in records.items()
    } == html_by_id | {4: ""}
    assert records[1]["segments"] > 20 and records[1]["url"] == "http://a.example/x%20y"
    assert (records[4]["record_type"], records[4]["refers_to"]) == (
        "revisit",
        records[5]["record_id"],
    )
    assert records[4]["payload_digest"] == records[5]["payload_digest"]


def test_corrupt_records_are_reported(spark, tmp_path):
    response = (
        CHUNKED_RESPONSE_HEADERS
        + b"3;note=1\r\nabc\r\nA\r\n0123456789\r\n0\r\nTrailer: x\r\n\r\n"
    )

    def build_segments(record_id, total_length=len(response)):
        return [
            record(record_id, response[:50], Number=1),
            record(f"{record_id}2", response[50:60], Number=2, Origin_ID=record_id),
            record(
                f"{record_id}3",
                response[60:],
                Number=3,
                Origin_ID=record_id,
                Total_Length=total_length,
            ),
        ]

    plain_records = [
        *build_segments("whole")[:0:-1],
        *build_segments("gap")[::2],
        *build_segments("headless")[1:],
        *build_segments("open")[:2],
    ]
    gzip_records = [
        *build_segments("whole")[:2],
        *build_segments("long", 5),
        record("cut", response[:-30]),
    ]
    (tmp_path / "a.warc").write_bytes(b"".join(plain_records))
    (tmp_path / "b.warc.gz").write_bytes(b"".join(map(gzip.compress, gzip_records)))
    records = collect_by_key(read_archives(spark, str(tmp_path)), "record_id")
    assert {
        record_id: row["payload"] or row["problem"]
        for record_id, row in records.items()
    } == {
        "whole": b"abc0123456789",
        "gap": "missing_segment",
        "headless": "missing_segment",
        "open": "missing_segment",
        "long": "wrong_total_length",
        "cut": "bad_chunking",
    }


def test_truncated_file_fails_the_job(spark, tmp_path):
    (tmp_path / "a.warc").write_bytes(record("cut", b"0123456789")[:-9])
    with pytest.raises(Exception, match="ends inside a record"):
        read_archives(spark, str(tmp_path)).collect()


def test_body_is_dechunked_only_with_chunked_transfer_encoding():
    assert (
        extract_http_payload(b"HTTP/1.1 200 OK\r\n\r\n1\r\na\r\n0\r\n\r\n")
        == b"1\r\na\r\n0\r\n\r\n"
    )
    assert (
        extract_http_payload(CHUNKED_RESPONSE_HEADERS + b"1\r\na\r\n0\r\n\r\n") == b"a"
    )
    assert (
        extract_http_payload(CHUNKED_RESPONSE_HEADERS + b"1\r\nab\r\n0\r\n\r\n") is None
    )
