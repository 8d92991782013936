"""Write pages as WARC 1.1 archives, and read archives back with their segmented records reassembled.

A record too long for one segment is split into ``continuation`` records, which may be in other files.
The reader therefore parses files independently and reassembles the segments with a shuffle: it
groups them by origin id, orders them by segment number, checks that none is missing and that their
lengths add up to the declared total, and only then decodes the HTTP chunked transfer encoding.
"""

import gzip
import io
import re
from collections.abc import Iterable, Iterator
from functools import partial
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from lastro.llm.corpus import SHUFFLE_CLEANUP_CONF, settle
from lastro.operators.joins import join_lookup
from lastro.session import settings_applied

SEGMENT_BYTES = 16 << 10
CHUNK_BYTES = 4 << 10

_DOUBLE_CRLF = b"\r\n\r\n"
_HTTP_HEADERS = (
    b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nTransfer-Encoding: chunked"
    + _DOUBLE_CRLF
)
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_CHUNKED = re.compile(rb"^transfer-encoding:.*chunked", re.IGNORECASE | re.MULTILINE)
_CHUNK_SIZE = re.compile(rb"([0-9a-fA-F]+)[^\r\n]*\r\n")
_BATCH_BYTES = 4 << 20

# Maps each column the reader extracts to its WARC header field. Page-ID is our own extension.
_HEADER_FIELDS = {
    "record_type": "WARC-Type",
    "record_id": "WARC-Record-ID",
    "date": "WARC-Date",
    "url": "WARC-Target-URI",
    "page_id": "Page-ID",
    "payload_digest": "WARC-Payload-Digest",
    "refers_to": "WARC-Refers-To",
    "origin_id": "WARC-Segment-Origin-ID",
    "segment": "WARC-Segment-Number",
    "total_length": "WARC-Segment-Total-Length",
    "content_type": "Content-Type",
}
_SEGMENT_SCHEMA = pa.schema(
    {**dict.fromkeys(_HEADER_FIELDS, pa.string()), "block": pa.binary()}
)


def write_archives(
    pages: DataFrame,
    out_dir: str,
    least_revisit_bytes: int = 0,
    segment_bytes: int = SEGMENT_BYTES,
    chunk_bytes: int = CHUNK_BYTES,
    records_per_file: int = 10_000,
) -> None:
    """Write a record for each row of ``page_id``, ``url`` and ``html`` to gzip files in a new directory.

    Payloads of at least ``least_revisit_bytes`` are deduplicated: the page with the largest id (nulls
    sort first) becomes the ``response``, and the others, including duplicates of that row, become
    ``revisit`` records. A null ``html`` is written as empty, a null ``url`` as ``about:blank``, and
    whitespace in a URL is percent-encoded.
    """
    payload = F.coalesce("html", F.lit("")).cast("binary")
    payloads = pages.select(
        F.col("page_id").cast("long").alias("page_id"), "url", payload.alias("payload")
    )
    small_payloads = (
        payloads.where(F.length("payload") < least_revisit_bytes)
        if least_revisit_bytes
        else payloads.limit(0)
    )
    payloads = payloads.where(F.length("payload") >= least_revisit_bytes)
    payloads = payloads.withColumn(
        "response_id", _format_uuid_urn(F.sha2("payload", 256))
    )
    digest = F.concat(F.lit("sha1:"), base32_sha1(F.col("payload"))).alias(
        "payload_digest"
    )
    new_id = F.concat(F.lit("<urn:uuid:"), F.uuid(), F.lit(">")).alias("record_id")

    # Partial aggregation shuffles one copy of each payload per task, and revisits omit the payload entirely.
    deduped = payloads.groupBy("response_id").agg(
        F.max(F.struct("page_id", "url", "payload")).alias("page")
    )
    responses = deduped.select("page.*", F.col("response_id").alias("record_id")).union(
        small_payloads.select("*", new_id)
    )
    headers = settle(
        payloads.select(
            "page_id",
            "url",
            "response_id",
            digest,
            F.monotonically_increasing_id().alias("row"),
        )
    )
    duplicate_groups = (
        headers.groupBy("response_id")
        .agg(
            F.count("*").alias("pages"),
            F.max(F.struct("page_id", "url", "row"))["row"].alias("response_row"),
        )
        .where("pages > 1")
    )
    revisits = (
        join_lookup(headers, duplicate_groups, "response_id", ["row"])
        .where(F.col("row") != F.col("response_row"))
        .select(
            "page_id",
            "url",
            "payload_digest",
            F.col("response_id").alias("refers_to"),
            new_id,
        )
    )
    now = F.convert_timezone(None, F.lit("UTC"), F.localtimestamp())
    records = responses.select("*", digest).unionByName(
        revisits, allowMissingColumns=True
    )
    records = records.withColumn("date", F.date_format(now, "yyyy-MM-dd'T'HH:mm:ss'Z'"))
    rendered = records.mapInArrow(
        partial(_render_batches, segment_bytes, chunk_bytes), "record binary"
    )

    # The text writer copies a string's bytes unchanged and commits each task's files atomically.
    writer = rendered.select(F.col("record").cast("string")).write.option(
        "maxRecordsPerFile", records_per_file
    )
    with settings_applied(pages.sparkSession, SHUFFLE_CLEANUP_CONF):
        writer.text(out_dir, compression="gzip", lineSep=_DOUBLE_CRLF.decode())


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Read plain or gzip WARC files, each under 2 GB, into one row per logical record.

    Returns ``record_id``, ``record_type``, ``date``, ``url``, ``page_id``, ``payload_digest``,
    ``refers_to``, ``segments``, ``payload`` and ``problem``. The payload is null if ``problem`` is
    set: ``missing_segment``, ``wrong_total_length`` or ``bad_chunking``. Identical segments are
    deduplicated. A truncated or non-WARC file fails the job to prevent silent data loss.
    """
    archives = spark.read.format("binaryFile").load(path).select("path", "content")
    segments = archives.mapInArrow(_parse_batches, from_arrow_schema(_SEGMENT_SCHEMA))
    header_columns = [
        "record_type",
        "date",
        "url",
        "page_id",
        "payload_digest",
        "refers_to",
    ]
    segment_number = F.coalesce(F.col("segment").try_cast("int"), F.lit(1))
    part = F.struct(
        segment_number.alias("number"), F.col("block").cast("string").alias("block")
    )
    records = segments.groupBy(
        F.coalesce("origin_id", "record_id").alias("record_id")
    ).agg(
        F.min(
            F.when(segment_number == 1, F.struct(*header_columns, "content_type"))
        ).alias("head"),
        F.sort_array(F.collect_set(part)).alias("parts"),
        F.bool_or(F.col("segment").isNotNull()).alias("segmented"),
        F.max(F.col("total_length").try_cast("long")).alias("total_length"),
    )
    block = F.array_join("parts.block", "").cast("binary")
    is_contiguous = F.col("parts.number") == F.sequence(F.lit(1), F.size("parts"))
    problem = F.when(
        ~is_contiguous | F.col("segmented") & F.col("total_length").isNull(),
        "missing_segment",
    ).when(F.col("total_length") != F.length(block), "wrong_total_length")
    is_http = F.coalesce(
        F.lower("head.content_type").startswith("application/http"), F.lit(False)
    )
    payload = F.arrow_udf(_extract_payloads, "binary")(
        F.when(problem.isNull(), block), is_http
    )
    decoded = records.withColumns(
        {"segments": F.size("parts"), "payload": payload, "problem": problem}
    )
    return (
        decoded.select(
            "record_id",
            *(f"head.{name}" for name in header_columns),
            "segments",
            "payload",
            "problem",
        )
        .withColumn("page_id", F.col("page_id").try_cast("long"))
        .withColumn(
            "problem",
            F.coalesce("problem", F.when(F.col("payload").isNull(), "bad_chunking")),
        )
    )


def base32_sha1(payload: Column) -> Column:
    """Return the SHA-1 digest in uppercase Base32, converting every ten hex digits to eight characters."""
    groups = [
        F.lpad(F.conv(F.substring(F.sha1(payload), start, 10), 16, 32), 8, "0")
        for start in range(1, 40, 10)
    ]
    return F.translate(
        F.concat(*groups),
        "0123456789ABCDEFGHIJKLMNOPQRSTUV",
        "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567",
    )


def encode_chunked(payload: bytes, chunk_bytes: int) -> bytes:
    chunks = [
        payload[start : start + chunk_bytes]
        for start in range(0, len(payload), chunk_bytes)
    ]
    return b"".join(b"%x\r\n%b\r\n" % (len(chunk), chunk) for chunk in [*chunks, b""])


def extract_http_payload(message: bytes) -> bytes | None:
    """Return the HTTP body without chunk sizes, extensions and trailers, or None if the chunking is malformed."""
    headers, _, body = message.partition(_DOUBLE_CRLF)
    if not _CHUNKED.search(headers):
        return body
    chunks, offset = [], 0
    while size_line := _CHUNK_SIZE.match(body, offset):
        start = size_line.end()
        end = size_line.end() + int(size_line[1], 16)
        if start == end:
            return b"".join(chunks)
        if body[end : end + 2] != b"\r\n":
            break
        chunks.append(body[start:end])
        offset = end + 2
    return None


def _format_uuid_urn(hex_digest: Column) -> Column:
    return F.regexp_replace(
        hex_digest, r"^(.{8})(.{4})(.{4})(.{4})(.{12}).*", "<urn:uuid:$1-$2-$3-$4-$5>"
    )


def _serialize_record(fields: dict, block: bytes) -> bytes:
    lines = [
        f"{_HEADER_FIELDS.get(name, name)}: {value}"
        for name, value in fields.items()
        if value is not None
    ]
    return (
        "\r\n".join(["WARC/1.1", *lines, f"Content-Length: {len(block)}"]).encode()
        + _DOUBLE_CRLF
        + block
    )


def _render_records(
    segment_bytes: int,
    chunk_bytes: int,
    payload: bytes | None,
    url: str | None,
    **fields,
) -> Iterator[bytes]:
    fields["url"] = re.sub(
        r"[\s\x00-\x1f]", lambda match: quote(match[0]), url or "about:blank"
    )
    if fields["refers_to"]:
        yield _serialize_record(
            {"record_type": "revisit", **fields, "WARC-Profile": _REVISIT_PROFILE}, b""
        )
        return
    block = _HTTP_HEADERS + encode_chunked(payload, chunk_bytes)
    first, *rest = (
        block[start : start + segment_bytes]
        for start in range(0, len(block), segment_bytes)
    )
    response = {
        "record_type": "response",
        **fields,
        "content_type": "application/http; msgtype=response",
    }
    yield _serialize_record(response | {"segment": 1 if rest else None}, first)
    for segment_number, part in enumerate(rest, 2):
        continuation = {
            "record_type": "continuation",
            "record_id": f"{fields['record_id'][:-1]}#{segment_number}>",
            "date": fields["date"],
            "url": fields["url"],
            "origin_id": fields["record_id"],
            "segment": segment_number,
            "total_length": len(block) if segment_number == len(rest) + 1 else None,
        }
        yield _serialize_record(continuation, part)


def _render_batches(
    segment_bytes: int, chunk_bytes: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows_per_slice = max(1, len(batch) * _BATCH_BYTES // max(batch.nbytes, 1))
        for start in range(0, len(batch), rows_per_slice):
            rows = batch.slice(start, rows_per_slice).to_pylist()
            records = [
                record
                for row in rows
                for record in _render_records(segment_bytes, chunk_bytes, **row)
            ]
            yield pa.record_batch({"record": records})


def _parse_archive(path: str, content: bytes) -> Iterator[dict]:
    stream = (
        io.BufferedReader(gzip.open(io.BytesIO(content)))
        if content[:2] == b"\x1f\x8b"
        else io.BytesIO(content)
    )
    for version in filter(bytes.strip, stream):
        lines = []
        while line := stream.readline().rstrip(b"\r\n"):
            lines.append(line.decode(errors="replace"))
        unfolded = re.sub(r"\n[ \t]+", " ", "\n".join(lines)).split("\n")
        fields = {
            name.strip().lower(): value.strip()
            for name, _, value in (line.partition(":") for line in unfolded)
        }
        length = fields.get("content-length", "")
        if not (
            version.startswith(b"WARC/")
            and length.isdigit()
            and "warc-record-id" in fields
        ):
            raise ValueError(
                f"{path} has no valid WARC header before byte {stream.tell()}"
            )
        block = stream.read(int(length))
        if len(block) < int(length):
            raise ValueError(f"{path} ends inside a record")
        yield {
            column: fields.get(name.lower()) for column, name in _HEADER_FIELDS.items()
        } | {"block": block}


def _parse_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    segments, buffered_bytes = [], 0
    for batch in batches:
        for path, content in zip(batch["path"], batch["content"]):
            for segment in _parse_archive(path.as_py(), content.as_py()):
                segments.append(segment)
                buffered_bytes += sum(len(value) for value in segment.values() if value)
                if buffered_bytes >= _BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(segments, _SEGMENT_SCHEMA)
                    segments, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(segments, _SEGMENT_SCHEMA)


def _extract_payloads(blocks: pa.Array, is_http: pa.Array) -> pa.Array:
    pairs = zip(blocks.to_pylist(), is_http.to_pylist())
    return pa.array(
        [
            extract_http_payload(block) if http and block else block
            for block, http in pairs
        ],
        pa.binary(),
    )
