"""Read and write WARC 1.1 archives, and assemble their records into captures.

A capture is one fetch: a response, or a revisit of an earlier one, plus the request and metadata records linked to
it by `WARC-Concurrent-To`. These records may be in different files. All I/O goes through Spark's built-in reader and
writer, so any file system works and task retries leave no partial archives.
"""

import base64
import hashlib
import json
import re
import uuid
import zlib
from collections.abc import Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from datetime import UTC, datetime
from urllib.parse import quote

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shelfrank.functions.arrays import slice_by_budget
from shelfrank.operators.joins import join_dimension
from shelfrank.operators.staging import stage_as_table
from shelfrank.sources.files import list_folder, rename_file

RECORD_SCHEMA = (
    "record_id string, record_type string, concurrent_to array<string>, refers_to string, target_uri string, "
    "date string, http_head string, payload binary, payload_bytes bigint, payload_digest string"
)

_BLANK_LINE = b"\r\n\r\n"
_FIELD = re.compile(r"\r\n([^:\r]+):([^\r]*)")
_FOLDED_LINE = re.compile(r"\r\n[ \t]+")
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_URI_SAFE_CHARS = "%/:?#[]@!$&'()*+,;="
# The zlib `wbits` offset that selects the gzip format, and the gzip magic bytes.
_GZIP, _GZIP_MAGIC = 16, b"\x1f\x8b"
_CHUNK_BYTES = 1 << 14
# Target size of the rows of captures passed to the writer. Rows near 1 MB would each occupy a whole JVM heap region.
_ROW_BYTES = 1 << 16
_BATCH_BYTES, _RECORD_OVERHEAD = 8 << 20, 1000
_MAX_CONCURRENT_RENAMES = 32
_IS_MAIN_RECORD = "record_type IN ('response', 'revisit', 'resource')"


def _payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _target_uri(page: dict) -> str:
    return quote(page["url"] or "about:blank", safe=_URI_SAFE_CHARS)


def _record_ids(page: dict, content_hash: str) -> list[str]:
    """Derive deterministic ids for a capture's three records, so that task retries write the same ids."""
    digest = hashlib.sha384(
        repr((page["page_id"], page["url"], content_hash)).encode()
    ).digest()
    return [
        f"<{uuid.UUID(bytes=digest[start : start + 16], version=4).urn}>"
        for start in (0, 16, 32)
    ]


def _serialize_record(
    record_type: str, record_id: str, fields: dict[str, str], block: bytes
) -> bytes:
    """Serialize a record as its own gzip member, so that other tools can seek to it."""
    fields = {
        "WARC-Type": record_type,
        "WARC-Record-ID": record_id,
        **fields,
        "Content-Length": len(block),
    }
    header = "\r\n".join(
        ["WARC/1.1", *[f"{name}: {value}" for name, value in fields.items()]]
    )
    record = b"".join([header.encode(), _BLANK_LINE, block, _BLANK_LINE])
    # For a short record, initializing a full-size window would cost more than the compression itself.
    window_bits = min(len(record).bit_length() + 1, zlib.MAX_WBITS)
    compressor = zlib.compressobj(
        zlib.Z_BEST_SPEED, zlib.DEFLATED, _GZIP + window_bits, window_bits - 7
    )
    return compressor.compress(record) + compressor.flush()


def _serialize_capture(
    page: dict, content: str, payload: bytes, original: dict | None, date: str
) -> bytes:
    """Serialize the request, response (or revisit) and metadata records for one page."""
    uri, (main_id, request_id, metadata_id) = _target_uri(page), _record_ids(
        page, content
    )
    common_fields = {"WARC-Date": date, "WARC-Target-URI": uri}
    fields = common_fields | {"Content-Type": "application/http;msgtype=response"}
    fields["WARC-Payload-Digest"] = f"sha1:{_payload_digest(payload)}"
    http_head = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    if original in (None, page):
        main_record = _serialize_record(
            "response", main_id, fields, http_head.encode() + payload
        )
    else:
        fields["WARC-Profile"] = _REVISIT_PROFILE
        fields["WARC-Refers-To"] = _record_ids(original, content)[0]
        fields["WARC-Refers-To-Target-URI"] = _target_uri(original)
        main_record = _serialize_record("revisit", main_id, fields, http_head.encode())

    def serialize_concurrent(
        record_type: str, record_id: str, content_type: str, block: str
    ) -> bytes:
        record_fields = common_fields | {
            "WARC-Concurrent-To": main_id,
            "Content-Type": content_type,
        }
        return _serialize_record(record_type, record_id, record_fields, block.encode())

    host, _, path = uri.partition("#")[0].partition("://")[2].partition("/")
    http_request = f"GET /{path} HTTP/1.1\r\nHost: {host}\r\n\r\n"
    metadata_json = json.dumps({"page_id": page["page_id"], "url": page["url"]})
    request_record = serialize_concurrent(
        "request", request_id, "application/http;msgtype=request", http_request
    )
    return (
        request_record
        + main_record
        + serialize_concurrent(
            "metadata", metadata_id, "application/json", metadata_json
        )
    )


def _strip_trailing_zero_byte(members: bytes) -> bytes:
    """Drop the last byte of the gzip trailer, which Spark's text writer restores as the NUL row separator.

    That byte is zero for a member under 16 MB. Otherwise, an empty member is appended first.
    """
    return (
        members
        if members[-1] == 0
        else members + zlib.compress(b"", wbits=_GZIP + zlib.MAX_WBITS)
    )[:-1]


def _rename_archive_files(spark: SparkSession, folder: str) -> None:
    """Rename Spark's `.txt` output to `.warc.gz`. Runs concurrently because object stores rename by copying."""
    stems = [
        f"{folder}/{name.removesuffix('.txt')}"
        for name in list_folder(spark, folder)
        if name.endswith(".txt")
    ]
    with ThreadPoolExecutor(_MAX_CONCURRENT_RENAMES) as pool:
        list(
            pool.map(
                lambda stem: rename_file(spark, f"{stem}.txt", f"{stem}.warc.gz"), stems
            )
        )


def write_archives(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
    archive_megabytes: int = 128,
) -> None:
    """Write one capture per (page_id, url, html) row to `*.warc.gz` files in `folder`, which must not exist yet.

    The payload is the UTF-8 encoded html, or empty if it is null. Payloads of at least `min_revisit_bytes` are
    deduplicated: the page with the smallest id (nulls last, ties broken by url) is written as a response and the
    rest as revisits. Duplicate rows produce identical captures. The metadata record stores the exact id and url as
    JSON, because the target URI is percent-encoded, or `about:blank` for a missing url. Other columns are ignored.
    Each file holds up to about `archive_megabytes` before compression.
    """
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    hashed_pages = pages.selectExpr(
        "struct(page_id IS NULL AS unnamed, page_id, make_valid_utf8(url) AS url) AS page",
        "binary(coalesce(html, '')) AS payload",
    ).withColumn("content", F.sha2("payload", 256))
    by_content = hashed_pages.where(F.length("payload") >= min_revisit_bytes).groupBy(
        "content"
    )
    originals = (
        by_content.agg(F.min("page").alias("original"), F.count("*").alias("n"))
        .where("n > 1")
        .drop("n")
    )

    def serialize_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, stop in slice_by_budget(
                pc.binary_length(batch["payload"]).to_numpy() + _RECORD_OVERHEAD,
                _ROW_BYTES,
            ):
                captures = b"".join(
                    _serialize_capture(**row, date=date)
                    for row in batch[start:stop].to_pylist()
                )
                yield pa.record_batch(
                    {
                        "value": pa.array(
                            [_strip_trailing_zero_byte(captures)], pa.binary()
                        )
                    }
                )

    serialized = join_dimension(hashed_pages, originals, "content", "left").mapInArrow(
        serialize_batches, "value binary"
    )
    rows_per_file = (archive_megabytes << 20) // _ROW_BYTES
    serialized.selectExpr("string(value)").write.option(
        "maxRecordsPerFile", rows_per_file
    ).text(folder, lineSep="\0")
    _rename_archive_files(pages.sparkSession, folder)


def _iter_decompressed_chunks(content: memoryview, file: str) -> Iterator[bytes]:
    """Yield a file's bytes in small chunks, decompressing its gzip members if it has any."""
    is_gzipped = content[:2] == _GZIP_MAGIC
    decompressor = None
    for start in range(0, len(content), _CHUNK_BYTES):
        chunk = content[start : start + _CHUNK_BYTES]
        if not is_gzipped:
            yield chunk
        while is_gzipped and chunk:
            decompressor = decompressor or zlib.decompressobj(_GZIP + zlib.MAX_WBITS)
            yield decompressor.decompress(chunk)
            chunk = decompressor.unused_data
            decompressor = None if decompressor.eof else decompressor
    if decompressor:
        raise ValueError(f"{file} ends inside a record")


def _iter_raw_records(
    chunks: Iterable[bytes], file: str
) -> Iterator[tuple[dict, bytes]]:
    """Yield (header fields, block) for each record in a file.

    Blocks are delimited only by Content-Length, so they can contain arbitrary bytes, including other records.
    """
    buffer, fields = bytearray(), None
    for chunk in chunks:
        buffer += chunk
        while fields or (header_length := buffer.find(_BLANK_LINE)) >= 0:
            fields = fields or _parse_header_fields(buffer[:header_length], file)
            start = header_length + len(_BLANK_LINE)
            stop = start + int(fields["content-length"])
            if len(buffer) < stop + len(_BLANK_LINE):
                break
            yield fields, bytes(buffer[start:stop])
            del buffer[: stop + len(_BLANK_LINE)]
            fields = None
    if buffer.strip():
        raise ValueError(f"{file} ends inside a record")


def _parse_header_fields(header: bytearray, file: str) -> dict:
    """Parse a header into a dict keyed by lowercase field name. Only `warc-concurrent-to` may repeat, and is a list."""
    text = _FOLDED_LINE.sub(" ", header.decode(errors="replace")).lstrip()
    pairs = [(name.lower(), value.strip()) for name, value in _FIELD.findall(text)]
    fields = dict(pairs)
    fields["warc-concurrent-to"] = [
        value for name, value in pairs if name == "warc-concurrent-to"
    ]
    if not text.startswith("WARC/") or not fields.get("content-length", "").isdecimal():
        raise ValueError(f"{file} has no valid WARC header at {text[:40]!r}")
    return fields


def _parse_record(fields: dict, block: bytes, with_payload: bool) -> dict:
    record_type = fields.get("warc-type")
    http_head = None
    payload = block
    if fields.get("content-type", "").lower().startswith("application/http"):
        raw_http_head, _, payload = block.partition(_BLANK_LINE)
        http_head = raw_http_head.decode("latin-1")
    has_content = record_type in ("response", "resource")
    declared_digest = (
        fields.get("warc-payload-digest", "").removeprefix("sha1:") or None
    )
    return {
        "record_id": fields.get("warc-record-id"),
        "record_type": record_type,
        "concurrent_to": fields["warc-concurrent-to"],
        "refers_to": fields.get("warc-refers-to"),
        "target_uri": fields.get("warc-target-uri"),
        "date": fields.get("warc-date"),
        "http_head": http_head,
        "payload": payload if with_payload or not has_content else None,
        "payload_bytes": None if record_type == "revisit" else len(payload),
        "payload_digest": _payload_digest(payload) if has_content else declared_digest,
    }


def read_records(
    spark: SparkSession, path: str, with_payloads: bool = True
) -> DataFrame:
    """Read the `*.warc.gz` and `*.warc` files under `path` into a DataFrame with RECORD_SCHEMA.

    A task loads each raw file into memory (Spark limits this to 2 GB) and decompresses it record by record.
    The base32 SHA-1 digest is computed from the payload for responses and resources, and read from the header for
    other records. If `with_payloads` is false, response and resource payloads are null. A corrupt file fails the
    job with an error that names the file.
    """
    schema = to_arrow_schema(StructType.fromDDL(RECORD_SCHEMA))

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records, buffered_bytes = [], 0
        for file, content in (
            row for batch in batches for row in zip(*batch.columns, strict=True)
        ):
            chunks = _iter_decompressed_chunks(
                memoryview(content.as_buffer()).cast("B"), file.as_py()
            )
            for fields, block in _iter_raw_records(chunks, file.as_py()):
                records.append(_parse_record(fields, block, with_payloads))
                if (
                    buffered_bytes := buffered_bytes + _RECORD_OVERHEAD + len(block)
                ) >= _BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(records, schema)
                    records, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(records, schema)

    files = spark.read.load(
        path, "binaryFile", pathGlobFilter="*.{warc,warc.gz}", recursiveFileLookup=True
    )
    return files.select("path", "content").mapInArrow(parse_batches, RECORD_SCHEMA)


def _collect_concurrent_records(records: DataFrame) -> DataFrame:
    """Return (capture_id, requests, metadata). Link direction varies by crawler, so links are matched both ways."""
    link_expr = (
        "explode(array_distinct(array_append(concurrent_to, record_id))) AS link"
    )
    main_links = (
        records.where(_IS_MAIN_RECORD)
        .selectExpr("record_id AS capture_id", link_expr)
        .distinct()
    )
    concurrent_records = records.where(
        "record_type IN ('request', 'metadata')"
    ).selectExpr(
        "struct(record_type, struct(record_id, date, http_head, payload) AS record) AS typed",
        link_expr,
    )
    per_capture = (
        join_dimension(concurrent_records, main_links, "link")
        .groupBy("capture_id")
        .agg(F.expr("sort_array(collect_set(typed)) AS own"))
    )
    return per_capture.selectExpr(
        "capture_id",
        "filter(own, typed -> typed.record_type = 'request').record AS requests",
        "filter(own, typed -> typed.record_type = 'metadata').record AS metadata",
    )


def assemble_captures(records: DataFrame) -> DataFrame:
    """Build one nested row per response, resource or revisit in `records` (RECORD_SCHEMA).

    Columns: capture_id, record_type, target_uri, date, http_head, payload, payload_bytes, payload_digest, the arrays
    `requests` and `metadata` (empty if there are none), and for a revisit its `original` (capture_id, target_uri,
    metadata), whose payload it inherits. If the original is missing, `original` and the payload are null. Records
    that belong to no capture, such as `warcinfo`, are dropped, and request and metadata records are deduplicated.
    """
    records = stage_as_table(
        records.select(StructType.fromDDL(RECORD_SCHEMA).names)
    ).frame
    main_records = records.where(_IS_MAIN_RECORD).withColumnRenamed(
        "record_id", "capture_id"
    )
    captures = join_dimension(
        main_records, _collect_concurrent_records(records), "capture_id", "left"
    ).withColumns(
        {
            "requests": F.coalesce("requests", F.array()),
            "metadata": F.coalesce("metadata", F.array()),
            "refers_to": F.expr("IF(record_type = 'revisit', refers_to, NULL)"),
        }
    )
    revisited_ids = (
        main_records.where("record_type = 'revisit'")
        .selectExpr("refers_to AS capture_id")
        .distinct()
    )
    sources = join_dimension(
        captures.where("record_type != 'revisit'"),
        revisited_ids,
        "capture_id",
        "left_semi",
    )
    originals = sources.groupBy(F.col("capture_id").alias("refers_to")).agg(
        F.expr(
            "min(struct(payload_bytes, payload, struct(capture_id, target_uri, metadata) AS capture)) AS source"
        )
    )
    return join_dimension(captures, originals, "refers_to", "left").selectExpr(
        "capture_id",
        "record_type",
        "target_uri",
        "date",
        "http_head",
        "IF(record_type = 'revisit', source.payload, payload) AS payload",
        "IF(record_type = 'revisit', source.payload_bytes, payload_bytes) AS payload_bytes",
        "payload_digest",
        "requests",
        "metadata",
        "source.capture AS original",
    )
