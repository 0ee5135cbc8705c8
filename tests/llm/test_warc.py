"""Tests for WARC round trips and for assembling captures from other crawlers' records. All pages are synthetic."""

import base64
import gzip
import hashlib
import json
import random
import zlib

import pytest

from shelfrank.llm import warc
from shelfrank.llm.warc import assemble_captures, read_records, write_archives
from tests.helpers import make_df
from tests.llm.corpus import with_conflicting_columns

PAGE_SCHEMA = "page_id bigint, url string, html string"
EMBEDDED_WARC_RECORD = (
    "\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\nContent-Length: 1\r\n\r\nx\r\n\r\n\r"
)


def build_warc_record(
    record_type: str, record_id: str, block: bytes = b"", *fields: str
) -> bytes:
    headers = [
        "WARC/1.0",
        f"warc-type: {record_type}",
        f"WARC-Record-ID: <{record_id}>",
        *fields,
        f"Content-Length: {len(block)}",
    ]
    return "\r\n".join(headers).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def test_round_trip_preserves_pages_and_deduplicates_payloads(
    spark, tmp_path, either_plan
):
    pages = [
        (5, "http://a.example/", "copy é😀"),
        (2, "http://b.example/x y\r\nEvil: 1", "copy é😀"),
    ]
    pages += [
        (None, None, "copy é😀"),
        (7, None, None),
        (8, "", ""),
        (10, "u", "\0long\n" * 50_000),
    ]
    pages += [(9, "http://c.example", EMBEDDED_WARC_RECORD)] * 2
    write_archives(
        with_conflicting_columns(
            make_df(spark, pages, PAGE_SCHEMA), "payload", "content"
        ),
        str(tmp_path / "out"),
    )
    captures = assemble_captures(read_records(spark, str(tmp_path / "out"))).collect()

    def get_page_metadata(capture) -> tuple:
        return tuple(json.loads(capture.metadata[0].payload).values())

    actual = [
        (
            *get_page_metadata(c),
            c.payload.decode(),
            c.original and get_page_metadata(c.original)[0],
        )
        for c in captures
    ]
    expected = [
        (page_id, url, html or "", {5: 2, None: 2, 8: 7}.get(page_id))
        for page_id, url, html in pages
    ]
    assert sorted(actual, key=repr) == sorted(expected, key=repr)
    for capture in captures:
        assert capture.record_type == ("revisit" if capture.original else "response")
        assert len(capture.requests) == len(
            capture.metadata
        ) == 1 and capture.payload_bytes == len(capture.payload)
        assert (
            base64.b32decode(capture.payload_digest)
            == hashlib.sha1(capture.payload).digest()
        )

    compressed = b"".join(file.read_bytes() for file in tmp_path.glob("out/*.warc.gz"))
    members = []
    while compressed:
        members.append((decompressor := zlib.decompressobj(31)).decompress(compressed))
        compressed = decompressor.unused_data
    assert len(members) == 3 * len(pages) and all(
        member.startswith(b"WARC/1.1\r\n") for member in members
    )
    assert b"".join(members).count("copy é😀".encode()) == 1


def test_records_are_joined_across_files_in_either_link_direction(spark, tmp_path):
    content_type = "Content-Type: application/http;\r\n msgtype=response"
    first = [build_warc_record("warcinfo", "info"), build_warc_record("request", "q1")]
    first += [build_warc_record("metadata", "stray", b"", "WARC-Concurrent-To: <x>")]
    first += [
        build_warc_record("metadata", f"m{n}", b"note", "WARC-Concurrent-To: <r1>")
        for n in (2, 1)
    ]
    second = [
        build_warc_record(
            "response",
            "r1",
            b"HTTP/1.1 200 OK\r\n\r\n\xff\xfe",
            content_type,
            "WARC-Concurrent-To: <q1>",
        ),
        build_warc_record("revisit", "r2", b"", "WARC-Refers-To: <r1>"),
        build_warc_record("revisit", "r3", b"", "WARC-Refers-To: <lost>"),
    ]
    (tmp_path / "packed.warc.gz").write_bytes(gzip.compress(b"".join(first)))
    (tmp_path / "plain.warc").write_bytes(b"".join(second))
    captures = assemble_captures(read_records(spark, str(tmp_path))).orderBy(
        "capture_id"
    )
    actual = captures.selectExpr(
        "payload", "requests.record_id", "metadata.record_id", "original.capture_id"
    ).collect()
    assert list(map(tuple, actual)) == [
        (b"\xff\xfe", ["<q1>"], ["<m1>", "<m2>"], None),
        (b"\xff\xfe", [], [], "<r1>"),
        (None, [], [], None),
    ]


def test_captures_match_brute_force_pairwise_comparison(spark, tmp_path, either_plan):
    rng = random.Random(4)
    record_types = {
        f"<{n:03}>": rng.choice(["response", "revisit", "request", "metadata"])
        for n in range(200)
    }
    links = {
        record_id: rng.sample([*record_types, "<lost>"], rng.randint(0, 2))
        for record_id in record_types
    }
    responses = [
        record_id
        for record_id, record_type in record_types.items()
        if record_type == "response"
    ]
    refers_to = {
        record_id: rng.choice([*responses[:4], "<lost>"])
        for record_id, record_type in record_types.items()
        if record_type == "revisit"
    }
    for record_id, record_type in record_types.items():
        fields = [f"WARC-Concurrent-To: {other}" for other in links[record_id]]
        fields += (
            [f"WARC-Refers-To: {refers_to[record_id]}"]
            if record_id in refers_to
            else []
        )
        with (tmp_path / f"{rng.randrange(5)}.warc.gz").open("ab") as file:
            file.write(
                gzip.compress(
                    build_warc_record(
                        record_type, record_id.strip("<>"), record_id.encode(), *fields
                    )
                )
            )

    def find_concurrent_ids(record_id: str, record_type: str) -> list[str]:
        return [
            other
            for other in record_types
            if record_types[other] == record_type
            and {record_id, *links[record_id]} & {other, *links[other]}
        ]

    payloads = {record_id: record_id.encode() for record_id in responses}
    expected = [
        (
            record_id,
            payloads.get(refers_to.get(record_id, record_id)),
            find_concurrent_ids(record_id, "request"),
            find_concurrent_ids(record_id, "metadata"),
        )
        for record_id in sorted([*responses, *refers_to])
    ]
    captures = assemble_captures(read_records(spark, str(tmp_path)))
    actual = captures.selectExpr(
        "capture_id", "payload", "requests.record_id", "metadata.record_id"
    ).collect()
    assert sorted(map(tuple, actual)) == expected


def test_truncated_file_error_includes_filename(spark, tmp_path):
    (tmp_path / "cut.warc.gz").write_bytes(
        gzip.compress(build_warc_record("response", "r", b"x" * 100)[:-50])
    )
    with pytest.raises(Exception, match="cut.warc.gz ends inside a record"):
        read_records(spark, str(tmp_path)).collect()


def test_gzip_member_truncated_at_any_offset_raises():
    first, second = (
        gzip.compress(build_warc_record("response", record_id, b"x" * 100))
        for record_id in "ab"
    )
    for length in set(range(1, len(first + second))) - {len(first)}:
        with pytest.raises(ValueError, match="ends inside a record"):
            list(
                warc._iter_raw_records(
                    warc._iter_decompressed_chunks(
                        memoryview(first + second)[:length], "cut"
                    ),
                    "cut",
                )
            )


def test_empty_table_round_trip(spark, tmp_path):
    write_archives(make_df(spark, [], PAGE_SCHEMA), str(tmp_path / "out"))
    assert assemble_captures(read_records(spark, str(tmp_path / "out"))).collect() == []
