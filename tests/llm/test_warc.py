"""Test converting hand-built ARC files to WARC and reading them back. All captures are synthetic."""

import base64
import gzip
import hashlib
import io
import re
import zlib
from datetime import datetime

import pytest
from pyspark.errors import PythonException

from alluvia.llm.arc import iter_arc_records
from alluvia.llm.archive_files import (
    ArchiveError,
    read_archive_files,
    compress_gzip_member,
    broadcast_join_in_batches,
)
from alluvia.llm.warc import convert_arc, read_warc
from tests.build import files_opened, get_executed_plan

HTTP_HEADERS = b"HTTP/1.0 200 OK\r\nContent-Type: text/html\r\n\r\n"
# Invalid UTF-8 that also mimics ARC and WARC records.
ADVERSARIAL_PAYLOAD = (
    b"\xff\0\nhttp://x/ 1.2.3.4 19990101000000 a/b 3\nabc\r\n\r\nWARC/1.1\r\n" * 3000
)


def make_arc_record(header: str, block: bytes) -> bytes:
    return f"{header} {len(block)}\n".encode("latin-1") + block + b"\n"


ARC_V1_BYTES = b"".join(
    [
        make_arc_record(
            "filedesc://one.arc 0.0.0.0 19960923142103 text/plain", b"1 0 Test\nURL\n"
        ),
        make_arc_record(
            "http://a.test/old café 192.0.2.1 19961104142103 text/html; x=y",
            HTTP_HEADERS + ADVERSARIAL_PAYLOAD,
        ),
        make_arc_record(
            "http://a.test/empty 192.0.2.1 199611041421 no-type",
            b"HTTP/1.0 204 None\n\n",
        ),
        make_arc_record(
            "dns:a.test 192.0.2.53 19961104142100 text/dns", b"a.test. A 192.0.2.1"
        ),
    ]
)
ARC_V2_BYTES = b"".join(
    [
        make_arc_record(
            "filedesc://two.arc 0.0.0.0 19970101000000 text/plain 200 - - 0 two.arc",
            b"2 0 T\n",
        ),
        make_arc_record(
            "http://b.test/ - 19970202000000 text/html 200 abc - 99 two.arc",
            HTTP_HEADERS + ADVERSARIAL_PAYLOAD,
        ),
        make_arc_record(
            "http://b.test/e ::1 19970202000001 text/html 302 - http://c/ 9 two.arc",
            HTTP_HEADERS,
        ),
    ]
)


def test_parses_arc_v1_and_v2_using_their_headers_and_lengths():
    records = list(iter_arc_records(io.BytesIO(ARC_V1_BYTES + ARC_V2_BYTES)))
    assert [record.version for record in records] == [1, 1, 1, 1, 2, 2, 2]
    page, empty = records[1:3]
    assert (page.url, page.content_type) == ("http://a.test/old café", "text/html; x=y")
    assert page.block == records[5].block == HTTP_HEADERS + ADVERSARIAL_PAYLOAD
    assert (empty.date, empty.content_type) == (datetime(1996, 11, 4, 14, 21), None)
    assert (records[4].offset, records[5].address) == (len(ARC_V1_BYTES), None)


# These inputs are deliberately corrupted for the test.
@pytest.mark.parametrize(
    "content, complaint",
    [
        (ARC_V1_BYTES[:-9], "of its 19 bytes"),
        (ARC_V1_BYTES.replace(b"1 0 Test", b"3 0 Test"), "no ARC version"),
        (ARC_V1_BYTES.replace(b"1 0 Test", b"2 0 Test"), "no header of ARC version 2"),
        (ARC_V1_BYTES.replace(b"19961104142103", b"19961304142103"), "no real date"),
        (ARC_V1_BYTES + b"stray text\n", "not a length"),
    ],
    ids=["cut", "version", "header", "date", "length"],
)
def test_corrupt_arc_raises_archive_error(content, complaint):
    with pytest.raises(ArchiveError, match=complaint):
        list(iter_arc_records(io.BytesIO(content)))


@pytest.mark.parametrize("size", [0, 1 << 24])
def test_gzip_member_of_any_size_ends_with_separator(size):
    member = compress_gzip_member(bytes(size), 1)
    assert member[-1] == 0 and gzip.decompress(member) == bytes(size)


@pytest.fixture
def source(tmp_path):
    (tmp_path / "arc").mkdir()
    (tmp_path / "arc/one.arc").write_bytes(ARC_V1_BYTES)
    (tmp_path / "arc/two.arc.gz").write_bytes(gzip.compress(ARC_V2_BYTES))
    return tmp_path / "arc"


def test_conversion_sets_types_and_digests_and_deduplicates_payloads(
    spark, tmp_path, source
):
    convert_arc(spark, str(source), str(tmp_path / "warc"), revisit_from_bytes=1)
    records = sorted(
        read_warc(spark, str(tmp_path / "warc")).collect(), key=lambda row: row.date
    )
    assert [(row.record_type, row.url, row.date) for row in records] == [
        ("warcinfo", None, "1996-09-23T14:21:03Z"),
        ("response", "http://a.test/empty", "1996-11-04T14:21:00Z"),
        ("resource", "dns:a.test", "1996-11-04T14:21:00Z"),
        ("response", "http://a.test/old%20café", "1996-11-04T14:21:03Z"),
        ("warcinfo", None, "1997-01-01T00:00:00Z"),
        ("revisit", "http://b.test/", "1997-02-02T00:00:00Z"),
        ("response", "http://b.test/e", "1997-02-02T00:00:01Z"),
    ]
    original, revisit = records[3], records[5]
    digest = (
        "sha1:" + base64.b32encode(hashlib.sha1(ADVERSARIAL_PAYLOAD).digest()).decode()
    )
    assert (original.payload, original.payload_digest) == (ADVERSARIAL_PAYLOAD, digest)
    assert (revisit.payload, revisit.payload_digest) == (b"", digest)
    assert (revisit.refers_to, revisit.http_headers) == (
        original.record_id,
        HTTP_HEADERS.decode(),
    )

    # For compatibility with other tools, each record is one gzip member with standard WARC framing.
    content = b"".join(path.read_bytes() for path in tmp_path.glob("warc/*.warc.gz"))
    record_ids = set()
    while content:
        decompressor = zlib.decompressobj(31)
        header, _, body = decompressor.decompress(content).partition(b"\r\n\r\n")
        length = int(re.search(rb"Content-Length: (\d+)", header)[1])
        assert header.startswith(b"WARC/1.1\r\n") and body[length:] == b"\r\n\r\n"
        record_ids.add(
            re.search(rb"WARC-Record-ID: (<urn:uuid:\S+>)", header)[1].decode()
        )
        content = decompressor.unused_data

    convert_arc(spark, str(source), str(tmp_path / "again"), revisit_from_bytes=None)
    records_without_dedup = read_warc(spark, str(tmp_path / "again")).collect()
    assert {row.record_id for row in records_without_dedup} == record_ids and len(
        record_ids
    ) == 7
    assert sum(row.payload == ADVERSARIAL_PAYLOAD for row in records_without_dedup) == 2


@pytest.fixture
def copies(tmp_path):
    (tmp_path / "arc").mkdir()
    for i in range(12):
        (tmp_path / f"arc/crawl {i}%.arc").write_bytes(ARC_V2_BYTES)
    return str(tmp_path / "arc")


def test_batched_broadcast_join_opens_each_file_once_without_shuffle(
    spark, setting, copies
):
    setting("spark.sql.autoBroadcastJoinThreshold", -1)
    files = read_archive_files(spark, copies)
    details = files.selectExpr("path", "100 AS bytes", "upper(path) AS detail")
    batches = broadcast_join_in_batches(files, details, 1200)
    assert len(batches) == 2 and sum(map(files_opened, batches)) == 12
    assert not any(
        "Exchange hashpartitioning" in get_executed_plan(batch) for batch in batches
    )

    over_limit_rows = [
        row
        for batch in broadcast_join_in_batches(files, details.limit(2), 99)
        for row in batch.collect()
    ]
    assert (
        len(over_limit_rows) == 12
        and sum(row.detail == row.path.upper() for row in over_limit_rows) == 2
    )


def test_revisit_records_reference_originals_across_batches(spark, tmp_path, copies):
    convert_arc(spark, copies, str(tmp_path / "warc"), broadcast_bytes=4000)
    records = read_warc(spark, str(tmp_path / "warc")).collect()
    response_ids = {row.record_id for row in records if row.record_type == "response"}
    referenced_ids = [row.refers_to for row in records if row.record_type == "revisit"]
    assert (len(records), len(response_ids), len(referenced_ids)) == (
        36,
        2,
        22,
    ) and set(referenced_ids) == response_ids
    assert (tmp_path / "warc/_SUCCESS").exists() and not list(
        tmp_path.glob("warc/*.txt")
    )


def test_tolerate_damage_converts_records_before_corruption(spark, tmp_path, source):
    (source / "one.arc").write_bytes(ARC_V1_BYTES[:-9])  # Simulate a truncated file.
    convert_arc(spark, str(source), str(tmp_path / "warc"), tolerate_damage=True)
    records = read_warc(spark, str(tmp_path / "warc")).collect()
    [metadata_record] = (row for row in records if row.record_type == "metadata")
    assert (
        len(records) == 7
        and metadata_record.url.endswith("one.arc")
        and b"19 bytes" in metadata_record.payload
    )


def test_block_digest_mismatch_error_includes_file_name(spark, tmp_path):
    header = f"WARC/1.0\r\nWARC-Block-Digest:\r\n sha1:{'A' * 32}\r\nContent-Length: 2\r\n\r\n"
    (tmp_path / "forged.warc").write_bytes(f"{header}ab\r\n\r\n".encode())
    with pytest.raises(PythonException, match="forged.warc: the block"):
        read_warc(spark, str(tmp_path)).collect()


def test_empty_directory_returns_no_records(spark, tmp_path):
    (tmp_path / "arc").mkdir()
    convert_arc(spark, str(tmp_path / "arc"), str(tmp_path / "warc"))
    assert read_warc(spark, str(tmp_path / "warc")).collect() == []
