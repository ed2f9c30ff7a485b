"""Convert legacy ARC files to WARC 1.1, and read WARC files.

ARC has no record ids, record types or digests. The converter derives them deterministically from
each record's content and location, so task retries and reruns write the same values.
"""

import base64
import hashlib
import re
import uuid
from collections.abc import Iterator, Mapping
from datetime import UTC, datetime
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from alluvia.llm.arc import ArcRecord, iter_arc_records
from alluvia.llm.archive_files import (
    MEMBERS_SCHEMA,
    ArchiveError,
    read_archive_files,
    flat_map_files,
    compress_gzip_member,
    broadcast_join_in_batches,
    read_exactly,
    write_members,
)
from alluvia.operators.joins import skew_join
from alluvia.sources.scratch import checkpoint_to_parquet

# The WARC standard's profile URI for a revisit with an identical payload.
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_RESPONSE_CONTENT_TYPE = "application/http;msgtype=response"
_WARC_FIELDS_CONTENT_TYPE = "application/warc-fields"
_END_OF_HEADERS = re.compile(rb"\r?\n\r?\n")
_INVALID_URI_CHARS = re.compile(r"[\x00-\x20\x7f]")
# Size of one revisit entry in a Spark row, excluding its URL: an offset, a record id and a date.
_REVISIT_BYTES = 160

_CAPTURE_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "offset": pa.int64(),
        "record_id": pa.string(),
        "url": pa.string(),
        "date": pa.string(),
        "http_headers": pa.string(),
        "payload_digest": pa.string(),
        "payload_bytes": pa.int64(),
    }
)
# Maps output columns to the WARC header fields they are read from.
_HEADER_BY_COLUMN = {
    "record_id": "warc-record-id",
    "record_type": "warc-type",
    "url": "warc-target-uri",
    "date": "warc-date",
    "refers_to": "warc-refers-to",
    "payload_digest": "warc-payload-digest",
}
_RECORD_SCHEMA = pa.schema(
    {
        name: pa.string()
        for name in ("path", *_HEADER_BY_COLUMN, "warc_headers", "http_headers")
    }
    | {"payload": pa.binary()}
)


def convert_arc(
    spark: SparkSession,
    source: str,
    target: str,
    *,
    revisit_from_bytes: int | None = 0,
    precedence: Column | str = "date",
    gzip_level: int = 1,
    tolerate_damage: bool = False,
    broadcast_bytes: int = 1 << 27,
) -> None:
    """Convert plain or gzipped ARC files at ``source`` to WARC in the new directory ``target``.

    The ARC file header becomes a ``warcinfo`` record, an HTTP response a ``response``, and anything
    else a ``resource``, preserving record order. Responses with identical payloads of at least
    ``revisit_from_bytes`` are deduplicated: one is stored and the others become ``revisit``
    records. Pass None to disable deduplication. The stored response has the lowest ``precedence``,
    an expression over the columns of :func:`read_arc_captures`, with ties broken by lowest record
    id. Finding it shuffles digests rather than payloads. The revisits are then broadcast-joined to
    their files in batches of at most ``broadcast_bytes``.

    A corrupt file fails the job, reporting its name and where it is corrupt. With
    ``tolerate_damage`` it is converted up to that point, and a ``metadata`` record describes the
    error. Empty files and directories produce no records.
    """
    files_df = read_archive_files(spark, source)
    batches = [files_df]
    if revisit_from_bytes is not None:
        captures_df = read_arc_captures(spark, source, tolerate_damage)
        captures_df = checkpoint_to_parquet(
            captures_df.filter(F.col("payload_bytes") >= revisit_from_bytes)
        )
        batches = broadcast_join_in_batches(
            files_df,
            checkpoint_to_parquet(_find_revisits(captures_df, precedence)),
            broadcast_bytes,
        )

    def convert_file(
        stream: BinaryIO, path: str, revisits: list[dict] | None = None
    ) -> Iterator[tuple]:
        originals_by_offset = {
            revisit["offset"]: revisit["original"] for revisit in revisits or []
        }
        for record in iter_arc_records(stream):
            yield (
                compress_gzip_member(
                    _to_warc_record(
                        record, path, originals_by_offset.get(record.offset)
                    ),
                    gzip_level,
                ),
            )

    def emit_error_record(path: str, error: str) -> Iterator[tuple]:
        yield (compress_gzip_member(_build_error_record(path, error), gzip_level),)

    on_error = emit_error_record if tolerate_damage else None
    member_dfs = [
        flat_map_files(batch_df, convert_file, MEMBERS_SCHEMA, on_error)
        for batch_df in batches
    ]
    write_members(member_dfs, target, ".warc.gz")


def read_arc_captures(
    spark: SparkSession, source: str, tolerate_damage: bool = False
) -> DataFrame:
    """Return an index of the HTTP responses in ARC files, with their WARC record ids and digests.

    The columns are ``path``, ``offset``, ``record_id``, ``url``, ``date``, ``http_headers``,
    ``payload_digest`` and ``payload_bytes``.
    """

    def index_file(stream: BinaryIO, path: str) -> Iterator[tuple]:
        for record in iter_arc_records(stream):
            headers, payload = _split_http(record.block)
            if headers:
                digest = _digest(payload)
                identifiers = (
                    _record_id(record, path, digest),
                    _escape_uri(record.url),
                    _format_warc_date(record.date),
                )
                yield path, record.offset, *identifiers, headers.decode(
                    "latin-1"
                ), digest, len(payload)

    on_error = (lambda path, error: []) if tolerate_damage else None
    return flat_map_files(
        read_archive_files(spark, source), index_file, _CAPTURE_SCHEMA, on_error
    )


def read_warc(spark: SparkSession, source: str) -> DataFrame:
    """Read the records of the plain or gzipped WARC files at ``source``.

    The columns are ``path``, ``record_id``, ``record_type``, ``url``, ``date``, ``refers_to``,
    ``payload_digest``, ``warc_headers``, ``http_headers`` and ``payload``, which is empty for a
    revisit. A SHA-1 block digest mismatch fails the job, as does any other corruption.
    """

    def read_file(stream: BinaryIO, path: str) -> Iterator[tuple]:
        for warc_headers, fields, block in _iter_warc_records(stream):
            is_http = fields.get("content-type", "").startswith("application/http")
            http_headers, payload = _split_http(block) if is_http else (b"", block)
            header_values = map(fields.get, _HEADER_BY_COLUMN.values())
            yield path, *header_values, warc_headers, http_headers.decode(
                "latin-1"
            ) or None, payload

    return flat_map_files(read_archive_files(spark, source), read_file, _RECORD_SCHEMA)


def _find_revisits(captures_df: DataFrame, precedence: Column | str) -> DataFrame:
    """Return each file's list of revisits (offset and original record) and its estimated size."""
    rank = (F.col(precedence) if isinstance(precedence, str) else precedence).alias(
        "rank"
    )
    captures_df = captures_df.withColumn(
        "original", F.struct(rank, "record_id", "url", "date")
    )
    originals_df = captures_df.groupBy("payload_digest").agg(
        F.min("original").alias("original")
    )
    original_ref = F.struct(
        "original.record_id", "original.url", "original.date"
    ).alias("original")
    estimated_bytes = F.octet_length("path") + F.sum(
        F.octet_length("original.url") + _REVISIT_BYTES
    )
    return (
        skew_join(captures_df.drop("original"), originals_df, "payload_digest")
        .filter("record_id != original.record_id")
        .groupBy("path")
        .agg(
            F.collect_list(F.struct("offset", original_ref)).alias("revisits"),
            estimated_bytes.alias("bytes"),
        )
    )


def _split_http(block: bytes) -> tuple[bytes, bytes]:
    """Split an HTTP response into headers and body. A non-HTTP block is returned as the body."""
    if not block.startswith(b"HTTP/"):
        return b"", block
    match = _END_OF_HEADERS.search(block)
    return (block[: match.end()], block[match.end() :]) if match else (block, b"")


def _digest(data: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def _record_id(record: ArcRecord, path: str, payload_digest: str) -> str:
    name = f"{path.rpartition('/')[2]} {record.offset} {record.url} {record.date} {payload_digest}"
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"


def _escape_uri(url: str) -> str:
    return _INVALID_URI_CHARS.sub(lambda match: quote(match[0]), url)


def _format_warc_date(timestamp: datetime) -> str:
    return f"{timestamp.isoformat()}Z"


def _to_warc_record(
    record: ArcRecord, path: str, original: Mapping[str, str] | None
) -> bytes:
    headers, payload = _split_http(record.block)
    block, digest = record.block, _digest(payload)
    fields = {
        "WARC-Type": "response" if headers else "resource",
        "WARC-Record-ID": _record_id(record, path, digest),
        "WARC-Date": _format_warc_date(record.date),
        "Content-Type": _HTTP_RESPONSE_CONTENT_TYPE if headers else record.content_type,
    }
    if record.describes_file:
        fields |= {"WARC-Type": "warcinfo", "Content-Type": _WARC_FIELDS_CONTENT_TYPE}
        description = (
            f"converted from {_escape_uri(record.url)}, ARC version {record.version}"
        )
        arc_header = " ".join(record.block.decode(errors="replace").split())
        block = _serialize_fields(
            {
                "format": "WARC File Format 1.1",
                "description": description,
                "arc": arc_header,
            }
        )
    else:
        fields |= {
            "WARC-Target-URI": _escape_uri(record.url),
            "WARC-IP-Address": record.address,
            "WARC-Payload-Digest": digest,
        }
    if original:
        block = headers
        fields |= {
            "WARC-Type": "revisit",
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": original["record_id"],
            "WARC-Refers-To-Target-URI": original["url"],
            "WARC-Refers-To-Date": original["date"],
        }
    return _serialize_record(fields, block)


def _build_error_record(path: str, error: str) -> bytes:
    fields = {
        "WARC-Type": "metadata",
        "WARC-Record-ID": f"<{uuid.uuid5(uuid.NAMESPACE_URL, path).urn}>",
        "WARC-Date": _format_warc_date(
            datetime.now(UTC).replace(microsecond=0, tzinfo=None)
        ),
        "WARC-Target-URI": _escape_uri(path),
        "Content-Type": _WARC_FIELDS_CONTENT_TYPE,
    }
    return _serialize_record(fields, _serialize_fields({"conversion-stopped": error}))


def _serialize_record(fields: dict[str, str | None], block: bytes) -> bytes:
    fields = fields | {
        "WARC-Block-Digest": _digest(block),
        "Content-Length": str(len(block)),
    }
    return b"".join(
        [b"WARC/1.1\r\n", _serialize_fields(fields), b"\r\n", block, b"\r\n\r\n"]
    )


def _serialize_fields(fields: Mapping[str, str | None]) -> bytes:
    return "".join(
        f"{name}: {value}\r\n" for name, value in fields.items() if value
    ).encode()


def _iter_warc_records(stream: BinaryIO) -> Iterator[tuple[str, dict[str, str], bytes]]:
    """Yield each record's header text, header fields keyed by lowercase name, and content block."""
    while line := stream.readline():
        if line.isspace():
            continue
        if not line.startswith(b"WARC/"):
            raise ArchiveError(
                f"no WARC record begins at byte {stream.tell() - len(line)}"
            )
        lines = []
        while (line := stream.readline()).strip(b"\r\n"):
            if lines and line.startswith((b" ", b"\t")):
                line = lines.pop().rstrip() + b" " + line.lstrip()
            lines.append(line)
        warc_headers = b"".join(lines).decode(errors="replace")
        pairs = (header_line.partition(":") for header_line in warc_headers.split("\n"))
        fields = {name.lower(): value.strip(" \t\r") for name, _, value in pairs}
        block = read_exactly(stream, fields.get("content-length", ""))
        expected_digest = fields.get("warc-block-digest", "")
        if (
            expected_digest.startswith("sha1:")
            and len(expected_digest) == 37
            and expected_digest != _digest(block)
        ):
            raise ArchiveError(
                f"the block before byte {stream.tell()} does not match its digest"
            )
        yield warc_headers, fields, block
