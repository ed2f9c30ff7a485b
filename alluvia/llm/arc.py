"""Parser for versions 1 and 2 of ARC, the web archive format that preceded WARC."""

import re
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import datetime
from typing import BinaryIO

from alluvia.llm.archive_files import ArchiveError, read_exactly

# Header line patterns for each version. Old crawlers left spaces in URLs and content types.
_COMMON_FIELDS_PATTERN = r"(?P<url>.+?) (?P<address>[0-9A-Fa-f.:]+|-) (?P<date>\d{8,17}) (?P<content_type>.*?)"
_V2_FIELDS_PATTERN = r" (?P<status>\d+|-) (?P<checksum>\S+) (?P<location>\S+) \d+ \S+"
_HEADER_PATTERNS = {
    1: re.compile(_COMMON_FIELDS_PATTERN + r" (?P<length>\d+)"),
    2: re.compile(_COMMON_FIELDS_PATTERN + _V2_FIELDS_PATTERN + r" (?P<length>\d+)"),
}
_VERSION_LINE_PATTERN = re.compile(rb"([12]) \d+ ")
_FILEDESC_PREFIX = "filedesc://"


@dataclass(frozen=True)
class ArcRecord:
    offset: int
    """Byte offset of the header line in the decompressed file."""
    version: int
    url: str
    address: str | None
    date: datetime
    content_type: str | None
    block: bytes

    @property
    def describes_file(self) -> bool:
        return self.url.startswith(_FILEDESC_PREFIX)


def iter_arc_records(stream: BinaryIO) -> Iterator[ArcRecord]:
    """Yield records from one or more concatenated ARC files, using each file's declared version.

    Blocks are read by their declared length, so they may contain any bytes, including header lines.
    """
    version, offset = None, 0
    while line := stream.readline():
        record_offset, offset = offset, offset + len(line)
        if line.isspace():
            continue
        header = _decode_line(line).strip(" \r\n")
        block = read_exactly(stream, header.rpartition(" ")[2])
        offset += len(block)
        if header.startswith(_FILEDESC_PREFIX):
            version_match = _VERSION_LINE_PATTERN.match(block)
            version = version_match and int(version_match[1])
        if version is None:
            raise ArchiveError(
                f"no ARC version 1 or 2 is declared before byte {offset}"
            )
        if not (fields := _HEADER_PATTERNS[version].fullmatch(header)):
            raise ArchiveError(
                f"the line at byte {record_offset} is no header of ARC version {version}"
            )
        address, content_type = (
            None if fields[name] in ("", "-", "no-type") else fields[name]
            for name in ("address", "content_type")
        )
        date = _parse_timestamp(fields["date"], record_offset)
        yield ArcRecord(
            record_offset, version, fields["url"], address, date, content_type, block
        )


def _decode_line(line: bytes) -> str:
    try:
        return line.decode()
    except UnicodeDecodeError:
        return line.decode("latin-1")


def _parse_timestamp(digits: str, offset: int) -> datetime:
    """Parse a UTC timestamp. Some files use day, minute or millisecond precision."""
    digits = digits.ljust(14, "0")
    try:
        return datetime.fromisoformat(f"{digits[:8]}T{digits[8:14]}")
    except ValueError as error:
        raise ArchiveError(
            f"the record at byte {offset} has no real date: {error}"
        ) from error
