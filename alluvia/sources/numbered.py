"""Directories of numbered entries, laid out so the latest can be found without a full listing.

Entries are sharded into subdirectories of 1,000, which readers list lazily from newest to oldest.
"""

import json
import re
from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.sql import SparkSession

from alluvia.sources import files

BLOCK = 1000

_ENTRY_PATTERN = re.compile(r"(\d{8})(\D.*)")


def entry_path(folder: str, number: int, suffix: str) -> str:
    return f"{folder}/{number // BLOCK:05d}/{number:08d}{suffix}"


def iter_entries_descending(
    spark: SparkSession, folder: str
) -> Iterator[tuple[int, str]]:
    """Yield ``(number, suffix)`` for each entry, newest first."""
    for block in filter(str.isdigit, reversed(files.list_names(spark, folder))):
        matches = map(
            _ENTRY_PATTERN.fullmatch,
            reversed(files.list_names(spark, f"{folder}/{block}")),
        )
        yield from ((int(match[1]), match[2]) for match in matches if match)


def last_number(spark: SparkSession, folder: str) -> int:
    return next(iter_entries_descending(spark, folder), (0, ""))[0]


@dataclass(frozen=True)
class MarkerLog:
    """A log of small JSON marker files, numbered from 1 and written atomically."""

    spark: SparkSession
    path: str

    def last_number(self) -> int:
        return last_number(self.spark, self.path)

    def last(self) -> dict:
        """Return the latest marker, or an empty dict if there is none."""
        number = self.last_number()
        return self._read(number) if number else {}

    def between(self, after: int, until: int) -> list[dict]:
        return [self._read(number) for number in range(after + 1, until + 1)]

    def add(self, content: dict, number: int | None = None) -> None:
        """Append the next marker. Fail if another writer has already used ``number``."""
        path = entry_path(self.path, number or self.last_number() + 1, ".json")
        files.create_text(self.spark, path, json.dumps(content))

    def _read(self, number: int) -> dict:
        return json.loads(
            files.read_text(self.spark, entry_path(self.path, number, ".json"))
        )
