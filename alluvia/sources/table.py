"""Versioned Parquet tables with atomic writes and snapshot isolation.

Plain Parquet has neither transactions nor row-level updates, so every write creates a numbered
version directory, which is committed once Spark writes its ``_SUCCESS`` marker. A version is either
a base (all rows) or a cumulative delta (everything written since its base). A reader needs the
latest version and at most one other. A keyed base is bucketed, so it is not shuffled when joined
with its delta.

Versions are never modified or deleted. Failed writes are invisible to readers, and a DataFrame
stays pinned to the snapshot it was read from. A table supports one writer at a time.
"""

from __future__ import annotations

import dataclasses
from collections.abc import Iterator, Sequence
from itertools import takewhile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from alluvia.model import INT, schema
from alluvia.operators.versions import latest_per_key, union_by_name, upsert
from alluvia.session import get_shuffle_partitions
from alluvia.sources import files, numbered
from alluvia.sources.buckets import read_bucketed, write_bucketed
from alluvia.sources.catalog import quoted, build_parquet_query


@dataclasses.dataclass(frozen=True)
class _Version:
    number: int
    base: int
    buckets: int
    batch: str

    @property
    def suffix(self) -> str:
        return f"-{self.base}-{self.buckets}-{self.batch}"


@dataclasses.dataclass(frozen=True)
class Table:
    """A table at ``path`` with a fixed schema, created on first write.

    With a ``key`` it holds one row per key and supports upserts; without one it supports appends.
    ``sort_by`` sorts rows within each file to enable data skipping on those columns, and
    ``partition_by`` partitions each write by directory instead of bucketing it.
    """

    spark: SparkSession
    path: str
    schema: StructType
    key: Sequence[str] = ()
    sort_by: Sequence[str] = ()
    partition_by: Sequence[str] = ()
    batch: str | None = None

    def during(self, batch: str | None) -> Table:
        """Return the table scoped to a micro-batch, making replays idempotent.

        Reads exclude that batch's output, and its single write is skipped if already committed.
        """
        return dataclasses.replace(self, batch=batch)

    def exists(self) -> bool:
        return any(self._complete())

    def ensure(self) -> None:
        """Create an empty table with the declared schema if the table does not exist."""
        if not self.exists():
            self.during(None).replace(files.no_rows(self.spark, self.schema))

    def read(self, missing_ok: bool = False) -> DataFrame:
        """Return the current rows. A missing table raises, or reads as empty if ``missing_ok``."""
        dfs = [
            self._scan(version).select(*self.schema.names) for version in self._state()
        ]
        if not dfs and not missing_ok:
            raise FileNotFoundError(f"no table at {self.path}")
        if self.key and len(dfs) == 2:
            return upsert(*dfs, self.key)
        return union_by_name(dfs or [files.no_rows(self.spark, self.schema)])

    def as_sql(self) -> str:
        """Return a SQL query that reads the current rows directly from the files."""
        non_empty_paths = [
            path
            for path in self.folders()
            if files.list_names(self.spark, path) != ["_SUCCESS"]
        ]
        queries = [
            build_parquet_query(self.schema, path) for path in non_empty_paths or [None]
        ]
        if self.key and len(queries) == 2:
            queries[
                0
            ] += f" ANTI JOIN ({queries[1]}) USING ({', '.join(map(quoted, self.key))})"
        return " UNION ALL ".join(queries)

    def folders(self) -> list[str]:
        """Return the qualified paths of the current base and its delta, if any."""
        return [
            files.qualify_path(self.spark, self._folder(version))
            for version in self._state()
        ]

    def lookup(self, keys_df: DataFrame) -> DataFrame:
        """Return the current rows, if any, whose keys appear in ``keys_df``."""
        matched_df = self.read(missing_ok=True).join(
            keys_df, list(self.key), "left_semi"
        )
        return matched_df.select(*self.schema.names)

    def replace(self, df: DataFrame) -> None:
        """Overwrite the table with ``df``."""
        if self._own_version() is None:
            self._save(df, kept=[])

    def upsert(self, df: DataFrame) -> DataFrame:
        """Insert new keys and fully replace the rows of existing ones. Input keys must be unique.

        Returns the upserted rows as stored.
        """
        if not self.key:
            raise ValueError(f"the table at {self.path} has no key to upsert by")
        null_key_error = F.raise_error(F.lit(f"null key for the table at {self.path}"))
        validated_df = df.withColumns(
            {name: F.coalesce(name, null_key_error) for name in self.key}
        )
        version = self._own_version() or self._add(validated_df)
        stored_df = files.read_parquet(self.spark, self._stored, self._folder(version))
        return stored_df.filter(F.col("_version") == version.number).select(
            *self.schema.names
        )

    def append(self, df: DataFrame) -> None:
        if self.key:
            raise ValueError(f"the table at {self.path} has a key; upsert instead")
        if self._own_version() is None:
            self._add(df)

    def compact(self) -> None:
        """Merge the base and delta into a new base, which is the cheapest layout to read."""
        if len(snapshot := self._state()) == 2:
            self.during(snapshot[-1].batch)._save(
                files.no_rows(self.spark, self.schema), snapshot
            )

    def superseded_folders(self) -> list[str]:
        """Return directories not needed by the current snapshot or a replay of the last batch.

        A retention policy can expire them after a grace period for readers of older snapshots.
        """
        if not (snapshot := self.during(None)._state()):
            return []
        replay_table = self.during(snapshot[-1].batch or None)
        required = {*snapshot, *replay_table._state(), replay_table._own_version()}
        older = (
            version for version in self._begun() if version.number < snapshot[-1].number
        )
        return sorted(
            self._folder(version) for version in older if version not in required
        )

    def _add(self, df: DataFrame) -> _Version:
        """Rewrite the delta with ``df``, or compact once rewrites have cost about a new base."""
        snapshot = self._state()
        if len(snapshot) == 2:
            base_bytes, delta_bytes = (self._size(version) for version in snapshot)
            if delta_bytes * (snapshot[1].number - snapshot[0].number) > 2 * base_bytes:
                return self._save(df, snapshot)
        return self._save(
            df, snapshot[1:], base=snapshot[0].number if snapshot else None
        )

    def _save(
        self, df: DataFrame, kept: list[_Version], base: int | None = None
    ) -> _Version:
        """Merge ``df`` over the ``kept`` versions and write a new base, or a delta of ``base``."""
        version_number = numbered.last_number(self.spark, self.path) + 1
        is_bucketed = self.key and not self.partition_by and base is None
        num_buckets = get_shuffle_partitions(self.spark) if is_bucketed else 0
        version = _Version(
            version_number, base or version_number, num_buckets, self.batch or ""
        )

        df = df.withColumn("_version", F.lit(version_number)).select(
            *self._stored.names
        )
        df = union_by_name([df.to(self._stored), *map(self._scan, kept)])
        if self.key and kept:
            df = latest_per_key(df, self.key, "_version")
        if is_bucketed:
            write_bucketed(
                df, self._folder(version), self.key, num_buckets, self.sort_by
            )
        else:
            if self.sort_by:
                df = df.sortWithinPartitions(*self.partition_by, *self.sort_by)
            df.write.options(**files.SUCCESS_MARKER_OPTIONS).parquet(
                self._folder(version), partitionBy=list(self.partition_by) or None
            )
        return version

    @property
    def _stored(self) -> StructType:
        return schema(self.schema, _version=INT) if self.key else self.schema

    def _scan(self, version: _Version) -> DataFrame:
        path = self._folder(version)
        if version.buckets:
            return read_bucketed(
                self.spark, self._stored, path, self.key, version.buckets
            )
        return files.read_parquet(self.spark, self._stored, path)

    def _begun(self) -> Iterator[_Version]:
        for version_number, suffix in numbered.iter_entries_descending(
            self.spark, self.path
        ):
            _, base, num_buckets, batch = suffix.split("-", 3)
            yield _Version(version_number, int(base), int(num_buckets), batch)

    def _complete(self) -> Iterator[_Version]:
        for version in self._begun():
            if files.exists(self.spark, f"{self._folder(version)}/_SUCCESS"):
                yield version

    def _state(self) -> list[_Version]:
        """Return the latest base and delta versions, if any, committed before this batch."""
        head = next(
            (version for version in self._complete() if version.batch != self.batch),
            None,
        )
        if head is None or head.base == head.number:
            return [head] if head else []
        for version in self._begun():
            if version.number == head.base:
                return [version, head]
        raise FileNotFoundError(
            f"the table at {self.path} has lost its base, {head.base}"
        )

    def _own_version(self) -> _Version | None:
        """Return the version committed by a previous attempt of this batch, if any."""
        batch_versions = takewhile(
            lambda version: version.batch == self.batch, self._complete()
        )
        return [None, *batch_versions][-1] if self.batch else None

    def _size(self, version: _Version) -> int:
        return files.size_in_bytes(self.spark, self._folder(version))

    def _folder(self, version: _Version) -> str:
        return numbered.entry_path(self.path, version.number, version.suffix)
