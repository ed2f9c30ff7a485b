"""Web archive I/O using Spark's built-in readers and writers, for any storage Spark supports."""

import gzip
import io
import math
import zlib
from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from alluvia.sources.files import list_names, resolve_hadoop_path
from alluvia.sources.scratch import checkpoint_to_parquet

_BATCH_BYTES = 1 << 22
_GZIP_WBITS = 16 + zlib.MAX_WBITS

MEMBERS_SCHEMA = pa.schema([("member", pa.binary())])


class ArchiveError(ValueError):
    """Raised when an archive file is malformed."""


def read_archive_files(spark: SparkSession, path: str) -> DataFrame:
    """Read ``path`` and ``content`` for files in a directory or glob. Each must be under 2 GB."""
    # Spark only prunes files when the filter is on the metadata path column.
    path_col = F.col("_metadata.file_path").alias("path")
    return spark.read.format("binaryFile").load(path).select(path_col, "content")


def broadcast_join_in_batches(
    files_df: DataFrame, lookup_df: DataFrame, broadcast_bytes: int
) -> list[DataFrame]:
    """Left join :func:`read_archive_files` output to ``lookup_df`` without shuffling file contents.

    Each lookup row has a ``path`` join key and its own size in ``bytes``. Files are hashed into
    enough batches that each batch's lookup rows average half of ``broadcast_bytes``, and each batch
    reads only its own files. A batch that still exceeds the limit falls back to a regular join.
    """
    total_bytes, row_count = lookup_df.agg(F.sum("bytes"), F.count("*")).first()
    num_batches = (
        min(math.ceil(2 * total_bytes / broadcast_bytes), row_count)
        if total_bytes
        else 1
    )
    batch_col = F.pmod(F.xxhash64("path"), F.lit(num_batches))
    lookup_df = checkpoint_to_parquet(
        lookup_df.withColumn("wave", batch_col).sort("wave")
    )
    bytes_by_batch = dict(lookup_df.groupBy("wave").sum("bytes").collect())

    def join_batch(batch_id: int) -> DataFrame:
        batch_df = lookup_df.where(F.col("wave") == batch_id).drop("wave", "bytes")
        can_broadcast = bytes_by_batch.get(batch_id, 0) <= broadcast_bytes
        return files_df.where(batch_col == batch_id).join(
            F.broadcast(batch_df) if can_broadcast else batch_df, "path", "left"
        )

    return [join_batch(batch_id) for batch_id in range(num_batches)]


def flat_map_files(
    files_df: DataFrame,
    process_file: Callable[..., Iterable[tuple]],
    schema: pa.Schema,
    on_corrupt_file: Callable[[str, str], Iterable[tuple]] | None = None,
) -> DataFrame:
    """Return the rows that ``process_file(stream, path, *extra_columns)`` yields for each file.

    Gzipped files are decompressed as they are read, and rows are emitted in batches of a few
    megabytes. A corrupt file fails the job unless ``on_corrupt_file`` is set, in which case the
    rest of the file is skipped and the rows from ``on_corrupt_file(path, message)`` are appended.
    """

    def iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            metadata_rows = batch.drop_columns("content").to_pylist()
            for content, metadata in zip(batch["content"], metadata_rows):
                try:
                    yield from process_file(
                        _open_stream(content.as_buffer()), *metadata.values()
                    )
                except (ArchiveError, EOFError, gzip.BadGzipFile, zlib.error) as error:
                    if on_corrupt_file is None:
                        raise ArchiveError(f"{metadata['path']}: {error}") from error
                    yield from on_corrupt_file(metadata["path"], str(error))

    return files_df.mapInArrow(
        lambda batches: to_record_batches(iter_rows(batches), schema),
        from_arrow_schema(schema),
    )


def _open_stream(content: pa.Buffer) -> BinaryIO:
    stream = pa.BufferReader(content)
    if content[:2].to_pybytes() == b"\x1f\x8b":
        return gzip.GzipFile(fileobj=io.BufferedReader(stream))
    return io.BufferedReader(stream)


def to_record_batches(
    rows: Iterable[tuple], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    buffer, buffered_bytes = [], 0
    for row in rows:
        buffer.append(row)
        buffered_bytes += 512 + sum(
            len(value) for value in row if isinstance(value, bytes)
        )
        if buffered_bytes >= _BATCH_BYTES:
            yield pa.record_batch(list(zip(*buffer)), schema=schema)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.record_batch(list(zip(*buffer)), schema=schema)


def read_exactly(stream: BinaryIO, declared_length: str) -> bytes:
    """Read exactly the number of bytes declared in a header, or raise :class:`ArchiveError`."""
    if not (
        declared_length.isascii()
        and declared_length.isdigit()
        and int(declared_length) < 1 << 31
    ):
        raise ArchiveError(
            f"{declared_length!r} is not a length, before byte {stream.tell()}"
        )
    block = stream.read(int(declared_length))
    if len(block) < int(declared_length):
        raise ArchiveError(
            f"the last record has {len(block)} of its {declared_length} bytes"
        )
    return block


def compress_gzip_member(record: bytes, level: int) -> bytes:
    """Compress a record on its own so readers can seek to it. The output ends in a zero byte."""
    member = zlib.compress(record, level, _GZIP_WBITS)
    return (
        member if member[-1] == 0 else member + zlib.compress(b"", level, _GZIP_WBITS)
    )


def write_members(
    members: DataFrame | Sequence[DataFrame], output_dir: str, extension: str = ".gz"
) -> None:
    """Write concatenated gzip members to a new directory, one file per partition.

    Multiple DataFrames are written sequentially, and only the last writes the ``_SUCCESS`` marker.

    Spark has no raw binary writer, but its text writer passes bytes through and only appends a line
    separator. Each member's trailing zero byte is used as that separator.
    """
    body = F.expr("string(substring(member, 1, length(member) - 1))")
    batches = [members] if isinstance(members, DataFrame) else members
    for batch_number, batch_df in enumerate(batches, 1):
        (
            batch_df.select(body)
            .write.mode("append" if batch_number > 1 else "error")
            .option(
                "mapreduce.fileoutputcommitter.marksuccessfuljobs",
                batch_number == len(batches),
            )
            .text(output_dir, compression="none", lineSep="\0")
        )
    spark = batches[0].sparkSession
    for name in list_names(spark, output_dir):
        if name.endswith(".txt"):
            fs, source_path = resolve_hadoop_path(spark, f"{output_dir}/{name}")
            if not fs.rename(
                source_path,
                resolve_hadoop_path(spark, f"{output_dir}/{name[:-4]}{extension}")[1],
            ):
                raise OSError(
                    f"{output_dir}/{name} could not be given the extension {extension}"
                )
