"""Parquet reads that tolerate corrupt files and column types that differ between files.

For Parquet, Spark's ``ignoreCorruptFiles`` does not report skipped files, keeps rows read before
the corruption, and treats a type mismatch as corruption. Here Spark only fetches each file's bytes,
once, and a task decodes them using the file's own schema. A file is included only if it is fetched
and decoded in full.
"""

import logging
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from alluvia.model import TEXT, schema
from alluvia.sources.bronze_files import parquet_reader, read_with_file_paths
from alluvia.sources.files import list_input_files
from alluvia.sources.scratch import checkpoint_to_parquet

log = logging.getLogger(__name__)


class UnreadableFilesError(OSError):
    """Raised when a strict read encounters corrupt or empty files."""


@dataclass(frozen=True)
class TolerantReadResult:
    rows: DataFrame
    """The declared columns, plus each row's source path in ``_file``."""
    skipped: list[str]


def read_tolerantly(
    spark: SparkSession, read_schema: StructType, *paths: str, strict: bool = False
) -> TolerantReadResult:
    """Read the ``.parquet`` files under ``paths``, skipping and reporting unreadable ones.

    Columns are cast to the declared types. Missing columns and values that cannot be cast are null.
    The rows are materialized in the scratch directory. Spark fails on files larger than 2 GB.
    """
    if not paths:
        return TolerantReadResult(read_with_file_paths(spark, read_schema), [])
    binary_df = parquet_reader(spark).load(
        list(paths), format="binaryFile", ignoreCorruptFiles=True
    )
    output_schema = schema(read_schema, _file=TEXT, _health=TEXT)
    contents_df = binary_df.select("_metadata.file_path", "content")
    decoded_df = checkpoint_to_parquet(
        contents_df.mapInArrow(_make_file_decoder(output_schema), output_schema)
    )

    # Empty files and files that fail their checksum never reach the decoder.
    skipped_files = _list_files_excluding(
        binary_df, decoded_df.where("_health = 'sound'").select("_file")
    )
    if skipped_files and strict:
        raise UnreadableFilesError(f"unreadable files: {', '.join(skipped_files)}")
    for file_path in skipped_files:
        log.warning("skipping unreadable file %s", file_path)

    df = decoded_df.where("_health IS NULL")
    if skipped_files:
        partial_files_df = checkpoint_to_parquet(
            decoded_df.where("_health = 'partial'").select("_file")
        )
        df = df.join(partial_files_df, "_file", "left_anti")
    return TolerantReadResult(df.select(*read_schema.names, "_file"), skipped_files)


def read_strictly(
    spark: SparkSession, read_schema: StructType, *paths: str
) -> DataFrame:
    """Read with Spark's own reader, failing on corrupt files and on the empty files it ignores."""
    if paths:
        binary_df = parquet_reader(spark).load(list(paths), format="binaryFile")
        if empty_files := _list_files_excluding(
            binary_df, binary_df.select("_metadata.file_path")
        ):
            raise UnreadableFilesError(f"empty files: {', '.join(empty_files)}")
    return read_with_file_paths(spark, read_schema, *paths)


def _list_files_excluding(scan_df: DataFrame, excluded_df: DataFrame) -> list[str]:
    """List input files not in ``excluded_df``, normalizing ``scheme:///`` to ``scheme:/``."""
    files_df = list_input_files(scan_df).select(
        F.regexp_replace("file", "^([^:/]+):///", "$1:/")
    )
    return sorted(
        file_path for (file_path,) in files_df.exceptAll(excluded_df).collect()
    )


def _make_file_decoder(output_schema: StructType):
    """Build a ``mapInArrow`` function that yields each file's rows followed by a status row.

    The status row marks the file as fully or partially read. The functions are nested so that they
    are serialized with the task.
    """
    arrow_schema = to_arrow_schema(output_schema)

    def try_cast(values: pa.Array, data_type: pa.DataType) -> pa.Array:
        try:
            return values.cast(data_type, safe=False)
        except (pa.ArrowInvalid, pa.ArrowNotImplementedError, pa.ArrowTypeError):
            if len(values) < 2:
                return pa.nulls(len(values), data_type)
        mid = len(values) // 2
        return pa.concat_arrays(
            [try_cast(values[:mid], data_type), try_cast(values[mid:], data_type)]
        )

    def conform_to_schema(batch: pa.RecordBatch, file_path: str) -> pa.RecordBatch:
        columns_by_name = dict(zip(map(str.lower, batch.column_names), batch.columns))
        columns_by_name["_file"], nulls = pa.repeat(file_path, len(batch)), pa.nulls(
            len(batch)
        )
        columns = [
            try_cast(columns_by_name.get(field.name.lower(), nulls), field.type)
            for field in arrow_schema
        ]
        return pa.record_batch(columns, schema=arrow_schema)

    def decode_file(file_path: str, content: pa.Buffer):
        status = None
        try:
            reader = pq.ParquetFile(
                pa.BufferReader(content), page_checksum_verification=True
            )
            for batch in reader.iter_batches(8192, use_threads=False):
                status = "partial"
                yield conform_to_schema(batch, file_path)
            status = "sound"
        except (pa.ArrowInvalid, OSError):
            if status is None:
                return
        yield conform_to_schema(pa.record_batch({"_health": [status]}), file_path)

    def decode_partition(batches):
        for batch in batches:
            for file_path, content in zip(*batch.columns):
                yield from decode_file(file_path.as_py(), content.as_buffer())

    return decode_partition
