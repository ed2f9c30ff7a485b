"""Bronze file I/O with date partition pruning and file modification time filters."""

from datetime import date, datetime, timezone

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from alluvia.functions.times import date_partition_columns, to_utc
from alluvia.model import TEXT, schema
from alluvia.session import get_shuffle_partitions
from alluvia.sources.files import no_rows, read_parquet

DATE_PARTITION_SCHEMA = schema(year=TEXT, month=TEXT, day=TEXT)


def read_with_file_paths(
    spark: SparkSession, data_schema: StructType, *paths: str
) -> DataFrame:
    """Read zero or more Parquet paths, adding each row's source file path as ``_file``."""
    if not paths:
        return no_rows(spark, schema(data_schema, _file=TEXT))
    return read_parquet(spark, data_schema, *paths).withColumn(
        "_file", F.col("_metadata.file_path")
    )


def write_date_partitioned(
    df: DataFrame, path: str, timestamp_col: str = "landed_at"
) -> None:
    """Append a full log partitioned by year/month/day, splitting large partitions across tasks."""
    # Duplicate rows differ only by input partition, so use its ID to spread them across tasks.
    repartitioned_df = df.withColumn(
        "_split", F.spark_partition_id()
    ).repartitionByRange(
        get_shuffle_partitions(df.sparkSession), timestamp_col, "seq", "_split"
    )
    repartitioned_df.drop("_split").withColumns(
        date_partition_columns(F.col(timestamp_col))
    ).write.parquet(
        path,
        mode="append",
        partitionBy=DATE_PARTITION_SCHEMA.names,
        compression="snappy",
    )


def register_partitioned_table(
    spark: SparkSession, name: str, data_schema: StructType, path: str
) -> DataFrame:
    """Register a date-partitioned directory as the temporary view ``name`` and return it.

    Declaring the partition columns as strings preserves their zero padding.
    """
    read_parquet(
        spark, schema(data_schema, DATE_PARTITION_SCHEMA), path
    ).createOrReplaceTempView(name)
    return spark.table(name)


def date_partition_filter(start_date: date, end_date: date) -> Column:
    """Return a predicate for dates from ``start_date`` to ``end_date``, inclusive.

    It references only partition columns, so Spark prunes partitions outside the range.
    """
    partition_date = F.concat_ws("-", *DATE_PARTITION_SCHEMA.names)
    return partition_date.between(start_date.isoformat(), end_date.isoformat())


def filter_by_modification_time(
    df: DataFrame, after: datetime | None, until: datetime | None
) -> DataFrame:
    """Return rows from files modified strictly after ``after`` and at or before ``until``.

    Spark evaluates this filter against the file listing, so other files are never opened. Adds a
    ``modified_at`` column with the file's modification time.
    """
    modified_at = F.col("_metadata.file_modification_time")
    if after is not None:
        df = df.filter(modified_at > after.replace(tzinfo=timezone.utc))
    if until is not None:
        df = df.filter(modified_at <= until.replace(tzinfo=timezone.utc))
    return df.withColumn("modified_at", to_utc(modified_at))


def read_modified_files(
    spark: SparkSession,
    data_schema: StructType,
    path: str,
    after: datetime | None,
    until: datetime,
) -> DataFrame:
    """Recursively read ``.parquet`` files and apply :func:`filter_by_modification_time`."""
    return filter_by_modification_time(
        parquet_reader(spark).schema(data_schema).parquet(path), after, until
    )


def parquet_reader(spark: SparkSession) -> DataFrameReader:
    """Return a reader that recursively finds ``.parquet`` files under a path."""
    return spark.read.options(pathGlobFilter="*.parquet", recursiveFileLookup=True)
