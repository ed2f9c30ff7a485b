"""Read and write Parquet bucketed by key, so joins can avoid a shuffle.

Spark supports bucketing only through its catalog. Each call therefore registers a temporary
external table and then drops it, which leaves the data files in place.
"""

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from alluvia.sources.catalog import quoted, sql_string_literal
from alluvia.sources.files import SUCCESS_MARKER_OPTIONS, qualify_path


@contextmanager
def _temp_table_name(spark: SparkSession) -> Iterator[str]:
    table_name = f"spark_catalog.default.alluvia_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")


def write_bucketed(
    df: DataFrame,
    path: str,
    keys: Sequence[str],
    num_buckets: int,
    sort_by: Sequence[str] = (),
) -> None:
    """Write a new directory with at most one file per bucket, sorted by ``sort_by`` (default: ``keys``)."""
    spark = df.sparkSession
    writer = df.repartition(num_buckets, *keys).write.options(**SUCCESS_MARKER_OPTIONS)
    writer = writer.bucketBy(num_buckets, *keys).sortBy(*(sort_by or keys))
    with _temp_table_name(spark) as table_name:
        writer.saveAsTable(table_name, format="parquet", path=qualify_path(spark, path))


def read_bucketed(
    spark: SparkSession,
    schema: StructType,
    path: str,
    keys: Sequence[str],
    num_buckets: int,
) -> DataFrame:
    """Read the output of :func:`write_bucketed`. The keys and bucket count must match the write."""
    with _temp_table_name(spark) as table_name:
        spark.sql(
            f"CREATE TABLE {table_name} ({schema.toNullable().toDDL()}) USING parquet "
            f"CLUSTERED BY ({', '.join(map(quoted, keys))}) INTO {num_buckets} BUCKETS "
            f"LOCATION {sql_string_literal(qualify_path(spark, path))}"
        )
        return spark.table(table_name)
