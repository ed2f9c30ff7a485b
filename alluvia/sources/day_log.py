"""A day-partitioned log that lets a stream access only the days in each micro-batch."""

from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from alluvia.model import TEXT, schema
from alluvia.session import adaptive_execution
from alluvia.sources import files


@dataclass(frozen=True)
class DayLog:
    """An append-only Parquet dataset of ``columns``, partitioned by the ISO date string ``day``.

    Appends are not idempotent: retrying after a failure can write duplicates. Either readers must
    deduplicate by key, or the writer must filter out existing rows.
    """

    spark: SparkSession
    path: str
    columns: StructType

    def append(self, df: DataFrame) -> None:
        """Append one file per day in ``df``, or several if a day is too large for one task."""
        # Without AQE, Spark ignores the rebalance hint and every task writes a file for every day.
        with adaptive_execution(df.sparkSession):
            rebalanced_df = df.select(*self.columns.names, "day").hint(
                "rebalance", "day"
            )
            rebalanced_df.write.parquet(self.path, mode="append", partitionBy="day")

    def days(self) -> set[str]:
        """Return the days that have a partition."""
        names = files.list_names(self.spark, self.path)
        return {name.removeprefix("day=") for name in names if name.startswith("day=")}

    def read(self, days: Collection[str] | None = None) -> DataFrame:
        """Read the given days (default: all) without listing files in other partitions."""
        read_schema = schema(self.columns, day=TEXT)
        selected_days = (
            day for day in sorted(self.days()) if days is None or day in days
        )
        partition_paths = [f"{self.path}/day={day}" for day in selected_days]
        if not partition_paths:
            return files.no_rows(self.spark, read_schema)
        return (
            self.spark.read.schema(read_schema)
            .option("basePath", self.path)
            .parquet(*partition_paths)
        )


def collect_distinct_days(df: DataFrame) -> set[str]:
    """Collect the distinct ``day`` values. Their low cardinality makes this safe for the driver."""
    return {day for (day,) in df.select("day").distinct().collect()}
