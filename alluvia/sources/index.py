"""Secondary indexes: copies of a table partitioned and sorted for lookups on a non-key column."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from alluvia.functions.text import is_non_empty
from alluvia.model import INT, Entity, schema
from alluvia.operators.ordered import SlicedWindow, row_position
from alluvia.sources.table import Table


@dataclass(frozen=True)
class SecondaryIndex:
    """All attributes of an entity, indexed by the string column ``by`` and sorted by ``sorted_by``.

    Rows with a null or empty index column are excluded. Data is partitioned by hash bucket rather
    than by value, since values are free text and may number in the millions. Files in a bucket are
    range-partitioned, so a lookup reads one partition and skips files using their statistics, and a
    skewed value is spread over more files. Read with the same ``buckets`` used to build the index.
    """

    spark: SparkSession
    path: str
    entity: Entity
    by: str
    sorted_by: str | None = None
    buckets: int = 16

    @property
    def _table(self) -> Table:
        return Table(
            self.spark,
            f"{self.path}/buckets-{self.buckets}",
            schema(self.entity.source_schema, bucket=INT),
            sort_by=[self.by, self.sorted_by] if self.sorted_by else [self.by],
            partition_by=["bucket"],
        )

    def build(self, current_df: DataFrame) -> None:
        """Rebuild the index from ``current_df``, the entity's current rows."""
        table = self._table
        df = current_df.select(*self.entity.source_schema.names)
        for name in table.sort_by:
            df = df.filter(is_non_empty(name))
        df = df.withColumn("bucket", self._bucket(F.col(self.by)))
        table.replace(df.repartitionByRange("bucket", *table.sort_by, self.entity.key))

    def read(self) -> DataFrame:
        return self._table.read().drop("bucket")

    def ranked(self, rank_col: str) -> DataFrame:
        """Return all rows, adding each row's rank within its ``by`` group as ``rank_col``."""
        df = self.read()
        order_by = [*self._table.sort_by[1:], self.entity.key]
        return SlicedWindow(df, self.by, order_by).scan(
            df, **{rank_col: row_position()}
        )

    def lookup(
        self, value: str, first: str | None = None, last: str | None = None
    ) -> DataFrame:
        """Return rows matching ``value``. ``first`` and ``last`` are inclusive bounds on the sort column."""
        df = self._table.read().filter(
            (F.col("bucket") == self._bucket(F.lit(value))) & (F.col(self.by) == value)
        )
        if self.sorted_by is None:
            if first is not None or last is not None:
                raise ValueError("this index has no sort column to take a range of")
            return df.drop("bucket")
        if first is not None:
            df = df.filter(F.col(self.sorted_by) >= first)
        if last is not None:
            df = df.filter(F.col(self.sorted_by) <= last)
        return df.drop("bucket").orderBy(self.sorted_by, self.entity.key)

    def _bucket(self, value: Column) -> Column:
        return F.pmod(F.xxhash64(value), F.lit(self.buckets)).cast("int")
