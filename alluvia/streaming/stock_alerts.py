"""Alerts when a product's stock status changes."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from alluvia.functions.numbers import stock_status, whole_units
from alluvia.model import INT, LONG, TEXT, TIME, schema
from alluvia.operators.joins import skew_join
from alluvia.operators.ordered import SlicedWindow, running_max
from alluvia.operators.versions import latest_per_key
from alluvia.sources.scratch import cached
from alluvia.sources.table import Table
from alluvia.streaming.runner import StreamJob

_PRODUCT_STATE_SCHEMA = schema(productid=TEXT, seq=LONG, status=TEXT)
_ALERTS_SCHEMA = schema(
    productid=TEXT,
    seq=LONG,
    landed_at=TIME,
    old_status=TEXT,
    new_status=TEXT,
    stocklevel=INT,
)


@dataclass(frozen=True)
class StockAlerts(StreamJob):
    """Emits alerts from the product log, which must arrive ordered by ``landed_at``, then ``seq``.

    A row is accepted only if its ``seq`` exceeds every earlier ``seq`` for its product, so
    duplicates and stale late-arriving rows trigger no alerts. The state table holds each product's
    latest ``seq`` and status. A product with no state defaults to Good.
    """

    def load(self, products: DataFrame) -> None:
        """Initialize the product statuses. Does nothing if the state table already exists."""
        state_table = self._products()
        if not state_table.exists():
            status = stock_status(whole_units("stocklevel"))
            state_table.replace(
                products.withColumns({"seq": F.lit(None).cast(LONG), "status": status})
            )

    def writer(self, changes: DataFrame) -> DataStreamWriter:
        stock_level = whole_units("stocklevel").alias("stocklevel")
        return changes.select("productid", "seq", "landed_at", stock_level).writeStream

    def apply(self, batch_df: DataFrame, batch_id: str) -> None:
        state_table = self._products(batch_id)
        version = F.struct("seq", "status")
        product_ids_df = batch_df.select("productid").distinct()
        stored_df = state_table.lookup(product_ids_df).select(
            "productid", version.alias("stored")
        )
        windowed_df = SlicedWindow(batch_df, "productid", ["landed_at", "seq"]).scan(
            batch_df.withColumn("status", stock_status(F.col("stocklevel"))),
            distinct=True,
            in_batch=running_max(version, before=True),
        )
        previous_version = F.greatest("in_batch", "stored")
        accepted_df = (
            skew_join(windowed_df, stored_df, "productid", "left")
            .filter(
                previous_version["seq"].isNull()
                | (F.col("seq") > previous_version["seq"])
            )
            .withColumn(
                "old_status", F.coalesce(previous_version["status"], F.lit("Good"))
            )
            .drop("in_batch", "stored")
        )
        with cached(accepted_df):
            alerts_df = accepted_df.filter("status != old_status").withColumnRenamed(
                "status", "new_status"
            )
            self.table("alerts", _ALERTS_SCHEMA, batch=batch_id).append(alerts_df)
            state_table.upsert(latest_per_key(accepted_df, "productid"))

    def read(self) -> DataFrame:
        return self.table("alerts", _ALERTS_SCHEMA).read(missing_ok=True)

    def _products(self, batch_id: str | None = None) -> Table:
        return self.table(
            "products", _PRODUCT_STATE_SCHEMA, "productid", batch=batch_id
        )
