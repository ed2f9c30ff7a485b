"""Daily sales by region, updated incrementally from the order stream."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from alluvia.layers.gold import DAILY_SALES_SCHEMA
from alluvia.layers.measures import aggregate_sales_by_date_and_region, with_order_time
from alluvia.layers.silver import enrich_orders
from alluvia.model import DATE, DOUBLE, LONG, TEXT, schema
from alluvia.operators.versions import latest_per_key, replace_where, union_by_name
from alluvia.sources.day_log import collect_distinct_days
from alluvia.streaming.runner import StreamJob

_ORDER_VERSION_SCHEMA = schema(
    seq=LONG, order_date=DATE, customerid=TEXT, totalamount=DOUBLE
)
_ORDERS_SCHEMA = schema(_ORDER_VERSION_SCHEMA, orderid=TEXT, customer_region=TEXT)
_DAILY_SALES_SCHEMA = DAILY_SALES_SCHEMA[:-1]


@dataclass(frozen=True)
class DailySalesStream(StreamJob):
    """Recomputes sales for the current and previous dates of the orders in each batch.

    Spark's state store tracks each order's latest version and every date it has had. A changed
    order is written to all of those day partitions, so each partition alone determines which orders
    still belong to it, and a batch reads only the affected partitions. ``customers`` is called on
    every batch to load the live customers.
    """

    customers: Callable[[], DataFrame]

    def writer(self, changes: DataFrame) -> DataStreamWriter:
        latest = F.max(F.struct(*_ORDER_VERSION_SCHEMA.names)).alias("latest")
        days = F.collect_set(F.col("order_date").cast("string")).alias("days")
        orders = with_order_time(changes).groupBy("orderid").agg(latest, days)
        return orders.writeStream.outputMode("update")

    def condense(self, batch_df: DataFrame) -> DataFrame:
        orders_by_day = batch_df.select(
            "orderid", "latest.*", F.explode("days").alias("day")
        )
        return enrich_orders(orders_by_day, self.customers())

    def apply(self, batch_df: DataFrame, batch: str) -> None:
        order_log = self.day_log("orders", _ORDERS_SCHEMA)
        affected_days = collect_distinct_days(batch_df)
        existing_days = affected_days & order_log.days()
        order_log.append(batch_df)
        # A batch has one row per day and order, so newly created partitions need not be read back.
        latest_df = latest_per_key(
            order_log.read(existing_days),
            ["day", "orderid"],
            ["seq", "customer_region"],
        )
        current_df = union_by_name(
            [latest_df, batch_df.filter(~F.col("day").isin(*existing_days))]
        )
        order_day = F.col("order_date").cast("string")
        recomputed_df = aggregate_sales_by_date_and_region(
            current_df.filter(order_day == F.col("day"))
        )
        sales_table = self.table("daily", _DAILY_SALES_SCHEMA, batch=batch)
        updated_df = replace_where(
            sales_table.read(missing_ok=True),
            recomputed_df,
            order_day.isin(*affected_days),
        )
        sales_table.replace(updated_df.hint("rebalance"))

    def read(self) -> DataFrame:
        return self.table("daily", _DAILY_SALES_SCHEMA).read(missing_ok=True)
