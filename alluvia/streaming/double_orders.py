"""Detect suspected duplicate orders: same customer and basket, placed minutes apart."""

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from alluvia.functions.numbers import null_to_zero
from alluvia.functions.text import is_distinct_from, id_set, is_non_empty
from alluvia.functions.times import parse_time, seconds_between
from alluvia.model import BYTES, LONG, TEXT, TIME, schema
from alluvia.operators.ordered import SlicedWindow, previous_value
from alluvia.operators.versions import earliest_per_key, latest_per_key
from alluvia.sources.day_log import collect_distinct_days
from alluvia.streaming.runner import StreamJob

_INDEX_COLUMNS = ["day", "orderid"]
_INSERT_SCHEMA = schema(seq=LONG, ordered_at=TIME, customerid=TEXT, basket=BYTES)
_SUSPECTED_DUPLICATE_SCHEMA = schema(
    customerid=TEXT, previous_orderid=TEXT, gap_seconds=LONG
)
_RESULTS_SCHEMA = schema(
    orderid=TEXT, revision=LONG, suspect=_SUSPECTED_DUPLICATE_SCHEMA
)


@dataclass(frozen=True)
class DuplicateOrders(StreamJob):
    """Flags suspected duplicates using each order's insert with the lowest ``seq``.

    Changes may arrive out of order: a late insert can flag an order, clear a flag, or fall between
    two orders. Spark's state store tracks each order's insert and every day it has had, and a
    changed order is written to all of those day partitions. A batch re-evaluates only its own days
    and the following days that ``within`` can span, and appends the results that changed.
    """

    within: timedelta = timedelta(minutes=10)

    def writer(self, changes: DataFrame) -> DataStreamWriter:
        product_ids = id_set("productids")
        is_eligible = is_non_empty("customerid") & (F.size(product_ids) > 0)
        day = F.col("ordered_at").cast("date").cast("string")
        return (
            changes.filter(F.col("event_name") == "INSERT")
            .withColumn("basket", F.unhex(F.sha2(F.to_json(product_ids), 256)))
            .withColumn("ordered_at", F.when(is_eligible, parse_time("orderdate")))
            .groupBy("orderid")
            .agg(
                F.min(F.struct(*_INSERT_SCHEMA.names)).alias("first"),
                F.collect_set(day).alias("days"),
            )
            .writeStream.outputMode("update")
        )

    def condense(self, batch_df: DataFrame) -> DataFrame:
        return batch_df.select("orderid", "first.*", F.explode("days").alias("day"))

    def apply(self, batch_df: DataFrame, batch: str) -> None:
        order_log = self.day_log("orders", schema(_INSERT_SCHEMA, orderid=TEXT))
        order_log.append(batch_df)
        window_days = -(self.within // timedelta(days=-1))
        affected_days, scan_days = (
            collect_distinct_days(_expand_day_range(batch_df, offset, window_days))
            for offset in (0, -window_days)
        )
        duplicates_df = self._pair_up(order_log.read(scan_days)).filter(
            F.col("day").isin(*affected_days)
        )

        result_log = self.day_log("suspects", _RESULTS_SCHEMA)
        stored_df = latest_per_key(
            result_log.read(affected_days), _INDEX_COLUMNS, "revision"
        )
        result_log.append(
            duplicates_df.join(
                stored_df.withColumnRenamed("suspect", "stored"), _INDEX_COLUMNS, "full"
            )
            .filter(is_distinct_from("suspect", "stored"))
            .withColumn("revision", null_to_zero("revision") + 1)
        )

    def read(self) -> DataFrame:
        results = latest_per_key(
            self.day_log("suspects", _RESULTS_SCHEMA).read(), _INDEX_COLUMNS, "revision"
        )
        return results.filter(F.col("suspect").isNotNull()).select(
            "orderid", "suspect.*"
        )

    def _pair_up(self, orders_by_day: DataFrame) -> DataFrame:
        is_order_day = F.col("ordered_at").cast("date").cast("string") == F.col("day")
        paired_df = SlicedWindow(
            orders_by_day, ["customerid", "basket"], ["ordered_at", "orderid"]
        ).scan(
            earliest_per_key(orders_by_day, _INDEX_COLUMNS).filter(is_order_day),
            previous_orderid=previous_value("orderid"),
            earlier_at=previous_value("ordered_at"),
        )
        gap_seconds = seconds_between(F.col("earlier_at"), F.col("ordered_at")).cast(
            LONG
        )
        return (
            paired_df.withColumn("gap_seconds", gap_seconds)
            .filter(F.col("gap_seconds") <= self.within.total_seconds())
            .select(
                *_INDEX_COLUMNS,
                F.struct(*_SUSPECTED_DUPLICATE_SCHEMA.names).alias("suspect")
            )
        )


def _expand_day_range(df: DataFrame, start_offset: int, end_offset: int) -> DataFrame:
    """Expand each ``day`` to the days from ``day + start_offset`` through ``day + end_offset``."""
    offset = F.explode(F.sequence(F.lit(start_offset), F.lit(end_offset))).alias("step")
    shifted_day = F.date_add(F.col("day").cast("date"), F.col("step")).cast("string")
    return df.select("day", offset).select(shifted_day.alias("day"))
