"""Detect new orders for products that were out of stock when the order was opened."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from alluvia.functions.numbers import is_out_of_stock
from alluvia.functions.text import id_set
from alluvia.functions.times import timestamp_literal
from alluvia.model import DOUBLE, LONG, ORDERS, PRODUCTS, TEXT, TEXT_LIST, TIME, schema
from alluvia.operators.joins import as_of_join
from alluvia.operators.versions import earliest_per_key, latest_per_key, union_by_name
from alluvia.session import default_setting
from alluvia.sources.day_log import collect_distinct_days
from alluvia.sources.scratch import cached
from alluvia.streaming.runner import StreamJob

_ORDER_LINE_KEYS = ["orderid", "productid"]
_STOCK_SCHEMA = schema(productid=TEXT, seq=LONG, landed_at=TIME, stocklevel=DOUBLE)
_PENDING_SCHEMA = schema(_STOCK_SCHEMA, entity=TEXT, orderid=TEXT, basket=TEXT_LIST)
_MATCHES_SCHEMA = schema(
    orderid=TEXT, productid=TEXT, opened_at=TIME, stock_seq=LONG, stocklevel=DOUBLE
)

# Without this internal setting, a stream fully scans logs excluded by a filter on ``entity``. Spark
# disables it by default because it would also drop state below a filter; this job has none there.
_PRUNE_STREAMING_SUBPLAN_CONF = (
    "spark.sql.optimizer.pruneFiltersCanPruneStreamingSubplan"
)


class OversoldOrders(StreamJob):
    """Consumes order and product changes, each tagged by ``entity`` and in ``landed_at`` order.

    Either stream may run ahead of the other, so a match is finalized only once both watermarks have
    passed it. Finalized matches are appended permanently, and the rest are stored as provisional
    after every batch. Spark's state store tracks which orders were opened. The remaining state is
    each product's last finalized stock level, plus the pending new orders and stock changes.
    """

    def start(
        self, changes: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        with default_setting(
            changes.sparkSession, _PRUNE_STREAMING_SUBPLAN_CONF, "true"
        ):
            return super().start(changes, trigger_interval)

    def writer(self, changes: DataFrame) -> DataStreamWriter:
        is_order_insert = (F.col("entity") == ORDERS.name) & (
            F.col("event_name") == "INSERT"
        )
        events = (
            changes.filter(F.col("entity").isin(ORDERS.name, PRODUCTS.name))
            .withColumn("basket", F.when(is_order_insert, id_set("productids")))
            .select(*_PENDING_SCHEMA.names)
        )
        # Emit each order ID once, with a null entity, in the batch containing its first insert.
        new_order_ids = (
            changes.filter(is_order_insert).select("orderid").dropDuplicates()
        )
        return union_by_name([events, new_order_ids]).writeStream

    def apply(self, events: DataFrame, batch: str) -> None:
        pending_table = self.table("waiting", _PENDING_SCHEMA, batch=batch)
        stock_table = self.table("stock", _STOCK_SCHEMA, "productid", batch=batch)
        with cached(
            union_by_name(
                [_extract_batch_events(events), pending_table.read(missing_ok=True)]
            )
        ) as events:
            # Each stream's latest row is never finalized, so pending rows preserve both watermarks.
            watermarks = dict(
                events.groupBy("entity").agg(F.max("landed_at")).collect()
            )
            min_watermark = timestamp_literal(
                min(watermarks.values()) if len(watermarks) == 2 else datetime.min
            )
            landed_at = F.col("landed_at")
            with (
                cached(stock_table.lookup(_products(events))) as stored_stock,
                cached(_find_oversold_lines(events, stored_stock)) as matches,
            ):
                self._settle(matches.filter(F.col("opened_at") < min_watermark))
                provisional_table = self.table(
                    "provisional", _MATCHES_SCHEMA, batch=batch
                )
                provisional_table.replace(
                    matches.filter(F.col("opened_at") >= min_watermark)
                )
                # Stored levels have a null entity, so those still current are not rewritten.
                stock_levels = union_by_name(
                    [
                        _select_stock_changes(events.filter(landed_at < min_watermark)),
                        stored_stock,
                    ]
                )
                stock_table.upsert(
                    _select_stock_changes(latest_per_key(stock_levels, "productid"))
                )

            is_watermark_row = F.col("orderid").isNull() & (
                F.col("entity") == ORDERS.name
            )
            is_stale = is_watermark_row & (
                landed_at < timestamp_literal(watermarks.get(ORDERS.name, datetime.min))
            )
            pending_table.replace(
                events.filter((landed_at >= min_watermark) & ~is_stale)
            )

    def settled(self) -> DataFrame:
        """Return the finalized matches, which can no longer change."""
        return self.day_log("matches", _MATCHES_SCHEMA).read().drop("day")

    def provisional(self) -> DataFrame:
        """Return the provisional matches, which later events may still change."""
        return self.table("provisional", _MATCHES_SCHEMA).read(missing_ok=True)

    def read(self) -> DataFrame:
        """Return finalized and provisional matches, deduplicating any overlap during a batch."""
        provisional_df = self.provisional()
        finalized_df = self.settled()
        # The filter still resolves to the ``day`` partition column, so other days are read once.
        finalized_same_days = finalized_df.filter(
            F.col("day").isin(*collect_distinct_days(_with_day(provisional_df)))
        )
        return union_by_name(
            [
                finalized_df,
                provisional_df.join(finalized_same_days, _ORDER_LINE_KEYS, "left_anti"),
            ]
        )

    def _settle(self, matches: DataFrame) -> None:
        match_log = self.day_log("matches", _MATCHES_SCHEMA)
        matches = _with_day(matches)
        match_log.append(
            matches.join(
                match_log.read(collect_distinct_days(matches)),
                _ORDER_LINE_KEYS,
                "left_anti",
            )
        )


def _with_day(matches: DataFrame) -> DataFrame:
    return matches.withColumn("day", F.col("opened_at").cast("date").cast("string"))


def _select_stock_changes(events: DataFrame) -> DataFrame:
    return events.filter(F.col("entity") == PRODUCTS.name).select(
        *_STOCK_SCHEMA.names, "entity"
    )


def _extract_batch_events(batch_df: DataFrame) -> DataFrame:
    """Return a batch's new orders and stock changes, plus a watermark row for the order stream."""
    inserts = batch_df.filter(F.col("basket").isNotNull())
    first_inserts = earliest_per_key(inserts, "orderid", ["landed_at", "seq"])
    new_orders = first_inserts.join(
        batch_df.filter(F.col("entity").isNull()), "orderid", "left_semi"
    )
    orders = batch_df.filter(F.col("entity") == ORDERS.name)
    watermark_df = orders.groupBy("entity").agg(F.max("landed_at").alias("landed_at"))
    return union_by_name([new_orders, _select_stock_changes(batch_df), watermark_df])


def _products(events: DataFrame) -> DataFrame:
    """Return the distinct product IDs referenced by new orders or stock changes."""
    product_ids = F.coalesce("basket", F.array("productid"))
    return events.select(F.explode(product_ids).alias("productid")).distinct()


def _find_oversold_lines(events: DataFrame, stored_stock: DataFrame) -> DataFrame:
    opened_at = F.col("landed_at").alias("opened_at")
    order_lines = events.select(
        "orderid", F.explode("basket").alias("productid"), opened_at
    )
    stock_levels = union_by_name(
        [_select_stock_changes(events).drop("entity"), stored_stock]
    )
    return (
        as_of_join(order_lines, stock_levels, "productid", "opened_at")
        .withColumns(
            {"stock_seq": F.col("known.seq"), "stocklevel": F.col("known.stocklevel")}
        )
        .filter(is_out_of_stock(F.col("stocklevel")))
        .select(*_MATCHES_SCHEMA.names)
    )
