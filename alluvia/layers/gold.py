"""Gold layer: materialized business tables, with a ``computed_at`` timestamp on each row.

Each refresh is a single atomic write, which also creates the table on the first run. Readers see
either the previous version or the new one. Once all three tables are refreshed they are published:
views with stable names in the Spark catalog are pointed at the new files.
"""

import hashlib
import logging
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from alluvia.functions.numbers import null_to_zero
from alluvia.functions.times import timestamp_literal
from alluvia.layers import measures
from alluvia.layers.silver import Silver
from alluvia.model import DATE, DOUBLE, INT, LONG, ORDERS, PRODUCTS, TEXT, TIME, schema
from alluvia.operators.versions import replace_where, union_by_name
from alluvia.sources import catalog, files
from alluvia.sources.scratch import cached
from alluvia.sources.table import Table

REFRESH_DAYS = 3

DAILY_SALES_SCHEMA = schema(
    order_date=DATE,
    region=TEXT,
    order_count=LONG,
    total_revenue=DOUBLE,
    avg_order_value=DOUBLE,
    unique_customers=LONG,
    computed_at=TIME,
)
PRODUCT_PERFORMANCE_SCHEMA = schema(
    productid=TEXT,
    product_name=TEXT,
    current_price=DOUBLE,
    current_stock=INT,
    stock_status=TEXT,
    computed_at=TIME,
)
KEY_METRICS_SCHEMA = schema(metric_name=TEXT, metric_value=DOUBLE, computed_at=TIME)

log = logging.getLogger(__name__)


class InvalidOrderDatesError(ValueError):
    """Raised when a strict refresh finds orders with an unparseable date."""


@dataclass(frozen=True)
class ExcludedOrderCounts:
    """Counts of orders with an unparseable date, and of those in the window with a null region."""

    unreadable_dates: int
    missing_regions: int


@dataclass(frozen=True)
class PublishedTable:
    """A gold table's stable catalog name and its current plain Parquet directory."""

    name: str
    folder: str


@dataclass(frozen=True)
class Gold:
    """The gold layer stored under ``path``.

    Tables are published to ``database``. The default name is derived from the path, so that two
    layers never overwrite each other's views.
    """

    spark: SparkSession
    path: str
    database: str | None = None

    @property
    def daily_sales(self) -> Table:
        return Table(
            self.spark, f"{self.path}/daily_sales_by_region", DAILY_SALES_SCHEMA
        )

    @property
    def product_performance(self) -> Table:
        return Table(
            self.spark, f"{self.path}/product_performance", PRODUCT_PERFORMANCE_SCHEMA
        )

    @property
    def key_metrics(self) -> Table:
        return Table(self.spark, f"{self.path}/key_metrics", KEY_METRICS_SCHEMA)

    def tables(self) -> dict[str, Table]:
        """Return the three gold tables, keyed by SQL name."""
        return {
            "daily_sales_by_region": self.daily_sales,
            "product_performance": self.product_performance,
            "key_metrics": self.key_metrics,
        }

    def views(self) -> dict[str, DataFrame]:
        """Return a DataFrame for each existing table, keyed by SQL name."""
        return {
            name: table.read()
            for name, table in self.tables().items()
            if table.exists()
        }

    def queries(self) -> dict[str, str]:
        """Return a SQL query for each table's current rows; a missing table yields no rows."""
        return {name: table.as_sql() for name, table in self.tables().items()}

    def publish(self) -> None:
        """Point the catalog views at the current table versions."""
        catalog.publish_views(self.spark, self._database, self.queries())

    def published(self) -> dict[str, PublishedTable]:
        """Return the catalog name and directory of each existing table, for external readers."""
        return {
            name: PublishedTable(f"{self._database}.{name}", folder)
            for name, table in self.tables().items()
            for folder in table.folders()
        }

    @property
    def _database(self) -> str:
        digest = hashlib.sha256(
            files.qualify_path(self.spark, self.path).encode()
        ).hexdigest()
        return self.database or f"gold_{digest[:12]}"


def _with_computed_at(rows: DataFrame, now: datetime) -> DataFrame:
    return rows.withColumn("computed_at", timestamp_literal(now))


def refresh_daily_sales(
    gold: Gold,
    orders: DataFrame,
    now: datetime,
    refresh_days: int | None = REFRESH_DAYS,
    strict: bool = False,
) -> ExcludedOrderCounts:
    """Recompute daily sales from today minus ``refresh_days`` onward, keeping older rows.

    A group in the window that no longer has any orders is removed. Changes to older dates are not
    applied; pass ``refresh_days=None`` for a full rebuild. Orders with unparseable dates are
    counted and excluded or, with ``strict``, fail the refresh before it writes.
    """
    order_date = F.col("order_date")
    region = F.col("region")
    in_window = (
        F.lit(True)
        if refresh_days is None
        else order_date >= now.date() - timedelta(refresh_days)
    )
    # Excluded orders form their own groups, so the same scan also counts them.
    orders_in_scope = measures.with_order_time(orders).filter(
        in_window | order_date.isNull()
    )
    with cached(
        measures.aggregate_sales_by_date_and_region(orders_in_scope)
    ) as aggregates:
        counts = (
            null_to_zero(F.sum(F.when(condition, F.col("order_count"))))
            for condition in (
                order_date.isNull(),
                order_date.isNotNull() & region.isNull(),
            )
        )
        excluded = ExcludedOrderCounts(*aggregates.agg(*counts).first())
        if strict and excluded.unreadable_dates:
            raise InvalidOrderDatesError(
                f"{excluded.unreadable_dates} orders have an unreadable date"
            )
        recomputed = _with_computed_at(
            aggregates.filter(order_date.isNotNull() & region.isNotNull()), now
        )
        stored = gold.daily_sales.read(missing_ok=True)
        gold.daily_sales.replace(
            replace_where(stored, recomputed, in_window).hint("rebalance")
        )
    log.info("refreshed %s: %s", gold.daily_sales.path, excluded)
    return excluded


def refresh_affected_dates(
    gold: Gold, before: DataFrame, after: DataFrame, changed: DataFrame, now: datetime
) -> None:
    """Recompute only the dates that the ``changed`` orders have ``before`` or ``after`` a merge.

    Unlike the rolling refresh, the result matches a full rebuild, however late an order arrives or
    however far its date moves.
    """
    changed_ids = changed.select("orderid").distinct()
    versions = union_by_name(
        measures.filter_orders_by_date(df) for df in (before, after)
    )
    # Collects at most one row per calendar day. Literal dates let the scan below skip other dates.
    dates = (
        versions.join(changed_ids, "orderid", "left_semi")
        .select("order_date")
        .distinct()
        .collect()
    )
    is_affected = F.col("order_date").isin(
        [F.lit(str(day)).cast("date") for (day,) in dates]
    )
    recomputed = measures.daily_sales(
        measures.with_order_time(after).filter(is_affected)
    )
    stored = gold.daily_sales.read(missing_ok=True)
    gold.daily_sales.replace(
        replace_where(stored, _with_computed_at(recomputed, now), is_affected)
    )


def refresh_product_performance(gold: Gold, products: DataFrame, now: datetime) -> None:
    """Overwrite the product table with each product's current price, stock and status."""
    gold.product_performance.replace(
        _with_computed_at(measures.compute_product_status(products), now)
    )


def refresh_key_metrics(gold: Gold, orders: DataFrame, now: datetime) -> None:
    """Overwrite the metrics table with the five key metrics as of ``now``."""
    gold.key_metrics.replace(
        _with_computed_at(measures.key_metrics(orders, now.date()), now)
    )


def refresh_gold(
    gold: Gold,
    orders: DataFrame,
    products: DataFrame,
    now: datetime,
    refresh_days: int | None = REFRESH_DAYS,
    strict: bool = False,
) -> ExcludedOrderCounts:
    """Refresh daily sales, products and metrics with the same timestamp, then publish them.

    The first error aborts the run and leaves the published views unchanged.
    """
    excluded = refresh_daily_sales(gold, orders, now, refresh_days, strict)
    refresh_product_performance(gold, products, now)
    refresh_key_metrics(gold, orders, now)
    gold.publish()
    return excluded


def refresh_from_silver(
    gold: Gold,
    silver: Silver,
    now: datetime,
    refresh_days: int | None = REFRESH_DAYS,
    strict: bool = False,
) -> ExcludedOrderCounts:
    orders = silver.table(ORDERS).read()
    products = silver.table(PRODUCTS).read()
    return refresh_gold(gold, orders, products, now, refresh_days, strict)


def run_gold(
    spark: SparkSession,
    silver_path: str,
    gold_path: str,
    now: datetime,
    refresh_days: int | None = REFRESH_DAYS,
    strict: bool = False,
    database: str | None = None,
) -> ExcludedOrderCounts:
    """Run the gold job: call :func:`refresh_gold` on the stored silver layer."""
    gold = Gold(spark, gold_path, database)
    silver = Silver(spark, silver_path)
    return refresh_from_silver(gold, silver, now, refresh_days, strict)
