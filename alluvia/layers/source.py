"""Operations on source-schema tables, which include the attributes that silver drops.

Update requests are rows with an ``update_id``. They are deduplicated and applied in ``update_id``
order. Requests for unknown keys are ignored.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from alluvia.functions.numbers import null_to_zero, whole_units
from alluvia.model import LONG, OPEN_STATUSES, Entity
from alluvia.operators.fold import fold_in_order
from alluvia.operators.ordered import SlicedWindow, running_sum
from alluvia.operators.versions import top_n_rows
from alluvia.sources.bronze_log import entity_key_columns

# The widest decimal that can be multiplied by a scale-4 factor without losing precision. Larger
# prices have no cents to round and are scaled as doubles.
_PRICE_TYPE = DecimalType(31, 2)


def project(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Select the given columns, pruning the others from the scan."""
    unknown_columns = [name for name in columns if name not in df.columns]
    if unknown_columns:
        raise ValueError(
            f"unknown columns {unknown_columns}; the table has {df.columns}"
        )
    return df.select(*columns)


def is_open(status: Column) -> Column:
    return status.isin(*OPEN_STATUSES)


def filter_open_orders(orders: DataFrame) -> DataFrame:
    return orders.filter(is_open(F.col("status")))


def select_update_candidates(items: DataFrame, entity: Entity, limit: int) -> DataFrame:
    """Return the first ``limit`` keys in sort order, so the batch is deterministic."""
    return top_n_rows(items.select(*entity_key_columns(entity)), ["entity_key"], limit)


def apply_status_updates(orders: DataFrame, updates: DataFrame) -> DataFrame:
    """Apply each ``new_status`` in sequence while the order is still open.

    Adds ``old_status`` and ``updates_applied``.
    """
    updates = updates.select("update_id", "orderid", "new_status").dropna()
    closes_order = (~is_open(F.col("new_status"))).cast("int")
    final_statuses = (
        SlicedWindow(updates, "orderid", "update_id")
        .scan(updates, distinct=True, closings=running_sum(closes_order, before=True))
        .filter("closings = 0")
        .groupBy("orderid")
        .agg(
            F.max_by("new_status", "update_id").alias("new_status"),
            F.count("*").alias("applied"),
        )
    )
    should_update = is_open(F.col("status")) & F.col("applied").isNotNull()
    updated_columns = {
        "old_status": F.col("status"),
        "status": F.when(should_update, F.col("new_status")).otherwise(F.col("status")),
        "updates_applied": F.when(should_update, F.col("applied")).otherwise(0),
    }
    joined = orders.join(final_statuses, "orderid", "left")
    return joined.withColumns(updated_columns).drop("new_status", "applied")


def apply_stock_changes(products: DataFrame, updates: DataFrame) -> DataFrame:
    """Apply each ``stock_change``, clamping the stock level at zero after every update.

    Clamping looks sequential but has a closed form: it adds back the largest deficit of the
    running sum. Adds ``old_stock``, ``new_stock`` and ``updates_applied``.
    """
    updates = updates.select("update_id", "productid", "stock_change").dropna()
    change_stats = (
        SlicedWindow(updates, "productid", "update_id")
        .scan(updates, distinct=True, so_far=running_sum("stock_change"))
        .groupBy("productid")
        .agg(
            F.sum("stock_change").alias("net"),
            F.min("so_far").alias("lowest"),
            F.count("*").alias("updates_applied"),
        )
    )
    old_stock = whole_units("stocklevel").cast(LONG)
    new_stock = F.col("net") + F.greatest(old_stock, -F.col("lowest"))
    updated_columns = {
        "old_stock": old_stock,
        "new_stock": F.coalesce(new_stock, old_stock),
        "stocklevel": F.coalesce(new_stock.cast("double"), "stocklevel"),
        "updates_applied": null_to_zero("updates_applied"),
    }
    return (
        products.join(change_stats, "productid", "left")
        .withColumns(updated_columns)
        .drop("net", "lowest")
    )


def apply_price_changes(products: DataFrame, updates: DataFrame) -> DataFrame:
    """Multiply the price by ``1 + price_fraction`` per update, rounding half up to cents each time.

    Null prices stay null. Adds ``old_price`` and ``updates_applied``.
    """

    def build_price_state(exact: Column, approximate: Column) -> Column:
        exact = F.coalesce(exact, approximate.try_cast(_PRICE_TYPE))
        value = F.coalesce(exact.cast("double"), approximate)
        return F.struct(exact.alias("exact"), value.alias("value"))

    def reprice(price: Column, fraction: Column) -> Column:
        exact = F.round(price["exact"] * (fraction + 1), 2).try_cast(_PRICE_TYPE)
        return build_price_state(exact, price["value"] * (fraction + 1))

    initial_state = build_price_state(F.lit(None), F.col("price")).alias("state")
    prices = products.dropna(subset=["productid", "price"]).select(
        "productid", initial_state
    )
    steps = updates.select(
        "productid", "update_id", F.col("price_fraction").alias("step")
    )
    final_prices = fold_in_order(
        prices, steps.dropna(), "productid", "update_id", reprice
    )
    updated_columns = {
        "old_price": F.col("price"),
        "price": F.coalesce("state.value", "price"),
        "updates_applied": null_to_zero("steps"),
    }
    return (
        products.join(final_prices, "productid", "left")
        .withColumns(updated_columns)
        .drop("state", "steps")
    )
