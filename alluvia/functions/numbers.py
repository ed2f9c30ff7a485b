"""Column expressions for monetary amounts and stock levels.

Amounts are stored as doubles and summed as decimals, so that totals do not depend on the order in
which partitions are combined. Amounts that would overflow the decimal type are already too large
for cent precision, and are summed as doubles.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

MONEY_TYPE = DecimalType(26, 2)

# Stock status is Critical or Low below these thresholds, and Good otherwise.
CRITICAL_STOCK = 10
LOW_STOCK = 50
STOCK_STATUSES = ("Critical", "Low", "Good")


def null_to_zero(number: Column | str) -> Column:
    return F.coalesce(number, F.lit(0))


def _overflows_money_type(amount: Column | str) -> Column:
    return F.abs(amount) >= 10.0 ** (MONEY_TYPE.precision - MONEY_TYPE.scale - 1)


def to_money(amount: Column | str) -> Column:
    """Cast an amount to ``MONEY_TYPE``; 0 if it is null or overflows (see :func:`money_overflow`)."""
    return (
        F.when(~_overflows_money_type(amount), null_to_zero(amount))
        .otherwise(0)
        .cast(MONEY_TYPE)
    )


def money_overflow(amount: Column | str) -> Column:
    """Return the amount if it is too large for :func:`to_money`, and 0 otherwise."""
    return F.when(_overflows_money_type(amount), null_to_zero(amount)).otherwise(0.0)


def sum_money(amount: Column | str) -> Column:
    """Sum amounts of any magnitude, returning a double."""
    return F.sum(to_money(amount)).cast("double") + F.sum(money_overflow(amount))


def whole_units(stock: Column | str) -> Column:
    """Truncate a stock level toward zero, treating null as 0."""
    return null_to_zero(stock).cast("int")


def stock_status(
    stock: Column, critical: int = CRITICAL_STOCK, low: int = LOW_STOCK
) -> Column:
    return (
        F.when(stock < critical, "Critical").when(stock < low, "Low").otherwise("Good")
    )


def is_out_of_stock(stock: Column) -> Column:
    """Return whether less than one whole unit is in stock; null if the stock level is null."""
    return stock < 1
