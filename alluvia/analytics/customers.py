"""Customer reports. ``orders`` holds the current state, with one row per order."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from alluvia.functions.numbers import sum_money, null_to_zero
from alluvia.functions.text import is_non_empty, null_to_empty
from alluvia.functions.times import format_month, parse_date
from alluvia.layers.measures import filter_orders_by_date
from alluvia.operators.components import connected_components
from alluvia.operators.joins import as_of_join, skew_join
from alluvia.operators.ordered import value_ranks
from alluvia.operators.versions import union_by_name
from alluvia.sources.scratch import checkpointed

MIN_PHONE_DIGITS = 7


def enrich_as_of(
    orders: DataFrame, customer_log: DataFrame, baseline: DataFrame
) -> DataFrame:
    """Enrich each dated order with the customer's name and region as of the order time.

    Unlike a lookup in the live table, this is reproducible across reruns. ``found_in`` records the
    source of the match: ``log`` for ``customer_log``, ``stored`` for ``baseline``, or ``none``.
    """
    dated_orders = checkpointed(
        filter_orders_by_date(orders).select("orderid", "customerid", "ordered_at")
    )
    customer_history = union_by_name([customer_log, baseline])
    versions = customer_history.select(
        "customerid", "seq", "landed_at", "name", "region"
    )
    matched = F.col("known")
    source = (
        F.when(matched.isNull(), "none")
        .when(matched["seq"].isNull(), "stored")
        .otherwise("log")
    )
    return as_of_join(dated_orders, versions, "customerid", "ordered_at").select(
        *dated_orders.columns,
        null_to_empty(matched["name"]).alias("customer_name"),
        null_to_empty(matched["region"]).alias("customer_region"),
        source.alias("found_in"),
    )


def summarize_purchases(
    orders: DataFrame, today: date, start_date: date | None = None
) -> DataFrame:
    """Compute each customer's recency, frequency and spend (RFM) from orders up to ``today``."""
    return (
        filter_orders_by_date(orders, start_date, today)
        .filter(is_non_empty("customerid"))
        .groupBy("customerid")
        .agg(
            F.min("order_date").alias("first_order_date"),
            F.max("order_date").alias("last_order_date"),
            F.datediff(F.lit(today), F.max("order_date")).alias("recency_days"),
            F.count("*").alias("order_count"),
            sum_money("totalamount").alias("total_revenue"),
        )
    )


def compute_customer_value(orders: DataFrame, today: date) -> DataFrame:
    """Add exact spend quintiles to :func:`summarize_purchases`. Ties get the same quintile."""
    customers = checkpointed(summarize_purchases(orders, today))
    quintiles = value_ranks(customers, [], "total_revenue").select(
        "total_revenue",
        F.expr("1 + 5 * lower div total").cast("int").alias("revenue_quintile"),
    )
    ranked_customers = skew_join(customers, quintiles, "total_revenue")
    return ranked_customers.select(*customers.columns, "revenue_quintile")


def _month_number(date_col: str) -> Column:
    return F.year(date_col) * 12 + F.month(date_col)


def compute_cohort_retention(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Compute active customers and revenue per monthly signup cohort and months since signup."""
    cohort_members = (
        customers.select("customerid", parse_date("joindate").alias("joined"))
        .filter(F.col("joined").isNotNull())
        .withColumn("join_month", format_month("joined"))
    )
    monthly_revenue = (
        filter_orders_by_date(orders)
        .groupBy("customerid", _month_number("order_date").alias("month"))
        .agg(sum_money("totalamount").alias("revenue"))
    )
    activity = (
        monthly_revenue.join(cohort_members, "customerid")
        .withColumn("months_since", F.col("month") - _month_number("joined"))
        .filter(F.col("months_since") >= 0)
        .groupBy("join_month", "months_since")
        .agg(
            F.count("*").alias("active_customers"),
            sum_money("revenue").alias("revenue"),
        )
    )
    cohort_sizes = cohort_members.groupBy("join_month").agg(
        F.count("*").alias("cohort_size")
    )
    return activity.join(cohort_sizes, "join_month").select(
        "join_month",
        "months_since",
        "cohort_size",
        "active_customers",
        (F.col("active_customers") / F.col("cohort_size")).alias("active_share"),
        F.col("revenue").alias("total_revenue"),
    )


def extract_normalized_contacts(customers: DataFrame) -> DataFrame:
    """Normalize each account's usable email and phone number, returning one ``contact`` per row."""
    email = F.lower(F.trim("email"))
    digits = F.regexp_replace("phone", "[^0-9]", "")
    is_valid_phone = (F.length(digits) >= MIN_PHONE_DIGITS) & digits.rlike("[1-9]")
    contacts = F.array(
        F.when(email != "", F.concat(F.lit("email:"), email)),
        F.when(is_valid_phone, F.concat(F.lit("phone:"), digits)),
    )
    return customers.select("customerid", F.explode(contacts).alias("contact")).dropna()


def find_linked_accounts(customers: DataFrame) -> DataFrame:
    """Group accounts that share a contact, directly or transitively, under their minimum ID.

    Each account is linked only to the minimum ID with the same contact, so the edge count is linear
    rather than quadratic in the number of accounts sharing that contact.
    """
    contacts = extract_normalized_contacts(customers)
    shared_contacts = (
        contacts.groupBy("contact")
        .agg(F.min("customerid").alias("hub"), F.count("*").alias("accounts"))
        .filter("accounts > 1")
    )
    components = connected_components(
        skew_join(contacts, shared_contacts, "contact"), "customerid", "hub"
    )
    components = components.toDF("customerid", "group_id")
    linked_counts = components.groupBy("group_id").agg(F.count("*").alias("others"))
    accounts = customers.select("customerid").join(components, "customerid", "left")
    accounts = accounts.withColumn("group_id", F.coalesce("group_id", "customerid"))
    group_size = (null_to_zero("others") + 1).alias("group_size")
    return skew_join(accounts, linked_counts, "group_id", "left").select(
        "customerid", "group_id", group_size
    )
