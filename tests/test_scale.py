"""Tests for the physical plan properties that determine whether a job scales."""

import re
from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from alluvia.analytics import baskets as basket_reports
from alluvia.layers import bronze, measures
from alluvia.layers.silver import Silver
from alluvia.model import ORDERS
from alluvia.operators.joins import skew_join
from alluvia.operators.ordered import SlicedWindow, row_position
from alluvia.operators.versions import latest_per_key
from alluvia.plans import audits, history, sales, source
from alluvia.sources.bronze_files import write_date_partitioned
from alluvia.sources.bronze_log import EntityLogs, read_landed_changes
from alluvia.sources.shop import Shop
from tests.build import NOON, get_executed_plan, count_rows_scanned
from tests.compare import collect_sorted_rows


@pytest.fixture
def hot_rows(spark):
    """Return a skewed DataFrame in which one hot key accounts for a third of the rows."""
    row_id = F.col("id")
    key = F.when(row_id % 3 == 0, "hot").otherwise((row_id % 5000).cast("string"))
    return spark.range(300_000, numPartitions=8).select(
        key.alias("k"), row_id.alias("seq")
    )


def test_sliced_window_scan_distributes_hot_key_across_tasks(setting, hot_rows):
    setting("spark.sql.adaptive.coalescePartitions.enabled", False)
    setting("spark.sql.shuffle.partitions", 64)
    setting("spark.alluvia.minSliceRows", 1000)
    scanned_df = SlicedWindow(hot_rows, "k", "seq").scan(hot_rows, place=row_position())
    partition_stats = (
        scanned_df.groupBy(F.spark_partition_id())
        .agg(F.count("*"), F.max("place"))
        .collect()
    )
    assert max(row[1] for row in partition_stats) < 300_000 / 10
    assert max(row[2] for row in partition_stats) == 100_000


def test_skew_join_splits_hot_key_when_other_side_is_aggregated(setting, hot_rows):
    setting("spark.sql.autoBroadcastJoinThreshold", -1)
    setting("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "64k")
    setting("spark.sql.adaptive.advisoryPartitionSizeInBytes", "64k")
    setting("spark.sql.shuffle.partitions", 64)
    latest_df = latest_per_key(hot_rows, "k").withColumnRenamed("seq", "last")
    assert "skew=true" not in get_executed_plan(
        hot_rows.join(latest_df, "k", "left").agg(F.sum("seq"))
    )
    assert "skew=true" in get_executed_plan(
        skew_join(hot_rows, latest_df, "k", "left").agg(F.sum("seq"))
    )


def test_latest_per_key_partially_deduplicates_before_shuffle(hot_rows):
    pre_shuffle_plan = get_executed_plan(latest_per_key(hot_rows, "k")).partition(
        "Exchange"
    )[2]
    assert re.search("WindowGroupLimit.*Partial", pre_shuffle_plan)


def test_large_basket_avoids_pair_explosion(spark):
    """Self-joining a basket of 100,000 products would produce five billion pairs."""
    row_id = F.col("id")
    all_product_ids = F.sequence(F.lit(0), F.lit(99_999))
    product_ids = F.when(row_id < 0, all_product_ids).otherwise(
        F.array(row_id % 100_000)
    )
    base_orders_df = spark.range(-1, 200_000).select(
        row_id.cast("string"), product_ids.cast("array<string>")
    )
    repeated_pair_df = spark.sql(
        "VALUES ('a', array('7', '8')), ('b', array('8', '7'))"
    )
    orders_df = base_orders_df.union(repeated_pair_df).toDF("orderid", "productids")

    pairs_df = basket_reports.find_frequent_product_pairs(orders_df)
    assert [row[:5] for row in collect_sorted_rows(pairs_df)] == [("7", "8", 3, 5, 5)]
    centrality_df = basket_reports.compute_product_centrality(orders_df, iterations=1)
    summary = centrality_df.agg(
        F.min("neighbours"), F.max("neighbours"), F.sum("score")
    ).first()
    assert tuple(summary) == (99_999, 99_999, pytest.approx(1))


def test_decode_batches_parses_each_payload_once_without_shuffle(spark, small_shop):
    plan = get_executed_plan(
        bronze.decode_batches(Shop(spark, small_shop).table("change_batches"))
    )
    assert len(re.findall(r"from_json\(ArrayType\(StructType", plan)) == 1
    assert "Exchange" not in plan


def test_filters_and_projections_are_pushed_down_to_file_scan(
    spark, setting, small_shop
):
    setting("spark.sql.maxMetadataStringLength", 1000)
    prices_plan = get_executed_plan(source.projected_scan(spark, small_shop))
    assert "ReadSchema: struct<productid:string,price:double>" in prices_plan

    orders_df = Shop(spark, small_shop).stored(ORDERS)
    metrics_plan = get_executed_plan(measures.key_metrics(orders_df, date(2023, 9, 30)))
    assert (
        metrics_plan.count("FileScan") == 1
        and "GreaterThanOrEqual(orderdate,2023-07-02)" in metrics_plan
    )


def test_silver_reads_only_date_partitions_in_range(spark, tmp_path, small_shop):
    unpartitioned_logs = Shop(spark, small_shop).logs
    write_date_partitioned(
        unpartitioned_logs.read(ORDERS).where("landed_at > '2024-03-20'"), str(tmp_path)
    )
    bounds = (NOON - timedelta(days=1), NOON)
    changes_df = read_landed_changes(
        spark, EntityLogs(spark, {ORDERS: str(tmp_path)}), *bounds
    )[ORDERS]

    assert collect_sorted_rows(changes_df.select("seq")) == collect_sorted_rows(
        read_landed_changes(spark, unpartitioned_logs, *bounds)[ORDERS].select("seq")
    )
    assert (
        count_rows_scanned(changes_df)
        == unpartitioned_logs.read(ORDERS).where("landed_at >= '2024-03-30'").count()
    )


def test_refresh_window_filter_skips_most_rows_in_silver_file(spark, setting, tmp_path):
    setting("spark.sql.shuffle.partitions", 1)
    order_date = F.date_sub(F.lit(NOON.date()), (F.col("id") % 1000).cast("int"))
    columns = dict.fromkeys(ORDERS.silver_schema.names, F.lit(None))
    columns |= {
        "orderid": F.col("id"),
        "orderdate": F.concat(order_date, F.lit(" 10:00:00")),
    }
    silver = Silver(spark, str(tmp_path))
    silver.load(ORDERS, spark.range(400_000, numPartitions=1).withColumns(columns))

    orders_df = measures.with_order_time(silver.table(ORDERS).read())
    refresh_df = orders_df.where("order_date >= '2024-03-28' OR order_date IS NULL")
    assert refresh_df.count() == 1600 and count_rows_scanned(refresh_df) <= 40_000


@pytest.mark.parametrize(
    "query",
    [
        audits.cursor_gap_audit,
        audits.daily_sales_drift,
        audits.progress_cursor,
        audits.silver_freshness,
        history.inventory_history,
        history.key_metrics_history,
        sales.approx_unique_customers,
        sales.daily_sales_anomalies,
        sales.revenue_forecast,
    ],
)
def test_range_and_calendar_queries_avoid_cross_joins_and_python_udfs(
    spark, small_shop, query
):
    assert not re.search(
        "Cartesian|NestedLoop|Python|Pandas",
        get_executed_plan(query(spark, small_shop)),
    )
