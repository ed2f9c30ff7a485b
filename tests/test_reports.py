"""Test each report on a small dataset against manually calculated results."""

import json
from datetime import date, datetime, timedelta

import pytest

from alluvia.analytics import (
    baskets,
    customers,
    deliveries,
    fulfilment,
    history,
    quality,
    runs,
    sales,
)
from alluvia.layers import source
from alluvia.layers.silver import build_change_feed, enrich_orders
from alluvia.model import (
    CUSTOMERS,
    LONG,
    ORDERS,
    PRODUCTS,
    SILVER_RUNS,
    STATUS_UPDATES,
    TEXT,
    TIME,
    Entity,
    schema,
)
from alluvia.operators.versions import latest_per_key
from tests.build import batches, changes, make_df, make_record
from tests.compare import collect_sorted_rows


def make_timestamp(day: int, hour: int = 0) -> datetime:
    return datetime(2024, 1, 1) + timedelta(days=day - 1, hours=hour)


def on(day: int) -> date:
    return make_timestamp(day).date()


def make_change_log(spark, entity: Entity, columns: str, *rows: tuple):
    return changes(spark, entity, *(dict(zip(columns.split(), row)) for row in rows))


@pytest.fixture(scope="module")
def order_log(spark):
    """Order log: A is shipped and repriced, B's correction and C arrive four days late, D has an invalid date."""
    return make_change_log(
        spark,
        ORDERS,
        "seq landed_at event_name orderid customerid orderdate status totalamount productids",
        (
            1,
            make_timestamp(1, 1),
            "INSERT",
            "A",
            "ann",
            str(make_timestamp(1)),
            "pending",
            10,
            ["P", "Q"],
        ),
        (
            2,
            make_timestamp(1, 2),
            "INSERT",
            "B",
            "bo",
            str(make_timestamp(1)),
            "pending",
            4,
            ["P"],
        ),
        (
            3,
            make_timestamp(2, 1),
            "MODIFY",
            "A",
            "ann",
            str(make_timestamp(1)),
            "shipped",
            12,
            ["P", "Q"],
        ),
        (
            3,
            make_timestamp(2, 1),
            "MODIFY",
            "A",
            "ann",
            str(make_timestamp(1)),
            "shipped",
            12,
            ["P", "Q"],
        ),
        (
            4,
            make_timestamp(5, 2),
            "MODIFY",
            "B",
            "bo",
            str(make_timestamp(1)),
            "shipped",
            5,
            ["P"],
        ),
        (
            5,
            make_timestamp(36),
            "INSERT",
            "C",
            "ann",
            str(make_timestamp(32)),
            "pending",
            14,
            ["P", "P"],
        ),
        (6, make_timestamp(36), "INSERT", "D", None, "soon", "lost", None, ["X"]),
    )


@pytest.fixture(scope="module")
def product_log(spark):
    return make_change_log(
        spark,
        PRODUCTS,
        "seq landed_at productid category price stocklevel",
        (1, make_timestamp(1), "P", "toys", 5, 60),
        (2, make_timestamp(1), "Q", None, 6, 0),
        (3, make_timestamp(2), "P", "toys", 5, 0.5),
        (4, make_timestamp(3), "P", "toys", 5, 0.5),
        (5, make_timestamp(4), "P", "toys", 7, 20),
        (6, make_timestamp(4), "P", "games", 7, 20),
    )


@pytest.fixture(scope="module")
def people(spark):
    """Customer records with synthetic names and contact details."""
    return make_change_log(
        spark,
        CUSTOMERS,
        "customerid name region joindate email phone",
        ("ann", "Ann", "East", "2023-12-31", "a@example.com", None),
        ("bo", "Bo", "West", "2023-12-01", " A@Example.com", "555-0100"),
        ("cy", "Cy", "West", "2023-12-05", None, "(555) 0100"),
        ("di", "Di", "West", "2023-12-09", "", "000"),
    )


@pytest.fixture(scope="module")
def orders(order_log, people):
    return enrich_orders(latest_per_key(order_log, "orderid"), people)


@pytest.fixture(scope="module")
def products(product_log):
    return latest_per_key(product_log, "productid")


class TestSales:
    def test_rollup(self, orders):
        assert collect_sorted_rows(sales.compute_sales_rollup(orders)) == [
            ("month", "2024-01", "*", 2, 17, 8.5, 2),
            ("month", "2024-02", "*", 1, 14, 14, 1),
            ("month_region", "2024-01", "East", 1, 12, 12, 1),
            ("month_region", "2024-01", "West", 1, 5, 5, 1),
            ("month_region", "2024-02", "East", 1, 14, 14, 1),
            ("region", "*", "East", 2, 26, 13, 1),
            ("region", "*", "West", 1, 5, 5, 1),
            ("total", "*", "*", 3, 31, 31 / 3, 2),
        ]

    def test_sales_by_category(self, orders, products):
        assert collect_sorted_rows(
            sales.aggregate_sales_by_category(orders, products)
        ) == [
            ("2024-01", "", 1, 1, 1),
            ("2024-01", "games", 2, 2, 2),
            ("2024-02", "games", 2, 1, 1),
        ]

    def test_top_products(self, orders):
        assert collect_sorted_rows(sales.get_top_products(orders, count=1)) == [
            ("2024-01", "East", 1, "P", 1),
            ("2024-01", "West", 1, "P", 1),
            ("2024-02", "East", 1, "P", 1),
        ]

    def test_stock_cover(self, orders, products):
        result_df = sales.compute_stock_cover(orders, products, on(32))
        assert collect_sorted_rows(result_df) == [
            ("P", 20, 2, 1, 300),
            ("Q", 0, 0, 0, None),
        ]

    def test_order_count_anomalies(self, spark):
        days = [
            day for day, count in enumerate([1, 3, 5, 0], start=1) for _ in range(count)
        ]
        order_rows = ((str(make_timestamp(day)), "") for day in days)
        orders_df = make_df(
            spark, "orderdate string, customer_region string", *order_rows
        )
        result_df = sales.detect_order_count_anomalies(
            orders_df, on(1), on(4), baseline_days=2
        )
        assert collect_sorted_rows(result_df) == [
            ("", on(3), 5, 2, 1, False),
            ("", on(4), 0, 4, 1, True),
        ]


class TestCustomers:
    def test_customer_value(self, orders):
        assert collect_sorted_rows(
            customers.compute_customer_value(orders, on(40))
        ) == [
            ("ann", on(1), on(32), 8, 2, 26, 3),
            ("bo", on(1), on(1), 39, 1, 5, 1),
        ]

    def test_cohort_retention(self, orders, people):
        result_df = customers.compute_cohort_retention(orders, people)
        assert collect_sorted_rows(result_df) == [
            ("2023-12", 1, 4, 2, 0.5, 17),
            ("2023-12", 2, 4, 1, 0.25, 14),
        ]

    def test_linked_accounts(self, people):
        groups = {
            row[0]: row[1] for row in customers.find_linked_accounts(people).collect()
        }
        assert [groups[customer_id] for customer_id in ("ann", "bo", "cy")] == [
            "ann"
        ] * 3
        assert groups.get("di", "di") == "di"

    def test_scd2_history_and_as_of_enrichment(self, spark, orders, people):
        updates = [
            (1, make_timestamp(9), "North"),
            (2, make_timestamp(10), "North"),
            (3, make_timestamp(33), "South"),
        ]
        log_df = make_change_log(spark, CUSTOMERS, "seq landed_at region", *updates)
        log_df = log_df.fillna({"customerid": "ann"})
        assert collect_sorted_rows(
            history.build_scd2_history(log_df, "customerid", ["region"])
        ) == [
            ("ann", 1, "North", 1, 3, make_timestamp(9), make_timestamp(33), False),
            ("ann", 2, "South", 3, None, make_timestamp(33), None, True),
        ]
        result_df = customers.enrich_as_of(
            orders, log_df, people.filter("customerid = 'ann'")
        )
        assert collect_sorted_rows(
            result_df.select("orderid", "customer_region", "found_in")
        ) == [
            ("A", "East", "stored"),
            ("B", "", "none"),
            ("C", "North", "log"),
        ]

    def test_reconciliation(self, spark, people):
        silver_rows = [("ann", "East"), ("bo", None), ("cy", "West"), ("ed", "East")]
        silver_df = make_change_log(spark, CUSTOMERS, "customerid region", *silver_rows)
        assert collect_sorted_rows(
            quality.reconcile(silver_df, people, "customerid", ["region"])
        ) == [
            ("bo", "differs", None, "West"),
            ("di", "only_in_source", None, "West"),
            ("ed", "only_in_silver", "East", None),
        ]


class TestBaskets:
    def test_totals(self, orders, products):
        assert collect_sorted_rows(baskets.compute_basket_totals(orders, products)) == [
            ("A", 2, 0, 13, "P,Q"),
            ("B", 1, 0, 7, "P"),
            ("C", 2, 0, 14, "P,P"),
            ("D", 1, 1, 0, "X"),
        ]

    def test_price_audit(self, orders, product_log):
        result_df = baskets.audit_order_prices(
            orders, product_log, product_log.limit(0)
        )
        expected = [
            ("A", 12, 11, "mismatch"),
            ("B", 5, 5, "match"),
            ("C", 14, 14, "match"),
        ]
        assert collect_sorted_rows(result_df) == expected

    def test_frequent_pairs_itemsets_and_centrality(self, spark):
        basket_items = ["abc", "abc", "abc", "abd", "e", "a"]
        orders_df = make_change_log(
            spark, ORDERS, "productids", *((list(basket),) for basket in basket_items)
        )
        assert collect_sorted_rows(baskets.find_frequent_product_pairs(orders_df)) == [
            ("a", "b", 4, 5, 4, 1.2),
            ("a", "c", 3, 5, 3, 1.2),
            ("b", "c", 3, 4, 3, 1.5),
        ]
        assert collect_sorted_rows(baskets.find_frequent_itemsets(orders_df)) == [
            ("a,b,c", 3, 3)
        ]
        star_df = make_change_log(
            spark, ORDERS, "productids", (["hub", "x"],), (["hub", "y"],)
        )
        assert collect_sorted_rows(
            baskets.compute_product_centrality(star_df, iterations=1, damping=0.5)
        ) == [
            ("hub", 2, pytest.approx(0.5)),
            ("x", 1, pytest.approx(0.25)),
            ("y", 1, pytest.approx(0.25)),
        ]


class TestHistory:
    def test_price_changes(self, product_log):
        assert collect_sorted_rows(history.extract_price_changes(product_log)) == [
            ("P", 1, make_timestamp(1), None, 5, None),
            ("P", 5, make_timestamp(4), 5, 7, 1.4),
            ("Q", 2, make_timestamp(1), None, 6, None),
        ]

    def test_stockouts(self, product_log):
        result_df = history.find_stockout_periods(product_log)
        assert collect_sorted_rows(result_df) == [
            ("P", 3, make_timestamp(2), make_timestamp(4), 2, 20),
            ("Q", 2, make_timestamp(1), None, 1, None),
        ]

    def test_snapshots(self, order_log):
        snapshots_df = history.build_daily_snapshots(
            order_log, "orderid", [on(1), on(4)]
        )
        result_df = snapshots_df.select("snapshot_date", "seq")
        assert collect_sorted_rows(result_df) == [
            (on(1), 1),
            (on(1), 2),
            (on(4), 2),
            (on(4), 3),
        ]

    def test_key_metrics(self, order_log):
        daily_metrics = collect_sorted_rows(
            history.compute_daily_key_metrics(
                order_log, order_log.limit(0), on(1), on(9)
            )
        )
        assert daily_metrics[0] == (on(1), 2, 14, 14, 14, 14)
        assert [row[3] for row in daily_metrics] == [14, 16, 16, 16, 17, 17, 17, 17, 0]
        assert daily_metrics[-1] == (on(9), 0, 0, 0, 17, 17)

    def test_backlog(self, order_log):
        pending_df = history.compute_daily_backlog(order_log, on(1), on(5)).filter(
            "status = 'pending'"
        )
        assert [row[2:] for row in collect_sorted_rows(pending_df)] == [
            (2, 14),
            (1, 4),
            (1, 4),
            (1, 4),
            (0, 0),
        ]

    def test_inventory(self, product_log):
        result_df = history.compute_daily_inventory(
            product_log, product_log.limit(0), on(3), on(4)
        )
        assert collect_sorted_rows(result_df.filter("product_count > 0")) == [
            (on(3), "Critical", 2, 0, 0),
            (on(4), "Critical", 1, 0, 0),
            (on(4), "Low", 1, 20, 140),
        ]

    def test_transitions_and_fulfilment(self, order_log, people):
        transitions_df = fulfilment.summarize_status_transitions(order_log)
        assert collect_sorted_rows(transitions_df) == [("pending", "shipped", 2, 2, 60)]
        assert collect_sorted_rows(
            fulfilment.summarize_fulfilment_times(order_log, people)
        ) == [
            ("2024-01", "East", "shipped", 1, 25, 25),
            ("2024-01", "West", "shipped", 1, 98, 98),
        ]

    def test_change_feed(self, order_log, orders):
        result_df = build_change_feed(
            order_log.filter("seq IN (1, 4, 6)"), orders, "orderid", ["totalamount"]
        )
        assert collect_sorted_rows(result_df) == [
            ("A", "update", 10, 12),
            ("C", "insert", None, 14),
        ]


class TestQuality:
    def test_order_checks(self, orders, people, products):
        failing_df = quality.find_failing_orders(orders, people, products)
        malformed_order_failures = "no_customer bad_date bad_status bad_amount bad_item_count unknown_product".split()
        count_failures = ["bad_item_count"]
        duplicate_item_failures = [*count_failures, "repeated_product"]
        expected = {
            "A": count_failures,
            "B": count_failures,
            "C": duplicate_item_failures,
            "D": malformed_order_failures,
        }
        assert dict(failing_df.select("orderid", "checks").collect()) == expected

    def test_late_arriving_orders(self, order_log):
        result_df = quality.find_late_arriving_orders(
            order_log, order_log.limit(0), on(40)
        )
        assert collect_sorted_rows(result_df) == [
            ("C", on(32), on(36), 4, 14, False, True, True)
        ]

    def test_deleted_order_impact(self, spark, orders):
        events = [(1, "REMOVE", "A"), (2, "REMOVE", "B"), (3, "INSERT", "B")]
        batches_df = batches(
            spark, *(make_record(seq, event, ORDERS, key) for seq, event, key in events)
        )
        assert collect_sorted_rows(
            quality.compute_deleted_order_impact(orders, batches_df)
        ) == [(on(1), "East", 1, 1, 12, 12)]

    def test_daily_sales_drift(self, order_log, people):
        assert collect_sorted_rows(
            quality.compute_daily_sales_drift(order_log, people, on(1))
        ) == [
            (on(1), "East", 1, 1, 12, 12, False),
            (on(1), "West", 1, 1, 4, 5, True),
            (on(32), "East", 0, 1, 0, 14, True),
        ]

    def test_refresh_window_coverage(self, order_log):
        rows = collect_sorted_rows(
            quality.compute_refresh_window_coverage(order_log, on(1), longest=4)
        )
        assert rows == [
            (0, 3, 0, 2),
            (1, 3, 1, 1),
            (2, 3, 1, 1),
            (3, 3, 1, 1),
            (4, 3, 3, 0),
        ]

    def test_status_updates_are_ignored_after_terminal_status(self, spark, orders):
        updates = [(1, "A", "pending"), (4, "C", "pending")]
        updates += [(3, "C", "shipped"), (2, "C", "processing")]
        result_df = source.apply_status_updates(
            orders, make_df(spark, STATUS_UPDATES, *updates)
        )
        updated_df = result_df.filter("updates_applied > 0").select(
            "orderid", "status", "updates_applied"
        )
        assert collect_sorted_rows(updated_df) == [("C", "shipped", 2)]


class TestRuns:
    @pytest.fixture
    def landings(self, spark):
        landing_schema = schema(
            entity=TEXT, entity_key=TEXT, seq=LONG, file_id=LONG, landed_at=TIME
        )
        rows = [
            ("A", 2, 1, 1),
            ("B", 3, 1, 1),
            ("B", 4, 2, 2),
            ("C", 5, 3, 3),
            ("A", 1, 4, 6),
        ]
        return make_df(
            spark,
            landing_schema,
            *(("orders", *row[:3], make_timestamp(1, row[3])) for row in rows)
        )

    @pytest.fixture
    def started(self, spark):
        """Silver run log: an initial run, a failed run, and a run with a deliberately truncated watermark."""
        watermark = json.dumps({"last_processed": make_timestamp(1, 2).isoformat()})
        rows = [
            (1, make_timestamp(1, 2), True, None),
            (2, make_timestamp(1, 4), False, watermark),
        ]
        return make_df(
            spark, SILVER_RUNS, *rows, (3, make_timestamp(1, 6), True, watermark[:9])
        )

    def test_run_progress_and_missed_rows(self, started, landings):
        assert collect_sorted_rows(runs.summarize_run_progress(started, landings)) == [
            (1, "missing", make_timestamp(0, 2), 3, make_timestamp(1, 2)),
            (2, "ok", make_timestamp(1, 2), 1, None),
            (3, "damaged", make_timestamp(1, 5), 1, make_timestamp(1, 6)),
        ]
        assert collect_sorted_rows(
            runs.find_missed_rows(started, landings).select("seq")
        ) == [(5,)]

    def test_freshness(self, started, landings):
        assert collect_sorted_rows(runs.compute_data_freshness(started, landings)) == [
            ("orders", on(1), 5, 1, 30, 60)
        ]

    def test_counts_and_stale_overwrites(self, landings):
        run_interval = timedelta(hours=3)
        counts_df = runs.compute_counts_per_run(landings, run_interval)
        assert collect_sorted_rows(counts_df) == [
            (make_timestamp(1, 3), "orders", 3, 4, 3),
            (make_timestamp(1, 6), "orders", 1, 1, 1),
        ]
        assert collect_sorted_rows(
            runs.find_stale_overwrites(landings, run_interval)
        ) == [("orders", "A", make_timestamp(1, 6), 1, 2)]

    def test_redundant_changes(self, product_log):
        daily_counts = collect_sorted_rows(
            runs.count_redundant_changes(product_log, PRODUCTS)
        )
        assert [row[2:] for row in daily_counts] == [
            (2, 0, 0),
            (1, 0, 0),
            (1, 1, 1),
            (2, 0, 1),
        ]


def test_cdc_field_changes_gaps_and_net_changes(spark):
    def make_price_change(
        seq: int, key: str, old_price: int | None, new_price: int | None
    ) -> dict:
        event = (
            "REMOVE"
            if new_price is None
            else "INSERT" if old_price is None else "MODIFY"
        )
        record = make_record(seq, event, PRODUCTS, key, Price=new_price)
        if old_price is not None:
            old_record = make_record(0, "INSERT", PRODUCTS, key, Price=old_price)
            record["dynamodb"]["OldImage"] = old_record["dynamodb"]["NewImage"]
        return record

    price_changes = [
        ("undone", 1, 2),
        ("undone", 2, 1),
        ("brief", None, 1),
        ("brief", 1, None),
    ]
    price_changes += [("gap", None, 1), ("gap", 3, 4), ("gone", 5, None)]
    batches_df = batches(
        spark,
        *(
            make_price_change(seq, *change)
            for seq, change in enumerate(price_changes, start=1)
        )
    )
    field_changes_df = deliveries.extract_field_changes(batches_df).select(
        "seq", "attribute", "old_value", "new_value"
    )
    expected = [(1, "Price", "1", "2"), (2, "Price", "2", "1"), (6, "Price", "3", "4")]
    assert collect_sorted_rows(field_changes_df) == expected
    assert collect_sorted_rows(deliveries.find_cdc_gaps(batches_df)) == [
        (6, "shop-products", "gap", 5)
    ]
    net_changes_df = deliveries.compute_net_changes(batches_df).select(
        "item_key", "first_seq", "last_seq", "change_type"
    )
    assert collect_sorted_rows(net_changes_df) == [
        ("gap", 5, 6, "insert"),
        ("gone", 7, 7, "delete"),
    ]
