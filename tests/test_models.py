"""Test approximate queries against exact results and evaluate models on holdout data."""

import random
from collections import Counter, defaultdict
from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from alluvia.learning.cancellations import CancellationRiskModel, build_labelled_orders
from alluvia.learning.categories import CategoryModel
from alluvia.learning.quality import evaluate_probabilities
from alluvia.learning.recommendations import Recommender
from alluvia.learning.repeat_purchases import RepeatPurchaseModel
from alluvia.learning.segments import SegmentationModel
from alluvia.model import ORDERS
from alluvia.plans import audits, models, sales
from alluvia.plans import shared_sql as s
from alluvia.plans.dates import FIRST_DAY, HOLDOUT_START
from alluvia.sources.shop import Shop
from tests.build import make_df
from tests.compare import assert_matches_sql, connect, collect_sorted_rows

CUSTOMER_ORDERS = (
    f"(SELECT * FROM {s.with_order_dates(s.LOGGED_ORDERS)} WHERE customerid <> '')"
)


@pytest.fixture(params=["awkward_shop", "small_shop", "large_shop"])
def folder(request) -> str:
    return request.getfixturevalue(request.param)


def run_sql(folder: str, sql: str) -> list[tuple]:
    with connect(folder) as connection:
        return connection.sql(sql).fetchall()


def pairwise_auc(scores: list[float], labels: list[bool]) -> float:
    scores = np.array(scores)
    labels = np.array(labels)
    return (np.sign(scores[labels][:, None] - scores[~labels]).mean() + 1) / 2


def test_approx_hot_keys(spark, folder):
    counts = defaultdict(Counter)
    for key_type, value in run_sql(
        folder,
        """SELECT 'order_customer', customerid FROM bronze_orders
        UNION ALL SELECT 'order_product', unnest(productids) FROM bronze_orders
        UNION ALL SELECT 'product_change', productid FROM bronze_products""",
    ):
        counts[key_type][value] += value is not None

    rows = collect_sorted_rows(audits.approx_hot_keys(spark, folder))
    for key_type, value, estimate, total in rows:
        assert total == counts[key_type].total()
        assert counts[key_type][value] >= 0.005 * total
        assert abs(estimate - counts[key_type][value]) <= 0.001 * total
    for key_type, value_counts in counts.items():
        hot_keys = {
            value
            for value, count in value_counts.items()
            if count >= 0.01 * value_counts.total()
        }
        assert hot_keys and hot_keys <= {row[1] for row in rows if row[0] == key_type}


def test_approx_order_value_quantiles(spark, folder):
    sql = f"""SELECT order_month, region, list(coalesce(totalamount, 0))
        FROM {s.REGIONAL_ORDERS} GROUP BY ALL"""
    amounts = {
        (month, region): np.array(values)
        for month, region, values in run_sql(folder, sql)
    }
    rows = collect_sorted_rows(sales.approx_order_value_quantiles(spark, folder))

    assert [row[:3] for row in rows] == sorted(
        (*key, p) for key in amounts for p in (50, 90, 99)
    )
    for month, region, percentile, count, value in rows:
        group = amounts[month, region]
        min_rank = (group < value).sum() + 1
        max_rank = (group <= value).sum()
        tolerance = count / 1000 + 1
        assert count == len(group) and value in group
        assert min_rank - tolerance <= count * percentile / 100 <= max_rank + tolerance


def test_approx_unique_customers(spark, folder):
    sql = f"""SELECT day, region, horizon, count(DISTINCT customerid)
        FROM (SELECT day, unnest([7, 30, 90]) AS horizon FROM {s.LOG_DAYS})
        JOIN {s.REGIONAL_ORDERS} ON order_date BETWEEN day - horizon AND day
        WHERE customerid <> '' GROUP BY ALL"""
    exact = {row[:3]: row[3] for row in run_sql(folder, sql)}
    rows = collect_sorted_rows(sales.approx_unique_customers(spark, folder))

    assert [row[:3] for row in rows] == sorted(exact)
    assert all(
        abs(row[3] - exact[row[:3]]) <= max(2, 0.05 * exact[row[:3]]) for row in rows
    )


def test_forecast_matches_least_squares_fit(spark, folder):
    series = defaultdict(lambda: np.zeros(183))
    for region, day, revenue in run_sql(
        folder,
        f"""SELECT region, order_date - DATE '2023-10-01' AS day, {s.total("totalamount")}
        FROM {s.REGIONAL_ORDERS} WHERE day BETWEEN 0 AND 182 GROUP BY ALL""",
    ):
        series[region][day] = revenue
    days = np.arange(183 + 14)
    design_matrix = np.column_stack(
        [days, *(days % 7 == weekday for weekday in range(7))]
    )

    expected = []
    for region, revenues in sorted(series.items()):
        predictions = design_matrix @ np.linalg.lstsq(design_matrix[:183], revenues)[0]
        rmse = np.sqrt(np.mean((predictions[:183] - revenues) ** 2))
        for day in range(183, len(days)):
            forecast = pytest.approx(predictions[day], rel=1e-9, abs=1e-9 * rmse)
            expected.append(
                (region, FIRST_DAY + timedelta(day), forecast, pytest.approx(rmse))
            )
    assert collect_sorted_rows(sales.revenue_forecast(spark, folder)) == expected


def test_segments_have_low_within_cluster_variance(spark, folder):
    result_df = models.customer_segments(spark, folder)
    rfm_sql = f"""SELECT customerid, CAST(DATE '2024-03-31' - max(order_date) AS INT) recency_days,
            count(*) order_count, {s.total("totalamount")} total_revenue
        FROM {CUSTOMER_ORDERS} WHERE order_date BETWEEN '2023-10-01' AND '2024-03-31' GROUP BY 1"""
    assert_matches_sql(result_df.drop("segment"), rfm_sql, folder)

    matrix = np.array([row[1:] for row in result_df.collect()], dtype=float)
    features, segments = np.log1p(np.maximum(matrix[:, :3], 0)), matrix[:, 3].astype(
        int
    )
    features = (features - features.mean(0)) / features.std(0)
    assert set(segments) == set(range(5))
    centroids = np.array(
        [features[segments == segment].mean(0) for segment in range(5)]
    )
    squared_distances = ((features[:, None] - centroids) ** 2).sum(2)
    assert (squared_distances.argmin(1) == segments).mean() >= 0.95
    assert ((features - centroids[segments]) ** 2).sum() <= 0.35 * (features**2).sum()


@pytest.mark.parametrize("orders", [[3], [3, 3, 3], [1, 1, 50]])
def test_customers_with_identical_features_share_a_segment(spark, tmp_path, orders):
    schema = "recency_days int, order_count long, total_revenue double"
    customers_df = make_df(spark, schema, *((7, count, -1.0) for count in orders))
    SegmentationModel(spark, str(tmp_path)).train(customers_df)
    assigned_df = (
        SegmentationModel(spark, str(tmp_path))
        .assign(customers_df)
        .select("order_count", "segment")
    )
    pairs = set(collect_sorted_rows(assigned_df))
    assert len(pairs) == len(set(orders)) == len({segment for _, segment in pairs})


def test_cancellation_risk(spark, folder):
    result_df = models.cancellation_risk(spark, folder)
    holdout_orders_sql = f"""SELECT orderid, status IS NOT DISTINCT FROM 'cancelled' AS cancelled
        FROM {s.LOGGED_ORDERS} WHERE orderid IN (
            SELECT orderid FROM bronze_orders WHERE event_name = 'INSERT'
            GROUP BY orderid HAVING arg_min(landed_at, seq) >= '2024-03-01')"""
    assert_matches_sql(result_df.drop("cancel_probability"), holdout_orders_sql, folder)

    _, scores, labels = zip(*result_df.collect())
    assert all(0 <= score <= 1 for score in scores)
    if sum(labels) >= 30:
        assert abs(np.mean(scores) - np.mean(labels)) <= 0.05
        assert pairwise_auc(scores, labels) >= (0.66 if sum(labels) >= 300 else 0.6)


def test_cancellation_model_has_no_holdout_leakage(spark, tmp_path, small_shop):
    shop = Shop(spark, small_shop)
    log_df = shop.log(ORDERS)
    customers_df = shop.live_customers()
    is_holdout = F.col("landed_at").cast("date") >= HOLDOUT_START.date()
    modified_df = log_df.withColumn(
        "status", F.when(is_holdout, "cancelled").otherwise(F.col("status"))
    )

    scores = []
    for name, df in {"true": log_df, "rewritten": modified_df}.items():
        CancellationRiskModel(spark, str(tmp_path / name)).train(
            df, customers_df, HOLDOUT_START
        )
        scored_df = CancellationRiskModel(spark, str(tmp_path / name)).score(
            build_labelled_orders(df, customers_df)
        )
        scores.append(dict(scored_df.select("orderid", "cancel_probability").collect()))
    assert scores[0] == pytest.approx(scores[1], abs=1e-9)


def test_repeat_purchase_scores(spark, folder):
    result_df = models.repeat_purchase_scores(spark, folder)
    customers_sql = f"""SELECT customerid, count(*) FILTER (order_date < '2024-03-01') AS past_orders,
            bool_or(order_month = '2024-03') AS ordered_again
        FROM {CUSTOMER_ORDERS} GROUP BY customerid HAVING past_orders > 0"""
    assert_matches_sql(result_df.drop("buy_probability"), customers_sql, folder)

    _, _, scores, labels = zip(*result_df.collect())
    assert all(0 <= score <= 1 for score in scores)
    if sum(labels) >= 100:
        assert abs(np.mean(scores) - np.mean(labels)) <= 0.1
        assert pairwise_auc(scores, labels) >= 0.66


def test_repeat_purchase_model_has_no_holdout_leakage(spark, tmp_path, small_shop):
    orders_df = Shop(spark, small_shop).latest(ORDERS)
    cutoff = HOLDOUT_START.date()
    scores = []
    for name, df in {
        "all": orders_df,
        "past": orders_df.filter("orderdate < '2024-03'"),
    }.items():
        RepeatPurchaseModel(spark, str(tmp_path / name)).train(df, cutoff)
        scored_df = RepeatPurchaseModel(spark, str(tmp_path / name)).evaluate(
            df, cutoff
        )
        scores.append(dict(scored_df.select("customerid", "buy_probability").collect()))
    assert scores[0] == pytest.approx(scores[1], abs=1e-9)
    report = RepeatPurchaseModel(spark, str(tmp_path / "all")).quality.read().first()
    assert report["cases"] == len(scores[0])


def test_quality_report_auc_gives_ties_half_credit(spark, tiny_slices):
    rng = random.Random(1)
    samples = [(rng.randrange(20) / 20, rng.random() < 0.3) for _ in range(300)]
    scored_df = make_df(spark, "score double, outcome boolean", *samples)
    report_df = evaluate_probabilities(scored_df, "score", "outcome")
    scores, labels = zip(*samples)
    expected = (300, sum(labels), np.mean(scores), pairwise_auc(scores, labels))
    assert tuple(report_df.first()) == pytest.approx(expected)


def test_recommendations(spark, tmp_path, folder):
    train_purchases = defaultdict(set)
    holdout_purchases = defaultdict(set)
    sql = f"SELECT customerid, order_date, unnest(list_distinct(productids)) FROM {CUSTOMER_ORDERS}"
    for customer, day, product in run_sql(folder, sql):
        (train_purchases if day < date(2024, 3, 1) else holdout_purchases)[
            customer
        ].add(product)
    buyer_counts = Counter(
        product for products in train_purchases.values() for product in products
    )
    popular_products = sorted(
        buyer_counts, key=lambda product: (-buyer_counts[product], product)
    )

    model = Recommender(spark, str(tmp_path))
    orders_df = Shop(spark, folder).latest(ORDERS)
    model.train(orders_df, HOLDOUT_START.date())
    model.evaluate(orders_df, HOLDOUT_START.date())

    def read_rankings(table) -> dict[str, list[str]]:
        rankings = defaultdict(list)
        for customer, rank, product in collect_sorted_rows(table.read()):
            rankings[customer].append(product)
            assert rank == len(rankings[customer])
        return rankings

    def count_hits(rankings: dict[str, list[str]]) -> int:
        return sum(
            len(holdout_purchases[customer] & set(products))
            for customer, products in rankings.items()
        )

    recommended = read_rankings(model.recommendations)
    baseline = read_rankings(model.baseline)
    assert recommended.keys() <= train_purchases.keys()
    for customer, products in train_purchases.items():
        candidates = [
            product
            for product in popular_products[: len(products) + 10]
            if product not in products
        ]
        assert baseline[customer] == candidates[:10]
        assert (
            len(set(recommended[customer]) - products)
            == len(recommended[customer])
            == len(candidates[:10])
        )
    assert tuple(model.quality.read().first()) == (
        count_hits(recommended),
        count_hits(baseline),
    )
    if len(train_purchases) >= 400:
        assert count_hits(recommended) > count_hits(baseline)


def test_category_prediction(spark, folder):
    result_df = models.product_category_prediction(spark, folder)
    labels_sql = f"""SELECT productid, nullif(lower(trim(category, ' ')), '') AS known_category
        FROM {s.LOGGED_PRODUCTS}"""
    assert_matches_sql(result_df.drop("predicted_category"), labels_sql, folder)

    rows = result_df.collect()
    assert {row[2] for row in rows} <= {row[1] for row in rows} - {None}
    is_correct = [label == predicted for _, label, predicted in rows if label]
    if len(is_correct) >= 200:
        assert np.mean(is_correct) >= (0.85 if len(is_correct) >= 2000 else 0.55)


def test_category_evaluation_has_no_label_leakage(spark, tmp_path):
    schema = "productid string, name string, description string, category string"
    products_df = make_df(
        spark,
        schema,
        ("saw", "Steel Saw", "sharp", "Tools"),
        ("axe", "STEEL axe", None, " tools "),
        ("jam", "Plum Jam", "sweet", "Pantry"),
        ("pie", "Plum Pie", "sweet", "Pantry"),
        ("odd", "Zither", "sweet plum", "Music"),
    )
    CategoryModel(spark, str(tmp_path)).train(products_df)
    model = CategoryModel(spark, str(tmp_path))

    predicted = {row[0]: row[2] for row in model.evaluate(products_df).collect()}
    assert predicted == dict(
        saw="tools", axe="tools", jam="pantry", pie="pantry", odd="pantry"
    )
    assert tuple(model.quality.read().first()) == (5, 4, 0.8)
    unseen_df = make_df(spark, schema, ("new", "zither", "plum", None))
    assert collect_sorted_rows(model.predict(unseen_df)) == [("new", None, "music")]


@pytest.mark.parametrize(
    "query",
    [
        models.customer_segments,
        models.cancellation_risk,
        models.repeat_purchase_scores,
        models.product_recommendations,
        models.product_category_prediction,
    ],
)
def test_models_handle_empty_input(spark, empty_shop, query):
    assert query(spark, empty_shop).isEmpty()
