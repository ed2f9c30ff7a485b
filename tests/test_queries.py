"""Test each catalog query against its reference SQL."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from alluvia.operators.ordered import MIN_SLICE_ROWS_CONF
from alluvia.plans.catalog import all_queries
from alluvia.session import default_setting
from tests.compare import assert_matches_sql
from tests.expected import EXPECTED_SQL

ESTIMATES_AND_MODELS = {
    "approx_hot_keys",
    "approx_order_value_quantiles",
    "approx_unique_customers",
    "revenue_forecast",
    "customer_segments",
    "cancellation_risk",
    "repeat_purchase_scores",
    "product_recommendations",
    "product_category_prediction",
}


def _name(query) -> str:
    return query.__name__


def test_only_estimates_and_models_lack_reference_sql():
    assert set(all_queries()) - set(map(_name, EXPECTED_SQL)) == ESTIMATES_AND_MODELS


@pytest.fixture(scope="class")
def comparisons(request, spark):
    """Run the comparisons for the class's selected tests in a thread pool to keep the cores busy."""
    folder = request.getfixturevalue(request.cls.shop)
    selected_tests = [item for item in request.session.items if item.cls is request.cls]

    def compare(query) -> int:
        return assert_matches_sql(query(spark, folder), EXPECTED_SQL[query], folder)

    with default_setting(spark, MIN_SLICE_ROWS_CONF, request.cls.min_slice_rows):
        pool = ThreadPoolExecutor(4)
        queries = (item.callspec.params["query"] for item in selected_tests)
        yield {query: pool.submit(compare, query) for query in queries}
        pool.shutdown(cancel_futures=True)


class TestOnTheSampleShop:
    shop, min_slice_rows = "small_shop", "20000"

    @pytest.mark.parametrize("query", EXPECTED_SQL, ids=_name)
    def test_query(self, comparisons, query):
        assert comparisons[query].result() > 0


class TestOnAwkwardRowsWithHotKeysSliced(TestOnTheSampleShop):
    shop, min_slice_rows = "awkward_shop", "4"


class TestOnEmptyTables:
    shop, min_slice_rows = "empty_shop", "20000"

    @pytest.mark.parametrize("query", EXPECTED_SQL, ids=_name)
    def test_query(self, comparisons, query):
        comparisons[query].result()
