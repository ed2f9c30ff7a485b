"""End-to-end tests of all layers in each execution mode, checked against hand-computed results."""

import json
import os
import time
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from alluvia import cli
from alluvia import lake as lake_module
from alluvia.lake import AVAILABLE_NOW, TriggerIntervals, Lake
from alluvia.layers.bronze import run_bronze
from alluvia.layers.gold import Gold
from alluvia.model import CUSTOMERS, ORDERS, PRODUCTS, declare
from alluvia.plans.catalog import all_queries
from alluvia.sources.change_log import ChangeLog
from alluvia.sources.numbered import MarkerLog
from alluvia.sources.shop import Shop
from tests.awkward import write_rows
from tests.build import NOON, make_batch, failing, make_record
from tests.compare import collect_sorted_rows


def order(
    seq: int, event: str, key: str, customer_id: str, order_date: str, amount: int
) -> dict:
    attributes = {
        "CustomerID": customer_id,
        "OrderDate": order_date,
        "TotalAmount": amount,
    }
    return make_record(seq, event, ORDERS, key, **attributes)


INPUT_BATCHES = [
    [
        make_record(-3, "INSERT", CUSTOMERS, "C1", Region="East"),
        make_record(-2, "INSERT", CUSTOMERS, "C2", Region="North"),
        make_record(-1, "INSERT", CUSTOMERS, "C3"),
        order(1, "INSERT", "O1", "C1", "2024-03-31 09:00:00", 100),
        order(2, "INSERT", "O2", "C1", "2024-03-31 23:59:59", 50),
        order(3, "MODIFY", "O1", "C1", "2024-03-31 09:00:00", 120),
        order(4, "INSERT", "O3", "C2", "2024-03-28 00:00:00", 30),
        order(5, "INSERT", "O4", "C2", "2024-03-27 23:59:59", 40),
        order(6, "INSERT", "O5", "C9", "2024-03-30 12:00:00", 10),
        order(7, "INSERT", "O6", "C3", "2024-03-30 13:00:00", 20),
        order(8, "INSERT", "O7", "C1", "2024-03-24 00:00:00", 7),
        order(9, "INSERT", "O8", "C1", "2024-03-01 00:00:00", 300),
        order(10, "INSERT", "O9", "C2", "2024-01-01 00:00:00", 900),
        order(11, "INSERT", "O10", "C2", "2023-12-31 23:59:59", 1000),
        order(12, "INSERT", "O11", "C2", "2024-04-01 00:00:00", 5),
        make_record(13, "REMOVE", ORDERS, "O2"),
    ],
    [
        # O2 is enriched with its customer's new region; O1 keeps the old one. O3 leaves the window.
        make_record(14, "MODIFY", CUSTOMERS, "C1", Region="West"),
        order(15, "MODIFY", "O2", "C1", "2024-03-31 23:59:59", 60),
        order(16, "MODIFY", "O3", "C2", "2024-03-20 00:00:00", 30),
        order(1, "INSERT", "O1", "C1", "2024-03-31 09:00:00", 100),
    ],
    [order(17, "MODIFY", "O5", "C9", "2024-03-30 12:00:00", 99)],
]
EXPECTED_DAILY_SALES = [
    [
        (date(2024, 3, 28), "North", 1, 30, 30, 1, NOON),
        (date(2024, 3, 30), "", 2, 30, 15, 2, NOON),
        (date(2024, 3, 31), "East", 2, 170, 85, 1, NOON),
        (date(2024, 4, 1), "North", 1, 5, 5, 1, NOON),
    ],
    [
        (date(2024, 3, 30), "", 2, 30, 15, 2, NOON),
        (date(2024, 3, 31), "East", 1, 120, 120, 1, NOON),
        (date(2024, 3, 31), "West", 1, 60, 60, 1, NOON),
        (date(2024, 4, 1), "North", 1, 5, 5, 1, NOON),
    ],
]
METRIC_NAMES = (
    "orders_today",
    "revenue_today",
    "revenue_7d",
    "revenue_30d",
    "revenue_90d",
)
EXPECTED_METRICS = [
    dict(zip(METRIC_NAMES, (2, 170, 282, 582, 1482))),
    dict(zip(METRIC_NAMES, (2, 180, 262, 592, 1492))),
]


def write_input_batch(base_dir: Path, batch_id: int) -> str:
    rows = [make_batch(batch_id, *INPUT_BATCHES[batch_id])]
    write_rows(base_dir / "inbox" / f"{batch_id}.parquet", "change_batches", rows)
    return str(base_dir / "inbox")


def read_metrics(gold: Gold) -> dict[str, float]:
    return {row[0]: row[1] for row in gold.key_metrics.read(missing_ok=True).collect()}


def assert_gold_after(gold: Gold, batch_id: int) -> None:
    assert (
        collect_sorted_rows(gold.daily_sales.read()) == EXPECTED_DAILY_SALES[batch_id]
    )
    assert read_metrics(gold) == EXPECTED_METRICS[batch_id]


@pytest.fixture
def lake(spark, tmp_path) -> Lake:
    return Lake(spark, str(tmp_path / "lake"))


def test_incremental_batch_runs_update_all_layers(tmp_path, lake):
    for batch_id in (0, 1):
        lake.run(write_input_batch(tmp_path, batch_id), NOON)
        assert_gold_after(lake.gold, batch_id)
        query = """SELECT count(*), max(s.totalamount), max(metric_value)
            FROM bronze.orders JOIN silver.orders_enriched s USING (orderid)
            JOIN gold.key_metrics ON metric_name = 'revenue_today' WHERE orderid = 'O2'"""
        assert collect_sorted_rows(lake.sql("gold", query).rows) == [
            [(1, 50, 170), (2, 60, 180)][batch_id]
        ]
    assert lake.bronze.read(ORDERS).count() == 15
    assert collect_sorted_rows(
        lake.sql("silver", "SELECT count(*) AS n FROM orders_enriched").rows
    ) == [(11,)]

    # Three days later, the updated order is outside the refresh window, so its sales row is unchanged.
    lake.run(write_input_batch(tmp_path, 2), datetime(2024, 4, 3))
    oldest, *refreshed = collect_sorted_rows(lake.gold.daily_sales.read())
    assert oldest == EXPECTED_DAILY_SALES[1][0] and {row[-1] for row in refreshed} == {
        datetime(2024, 4, 3)
    }
    assert read_metrics(lake.gold)["revenue_7d"] == 99 + 20 + 120 + 60 + 5 + 40


def test_json_records_without_seq_apply_in_arrival_order(spark, tmp_path, lake):
    def write_price_updates(
        filename: str, mtime: int, *prices: tuple[str, int]
    ) -> None:
        records = [
            make_record(0, "MODIFY", PRODUCTS, key, Price=price)
            for key, price in prices
        ]
        for record in records:
            del record["seq"]
        (tmp_path / filename).write_text(json.dumps({"Records": records}, indent=2))
        os.utime(tmp_path / filename, (mtime, mtime))

    def run_and_collect_prices() -> list[tuple]:
        lake.run(f"{tmp_path}/*.json", NOON)
        return collect_sorted_rows(
            lake.gold.product_performance.read().select("productid", "current_price")
        )

    write_price_updates("b.json", 10, ("P1", 1), ("P1", 2), ("P2", 3))
    write_price_updates("a.json", 20, ("P2", 4))
    assert run_and_collect_prices() == [("P1", 2), ("P2", 4)]
    write_price_updates("c.json", 15, ("P1", 5), ("P2", 6))
    assert run_and_collect_prices() == [("P1", 5), ("P2", 4)]

    log = ChangeLog(spark, str(tmp_path / "log"))
    run_bronze(spark, f"{tmp_path}/*.json", log.path)
    assert collect_sorted_rows(log.read()) == collect_sorted_rows(lake.bronze.read())
    assert collect_sorted_rows(log.read().select("event_timestamp"))[0] == (
        "1970-01-01T00:00:10.000000",
    )


def test_rerun_resumes_after_failure(tmp_path, lake):
    def fail(*_args, **_kwargs):
        raise ConnectionError

    input_dir = write_input_batch(tmp_path, 0)
    for step in ("refresh_silver", "refresh_from_silver"):
        with pytest.MonkeyPatch.context() as patch, pytest.raises(ConnectionError):
            patch.setattr(lake_module, step, fail)
            lake.run(input_dir, NOON)
    lake.run(input_dir, NOON)
    assert_gold_after(lake.gold, 0)
    assert lake.bronze.read().count() == 15


def test_backlog_is_ingested_oldest_first_exactly_once_despite_failures(
    spark, tmp_path
):
    def make_pending_batch(batch_id: int, hours_ago: int) -> dict:
        return make_batch(
            batch_id, *INPUT_BATCHES[batch_id], at=NOON - timedelta(hours=hours_ago)
        )

    rows = [
        make_pending_batch(2, 1),
        make_pending_batch(1, 2),
        make_pending_batch(0, 3),
        make_pending_batch(1, 2),
        make_batch(3),
    ]
    write_rows(tmp_path / "inbox/first.parquet", "change_batches", rows)
    lake = Lake(spark, str(tmp_path / "lake"), max_deliveries=2)
    input_dir = str(tmp_path / "inbox")
    # The plan marker is written first, followed by a commit marker and an audit marker per chunk.
    for call_number in (3, 2):
        with failing(MarkerLog, "add", call_number):
            lake.run(input_dir, NOON)
    write_rows(tmp_path / "inbox/second.parquet", "change_batches", [make_batch(4)])
    lake.start_bronze(input_dir).awaitTermination()

    audit_df = lake.backlog.account().select(
        "round_number", "batch_id", "records_landed"
    )
    assert collect_sorted_rows(audit_df) == [
        (1, 0, 15),
        (1, 1, 4),
        (2, 1, 4),
        (2, 2, 1),
        (3, 3, 0),
        (4, 4, 0),
    ]
    assert lake.bronze.read().count() == 24


def test_repeated_available_now_runs_refresh_gold(tmp_path, lake):
    for batch_id in (0, 1):
        lake.start(
            write_input_batch(tmp_path, batch_id), AVAILABLE_NOW, clock=lambda: NOON
        )
        assert_gold_after(lake.gold, batch_id)
    lake.start(
        str(tmp_path / "inbox"), AVAILABLE_NOW, clock=lambda: datetime(2024, 4, 1)
    )
    assert read_metrics(lake.gold)["revenue_today"] == 5


def test_readers_see_consistent_snapshots_while_layers_run_concurrently(tmp_path, lake):
    intervals = TriggerIntervals(
        bronze="200 milliseconds", silver="1 second", gold="2 seconds"
    )
    (tmp_path / "inbox").mkdir()
    streams = lake.start(str(tmp_path / "inbox"), intervals, clock=lambda: NOON)
    try:
        for batch_id, prior_states in (
            (0, [{}, dict.fromkeys(METRIC_NAMES, 0)]),
            (1, [EXPECTED_METRICS[0]]),
        ):
            write_input_batch(tmp_path, batch_id)
            deadline = time.monotonic() + 180
            while (metrics := read_metrics(lake.gold)) != EXPECTED_METRICS[batch_id]:
                assert metrics in prior_states
                assert time.monotonic() < deadline and not any(
                    s.exception() for s in streams
                )
                time.sleep(0.2)
    finally:
        for stream in streams:
            stream.stop()
    assert_gold_after(lake.gold, 1)


@pytest.fixture
def command(spark, capsys):
    """Return a helper that runs a CLI command and parses its JSON output."""

    def run(*args):
        cli.main([str(arg) for arg in args], spark)
        return json.loads(capsys.readouterr().out or "null")

    return run


def test_cli_runs_each_layer(spark, tmp_path, command):
    input_dir = write_input_batch(tmp_path, 0)
    log, silver, gold = (tmp_path / layer for layer in ("bronze", "silver", "gold"))
    assert (
        command("bronze", "--batches", input_dir, "--log", log)["records_written"] == 15
    )
    assert (
        command("silver", "--logs", log, "--silver", silver)["orders"]["records_merged"]
        == 11
    )
    command(
        "bronze-stream",
        "--batches",
        input_dir,
        "--log",
        log,
        "--checkpoint",
        tmp_path / "c",
    )
    command("silver-stream", "--logs", log, "--silver", silver)
    assert command("compact", "--silver", silver)["superseded"]
    command(
        "gold",
        "--silver",
        silver,
        "--gold",
        gold,
        "--now=2024-03-31T14:00+02:00",
        "--strict",
    )
    assert_gold_after(Gold(spark, str(gold)), 0)
    assert command("sql", "--lake", tmp_path, "SELECT * FROM key_metrics")["rows"] == 5
    published = command("published", "--gold", gold)["key_metrics"]
    assert (
        spark.read.parquet(published["folder"]).count()
        == spark.table(published["name"]).count()
    )
    with pytest.raises(SystemExit, match="gold failed: no table at"):
        command("gold", "--silver", tmp_path / "mistyped", "--gold", gold)


def test_cli_bootstraps_replays_and_replicates(tmp_path, command):
    input_dir = write_input_batch(tmp_path, 0)
    log = tmp_path / "bronze"
    silver = tmp_path / "silver"
    write_rows(
        tmp_path / "snapshot.parquet", "source_customers", [{"customerid": "C0"}]
    )
    bootstrap_args = ["--entity=customers", "--snapshot", tmp_path / "snapshot.parquet"]
    report = command(
        "bootstrap", *bootstrap_args, "--batches", input_dir, "--silver", silver
    )
    assert report == {"applied_until": NOON.isoformat()}

    command("bronze", "--batches", input_dir, "--log", log)
    report = command("replay", "--logs", log, "--silver", silver)
    altered_counts = {name: counts["rows_altered"] for name, counts in report.items()}
    assert altered_counts == {"orders": 11, "products": 0, "customers": 0}

    report = command(
        "replicate",
        "--entity=orders",
        "--batches",
        input_dir,
        "--target",
        tmp_path / "r",
    )
    assert report == {"inserted": 10, "updated": 0, "deleted": 0}


def test_cli_quarantines_migrates_and_archives_records(
    spark, tmp_path, command, awkward_shop
):
    shop = Shop(spark, awkward_shop)
    input_path = shop.path("change_batches")
    distinct_count = shop.log(ORDERS).distinct().count()
    assert (
        command("quarantine", "--batches", input_path, "--target", tmp_path / "q")[
            "bad_payload"
        ]
        > 0
    )

    log = ChangeLog(spark, str(tmp_path / "log"))
    days = command(
        "adopt", "--entity-logs", *shop.logs.paths.values(), "--log", log.path
    )["days"]
    assert (
        sum(day["rows_after"] for day in days if day["source"] == "orders")
        == distinct_count
    )
    assert command("tidy", "--log", log.path)["superseded"]
    live_count = log.live(ORDERS).count()
    archived_count = log.archived(ORDERS).count()
    assert live_count == shop.latest(ORDERS).count() == distinct_count - archived_count


def test_cli_backfills_newly_declared_entity(tmp_path, command):
    declaration = {
        "name": "reviews",
        "word": "Review",
        "attributes": {"ReviewID": "S", "OrderID": "S", "Stars": "N"},
        "lookup": {"entity": "orders", "on": "orderid", "columns": ["totalamount"]},
    }
    (tmp_path / "reviews.json").write_text(json.dumps(declaration))
    reviews = [
        (1, "R1", "O1", 2),
        (2, "R1", "O1", 5),
        (3, "R2", "unknown", 1),
        (4, "", "O1", 3),
    ]
    entity = declare(declaration)
    records = (
        make_record(seq, "INSERT", entity, key, OrderID=order_id, Stars=stars)
        for seq, key, order_id, stars in reviews
    )
    write_rows(
        tmp_path / "inbox/reviews.parquet", "change_batches", [make_batch(9, *records)]
    )

    lake_args = ["--lake", tmp_path / "lake"]
    declare_args = ["--declare", tmp_path / "reviews.json"]
    assert (
        "reviews"
        not in command("run", "--batches", write_input_batch(tmp_path, 0), *lake_args)[
            "silver"
        ]
    )
    report = command("run", "--batches", tmp_path / "inbox", *lake_args, *declare_args)[
        "silver"
    ]
    assert (report["orders"]["records_read"], report["reviews"]["records_keyless"]) == (
        0,
        1,
    )
    statement = """SELECT reviewid, s.stars, totalamount, count(*) AS logged
        FROM silver.reviews_enriched s JOIN bronze.reviews USING (reviewid) GROUP BY ALL"""
    result = pq.read_table(
        command("sql", statement, *lake_args, *declare_args)["result"]
    ).to_pylist()
    assert sorted(tuple(row.values()) for row in result) == [
        ("R1", 5, 120, 2),
        ("R2", 1, None, 1),
    ]
    with pytest.raises(ValueError, match="called 'seq'"):
        declare(declaration | {"attributes": {"ID": "S", "Seq": "N"}})


def test_cli_lists_and_runs_queries(spark, tmp_path, capsys, awkward_shop):
    cli.main(["list"])
    assert len(capsys.readouterr().out.splitlines()) == len(all_queries())
    output_path = str(tmp_path / "result")
    cli.main(
        ["query", "key_metrics", "--data", awkward_shop, "--output", output_path], spark
    )
    assert spark.read.parquet(output_path).count() == 5
    with pytest.raises(SystemExit, match="no query is called"):
        cli.main(["query", "nothing", "--data", awkward_shop], spark)
