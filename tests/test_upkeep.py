"""Tests for compaction and retention, in isolation and between bronze and silver job runs."""

from collections import Counter
from datetime import date, datetime, timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame

from alluvia.layers import upkeep
from alluvia.layers.bronze import ingest
from alluvia.layers.silver import Silver
from alluvia.layers.silver_runs import refresh_silver
from alluvia.model import CHANGE_BATCHES, ORDERS, PRODUCTS
from alluvia.operators import sizing
from alluvia.sources.change_log import CHANGE_SCHEMA, ChangeLog
from tests.build import (
    NOON,
    changes,
    list_data_files,
    make_batch,
    failing,
    make_df,
    make_record,
    count_rows_read,
)
from tests.compare import collect_sorted_rows


@pytest.fixture
def log(spark, tmp_path) -> ChangeLog:
    return ChangeLog(spark, str(tmp_path / "log"))


def append_price_changes(log: ChangeLog, *price_changes: tuple[int, int, str]) -> None:
    """Ingest one change per (day of January, seq, product ID) tuple, using seq as the price."""
    rows = (
        make_batch(
            seq,
            make_record(seq, "MODIFY", PRODUCTS, product_id, Price=seq),
            at=datetime(2024, 1, day),
        )
        for day, seq, product_id in price_changes
    )
    ingest(make_df(log.spark, CHANGE_BATCHES, *rows), log)


def make_large_orders(spark, days: int, per_day: int) -> DataFrame:
    """Build one version per order per day. Each row is over 10 kB in memory but small on disk."""
    rows = (
        {
            "seq": n,
            "file_id": n,
            "landed_at": NOON + timedelta(n // per_day),
            "orderid": str(n % per_day),
            "productids": ["p" * 5000],
            "shippingaddress": "a" * 5000,
        }
        for n in range(days * per_day)
    )
    return changes(spark, ORDERS, *rows)


def max_rows_per_task(folder: str) -> int:
    row_counts_by_task = Counter()
    for path in list_data_files(folder):
        row_counts_by_task[path.name.split("-")[1]] += pq.read_metadata(path).num_rows
    return max(row_counts_by_task.values())


def test_load_task_count_scales_with_in_memory_size(spark, log, monkeypatch, setting):
    setting("spark.sql.shuffle.partitions", 2)
    monkeypatch.setattr(sizing, "TASK_BYTES", 100_000)
    orders_df = make_large_orders(spark, days=2, per_day=60)
    log.append_logs({ORDERS: orders_df})
    assert max_rows_per_task(log.path) <= 12
    assert collect_sorted_rows(
        log.live().select(orders_df.columns)
    ) == collect_sorted_rows(orders_df)


def test_retention_task_count_scales_with_in_memory_size(spark, log, monkeypatch):
    days = 4 * spark.sparkContext.defaultParallelism
    log.append_logs({ORDERS: make_large_orders(spark, days, per_day=5)})
    monkeypatch.setattr(sizing, "TASK_BYTES", 100_000)
    report = upkeep.compact_log(log, archive_before=date.max)
    assert max_rows_per_task(f"{log.path}/tidied") == 10
    assert (
        collect_sorted_rows(report.days.select("rows_after", "files_after"))
        == [(5, 1)] * days
    )
    assert (log.live().count(), log.archived().count()) == (5, 5 * (days - 1))


@pytest.mark.parametrize("copies", [0, 200])
def test_compaction_splits_oversized_partition_across_tasks(
    spark, log, monkeypatch, copies
):
    orders_df = make_large_orders(spark, days=2, per_day=60)
    duplicates_df = (
        orders_df.filter("seq = 0").crossJoin(spark.range(copies)).drop("id")
    )
    log.append_logs({ORDERS: orders_df.union(duplicates_df)})
    monkeypatch.setattr(upkeep, "MAX_SORT_BYTES", 200_000)
    day_stats_df = upkeep.compact_log(log).days
    assert (
        collect_sorted_rows(day_stats_df.select("rows_after", "files_after"))
        == [(60, 4)] * 2
    )
    assert max_rows_per_task(f"{log.path}/tidied") < 30
    assert collect_sorted_rows(
        log.live().select(orders_df.columns)
    ) == collect_sorted_rows(orders_df)


def test_compaction_splits_by_target_file_size_and_preserves_all_columns(spark, log):
    rows = [
        {
            "seq": n,
            "file_id": n % 30,
            "landed_at": NOON,
            "orderid": "O",
            "productids": [None],
        }
        for n in range(300)
    ]
    changes_df = changes(spark, ORDERS, *rows, *[rows[0]] * 200)
    log.append_logs({ORDERS: changes_df})
    report = upkeep.compact_log(log, target_file_bytes=1000)
    [day_stats] = report.days.collect()
    assert day_stats[:-2] == ("orders", NOON.date(), 30, 500, 300, 0, 299)
    assert (
        1 < day_stats["files_after"] == len(list_data_files(f"{log.path}/tidied")) <= 30
    )
    assert not any(
        superseded_path in path
        for superseded_path in report.superseded
        for path in log.live().inputFiles()
    )

    assert upkeep.compact_log(log).days.isEmpty()
    assert collect_sorted_rows(
        log.live().select(changes_df.columns)
    ) == collect_sorted_rows(changes_df.distinct())


def test_compaction_leaves_log_unchanged_on_failure_or_row_count_mismatch(
    log, monkeypatch
):
    append_price_changes(log, (1, 1, "A"), (1, 2, "A"))
    original_folders = log.live_folders()
    with failing(ChangeLog, "publish_tidied"):
        upkeep.compact_log(log, archive_before=date.max)
    original_in_files = upkeep._in_files
    monkeypatch.setattr(
        upkeep, "_in_files", lambda *args: original_in_files(*args).filter("seq > 1")
    )
    with pytest.raises(upkeep.RowCountMismatchError):
        upkeep.compact_log(log)
    assert log.live_folders() == original_folders and log.archived().isEmpty()


def test_compaction_scans_once_each_to_plan_rewrite_and_validate(spark, log):
    rows = ({"seq": n, "landed_at": NOON, "orderid": str(n)} for n in range(1000))
    log.append_logs({ORDERS: changes(spark, ORDERS, *rows)})
    assert count_rows_read(spark, lambda: upkeep.compact_log(log)) // 1000 == 3


def test_compaction_report_counts_duplicate_null_seq_and_null_key_rows(spark, log):
    columns = ["table_name", "orderid", "seq", "record_index", "file_id"]
    versions = [
        ("orders", "O", 1, None, 1),
        ("orders", "O", 1, None, 1),
        ("orders", "O", 1, None, 2),
        ("orders", "O", 2, None, 2),
        ("orders", None, 2, None, 2),
        ("odd/name", None, None, 0, 7),
        ("odd/name", None, None, 1, 7),
        ("", None, None, None, None),
    ]
    rows = (dict(zip(columns, version), landed_at=NOON) for version in versions)
    log.append(make_df(spark, CHANGE_SCHEMA, *rows))
    day_stats_df = upkeep.compact_log(log, archive_before=date.max).days
    assert collect_sorted_rows(day_stats_df.drop("landed_date")) == [
        ("", 1, 1, 1, None, None, 1, 0),
        ("odd/name", 1, 2, 2, None, None, 1, 0),
        ("orders", 2, 5, 4, 1, 2, 2, 2),
    ]


def test_silver_is_unaffected_by_compaction_and_retention_between_runs(
    spark, tmp_path, log
):
    up_to_date, lagging, rebuilt = (
        Silver(spark, str(tmp_path / name)) for name in "abc"
    )

    def run_compaction(today: int, cutoff_day: int) -> list[tuple]:
        bounds = {
            "closed_before": date(2024, 1, today),
            "archive_before": date(2024, 1, cutoff_day),
        }
        day_stats_df = upkeep.compact_log(log, **bounds).days
        return collect_sorted_rows(
            day_stats_df.selectExpr("day(landed_date)", "rows_after", "rows_archived")
        )

    def refresh_and_count_records(silver: Silver) -> int:
        return refresh_silver(silver, log, NOON)["products"].records_read

    append_price_changes(
        log,
        (1, 1, "A"),
        (1, 1, "A"),
        (2, 2, "B"),
        (3, 3, "C"),
        (4, 4, "A"),
        (9, 9, "C"),
    )
    assert (
        refresh_and_count_records(up_to_date) == refresh_and_count_records(lagging) == 6
    )
    assert run_compaction(today=9, cutoff_day=3) == [
        (1, 1, 1),
        (2, 1, 0),
        (3, 1, 0),
        (4, 1, 0),
    ]
    assert refresh_and_count_records(up_to_date) == 0

    # Only date partitions that gain or lose rows are rewritten; an open partition is still skipped.
    append_price_changes(log, (3, 5, "B"))
    assert refresh_and_count_records(up_to_date) == 1
    assert run_compaction(today=9, cutoff_day=3) == [(2, 1, 1), (3, 2, 0)]
    assert (refresh_and_count_records(lagging), refresh_and_count_records(rebuilt)) == (
        2,
        4,
    )

    assert collect_sorted_rows(log.archived().select("seq")) == [(1,), (2,)]
    for silver in (up_to_date, lagging, rebuilt):
        prices_df = silver.read(PRODUCTS).select("productid", "price")
        assert collect_sorted_rows(prices_df) == [("A", 4), ("B", 5), ("C", 9)]
