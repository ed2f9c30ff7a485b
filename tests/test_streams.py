"""Tests that streaming results are independent of micro-batch boundaries and failure points."""

import random
from collections.abc import Callable
from datetime import datetime, timedelta
from operator import itemgetter
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame

from alluvia.functions.text import comma_list
from alluvia.layers.silver import Silver
from alluvia.model import ENTITIES, ORDERS
from alluvia.plans import bronze_sql, silver_sql, streams
from alluvia.plans.silver import union_silver_tables
from alluvia.sources.change_log import ChangeLog
from alluvia.sources.day_log import DayLog
from alluvia.sources.shop import Shop
from alluvia.sources.table import Table
from alluvia.streaming.daily_sales import DailySalesStream
from alluvia.streaming.layers import start_bronze, start_silver
from alluvia.streaming.oversold_orders import OversoldOrders
from tests.awkward import generate_edge_case_tables, write_rows
from tests.build import NOON, list_data_files, make_batch, make_record, count_rows_read
from tests.compare import assert_matches_sql, collect_sorted_rows
from tests.expected import EXPECTED_SQL

ORDER_LOG = "bronze_orders"
PRODUCT_LOG = "bronze_products"
BATCHES = "change_batches"
LOG_TABLES = (ORDER_LOG, PRODUCT_LOG, "bronze_customers")
NUM_PARTS = 3


class IncrementalFeed:
    """A shop dataset whose streaming source tables start empty and grow one file at a time."""

    def __init__(
        self,
        folder: Path,
        streamed_tables: tuple[str, ...],
        order: Callable | None = None,
    ):
        self.folder = str(folder)
        self._files = 0
        self._parts = {}
        for table_name, rows in generate_edge_case_tables().items():
            if table_name in streamed_tables:
                rows = sorted(rows, key=order) if order else rows
                part_size = len(rows) // NUM_PARTS + 1
                self._parts[table_name] = [
                    rows[start : start + part_size]
                    for start in range(0, len(rows), part_size)
                ]
                self.add(table_name, [])
            else:
                write_rows(folder / f"{table_name}.parquet", table_name, rows)

    def add(self, table_name: str, rows: list[dict]) -> None:
        self._files += 1
        write_rows(
            Path(self.folder, f"{table_name}.parquet", f"{self._files}.parquet"),
            table_name,
            rows,
        )

    def advance(self, *table_names: str) -> None:
        """Write the next part of each given table, defaulting to all streamed tables."""
        for table_name in table_names or self._parts:
            self.add(table_name, self._parts[table_name].pop(0))


def crash_after_writes(num_writes: int, run_stream: Callable) -> None:
    """Call ``run_stream`` and inject a failure immediately after ``num_writes`` writes."""
    completed_writes = []

    def inject_failure(write: Callable) -> Callable:
        def wrapper(*args, **kwargs):
            completed_writes.append(result := write(*args, **kwargs))
            if len(completed_writes) == num_writes:
                raise ConnectionError("lost on purpose")
            return result

        return wrapper

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(Table, "_save", inject_failure(Table._save))
        patch.setattr(DayLog, "append", inject_failure(DayLog.append))
        with pytest.raises(StreamingQueryException, match="lost on purpose"):
            run_stream()


# Each case is (stream, source tables, required sort key, writes before each crash). The counts make
# each retry get one write further. A replay skips a table write but repeats a day log append.
STREAM_CASES = [
    (streams.stream_daily_sales, (ORDER_LOG,), None, [1, 2]),
    (streams.stream_change_dedup, (BATCHES,), None, [1]),
    (streams.stream_ingest_windows, LOG_TABLES, None, [1]),
    (
        streams.stream_stock_alerts,
        (PRODUCT_LOG,),
        itemgetter("landed_at", "seq"),
        [1, 1],
    ),
    (streams.stream_overdue_orders, (ORDER_LOG,), itemgetter("landed_at"), [1, 1]),
    (streams.stream_oversold_orders, LOG_TABLES, itemgetter("landed_at"), [1, 2, 2, 2]),
    (streams.stream_double_orders, (ORDER_LOG,), None, [1, 2]),
]


@pytest.mark.parametrize(
    "stream, tables, order, writes",
    STREAM_CASES,
    ids=[case[0].__name__ for case in STREAM_CASES],
)
def test_result_matches_expected_sql_after_each_batch_and_crash_recovery(
    spark, tmp_path, tiny_slices, stream, tables, order, writes
):
    feed = IncrementalFeed(tmp_path / "shop", tables, order)

    def run_stream():
        return stream(spark, feed.folder, path=str(tmp_path / "job"))

    for part in range(NUM_PARTS):
        feed.advance()
        if part == 1:
            for num_writes in writes:
                crash_after_writes(num_writes, run_stream)
        assert_matches_sql(run_stream(), EXPECTED_SQL[stream], feed.folder)
    # .delta files would indicate the HDFS-backed state store, which keeps state on the JVM heap.
    assert not list(tmp_path.glob("job/checkpoint/state/**/*.delta"))


@pytest.mark.parametrize(
    "ahead, behind", [(ORDER_LOG, PRODUCT_LOG), (PRODUCT_LOG, ORDER_LOG)]
)
def test_oversold_orders_wait_for_lagging_stream(spark, tmp_path, ahead, behind):
    feed = IncrementalFeed(tmp_path / "shop", LOG_TABLES, itemgetter("landed_at"))
    job = OversoldOrders(spark, str(tmp_path / "job"))
    settled_snapshots = []
    for table_names in ([ahead] * NUM_PARTS, [behind], [behind] * (NUM_PARTS - 1)):
        feed.advance(*table_names)
        job.start(Shop(spark, feed.folder).logs.stream()).awaitTermination()
        settled_snapshots.append(set(collect_sorted_rows(job.settled())))

    assert_matches_sql(
        job.read(), EXPECTED_SQL[streams.stream_oversold_orders], feed.folder
    )
    assert (
        set()
        == settled_snapshots[0]
        < settled_snapshots[1]
        < settled_snapshots[2]
        <= set(collect_sorted_rows(job.read()))
    )
    assert collect_sorted_rows(
        job.settled().union(job.provisional())
    ) == collect_sorted_rows(job.read())


def test_provisional_match_is_stored_and_can_be_retracted(spark, tmp_path):
    feed = IncrementalFeed(tmp_path / "shop", LOG_TABLES)
    job = OversoldOrders(spark, str(tmp_path / "job"))
    order_insert = {"event_name": "INSERT", "orderid": "O", "productids": ["P"]}
    feed.add(ORDER_LOG, [order_insert | {"seq": 1, "landed_at": NOON}])
    steps = [(9, 0, [("O", "P", NOON, 0, 0)]), (1, 5, [])]
    for seq, (minutes_before_order, stock_level, expected) in enumerate(steps):
        change = {
            "seq": seq,
            "landed_at": NOON - timedelta(minutes=minutes_before_order),
            "stocklevel": stock_level,
        }
        feed.add(PRODUCT_LOG, [change | {"productid": "P"}])
        job.start(Shop(spark, feed.folder).logs.stream()).awaitTermination()
        assert (
            collect_sorted_rows(job.provisional()) == expected
            and job.settled().isEmpty()
        )


def test_oversold_orders_avoid_redundant_scans(spark, tmp_path):
    feed = IncrementalFeed(tmp_path / "shop", LOG_TABLES)
    job = OversoldOrders(spark, str(tmp_path / "job"))
    batch_size = 5000

    def add_inserts(day: int, num_rows: int, *table_names: str) -> None:
        common_fields = {
            "event_name": "INSERT",
            "landed_at": NOON + timedelta(day),
            "stocklevel": 0,
        }
        row_ids = (
            {"seq": day * batch_size + n, "productid": f"P{n}"} for n in range(num_rows)
        )
        rows = [
            common_fields
            | ids
            | {"orderid": str(ids["seq"]), "productids": [ids["productid"]]}
            for ids in row_ids
        ]
        for table_name in table_names:
            feed.add(table_name, rows)

    def run_stream() -> None:
        job.start(Shop(spark, feed.folder).logs.stream()).awaitTermination()

    add_inserts(0, batch_size, *LOG_TABLES)
    add_inserts(1, 1, *LOG_TABLES)
    # Three scans: orders, order IDs for the state store, and products.
    assert count_rows_read(spark, run_stream) // batch_size == 3
    add_inserts(2, 1, *LOG_TABLES)
    # One scan of the stored stock levels.
    assert count_rows_read(spark, run_stream) // batch_size == 1
    assert count_rows_read(spark, lambda: job.read().collect()) // batch_size == 1
    assert (job.settled().count(), job.read().count()) == (
        batch_size + 1,
        batch_size + 2,
    )


def test_oversold_orders_handle_edge_case_rows_and_partially_committed_batch(
    spark, tmp_path
):
    feed = IncrementalFeed(tmp_path / "shop", LOG_TABLES)
    job = OversoldOrders(spark, str(tmp_path / "job"))
    baskets = [("A", ["P", None, "P", "Q", "?"]), ("B", []), ("C", None), ("A", ["R"])]
    stock_levels = [("P", 0), ("Q", None), ("R", 0)]

    def add_duplicated_inserts(
        day: int, table_name: str, columns: list[str], records: list[tuple]
    ) -> None:
        common_fields = {"event_name": "INSERT", "landed_at": NOON + timedelta(day)}
        rows = [
            common_fields | dict(zip(columns, record), seq=n)
            for n, record in enumerate(records, 10 * day)
        ]
        feed.add(table_name, rows * 2)

    def run_stream() -> None:
        job.start(Shop(spark, feed.folder).logs.stream()).awaitTermination()

    add_duplicated_inserts(0, ORDER_LOG, ["orderid", "productids"], baskets)
    add_duplicated_inserts(0, PRODUCT_LOG, ["productid", "stocklevel"], stock_levels)
    run_stream()
    add_duplicated_inserts(0, "bronze_customers", ["customerid"], [("C",)])
    run_stream()
    add_duplicated_inserts(1, ORDER_LOG, ["orderid", "productids"], [("B", ["P"])])
    add_duplicated_inserts(1, PRODUCT_LOG, ["productid", "stocklevel"], [(None, 0)])
    crash_after_writes(1, run_stream)
    expected = [("A", "P", NOON, 0, 0)]
    assert (
        collect_sorted_rows(job.settled())
        == collect_sorted_rows(job.provisional())
        == collect_sorted_rows(job.read())
        == expected
    )
    run_stream()
    assert collect_sorted_rows(job.read()) == expected and job.provisional().isEmpty()


@pytest.mark.parametrize(
    "stream",
    [
        streams.stream_daily_sales,
        streams.stream_double_orders,
        streams.stream_oversold_orders,
    ],
)
def test_batch_does_not_read_unaffected_date_partitions(spark, tmp_path, stream):
    feed = IncrementalFeed(tmp_path / "shop", LOG_TABLES)
    job_dir = tmp_path / "job"

    def process_orders_for_day(day: int) -> None:
        timestamps = [datetime(2024, 1, day, 12, minute) for minute in range(3)]
        event_metadata = [
            {"seq": 60 * day + ts.minute, "landed_at": ts} for ts in timestamps
        ]
        common_fields = {
            "event_name": "INSERT",
            "customerid": "C",
            "productids": ["P"],
            "productid": "P",
        }
        payloads = (
            {"orderid": str(ts), "orderdate": str(ts), "stocklevel": 0}
            for ts in timestamps
        )
        rows = [
            common_fields | metadata | payload
            for metadata, payload in zip(event_metadata, payloads)
        ]
        rows[-1]["event_name"] = "MODIFY"
        feed.add(ORDER_LOG, rows)
        feed.add(PRODUCT_LOG, rows)
        stream(spark, feed.folder, path=str(job_dir))

    process_orders_for_day(1)
    original_contents = {
        path: path.read_bytes() for path in job_dir.glob("*/day=2024-01-01/*.parquet")
    }
    for path in original_contents:
        path.write_bytes(b"made-up junk that would fail the batch if it were opened")
    process_orders_for_day(20)
    for path, content in original_contents.items():
        path.write_bytes(content)
    result_df = stream(spark, feed.folder, path=str(job_dir))
    assert (
        original_contents
        and assert_matches_sql(result_df, EXPECTED_SQL[stream], feed.folder) > 1
    )


def test_daily_sales_appends_one_file_per_day_and_skips_reading_new_partitions(
    spark, tmp_path, monkeypatch
):
    feed = IncrementalFeed(tmp_path / "shop", (ORDER_LOG,))
    job_dir = tmp_path / "job"
    opened_files = []
    original_read = DayLog.read

    def spy_on_read(log: DayLog, days: set[str]) -> DataFrame:
        opened_files.extend((df := original_read(log, days)).inputFiles())
        return df

    monkeypatch.setattr(DayLog, "read", spy_on_read)
    for start_seq, days, expected_files_stored, expected_files_read in [
        (0, (1, 2), 2, 0),
        (100, (2, 3), 4, 2),
    ]:
        rows = [
            {
                "seq": n,
                "orderid": str(n),
                "orderdate": f"2024-01-0{days[n % 2]} 10:00:00",
            }
            for n in range(start_seq, start_seq + 100)
        ]
        feed.add(ORDER_LOG, rows)
        sales_df = streams.stream_daily_sales(spark, feed.folder, path=str(job_dir))
        assert_matches_sql(
            sales_df, EXPECTED_SQL[streams.stream_daily_sales], feed.folder
        )
        assert (len(list_data_files(job_dir / "orders")), len(opened_files)) == (
            expected_files_stored,
            expected_files_read,
        )


def test_daily_sales_handles_edge_case_orders_in_new_and_existing_partitions(
    spark, tmp_path
):
    feed = IncrementalFeed(tmp_path / "shop", (ORDER_LOG,))
    columns = ["seq", "orderid", "orderdate", "customerid", "totalamount"]
    earlier_ts = NOON - timedelta(days=1)
    later_ts = NOON

    def process_versions(*versions: tuple) -> list[tuple]:
        feed.add(ORDER_LOG, [dict(zip(columns, version)) for version in versions * 2])
        return collect_sorted_rows(
            streams.stream_daily_sales(spark, feed.folder, path=str(tmp_path / "job"))
        )

    assert process_versions((1, "A", None, "?", 1.0), (2, "B", "soon", "?", 1.0)) == []
    dated_versions = [
        (3, "A", str(earlier_ts), None, None),
        (4, None, str(earlier_ts), "", 4.0),
    ]
    assert process_versions(*dated_versions) == [
        (earlier_ts.date(), "", 2, 4.0, 2.0, 1)
    ]
    assert process_versions(
        (5, "A", str(later_ts), "?", 5.0), (6, None, None, "", 4.0), *dated_versions
    ) == [(later_ts.date(), "", 1, 5.0, 5.0, 1)]


def test_day_log_splits_large_partition_across_tasks(spark, tmp_path, setting):
    setting("spark.sql.adaptive.enabled", False)
    setting("spark.sql.adaptive.advisoryPartitionSizeInBytes", "64k")
    ids_df = spark.range(100_000, numPartitions=8)
    log = DayLog(spark, str(tmp_path), ids_df.schema)
    log.append(
        ids_df.selectExpr("id", "if(id % 1000 = 0, '2024-01-01', '2024-01-02') AS day")
    )
    small_day_file_count, large_day_file_count = (
        len(list_data_files(tmp_path / f"day={day}")) for day in sorted(log.days())
    )
    assert (
        1 == small_day_file_count < large_day_file_count
        and log.read().count() == 100_000
    )
    assert spark.conf.get("spark.sql.adaptive.enabled") == "false"


def test_late_inserts_add_update_and_retract_suspected_duplicate_orders(
    spark, tmp_path
):
    feed = IncrementalFeed(tmp_path / "shop", (ORDER_LOG,))

    def process_inserts(*inserts: tuple[int, str, str]) -> list[tuple]:
        common_fields = {"event_name": "INSERT", "customerid": "C", "productids": ["P"]}
        rows = [
            common_fields
            | {"seq": seq, "orderid": order_id, "orderdate": f"2024-01-01 {order_time}"}
            for seq, order_id, order_time in inserts
        ]
        feed.add(ORDER_LOG, rows)
        return collect_sorted_rows(
            streams.stream_double_orders(spark, feed.folder, path=str(tmp_path / "job"))
        )

    initial_inserts = [
        (10, "A", "10:00:01"),
        (11, "B", "10:10:01"),
        (12, "D", "10:20:02"),
    ]
    assert process_inserts(*initial_inserts) == [("B", "C", "A", 600)]
    assert process_inserts((13, "M", "10:10:00"), (14, "A", "10:10:01")) == [
        ("B", "C", "M", 1),
        ("M", "C", "A", 599),
    ]
    assert process_inserts((1, "A", "08:00:00"), (2, "M", "10:25:00")) == [
        ("M", "C", "D", 298)
    ]


def test_duplicate_order_detection_handles_dense_orders_with_repeated_corrections(
    spark, tmp_path, tiny_slices
):
    feed = IncrementalFeed(tmp_path / "shop", (ORDER_LOG,))
    rng = random.Random(1)
    inserts = [
        {
            "seq": seq,
            "event_name": "INSERT",
            "orderid": f"O{rng.randrange(80)}",
            "customerid": rng.choice(["A", "A", "A", "B", ""]),
            "productids": rng.choice([["P"], ["P", "P"], ["P", "Q"], []]),
            "orderdate": str(NOON + timedelta(seconds=150 * rng.randrange(80))),
        }
        for seq in rng.sample(range(240), 240)
    ]
    for part in range(NUM_PARTS):
        feed.add(ORDER_LOG, inserts[part::NUM_PARTS])
        duplicate_orders_df = streams.stream_double_orders(
            spark, feed.folder, path=str(tmp_path / "job")
        )
        assert (
            assert_matches_sql(
                duplicate_orders_df,
                EXPECTED_SQL[streams.stream_double_orders],
                feed.folder,
            )
            > 5
        )


def test_dedup_keeps_distinct_records_without_seq_in_same_micro_batch(spark, tmp_path):
    feed = IncrementalFeed(tmp_path / "shop", (BATCHES,))
    first, second, third = (
        make_batch(n, make_record(None, "INSERT", ORDERS, f"O{n}")) for n in (1, 2, 3)
    )
    for batches in ([first, second, first], [second, third]):
        feed.add(BATCHES, batches)
        changes_df = streams.stream_change_dedup(
            spark, feed.folder, path=str(tmp_path / "job")
        )
    assert collect_sorted_rows(changes_df.select("item_key")) == [
        ("O1",),
        ("O2",),
        ("O3",),
    ]


def test_bronze_stream_resumes_without_data_loss_or_duplicates(spark, tmp_path):
    feed = IncrementalFeed(tmp_path / "shop", (BATCHES,))
    log = ChangeLog(spark, str(tmp_path / "log"))
    checkpoint_dir = tmp_path / "checkpoint"

    def run_stream() -> None:
        batches_df = Shop(spark, feed.folder).follow_batches()
        start_bronze(batches_df, log, str(checkpoint_dir)).awaitTermination()

    feed.add(BATCHES, [make_batch(-1, make_record(1, "REMOVE", ORDERS, "O1"))])
    run_stream()
    assert list_data_files(log.path) == []

    for part in range(1, NUM_PARTS + 1):
        feed.advance()
        run_stream()
        # Without its commit log entry, Spark treats the batch as failed and replays it.
        for commit_file in checkpoint_dir.glob(f"commits/*{part}*"):
            commit_file.unlink()
    run_stream()
    landed_df = log.read().withColumn("productids", comma_list("productids"))
    assert_matches_sql(landed_df, bronze_sql.LANDED_CHANGES, feed.folder)


def test_silver_stream_is_order_independent_and_idempotent(spark, tmp_path):
    feed = IncrementalFeed(tmp_path / "shop", LOG_TABLES)
    shop = Shop(spark, feed.folder)
    silver = Silver(spark, str(tmp_path / "silver"))
    for entity in ENTITIES:
        silver.load(entity, shop.stored(entity))

    def run_stream() -> None:
        change_stream = shop.logs.stream()
        start_silver(
            change_stream, silver, shop.live_customers, clock=lambda: NOON
        ).awaitTermination()

    for part in range(NUM_PARTS):
        feed.advance()
        if part == 1:
            crash_after_writes(2, run_stream)
        run_stream()

    silver_df = union_silver_tables(silver).drop("processing_timestamp")
    assert_matches_sql(silver_df, silver_sql.SILVER_AFTER_STREAMING, feed.folder)
    timestamps_df = (
        silver.table(ORDERS)
        .read()
        .filter("seq IS NOT NULL")
        .select("processing_timestamp")
    )
    assert collect_sorted_rows(timestamps_df.distinct()) == [
        ("2024-03-31T12:00:00.000000",)
    ]


def test_small_max_batch_bytes_yields_one_batch_per_file(spark, tmp_path):
    feed = IncrementalFeed(tmp_path / "shop", (ORDER_LOG,))
    rows = generate_edge_case_tables()[ORDER_LOG]
    for part in range(4):
        feed.add(ORDER_LOG, rows[part::4])
    shop = Shop(spark, feed.folder)
    job = DailySalesStream(spark, str(tmp_path / "job"), shop.live_customers)
    query = job.start(shop.logs.follow(ORDERS, max_batch_bytes=1))
    query.awaitTermination()

    assert sum(progress.numInputRows > 0 for progress in query.recentProgress) == 4
    assert_matches_sql(
        job.read(), EXPECTED_SQL[streams.stream_daily_sales], feed.folder
    )
