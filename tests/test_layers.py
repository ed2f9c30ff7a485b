"""Tests for reporting, error handling and idempotency in the bronze, silver and gold jobs."""

import os
from datetime import date, datetime, timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from alluvia.analytics import deliveries, quality
from alluvia.layers import bronze, gold, silver, source, sql
from alluvia.layers.deletes import MergeCounts, Replica
from alluvia.layers.silver import Silver
from alluvia.layers.silver_runs import (
    EntityCounts,
    MissingKeysError,
    bootstrap,
    refresh_silver,
    replay,
)
from alluvia.model import (
    CHANGE_BATCHES,
    CUSTOMERS,
    ENTITIES,
    ORDERS,
    PRODUCT_UPDATES,
    PRODUCTS,
)
from alluvia.sources.bronze_log import (
    EntityLogs,
    UnknownLayoutError,
    read_landed_changes,
)
from alluvia.sources.change_log import ChangeLog, MixedSequencingError
from alluvia.sources.cursor import CorruptCursorError, Lookbacks, Progress
from alluvia.sources.envelopes import parse_change_records, is_write
from alluvia.sources.envelopes import parse_batches as unpacked
from alluvia.sources.numbered import MarkerLog
from alluvia.sources.shop import Shop
from tests.awkward import write_shop
from tests.build import (
    NOON,
    batches,
    changes,
    list_data_files,
    make_batch,
    failing,
    make_df,
    make_record,
)
from tests.compare import collect_sorted_rows

HOUR = timedelta(hours=1)


class TestBronze:
    def test_partitions_by_table_and_day_and_quarantines_bad_payloads(
        self, spark, tmp_path
    ):
        log = ChangeLog(spark, str(tmp_path))
        batches_df = make_df(
            spark,
            CHANGE_BATCHES,
            make_batch(
                1,
                make_record(1, "INSERT", ORDERS, "O1"),
                make_record(2, "REMOVE", ORDERS, "O1"),
            ),
            make_batch(
                2, make_record(3, "MODIFY", PRODUCTS, "P1"), at=datetime(2024, 4, 2)
            ),
            (3, NOON, '{"Records": [{"seq": 4'),  # Intentionally truncated JSON.
        )
        assert bronze.ingest(batches_df, log) == bronze.IngestReport(2, 1)
        initial_files = {
            path: path.read_bytes()
            for path in list_data_files(tmp_path / "log=changes")
        }
        assert [
            str(path.parents[1].relative_to(tmp_path / "log=changes"))
            for path in initial_files
        ] == [
            "source_table=shop-orders/year=2024/month=03/day=31",
            "source_table=shop-products/year=2024/month=04/day=02",
        ]
        assert {
            pq.read_metadata(p).row_group(0).column(0).compression
            for p in initial_files
        } == {"SNAPPY"}
        assert collect_sorted_rows(log.unreadable().select("payload")) == [
            ('{"Records": [{"seq": 4',)
        ]

        bronze.ingest(batches_df, log)
        assert collect_sorted_rows(log.read().select("seq")) == [(1,), (1,), (3,), (3,)]
        assert collect_sorted_rows(log.read(PRODUCTS).select("productid")) == [
            ("P1",),
            ("P1",),
        ]
        assert all(
            path.read_bytes() == content for path, content in initial_files.items()
        )

    def test_repartitioning_unordered_backlog_by_arrival_writes_fewer_files(
        self, spark, tmp_path, setting
    ):
        setting("spark.sql.shuffle.partitions", 4)
        batch_rows = (
            make_batch(
                seq,
                make_record(seq, "INSERT", ORDERS, f"O{seq}"),
                at=NOON + timedelta(seq % 4),
            )
            for seq in range(16)
        )
        backlog_df = make_df(spark, CHANGE_BATCHES, *batch_rows).repartitionByRange(
            4, "batch_id"
        )
        baseline_log, repartitioned_log = (
            ChangeLog(spark, str(tmp_path / name)) for name in ("as_read", "dealt")
        )
        assert bronze.ingest(backlog_df, baseline_log) == bronze.ingest(
            backlog_df, repartitioned_log, by_arrival=True
        )
        assert collect_sorted_rows(baseline_log.read()) == collect_sorted_rows(
            repartitioned_log.read()
        )
        assert (
            len(list_data_files(baseline_log.path)),
            len(list_data_files(repartitioned_log.path)),
        ) == (16, 4)

    def test_writes_no_files_when_all_records_are_filtered_out(self, spark, tmp_path):
        deletes_df = batches(spark, make_record(1, "REMOVE", ORDERS, "O1"))
        report = bronze.ingest(deletes_df, ChangeLog(spark, str(tmp_path)))
        assert report == bronze.IngestReport(0, 0) and list_data_files(tmp_path) == []

    def test_named_append_is_idempotent_and_atomic(self, spark, tmp_path):
        decoded_df = bronze.decode_batches(
            batches(spark, make_record(1, "INSERT", ORDERS, "O1"))
        )
        log = ChangeLog(spark, str(tmp_path))
        with failing(MarkerLog, "add"):
            log.append(decoded_df, "first")
        assert log.read().isEmpty()
        assert log.append(decoded_df, "first") == log.append(decoded_df, "first")
        log.append(decoded_df)
        assert log.read().count() == 2

    def test_each_source_table_has_its_own_partition(self, spark, tmp_path):
        names = [
            "orders é",
            "orders è",
            "orders" + "x" * 300,
            "orders" + "x" * 301,
            "",
            "a=b,{c}",
        ]
        records = (
            make_record(1, "INSERT", ORDERS, "O") | {"eventSourceARN": f"t/{n}/s"}
            for n in names
        )
        log = ChangeLog(spark, str(tmp_path))
        bronze.ingest(batches(spark, *records), log)
        assert len(list(tmp_path.glob("log=changes/source_table=*"))) == len(names)
        assert [
            row.table_name for row in log.read().orderBy("record_index").collect()
        ] == names
        assert log.read(ORDERS).count() == spark.sql(log.as_sql(ORDERS)).count() == 4

    def test_rejects_mixed_sequencing_unless_allowed(self, spark, tmp_path, caplog):
        unsequenced_df, sequenced_df = (
            batches(spark, make_record(seq, "MODIFY", ORDERS, "O")) for seq in (None, 2)
        )
        log = ChangeLog(spark, str(tmp_path))
        bronze.ingest(unsequenced_df, log)
        with pytest.raises(MixedSequencingError, match="shop-orders"):
            bronze.ingest(sequenced_df, log)
        bronze.ingest(
            sequenced_df, ChangeLog(spark, log.path, allow_mixed_numbering=True)
        )
        assert "shop-orders mixes" in caplog.text and log.read().count() == 2

    def test_undeclared_attributes_can_be_read_by_name(self, spark, tmp_path):
        log = ChangeLog(spark, str(tmp_path))
        attribute_sets = [
            {},
            {"Coupon": "X", "TotalAmount": "free"},
            {"Coupon": 5, "coupon": {"SS": ["a"]}},
        ]
        for seq, attributes in enumerate(attribute_sets):
            bronze.ingest(
                batches(spark, make_record(seq, "INSERT", ORDERS, "O", **attributes)),
                log,
            )
        strings_df = log.read(attributes={"Coupon": "S", "TotalAmount": "S"})
        assert collect_sorted_rows(
            strings_df.select("seq", "coupon", "totalamount")
        ) == [
            (0, None, None),
            (1, "X", "free"),
            (2, None, None),
        ]
        latest_df = (
            log.attribute_values()
            .filter("seq = 2")
            .select("name", "tag", "S", "N", "written")
        )
        assert collect_sorted_rows(latest_df) == [
            ("Coupon", "N", None, 5, None),
            ("OrderID", "S", "O", None, None),
            ("coupon", "SS", None, None, '["a"]'),
        ]

    def test_readers_handle_malformed_records_consistently(self, spark):
        untagged, stringified, valid = (
            make_record(seq, "INSERT", ORDERS, "O") for seq in (1, 2, 3)
        )
        untagged["dynamodb"]["NewImage"]["Note"] = "plain"
        stringified["dynamodb"]["NewImage"] = '{"OrderID": {"S": "O"}}'
        batches_df = batches(spark, untagged, stringified, 7, None, valid)

        assert collect_sorted_rows(
            bronze.decode_batches(batches_df).select("seq", "orderid")
        ) == [(1, "O"), (3, "O")]
        assert collect_sorted_rows(
            parse_change_records(batches_df).filter(is_write()).select("seq")
        ) == [(1,), (3,)]
        envelopes_df = bronze.to_envelopes(batches_df, NOON).select("event_id")
        assert collect_sorted_rows(envelopes_df) == [
            ("shop-orders:1",),
            ("shop-orders:3",),
        ]
        usage_df = deliveries.profile_attribute_usage(batches_df).select(
            "attribute", "record_count", "share"
        )
        assert collect_sorted_rows(usage_df) == [("OrderID", 2, 1)]
        validation_results = (
            deliveries.validate_records(batches_df).orderBy("record_index").collect()
        )
        assert [row.reason for row in validation_results] == [
            None,
            "no_image",
            *["bad_event"] * 2,
            None,
        ]


class TestSilver:
    @pytest.fixture
    def layer(self, spark, tmp_path) -> Silver:
        return Silver(spark, str(tmp_path / "silver"))

    @pytest.fixture
    def product_log(self, spark, tmp_path):
        """Return a factory for product-only logs from (seq, file ID, hours after noon, key, name) rows."""

        def make_logs(*rows: tuple):
            columns = ("seq", "file_id", "landed_at", "productid", "name")
            timestamped_rows = [
                (seq, file_id, NOON + hours * HOUR, *rest)
                for seq, file_id, hours, *rest in rows
            ]
            tables = {
                "bronze_products": [dict(zip(columns, row)) for row in timestamped_rows]
            }
            return Shop(spark, write_shop(tmp_path / "shop", tables)).logs

        return make_logs

    @staticmethod
    def names(layer: Silver) -> list[tuple]:
        return collect_sorted_rows(layer.read(PRODUCTS).select("productid", "name"))

    def test_incremental_runs_process_each_row_once_and_report_counts(
        self, layer, product_log
    ):
        logs = product_log(
            (1, 1, -1, "P1", "a"), (2, 2, 0, "P1", "b"), (3, 3, 1, "P2", "c")
        )
        report = refresh_silver(layer, logs, NOON)
        assert report["products"] == EntityCounts(
            files_read=2,
            records_read=2,
            first_seq=1,
            last_landing=NOON,
            records_merged=1,
        )
        assert report["orders"] == EntityCounts()
        assert self.names(layer) == [("P1", "b")]
        assert [layer.read(entity).schema for entity in ENTITIES] == [
            e.silver_schema for e in ENTITIES
        ]

        assert refresh_silver(layer, logs, NOON + HOUR)["products"].records_read == 1
        files_before = list_data_files(layer.path)
        assert (
            refresh_silver(layer, logs, NOON + 2 * HOUR)["products"] == EntityCounts()
        )
        assert (
            list_data_files(layer.path) == files_before
            and layer.cursor.load() == NOON + 2 * HOUR
        )
        with pytest.raises(ValueError, match="before the cursor"):
            refresh_silver(layer, logs, NOON)

    @pytest.mark.parametrize("newer_only, winner", [(False, "old"), (True, "new")])
    def test_late_arriving_change_overwrites_unless_newer_only(
        self, layer, product_log, newer_only, winner
    ):
        logs = product_log((2, 1, 0, "P1", "new"), (1, 2, 1, "P1", "old"))
        for started_at in (NOON, NOON + HOUR):
            refresh_silver(layer, logs, started_at, newer_only=newer_only)
        assert self.names(layer) == [("P1", winner)]

    def test_merges_rows_with_null_seq(self, layer, product_log):
        refresh_silver(
            layer, product_log((None, 1, 0, "P1", "a"), (2, 1, 0, "P2", "b")), NOON
        )
        assert self.names(layer) == [("P1", "a"), ("P2", "b")]

    def test_changes_with_missing_keys_fail_run_or_are_quarantined(
        self, layer, product_log
    ):
        logs = product_log(
            (1, 1, 0, "P1", "a"), (2, 1, 0, None, "b"), (3, 1, 0, "", "c")
        )
        with pytest.raises(MissingKeysError):
            refresh_silver(layer, logs, NOON)
        assert list_data_files(layer.path) == [] and layer.cursor.load() is None

        refresh_silver(layer, logs, NOON, tolerate_keyless=True)
        assert self.names(layer) == [("P1", "a")]
        assert collect_sorted_rows(layer.keyless.read().select("seq")) == [(2,), (3,)]

    def test_processes_every_commit_regardless_of_file_mtime(
        self, spark, tmp_path, layer
    ):
        log = ChangeLog(spark, str(tmp_path / "log"))
        for seq, mtime in enumerate((50, 50, 10), start=1):
            files_before = set(list_data_files(log.path))
            bronze.ingest(
                batches(spark, make_record(seq, "INSERT", PRODUCTS, f"P{seq}")), log
            )
            for path in set(list_data_files(log.path)) - files_before:
                os.utime(path, (mtime, mtime))
            [pending_path] = log.due(layer.cursor.progress(), NOON)[PRODUCTS].paths
            assert (
                set(list_data_files(pending_path))
                == set(list_data_files(log.path)) - files_before
            )
            assert (
                refresh_silver(layer, log, NOON + seq * HOUR)["products"].records_read
                == 1
            )
        assert self.names(layer) == [("P1", None), ("P2", None), ("P3", None)]

    def test_unknown_log_layout_raises_without_advancing_cursor(
        self, spark, tmp_path, layer
    ):
        changes_df = changes(
            spark, PRODUCTS, {"seq": 1, "landed_at": NOON, "productid": "P"}
        )
        changes_df.write.parquet(str(tmp_path / "nested/deeper"))
        changes_df.drop("landed_at").write.parquet(str(tmp_path / "untimed"))
        paths = (str(tmp_path / name) for name in ("nested", "untimed"))
        invalid_logs = [EntityLogs(spark, {PRODUCTS: path}) for path in paths]
        for log in (*invalid_logs, ChangeLog(spark, str(tmp_path / "nested"))):
            with pytest.raises(UnknownLayoutError):
                refresh_silver(layer, log, NOON)
        assert layer.cursor.load() is None

    def test_corrupt_file_fails_run_or_is_skipped_until_restored(
        self, spark, tmp_path, layer
    ):
        log = ChangeLog(spark, str(tmp_path / "a log"))
        initial_records = [
            make_record(seq, "INSERT", PRODUCTS, f"P{seq}", Name="old")
            for seq in (1, 2)
        ]
        bronze.ingest(batches(spark, *initial_records), log)
        [corrupt_file] = list_data_files(log.path)
        bronze.ingest(
            batches(spark, make_record(3, "MODIFY", PRODUCTS, "P1", Name="new")), log
        )
        original_bytes = corrupt_file.read_bytes()
        # Simulate corruption by truncating the file.
        for length in (0, len(original_bytes) // 2):
            corrupt_file.write_bytes(original_bytes[:length])
            with pytest.raises(Exception, match=corrupt_file.name):
                refresh_silver(layer, log, NOON)
        assert layer.cursor.load() is None
        for files_read in (1, 0):
            report = refresh_silver(layer, log, NOON, skip_damaged=True)["products"]
            [skipped_path] = report.files_skipped
            assert (
                skipped_path.endswith(corrupt_file.name)
                and report.files_read == files_read
            )

        corrupt_file.write_bytes(original_bytes)
        for files_read in (1, 0):
            report = refresh_silver(layer, log, NOON, skip_damaged=True)["products"]
            assert (report.files_read, report.files_skipped) == (files_read, ())
        assert self.names(layer) == [("P1", "new"), ("P2", "old")]

    def test_corrupt_cursor_fails_run(self, tmp_path, layer, product_log):
        layer.cursor.save(Progress(NOON - HOUR))
        (tmp_path / "silver/cursor/00000/00000002.json").write_text("made-up damage")
        with pytest.raises(CorruptCursorError):
            refresh_silver(layer, product_log((1, 1, 0, "P1", "a")), NOON)

    def test_replay_backfills_beyond_lookback_and_preserves_newer_rows(
        self, layer, product_log
    ):
        logs = product_log(
            (1, 1, -30, "P1", "old"), (2, 1, -30, "P2", "b"), (3, 2, 0, "P1", "new")
        )
        refresh_silver(layer, logs, NOON, lookbacks=Lookbacks())
        assert self.names(layer) == [("P1", "new")]

        skipped_changes = read_landed_changes(layer.spark, logs, None, NOON - 24 * HOUR)
        for expected in ([("P2",)], []):
            altered_df = replay(layer, skipped_changes, NOON + HOUR)[PRODUCTS]
            assert collect_sorted_rows(altered_df.select("productid")) == expected
        assert (
            self.names(layer) == [("P1", "new"), ("P2", "b")]
            and layer.cursor.load() == NOON
        )

    def test_bootstrap_rerun_preserves_newer_rows(self, spark, layer):
        snapshot_df = changes(
            spark, CUSTOMERS, *({"customerid": c, "name": "first"} for c in "AB")
        )
        snapshot_df = snapshot_df.select(*CUSTOMERS.source_schema.names)
        layer.table(CUSTOMERS).ensure()
        for seq, name in ((5, "newest"), (4, "older")):
            batches_df = batches(
                spark, make_record(seq, "MODIFY", CUSTOMERS, "A", Name=name)
            )
            cursor = bootstrap(layer, CUSTOMERS, snapshot_df, batches_df, NOON)
        names_df = layer.read(CUSTOMERS).select("customerid", "name")
        assert (
            collect_sorted_rows(names_df) == [("A", "newest"), ("B", "first")]
            and cursor.load() == NOON
        )

    def test_repair_updates_only_enrichment_columns_and_is_idempotent(
        self, spark, layer, awkward_shop
    ):
        shop = Shop(spark, awkward_shop)
        layer.load(ORDERS, shop.stored(ORDERS))
        assert silver.repair_enrichment(layer, shop.latest(CUSTOMERS), NOON).count() > 0
        assert (
            silver.repair_enrichment(layer, shop.latest(CUSTOMERS), NOON + HOUR).count()
            == 0
        )
        enrichment_cols = ("customer_name", "customer_region", "processing_timestamp")
        before_df = shop.stored(ORDERS)
        after_df = layer.read(ORDERS)
        assert collect_sorted_rows(
            after_df.drop(*enrichment_cols)
        ) == collect_sorted_rows(before_df.drop(*enrichment_cols))


def test_redelivered_change_does_not_restore_deleted_row(spark, tmp_path):
    replica = Replica(spark, str(tmp_path), ORDERS)
    replica.load(changes(spark, ORDERS, {"orderid": "A"}, {"orderid": "B"}))
    initial_events = [
        (1, "MODIFY", "A"),
        (5, "REMOVE", "B"),
        (3, "INSERT", "C"),
        (4, "REMOVE", "absent"),
    ]
    stale_events = [(2, "MODIFY", "B"), (2, "INSERT", "absent"), (1, "MODIFY", "A")]

    def apply_events(events: list[tuple]) -> MergeCounts:
        return replica.apply(
            batches(
                spark,
                *(make_record(seq, event, ORDERS, key) for seq, event, key in events),
            )
        )

    assert apply_events(initial_events) == MergeCounts(inserted=1, updated=1, deleted=1)
    assert apply_events(stale_events) == MergeCounts(0, 0, 0)
    assert collect_sorted_rows(replica.deleted_keys()) == [("B", 5), ("absent", 4)]
    assert apply_events([(6, "INSERT", "B")]) == MergeCounts(
        inserted=1, updated=0, deleted=0
    )
    assert collect_sorted_rows(replica.read().select("orderid")) == [
        ("A",),
        ("B",),
        ("C",),
    ]


class TestGold:
    @pytest.fixture
    def orders(self, spark):
        schema = "orderid string, customerid string, orderdate string, customer_region string"
        rows = [
            ("A", "C", "2024-03-31 09:00:00", ""),
            ("B", "C", "2024-03-31 10:00:00", None),
            ("C", "C", "2024-03-31", "North"),
            ("D", "C", None, None),
        ]
        return make_df(spark, schema, *rows).withColumn("totalamount", F.lit(2.5))

    @pytest.fixture
    def products(self, spark):
        return changes(spark, PRODUCTS, {"productid": "P"})

    def test_refresh_counts_excluded_orders_and_is_idempotent(
        self, spark, tmp_path, orders, products
    ):
        layer = gold.Gold(spark, str(tmp_path))
        snapshots = []
        for _ in range(2):
            assert gold.refresh_gold(
                layer, orders, products, NOON
            ) == gold.ExcludedOrderCounts(2, 1)
            snapshots.append(
                {name: collect_sorted_rows(df) for name, df in layer.views().items()}
            )
        assert snapshots[0] == snapshots[1]
        assert snapshots[0]["daily_sales_by_region"] == [
            (date(2024, 3, 31), "", 1, 2.5, 2.5, 1, NOON)
        ]

    def test_order_date_change_moves_sales_even_to_pre_gregorian_date(
        self, spark, tmp_path, orders
    ):
        layer = gold.Gold(spark, str(tmp_path))
        before_df = orders.filter("orderid = 'A'")
        gold.refresh_daily_sales(layer, before_df, NOON, refresh_days=None)
        # This date is missing from Java's legacy hybrid calendar, so converting a literal shifts it.
        after_df = before_df.withColumn("orderdate", F.lit("1582-10-10 00:00:00"))
        gold.refresh_affected_dates(layer, before_df, after_df, after_df, NOON)
        assert collect_sorted_rows(layer.daily_sales.read().select("order_date")) == [
            (date(1582, 10, 10),)
        ]

    def test_aggregates_very_large_amounts(self, spark, tmp_path, orders, products):
        layer = gold.Gold(spark, str(tmp_path))
        large_order_df = orders.filter("orderid = 'A'").withColumn(
            "totalamount", F.lit(1e30)
        )
        gold.refresh_gold(layer, orders.union(large_order_df), products, NOON)
        assert collect_sorted_rows(layer.daily_sales.read())[0][2:5] == (2, 1e30, 5e29)
        assert {row.metric_value for row in layer.key_metrics.read().collect()} == {
            3,
            1e30,
        }

    def test_other_session_sees_last_successful_refresh(
        self, spark, tmp_path, orders, products
    ):
        layer = gold.Gold(spark, str(tmp_path), "shop_gold")
        reader = spark.newSession()

        def read_refresh_timestamps() -> list[list]:
            tables = (reader.table(f"shop_gold.{name}") for name in layer.tables())
            return [
                collect_sorted_rows(table.select("computed_at").distinct())
                for table in tables
            ]

        gold.refresh_gold(layer, orders, products.limit(0), NOON)
        assert read_refresh_timestamps() == [[(NOON,)], [], [(NOON,)]]
        assert (
            reader.table("shop_gold.product_performance").schema
            == gold.PRODUCT_PERFORMANCE_SCHEMA
        )
        gold.refresh_gold(layer, orders, products, NOON + HOUR)
        location = layer.published()["key_metrics"]
        assert collect_sorted_rows(
            reader.read.parquet(location.folder)
        ) == collect_sorted_rows(reader.table(location.name))
        with failing(gold, "refresh_key_metrics"):
            gold.refresh_gold(layer, orders, products, NOON + 2 * HOUR)
        assert read_refresh_timestamps() == [[(NOON + HOUR,)]] * 3

    def test_stops_at_the_first_failure(self, spark, tmp_path, orders, products):
        layer = gold.Gold(spark, str(tmp_path))
        with pytest.raises(gold.InvalidOrderDatesError):
            gold.refresh_gold(layer, orders, products, NOON, strict=True)
        assert layer.views() == {}

        failing_products_df = products.withColumn(
            "name", F.raise_error("productid").cast("string")
        )
        with pytest.raises(PySparkException):
            gold.refresh_gold(layer, orders, failing_products_df, NOON)
        assert list(layer.views()) == ["daily_sales_by_region"]


class TestSql:
    @pytest.fixture
    def views(self, spark):
        return {"numbers": make_df(spark, "n int", (1,), (0,), (3,), (2,))}

    def test_runs_parameterized_query_without_leaking_temp_views(
        self, spark, tmp_path, views
    ):
        tables_before = spark.catalog.listTables()
        statement = """WITH big AS (SELECT n FROM numbers WHERE n >= :least)
            SELECT n FROM big ORDER BY n DESC -- largest first
            ;"""
        rows = sql.run_query(spark, views, statement, {"least": 1}).collect()
        assert [row.n for row in rows] == [3, 2, 1]
        result = sql.run_statement(spark, views, statement, str(tmp_path), {"least": 3})
        assert collect_sorted_rows(spark.read.parquet(result.path)) == [(3,)]
        assert spark.catalog.listTables() == tables_before

    @pytest.mark.parametrize(
        "statement, first_row",
        [
            ("SELECT count(*) AS n FROM numbers; -- total", {"n": 4}),
            (
                "SELECT ';' AS a, '; -- b' AS `;`;; /* it's ; */",
                {"a": ";", ";": "; -- b"},
            ),
            (
                "SELECT *, 7 AS n_2 FROM numbers a JOIN numbers b ON a.n = b.n + 3",
                {"n": 3, "n_3": 0, "n_2": 7},
            ),
        ],
    )
    def test_handles_trailing_semicolons_and_duplicate_columns(
        self, spark, tmp_path, views, statement, first_row
    ):
        result = sql.run_statement(spark, views, statement, str(tmp_path))
        assert result.rows.first().asDict() == first_row

    @pytest.mark.parametrize(
        "statement, reason",
        [
            ("SELECT nothing FROM numbers", "UNRESOLVED_COLUMN"),
            ("DROP VIEW numbers", "PARSE_SYNTAX_ERROR"),
            ("SELECT 1 / sum(n) FROM numbers GROUP BY n", "DIVIDE_BY_ZERO"),
        ],
    )
    def test_failed_statement_reports_reason_and_writes_no_output(
        self, spark, tmp_path, views, statement, reason
    ):
        with pytest.raises(sql.StatementFailedError, match=reason):
            sql.run_statement(spark, views, statement, str(tmp_path))
        assert list_data_files(tmp_path) == []


class TestSourceTables:
    def test_clamps_stock_and_rounds_price_after_each_update(self, spark):
        products = changes(
            spark, PRODUCTS, {"productid": "P", "price": 10.1, "stocklevel": 5.0}
        )
        schema = (
            "update_id long, productid string, stock_change int, price_fraction string"
        )
        raw_updates_df = make_df(
            spark, schema, (2, "P", 3, "0.05"), (1, "P", -20, "0.05")
        )
        updates_df = raw_updates_df.select(
            *(F.col(f.name).cast(f.dataType) for f in PRODUCT_UPDATES)
        )

        assert (
            source.apply_stock_changes(products, updates_df).first()["stocklevel"] == 3
        )
        assert (
            source.apply_price_changes(products, updates_df).first()["price"] == 11.14
        )
        high_price_df = source.apply_price_changes(
            products.withColumn("price", F.lit(9.9e28)), updates_df
        )
        assert high_price_df.first()["price"] == pytest.approx(9.9e28 * 1.05**2)

    def test_project_rejects_unknown_column(self, spark):
        with pytest.raises(ValueError, match="colour"):
            source.project(changes(spark, PRODUCTS), ["productid", "colour"])


def test_every_record_is_either_passed_or_rejected(spark, tmp_path, awkward_shop):
    batches_df = Shop(spark, awkward_shop).batches()
    quarantine = deliveries.Quarantine(spark, str(tmp_path))
    for _ in range(2):
        quarantine.sort(batches_df)

    key_cols = ["batch_id", "record_index"]
    combined_df = (
        quarantine.passed()
        .select(*key_cols)
        .union(quarantine.rejected().select(*key_cols))
    )
    assert collect_sorted_rows(combined_df) == collect_sorted_rows(
        unpacked(batches_df).select(*key_cols).distinct()
    )
    bad_payloads_df = (
        quarantine.rejected()
        .filter("reason = 'bad_payload'")
        .select("batch_id", "content")
    )
    assert set(collect_sorted_rows(bad_payloads_df)) < set(
        collect_sorted_rows(batches_df.select("batch_id", "payload"))
    )
    bad_records_df = quarantine.rejected().filter("reason != 'bad_payload'")
    assert all(f'"seq":{row.seq}' in row.content for row in bad_records_df.collect())


def test_non_object_image_is_treated_as_missing(spark):
    first, second = (make_record(seq, "INSERT", ORDERS, "O") for seq in (1, 2))
    assert deliveries.find_cdc_gaps(batches(spark, first, second)).count() == 1
    first["dynamodb"]["NewImage"] = "text"
    assert deliveries.find_cdc_gaps(batches(spark, first, second)).count() == 0


def test_invalid_orders_are_stored_with_their_failed_checks(spark, tmp_path):
    valid_order = {
        "orderid": "sound",
        "customerid": "C",
        "orderdate": "2024-01-01 00:00:00",
        "status": "pending",
        "totalamount": 1.0,
        "itemcount": 1.0,
        "productids": ["P"],
    }
    invalid_order = valid_order | {
        "orderid": "faulty",
        "status": "Pending",
        "productids": ["P", "P", None],
    }
    failures_table = quality.get_failing_orders_table(spark, str(tmp_path))
    quality.check_orders(
        changes(spark, ORDERS, valid_order, invalid_order),
        changes(spark, CUSTOMERS, {"customerid": "C"}),
        changes(spark, PRODUCTS, {"productid": "P"}),
        failures_table,
    )
    failed_checks = [
        "bad_status",
        "bad_item_count",
        "repeated_product",
        "unknown_product",
    ]
    assert collect_sorted_rows(failures_table.read().select("orderid", "checks")) == [
        ("faulty", failed_checks)
    ]
