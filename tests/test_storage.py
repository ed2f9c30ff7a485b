"""Tests for tables, cursors, secondary indexes and bronze file readers."""

import os
import random
from datetime import date, datetime, timedelta, timezone
from pathlib import Path
from types import SimpleNamespace

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from alluvia.model import DOUBLE, FLAG, LONG, ORDERS, TEXT, TEXT_LIST, schema
from alluvia.sources import bronze_files, files, numbered, scratch
from alluvia.sources.cursor import Cursor, CorruptCursorError, Lookbacks, Progress
from alluvia.sources.index import SecondaryIndex
from alluvia.sources.table import Table
from alluvia.sources.tolerant import UnreadableFilesError, read_tolerantly
from tests.build import (
    NOON,
    changes,
    list_data_files,
    files_opened,
    get_executed_plan,
    make_df,
)
from tests.compare import collect_sorted_rows

KEY_VALUE_SCHEMA = schema(k=LONG, v=TEXT)


@pytest.fixture
def table(spark, tmp_path) -> Table:
    return Table(spark, str(tmp_path / "table"), KEY_VALUE_SCHEMA, key=["k"])


@pytest.fixture
def pairs(spark):
    return lambda *rows: make_df(spark, KEY_VALUE_SCHEMA, *rows).coalesce(1)


class TestTable:
    def test_ensure_creates_table_with_schema_and_is_idempotent(self, table, pairs):
        with pytest.raises(FileNotFoundError):
            table.read()
        table.ensure()
        assert (
            table.read().schema == KEY_VALUE_SCHEMA
            and collect_sorted_rows(table.read()) == []
        )
        table.upsert(pairs((1, "a")))
        table.ensure()
        assert collect_sorted_rows(table.read()) == [(1, "a")]

    def test_upsert_writes_only_input_rows_and_preserves_reader_snapshot(
        self, table, pairs
    ):
        table.replace(pairs((1, "a"), (2, "b")))
        snapshot_df = table.read()
        initial_files = list_data_files(table.path)
        assert collect_sorted_rows(table.upsert(pairs((2, None), (3, "c")))) == [
            (2, None),
            (3, "c"),
        ]

        assert collect_sorted_rows(table.read()) == [(1, "a"), (2, None), (3, "c")]
        assert collect_sorted_rows(table.lookup(pairs((2, ""), (2, ""), (9, "")))) == [
            (2, None)
        ]
        assert collect_sorted_rows(snapshot_df) == [(1, "a"), (2, "b")]
        [new_file] = set(list_data_files(table.path)) - set(initial_files)
        assert pq.read_metadata(new_file).num_rows == 2

    def test_filter_is_pushed_down_to_base_and_delta_without_returning_stale_rows(
        self, table, pairs
    ):
        table.upsert(pairs((1, "in"), (2, "in"), (3, "out"), (4, "in")))
        table.upsert(pairs((1, "out"), (3, "in"), (5, "in")))
        table.upsert(pairs((2, "out"), (5, "out"), (6, "in")))
        filtered_df = table.read().filter("v = 'in'")
        assert collect_sorted_rows(filtered_df) == [(3, "in"), (4, "in"), (6, "in")]
        assert get_executed_plan(filtered_df).count("EqualTo(v,in)") == 2
        assert collect_sorted_rows(
            table.spark.sql(table.as_sql())
        ) == collect_sorted_rows(table.read())

    def test_failed_write_is_not_visible_to_readers(self, table, pairs):
        table.replace(pairs((1, "a")))
        with pytest.raises(PySparkException, match="null key"):
            table.upsert(pairs((2, "b"), (None, "c")))
        with pytest.raises(PySparkException, match="DIVIDE_BY_ZERO"):
            table.replace(pairs((0, "d")).withColumn("k", F.expr("1 DIV k")))
        assert collect_sorted_rows(table.read()) == [(1, "a")]
        table.upsert(pairs((4, "e")))
        assert collect_sorted_rows(table.read()) == [(1, "a"), (4, "e")]

    def test_replayed_batch_reads_same_snapshot_and_skips_write(self, table, pairs):
        table.during("first").upsert(pairs((1, "a")))
        table.during("second").upsert(pairs((1, "b")))
        table.compact()
        assert table.superseded_folders() == []
        replay = table.during("second")
        assert collect_sorted_rows(replay.read()) == [(1, "a")]
        assert collect_sorted_rows(replay.upsert(pairs((1, "again")))) == [(1, "b")]
        assert collect_sorted_rows(table.read()) == [(1, "b")]

    def test_read_uses_single_join_after_many_upserts(
        self, spark, setting, table, pairs
    ):
        table.replace(
            spark.range(50_000).select(F.col("id").alias("k"), F.lit("").alias("v"))
        )
        base_files = set(table.read().inputFiles())
        expected = {}
        rng = random.Random(1)
        for i in range(20):
            expected |= (batch := {rng.randrange(6): str(i)})
            table.upsert(pairs(*batch.items()))

        setting("spark.sql.autoBroadcastJoinThreshold", -1)
        plan = get_executed_plan(table.read().filter("v != ''"))
        assert plan.count("Join") == plan.count("Exchange") == 1
        assert "Exchange" not in plan.partition("Bucketed: true")[0]
        active_files = set(table.read().inputFiles())
        assert (
            base_files < active_files
            and len({Path(path).parent for path in active_files}) == 2
        )
        assert collect_sorted_rows(table.read().filter("v != ''")) == sorted(
            expected.items()
        )
        assert table.read().count() == 50_000
        superseded_folders = table.superseded_folders()
        assert superseded_folders and not any(
            folder in path for folder in superseded_folders for path in active_files
        )

    def test_delta_larger_than_base_is_compacted_into_base(self, spark, table, pairs):
        table.upsert(pairs((1, "a"), (-1, "a")))
        table.upsert(
            spark.range(5000).select(F.col("id").alias("k"), F.lit("b").alias("v"))
        )
        assert collect_sorted_rows(table.upsert(pairs((2, "c")))) == [(2, "c")]
        assert len(table.folders()) == 1
        assert collect_sorted_rows(table.read().filter("k < 3")) == [
            (-1, "a"),
            (0, "b"),
            (1, "b"),
            (2, "c"),
        ]

    def test_read_does_not_list_old_versions(self, spark, tmp_path, monkeypatch, pairs):
        monkeypatch.setattr(numbered, "BLOCK", 2)
        table = Table(spark, str(tmp_path), KEY_VALUE_SCHEMA)
        listed_paths = set()
        original_list_names = files.list_names
        for i in range(6):
            table.replace(pairs((i, "a")))
        monkeypatch.setattr(
            files,
            "list_names",
            lambda session, path: listed_paths.add(path)
            or original_list_names(session, path),
        )
        assert collect_sorted_rows(table.read()) == [(5, "a")]
        assert listed_paths == {str(tmp_path), str(tmp_path / "00003")}

    def test_append_preserves_duplicates(self, spark, tmp_path, pairs):
        log = Table(spark, str(tmp_path), KEY_VALUE_SCHEMA)
        for _ in range(2):
            log.append(pairs((1, "a")))
        log.compact()
        assert collect_sorted_rows(log.read()) == [(1, "a"), (1, "a")]


class TestCursor:
    def test_load_returns_last_saved_timestamp(self, spark, tmp_path):
        cursor = Cursor(spark, str(tmp_path / "cursor"))
        assert cursor.load() is None
        assert cursor.resume(NOON, Lookbacks()).time == NOON - timedelta(hours=24)
        cursor.save(Progress(NOON))
        cursor.save(Progress(NOON + timedelta(microseconds=1)))
        assert Cursor(spark, cursor.path).load() == NOON + timedelta(microseconds=1)

    # These corrupt markers are synthetic.
    @pytest.mark.parametrize(
        "marker",
        [
            "",
            "[]",
            '{"last_processed": "2024-',
            '{"last_processed": "2024-01-01"}',
            '{"a": 1}',
        ],
    )
    def test_corrupt_cursor_raises_on_load_and_uses_lookback_on_resume(
        self, spark, tmp_path, marker
    ):
        files.create_text(spark, numbered.entry_path(str(tmp_path), 1, ".json"), marker)
        cursor = Cursor(spark, str(tmp_path))
        with pytest.raises(CorruptCursorError):
            cursor.load()
        assert cursor.resume(NOON, Lookbacks()).time == NOON - timedelta(hours=1)


def test_index_lookup_prunes_files(spark, tmp_path):
    rows = [
        {"orderid": f"O{i}", "customerid": f"C/{i % 50}", "orderdate": f"{i:03d}"}
        for i in range(200)
    ]
    missing_key_rows = [
        {"orderid": "X", "customerid": ""},
        {"orderid": "Y", "customerid": "C/7"},
    ]
    index = SecondaryIndex(spark, str(tmp_path), ORDERS, "customerid", "orderdate")
    index.build(changes(spark, ORDERS, *rows, *missing_key_rows))

    assert index.read().count() == 200
    matched_df = index.lookup("C/7", first="057", last="107")
    assert [row["orderid"] for row in matched_df.collect()] == ["O57", "O107"]
    assert files_opened(matched_df) <= len(list_data_files(tmp_path)) / 8


def test_date_partition_filter_prunes_partitions(spark, tmp_path):
    days = [
        date(2023, 12, 30),
        date(2023, 12, 31),
        date(2024, 1, 2),
        date(2024, 12, 31),
    ]
    rows = [
        {"seq": n, "landed_at": datetime(*day.timetuple()[:3])}
        for n, day in enumerate(days)
    ]
    bronze_files.write_date_partitioned(changes(spark, ORDERS, *rows), str(tmp_path))
    partitioned_df = bronze_files.register_partitioned_table(
        spark, "some_days", ORDERS.log_schema, str(tmp_path)
    )

    filtered_df = partitioned_df.filter(
        bronze_files.date_partition_filter(date(2023, 12, 31), date(2024, 1, 3))
    )
    assert collect_sorted_rows(filtered_df.select("seq", "month", "day")) == [
        (1, "12", "31"),
        (2, "01", "02"),
    ]
    assert files_opened(filtered_df) == 2
    assert partitioned_df.filter(
        bronze_files.date_partition_filter(date(2024, 1, 1), date(2024, 1, 1))
    ).isEmpty()


def test_files_are_selected_by_modification_time(spark, tmp_path):
    def write_file(
        name: str, offset_seconds: int, content: bytes | None = None
    ) -> None:
        if content is None:
            pq.write_table(pa.table({"k": [offset_seconds]}), tmp_path / name)
        else:
            (tmp_path / name).write_bytes(content)
        mtime = NOON.replace(tzinfo=timezone.utc).timestamp() + offset_seconds
        os.utime(tmp_path / name, (mtime, mtime))

    for offset_seconds in (0, 1, 60, 61):
        write_file(f"{offset_seconds}.parquet", offset_seconds)
    # Synthetic invalid files that would fail the read if they were opened.
    write_file("old.parquet", -5, b"junk")
    write_file("note.json", 30, b"{}")

    def read_modified_between(after: int, until: int):
        bounds = (
            NOON + timedelta(seconds=offset_seconds)
            for offset_seconds in (after, until)
        )
        return bronze_files.read_modified_files(
            spark, KEY_VALUE_SCHEMA, str(tmp_path), *bounds
        )

    assert collect_sorted_rows(read_modified_between(0, 60)) == [
        (n, None, NOON + timedelta(seconds=n)) for n in (1, 60)
    ]
    assert (
        read_modified_between(100, 200).columns == ["k", "v", "modified_at"]
        and read_modified_between(100, 200).isEmpty()
    )


def test_corrupt_files_are_reported_and_skipped(spark, tmp_path, caplog):
    read_schema = schema(k=LONG, extra=FLAG)
    pq.write_table(pa.table({"k": [1, 1]}), tmp_path / "old shape.parquet")
    pq.write_table(pa.table({"k": [2], "extra": [True]}), tmp_path / "new.parquet")
    pq.write_table(
        pa.table({"k": pa.array([], pa.int64())}), tmp_path / "no-rows.parquet"
    )
    result = read_tolerantly(spark, read_schema, str(tmp_path), strict=True)
    assert result.skipped == []

    # The corruption is synthetic. The last file is valid up to its second row group.
    partly_corrupt_path = tmp_path / "holed.parquet"
    pq.write_table(
        pa.table({"k": range(20_000)}), partly_corrupt_path, row_group_size=10_000
    )
    content = partly_corrupt_path.read_bytes()
    page_offset = (
        pq.read_metadata(partly_corrupt_path).row_group(1).column(0).data_page_offset
    )
    corrupt_files = {
        "cut.parquet": content[: len(content) // 2],
        "empty.parquet": b"",
        "text.parquet": b"not a table",
        "holed.parquet": content[:page_offset]
        + b"\xff" * 64
        + content[page_offset + 64 :],
    }
    for name, corrupt_content in corrupt_files.items():
        (tmp_path / name).write_bytes(corrupt_content)

    result = read_tolerantly(spark, read_schema, str(tmp_path))
    assert collect_sorted_rows(result.rows.drop("_file")) == [
        (1, None),
        (1, None),
        (2, True),
    ]
    assert [Path(path).name for path in result.skipped] == sorted(corrupt_files)
    assert all(name in caplog.text for name in corrupt_files)
    with pytest.raises(UnreadableFilesError, match="empty.parquet"):
        read_tolerantly(spark, read_schema, str(tmp_path), strict=True)


def test_valid_files_are_read_despite_column_type_mismatches(spark, tmp_path):
    rows_by_file = [
        [{"k": 1, "amount": None, "ids": None}],
        [{"k": 2, "Amount": 12, "ids": []}],
        [
            {"k": 3, "amount": "1.5", "ids": ["a"]},
            {"k": 4, "amount": "12,50", "ids": [None]},
        ],
    ]
    for i, rows in enumerate(rows_by_file):
        pq.write_table(pa.Table.from_pylist(rows), tmp_path / f"{i}.parquet")
    padded_schema = pa.schema({"k": pa.int64()}, {"note": os.urandom(9_000_000).hex()})
    pq.write_table(padded_schema.empty_table(), tmp_path / "large-but-rowless.parquet")

    read_schema = schema(k=LONG, amount=DOUBLE, ids=TEXT_LIST)
    result = read_tolerantly(spark, read_schema, str(tmp_path), strict=True)
    expected = [(1, None, None), (2, 12.0, []), (3, 1.5, ["a"]), (4, None, [None])]
    assert collect_sorted_rows(result.rows.drop("_file")) == expected


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_scratch_root_requires_checkpoint_dir_on_cluster(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_scratch_root(SimpleNamespace(sparkContext=context, conf={}))
