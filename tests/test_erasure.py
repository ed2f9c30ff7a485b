"""Tests for permanent erasure of customer data. All customer data is synthetic."""

import pyarrow.parquet as pq
import pytest

from alluvia.layers.erasure import ErasureReport, run_erasure
from alluvia.layers.silver import Silver, upsert_changes, repair_enrichment
from alluvia.model import CUSTOMERS, ORDERS, PRODUCTS
from alluvia.sources.cursor import Progress
from alluvia.sources.table import Table
from tests.awkward import write_rows
from tests.build import NOON, changes, list_data_files, make_batch, failing, make_record
from tests.compare import collect_sorted_rows

NAMES = {"removed": "Secret A", "absent": "Secret B", "back": "Kim", "live": "Lee"}


def test_erasure_removes_pii_from_all_files_and_survives_replay(spark, tmp_path):
    customer_rows = (
        {"seq": 1, "customerid": key, "name": name} for key, name in NAMES.items()
    )
    customers = changes(spark, CUSTOMERS, *customer_rows)
    orders = changes(
        spark, ORDERS, *({"orderid": key, "customerid": key} for key in NAMES)
    )
    source = Silver(spark, str(tmp_path / "old"))
    target = Silver(spark, str(tmp_path / "new"))
    upsert_changes(source, CUSTOMERS, customers, NOON)
    upsert_changes(source, ORDERS, orders, NOON)
    upsert_changes(source, PRODUCTS, changes(spark, PRODUCTS, {"productid": "P"}), NOON)
    source.cursor.save(Progress(NOON, {"orders": 3}))

    events = [(5, "REMOVE", "removed"), (7, "INSERT", "back"), (6, "REMOVE", "back")]
    batch = make_batch(
        1, *(make_record(seq, event, CUSTOMERS, key) for seq, event, key in events)
    )
    write_rows(tmp_path / "batches.parquet", "change_batches", [batch])
    live_customers = [{"customerid": "removed"}, {"customerid": "live"}]
    write_rows(tmp_path / "live.parquet", "source_customers", live_customers)
    input_paths = str(tmp_path / "batches.parquet"), str(tmp_path / "live.parquet")

    with pytest.raises(FileExistsError):
        run_erasure(source, source.path, *input_paths)
    with failing(Table, "_save", call=3):
        run_erasure(source, target.path, *input_paths)
    assert run_erasure(source, target.path, *input_paths) == ErasureReport(2, 2)
    assert (
        target.cursor.progress() == source.cursor.progress()
        and target.read(PRODUCTS).count() == 1
    )

    upsert_changes(target, CUSTOMERS, customers, NOON)
    upsert_changes(target, ORDERS, orders, NOON, customers)
    repair_enrichment(target, customers, NOON)
    assert collect_sorted_rows(target.read(CUSTOMERS).select("name")) == [
        ("Kim",),
        ("Lee",),
    ]
    names_by_order = dict(
        target.read(ORDERS).select("orderid", "customer_name").collect()
    )
    assert names_by_order == NAMES | {"removed": "", "absent": ""}
    file_contents = [
        pq.read_table(path).to_pylist() for path in list_data_files(target.path)
    ]
    assert "Kim" in str(file_contents) and "Secret" not in str(file_contents)
