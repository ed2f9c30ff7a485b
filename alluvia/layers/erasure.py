"""Erase deleted customers from silver, including their details denormalized into orders.

Files are immutable and old table versions are retained, so an erasure writes a new silver layer
whose files have never contained the details. Point the jobs at the new layer and delete the old
directory.
"""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from alluvia.functions.images import IMAGE_TYPE, entity_name, text_value
from alluvia.functions.text import is_non_empty
from alluvia.layers.silver import Silver, with_storage_columns, read_live_customers
from alluvia.model import CUSTOMERS, DELETE_EVENT, ORDERS, WRITE_EVENTS
from alluvia.operators.joins import skew_join
from alluvia.operators.versions import latest_per_key, union_by_name
from alluvia.sources import files
from alluvia.sources.envelopes import parse_change_records, read_batches

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class ErasureReport:
    customers_removed: int
    orders_cleared: int


def find_deleted_customers(
    known_ids: DataFrame, batches: DataFrame, live_customers: DataFrame
) -> DataFrame:
    """Return each deleted ``customerid``, with the ``seq`` of its delete event if there was one.

    A customer's latest change record takes precedence. An id in ``known_ids`` with no record counts
    as deleted if it is missing from ``live_customers``. A known id that has a ``seq`` was marked
    deleted by an earlier erasure, based on the record with that ``seq``.
    """
    event = F.col("event_name")
    records = (
        parse_change_records(batches, keys=IMAGE_TYPE)
        .filter(event.isin(*WRITE_EVENTS, DELETE_EVENT))
        .filter(entity_name("table_name") == CUSTOMERS.name)
        .withColumn("customerid", text_value(F.col("keys")[CUSTOMERS.key_attribute]))
        .select("customerid", "seq", (event == DELETE_EVENT).alias("deleted"))
    )
    known_ids = known_ids.select("customerid", "seq").distinct()
    missing_ids = known_ids.filter("seq IS NULL").join(
        live_customers, "customerid", "left_anti"
    )
    inferred_deletes = union_by_name(
        [missing_ids, known_ids.filter("seq IS NOT NULL")]
    ).withColumn("deleted", F.lit(True))
    statuses = union_by_name([records, inferred_deletes]).filter(
        is_non_empty("customerid")
    )
    return latest_per_key(statuses, "customerid").filter("deleted").drop("deleted")


def erase_deleted_customers(
    target: Silver,
    customers: DataFrame,
    orders: DataFrame,
    batches: DataFrame,
    live_customers: DataFrame,
    previously_erased: DataFrame | None = None,
) -> ErasureReport:
    """Write ``customers`` and ``orders`` to the new silver layer ``target``, minus deleted customers.

    Their orders are retained with an empty name and region. The layer records the erased ids, and
    no merge restores their details until a later erasure finds that they were recreated. Each of
    the three writes is atomic, so a rerun performs only the missing ones.
    """
    if not target.erased.exists():
        if target.table(CUSTOMERS).exists() or target.table(ORDERS).exists():
            raise FileExistsError(
                f"{target.path} has older versions, which would keep the details"
            )
        id_dfs = [df.select("customerid") for df in (customers, orders)]
        prior_erasures = (
            target.erased.read(missing_ok=True)
            if previously_erased is None
            else previously_erased
        )
        target.erased.replace(
            find_deleted_customers(
                union_by_name([*id_dfs, prior_erasures]), batches, live_customers
            )
        )
    erased = target.erased.read().select("customerid", F.lit("").alias("blank"))

    flagged_orders = skew_join(orders, erased, "customerid", "left")
    redacted_columns = {
        name: F.coalesce("blank", name) for name in ("customer_name", "customer_region")
    }
    outputs = {
        CUSTOMERS: target.without_erased(customers),
        ORDERS: flagged_orders.withColumns(redacted_columns),
    }
    for entity, df in outputs.items():
        if not target.table(entity).exists():
            target.table(entity).replace(with_storage_columns(entity, df))

    removed_count = customers.join(erased, "customerid", "left_semi").count()
    report = ErasureReport(
        removed_count, flagged_orders.filter("blank IS NOT NULL").count()
    )
    log.info("erased into %s: %s", target.path, report)
    return report


def run_erasure(
    source: Silver, target_path: str, batches_path: str, customers_path: str
) -> ErasureReport:
    """Run :func:`erase_deleted_customers`, then copy the other silver tables and the cursor."""
    spark = source.spark
    if files.qualify_path(spark, target_path) == files.qualify_path(spark, source.path):
        raise FileExistsError(
            f"{target_path} has older versions, which would keep the details"
        )
    target = Silver(spark, target_path, source.entities)
    report = erase_deleted_customers(
        target,
        source.table(CUSTOMERS).read(),
        source.table(ORDERS).read(),
        read_batches(spark, batches_path),
        read_live_customers(spark, customers_path),
        source.erased.read(missing_ok=True),
    )
    tables = (
        [layer.keyless, *map(layer.table, layer.entities)] for layer in (source, target)
    )
    for source_table, target_table in zip(*tables):
        if source_table.exists() and not target_table.exists():
            target_table.replace(source_table.read())
    if source.cursor.load() and not target.cursor.load():
        target.cursor.save(source.cursor.progress())
    return report
