"""Audits of silver job runs and the change traffic they process.

``bronze_records`` has one row per bronze record: ``entity``, ``entity_key``, ``seq``, ``file_id``
and ``landed_at``. ``runs`` has ``run_id``, ``started_at``, ``succeeded`` and the checkpoint
``marker`` that the run read.
"""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from alluvia.functions.documents import parse_json_object
from alluvia.functions.times import (
    ceil_time,
    timestamp_literal,
    parse_iso,
    seconds_between,
)
from alluvia.model import TEXT, Entity, schema
from alluvia.operators.ordered import SlicedWindow, previous_value, running_max
from alluvia.operators.ranges import (
    count_in_ranges,
    with_earliest_range_end,
    filter_outside_ranges,
)
from alluvia.operators.sketches import frequent_values
from alluvia.operators.versions import union_by_name
from alluvia.sources.cursor import Lookbacks

RUN_INTERVAL = timedelta(minutes=30)


def resolve_markers(runs: DataFrame, lookbacks: Lookbacks = Lookbacks()) -> DataFrame:
    """Replace each run's marker with its ``marker_state`` and ``scan_from`` timestamp."""
    marker = F.col("marker")
    started_at = F.col("started_at")
    saved_cursor = F.col("saved")
    state = (
        F.when(saved_cursor.isNotNull(), "ok")
        .when(marker.isNull(), "missing")
        .otherwise("damaged")
    )
    lookback = F.when(marker.isNull(), lookbacks.missing).otherwise(lookbacks.damaged)
    return (
        runs.withColumn(
            "fields", parse_json_object(marker, schema(last_processed=TEXT))
        )
        .withColumn("saved", parse_iso("fields.last_processed"))
        .withColumns(
            {
                "marker_state": state,
                "scan_from": F.coalesce(saved_cursor, started_at - lookback),
            }
        )
        .drop("marker", "fields", "saved")
    )


def summarize_run_progress(runs: DataFrame, bronze_records: DataFrame) -> DataFrame:
    """Return each run's scan start, the record count in its scan range, and the cursor it saved."""
    scan_ranges = resolve_markers(runs)
    run_counts = count_in_ranges(
        scan_ranges,
        "scan_from",
        "started_at",
        bronze_records,
        "landed_at",
        "records_due",
    )
    saved_cursor = F.when(F.col("succeeded"), F.col("started_at")).alias("saved_cursor")
    return run_counts.select(
        "run_id", "marker_state", "scan_from", "records_due", saved_cursor
    )


def count_skipped_by_lookback(runs: DataFrame, bronze_records: DataFrame) -> DataFrame:
    """Count the ``records_skipped`` between the previous successful run and each run's scan start.

    A valid marker skips nothing, so this measures the data loss from missing or corrupt markers.
    """
    last_success = running_max(
        F.when(F.col("succeeded"), F.col("started_at")), before=True
    )
    gaps = (
        SlicedWindow(runs, [], ["started_at", "run_id"])
        .scan(resolve_markers(runs), last_success=last_success)
        .withColumn(
            "last_success", F.coalesce("last_success", timestamp_literal(datetime.min))
        )
    )
    return count_in_ranges(
        gaps,
        "last_success",
        "scan_from",
        bronze_records,
        "landed_at",
        "records_skipped",
    ).drop("last_success")


def compute_data_freshness(runs: DataFrame, bronze_records: DataFrame) -> DataFrame:
    """Compute latency from landing to first successful processing, per entity and landing date.

    Rows in a file share a landing time, so they are pre-aggregated before being matched to runs.
    Unprocessed rows are counted in ``records_missed`` and excluded from the latency metrics.
    """
    arrivals = bronze_records.groupBy("entity", "landed_at").agg(
        F.count("*").alias("records")
    )
    scan_ranges = resolve_markers(runs.filter("succeeded"))
    with_run_time = with_earliest_range_end(
        arrivals, "landed_at", scan_ranges, "scan_from", "started_at", "taken_at"
    )
    record_count = F.col("records")
    latency = seconds_between(F.col("landed_at"), F.col("taken_at"))
    processed_count = F.sum(F.when(latency.isNotNull(), record_count))
    return with_run_time.groupBy(
        "entity", F.col("landed_at").cast("date").alias("landed_date")
    ).agg(
        F.sum(record_count).alias("records_landed"),
        F.sum(F.when(latency.isNull(), record_count).otherwise(0)).alias(
            "records_missed"
        ),
        (F.sum(latency * record_count).cast("double") / processed_count / 60).alias(
            "mean_wait_minutes"
        ),
        (F.max(latency).cast("double") / 60).alias("max_wait_minutes"),
    )


def find_missed_rows(runs: DataFrame, bronze_records: DataFrame) -> DataFrame:
    """Return the distinct rows that need replaying because no successful run covered them."""
    scan_ranges = resolve_markers(runs.filter("succeeded"))
    return filter_outside_ranges(
        bronze_records, "landed_at", scan_ranges, "scan_from", "started_at"
    ).distinct()


def compute_counts_per_run(
    bronze_records: DataFrame, run_interval: timedelta = RUN_INTERVAL
) -> DataFrame:
    """Count files, rows and distinct keys per entity and run, given one run per ``run_interval``."""
    run_at = ceil_time(F.col("landed_at"), run_interval).alias("run_at")
    return bronze_records.groupBy(run_at, "entity").agg(
        F.count_distinct("file_id").alias("files_read"),
        F.count("*").alias("records_read"),
        F.count_distinct("entity_key").alias("records_merged"),
    )


def find_stale_overwrites(
    bronze_records: DataFrame, run_interval: timedelta = RUN_INTERVAL
) -> DataFrame:
    """Find keys left on a stale version, given one run per ``run_interval``.

    An unconditional upsert lets a late-arriving older change overwrite a newer one. Only keys that
    no later change has corrected are returned.
    """
    last_merged = F.max(
        F.struct(ceil_time(F.col("landed_at"), run_interval).alias("run_at"), "seq")
    )
    return (
        bronze_records.groupBy("entity", "entity_key")
        .agg(
            last_merged["run_at"].alias("overwritten_at"),
            last_merged["seq"].alias("kept_seq"),
            F.max("seq").alias("newest_seq"),
        )
        .filter("kept_seq < newest_seq")
    )


def count_redundant_changes(log: DataFrame, entity: Entity) -> DataFrame:
    """Count an entity's total changes and no-op updates per landing date.

    ``identical`` counts changes that modify no attribute, and ``same_in_silver`` those that modify
    no silver column. Both incur a merge that filtering at the source would avoid. Consecutive
    versions of a key are compared by hash.
    """

    def hash_columns(columns: list[str]) -> Column:
        return F.unhex(F.sha2(F.to_json(F.struct(*columns)), 256))

    source_cols = entity.source_schema.names
    silver_cols = [name for name in source_cols if name in entity.silver_schema.names]
    versions = log.select(
        entity.key,
        "seq",
        F.col("landed_at").cast("date").alias("landed_date"),
        hash_columns(source_cols).alias("whole"),
        hash_columns(silver_cols).alias("kept"),
    )
    return (
        SlicedWindow(log, entity.key, "seq")
        .scan(
            versions,
            distinct=True,
            whole_before=previous_value("whole"),
            kept_before=previous_value("kept"),
        )
        .groupBy(F.lit(entity.name).alias("entity"), "landed_date")
        .agg(
            F.count("*").alias("changes"),
            F.count_if(F.col("whole") == F.col("whole_before")).alias("identical"),
            F.count_if(F.col("kept") == F.col("kept_before")).alias("same_in_silver"),
        )
    )


def find_hot_keys(
    order_log: DataFrame, product_log: DataFrame, min_share: float = 0.01
) -> DataFrame:
    """Find customers and products that account for at least ``min_share`` of the change traffic."""
    keys_by_kind = {
        "order_customer": order_log.select("customerid"),
        "order_product": order_log.select(F.explode("productids")),
        "product_change": product_log.select("productid"),
    }
    keys = union_by_name(
        df.toDF("key_value").withColumn("key_kind", F.lit(kind))
        for kind, df in keys_by_kind.items()
    )
    return frequent_values(keys, "key_kind", "key_value", min_share)
