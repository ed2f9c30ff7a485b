"""Bronze log maintenance: compact small files and archive superseded versions.

A run rewrites only the day partitions that have new commits or rows to archive. Their live and
archived rows are written together, validated by row count, and published atomically with a single
marker, so an interrupted run has no effect. The bronze job can keep appending concurrently.
"""

from collections.abc import Iterable
from dataclasses import dataclass, replace
from datetime import date
from itertools import groupby
from operator import attrgetter
from uuid import uuid4

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from alluvia.functions.text import is_distinct_from, is_non_empty
from alluvia.model import TEXT, schema
from alluvia.operators import sizing
from alluvia.operators.joins import skew_join
from alluvia.operators.versions import earliest_per_key, union_by_name
from alluvia.sources import files
from alluvia.sources.bronze_log import EntityLogs
from alluvia.sources.change_log import (
    CHANGE_SCHEMA,
    TABLE_PARTITION_SCHEMA,
    COMPACTED,
    ChangeLog,
    DayPartition,
    attribute_column,
    union_entity_logs,
    day_partition_column,
    add_missing_columns,
    table_partition_columns,
)
from alluvia.sources.scratch import checkpoint_to_parquet

TARGET_FILE_BYTES = 256 * 1024 * 1024
# Each file is sorted by a single task. Without this cap, highly compressible rows would not fit in
# that task's memory.
MAX_SORT_BYTES = 1024 * 1024 * 1024
RETENTION_DAYS = 90

_DAY_KEY_COLUMNS = ["source", "landed_date"]
_ROW_KEY_COLUMNS = ["seq", "batch_id", "record_index"]
_PARTITION_COLUMNS = schema(schema(tier=TEXT), TABLE_PARTITION_SCHEMA).names


class RowCountMismatchError(RuntimeError):
    """The rewritten data failed row count validation and was not published."""


@dataclass(frozen=True)
class MaintenanceReport:
    days: DataFrame
    """One row per rewritten ``source`` and ``landed_date``, with file and row counts before and
    after, ``rows_archived``, and the ``seq`` range."""
    superseded: list[str]
    """Directories the log no longer references, which a retention policy can expire."""


def compact_log(
    log: ChangeLog,
    *,
    closed_before: date = date.max,
    archive_before: date | None = None,
    target_file_bytes: int = TARGET_FILE_BYTES,
) -> MaintenanceReport:
    """Compact and deduplicate the day partitions before ``closed_before``.

    Output files are roughly the target size, or smaller if a file's rows would need more than
    ``MAX_SORT_BYTES`` of memory. No tier gets more files than the day had before. If
    ``archive_before`` is set, rows that landed before that date are archived when their key has a
    row with a higher ``seq``, so current state can always be rebuilt from the live log.
    """
    commit = log.last_commit()
    live_partitions = log.live_folders(until=commit)
    pending_days = {
        (partition.table, partition.day)
        for partition in live_partitions
        if not partition.is_tidied
    }
    latest_versions = None
    if archive_before:
        latest_versions = _get_latest_versions(
            _read_partitions(log, live_partitions), archive_before
        )
        pending_days |= set(
            map(
                tuple,
                latest_versions.select(F.inline("losing_days")).distinct().collect(),
            )
        )

    pending_days = {
        (table, day) for table, day in pending_days if day < closed_before.isoformat()
    }
    old_partitions = [
        partition
        for partition in live_partitions
        if (partition.table, partition.day) in pending_days
    ]
    superseded = [f"{log.path}/{partition.path}" for partition in old_partitions]
    total_bytes = sum(files.size_in_bytes(log.spark, path) for path in superseded)
    rows = _read_partitions(log, old_partitions)
    day_stats, new_partitions = _rewrite_partitions(
        log, rows, latest_versions, archive_before, total_bytes / target_file_bytes
    )

    # A rewritten day is pending for silver only if one of its commits was already pending.
    last_commits = {
        (p.table, p.day): p.commit
        for p in sorted(old_partitions, key=attrgetter("commit"))
    }
    rewritten = [
        replace(p, commit=last_commits[p.table, p.day]) for p in new_partitions["live"]
    ]
    unchanged = [p for p in live_partitions if (p.table, p.day) not in pending_days]
    log.publish_tidied(commit, unchanged + rewritten, new_partitions["archive"])
    return MaintenanceReport(day_stats, superseded)


def migrate_logs(
    logs: EntityLogs,
    log: ChangeLog,
    *,
    archive_before: date | None = None,
    target_file_bytes: int = TARGET_FILE_BYTES,
) -> MaintenanceReport:
    """Initialize ``log`` from per-entity logs, in the layout that :func:`compact_log` produces.

    The bronze, silver and maintenance jobs can then use it like any other change log.
    """
    log.ensure()
    if log.last_commit():
        raise FileExistsError(f"{log.path} has already begun")
    rows = add_missing_columns(
        union_entity_logs({entity: logs.read(entity) for entity in logs.paths}),
        CHANGE_SCHEMA,
    )
    rows = _with_item_key(rows.withColumn("file", F.col("file_id")), log)
    latest_versions = (
        _get_latest_versions(rows, archive_before) if archive_before else None
    )
    total_bytes = sum(
        files.size_in_bytes(log.spark, path) for path in logs.paths.values()
    )
    day_stats, new_partitions = _rewrite_partitions(
        log, rows, latest_versions, archive_before, total_bytes / target_file_bytes
    )
    log.publish_adopted(new_partitions["live"], new_partitions["archive"])
    return MaintenanceReport(day_stats, superseded=[])


def _read_partitions(log: ChangeLog, partitions: Iterable[DayPartition]) -> DataFrame:
    get_table = attrgetter("table")
    by_table = groupby(sorted(partitions, key=get_table), get_table)
    scans = [
        log.scan(group).withColumn("source", F.lit(name)) for name, group in by_table
    ]
    rows = union_by_name(scans or [log.scan([]).withColumn("source", F.lit(""))])
    file_id = F.coalesce("file_id", F.xxhash64("_file"))
    return _with_item_key(rows, log).withColumns(
        {"file": file_id, "landed_date": F.col("landed_at").cast("date")}
    )


def _with_item_key(rows: DataFrame, log: ChangeLog) -> DataFrame:
    """Add an ``item`` column of the form ``<entity>/<key>``, null if either part is missing."""
    item_key = F.lit(None).cast("string")
    for entity in reversed(log.entities):
        key = attribute_column(entity.key_attribute, "S")
        qualified_key = F.when(
            is_non_empty(key), F.concat(F.lit(f"{entity.name}/"), key)
        )
        item_key = F.when(
            F.lower("source").contains(entity.word), qualified_key
        ).otherwise(item_key)
    return rows.withColumn("item", item_key)


def _get_latest_versions(rows: DataFrame, archive_before: date) -> DataFrame:
    """Return the latest ``seq`` (``newest``) for each item with rows to archive.

    ``losing_days`` lists the day partitions that contain those rows.
    """
    by_day = rows.dropna(subset="item").groupBy("item", *_DAY_KEY_COLUMNS)
    day = F.struct("source", F.col("landed_date").cast("string")).alias("day")
    expired_day = F.when(F.col("landed_date") < archive_before, F.struct("first", day))
    archivable_days = F.filter("old", lambda entry: entry["first"] < F.col("newest"))[
        "day"
    ]
    return checkpoint_to_parquet(
        by_day.agg(F.min("seq").alias("first"), F.max("seq").alias("last"))
        .groupBy("item")
        .agg(F.max("last").alias("newest"), F.collect_list(expired_day).alias("old"))
        .select("item", "newest", archivable_days.alias("losing_days"))
        .filter(F.size("losing_days") > 0)
    )


def _rewrite_partitions(
    log: ChangeLog,
    rows: DataFrame,
    latest_versions: DataFrame | None,
    archive_before: date | None,
    total_files: float,
) -> tuple[DataFrame, dict[str, list[DayPartition]]]:
    """Write the rows partitioned by tier, table and day, and validate the row counts.

    Returns the per-day statistics and the new partitions by tier.
    """
    input_stats = checkpoint_to_parquet(_describe_log(rows))
    tier = F.lit("live")
    if latest_versions is not None:
        rows = skew_join(rows, latest_versions, "item", "left")
        should_archive = (F.col("landed_date") < archive_before) & (
            F.col("seq") < F.col("newest")
        )
        tier = F.when(should_archive, "archive").otherwise(tier)
    prefix = f"{COMPACTED}/{uuid4().hex}/"
    repartitioned = _in_files(rows.withColumn("tier", tier), input_stats, total_files)
    repartitioned.sortWithinPartitions(*_PARTITION_COLUMNS, "seq").write.parquet(
        f"{log.path}/{prefix}", partitionBy=_PARTITION_COLUMNS, compression="snappy"
    )

    written_rows = files.read_parquet(
        log.spark, repartitioned.schema, f"{log.path}/{prefix}"
    )
    day_stats = checkpoint_to_parquet(
        input_stats.join(
            _describe_rewritten(written_rows, input_stats, prefix),
            _DAY_KEY_COLUMNS,
            "full",
        )
    )
    new_partitions: dict[str, list[DayPartition]] = {"live": [], "archive": []}
    # Safe to collect: at most one row per table and calendar day.
    for day in day_stats.withColumn(
        "is_short", is_distinct_from("distinct_rows", "distinct_after")
    ).collect():
        if day["is_short"]:
            raise RowCountMismatchError(f"the rewrite of {log.path} went wrong: {day}")
        for tier_name, partition in day["folders"]:
            new_partitions[tier_name].append(DayPartition(*partition))
    return (
        day_stats.drop(
            "distinct_rows", "distinct_after", "most_copies", "row_bytes", "folders"
        ),
        new_partitions,
    )


def _in_files(log: DataFrame, days: DataFrame, total_files: float) -> DataFrame:
    """Deduplicate rows, add partition columns, and repartition so one task writes each file."""
    plan = _plan_files(days, total_files)
    max_task_id, has_skew = plan.agg(
        F.max(F.col("first_task") + F.col("files") - 1), F.bool_or("is_crowded")
    ).first()
    log = log.select(*CHANGE_SCHEMA.names, *_DAY_KEY_COLUMNS, "tier").join(
        F.broadcast(plan), _DAY_KEY_COLUMNS
    )
    # Duplicates hash to the same task anyway. An extra shuffle, which deduplicates map-side, only
    # pays off for days with enough duplicates to overload that task.
    if has_skew:
        log = union_by_name(
            [log.filter("NOT is_crowded"), log.filter("is_crowded").distinct()]
        )

    columns = list(
        dict.fromkeys(
            [*_PARTITION_COLUMNS, "seq", *CHANGE_SCHEMA.names, *_DAY_KEY_COLUMNS]
        )
    )
    task_id = F.col("first_task") + F.pmod(F.xxhash64("seq"), F.col("files"))
    assigned_rows = log.select(*columns, task_id.cast("int").alias("task"))
    assigned_rows = assigned_rows.repartitionById((max_task_id or 0) + 1, "task")
    # Deduplicate using the sort that the output files already need; distinct() would also hold
    # every row in two hash tables.
    return earliest_per_key(assigned_rows, assigned_rows.columns).select(
        *CHANGE_SCHEMA.names, *_DAY_KEY_COLUMNS, *_PARTITION_COLUMNS
    )


def _plan_files(days: DataFrame, total_files: float) -> DataFrame:
    """Return each day's partition columns, file count (``files``) and starting task (``first_task``).

    Small days are bin-packed into tasks, so a task sorts at most its byte budget plus one file.
    """
    total_rows, total_bytes = (
        days.agg(F.sum("rows_before"), F.sum("row_bytes")).fillna(0).first()
    )
    parallelism = days.sparkSession.sparkContext.defaultParallelism
    bytes_per_task = min(sizing.TASK_BYTES, max(total_bytes / parallelism, 1))
    bytes_per_row = F.col("row_bytes") / F.col("rows_before")
    is_skewed = (F.col("most_copies") - 1) * bytes_per_row > bytes_per_task
    sort_bytes = F.when(is_skewed, F.col("distinct_rows") * bytes_per_row).otherwise(
        F.col("row_bytes")
    )

    files_at_target_size = F.col("distinct_rows") * (total_files / max(total_rows, 1))
    desired_files = F.ceil(
        F.greatest(files_at_target_size, sort_bytes / MAX_SORT_BYTES)
    )
    num_files = F.greatest(F.least(desired_files, "files_before"), F.lit(1))
    tasks_needed = F.when(num_files > 1, num_files).otherwise(
        F.least(sort_bytes / bytes_per_task, F.lit(1))
    )
    preceding_window = Window.orderBy(*_DAY_KEY_COLUMNS).rowsBetween(
        Window.unboundedPreceding, -1
    )
    return days.select(
        *_DAY_KEY_COLUMNS,
        num_files.alias("files"),
        F.floor(F.coalesce(F.sum(tasks_needed).over(preceding_window), F.lit(0))).alias(
            "first_task"
        ),
        is_skewed.alias("is_crowded"),
    ).withColumns(table_partition_columns(F.col("source"), F.col("landed_date")))


def _describe_log(log: DataFrame) -> DataFrame:
    """Compute each day's file count, size and row counts in a single scan."""
    # Each row adds 1 to its duplicate count and its size to its file's total. The aggregation has
    # an entry per row, so both measures share columns to keep it narrow.
    row_entry = (F.lit(False), *_ROW_KEY_COLUMNS, F.lit(1).cast("long"))
    file_entry = (F.lit(True), "file", F.lit(None), F.lit(None), "row_bytes")
    key_columns = ["is_file", "id", *_ROW_KEY_COLUMNS[1:]]
    totals = (
        log.withColumn("row_bytes", sizing.row_bytes(CHANGE_SCHEMA))
        .select(
            *_DAY_KEY_COLUMNS,
            F.stack(F.lit(2), *row_entry, *file_entry).alias(*key_columns, "amount"),
        )
        .groupBy(*_DAY_KEY_COLUMNS, *key_columns)
        .agg(F.sum("amount").alias("amount"))
    )
    is_file = F.col("is_file")
    amount = F.col("amount")
    occurrences = F.when(~is_file, amount)
    return totals.groupBy(*_DAY_KEY_COLUMNS).agg(
        F.count(F.when(is_file, F.col("id"))).alias("files_before"),
        F.sum(F.when(is_file, amount)).alias("row_bytes"),
        F.sum(occurrences).alias("rows_before"),
        F.count(occurrences).alias("distinct_rows"),
        F.max(occurrences).alias("most_copies"),
    )


def _describe_rewritten(
    written_rows: DataFrame, days: DataFrame, prefix: str
) -> DataFrame:
    """Compute per-day output statistics in a single scan. Files outside ``days`` get a null day."""
    partition_hash = F.xxhash64(*_PARTITION_COLUMNS).alias("folder")
    # This aggregation has an entry per row, so group on numeric keys and join the names back later.
    by_row = written_rows.select(
        partition_hash,
        F.xxhash64("_metadata.file_path").alias("file"),
        *_ROW_KEY_COLUMNS,
    )
    by_row = by_row.groupBy(by_row.columns).count()
    by_file = by_row.groupBy("folder", "file").agg(
        F.sum("count").alias("rows"),
        F.count("*").alias("distinct_rows"),
        F.min("seq").alias("min_seq"),
        F.max("seq").alias("max_seq"),
    )
    partitions = days.select(
        *_DAY_KEY_COLUMNS, F.explode(F.lit(["live", "archive"])).alias("tier")
    )
    partitions = partitions.withColumns(
        table_partition_columns(F.col("source"), F.col("landed_date"))
    )
    archived_count = F.when(F.col("tier") == "archive", F.col("rows")).otherwise(0)
    by_day = by_file.join(
        partitions.select("*", partition_hash), "folder", "left"
    ).groupBy(*_DAY_KEY_COLUMNS)
    return by_day.agg(
        F.sum("rows").alias("rows_after"),
        F.min("min_seq").alias("min_seq"),
        F.max("max_seq").alias("max_seq"),
        F.count("*").alias("files_after"),
        F.sum(archived_count).alias("rows_archived"),
        F.sum("distinct_rows").alias("distinct_after"),
        F.collect_set(
            F.struct("tier", day_partition_column(_PARTITION_COLUMNS, 0, prefix))
        ).alias("folders"),
    )
