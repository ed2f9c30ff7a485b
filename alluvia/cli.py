"""Run the change data capture (CDC) jobs from the command line or through spark-submit."""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from dataclasses import asdict
from datetime import date, datetime, timedelta, timezone
from functools import partial

from pyspark.sql import SparkSession

from alluvia.analytics.deliveries import Quarantine
from alluvia.functions.times import utc_now
from alluvia.lake import TriggerIntervals, Lake
from alluvia.layers import upkeep
from alluvia.layers.bronze import ingest
from alluvia.layers.deletes import Replica
from alluvia.layers.erasure import run_erasure
from alluvia.layers.gold import REFRESH_DAYS, Gold, InvalidOrderDatesError, run_gold
from alluvia.layers.silver import Silver, read_live_customers
from alluvia.layers.silver_runs import MissingKeysError, bootstrap, replay, run_silver
from alluvia.layers.sql import StatementFailedError
from alluvia.model import ENTITIES, Entity, declare
from alluvia.plans.catalog import all_queries
from alluvia.session import build_session
from alluvia.sources.bronze_log import (
    EntityLogs,
    UnknownLayoutError,
    read_landed_changes,
)
from alluvia.sources.change_log import ChangeLog, MixedSequencingError, open_bronze
from alluvia.sources.cursor import CorruptCursorError, Lookbacks
from alluvia.sources.envelopes import follow_batches, read_batches
from alluvia.sources.files import read_parquet, read_text
from alluvia.sources.tolerant import UnreadableFilesError
from alluvia.streaming.layers import start_bronze, start_silver
from alluvia.streaming.runner import start_timer

Arguments = argparse.Namespace

# Errors with self-explanatory messages, reported without a traceback that would obscure them.
_EXPECTED_ERRORS = (
    CorruptCursorError,
    FileExistsError,
    FileNotFoundError,
    MissingKeysError,
    MixedSequencingError,
    StatementFailedError,
    UnknownLayoutError,
    InvalidOrderDatesError,
    UnreadableFilesError,
)


def _parse_utc_time(text: str) -> datetime:
    timestamp = utc_now() if text == "now" else datetime.fromisoformat(text)
    return (
        timestamp.astimezone(timezone.utc).replace(tzinfo=None)
        if timestamp.tzinfo
        else timestamp
    )


def _parse_days_or_all(text: str) -> int | None:
    return None if text == "all" else int(text)


def _parse_entity(name: str) -> Entity:
    entities = {entity.name: entity for entity in ENTITIES}
    if name not in entities:
        raise argparse.ArgumentTypeError(f"choose one of {', '.join(entities)}")
    return entities[name]


def _path_option(help_text: str, required: bool = True) -> dict:
    return {"metavar": "PATH", "required": required, "help": help_text}


def _flag_option(help_text: str) -> dict:
    return {"action": "store_true", "help": help_text}


def _interval_option(help_text: str, default: str | None = None) -> dict:
    return {"metavar": "INTERVAL", "default": default, "help": help_text}


_OPTIONS = {
    "--batches": _path_option(
        "Parquet rows of batch_id, received_at and payload, or '<folder>/*.json'"
    ),
    "--log": _path_option("the bronze log"),
    "--logs": {
        "nargs": "+",
        **_path_option("the bronze log, or logs of orders, products and customers"),
    },
    "--entity-logs": {
        "nargs": 3,
        **_path_option("the logs of orders, products and customers"),
    },
    "--declare": {
        "action": "append",
        **_path_option("a further entity, declared in JSON", False),
    },
    "--live-customers": _path_option("the live customer table"),
    "--database": {
        "help": "where gold is published in the catalog; default: named by its path"
    },
    "--silver": _path_option("the silver layer"),
    "--gold": _path_option("the gold layer"),
    "--lake": _path_option("the folder that holds all three layers"),
    "--data": _path_option("the folder with the shop's tables"),
    "--snapshot": _path_option("the source table as Parquet, one row per key"),
    "--target": _path_option("the folder that the job keeps its result in"),
    "--checkpoint": _path_option("where the stream keeps its progress"),
    "--customers": _path_option(
        "the live customer table; default: the silver customers", required=False
    ),
    "--output": _path_option("where to save the result", required=False),
    "--path": _path_option(
        "where a stream keeps its state, or a model is saved", required=False
    ),
    "--now": {
        "type": _parse_utc_time,
        "default": "now",
        "metavar": "TIME",
        "help": "default: now",
    },
    "--after": {
        "type": _parse_utc_time,
        "metavar": "TIME",
        "help": "default: the start of the log",
    },
    "--entity": {
        "type": _parse_entity,
        "required": True,
        "help": "orders, products or customers",
    },
    "--keep-days": {
        "type": _parse_days_or_all,
        "default": upkeep.RETENTION_DAYS,
        "metavar": "DAYS",
        "help": "how long a superseded version stays live, or 'all'; default: %(default)s",
    },
    "--refresh-days": {
        "type": _parse_days_or_all,
        "default": REFRESH_DAYS,
        "metavar": "DAYS",
        "help": "days of sales to recompute, or 'all'; default: %(default)s",
    },
    "--max-batch-bytes": {
        "type": int,
        "metavar": "BYTES",
        "help": "input per micro-batch",
    },
    "--max-deliveries": {
        "type": int,
        "metavar": "COUNT",
        "help": "deliveries per bronze commit",
    },
    "--by-arrival": _flag_option(
        "shuffle deliveries by time first; for a backlog of many days"
    ),
    "--every": _interval_option(
        "keep running, e.g. '10 seconds'; default: catch up and stop"
    ),
    "--bronze-every": _interval_option("default: %(default)s", TriggerIntervals.bronze),
    "--silver-every": _interval_option("default: %(default)s", TriggerIntervals.silver),
    "--gold-every": _interval_option("default: %(default)s", TriggerIntervals.gold),
    "--newer-only": _flag_option("never let an older change replace a newer one"),
    "--tolerate-keyless": _flag_option(
        "set changes without a key aside instead of failing"
    ),
    "--skip-damaged": _flag_option(
        "go on past unreadable bronze files, and merge them once restored"
    ),
    "--allow-mixed-numbering": _flag_option(
        "only warn of a table with and without sequence numbers"
    ),
    "--look-back": _flag_option(
        "scan 24 hours back without a cursor, and 1 hour with a damaged one"
    ),
    "--strict": _flag_option("fail on an unreadable order date"),
    "--layer": {"choices": ["bronze", "silver", "gold"], "default": "gold"},
    "statement": {
        "help": "a query; tables outside --layer need their layer as a prefix"
    },
    "name": {"help": "one of the names that 'list' prints"},
}


def _load_entities(spark: SparkSession, args: Arguments) -> list[Entity]:
    entities = list(ENTITIES)
    for path in args.declare or []:
        entities.append(declare(json.loads(read_text(spark, path)), entities))
    return entities


def _build_lake(spark: SparkSession, args: Arguments) -> Lake:
    bronze_options = (
        "max_batch_bytes",
        "max_deliveries",
        "by_arrival",
        "allow_mixed_numbering",
    )
    settings = {
        name: getattr(args, name)
        for name in (*bronze_options, "skip_damaged", "database")
    }
    return Lake(
        spark, args.lake, args.customers, _load_entities(spark, args), **settings
    )


def _cmd_bronze(spark: SparkSession, args: Arguments):
    """Append deliveries to the bronze log."""
    log = ChangeLog(spark, args.log, allow_mixed_numbering=args.allow_mixed_numbering)
    return ingest(read_batches(spark, args.batches), log, args.by_arrival)


def _cmd_bronze_stream(spark: SparkSession, args: Arguments):
    """Stream deliveries into the bronze log as they arrive."""
    batches = follow_batches(spark, args.batches, args.max_batch_bytes)
    log = ChangeLog(spark, args.log, allow_mixed_numbering=args.allow_mixed_numbering)
    start_bronze(
        batches, log, args.checkpoint, args.every, args.by_arrival
    ).awaitTermination()


def _cmd_silver(spark: SparkSession, args: Arguments):
    """Merge changes ingested since the cursor into the silver tables, or rebuild missing tables."""
    return run_silver(
        spark,
        args.logs,
        args.silver,
        args.now,
        args.customers,
        _load_entities(spark, args),
        newer_only=args.newer_only,
        skip_damaged=args.skip_damaged,
        tolerate_keyless=args.tolerate_keyless,
        lookbacks=Lookbacks() if args.look_back else None,
    )


def _cmd_silver_stream(spark: SparkSession, args: Arguments):
    """Merge changes into the silver tables as they are ingested."""
    bronze = open_bronze(spark, args.logs)
    if isinstance(bronze, EntityLogs):
        changes = bronze.stream(args.max_batch_bytes)
        load_customers = partial(read_live_customers, spark, args.customers)
        start_silver(
            changes, Silver(spark, args.silver), load_customers, args.every
        ).awaitTermination()
        return

    def merge_new_commits() -> None:
        merge_options = {"newer_only": True, "tolerate_keyless": True}
        run_silver(
            spark, args.logs, args.silver, utc_now(), args.customers, **merge_options
        )

    start_timer(
        spark, merge_new_commits, f"{args.silver}/timer", args.every
    ).awaitTermination()


def _cmd_bootstrap(spark: SparkSession, args: Arguments):
    """Bootstrap a silver table from a source snapshot and subsequent changes."""
    cursor = bootstrap(
        Silver(spark, args.silver),
        args.entity,
        read_parquet(spark, args.entity.source_schema, args.snapshot),
        read_batches(spark, args.batches),
        args.now,
        read_live_customers(spark, args.customers),
    )
    return {"applied_until": cursor.load()}


def _cmd_replay(spark: SparkSession, args: Arguments):
    """Replay logged changes that earlier runs missed, without overwriting newer ones."""
    changes = read_landed_changes(
        spark, open_bronze(spark, args.logs), args.after, args.now
    )
    customers = read_live_customers(spark, args.customers)
    changed_by_entity = replay(Silver(spark, args.silver), changes, args.now, customers)
    return {
        entity.name: {"rows_altered": df.count()}
        for entity, df in changed_by_entity.items()
    }


def _cmd_replicate(spark: SparkSession, args: Arguments):
    """Merge deliveries, including deletes, into a replica of one source table."""
    return Replica(spark, args.target, args.entity).apply(
        read_batches(spark, args.batches)
    )


def _cmd_quarantine(spark: SparkSession, args: Arguments):
    """Split deliveries into valid and rejected records, and count rejections by reason."""
    quarantine = Quarantine(spark, args.target)
    quarantine.sort(read_batches(spark, args.batches))
    return dict(sorted(quarantine.rejected().groupBy("reason").count().collect()))


def _cmd_gold(spark: SparkSession, args: Arguments):
    """Refresh the gold tables from silver."""
    settings = args.refresh_days, args.strict, args.database
    return run_gold(spark, args.silver, args.gold, args.now, *settings)


def _cmd_published(spark: SparkSession, args: Arguments):
    """Show the catalog name and storage location of each published gold table."""
    return Gold(spark, args.gold, args.database).published()


def _cmd_erase(spark: SparkSession, args: Arguments):
    """Copy the silver layer to a new directory, removing the personal data of deleted customers."""
    source = Silver(spark, args.silver, _load_entities(spark, args))
    return run_erasure(source, args.target, args.batches, args.live_customers)


def _cmd_run(spark: SparkSession, args: Arguments):
    """Process new deliveries through bronze, silver and gold in a single run."""
    return _build_lake(spark, args).run(args.batches, args.now, args.refresh_days)


def _cmd_deploy(spark: SparkSession, args: Arguments):
    """Run the three layers concurrently until one fails or the application is stopped."""
    intervals = TriggerIntervals(args.bronze_every, args.silver_every, args.gold_every)
    streams = _build_lake(spark, args).start(
        args.batches, intervals, refresh_days=args.refresh_days
    )
    try:
        spark.streams.awaitAnyTermination()
    finally:
        for stream in streams:
            stream.stop()


def _cmd_sql(spark: SparkSession, args: Arguments):
    """Query the layers of a lake and save the result."""
    lake = Lake(spark, args.lake, entities=_load_entities(spark, args))
    result = lake.sql(args.layer, args.statement, args.output)
    return {"result": result.path, "rows": result.rows.count()}


def _compact(spark: SparkSession, args: Arguments):
    """Compact the silver tables for faster reads, and list the directories that can be expired."""
    return {
        "superseded": Silver(spark, args.silver, _load_entities(spark, args)).compact()
    }


def _summarize_maintenance(report: upkeep.MaintenanceReport) -> dict:
    daily_stats = report.days.orderBy("source", "landed_date").collect()
    return {
        "days": [row.asDict() for row in daily_stats],
        "superseded": report.superseded,
    }


def _cmd_tidy(spark: SparkSession, args: Arguments):
    """Compact the bronze log for completed days, and archive old superseded versions."""
    log = ChangeLog(spark, args.log, _load_entities(spark, args))
    today = args.now.date()
    retention_cutoff = (
        None if args.keep_days is None else today - timedelta(args.keep_days)
    )
    return _summarize_maintenance(
        upkeep.compact_log(log, closed_before=today, archive_before=retention_cutoff)
    )


def _cmd_adopt(spark: SparkSession, args: Arguments):
    """Migrate three per-entity logs into a new, compacted bronze log."""
    logs = EntityLogs(spark, dict(zip(ENTITIES, args.entity_logs)))
    return _summarize_maintenance(upkeep.migrate_logs(logs, ChangeLog(spark, args.log)))


def _cmd_query(spark: SparkSession, args: Arguments):
    """Run a predefined query, and save its result or show the first rows."""
    query = all_queries().get(args.name)
    if query is None:
        raise SystemExit(f"no query is called {args.name!r}; 'list' prints their names")
    settings = {
        name: value for name in ("path", "every") if (value := getattr(args, name))
    }
    if unsupported := settings.keys() - inspect.signature(query).parameters.keys():
        raise SystemExit(f"{args.name} takes no --{min(unsupported)}")
    result = query(spark, args.data, **settings)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show()


_BRONZE_OPTIONS = "--batches --log --by-arrival --allow-mixed-numbering"
_SILVER_OPTIONS = "--logs --silver --customers"
_TOLERANCE_OPTIONS = "--newer-only --tolerate-keyless --skip-damaged --look-back"
_LAKE_OPTIONS = (
    "--batches --lake --customers --declare --refresh-days --database --max-batch-bytes "
    "--max-deliveries --by-arrival --skip-damaged --allow-mixed-numbering"
)
_COMMANDS: dict[str, tuple[Callable, str]] = {
    "bronze": (_cmd_bronze, _BRONZE_OPTIONS),
    "bronze-stream": (
        _cmd_bronze_stream,
        f"{_BRONZE_OPTIONS} --checkpoint --every --max-batch-bytes",
    ),
    "silver": (_cmd_silver, f"{_SILVER_OPTIONS} --declare --now {_TOLERANCE_OPTIONS}"),
    "silver-stream": (
        _cmd_silver_stream,
        f"{_SILVER_OPTIONS} --every --max-batch-bytes",
    ),
    "bootstrap": (
        _cmd_bootstrap,
        "--entity --snapshot --batches --silver --customers --now",
    ),
    "replay": (_cmd_replay, f"{_SILVER_OPTIONS} --after --now"),
    "replicate": (_cmd_replicate, "--entity --batches --target"),
    "quarantine": (_cmd_quarantine, "--batches --target"),
    "gold": (_cmd_gold, "--silver --gold --now --refresh-days --strict --database"),
    "published": (_cmd_published, "--gold --database"),
    "erase": (_cmd_erase, "--silver --target --batches --live-customers --declare"),
    "run": (_cmd_run, f"{_LAKE_OPTIONS} --now"),
    "deploy": (
        _cmd_deploy,
        f"{_LAKE_OPTIONS} --bronze-every --silver-every --gold-every",
    ),
    "sql": (_cmd_sql, "statement --lake --layer --output --declare"),
    "compact": (_compact, "--silver --declare"),
    "tidy": (_cmd_tidy, "--log --now --keep-days --declare"),
    "adopt": (_cmd_adopt, "--entity-logs --log"),
    "query": (_cmd_query, "name --data --output --path --every"),
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="alluvia", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    for name, (handler, options) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        for option in options.split():
            subparser.add_argument(option, **_OPTIONS[option])
    subparsers.add_parser("list", help="Name the ready-made queries.")
    return parser


def _to_serializable(value) -> dict | str:
    return value.isoformat() if isinstance(value, date) else asdict(value)


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run one command and print its report, if any, as a single line of JSON."""
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        for name, query in all_queries().items():
            print(f"{name}: {inspect.getdoc(query).splitlines()[0]}")
        return

    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("alluvia").setLevel(logging.INFO)
    handler, _ = _COMMANDS[args.command]
    try:
        report = handler(spark or build_session(f"alluvia {args.command}"), args)
    except _EXPECTED_ERRORS as error:
        raise SystemExit(f"{args.command} failed: {error}") from error
    if report is not None:
        print(json.dumps(report, default=_to_serializable))
