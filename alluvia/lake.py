"""Run the three layers under one root directory, sequentially or concurrently."""

import time
from collections.abc import Sequence
from dataclasses import dataclass, field
from datetime import datetime
from threading import Event

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from alluvia.functions.times import utc_now
from alluvia.layers.gold import (
    REFRESH_DAYS,
    Gold,
    ExcludedOrderCounts,
    refresh_from_silver,
)
from alluvia.layers.silver import Silver, read_live_customers
from alluvia.layers.silver_runs import EntityCounts, refresh_silver
from alluvia.layers.sql import Layers, SavedResult, run_across_layers
from alluvia.model import ENTITIES, Entity
from alluvia.sources.change_log import ChangeLog
from alluvia.sources.envelopes import follow_batches
from alluvia.streaming.backlog import BacklogIngest
from alluvia.streaming.layers import Clock, start_bronze
from alluvia.streaming.runner import start_timer


@dataclass(frozen=True)
class TriggerIntervals:
    """Trigger interval for each layer. None processes the available data and then stops."""

    bronze: str | None = "10 seconds"
    silver: str | None = "30 minutes"
    gold: str | None = "1 hour"


AVAILABLE_NOW = TriggerIntervals(None, None, None)


@dataclass(frozen=True)
class RunReport:
    silver: dict[str, EntityCounts]
    gold: ExcludedOrderCounts


@dataclass(frozen=True)
class Lake:
    """A data lake with bronze, silver and gold layers stored under ``path``."""

    spark: SparkSession
    path: str
    customers_path: str | None = None
    """Path to the live customer table used to enrich orders, reloaded for every merge. Defaults to
    the silver customers table."""
    entities: Sequence[Entity] = ENTITIES
    max_batch_bytes: int | None = None
    """Maximum input bytes per bronze micro-batch. Each batch reads at least one file."""
    max_deliveries: int | None = None
    """Maximum deliveries per bronze commit, regardless of how they are split across files."""
    skip_damaged: bool = False
    """Whether silver skips unreadable bronze files and merges them once they are restored."""
    allow_mixed_numbering: bool = False
    """Whether bronze only warns when a table sends records both with and without a ``seq``."""
    database: str | None = None
    """Catalog database that the gold tables are published to."""
    by_arrival: bool = False
    """Whether bronze first shuffles deliveries by arrival time. Implied by ``max_deliveries``."""
    _paused: Event = field(default_factory=Event, init=False, repr=False, compare=False)

    @property
    def bronze(self) -> ChangeLog:
        path = f"{self.path}/bronze"
        return ChangeLog(self.spark, path, self.entities, self.allow_mixed_numbering)

    @property
    def backlog(self) -> BacklogIngest:
        return BacklogIngest(self.bronze, f"{self.path}/backlog", self.max_deliveries)

    @property
    def silver(self) -> Silver:
        return Silver(self.spark, f"{self.path}/silver", self.entities)

    @property
    def gold(self) -> Gold:
        return Gold(self.spark, f"{self.path}/gold", self.database)

    def live_customers(self) -> DataFrame | None:
        return read_live_customers(self.spark, self.customers_path)

    def run(
        self, batches_path: str, now: datetime, refresh_days: int | None = REFRESH_DAYS
    ) -> RunReport:
        """Process new deliveries at ``batches_path`` through all layers, using the same ``now``.

        Each layer reads the previous layer's stored output and checkpoints its own progress, so
        rerunning recovers from an interruption at any point. Late or duplicate changes never
        overwrite newer ones.
        """
        self.start_bronze(batches_path).awaitTermination()
        silver_counts = self._refresh_silver(now)
        return RunReport(
            silver_counts,
            refresh_from_silver(self.gold, self.silver, now, refresh_days),
        )

    def start(
        self,
        batches_path: str,
        intervals: TriggerIntervals = TriggerIntervals(),
        clock: Clock = utc_now,
        refresh_days: int | None = REFRESH_DAYS,
    ) -> list[StreamingQuery]:
        """Start the layers as three concurrent streaming queries, each with its own trigger.

        The queries share only storage, and gold stays readable throughout. They use the same
        checkpoints as :meth:`run`. A layer without an interval finishes before the next starts.
        """
        start_fns = (
            lambda every: self.start_bronze(batches_path, every),
            lambda every: self.start_silver(every, clock),
            lambda every: self.start_gold(every, clock, refresh_days),
        )
        queries: list[StreamingQuery] = []
        try:
            for start_fn, every in zip(
                start_fns, (intervals.bronze, intervals.silver, intervals.gold)
            ):
                queries.append(start_fn(every))
                if every is None:
                    queries[-1].awaitTermination()
        except BaseException:
            for query in queries:
                query.stop()
            raise
        return queries

    def start_bronze(
        self, batches_path: str, every: str | None = None
    ) -> StreamingQuery:
        self.bronze.ensure()
        batches = follow_batches(self.spark, batches_path, self.max_batch_bytes)
        checkpoint = f"{self.path}/bronze_checkpoint"
        if self.max_deliveries is not None:
            return self.backlog.start(batches, checkpoint, every)
        return start_bronze(batches, self.bronze, checkpoint, every, self.by_arrival)

    def start_silver(
        self, every: str | None = None, clock: Clock = utc_now
    ) -> StreamingQuery:
        """Merge new bronze commits into silver on every trigger."""
        if every is not None:
            self.silver.ensure()

        def refresh() -> None:
            self._refresh_silver(clock())

        return start_timer(
            self.spark, refresh, f"{self.silver.path}/timer", every, self._paused
        )

    def start_gold(
        self,
        every: str | None = None,
        clock: Clock = utc_now,
        refresh_days: int | None = REFRESH_DAYS,
    ) -> StreamingQuery:
        """Refresh gold on every trigger, even without new data, as it depends on the current date."""

        def refresh() -> None:
            refresh_from_silver(self.gold, self.silver, clock(), refresh_days)

        return start_timer(
            self.spark, refresh, f"{self.gold.path}/timer", every, self._paused
        )

    def finish(self, streams: Sequence[StreamingQuery]) -> None:
        """Drain pending deliveries through to gold, then stop the :meth:`start` streams between runs."""
        bronze, *timers = streams
        try:
            bronze.processAllAvailable()
            for timer in timers:
                # The in-flight batch may predate the last upstream commit, so await the next too.
                _await_batch(timer)
                _await_batch(timer)
            self._paused.set()
            for timer in timers:
                _await_batch(timer)
        finally:
            for stream in streams:
                stream.stop()
            self._paused.clear()

    def layers(self) -> Layers:
        """Return the SQL query for each table's current snapshot, keyed by layer and table name."""
        silver_queries = {
            f"{entity.name}_enriched": self.silver.as_sql(entity)
            for entity in self.entities
        }
        return {
            "bronze": {
                entity.name: self.bronze.as_sql(entity) for entity in self.entities
            },
            "silver": silver_queries,
            "gold": self.gold.queries(),
        }

    def sql(self, layer: str, statement: str, output: str | None = None) -> SavedResult:
        """Run a SQL query against the lake's tables and save the result.

        Tables outside ``layer`` must be qualified, as in ``silver.orders_enriched``.
        """
        output = output or f"{self.path}/results"
        return run_across_layers(self.spark, self.layers(), layer, statement, output)

    def _refresh_silver(self, now: datetime) -> dict[str, EntityCounts]:
        return refresh_silver(
            self.silver,
            self.bronze,
            now,
            self.live_customers(),
            newer_only=True,
            tolerate_keyless=True,
            skip_damaged=self.skip_damaged,
        )


def _await_batch(stream: StreamingQuery) -> None:
    def get_last_batch_id() -> int | None:
        if not stream.isActive:
            raise stream.exception() or RuntimeError("a layer was stopped")
        return progress.batchId if (progress := stream.lastProgress) else None

    initial_batch_id = get_last_batch_id()
    while get_last_batch_id() == initial_batch_id:
        time.sleep(0.1)
