"""Helpers for starting streaming queries, and a base class for jobs with table-backed state."""

from abc import ABC, abstractmethod
from collections.abc import Callable
from dataclasses import dataclass
from threading import Event

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from alluvia.session import default_setting
from alluvia.sources.day_log import DayLog
from alluvia.sources.scratch import cached
from alluvia.sources.table import Table

_STATE_STORE_PROVIDER_CONF = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


def start(
    writer: DataStreamWriter, checkpoint_path: str, trigger_interval: str | None
) -> StreamingQuery:
    """Start a streaming query that checkpoints its progress to ``checkpoint_path``."""
    trigger = (
        {"availableNow": True}
        if trigger_interval is None
        else {"processingTime": trigger_interval}
    )
    return (
        writer.option("checkpointLocation", checkpoint_path).trigger(**trigger).start()
    )


def start_timer(
    spark: SparkSession,
    action: Callable[[], object],
    checkpoint_path: str,
    trigger_interval: str | None,
    paused: Event | None = None,
) -> StreamingQuery:
    """Call ``action`` on every trigger (once if there is no interval) unless ``paused`` is set."""

    def on_trigger(_batch_df: DataFrame, _batch_id: int) -> None:
        if not (paused and paused.is_set()):
            action()

    rate_stream = (
        spark.readStream.format("rate-micro-batch").option("rowsPerBatch", 1).load()
    )
    return start(
        rate_stream.writeStream.foreachBatch(on_trigger),
        checkpoint_path,
        trigger_interval,
    )


def batch_name(batch_df: DataFrame, batch_id: int) -> str:
    """Return a micro-batch name that is stable across replays."""
    # Batch IDs restart with a new checkpoint, so include the query ID to keep names unique.
    query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
        "sql.streaming.queryId"
    )
    return f"{query_id}.{batch_id}"


def start_foreach_batch(
    writer: DataStreamWriter,
    prepare_batch: Callable[[DataFrame], DataFrame],
    apply_batch: Callable[[DataFrame, str], None],
    checkpoint_path: str,
    trigger_interval: str | None,
) -> StreamingQuery:
    """Prepare and cache each micro-batch, then call ``apply_batch`` with a replay-stable name."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(prepare_batch(batch_df)) as prepared_df:
            # Spark commits its state store only for a fully computed batch. count() forces full
            # evaluation even during a replay, which may skip every write.
            if prepared_df.count():
                apply_batch(prepared_df, batch_name(batch_df, batch_id))

    return start(writer.foreachBatch(process_batch), checkpoint_path, trigger_interval)


@dataclass(frozen=True)
class StreamJob(ABC):
    """Base class for streaming jobs that store their checkpoint, state and output under ``path``.

    Simple aggregation state uses Spark's state store, in RocksDB rather than on the heap. Other
    state is kept in tables instead of per-key callbacks, so a micro-batch can use the same
    pre-aggregating, skew-handling operators as a batch job, and no row passes through Python. Each
    table is scoped to the current batch, so a batch replayed after a failure sees the same state as
    its first attempt and writes only what is missing. State that grows with order volume is
    partitioned by day, so a batch reads only the days it affects.
    """

    spark: SparkSession
    path: str

    def start(
        self, changes: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        checkpoint_path = f"{self.path}/checkpoint"
        with default_setting(
            changes.sparkSession, _STATE_STORE_PROVIDER_CONF, _ROCKSDB_PROVIDER
        ):
            return start_foreach_batch(
                self.writer(changes),
                self.condense,
                self.apply,
                checkpoint_path,
                trigger_interval,
            )

    @abstractmethod
    def writer(self, changes: DataFrame) -> DataStreamWriter:
        """Return a writer for the change stream, reduced to the data the job needs."""

    def condense(self, batch_df: DataFrame) -> DataFrame:
        """Preprocess a micro-batch without reading the job's state."""
        return batch_df

    @abstractmethod
    def apply(self, batch_df: DataFrame, batch: str) -> None:
        """Update the state and output from a preprocessed, non-empty micro-batch."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the job's current output."""

    def table(
        self, name: str, schema: StructType, *key: str, batch: str | None = None
    ) -> Table:
        return Table(self.spark, f"{self.path}/{name}", schema, key).during(batch)

    def day_log(self, name: str, schema: StructType) -> DayLog:
        return DayLog(self.spark, f"{self.path}/{name}", schema)
