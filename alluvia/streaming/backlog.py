"""Ingest a backlog of deliveries, oldest first, in rounds of bounded size."""

from dataclasses import dataclass
from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from alluvia.layers.bronze import decode_batches
from alluvia.model import CHANGE_BATCHES, INT, LONG, TIME, schema
from alluvia.operators.ordered import SlicedWindow, row_position
from alluvia.sources import files
from alluvia.sources.bronze_files import read_with_file_paths
from alluvia.sources.change_log import ChangeLog
from alluvia.sources.numbered import MarkerLog
from alluvia.streaming.runner import batch_name, start

_AUDIT_SCHEMA = schema(
    batch_id=LONG, received_at=TIME, round_number=INT, records_landed=LONG
)


@dataclass(frozen=True)
class BacklogIngest:
    """Ingests a stream of deliveries into ``log``, at most ``max_deliveries`` per commit.

    A file source can limit a micro-batch only by whole files, so each micro-batch is ordered by
    arrival time and staged in partitions under ``path``. Each round ingests one partition, then
    writes its audit records and a marker. A restart resumes at the first partition with no marker.
    """

    log: ChangeLog
    path: str
    max_deliveries: int

    def start(
        self, batches: DataFrame, checkpoint_path: str, trigger_interval: str | None
    ) -> StreamingQuery:
        if self.max_deliveries < 1:
            raise ValueError("a round must take at least one delivery")
        return start(
            batches.writeStream.foreachBatch(self._drain),
            checkpoint_path,
            trigger_interval,
        )

    def account(self) -> DataFrame:
        """Return each ingested delivery with its ``round_number`` and ``records_landed``."""
        markers = self._rounds.between(0, self._rounds.last_number())
        audit_paths = (f"{self.path}/{marker['account']}" for marker in markers)
        return read_with_file_paths(self.log.spark, _AUDIT_SCHEMA, *audit_paths).drop(
            "_file"
        )

    def _drain(self, batch_df: DataFrame, batch_id: int) -> None:
        spark = self.log.spark
        batch = batch_name(batch_df, batch_id)
        plans = MarkerLog(spark, f"{self.path}/plans")
        if plans.last().get("batch") != batch:
            plans.add({"batch": batch, "parts": self._cut(batch_df)})
        staging_path = f"{self.path}/{plans.last()['parts']}"
        num_parts = sum(
            name.startswith("part=") for name in files.list_names(spark, staging_path)
        )
        last_round = self._rounds.last()
        for part in range(
            last_round["part"] + 1 if last_round.get("batch") == batch else 0, num_parts
        ):
            deliveries = files.read_parquet(
                spark, CHANGE_BATCHES, f"{staging_path}/part={part}"
            )
            audit_dir = self._land(deliveries, f"{batch}.{part}")
            self._rounds.add({"batch": batch, "part": part, "account": audit_dir})

    def _cut(self, batch_df: DataFrame) -> str:
        staging_dir = f"waiting/{uuid4().hex}"
        ranked_df = SlicedWindow(batch_df, [], ["received_at", "batch_id"]).scan(
            batch_df, place=row_position()
        )
        partitioned_df = ranked_df.withColumn(
            "part", F.expr(f"(place - 1) DIV {self.max_deliveries}")
        )
        partitioned_df.drop("place").write.parquet(
            f"{self.path}/{staging_dir}", partitionBy="part"
        )
        return staging_dir

    def _land(self, deliveries: DataFrame, commit_name: str) -> str:
        """Append one round to the log and audit the number of records each delivery added."""
        commit = self.log.append(decode_batches(deliveries), commit_name)
        record_counts = (
            self.log.scan(commit.folders)
            .groupBy("batch_id")
            .agg(F.count("*").alias("logged"))
        )
        records_per_copy = F.expr(
            "explode(array_repeat(coalesce(logged, 0) DIV copies, copies))"
        )
        audit_df = (
            deliveries.groupBy("batch_id", "received_at")
            .agg(F.count("*").cast("int").alias("copies"))
            .join(record_counts, "batch_id", "left")
            .withColumn("round_number", F.lit(self._rounds.last_number() + 1))
            .withColumn("records_landed", records_per_copy)
        )
        audit_dir = f"accounts/{uuid4().hex}"
        audit_df.select(*_AUDIT_SCHEMA.names).write.parquet(f"{self.path}/{audit_dir}")
        return audit_dir

    @property
    def _rounds(self) -> MarkerLog:
        return MarkerLog(self.log.spark, f"{self.path}/rounds")
