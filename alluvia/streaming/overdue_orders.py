"""Alerts for new orders that are not closed by their deadline."""

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from alluvia.functions.times import timestamp_literal
from alluvia.model import CLOSED_STATUSES, TEXT, TIME, schema
from alluvia.operators.versions import union_by_name
from alluvia.streaming.runner import StreamJob

_DEADLINES_SCHEMA = schema(orderid=TEXT, opened_at=TIME, due_at=TIME)


@dataclass(frozen=True)
class OverdueOrders(StreamJob):
    """Detects overdue orders in the order log, which must arrive in ``landed_at`` order.

    An order opens with its first insert, and is overdue if it was not shipped, delivered or
    cancelled within ``allowed``. A streaming aggregation retains every order's open and close
    times, since an insert may be redelivered much later. Pending deadlines are stored in a table
    and compared with the latest ``landed_at``, so an alert fires even if the order never changes.
    """

    allowed: timedelta = timedelta(hours=72)

    def writer(self, changes: DataFrame) -> DataStreamWriter:
        landed_at = F.col("landed_at")
        orders = changes.groupBy("orderid").agg(
            F.min(F.when(F.col("event_name") == "INSERT", landed_at)).alias(
                "opened_at"
            ),
            F.min(F.when(F.col("status").isin(*CLOSED_STATUSES), landed_at)).alias(
                "closed_at"
            ),
            F.max(landed_at).alias("seen_at"),
        )
        return orders.writeStream.outputMode("update")

    def apply(self, batch_df: DataFrame, batch: str) -> None:
        pending_table = self.table("running", _DEADLINES_SCHEMA, batch=batch)
        alerts_table = self.table("alerts", _DEADLINES_SCHEMA, "orderid", batch=batch)
        due_at = F.col("due_at")
        closed_at = F.col("closed_at")
        changed_df = batch_df.withColumn(
            "due_at", F.col("opened_at") + F.lit(self.allowed)
        )
        unchanged_df = pending_table.read(missing_ok=True).join(
            batch_df, "orderid", "left_anti"
        )
        deadlines = union_by_name([changed_df, unchanged_df]).filter(
            closed_at.isNull() | (closed_at > due_at)
        )

        watermark = timestamp_literal(batch_df.agg(F.max("seen_at")).first()[0])
        overdue_df = deadlines.filter(due_at < watermark)
        alerts_table.upsert(
            overdue_df.join(alerts_table.lookup(overdue_df), "orderid", "left_anti")
        )
        pending_table.replace(deadlines.filter(due_at >= watermark))

    def read(self) -> DataFrame:
        return self.table("alerts", _DEADLINES_SCHEMA, "orderid").read(missing_ok=True)
