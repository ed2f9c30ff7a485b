"""Access to a shop's change data directory, with each table stored as ``<name>.parquet``."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from alluvia import model
from alluvia.model import CUSTOMERS, ENTITIES, Entity
from alluvia.operators.versions import current_state, latest_per_key
from alluvia.sources.bronze_log import EntityLogs
from alluvia.sources.envelopes import follow_batches, read_batches
from alluvia.sources.files import read_parquet

TABLE_SCHEMAS: dict[str, StructType] = {
    "change_batches": model.CHANGE_BATCHES,
    **{f"bronze_{entity.name}": entity.log_schema for entity in ENTITIES},
    **{f"stored_{entity.name}": entity.silver_schema for entity in ENTITIES},
    "source_customers": CUSTOMERS.source_schema,
    "status_updates": model.STATUS_UPDATES,
    "product_updates": model.PRODUCT_UPDATES,
    "silver_runs": model.SILVER_RUNS,
}


@dataclass(frozen=True)
class Shop:
    """Reader for a shop's tables, which cover consecutive time ranges.

    ``stored_*`` is the silver snapshot from before the logs begin, ``bronze_*`` holds the changes
    ingested since, and ``change_batches`` holds the deliveries that are not yet ingested.
    """

    spark: SparkSession
    folder: str

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def table(self, name: str) -> DataFrame:
        return read_parquet(self.spark, TABLE_SCHEMAS[name], self.path(name))

    @property
    def logs(self) -> EntityLogs:
        return EntityLogs(
            self.spark,
            {entity: self.path(f"bronze_{entity.name}") for entity in ENTITIES},
        )

    def batches(self) -> DataFrame:
        return read_batches(self.spark, self.path("change_batches"))

    def follow_batches(self) -> DataFrame:
        return follow_batches(self.spark, self.path("change_batches"))

    def live_customers(self) -> DataFrame:
        return self.table("source_customers")

    def log(self, entity: Entity) -> DataFrame:
        return self.logs.read(entity)

    def stored(self, entity: Entity) -> DataFrame:
        return self.table(f"stored_{entity.name}")

    def latest(self, entity: Entity) -> DataFrame:
        """Return the latest version of each key in the change log."""
        return latest_per_key(self.log(entity), entity.key)

    def current(self, entity: Entity) -> DataFrame:
        """Return :meth:`latest` plus the stored rows for keys missing from the change log."""
        return current_state(self.log(entity), self.stored(entity), entity.key)
