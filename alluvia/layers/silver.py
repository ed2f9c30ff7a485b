"""Silver layer: one current row per order, product, customer or declared entity, via upserts.

Rows are never deleted, and an order retains the customer name and region it was enriched with at
its last change. In addition to its declared columns, each row stores the ``seq`` of its source
change. Orders also store their parsed ``order_date`` and are sorted by it, so that a refresh of
recent dates skips the rest of each file.
"""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime
from itertools import groupby

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from alluvia.functions.numbers import null_to_zero, whole_units
from alluvia.functions.text import is_distinct_from, is_non_empty, null_to_empty
from alluvia.functions.times import format_iso_timestamp
from alluvia.layers.measures import with_order_time
from alluvia.model import (
    CUSTOMERS,
    DATE,
    DOUBLE,
    ENTITIES,
    LONG,
    ORDERS,
    PRODUCTS,
    TEXT,
    Entity,
    Lookup,
    schema,
)
from alluvia.operators.joins import skew_join
from alluvia.operators.versions import latest_per_key, union_by_name
from alluvia.session import run_concurrently
from alluvia.sources.catalog import quoted
from alluvia.sources.cursor import Cursor
from alluvia.sources.files import read_parquet
from alluvia.sources.table import Table

KEYLESS_SCHEMA = schema(entity=TEXT, seq=LONG, content=TEXT)
ERASED_SCHEMA = schema(customerid=TEXT, seq=LONG)


def _stored_schema(entity: Entity) -> StructType:
    base_schema = schema(entity.silver_schema, seq=LONG)
    return schema(base_schema, order_date=DATE) if entity is ORDERS else base_schema


def with_storage_columns(entity: Entity, rows: DataFrame) -> DataFrame:
    """Add the columns that a silver table stores in addition to its declared ones."""
    if "seq" not in rows.columns:
        rows = rows.withColumn("seq", F.lit(None).cast(LONG))
    return with_order_time(rows) if entity is ORDERS else rows


@dataclass(frozen=True)
class Silver:
    """The silver layer stored under ``path``."""

    spark: SparkSession
    path: str
    entities: Sequence[Entity] = ENTITIES

    def table(self, entity: Entity) -> Table:
        return Table(
            self.spark,
            f"{self.path}/{entity.name}_enriched",
            _stored_schema(entity),
            key=[entity.key],
            sort_by=["order_date"] if entity is ORDERS else [],
        )

    @property
    def cursor(self) -> Cursor:
        return Cursor(self.spark, f"{self.path}/cursor")

    @property
    def keyless(self) -> Table:
        """Quarantine table for changes with a missing key."""
        return Table(
            self.spark, f"{self.path}/keyless", KEYLESS_SCHEMA, key=["entity", "seq"]
        )

    @property
    def erased(self) -> Table:
        """Table of customers whose details were erased and must not be restored."""
        return Table(self.spark, f"{self.path}/erased_customers", ERASED_SCHEMA)

    def without_erased(self, customers: DataFrame) -> DataFrame:
        if not self.erased.exists():
            return customers
        return customers.join(self.erased.read(), "customerid", "left_anti")

    def ensure(self) -> None:
        run_concurrently(
            self.spark, lambda entity: self.table(entity).ensure(), self.entities
        )

    def read(self, entity: Entity) -> DataFrame:
        return self.table(entity).read().select(*entity.silver_schema.names)

    def as_sql(self, entity: Entity) -> str:
        """Return the SQL equivalent of :meth:`read`, which queries the files directly."""
        columns = ", ".join(map(quoted, entity.silver_schema.names))
        return f"SELECT {columns} FROM ({self.table(entity).as_sql()})"

    def load(self, entity: Entity, rows: DataFrame) -> None:
        """Insert rows that already match the silver schema. Existing keys are left unchanged."""
        table = self.table(entity)
        if entity is CUSTOMERS:
            rows = self.without_erased(rows)
        if table.exists():
            rows = rows.join(table.read(), entity.key, "left_anti")
        table.upsert(with_storage_columns(entity, rows.drop("seq")))

    def compact(self) -> list[str]:
        """Compact each table's delta into its base and return the superseded directories."""
        tables = [self.table(entity) for entity in self.entities]
        for table in tables:
            table.compact()
        return [folder for table in tables for folder in table.superseded_folders()]

    def views(self) -> dict[str, DataFrame]:
        """Return a DataFrame for each existing table, keyed by SQL name."""
        stored_entities = (
            entity for entity in self.entities if self.table(entity).exists()
        )
        return {
            f"{entity.name}_enriched": self.read(entity) for entity in stored_entities
        }


def read_live_customers(spark: SparkSession, path: str | None) -> DataFrame | None:
    """Read the source customer table (one row per customer), or return None without a path."""
    return None if path is None else read_parquet(spark, CUSTOMERS.source_schema, path)


def enrich_orders(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Left join ``customer_name`` and ``customer_region`` onto orders; empty if unknown."""
    customer_details = customers.select(
        "customerid",
        F.col("name").alias("customer_name"),
        F.col("region").alias("customer_region"),
    )
    enrichment_columns = ["customer_name", "customer_region"]
    orders = orders.drop(*enrichment_columns)
    return skew_join(orders, customer_details, "customerid", "left").select(
        *orders.columns,
        *(null_to_empty(name).alias(name) for name in enrichment_columns),
    )


def join_lookup(rows: DataFrame, lookup_df: DataFrame, lookup: Lookup) -> DataFrame:
    """Left join the lookup columns. Unmatched rows get nulls; a matched null number becomes 0."""
    lookup_schema = lookup.entity.silver_schema
    value_columns = (
        (
            null_to_zero(name).alias(name)
            if lookup_schema[name].dataType == DOUBLE
            else name
        )
        for name in lookup.columns
    )
    lookup_df = lookup_df.select(
        F.col(lookup.entity.key).alias(lookup.on), *value_columns
    )
    return skew_join(rows.drop(*lookup.columns), lookup_df, lookup.on, "left")


def get_lookup_source(
    silver: Silver, entity: Entity, override_df: DataFrame | None
) -> DataFrame | None:
    """Return the entity's enrichment source, if any: ``override_df`` or else the silver table."""
    lookup_entity = (
        CUSTOMERS if entity is ORDERS else entity.lookup and entity.lookup.entity
    )
    if lookup_entity is None:
        return None
    lookup_df = (
        silver.table(lookup_entity).read(missing_ok=True)
        if override_df is None
        else override_df
    )
    return silver.without_erased(lookup_df) if lookup_entity is CUSTOMERS else lookup_df


def get_change_columns(*entities: Entity) -> list[str]:
    """Return the names of the change log columns that silver uses."""
    log_schema = schema(*(entity.log_schema for entity in entities))
    required_schema = schema(*map(_stored_schema, entities), table_name=TEXT)
    return [name for name in log_schema.names if name in required_schema.names]


def to_silver(
    entity: Entity,
    rows: DataFrame,
    processed_at: datetime,
    lookup_df: DataFrame | None = None,
) -> DataFrame:
    """Convert changes to the stored schema, enriched from ``lookup_df`` (customers, for orders).

    Null amounts, prices and stock levels become 0.
    """
    if entity is ORDERS:
        rows = with_order_time(enrich_orders(rows, lookup_df))
        rows = rows.withColumn("totalamount", null_to_zero("totalamount"))
    elif entity is PRODUCTS:
        rows = rows.withColumn("price", null_to_zero("price"))
        rows = rows.withColumn("stocklevel", whole_units("stocklevel"))
    elif entity.lookup:
        rows = join_lookup(rows, lookup_df, entity.lookup)
    timestamped = rows.withColumn(
        "processing_timestamp", F.lit(format_iso_timestamp(processed_at))
    )
    return timestamped.select(*_stored_schema(entity).names)


def get_latest_non_stale_changes(
    changes: DataFrame, table: Table, min_seq: int | None
) -> DataFrame:
    """Return the latest change per key, unless the stored row has an equal or higher ``seq``.

    Only stored rows at or above ``min_seq``, the lowest ``seq`` in ``changes``, can make a change
    stale. That filter is pushed down, so a batch of recent changes skips almost all of the table.
    """
    if min_seq is None:
        min_seq = changes.agg(F.min("seq")).first()[0]
    recent_rows = table.read().filter(F.col("seq") >= min_seq)
    return (
        latest_per_key(changes, table.key)
        .join(
            recent_rows.select(*table.key, F.col("seq").alias("stored_seq")),
            list(table.key),
            "left",
        )
        .filter(F.col("stored_seq").isNull() | (F.col("seq") > F.col("stored_seq")))
        .drop("stored_seq")
    )


def upsert_changes(
    silver: Silver,
    entity: Entity,
    changes: DataFrame,
    processed_at: datetime,
    lookup_df: DataFrame | None = None,
    newer_only: bool = False,
    *,
    first_seq: int | None = None,
    counted: Observation | None = None,
) -> DataFrame:
    """Upsert an entity's changes, creating its table if needed, and return the rows written.

    The latest change per key overwrites the stored row, even a newer one, unless ``newer_only`` is
    set. Orders are enriched from the customers in ``lookup_df``, falling back to the silver
    customers; declared lookups work the same way. The merge is idempotent for business columns.
    ``first_seq`` is the lowest ``seq`` in ``changes``, if known. The ``counted`` observation
    receives the row count as its ``rows`` metric.
    """
    table = silver.table(entity)
    if newer_only and table.exists():
        latest = get_latest_non_stale_changes(changes, table, first_seq)
    else:
        latest = latest_per_key(changes, entity.key)
    if entity is CUSTOMERS:
        latest = silver.without_erased(latest)
    rows = to_silver(
        entity, latest, processed_at, get_lookup_source(silver, entity, lookup_df)
    )
    return table.upsert(
        rows.observe(counted, F.count("*").alias("rows")) if counted else rows
    )


def plan_merge_stages(
    entities: Iterable[Entity], has_live_customers: bool
) -> list[list[Entity]]:
    """Group entities into stages of concurrent merges, ordered by enrichment dependency."""

    def dependency_depth(entity: Entity) -> int:
        if entity.lookup:
            return 1 + dependency_depth(entity.lookup.entity)
        return int(entity is ORDERS and not has_live_customers)

    return [
        list(stage)
        for _, stage in groupby(
            sorted(entities, key=dependency_depth), dependency_depth
        )
    ]


def quarantine_keyless_changes(
    silver: Silver, changes: Mapping[Entity, DataFrame]
) -> None:
    """Quarantine changes with a missing key. Their ``seq`` identifies the full row in bronze."""
    keyless_changes = union_by_name(
        df.filter(~is_non_empty(entity.key)).select(
            F.lit(entity.name).alias("entity"),
            "seq",
            F.to_json(F.struct(*get_change_columns(entity))).alias("content"),
        )
        for entity, df in changes.items()
    )
    silver.keyless.upsert(
        latest_per_key(keyless_changes, silver.keyless.key, "content")
    )


def repair_enrichment(
    silver: Silver, customers: DataFrame, processed_at: datetime
) -> DataFrame:
    """Update the denormalized customer names and regions in orders from ``customers``.

    Writes and returns only the orders that differ.
    """
    table = silver.table(ORDERS)
    customer_details = silver.without_erased(customers).select(
        "customerid",
        null_to_empty("name").alias("name"),
        null_to_empty("region").alias("region"),
    )
    repaired = (
        skew_join(table.read(), customer_details, "customerid")
        .filter(
            is_distinct_from("customer_name", "name")
            | is_distinct_from("customer_region", "region")
        )
        .withColumns(
            {
                "customer_name": F.col("name"),
                "customer_region": F.col("region"),
                "processing_timestamp": F.lit(format_iso_timestamp(processed_at)),
            }
        )
    )
    return table.upsert(repaired).select(*ORDERS.silver_schema.names)


def build_change_feed(
    stored: DataFrame, incoming: DataFrame, key: str, columns: list[str]
) -> DataFrame:
    """Return old and new values for each row that upserting ``incoming`` would insert or change."""
    before = stored.select(key, F.struct(*columns).alias("old"))
    after = incoming.select(key, F.struct(*columns).alias("new"))
    versions = ("old", "new")
    return (
        after.join(before, key, "left")
        .filter(is_distinct_from("old", "new"))
        .select(
            key,
            F.when(F.col("old").isNull(), "insert")
            .otherwise("update")
            .alias("change_type"),
            *(
                F.col(version)[name].alias(f"{version}_{name}")
                for name in columns
                for version in versions
            ),
        )
    )
