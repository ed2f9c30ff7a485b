"""The data model: the three source entities and the declared schema of every input."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
FLAG = BooleanType()
BYTES = BinaryType()
DATE = DateType()
TIME = TimestampNTZType()
TEXT_LIST = ArrayType(TEXT)

# The type tags of the change format that are decoded, and the column type each becomes.
TAG_TYPES = {"S": TEXT, "N": DOUBLE, "BOOL": FLAG, "L": TEXT_LIST}

# The event names of the change format. A write carries the item's new image.
WRITE_EVENTS = ("INSERT", "MODIFY")
DELETE_EVENT = "REMOVE"

# The statuses that the source gives an order.
OPEN_STATUSES = ("pending", "processing")
CLOSED_STATUSES = ("shipped", "delivered", "cancelled")


def schema(*parts: StructType, **columns: DataType) -> StructType:
    """A schema made of ``parts`` and then ``columns``; a repeated name keeps its first place."""
    types = {field.name: field.dataType for part in parts for field in part} | columns
    return StructType([StructField(name, kind) for name, kind in types.items()])


CHANGE_BATCHES = schema(batch_id=LONG, received_at=TIME, payload=TEXT)
LOG_HEADER_SCHEMA = schema(
    seq=LONG,
    file_id=LONG,
    landed_at=TIME,
    event_name=TEXT,
    event_timestamp=TEXT,
    table_name=TEXT,
)
TIMESTAMPS_SCHEMA = schema(event_timestamp=TEXT, processing_timestamp=TEXT)
STATUS_UPDATES = schema(update_id=LONG, orderid=TEXT, new_status=TEXT)
PRODUCT_UPDATES = schema(
    update_id=LONG, productid=TEXT, stock_change=INT, price_fraction=DecimalType(5, 4)
)
SILVER_RUNS = schema(run_id=LONG, started_at=TIME, succeeded=FLAG, marker=TEXT)


@dataclass(frozen=True)
class Lookup:
    """Copy ``columns`` from the row of ``entity`` whose key is in the column ``on``."""

    entity: Entity
    on: str
    columns: Sequence[str]


@dataclass(frozen=True, eq=False)
class Entity:
    """A keyed source table.

    ``attributes`` maps each attribute, spelled as the source spells it, to its type tag. The
    first one is the key. From bronze onward a column is its attribute's name in lower case. A
    source table belongs to the entity if its name holds the ``word``, in any case.
    """

    name: str
    word: str
    attributes: Mapping[str, str]
    silver_schema: StructType
    lookup: Lookup | None = None

    @property
    def key_attribute(self) -> str:
        return next(iter(self.attributes))

    @property
    def key(self) -> str:
        return self.key_attribute.lower()

    @property
    def source_schema(self) -> StructType:
        return schema(
            **{name.lower(): TAG_TYPES[tag] for name, tag in self.attributes.items()}
        )

    @property
    def log_schema(self) -> StructType:
        return schema(LOG_HEADER_SCHEMA, self.source_schema)


ORDERS = Entity(
    name="orders",
    word="orders",
    attributes={
        "OrderID": "S",
        "CustomerID": "S",
        "OrderDate": "S",
        "Status": "S",
        "TotalAmount": "N",
        "ItemCount": "N",
        "ProductIDs": "L",
        "ShippingAddress": "S",
        "GiftWrap": "BOOL",
    },
    silver_schema=schema(
        schema(orderid=TEXT, customerid=TEXT, orderdate=TEXT, totalamount=DOUBLE),
        schema(customer_name=TEXT, customer_region=TEXT),
        TIMESTAMPS_SCHEMA,
    ),
)

PRODUCTS = Entity(
    name="products",
    word="products",
    attributes={
        "ProductID": "S",
        "Name": "S",
        "Category": "S",
        "Price": "N",
        "StockLevel": "N",
        "Description": "S",
        "SKU": "S",
    },
    silver_schema=schema(
        schema(productid=TEXT, name=TEXT, price=DOUBLE, stocklevel=INT),
        TIMESTAMPS_SCHEMA,
    ),
)

CUSTOMERS = Entity(
    name="customers",
    word="customers",
    attributes={
        "CustomerID": "S",
        "Name": "S",
        "Email": "S",
        "Region": "S",
        "JoinDate": "S",
        "Phone": "S",
        "Address": "S",
    },
    silver_schema=schema(
        schema(customerid=TEXT, name=TEXT, region=TEXT), TIMESTAMPS_SCHEMA
    ),
)

# In routing order: a table whose name mentions two entities belongs to the first.
ENTITIES = (ORDERS, PRODUCTS, CUSTOMERS)

ALL_ATTRIBUTES = {
    name: tag for entity in ENTITIES for name, tag in entity.attributes.items()
}
ALL_SOURCE_COLUMNS = schema(*(entity.source_schema for entity in ENTITIES))

_RESERVED_COLUMNS = {
    "batch_id",
    "record_index",
    "year",
    "month",
    "day",
    "undeclared",
    "entity",
}


def find_entity_for_table(
    table_name: str, entities: Sequence[Entity] = ENTITIES
) -> Entity | None:
    """The first entity that a table's name mentions."""
    return next(
        (entity for entity in entities if entity.word in table_name.lower()), None
    )


def declare(declaration: Mapping, known: Sequence[Entity] = ENTITIES) -> Entity:
    """A further entity, from a declaration such as JSON holds::

        {"name": "reviews", "word": "review", "attributes": {"ReviewID": "S", "OrderID": "S"},
         "lookup": {"entity": "orders", "on": "orderid", "columns": ["customerid"]}}

    The word is the name by default, and the lookup, of a ``known`` entity, is optional. The silver
    table has all attributes and the columns that are looked up.
    """
    name = declaration["name"]
    attributes = dict(declaration["attributes"])
    by_name = {entity.name: entity for entity in known}
    tags = list(attributes.values())
    if name in by_name or tags[:1] != ["S"] or not set(tags) <= set(TAG_TYPES):
        raise ValueError(
            f"{name} needs a new name, a key tagged S, and tags of {list(TAG_TYPES)}"
        )
    columns = [
        (attribute.lower(), TAG_TYPES[tag]) for attribute, tag in attributes.items()
    ]

    lookup = None
    if wanted := declaration.get("lookup"):
        lookup = Lookup(
            by_name[wanted["entity"]], wanted["on"], tuple(wanted["columns"])
        )
        columns += [
            (each, lookup.entity.silver_schema[each].dataType)
            for each in lookup.columns
        ]

    taken = _RESERVED_COLUMNS | set(schema(LOG_HEADER_SCHEMA, TIMESTAMPS_SCHEMA).names)
    for column, _ in columns:
        if column in taken or not column.isidentifier():
            raise ValueError(f"{name} cannot have a further column called {column!r}")
        taken.add(column)
    word = declaration.get("word", name).lower()
    return Entity(
        name,
        word,
        attributes,
        schema(schema(**dict(columns)), TIMESTAMPS_SCHEMA),
        lookup,
    )
