"""Generator for a small shop dataset with a high rate of edge cases.

All names, contact details and corrupted text are synthetic test data. Keys, timestamps and values
are sampled from small pools to produce ties, duplicates and boundary values. The data is skewed:
one hot key per entity accounts for about a third of the rows.
"""

import json
import random
from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from alluvia.model import (
    CLOSED_STATUSES,
    CUSTOMERS,
    ENTITIES,
    OPEN_STATUSES,
    ORDERS,
    PRODUCTS,
    Entity,
)
from alluvia.sources.shop import TABLE_SCHEMAS

Rows = list[dict]

IDS = {
    ORDERS: [f"O{n:03d}" for n in range(150)]
    + ["o001", "O001 ", "Ö", "\U0001f4e6", "￮"],
    PRODUCTS: [f"P{n:02d}" for n in range(30)] + ["p01", "P,1", "\U0001f9f5", "￮"],
    CUSTOMERS: [f"C{n:02d}" for n in range(40)] + ["c01", " C01"],
}
BOUNDARY_TIMESTAMPS = [
    datetime(2023, 9, 28),
    datetime(2023, 10, 1),
    datetime(2023, 11, 1),
    datetime(2023, 11, 5, 1, 30),
    datetime(2023, 12, 28),
    datetime(2024, 1, 1),
    datetime(2024, 1, 4),
    datetime(2024, 3, 1),
    datetime(2024, 3, 10, 2, 30),
    datetime(2024, 3, 28),
    datetime(2024, 3, 29, 23),
    datetime(2024, 3, 30),
    datetime(2024, 3, 31),
    datetime(2024, 4, 1),
]
BAD_TIMESTAMPS = [
    None,
    "",
    "tbd",
    "2024-02-30 10:00:00",
    "2024-03-30 24:00:00",
    "2024-03-30 23:59:60",
    "2024-3-9 7:05:00",
    "2024-03-30T10:00:00",
    "2024-03-30 10:00:00.5",
    "2024-03-30 10:00:00\n",
    " 2024-03-30 10:00:00",
    "２０２４-03-30 10:00:00",
    "0000-01-01 00:00:00",
]
EXTREME_TIMESTAMPS = [
    "1970-01-01 00:00:00",
    "1582-10-10 12:00:00",
    "9999-12-31 23:59:59",
]
BAD_PAYLOADS = [
    None,
    "",
    "null",
    "gateway timeout",
    "[]",
    '{"Ping":true}',
    '{"records":[]}',
    '{"Records":{}}',
    '{"Records":"[]"}',
    '{"Records":null}',
    "{'Records':[]}",
]
BAD_MARKERS = [
    None,
    "",
    "[]",
    '{"updated_at": null}',
    '{"last_processed": 20240101}',
    '{"last_processed": "2024-01-01',
    '{"last_processed": "2024-01-01T00:00:00"',
    '{"last_processed": "2024-01-01T00:00:00"} x',
    '[{"last_processed": "2024-01-01T00:00:00"}]',
    '{"last_processed": "2024-01-01 00:00:00"}',
    '{"last_processed": "2024-02-30T00:00:00"}',
    '{"last_processed": "2024-01-01T00:00:00.1234567"}',
    '{"last_processed": "2024-01-01T00:00:00Z"}',
]
EDGE_CASE_VALUES = [
    {"NULL": True},
    {"S": ""},
    {"S": "12.50"},
    {"N": "12,50"},
    {"N": " 7"},
    {"N": "NaN"},
    {"N": "1d"},
    {"N": "1.5e+2"},
    {"N": "-.5"},
    {"BOOL": False},
    {"SS": ["b", "a"]},
    {"M": {"z": {"N": "1"}, "a": {"S": "é"}}},
    {"L": []},
    {"L": [{"N": "2.0"}, {"NULL": True}, {"BOOL": False}, {"S": "P01"}]},
]
EDGE_CASE_SOURCES = [
    "no-slash",
    "src:table/",
    "src:table//stream",
    "src:table/shop-returns/stream/1",
    "src:table/Shop-ORDERS/stream/1",
    "src:table/customers-orders/stream/1",
    "src:table/_products: 100% é=x/stream/1",
    "src:table/007/stream/1",
]
REGIONS = ["North"] * 4 + ["South", "South ", "north", "Île/=%", "*", "", None]
NAMES = ["Ann", "Bo", " Ann", 'O"Neil', "Zoë", "", None]
STATUSES = [*OPEN_STATUSES, *CLOSED_STATUSES] * 2 + ["Pending", "", None]


class _DataGenerator:
    def __init__(self, seed: int):
        self.random = random.Random(seed)
        self.pick = self.random.choice
        self.wide = [
            self.random.sample(IDS[PRODUCTS], size) for size in (17, 18, 19, 22)
        ]

    def chance(self, probability: float) -> bool:
        return self.random.random() < probability

    def key(self, entity: Entity) -> str:
        return IDS[entity][1] if self.chance(1 / 3) else self.pick(IDS[entity])

    def time(self) -> datetime:
        if self.chance(0.25):
            return datetime(2023, 10, 1) + timedelta(
                seconds=self.random.uniform(0, 183 * 86400)
            )
        offsets = [0, 0, 0, -1e-6, 1e-6, 600, 601, 1200, 1800, -72 * 3600, 72 * 3600]
        return self.pick(BOUNDARY_TIMESTAMPS) + timedelta(seconds=self.pick(offsets))

    def order_date(self, around: datetime | None) -> str | None:
        if self.chance(0.15):
            return self.pick(BAD_TIMESTAMPS + EXTREME_TIMESTAMPS)
        timestamp = (
            around - timedelta(self.random.randint(-1, 8)) if around else self.time()
        )
        return f"{timestamp:%Y-%m-%d %H:%M:%S}"

    def basket(self) -> list | None:
        if self.chance(0.3):
            return self.pick([["P01", "P02"], ["P02", "P01", None, "P01"]])
        if self.chance(0.1):
            return self.pick([None, [], [None], [""], ["unknown"]])
        return [
            self.pick(IDS[PRODUCTS][:8] + IDS[PRODUCTS][-3:])
            for _ in range(self.pick([1, 6]))
        ]

    def item(self, entity: Entity, key: str, around: datetime | None = None) -> dict:
        pick = self.pick
        if entity is ORDERS:
            customer_id = (
                pick([None, "", "stranger"])
                if self.chance(0.15)
                else self.key(CUSTOMERS)
            )
            return {
                "orderid": key,
                "customerid": customer_id,
                "orderdate": self.order_date(around),
                "status": pick(STATUSES),
                "totalamount": pick(
                    [None, 0.0, -5.25, 0.1, 0.2, 10.1, 20.2, 98765432101.99]
                ),
                "itemcount": pick([None, 0.0, 1.0, 2.0, 2.5]),
                "productids": self.basket(),
                "shippingaddress": pick([None, "", "1 Made-up Lane\nFlat 2"]),
                "giftwrap": pick([None, True, False]),
            }
        if entity is PRODUCTS:
            return {
                "productid": key,
                "name": pick(NAMES),
                "category": pick(["Tools", "tools", " Tools", "A/B=%", "", " ", None]),
                "price": pick([None, 0.0, 10.1, 10.1, -10.1, 0.05, 999.99]),
                "stocklevel": pick(
                    [None, -9.9, 0.0, 0.0, 0.9, 1.0, 9.9, 10.0, 49.9, 50.0, 2e9]
                ),
                "description": pick([None, "", "sturdy steel", "Soft WOOL, soft"]),
                "sku": pick([None, "S1"]),
            }
        contact_index = self.random.randrange(30)
        phones = [f"+555 {contact_index:04d}", f"555-{contact_index + 1:04d}"]
        return {
            "customerid": key,
            "name": pick(NAMES),
            "email": pick(
                [
                    None,
                    " ",
                    f"m{contact_index}@shop.test",
                    f" M{contact_index}@shop.test",
                    "5550001",
                ]
            ),
            "region": pick(REGIONS),
            "joindate": pick(
                [None, "2023-02-30", "2023-1-5", "2023-10-31", "2024-01-01"]
            ),
            "phone": pick([None, "000-0000", "12345", *phones]),
            "address": pick([None, "2 Made-up Road"]),
        }

    def with_repeats(self, rows: Rows) -> Rows:
        rows = rows + self.random.choices(rows, k=len(rows) // 10) + [rows[0]] * 12
        return self.random.sample(rows, len(rows))

    def log(self, entity: Entity, size: int) -> Rows:
        rows = []
        for seq in range(-3, size):
            landed_at = self.time()
            metadata = {
                "seq": seq,
                "file_id": self.random.randrange(40),
                "landed_at": landed_at,
                "event_name": self.pick(
                    ["INSERT", "INSERT", "MODIFY", "MODIFY", "insert"]
                ),
                "event_timestamp": landed_at.isoformat(),
                "table_name": self.pick(
                    [entity.name] * 8 + ["returns", "Customers-ORDERS"]
                ),
            }
            rows.append(metadata | self.item(entity, self.key(entity)))
        if entity is ORDERS:
            for i, basket in enumerate(self.wide):
                rows[-1 - i] |= {"orderid": f"W{i}", "productids": basket}
        return self.with_repeats(rows)

    def some_items(
        self, entity: Entity, fraction: float, around: datetime | None = None
    ) -> Rows:
        keys = [
            key for key in IDS[entity] + ["extra-1", "extra-2"] if self.chance(fraction)
        ]
        return [self.item(entity, key, around) for key in keys]

    def stored(self, entity: Entity) -> Rows:
        rows = self.some_items(entity, 0.5, around=datetime(2023, 9, 30))
        processing_timestamps = ["2023-09-30T10:30", "2024-04-01T00:00:00.000000"]
        for row in rows:
            row["totalamount"] = row.get("totalamount") or 0.0
            row["price"] = row.get("price") or 0.0
            row["stocklevel"] = int(row.get("stocklevel") or 0)
            row["customer_name"], row["customer_region"] = self.pick(NAMES), self.pick(
                REGIONS
            )
            row["event_timestamp"] = "2023-09-30T10:00:00"
            row["processing_timestamp"] = self.pick(processing_timestamps)
        return rows

    def image(self, entity: Entity, key: str) -> dict:
        item = self.item(entity, key, around=datetime(2024, 4, 14))
        image = {}
        for name, type_tag in entity.attributes.items():
            value = item[name.lower()]
            if self.chance(0.1):
                image[name] = self.pick(EDGE_CASE_VALUES)
            elif value is not None and type_tag == "L":
                image[name] = {
                    "L": [{"NULL": True} if v is None else {"S": v} for v in value]
                }
            elif value is not None:
                image[name] = {type_tag: str(value) if type_tag == "N" else value}
        if self.chance(0.2):
            image[self.pick(["Extra", "status", "naïve.name"])] = self.pick(
                EDGE_CASE_VALUES
            )
            image["Untagged"] = "plain"
        if "CustomerID" in image:
            image["ReturnID"] = image["CustomerID"]
        return image

    def records(self, size: int) -> Rows:
        records, latest_images = [], {}
        for seq in range(2**62, 2**62 + size):
            entity = self.pick([ORDERS, *ENTITIES])
            key = self.key(entity)
            event = self.pick(["INSERT"] + ["MODIFY"] * 6 + ["REMOVE", "modify"])
            change = {"Keys": {entity.key_attribute: {"S": key}}}
            if event != "INSERT":
                old_image = latest_images.get((entity, key)) or self.image(entity, key)
                change["OldImage"] = dict(reversed(old_image.items()))
            latest_images[entity, key] = (
                None if event == "REMOVE" else self.image(entity, key)
            )
            if event != "REMOVE" and self.chance(0.95):
                is_malformed = self.chance(0.05)
                change["NewImage"] = (
                    self.pick([None, {}, "text", []])
                    if is_malformed
                    else latest_images[entity, key]
                )
            source_arn = (
                self.pick(EDGE_CASE_SOURCES)
                if self.chance(0.15)
                else f"src:table/{entity.name}/1"
            )
            record = {
                "seq": seq,
                "eventName": event,
                "eventSourceARN": source_arn,
                "dynamodb": change,
            }
            if self.chance(0.02):
                del record[self.pick(["eventName", "eventSourceARN"])]
            records.append(record)
        return self.with_repeats(records)

    def batches(self, size: int) -> Rows:
        records = self.records(size)
        payloads = list(BAD_PAYLOADS)
        while records:
            batch_size = self.random.randrange(6)
            batch_records = records[:batch_size]
            records = records[batch_size:]
            json_options = {
                "ensure_ascii": self.chance(0.5),
                "indent": self.pick([None, 1]),
            }
            text = json.dumps(
                {"Records": batch_records}, sort_keys=self.chance(0.5), **json_options
            )
            malformed_payloads = [
                text[:-1],
                text[: len(text) // 2],
                text + "x",
                text + text,
                f"[{text}]",
            ]
            payloads.append(
                self.pick(malformed_payloads) if self.chance(0.08) else f"{text}\n"
            )
        arrival_times = [
            datetime(2024, 4, 1),
            datetime(2024, 4, 14, 23, 59, 59, 999990),
        ]
        rows = [
            {
                "batch_id": batch_id,
                "received_at": self.pick(arrival_times),
                "payload": payload,
            }
            for batch_id, payload in enumerate(reversed(payloads))
        ]
        return self.with_repeats(rows)

    def runs(self, size: int) -> Rows:
        rows = []
        for run_id in range(size):
            started_at = self.time()
            last_processed = started_at - timedelta(
                hours=self.pick([-1, 0, 0.5, 72, 24 * 20])
            )
            marker = json.dumps({"last_processed": last_processed.isoformat()})
            marker = BAD_MARKERS[run_id] if run_id < len(BAD_MARKERS) else marker
            run = {
                "run_id": run_id,
                "started_at": started_at,
                "succeeded": self.chance(0.7),
            }
            rows.append(run | {"marker": marker})
        return rows

    def requests(self, entity: Entity, size: int) -> Rows:
        price_fractions = [
            None,
            Decimal("0.05"),
            Decimal("-0.1"),
            Decimal("0"),
            Decimal("0.0375"),
        ]
        rows = [
            {
                "update_id": update_id,
                entity.key: "unknown" if self.chance(0.05) else self.key(entity),
                "new_status": self.pick(
                    ["processing"] * 6 + ["pending", "shipped", "", None]
                ),
                "stock_change": self.pick([None, -20, -20, -1, 0, 3, 35]),
                "price_fraction": self.pick(price_fractions),
            }
            for update_id in range(size)
        ]
        return self.with_repeats(rows)


def generate_edge_case_tables(seed: int = 1) -> dict[str, Rows]:
    generator = _DataGenerator(seed)
    return {
        "change_batches": generator.batches(400),
        "bronze_orders": generator.log(ORDERS, 600),
        "bronze_products": generator.log(PRODUCTS, 200),
        "bronze_customers": generator.log(CUSTOMERS, 90),
        **{f"stored_{entity.name}": generator.stored(entity) for entity in ENTITIES},
        "source_customers": generator.some_items(CUSTOMERS, 0.85),
        "status_updates": generator.requests(ORDERS, 300),
        "product_updates": generator.requests(PRODUCTS, 150),
        "silver_runs": generator.runs(30),
    }


def write_rows(path: Path, table_name: str, rows: Rows) -> None:
    """Write a Parquet file atomically so that a running stream never reads a partial file."""
    path.parent.mkdir(parents=True, exist_ok=True)
    temp_path = path.with_name(f"_{path.name}")
    pq.write_table(
        pa.Table.from_pylist(rows, to_arrow_schema(TABLE_SCHEMAS[table_name])),
        temp_path,
    )
    temp_path.rename(path)


def write_shop(data_dir: Path, tables: dict[str, Rows]) -> str:
    """Write all shop tables to ``data_dir``. Tables missing from ``tables`` are written empty."""
    for name in TABLE_SCHEMAS:
        write_rows(data_dir / f"{name}.parquet", name, tables.get(name, []))
    return str(data_dir)
