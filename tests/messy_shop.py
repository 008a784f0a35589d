"""Synthetic shop data made up of edge cases. All people and malformed files are fictional.

Values are sampled from small pools, so nulls, duplicates, ties, near-duplicate ids and boundary
timestamps are common.
"""

from __future__ import annotations

import csv
import io
import json
import random
from datetime import date, datetime, timedelta

from tests.support import at, make_landing_row

ONE_MICROSECOND = timedelta(microseconds=1)

ORDER_IDS = [f"o{number}" for number in range(70)] + ["O1", " o1", ""]
CUSTOMER_IDS = [f"c{number}" for number in range(24)] + ["C1", "", "v1"]
PRODUCT_IDS = [f"p{number}" for number in range(16)] + ["P1", "", "ｐ", "😀"]
VISITOR_IDS = [f"v{number}" for number in range(12)] + ["", "c1"]
NAMES = [
    None,
    "",
    " ",
    "Ann",
    "ann ",
    "Anne",
    "Anna",
    "Nan",
    "Änn",
    "A😀n",
    "A",
    "B",
    "x" * 300,
]
COUNTRIES = [None, "", "NA", "na ", "DE"]
SEGMENTS = [None, "Trade", "trade", "Student"]
CATEGORIES = [None, "Toys", "Toys", "Toys", "toys"]
TEXTS = [None, "", "  ", 'a "b", c', "line\nbreak", "back\\slash", "crème 📦", "#1"]
ORDER_TIMES = [
    *(
        None,
        "",
        "pending",
        "2026-02-30",
        "03/01/2026",
        " 2026-03-01",
        "1970-01-01T00:00:00Z",
    ),
    *(
        "2026-03-01",
        "2026-03-05T23:30:00-05:00",
        "2026-03-06 10:00:00",
        "2052-01-01T00:00:00Z",
    ),
]
ORDER_DATES = [
    *(None, date(1970, 1, 1), date(2024, 1, 1), date(2024, 2, 29), date(2024, 12, 30)),
    *(date(2025, 3, 31), date(2025, 7, 5), date(2025, 9, 30), date(2025, 10, 1)),
    *(date(2025, 12, 29), date(2025, 12, 30), date(2026, 1, 1), date(2026, 3, 7)),
    *(date(2026, 3, 15), date(2052, 1, 1)),
]
EVENT_TYPES = [
    *["product_view"] * 5,
    *["add_to_cart", "search"] * 3,
    *(
        "remove_from_cart",
        "checkout",
        "checkout",
        "purchase",
        "page_view",
        "PURCHASE",
        None,
    ),
]
CHANNELS = [None, None, None, None, "direct", "email", "social", "start", "bought", ""]
SEARCHES = [None, "", " \t", "Red  hat", " red\that ", "CRÈME", "crème", "creme"]
MALFORMED_JSON = [
    '{"order_id": "o1", "cus',
    "gateway timed out",
    "7",
    "null",
    "[1]",
    "{} {}",
    "{}]",
]

# Load times straddle midnight and a daylight saving time transition, with gaps between load days.
LOAD_TIMES = [
    at("2026-03-01") + timedelta(days=day) + offset
    for day in (0, 1, 6, 7, 8, 9, 10, 15)
    for offset in (-ONE_MICROSECOND, timedelta(0), timedelta(hours=1))
]


class _Generator:
    def __init__(self, seed: int) -> None:
        self.random = random.Random(seed)
        self.pick = self.random.choice

    def some_id(self, pool: list[str]) -> str | None:
        """Sample a nullable id from the pool. The first is a hot key with about a third of draws."""
        return self.random.choices([pool[0], None, self.pick(pool)], [6, 1, 13])[0]

    def orders(self) -> dict:
        return {
            "order_id": self.some_id(ORDER_IDS),
            "customer_id": self.some_id(CUSTOMER_IDS),
            "order_timestamp": self.pick(ORDER_TIMES),
            "order_status": self.pick([None, "placed", "Placed", "shipped"]),
        }

    def order_lines(self) -> dict:
        return {
            "order_id": self.some_id(ORDER_IDS),
            "line_number": self.pick([None, 1, 2, 3, 4, 5]),
            "product_id": self.some_id(PRODUCT_IDS),
            "quantity": self.pick([None, -2, 0, 1, 1, 3]),
            "unit_price": self.pick([None, 0.0, 1.005, 2.5, 2.5, 19.99]),
        }

    def customers(self) -> dict:
        return {
            "customer_id": self.some_id(CUSTOMER_IDS),
            "customer_name": self.pick(NAMES),
            "country": self.pick(COUNTRIES),
            "customer_segment": self.pick(SEGMENTS),
            "email": self.pick(
                [None, None, "", " ", "a@shop.example", " A@shop.example", "ann"]
            ),
        }

    def products(self) -> dict:
        return {
            "product_id": self.some_id(PRODUCT_IDS),
            "product_name": self.pick(TEXTS),
            "category": self.pick(CATEGORIES),
            "subcategory": self.pick([None, "Kites", "Dolls"]),
            "description": self.pick(TEXTS),
        }

    def clickstream(self) -> dict:
        event_ts = (
            at(self.pick(["2026-03-01", "2026-03-07", "2026-03-08"]))
            + timedelta(minutes=15 * self.random.randint(-24, 24))
            + self.pick([-1, 0, 0, 0, 1]) * ONE_MICROSECOND
        )
        context = {"device": self.pick([None, "phone"]), "page_path": self.pick(TEXTS)}
        return {
            "event_id": self.pick([None, *[2**40 + self.random.randrange(900)] * 19]),
            "visitor_id": self.some_id(VISITOR_IDS),
            "customer_id": self.pick([*[None] * 40, self.pick(CUSTOMER_IDS)]),
            "event_ts": self.pick([None, *[event_ts] * 19]),
            "event_type": self.pick(EVENT_TYPES),
            "product_id": self.some_id(PRODUCT_IDS),
            "order_id": self.some_id(ORDER_IDS),
            "channel": self.pick(CHANNELS),
            "search_text": self.pick(SEARCHES),
            "context": self.pick([None, context, context]),
        }

    def deletions(self) -> dict:
        id_pools = {
            "orders": ORDER_IDS[1:],
            "customers": CUSTOMER_IDS[1:],
            "products": PRODUCT_IDS,
        }
        source = self.pick(list(id_pools))
        return {
            "deletion_id": self.random.randrange(2**40),
            "source_name": self.pick([*[source] * 4, source.upper(), "orders", None]),
            "record_id": self.some_id(id_pools[source]),
        }

    def table(self, source: str, num_rows: int) -> list[dict]:
        """Generate `num_rows` rows with ingestion metadata, plus 10% exact duplicates."""
        rows = [
            getattr(self, source)()
            | {
                "_ingested_at": self.pick(LOAD_TIMES),
                "_source_file": self.pick(["a", "b", "B"]),
            }
            for _ in range(num_rows)
        ]
        return rows + self.random.sample(rows, num_rows // 10)

    def keyed_table(self, source: str, key_column: str, pool: list[str]) -> list[dict]:
        """Sample two thirds of the ids in the pool and generate one row for each."""
        ids = self.random.sample(pool, 2 * len(pool) // 3)
        return [self.table(source, 1)[0] | {key_column: record_id} for record_id in ids]

    def file(self, source: str, file_index: int, extension: str) -> dict:
        records = [getattr(self, source)() for _ in range(self.pick([0, 1, 6]))]
        body = (
            self.csv_body(records)
            if extension == "csv"
            else self.json_body(records, extension)
        )
        landed_at = self.pick(["2026-04-02", "2026-04-16", "2026-04-20"])
        return make_landing_row(
            f"{source}/{file_index} é+%20.{extension}", body, landed_at
        )

    def csv_body(self, records: list[dict]) -> str:
        buffer = io.StringIO()
        if records:
            rows = [
                records[0],
                *(record.values() for record in records),
                ["rows", len(records)],
            ]
            csv.writer(buffer, lineterminator="\n").writerows(rows)
        return buffer.getvalue()

    def json_body(self, records: list[dict], extension: str) -> str:
        json_records = [
            json.dumps(
                record
                | {
                    self.pick(["new", "New"]): self.pick(
                        [None, 1, "1", True, [], {"a": 1}]
                    )
                },
                default=datetime.isoformat,
                ensure_ascii=self.pick([True, False]),
            )
            for record in records
        ]
        if extension == "jsonl":
            lines = [
                *json_records,
                self.pick(["", " \t"]),
                self.pick([*MALFORMED_JSON, "[{}]", ""]),
            ]
            return self.pick(["\n", "\r\n"]).join(self.random.sample(lines, len(lines)))
        array = "\n[" + ",\n".join(json_records) + "]\n"
        return self.pick(
            [*[array] * 3, array[:-3], "", *json_records[:1], self.pick(MALFORMED_JSON)]
        )


def generate_dirty_tables(seed: int) -> dict[str, list[dict]]:
    """Generate rows for all input tables, keyed by table name."""
    generator = _Generator(seed)
    row_counts = dict(
        orders=200, order_lines=200, customers=60, products=40, clickstream=1200
    )
    source_formats = [
        (source, extension) for source in row_counts for extension in ("json", "jsonl")
    ]
    return {
        **{
            f"bronze_{source}": generator.table(source, num_rows)
            for source, num_rows in row_counts.items()
        },
        "silver_orders": [
            row
            | {
                "customer_id": generator.pick(CUSTOMER_IDS),
                "order_date": generator.pick(ORDER_DATES),
            }
            for row in generator.keyed_table("orders", "order_id", ORDER_IDS)
        ],
        "silver_order_lines": generator.table("order_lines", 900),
        "silver_customers": generator.keyed_table(
            "customers", "customer_id", CUSTOMER_IDS
        ),
        "silver_products": generator.keyed_table("products", "product_id", PRODUCT_IDS),
        "landing_files": [
            generator.file(source, file_index, extension)
            for source, extension in [*source_formats, ("products", "csv")]
            for file_index in range(6)
        ],
        "bronze_deletions": generator.table("deletions", 40),
    }
