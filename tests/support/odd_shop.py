"""Generate a small shop dataset with a high rate of edge cases and invalid data.

All names, emails and malformed strings are synthetic. IDs, timestamps and strings are drawn from
small pools, so that ties, collisions and boundary values are common.
"""

import json
import random
from datetime import datetime, timedelta
from decimal import Decimal

from docmirror.defaults import RUN_TIME, WATERMARK
from docmirror.schemas import TIME_COLUMNS
from tests.support.tables import Rows

TICK = timedelta(microseconds=1)

_BOUNDARY_TIMES = (
    WATERMARK,
    WATERMARK - timedelta(minutes=10),
    RUN_TIME,
    RUN_TIME + timedelta(minutes=10),
    datetime(2025, 4, 1),
    datetime(2025, 6, 20),
    datetime(2025, 6, 30),
)
_OLD_TIMES = (
    datetime(1969, 12, 31, 23, 59, 59, 500000),
    datetime(2024, 11, 3, 1, 30, 0, 120000),
    datetime(2025, 1, 5, 8),
    # Falls in the DST gap in New York, the time zone of the test session.
    datetime(2025, 3, 9, 2, 30),
)
_TEXTS = (
    "",
    " ",
    "Ann",
    "ann",
    'quote " slash / back \\u00AB',
    "line\nbreak\ttab\r\x01\x7f",
    "Zoë",
    "Zoe\u0308",
    "Юлия \u2028 😀",
    "null",
)
_STATUSES = (
    "pending",
    "processing",
    "completed",
    "completed",
    "cancelled",
    "Completed ",
    "",
    None,
)
_BAD_TIMES = (
    "",
    "never",
    "2025-02-30T10:00:00",
    "2025-06-01T24:00:00",
    "2025-06-01T10:00:60",
    "2025-06-01 10:00:00",
    "2025-06-01T10:00:00Z",
    "2025-06-01T10:00:00.",
    "2025-06-01T10:00:00.1234567",
    "2025-06-01T10:00:00\n",
)
_PRICES = ("0.00", "0.05", "12.50", "100.00", "-3.10", "99999999.99")
_PRICE_TEXTS = (
    *(
        "7",
        " 15.00 ",
        "-3.125",
        "0.005",
        "-0.004",
        "1.2300",
        "000000000012.5",
        "1." + "9" * 60,
    ),
    *("99999999.994", "99999999.995", "-100000000", "9" * 50),
    *("", "1e3", "+1", ".5", "5.", "12,50", "\t1", "1\n", "١٢", None),
)
_QUANTITIES = (1, 1, 2, 3, 0, -4, 2**31 - 1, -(2**31))
_QUANTITY_TEXTS = (
    "1",
    "2",
    "-0",
    "007",
    "-2147483648",
    "2147483648",
    " 1",
    "+1",
    "1.0",
    "",
    None,
)
_BAD_JSON_OBJECTS = (
    None,
    "",
    "[]",
    "[{}]",
    "null",
    '"text"',
    '{"status": "pen',
    "{} {}",
    "{},{}",
)


def make_edge_case_shop(seed: int) -> dict[str, Rows]:
    """Generate all input tables deterministically from ``seed``."""
    return _ShopGenerator(seed).tables()


class _ShopGenerator:
    def __init__(self, seed: int):
        self.random = random.Random(seed)
        self.pick = self.random.choice
        self.customer_ids = [-101, -1, 0, *range(1, 36), 99, 100, 10_000, 2**53 + 1]
        self.order_ids = [-7, 0, *range(1, 150), 2**40]
        self.product_ids = [-2, *range(1, 13), 2**35]

    def tables(self) -> dict[str, Rows]:
        customers = [
            {"id": key, **self.customer()} for key in self.most(self.customer_ids)
        ]
        orders = [{"id": key, **self.order()} for key in self.most(self.order_ids)]
        products = [
            {"id": key, **self.product()} for key in self.most(self.product_ids)
        ]
        lines = [
            {"order_id": order_id, "product_id": product_id, **self.line()}
            for order_id in self.order_ids
            for product_id in self.random.sample(
                self.product_ids, self.pick((0, 1, 2, 4))
            )
        ]
        tables = {
            "shop_customers": customers,
            "shop_orders": orders,
            "shop_products": products,
            "shop_order_products": lines,
            "customer_docs": self.documents(customers, orders, lines, products),
            "customer_changes": self.feed(120, self.customer_image),
            "order_changes": self.feed(300, self.order_image),
            "shop_statements": self.redelivered(
                self.numbered("statement_id", 500, self.statement)
            ),
            "new_customers": self.numbered("line_no", 70, self.new_customer),
            "new_products": self.numbered("line_no", 90, self.new_product),
            "new_orders": self.numbered("line_no", 70, self.new_order),
            "sync_runs": self.numbered("run_id", 40, self.run),
        }
        for rows in tables.values():
            self.random.shuffle(rows)
        return tables

    def chance(self, probability: float) -> bool:
        return self.random.random() < probability

    def maybe(self, value, probability: float = 0.9):
        return value if self.chance(probability) else None

    def most(self, ids: list[int]) -> list[int]:
        return [key for key in ids if key == 1 or self.chance(0.85)]

    def skewed(self, ids: list[int]) -> int:
        return 1 if self.chance(1 / 3) else self.pick(ids)

    def numbered(self, key: str, count: int, make_row) -> Rows:
        return [
            {key: row_id, **make_row()}
            for row_id in self.random.sample(range(-5, 999), count)
        ]

    def redelivered(self, rows: Rows) -> Rows:
        return rows + self.random.choices(rows, k=len(rows) // 5) + rows[:1] * 20

    def time(self) -> datetime:
        if self.chance(0.6):
            return self.pick(_OLD_TIMES)
        return self.pick(_BOUNDARY_TIMES) + self.pick((-1, 0, 1)) * TICK

    def feed_time(self) -> datetime:
        start = self.pick(
            (RUN_TIME, datetime(2025, 7, 1, 23, 40), datetime(2025, 7, 7, 11, 45))
        )
        return (
            start
            + timedelta(seconds=150 * self.pick(range(16)))
            + self.pick((0, 0, 1)) * TICK
        )

    def times(self, make_timestamp) -> dict:
        non_null_rates = zip(TIME_COLUMNS, (0.9, 0.9, 0.2))
        return {
            column: self.maybe(make_timestamp(), rate)
            for column, rate in non_null_rates
        }

    def time_text(self, timestamp: datetime | None) -> str | None:
        if self.chance(0.1):
            return self.maybe(self.pick(_BAD_TIMES))
        if timestamp is None:
            return None
        return (
            timestamp.isoformat().rstrip("0")
            if timestamp.microsecond
            else timestamp.isoformat()
        )

    def email(self) -> str:
        email = f"user{self.pick(range(30))}@shop.example"
        edge_cases = (
            email.upper(),
            f" {email} ",
            f"{email}\t",
            "É@a@b",
            "é@a@b",
            "x@",
            "none",
            "",
            " ",
        )
        return self.pick(edge_cases) if self.chance(0.25) else email

    def text_near(self, limit: int, default: str | None) -> str | None:
        edge_cases = (
            "😀" * limit,
            "x" * limit + " ",
            "e\u0301" * (limit // 2) + "e",
            None,
        )
        return self.pick(edge_cases) if self.chance(0.2) else default

    def customer(self) -> dict:
        return {
            "name": self.pick(_TEXTS),
            "email": self.email(),
            **self.times(self.time),
        }

    def order(self) -> dict:
        customer_id = self.maybe(self.skewed(self.customer_ids))
        return {
            "customer_id": customer_id,
            "status": self.pick(_STATUSES),
            **self.times(self.time),
        }

    def product(self) -> dict:
        text_fields = {
            "name": self.pick(_TEXTS),
            "description": self.maybe(self.pick(_TEXTS)),
        }
        return {
            **text_fields,
            "price": Decimal(self.pick(_PRICES)),
            **self.times(self.time),
        }

    def line(self) -> dict:
        return {
            "quantity": self.pick(_QUANTITIES),
            "price_at_time": Decimal(self.pick(_PRICES)),
        }

    def documents(
        self, customers: Rows, orders: Rows, lines: Rows, products: Rows
    ) -> Rows:
        """Build documents for most customers plus a few orphans, and corrupt many of them."""
        catalog = {
            row["id"]: {"name": row["name"], "price": row["price"]} for row in products
        }
        matched_lines = [row for row in lines if row["product_id"] in catalog]
        enriched_lines = [
            {**row, **catalog[row["product_id"]]} for row in matched_lines
        ]
        profiles = {row["id"]: row for row in customers}

        def embed_order(order: dict, error_rate: float) -> dict:
            id_variants = (
                {"order_id": order["id"]},
                {"id": order["id"], "customer_id": 1},
            )
            items = [row for row in enriched_lines if row["order_id"] == order["id"]]
            return {
                **self.pick((*id_variants, {"order_id": order["id"], "id": 1})),
                **{
                    column: self.time_text(self.maybe(self.time()))
                    for column in TIME_COLUMNS[:2]
                },
                "deleted_at": self.time_text(order["deleted_at"]),
                "status": order["status"],
                "products": self.damaged(
                    items, lambda: self.pick(enriched_lines), error_rate
                ),
            }

        def build_document(key: int) -> dict:
            error_rate = 0.2 if key == 1 else self.pick((0, 0, 0.05, 0.2))
            profile = (
                profiles[key]
                if key in profiles and self.chance(0.6)
                else self.customer()
            )
            customer_orders = [row for row in orders if row["customer_id"] == key]
            embedded = [
                embed_order(row, error_rate)
                for row in customer_orders
                if error_rate or not row["deleted_at"]
            ]
            order_pool = [*orders, {**orders[0], "id": 777}]
            return {
                "_id": key,
                "id": self.maybe(key),
                **{
                    name: self.maybe(profile[name], 1 - error_rate)
                    for name in ("name", "email")
                },
                **{column: self.time_text(profile[column]) for column in TIME_COLUMNS},
                "synced_at": self.time_text(self.time()),
                "_hash": "stale",
                "support_note": self.maybe(self.pick(_TEXTS), 0.5),
                "orders": self.damaged(
                    embedded,
                    lambda: embed_order(self.pick(order_pool), error_rate),
                    error_rate,
                ),
            }

        return [build_document(key) for key in self.most(self.customer_ids)]

    def damaged(self, items: Rows, make_extra_item, error_rate: float) -> list | None:
        """Return ``items`` shuffled, with random drops, duplicates, extra items and nulls."""
        result = [item for item in items if not self.chance(error_rate)]
        result += [item for item in items if self.chance(error_rate)]
        result += [make_extra_item() for _ in range(2) if self.chance(error_rate)]
        result = [
            {
                name: self.maybe(value, 1 - error_rate / 2)
                for name, value in item.items()
            }
            for item in result
        ]
        result += [None] * self.chance(0.2) + [{}] * self.chance(error_rate)
        self.random.shuffle(result)
        return result or self.maybe([], 0.5)

    def feed(self, count: int, make_image) -> Rows:
        def make_change() -> dict:
            return {
                **make_image(),
                "committed_at": self.feed_time(),
                **self.times(self.feed_time),
            }

        return self.redelivered(self.numbered("change_id", count, make_change))

    def customer_image(self) -> dict:
        return {"customer_id": self.skewed(self.customer_ids[:25]), **self.customer()}

    def order_image(self) -> dict:
        return {"order_id": self.skewed(self.order_ids[::2]), **self.order()}

    def statement(self) -> dict:
        all_fields = {
            "name": self.text_near(self.pick((100, 200)), self.pick(_TEXTS)),
            "email": self.text_near(150, self.email()),
            "status": self.text_near(50, self.pick(_STATUSES)),
            "price": self.pick(_PRICE_TEXTS),
            "quantity": self.pick(_QUANTITY_TEXTS),
            "Status": "ignored",
        }
        sampled_fields = {
            name: value for name, value in all_fields.items() if self.chance(0.6)
        }
        fields_json = json.dumps(sampled_fields, ensure_ascii=self.chance(0.5))
        tables = (
            "customers",
            "customers",
            "orders",
            "products",
            "order_products",
            "Orders",
        )
        return {
            "executed_at": self.time(),
            "table_name": self.pick(tables),
            "verb": self.pick(
                ("update", "update", "update", "insert", "delete", "UPDATE")
            ),
            "customer_id": self.maybe(self.skewed(self.customer_ids)),
            "order_id": self.maybe(self.skewed(self.order_ids[:12] + [500, 501, 502])),
            "product_id": self.maybe(self.pick(self.product_ids)),
            "fields": self.pick(_BAD_JSON_OBJECTS) if self.chance(0.1) else fields_json,
        }

    def new_customer(self) -> dict:
        return {
            "name": self.text_near(100, self.pick(_TEXTS)),
            "email": self.text_near(150, self.email()),
            "created_at": self.maybe(self.time(), 0.7),
        }

    def new_product(self) -> dict:
        name = self.text_near(200, self.pick(_TEXTS))
        return {**self.product(), "name": name, "price": self.pick(_PRICE_TEXTS)}

    def new_order(self) -> dict:
        def make_item() -> dict | None:
            product = self.pick(self.product_ids)
            quantity = self.pick(_QUANTITIES)
            return self.maybe(
                {"product_id": self.maybe(product), "quantity": self.maybe(quantity)}
            )

        basket = self.maybe([make_item() for _ in range(self.pick((0, 1, 2, 3, 5)))])
        status = self.text_near(50, self.pick(_STATUSES))
        return {**self.order(), "status": status, "basket": basket}

    def run(self) -> dict:
        state_key = "last_sync" if self.chance(0.9) else "last_run"
        state = json.dumps({state_key: self.time_text(self.feed_time())})
        return {
            "started_at": self.feed_time(),
            "outcome": self.pick(("ok", "ok", "ok", "OK", "failed", None)),
            "state_text": self.pick(_BAD_JSON_OBJECTS) if self.chance(0.15) else state,
        }
