"""A small, fully synthetic shop dataset covering the edge cases that the table schemas allow.

Values have low cardinality, so ties are common. Keys are skewed: a third of the rows share one customer, product or
order. Nullable columns are often null, some foreign keys are orphaned, and timestamps fall on period boundaries.
"""

import json
from datetime import datetime, timedelta
from decimal import Decimal
from random import Random

EDGE_CASE_STRINGS = [
    "",
    " ",
    "  padded  ",
    'say "hi", twice',
    '"',
    '""',
    "back\\slash\\",
    '\\"',
    "two\nlines",
    "carriage\rreturn",
    "both\r\nkinds\n",
    "\ttab",
    "#comment",
    "null",
    "\\N",
    "nul\x00byte",
    "\ufeffmarked",
    "e\u0301 and \u00e9",
    "\u2028\u0085",
    "\U0001f9fa" * 255,
]
CATEGORIES = [
    "Books",
    "Books",
    "Books",
    "books",
    "Books ",
    "Toys",
    "N/A",
    "",
    "\uff5e",
    "\U0001f9fa",
    None,
]
STATUSES = (
    ["completed"] * 14
    + ["pending"] * 3
    + ["cancelled", "Completed", "completed ", "", "x" * 51, None]
)
AMOUNTS = [
    Decimal(text)
    for text in (
        "0.00",
        "0.01",
        "10.00",
        "10.00",
        "10.00",
        "-10.00",
        "19.99",
        "99999999.99",
    )
]
BOUNDARY_TIMESTAMPS = [
    datetime(*day) + timedelta(microseconds=offset)
    for day in (
        (2023, 1, 1),
        (2024, 1, 1),
        (2024, 3, 1),
        (2024, 9, 8),
        (2025, 1, 1),
        (2025, 4, 1),
        (2025, 5, 1),
    )
    for offset in (-1, 0, 60_000_000, 120_000_001)
] + [datetime(2019, 6, 15), datetime(2026, 2, 3)]
CUSTOMER_IDS = [-(2**63), -7, 0, *range(1, 60), 2**63 - 1]
PRODUCT_IDS = [-5, 0, *range(1, 330), 2**63 - 1]


class _RandomDataGenerator(Random):
    def maybe(self, value):
        return None if self.random() < 0.08 else value

    def key(self, keys):
        """Return a skewed key: `keys[0]` a third of the time, and occasionally a null or orphaned key."""
        return (
            keys[0]
            if self.random() < 1 / 3
            else self.maybe(self.choice([*keys, 777_777]))
        )

    def moment(self):
        random_timestamp = datetime(2023, 10, 1) + timedelta(
            microseconds=self.randrange(570 * 86_400 * 10**6)
        )
        return self.maybe(
            self.choice(BOUNDARY_TIMESTAMPS)
            if self.random() < 0.4
            else random_timestamp
        )

    def sent_at(self):
        minutes = self.choice([0, 60, 61, 480]) + 1_440 * self.randrange(4)
        return datetime(2025, 5, 1) + timedelta(
            minutes=minutes, microseconds=self.choice([0, 0, 1])
        )

    def email(self):
        address = f"user{self.randrange(110)}@shop.example"
        return self.choice(
            [
                address,
                address,
                address,
                address.upper(),
                f" {address} ",
                f"\u00c9{address}",
                "",
                " ",
            ]
        )

    def customer(self, id):
        return (
            id,
            self.email(),
            self.choice(EDGE_CASE_STRINGS),
            self.maybe(self.choice(EDGE_CASE_STRINGS[:4])),
            self.moment(),
        )

    def product(self, id):
        stock = self.maybe(self.choice([-3, 0, 0, 1, 2, 7, 30, 90, 2**31 - 1]))
        return (
            id,
            self.choice(EDGE_CASE_STRINGS),
            self.choice(CATEGORIES),
            self.choice(AMOUNTS[:-1]),
            stock,
        )

    def order(self, id):
        return (
            id,
            self.key(CUSTOMER_IDS),
            self.moment(),
            self.choice(STATUSES),
            self.maybe(self.choice(AMOUNTS)),
        )

    def line(self, id, order_ids):
        quantity = self.choice([-2, -1, 0, 1, 1, 1, 1, 2, 3, 1_000_000])
        return (
            id,
            self.key(order_ids),
            self.key(PRODUCT_IDS[:9]),
            quantity,
            self.choice(AMOUNTS),
        )

    def damaged(self, row, keep=0):
        """Randomly inject nulls and oversized strings into a row, leaving the first `keep` fields unchanged."""
        return *row[:keep], *(
            (
                "y" * 256
                if isinstance(value, str) and self.random() < 0.04
                else self.maybe(value)
            )
            for value in row[keep:]
        )

    def delivered(self, rows):
        """Simulate a feed: append sent timestamps, duplicate some rows once and one row many times, then shuffle."""
        rows = [(*row, self.sent_at()) for row in rows]
        rows += self.sample(rows, len(rows) // 5) + rows[:1] * (len(rows) // 2)
        return self.sample(rows, len(rows))


def _generate_large_orders(rng: _RandomDataGenerator) -> tuple[list, list]:
    """Generate seven orders and their line items, with each order covering most of the product catalogue."""
    orders = [
        (9_000 + n, 5, datetime(2025, 2, 1 + n), "completed", Decimal("1.00"))
        for n in range(7)
    ]
    order_product_pairs = [
        (order[0], product_id)
        for order in orders
        for product_id in rng.sample(PRODUCT_IDS, 258)
    ]
    return orders, [
        (100_000 + n, *pair, 1, Decimal("1.00"))
        for n, pair in enumerate(order_product_pairs)
    ]


def _generate_dump_line(rng: _RandomDataGenerator, id: int) -> str:
    _, customer_id, order_date, status, total = rng.order(id)
    fields = {
        "id": id,
        "customer_id": customer_id,
        "order_date": order_date and order_date.isoformat(),
        "status": status,
        "total_amount": None if total is None else str(total),
    }
    text = json.dumps(fields, separators=rng.choice([(",", ":"), (", ", ": ")]))
    return rng.choice([text] * 6 + [text[:-3], text + text, ""])


def generate_edge_case_tables(seed: int) -> dict[str, list[tuple]]:
    rng = _RandomDataGenerator(seed)
    order_ids = [2**63 - 1, -(2**63), *range(900)]
    feed_order_ids = list(range(1_000, 880, -1))
    large_orders, large_order_items = _generate_large_orders(rng)
    hot_key_order = (
        order_ids[0],
        3,
        datetime(2025, 3, 31, 23, 59),
        "completed",
        Decimal("5.00"),
    )
    ops = ["update"] * 4 + ["insert", "delete", "delete", "DELETE"]
    return {
        "shop_customers": [rng.customer(id) for id in CUSTOMER_IDS],
        "shop_products": [rng.product(id) for id in PRODUCT_IDS],
        "shop_orders": [hot_key_order, *map(rng.order, order_ids[1:]), *large_orders],
        "shop_order_items": [rng.line(id, order_ids) for id in range(7_000)]
        + large_order_items,
        "customer_feed": rng.delivered(
            [
                (n, *rng.damaged(rng.customer(rng.randrange(30, 110))))
                for n in range(150)
            ]
        ),
        "product_feed": rng.delivered(
            [
                (n, *rng.damaged(rng.product(rng.randrange(310, 350))))
                for n in range(120)
            ]
        ),
        "order_feed": rng.delivered([rng.order(id) for id in feed_order_ids]),
        "order_item_feed": rng.delivered(
            [
                rng.damaged(rng.line(id, feed_order_ids), keep=1)
                for id in range(6_980, 7_400)
            ]
        ),
        "order_changes": rng.delivered(
            [
                (n - 9, rng.choice(ops), *rng.order(rng.key(range(850, 930)) or 0))
                for n in range(300)
            ]
        ),
        "order_dump_lines": [
            (id, rng.choice(EDGE_CASE_STRINGS[:4]), _generate_dump_line(rng, id))
            for id in range(200)
        ],
    }
