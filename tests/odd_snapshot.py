"""Generate a small synthetic test snapshot in which nearly every row is an edge case.

Values are drawn from short lists to produce frequent ties, duplicates and collisions.
"""

from __future__ import annotations

import csv
import io
import random
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

from tests.support import write_snapshot
from tillhouse.schema import FEED_FIELDS

COMBINING_ACUTE = "\N{COMBINING ACUTE ACCENT}"
STORES = [
    "King St",
    "KING ST",
    'O\'Neil, "Upper"',
    "Café",
    f"Cafe{COMBINING_ACUTE}",
    "",
    "a/b=%",
    "New",
]
PRODUCTS = [
    "cappuccino",
    "Cappuccíno",
    "tea",
    '12" pie',
    "",
    "🌿",
    "ﬁg",
    "bun",
    "unheard of",
]
REPRESENTATIVES = ["Ann", "ANN", "Bo\\", "", "King St", "New"]
CLIENTS = [
    *[
        "Walk-in Guest",
        "NULL",
        "",
        " padded ",
        "two\nlines",
        "cr\r\nlf",
        "x" * 255,
        "#hash",
    ],
    *[
        "Zoë",
        "zoe",
        "ZOE",
        "Zo e",
        "Zo  e",
        "Ёж",
        "еж",
        "🌿",
        "ab",
        "ba",
        "abc",
        "bbc",
        "bbcd",
    ],
    *["Stranger", "stranger", "\N{FULLWIDTH LATIN SMALL LETTER A}", "😀" * 255],
]
PRICES = ["4.50", "4.50", "4.00", "0.00", "-0.50", "99999999.99"]
DATES = [
    date(2024, 1, 31) + timedelta(days)
    for days in (0, 1, 15, 29, 30, 45, 200, 250, 310, 335)
]
PADDING = [
    "",
    "",
    "",
    "",
    " ",
    "\t",
    "\x1f",
    "\N{NO-BREAK SPACE}",
    "\N{IDEOGRAPHIC SPACE}",
    "\n",
]
EDGE_CASE_VALUES = {
    "transaction_id": ["i" * 128, "i" * 129, "007", "7", "T1"],
    "transaction_date": [
        "2024-2-9",
        "2023-02-29",
        "0000-01-01",
        "0001-1-1",
        "9999-12-31",
        "2024",
    ],
    "price": [
        "1.005",
        "-1.005",
        ".5",
        "5.",
        "35E-1",
        "1e8",
        "99999999.995",
        "NaN",
        "1_0",
        "4,50",
    ],
}


def write_edge_case_snapshot(folder: Path, seed: int = 0) -> str:
    rng = random.Random(seed)
    choice = rng.choice
    catalog = [(store_id, name) for store_id in range(-1, 8) for name in PRODUCTS[:-1]]
    catalog = [
        (0, "cappuccino"),
        *rng.sample(sorted(set(catalog) - {(0, "cappuccino")}), 45),
    ]

    def generate_fact_row(number: int) -> tuple:
        product_id = choice([0, rng.randrange(50)])
        store_id = choice(
            [0, rng.randrange(-1, 9), catalog[product_id % len(catalog)][0]]
        )
        client_id = choice([-3, rng.randrange(-3, 25), rng.randrange(-3, 25)])
        return (
            f"t{number}",
            choice(DATES),
            product_id,
            store_id,
            client_id,
            rng.randrange(5),
        )

    def generate_staging_row(number: int) -> tuple:
        names = (
            choice(["King St", choice(STORES)]),
            choice(REPRESENTATIVES),
            choice(CLIENTS),
        )
        product = choice(["cappuccino", choice(PRODUCTS)])
        return f"t{number}", choice(DATES), product, Decimal(choice(PRICES)), *names

    def generate_raw_fields() -> list[str | None]:
        sale = generate_staging_row(choice([1500, *rng.sample(range(800, 1500), 4)]))
        fields = [choice(PADDING) + str(value) + choice(PADDING) for value in sale]
        for i, name in enumerate(FEED_FIELDS):
            if rng.random() < 0.06:
                fields[i] = choice(
                    [None, "", " ", "y" * 256, *EDGE_CASE_VALUES.get(name, ())]
                )
        return fields

    def generate_csv_text() -> str:
        column_order = rng.sample(range(7), choice([7, 7, 7, 6]))
        buffer = io.StringIO()
        quoting, line_end = choice([(csv.QUOTE_ALL, "\n"), (csv.QUOTE_MINIMAL, "\r\n")])
        writer = csv.writer(buffer, quoting=quoting, lineterminator=line_end)
        writer.writerow([*(FEED_FIELDS[i] for i in column_order), "note"])
        for fields in (generate_raw_fields() for _ in range(choice([0, 10, 30]))):
            writer.writerow(
                [*(fields[i] for i in column_order), "a", "b"][
                    : choice([0, 3, 8, 8, 8, 9])
                ]
            )
        return choice([buffer.getvalue(), buffer.getvalue().removesuffix(line_end)])

    start = datetime(2024, 2, 5, 23)
    feed = [
        (3 * i, rng.randrange(6), start + timedelta(hours=i), *generate_raw_fields())
        for i in range(700)
    ]
    texts = ["", "\n", *(generate_csv_text() for _ in range(16))]
    reports = [
        None,
        *(f"get_customers_sort{suffix}" for suffix in ("", "_optim", "_ties")),
        "",
    ]
    return write_snapshot(
        folder,
        dim_stores=enumerate(STORES[:-1]),
        dim_reps=enumerate(REPRESENTATIVES[:-2]),
        dim_clients=enumerate(CLIENTS[:-4], start=-3),
        dim_products=[
            (i, name, Decimal(choice(PRICES)), store_id)
            for i, (store_id, name) in enumerate(catalog)
        ],
        fact_transactions=map(generate_fact_row, range(900)),
        staging_rows=map(generate_staging_row, range(850, 1100)),
        feed_rows=rng.sample(feed + feed[::9], len(feed + feed[::9])),
        feed_files=[
            (7 * i - 20, "sales.csv", text) for i, text in enumerate(texts + texts[::4])
        ],
        price_overrides=[
            ("cappuccino", Decimal("4.50")),
            ("never sold", Decimal("1.00")),
        ],
        report_requests=[
            (
                i,
                choice(reports),
                choice([None, None, *STORES]),
                choice([None, None, *PRODUCTS]),
            )
            for i in range(60)
        ],
    )
