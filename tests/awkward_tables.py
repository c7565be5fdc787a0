"""Small random tables with many nulls, ties, duplicates, extreme values and orphaned foreign keys.

All names, phone numbers and malformed documents are synthetic test data.
"""

import json
import math
import random
from datetime import date, datetime, time, timedelta
from pathlib import Path

import pyarrow.parquet as pq

from tallyhouse import defaults
from tallyhouse.sources.tables import SCHEMAS, table_path
from tests.support import make_arrow_table

# The last two values sort differently by code point than by UTF-16 code unit.
TEXTS = [
    None,
    "",
    " ",
    "Tea",
    "tea ",
    "TEA",
    'A "b", c',
    "two\r\nlines",
    "Étoile",
    "ｚ",
    "😀",
]
CUSTOMER_IDS = ["", " A", "A", "a", "ｚ", "😀", *(f"C{n}" for n in range(24))]
CURRENCIES = [
    "EUR",
    "EUR",
    "EUR",
    "GBP",
    "GBP",
    "INR",
    "MXN",
    "USD",
    "AED",
    "JPY",
    "eur",
    " EUR",
]
RATES = [
    100.0,
    100.0,
    100.5,
    100.50004,
    99.99999,
    99.0,
    101.2,
    102.5,
    2.6750005,
    1e-7,
    1234567.5,
]
EDGE_CASE_NUMBERS = [None, 0.0, -3.0, math.nan, math.inf, -math.inf]
# 02:30 on 2024-03-10 falls in New York's daylight saving time gap.
TIMES = [time(0, 0), time(0, 1), time(2, 30), time(23, 59, 59, 999_999)]
BOUNDARY_DATES = [
    defaults.YEAR_START,
    date(2024, 3, 10),
    defaults.LAST_QUARTER_START,
    defaults.LAST_FOUR_WEEKS_START,
    defaults.RATE_REPORT_DATE,
    defaults.YEAR_END,
]
MALFORMED_BODIES = [
    None,
    "",
    "null",
    "[]",
    "<html>busy</html>",
    '{"rates": {"EUR": 1.',
    '{"rates": {"EUR": 1}} and more',
    '{"rates": null}',
    '{"rates": [1]}',
    '{"rates": "{}"}',
    '{"rates": {}}',
    "{}",
]


def generate_edge_case_rows(seed: int) -> dict[str, list[tuple]]:
    """Generate rows for every input table, keyed by table name."""
    rng = random.Random(seed)
    return _generate_sales_rows(rng) | _generate_rate_rows(rng)


def write_tables(folder: Path, rows_by_table: dict[str, list[tuple]]) -> str:
    """Append one Parquet file to each of the given tables in ``folder``."""
    for name, rows in rows_by_table.items():
        table_dir = Path(table_path(str(folder), name))
        table_dir.mkdir(parents=True, exist_ok=True)
        next_file = table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet"
        pq.write_table(make_arrow_table(SCHEMAS[name], rows), next_file)
    return str(folder)


def _generate_sales_rows(rng: random.Random) -> dict[str, list[tuple]]:
    choice, first_order_id = rng.choice, 2**33

    def make_order_header() -> tuple:
        ordered_at = _random_timestamp(rng)
        shipping_delay = timedelta(choice([-6, -1, 0, 7, 8, 11, 400]))
        shipped_at = datetime.combine(ordered_at + shipping_delay, choice(TIMES))
        return (
            choice([None, "unknown", "A", "A", *CUSTOMER_IDS[:-3]]),
            choice([None, *[ordered_at] * 9]),
            choice([None, *[shipped_at] * 4]),
            choice(TEXTS[:4]),
            choice(TEXTS[:4]),
            choice([None, "12.3456"]),
        )

    def make_order_line() -> tuple:
        return (
            first_order_id + rng.randrange(10, 190),
            rng.randrange(45),
            choice(
                [None, "0", "-1.005", "0.0049", "2.675", "10", "10", "99999999.9999"]
            ),
            choice([None, -2, 0, 1, 1, 1, 3, 30_000]),
            choice([None, "0", "0", "0.15", "0.5", "1", "1.5", "-0.25"]),
        )

    def make_order_change(change_id: int) -> tuple:
        op = choice("IUUDd")
        after_image = (None,) * 6 if op == "D" else make_order_header()
        return (
            change_id,
            op,
            _random_timestamp(rng),
            first_order_id + rng.randrange(120, 180),
            *after_image,
        )

    def make_customer(customer_id: str) -> tuple:
        name = choice([choice(TEXTS), f"Firm {rng.randrange(40)}"])
        phone = choice(
            [None, "n/a", f"+0 {rng.randrange(9)}", f"(0){rng.randrange(9)}"]
        )
        billing_terms = choice([None, *CURRENCIES]), choice([None, 1, 1, 2, 3, 99])
        return (
            customer_id,
            name,
            choice(TEXTS),
            phone,
            choice([None, "DE", "DE"]),
            *billing_terms,
        )

    return {
        "categories": [
            (n, name, choice(TEXTS)) for n, name in enumerate([*TEXTS, "Tea", None])
        ],
        "products": [
            (n, choice(TEXTS), choice([None, 3, 3, 3, *range(15)]), None)
            for n in range(42)
        ],
        "customers": [make_customer(customer_id) for customer_id in CUSTOMER_IDS],
        "order_headers": [
            (first_order_id + n, *make_order_header()) for n in range(160)
        ],
        "order_details": _with_duplicates(rng, [make_order_line() for _ in range(400)]),
        "order_changes": _with_duplicates(
            rng, [make_order_change(n) for n in range(120)]
        ),
    }


def _generate_rate_rows(rng: random.Random) -> dict[str, list[tuple]]:
    choice = rng.choice

    def sample_number() -> float | None:
        return choice([*RATES, *RATES, *EDGE_CASE_NUMBERS])

    def make_quote(quote_id: int) -> tuple:
        loaded_at = _random_timestamp(rng)
        return (
            quote_id,
            choice([1, 1, 2, 3, 4]),
            choice(CURRENCIES),
            loaded_at.date(),
            sample_number(),
            loaded_at,
        )

    def make_response(response_id: int) -> tuple:
        payload = {
            "base": choice(["USD", "USD", 1, None]),
            "date": choice(
                [*["2024-08-09"] * 6, "2024-06-30", "2024-02-30", "2024-8-9", 5, None]
            ),
            "rates": {
                currency: choice([*RATES, *RATES, 0, 17, None, "4.1", True, [1]])
                for currency in rng.sample(CURRENCIES, 5)
            },
        }
        body = choice(
            [
                choice(MALFORMED_BODIES),
                *[json.dumps(payload, indent=choice([None, 1]))] * 6,
            ]
        )
        run_key = rng.randrange(1, 13), defaults.RUN_DATE - timedelta(rng.randrange(6))
        side = choice([*["today", "yesterday"] * 5, "Today"])
        status = choice([None, 404, 300, 299, *[200] * 16])
        return (
            response_id,
            *run_key,
            side,
            choice([1, 2, 3]),
            _random_timestamp(rng),
            status,
            body,
        )

    def make_watchlist_entry(entry_id: int) -> tuple:
        thresholds = choice([None, None, sample_number()]), choice(
            [None, math.nan, 0.0, 2.0]
        )
        return (
            entry_id,
            choice([1, 2, 99]),
            "desk",
            entry_id,
            choice(CURRENCIES),
            *thresholds,
        )

    def make_event() -> tuple:
        event_time = choice([None, *[_random_timestamp(rng)] * 9])
        return (
            rng.randrange(3),
            event_time,
            choice([None, 1, 2]),
            "view",
            sample_number(),
            None,
        )

    return {
        "rate_history": _with_duplicates(rng, [make_quote(n) for n in range(1500)]),
        "rate_responses": _with_duplicates(rng, [make_response(n) for n in range(450)]),
        "rate_watchlists": [make_watchlist_entry(n) for n in range(60)],
        "events": _with_duplicates(rng, [make_event() for _ in range(500)]),
    }


def _random_timestamp(rng: random.Random) -> datetime:
    day = rng.choice(BOUNDARY_DATES) + timedelta(rng.randrange(-5, 3))
    return datetime.combine(day, rng.choice(TIMES))


def _with_duplicates(rng: random.Random, rows: list[tuple]) -> list[tuple]:
    rows_with_duplicates = rows + rng.choices(rows, k=len(rows) // 5)
    rng.shuffle(rows_with_duplicates)
    return rows_with_duplicates
