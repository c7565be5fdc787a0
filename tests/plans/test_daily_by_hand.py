"""Test daily run reports on synthetic API responses against hand-calculated results."""

import json

import pytest

from tallyhouse.plans.daily import queries
from tests.support import collect_rows

THU, FRI, SAT = (f"2024-07-0{day}" for day in (4, 5, 6))
RESPONSE_COLUMNS = (
    "response_id fetched_at feed_id run_date side attempt http_status body"
)
OTHER_RATES = {"INR": 80, "GBP": 1, "BRL": 5, "MXN": 17}


def make_response_body(day: str | None, **rates) -> str:
    return json.dumps({"date": day, "rates": rates})


@pytest.fixture(scope="module")
def landed(data_folder):
    responses = [
        (1, FRI, "today", 1, None, None),
        (1, FRI, "today", 2, 200, make_response_body(FRI, EUR=101, **OTHER_RATES)),
        (1, FRI, "yesterday", 1, 299, make_response_body(THU, EUR=100, **OTHER_RATES)),
        (1, SAT, "today", 1, 200, make_response_body(FRI, EUR=202, **OTHER_RATES)),
        (
            1,
            SAT,
            "yesterday",
            1,
            200,
            make_response_body(FRI, EUR=202, **OTHER_RATES | {"GBP": None}),
        ),
        (2, FRI, "today", 1, 200, make_response_body(THU, EUR=99, **OTHER_RATES)),
        (
            2,
            FRI,
            "yesterday",
            1,
            200,
            make_response_body("2024-07-03", EUR=100, **OTHER_RATES),
        ),
        (3, FRI, "today", 1, 200, "{}"),
        (3, FRI, "yesterday", 1, 300, make_response_body(THU, EUR=1)),
        (4, FRI, "today", 1, 200, '{"rates": null}'),
        (5, FRI, "today", 1, 200, make_response_body("2024-02-30", EUR=0)),
        (5, FRI, "today", 1, 200, "{} {}"),
        (5, FRI, "yesterday", 3, None, None),
    ]
    rows = [(n, f"{row[1]} 07:00:{n:02d}", *row) for n, row in enumerate(responses)]
    return data_folder(rate_responses=(RESPONSE_COLUMNS, rows + rows[:2]))


ALL_CURRENCIES = "INR,EUR,GBP,BRL,MXN"


def test_aborted_run_logs_received_rates_and_failure_reason(spark, landed):
    lines = (
        queries.currency_run_log_lines(spark, landed)
        .filter("feed_id = 3")
        .orderBy("line_no")
    )
    assert [
        line.removeprefix(f"{FRI} 07:00:") for (line,) in collect_rows(lines, "line")
    ] == [
        "07 | INFO     | Currency Report - run started",
        "07 | INFO     | Target currencies    : INR,USD,EUR,GBP,BRL,MXN,AED",
        f"07 | INFO     | Fetching rates for {FRI} → /latest?from=USD&to={ALL_CURRENCIES}",
        "07 | INFO     | Rates received for: ['USD', 'AED']",
        f"08 | INFO     | Fetching rates for {THU} → /{THU}?from=USD&to={ALL_CURRENCIES}",
        "08 | ERROR    | Failed to fetch YESTERDAY's rates: HTTP 300",
        "08 | ERROR    | Yesterday fetch error",
        "08 | ERROR    | Aborting: insufficient data to build report.",
        "08 | INFO     | Errors this run      : Yesterday fetch error",
    ]


def test_missing_rates_fall_back_to_median_of_reporting_feeds(spark, landed):
    fallback_df = queries.stand_in_rates(spark, landed)
    columns = "feed_id reason n_feeds today yesterday pct_change significant".split()
    assert sorted(collect_rows(fallback_df.filter("currency = 'EUR'"), *columns)) == [
        (feed_id, "aborted", 2, 100, 100, 0, "No") for feed_id in (3, 4, 5)
    ]
    assert collect_rows(
        fallback_df.filter(f"run_date = '{SAT}'"), "currency", *columns
    ) == [("GBP", 1, "missing_rate", 0, None, None, None, None)]
    assert fallback_df.count() == 3 * 5 + 1
