"""Streaming results match batch results regardless of batching, ordering, duplicates and restarts."""

import json
import random
from datetime import date, timedelta

import pytest
from pyspark.errors import AnalysisException

from tallyhouse.checking import load_sql_query
from tallyhouse.sources.tables import SCHEMAS, loaded_table
from tallyhouse.streaming import queries
from tallyhouse.streaming.landing import read_landing_stream, read_table_stream
from tallyhouse.streaming.rates import ingest_rates
from tests.awkward_tables import write_tables
from tests.support import assert_matches_sql, collect_rows


def test_late_quotes_add_and_retract_moves_across_long_gap(spark, tmp_path):
    def ingest_and_get_moves(*quotes):
        rows = [(quote_id, 1, "EUR", day, rate, day) for quote_id, day, rate in quotes]
        data_dir = write_tables(tmp_path / "data", {"rate_history": rows})
        moves_df = queries.stream_significant_moves(
            spark, data_dir, str(tmp_path / "job")
        )
        return sorted(collect_rows(moves_df, "previous_date", "rate_date"))

    january, march, june = (date(2024, month, 1) for month in (1, 3, 6))
    assert ingest_and_get_moves((1, january, 1.0)) == []
    assert ingest_and_get_moves((2, june, 2.0)) == [(january, june)]
    assert ingest_and_get_moves((4, march, 2.0)) == [(january, march)]
    assert ingest_and_get_moves((3, march, 9.0), (5, january, 2.0)) == []


def test_on_time_and_slightly_late_quotes_match_batch_result(spark, tmp_path):
    rng = random.Random(3)
    days = [date(2024, 1, 1) + timedelta(n) for n in range(200) if not 60 < n < 100]
    quotes = [(feed, day, 1 + rng.random() / 50) for day in days for feed in (1, 2, 2)]
    batches = [[], [], []]
    for n, (feed, day, rate) in enumerate(quotes):
        batch_index = min(2, n * 3 // len(quotes) + (rng.random() < 0.02))
        batches[batch_index].append((n, feed, "EUR", day, rate, day))
    write_tables(tmp_path / "data", dict.fromkeys(SCHEMAS, []))
    for rows in batches:
        data_dir = write_tables(tmp_path / "data", {"rate_history": rows})
        moves_df = queries.stream_significant_moves(
            spark, data_dir, str(tmp_path / "job")
        )
        assert_matches_sql(
            moves_df, load_sql_query("stream_significant_moves"), data_dir
        )


def test_product_return_promotes_next_customer_into_top_n(spark, tmp_path):
    base_tables = {
        "customers": [(customer_id, *[None] * 6) for customer_id in "AB"],
        "order_headers": [
            (n, customer_id, *[None] * 5) for n, customer_id in enumerate("AB")
        ],
    }
    write_tables(tmp_path / "data", base_tables)

    def ingest_and_get_top_customer(*order_lines):
        data_dir = write_tables(tmp_path / "data", {"order_details": list(order_lines)})
        top_df = queries.stream_top_customers(spark, data_dir, 1, str(tmp_path / "job"))
        return collect_rows(top_df, "customer_id", "lifetime_order_value")

    assert ingest_and_get_top_customer((0, 1, 10, 3, 0), (1, 1, 10, 2, 0)) == [
        ("A", 30)
    ]
    assert ingest_and_get_top_customer((0, 1, 10, -2, 0)) == [("B", 20)]


def test_json_lines_responses_are_ingested_in_bounded_batches(spark, tmp_path):
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    # Synthetic responses; the revision arrives before the original.
    for response_id, rate in ((2, 0.95), (1, 0.9)):
        body = json.dumps({"date": "2024-07-03", "rates": {"EUR": rate}})
        response = {
            "response_id": response_id,
            "feed_id": 7,
            "http_status": 200,
            "body": body,
        }
        (landing_dir / f"{response_id}.json").write_text(json.dumps(response))

    stream_df = read_landing_stream(
        spark, str(landing_dir), "rate_responses", "json", max_bytes_per_batch=1
    )
    rates_df = ingest_rates(stream_df, str(tmp_path / "job"))

    assert collect_rows(rates_df) == [(7, "EUR", date(2024, 7, 3), 0.95, 2)]
    assert (tmp_path / "job" / "checkpoint" / "commits" / "1").exists()


def test_streaming_missing_table_raises(spark, tmp_path):
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        queries.rate_ingest_stream(spark, str(tmp_path))


def test_streaming_full_refresh_table_raises(spark, table, tmp_path):
    loaded_table(spark, str(tmp_path), "order_details").replace(
        table("order_details", "", [])
    )
    with pytest.raises(ValueError, match="replaced by every load"):
        read_table_stream(spark, str(tmp_path), "order_details")
