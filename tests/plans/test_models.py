"""Test model accuracy on holdout data and check for leakage of future data."""

from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyhouse import defaults
from tallyhouse.checking import load_sql_query
from tallyhouse.functions.dates import days_to_ship, is_before_day
from tallyhouse.plans.models import queries
from tallyhouse.plans.models.category_outlook import forecast_category_revenue
from tallyhouse.plans.models.classifier import load_classifier
from tallyhouse.plans.models.customer_outlook import (
    forecast_customer_revenue,
    segment_customers,
)
from tallyhouse.plans.models.delay_risk import score_orders
from tallyhouse.plans.models.move_risk import forecast_significant_moves
from tallyhouse.plans.models.quote_faults import score_quotes
from tallyhouse.plans.sales.queries import CUSTOMER_TABLES, ORDER_CATEGORY_TABLES
from tallyhouse.sources.tables import read_table, read_tables
from tests.support import assert_same_rows, connect_duckdb, collect_rows

CUTOFF = defaults.LAST_QUARTER_START
FOUR_WEEKS = defaults.LAST_FOUR_WEEKS_START


def compute_roc_auc(scores, labels):
    n_pos, n_neg = labels.sum(), (~labels).sum()
    return (scores.rank()[labels].sum() - n_pos * (n_pos + 1) / 2) / (n_pos * n_neg)


def test_delay_risk_beats_base_rate_and_reloaded_model_reproduces_scores(
    spark, medium_dir, tmp_path
):
    model_dir = str(tmp_path / "model")
    scores = queries.delay_risk_model(spark, medium_dir, output_dir=model_dir)
    orders, lines = read_tables(spark, medium_dir, "order_headers", "order_details")
    is_train = is_before_day("order_date", CUTOFF) & is_before_day(
        "shipped_date", CUTOFF
    )
    base_rate = (
        orders.where(is_train).agg(F.avg((days_to_ship() > 7).cast("int"))).first()[0]
    )

    shipped = scores.dropna().toPandas()
    assert compute_roc_auc(shipped.probability, shipped.delayed) >= 0.75
    brier_scores = [
        ((p - shipped.delayed) ** 2).mean() for p in (shipped.probability, base_rate)
    ]
    assert brier_scores[0] < brier_scores[1]

    unshipped = orders.withColumn("shipped_date", F.lit(None).cast("timestamp_ntz"))
    new_orders = unshipped.where(~is_before_day("order_date", CUTOFF))
    rescored = score_orders(load_classifier(spark, model_dir), new_orders, lines)
    assert_same_rows(
        rescored.drop("delayed").collect(), scores.drop("delayed").collect()
    )


def test_customer_forecast_has_accurate_ranks_and_total_without_leakage(
    spark, medium_dir
):
    forecast = queries.customer_value_forecast(spark, medium_dir)
    forecast_pdf = forecast.toPandas()
    predicted = forecast_pdf.predicted_revenue
    actual = forecast_pdf.actual_revenue.astype(float)
    assert predicted.rank().corr(actual.rank()) >= 0.55
    assert predicted.sum() == pytest.approx(actual.sum(), rel=0.3)

    customers, orders, lines = read_tables(spark, medium_dir, *CUSTOMER_TABLES)
    train_orders = orders.where(is_before_day("order_date", CUTOFF))
    train_only_forecast = forecast_customer_revenue(
        customers, train_orders, lines, CUTOFF, 91
    )
    assert_same_rows(
        *[df.drop("actual_revenue").collect() for df in (train_only_forecast, forecast)]
    )


def test_category_forecast_beats_recent_mean_without_leakage(spark, medium_dir):
    recent_mean = connect_duckdb(medium_dir).sql(f"""
        SELECT category_name, sum(amount)::DOUBLE / 28
        FROM ({load_sql_query("categorised_lines")}) JOIN order_headers USING (order_id)
        WHERE DATE '{FOUR_WEEKS}' - order_date::DATE BETWEEN 1 AND 28
        GROUP BY ALL
    """)
    baseline = dict(recent_mean.fetchall())
    forecast = queries.category_revenue_forecast(spark, medium_dir).collect()
    error = sum(abs(predicted - float(actual)) for _, _, predicted, actual in forecast)
    assert error < sum(
        abs(baseline[name] - float(actual)) for name, _, _, actual in forecast
    )

    lines, orders, *dimensions = read_tables(spark, medium_dir, *ORDER_CATEGORY_TABLES)
    train_orders = orders.where(is_before_day("order_date", FOUR_WEEKS))
    train_only_forecast = forecast_category_revenue(
        lines, train_orders, *dimensions, FOUR_WEEKS, 28
    )
    assert_same_rows(
        train_only_forecast.drop("actual_revenue").collect(),
        [row[:3] for row in forecast],
    )


def test_category_forecast_uses_old_days_but_weights_recent_days_higher(table):
    orders = [(n, FOUR_WEEKS - timedelta(n)) for n in range(1, 250)]

    def forecast_with_revenue_dip(days_ago: int) -> float:
        lines = [(n, 1, 50 if n == days_ago else 100, 1, 0) for n, _ in orders]
        forecast = forecast_category_revenue(
            table("order_details", None, lines),
            table("order_headers", "order_id order_date", orders),
            table("products", "product_id category_id", [(1, 1)]),
            table("categories", "category_id", [(1,)]),
            FOUR_WEEKS,
            1,
        )
        return forecast.first().predicted_revenue

    assert (
        95 < forecast_with_revenue_dip(3) < forecast_with_revenue_dip(30 * 7) < 99.999
    )


def test_five_segments_explain_most_variance(spark, medium_dir):
    customers = queries.customer_segments(spark, medium_dir).toPandas()
    log_rfm = np.log1p(
        customers[["recency_days", "n_orders", "value"]].astype(float).clip(lower=0)
    )
    z_scores = (log_rfm - log_rfm.mean()) / log_rfm.std(ddof=0)
    residuals = z_scores - z_scores.groupby(customers.segment).transform("mean")
    assert set(customers.segment) == set(range(5))
    assert (residuals**2).sum().sum() <= 0.3 * (z_scores**2).sum().sum()


def test_identical_customers_share_a_segment(table):
    orders = [(1, "A", CUTOFF), (2, "B", CUTOFF)]
    segments = segment_customers(
        table("customers", "customer_id", [("A",), ("B",)]),
        table("order_headers", "order_id customer_id order_date", orders),
        table("order_details", "order_id", [(1,), (2,)]),
        FOUR_WEEKS,
    )
    assert collect_rows(segments, "value", "segment") == [(0, 0), (0, 0)]


def test_move_forecast_predicts_significant_moves_without_leakage(
    spark, medium_dir, tmp_path
):
    forecast = queries.significant_move_forecast(spark, medium_dir)
    moves = forecast.toPandas()
    assert compute_roc_auc(moves.probability, moves.significant == "Yes") >= 0.62

    noise_start = date(2024, 5, 15)
    noise_factor = F.when(
        F.col("rate_date") >= noise_start, 1 + F.col("quote_id") % 7
    ).otherwise(1)
    history = read_table(spark, medium_dir, "rate_history")
    history = history.withColumn("rate", F.col("rate") * noise_factor)
    perturbed_forecast = forecast_significant_moves(
        history, CUTOFF, str(tmp_path / "model")
    )
    before, after = (
        {
            row[:3]: row.probability
            for row in df.where(F.col("rate_date") <= noise_start).collect()
        }
        for df in (forecast, perturbed_forecast)
    )
    assert after == pytest.approx(before, abs=1e-9)


@pytest.mark.parametrize("n_feeds", [1, 8])
def test_faulty_quotes_are_distinguished_from_market_crash(table, n_feeds):
    rng = np.random.default_rng(1)
    log_returns = rng.normal(0, 0.003, 120)
    log_returns[60] = -0.15
    offsets = rng.normal(0, 0.004, (n_feeds, 1))
    rates = np.exp(
        log_returns.cumsum() + offsets + rng.normal(0, 0.0002, (n_feeds, 120))
    )
    # Inject synthetic faults into the first feed.
    rates[0, 10] *= 10
    rates[0, 20] /= 100
    rates[0, 30] *= 1.08
    rates[0, 40] = 0
    rates[0, 81:84] = rates[0, 80]
    rates[0, 95:105] *= 10
    rows = [
        (1000 * feed + n, feed, "EUR", CUTOFF + timedelta(n), rate)
        for (feed, n), rate in np.ndenumerate(rates)
    ]
    history = table(
        "rate_history", "quote_id feed_id currency rate_date rate", rows * 2
    )

    scored = score_quotes(history)

    rows_by_id = {row.quote_id: row for row in scored.collect()}
    assert scored.count() == len(rows)
    assert rows_by_id[60].verdict == "market_move"
    assert {
        quote_id: row.verdict for quote_id, row in rows_by_id.items() if row.is_fault
    } == {
        10: "slipped_decimal",
        20: "slipped_decimal",
        30: "off_market",
        40: "unusable",
        **dict.fromkeys((81, 82, 83), "stuck"),
        **dict.fromkeys(range(95, 105), "slipped_decimal"),
    }


def test_each_edge_case_quote_is_classified_once(spark, awkward_dir):
    quotes = queries.rate_anomaly_detection(spark, awkward_dir).toPandas()
    assert quotes.quote_id.is_unique
    assert (
        len(quotes) == read_table(spark, awkward_dir, "rate_history").distinct().count()
    )
    is_usable = np.isfinite(quotes.rate) & (quotes.rate > 0)
    assert is_usable.equals(quotes.verdict != "unusable")
    assert is_usable.equals(np.isfinite(quotes.score))
