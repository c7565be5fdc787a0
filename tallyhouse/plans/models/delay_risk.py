"""Shipping delay prediction from features available at order time."""

from datetime import date

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.config import DELAY_THRESHOLD_DAYS
from tallyhouse.functions.dates import to_day, days_to_ship, is_before_day
from tallyhouse.plans.models.classifier import train_classifier, predict_probability
from tallyhouse.plans.sales.lines import selected_orders_with_totals

_FEATURES = ("carrier", "ship_country", "weekday", "month", "size", "weeks_to_cutoff")
# After this many weeks nearly every order has shipped.
_LABEL_MATURITY_WEEKS = 4


def train_delay_model(
    orders: DataFrame,
    lines: DataFrame,
    cutoff: date,
    model_dir: str,
    threshold_days: int = DELAY_THRESHOLD_DAYS,
) -> PipelineModel:
    """Train on orders placed and shipped before ``cutoff``, and save the model.

    Orders placed just before the cutoff are right-censored: only the fast ones have shipped. The
    ``weeks_to_cutoff`` feature absorbs this bias so it is not learned as seasonality, and is null
    at scoring time.
    """
    shipped_orders = orders.filter(
        is_before_day("order_date", cutoff) & is_before_day("shipped_date", cutoff)
    )
    weeks = F.floor((F.datediff(F.lit(cutoff), to_day("order_date")) - 1) / 7)
    examples = _with_features(shipped_orders, lines).withColumns(
        {
            "weeks_to_cutoff": F.when(
                weeks < _LABEL_MATURITY_WEEKS, weeks.cast("string")
            ),
            "delayed": days_to_ship() > threshold_days,
        }
    )
    return train_classifier(examples, _FEATURES, "delayed", model_dir)


def score_orders(
    model: PipelineModel,
    orders: DataFrame,
    lines: DataFrame,
    threshold_days: int = DELAY_THRESHOLD_DAYS,
) -> DataFrame:
    """Return each order's delay ``probability`` and, if it has shipped, the actual outcome."""
    return predict_probability(model, _with_features(orders, lines)).select(
        "order_id", "probability", (days_to_ship() > threshold_days).alias("delayed")
    )


def _with_features(orders: DataFrame, lines: DataFrame) -> DataFrame:
    return selected_orders_with_totals(orders, lines, "left").withColumns(
        {
            "weekday": F.dayname(to_day("order_date")),
            "month": F.monthname(to_day("order_date")),
            "size": F.rint(F.log1p(F.zeroifnull("n_lines")) * 2) / 2,
            "weeks_to_cutoff": F.lit(None).cast("string"),
        }
    )
