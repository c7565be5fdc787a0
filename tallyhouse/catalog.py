"""Registry of entry points across packages, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from tallyhouse.plans.billing import queries as billing
from tallyhouse.plans.daily import queries as daily
from tallyhouse.plans.models import queries as models
from tallyhouse.plans.rates import queries as rates
from tallyhouse.plans.sales import queries as sales
from tallyhouse.streaming import queries as streams

ENTRY_POINTS: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in (sales, daily, rates, billing, streams, models)
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}
