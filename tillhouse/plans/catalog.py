"""Registry of all plans, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tillhouse.plans import (
    audits,
    dimensions,
    estimates,
    exchange,
    loading,
    reports,
    samples,
    streams,
    upkeep,
)

Plan = Callable[[SparkSession, str], DataFrame]

PLANS: dict[str, Plan] = {
    name: function
    for module in (
        loading,
        upkeep,
        dimensions,
        exchange,
        samples,
        audits,
        reports,
        streams,
        estimates,
    )
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}
