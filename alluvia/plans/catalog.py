"""Discovery of runnable queries by name."""

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame

from alluvia.plans import (
    audits,
    baskets,
    bronze,
    customers,
    gold,
    history,
    models,
    sales,
    silver,
    source,
    steps,
    streams,
)

Query = Callable[..., DataFrame]

_LAYER_MODULES = (bronze, silver, gold, source, streams, steps)
_REPORT_MODULES = (audits, history, sales, customers, baskets, models)


def discover_queries(module: ModuleType) -> dict[str, Query]:
    """Return a module's public functions that take ``(spark, data_dir)``, keyed by name."""
    return {
        name: function
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }


def all_queries() -> dict[str, Query]:
    return {
        name: query
        for module in _LAYER_MODULES + _REPORT_MODULES
        for name, query in discover_queries(module).items()
    }
