"""Registry of all plans, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from basketcover.plans import (
    baskets,
    invoice_files,
    layouts,
    point_files,
    popularity,
    proximity,
    solvers,
    streams,
    trends,
)

Plan = Callable[[SparkSession, str], DataFrame]

RETAIL_MODULES = (invoice_files, popularity, trends, baskets)
POINT_MODULES = (point_files, layouts, proximity, solvers)

PLANS: dict[str, Plan] = {
    name: function
    for module in (*RETAIL_MODULES, *POINT_MODULES, streams)
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__
    and list(inspect.signature(function).parameters) == ["spark", "data_dir"]
}
