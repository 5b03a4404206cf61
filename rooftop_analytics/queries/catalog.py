"""Registry of all built-in queries, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from rooftop_analytics.queries import (
    estimates,
    jobs,
    learned,
    locations,
    markets,
    roofs,
    streams,
    sunshine,
)

QUERY_MODULES = (estimates, markets, sunshine, locations, roofs, jobs, streams, learned)

QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in QUERY_MODULES
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}
