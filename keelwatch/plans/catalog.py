"""Registry of predefined queries, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from keelwatch.plans import (
    examples,
    filings,
    messages,
    models,
    ratios,
    returns,
    scores,
    sketches,
    statements,
    streams,
    trends,
)

Query = Callable[[SparkSession, str], DataFrame]

_QUERY_MODULES = (
    statements,
    filings,
    messages,
    scores,
    ratios,
    trends,
    returns,
    sketches,
    examples,
    models,
    streams,
)

QUERIES: dict[str, Query] = {
    name: member
    for module in _QUERY_MODULES
    for name, member in vars(module).items()
    if inspect.isfunction(member)
    and member.__module__ == module.__name__
    and name[0] != "_"
}
