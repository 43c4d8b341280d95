"""Registry of all named queries, used by the CLI."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from reviewscope.plans import (
    clusters,
    dump,
    profiles,
    publishing,
    scores,
    search,
    streams,
    terms,
    updates,
    vectors,
)

Query = Callable[[SparkSession, str], DataFrame]

QUERIES: dict[str, Query] = {
    name: function
    for module in (
        dump,
        scores,
        profiles,
        vectors,
        clusters,
        publishing,
        search,
        terms,
        updates,
        streams,
    )
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}


def parameters(name: str) -> dict[str, object]:
    """Return a query's optional parameters and their default values."""
    if name not in QUERIES:
        raise ValueError(f"There is no query {name}")
    query_parameters = inspect.signature(QUERIES[name]).parameters.values()
    return {
        parameter.name: parameter.default
        for parameter in query_parameters
        if parameter.default is not parameter.empty
    }
