"""Query discovery and lookup by name."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

from tallyweave import plans, streaming


def all_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the job modules' public ``(spark, data_dir)`` functions by name, excluding readers."""
    queries = {}
    for package in (plans, streaming):
        for module_info in pkgutil.walk_packages(
            package.__path__, f"{package.__name__}."
        ):
            module = importlib.import_module(module_info.name)
            for name, function in inspect.getmembers(module, inspect.isfunction):
                if function.__module__ == module_info.name and _is_query_function(
                    function
                ):
                    queries[name] = function
    return dict(sorted(queries.items()))


def writes_output(query: Callable[..., DataFrame]) -> bool:
    """Return whether a query writes files, as indicated by an ``output_dir`` parameter."""
    return "output_dir" in inspect.signature(query).parameters


def _is_query_function(function: Callable) -> bool:
    has_query_signature = list(inspect.signature(function).parameters)[:2] == [
        "spark",
        "data_dir",
    ]
    return has_query_signature and not function.__name__.startswith(("_", "read_"))
