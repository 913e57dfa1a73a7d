"""Query discovery for the command-line interface."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

from playgauge import jobs, plans, streaming


def find_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return all queries, keyed by name.

    A query is a public function in a query package that takes ``(spark, data_dir)`` or ``(spark, data_dir, out_dir)``.
    """
    queries = {}
    for package in (jobs, plans, streaming):
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            for name, function in inspect.getmembers(
                importlib.import_module(module_info.name), inspect.isfunction
            ):
                parameters = [
                    p for p in inspect.signature(function).parameters if p != "out_dir"
                ]
                if (
                    function.__module__ == module_info.name
                    and parameters == ["spark", "data_dir"]
                    and name[0] != "_"
                ):
                    queries[name] = function
    return queries


def writes_output(query: Callable[..., DataFrame]) -> bool:
    """Return whether the query writes output in addition to returning its result."""
    return "out_dir" in inspect.signature(query).parameters
