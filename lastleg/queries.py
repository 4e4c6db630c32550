"""Discover named queries: public functions whose first parameters are ``(spark, data_dir)``."""

from __future__ import annotations

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame

_QUERY_PACKAGES = ("lastleg.plans", "lastleg.analytics", "lastleg.models")


def discover_named_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return all named queries, keyed by function name."""
    queries = {}
    for package in map(import_module, _QUERY_PACKAGES):
        for module in pkgutil.walk_packages(package.__path__, f"{package.__name__}."):
            for name, function in inspect.getmembers(
                import_module(module.name), inspect.isfunction
            ):
                has_query_signature = list(inspect.signature(function).parameters)[
                    :2
                ] == ["spark", "data_dir"]
                if has_query_signature and not name.startswith("_"):
                    queries[name] = function
    return dict(sorted(queries.items()))
