"""Query discovery and lookup by name."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from aidloom import queries

Query = Callable[[SparkSession, str], DataFrame]


def all_queries() -> dict[str, Query]:
    """Return this package's functions that take ``(spark, data_dir, ...)``, keyed by ``<module>.<function>``."""
    queries_by_name = {}
    for module_info in pkgutil.iter_modules(queries.__path__):
        module = importlib.import_module(f"{queries.__name__}.{module_info.name}")
        for name, member in vars(module).items():
            is_module_function = (
                inspect.isfunction(member) and member.__module__ == module.__name__
            )
            if is_module_function and list(inspect.signature(member).parameters)[
                :2
            ] == ["spark", "data_dir"]:
                queries_by_name[f"{module_info.name}.{name}"] = member
    return queries_by_name
