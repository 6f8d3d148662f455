"""Discover the built-in queries so the CLI can look them up by name."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from songwire import plans, streaming

Query = Callable[[SparkSession, str], DataFrame]


def discover_queries() -> dict[str, Query]:
    """Find all ``(spark, data_dir) -> DataFrame`` functions in ``plans`` and ``streaming``."""
    modules = (
        importlib.import_module(module_info.name)
        for package in (streaming, plans)
        for module_info in pkgutil.walk_packages(
            package.__path__, f"{package.__name__}."
        )
    )
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, _is_query)
    }


def _is_query(member: object) -> bool:
    return inspect.isfunction(member) and inspect.get_annotations(member) == {
        "spark": SparkSession,
        "data_dir": str,
        "return": DataFrame,
    }
