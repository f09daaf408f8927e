"""Registry of built-in queries: the public functions of each package's ``queries`` module."""

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame

PACKAGES = (
    "staging",
    "marts",
    "plans",
    "quality",
    "feed",
    "incremental",
    "engagement",
    "lifecycle",
    "streaming",
    "sketches",
    "learning",
)


def discover_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return all built-in queries by name, each callable as ``query(spark, source_dir)``."""
    modules = [import_module(f"daybook.{package}.queries") for package in PACKAGES]
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
