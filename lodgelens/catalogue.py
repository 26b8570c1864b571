"""Registry of built-in queries: every public function in a package's `queries` module."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

_PACKAGES = (
    "plans",
    "ingest",
    "cleaning",
    "star",
    "market",
    "inference",
    "pricing",
    "segments",
    "updates",
    "streaming",
)


def get_query_registry() -> dict[str, Query]:
    """Return all built-in queries keyed by name. Each takes a SparkSession and an input table directory."""
    modules = (import_module(f"lodgelens.{package}.queries") for package in _PACKAGES)
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
