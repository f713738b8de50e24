"""Catalog of built-in queries, discovered from the public functions in each package's ``queries`` module."""

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

# A query takes a session and an archive directory and returns a DataFrame. Most also accept a warehouse directory.
Query = Callable[[SparkSession, str], DataFrame]

PACKAGES = (
    "plans",
    "marts",
    "history",
    "operations",
    "quality",
    "monitoring",
    "streaming",
    "network",
    "estimates",
    "learning",
)


def get_all_queries() -> dict[str, Query]:
    """Return all queries keyed by name, in package order."""
    modules = [import_module(f"tellerlake.{package}.queries") for package in PACKAGES]
    return {
        name: func
        for module in modules
        for name, func in vars(module).items()
        if inspect.isfunction(func)
        and func.__module__ == module.__name__
        and not name.startswith("_")
    }
