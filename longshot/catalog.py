"""The ready-made queries by name. Each is a function of a session and a ``Source``."""

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

PACKAGES = ("plans", "facts", "ingest", "quality", "analytics", "streaming", "models")


def queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """The public functions of every package's ``queries`` module."""
    return {
        name: function
        for module in (
            import_module(f"longshot.{package}.queries") for package in PACKAGES
        )
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
