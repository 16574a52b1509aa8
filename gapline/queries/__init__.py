"""Predefined jobs and reports over a folder of Parquet tables.

Every public function in these modules takes ``(spark, data_dir)`` and returns a DataFrame. The folder
is never modified: jobs write to a new store in shared scratch space, so each is a dry run
of the corresponding job in ``gapline.plans`` or ``gapline.streaming``.
"""

from __future__ import annotations

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession


def catalog() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all query functions, keyed by name."""
    modules = (
        import_module(f"{__name__}.{info.name}")
        for info in pkgutil.iter_modules(__path__)
        if not info.ispkg
    )
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
