"""Predefined queries over a data folder, each a function taking ``(spark, data_folder)``.

The folder contains Parquet tables: ``sheet_rows``, ``export_files``, ``reexport_rows``, ``survey_rows`` and the
site-specific settings tables. Queries that write output use a new folder under ``spark.checkpoint.dir``;
to choose the output path, call the jobs in :mod:`learngain.plans` and :mod:`learngain.streaming` directly.
"""

from __future__ import annotations

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

_SUPPORTING_MODULES = ("inputs", "sql")


def all_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions defined in this package's query modules, keyed by name."""
    submodules = pkgutil.iter_modules(__path__)
    modules = [
        import_module(f"{__name__}.{info.name}")
        for info in submodules
        if info.name not in _SUPPORTING_MODULES
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
