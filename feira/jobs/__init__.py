"""Batch entry points: one ``(spark, source_dir) -> DataFrame`` function per dataset."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession


def datasets() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Every dataset entry point of the sales, review and analysis modules, by name."""
    from feira.jobs import insights, reviews, sales
    found = {}
    for module in (sales, reviews, insights):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            if fn.__module__ == module.__name__ and params == ["spark", "source_dir"]:
                found[name] = fn
    return found
