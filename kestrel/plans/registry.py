"""Look up a query of ``kestrel.plans`` by name."""

from __future__ import annotations

import importlib
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

PLAN_MODULES = ("retail", "landing", "silver", "sales_table", "stored_layouts", "wine_stats", "models", "ticks", "scalars")


def find_query(name: str) -> Callable[[SparkSession, str], DataFrame]:
    """The query function called ``name``; raises LookupError when there is none."""
    for m in PLAN_MODULES:
        mod = importlib.import_module(f"kestrel.plans.{m}")
        fn = getattr(mod, name, None)
        if callable(fn) and not name.startswith("_") and getattr(fn, "__module__", None) == mod.__name__:
            return fn
    raise LookupError(f"no query named {name!r}")
