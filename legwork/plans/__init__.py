"""Built-in reports. Each is a function that takes a SparkSession and the raw data directory."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from legwork.plans import (
    forecasts,
    ingest,
    markets,
    operations,
    quality,
    routes,
    stages,
    upkeep,
)


def discover_reports() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in this package's report modules, keyed by name."""
    return {
        name: function
        for module in (
            ingest,
            quality,
            routes,
            operations,
            markets,
            forecasts,
            upkeep,
            stages,
        )
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
