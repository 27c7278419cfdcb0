"""Discovery of named queries. Each query takes a SparkSession and a folder of tables."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from pricetrail.jobs import queries as jobs
from pricetrail.jobs import steps
from pricetrail.models import queries as models
from pricetrail.plans import queries as plans
from pricetrail.sources import queries as sources
from pricetrail.streaming import queries as streaming


def discover_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in the query modules, keyed by name."""
    return {
        name: query
        for module in (sources, plans, jobs, steps, streaming, models)
        for name, query in vars(module).items()
        if inspect.isfunction(query)
        and query.__module__ == module.__name__
        and name[0] != "_"
    }
