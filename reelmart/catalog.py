"""Registry of built-in queries by name, collected from the public functions in each package's `queries` module."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from reelmart.analytics import queries as analytics
from reelmart.ingest import queries as ingest
from reelmart.ml import queries as ml
from reelmart.models import queries as models
from reelmart.plans import queries as plans
from reelmart.quality import queries as quality
from reelmart.streaming import queries as streaming

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: member
    for module in (ingest, models, quality, analytics, plans, streaming, ml)
    for name, member in vars(module).items()
    if inspect.isfunction(member)
    and member.__module__ == module.__name__
    and not name.startswith("_")
}
