"""Registry of the queries that run on a directory of tables, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from farelake.plans.files import queries as files
from farelake.plans.loading import queries as loading
from farelake.plans.lookups import queries as lookups
from farelake.plans.models import queries as models
from farelake.plans.quality import queries as quality
from farelake.plans.scaling import queries as scaling
from farelake.plans.tips import queries as tips
from farelake.plans.traffic import queries as traffic
from farelake.streaming import queries as streaming

Query = Callable[[SparkSession, str], DataFrame]

QUERIES: dict[str, Query] = {
    name: function
    for module in (
        tips,
        loading,
        files,
        lookups,
        scaling,
        quality,
        traffic,
        models,
        streaming,
    )
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}
