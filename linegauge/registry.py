"""All named queries. Each is a function of a session and a folder of raw Parquet tables."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from linegauge.analytics import queries as analytics
from linegauge.models import queries as models
from linegauge.plans import queries as plans
from linegauge.quality import queries as quality
from linegauge.streaming import queries as streaming
from linegauge.warehouse import queries as warehouse

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: function
    for module in (warehouse, quality, analytics, models, plans, streaming)
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}
