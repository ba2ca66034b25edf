"""Query discovery. Each query takes a SparkSession, a data folder and optional parameters."""

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame

TOPICS = ("sources", "operators", "plans", "streaming", "audits", "analytics", "models")

Query = Callable[..., DataFrame]


def get_topic_queries(topic: str) -> dict[str, Query]:
    """Return the public functions defined in a topic's ``queries`` module, keyed by name."""
    module = import_module(f"cloudspend.{topic}.queries")
    return {
        name: function
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def get_all_queries() -> dict[str, Query]:
    """Return the queries of all topics, keyed by name."""
    return {
        name: query
        for topic in TOPICS
        for name, query in get_topic_queries(topic).items()
    }
