"""All jobs and analyses, exposed as functions taking a SparkSession and an input table directory.

Queries never modify their input. A query that runs a write job points it at a new location in
the cluster's checkpoint directory and returns the job's output.
"""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from vacanta.queries import (
    analytics,
    collection,
    learning,
    loading,
    operations,
    postings,
    streams,
)

Query = Callable[[SparkSession, str], DataFrame]


def catalogue() -> dict[str, Query]:
    """Return all public queries, keyed by name."""
    return {
        name: function
        for module in (
            collection,
            postings,
            loading,
            operations,
            analytics,
            learning,
            streams,
        )
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
