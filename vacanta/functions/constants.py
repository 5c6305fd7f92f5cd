"""Build literal columns from Python lists and dicts."""

import json
from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def nested_literal(value: list | dict, data_type: str) -> Column:
    """Return a nested literal of the given SQL type.

    The value is passed as a single JSON string, which the optimizer constant-folds into a
    literal. Building it element by element would take several JVM calls per entry.
    """
    return F.from_json(F.lit(json.dumps(value)), data_type)


def string_array_literal(values: Iterable[str] = ()) -> Column:
    """Return an ``array<string>`` literal, empty by default."""
    return nested_literal(list(values), "array<string>")


def map_literal(
    entries: Mapping[str, str | float], value_type: str = "string"
) -> Column:
    """Return a map literal with string keys. Looking up a missing key returns null."""
    return nested_literal(dict(entries), f"map<string,{value_type}>")
