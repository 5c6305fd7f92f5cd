"""Readers that parse landed responses, messages and files into raw postings and exchange rates."""

from collections.abc import Collection
from typing import Protocol

from pyspark.sql import DataFrame


class Source(Protocol):
    """A callable that returns raw postings."""

    def __call__(self, skipping: Collection[str] = ()) -> DataFrame:
        """Return postings with ``collector``, ``run_date`` and a ``position`` or ``seq`` sort key.

        ``skipping`` lists unreadable input files to exclude.
        """
