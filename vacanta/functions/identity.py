"""Fingerprints, deduplication keys and required-field checks for postings."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from vacanta.schemas import POSITION

FINGERPRINT_LENGTH = 16


def fingerprint(
    external_id: Column | str, title: Column | str, company: Column | str
) -> Column:
    """Compute the warehouse key, a truncated SHA-256 hex digest of ``id|title|company``.

    Nulls are encoded as "None". Existing keys use this format, so it must not change.
    """
    parts = [F.coalesce(part, F.lit("None")) for part in (external_id, title, company)]
    return F.substring(F.sha2(F.concat_ws("|", *parts), 256), 1, FINGERPRINT_LENGTH)


def dedup_key(title: Column | str, company: Column | str) -> Column:
    """Build the dedup key from cleaned values: lowercase ``title|company``, with nulls as ''."""
    parts = [F.coalesce(part, F.lit("")) for part in (title, company)]
    return F.lower(F.concat_ws("|", *parts))


def missing_field_reason(required_columns: Sequence[str]) -> Column:
    """Return "no_<name>" for the first required column that is null, or null if all are set."""
    return F.coalesce(
        *[F.when(F.isnull(name), f"no_{name}") for name in required_columns]
    )


def has_required_fields(required_columns: Sequence[str]) -> Column:
    """Check whether all required columns are non-null. Supports Parquet predicate pushdown."""
    return F.expr(" AND ".join(f"`{name}` IS NOT NULL" for name in required_columns))


def collection_position(
    feed: Column, sequence: Column, page: Column, item: Column
) -> Column:
    """Return a record's source position as a struct that sorts in collection order."""
    return F.struct(feed, sequence, page, item).cast(POSITION)
