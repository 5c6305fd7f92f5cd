"""Load newly archived raw files into the warehouse."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vacanta.operators.ranking import first_per_group
from vacanta.plans.quality import rejected_postings
from vacanta.plans.transform import transform
from vacanta.sources.rates import RateTable
from vacanta.storage.archive import RUN_ORDER
from vacanta.storage.quarantine import Quarantine
from vacanta.storage.warehouse import Warehouse
from vacanta.streaming.job import StreamingJob, cached

_LOAD_ORDER = ("run_date", *RUN_ORDER)


class IngestJob(StreamingJob):
    """Applies the batch transform to ``RawArchive.stream()``. Runs must not span micro-batches.

    The job is stateless and idempotent: the warehouse skips existing fingerprints and the
    quarantine skips existing records, so replaying a run adds nothing. ``get_rates`` is called
    for every batch so that a long-running stream picks up new exchange rates.
    """

    def __init__(
        self,
        folder: str,
        warehouse: Warehouse,
        quarantine: Quarantine,
        get_rates: Callable[[], RateTable],
    ):
        super().__init__(warehouse.spark, folder)
        self._warehouse = warehouse
        self._quarantine = quarantine
        self._rates = get_rates

    def prepare(self, archived: DataFrame) -> DataFrame:
        return archived

    def commit(self, batch: DataFrame, batch_id: int) -> None:
        self._quarantine.add(rejected_postings(batch))
        jobs = transform(batch, self._rates(), RUN_ORDER, _get_earliest_per_job)
        with cached(jobs.drop("description")) as clean_jobs:
            self._warehouse.insert(clean_jobs, _LOAD_ORDER)

    def result(self) -> DataFrame:
        """Return the jobs inserted by loads, excluding the initial import."""
        return self._warehouse.read().filter(F.isnotnull("loaded_on"))


def _get_earliest_per_job(survivors: DataFrame) -> DataFrame:
    """Deduplicate across runs, since the warehouse stores only the earliest row per fingerprint."""
    return first_per_group(survivors, ["fingerprint"], _LOAD_ORDER)
