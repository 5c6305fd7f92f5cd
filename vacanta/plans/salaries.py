"""Salary analytics: currency conversion, repricing, benchmarks and anomaly detection."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vacanta.functions import money
from vacanta.functions.dates import to_utc_date, utc_period_start
from vacanta.functions.labels import or_unknown
from vacanta.operators.calendar import forward_fill
from vacanta.operators.joins import (
    broadcast_if_small,
    lookup_join,
    materialize_for_join,
)
from vacanta.operators.quantiles import exact_quantiles
from vacanta.plans.transform import with_exchange_rate, with_usd_salaries
from vacanta.schemas import USD_SALARY_COLUMNS
from vacanta.scratch import materialize
from vacanta.sources.rates import RateTable, daily_quotes
from vacanta.vocabulary import FALLBACK_RATES, UNKNOWN

PEER_GROUP_KEYS = ("role_category", "seniority")


def salaries_kzt(jobs: DataFrame, rates: RateTable) -> DataFrame:
    """Convert each job's USD salaries to whole tenge (KZT) at the rate on its collection date."""
    with_rate = rates.attach(
        jobs, "kzt_per_usd", F.lit("KZT"), to_utc_date("collected_at")
    )
    kzt_cols = [
        money.from_usd(F.col(name), F.col("kzt_per_usd")).alias(
            name.replace("usd", "kzt")
        )
        for name in USD_SALARY_COLUMNS
    ]
    return with_rate.fillna({"kzt_per_usd": FALLBACK_RATES["KZT"]}).select(
        "job_id", "kzt_per_usd", *kzt_cols
    )


def unconverted_salaries(raw: DataFrame, rates: RateTable) -> DataFrame:
    """Count stated salaries that have no exchange rate for USD conversion, per currency code.

    A code that fails every day needs an alias; intermittent failures indicate gaps in its rates.
    """
    is_rate_missing = F.isnull("per_usd")
    missing_rate_date = F.when(is_rate_missing, F.col("run_date"))
    code = F.nullif(money.normalize_currency_code(F.col("salary_currency")), F.lit(""))
    return (
        with_exchange_rate(raw.filter(_has_stated_salary()), rates)
        .groupBy(F.coalesce(code, F.lit(UNKNOWN)).alias("currency"))
        .agg(
            F.count("*").alias("salaries"),
            F.count_if(is_rate_missing).alias("unconverted"),
            F.min(missing_rate_date).alias("first_run_date"),
            F.max(missing_rate_date).alias("last_run_date"),
        )
        .filter(F.col("unconverted") > 0)
    )


def _has_stated_salary() -> Column:
    return F.isnotnull("salary_from") | F.isnotnull("salary_to")


def reprice_salaries(jobs: DataFrame, rate_documents: DataFrame) -> DataFrame:
    """Recompute USD salaries using the latest quoted rate as of each job's publication date.

    Rates are forward-filled by day, which turns the as-of lookup into an equi-join against
    a table with one row per day and currency.
    """
    quotes = materialize(
        daily_quotes(rate_documents).select(
            F.col("run_date").alias("rate_date"),
            F.explode("rates").alias("code", "per_usd"),
        ),
        "quotes",
    )
    effective_rates = broadcast_if_small(
        forward_fill(quotes, ["code"], "rate_date", "day")
    )
    published_on = to_utc_date("published_at")
    latest_rate_date = quotes.agg(F.max("rate_date")).scalar()
    salaries = jobs.filter(_has_stated_salary()).withColumns(
        {
            "code": money.normalize_currency_code(F.col("salary_currency")),
            "day": F.when(
                published_on.isNotNull(), F.least(published_on, latest_rate_date)
            ),
            "stored_usd_mid": F.col("salary_usd_mid"),
        }
    )
    return with_usd_salaries(
        lookup_join(salaries, effective_rates, ["code", "day"])
    ).select("job_id", "rate_date", "per_usd", *USD_SALARY_COLUMNS, "stored_usd_mid")


def with_peer_median(jobs: DataFrame, min_peers: int = 1) -> DataFrame:
    """Add ``peer_median_usd`` for role and seniority groups with at least ``min_peers`` salaries."""
    medians = exact_quantiles(
        jobs,
        PEER_GROUP_KEYS,
        money.valid_salary_or_null(),
        {"peer_median_usd": 0.5},
        count_as="peers",
    )
    valid_medians = medians.filter(F.col("peers") >= min_peers).drop("peers")
    return lookup_join(
        jobs, materialize_for_join(valid_medians, "medians"), PEER_GROUP_KEYS
    )


def suspect_salaries(
    jobs: DataFrame,
    max_spread: float = 10,
    max_deviation: float = 5,
    min_peers: int = 5,
) -> DataFrame:
    """Return jobs whose salary was probably parsed incorrectly, with a flag for each reason.

    A range is wide if its upper bound exceeds ``max_spread`` times its lower bound. An outlier
    differs from the median for its role and seniority by more than a factor of ``max_deviation``.
    """
    low = F.col("salary_from")
    high = F.col("salary_to")
    salary = money.valid_salary_or_null()
    median = F.col("peer_median_usd")
    flags = {
        "swapped": low > high,
        "wide": (low > 0) & (high > max_spread * low),
        "no_currency": _has_stated_salary() & F.isnull("salary_currency"),
        "outlier": (salary > max_deviation * median)
        | (max_deviation * salary < median),
    }
    return (
        with_peer_median(jobs, min_peers)
        .withColumns(
            {name: F.coalesce(flag, F.lit(False)) for name, flag in flags.items()}
        )
        .filter(F.greatest(*flags))
        .select("job_id", *flags, "peer_median_usd")
    )


def salary_benchmarks(jobs: DataFrame) -> DataFrame:
    """Compute the salary disclosure rate and salary quantiles per role, seniority and city."""
    keys = (*PEER_GROUP_KEYS, "location")
    salaries = jobs.select(
        *map(or_unknown, keys), money.valid_salary_or_null().alias("salary")
    )
    disclosure = salaries.groupBy(*keys).agg(
        F.count("*").alias("jobs"),
        F.count("salary").alias("salaries"),
        (F.count("salary") / F.count("*")).alias("disclosed_share"),
    )
    quantiles = {f"p{percent}_usd": percent / 100 for percent in (10, 25, 50, 75, 90)}
    return lookup_join(
        disclosure, exact_quantiles(salaries, keys, "salary", quantiles), keys
    )


def approx_salary_trend(jobs: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Estimate monthly salary quartiles per role in one pass, with ``1 / accuracy`` rank error."""
    percents = (25, 50, 75)
    salary = money.valid_salary_or_null()
    estimates = F.percentile_approx(
        salary, [percent / 100 for percent in percents], accuracy
    )
    return (
        jobs.filter(F.isnotnull("published_at") & salary.isNotNull())
        .groupBy(
            utc_period_start("published_at", "month").alias("month_start"),
            or_unknown("role_category"),
        )
        .agg(
            F.count("*").alias("salaries"),
            *[
                estimates[i].alias(f"p{percent}_usd")
                for i, percent in enumerate(percents)
            ],
        )
    )
