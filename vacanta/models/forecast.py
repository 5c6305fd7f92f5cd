"""Forecast new postings per role and day."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vacanta.functions.dates import to_utc_date
from vacanta.functions.labels import or_unknown

WEEK = 7
BASELINE_DAYS = 28
# Half-life of the exponentially decaying weights used to fit the trend.
HALF_LIFE_WEEKS = 26
# The slope is shrunk by half when the variance of the week indices equals this value.
SLOPE_DAMPING = 10.0
# Further digits would only reflect floating-point noise from Spark's summation order.
DECIMALS = 6


def demand_forecast(jobs: DataFrame, start: date, days: int = 28) -> DataFrame:
    """Forecast daily job counts per role for ``days`` days from ``start``.

    Returns (role_category, forecast_date, actual_jobs, baseline_jobs, forecast_jobs).

    Each role's weekly volume follows a linear trend, with recent weeks weighted more heavily. It
    is split across days using market-wide weekday shares, which are reliable even for low-volume
    roles. Only jobs published before ``start`` are used for fitting; the baseline is the role's
    daily mean over the preceding four weeks.
    """
    offset = F.col("offset")
    daily_counts = (
        jobs.filter(F.isnotnull("published_at"))
        .groupBy(
            or_unknown("role_category"),
            F.datediff(to_utc_date("published_at"), F.lit(start)).alias("offset"),
        )
        .count()
    )
    week_cols = {"week": F.floor(offset / WEEK), "weekday": F.pmod(offset, F.lit(WEEK))}
    history = daily_counts.filter(offset < 0).withColumns(week_cols)
    weekly_jobs = F.greatest(
        F.col("level") + F.col("slope") * F.col("week"), F.lit(0.0)
    )
    return (
        _fit_trends(history)
        .withColumn("offset", F.explode(F.sequence(F.lit(0), F.lit(days - 1))))
        .withColumns({**week_cols, "shares": _weekday_shares(history)})
        .join(daily_counts, ["role_category", "offset"], "left")
        .select(
            "role_category",
            F.date_add(F.lit(start), offset).alias("forecast_date"),
            F.coalesce("count", F.lit(0)).alias("actual_jobs"),
            "baseline_jobs",
            F.round(weekly_jobs * F.get("shares", "weekday"), DECIMALS).alias(
                "forecast_jobs"
            ),
        )
    )


def _weekday_shares(history: DataFrame) -> Column:
    """Return each weekday's share of jobs, smoothed towards uniform when history is sparse."""
    weekday_counts = [
        F.sum(F.when(F.col("weekday") == day, F.col("count")).otherwise(0))
        for day in range(WEEK)
    ]
    shares = [(count + 1) / (F.sum("count") + WEEK) for count in weekday_counts]
    return history.agg(F.array(*shares)).scalar()


def _fit_trends(history: DataFrame) -> DataFrame:
    """Fit a weighted least-squares trend per role over the weeks since its first job.

    Weeks with no jobs for the role count as zero. Weeks with no jobs for any role are treated as
    gaps in data collection and excluded.
    """
    recent_count = F.when(F.col("offset") >= -BASELINE_DAYS, F.col("count")).otherwise(
        0
    )
    roles = history.groupBy("role_category").agg(
        F.min("week").alias("first_week"),
        (F.sum(recent_count) / BASELINE_DAYS).alias("baseline_jobs"),
    )
    weekly_counts = history.groupBy("role_category", "week").agg(
        F.sum("count").alias("jobs")
    )
    week = F.col("week")
    jobs = F.coalesce("jobs", F.lit(0))
    weight = F.col("weight")

    def weighted_mean(value: Column) -> Column:
        return F.sum(weight * value) / F.sum(weight)

    variance = weighted_mean(week * week) - weighted_mean(week) * weighted_mean(week)
    slope = (weighted_mean(week * jobs) - weighted_mean(week) * weighted_mean(jobs)) / (
        variance + SLOPE_DAMPING
    )
    return (
        roles.withColumn("weeks", history.agg(F.collect_set("week")).scalar())
        .withColumn("week", F.explode("weeks"))
        .filter(week >= F.col("first_week"))
        .withColumn(
            "weight", F.pow(F.lit(0.5), (F.array_max("weeks") - week) / HALF_LIFE_WEEKS)
        )
        .join(weekly_counts, ["role_category", "week"], "left")
        .groupBy("role_category", "baseline_jobs")
        .agg(
            slope.alias("slope"),
            (weighted_mean(jobs) - slope * weighted_mean(week)).alias("level"),
        )
    )
