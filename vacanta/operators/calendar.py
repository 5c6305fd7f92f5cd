"""Fill date gaps in daily data. The number of added rows is bounded by the date range."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def fill_missing_days(df: DataFrame, date_col: str) -> DataFrame:
    """Add a row of nulls for each missing day between the earliest and latest dates."""
    date_range = df.agg(F.sequence(F.min(date_col), F.max(date_col)).alias(date_col))
    return date_range.select(F.explode(date_col).alias(date_col)).join(
        df, date_col, "left"
    )


def forward_fill(
    df: DataFrame, keys: Sequence[str], date_col: str, output_col: str
) -> DataFrame:
    """Repeat each row daily until its group's next row, storing each date in ``output_col``.

    ``df`` must have at most one row per group and day. Each group's last row is repeated through
    the latest date in the whole DataFrame.
    """
    next_date = F.lead(date_col).over(Window.partitionBy(*keys).orderBy(date_col))
    max_date = df.agg(F.max(date_col)).scalar()
    end_date = F.coalesce(F.date_sub("_following", 1), "_last_day")
    return (
        df.withColumn("_following", next_date)
        .withColumn("_last_day", max_date)
        .withColumn(output_col, F.explode(F.sequence(date_col, end_date)))
        .drop("_following", "_last_day")
    )
