"""Parse exchange rates, in units per US dollar, from rate documents in the landing zone."""

from collections.abc import Collection
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vacanta.functions.constants import map_literal
from vacanta.functions.documents import (
    as_number,
    parse_json_object,
    successful_body,
    tag_json_strings,
)
from vacanta.functions.money import finite_or_null
from vacanta.operators.calendar import fill_missing_days
from vacanta.operators.joins import broadcast_if_small, lookup_join
from vacanta.operators.ranking import first_per_group
from vacanta.unreadable import retry_skipping_unreadable_files, exclude_files
from vacanta.vocabulary import FALLBACK_RATES


def daily_quotes(documents: DataFrame) -> DataFrame:
    """Return (run_date, rates) from each day's latest valid document, omitting days without one.

    ``rates`` maps currency codes to rates and includes only positive numeric values.
    For duplicate codes, the last entry is used.
    """
    body = tag_json_strings(successful_body())
    raw_rates = parse_json_object(body, "conversion_rates map<string,string>")[
        "conversion_rates"
    ]
    codes, values = F.col("codes"), F.col("values")

    def get_last_rate_entry(code: Column) -> Column:
        value = F.element_at(values, F.array_position(codes, code).cast("int"))
        return F.struct(code, finite_or_null(as_number(value)))

    rates = F.map_from_entries(
        F.transform(F.array_distinct(codes), get_last_rate_entry)
    )
    parsed_df = (
        documents.withColumn("quoted", raw_rates)
        .withColumn("codes", F.reverse(F.map_keys("quoted")))
        .withColumn("values", F.reverse(F.map_values("quoted")))
        .withColumn("rates", F.map_filter(rates, lambda _, rate: rate > 0))
        .select("run_date", "document_id", "rates")
    )
    latest_df = first_per_group(
        parsed_df, ["run_date"], [F.isnull("rates"), F.desc("document_id")]
    )
    return latest_df.filter(F.isnotnull("rates")).drop("document_id")


def exchange_rates(documents: DataFrame) -> DataFrame:
    """Return (run_date, currency, per_usd, is_fallback) for each day from the first to last fetch.

    Each day uses either its document's rates or the fallback rates, never a mix.
    """
    dates_df = fill_missing_days(documents.select("run_date").distinct(), "run_date")
    return dates_df.join(daily_quotes(documents), "run_date", "left").select(
        "run_date",
        F.explode(_quoted_or_fallback()).alias("currency", "per_usd"),
        F.isnull("rates").alias("is_fallback"),
    )


class RateTable:
    """Exchange rate lookup by currency and date that avoids shuffling the input rows."""

    def __init__(self, documents: DataFrame):
        self._documents = documents

    @cached_property
    def _quotes(self) -> DataFrame:
        return broadcast_if_small(
            daily_quotes(self._documents).toDF("rate_day", "rates")
        )

    def readable_part(self) -> tuple["RateTable", dict[str, str]]:
        """Return a table that excludes unreadable files, and the error for each excluded file."""

        def load_table(skipping: Collection[str]) -> RateTable:
            table = RateTable(exclude_files(self._documents, skipping))
            table.quoted_days()
            return table

        return retry_skipping_unreadable_files(load_table)

    def quoted_days(self) -> DataFrame:
        """Return each ``run_date`` that does not use the fallback rates."""
        return self._quotes.select(F.col("rate_day").alias("run_date"))

    def attach(
        self, df: DataFrame, output_col: str, currency: Column, rate_date: Column
    ) -> DataFrame:
        """Add the exchange rate as ``output_col``, or null if the currency has no rate that day."""
        joined_df = lookup_join(
            df.withColumn("rate_day", rate_date), self._quotes, ["rate_day"]
        )
        return joined_df.withColumn(output_col, _quoted_or_fallback()[currency]).drop(
            "rate_day", "rates"
        )


def _quoted_or_fallback() -> Column:
    return F.coalesce("rates", map_literal(FALLBACK_RATES, "double"))
