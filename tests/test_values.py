"""Tests for date, money, fingerprint and JSON functions. The malformed inputs are synthetic."""

import json
from datetime import UTC, date, datetime
from fractions import Fraction
from hashlib import sha256
from math import floor, inf, nan
from random import Random

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.support import check_cases, evaluate_expression, utc_timestamp
from vacanta.functions import dates, documents, money
from vacanta.functions.identity import fingerprint


def reference_round_half_away(value: Fraction, decimals: int) -> float:
    units = floor(abs(value) * 10**decimals + Fraction(1, 2))
    return float(Fraction(units if value >= 0 else -units, 10**decimals))


def to_fraction(number: float) -> Fraction:
    return Fraction(repr(number))


def test_parses_mixed_timestamp_formats(spark):
    cases = {
        "2025-01-10T01:30:00+0300": utc_timestamp(9, hours=22.5),
        "2025-01-10T01:30:00-05:30": utc_timestamp(10, hours=7),
        " 2025-01-10 01:30:00 ": utc_timestamp(10, hours=1.5),
        "2025-01-10T00:00:00.1234569Z": utc_timestamp(10, microseconds=123456),
        "2025-03-09T02:30:00": datetime(2025, 3, 9, 2, 30, tzinfo=UTC),
        "2025-01-10": utc_timestamp(10),
    }
    unparseable = [
        "2025-02-30",
        "2025-01-10T25:00:00",
        "10:00:00",
        "now",
        "0000-01-01",
        "",
        None,
    ]
    check_cases(spark, dates.parse_instant, cases | dict.fromkeys(unparseable))


@settings(max_examples=10, deadline=None, database=None, derandomize=True)
@given(st.lists(st.datetimes(timezones=st.just(UTC)), min_size=20, max_size=50))
def test_timestamps_round_trip_and_preserve_utc_date(spark, instants):
    assert (
        evaluate_expression(
            spark, dates.parse_instant(dates.format_instant("t")), t=instants
        )
        == instants
    )
    assert evaluate_expression(spark, dates.to_utc_date("t"), t=instants) == [
        instant.date() for instant in instants
    ]


def test_period_start_uses_utc(spark):
    instants = [utc_timestamp(6, microseconds=-1), utc_timestamp(6)]
    week_starts = evaluate_expression(
        spark, dates.utc_period_start("t", "week"), t=instants
    )
    assert week_starts == [date(2024, 12, 30), date(2025, 1, 6)]


def test_to_usd(spark):
    cases = [
        (500_000.0, 450.0, 1111.11),
        (100.005, 1.0, 100.01),
        (-100.005, 1.0, -100.01),
        (100.00499999999998, 1.0, 100.0),
        (1e300, 2.0, 5e299),
        (1.0, 1e-30, 1 / 1e-30),
        (1e14, 1e-9, 1e14 / 1e-9),
        (5.0, None, None),
        (None, 1.0, None),
        (nan, 1.0, None),
        (-inf, 1.0, None),
    ]
    amounts, rates, expected = map(list, zip(*cases))
    assert (
        evaluate_expression(
            spark, money.to_usd(F.col("a"), F.col("r")), a=amounts, r=rates
        )
        == expected
    )


def test_midpoint_of_closed_and_open_ranges(spark):
    lows = [1000.0, 1000.0, None, None, 1e308]
    highs = [2000.0, None, 3.0, None, 1e308]
    result = evaluate_expression(
        spark, money.midpoint(F.col("a"), F.col("b")), a=lows, b=highs
    )
    assert result == [1500.0, 1000.0, 3.0, None, 1e308]


def test_money_functions_match_exact_fraction_arithmetic(spark):
    rng = Random(0)
    amounts = [
        rng.randint(-(10**6), 10 ** rng.randint(3, 13)) / 100 for _ in range(5000)
    ]
    rates = rng.choices(
        [0.8, 0.92, 2.0, 450.0, 460.5601, 12358.9714, 0.1 + 0.2], k=len(amounts)
    )
    reversed_amounts = amounts[::-1]
    a, b = F.col("a"), F.col("b")
    assert evaluate_expression(spark, money.to_usd(a, b), a=amounts, b=rates) == [
        reference_round_half_away(to_fraction(x) / to_fraction(y), 2)
        for x, y in zip(amounts, rates)
    ]
    assert evaluate_expression(spark, money.from_usd(a, b), a=amounts, b=rates) == [
        reference_round_half_away(to_fraction(x) * to_fraction(y), 0)
        for x, y in zip(amounts, rates)
    ]
    assert evaluate_expression(
        spark, money.midpoint(a, b), a=amounts, b=reversed_amounts
    ) == [
        reference_round_half_away((to_fraction(x) + to_fraction(y)) / 2, 2)
        for x, y in zip(amounts, reversed_amounts)
    ]


def test_fingerprint_preserves_case_and_encodes_null_as_none(spark):
    fingerprints = evaluate_expression(
        spark, fingerprint("i", "t", "c"), i=["1", "2"], t=["Ая", None], c=[None, "B"]
    )
    assert fingerprints == [
        sha256(key.encode()).hexdigest()[:16] for key in ("1|Ая|None", "2|None|B")
    ]


def test_parse_json_object_requires_single_well_formed_object(spark):
    objects = ["{}", ' {"a": [1]}\n', '{"a": 1, "a": 2}']
    malformed = ['{"a": [1', '{"a": 1} x', "{}{}", "{},{}", "{}]", "{'a': 1}", "", None]
    non_objects = [*malformed, "[{}]", "null"]
    cases = dict.fromkeys(objects, True) | dict.fromkeys(non_objects, False)
    check_cases(
        spark, lambda body: documents.parse_json_object(body).isNotNull(), cases
    )


def test_parse_array_requires_single_well_formed_array(spark):
    malformed = ["[1", "[1] x", "[1],[2]", "[1,]", "[NaN]", "['a']", '["\t"]', "", None]
    cases = {"[]": [], ' [1, null, {"a": 1, "a": 2}]': ["1", None, '{"a":1,"a":2}']}
    non_arrays = [*malformed, "{}", "null", "5"]
    check_cases(spark, documents.parse_array, cases | dict.fromkeys(non_arrays))


def test_as_number_and_as_string_do_not_coerce_types(spark):
    def make_parser(accessor):
        return lambda value: accessor(
            documents.parse_json_array(F.printf(F.lit("[%s]"), value))[0]
        )

    numbers = {"12": 12.0, "1.5e3": 1500.0}
    strings = {
        json.dumps(text): text
        for text in ["12", "", "{}", "'", 'a": "\\', "Ая\n" * 50_000]
    }
    other_types = dict.fromkeys(["true", "null", "[1]", '{"a" : "b"}'])
    check_cases(
        spark,
        make_parser(documents.as_number),
        numbers | dict.fromkeys(strings) | other_types,
    )
    check_cases(
        spark,
        make_parser(documents.as_string),
        strings | dict.fromkeys(numbers) | other_types,
    )
