"""Salary arithmetic and currency conversion.

Amounts are stored as doubles but treated as decimals: 100.005 rounds up to 100.01, even though
the nearest double is slightly below the halfway point. Each operation therefore uses the shortest
decimal representation of its operands and rounds half away from zero. Amounts that overflow the
decimal type fall back to double arithmetic, as doubles have no cent precision at that magnitude.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from vacanta.functions.text import trim

_LARGEST_EXACT_QUOTIENT = 1e15


def finite_or_null(amount: Column) -> Column:
    """Return the amount, or null if it is NaN or infinite."""
    return F.when(F.abs(amount) < float("inf"), amount)


def valid_salary_or_null(column: str = "salary_usd_mid") -> Column:
    """Return the salary if it is valid for statistics (finite and positive), otherwise null."""
    return F.when(F.col(column) > 0, finite_or_null(F.col(column)))


def normalize_currency_code(currency: Column) -> Column:
    """Uppercase and trim a currency code to match the exchange rate tables."""
    return trim(F.upper(currency))


def to_usd(amount: Column, rate_per_usd: Column) -> Column:
    """Return ``amount / rate_per_usd`` rounded to cents; null without a rate or a finite amount."""
    quotient = F.try_divide(finite_or_null(amount), rate_per_usd)
    # Truncate to three decimal places, since decimal division could cause double rounding.
    thousandths = F.call_function(
        "div",
        amount.try_cast("decimal(33,18)") * 1000,
        F.nullif(rate_per_usd.try_cast("decimal(38,24)"), F.lit(0)),
    )
    exact = F.round(thousandths.cast("decimal(19,0)") / 1000, 2).cast("double")
    return F.coalesce(
        F.when(F.abs(quotient) < _LARGEST_EXACT_QUOTIENT, exact), F.round(quotient, 2)
    )


def from_usd(amount: Column, rate_per_usd: Column) -> Column:
    """Round ``amount * rate_per_usd`` to a whole number; null without a rate or a finite amount."""
    exact = amount.try_cast("decimal(32,18)") * rate_per_usd.try_cast("decimal(24,18)")
    return F.coalesce(
        F.round(exact).cast("double"), F.round(finite_or_null(amount) * rate_per_usd)
    )


def midpoint(low: Column, high: Column) -> Column:
    """Return the midpoint of a range rounded to cents, or its only bound if the other is null."""
    exact = (low.try_cast("decimal(24,8)") + high.try_cast("decimal(24,8)")) / 2
    return F.coalesce(F.round(exact, 2).cast("double"), low / 2 + high / 2, low, high)
