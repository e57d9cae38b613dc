"""Monetary aggregates, safe division and exact rounding."""

import math
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from riskloom.functions import ColumnOrName, as_column

MONEY = "decimal(12,2)"
MONEY_TOTAL = "decimal(22,2)"


def or_zero(value: ColumnOrName) -> Column:
    return F.coalesce(as_column(value), F.lit(0))


def money_sum(amount: ColumnOrName) -> Column:
    """Aggregate function: return the exact sum of the amounts, or 0 if there are none."""
    return or_zero(F.sum(amount)).cast(MONEY_TOTAL)


def money_mean(amount: ColumnOrName) -> Column:
    """Aggregate function: return the mean as a double; decimal ``avg`` keeps only six places."""
    return ratio(F.sum(amount), F.count(amount))


def to_cents(amount: ColumnOrName) -> Column:
    """Convert an amount to integer cents, which Spark sums much faster than wide decimals.

    Sums are exact up to 9e16 currency units.
    """
    return (as_column(amount) * 100).cast("bigint")


def from_cents(cents: ColumnOrName) -> Column:
    return (as_column(cents) * Decimal("0.01")).cast(MONEY_TOTAL)


def ratio(part: ColumnOrName, whole: ColumnOrName) -> Column:
    """Return ``part / whole`` as a double, or null if ``whole`` is 0."""
    return F.try_divide(as_column(part).cast("double"), as_column(whole).cast("double"))


def percent(part: ColumnOrName, whole: ColumnOrName) -> Column:
    """Return ``part`` as a percentage of ``whole``, or null if ``whole`` is 0."""
    return ratio(as_column(part) * 100, whole)


def exact_ratio(part: ColumnOrName, whole: ColumnOrName) -> Column:
    """Return ``part / whole`` to at least 20 decimal places, or null if ``whole`` is 0.

    Use this instead of a double for rounding or ranking, where floating-point error can break ties.
    """
    return F.try_divide(as_column(part).try_cast("decimal(38,22)"), as_column(whole))


def percent_half_even(
    part: ColumnOrName, whole: ColumnOrName, places: int = 2
) -> Column:
    """Return the exact percentage rounded with HALF_EVEN (ties go to the even digit)."""
    return (F.bround(exact_ratio(part, whole), places + 2) * 100).cast("double")


def percent_half_up(part: ColumnOrName, whole: ColumnOrName, places: int = 2) -> Column:
    """Return the exact percentage rounded with HALF_UP (ties go away from zero)."""
    return (F.round(exact_ratio(part, whole), places + 2) * 100).cast("double")


def two_sided_normal_tail(z: ColumnOrName) -> Column:
    """Return the two-sided p-value of ``z`` under the standard normal distribution.

    Uses the series x + x^3/3 + x^5/(3*5) + ... (Marsaglia, "Evaluating the Normal Distribution",
    2004), which is accurate to 1e-14. ``abs(z)`` is capped at 8, where the tail is below that.
    """
    x = F.least(F.abs(z), F.lit(8.0))
    odd_numbers = F.sequence(F.lit(301), F.lit(3), F.lit(-2))
    series = x * F.aggregate(
        odd_numbers, F.lit(1.0), lambda acc, n: 1 + acc * x * x / n
    )
    density = F.exp(-x * x / 2) / math.sqrt(2 * math.pi)
    return F.when(
        as_column(z).isNotNull(), F.greatest(1 - 2 * density * series, F.lit(0.0))
    )
