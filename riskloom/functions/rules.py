"""Expressions for rule-based flags, scores and tiers. Null conditions are treated as false."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from riskloom.functions import ColumnOrName, as_column


def holds(condition: ColumnOrName) -> Column:
    """Return the condition with nulls coalesced to false."""
    return F.coalesce(as_column(condition), F.lit(False))


def indicator(condition: ColumnOrName) -> Column:
    """Return 1 if the condition is true, otherwise 0."""
    return holds(condition).cast("int")


def weighted_sum(weights: Mapping[str, float]) -> Column:
    """Return the weighted sum of the numeric columns named in ``weights``."""
    return sum(F.col(name) * weight for name, weight in weights.items())


def sum_points(points_by_flag: Mapping[str, int]) -> Column:
    """Sum the points for each flag column that is true."""
    return sum(indicator(flag) * points for flag, points in points_by_flag.items())


def first_match(cases: Mapping[object, Column], otherwise: object = None) -> Column:
    """Return the first label in ``cases`` whose condition is true."""
    (label, condition), *remaining_cases = cases.items()
    case_expr = F.when(condition, label)
    for label, condition in remaining_cases:
        case_expr = case_expr.when(condition, label)
    return case_expr.otherwise(otherwise)


def all_matches(cases: Mapping[str, Column]) -> Column:
    """Return an array of the labels in ``cases`` whose conditions are true, in input order."""
    labels = [F.when(condition, label) for label, condition in cases.items()]
    return F.array_compact(F.array(*labels))


def translate(value: ColumnOrName, table: Mapping, otherwise: object = None) -> Column:
    """Map ``value`` through a small static lookup ``table``."""
    entries = [F.lit(item) for entry in table.items() for item in entry]
    mapped_value = F.try_element_at(F.create_map(*entries), as_column(value))
    return (
        mapped_value
        if otherwise is None
        else F.coalesce(mapped_value, F.lit(otherwise))
    )
