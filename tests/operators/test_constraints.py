import pytest

from riskloom.operators.constraints import (
    AcceptedValues,
    ForeignKey,
    NotNull,
    Unique,
    find_violations,
    summarize_violations,
)
from riskloom.sources.literals import create_local_dataframe
from tests.support import collect_sorted_tuples

CONSTRAINTS = (
    AcceptedValues("child", "code", ("a", "b")),
    NotNull("child", "code"),
    ForeignKey("child", "code", "parent", "id"),
    Unique("child", "code"),
    AcceptedValues("parent", "id", ("b", "A")),
)


@pytest.fixture
def violations(spark):
    tables = {
        "child": create_local_dataframe(
            spark, zip([None, None, "a", "a", "a", "A", "b"]), "code string"
        ),
        "parent": create_local_dataframe(
            spark, zip([None, "b", "b", "A"]), "id string"
        ),
    }
    return find_violations(tables, CONSTRAINTS)


def test_reports_each_violating_value_with_row_count(violations):
    assert collect_sorted_tuples(violations, "test_name", "value", "row_count") == [
        ("accepted_values", "A", 1),
        ("not_null", None, 2),
        ("relationships", "a", 3),
        ("unique", "a", 3),
    ]


def test_summary_includes_passing_constraints(violations):
    assert collect_sorted_tuples(summarize_violations(violations, CONSTRAINTS)) == [
        ("child", "code", "accepted_values", 1, 1, False),
        ("child", "code", "not_null", 2, 2, False),
        ("child", "code", "relationships", 1, 3, False),
        ("child", "code", "unique", 1, 3, False),
        ("parent", "id", "accepted_values", 0, 0, True),
    ]
