"""Column-level constraints that Parquet cannot enforce, validated after the data is written."""

from abc import ABC, abstractmethod
from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_
from typing import ClassVar

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.functions.numbers import or_zero
from riskloom.operators.shaping import union_by_name
from riskloom.sources.literals import create_local_dataframe

Tables = Mapping[str, DataFrame]

_CONSTRAINT_KEYS = ["table_name", "column_name", "test_name"]


@dataclass(frozen=True)
class Constraint(ABC):
    table: str
    column: str
    test_name: ClassVar[str]

    @abstractmethod
    def offenders(self, tables: Tables) -> DataFrame:
        """Return each ``value`` that violates the constraint, with its ``row_count``."""

    def _value_counts(self, tables: Tables) -> DataFrame:
        return value_counts(tables[self.table], self.column)


@dataclass(frozen=True)
class RowConstraint(Constraint):
    """A constraint evaluated on each row independently, so several can share one table scan."""

    @abstractmethod
    def is_broken(self) -> Column: ...

    def offenders(self, tables: Tables) -> DataFrame:
        return value_counts(tables[self.table].filter(self.is_broken()), self.column)


@dataclass(frozen=True)
class NotNull(RowConstraint):
    test_name = "not_null"

    def is_broken(self) -> Column:
        return F.col(self.column).isNull()


@dataclass(frozen=True)
class Unique(Constraint):
    """Non-null values must be unique. Use ``NotNull`` to check for nulls."""

    test_name = "unique"

    def offenders(self, tables: Tables) -> DataFrame:
        is_duplicate = F.col("value").isNotNull() & (F.col("row_count") > 1)
        return self._value_counts(tables).filter(is_duplicate)


@dataclass(frozen=True)
class AcceptedValues(RowConstraint):
    """Every non-null value must exactly match one of ``values``."""

    values: tuple[str, ...]
    test_name = "accepted_values"

    def is_broken(self) -> Column:
        return ~F.col(self.column).isin(*self.values)


@dataclass(frozen=True)
class ForeignKey(Constraint):
    """Every non-null value must exist in the parent column."""

    parent_table: str
    parent_column: str
    test_name = "relationships"

    def links(self, tables: Tables) -> DataFrame:
        """Return each distinct non-null ``value`` with its ``row_count`` and ``is_orphan`` flag.

        Both sides are deduplicated first, so duplicate keys add no cost to the join.
        """
        parent_df = tables[self.parent_table].select(
            F.col(self.parent_column).alias("parent")
        )
        child_df = self._value_counts(tables).filter(F.col("value").isNotNull())
        return child_df.join(
            parent_df.distinct(), F.col("value") == F.col("parent"), "left"
        ).select("value", "row_count", F.col("parent").isNull().alias("is_orphan"))

    def offenders(self, tables: Tables) -> DataFrame:
        return self.links(tables).filter("is_orphan").drop("is_orphan")


def value_counts(df: DataFrame, column: str) -> DataFrame:
    return df.groupBy(F.col(column).alias("value")).agg(F.count("*").alias("row_count"))


def find_violations(tables: Tables, constraints: Sequence[Constraint]) -> DataFrame:
    """Return one row per constraint and violating value (as a string), with its ``row_count``."""
    violation_dfs = []
    checks_by_table = defaultdict(list)
    for constraint in constraints:
        if isinstance(constraint, RowConstraint):
            checks_by_table[constraint.table].append(constraint)
        else:
            columns = _build_violation_columns(constraint, "value")
            violation_dfs.append(
                constraint.offenders(tables).select(*columns, "row_count")
            )
    return union_by_name(
        [
            *violation_dfs,
            *(
                _find_row_violations(tables[name], checks)
                for name, checks in checks_by_table.items()
            ),
        ]
    )


def summarize_violations(
    violations_df: DataFrame, constraints: Sequence[Constraint]
) -> DataFrame:
    """Return one summary row per constraint, including those that passed.

    ``failures`` counts violating values, each null separately; ``failing_rows`` counts their rows.
    """
    schema = ", ".join(f"{name} string" for name in _CONSTRAINT_KEYS)
    constraints_df = create_local_dataframe(
        violations_df.sparkSession, map(_get_constraint_key, constraints), schema
    )
    failures = F.when(F.col("value").isNotNull(), 1).otherwise(F.col("row_count"))
    return (
        union_by_name([violations_df, constraints_df])
        .groupBy(*_CONSTRAINT_KEYS)
        .agg(
            or_zero(F.sum(failures)).alias("failures"),
            or_zero(F.sum("row_count")).alias("failing_rows"),
        )
        .withColumn("passed", F.col("failures") == 0)
    )


def _get_constraint_key(constraint: Constraint) -> tuple[str, str, str]:
    return constraint.table, constraint.column, constraint.test_name


def _build_violation_columns(constraint: Constraint, value_column: str) -> list[Column]:
    key_columns = [
        F.lit(part).alias(name)
        for name, part in zip(_CONSTRAINT_KEYS, _get_constraint_key(constraint))
    ]
    return [*key_columns, F.col(value_column).cast("string").alias("value")]


def _find_row_violations(
    df: DataFrame, constraints: Sequence[RowConstraint]
) -> DataFrame:
    violation_structs = [
        F.when(
            constraint.is_broken(),
            F.struct(*_build_violation_columns(constraint, constraint.column)),
        )
        for constraint in constraints
    ]
    return (
        df.filter(reduce(or_, (constraint.is_broken() for constraint in constraints)))
        .select(F.inline(F.array_compact(F.array(*violation_structs))))
        .groupBy(*_CONSTRAINT_KEYS, "value")
        .agg(F.count("*").alias("row_count"))
    )
