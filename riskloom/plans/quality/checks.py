"""The five data quality checks. A check returns no rows if it has no configured expectations."""

from collections.abc import Callable, Iterable, Sequence
from datetime import datetime
from functools import cache

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, TimestampNTZType

from riskloom.functions.numbers import or_zero, percent
from riskloom.functions.rules import first_match, holds
from riskloom.functions.times import HOUR, timestamp_literal, whole_periods
from riskloom.operators.constraints import ForeignKey, value_counts
from riskloom.operators.shaping import union_by_name
from riskloom.plans.quality.expectations import TableExpectations
from riskloom.sources.literals import create_local_dataframe

# Timestamp columns used to measure freshness, in order of preference.
TIME_COLUMNS = ("updated_at", "created_at", "_etl_loaded_at", "timestamp")

# Maximum number of duplicate key hashes to broadcast (eight bytes each).
MAX_LISTED_KEYS = 1_000_000

_SCHEMA_CHECK_SCHEMA = (
    "column_name string, expected_type string, actual_type string, outcome string"
)
_FRESHNESS_CHECK_SCHEMA = """
    max_hours int, column_used string, last_update timestamp_ntz, hours_old bigint, passed boolean
"""
_VALUE_CHECK_SCHEMA = """
    column_name string, check_type string, bad_rows bigint, null_pct double,
    min_value decimal(12,2), max_value decimal(12,2), invalid_values array<string>, passed boolean
"""
_DUPLICATE_CHECK_SCHEMA = "key_value string, row_count bigint, distinct_rows bigint"
_ORPHAN_CHECK_SCHEMA = """
    column_name string, parent string, checked_rows bigint, orphan_rows bigint,
    orphan_values bigint, passed boolean
"""


class QualityChecker:
    """Runs data quality checks as of ``now`` on tables loaded by name through ``open_table``."""

    def __init__(
        self, spark: SparkSession, open_table: Callable[[str], DataFrame], now: datetime
    ):
        self.spark, self.now = spark, now
        self._open = cache(open_table)

    def schema(self, expected: TableExpectations) -> DataFrame:
        """Report each expected column as ``ok``, ``missing`` or ``type_mismatch`` without scanning rows."""
        fields = self._open(expected.name).schema if expected.column_types else ()
        actual_types = {
            field.name: normalize_type_name(field.dataType) for field in fields
        }
        rows = []
        for name, expected_type in expected.column_types.items():
            actual_type = actual_types.get(name)
            outcome = {expected_type: "ok", None: "missing"}.get(
                actual_type, "type_mismatch"
            )
            rows.append((name, expected_type, actual_type, outcome))
        result_df = create_local_dataframe(self.spark, rows, _SCHEMA_CHECK_SCHEMA)
        return self._findings(expected, _SCHEMA_CHECK_SCHEMA, [result_df])

    def freshness(self, expected: TableExpectations) -> DataFrame:
        """Check the age of the latest row. The check fails if the table has no usable timestamp."""
        if expected.max_age_hours is None:
            return self._findings(expected, _FRESHNESS_CHECK_SCHEMA, [])
        table = self._open(expected.name)
        missing_columns = {
            name: F.lit(None) for name in TIME_COLUMNS if name not in table.columns
        }
        max_timestamps = {
            name: F.max(F.col(name).try_cast("timestamp_ntz")) for name in TIME_COLUMNS
        }
        age_hours = whole_periods(
            F.coalesce(*max_timestamps.values()), timestamp_literal(self.now), HOUR
        )
        result_df = table.withColumns(missing_columns).agg(
            F.lit(expected.max_age_hours).alias("max_hours"),
            first_match(
                {name: ts.isNotNull() for name, ts in max_timestamps.items()}
            ).alias("column_used"),
            F.coalesce(*max_timestamps.values()).alias("last_update"),
            age_hours.alias("hours_old"),
            holds(age_hours <= expected.max_age_hours).alias("passed"),
        )
        return self._findings(expected, _FRESHNESS_CHECK_SCHEMA, [result_df])

    def values(self, expected: TableExpectations) -> DataFrame:
        """Return one row per null rate, range and allowed values check. The last two ignore nulls."""

        def build_labels(check_type: str, column: str) -> list[Column]:
            return [
                F.lit(column).alias("column_name"),
                F.lit(check_type).alias("check_type"),
            ]

        result_dfs = [
            _check_allowed_values(self._open(expected.name), name, allowed).select(
                "*", *build_labels("enum", name)
            )
            for name, allowed in expected.allowed_values.items()
        ]
        check_specs = (
            ("null_percentage", _null_rate_metrics, expected.max_null_percent),
            ("range", _range_metrics, expected.ranges),
        )
        single_scan_checks = [
            F.struct(*build_labels(check_type, column), *build_metrics(column, limit))
            for check_type, build_metrics, limits in check_specs
            for column, limit in limits.items()
        ]
        if single_scan_checks:
            metrics_df = self._open(expected.name).agg(
                F.array(*single_scan_checks).alias("checks")
            )
            result_dfs.insert(0, metrics_df.select(F.inline("checks")))
        return self._findings(expected, _VALUE_CHECK_SCHEMA, result_dfs)

    def duplicates(
        self, expected: TableExpectations, compare_rows: bool = True
    ) -> DataFrame:
        """Return each duplicate key, including null keys, with its total and distinct row counts.

        Rows are compared by hash, so only hashes and keys are shuffled. If ``compare_rows`` is
        false, only the key columns are read and ``distinct_rows`` is null.
        """
        keys = expected.key_to_check
        if not keys:
            return self._findings(expected, _DUPLICATE_CHECK_SCHEMA, [])
        table = self._open(expected.name)
        counts = [F.count("*").alias("row_count")]
        if compare_rows:
            table = _filter_duplicate_candidates(table, keys)
            counts.append(
                F.count_distinct(*row_hashes(table.columns)).alias("distinct_rows")
            )
        key_value = (
            F.col(keys[0]).cast("string")
            if len(keys) == 1
            else F.to_json(F.struct(*keys))
        )
        duplicates_df = table.groupBy(*keys).agg(*counts).filter(F.col("row_count") > 1)
        result_df = duplicates_df.withColumn("key_value", key_value).drop(*keys)
        return self._findings(expected, _DUPLICATE_CHECK_SCHEMA, [result_df])

    def orphans(self, expected: TableExpectations) -> DataFrame:
        """Return one row per foreign key with its counts of orphaned rows and values."""
        is_orphan = F.col("is_orphan")
        row_count = F.col("row_count")
        result_dfs = []
        for column, parent in expected.parents.items():
            foreign_key = ForeignKey(expected.name, column, *parent.rsplit(".", 1))
            tables = {
                name: self._open(name)
                for name in (foreign_key.table, foreign_key.parent_table)
            }
            result_dfs.append(
                foreign_key.links(tables).agg(
                    F.lit(column).alias("column_name"),
                    F.lit(parent).alias("parent"),
                    or_zero(F.sum(row_count)).alias("checked_rows"),
                    or_zero(F.sum(F.when(is_orphan, row_count))).alias("orphan_rows"),
                    F.count_if(is_orphan).alias("orphan_values"),
                    (F.count_if(is_orphan) == 0).alias("passed"),
                )
            )
        return self._findings(expected, _ORPHAN_CHECK_SCHEMA, result_dfs)

    def _findings(
        self, expected: TableExpectations, schema: str, result_dfs: Iterable[DataFrame]
    ) -> DataFrame:
        combined_df = union_by_name(
            [create_local_dataframe(self.spark, [], schema), *result_dfs]
        )
        return combined_df.select(F.lit(expected.name).alias("table_name"), "*")


def normalize_type_name(data_type: DataType) -> str:
    """Return the type name used in expectations, mapping both timestamp types to ``timestamp``."""
    return "timestamp" if data_type == TimestampNTZType() else data_type.simpleString()


def row_hashes(columns: list[str]) -> list[Column]:
    """Return two 64-bit row hashes. Spark's hash functions skip nulls, so null flags are hashed too."""
    hash_inputs = [*map(F.isnull, columns), *columns]
    return [F.xxhash64(F.lit(seed), *hash_inputs) for seed in (1, 2)]


def _filter_duplicate_candidates(table: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return rows with a duplicate key hash, or all rows if there are too many hashes to broadcast."""
    key_hash = F.xxhash64(*keys)
    duplicates_df = (
        table.groupBy(key_hash.alias("_digest")).count().filter(F.col("count") > 1)
    )
    collected_hashes = (
        duplicates_df.select("_digest").limit(MAX_LISTED_KEYS + 1).toArrow()
    )
    if len(collected_hashes) > MAX_LISTED_KEYS:
        return table
    hashes_df = F.broadcast(table.sparkSession.createDataFrame(collected_hashes))
    return table.join(hashes_df, key_hash == hashes_df["_digest"], "left_semi")


def _null_rate_metrics(column: str, max_percent: float) -> list[Column]:
    null_count = F.count_if(F.col(column).isNull())
    null_pct = or_zero(percent(null_count, F.count("*")))
    return _metric_columns(
        bad_rows=null_count, null_pct=null_pct, passed=null_pct <= max_percent
    )


def _range_metrics(column: str, bounds: tuple[float, float]) -> list[Column]:
    violation_count = F.count_if(~F.col(column).between(*bounds))
    return _metric_columns(
        bad_rows=violation_count,
        min_value=F.min(column),
        max_value=F.max(column),
        passed=violation_count == 0,
    )


def _metric_columns(**metrics: Column) -> list[Column]:
    names = ("bad_rows", "null_pct", "min_value", "max_value", "passed")
    return [metrics.get(name, F.lit(None)).alias(name) for name in names]


def _check_allowed_values(
    table: DataFrame, column: str, allowed: tuple[str, ...]
) -> DataFrame:
    invalid_df = value_counts(table, column).filter(~F.col("value").isin(*allowed))
    invalid_values = F.sort_array(F.collect_list(F.col("value").cast("string")))
    return invalid_df.agg(
        *_result_columns(or_zero(F.sum("row_count"))),
        invalid_values.alias("invalid_values"),
    )


def _result_columns(bad_rows: Column) -> list[Column]:
    return [bad_rows.alias("bad_rows"), (bad_rows == 0).alias("passed")]
