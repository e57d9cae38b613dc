"""Validate and deduplicate streaming payments, quarantining invalid rows.

Every input row is stored in exactly one of three tables: accepted, quarantined or superseded. Rows
are partitioned by the batch that wrote them, so a batch only rewrites partitions that contain a row
it supersedes.
"""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from riskloom.functions.numbers import or_zero
from riskloom.functions.rules import all_matches
from riskloom.operators.joins import lookup_join
from riskloom.operators.shaping import union_by_name
from riskloom.session import is_within_broadcast_threshold, run_concurrently
from riskloom.sources import schemas
from riskloom.sources.warehouse import Table, Warehouse
from riskloom.streaming.runtime import BATCH_ID, batch_partitioned_table

OUTCOMES = ("accepted", "quarantined", "superseded")


@dataclass(frozen=True)
class ValidationRule:
    """Requires ``column`` values to be in ``allowed`` or in ``parent``, given as ``table.column``.

    Nulls pass both checks. If neither is set, the rule is a not-null check.
    """

    name: str
    column: str
    allowed: tuple[str, ...] = ()
    parent: str = ""


@dataclass(frozen=True)
class QuarantinePolicy:
    """Validation and deduplication rules. The highest ``precedence`` row per ``key`` is current."""

    key: str = "transaction_id"
    precedence: tuple[str, ...] = ("_loaded_at", "status", "amount", "user_id")
    tests: tuple[ValidationRule, ...] = (
        ValidationRule("null_transaction_id", "transaction_id"),
        ValidationRule("null_user_id", "user_id"),
        ValidationRule("unknown_user", "user_id", parent="app_users.user_id"),
        ValidationRule("null_amount", "amount"),
        ValidationRule(
            "invalid_status", "status", ("pending", "completed", "failed", "cancelled")
        ),
    )


DEFAULT_POLICY = QuarantinePolicy()


def outcome_table(warehouse: Warehouse, outcome: str) -> Table:
    schema = f"{schemas.PAYMENTS}, failed_tests array<string>"
    return batch_partitioned_table(warehouse, f"payments_{outcome}", schema)


def payment_outcomes(warehouse: Warehouse) -> DataFrame:
    """Return every row ingested so far, labeled with its ``outcome``."""
    return union_by_name(
        outcome_table(warehouse, outcome).read().withColumn("outcome", F.lit(outcome))
        for outcome in OUTCOMES
    )


def validate_payments(
    payments_df: DataFrame,
    read_parent_table: Callable[[str], DataFrame],
    warehouse: Warehouse,
    policy: QuarantinePolicy,
) -> DataStreamWriter:
    """Build a writer that validates and merges each micro-batch.

    ``read_parent_table`` loads a parent table by name. It is called for every batch, so foreign key
    checks use current data.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        checked_df = _apply_validation_rules(batch_df, policy.tests, read_parent_table)
        merge_payment_batch(
            checked_df.withColumn(BATCH_ID, F.lit(batch_id)),
            batch_id,
            warehouse,
            policy,
        )

    return payments_df.writeStream.foreachBatch(process_batch)


def merge_payment_batch(
    incoming_df: DataFrame,
    batch_id: int,
    warehouse: Warehouse,
    policy: QuarantinePolicy,
) -> None:
    """Merge a batch with its validation results into the outcome tables, deduplicating by key.

    Superseded rows are written first and only once, because a replayed batch may find them already
    removed from the other tables.
    """
    accepted_table, quarantined_table, superseded_table = (
        outcome_table(warehouse, name) for name in OUTCOMES
    )
    current_df = (
        accepted_table.read()
        .union(quarantined_table.read())
        .filter(F.col(BATCH_ID) < batch_id)
    )
    row_id = F.monotonically_increasing_id()
    with (
        _split_for_merge(incoming_df, current_df, warehouse, policy.key) as (
            direct_inserts_df,
            unresolved_df,
        ),
        warehouse.staged(
            "contenders", unresolved_df.withColumn("_number", row_id)
        ) as candidates_df,
        warehouse.staged("judged", _mark_current(candidates_df, policy)) as resolved_df,
    ):
        superseded_df = resolved_df.filter(~F.col("_is_current"))
        if str(batch_id) not in superseded_table.partitions():
            history_df = superseded_df.withColumns(
                {BATCH_ID: F.lit(batch_id), "failed_tests": F.array()}
            )
            superseded_table.replace_partitions(history_df, [batch_id], clustered=True)
        deletes_df = superseded_df.filter(F.col(BATCH_ID) < batch_id)
        affected_batches = dict(
            deletes_df.groupBy(_has_failed()).agg(F.collect_set(BATCH_ID)).collect()
        )

        def apply_changes(table: Table, has_failed: bool) -> None:
            matches_outcome = _has_failed() == has_failed
            batch_ids = affected_batches.get(has_failed, [])
            existing_df = table.read_partitions(batch_ids)
            unchanged_df = existing_df.join(
                deletes_df.filter(matches_outcome), policy.key, "left_anti"
            )
            inserts_df = resolved_df.filter(
                matches_outcome & F.col("_is_current") & (F.col(BATCH_ID) == batch_id)
            )
            dfs = (
                [unchanged_df, inserts_df]
                if has_failed
                else [unchanged_df, inserts_df, direct_inserts_df]
            )
            table.replace_partitions(union_by_name(dfs), [*batch_ids, batch_id])

        writes = [
            partial(apply_changes, accepted_table, False),
            partial(apply_changes, quarantined_table, True),
        ]
        run_concurrently(warehouse.spark, writes)


@contextmanager
def _split_for_merge(
    tested: DataFrame, current: DataFrame, warehouse: Warehouse, key: str
) -> Iterator[tuple[DataFrame, DataFrame]]:
    """Yield the rows to insert directly, and the remaining rows plus their matches in ``current``.

    A row can be inserted directly if it is valid and no other row shares its key. Detecting key
    conflicts only reads the key column, whereas resolving them compares entire rows.
    """
    batch_stats = Observation()
    conflict_stats = Observation()
    tested = tested.observe(batch_stats, F.count("*"), F.min(key), F.max(key))
    with warehouse.staged("payments", tested) as incoming_df:
        row_count, min_key, max_key = batch_stats.get.values()
        in_key_range = F.col(key).between(min_key, max_key)
        conflicts_df = _find_conflicting_keys(
            incoming_df.filter(in_key_range), current.filter(in_key_range), key
        )
        conflicts_df = conflicts_df.observe(
            conflict_stats, or_zero(F.sum("count")), F.collect_set(BATCH_ID)
        )
        with warehouse.staged("contested", conflicts_df) as staged_conflicts_df:
            conflict_row_count, batch_ids = conflict_stats.get.values()
            conflict_keys_df = staged_conflicts_df.select(
                key, F.lit(True).alias("_is_contested")
            )
            existing_df = current.filter(in_key_range & F.col(BATCH_ID).isin(batch_ids))
            if conflict_row_count > row_count / 2:
                # When most rows conflict, ranking them all is cheaper than splitting off the rest.
                flagged_df, is_direct_insert = incoming_df, F.lit(False)
            else:
                flagged_df = lookup_join(incoming_df, conflict_keys_df, key)
                is_direct_insert = F.isnull("_is_contested") & ~_has_failed()
            unresolved_df = union_by_name(
                [
                    flagged_df.filter(~is_direct_insert),
                    existing_df.join(conflict_keys_df, key, "left_semi"),
                ]
            )
            yield flagged_df.filter(is_direct_insert).select(
                incoming_df.columns
            ), unresolved_df.select(incoming_df.columns)


def _find_conflicting_keys(
    incoming_df: DataFrame, current: DataFrame, key: str
) -> DataFrame:
    """Return duplicate or already stored keys, with the incoming ``count`` and stored batch ID."""
    key_counts_df = incoming_df.groupBy(key).count()
    existing_keys_df = current.select(key, BATCH_ID)
    if is_within_broadcast_threshold(key_counts_df):
        # Spark cannot broadcast the left side of a left join, and would shuffle every stored key.
        existing_keys_df = existing_keys_df.join(key_counts_df, key, "left_semi")
    return key_counts_df.join(existing_keys_df, key, "left").filter(
        (F.col("count") > 1) | F.isnotnull(BATCH_ID)
    )


def _has_failed() -> Column:
    return F.size("failed_tests") > 0


def _mark_current(candidates_df: DataFrame, policy: QuarantinePolicy) -> DataFrame:
    """Flag the highest-precedence row per key, and all rows with a null key, as ``_is_current``.

    Ties are broken on all data columns so that replays are deterministic. For exact duplicates, the
    existing row is kept.
    """
    data_columns = candidates_df.drop("failed_tests", BATCH_ID, "_number").columns
    sort_key = F.struct(
        F.struct(*policy.precedence), F.struct(*data_columns), -F.col(BATCH_ID)
    )
    top_ranked_df = candidates_df.groupBy(policy.key).agg(
        F.max_by("_number", sort_key).alias("_number")
    )
    flags_df = top_ranked_df.select("_number", F.lit(True).alias("_is_best"))
    flagged_df = candidates_df.join(flags_df, "_number", "left")
    return flagged_df.withColumn(
        "_is_current", F.isnotnull("_is_best") | F.isnull(policy.key)
    )


def _apply_validation_rules(
    df: DataFrame,
    rules: Sequence[ValidationRule],
    read_parent_table: Callable[[str], DataFrame],
) -> DataFrame:
    joined_df, failure_conditions = df, {}
    for index, rule in enumerate(rules):
        value = F.col(rule.column)
        if rule.parent:
            parent_table, parent_column = rule.parent.rsplit(".", 1)
            parent_keys_df = (
                read_parent_table(parent_table)
                .select(parent_column, F.lit(True))
                .distinct()
            )
            match_column = f"_found_{index}"
            joined_df = lookup_join(
                joined_df,
                parent_keys_df.toDF(rule.column, match_column),
                rule.column,
                sized_by=df,
            )
            failure_conditions[rule.name] = value.isNotNull() & F.isnull(match_column)
        else:
            failure_conditions[rule.name] = (
                ~value.isin(*rule.allowed) if rule.allowed else value.isNull()
            )
    failed_rules = all_matches(failure_conditions).cast("array<string>")
    return joined_df.select(*df.columns, failed_rules.alias("failed_tests"))
