import shutil
from contextlib import suppress
from itertools import count
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from riskloom.sources import folders
from riskloom.sources.literals import create_local_dataframe
from riskloom.sources.warehouse import Table
from tests.support import list_data_files, with_task_failure, collect_sorted_tuples

SCHEMA = "month int, id int, value string"
STORED_ROWS = [(1, 1, "a"), (1, 2, "b"), (2, 3, None)]
SWAP_STEPS = (
    (folders, "create_marker"),
    (folders, "rename"),
    (Table, "_overwrite_from"),
)


@pytest.fixture
def frame(spark):
    return lambda *rows: create_local_dataframe(spark, rows, SCHEMA)


@pytest.fixture(params=[None, "month"], ids=["whole", "by month"])
def table(warehouse, frame, request):
    table = warehouse.table("t", SCHEMA, partition_by=request.param)
    table.append(frame(*STORED_ROWS))
    return table


def test_unwritten_table_reads_as_empty(warehouse):
    df = warehouse.table("t", SCHEMA).read()
    assert (df.columns, df.count()) == (["month", "id", "value"], 0)


def test_replace_overwrites_all_rows(table, frame):
    table.replace(frame((2, 9, "z")))
    assert collect_sorted_tuples(table.read()) == [(2, 9, "z")]
    table.replace(frame())
    assert collect_sorted_tuples(table.read()) == []


def test_replace_can_read_from_target_table(table):
    table.replace(table.read().filter("id > 1"))
    assert collect_sorted_tuples(table.read()) == STORED_ROWS[1:]


@pytest.mark.parametrize("write", ["replace", "append"])
def test_failed_write_leaves_table_unchanged(table, write):
    with pytest.raises(Exception, match="stopped for the test"):
        getattr(table, write)(table.read().union(with_task_failure(table.read())))
    assert collect_sorted_tuples(table.read()) == STORED_ROWS


def test_orphan_files_from_killed_application_are_not_committed(table, frame):
    source_file = min(list_data_files(table.path))
    task_dir = Path(
        table.path, "_temporary/0/task_1_0001_m_000000", source_file.parent.name
    )
    task_dir.mkdir(parents=True)
    shutil.copy(source_file, task_dir / "part-orphan.parquet")
    table.append(frame((3, 4, "d")))
    assert collect_sorted_tuples(table.read()) == [*STORED_ROWS, (3, 4, "d")]


def test_upsert_is_idempotent(table, frame):
    for _ in range(2):
        table.upsert(frame((1, 2, "new"), (3, 4, "d")), ["month", "id"])
        assert collect_sorted_tuples(table.read()) == [
            (1, 1, "a"),
            (1, 2, "new"),
            (2, 3, None),
            (3, 4, "d"),
        ]


def test_upsert_deletes_superseded_keys_even_if_partition_becomes_empty(table, frame):
    table.upsert(frame(), ["id"], superseded=frame((2, 3, None)))
    assert collect_sorted_tuples(table.read()) == STORED_ROWS[:2]


def test_insert_absent_skips_existing_keys(table, frame):
    table.insert_absent(frame((1, 1, "ignored"), (1, 5, "e")), ["id"])
    assert collect_sorted_tuples(table.read(), "id", "value") == [
        (1, "a"),
        (2, "b"),
        (3, None),
        (5, "e"),
    ]


def test_update_requires_matching_key_and_condition(spark, table):
    keys_df = create_local_dataframe(spark, zip([1, 1, 2, 3, None]), "id int")
    assert (
        table.update(keys_df, {"value": F.lit("x")}, where=F.col("value") != "b") == 1
    )
    assert collect_sorted_tuples(table.read()) == [(1, 1, "x"), *STORED_ROWS[1:]]


def test_update_preserves_column_order(warehouse, frame):
    keys_df = warehouse.publish("t", frame(*STORED_ROWS)).select("id")
    warehouse.existing_table("t").update(keys_df, {"value": F.lit("x")})
    assert warehouse.existing_table("t").read().columns == ["month", "id", "value"]


def test_upsert_and_update_rewrite_only_affected_partitions(warehouse, frame):
    table = warehouse.table("t", SCHEMA, partition_by="month")
    table.append(frame(*STORED_ROWS))
    unaffected_files = list_data_files(f"{table.path}/month=1")
    table.upsert(frame((2, 3, "c")), ["id"])
    table.update(frame((2, 3, None)).select("id"), {"value": F.lit("x")})
    assert list_data_files(f"{table.path}/month=1") == unaffected_files


def test_write_rejects_mismatched_partitioning(table, warehouse, frame):
    with pytest.raises(ValueError, match="not by id"):
        warehouse.table("t", SCHEMA, partition_by="id").append(frame(*STORED_ROWS))
    existing_table = warehouse.existing_table("t")
    assert existing_table.partition_by == table.partition_by
    assert (
        collect_sorted_tuples(existing_table.read(), "month", "id", "value")
        == STORED_ROWS
    )


def test_staging_table_is_dropped_on_failure(warehouse, frame):
    with pytest.raises(InterruptedError), warehouse.staged(
        "t", frame(*STORED_ROWS)
    ) as staged_df:
        assert collect_sorted_tuples(staged_df) == STORED_ROWS
        raise InterruptedError
    assert not list(Path(warehouse.root).iterdir())


def test_swap_is_atomic_when_interrupted_at_any_step(table, frame):
    def try_replace(fail_at_step, rows):
        step_counter = count()

        def inject_failure(func):
            def wrapper(*args):
                if next(step_counter) == fail_at_step:
                    raise InterruptedError
                return func(*args)

            return wrapper

        with pytest.MonkeyPatch.context() as patch, suppress(InterruptedError):
            for target, name in SWAP_STEPS:
                patch.setattr(target, name, inject_failure(getattr(target, name)))
            table.replace(frame(*rows))
            return True

    for step in count():
        table.replace(frame(*STORED_ROWS))
        new_rows = [(2, step, "z"), (3 + step, 0, "z")]
        has_finished = try_replace(step, new_rows)
        assert collect_sorted_tuples(table.read()) == (
            new_rows if step else STORED_ROWS
        )
        if has_finished:
            break
    assert step >= 3


def test_swap_recovers_from_crash_after_deleting_old_files(table, warehouse, frame):
    def delete_partitions_and_fail(*_):
        for partition_dir in Path(table.path).glob("*=*"):
            shutil.rmtree(partition_dir)
        raise InterruptedError

    with pytest.MonkeyPatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Table, "_overwrite_from", delete_partitions_and_fail)
        table.upsert(frame((1, 2, "new"), (2, 3, "new")), ["id"])
    merged_rows = [(1, 1, "a"), (1, 2, "new"), (2, 3, "new")]
    assert (
        collect_sorted_tuples(
            warehouse.existing_table("t").read(), "month", "id", "value"
        )
        == merged_rows
    )
    table.upsert(frame((2, 4, "d")), ["id"])
    on_disk_df = warehouse.spark.read.parquet(table.path)
    assert collect_sorted_tuples(on_disk_df, "month", "id", "value") == [
        *merged_rows,
        (2, 4, "d"),
    ]


@pytest.mark.parametrize("write", ["replace", "append"])
def test_plain_parquet_directory_is_rejected_before_writing(warehouse, frame, write):
    frame(*STORED_ROWS).write.parquet(warehouse.path("t"))
    table = warehouse.table("t", SCHEMA)
    files_before = list_data_files(warehouse.root)
    with pytest.raises(ValueError, match="plain files"):
        getattr(table, write)(frame((3, 4, "d")))
    assert (
        list_data_files(warehouse.root) == files_before
        and collect_sorted_tuples(table.read()) == STORED_ROWS
    )


def test_compacts_only_partitions_with_many_files(spark, warehouse):
    table = warehouse.table("t", "id bigint, month int", partition_by="month")
    df = spark.range(21, numPartitions=21).withColumn(
        "month", (F.col("id") > 0).cast("int")
    )
    table.append(df, clustered=True)
    unaffected_files = list_data_files(f"{table.path}/month=0")
    table.compact([0, 1, 2])
    assert len(
        list_data_files(table.path) - unaffected_files
    ) == 1 and collect_sorted_tuples(table.read()) == collect_sorted_tuples(df)
