import json
from datetime import date, datetime

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from riskloom.plans.sync import incremental, jobs
from riskloom.plans.sync.control import ControlLog, SyncProgress
from riskloom.sources.landing import read_table
from riskloom.sql_files import load_sql
from tests.comparison import assert_matches_sql
from tests.support import list_data_files, get_physical_plan, collect_sorted_tuples

NEW_YEAR = date(2024, 1, 1)
COMPLETE_ACTIVITY_SQL = load_sql(jobs.__package__, "complete_activity")


def events(*timestamps):
    return [
        {"id": i, "event_name": "login", "created_at": ts}
        for i, ts in enumerate(timestamps)
    ]


def checkpoints(*states):
    entries = [
        {
            "table_name": "t",
            "sync_date": f"2024-06-{day}",
            "last_max_id": day,
            "is_finished": done,
        }
        for day, done in states
    ]
    rows = events(*["2024-07-01"] * len(entries))
    return [
        row | {"event_name": "sync_checkpoint", "properties": json.dumps(entry)}
        for row, entry in zip(rows, entries)
    ]


def test_control_log_returns_latest_entry_per_day(warehouse):
    log = ControlLog.of(warehouse, "t")
    assert log.progress(NEW_YEAR, NEW_YEAR) == {}
    for entry in (
        SyncProgress(NEW_YEAR, 12_345, False),
        SyncProgress(NEW_YEAR, 999, True),
    ):
        log.record([entry])
        assert log.progress(NEW_YEAR, NEW_YEAR) == {NEW_YEAR: entry}


def test_sync_archives_complete_days_and_is_idempotent(spark, any_dir, warehouse):
    archive_df = jobs.activity_log_sync(
        spark, any_dir, warehouse.root, days_per_step=400
    )
    assert_matches_sql(archive_df, COMPLETE_ACTIVITY_SQL, any_dir)
    files_before = list_data_files(warehouse.root)
    jobs.activity_log_sync(spark, any_dir, warehouse.root)
    assert list_data_files(warehouse.root) == files_before


@pytest.mark.parametrize("written", ["true", "id % 3 = 0", "created_at > '2024-06-01'"])
def test_sync_is_exactly_once_if_interrupted_before_checkpoint(
    spark, odd_dir, warehouse, written
):
    archive = incremental.activity_archive(warehouse)
    watermarks = archive.open_days(incremental.FIRST_DAY, date(2024, 6, 20))
    archive.copy(
        read_table(spark, odd_dir, "activity_logs").filter(written), watermarks
    )
    resumed_df = jobs.activity_log_sync(spark, odd_dir, warehouse.root)
    assert_matches_sql(resumed_df, COMPLETE_ACTIVITY_SQL, odd_dir)


def test_empty_day_finishes_with_zero_watermark(spark, landing, warehouse):
    data_dir = landing(activity_logs=events("2024-01-02", "2024-01-02", "2024-01-03"))
    jobs.activity_log_sync(
        spark, data_dir, warehouse.root, datetime(2024, 1, 3, 9), NEW_YEAR
    )
    status_df = jobs.warehouse_sync_status(
        spark, warehouse.root, "activity_logs_archive"
    )
    assert collect_sorted_tuples(status_df, *SyncProgress._fields) == [
        (NEW_YEAR, 0, True),
        (date(2024, 1, 2), 1, True),
    ]


def test_timeline_loads_late_arriving_rows_once(spark, landing, warehouse):
    rows = events("2024-01-01", "2024-02-01", None, "2024-01-01", "2024-07-01")

    def run_load(row_count):
        data_dir = landing(activity_logs=rows[:row_count])
        return collect_sorted_tuples(
            jobs.activity_log_olap_load(spark, data_dir, warehouse.root).drop("day")
        )

    assert run_load(2) == [(202401, 1, 1, 0), (202402, 1, 1, 1)]
    assert run_load(5) == [(202401, 2, 1, 3), (202402, 1, 0, 1)]
    assert run_load(5) == [(202401, 2, 0, 3), (202402, 1, 0, 1)]


def test_timeline_is_partitioned_by_month_and_sorted_by_time(spark, odd_dir, warehouse):
    jobs.activity_log_olap_load(spark, odd_dir, warehouse.root)
    timeline = incremental.activity_timeline(warehouse).target
    assert_matches_sql(timeline.read().drop("yyyymm"), COMPLETE_ACTIVITY_SQL, odd_dir)
    for file in list_data_files(timeline.path):
        sort_keys = [
            (row["created_at"], row["id"]) for row in pq.read_table(file).to_pylist()
        ]
        assert sort_keys == sorted(sort_keys)
        assert {f"yyyymm={ts:%Y%m}" for ts, _ in sort_keys} == {file.parent.name}


def test_warehouse_tables_can_be_queried_with_sql(spark, warehouse):
    warehouse.publish_all({"small": spark.range(3), "large": spark.range(5)})
    query = "SELECT id FROM large ANTI JOIN small USING (id)"
    result_df = jobs.warehouse_query(spark, warehouse.root, ["small", "large"], query)
    assert collect_sorted_tuples(result_df) == [(3,), (4,)]


@pytest.mark.parametrize(
    ("states", "revisit_unfinished", "expected"),
    [
        ([(20, True), (23, False)], False, (21, "gap", 0)),
        ([(20, True), (21, False)], False, (21, "unfinished", 21)),
        ([(20, False), (21, True)], False, (22, "new_day", 0)),
        ([(20, False), (21, True)], True, (20, "unfinished", 20)),
        ([(30, False), (30, True)], False, (None, "done", None)),
    ],
)
def test_sync_next_date_returns_resume_point(
    spark, landing, states, revisit_unfinished, expected
):
    data_dir = landing(activity_logs=checkpoints(*states))
    resume_df = jobs.sync_next_date(
        spark, data_dir, revisit_unfinished=revisit_unfinished
    )
    assert collect_sorted_tuples(
        resume_df.select(F.day("next_date"), "reason", "resume_after_id")
    ) == [expected]


def test_incremental_load_pushes_down_watermark_filter(spark, landing, warehouse):
    rows = events("2024-01-01", "2024-01-02", "2024-01-03", "2024-01-01")
    initial_df, updated_df = (
        read_table(spark, landing(activity_logs=rows[:count]), "activity_logs")
        for count in (3, 4)
    )
    timeline = incremental.activity_timeline(warehouse)
    date_range = (NEW_YEAR, date(2024, 1, 9))
    timeline.run(initial_df, timeline.open_days(*date_range))
    assert timeline.due_days(initial_df, timeline.open_days(*date_range)) == {}

    watermarks = timeline.due_days(updated_df, timeline.open_days(*date_range))
    assert watermarks == {NEW_YEAR: 2}
    assert "GreaterThan(id,2)" in get_physical_plan(
        incremental.filter_above_watermarks(updated_df, watermarks)
    )
