from datetime import date, timedelta
from pathlib import Path

import pytest
from hypothesis import given
from hypothesis import strategies as st

from riskloom.clock import date_range
from riskloom.plans.sync import jobs
from riskloom.plans.sync.backfill import Backfill, DayRange, with_day
from riskloom.sources.landing import read_table
from riskloom.sources.warehouse import Table
from tests.support import list_data_files, collect_sorted_tuples

TODAY = date(2024, 7, 1)
BACKFILL_RANGE = DayRange(date(2024, 1, 10), date(2024, 1, 14), chunk_days=2)

STALE_DAYS_BY_ID = {1: 9, 2: 10, 3: 11, 4: 15}
FRESH_DAYS_BY_ID = {5: 9, 6: 10, 7: 12, 8: 14, 9: 14, 10: 15}
BACKFILLED_IDS = [(1,), (4,), (6,), (7,), (8,), (9,)]


def payments(days_by_id):
    return [
        {"transaction_id": transaction_id, "created_at": f"2024-01-{day:02}"}
        for transaction_id, day in days_by_id.items()
    ]


@pytest.fixture
def stale(spark, landing, warehouse):
    stale_df = read_table(
        spark, landing(payments=payments(STALE_DAYS_BY_ID)), "payments"
    )
    backfill = Backfill.of(warehouse, "payments", stale_df.schema)
    backfill.target.append(with_day(stale_df))
    return backfill


@pytest.fixture
def run(spark, landing, warehouse):
    table_args = (
        landing(payments=payments(FRESH_DAYS_BY_ID)),
        warehouse.root,
        "payments",
    )
    range_args = (BACKFILL_RANGE.start, BACKFILL_RANGE.end, BACKFILL_RANGE.chunk_days)
    return lambda **options: jobs.backfill_date_range(
        spark, *table_args, *range_args, **options
    )


def test_range_bounds_are_inclusive():
    assert DayRange(date(2024, 6, 2), TODAY).checked(TODAY).days == 30
    assert DayRange(TODAY, TODAY).checked(TODAY).days == 1


@pytest.mark.parametrize(
    ("span", "reason"),
    [
        (DayRange(date(2024, 1, 2), date(2024, 1, 1)), "before its end"),
        (DayRange(date(2024, 1, 1), date(2024, 1, 31)), "exceeds 30 days"),
        (DayRange(TODAY, date(2024, 7, 2)), "future"),
        (DayRange(TODAY, TODAY, chunk_days=0), "at least one day"),
    ],
)
def test_rejects_invalid_ranges(span, reason):
    with pytest.raises(ValueError, match=reason):
        span.checked(TODAY)


@given(days=st.integers(0, 60), chunk_days=st.integers(1, 70))
def test_chunks_cover_range_without_gaps_or_overlap(days, chunk_days):
    day_range = DayRange(TODAY, TODAY + timedelta(days), chunk_days)
    dates_per_chunk = [
        date_range(chunk.chunk_start, chunk.chunk_end) for chunk in day_range.chunks()
    ]
    assert sum(dates_per_chunk, []) == date_range(day_range.start, day_range.end)
    assert all(len(dates) == chunk_days for dates in dates_per_chunk[:-1])


def test_backfill_overwrites_only_partitions_in_range(stale, run):
    for _ in range(2):
        report = collect_sorted_tuples(
            run(), "chunk_index", "row_count", "total_rows", "total_days"
        )
        assert report == [(1, 1, 4, 5), (2, 1, 4, 5), (3, 2, 4, 5)]
        assert (
            collect_sorted_tuples(stale.target.read(), "transaction_id")
            == BACKFILLED_IDS
        )


def test_dry_run_reports_row_counts_without_writing(warehouse, run):
    report = collect_sorted_tuples(
        run(dry_run=True), "chunk_index", "row_count", "status"
    )
    assert report == [(1, 1, "simulated"), (2, 1, "simulated"), (3, 2, "simulated")]
    assert not Path(warehouse.root).exists()


def test_failed_backfill_is_logged_and_resumes_on_rerun(
    stale, run, warehouse, monkeypatch
):
    original_replace_partitions = Table.replace_partitions

    def raise_write_error(*_):
        raise OSError("x" * 2_000)

    def fail_after_first_write(*args):
        original_replace_partitions(*args)
        monkeypatch.setattr(Table, "replace_partitions", raise_write_error)

    def collect_history():
        history_df = jobs.warehouse_backfill_history(
            warehouse.spark, warehouse.root, "payments"
        )
        return collect_sorted_tuples(
            history_df, "status", "rows_affected", "error_message"
        )

    monkeypatch.setattr(Table, "replace_partitions", fail_after_first_write)
    with pytest.raises(OSError):
        run()
    assert collect_history() == [("failed", None, "x" * 1_000)]

    first_chunk_files = list_data_files(
        f"{stale.target.path}/day={BACKFILL_RANGE.start}"
    )
    monkeypatch.undo()
    run()
    assert collect_history() == [("completed", 4, None)]
    assert (
        collect_sorted_tuples(stale.target.read(), "transaction_id") == BACKFILLED_IDS
    )
    assert first_chunk_files <= list_data_files(stale.target.path)
