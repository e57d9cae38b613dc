from datetime import date, datetime

from riskloom.plans.mailings import jobs
from tests.support import list_data_files, collect_sorted_tuples


def campaigns(*mailings):
    return [
        {
            "id": i,
            "account_id": account_id,
            "type": "campaign",
            "status": status,
            "created_at": day,
        }
        for i, (account_id, status, day) in enumerate(mailings)
    ]


def test_sending_stats_are_overwritten_unless_nothing_was_sent(
    spark, landing, warehouse
):
    def rebuild_stats(*mailings):
        data_dir = landing(mailings=campaigns(*mailings))
        stats_df = jobs.sending_stats_30d(spark, data_dir, warehouse.root)
        return collect_sorted_tuples(stats_df, "account_id", "emails_30d")

    assert rebuild_stats((1, "sent", "2024-06-30")) == [(1, 1)]
    assert rebuild_stats((2, "sent", "2024-06-30")) == [(2, 1)]
    assert rebuild_stats((3, "draft", "2024-06-30")) == [(2, 1)]


def test_merge_upserts_only_previous_month(spark, landing, warehouse):
    june = datetime(2024, 6, 1)
    july = datetime(2024, 7, 1)
    rerun_at = datetime(2024, 7, 9)

    def run_merge(as_of, *mailings):
        data_dir = landing(mailings=campaigns(*mailings))
        return collect_sorted_tuples(
            jobs.campaigns_monthly_merge(spark, data_dir, warehouse.root, as_of)
        )

    run_merge(june, (1, "sent", "2024-05-31"))
    run_merge(july, (1, "draft", "2024-06-01"), (3, "failed", "2024-06-01"))
    late_arrivals = [
        (1, "sent", "2024-05-01"),
        (1, "sent", "2024-06-01"),
        (2, "scheduled", "2024-06-30"),
    ]
    for _ in range(2):
        assert run_merge(rerun_at, *late_arrivals, (2, "sent", "2024-07-01")) == [
            (date(2024, 5, 1), 1, 1, 1, 0, 0, june),
            (date(2024, 6, 1), 1, 1, 1, 0, 0, rerun_at),
            (date(2024, 6, 1), 2, 1, 0, 0, 1, rerun_at),
            (date(2024, 6, 1), 3, 1, 0, 0, 0, july),
        ]
    assert list_data_files(warehouse.root) == list_data_files(
        warehouse.path("campaigns_monthly")
    )
