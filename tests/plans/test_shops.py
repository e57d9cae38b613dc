from datetime import date, datetime

from riskloom.plans.shops import jobs, usage
from riskloom.sql_files import load_sql
from tests.comparison import assert_matches_sql
from tests.support import list_data_files, collect_sorted_tuples


def test_days_without_orders_are_zero_filled_from_shop_creation(spark, landing):
    shop = {"id": 1, "account_id": 5, "platform": "web", "enabled": True}
    orders = [(5, "26"), (5, "28"), (5, "28"), (6, "29")]
    data_dir = landing(
        shops=[shop | {"created_at": "2024-06-27 23:00"}],
        payments=[
            {"shop_id": 1, "account_id": account_id, "created_at": f"2024-06-{day}"}
            for account_id, day in orders
        ],
    )
    assert collect_sorted_tuples(
        jobs.shop_usage_load(spark, data_dir), "day", "orders_count"
    ) == [
        (date(2024, 6, day), count)
        for day, count in [(27, 0), (28, 2), (29, 0), (30, 0)]
    ]


def test_incremental_load_matches_full_load(spark, odd_dir, warehouse):
    appended_counts, existing_files = [], set()
    for month, day in [(1, 1), (6, 24), (7, 1), (7, 1)]:
        appended_df = jobs.shop_usage_load(
            spark, odd_dir, warehouse.root, datetime(2024, month, day)
        )
        appended_counts.append(appended_df.count())
        assert existing_files <= list_data_files(warehouse.root)
        existing_files = list_data_files(warehouse.root)

    stored_df = usage.usage_table(warehouse).read().drop("yyyymm")
    assert (sum(appended_counts), appended_counts[-1]) == (stored_df.count(), 0)
    assert_matches_sql(
        stored_df, load_sql(jobs.__package__, "shop_usage_load"), odd_dir
    )
