"""JDBC tests using Spark's bundled Derby as an embedded, in-memory database."""

from datetime import date, datetime
from uuid import uuid4

import pytest
from pyspark.sql import functions as F

from riskloom.plans.sync import jobs
from riskloom.sources.jdbc import JdbcConfig
from tests.support import collect_sorted_tuples


@pytest.fixture
def database():
    return JdbcConfig(f"jdbc:derby:memory:{uuid4().hex};create=true", ids_per_task=10)


def events(spark, first_id, count, day):
    noon = F.lit(f"2024-06-{day} 12:00:00").cast("timestamp_ntz")
    return spark.range(first_id, first_id + count, numPartitions=1).withColumn(
        "created_at", noon
    )


def test_partition_bounds_cover_only_selected_days(spark, database):
    database.append(
        events(spark, 0, 500, 10).union(events(spark, 500, 40, 20)), "events"
    )
    recent_df = database.read_table(spark, "events", created_from=date(2024, 6, 20))
    sizes = [
        size for _, size in recent_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert (len(sizes), sum(sizes)) == (4, 40)


@pytest.mark.parametrize(("take_late_rows", "copied"), [(False, 7), (True, 9)])
def test_syncs_table_incrementally_by_day(
    spark, database, warehouse, take_late_rows, copied
):
    def run_sync(day):
        now = datetime(2024, 6, day)
        return jobs.database_table_sync(
            spark,
            database,
            "events",
            warehouse.root,
            now,
            date(2024, 6, 1),
            take_late_rows,
        )

    database.append(events(spark, 1, 3, 10).union(events(spark, 4, 4, 11)), "events")
    assert collect_sorted_tuples(run_sync(11)) == [(date(2024, 6, 10), 202406, 3, 3, 3)]
    database.append(events(spark, 8, 2, 10), "events")
    run_sync(12)
    assert run_sync(12).filter("added_rows > 0").isEmpty()
    assert collect_sorted_tuples(warehouse.table("events").read(), "id") == list(
        zip(range(1, copied + 1))
    )


def test_exports_warehouse_table_unchanged(spark, database, warehouse):
    published_df = warehouse.publish("events", events(spark, 1, 25, 10))
    jobs.database_table_export(spark, warehouse.root, "events", database, "events")
    assert collect_sorted_tuples(
        database.read_table(spark, "events")
    ) == collect_sorted_tuples(published_df)
