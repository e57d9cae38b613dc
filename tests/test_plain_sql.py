"""Test that each job with a same-named ``.sql`` file matches that query's result in DuckDB."""

from importlib import resources

import pytest

from riskloom.cli import discover_jobs
from riskloom.sql_files import load_sql
from tests.comparison import assert_matches_sql
from tests.support import get_physical_plan

# Physical operators that compare all pairs of rows or evaluate row-at-a-time Python UDFs.
UNSCALABLE_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "BatchEvalPython",
)


def jobs_with_sql():
    for name, job in discover_jobs().items():
        package = job.__module__.removesuffix(".jobs")
        if resources.files(package).joinpath(f"{name}.sql").is_file():
            yield pytest.param(job, load_sql(package, name), id=name)


pytestmark = pytest.mark.parametrize(("job", "statement"), list(jobs_with_sql()))


def test_matches_sql_on_sample_tables_with_scalable_plan(
    spark, sample_dir, job, statement
):
    result_df = job(spark, sample_dir)
    plan = get_physical_plan(result_df)
    assert not [operator for operator in UNSCALABLE_OPERATORS if operator in plan]
    assert_matches_sql(result_df, statement, sample_dir)


@pytest.mark.usefixtures("small_hot_keys")
def test_matches_sql_on_edge_case_tables_with_hot_keys(spark, odd_dir, job, statement):
    assert_matches_sql(job(spark, odd_dir), statement, odd_dir)


def test_matches_sql_on_empty_tables(spark, empty_dir, job, statement):
    assert_matches_sql(job(spark, empty_dir), statement, empty_dir)
