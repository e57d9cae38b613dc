from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from riskloom import cli
from riskloom.clock import utc_now
from riskloom.config import load_settings
from riskloom.plans.accounts.erasure import ErasurePolicy
from riskloom.plans.quality.expectations import QualityPolicy
from riskloom.plans.signups.watchlists import Watchlists
from riskloom.streaming.activity import copied_activity
from tests.support import list_data_files, collect_sorted_tuples

PROJECT_ROOT = Path(__file__).parents[1]
EXAMPLES_DIR = PROJECT_ROOT / "examples"


@pytest.fixture
def run(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda _name: spark)
    return lambda command: cli.main(command.split())


def parse_command(command):
    return cli.build_parser().parse_args(command.split())


def test_readme_documents_every_job():
    readme = (PROJECT_ROOT / "README.md").read_text(encoding="utf-8")
    assert not [name for name in cli.discover_jobs() if f"`{name}`" not in readme]


def test_options_are_parsed_as_job_parameter_types():
    options = parse_command(
        "backfill_dry_run --data-dir d --tables a b --start-date 2024-02-01 --chunk-days 3"
        " --as-of 2024-03-01T01:00+02:00"
    )
    assert (options.tables, options.chunk_days) == (["a", "b"], 3)
    assert (options.start_date, options.as_of) == (
        date(2024, 2, 1),
        datetime(2024, 2, 29, 23),
    )


def test_as_of_defaults_to_now():
    assert utc_now() - parse_command("dim_users --data-dir d").as_of < timedelta(
        minutes=1
    )


def test_write_job_requires_warehouse_dir(capsys):
    with pytest.raises(SystemExit):
        parse_command("partner_sync --data-dir d")
    assert "required: --warehouse-dir" in capsys.readouterr().err


@pytest.mark.parametrize(
    ("content", "complaint"),
    [
        ("bot_agent = []", "no setting bot_agent"),
        ('bot_agents = "bot"', "Expected a list"),
    ],
)
def test_invalid_settings_file_reports_specific_error(
    tmp_path, capsys, content, complaint
):
    (tmp_path / "lists.toml").write_text(content)
    with pytest.raises(SystemExit):
        parse_command(f"signup_risk_flags --data-dir d --lists {tmp_path}/lists.toml")
    assert complaint in capsys.readouterr().err


def test_loads_example_settings():
    erasure_policy = load_settings(ErasurePolicy, EXAMPLES_DIR / "erasure.toml")
    assert erasure_policy.tables[-1].fields == ("customer_name", "customer_email")
    quality_policy = load_settings(QualityPolicy, EXAMPLES_DIR / "quality.toml")
    assert quality_policy.tables[0].ranges == {"amount": (0, 50_000)}
    watchlists = load_settings(Watchlists, EXAMPLES_DIR / "watchlists.toml")
    assert (
        watchlists.bot_agents
        == Watchlists().bot_agents
        != watchlists.disposable_domains
    )


def test_result_is_printed_or_written_to_output_path(
    spark, run, odd_dir, tmp_path, capsys
):
    command = f"orphan_keys --data-dir {odd_dir} --policy {EXAMPLES_DIR}/quality.toml"
    run(command)
    assert "payments.transaction_id" in capsys.readouterr().out
    run(f"{command} --output {tmp_path}/result")
    assert collect_sorted_tuples(
        spark.read.parquet(f"{tmp_path}/result"), "table_name"
    ) == [("chargebacks",)]


def test_awaits_streaming_query_termination(spark, run, landing, warehouse):
    data_dir = landing(activity_logs=[{"id": 1, "event_name": "login"}])
    run(
        f"stream_activity_sync --inbox {data_dir}/activity_* --warehouse-dir {warehouse.root}"
    )
    assert collect_sorted_tuples(copied_activity(warehouse), "id", "day") == [(1, None)]


def test_erasure_removes_forgotten_user_data_and_prints_no_pii(
    run, landing, warehouse, capsys
):
    # All PII values are synthetic.
    account_names = [(1, "Secret"), (1, "Secret too"), (2, "Private")]
    data_dir = landing(
        app_users=[{"user_id": 1, "name": "Secret", "account_status": "forgotten"}],
        signups=[{"user_id": 1, "email": "Secret@a.example", "ip_address": "Secret"}],
        payments=[{"user_id": 1, "ip_address": "Secret"}],
        contact_versions=[
            {
                "version_id": i,
                "contact_id": account_id,
                "account_id": account_id,
                "name": name,
            }
            for i, (account_id, name) in enumerate(account_names)
        ],
    )
    command = (
        f"erase_across_warehouse --data-dir {data_dir} --warehouse-dir {warehouse.root}"
    )
    run(command)
    files = list_data_files(warehouse.root)
    contents = str([pq.ParquetFile(file).read().to_pylist() for file in files])
    assert (
        "Secret" not in contents and "Private" in contents and "old_value" in contents
    )
    assert "Private" not in capsys.readouterr().out
    run(command)
    assert list_data_files(warehouse.root) == files
