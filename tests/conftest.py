import os

import pytest
from pyspark.ml import Estimator
from pyspark.sql import functions as F

from riskloom.operators.skew import HOT_KEY_ROWS_SETTING
from riskloom.session import build_session, session_settings
from riskloom.sources.warehouse import Warehouse
from tests.odd_tables import generate_edge_case_tables
from tests.support import write_landing_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "8",
        # Results must not depend on the session time zone, so test in one with daylight saving.
        "spark.sql.session.timeZone": "America/Los_Angeles",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("riskloom tests", "local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


def _get_sample_dir(scale_factor):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.01 and sf0.1.",
            pytrace=False,
        )
    return f"{os.environ['TEST_DATA_DIR']}/{scale_factor}"


@pytest.fixture(scope="session")
def sample_dir():
    return _get_sample_dir("sf0.01")


@pytest.fixture(scope="session")
def large_sample_dir():
    return _get_sample_dir("sf0.1")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    return write_landing_tables(
        tmp_path_factory.mktemp("odd"), **generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_landing_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["sample", "odd", "empty"])
def any_dir(request):
    return request.getfixturevalue(f"{request.param}_dir")


@pytest.fixture
def landing(tmp_path_factory):
    """Provide a factory that writes rows as new landing tables and returns their directory."""
    return lambda **tables: write_landing_tables(
        tmp_path_factory.mktemp("landing"), **tables
    )


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse.open(spark, tmp_path / "warehouse")


@pytest.fixture
def small_hot_keys(spark):
    """Lower the hot key threshold so that small tables exercise the skew-handling code paths."""
    settings = {
        HOT_KEY_ROWS_SETTING: "20",
        "spark.sql.shuffle.partitions": "24",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with session_settings(spark, settings):
        yield


@pytest.fixture
def large_cluster(spark):
    """Simulate large tables by disabling automatic broadcast joins and AQE partition coalescing."""
    settings = {
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        HOT_KEY_ROWS_SETTING: "1000",
    }
    with session_settings(spark, settings):
        yield


@pytest.fixture
def fit_layouts(monkeypatch):
    """Record the training data's row count per partition for each ``Estimator.fit`` call."""
    partition_sizes, original_fit = [], Estimator.fit

    def recording_fit(estimator, df, params):
        partition_sizes.append(
            [size for _, size in df.groupBy(F.spark_partition_id()).count().collect()]
        )
        return original_fit(estimator, df, params)

    monkeypatch.setattr(Estimator, "fit", recording_fit)
    return partition_sizes
