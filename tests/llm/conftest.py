import pytest

from riskloom.llm.frames import BROADCAST_ROWS_SETTING
from riskloom.session import session_settings


@pytest.fixture
def huge_corpus(spark):
    """Simulate a large corpus: disable broadcast joins and split groups across Arrow batches."""
    settings = {
        BROADCAST_ROWS_SETTING: "0",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "7",
    }
    with session_settings(spark, settings):
        yield
