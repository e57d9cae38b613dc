"""Parse the job journal: activity log rows whose JSON properties describe warehouse job runs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.functions.json_values import with_parsed_object


def parse_journal_entries(
    activity: DataFrame, event_name: str, fields: Sequence[str]
) -> DataFrame:
    """Return the id, timestamps and JSON ``fields`` (where parseable) of ``event_name`` entries."""
    schema = ", ".join(f"{name}: string" for name in fields)
    events = activity.filter(F.col("event_name") == event_name)
    return with_parsed_object(events, "properties", schema, "entry").select(
        "id", "created_at", "updated_at", *[f"entry.{name}" for name in fields]
    )
