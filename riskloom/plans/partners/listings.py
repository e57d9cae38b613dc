"""Parse and deduplicate the paginated partner list."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.functions.json_values import (
    as_array,
    as_digits,
    as_object,
    as_text,
    with_parsed_object,
)
from riskloom.functions.times import parse_iso_instant

# Split each page into entries before parsing them, so a malformed entry does not invalidate the rest.
LIST_BODY_SCHEMA = "data: string"
ENTRY_FIELDS = (
    "id",
    "name",
    "surname",
    "email",
    "status",
    "created_at",
    "custom_fields",
)
CUSTOM_FIELDS = ("country", "website")


def get_first_listings(responses: DataFrame) -> DataFrame:
    """Deduplicate partners, keeping the first listing and counting occurrences in ``listings``.

    Partners move between pages during extraction, so they can reappear with different values.
    """
    pages_df = with_parsed_object(
        responses.filter(F.col("page").isNotNull()), "body", LIST_BODY_SCHEMA, "listed"
    )
    entries_df = pages_df.select(
        "page",
        "response_id",
        F.posexplode(as_array("listed.data")).alias("place", "written"),
    ).withColumn("entry", F.explode(F.array(as_object("written", *ENTRY_FIELDS))))
    partner_id = F.coalesce(as_text("entry.id"), as_digits("entry.id"))
    deduplicated_df = (
        entries_df.groupBy(partner_id.alias("partner_id"))
        .agg(
            F.min_by("entry", F.struct("page", "response_id", "place")).alias("entry"),
            F.min("page").alias("first_page"),
            F.count("*").alias("listings"),
        )
        .filter(F.col("partner_id").isNotNull())
    )
    return deduplicated_df.withColumn(
        "custom", as_object("entry.custom_fields", *CUSTOM_FIELDS)
    ).select(
        "partner_id",
        F.trim(
            F.concat_ws(
                " ", _text_or_empty("entry.name"), _text_or_empty("entry.surname")
            )
        ).alias("name"),
        _text_or_empty("entry.email").alias("email"),
        _text_or_empty("entry.status").alias("status"),
        *[_text_or_empty(f"custom.{name}").alias(name) for name in CUSTOM_FIELDS],
        parse_iso_instant(_text_or_empty("entry.created_at")).alias("joining_date"),
        "first_page",
        "listings",
    )


def _text_or_empty(field_path: str) -> Column:
    return F.coalesce(as_text(field_path), F.lit(""))
