"""CSV and JSON Lines readers and writers, configured for lossless round trips.

CSV does not reliably preserve two non-text characters: U+0000, and U+FFFF as an entire value.
"""

import secrets

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from riskloom.operators.windows import with_running_totals

# Multiline CSV files are not splittable (one task reads each file), so cap their size.
ROWS_PER_CSV_FILE = 1_000_000

# Add this string column to a JSON schema to capture the raw text of malformed lines.
CORRUPT_RECORD_COLUMN = "unreadable_line"

_CSV_DIALECT = {"header": True, "escape": '"'}

# Nulls are written as empty fields and empty strings as quoted ones. The reader only distinguishes
# them when nullValue is non-empty, so it is set to a Unicode noncharacter.
CSV_READ_OPTIONS = {
    **_CSV_DIALECT,
    "multiLine": True,
    "nullValue": chr(0xFFFF),
    "enforceSchema": False,
    "mode": "FAILFAST",
}
JSON_READ_OPTIONS = {"columnNameOfCorruptRecord": CORRUPT_RECORD_COLUMN}


def read_csv(spark: SparkSession, path: str, schema: str | StructType) -> DataFrame:
    """Read CSV files with a header, failing if a header or value does not match ``schema``."""
    return spark.read.schema(schema).options(**CSV_READ_OPTIONS).csv(path)


def read_csv_with_line_numbers(
    spark: SparkSession, path: str, schema: str | StructType
) -> DataFrame:
    """Read ``write_csv`` output, prepending a ``line_number`` that is sequential across files."""
    df = read_csv(spark, path, schema)
    partition_id, file_index = (
        F.regexp_extract(
            "_metadata.file_name", r"part-(\d+)-.*c(\d+)\.csv", group
        ).cast("bigint")
        for group in (1, 2)
    )
    sort_columns = {
        "_file": F.shiftleft(partition_id, 32) + file_index,
        "_row": F.monotonically_increasing_id(),
    }
    lines_df = df.withColumns(sort_columns | {"line_number": F.lit(1)})
    numbered_df = with_running_totals(lines_df, [], "_file", "_row", ["line_number"])
    return numbered_df.select("line_number", *df.columns)


def write_csv(rows: DataFrame, path: str) -> None:
    """Overwrite the CSV export at ``path``. Sort order is preserved across the part files."""
    rows.write.mode("overwrite").options(
        **_CSV_DIALECT,
        lineSep="\n",
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
        timestampNTZFormat="yyyy-MM-dd HH:mm:ss.SSSSSS",
        maxRecordsPerFile=ROWS_PER_CSV_FILE,
    ).csv(path)


def read_json_lines(
    spark: SparkSession, path: str, schema: str | StructType
) -> DataFrame:
    return spark.read.schema(schema).options(**JSON_READ_OPTIONS).json(path)


def append_json_lines(rows: DataFrame, path: str) -> None:
    create_append_writer(rows).option(
        "timestampNTZFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"
    ).json(path)


def create_append_writer(rows: DataFrame) -> DataFrameWriter:
    """Return an append-mode writer that commits only its own files.

    Hadoop's output committer commits everything under the application attempt id, and Spark
    always uses attempt 0. A rerun would therefore also commit the finished task output of a
    killed application. A random attempt id prevents this.
    """
    attempt_id = 1 + secrets.randbelow(2**31 - 1)
    return rows.write.mode("append").option(
        "mapreduce.job.application.attempt.id", attempt_id
    )
