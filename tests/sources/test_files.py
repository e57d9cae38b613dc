from itertools import product

import pytest
from pyspark.sql import functions as F

from riskloom.sources import files
from riskloom.sources.landing import read_table
from riskloom.sources.literals import create_local_dataframe
from tests.comparison import assert_same_rows
from tests.support import list_data_files, collect_sorted_tuples

FORMATS = [
    (files.write_csv, files.read_csv),
    (files.append_json_lines, files.read_json_lines),
]


@pytest.mark.parametrize(("write", "read"), FORMATS)
@pytest.mark.parametrize("table", ["chargebacks", "signups"])
def test_edge_case_rows_round_trip(spark, odd_dir, tmp_path, table, write, read):
    df = read_table(spark, odd_dir, table)
    path = str(tmp_path / "export")
    write(df, path)
    assert_same_rows(read(spark, path, df.schema).toArrow(), df.toArrow())


def test_csv_round_trip_preserves_special_characters(spark, tmp_path):
    chars = ["", "a", ",", '"', "\\", "\n", "\r", " ", "#", "😀"]
    values = [
        None,
        *sorted({"".join(combination) for combination in product(chars, repeat=3)}),
    ]
    df = create_local_dataframe(
        spark, zip(values, reversed(values)), "first string, last string"
    )
    files.write_csv(df, str(tmp_path / "csv"))
    assert collect_sorted_tuples(
        files.read_csv(spark, str(tmp_path / "csv"), df.schema)
    ) == collect_sorted_tuples(df)


def test_reads_csv_from_external_tools(spark, tmp_path):
    path = tmp_path / "other.csv"
    path.write_bytes(b"at,won\r\n2024-01-02 03:04:05,True\r\n2024-01-03,\r\n")
    df = files.read_csv(spark, str(path), "at timestamp_ntz, won boolean")
    assert collect_sorted_tuples(df.withColumn("at", F.col("at").cast("string"))) == [
        ("2024-01-02 03:04:05", True),
        ("2024-01-03 00:00:00", None),
    ]


@pytest.mark.parametrize(
    "content", ["b,a\n1,2\n", "a,b\n1,many\n"], ids=["header", "value"]
)
def test_csv_schema_mismatch_raises(spark, tmp_path, content):
    path = tmp_path / "bad.csv"
    path.write_text(content)
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        files.read_csv(spark, str(path), "a int, b int").collect()


def test_line_numbers_are_consecutive_across_part_files(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(files, "ROWS_PER_CSV_FILE", 7)
    path = str(tmp_path / "csv")
    files.write_csv(spark.range(1, 61, numPartitions=3), path)
    assert len(list_data_files(path)) == 9
    numbered_df = files.read_csv_with_line_numbers(spark, path, "id bigint")
    assert collect_sorted_tuples(numbered_df) == [(line, line) for line in range(1, 61)]
