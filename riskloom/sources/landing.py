"""Landing table readers. Each table is a Parquet file or directory named ``<table>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from riskloom.sources.schemas import LANDING_SCHEMAS


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a landing table with its declared schema."""
    return spark.read.schema(LANDING_SCHEMAS[name]).parquet(_path(data_dir, name))


def read_as_stored(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a landing table with the schema inferred from its files, for data quality checks."""
    return spark.read.parquet(_path(data_dir, name))


def _path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"
