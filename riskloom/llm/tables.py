"""Corpus table schemas and reader. Each table is a file or directory named ``<table>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from riskloom.llm.batches import configure_arrow_batch_size

CORPUS_SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a corpus table with its schema and set the session's Arrow batch size for long texts."""
    configure_arrow_batch_size(spark)
    return spark.read.schema(CORPUS_SCHEMAS[table_name]).parquet(
        f"{data_dir}/{table_name}.parquet"
    )
