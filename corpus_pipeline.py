"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage reads the previous stage's output. All but the last return the ``documents`` schema.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.llm.batches import configure_arrow_batch_size
from riskloom.llm.decontamination import drop_contaminated
from riskloom.llm.examples import build_packing_plan
from riskloom.llm.language import keep_known_languages, learn_languages
from riskloom.llm.line_dedup import drop_repeated_lines
from riskloom.llm.near_dedup import drop_near_duplicates
from riskloom.llm.tables import read_corpus_table
from riskloom.sources.folders import materialize, scratch_folder

DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def filter_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose language does not match any language label in the corpus."""
    docs = _as_documents(spark, docs)
    return keep_known_languages(docs, learn_languages(docs))


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove boilerplate lines and recompute ``n_chars`` for the affected documents."""
    cleaned_df = drop_repeated_lines(_as_documents(spark, docs))
    n_chars = F.when(F.col("n_dropped") > 0, F.length("text")).otherwise(
        F.col("n_chars")
    )
    return cleaned_df.withColumn("n_chars", n_chars).select(DOCUMENT_COLUMNS)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each near-duplicate cluster."""
    return drop_near_duplicates(_as_documents(spark, docs))


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the words overlap with benchmark text."""
    benchmark = read_corpus_table(spark, sf_dir, "benchmark")
    return drop_contaminated(_as_documents(spark, docs), benchmark)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split documents into segments and assign each a position in a 1,024-token sequence."""
    return build_packing_plan(_as_documents(spark, docs))


STAGES = [
    ("language_id", filter_languages),
    ("line_dedup", remove_repeated_lines),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the pipeline on the documents in ``sf_dir``, materializing each stage's output."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    *cleaning_stages, (_, final_stage) = STAGES
    with scratch_folder(spark, "corpus") as scratch_dir:
        for _, stage in cleaning_stages:
            docs = materialize(stage(spark, docs, sf_dir), scratch_dir)
        return materialize(final_stage(spark, docs, sf_dir))


def _as_documents(spark: SparkSession, docs: DataFrame) -> DataFrame:
    configure_arrow_batch_size(spark)
    return docs.select(DOCUMENT_COLUMNS)
