"""Jobs that run the corpus operators on the stored tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.llm.decontamination import ContaminationRule, find_contamination
from riskloom.llm.embedding_dedup import CosineRule, find_near_duplicate_vectors
from riskloom.llm.examples import split_conversations, build_packing_plan
from riskloom.llm.identifiers import PII_KINDS
from riskloom.llm.language import ProfileSettings, identify_languages, learn_languages
from riskloom.llm.line_dedup import LineRule, drop_repeated_lines
from riskloom.llm.near_dedup import SimilarityRule, cluster_near_duplicates
from riskloom.llm.packing import SequenceLimits, assemble_sequences, pack_pieces
from riskloom.llm.personal_data import Bootstrapping, find_personal_data
from riskloom.llm.pseudo_likelihood import (
    TrainingPlan,
    score_documents,
    train_masked_model,
)
from riskloom.llm.quality import CoTrainingPlan, score_quality
from riskloom.llm.sharding import ShardLayout, assign_shards, repartition_by_shard
from riskloom.llm.tables import read_corpus_table
from riskloom.llm.tokens import Vocabulary


def document_shards(
    spark: SparkSession, data_dir: str, layout: ShardLayout = ShardLayout()
) -> DataFrame:
    """Assign each document to a shard and repartition by shard for training workers to read."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return repartition_by_shard(assign_shards(docs, layout=layout))


def document_languages(
    spark: SparkSession, data_dir: str, settings: ProfileSettings = ProfileSettings()
) -> DataFrame:
    """Predict each document's language from its text.

    A quarter of the documents are marked ``held_out`` and excluded from training, so they can be
    used to measure accuracy.
    """
    held_out = (F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4).eqNullSafe(
        2
    )
    docs = read_corpus_table(spark, data_dir, "documents").withColumn(
        "held_out", held_out
    )
    model = learn_languages(docs.filter(~F.col("held_out")), settings)
    return identify_languages(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def benchmark_contamination(
    spark: SparkSession, data_dir: str, rule: ContaminationRule = ContaminationRule()
) -> DataFrame:
    """Report each document's benchmark overlap, with a digest of the matched item ids."""
    docs = read_corpus_table(spark, data_dir, "documents")
    contamination = find_contamination(
        docs, read_corpus_table(spark, data_dir, "benchmark"), rule
    )
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def repeated_lines(
    spark: SparkSession, data_dir: str, rule: LineRule = LineRule()
) -> DataFrame:
    """Count the boilerplate lines removed per document, with a digest of the remaining text."""
    cleaned = drop_repeated_lines(read_corpus_table(spark, data_dir, "documents"), rule)
    digest = F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256")
    return cleaned.select("doc_id", "n_lines", "n_dropped", digest)


def near_duplicate_documents(
    spark: SparkSession, data_dir: str, rule: SimilarityRule = SimilarityRule()
) -> DataFrame:
    """Return each document's near-duplicate cluster and whether deduplication keeps it."""
    clustered = cluster_near_duplicates(
        read_corpus_table(spark, data_dir, "documents"), rule
    )
    return clustered.select("doc_id", "class_id", "kept")


def document_quality(
    spark: SparkSession, data_dir: str, plan: CoTrainingPlan = CoTrainingPlan()
) -> DataFrame:
    """Train on the labelled documents and predict each document's probability of good quality."""
    docs, labels = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    return score_quality(docs, labels, plan)


def personal_data_spans(
    spark: SparkSession, data_dir: str, plan: Bootstrapping = Bootstrapping()
) -> DataFrame:
    """Return each document's PII spans, with counts and a digest of the rule-based matches."""
    detections = find_personal_data(
        read_corpus_table(spark, data_dir, "documents"), plan=plan
    )
    rule_spans = F.filter("spans", lambda span: span["by_rule"])

    def count_rule_spans(kind: str) -> Column:
        return F.size(F.filter(rule_spans, lambda span: span["kind"] == kind)).cast(
            "bigint"
        )

    def format_spans(spans: Column) -> Column:
        formatted = F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        )
        return F.array_join(formatted, ",")

    return detections.select(
        "doc_id",
        *[count_rule_spans(kind).alias(f"n_{kind}") for kind in PII_KINDS],
        F.sha2(format_spans(rule_spans), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def near_duplicate_embeddings(
    spark: SparkSession, data_dir: str, rule: CosineRule = CosineRule()
) -> DataFrame:
    """Return each vector's near-duplicate count, connected component, and whether it is kept."""
    linked = find_near_duplicate_vectors(
        read_corpus_table(spark, data_dir, "embeddings"), rule
    )
    return linked.select("vec_id", "n_links", "component_id", "kept")


def document_likelihoods(
    spark: SparkSession, data_dir: str, plan: TrainingPlan = TrainingPlan()
) -> DataFrame:
    """Train a masked language model on the corpus and use it to score every document."""
    docs = read_corpus_table(spark, data_dir, "documents")
    scored = score_documents(docs, train_masked_model(docs, plan))
    return scored.select("doc_id", "n_tokens", "log_likelihood", "perplexity")


def packed_documents(
    spark: SparkSession,
    data_dir: str,
    limits: SequenceLimits = SequenceLimits(),
    vocabulary: Vocabulary = Vocabulary(),
) -> DataFrame:
    """Return the position of each document piece in the packed training sequences."""
    return build_packing_plan(
        read_corpus_table(spark, data_dir, "documents"), limits, vocabulary
    )


def packed_conversations(
    spark: SparkSession,
    data_dir: str,
    limits: SequenceLimits = SequenceLimits(
        tokens=2_048, segments=16, loss_tokens=1_536
    ),
    vocabulary: Vocabulary = Vocabulary(),
) -> DataFrame:
    """Pack conversations into padded training sequences, with loss on assistant turns only."""
    turns = read_corpus_table(spark, data_dir, "conversations")
    pieces = split_conversations(turns, limits, vocabulary)
    return assemble_sequences(
        pack_pieces(pieces, ["conv_id", "part", "start"], limits), limits
    )
