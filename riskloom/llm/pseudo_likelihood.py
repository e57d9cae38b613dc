"""Score documents by pseudo-log-likelihood under a masked language model.

A document's pseudo-log-likelihood is the sum of each token's log-probability given only its
context window (Salazar, Liang, Nguyen and Kirchhoff, 2020). A token is a word plus its attached
punctuation, so punctuation-heavy text gets a low probability. Each frequent token has its own
symbol in the network's vocabulary. Rare tokens are hashed into shared symbols, whose probability
is split among them in proportion to their corpus counts.

Training masks a fraction of the tokens in every document. In each step, tasks train replicas of
the network on shards of these examples, and the replicas' weights are averaged.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.llm.arrays import counts_to_offsets, draw, expand_counts
from riskloom.llm.batches import (
    binary_to_matrix,
    split_bytes,
    map_chunks,
    iter_sorted_groups,
    iter_text_chunks,
    sanitize_text,
)
from riskloom.llm.frames import attach, join_lookup, with_struct_fields
from riskloom.llm.segments import SEGMENT_SCHEMA, as_segments, combine_segments
from riskloom.llm.window_network import WindowNetwork
from riskloom.llm.words import Words, find_words
from riskloom.session import get_shuffle_partitions
from riskloom.sources.folders import generate_unique_path, materialize, scratch_folder

_TOKENS_PER_COUNT = 1 << 22
_EXAMPLES_PER_ROW = 128

# Fixed-point scale for weight deltas, so their sums are exact regardless of order.
_WEIGHT_SCALE = 1 << 24
# Fixed-point scale for the log-counts that Spark sums, for the same reason.
_LOG_SCALE = 1 << 28


@dataclass(frozen=True)
class TrainingPlan:
    """Training settings. The model depends only on these and the data, not on partitioning.

    Counts for up to ``max_tokens`` tokens are broadcast and the rest are joined, so that limit does
    not affect scores. A ``mask_rate`` fraction of tokens become examples. Each example is used
    once, in one of the ``steps``, in a shard of at most about ``shard_examples`` examples.
    """

    network: WindowNetwork = WindowNetwork()
    max_tokens: int = 1 << 19
    mask_rate: float = 0.15
    steps: int = 5
    shard_examples: int = 500_000
    batch_size: int = 1_024
    learning_rate: float = 0.02
    seed: int = 0


@dataclass(frozen=True)
class Alphabet:
    """Vocabulary that maps ``common`` tokens to their rank and hashes the rest into ``shared``."""

    common: pd.Index
    shared: range

    def symbols(self, token_hashes: np.ndarray) -> np.ndarray:
        """Return the symbol for each token hash."""
        token_hashes = token_hashes.view(np.int64)
        ranks = self.common.get_indexer(token_hashes)
        rare_idx = np.flatnonzero(ranks < 0)
        ranks[rare_idx] = self.shared.start + token_hashes[rare_idx] % len(self.shared)
        return ranks.astype(np.uint16)


@dataclass(frozen=True)
class MaskedModel:
    """A trained network and the counts used to split each symbol's probability among its tokens.

    ``lexicon`` holds the counts of the most frequent tokens, indexed by hash. The materialized
    ``tail`` table holds the ``token`` and ``count`` of all other repeated tokens. Tokens in neither
    have a count of 1. ``symbol_counts`` adds 1 to each shared symbol to allow for unseen tokens.
    """

    network: WindowNetwork
    alphabet: Alphabet
    symbol_counts: np.ndarray
    lexicon: pd.Series
    tail: DataFrame
    weights: np.ndarray


def train_masked_model(
    docs: DataFrame, plan: TrainingPlan = TrainingPlan()
) -> MaskedModel:
    """Count tokens over the full ``text`` of all documents and train the network on masked examples.

    Null and empty texts are ignored. Rows with the same ``doc_id`` and text are all counted but are
    deduplicated for training. If there are no tokens, the untrained model is returned.
    """
    spark = docs.sparkSession
    texts = docs.select(
        F.xxhash64(F.lit(plan.seed), "doc_id", "text").alias("seed"), sanitize_text()
    )
    with scratch_folder(spark, "masked-model") as scratch_dir:
        token_counts = materialize(_count_tokens(texts), scratch_dir)
        alphabet, symbol_counts = _build_alphabet(token_counts, plan.network)
        lexicon, tail = _split_counts(token_counts, plan.max_tokens)
        weights = plan.network.initial_weights(symbol_counts, plan.seed)
        examples_per_step = symbol_counts.sum() * plan.mask_rate / plan.steps
        num_shards = math.ceil(examples_per_step / plan.shard_examples) or 1

        path = generate_unique_path(spark, "examples", scratch_dir)
        examples = _generate_masked_examples(
            texts, spark.sparkContext.broadcast(alphabet), plan
        )
        examples_with_step = examples.withColumn(
            "step", F.pmod("draw", F.lit(plan.steps))
        )
        examples_with_step.write.partitionBy("step").parquet(path)
        stored_examples = spark.read.schema(examples_with_step.schema).parquet(path)
        for step in range(plan.steps):
            learning_rate = plan.learning_rate * (1 - step / plan.steps)
            step_examples = stored_examples.where(F.col("step") == step)
            weights = _run_averaged_step(
                step_examples, weights, num_shards, learning_rate, plan
            )
    return MaskedModel(plan.network, alphabet, symbol_counts, lexicon, tail, weights)


def score_documents(docs: DataFrame, model: MaskedModel) -> DataFrame:
    """Add ``n_tokens``, total ``log_likelihood`` and per-token ``perplexity`` columns.

    Every token in the full ``text`` is scored using its own count, which requires a join only if
    the model's tail is non-empty. Null texts and texts without tokens get a log-likelihood of 0 and
    a null perplexity. Identical texts get the same score up to rounding. Existing columns with
    these names are overwritten, and empty input returns an empty DataFrame.
    """
    network = model.network
    sc = docs.sparkSession.sparkContext
    model_bc = sc.broadcast(
        (model.alphabet, np.log(model.symbol_counts.clip(1)), model.weights)
    )
    log_counts_bc = sc.broadcast(np.log(model.lexicon))

    def score_chunk(chunk: pa.RecordBatch) -> dict:
        alphabet, log_totals, weights = model_bc.value
        tokens = find_words(chunk["text"], punctuation=True)
        symbols = alphabet.symbols(tokens.hashes)
        examples = _build_examples(tokens, symbols, np.arange(len(symbols)), network)
        log_probs = network.log_probabilities(weights, examples) - log_totals[symbols]
        lexicon_idx = log_counts_bc.value.index.get_indexer(
            tokens.hashes.view(np.int64)
        )
        log_probs[lexicon_idx >= 0] += log_counts_bc.value.to_numpy()[
            lexicon_idx[lexicon_idx >= 0]
        ]
        log_likelihoods = np.bincount(tokens.owners(), log_probs, len(chunk)).astype(
            float
        )
        return {"n_tokens": tokens.counts, "log_likelihood": log_likelihoods}

    schema = "n_tokens bigint, log_likelihood double"
    scored = with_struct_fields(docs, map_chunks(score_chunk, schema, sanitize_text()))
    log_likelihood = F.col("log_likelihood")
    if not model.tail.isEmpty():
        tail_sums = _sum_tail_log_counts(docs, log_counts_bc, model.tail)
        scored, tail_col = join_lookup(scored, F.xxhash64("text"), tail_sums)
        scored = scored.withColumn(
            "log_likelihood", log_likelihood + F.zeroifnull(tail_col)
        ).drop(tail_col)
    return scored.withColumn(
        "perplexity", F.exp(-F.try_divide(log_likelihood, "n_tokens"))
    )


def _sum_tail_log_counts(
    docs: DataFrame, lexicon_bc: Broadcast, tail: DataFrame
) -> DataFrame:
    """Sum the log-counts of each text's ``tail`` tokens, keyed by text hash."""

    def count_unmatched_tokens(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches):
            tokens = find_words(chunk["text"], punctuation=True)
            hashes = tokens.hashes.view(np.int64)
            is_unmatched = lexicon_bc.value.index.get_indexer(hashes) < 0
            unmatched = pa.table(
                {"row": tokens.owners()[is_unmatched], "token": hashes[is_unmatched]}
            )
            counts = unmatched.group_by(["row", "token"], False).aggregate(
                [([], "count_all")]
            )
            keys = chunk["key"].take(counts["row"])
            columns = {
                "key": keys,
                "token": counts["token"],
                "uses": counts["count_all"],
            }
            yield from pa.table(columns).to_batches()

    texts = docs.select(F.xxhash64("text").alias("key"), sanitize_text())
    with scratch_folder(docs.sparkSession, "tail-tokens") as scratch_dir:
        term_freqs = texts.mapInArrow(
            count_unmatched_tokens, "key bigint, token bigint, uses bigint"
        )
        # Duplicate texts share a key, so deduplicate to avoid double counting.
        joined = attach(
            materialize(term_freqs, scratch_dir), tail, "token", "inner"
        ).distinct()
        scaled_log_count = F.col("uses") * F.rint(F.log("count") * _LOG_SCALE).cast(
            "bigint"
        )
        return materialize(
            joined.groupBy("key").agg(
                (F.sum(scaled_log_count) / _LOG_SCALE).alias("sum")
            )
        )


def _count_tokens(texts: DataFrame) -> DataFrame:
    def count_hashes(buffer: list[np.ndarray]) -> pa.RecordBatch:
        tokens, counts = np.unique(np.concatenate(buffer), return_counts=True)
        return pa.record_batch({"token": tokens.view(np.int64), "count": counts})

    def count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer = []
        for chunk in iter_text_chunks(batches):
            buffer.append(find_words(chunk["text"], punctuation=True).hashes)
            if sum(map(len, buffer)) >= _TOKENS_PER_COUNT:
                yield count_hashes(buffer)
                buffer = []
        if buffer:
            yield count_hashes(buffer)

    partial_counts = texts.select("text").mapInArrow(
        count_tokens, "token bigint, count bigint"
    )
    return partial_counts.groupBy("token").agg(F.sum("count").alias("count"))


def _build_alphabet(
    token_counts: DataFrame, network: WindowNetwork
) -> tuple[Alphabet, np.ndarray]:
    """Build the alphabet and count the occurrences of each symbol."""
    shared = range(3 * (network.symbols - 1) // 4, network.symbols)
    ranked = token_counts.where(F.col("count") > 1).orderBy(F.desc("count"), "token")
    common = ranked.limit(shared.start).toArrow()
    tokens = common["token"].to_numpy()
    counts = common["count"].to_numpy()

    symbol_counts = np.zeros(network.symbols, np.int64)
    symbol_counts[: len(counts)] = counts
    symbol_counts[shared.start :] = 1
    for bucket, total in (
        token_counts.groupBy(F.pmod("token", F.lit(len(shared)))).sum("count").collect()
    ):
        symbol_counts[shared[bucket]] += total
    np.subtract.at(symbol_counts, shared.start + tokens % len(shared), counts)
    return Alphabet(pd.Index(tokens), shared), symbol_counts


def _split_counts(
    token_counts: DataFrame, max_tokens: int
) -> tuple[pd.Series, DataFrame]:
    """Collect the counts of up to ``max_tokens`` repeated tokens and materialize the rest.

    Tokens are binned by log-count and collected from the highest bin down, so only a few hundred
    bins need sorting rather than the full table.
    """
    repeated = token_counts.where(F.col("count") > 1)
    level = F.floor(8 * F.log2("count")).alias("level")
    histogram = sorted(repeated.groupBy(level).count().collect(), reverse=True)
    running_totals = accumulate(num_tokens for _, num_tokens in histogram)
    cutoff = next(
        (
            row.level
            for row, total in zip(histogram, running_totals)
            if total > max_tokens
        ),
        0,
    )
    head = repeated.where(level > cutoff).toArrow().sort_by("token")
    lexicon = pd.Series(head["count"].to_numpy(), head["token"].to_numpy())
    return lexicon, materialize(repeated.where(level <= cutoff))


def _build_examples(
    tokens: Words, symbols: np.ndarray, masked_idx: np.ndarray, network: WindowNetwork
) -> np.ndarray:
    """Build one example per masked token. Context windows never cross text boundaries."""
    radius = network.reach
    positions = np.arange(len(symbols)) + radius * (tokens.owners() + 1)
    padded = np.full(
        len(symbols) + radius * (len(tokens.counts) + 1), network.symbols, np.uint16
    )
    padded[positions] = symbols
    centres = positions[masked_idx]
    offsets = [*range(-radius, 0), *range(1, radius + 1), 0]
    return np.column_stack([padded[centres + offset] for offset in offsets])


def _generate_masked_examples(
    texts: DataFrame, alphabet_bc: Broadcast, plan: TrainingPlan
) -> DataFrame:
    """Generate rows that each hold a small batch of examples from one text and a random ``draw``."""

    def mask_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches):
            tokens = find_words(chunk["text"], punctuation=True)
            seeds = chunk["seed"].to_numpy().view(np.uint64)
            text_idx, positions = expand_counts(tokens.counts)
            masked_idx = np.flatnonzero(
                draw(seeds[text_idx], positions) >> 32 < int(plan.mask_rate * 2**32)
            )
            symbols = alphabet_bc.value.symbols(tokens.hashes)
            examples = _build_examples(tokens, symbols, masked_idx, plan.network)

            example_counts = np.bincount(text_idx[masked_idx], minlength=len(chunk))
            row_text_idx, row_idx = expand_counts(
                -(-example_counts // _EXAMPLES_PER_ROW)
            )
            offsets = np.append(
                counts_to_offsets(example_counts)[row_text_idx]
                + row_idx * _EXAMPLES_PER_ROW,
                len(examples),
            )
            data = split_bytes(
                examples.tobytes(), offsets * examples.shape[1] * examples.itemsize
            )
            draws = draw(~seeds[row_text_idx], row_idx).view(np.int64)
            yield pa.record_batch({"draw": draws, "examples": data})

    return texts.mapInArrow(mask_tokens, "draw bigint, examples binary")


def _run_averaged_step(
    step_examples: DataFrame,
    weights: np.ndarray,
    num_shards: int,
    learning_rate: float,
    plan: TrainingPlan,
) -> np.ndarray:
    spark = step_examples.sparkSession
    network = plan.network
    weights_bc = spark.sparkContext.broadcast(weights)

    def train_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        deltas = np.zeros(len(weights_bc.value), np.int64)
        for shard in iter_sorted_groups(batches, ["shard"]):
            examples = binary_to_matrix(
                shard["examples"], np.uint16, 2 * network.reach + 1
            )
            shuffled = examples[
                np.random.default_rng(plan.seed).permutation(len(examples))
            ]
            new_weights = network.train(
                weights_bc.value, shuffled, learning_rate, plan.batch_size
            )
            deltas += np.rint((new_weights - weights_bc.value) * _WEIGHT_SCALE).astype(
                np.int64
            )
        yield as_segments(deltas)

    segments = (
        step_examples.distinct()
        .withColumn("shard", F.pmod(F.xxhash64("draw"), F.lit(num_shards)).cast("int"))
        .repartitionById(min(num_shards, get_shuffle_partitions(spark)), "shard")
        .sortWithinPartitions("shard", "draw")
        .mapInArrow(train_shards, SEGMENT_SCHEMA)
    )
    deltas = combine_segments(segments, np.int64, len(weights), np.add)
    return (weights + deltas / (num_shards * _WEIGHT_SCALE)).astype(np.float32)
