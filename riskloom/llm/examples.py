"""Tokenize documents and conversations into training examples, split to fit in a sequence.

Each piece has its example's id, its ``start`` offset and ``length`` in tokens, the example's total
token count (``example_tokens``), and the number of tokens that contribute to the loss
(``loss_tokens``). ``ids`` holds token ids as little-endian unsigned 32-bit integers, and
``loss_mask`` has one byte per token, set to 1 for training targets.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskloom.llm.arrays import counts_to_offsets, expand_counts
from riskloom.llm.batches import split_bytes, iter_text_chunks, sanitize_text
from riskloom.llm.packing import SequenceLimits, concat_binary, pack_pieces
from riskloom.llm.tokens import Encoder, Vocabulary


def split_documents(
    docs: DataFrame,
    limits: SequenceLimits = SequenceLimits(),
    vocabulary: Vocabulary = Vocabulary(),
) -> DataFrame:
    """Tokenize each ``text``, append the EOS token, and split only if it exceeds the limits.

    Every token contributes to the loss and belongs to exactly one piece. Null or empty text yields
    only the EOS token. Each row is a separate example, even if its ``doc_id`` is null or
    duplicated. Other columns are dropped, and empty input produces empty output.
    """
    texts = docs.select(F.col("doc_id").cast("bigint"), sanitize_text())
    pieces = _tokenize_texts(texts, min(limits.tokens, limits.loss_tokens), vocabulary)
    return pieces.withColumnRenamed("text_tokens", "example_tokens").withColumns(
        {"loss_tokens": F.col("length"), "loss_mask": _build_loss_mask(F.lit(True))}
    )


def build_packing_plan(
    docs: DataFrame,
    limits: SequenceLimits = SequenceLimits(),
    vocabulary: Vocabulary = Vocabulary(),
) -> DataFrame:
    """Return the packed pieces of ``docs``, with a checksum in place of their token ids.

    No tokens are shuffled. A data loader can verify its own tokenization against ``ids_crc32``.
    """
    pieces = split_documents(docs, limits, vocabulary).select(
        "doc_id",
        "start",
        "length",
        F.crc32("ids").alias("ids_crc32"),
        F.col("example_tokens").alias("doc_tokens"),
        "loss_tokens",
    )
    return pack_pieces(pieces, ["doc_id", "start", "ids_crc32"], limits).drop(
        "loss_tokens"
    )


def split_conversations(
    turns: DataFrame,
    limits: SequenceLimits = SequenceLimits(),
    vocabulary: Vocabulary = Vocabulary(),
    loss_roles: Sequence[str] = ("assistant",),
    turns_per_example: int = 256,
) -> DataFrame:
    """Tokenize turns in order, appending EOS to each; only ``loss_roles`` contribute to the loss.

    Each example is a ``part`` of a conversation covering ``turns_per_example`` turn numbers, so
    very long conversations are still distributed across tasks. An example is split wherever its
    cumulative token or loss token count reaches a multiple of the corresponding limit. Null text
    is treated as empty, null turn numbers sort first, ties are broken by role and text, and
    duplicate rows are dropped.
    """
    part = F.floor(F.zeroifnull("turn") / turns_per_example).alias("part")
    example_window = Window.partitionBy("conv_id", "part")
    texts = turns.select("conv_id", part, "turn", "role", sanitize_text()).distinct()
    numbered_turns = texts.select(
        F.col("conv_id").cast("bigint"),
        "part",
        F.row_number()
        .over(example_window.orderBy("turn", "role", "text"))
        .alias("number"),
        F.col("role").isin(*loss_roles).eqNullSafe(True).alias("bears_loss"),
        "text",
    )
    preceding_window = example_window.orderBy("number", "start").rowsBetween(
        Window.unboundedPreceding, -1
    )
    loss_tokens = F.col("bears_loss").cast("int") * F.col("length")
    spans = _tokenize_texts(
        numbered_turns, min(limits.tokens, limits.loss_tokens), vocabulary
    ).withColumns(
        {
            "start": F.zeroifnull(F.sum("length").over(preceding_window)),
            "loss_start": F.zeroifnull(F.sum(loss_tokens).over(preceding_window)),
            "example_tokens": F.sum("length").over(example_window),
        }
    )
    span = F.struct(
        "start", "ids", _build_loss_mask(F.col("bears_loss")).alias("loss_mask")
    )
    pieces = (
        _split_at_limits(spans, limits)
        .groupBy("conv_id", "part", "example_tokens", "piece")
        .agg(
            F.min("start").alias("start"),
            F.sum("length").alias("length"),
            F.sum(loss_tokens).alias("loss_tokens"),
            F.array_sort(F.collect_list(span)).alias("stretches"),
        )
    )
    concatenated = {
        name: concat_binary(F.col("stretches")[name]) for name in ("ids", "loss_mask")
    }
    return pieces.withColumns(concatenated).drop("piece", "stretches")


def _split_at_limits(spans: DataFrame, limits: SequenceLimits) -> DataFrame:
    """Split spans at limit boundaries and add a ``piece`` index. Each span must fit both limits."""
    length = F.col("length")
    start = F.col("start")
    loss_start = F.col("loss_start")
    remaining_tokens = limits.tokens - start % limits.tokens
    remaining_loss_tokens = F.when(
        F.col("bears_loss"), limits.loss_tokens - loss_start % limits.loss_tokens
    )
    limit_offsets = [
        F.least(offset, length) for offset in (remaining_tokens, remaining_loss_tokens)
    ]
    split_offsets = F.array_sort(F.array_distinct(F.array(*limit_offsets, length)))
    slice_start = F.zeroifnull(F.get("cuts", F.col("place") - 1))
    slice_end = F.col("last")
    slice_columns = {
        "start": start + slice_start,
        "loss_start": loss_start + F.col("bears_loss").cast("int") * slice_start,
        "length": slice_end - slice_start,
        "ids": F.col("ids").substr(
            (4 * slice_start + 1).cast("int"),
            (4 * (slice_end - slice_start)).cast("int"),
        ),
    }
    piece_index = F.floor(start / limits.tokens) + F.floor(
        loss_start / limits.loss_tokens
    )
    return (
        spans.withColumn("cuts", split_offsets)
        .select("*", F.posexplode("cuts").alias("place", "last"))
        .withColumns(slice_columns)
        .withColumn("piece", piece_index)
    )


def _build_loss_mask(is_target: Column) -> Column:
    return F.repeat(F.char(is_target.cast("int")), F.col("length").cast("int")).cast(
        "binary"
    )


def _tokenize_texts(
    texts: DataFrame, max_tokens: int, vocabulary: Vocabulary
) -> DataFrame:
    """Tokenize ``text`` plus EOS into spans of at most ``max_tokens``, preserving other columns."""
    vocabulary_broadcast = texts.sparkSession.sparkContext.broadcast(
        vocabulary.definition()
    )

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = None
        for chunk in iter_text_chunks(batches):
            encoder = encoder or Encoder(vocabulary_broadcast.value)
            ids, offsets = encoder.encode(chunk["text"])
            ids = np.insert(ids, offsets[1:], vocabulary.end_id)
            token_counts = np.diff(offsets) + 1
            row_indices, span_indices = expand_counts(-(-token_counts // max_tokens))
            starts = span_indices * max_tokens
            lengths = np.minimum(token_counts[row_indices] - starts, max_tokens)
            passthrough = chunk.drop_columns("text").take(row_indices)
            span_columns = {
                "start": starts,
                "length": lengths,
                "text_tokens": token_counts[row_indices],
                "ids": split_bytes(ids, 4 * counts_to_offsets(lengths)),
            }
            yield pa.record_batch(
                dict(zip(passthrough.column_names, passthrough.columns)) | span_columns
            )

    passthrough_schema = texts.drop("text").schema.toNullable().toDDL()
    span_schema = "start bigint, length bigint, text_tokens bigint, ids binary"
    return texts.mapInArrow(tokenize_batches, f"{passthrough_schema}, {span_schema}")
