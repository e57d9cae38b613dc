"""Pack pieces of examples into training sequences under three capacity constraints.

Each piece consumes tokens, one segment and loss tokens. Sequences are filled one at a time using
the dot-product heuristic for vector bin packing (Panigrahy, Talwar, Uyeda and Wieder, 2011): among
the pieces that fit, pick the one whose demand has the largest dot product with the remaining
capacity, both normalized by the limits. This favours pieces that use the most abundant resource.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import astuple, dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.llm.arrays import counts_to_offsets
from riskloom.llm.batches import iter_sorted_groups
from riskloom.sources.folders import materialize

# Number of low bits in a sequence id for its index within the pool. The high bits hold the pool.
_SEQUENCE_BITS = 32


@dataclass(frozen=True)
class SequenceLimits:
    """Per-sequence limits on tokens, pieces, and tokens that contribute to the training loss."""

    tokens: int = 1_024
    segments: int = 64
    loss_tokens: int = 1_024

    def __post_init__(self) -> None:
        if min(astuple(self)) < 1:
            raise ValueError("Every limit of a sequence must be 1 at least.")


def pack_pieces(
    pieces: DataFrame,
    keys: Sequence[str],
    limits: SequenceLimits = SequenceLimits(),
    pool_pieces: int = 8_192,
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset`` within it, contiguous from 0.

    Each piece's ``length`` and ``loss_tokens`` must be within the limits. Pieces are
    hash-partitioned by ``keys`` into pools of about ``pool_pieces`` that are packed independently,
    so sequences draw from the whole corpus and the result does not depend on input partitioning.
    The same hash breaks ties. Every piece, including duplicates, is placed exactly once. Empty
    input gives empty output. Existing columns with the output names are overwritten.
    """
    piece = F.struct("*").alias("piece")
    hashed = pieces.drop("sequence_id", "offset").select(
        F.xxhash64(*keys).alias("draw"), piece
    )
    materialized = materialize(hashed)
    num_pools = math.ceil(materialized.count() / pool_pieces) or 1

    def pack_pools(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        next_id = 0
        # A pool is split into multiple chunks only under heavy skew from duplicate keys.
        for chunk in iter_sorted_groups(batches, ["pool"], max_rows=4 * pool_pieces):
            records = chunk["piece"]
            demands = [
                records.field("length"),
                np.ones(len(records), int),
                records.field("loss_tokens"),
            ]
            sequence_ids, offsets = fill_sequences(
                np.column_stack(demands), np.array(astuple(limits))
            )
            sequence_ids += max(next_id, chunk["pool"][0].as_py() << _SEQUENCE_BITS)
            next_id = sequence_ids.max() + 1
            yield pa.record_batch(
                {"piece": records, "sequence_id": sequence_ids, "offset": offsets}
            )

    schema = f"{materialized.select('piece').schema.toDDL()}, sequence_id bigint, offset bigint"
    return (
        materialized.withColumn("pool", F.pmod("draw", F.lit(num_pools)))
        .repartition("pool")
        .sortWithinPartitions("pool", "draw", "piece.length", "piece.loss_tokens")
        .mapInArrow(pack_pools, schema)
        .select("piece.*", "sequence_id", "offset")
    )


def fill_sequences(
    demands: np.ndarray, capacity: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Bin-pack ``demands`` and return each row's sequence id and offset in the first resource."""
    if (demands > capacity).any():
        raise ValueError("A piece exceeds the limits of a sequence.")
    # Equal demands are interchangeable, so score each group once and take its next piece.
    unique_demands, group_ids, pending = np.unique(
        demands, axis=0, return_inverse=True, return_counts=True
    )
    sorted_indices = np.argsort(group_ids, kind="stable")
    group_ends = counts_to_offsets(pending)[1:]
    demands_by_resource = unique_demands.T.copy()
    weights = unique_demands / capacity**2

    sequence_ids, offsets = np.zeros((2, len(demands)), np.int64)
    sequence_id, free_capacity = 0, capacity
    for _ in demands:
        fits = (demands_by_resource <= free_capacity[:, None]).all(axis=0) & (
            pending > 0
        )
        if not fits.any():
            sequence_id = sequence_id + 1
            free_capacity = capacity
            fits = pending > 0
        best_group = np.where(fits, weights @ free_capacity, -1).argmax()
        piece_index = sorted_indices[group_ends[best_group] - pending[best_group]]
        sequence_ids[piece_index], offsets[piece_index] = (
            sequence_id,
            capacity[0] - free_capacity[0],
        )
        pending[best_group] -= 1
        free_capacity = free_capacity - unique_demands[best_group]
    return sequence_ids, offsets


def assemble_sequences(
    packed: DataFrame, limits: SequenceLimits = SequenceLimits(), pad_id: int = 0
) -> DataFrame:
    """Build one row per sequence with ``segment_lengths`` and padded ``ids`` and ``loss_mask``."""
    segment = F.struct("offset", "length", "ids", "loss_mask")
    sequences = packed.groupBy("sequence_id").agg(
        F.array_sort(F.collect_list(segment)).alias("segments"),
        F.sum("length").alias("n_tokens"),
        F.sum("loss_tokens").alias("loss_tokens"),
    )

    def concat_and_pad(field: str, pad_value: bytes) -> Column:
        padding = F.repeat(
            F.lit(pad_value.hex()), (limits.tokens - F.col("n_tokens")).cast("int")
        )
        parts = F.array_append(F.col("segments")[field], F.unhex(padding))
        return concat_binary(parts).alias(field)

    return sequences.select(
        "sequence_id",
        "n_tokens",
        "loss_tokens",
        F.col("segments")["length"].alias("segment_lengths"),
        concat_and_pad("ids", pad_id.to_bytes(4, "little")),
        concat_and_pad("loss_mask", b"\0"),
    )


def concat_binary(parts: Column) -> Column:
    """Concatenate an array of binary values."""
    return F.aggregate(parts, F.lit(b""), lambda acc, part: F.concat(acc, part))
