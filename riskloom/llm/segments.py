"""Reduce one fixed-size array per task into a single array.

The arrays are split into segments that are reduced in parallel, so no single node has to receive
every array in full.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from riskloom.llm.batches import split_bytes
from riskloom.session import get_shuffle_partitions

SEGMENT_SCHEMA = "segment int, data binary"
SEGMENT_BYTES = 1 << 18


def as_segments(array: np.ndarray) -> pa.RecordBatch:
    """Serialize a task's array as one row per segment."""
    offsets = np.append(np.arange(0, array.nbytes, SEGMENT_BYTES), array.nbytes)
    segment_ids = np.arange(len(offsets) - 1, dtype=np.int32)
    return pa.record_batch(
        {"segment": segment_ids, "data": split_bytes(array, offsets)}
    )


def combine_segments(
    segments: DataFrame,
    dtype: type,
    length: int,
    reduce_fn: Callable[[np.ndarray, np.ndarray], np.ndarray],
) -> np.ndarray:
    """Reduce arrays of ``length`` items in arbitrary order. Return zeros for empty input."""

    def reduce_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        acc = {}
        for batch in batches:
            for segment_id, data in zip(batch["segment"].to_pylist(), batch["data"]):
                values = np.frombuffer(data.as_py(), dtype)
                acc[segment_id] = (
                    reduce_fn(acc[segment_id], values) if segment_id in acc else values
                )
        for segment_id, values in acc.items():
            yield pa.record_batch(
                {"segment": np.int32([segment_id]), "data": [values.tobytes()]}
            )

    combined = np.zeros(length, dtype)
    segment_len = SEGMENT_BYTES // combined.itemsize
    num_partitions = min(
        -(-length // segment_len), get_shuffle_partitions(segments.sparkSession)
    )
    repartitioned = segments.repartitionById(num_partitions, "segment")
    for segment_id, data in repartitioned.mapInArrow(
        reduce_partition, SEGMENT_SCHEMA
    ).collect():
        combined[segment_id * segment_len : (segment_id + 1) * segment_len] = (
            np.frombuffer(data, dtype)
        )
    return combined
