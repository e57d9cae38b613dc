"""Helpers for passing rows to NumPy on executors in size-limited Arrow batches."""

import math
from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.llm.arrays import counts_to_offsets

# Maximum text bytes and rows per chunk. A text over the byte limit gets its own chunk.
CHUNK_BYTES = 1 << 20
CHUNK_ROWS = 1 << 10

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def configure_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to a few chunks, unless the session already sets a batch size.

    Spark's 64 MB default is buffered several times in off-heap memory, with no benefit.
    """
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, 4 * CHUNK_BYTES)


def sanitize_text(column: str = "text") -> Column:
    """Prepare text for UDFs: replace null with an empty string and invalid UTF-8 with U+FFFD."""
    return F.coalesce(F.make_valid_utf8(column), F.lit("")).alias("text")


def iter_text_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches into chunks limited by row count and the byte size of the ``text`` column."""
    for batch in batches:
        offsets = counts_to_offsets(pc.binary_length(batch["text"]).to_numpy())
        start = 0
        while start < len(batch):
            max_rows = (
                np.searchsorted(offsets, offsets[start] + CHUNK_BYTES, "right")
                - 1
                - start
            )
            num_rows = min(max(int(max_rows), 1), CHUNK_ROWS)
            yield batch.slice(start, num_rows)
            start += num_rows
        if offsets[-1] > CHUNK_BYTES:
            # Workers are reused across tasks, and each pool would otherwise retain its peak memory.
            pa.default_memory_pool().release_unused()
            pa.system_memory_pool().release_unused()


def map_chunks(
    func: Callable[[pa.RecordBatch], dict], schema: str, *input_cols: Column | str
) -> Column:
    """Return a ``schema`` struct column; ``func`` computes its fields for each input chunk."""

    @F.arrow_udf(f"struct<{schema}>")
    def process_chunks(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for chunk in iter_text_chunks(map(pa.RecordBatch.from_struct_array, batches)):
            yield pa.record_batch(func(chunk)).to_struct_array()

    # Mark the UDF nondeterministic so the optimizer does not re-evaluate it for downstream filters.
    return process_chunks.asNondeterministic()(F.struct(*input_cols))


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    func: Callable[[pa.RecordBatch], pa.RecordBatch],
    schema: str,
) -> DataFrame:
    """Group rows by the integer columns ``keys`` and apply ``func`` to each group.

    The caller must limit group sizes. Unlike ``applyInArrow``, small groups share an Arrow batch.
    """

    def process_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return map(func, iter_sorted_groups(batches, keys))

    return (
        df.repartition(*keys)
        .sortWithinPartitions(*keys)
        .mapInArrow(process_groups, schema)
    )


def iter_sorted_groups(
    batches: Iterator[pa.RecordBatch], keys: Sequence[str], max_rows: float = math.inf
) -> Iterator[pa.RecordBatch]:
    """Group consecutive rows by integer ``keys``, flushing a group once it reaches ``max_rows``."""
    buffer, current_key = [], None
    for batch in filter(len, batches):
        key_values = np.column_stack([batch[key] for key in keys])
        boundaries = np.flatnonzero((key_values[1:] != key_values[:-1]).any(axis=1)) + 1
        for start, end in pairwise([0, *boundaries, len(batch)]):
            key = key_values[start].tolist()
            if buffer and (key != current_key or sum(map(len, buffer)) >= max_rows):
                yield pa.concat_batches(buffer)
                buffer = []
            buffer.append(batch.slice(start, end - start))
            current_key = key
    if buffer:
        yield pa.concat_batches(buffer)


def flatten_bytes(values: pa.Array) -> tuple[bytes, np.ndarray]:
    """Return the concatenated bytes of a string or binary array and the offsets of its values."""
    _, offsets_buffer, data = (
        binary_values := values.cast(pa.large_binary())
    ).buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(binary_values) + 1, 8 * binary_values.offset
    )
    return data[offsets[0] : offsets[-1]].to_pybytes(), offsets - offsets[0]


def split_bytes(data: bytes | np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Split ``data`` at ``offsets`` into a binary array without copying it."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def matrix_to_binary(matrix: np.ndarray) -> pa.Array:
    """Serialize each row of ``matrix`` as one binary value."""
    bytes_per_row = matrix.shape[1] * matrix.itemsize
    return split_bytes(matrix.tobytes(), np.arange(len(matrix) + 1) * bytes_per_row)


def binary_to_matrix(values: pa.Array, dtype: type, num_columns: int) -> np.ndarray:
    """Deserialize binary values into a matrix with ``num_columns`` columns."""
    return np.frombuffer(flatten_bytes(values)[0], dtype).reshape(-1, num_columns)


def group_into_lists(
    values: pa.Array | np.ndarray, group_ids: np.ndarray, num_groups: int
) -> pa.Array:
    """Collect ``values`` into ``num_groups`` lists. The input must be sorted by ``group_ids``."""
    offsets = np.searchsorted(group_ids, np.arange(num_groups + 1))
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)
