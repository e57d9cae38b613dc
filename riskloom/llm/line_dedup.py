"""Remove boilerplate lines repeated across many documents, such as menus, notices and signatures.

Each task inserts line digests into two Bloom filters, "seen once" and "seen twice". Only lines in
the merged "seen twice" filter are shuffled for an exact count by SHA-256 digest. The filter has
false positives but no false negatives, so its size affects cost but not the result.
"""

import hashlib
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.llm.batches import binary_to_matrix, iter_text_chunks, sanitize_text
from riskloom.llm.frames import attach, join_lookup, row_key, unique_column_name
from riskloom.llm.segments import SEGMENT_SCHEMA, as_segments, combine_segments
from riskloom.sources.folders import materialize, scratch_folder

# Each task gets enough lines to amortize its own pair of filters to this many bytes per line.
_FILTER_BYTES_PER_LINE = 12


@dataclass(frozen=True)
class LineRule:
    """Settings for line-level deduplication.

    A line's key is the line with ASCII whitespace trimmed and A-Z lowercased. A key of at least
    ``min_length`` code points that occurs in at least ``min_documents`` documents is kept only in
    the document with the smallest id, or the largest if ``keep_last``. Each Bloom filter uses
    ``bits_per_line`` bits per line, capped at ``max_filter_bytes`` to bound the broadcast size.
    """

    min_length: int = 40
    min_documents: int = 5
    keep_last: bool = True
    bits_per_line: int = 10
    max_filter_bytes: int = 64 << 20


def drop_repeated_lines(docs: DataFrame, rule: LineRule = LineRule()) -> DataFrame:
    """Remove repeated lines from ``text`` and add ``n_lines`` (before removal) and ``n_dropped``.

    All rows are returned. Texts of any length are split on line feeds; null or empty text counts
    as one empty line and is unchanged. The document that retains a key keeps every line with that
    key. Rows sharing a ``doc_id`` count as one document. Rows with a null ``doc_id`` are not
    counted and never retain a key, but still have lines removed. Existing columns with the output
    names are overwritten.
    """
    with scratch_folder(docs.sparkSession, "lines") as scratch_dir:
        lines = materialize(_compute_line_digests(docs, rule.min_length), scratch_dir)
        candidates = materialize(find_candidate_duplicates(lines, rule), scratch_dir)
        retained_doc_id = (F.max if rule.keep_last else F.min)("doc_id").alias("keeper")
        repeated = (
            candidates.groupBy("digest")
            .agg(retained_doc_id, F.count_distinct("doc_id").alias("documents"))
            .filter(F.col("documents") >= max(rule.min_documents, 2))
            .drop("documents")
        )
        lines_to_drop = materialize(
            attach(candidates, materialize(repeated, scratch_dir), "digest", "inner")
            .filter(~F.col("doc_id").eqNullSafe(F.col("keeper")))
            .groupBy("row_key")
            .agg(F.collect_set("line").alias("lines"))
        )
    return _remove_lines(docs, lines_to_drop)


def find_candidate_duplicates(
    lines: DataFrame, rule: LineRule = LineRule()
) -> DataFrame:
    """Return all rows with a duplicated 32-byte ``digest``, plus a few false positives."""
    num_lines = max(lines.count(), 1)
    num_bytes = min(
        math.ceil(num_lines * rule.bits_per_line / 8), rule.max_filter_bytes
    )
    num_hashes = max(round(8 * num_bytes / num_lines * math.log(2)), 1)

    def compute_bit_positions(digests: pa.Array) -> np.ndarray:
        base, stride = binary_to_matrix(digests, np.uint64, 4).T[:2, :, None]
        return (base + stride * np.arange(num_hashes, dtype=np.uint64)) % np.uint64(
            8 * num_bytes
        )

    def build_filters(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filters = np.zeros(2 * num_bytes, np.uint8)
        seen_once = filters[0::2]
        seen_twice = filters[1::2]
        for batch in batches:
            positions, counts = np.unique(
                compute_bit_positions(batch["digest"]), return_counts=True
            )
            byte_indices, masks = _byte_indices_and_masks(positions)
            is_repeat = (counts > 1) | (seen_once[byte_indices] & masks > 0)
            np.bitwise_or.at(seen_twice, byte_indices[is_repeat], masks[is_repeat])
            np.bitwise_or.at(seen_once, byte_indices, masks)
        yield as_segments(filters)

    num_tasks = math.ceil(num_lines * _FILTER_BYTES_PER_LINE / (2 * num_bytes))
    segments = (
        lines.select("digest")
        .coalesce(num_tasks)
        .mapInArrow(build_filters, SEGMENT_SCHEMA)
    )
    merged = combine_segments(segments, np.uint8, 2 * num_bytes, _merge_filters)
    seen_twice_bc = lines.sparkSession.sparkContext.broadcast(merged[1::2].copy())

    @F.arrow_udf("boolean")
    def is_candidate(digests: pa.Array) -> pa.Array:
        byte_indices, masks = _byte_indices_and_masks(compute_bit_positions(digests))
        return pa.array((seen_twice_bc.value[byte_indices] & masks).all(axis=1))

    return lines.filter(is_candidate("digest"))


def _byte_indices_and_masks(positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return (positions >> 3).astype(np.intp), (1 << (positions & 7)).astype(np.uint8)


def _merge_filters(one: np.ndarray, other: np.ndarray) -> np.ndarray:
    """Merge two byte-interleaved filter pairs. A bit seen once in both counts as seen twice."""
    merged = one | other
    merged[1::2] |= one[0::2] & other[0::2]
    return merged


def _compute_line_digests(docs: DataFrame, min_length: int) -> DataFrame:
    """Return one digest row per line whose key has at least ``min_length`` code points."""

    def hash_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches):
            records = [
                (row_index, line_number, hashlib.sha256(key).digest())
                for row_index, text in enumerate(
                    chunk["text"].cast(pa.binary()).to_pylist()
                )
                for line_number, line in enumerate(text.lower().split(b"\n"))
                if len((key := line.strip()).decode()) >= min_length
            ]
            if records:
                row_indices, line_numbers, digests = map(list, zip(*records))
                doc_keys = chunk.select(["doc_id", "row_key"]).take(row_indices)
                numbered = doc_keys.append_column(
                    "line", pa.array(line_numbers, pa.int32())
                )
                yield numbered.append_column("digest", pa.array(digests))

    texts = docs.select(
        F.col("doc_id").cast("bigint"), row_key().alias("row_key"), sanitize_text()
    )
    return texts.mapInArrow(
        hash_lines, "doc_id bigint, row_key string, line int, digest binary"
    )


def _remove_lines(docs: DataFrame, lines_to_drop: DataFrame) -> DataFrame:
    num_dropped = lines_to_drop.agg(F.sum(F.size("lines"))).first()[0] or 0
    joined, dropped_col = join_lookup(docs, row_key(), lines_to_drop, num_dropped)
    lines_col = unique_column_name(joined.columns)
    keep_indices = F.array_except(
        F.sequence(F.lit(0), F.size(lines_col) - 1), dropped_col
    )
    deduped_text = F.array_join(
        F.transform(keep_indices, lambda i: F.col(lines_col)[i]), "\n"
    )
    is_changed = F.col(dropped_col).isNotNull()
    output_columns = {
        "text": F.when(is_changed, deduped_text).otherwise(F.col("text")),
        "n_lines": F.size(lines_col).cast("bigint"),
        "n_dropped": F.when(is_changed, F.size(dropped_col))
        .otherwise(0)
        .cast("bigint"),
    }
    with_lines = joined.withColumn(
        lines_col, F.split(F.coalesce("text", F.lit("")), "\n")
    )
    return with_lines.withColumns(output_columns).drop(lines_col, dropped_col)
