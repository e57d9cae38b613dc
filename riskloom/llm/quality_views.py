"""Extract two disjoint feature views of a document: text content and page metadata.

Every feature is in the range [0, 1] and is quantized to one byte.
"""

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from riskloom.llm.arrays import mix64, counts_to_group_ids
from riskloom.llm.batches import (
    flatten_bytes,
    map_chunks,
    matrix_to_binary,
    sanitize_text,
)
from riskloom.llm.words import Words, find_words

_HASH_BUCKETS = 256
_LAYOUT_FEATURE_COUNT = 10
_CATEGORY_BUCKETS = 118

VIEW_WIDTHS = {
    "content": 2 * _HASH_BUCKETS + 2,
    "metadata": _LAYOUT_FEATURE_COUNT + _CATEGORY_BUCKETS,
}


def extract_features(category_cols: Sequence[str]) -> Column:
    """Build a struct of ``content`` and ``metadata`` features from ``text`` and ``category_cols``.

    Content features are hashed word and byte-bigram frequencies, plus repetition ratios.
    Metadata features are hashed categories, such as source and language, plus size and line layout.
    """
    buckets = [
        F.pmod(F.xxhash64(F.lit(name), name), F.lit(_CATEGORY_BUCKETS))
        for name in category_cols
    ]

    def featurize_chunk(chunk: pa.RecordBatch) -> dict:
        multi_hot = np.zeros((len(chunk), _CATEGORY_BUCKETS))
        multi_hot[chunk["slots"].value_parent_indices(), chunk["slots"].flatten()] = 1
        layouts = np.array(list(map(_layout_features, chunk["text"].to_pylist())))
        views = {
            "content": _content_features(chunk["text"]),
            "metadata": np.hstack([layouts, multi_hot]),
        }
        return {
            name: matrix_to_binary(np.rint(255 * view.clip(0, 1)).astype(np.uint8))
            for name, view in views.items()
        }

    bucket_array = F.array(*buckets).cast("array<bigint>").alias("slots")
    return map_chunks(
        featurize_chunk,
        "content binary, metadata binary",
        sanitize_text(),
        bucket_array,
    )


def _content_features(texts: pa.Array) -> np.ndarray:
    words = find_words(texts)
    data, offsets = flatten_bytes(texts)
    byte_values = np.frombuffer(data, np.uint8)
    text_idx = counts_to_group_ids(np.diff(offsets))
    bigrams = byte_values[:-1].astype(np.uint16) << 8 | byte_values[1:]
    bigram_to_bucket = (
        mix64(np.arange(1 << 16, dtype=np.uint64)) % _HASH_BUCKETS
    ).astype(np.uint8)
    is_same_text = text_idx[:-1] == text_idx[1:]
    return np.column_stack(
        [
            _sqrt_frequencies(
                words.owners(),
                (words.hashes % _HASH_BUCKETS).astype(np.uint8),
                len(texts),
            ),
            _sqrt_frequencies(
                text_idx[1:][is_same_text],
                bigram_to_bucket.take(bigrams[is_same_text]),
                len(texts),
            ),
            _repetition_ratio(words, 1),
            _repetition_ratio(words, 3),
        ]
    )


def _sqrt_frequencies(
    text_idx: np.ndarray, buckets: np.ndarray, num_texts: int
) -> np.ndarray:
    counts = np.bincount(
        text_idx * _HASH_BUCKETS + buckets, minlength=num_texts * _HASH_BUCKETS
    ).reshape(num_texts, -1)
    return np.sqrt(counts / counts.sum(axis=1, keepdims=True).clip(1))


def _repetition_ratio(words: Words, ngram_size: int) -> np.ndarray:
    """Return the fraction of each text's word n-grams that occurred earlier in the same text."""
    text_idx, _, _, hashes = words.windows(ngram_size)
    sorted_keys = np.sort(text_idx.view(np.uint64) << 48 | mix64(hashes) >> 16)
    repeats = np.bincount(
        text_idx[1:][sorted_keys[1:] == sorted_keys[:-1]], minlength=len(words.counts)
    )
    return repeats / np.bincount(text_idx, minlength=len(repeats)).clip(1)


def _layout_features(text: str) -> list[float]:
    lines = text.split("\n")
    lengths = list(map(len, lines))
    sizes = [len(text), len(lines), len(text) / len(lines), max(lengths)]
    line_counts = [
        lengths.count(0),
        sum(length < 40 for length in lengths),
        sum(line.endswith(".") for line in lines),
        sum(line.startswith((" ", "\t", "-", "*", "|")) for line in lines),
        len(lines) - len(set(lines)),
    ]
    return [
        *(math.log1p(size) / 16 for size in sizes),
        *(count / len(lines) for count in line_counts),
        3 * text.count(" ") / (len(text) + 1),
    ]
