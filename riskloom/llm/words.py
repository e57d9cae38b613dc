"""Vectorized word splitting and hashing for a batch of texts.

A word is a run of ASCII letters, digits and non-ASCII characters. Only A-Z is lower-cased.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from riskloom.llm.arrays import (
    GOLDEN_STEP,
    draw,
    expand_counts,
    mix64,
    counts_to_group_ids,
)
from riskloom.llm.batches import split_bytes, flatten_bytes, group_into_lists

_IS_WORD = bytes(byte >= 0x80 or chr(byte).isalnum() for byte in range(256))
_IS_PRINTABLE = bytes(byte > 0x20 for byte in range(256))
_LOW_BYTE_MASKS = np.array([(1 << 8 * size) - 1 for size in range(9)], np.uint64)


@dataclass(frozen=True)
class Words:
    """The words in a batch of texts, in order.

    ``data`` holds the concatenated lower-cased texts. ``text_starts`` gives each text's byte offset
    in it, and ``starts`` and ``ends`` give each word's byte range. Text i contains the words from
    ``bounds[i]`` up to, but excluding, ``bounds[i + 1]``.
    """

    data: bytes
    text_starts: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray
    hashes: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def owners(self) -> np.ndarray:
        """Return the index of the text that each word belongs to."""
        return counts_to_group_ids(self.counts)

    def run_hashes(self, max_length: int) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each n up to ``max_length`` with the hashes of all word n-grams.

        An n-gram that starts near the end of a text extends into the next text.
        """
        hashes = self.hashes
        for length in range(1, max_length + 1):
            if length > 1:
                hashes = hashes[:-1] * GOLDEN_STEP
                hashes += self.hashes[length - 1 :]
            yield length, hashes

    def windows(
        self, size: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Return the text index, first word index, length and hash of each ``size``-word window.

        A non-empty text with fewer than ``size`` words produces a single window.
        """
        counts = self.counts
        text_ids, offsets = expand_counts(
            np.where(counts > 0, np.maximum(counts - size + 1, 1), 0)
        )
        start_indices = self.bounds[text_ids] + offsets
        lengths = np.minimum(counts, size)[text_ids]
        hashes = np.empty(len(start_indices), np.uint64)
        for length, ngram_hashes in self.run_hashes(size):
            if length == size or length in counts:
                mask = lengths == length
                hashes[mask] = ngram_hashes[start_indices[mask]]
        return text_ids, start_indices, lengths, hashes

    def phrases(self, start_indices: np.ndarray, lengths: np.ndarray) -> pa.Array:
        """Return ``lengths`` words from each of ``start_indices`` as space-separated bytes."""
        if not len(start_indices):
            return pa.array([], pa.binary())
        words_and_gaps = split_bytes(
            self.data, np.column_stack([self.starts, self.ends]).ravel()
        )
        phrase_ids, offsets = expand_counts(lengths)
        words = words_and_gaps.take(2 * (start_indices[phrase_ids] + offsets))
        return pc.binary_join(
            group_into_lists(words, phrase_ids, len(start_indices)), pa.scalar(b" ")
        )


def find_words(texts: pa.Array, punctuation: bool = False) -> Words:
    """Split ``texts`` (no nulls allowed) into words, keeping ``punctuation`` in them if set."""
    joined, text_offsets = flatten_bytes(pc.binary_replace_slice(texts, 0, 0, " "))
    data = joined.lower() + b" " * 8
    is_word_byte = np.frombuffer(
        data.translate(_IS_PRINTABLE if punctuation else _IS_WORD), bool
    )
    transitions = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1]) + 1
    starts, ends = transitions.reshape(-1, 2).T.copy()
    bounds = np.searchsorted(starts, text_offsets)
    return Words(
        data,
        text_offsets[:-1] + 1,
        starts,
        ends,
        bounds,
        _hash_byte_ranges(data, starts, ends),
    )


def _hash_byte_ranges(data: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash each byte range of ``data`` in 8-byte blocks."""
    blocks = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))

    def hash_block(start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix64(blocks[start] & _LOW_BYTE_MASKS[np.minimum(end - start, 8)])

    hashes = hash_block(starts, ends)
    long_ranges = np.flatnonzero(ends - starts > 8)
    range_ids, block_indices = expand_counts(
        (ends[long_ranges] - starts[long_ranges] - 1) // 8
    )
    range_ids = long_ranges[range_ids]
    tail_hashes = hash_block(
        starts[range_ids] + 8 * (block_indices + 1), ends[range_ids]
    )
    np.add.at(hashes, range_ids, draw(tail_hashes, block_indices))
    return hashes
