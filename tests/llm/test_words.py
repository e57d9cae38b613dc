import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from riskloom.llm.batches import (
    CHUNK_BYTES,
    CHUNK_ROWS,
    iter_sorted_groups,
    iter_text_chunks,
)
from riskloom.llm.words import find_words
from tests.llm.corpus import plain_words

TEXTS = st.lists(st.text("aAbZ09é É_-\n\0😀", max_size=40), min_size=1, max_size=6)


@given(TEXTS)
@settings(deadline=None)
def test_windows_match_reference_ngrams_and_hash_equal_only_when_identical(texts):
    expected = [
        (text_index, " ".join(tokens[start : start + 3]).encode())
        for text_index, tokens in enumerate(map(plain_words, texts))
        for start in range(max(len(tokens) - 2, 1) if tokens else 0)
    ]
    words = find_words(pa.array(["skipped", *texts])[1:])
    text_indices, starts, lengths, hashes = words.windows(3)
    phrases = words.phrases(starts, lengths).to_pylist()
    assert list(zip(text_indices, phrases)) == expected
    assert len(set(phrases)) == len(set(hashes)) == len(set(zip(phrases, hashes)))


def test_long_word_hashes_depend_on_every_byte_and_its_position():
    variants = ["a" * i + "b" + "a" * (40 - i) for i in range(41)] + [
        "a" * 41,
        "a" * 40,
    ]
    assert len(set(find_words(pa.array(variants)).hashes)) == len(variants)


def test_chunks_are_bounded_and_oversized_text_gets_own_chunk():
    texts = (
        [""] * (CHUNK_ROWS + 1)
        + ["x" * (CHUNK_BYTES + 1)]
        + ["y" * (CHUNK_BYTES // 2)] * 3
    )
    chunks = iter_text_chunks([pa.record_batch({"text": texts})])
    assert list(map(len, chunks)) == [CHUNK_ROWS, 1, 1, 2, 1]


def test_groups_are_merged_across_batches_up_to_max_rows():
    batches = [
        pa.record_batch({"k": np.int64(keys)}) for keys in ([1, 2], [], [2, 2], [2, 3])
    ]
    assert list(map(len, iter_sorted_groups(batches, ["k"]))) == [1, 4, 1]
    assert list(map(len, iter_sorted_groups(batches, ["k"], max_rows=3))) == [
        1,
        3,
        1,
        1,
    ]
