import zlib
from collections import defaultdict
from itertools import accumulate
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from riskloom.llm import jobs
from riskloom.llm.examples import (
    split_conversations,
    split_documents,
    build_packing_plan,
)
from riskloom.llm.packing import (
    SequenceLimits,
    assemble_sequences,
    fill_sequences,
    pack_pieces,
)
from riskloom.llm.tables import CORPUS_SCHEMAS, read_corpus_table
from riskloom.llm.tokens import Encoder, Vocabulary
from riskloom.sources.literals import create_local_dataframe
from tests.llm.corpus import (
    documents,
    preserves_conflicting_columns,
    generate_text,
    with_conflicting_columns,
)
from tests.support import collect_as_dict, collect_sorted_tuples

CHARACTERS = "aZ1éíà語😀'.,|\n\t\x1f\x85\xa0 　 "
FRAGMENTS = [*CHARACTERS, " ", "  ", "'ll", " the", "<|endoftext|>"]


@pytest.fixture(scope="module")
def ids_of():
    tokenizer = Tokenizer.from_str(Vocabulary().definition())
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]


@pytest.fixture(scope="module", params=["byte_bpe_50k.json", "word_bpe_49k.json"])
def encoders(request):
    definition = Vocabulary(request.param).definition()
    return Encoder(definition), Tokenizer.from_str(definition)


def decode_uint32(data):
    return np.frombuffer(data, "<u4").tolist()


def assert_sequences_within_limits(pieces, limits):
    """Assert that each sequence is contiguous and within limits, and return the sequence count."""
    sequences = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        sequences[piece.sequence_id].append(piece.asDict())
    for sequence in sequences.values():
        *offsets, end = accumulate((piece["length"] for piece in sequence), initial=0)
        assert [piece["offset"] for piece in sequence] == offsets
        assert end <= limits.tokens and len(sequence) <= limits.segments
        assert (
            sum(piece.get("loss_tokens", 0) for piece in sequence) <= limits.loss_tokens
        )
    return len(sequences)


@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS), max_size=12).map("".join), min_size=1)
)
@settings(max_examples=500, deadline=None)
def test_encoder_matches_reference_tokenizer(encoders, texts):
    encoder, tokenizer = encoders
    token_ids, offsets = encoder.encode(pa.array(texts))
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert [
        text_ids.tolist() for text_ids in np.split(token_ids, offsets[1:-1])
    ] == expected


def test_fill_sequences_picks_best_fit_for_remaining_capacity():
    high_loss_piece = [6, 1, 6]
    low_loss_piece = [4, 1, 0]
    longer_piece = [5, 1, 0]
    demands = np.array([longer_piece, [4, 1, 4], high_loss_piece, low_loss_piece])
    sequence_ids, offsets = fill_sequences(demands, np.array([10, 4, 6]))
    assert (sequence_ids.tolist(), offsets.tolist()) == ([1, 1, 0, 0], [4, 0, 0, 6])


def test_fill_sequences_rejects_piece_exceeding_limits():
    with pytest.raises(ValueError, match="exceeds"):
        fill_sequences(np.array([[5, 1, 5]]), np.array([10, 4, 4]))


def test_packing_covers_each_token_once_with_little_padding(spark, sample_dir, ids_of):
    texts = collect_as_dict(
        read_corpus_table(spark, sample_dir, "documents"), "doc_id", "text"
    )
    pieces = jobs.packed_documents(spark, sample_dir).collect()
    expected = []
    for doc_id, text in sorted(texts.items()):
        token_ids = np.array(ids_of(text), "<u4")
        for start in range(0, len(token_ids), 1_024):
            chunk = token_ids[start : start + 1_024]
            expected.append(
                (doc_id, start, len(chunk), zlib.crc32(chunk), len(token_ids))
            )
    assert sorted(piece[:5] for piece in pieces) == expected
    num_sequences = assert_sequences_within_limits(pieces, SequenceLimits())
    assert sum(piece.length for piece in pieces) > 0.99 * 1_024 * num_sequences


def test_conversations_round_trip_through_packing(spark, ids_of):
    # Synthetic chat turns.
    rng = Random(0)
    limits = SequenceLimits(tokens=64, segments=3, loss_tokens=24)
    roles = ("user", "assistant")
    turns = [
        (
            conv_id,
            turn,
            roles[turn % 2],
            generate_text(conv_id + turn, rng.randrange(15)),
        )
        for conv_id in range(40)
        for turn in range(rng.randint(1, 6))
    ]
    turns.append((None, None, None, None))
    turns_df = create_local_dataframe(
        spark, turns[::-1] + turns[:5], CORPUS_SCHEMAS["conversations"]
    )
    pieces = split_conversations(turns_df, limits, turns_per_example=4)
    packed = pack_pieces(pieces, ["conv_id", "part", "start"], limits, pool_pieces=50)
    sequences = {
        row.sequence_id: row for row in assemble_sequences(packed, limits, 7).collect()
    }
    assert assert_sequences_within_limits(packed.collect(), limits) == len(sequences)
    for row in sequences.values():
        assert decode_uint32(row.ids)[row.n_tokens :] == [7] * (64 - row.n_tokens)

    actual = defaultdict(list)
    expected = defaultdict(list)
    for piece in packed.orderBy("part", "start").collect():
        row = sequences[piece.sequence_id]
        tokens = list(zip(decode_uint32(row.ids), row.loss_mask, strict=True))
        actual[piece.conv_id] += tokens[piece.offset : piece.offset + piece.length]
        assert piece.loss_tokens == sum(piece.loss_mask)
    for conv_id, _, role, text in turns:
        expected[conv_id] += [
            (token_id, role == "assistant") for token_id in ids_of(text)
        ]
    assert actual == expected


def test_packing_is_independent_of_partitioning(spark):
    docs = documents(spark, [(i, generate_text(i, i % 50)) for i in range(200)])
    pieces = split_documents(docs).drop("ids", "loss_mask")
    baseline, repartitioned = (
        pack_pieces(pieces.repartition(n), ["doc_id"], pool_pieces=60) for n in (1, 5)
    )
    assert collect_sorted_tuples(baseline) == collect_sorted_tuples(repartitioned)


@pytest.mark.usefixtures("huge_corpus")
def test_heavily_duplicated_pieces_are_packed_in_batches(spark):
    duplicates = create_local_dataframe(
        spark, [(1, 2, 2)] * 100, "doc_id int, length bigint, loss_tokens bigint"
    )
    limits = SequenceLimits(tokens=100, segments=7)
    packed = pack_pieces(
        with_conflicting_columns(duplicates, "offset"),
        ["doc_id"],
        limits,
        pool_pieces=5,
    ).collect()
    assert (
        len(packed) == 100
        and assert_sequences_within_limits(packed, limits) == 15
        and preserves_conflicting_columns(packed)
    )


def test_handles_edge_case_rows(spark, ids_of):
    long_text = generate_text(1, 150_000)
    rows = [(None, None), (1, ""), (2, "twice"), (2, "twice"), (3, long_text)]
    pieces = build_packing_plan(
        with_conflicting_columns(documents(spark, rows), "start", "length")
    ).collect()
    token_counts = defaultdict(int)
    for piece in pieces:
        token_counts[piece.doc_id] += piece.length
    assert token_counts == {
        None: 1,
        1: 1,
        2: 2 * len(ids_of("twice")),
        3: len(ids_of(long_text)),
    }
    assert_sequences_within_limits(pieces, SequenceLimits())


def test_empty_input_returns_no_rows(spark):
    assert not build_packing_plan(documents(spark, [])).collect()
