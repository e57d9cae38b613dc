from random import Random

import numpy as np
import pytest

from riskloom.llm import jobs, words
from riskloom.llm.decontamination import (
    ContaminationRule,
    remove_benchmark_spans,
    drop_contaminated,
    find_contamination,
)
from riskloom.sources.literals import create_local_dataframe
from riskloom.sql_files import load_sql
from tests.comparison import assert_matches_sql
from tests.llm.corpus import (
    documents,
    preserves_conflicting_columns,
    plain_words,
    generate_text,
    with_conflicting_columns,
)
from tests.support import get_physical_plan, collect_sorted_tuples


def items(spark, *rows):
    return create_local_dataframe(spark, rows, "item_id bigint, text string")


def reference_contamination(text, benchmark, ngram_size):
    tokens = plain_words(text)
    matched_positions = set()
    matched_item_ids = set()
    for item_id, item in benchmark:
        item = plain_words(item)
        for offset in range(max(len(item) - ngram_size + 1, 1) if item else 0):
            ngram = item[offset : offset + ngram_size]
            for start in range(len(tokens)):
                if tokens[start : start + len(ngram)] == ngram:
                    matched_positions.update(range(start, start + len(ngram)))
                    matched_item_ids.add(str(item_id))
    return len(tokens), len(matched_positions), sorted(matched_item_ids)


@pytest.mark.parametrize(
    "index_bytes", [1 << 20, 1_500], ids=["one part", "several parts"]
)
def test_contamination_matches_brute_force_search(spark, index_bytes):
    rng = Random(0)

    def generate_random_text(word_limit):
        tokens = rng.choices(["a", "B", "c,", "é", "É-9"], k=rng.randrange(word_limit))
        return " ".join(tokens)

    benchmark = [(item_id, generate_random_text(9)) for item_id in range(5, 25)]
    rows = [(doc_id, generate_random_text(30)) for doc_id in range(200)]
    rule = ContaminationRule(window_words=4, index_bytes=index_bytes)
    result = find_contamination(documents(spark, rows), items(spark, *benchmark), rule)
    expected = [
        (doc_id, *reference_contamination(text, benchmark, 4)) for doc_id, text in rows
    ]
    assert (
        collect_sorted_tuples(result, "doc_id", "n_words", "n_hit", "item_ids")
        == expected
    )


def test_job_matches_sql_without_shuffling_documents(spark, sample_dir):
    result = jobs.benchmark_contamination(spark, sample_dir)
    assert "Exchange" not in get_physical_plan(result)
    assert_matches_sql(
        result, load_sql("riskloom.llm", "benchmark_contamination"), sample_dir
    )


def test_hash_collisions_do_not_cause_false_matches(spark, monkeypatch):
    monkeypatch.setattr(words, "GOLDEN_STEP", np.uint64(0))
    docs = documents(spark, [(1, "one two three"), (2, "nine two three")])
    result = find_contamination(
        docs, items(spark, (1, "one two three"), (2, "six five three"))
    )
    assert collect_sorted_tuples(result, "n_hit", "item_ids") == [(0, []), (3, ["1"])]


def test_drops_documents_at_five_percent_contamination(spark):
    docs = documents(
        spark,
        [
            (num_words, f"quiz {generate_text(1, num_words - 1)}")
            for num_words in (20, 21)
        ],
    )
    assert collect_sorted_tuples(
        drop_contaminated(docs, items(spark, (1, "Quiz?"))), "doc_id"
    ) == [(21,)]


def test_span_removal_uses_code_points_and_respects_document_boundaries(spark):
    rows = [(1, "😀é Red, FöX! and red föx"), (2, "red föx red"), (3, "föx"), (4, None)]
    cleaned = remove_benchmark_spans(
        documents(spark, rows).coalesce(1), items(spark, (1, "red föx"))
    )
    assert collect_sorted_tuples(cleaned, "doc_id", "text") == [
        (1, "😀é ! and "),
        (2, " red"),
        *rows[2:],
    ]


def test_edge_case_rows(spark):
    passage = generate_text(1, 14)
    benchmark = items(
        spark, (1, passage), (1, passage), (2, None), (3, "?!"), (None, "secret")
    )
    long_text = f"{generate_text(2, 300_000)} {passage}"
    rows = [(None, None), (1, ""), (2, "Secret"), (2, "Secret"), (3, long_text)]
    result = find_contamination(
        with_conflicting_columns(documents(spark, rows), "n_hit"), benchmark
    ).collect()
    assert [
        (row.n_words, row.n_hit, row.item_ids, row.contaminated) for row in result
    ] == [
        *[(0, 0, [], False)] * 2,
        *[(1, 1, [], True)] * 2,
        (300_014, 14, ["1"], False),
    ]
    assert preserves_conflicting_columns(result)


def test_empty_tables(spark):
    assert not find_contamination(
        documents(spark, []), items(spark, (1, "a"))
    ).collect()
    assert collect_sorted_tuples(
        find_contamination(documents(spark, [(1, "a")]), items(spark)), "n_hit"
    ) == [(0,)]
