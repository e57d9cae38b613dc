from collections import defaultdict
from random import Random

import pytest
from pyspark.sql import functions as F

from riskloom.llm import jobs
from riskloom.llm.line_dedup import (
    LineRule,
    drop_repeated_lines,
    find_candidate_duplicates,
)
from riskloom.sql_files import load_sql
from tests.comparison import assert_matches_sql
from tests.llm.corpus import (
    documents,
    preserves_conflicting_columns,
    with_conflicting_columns,
)
from tests.support import collect_sorted_tuples

BOILERPLATE_LINE = "é" * 40


def reference_line_dedup(rows, rule):
    doc_ids_by_line = defaultdict(set)
    for doc_id, text in rows:
        for line in text.split("\n"):
            doc_ids_by_line[line.encode().lower().strip().decode()].add(doc_id)

    def should_keep(doc_id, line):
        key = line.encode().lower().strip().decode()
        is_boilerplate = (
            len(key) >= rule.min_length
            and len(doc_ids_by_line[key]) >= rule.min_documents
        )
        return not is_boilerplate or doc_id == (max if rule.keep_last else min)(
            doc_ids_by_line[key]
        )

    return [
        (
            doc_id,
            "\n".join(line for line in text.split("\n") if should_keep(doc_id, line)),
        )
        for doc_id, text in rows
    ]


@pytest.mark.usefixtures("huge_corpus")
@pytest.mark.parametrize(
    "rule",
    [LineRule(3, 2, keep_last=False), LineRule(3, 4, max_filter_bytes=2)],
    ids=["first stays", "saturated filter"],
)
def test_line_dedup_matches_reference(spark, rule):
    rng = Random(0)
    rows = [
        (doc_id, "".join(rng.choices("abBÉé \t\r\n\n", k=40))) for doc_id in range(300)
    ]
    cleaned = collect_sorted_tuples(
        drop_repeated_lines(documents(spark, rows), rule), "doc_id", "text"
    )
    assert cleaned == reference_line_dedup(rows, rule) != rows


def test_job_matches_sql(spark, sample_dir):
    query = load_sql("riskloom.llm", "repeated_lines")
    assert_matches_sql(jobs.repeated_lines(spark, sample_dir), query, sample_dir)


def test_finds_all_duplicates_across_partitions_with_few_false_positives(spark):
    numbers = spark.range(50_500, numPartitions=8).select(
        (F.col("id") % 50_000).alias("number")
    )
    lines = numbers.withColumn(
        "digest", F.unhex(F.sha2(F.col("number").cast("string"), 256))
    )
    candidate_counts = dict(
        collect_sorted_tuples(
            find_candidate_duplicates(lines).groupBy(F.col("number") < 500).count()
        )
    )
    assert candidate_counts[True] == 1_000 and candidate_counts[False] < 1_000


def test_default_rule_requires_forty_code_points_and_five_documents(spark):
    short_line = BOILERPLATE_LINE[1:]
    rare_line = "r" * 40
    rows = [
        (doc_id, f"{BOILERPLATE_LINE}\n{short_line}\n{rare_line}\n{rare_line}")
        for doc_id in range(4)
    ]
    rows.append((4, f"{BOILERPLATE_LINE}\n{short_line}\n {BOILERPLATE_LINE}\r"))
    cleaned = drop_repeated_lines(documents(spark, rows))
    assert collect_sorted_tuples(cleaned, "doc_id", "n_dropped") == [
        (0, 1),
        (1, 1),
        (2, 1),
        (3, 1),
        (4, 0),
    ]


def test_edge_case_rows(spark):
    other_line = "o" * 40
    rows = [
        (None, BOILERPLATE_LINE),
        (1, None),
        (2, ""),
        (3, f"{BOILERPLATE_LINE}\n" * 100_000 + "end"),
        (4, f"{other_line}\n{BOILERPLATE_LINE}"),
        (4, f"{BOILERPLATE_LINE}\n{other_line}"),
        *[(5, BOILERPLATE_LINE)] * 2,
    ]
    docs = with_conflicting_columns(documents(spark, rows), "n_lines")
    cleaned = drop_repeated_lines(docs, LineRule(min_documents=2))
    assert collect_sorted_tuples(cleaned, "doc_id", "text", "n_lines", "n_dropped") == [
        (None, "", 1, 1),
        (1, None, 1, 0),
        (2, "", 1, 0),
        (3, "end", 100_001, 100_000),
        *[(4, other_line, 2, 1)] * 2,
        *[(5, BOILERPLATE_LINE, 1, 0)] * 2,
    ]
    assert preserves_conflicting_columns(cleaned.collect())


def test_empty_input_returns_no_rows(spark):
    assert not drop_repeated_lines(documents(spark, [])).collect()
