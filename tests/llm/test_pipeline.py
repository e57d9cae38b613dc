import pytest

import corpus_pipeline
from riskloom.llm.tables import CORPUS_SCHEMAS
from riskloom.sources.folders import materialize
from riskloom.sources.literals import create_local_dataframe
from tests.llm.corpus import documents, generate_text, with_conflicting_columns
from tests.support import collect_as_dict, collect_sorted_tuples

QUESTION = generate_text(100, 20)
FOOTER = generate_text(101, 30)


@pytest.fixture
def stored(spark, tmp_path):
    def write_corpus(docs):
        docs.write.parquet(f"{tmp_path}/documents.parquet")
        benchmark = create_local_dataframe(
            spark, [(1, QUESTION)], CORPUS_SCHEMAS["benchmark"]
        )
        benchmark.write.parquet(f"{tmp_path}/benchmark.parquet")
        return str(tmp_path)

    return write_corpus


def test_each_stage_processes_previous_stage_output(spark, stored):
    rows = [
        *[(doc_id, f"{generate_text(doc_id)}\n{FOOTER}", "aa") for doc_id in range(5)],
        (10, None, None),
        (11, "", "aa"),
        (12, generate_text(12, lang="cc"), None),
        # A near-duplicate of the first document, but only after that document's footer is removed.
        (20, f"{generate_text(0)} more", "aa"),
        *[(21, generate_text(21, 150_000), "aa")] * 2,
        (30, f"{generate_text(30)} {QUESTION}", "aa"),
        (None, generate_text(40, lang="bb"), "bb"),
    ]
    docs = with_conflicting_columns(
        documents(spark, rows), "score", "n_dropped", "kept", "contaminated"
    )
    data_dir = stored(docs)
    remaining_ids = {row[0] for row in rows}
    dropped_by_stage = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = materialize(stage(spark, docs, data_dir))
        assert docs.dtypes == documents(spark, []).dtypes
        dropped_by_stage.append(
            remaining_ids - collect_as_dict(docs, "doc_id", "lang").keys()
        )
        remaining_ids -= dropped_by_stage[-1]
    assert dropped_by_stage == [
        {10, 11, 12},
        set(),
        {20},
        {30},
    ] and docs.count() == len(remaining_ids)
    assert collect_sorted_tuples(
        docs.filter("doc_id IN (3, 4)"), "doc_id", "text", "n_chars"
    ) == [
        (3, generate_text(3), len(generate_text(3))),
        (4, rows[4][1], len(rows[4][1])),
    ]
    packed = corpus_pipeline.pack_sequences(spark, docs, data_dir)
    assert collect_as_dict(packed, "doc_id", "start").keys() == remaining_ids


def test_empty_corpus_returns_no_pieces(spark, stored):
    pieces = corpus_pipeline.run(spark, stored(documents(spark, [])))
    assert not pieces.collect() and "sequence_id" in pieces.columns
