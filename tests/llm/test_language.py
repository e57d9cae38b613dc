import re
from collections import Counter

import numpy as np
import pytest

from riskloom.llm import jobs
from riskloom.llm.arrays import draw, mix64
from riskloom.llm.language import (
    identify_languages,
    keep_known_languages,
    learn_languages,
)
from riskloom.llm.tables import read_corpus_table
from tests.llm.corpus import (
    documents,
    preserves_conflicting_columns,
    generate_text,
    with_conflicting_columns,
)
from tests.support import collect_sorted_tuples

TRAINING_ROWS = [
    (seed, generate_text(seed, lang=lang), lang)
    for lang in ("aa", "bb")
    for seed in range(10)
]


@pytest.fixture(scope="module")
def model(spark):
    invalid_rows = [
        (None, None, "zz"),
        (1, "123", "yy"),
        (2, generate_text(0, lang="cc"), None),
    ]
    return learn_languages(documents(spark, TRAINING_ROWS + invalid_rows))


def reference_language_profile(text):
    def encode_letter(letter):
        seed = mix64(np.uint64([0 if letter == " " else ord(letter)]))
        return 1 - 2 * np.unpackbits(draw(seed, np.arange(32)).view(np.uint8)).astype(
            int
        )

    letters = re.sub(r"[\W\d_]+", " ", f" {text.lower()} ")
    trigram_counts = Counter(zip(letters, letters[1:], letters[2:]))
    return sum(
        count**0.5
        * np.roll(encode_letter(a), 128)
        * np.roll(encode_letter(b), 64)
        * encode_letter(c)
        for (a, b, c), count in trigram_counts.items()
    )


def test_score_matches_cosine_similarity_of_reference_profile(spark, model):
    text = "Kalo, KALO! 12 mitu-ren säschün"
    similarities = (
        model.prototypes
        @ reference_language_profile(text)
        / np.linalg.norm(reference_language_profile(text))
    )
    prediction = identify_languages(documents(spark, [(1, text)]), model).first()
    assert (prediction.lang_pred, prediction.score) == (
        "aa",
        pytest.approx(similarities.max(), abs=0.005),
    )


def test_accuracy_on_held_out_documents(spark, sample_dir):
    docs = read_corpus_table(spark, sample_dir, "documents")
    predictions = (
        jobs.document_languages(spark, sample_dir).join(docs, "doc_id").toPandas()
    )
    held_out = predictions[predictions.held_out]
    assert (
        len(predictions) == docs.count()
        and 0.2 < len(held_out) / len(predictions) < 0.3
    )
    assert (held_out.lang == held_out.lang_pred).mean() > 0.98


def test_model_is_independent_of_partitioning(spark, model):
    retrained_model = learn_languages(documents(spark, TRAINING_ROWS).repartition(7))
    assert retrained_model.languages == model.languages == ("aa", "bb")
    assert np.array_equal(retrained_model.prototypes, model.prototypes)


def test_edge_case_rows(spark, model):
    mostly_bb = f"{generate_text(1, 2_000)} {generate_text(2, 200_000, 'bb')}"
    rows = [
        (None, None),
        (1, ""),
        (2, "12 ½ !?"),
        (3, "kalo"),
        (3, "kalo"),
        (4, mostly_bb),
    ]
    predictions = identify_languages(
        with_conflicting_columns(documents(spark, rows), "score"), model
    ).collect()
    assert [row.lang_pred for row in predictions] == [
        "und",
        "und",
        "und",
        "aa",
        "aa",
        "bb",
    ]
    assert [row.score for row in predictions[:5]] == [
        0,
        0,
        0,
        predictions[3].score,
        predictions[3].score,
    ]
    assert preserves_conflicting_columns(predictions)


def test_breaks_language_ties_alphabetically(spark):
    same_text_docs = documents(spark, [(1, "kalo", "zz"), (2, "kalo", "mm")])
    assert (
        collect_sorted_tuples(
            identify_languages(same_text_docs, learn_languages(same_text_docs)),
            "lang_pred",
        )
        == [("mm",)] * 2
    )


def test_empty_input_returns_no_rows_and_empty_model_predicts_undetermined(
    spark, model
):
    empty_df = documents(spark, [])
    single_doc_df = documents(spark, [(1, "kalo")])
    assert not identify_languages(empty_df, model).collect()
    predictions = identify_languages(single_doc_df, learn_languages(empty_df))
    assert collect_sorted_tuples(predictions, "lang_pred", "score") == [("und", 0.0)]


def test_drops_unknown_languages_but_keeps_short_texts(spark, model):
    rows = [
        (1, generate_text(50)),
        (2, generate_text(51, lang="cc")),
        (3, "Q."),
        (4, "404"),
        (5, None),
    ]
    assert collect_sorted_tuples(
        keep_known_languages(documents(spark, rows), model), "doc_id"
    ) == [(1,), (3,)]
