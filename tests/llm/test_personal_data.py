"""All addresses and numbers in this module are synthetic test data."""

import hashlib
import re
import time

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from riskloom.llm import jobs
from riskloom.llm.identifiers import PII_KINDS, find_candidates, find_rule_matches
from riskloom.llm.personal_data import Bootstrapping, find_personal_data, redact
from riskloom.llm.tables import read_corpus_table
from riskloom.sources.literals import create_local_dataframe
from tests.llm.corpus import (
    documents,
    preserves_conflicting_columns,
    generate_text,
    with_conflicting_columns,
)
from tests.support import collect_as_dict, collect_sorted_tuples

FRAGMENTS = [
    *"a.@+- (é",
    "1",
    "255",
    "256",
    "0.0.",
    "x.y",
    "4111 1111 1111 1111",
    "+49 30 555010",
]


def reference_pii_matches(text):
    def extract_digits(match):
        return re.sub("[^0-9]", "", match)

    def is_valid_card(match):
        luhn_digits = "".join(
            str(int(d) << i % 2) for i, d in enumerate(extract_digits(match)[::-1])
        )
        return (
            12 <= len(extract_digits(match)) <= 19
            and sum(map(int, luhn_digits)) % 10 == 0
        )

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda match: max(map(int, match.split("."))) <= 255,
        ),
        "card": (r"[0-9]([ -]?[0-9])+", is_valid_card),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda match: 9 <= len(extract_digits(match)) <= 15,
        ),
    }
    return [
        (*match.span(), kind)
        for kind, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


@pytest.fixture(scope="module")
def letters(spark):
    """Corpus with seeds after "ring", local numbers after "ring" and "fax", and one only after "fax"."""
    texts = [f"ring +49 30 555 01{number:02}" for number in range(99)] * 2
    texts += [f"ring +49 30 555 {number}" for number in range(1_000, 1_600)]
    texts += [f"ring 555-01{number:02}\nfax 555-01{number:02}" for number in range(60)]
    texts += [f"order 700-01{number:02}" for number in range(30)] + [
        "order +49 30 555 0100"
    ] * 99
    texts += ["and 555-0100 again", "fax (030) 555-0999"]
    return documents(spark, enumerate(texts))


def redacted(docs, findings):
    redacted_by_id = collect_as_dict(redact(docs, findings), "doc_id", "text")
    return {
        text: redacted_by_id[doc_id]
        for doc_id, text in collect_sorted_tuples(docs, "doc_id", "text")
    }


@given(st.lists(st.sampled_from(FRAGMENTS), max_size=14).map("".join))
@settings(max_examples=2_000, deadline=None)
def test_rules_match_reference_regexes(text):
    assert find_rule_matches(text) == reference_pii_matches(text)


@pytest.mark.parametrize(
    "unit", ["1", "a", "1.", "a@", "1 ", "+1 ", "(1", "a.", "@a-", "1-1a "]
)
def test_adversarial_input_is_scanned_in_linear_time(unit):
    start_time = time.process_time()
    text = unit * 100_000 + "x"
    find_rule_matches(text), list(find_candidates(text))
    assert time.process_time() - start_time < 5


def test_job_reports_rule_matches(spark, sample_dir):
    texts = collect_as_dict(
        read_corpus_table(spark, sample_dir, "documents"), "doc_id", "text"
    )
    actual = jobs.personal_data_spans(spark, sample_dir).collect()
    assert len(actual) == len(texts) and sum(row.n_card for row in actual) > 0
    for row in actual:
        matches = sorted(
            reference_pii_matches(texts[row.doc_id]), key=lambda match: match[0]
        )
        serialized_spans = ",".join(
            f"{kind}:{start}:{end}" for start, end, kind in matches
        )
        counts = [sum(match[2] == kind for match in matches) for kind in PII_KINDS]
        assert row[1:] == (
            *counts,
            hashlib.sha256(serialized_spans.encode()).hexdigest(),
            serialized_spans,
        )


@pytest.mark.usefixtures("huge_corpus")
def test_bootstrapping_iteratively_discovers_unseen_identifiers(letters):
    texts = redacted(letters, find_personal_data(letters))
    assert texts["ring 555-0100\nfax 555-0100"] == "ring [phone]\nfax [phone]"
    assert texts["and 555-0100 again"] == "and [phone] again"
    assert texts["fax (030) 555-0999"] == "fax [phone]"
    assert texts["order 700-0100"] == "order 700-0100"


def test_single_iteration_uses_only_seed_contexts(letters):
    texts = redacted(
        letters, find_personal_data(letters, plan=Bootstrapping(iterations=1))
    )
    assert texts["and 555-0100 again"] == "and [phone] again"
    assert texts["fax (030) 555-0999"] == "fax (030) 555-0999"


def test_common_number_is_redacted_only_in_trusted_context(spark):
    seeds = [f"ring +49 30 555 01{number:02}" for number in range(50)]
    non_pii_texts = [
        f"{generate_text(seed, 2)} 100000 {generate_text(-seed, 1)}"
        for seed in range(1, 20)
    ]
    docs = documents(spark, enumerate([*seeds, *non_pii_texts, "ring 100000"]))
    texts = redacted(docs, find_personal_data(docs))
    assert texts["ring 100000"] == "ring [phone]"
    assert [texts[text] for text in non_pii_texts] == non_pii_texts


def test_custom_seeds_bootstrap_new_pii_kind(spark):
    docs = documents(spark, [(i, f"Patient no. P-10{i:02}.") for i in range(31)])
    seed_rows = [("patient", f"P-10{i:02}") for i in range(30)]
    seeds = create_local_dataframe(
        spark, [*seed_rows, (None, None)], "kind string, value string"
    )
    texts = redacted(docs, find_personal_data(docs, seeds))
    assert set(texts.values()) == {"Patient no. [patient]."}


def test_free_form_seeds_are_redacted_and_bootstrap_new_identifiers(spark):
    names = [f"Zor{letter}a" for letter in "abcdefghijklmnopqrstuvwxyz"]
    non_pii_texts = [
        "Ana Vellum and 482130",
        *(f"and {generate_text(seed, 1)}" for seed in range(60)),
    ]
    texts = [f"{word} {name}" for name in names for word in ("dear", "and")]
    docs = documents(
        spark, enumerate([*texts, *non_pii_texts, "dear Quill", "Ana Vell, 48213."])
    )
    seed_rows = [
        *(("name", name) for name in [*names, "Ana Vell"]),
        ("postcode", "48213"),
    ]
    seeds = create_local_dataframe(spark, seed_rows, "kind string, value string")
    texts = redacted(docs, find_personal_data(docs, seeds))
    assert texts["Ana Vell, 48213."] == "[name], [postcode]."
    assert texts["dear Zoraa"] == texts["dear Quill"] == "dear [name]"
    assert [texts[text] for text in non_pii_texts] == non_pii_texts


def test_trusted_contexts_match_free_form_tokens_but_not_common_words(spark):
    seeds = [f"ring +49 30 555 01{i:02}\nping user{i}@b.example" for i in range(50)]
    non_pii_texts = [
        "ring me",
        *(
            f"{generate_text(seed, 2)} me {generate_text(-seed, 1)}"
            for seed in range(1, 20)
        ),
    ]
    expected = {
        "ring 55501": "ring [phone]",
        "ping quietfox": "ping [email]",
        "ask quietfox": "ask [email]",
        **dict(zip(non_pii_texts, non_pii_texts)),
    }
    docs = documents(spark, enumerate([*seeds, *expected]))
    texts = redacted(docs, find_personal_data(docs))
    assert {text: texts[text] for text in expected} == expected


def test_handles_edge_case_rows(spark):
    long_text = generate_text(1, 300_000)
    rows = [
        (None, "é a@b.example"),
        (1, None),
        (2, ""),
        *[(3, "192.0.2.1@b.example")] * 2,
    ]
    docs = with_conflicting_columns(
        documents(spark, [*rows, (4, f"{long_text} 192.0.2.1")]), "spans", "mentions"
    )
    findings = find_personal_data(docs)
    assert [
        [span[:3] for span in spans]
        for _, spans in collect_sorted_tuples(findings, "doc_id", "spans")
    ] == [
        [(2, 13, "email")],
        [],
        [],
        *[[(0, 19, "email"), (0, 9, "ip")]] * 2,
        [(len(long_text) + 1, len(long_text) + 10, "ip")],
    ]
    redacted_rows = redact(docs, findings).collect()
    expected = ["é [email]", None, "", "[email]", "[email]", f"{long_text} [ip]"]
    assert [
        row.text for row in redacted_rows
    ] == expected and preserves_conflicting_columns(redacted_rows)


def test_empty_input_returns_no_rows(spark):
    assert not find_personal_data(documents(spark, [])).collect()
