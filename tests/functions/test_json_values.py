"""Tests for JSON value parsing. All malformed JSON in this module is synthetic."""

import json
from random import Random

import pytest

from riskloom.functions import json_values
from tests.functions.evaluation import evaluate


def text_of_a(document):
    return json_values.as_text(
        json_values.parse_object(document, "a: string, b: string")["a"]
    )


def plain_text_of_a(document):
    try:
        value = json.loads(document)["a"]
    except (ValueError, KeyError, TypeError):
        return None
    return value if isinstance(value, str) else None


def test_malformed_json_handling_matches_strict_parser(spark):
    rng = Random(0)
    valid_json = '{"b": {"k": [1, 2.5, null]}, "a": "x\\n\\u00e9", "c": true}'
    documents = [
        valid_json,
        f"{valid_json} {{}}",
        f"{valid_json}]",
        f"{valid_json}}}",
        f"[{valid_json}]",
        "{'a': 'x'}",
    ]
    for _ in range(3_000):
        start = rng.randrange(len(valid_json))
        replacement = rng.choice(["", *'{}[]",:\\x0 \n'])
        documents.append(
            valid_json[:start]
            + replacement
            + valid_json[start + rng.choice([0, 1, 99]) :]
        )
    assert evaluate(spark, text_of_a, documents, "string") == list(
        map(plain_text_of_a, documents)
    )


@pytest.mark.parametrize(
    ("read", "expected"),
    [
        (json_values.as_text, ["5", None, None, None, None]),
        (json_values.as_integer, [None, 5, None, None, None]),
        (json_values.as_boolean, [None, None, None, True, None]),
        (json_values.as_number, [None, "5", "5.5", None, None]),
    ],
)
def test_accessors_return_null_on_type_mismatch(spark, read, expected):
    documents = [json.dumps({"a": value}) for value in ("5", 5, 5.5, True, None)]

    def read_member(document):
        return read(json_values.parse_object(document, "a: string")["a"])

    assert evaluate(spark, read_member, documents, "string") == expected


def test_get_first_member_uses_first_of_duplicate_keys(spark):
    documents = [
        '{"a": "x", "a": "y"}',
        '{"a": 1, "a": "y"}',
        '{"b": {"k": 1, "k": 2}, "a": "x"}',
    ]

    def read_first_member(document):
        return json_values.as_text(json_values.get_first_member(document, "a"))

    assert evaluate(spark, read_first_member, documents, "string") == ["x", None, "x"]


def test_serializes_nested_columns_and_preserves_strings(spark):
    df = spark.sql(
        "SELECT named_struct('a', 1) AS s, map('k', 'v') AS m, '{broken' AS t"
    )
    assert tuple(json_values.serialize_nested_columns(df).first()) == (
        '{"a":1}',
        '{"k":"v"}',
        "{broken",
    )


def test_preserves_json_like_string_values(spark):
    texts = ["", "'", "5'", '{"a": 1}', '": 5, "', "\\", "$1", "null", "x" * 200_000]
    documents = [
        json.dumps({"b": [text, -1.5e3], "a": text}, indent=1) for text in texts
    ]
    assert evaluate(spark, text_of_a, documents, "string") == texts
