"""Synthetic documents and shared helpers for the corpus tests."""

import re
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.llm.tables import CORPUS_SCHEMAS
from riskloom.sources.literals import create_local_dataframe

SYLLABLES = {
    "aa": ["ka", "lo", "mi", "tu", "ren", "sa", "vo", "ni", "pe", "dar"],
    "bb": ["sch", "ün", "ber", "eit", "öl", "ung", "zw", "ach", "ig", "pf"],
    "cc": ["да", "не", "ко", "ли", "ст", "ра", "мо", "же", "ты", "ув"],
}

# Names that collide with the operators' internal columns, plus one that needs quoting.
CONFLICTING_COLUMN_NAMES = (
    "id",
    "key",
    "row",
    "_work0",
    "digest",
    "size",
    "count",
    "lines",
    "draw",
    "a.b",
)


def generate_words(rng: Random, num_words: int, lang: str = "aa") -> list[str]:
    return [
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(2, 5)))
        for _ in range(num_words)
    ]


def generate_text(seed: int, num_words: int = 60, lang: str = "aa") -> str:
    return " ".join(generate_words(Random(seed), num_words, lang))


def plain_words(text: str | None) -> list[str]:
    lowercased = re.sub("[A-Z]+", lambda match: match[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercased)


def documents(spark: SparkSession, rows) -> DataFrame:
    """Create a documents DataFrame from ``(doc_id, text)`` or ``(doc_id, text, lang)`` tuples."""
    full_rows = [
        (doc_id, text, *(lang or [None]), None, text and len(text) or None)
        for doc_id, text, *lang in rows
    ]
    return create_local_dataframe(
        spark, full_rows, CORPUS_SCHEMAS["documents"]
    ).coalesce(3)


def with_conflicting_columns(df: DataFrame, *extra_columns: str) -> DataFrame:
    return df.withColumns(
        dict.fromkeys((*CONFLICTING_COLUMN_NAMES, *extra_columns), F.lit("mine"))
    )


def preserves_conflicting_columns(rows: list) -> bool:
    return all(row[name] == "mine" for row in rows for name in CONFLICTING_COLUMN_NAMES)


def reference_connected_components(nodes, edges) -> dict[int, int]:
    """Map each node ID to the smallest ID in its connected component."""
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}
