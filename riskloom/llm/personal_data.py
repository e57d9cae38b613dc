"""Detect personal data with fixed rules, then bootstrap further matches from context patterns.

Rule matches act as seeds. Context patterns and the identifiers (instances) they match form a
bipartite graph that is scored iteratively (after Agichtein and Gravano, 2000): a pattern is trusted
for a PII kind if most of its distinct instances are of that kind, and an instance takes its
confidence from the trusted patterns that match it. Newly labeled instances support further patterns
in the next iteration.

In a large corpus, every common number eventually appears in some trusted pattern. A pattern
therefore always labels the mention it matches, but the label propagates to the instance's other
mentions only if the pattern is typical of that instance.

The initial graph contains rule matches, user-supplied seeds and candidates: tokens of six or more
characters with a digit or an @. Any other token, such as a name or a short number, is added through
a pattern that remains trusted when scored on all tokens it matches, which excludes generic patterns
like "the _". A token with no digit or @ is labeled only if such a pattern is typical of it, which
avoids false positives like "ring me".

The corpus is rescanned only for user-supplied seeds, new patterns and new tokens. The graph stores
hashes of identifiers, never the raw values.
"""

import hashlib
import zlib
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from riskloom.llm.batches import map_chunks, iter_text_chunks, sanitize_text
from riskloom.llm.frames import attach, join_lookup, row_key
from riskloom.llm.identifiers import (
    PII_KINDS,
    find_candidates,
    extract_context_patterns,
    extract_context_words,
    find_rule_matches,
    stretches,
    tokens,
    find_adjacent_tokens,
)
from riskloom.llm.spans import replace_spans
from riskloom.operators.shaping import union_by_name
from riskloom.sources.folders import materialize, scratch_folder

_MENTIONS_SCHEMA = """array<struct<
    start bigint, end bigint, kind string, instance binary, patterns array<string>
>>"""
_SPANS_SCHEMA = "array<struct<start bigint, end bigint, kind string, by_rule boolean, confidence double>>"
_EXTRA_MENTIONS_SCHEMA = """
    row_key string, start bigint, end bigint, instance binary, patterns array<string>,
    is_word boolean
"""
_SPAN_KEYS = ("row_key", "start", "end")
_FILTER_SLOTS = 1 << 22
_CACHED_TOKENS = 1 << 17


@dataclass(frozen=True)
class Bootstrapping:
    """Iteration limit and thresholds for pattern bootstrapping.

    A pattern is trusted if the Wilson lower bound on its precision for one kind, with z-score
    ``deviations``, reaches ``min_precision``. With the defaults this takes at least ten seeds,
    assuming it matches no other instance. A pattern is typical of an instance if it occurs in at
    least ``min_share`` of the instance's distinct contexts.
    """

    iterations: int = 3
    min_precision: float = 0.6
    deviations: float = 2.5
    min_share: float = 0.25

    def __post_init__(self) -> None:
        if self.iterations < 1:
            raise ValueError("Bootstrapping takes one iteration at least.")


def find_personal_data(
    docs: DataFrame,
    seeds: DataFrame | None = None,
    plan: Bootstrapping = Bootstrapping(),
) -> DataFrame:
    """Return ``doc_id``, ``row_key`` and the detected PII ``spans`` for each row of ``docs``.

    Each span has ``start`` and ``end`` offsets in code points, ``kind``, ``by_rule`` and
    ``confidence``. Spans are sorted by start, then kind. Rule matches are always kept, and learned
    spans never overlap them. ``seeds`` can supply extra identifiers as ``kind`` and ``value``,
    including new kinds. A value can have any format, including multiple words, and is labeled
    wherever the match does not split a word.

    Texts are scanned in full, and null or empty texts have no spans. Duplicate rows each get their
    spans but count only once in scoring. Ties between kinds go to the kind that sorts last. Other
    columns are dropped, and empty input produces empty output.
    """
    with scratch_folder(docs.sparkSession, "personal-data") as scratch_dir:
        extracted = docs.select(
            "doc_id", row_key().alias("row_key"), _extract_mentions().alias("mentions")
        )
        doc_mentions = materialize(extracted, scratch_dir)
        mentions = doc_mentions.select("row_key", F.inline("mentions"))
        predictions = _bootstrap_mentions(docs, mentions, seeds, plan, scratch_dir)
        spans = materialize(
            _collect_spans_by_row(_label_mentions(mentions, predictions)), scratch_dir
        )
        findings = attach(
            doc_mentions.drop("mentions"), spans, "row_key", size=_count_spans(spans)
        )
        spans_or_empty = F.coalesce("spans", F.array().cast(_SPANS_SCHEMA)).alias(
            "spans"
        )
        return materialize(findings.select("doc_id", "row_key", spans_or_empty))


def redact(
    docs: DataFrame, findings: DataFrame, template: str = "[{kind}]"
) -> DataFrame:
    """Return ``docs`` with each span from ``find_personal_data`` replaced by ``template``."""
    spans = findings.where(F.size("spans") > 0).select("row_key", "spans")
    joined, spans_col = join_lookup(
        docs, row_key(), spans.distinct(), _count_spans(spans)
    )
    return joined.withColumn("text", replace_spans(F.col(spans_col), template)).drop(
        spans_col
    )


def _extract_mentions() -> Column:
    """Extract rule matches from ``text``, plus non-overlapping candidates with a null kind."""
    mentions_type = to_arrow_type(DataType.fromDDL(_MENTIONS_SCHEMA))

    def iter_mentions(text: str) -> Iterator[tuple]:
        matches = find_rule_matches(text)
        is_matched = np.zeros(len(text), bool)
        for start, end, _ in matches:
            is_matched[start:end] = True
        candidates = [
            (*span, None)
            for span in find_candidates(text)
            if not is_matched[slice(*span)].any()
        ]
        for start, end, kind in matches + candidates:
            yield start, end, kind, _digest(text[start:end]), extract_context_patterns(
                text, start, end
            )

    def process_chunk(chunk: pa.RecordBatch) -> dict:
        texts = pc.if_else(
            pc.match_substring_regex(chunk["text"], "[0-9@]"), chunk["text"], ""
        )
        mentions = [
            list(iter_mentions(text)) if text else [] for text in texts.to_pylist()
        ]
        return {"mentions": pa.array(mentions, mentions_type)}

    return map_chunks(process_chunk, f"mentions {_MENTIONS_SCHEMA}", sanitize_text())[
        "mentions"
    ]


def _bootstrap_mentions(
    docs: DataFrame,
    mentions: DataFrame,
    seeds: DataFrame | None,
    plan: Bootstrapping,
    scratch_dir: str,
) -> list[DataFrame]:
    """Predict a ``kind`` and ``confidence`` for mentions from labeled instances and patterns."""
    known_labels = mentions.select("instance", "kind")
    edges = _build_instance_pattern_edges(mentions, plan, scratch_dir)
    extra_mentions = docs.sparkSession.createDataFrame(
        [], _EXTRA_MENTIONS_SCHEMA
    ).limit(0)
    extra_edges = edges.limit(0)
    if seeds is not None:
        seeds = seeds.where(F.isnotnull("kind") & F.col("value").rlike(r"\S"))
        hashed_seeds = seeds.select(
            F.unhex(F.sha2("value", 256)).alias("instance"), "kind"
        )
        lengths = [
            length for (length,) in seeds.select(F.length("value")).distinct().collect()
        ]
        extra_mentions = _find_instance_mentions(
            docs, hashed_seeds, partial(stretches, lengths=lengths), False, scratch_dir
        )
        known_labels = known_labels.union(hashed_seeds)
        extra_edges = _build_instance_pattern_edges(extra_mentions, plan, scratch_dir)
    seed_labels = materialize(
        _select_most_confident(
            known_labels.dropna().withColumn("confidence", F.lit(1.0))
        ),
        scratch_dir,
    )

    def compute_trusted_patterns(pairs: DataFrame) -> DataFrame:
        return materialize(
            _select_trusted_patterns(attach(pairs, labels, "instance"), plan),
            scratch_dir,
        )

    labels, pattern_matches = seed_labels, edges.select("instance", "pattern").limit(0)
    searched_patterns = pattern_matches.select("pattern")
    for _ in range(plan.iterations):
        trusted_patterns = general_patterns = compute_trusted_patterns(edges)
        graph = edges.union(extra_edges).select(pattern_matches.columns)
        if not extra_mentions.isEmpty():
            general_patterns = compute_trusted_patterns(graph.distinct())
        # Tokens outside the graph can only lower confidence, so search only for trusted patterns.
        if not general_patterns.isEmpty():
            new_patterns = materialize(
                general_patterns.select("pattern").subtract(searched_patterns),
                scratch_dir,
            )
            if not new_patterns.isEmpty():
                pattern_matches = pattern_matches.union(
                    _find_pattern_instances(docs, new_patterns, scratch_dir)
                )
                searched_patterns = searched_patterns.union(new_patterns)
            pairs = attach(
                graph.union(pattern_matches),
                general_patterns.select("pattern"),
                "pattern",
                "inner",
            )
            general_patterns = compute_trusted_patterns(pairs.distinct())
        if not general_patterns.isEmpty():
            trusted_patterns = materialize(
                _select_most_confident(
                    trusted_patterns.union(general_patterns), ["pattern"]
                ),
                scratch_dir,
            )
            accepted_instances = attach(
                pattern_matches, general_patterns, "pattern", "inner"
            ).select("instance")
            new_instances = materialize(
                accepted_instances.subtract(extra_mentions.select("instance")),
                scratch_dir,
            )
            if not new_instances.isEmpty():
                extra_mentions = extra_mentions.unionByName(
                    _find_instance_mentions(
                        docs, new_instances, tokens, True, scratch_dir
                    )
                )
                extra_edges = _build_instance_pattern_edges(
                    extra_mentions, plan, scratch_dir
                )

        # A mention's patterns are nested, so take the maximum confidence rather than the sum.
        inferred_labels = attach(
            edges.where("is_typical"), trusted_patterns, "pattern", "inner"
        ).union(
            attach(
                extra_edges.where("is_typical"), general_patterns, "pattern", "inner"
            )
        )
        combined_labels = seed_labels.union(inferred_labels.select(seed_labels.columns))
        previous_labels, labels = labels, materialize(
            _select_most_confident(combined_labels), scratch_dir
        )
        if labels.count() == previous_labels.count():
            break

    def join_patterns(df: DataFrame, patterns: DataFrame) -> DataFrame:
        occurrences = df.select(*_SPAN_KEYS, F.explode("patterns").alias("pattern"))
        return attach(occurrences, patterns, "pattern", "inner")

    unmatched = mentions.where(F.isnull("kind"))
    instances = unmatched.select(*_SPAN_KEYS, "instance").union(
        extra_mentions.select(*_SPAN_KEYS, "instance")
    )
    return [
        attach(instances, labels, "instance", "inner"),
        join_patterns(unmatched, trusted_patterns),
        join_patterns(extra_mentions.where(~F.col("is_word")), general_patterns),
    ]


def _find_pattern_instances(
    docs: DataFrame, patterns: DataFrame, scratch_dir: str
) -> DataFrame:
    """Return (``instance``, ``pattern``) pairs for tokens of any format matched by ``patterns``."""
    pattern_filter = _build_membership_filter(patterns, F.col("pattern"))
    words = F.split("pattern", " ")
    adjacent_words = F.array(
        F.when(words[0] == "_", words[1]), _word_before_placeholder(words)
    )
    word_filter = _build_membership_filter(
        patterns.select(F.explode(adjacent_words).alias("word")), F.col("word")
    )

    def may_be_context_token(token: str) -> bool:
        return any(word_filter(word.encode()) for word in extract_context_words(token))

    def find_spans(
        text: str, predicate: Callable[[str], bool]
    ) -> Iterator[tuple[int, int]]:
        for span in find_adjacent_tokens(text, predicate):
            if any(
                pattern_filter(pattern.encode())
                for pattern in extract_context_patterns(text, *span)
            ):
                yield span

    mentions = materialize(
        _search_mentions(docs, find_spans, may_be_context_token, True), scratch_dir
    )
    occurrences = mentions.select("instance", F.explode("patterns").alias("pattern"))
    return attach(occurrences, patterns, "pattern", "inner").select(
        "instance", "pattern"
    )


def _word_before_placeholder(words: Column) -> Column:
    return F.when(F.element_at(words, -1) == "_", F.element_at(words, -2))


def _find_instance_mentions(
    docs: DataFrame,
    instances: DataFrame,
    generate_spans: Callable[[str], Iterable[tuple[int, int]]],
    exclude_candidates: bool,
    scratch_dir: str,
) -> DataFrame:
    """Find mentions of each ``instance`` among the spans that ``generate_spans`` yields per text."""
    targets = materialize(instances.select("instance").distinct(), scratch_dir)
    target_filter = _build_membership_filter(targets, F.col("instance"))

    def find_spans(
        text: str, predicate: Callable[[str], bool]
    ) -> Iterator[tuple[int, int]]:
        return (
            (start, end)
            for start, end in generate_spans(text)
            if predicate(text[start:end])
        )

    mentions = _search_mentions(
        docs,
        find_spans,
        lambda value: target_filter(_digest(value)),
        exclude_candidates,
    )
    return attach(materialize(mentions, scratch_dir), targets, "instance", "inner")


def _search_mentions(
    docs: DataFrame,
    find_spans: Callable,
    predicate: Callable[[str], bool],
    exclude_candidates: bool,
) -> DataFrame:
    """Scan ``docs`` for mentions using ``find_spans``, caching ``predicate`` results per task.

    Skip spans that overlap a rule match or, if ``exclude_candidates`` is set, a candidate.
    """
    row_type = to_arrow_type(DataType.fromDDL(_EXTRA_MENTIONS_SCHEMA))

    def iter_mentions(
        key: str, text: str, spans: list[tuple[int, int]]
    ) -> Iterator[tuple]:
        is_excluded = np.zeros(len(text), bool)
        excluded_candidates = find_candidates(text) if exclude_candidates else []
        for start, end, *_ in [*find_rule_matches(text), *excluded_candidates]:
            is_excluded[start:end] = True
        for start, end in spans:
            if not is_excluded[start:end].any():
                value = text[start:end]
                is_word = not any(char.isdigit() or char == "@" for char in value)
                yield key, start, end, _digest(value), extract_context_patterns(
                    text, start, end
                ), is_word

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cached_predicate = lru_cache(_CACHED_TOKENS)(predicate)
        for chunk in iter_text_chunks(batches):
            mentions = []
            for key, text in zip(
                chunk["row_key"].to_pylist(), chunk["text"].to_pylist()
            ):
                if spans := list(find_spans(text, cached_predicate)):
                    mentions += iter_mentions(key, text, spans)
            yield pa.RecordBatch.from_struct_array(pa.array(mentions, row_type))

    return docs.select(row_key().alias("row_key"), sanitize_text()).mapInArrow(
        search_partition, _EXTRA_MENTIONS_SCHEMA
    )


def _build_membership_filter(df: DataFrame, value: Column) -> Callable[[bytes], bool]:
    """Build a fixed-size, single-hash Bloom filter. Callers remove false positives with a join."""
    slots = df.select(F.crc32(value.cast("binary")) % _FILTER_SLOTS).dropna().distinct()
    is_used = np.zeros(_FILTER_SLOTS, bool)
    is_used[slots.toArrow()[0].to_numpy()] = True
    broadcast_slots = df.sparkSession.sparkContext.broadcast(is_used.tobytes())
    return lambda data: bool(broadcast_slots.value[zlib.crc32(data) % _FILTER_SLOTS])


def _digest(value: str) -> bytes:
    return hashlib.sha256(value.encode()).digest()


def _build_instance_pattern_edges(
    mentions: DataFrame, plan: Bootstrapping, scratch_dir: str
) -> DataFrame:
    """Return distinct (``instance``, ``pattern``) edges with an ``is_typical`` flag."""
    contexts = materialize(
        mentions.select("instance", "patterns").distinct(), scratch_dir
    )
    context_counts = contexts.groupBy("instance").agg(F.count("*").alias("total"))
    # Most instances have so few contexts that every pattern is typical, so omit their counts.
    high_counts = materialize(
        context_counts.where(plan.min_share * F.col("total") > 1), scratch_dir
    )
    occurrences = contexts.select("instance", F.explode("patterns").alias("pattern"))
    edges = attach(occurrences, high_counts, "instance").groupBy("instance", "pattern")
    is_typical = F.count("*") >= plan.min_share * F.zeroifnull(F.max("total"))
    return materialize(edges.agg(is_typical.alias("is_typical")), scratch_dir)


def _label_mentions(mentions: DataFrame, predictions: list[DataFrame]) -> DataFrame:
    """Combine rule matches with the most confident instance or pattern prediction per span."""
    learned = _select_most_confident(union_by_name(predictions), _SPAN_KEYS).withColumn(
        "by_rule", F.lit(False)
    )
    rule_matches = mentions.where(F.isnotnull("kind")).select(
        *_SPAN_KEYS, "kind", F.lit(1.0), F.lit(True)
    )
    return learned.union(rule_matches)


def _select_trusted_patterns(edges: DataFrame, plan: Bootstrapping) -> DataFrame:
    by_kind = edges.groupBy("pattern", "kind").agg(
        F.count("*").alias("instances"),
        F.zeroifnull(F.sum("confidence")).alias("support"),
    )
    patterns = by_kind.groupBy("pattern").agg(
        F.sum("instances").alias("instances"),
        F.max(F.struct("support", "kind")).alias("best"),
    )
    support = F.round("best.support", 6)
    total = F.col("instances")
    z = plan.deviations
    margin = z * F.sqrt(support * (total - support) / total + z**2 / 4)
    wilson_lower_bound = ((support + z**2 / 2 - margin) / (total + z**2)).alias(
        "confidence"
    )
    scored = patterns.select("pattern", "best.kind", wilson_lower_bound)
    return scored.where(F.col("confidence") >= plan.min_precision)


def _select_most_confident(
    labels: DataFrame, keys: Sequence[str] = ("instance",)
) -> DataFrame:
    best = F.max(F.struct("confidence", "kind")).alias("best")
    return labels.groupBy(*keys).agg(best).select(*keys, "best.kind", "best.confidence")


def _collect_spans_by_row(labeled_mentions: DataFrame) -> DataFrame:
    rank = F.array_position(F.lit(list(PII_KINDS)), F.col("kind")).alias("rank")
    span = F.struct("start", "end", "kind", "by_rule", "confidence").alias("span")
    sorted_spans = F.array_sort(F.collect_set(F.struct("start", rank, span)))
    return labeled_mentions.groupBy("row_key").agg(sorted_spans["span"].alias("spans"))


def _count_spans(spans: DataFrame) -> int:
    return spans.agg(F.sum(F.size("spans"))).first()[0] or 0
