"""Detect and remove benchmark contamination in training documents.

The benchmark's word n-grams are hashed into a broadcast index. Each document n-gram is looked up in
the index, and hash matches are verified by comparing the words. Documents are not shuffled.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.llm.arrays import expand_counts
from riskloom.llm.batches import (
    group_into_lists,
    map_chunks,
    iter_text_chunks,
    sanitize_text,
)
from riskloom.llm.frames import unique_column_name, with_struct_fields
from riskloom.llm.spans import replace_spans
from riskloom.llm.words import Words, find_words
from riskloom.sources.folders import checkpoint_dataframe, materialize, scratch_folder

_SPANS_SCHEMA = (
    "array<struct<start bigint, end bigint, first_word bigint, n_words bigint>>"
)
_FINDINGS_SCHEMA = (
    f"n_words bigint, n_hit bigint, item_ids array<string>, hit_spans {_SPANS_SCHEMA}"
)

# Index overhead per n-gram, excluding its text and item ID.
_ENTRY_BYTES = 64


@dataclass(frozen=True)
class ContaminationRule:
    """Flags a document if at least one word, and at least ``min_percent`` of its words, match.

    A word matches if it is part of an n-gram of ``window_words`` words from a benchmark item, or of
    a full occurrence of a shorter item. An index larger than ``index_bytes`` is broadcast in shards
    of that size, with one pass over the documents per shard; sharding does not change the results.
    """

    window_words: int = 13
    min_percent: int = 5
    index_bytes: int = 128 << 20


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, rule: ContaminationRule = ContaminationRule()
) -> DataFrame:
    """Annotate each row with the overlap of its full ``text`` with ``benchmark`` (item_id, text).

    Adds ``n_words``, ``n_hit``, ``item_ids`` (sorted strings), ``hit_spans`` (spans of matched
    words, as code point offsets) and ``contaminated``, replacing existing columns with those names.
    Null and empty texts have no words. Items with a null ID still match but are omitted from
    ``item_ids``, and duplicate items count once. Duplicate documents are evaluated independently.
    An empty benchmark produces no matches, and empty input produces no rows.
    """
    scanned_df, findings_col = _with_findings(docs, benchmark, rule)
    findings = F.col(findings_col)
    flagged_findings = findings.withField(
        "contaminated", _is_contaminated(findings, rule)
    )
    return with_struct_fields(scanned_df, flagged_findings).drop(findings_col)


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: ContaminationRule = ContaminationRule()
) -> DataFrame:
    """Drop the rows that ``find_contamination`` would flag, leaving the others unchanged."""
    scanned_df, findings_col = _with_findings(docs, benchmark, rule)
    return scanned_df.filter(~_is_contaminated(F.col(findings_col), rule)).drop(
        findings_col
    )


def remove_benchmark_spans(
    docs: DataFrame, benchmark: DataFrame, rule: ContaminationRule = ContaminationRule()
) -> DataFrame:
    """Remove every span of matched words from ``text``, keeping all rows."""
    scanned_df, findings_col = _with_findings(docs, benchmark, rule)
    return scanned_df.withColumn(
        "text", replace_spans(F.col(findings_col)["hit_spans"], "")
    ).drop(findings_col)


def _is_contaminated(findings: Column, rule: ContaminationRule) -> Column:
    return (findings["n_hit"] > 0) & (
        100 * findings["n_hit"] >= rule.min_percent * findings["n_words"]
    )


def _with_findings(
    docs: DataFrame, benchmark: DataFrame, rule: ContaminationRule
) -> tuple[DataFrame, str]:
    """Add a struct column of contamination findings; return the DataFrame and the column name."""
    spark = docs.sparkSession
    findings_col = unique_column_name(docs.columns)
    empty_findings = F.struct(
        F.array().cast("array<string>").alias("item_ids"),
        F.array().cast(_SPANS_SCHEMA).alias("hit_spans"),
    )
    scanned_df = docs.withColumn(findings_col, empty_findings)
    with scratch_folder(spark, "benchmark") as scratch_dir:
        ngrams_df = materialize(
            _extract_benchmark_ngrams(benchmark, rule.window_words), scratch_dir
        )
        entry_size = (
            F.octet_length("phrase")
            + F.zeroifnull(F.octet_length("item_id"))
            + _ENTRY_BYTES
        )
        num_shards = math.ceil(
            (ngrams_df.agg(F.sum(entry_size)).first()[0] or 1) / rule.index_bytes
        )
        ngram_shard = F.pmod(F.xxhash64("hash", "item_id"), F.lit(num_shards))
        for shard in range(num_shards):
            if shard:
                # Checkpoint between passes so executors do not need all index shards at once.
                scanned_df = checkpoint_dataframe(scanned_df)
            index = _build_ngram_index(ngrams_df.filter(ngram_shard == shard).toArrow())
            findings = _findings(
                spark.sparkContext.broadcast(index), F.col(findings_col)
            )
            scanned_df = scanned_df.withColumn(findings_col, findings)
    return scanned_df, findings_col


def _extract_benchmark_ngrams(benchmark: DataFrame, ngram_size: int) -> DataFrame:
    def extract_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches):
            words = find_words(chunk["text"])
            row_indices, starts, lengths, hashes = words.windows(ngram_size)
            yield pa.record_batch(
                {
                    "hash": hashes.view(np.int64),
                    "length": lengths,
                    "phrase": words.phrases(starts, lengths),
                    "item_id": chunk["item_id"].take(row_indices),
                }
            )

    items_df = benchmark.select(F.col("item_id").cast("string"), sanitize_text())
    schema = "hash bigint, length bigint, phrase binary, item_id string"
    return items_df.mapInArrow(extract_ngrams, schema).distinct()


def _build_ngram_index(ngrams: pa.Table) -> dict:
    """Index distinct n-grams by hash, with a prefilter on the low bits to reject most misses."""
    unique_ngrams = (
        ngrams.group_by(["hash", "phrase"])
        .aggregate([("item_id", "list")])
        .sort_by("hash")
    )
    hashes = unique_ngrams["hash"].to_numpy()
    prefilter = np.zeros(16 << len(hashes).bit_length(), bool)
    prefilter[hashes & (len(prefilter) - 1)] = True
    return {
        "lengths": pc.unique(ngrams["length"]).to_pylist(),
        "sieve": prefilter,
        "hashes": hashes,
        "phrases": unique_ngrams["phrase"].combine_chunks(),
        "item_ids": unique_ngrams["item_id_list"].combine_chunks(),
    }


def _findings(index: Broadcast, previous_findings: Column) -> Column:
    """Merge ``previous_findings`` with the matches from one shard of the benchmark index."""

    def scan_chunk(chunk: pa.RecordBatch) -> dict:
        words = find_words(chunk["text"])
        word_to_doc = words.owners()
        is_hit = np.zeros(len(word_to_doc), bool)
        item_ids = [set(previous_ids) for previous_ids in chunk["item_ids"].to_pylist()]

        spans = chunk["hit_spans"].flatten()
        doc_indices = chunk["hit_spans"].value_parent_indices().to_numpy()
        starts = words.bounds[doc_indices] + spans.field("first_word").to_numpy()
        _mark(is_hit, starts, spans.field("n_words").to_numpy())

        for starts, lengths, entries in _iter_verified_matches(
            words, word_to_doc, index.value
        ):
            _mark(is_hit, starts, lengths)
            doc_indices, entries = np.unique([word_to_doc[starts], entries], axis=1)
            for doc_index, matched_ids in zip(
                doc_indices, index.value["item_ids"].take(entries).to_pylist()
            ):
                item_ids[doc_index].update(matched_ids)
        return {
            "n_words": words.counts,
            "n_hit": np.bincount(word_to_doc[is_hit], minlength=len(chunk)),
            "item_ids": pa.array(
                [sorted(ids - {None}) for ids in item_ids], pa.list_(pa.string())
            ),
            "hit_spans": _build_hit_spans(words, word_to_doc, is_hit),
        }

    previous_fields = [
        previous_findings[field].alias(field) for field in ("item_ids", "hit_spans")
    ]
    return map_chunks(scan_chunk, _FINDINGS_SCHEMA, sanitize_text(), *previous_fields)


def _iter_verified_matches(
    words: Words, word_to_doc: np.ndarray, index: dict
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield the start word indices, lengths and index entries of matches, per n-gram length."""
    for length, ngram_hashes in words.run_hashes(max(index["lengths"], default=0)):
        if length not in index["lengths"]:
            continue
        hashes = ngram_hashes.view(np.int64)
        starts = np.flatnonzero(index["sieve"][hashes & (len(index["sieve"]) - 1)])
        starts = starts[word_to_doc[starts] == word_to_doc[starts + length - 1]]
        lower_bounds = np.searchsorted(index["hashes"], hashes[starts], "left")
        candidates, offsets = expand_counts(
            np.searchsorted(index["hashes"], hashes[starts], "right") - lower_bounds
        )
        starts = starts[candidates]
        entries = lower_bounds[candidates] + offsets
        lengths = np.full(len(starts), length)
        is_exact_match = pc.equal(
            words.phrases(starts, lengths), index["phrases"].take(entries)
        )
        verified = np.flatnonzero(is_exact_match)
        yield starts[verified], lengths[verified], entries[verified]


def _mark(is_hit: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> None:
    span_indices, offsets = expand_counts(lengths)
    is_hit[starts[span_indices] + offsets] = True


def _build_hit_spans(
    words: Words, word_to_doc: np.ndarray, is_hit: np.ndarray
) -> pa.Array:
    hit_indices = np.flatnonzero(is_hit)
    # Adding the document index inserts a gap so that spans never cross a document boundary.
    shifted_indices = hit_indices + word_to_doc[hit_indices]
    first_word_indices = hit_indices[np.diff(shifted_indices, prepend=-2) != 1]
    last_word_indices = hit_indices[np.diff(shifted_indices, append=-2) != 1]
    doc_indices = word_to_doc[first_word_indices]
    continuation_offsets = np.flatnonzero(
        np.frombuffer(words.data, np.uint8) & 0xC0 == 0x80
    )

    def to_code_point_offsets(byte_offsets: np.ndarray) -> np.ndarray:
        return byte_offsets - np.searchsorted(continuation_offsets, byte_offsets)

    doc_offsets = to_code_point_offsets(words.text_starts[doc_indices])
    spans = {
        "start": to_code_point_offsets(words.starts[first_word_indices]) - doc_offsets,
        "end": to_code_point_offsets(words.ends[last_word_indices]) - doc_offsets,
        "first_word": first_word_indices - words.bounds[doc_indices],
        "n_words": last_word_indices - first_word_indices + 1,
    }
    return group_into_lists(
        pa.record_batch(spans).to_struct_array(), doc_indices, len(words.counts)
    )
