"""Language identification using hyperdimensional profiles (Joshi, Halseth and Kanerva, 2016).

Each letter is assigned a random vector of +1 and -1. A trigram's vector is the elementwise product
of its letter vectors, each rotated by its position, and a text's profile is the sum of its trigram
vectors. A language's prototype is the sum of its training profiles. The predicted language is the
one whose prototype has the highest cosine similarity.

Trigrams are weighted by the square root of their count so that frequent ones do not dominate.
Text is lowercased, and each run of non-letter characters is collapsed to a single space.
"""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.llm.arrays import counts_to_offsets, draw, mix64, counts_to_group_ids
from riskloom.llm.batches import map_chunks, iter_text_chunks, sanitize_text
from riskloom.llm.frames import unique_column_name, with_struct_fields

UNDETERMINED = "und"

# Limits the number of prototypes collected to the driver and broadcast.
MAX_LANGUAGES = 1_000

_TRIGRAMS_PER_PRODUCT = 1_024

# Fixed-point scale for training weights, so sums are exact regardless of aggregation order.
_WEIGHT_SCALE = 1 << 14


@dataclass(frozen=True)
class ProfileSettings:
    """Profile settings. Unrelated profiles have cosines of about ``1 / sqrt(dimensions)``."""

    dimensions: int = 2_048
    seed: int = 0

    def __post_init__(self) -> None:
        if self.dimensions < 192 or self.dimensions % 64:
            raise ValueError(
                "The dimensions must be a multiple of 64, and 192 at least."
            )


@dataclass(frozen=True)
class LanguageModel:
    """Trained model with sorted ``languages`` and a unit-norm row in ``prototypes`` for each."""

    settings: ProfileSettings
    languages: tuple[str, ...]
    prototypes: np.ndarray


@dataclass(frozen=True)
class _Trigrams:
    """Sparse counts: ``letters[kinds[i]]`` occurs ``counts[i]`` times in text ``owners[i]``."""

    letters: np.ndarray
    owners: np.ndarray
    kinds: np.ndarray
    counts: np.ndarray


def learn_languages(
    labelled_docs: DataFrame, settings: ProfileSettings = ProfileSettings()
) -> LanguageModel:
    """Train one prototype per ``lang`` from the ``text`` of the rows with that label.

    Rows are weighted equally regardless of length, and duplicates are not removed. Rows with no
    language or no letters are ignored; if no rows remain, the model has no languages.
    """

    def sum_profiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        profile_sums = defaultdict(int)
        for chunk in iter_text_chunks(batches):
            trigrams = _count_trigrams(chunk["text"])
            languages = chunk["lang"].dictionary_encode()
            totals = np.bincount(trigrams.owners, trigrams.counts)[trigrams.owners]
            weights = np.rint(_WEIGHT_SCALE * np.sqrt(trigrams.counts / totals))
            language_indices = languages.indices.to_numpy()[trigrams.owners]
            profiles = _accumulate_profiles(
                trigrams, weights, language_indices, len(languages.dictionary), settings
            )
            for language, profile in zip(languages.dictionary.to_pylist(), profiles):
                profile_sums[language] += profile.astype(np.int64)
            _check_language_count(len(profile_sums))
        if profile_sums:
            yield pa.record_batch(
                {"lang": list(profile_sums), "profile": list(profile_sums.values())}
            )

    examples = labelled_docs.select(
        F.col("lang").cast("string"), sanitize_text()
    ).dropna()
    dimension_sums = (
        examples.mapInArrow(sum_profiles, "lang string, profile array<bigint>")
        .select("lang", F.posexplode("profile").alias("dimension", "value"))
        .groupBy("lang", "dimension")
        .agg(F.sum("value").alias("value"))
        .limit((MAX_LANGUAGES + 1) * settings.dimensions)
        .toArrow()
        .sort_by([("lang", "ascending"), ("dimension", "ascending")])
    )
    languages = pc.unique(dimension_sums["lang"]).to_pylist()
    _check_language_count(len(languages))
    prototypes = (
        dimension_sums["value"]
        .to_numpy()
        .reshape(-1, settings.dimensions)
        .astype(np.float64)
    )
    norms = np.linalg.norm(prototypes, axis=1, keepdims=True)
    nonzero_rows = np.flatnonzero(norms)
    return LanguageModel(
        settings,
        tuple(languages[row] for row in nonzero_rows),
        prototypes[nonzero_rows] / norms[nonzero_rows],
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred``, ``score`` (cosine similarity clipped to [0, 1]) and ``n_trigrams``.

    Each prediction depends only on the row's full ``text``, so duplicate rows get the same result
    and empty input produces empty output. Null text or text without letters is labelled ``und``
    with score 0, as is all text if the model has no languages. Ties go to the language that sorts
    first. Existing columns with the output names are overwritten.
    """
    return with_struct_fields(docs, _predict_language(docs, model))


def keep_known_languages(
    docs: DataFrame,
    model: LanguageModel,
    min_score: float = 0.1,
    min_trigrams: int = 50,
) -> DataFrame:
    """Drop rows that are predicted as ``und`` or score below ``min_score``.

    Texts with fewer than ``min_trigrams`` distinct trigrams score low in every language, so they
    are exempt from the score threshold. The schema is unchanged.
    """
    temp_column = unique_column_name(docs.columns)
    prediction = F.col(temp_column)
    is_plausible = (prediction["score"] >= min_score) | (
        prediction["n_trigrams"] < min_trigrams
    )
    scored = docs.withColumn(temp_column, _predict_language(docs, model))
    return scored.where((prediction["lang_pred"] != UNDETERMINED) & is_plausible).drop(
        temp_column
    )


def _predict_language(docs: DataFrame, model: LanguageModel) -> Column:
    settings = model.settings
    labels = np.array([*model.languages, UNDETERMINED], object)
    prototypes = docs.sparkSession.sparkContext.broadcast(model.prototypes)

    def predict_chunk(chunk: pa.RecordBatch) -> dict:
        trigrams = _count_trigrams(chunk["text"])
        weights = np.rint(16 * np.sqrt(trigrams.counts)).astype(np.float32)
        profiles = _accumulate_profiles(
            trigrams, weights, trigrams.owners, len(chunk), settings
        ).astype(float)
        norms = np.linalg.norm(profiles, axis=1, keepdims=True)
        cosines = profiles @ prototypes.value.T / np.maximum(norms, 1)
        # The last column is the "und" fallback, selected only for a zero profile or an empty model.
        cosines = np.hstack([np.where(norms > 0, cosines, -3), np.full_like(norms, -2)])
        return {
            "lang_pred": labels[cosines.argmax(axis=1)],
            "score": cosines.max(axis=1).clip(0, 1).round(9),
            "n_trigrams": np.bincount(trigrams.owners, minlength=len(chunk)),
        }

    return map_chunks(
        predict_chunk,
        "lang_pred string, score double, n_trigrams bigint",
        sanitize_text(),
    )


def _check_language_count(num_languages: int) -> None:
    if num_languages > MAX_LANGUAGES:
        raise ValueError(f"The rows name more than {MAX_LANGUAGES} languages.")


def _count_trigrams(texts: pa.Array) -> _Trigrams:
    padded = "".join(f" {text} " for text in texts.to_pylist())
    code_points = np.frombuffer(padded.encode("utf-32-le"), np.int32).astype(np.intp)
    unique_points = np.flatnonzero(np.bincount(code_points))
    normalized = [
        ord(chr(point).lower()[0]) if chr(point).isalpha() else 0
        for point in unique_points
    ]
    alphabet, symbol_ids = np.unique(normalized, return_inverse=True)
    symbol_lookup = np.zeros(unique_points[-1] + 1, np.int64)
    symbol_lookup[unique_points] = symbol_ids
    symbols = symbol_lookup[code_points]

    text_offsets = counts_to_offsets(pc.utf8_length(texts).to_numpy() + 2)[:-1]
    keep_mask = symbols > 0
    keep_mask[1:] |= symbols[:-1] > 0
    keep_mask[text_offsets] = True
    symbols = symbols[keep_mask]
    text_ids = counts_to_group_ids(
        np.add.reduceat(keep_mask, text_offsets, dtype=np.intp)
    )

    radix = len(alphabet)
    codes = (
        (text_ids[:-2] * radix + symbols[:-2]) * radix + symbols[1:-1]
    ) * radix + symbols[2:]
    codes, counts = np.unique(codes[text_ids[:-2] == text_ids[2:]], return_counts=True)
    trigram_ids, unique_codes = pd.factorize(codes % radix**3)
    letters = alphabet[np.column_stack(np.unravel_index(unique_codes, (radix,) * 3))]
    return _Trigrams(letters, codes // radix**3, trigram_ids, counts)


def _accumulate_profiles(
    trigrams: _Trigrams,
    weights: np.ndarray,
    row_indices: np.ndarray,
    num_profiles: int,
    settings: ProfileSettings,
) -> np.ndarray:
    """Sum weighted trigram vectors into ``num_profiles`` profiles, grouped by ``row_indices``."""
    profiles = np.zeros((num_profiles, settings.dimensions), weights.dtype)
    blocks, offsets = np.divmod(trigrams.kinds, _TRIGRAMS_PER_PRODUCT)
    indices_by_block = np.split(np.argsort(blocks), np.cumsum(np.bincount(blocks)))
    for start, indices in zip(
        range(0, len(trigrams.letters), _TRIGRAMS_PER_PRODUCT), indices_by_block
    ):
        vectors = _encode_trigrams(
            trigrams.letters[start : start + _TRIGRAMS_PER_PRODUCT], settings
        )
        # With a large alphabet most trigrams are rare, so each block updates only a few rows.
        local_rows, affected_rows = pd.factorize(row_indices[indices])
        block_weights = np.zeros(len(affected_rows) * len(vectors), weights.dtype)
        np.add.at(
            block_weights,
            local_rows * len(vectors) + offsets[indices],
            weights[indices],
        )
        profiles[affected_rows] += block_weights.reshape(
            len(affected_rows), -1
        ) @ vectors.astype(weights.dtype)
    return profiles


def _encode_trigrams(letters: np.ndarray, settings: ProfileSettings) -> np.ndarray:
    """Encode each trigram as a +1/-1 vector, using bitwise XOR for the elementwise product."""
    seeds = mix64(letters.astype(np.uint64) + np.uint64(settings.seed << 32))
    bits = draw(seeds[:, :, None], np.arange(settings.dimensions // 64))
    trigram_bits = (
        np.roll(bits[:, 0], 2, axis=1) ^ np.roll(bits[:, 1], 1, axis=1) ^ bits[:, 2]
    )
    return 1 - 2 * np.unpackbits(trigram_bits.view(np.uint8), axis=1).view(np.int8)
