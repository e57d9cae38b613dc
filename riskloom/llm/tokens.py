"""Encode texts as token ids using a tokenizer file from the ``tokenizers`` library."""

import codecs
import json
import os
import string
from array import array
from dataclasses import dataclass
from itertools import count
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from riskloom.llm.batches import split_bytes, flatten_bytes

# An encoder clears its cache once the estimated size exceeds this limit.
CACHE_BYTES = 96 << 20
_CACHE_ENTRY_BYTES = 140

# In UTF-8, every non-ASCII whitespace character has one of these as its second-to-last byte.
_WIDE_SPACE_MARKS = [0xC2, 0x9A, 0x80, 0x81]


@dataclass(frozen=True)
class Vocabulary:
    """A tokenizer ``file`` and the token id that ends a document or a turn. Relative paths are
    resolved against TOKENIZER_DIR."""

    file: str = "byte_bpe_50k.json"
    end_id: int = 0

    def definition(self) -> str:
        return Path(os.environ.get("TOKENIZER_DIR", "."), self.file).read_text(
            encoding="utf-8"
        )


class Encoder:
    """Tokenizer wrapper that caches the token ids of repeated words.

    A byte-level BPE never merges across certain boundaries, so a text can be split there and its
    segments encoded independently. Any other kind of tokenizer receives whole texts.
    """

    def __init__(self, definition: str) -> None:
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._merge = self._tokenizer.model.tokenize
        self._memo, self._memo_bytes = {}, 0

        config = json.loads(definition)
        self._can_cut = _is_plain_byte_level(config)
        added_token_chars = {
            char for token in config["added_tokens"] for char in token["content"]
        }
        self._is_mark = _build_byte_mask(
            set(string.punctuation + "\n") - added_token_chars
        )
        self._is_alphanumeric = _build_byte_mask(
            set(string.ascii_letters + string.digits)
        )
        self._spelling = _build_byte_alphabet()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids, without special tokens, and each text's offsets."""
        data, text_offsets = flatten_bytes(texts)
        is_split = np.zeros(len(data) + 1, bool)
        is_split[text_offsets] = True
        if self._can_cut:
            is_split[self._safe_cuts(np.frombuffer(data, np.uint8))] = True
        splits = np.flatnonzero(is_split)
        segments = split_bytes(data, splits).dictionary_encode()
        encoded = self._encode_each(
            segments.dictionary.to_numpy(zero_copy_only=False).tolist()
        )
        ids, id_offsets = flatten_bytes(encoded.take(segments.indices))
        return (
            np.frombuffer(ids, "<u4"),
            id_offsets[np.searchsorted(splits, text_offsets)] // 4,
        )

    def _safe_cuts(self, data: np.ndarray) -> np.ndarray:
        """Find safe split offsets: spaces not preceded by whitespace, and delimiters after words."""
        spaces = np.flatnonzero(data[2:] == ord(" ")) + 2
        follows_text = (data[spaces - 1] > ord(" ")) & ~np.isin(
            data[spaces - 2], _WIDE_SPACE_MARKS
        )
        delimiters = np.flatnonzero(self._is_mark.take(data[1:])) + 1
        return np.concatenate(
            [
                spaces[follows_text],
                delimiters[self._is_alphanumeric[data[delimiters - 1]]],
            ]
        )

    def _encode_each(self, segments: list[bytes]) -> pa.Array:
        if self._memo_bytes > CACHE_BYTES:
            self._memo, self._memo_bytes = {}, 0
        encoded = list(map(self._memo.get, segments))
        cache_misses = [index for index, ids in enumerate(encoded) if ids is None]
        for index in cache_misses:
            segment = segments[index]
            encoded[index] = self._memo[segment] = ids = array(
                "I", self._ids_of(segment)
            ).tobytes()
            self._memo_bytes += _CACHE_ENTRY_BYTES + len(segment) + len(ids)
        return pa.array(encoded, pa.large_binary())

    def _ids_of(self, segment: bytes) -> list[int]:
        text = segment.decode()
        if self._can_cut and text.removeprefix(" ").isalpha():
            # A single word needs no pre-tokenization, and calling the model directly is 3x faster.
            byte_level_text, _ = codecs.charmap_decode(
                segment, "strict", self._spelling
            )
            return [token.id for token in self._merge(byte_level_text)]
        return self._tokenizer.encode(text, add_special_tokens=False).ids


def _is_plain_byte_level(config: dict) -> bool:
    pre_tokenizer = config["pre_tokenizer"] or {}
    return (
        config["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not any(
            " " in token["content"]
            or token["content"].isalpha()
            or any(token[option] for option in ("lstrip", "rstrip", "single_word"))
            for token in config["added_tokens"]
        )
    )


def _build_byte_mask(chars: set[str]) -> np.ndarray:
    return np.array([chr(byte) in chars for byte in range(256)])


def _build_byte_alphabet() -> str:
    """Map each byte to its byte-level BPE character: itself if visible, else one from U+0100 up."""
    spare_code_points = count(256)
    is_visible = [chr(byte).isprintable() and byte != ord(" ") for byte in range(256)]
    return "".join(
        chr(byte if is_visible[byte] else next(spare_code_points))
        for byte in range(256)
    )
