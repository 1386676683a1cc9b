"""Encode texts to token IDs using a ``tokenizers`` JSON file.

Words repeat often in natural text, and common tokenizers never merge across word boundaries. Texts are therefore
split at those boundaries, each Python worker tokenizes each distinct fragment once, and the IDs are reassembled.
"""

import json
import os
import re
import string
from dataclasses import dataclass, field
from functools import lru_cache
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from stocktake.llm.words import (
    to_binary_array,
    sizes_to_offsets,
    build_byte_lookup,
    flatten_to_bytes,
    byte_class_mask,
    iter_slices_by_size,
)

ENCODE_BYTES = 4 * 2**20
# Size limit of each worker's fragment-to-IDs cache. When it is exceeded, the most recently added half is evicted.
MEMO_BYTES = 64 * 2**20

# Pre-tokenizer pattern used by lowercasing word-level BPE vocabularies.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_WORD_SPLITTER = {
    "type": "Split",
    "pattern": {"Regex": _WORD_PATTERN},
    "behavior": "Removed",
    "invert": True,
}
_LOCAL_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
]
# Matches fragments that the supported pre-tokenizers never split and only remap character by character.
_PLAIN_WORD = re.compile(" ?[A-Za-zÀ-ÖØ-öø-ÿ]+")
_LETTER = build_byte_lookup(string.ascii_letters.encode())
# UTF-8 lead bytes that cannot start a whitespace character. The four excluded bytes can start Unicode spaces.
_VISIBLE = build_byte_lookup(set(range(0x21, 0x100)) - {0xC2, 0xE1, 0xE2, 0xE3})


@dataclass(frozen=True)
class Encoder:
    """A tokenizer's JSON definition, which is serialized with each task, and its end-of-document token ID."""

    definition: str = field(repr=False)
    end_id: int

    @classmethod
    def from_file(cls, name: str, end_id: int, folder: str | None = None) -> "Encoder":
        """Load the tokenizer file ``name`` from ``folder``, which defaults to ``$TOKENIZER_DIR``."""
        return cls(
            Path(folder or os.environ["TOKENIZER_DIR"], name).read_text(
                encoding="utf-8"
            ),
            end_id,
        )

    @property
    def id_count(self) -> int:
        return max(_get_cached_tokenizer(self.definition).id_count, self.end_id + 1)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return a flat array of token IDs, with ``end_id`` after each text, and the per-text offsets.

        The IDs match the library's ``encode(text, add_special_tokens=False)``, without truncation or padding.
        """
        chunks = [
            _get_cached_tokenizer(self.definition).encode(texts[row_slice])
            for row_slice in iter_slices_by_size(texts, ENCODE_BYTES)
        ]
        ids, counts = map(np.concatenate, zip(*chunks))
        return np.insert(ids, np.cumsum(counts), self.end_id), sizes_to_offsets(
            counts + 1
        )


class _CachedTokenizer:
    """Tokenizer wrapper that caches token IDs by text fragment."""

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.id_count = max(self.tokenizer.get_vocab().values()) + 1
        self.may_cut = _can_split_at_word_boundaries(json.loads(definition))
        self.model = self.tokenizer.model
        self.spelling = [
            self._respell(chr(code)) for code in range(256) if self.may_cut
        ]
        self.fragments = pa.array([], pa.string())
        self.ids = pa.array([], pa.list_(pa.uint32()))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return a flat array of token IDs and the token count of each text."""
        data, text_offsets = flatten_to_bytes(texts)
        is_boundary = (
            _find_word_boundaries(data)
            if self.may_cut
            else np.zeros(len(data) + 1, bool)
        )
        is_boundary[text_offsets] = True
        fragment_offsets = np.flatnonzero(is_boundary)
        encoded = (
            to_binary_array(data, fragment_offsets)
            .view(pa.string())
            .dictionary_encode()
        )
        ids = self._look_up(encoded.dictionary).take(encoded.indices)
        return ids.values.to_numpy(), np.diff(
            ids.offsets.to_numpy()[np.searchsorted(fragment_offsets, text_offsets)]
        )

    def _look_up(self, fragments: pa.Array) -> pa.ListArray:
        while self.fragments.nbytes + self.ids.nbytes > MEMO_BYTES:
            self.fragments, self.ids = (
                self.fragments[: len(self.ids) // 2],
                self.ids[: len(self.ids) // 2],
            )
        input_indices = pc.index_in(self.fragments, fragments)
        cache_indices = np.full(len(fragments), -1)
        cache_indices[input_indices.drop_null().to_numpy()] = np.flatnonzero(
            input_indices.is_valid()
        )
        if len(misses := np.flatnonzero(cache_indices < 0)):
            cache_indices[misses] = len(self.fragments) + np.arange(len(misses))
            uncached = fragments.take(misses)
            ids = pa.array(
                list(map(self._tokenize, uncached.to_numpy(zero_copy_only=False))),
                self.ids.type,
            )
            self.fragments, self.ids = pa.concat_arrays(
                [self.fragments, uncached]
            ), pa.concat_arrays([self.ids, ids])
        return self.ids.take(cache_indices)

    def _tokenize(self, fragment: str) -> list[int]:
        """Tokenize a fragment. Plain words bypass preprocessing, which takes twice as long as the model itself."""
        if self.may_cut and _PLAIN_WORD.fullmatch(fragment):
            return [
                token.id
                for token in self.model.tokenize(fragment.translate(self.spelling))
            ]
        return self.tokenizer.encode(fragment, add_special_tokens=False).ids

    def _respell(self, character: str) -> str:
        """Apply the normalizer and pre-tokenizer to a single character."""
        if self.tokenizer.normalizer is not None:
            character = self.tokenizer.normalizer.normalize_str(character)
        return "".join(
            piece
            for piece, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(character)
        )


_get_cached_tokenizer = lru_cache(maxsize=1)(_CachedTokenizer)


def _find_word_boundaries(data: np.ndarray) -> np.ndarray:
    """Mark where supported pre-tokenizers always split: at a word's leading whitespace or trailing comma or period."""
    is_boundary = np.zeros(len(data) + 1, bool)
    before_word = byte_class_mask(data, _VISIBLE)[1:]
    line_break = (data[:-1] == ord("\n")) & before_word
    is_boundary[:-2] = (data[:-1] == ord(" ")) & before_word | line_break
    is_boundary[1:-1] |= line_break | byte_class_mask(data, _LETTER)[:-1] & (
        (data[1:] == ord(",")) | (data[1:] == ord("."))
    )
    return is_boundary


def _can_split_at_word_boundaries(definition: dict) -> bool:
    """Return whether splitting at :func:`_find_word_boundaries` is known to preserve token IDs.

    If not, texts are tokenized whole.
    """

    def flatten_steps(config: dict | None, key: str) -> list[dict]:
        return (
            list(chain(*(flatten_steps(step, key) for step in config[key])))
            if key in (config or ())
            else [config] * bool(config)
        )

    first_step, *other_steps = flatten_steps(
        definition.get("pre_tokenizer"), "pretokenizers"
    ) or [{}]
    is_byte_level = first_step.get("type") == "ByteLevel" and first_step.get(
        "use_regex", True
    )
    is_word_level = first_step == _WORD_SPLITTER
    normalizers = flatten_steps(definition.get("normalizer"), "normalizers")
    added_tokens = definition.get("added_tokens", [])
    return (
        (
            is_byte_level
            and not normalizers
            or is_word_level
            and all(step in _LOCAL_NORMALIZERS for step in normalizers)
        )
        and all(step["type"] == "ByteLevel" for step in other_steps)
        and not any(step.get("add_prefix_space") for step in (first_step, *other_steps))
        and not any(
            token["content"].isalpha() or set(token["content"]) & set(" \n,.")
            for token in added_tokens
        )
        and not any(
            token["lstrip"] or token["rstrip"] or token["single_word"]
            for token in added_tokens
        )
    )
