"""Split batches of texts into flat word arrays, so that tasks avoid per-word Python loops."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# Texts are processed in slices of about this size to bound memory use and fit in the CPU cache.
SLICE_BYTES = 2**20


def build_byte_lookup(byte_values: Iterable[int]) -> bytes:
    """Build a 256-entry lookup table for :func:`byte_class_mask`."""
    byte_values = set(byte_values)
    return bytes(value in byte_values for value in range(256))


NOT_WHITE_SPACE = build_byte_lookup(set(range(256)) - set(b" \t\n\v\f\r"))


def byte_class_mask(data: np.ndarray, lookup_table: bytes) -> np.ndarray:
    return np.frombuffer(data.tobytes().translate(lookup_table), bool)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the end offset of the last."""
    offsets = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, dtype=np.int64, out=offsets[1:])
    return offsets


def positions_within_segments(sizes: np.ndarray) -> np.ndarray:
    """Return the zero-based position of each element within its segment."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], sizes)


def flatten_to_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and offsets of a string or binary array. Nulls are treated as empty."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    _, offsets_buffer, data_buffer = values.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data_buffer, np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Return a zero-copy Arrow binary array of ``data`` split at ``offsets``."""
    offsets_buffer = pa.array(offsets * data.itemsize).cast(pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, offsets_buffer, pa.py_buffer(data)]
    )


def iter_slices_by_size(
    values: pa.Array, max_bytes: int = SLICE_BYTES
) -> Iterator[slice]:
    """Iterate over consecutive row slices, each holding at most ``max_bytes`` plus one value."""
    byte_offsets = sizes_to_offsets(pc.binary_length(values).fill_null(0).to_numpy())[
        :-1
    ]
    slice_starts = np.unique(byte_offsets // max_bytes, return_index=True)[1].tolist()
    return map(slice, slice_starts, [*slice_starts[1:], len(values)])


def split_batches_by_size(
    batches: Iterable[pa.RecordBatch], column: str, max_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split record batches into smaller ones based on the byte size of ``column``."""
    return (
        batch[row_slice]
        for batch in batches
        for row_slice in iter_slices_by_size(batch[column], max_bytes)
    )


@dataclass(frozen=True)
class Words:
    """The words of a batch of texts, in order. The words of text ``i`` are ``values[bounds[i]:bounds[i + 1]]``."""

    values: pa.Array
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, word_bytes: bytes = NOT_WHITE_SPACE) -> "Words":
        """Split ``texts`` into words, defined as maximal runs of bytes in the class ``word_bytes``."""
        data, text_offsets = flatten_to_bytes(texts)
        in_word = byte_class_mask(data, word_bytes)
        continues_word = np.zeros(len(data) + 1, bool)
        continues_word[1:-1] = in_word[1:] & in_word[:-1]
        continues_word[text_offsets] = False
        first_indices = np.flatnonzero(in_word & ~continues_word[:-1])
        last_indices = np.flatnonzero(in_word & ~continues_word[1:])
        values = to_binary_array(
            data[in_word], sizes_to_offsets(last_indices + 1 - first_indices)
        ).view(pa.string())
        return cls(values, np.searchsorted(first_indices, text_offsets))

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, deterministic across tasks."""
        encoded = self.values.view(pa.binary()).dictionary_encode()
        distinct_words = encoded.dictionary.to_numpy(zero_copy_only=False)
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, distinct_words),
            np.uint64,
            len(distinct_words),
        )[encoded.indices.to_numpy()]

    def sum_per_text(self, per_word: np.ndarray) -> np.ndarray:
        return np.diff(sizes_to_offsets(per_word)[self.bounds])


def rolling_hashes(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Compute the polynomial hash of each sliding window of ``window_size`` hashes."""
    num_windows = max(0, len(hashes) - window_size + 1)
    window_hashes = hashes[:num_windows].copy()
    for offset in range(1, window_size):
        window_hashes *= np.uint64(0x9E3779B97F4A7C15)
        window_hashes += hashes[offset : offset + num_windows]
    return window_hashes
