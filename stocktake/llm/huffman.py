"""Canonical length-limited Huffman coding of token ids, in independently decodable blocks."""

from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise

import numpy as np

from stocktake.llm.words import sizes_to_offsets, positions_within_segments

# A code must fit in a byte-aligned 32-bit window, at an offset of up to 7 bits.
MAX_CODE_BITS = 25


def compute_code_lengths(counts: np.ndarray, max_bits: int) -> np.ndarray:
    """Return each id's optimal code length, limited to ``max_bits``, or 0 for ids that never occur.

    Uses the package-merge algorithm (Larmore and Hirschberg, 1990). Ties are broken by ascending id.
    """
    used_ids = np.flatnonzero(counts)
    if not 1 <= max_bits <= MAX_CODE_BITS or len(used_ids) > 2**max_bits:
        raise ValueError(
            f"{len(used_ids)} ids need codes of {(len(used_ids) - 1).bit_length()} to {MAX_CODE_BITS} bits"
        )
    used_ids = used_ids[np.argsort(counts[used_ids], kind="stable")]
    packages, levels = counts[:0], []
    for _ in range(max_bits):
        weights = np.concatenate([counts[used_ids], packages])
        order = np.argsort(weights, kind="stable")
        levels.append(order < len(used_ids))
        packages = weights[order[: len(order) // 2 * 2]].reshape(-1, 2).sum(axis=1)
    lengths = np.zeros(len(counts), np.uint8)
    num_selected = max(1, 2 * len(used_ids) - 2)
    for is_leaf in reversed(levels):
        num_leaves = np.count_nonzero(is_leaf[:num_selected])
        lengths[used_ids[:num_leaves]] += 1
        num_selected = 2 * (num_selected - num_leaves)
    return lengths


@dataclass(frozen=True)
class HuffmanCode:
    """Canonical Huffman code for the given code lengths. Codes are assigned in order of length, then id."""

    lengths: np.ndarray
    block_ids: int

    @cached_property
    def width(self) -> int:
        return int(self.lengths.max(initial=1))

    @cached_property
    def table(self) -> np.ndarray:
        """Decoding table that maps each ``width``-bit pattern to the id whose code is its prefix."""
        used_ids = np.flatnonzero(self.lengths)
        used_ids = used_ids[np.argsort(self.lengths[used_ids], kind="stable")]
        return np.repeat(
            used_ids, 1 << (self.width - self.lengths[used_ids].astype(int))
        ).astype(np.uint32)

    @cached_property
    def codes(self) -> np.ndarray:
        """Each id's code, left-aligned in a 64-bit integer."""
        codes = np.zeros(len(self.lengths), np.uint64)
        used_ids, first_entry = np.unique(self.table, return_index=True)
        codes[used_ids] = first_entry.astype(np.uint64) << np.uint64(64 - self.width)
        return codes

    def block_counts(self, id_counts: np.ndarray) -> np.ndarray:
        return -(-id_counts // self.block_ids)

    def encode(
        self, ids: np.ndarray, bounds: np.ndarray
    ) -> list[tuple[np.ndarray, bytes]]:
        """Encode each non-empty sequence of ``ids``, returning the bit offsets of its blocks and its payload."""
        lengths = self.lengths.take(ids)
        lengths[bounds[1:] - 1] += (
            -np.add.reduceat(lengths, bounds[:-1], dtype=np.uint8) % 8
        )
        bit_offsets = sizes_to_offsets(lengths)
        windows = np.zeros(bit_offsets[-1] // 32 + 2, np.uint64)
        np.add.at(
            windows,
            bit_offsets[:-1] >> 5,
            self.codes.take(ids) >> (bit_offsets[:-1] & 31).view(np.uint64),
        )
        payload = (
            (windows >> np.uint64(32) | np.roll(windows, 1)).astype(">u4").tobytes()
        )
        return [
            (
                bit_offsets[start : end : self.block_ids] - bit_offsets[start],
                payload[bit_offsets[start] // 8 : bit_offsets[end] // 8],
            )
            for start, end in pairwise(bounds.tolist())
        ]

    def decode(
        self, payload: bytes, checkpoints: np.ndarray, counts: np.ndarray
    ) -> np.ndarray:
        """Decode sequences of ``counts`` ids from ``payload``, given each block's bit offset in ``checkpoints``.

        Decoding is vectorised across blocks, with one table lookup per id.
        """
        windows = np.ndarray(len(payload), ">u4", payload + bytes(3), strides=1).astype(
            np.uint32
        )
        entry_lengths = self.lengths[self.table]
        bit_offsets = checkpoints.astype(np.int64)
        ids = np.empty((self.block_ids, len(bit_offsets)), np.uint32)
        for output_row in ids:
            entry = windows.take(bit_offsets >> 3, mode="clip") >> (
                32 - self.width - (bit_offsets & 7)
            ) & (2**self.width - 1)
            self.table.take(entry, mode="clip", out=output_row)
            bit_offsets += entry_lengths.take(entry, mode="clip")
        num_blocks = self.block_counts(counts)
        ids_remaining = (
            np.repeat(counts, num_blocks)
            - positions_within_segments(num_blocks) * self.block_ids
        )
        return ids.T[np.arange(self.block_ids) < ids_remaining[:, None]]
