"""Word shingle sets, their MinHash signatures, and similarity comparisons that run within a single task."""

from dataclasses import dataclass
from functools import cached_property
from itertools import accumulate, pairwise
from math import comb

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from stocktake.llm.words import (
    Words,
    sizes_to_offsets,
    iter_slices_by_size,
    rolling_hashes,
)

# MinHash signature length, and the probability that the signature filter rejects a pair at the similarity threshold.
SKETCH_TOKENS = 64
SKETCH_FALSE_NEGATIVE_RATE = 1e-5
# Limits the memory used by one block of the incidence matrix, and keeps its sums exact in float32.
_STRIP_CELLS = 2**22


@dataclass(frozen=True)
class ShingleSimilarity:
    """Matches texts whose sets of ``words``-word shingles have a Jaccard similarity of at least ``percent``.

    Words are split on ASCII whitespace, and A-Z is lowercased. A text with fewer words forms a single shingle.
    """

    words: int = 5
    percent: int = 80

    def shingle_sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return the sorted 64-bit hashes of each text's distinct shingles."""
        sets = []
        for row_slice in iter_slices_by_size(texts):
            words = Words.of(pc.ascii_lower(texts[row_slice]))
            word_hashes = words.hashes()
            shingle_hashes = rolling_hashes(word_hashes, self.words)
            for start, end in pairwise(words.bounds.tolist()):
                if end - start < self.words:
                    sets.append(
                        rolling_hashes(word_hashes[start:end], max(1, end - start))
                    )
                else:
                    sorted_hashes = np.sort(
                        shingle_hashes[start : end - self.words + 1]
                    )
                    sets.append(
                        np.delete(
                            sorted_hashes,
                            np.flatnonzero(sorted_hashes[1:] == sorted_hashes[:-1]),
                        )
                    )
        return sets

    @cached_property
    def min_equal_tokens(self) -> int:
        """The minimum number of matching signature positions for a pair to remain a candidate."""
        threshold = self.percent / 100
        pmf = (
            comb(SKETCH_TOKENS, n)
            * threshold**n
            * (1 - threshold) ** (SKETCH_TOKENS - n)
            for n in range(SKETCH_TOKENS)
        )
        return sum(
            cumulative_prob <= SKETCH_FALSE_NEGATIVE_RATE
            for cumulative_prob in accumulate(pmf)
        )

    def first_alike(
        self, sizes: np.ndarray, signatures: np.ndarray, node_sizes: np.ndarray
    ) -> np.ndarray:
        """Label each set with the lowest index in its node that it is connected to through candidate matches.

        Nodes are consecutive runs of sets, with lengths given by ``node_sizes``.
        """
        labels = np.arange(len(sizes))
        left_idx = np.arange(len(sizes))
        node_ends = np.repeat(np.cumsum(node_sizes), node_sizes)
        for offset in range(1, node_sizes.max(initial=1)):
            left_idx = left_idx[left_idx + offset < node_ends[left_idx]]
            candidates = left_idx[labels[left_idx] != labels[left_idx + offset]]
            smaller, larger = np.sort(
                [sizes[candidates], sizes[candidates + offset]], axis=0
            )
            candidates = candidates[100 * smaller >= self.percent * larger]
            candidates = candidates[
                (signatures[candidates] == signatures[candidates + offset]).sum(axis=1)
                >= self.min_equal_tokens
            ]
            labels = _merge_components(labels, candidates, candidates + offset)
        return labels

    def first_reachable(self, sets: list[np.ndarray]) -> np.ndarray:
        """Label each set with the lowest index in its connected component, using exact Jaccard similarity."""
        sizes = np.array([len(shingles) for shingles in sets])
        shared_counts = _count_shared_shingles(sets)
        is_match = (
            100 * shared_counts
            >= self.percent * (sizes[:, None] + sizes - shared_counts)
        ) & (shared_counts > 0)
        return _merge_components(
            np.arange(len(sets)), *np.nonzero(np.triu(is_match, 1))
        )


def compute_minhash_signatures(sets: list[np.ndarray], seed: int) -> np.ndarray:
    """Return each set's minimum shingle hash under each of ``SKETCH_TOKENS`` random permutations."""
    multipliers = np.random.default_rng(seed).integers(
        2**32, size=(SKETCH_TOKENS, 1), dtype=np.uint32
    ) | np.uint32(1)
    signatures = np.full((len(sets), SKETCH_TOKENS), 2**32 - 1, np.uint32)
    for signature, shingles in zip(signatures, sets):
        high_bits = (shingles >> np.uint64(32)).astype(np.uint32)
        for start in range(0, len(high_bits), 4096):
            np.minimum(
                signature,
                (multipliers * high_bits[start : start + 4096]).min(axis=1),
                out=signature,
            )
    return signatures.view(np.int32)


def _count_shared_shingles(sets: list[np.ndarray]) -> np.ndarray:
    """Compute pairwise intersection sizes by blockwise incidence matrix products. Only valid off the diagonal."""
    shingles = np.concatenate(sets)
    order = np.argsort(shingles)
    set_idx = np.repeat(np.arange(len(sets)), list(map(len, sets)))[order]
    doc_freqs = np.diff(
        np.flatnonzero(np.diff(shingles[order])), prepend=-1, append=len(shingles) - 1
    )
    set_idx = set_idx[np.repeat(doc_freqs > 1, doc_freqs)]
    doc_freqs = doc_freqs[doc_freqs > 1]
    shared_counts = np.zeros((len(sets), len(sets)))
    offsets = sizes_to_offsets(doc_freqs)
    block_rows = _STRIP_CELLS // len(sets)
    for start in range(0, len(doc_freqs), block_rows):
        block_freqs = doc_freqs[start : start + block_rows]
        block = np.zeros((len(block_freqs), len(sets)), np.float32)
        block[
            np.repeat(np.arange(len(block)), block_freqs),
            set_idx[offsets[start] : offsets[start + len(block)]],
        ] = 1
        shared_counts += block.T @ block
    return shared_counts


def _merge_components(
    labels: np.ndarray, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Merge the components joined by the edges (``src``, ``dst``). Each label is the lowest index in its component."""
    while len(unmerged_edges := np.flatnonzero(labels[src] != labels[dst])):
        src = labels[src[unmerged_edges]]
        dst = labels[dst[unmerged_edges]]
        np.minimum.at(labels, np.maximum(src, dst), np.minimum(src, dst))
        while ((parent_labels := labels[labels]) != labels).any():
            labels = parent_labels
    return labels
