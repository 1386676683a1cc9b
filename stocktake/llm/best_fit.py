"""Best-fit-decreasing bin packing of the items that one task holds."""

import random
from dataclasses import dataclass

import numpy as np


def best_fit_decreasing(sizes: np.ndarray, capacity: int) -> np.ndarray:
    """The bin of each item. Larger items go first, each into the bin with the least room that suffices.

    The open bins lie in a treap ordered by room, so each item takes logarithmic time. An item
    larger than ``capacity`` gets a bin of its own.
    """
    draw = random.Random(0).random
    bins = np.empty(len(sizes), np.int64)
    opened = 0
    tree = None
    order = np.argsort(-sizes, kind="stable")
    for item, size in zip(order.tolist(), sizes[order].tolist()):
        tree, chosen = _pop_best_fit(tree, size)
        if chosen is None:
            chosen = _Bin(capacity, opened)
            opened = opened + 1
        bins[item] = chosen.number
        if chosen.room > size:
            tighter, roomier = _split(tree, (chosen.room - size, chosen.number))
            tree = _join(
                _join(tighter, _Bin(chosen.room - size, chosen.number, draw())), roomier
            )
    return bins


def find_min_capacity(sizes: np.ndarray, bins: int) -> int:
    """The capacity, found by bisection to a ten-thousandth, from which best fit needs at most ``bins``."""
    too_small, enough = 0, int(sizes.sum())
    while enough - too_small > max(1, enough // 10_000):
        middle = (too_small + enough) // 2
        if best_fit_decreasing(sizes, middle).max() < bins:
            enough = middle
        else:
            too_small = middle
    return enough


@dataclass(slots=True)
class _Bin:
    room: int
    number: int
    priority: float = 0.0
    left: "_Bin | None" = None
    right: "_Bin | None" = None


def _pop_best_fit(tree: _Bin | None, size: int) -> tuple[_Bin | None, _Bin | None]:
    """The tree without its first bin that has room for ``size``, and that bin."""
    if tree is None:
        return None, None
    if tree.room < size:
        tree.right, found = _pop_best_fit(tree.right, size)
        return tree, found
    tree.left, found = _pop_best_fit(tree.left, size)
    return (tree, found) if found else (_join(tree.left, tree.right), tree)


def _split(tree: _Bin | None, key: tuple[int, int]) -> tuple[_Bin | None, _Bin | None]:
    if tree is None:
        return None, None
    if (tree.room, tree.number) < key:
        tree.right, above = _split(tree.right, key)
        return tree, above
    below, tree.left = _split(tree.left, key)
    return below, tree


def _join(below: _Bin | None, above: _Bin | None) -> _Bin | None:
    if below is None or above is None:
        return below or above
    if below.priority > above.priority:
        below.right = _join(below.right, above)
        return below
    above.left = _join(below, above.left)
    return above
