"""Suffix sorting by induction over queues that may lie on disk.

A suffix is small (S) if it sorts before the one that starts a byte later,
else large (L).  Once the leftmost small suffixes are in order, two passes over
the buckets of first bytes put all others in order: every suffix taken from a
queue hands the suffix before it to the queue of that one's first byte.  Since
suffixes are taken in order they also arrive in order, so a priority queue is a
row of first-in first-out queues, one per byte.
"""

from __future__ import annotations

import tempfile
from itertools import groupby

import numpy as np

#: Elements of a queue's block from which on it is kept on disk.
DISK_BLOCK = 1 << 18


def _held(block: np.ndarray) -> np.ndarray:
    """The block itself if small, else a map of a nameless temporary file with its values."""
    if len(block) < DISK_BLOCK:
        return block
    with tempfile.TemporaryFile() as f:
        block.tofile(f)
        f.flush()
        return np.memmap(f, block.dtype, "r")


def _joined(blocks: list[np.ndarray]) -> list[np.ndarray]:
    """The same queue in fewer blocks: small neighbours are joined up to about the size that goes to disk."""
    number = iter((np.cumsum([len(b) for b in blocks]) // DISK_BLOCK).tolist())
    groups = [list(g) for _, g in groupby(blocks, lambda _: next(number))]
    return [g[0] if len(g) == 1 else _held(np.concatenate(g)) for g in groups]


def _small(text: np.ndarray) -> np.ndarray:
    """Whether each suffix sorts before the next one; equal bytes do as the suffix after them does."""
    n = len(text)
    differs = np.r_[np.flatnonzero(text[:-1] != text[1:]), n - 1]
    smaller = np.r_[text[differs[:-1]] < text[differs[:-1] + 1], True]
    return smaller[np.searchsorted(differs, np.arange(n))]


def _induced(text: np.ndarray, small: np.ndarray, seeds: np.ndarray, symbols: int) -> np.ndarray:
    """All suffixes in order, from leftmost small ones in order."""
    large = [[] for _ in range(symbols)]
    lesser = [[] for _ in range(symbols)]

    def hand_on(block: np.ndarray, queues: list, kind: bool) -> None:
        before = block[block > 0] - 1
        before = before[small[before] == kind]
        if len(before):
            first = text[before]
            order = np.argsort(first, kind="stable")
            cuts = np.flatnonzero(np.diff(first[order])) + 1
            for part in np.split(before[order], cuts):
                queues[text[part[0]]].append(_held(part))

    ends = np.searchsorted(text[seeds], np.arange(symbols + 1))
    for c in range(symbols):
        large[c] = _joined(large[c])
        for block in large[c]:  # grows while runs of one byte are handed on
            hand_on(block, large, False)
        hand_on(seeds[ends[c]:ends[c + 1]], large, False)
    lesser[text[-1]].append(np.array([len(text) - 1], seeds.dtype))
    for c in reversed(range(symbols)):
        lesser[c] = _joined(lesser[c])
        for block in lesser[c]:
            hand_on(block, lesser, True)
        large[c] = _joined(large[c])
        for block in reversed(large[c]):
            hand_on(block[::-1], lesser, True)
    return np.concatenate([b for c in range(symbols) for b in (*large[c], *(x[::-1] for x in reversed(lesser[c])))])


def _named(text: np.ndarray, order: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Number the substrings from each position in ``order`` to its end; equal ones share a number."""
    sizes = ends - order
    differs = np.r_[True, sizes[1:] != sizes[:-1]]
    same, k = np.flatnonzero(~differs), 0
    while len(same):
        unequal = text[order[same] + k] != text[order[same - 1] + k]
        differs[same[unequal]] = True
        same = same[~unequal]
        same = same[sizes[same] > k]
        k += 1
    return np.cumsum(differs) - 1


def suffix_array(text: np.ndarray, symbols: int) -> np.ndarray:
    """Starts of all suffixes in order; ``text`` ends in a symbol 0 that occurs nowhere else."""
    small = _small(text)
    seeds = np.flatnonzero(small[1:] & ~small[:-1]).astype(np.int32) + 1
    if len(seeds) > 1:
        # The same passes over seeds ordered by first byte alone sort the stretches between them.
        first = _induced(text, small, seeds[np.argsort(text[seeds], kind="stable")], symbols)
        is_seed = np.zeros(len(text), bool)
        is_seed[seeds] = True
        order = first[is_seed[first]]
        following = np.r_[seeds[1:], len(text) - 1]
        names = np.empty(len(seeds), np.int64)
        at = np.searchsorted(seeds, order)
        names[at] = _named(text, order, following[at])
        seeds = seeds[_ranked(names)]
    return _induced(text, small, seeds, symbols)


def _ranked(names: np.ndarray) -> np.ndarray:
    """Order of the suffixes of the shortened text: by induction while it has few symbols, else by doubling."""
    count = int(names.max()) + 1
    if count == len(names):
        return np.argsort(names)
    if count < 256:
        return suffix_array(np.r_[names + 1, 0], count + 1)[1:]
    step = 1
    while count < len(names):
        after = np.zeros(len(names), np.int64)
        after[:-step] = names[step:] + 1
        _, names = np.unique(names * (count + 1) + after, return_inverse=True)
        count, step = int(names.max()) + 1, step * 2
    return np.argsort(names)
