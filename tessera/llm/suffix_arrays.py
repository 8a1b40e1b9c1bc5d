"""Suffix arrays of short byte strings, and fingerprints of all their windows, in numpy."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

#: Three ranks of a text of this size fit in one 64-bit number.
LARGEST_TEXT = (1 << 21) - 2


def window_hashes(data: np.ndarray, width: int) -> np.ndarray:
    """A 64-bit hash of each window of ``width`` bytes or other whole numbers, built from hashes of half the width."""
    hashes, span = data.astype(np.uint64) + np.uint64(1), 1
    while span < width:
        step = min(span, width - span)
        hashes = hashes[:-step] * np.uint64(0x9E3779B97F4A7C15) + hashes[step:]
        hashes ^= hashes >> np.uint64(29)
        hashes *= np.uint64(0xBF58476D1CE4E5B9)
        span += step
    return hashes ^ (hashes >> np.uint64(32))


def sliding(values: np.ndarray, width: int, pick: Callable) -> np.ndarray:
    """``pick`` (minimum or maximum) over each window of ``width`` values."""
    span = 1
    while span < width:
        step = min(span, width - span)
        values = pick(values[:-step], values[step:])
        span += step
    return values


def suffix_order(text: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """All suffixes in order of their first ``depth`` bytes (or 64-bit numbers, if ``text`` holds these), and each one's rank.

    A rank is the place of the first suffix that starts with the same ``depth`` bytes, so equal ranks
    mean equal beginnings. After a first sort by eight bytes or one number, only groups that are still tied are
    refined, by the ranks of the suffixes that start further on, which triples the known depth.
    """
    size = len(text)
    if size > LARGEST_TEXT:
        raise ValueError(f"a suffix array holds at most {LARGEST_TEXT} bytes")
    keys, known = text, 1
    if text.dtype == np.uint8:
        padded, keys, known = np.append(text, np.zeros(8, np.uint8)).astype(np.uint64), np.zeros(size, np.uint64), min(8, depth)
        for i in range(known):
            keys = keys << np.uint64(8) | padded[i : i + size]
    order, ranks = np.argsort(keys, kind="stable"), np.zeros(size + 1, np.int64)
    starts, tied = _groups(keys[order])
    ranks[order] = starts + 1  # past the end, the rank is 0
    while known < depth and tied.any():
        places = np.flatnonzero(tied)
        some = order[places]
        deeper = min(3 * known, depth)
        first, second = min(known, deeper - known), deeper - known
        keys = ranks[some] << 42 | ranks[np.minimum(some + first, size)] << 21 | ranks[np.minimum(some + second, size)]
        by_key = np.argsort(keys, kind="stable")
        order[places] = some = some[by_key]
        starts, still = _groups(keys[by_key])
        ranks[some] = places[starts] + 1
        tied[places] = still
        known = deeper
    return order, ranks[:-1] - 1


def _groups(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For sorted keys, where each one's group begins, and whether the group has other members."""
    new = np.append(True, keys[1:] != keys[:-1])
    starts = np.maximum.accumulate(np.where(new, np.arange(len(keys)), 0))
    return starts, ~(new & np.append(new[1:], True))
