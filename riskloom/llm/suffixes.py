"""Suffix sorting by the two-stage method, for finding repeated strings in a block of text.

A suffix is rising if it is smaller than the suffix after it, else falling.
Only rising suffixes are sorted directly.  A scan over the buckets of first
bytes, in order, then places every falling suffix: its successor is smaller,
so it has been placed already, and falling suffixes follow the order of their
successors.  (H. Itoh, H. Tanaka: An Efficient Method for in Memory
Construction of Suffix Arrays.)
"""

from __future__ import annotations

import numpy as np


def sorted_suffixes(text: bytes, wanted: np.ndarray, depth: int) -> np.ndarray:
    """Starts of suffixes in the order of their first ``depth`` bytes at least.

    ``wanted`` marks the starts to order.  Further ones, which those follow
    from, may be among the result.
    """
    n = len(text)
    if not n:
        return np.empty(0, np.int64)
    chars = np.frombuffer(text, np.uint8)
    # Equal neighbours rise or fall with the next unequal pair; the last suffix falls to the empty one.
    turn = np.append(np.flatnonzero(chars[1:] != chars[:-1]), n - 1)
    rising = np.repeat(np.append(chars[turn[:-1] + 1] > chars[turn[:-1]], False), np.diff(turn, prepend=-1))
    # A falling suffix needs its successors up to the next rising one.
    places = np.arange(n, dtype=np.int32 if n < 2**31 else np.int64)
    last_wanted = np.maximum.accumulate(np.where(wanted, places, -1))
    last_rising = np.maximum.accumulate(np.where(rising, places, -1))
    needed = wanted.copy()
    needed[1:] |= last_wanted[1:] > last_rising[:-1]
    del turn, places, last_wanted, last_rising

    direct = np.flatnonzero(rising & needed)
    direct = direct[np.argsort(chars[direct], kind="stable")]
    direct_edges = np.searchsorted(chars[direct], np.arange(257))
    falling = needed & ~rising
    waiting: list[list[np.ndarray]] = [[] for _ in range(256)]
    if falling[n - 1]:
        waiting[chars[n - 1]].append(np.array([n - 1]))
    order = []
    for char in range(256):
        placed = []
        step = np.concatenate(waiting[char]) if waiting[char] else np.empty(0, np.int64)
        while len(step):  # runs of one byte: each suffix follows from the one placed before it
            placed.append(step)
            step = step[step > 0] - 1
            step = step[falling[step] & (chars[step] == char)]
        # Sorted by one first byte at a time, as every key is a copy of up to ``depth`` bytes.
        placed.append(np.array(sorted(direct[direct_edges[char]:direct_edges[char + 1]].tolist(),
                                      key=lambda i: text[i:i + depth]), np.int64))
        bucket = np.concatenate(placed)
        order.append(bucket)
        previous = bucket[bucket > 0] - 1
        previous = previous[falling[previous] & (chars[previous] > char)]
        if len(previous):
            firsts = chars[previous]
            by_char = np.argsort(firsts, kind="stable")
            edges = np.flatnonzero(np.diff(firsts[by_char])) + 1
            for group in np.split(previous[by_char], edges):
                waiting[chars[group[0]]].append(group)
    return np.concatenate(order)


def shares_prefix(text: bytes, order: np.ndarray, length: int) -> np.ndarray:
    """Whether each suffix in ``order`` has its first ``length`` bytes in common with the one before."""
    same = np.zeros(len(order), bool)
    if len(text) < max(length, 8) or len(order) < 2:
        return same
    words = np.ndarray(len(text) - 7, "<u8", text, strides=(1,))
    fits = order <= len(text) - max(length, 8)
    maybe = np.flatnonzero(fits[1:] & fits[:-1]) + 1
    if length >= 8:
        maybe = maybe[words[order[maybe]] == words[order[maybe - 1]]]
    same[maybe] = [text[a:a + length] == text[b:b + length]
                   for a, b in zip(order[maybe].tolist(), order[maybe - 1].tolist())]
    return same


def repeated_starts(text: bytes, weights: np.ndarray, length: int) -> np.ndarray:
    """Marks the starts of positive weight whose ``length`` bytes start elsewhere too.

    A start's weight is the number of places that it stands for; equal
    strings of a total weight of two or more are repeats.
    """
    order = sorted_suffixes(text, weights > 0, length)
    group = np.cumsum(~shares_prefix(text, order, length)) if len(order) else order
    total = np.bincount(group, weights[order]) if len(order) else order
    found = np.zeros(len(text), bool)
    found[order] = total[group] >= 2
    return found & (weights > 0)
