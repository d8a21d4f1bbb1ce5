"""Suffix arrays by induced sorting, and their common prefixes.

A suffix is *smaller* if it sorts before the one that starts a position
later, else *larger*.  Only the leftmost smaller suffix of each run is sorted
outright, by sorting the substrings between them and, where some are equal, by
solving the much shorter string of their ranks the same way.  One pass up and one
pass down then place all other suffixes.

Over few letters the passes go bucket by bucket in NumPy: what one bucket holds
places its neighbours all at once.  A run of one letter takes a step per
letter, so texts should not be one long run.  The strings of ranks have many
letters with few suffixes each, and go suffix by suffix.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

import numpy as np

#: Buckets are worth a step of their own from this many suffixes on average.
_BULK = 64


def _ranks_within(sorted_letters: np.ndarray) -> np.ndarray:
    """0, 1, 2, ... within each run of equal letters."""
    return np.arange(len(sorted_letters)) - np.searchsorted(sorted_letters, sorted_letters)


def _induce_buckets(text: np.ndarray, smaller: np.ndarray, counts: np.ndarray, leftmost: np.ndarray) -> np.ndarray:
    """Place all suffixes, given the leftmost smaller ones in order."""
    n, letters = len(text), len(counts)
    array = np.empty(n, np.int64)
    stops = np.cumsum(counts)
    heads = stops - counts
    tails = stops.copy()

    def place(found: np.ndarray, down: bool) -> None:
        """Put the suffixes one position before ``found`` next in their buckets."""
        before = found[found > 0] - 1
        before = before[smaller[before] == down]
        if len(before):
            add(before, down)

    def add(suffixes: np.ndarray, down: bool) -> None:
        order = np.argsort(text[suffixes], kind="stable")
        suffixes = suffixes[order]
        firsts = text[suffixes]
        if down:
            array[tails[firsts] - 1 - _ranks_within(firsts)] = suffixes
            tails[:] -= np.bincount(firsts, minlength=letters)
        else:
            array[heads[firsts] + _ranks_within(firsts)] = suffixes
            heads[:] += np.bincount(firsts, minlength=letters)

    used = np.flatnonzero(counts).tolist()
    given = leftmost[np.argsort(text[leftmost], kind="stable")]
    given_stops = np.cumsum(np.bincount(text[leftmost], minlength=letters))
    # The last suffix is larger than the empty one behind it and comes first in its bucket.
    add(np.array([n - 1]), False)
    for letter in used:
        done = stops[letter] - counts[letter]
        while done < heads[letter]:
            fresh = array[done:heads[letter]]
            done = heads[letter]
            place(fresh, False)
        place(given[given_stops[letter - 1] if letter else 0:given_stops[letter]], False)
    for letter in reversed(used):
        done = stops[letter]
        while done > tails[letter]:
            fresh = array[tails[letter]:done][::-1]
            done = tails[letter]
            place(fresh, True)
        place(array[stops[letter] - counts[letter]:heads[letter]][::-1], True)
    return array


def _induce_suffixes(text: np.ndarray, smaller: np.ndarray, counts: np.ndarray, leftmost: np.ndarray) -> np.ndarray:
    """The same, one suffix at a time."""
    n = len(text)
    text, smaller, counts = text.tolist(), smaller.tolist(), counts.tolist()
    array = [0] * n  # nothing comes before suffix 0, so it marks a free place
    ends = list(accumulate(counts))
    for i in reversed(leftmost.tolist()):
        ends[text[i]] -= 1
        array[ends[text[i]]] = i
    heads = [0, *accumulate(counts)]
    array[heads[text[n - 1]]] = n - 1
    heads[text[n - 1]] += 1
    for i in array:  # sees what the loop itself places further on
        if i and not smaller[i - 1]:
            letter = text[i - 1]
            array[heads[letter]] = i - 1
            heads[letter] += 1
    ends = list(accumulate(counts))
    for i in reversed(array):
        if i and smaller[i - 1]:
            letter = text[i - 1]
            ends[letter] -= 1
            array[ends[letter]] = i - 1
    return np.array(array)


def _substring_ranks(text: np.ndarray, order: np.ndarray, size: np.ndarray) -> np.ndarray:
    """Ranks of the substrings that start at ``order`` (sorted); equal ones share a rank.

    ``size`` is by position, 0 for the last substring, which is like no other.
    """
    left, right = order[:-1], order[1:]
    same = (size[left] == size[right]) & (size[left] > 0)
    open_, at = np.flatnonzero(same), 0
    while len(open_):
        equal = text[left[open_] + at] == text[right[open_] + at]
        same[open_[~equal]] = False
        at += 1
        open_ = open_[equal & (size[left[open_]] > at)]
    return np.append(0, np.cumsum(~same))


def suffix_array(text: Sequence[int], letters: int = 256) -> np.ndarray:
    """Start positions of all suffixes of ``text`` (values 0 .. letters-1) in sorted order."""
    n = len(text)
    if n < 2:
        return np.arange(n)
    text = np.array(memoryview(text) if isinstance(text, bytes) else text, np.uint16 if letters <= 1 << 16 else np.int64)
    # A suffix compares with the next one as its first letter does with the next different one.
    changes = np.append(np.flatnonzero(text[1:] != text[:-1]), n - 1)
    rises = np.append(text[changes[:-1]] < text[changes[:-1] + 1], False)
    smaller = np.repeat(rises, np.diff(changes, prepend=-1))
    counts = np.bincount(text, minlength=letters)
    leftmost = np.flatnonzero(smaller[1:] & ~smaller[:-1]) + 1
    induce = _induce_buckets if n >= _BULK * np.count_nonzero(counts) else _induce_suffixes
    if len(leftmost) > 1:
        size = np.full(n, -1)
        size[leftmost] = np.append(np.diff(leftmost) + 1, 0)
        order = induce(text, smaller, counts, leftmost)
        order = order[size[order] >= 0]
        ranks = _substring_ranks(text, order, size)
        if ranks[-1] + 1 < len(order):
            size[order] = ranks
            order = leftmost[suffix_array(size[leftmost], int(ranks[-1]) + 1)]
        leftmost = order
    return induce(text, smaller, counts, leftmost)


def common_prefixes(text: Sequence[int], array: Sequence[int]) -> np.ndarray:
    """By text position: how much each suffix shares with the one sorted before it.

    Where a suffix and the one before it follow the same letter, the value is
    that of the position before less one.  Only the others are compared letter by
    letter, and together those are short.
    """
    n = len(text)
    text = np.array(memoryview(text) if isinstance(text, bytes) else text, np.int64)
    array = np.asarray(array, np.int64)
    before = np.full(n, -1)
    before[array[1:]] = array[:-1]
    follows = np.zeros(n, bool)
    follows[1:] = (before[1:] > 0) & (text[:-1] == text[before[1:] - 1])
    starts = np.flatnonzero(~follows)
    shared = np.zeros(n, np.int64)
    open_, at = starts[before[starts] >= 0], 0
    while len(open_):
        open_ = open_[np.maximum(open_, before[open_]) + at < n]
        open_ = open_[text[open_ + at] == text[before[open_] + at]]
        at += 1
        shared[open_] = at
    positions = np.arange(n)
    last = np.maximum.accumulate(np.where(follows, 0, positions))
    return shared[last] - (positions - last)
