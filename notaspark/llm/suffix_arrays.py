"""Suffix arrays by induced sorting, with every scan done on whole arrays.

Suffixes are classed as smaller (S) or larger (L) than their successor. The
leftmost S suffixes of each run (LMS) split the text into short substrings, which
induced sorting orders and names. The string of names is then ranked, and one more
induced sort places all suffixes. An induced scan walks the buckets of first
bytes in order; all suffixes that one bucket places elsewhere move together.

The names are ranked by doubling instead of a recursive call: names are many, and
a scan by bucket would take one step for each.
"""

from __future__ import annotations

import numpy as np

_END = 255      # greatest byte; never part of UTF-8 text


def _classes(text: np.ndarray) -> np.ndarray:
    """Whether each suffix is smaller than the next; the last one counts as larger."""
    step = np.sign(np.diff(text.astype(np.int16)))
    at = np.flatnonzero(step)
    following = np.searchsorted(at, np.arange(len(text)))
    smaller = np.append(step[at] > 0, False)
    return smaller[following]


def _move(text: np.ndarray, chosen: np.ndarray, buckets: list[list[np.ndarray]], front: np.ndarray) -> None:
    """Append to their buckets those suffixes just before ``front`` that belong to the class scanned."""
    before = front[front > 0] - 1
    before = before[chosen[before]]
    if len(before) == 0:
        return
    first = text[before]
    order = np.argsort(first, kind="stable")
    before, counts = before[order], np.bincount(first, minlength=256)
    cuts = np.cumsum(counts)
    for byte in np.flatnonzero(counts):
        buckets[byte].append(before[cuts[byte] - counts[byte]:cuts[byte]])


def _induce(text: np.ndarray, smaller: np.ndarray, lms: np.ndarray) -> np.ndarray:
    """All suffixes in order, given the LMS suffixes in order."""
    larger = ~smaller
    first = text[lms]
    seeds = lms[np.argsort(first, kind="stable")]
    cuts = np.searchsorted(np.sort(first), np.arange(257))
    up: list[list[np.ndarray]] = [[] for _ in range(256)]
    # The last suffix is followed by nothing, which is smaller than any byte.
    up[text[-1]].append(np.array([len(text) - 1]))
    for byte in range(256):
        done = 0
        while done < len(up[byte]):
            front, done = up[byte][done:], len(up[byte])
            _move(text, larger, up, np.concatenate(front))
        _move(text, larger, up, seeds[cuts[byte]:cuts[byte + 1]])
    down: list[list[np.ndarray]] = [[] for _ in range(256)]
    for byte in range(255, -1, -1):
        done = 0
        while done < len(down[byte]):
            front, done = down[byte][done:], len(down[byte])
            _move(text, smaller, down, np.concatenate(front))
        if up[byte]:
            _move(text, smaller, down, np.concatenate(up[byte])[::-1])
    none = np.zeros(0, np.int64)
    return np.concatenate([x for byte in range(256)
                           for x in (*up[byte], np.concatenate([none, *down[byte]])[::-1])])


def _name(text: np.ndarray, lms: np.ndarray, in_order: np.ndarray) -> np.ndarray:
    """Ranks of the LMS substrings, equal for equal ones, by position; ``in_order`` is sorted by substring."""
    ends = np.append(lms[1:], len(text) - 1) + 1
    length_at = np.zeros(len(text), np.int64)
    length_at[lms] = ends - lms
    a, b = in_order[:-1], in_order[1:]
    size = length_at[a]
    same = size == length_at[b]
    padded = np.append(text, np.zeros(8, np.uint8))
    word = np.ndarray(len(text) + 1, np.dtype("<u8"), padded.tobytes(), 0, (1,))
    going, offset = np.flatnonzero(same), 0
    while len(going):
        rest = size[going] - offset
        mask = np.where(rest >= 8, np.uint64(2**64 - 1),
                        (np.uint64(1) << (8 * np.minimum(rest, 7)).astype(np.uint64)) - np.uint64(1))
        differ = ((word[a[going] + offset] ^ word[b[going] + offset]) & mask) != 0
        same[going[differ]] = False
        offset += 8
        going = going[~differ & (rest > 8)]
    names = np.empty(len(text), np.int64)
    names[in_order] = np.concatenate(([0], np.cumsum(~same)))
    return names[lms]


def _rank(names: np.ndarray) -> np.ndarray:
    """Order of the suffixes of a string of names."""
    n, step, rank = len(names), 1, names.copy()
    order = np.argsort(rank, kind="stable")
    while True:
        # Only suffixes that share their rank need sorting on.
        sorted_rank = rank[order]
        new = np.concatenate(([True], sorted_rank[1:] != sorted_rank[:-1]))
        tied = ~(new & np.append(new[1:], True))
        if not tied.any():
            return order
        at = order[tied]
        after = np.where(at + step < n, np.append(rank, -1)[np.minimum(at + step, n)], -1)
        key = sorted_rank[tied] * (n + 1) + after + 1
        by_key = np.argsort(key, kind="stable")
        key, order[tied] = key[by_key], at[by_key]
        # A rank is the place of the first suffix that holds it.
        place = np.flatnonzero(tied)
        starts = np.concatenate(([True], key[1:] != key[:-1]))
        heads = place[np.maximum.accumulate(np.where(starts, np.arange(len(key)), 0))]
        rank[order] = np.maximum.accumulate(np.where(new, np.arange(n), 0))
        rank[order[tied]] = heads
        step *= 2


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Start positions of all suffixes of a byte array, in byte order."""
    if len(text) < 2:
        return np.arange(len(text))
    smaller = _classes(text)
    lms = np.flatnonzero(smaller[1:] & ~smaller[:-1]) + 1
    if len(lms) > 1:
        is_lms = np.zeros(len(text), bool)
        is_lms[lms] = True
        rough = _induce(text, smaller, lms)
        lms = lms[_rank(_name(text, lms, rough[is_lms[rough]]))]
    return _induce(text, smaller, lms)


def common_prefixes(text: np.ndarray, suffixes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each position, the suffix before it in order (-1: none) and their common prefix.

    Prefixes are permuted into text order, where one is at least the one before
    less 1, and exactly that unless the bytes before both suffixes differ. Only
    the latter are compared byte by byte.
    """
    n = len(text)
    previous = np.full(n, -1, np.int64)
    previous[suffixes[1:]] = suffixes[:-1]
    has = previous >= 0
    start = np.ones(n, bool)
    start[1:] = ~has[1:] | (previous[1:] == 0) | (text[:-1] != text[previous[1:] - 1])
    at = np.flatnonzero(start & has)
    length = np.zeros(n, np.int64)
    padded = np.append(text, np.zeros(8, np.uint8))
    word = np.ndarray(n + 1, np.dtype("<u8"), padded.tobytes(), 0, (1,))
    a, b, going = at.copy(), previous[at], np.arange(len(at))
    common = np.zeros(len(at), np.int64)
    while len(going):
        differ = word[np.minimum(a[going], n)] ^ word[np.minimum(b[going], n)]
        lowest = differ & (~differ + np.uint64(1))
        same = np.where(differ == 0, 8, (np.log2(np.maximum(lowest, 1).astype(np.float64)) // 8).astype(np.int64))
        room = n - np.maximum(a[going], b[going])
        common[going] += np.minimum(same, room)
        more = (same == 8) & (room > 8)
        going = going[more]
        a[going] += 8
        b[going] += 8
    length[at] = common
    head = np.maximum.accumulate(np.where(start, np.arange(n), 0))
    return previous, np.where(has, length[head] - (np.arange(n) - head), 0)
