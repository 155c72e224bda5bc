"""Classes of equal substrings, by deep-shallow suffix sorting.

Suffixes are first sorted to a shallow depth, word by word.  Groups that still share their prefix, as copies
do for long, go into blind tries: each node compares its suffixes with one of them and branches only where they
first differ, so long common prefixes are never sorted.
"""

from __future__ import annotations

import numpy as np

#: Bytes compared at once, and how many such words the shallow sort looks at.
WORD, SHALLOW = 8, 2


def words_at(data: np.ndarray) -> np.ndarray:
    """For every place in ``data`` but the last few, the eight bytes from there as one number."""
    return np.ndarray((len(data) - WORD + 1,), ">u8", np.ascontiguousarray(data), strides=(1,)).astype(np.uint64)


def group_starts(*keys: np.ndarray) -> np.ndarray:
    """Whether each place of sorted keys begins a new group."""
    new = np.zeros(len(keys[0]), bool)
    new[:1] = True
    for key in keys:
        new[1:] |= key[1:] != key[:-1]
    return new


def first_equal(data: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """For each of the substrings of ``length`` bytes at ``starts``, the number of the first that equals it."""
    words = words_at(data)
    steps = [*range(0, length - WORD, WORD), length - WORD]
    out = np.arange(len(starts))
    # Multikey sort: by the first word, and by the next one among those that tie.
    order = np.argsort(words[starts], kind="stable")
    new = group_starts(words[starts[order]])
    for step in steps[1:SHALLOW]:
        group = np.cumsum(new) - 1
        tied = np.flatnonzero(np.bincount(group)[group] > 1)
        order, group = order[tied], group[tied]
        key = words[starts[order] + step]
        again = np.lexsort((key, group))
        order, new = order[again], group_starts(group[again], key[again])
    # Blind tries: what differs from a group's first suffix goes on by the word where it does.
    while len(order):
        group = np.cumsum(new) - 1
        tied = np.bincount(group)[group] > 1
        order, new = order[tied], new[tied]
        if not len(order):
            break
        group = np.cumsum(new) - 1
        pivot = order[np.flatnonzero(new)][group]
        differs, branch = np.full(len(order), len(steps), np.int64), np.zeros(len(order), np.uint64)
        open_ = np.flatnonzero(order != pivot)
        for depth, step in enumerate(steps):
            mine = words[starts[order[open_]] + step]
            off = mine != words[starts[pivot[open_]] + step]
            differs[open_[off]], branch[open_[off]] = depth, mine[off]
            open_ = open_[~off]
        same = differs == len(steps)
        out[order[same]] = pivot[same]
        order, group, differs, branch = (x[~same] for x in (order, group, differs, branch))
        again = np.lexsort((order, branch, differs, group))
        order, new = order[again], group_starts(group[again], differs[again], branch[again])
    return out
