"""Hashes of the words of many texts at once, over Arrow buffers."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

BASE = np.uint64(0x9E3779B97F4A7C15)
BASE_INVERSE = np.uint64(pow(int(BASE), -1, 1 << 64))
#: Bytes of text hashed at once; the arrays in use are about forty times as large.
SLICE_BYTES = 1 << 19

SEPARATOR, WORD, SYMBOL = 0, 1, 2


def byte_kinds(symbols: bool) -> np.ndarray:
    """The kind of each byte: ASCII letters, digits and all of non-ASCII make words; white space and
    control characters separate; other ASCII characters are symbols, or separators too."""
    kinds = np.full(256, SYMBOL if symbols else SEPARATOR, np.uint8)
    kinds[:33] = kinds[127] = SEPARATOR
    for first, last in ((0x30, 0x39), (0x41, 0x5A), (0x61, 0x7A), (0x80, 0xFF)):
        kinds[first:last + 1] = WORD
    return kinds


def lower_case_bytes() -> np.ndarray:
    """Each byte, with A-Z as a-z."""
    folded = np.arange(256, dtype=np.uint8)
    folded[0x41:0x5B] += 32
    return folded


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all their bits."""
    with np.errstate(over="ignore"):
        x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
        x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
        return x ^ (x >> np.uint64(31))


@lru_cache(maxsize=2)
def powers_up_to(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


def powers(base: np.uint64, n: int) -> np.ndarray:
    """The first ``n`` powers, modulo 2**64; those for slices of the usual size are kept."""
    return powers_up_to(int(base), max(n, 2 * SLICE_BYTES))[:n]


def text_slices(texts: pa.Array, size: int = SLICE_BYTES) -> Iterator[tuple[int, pa.Array]]:
    """Runs of whole texts of about ``size`` bytes, each with the number of its first text."""
    ends = np.frombuffer(texts.buffers()[1], np.int32 if texts.type == pa.string() else np.int64)
    ends = ends[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(ends, ends[first] + size, "right")) - 1)
        yield first, texts.slice(first, last - first)
        first = last


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts in a row, and where each begins, with the end last.  Nulls are empty."""
    texts = texts.fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], np.int32 if texts.type == pa.string() else np.int64)
    offsets = offsets[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    data = np.frombuffer(texts.buffers()[2], np.uint8) if texts.buffers()[2] else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def token_hashes(texts: pa.Array, kinds: np.ndarray, folded: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The 64-bit hash of every token in order, and how many tokens each text has.

    A token is a run of bytes of one kind other than a separator, after ``folded`` is applied.
    """
    data, offsets = text_bytes(texts)
    if not len(data):
        return np.zeros(0, np.uint64), np.zeros(len(texts), np.int64)
    kind = kinds[data]
    change = np.empty(len(data) + 1, bool)
    change[0] = change[-1] = True
    np.not_equal(kind[1:], kind[:-1], out=change[1:-1])
    change[offsets] = True
    edges = np.flatnonzero(change)
    starts, ends = edges[:-1], edges[1:]
    held = kind[starts] != SEPARATOR
    starts, ends = starts[held], ends[held]
    with np.errstate(over="ignore"):
        sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum((folded[data].astype(np.uint64) + np.uint64(1)) * powers(BASE, len(data)), out=sums[1:])
        hashes = mix((sums[ends] - sums[starts]) * powers(BASE_INVERSE, len(data))[starts])
    return hashes, np.diff(np.searchsorted(starts, offsets))


def runs_of(hashes: np.ndarray, counts: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every ``n`` consecutive tokens within a text, and how many each text has.  A text of
    fewer tokens, but not none, has one: of all its tokens."""
    weights = mix(np.arange(1, n + 1, dtype=np.uint64)) | np.uint64(1)
    padded = np.concatenate([hashes, np.zeros(n, np.uint64)])
    firsts = np.cumsum(counts) - counts
    left = np.repeat(firsts + counts, counts) - np.arange(len(hashes))
    out = np.zeros(len(hashes), np.uint64)
    with np.errstate(over="ignore"):
        for k in range(n):
            out += np.where(left > k, padded[k:k + len(hashes)], np.uint64(0)) * weights[k]
    made = np.where(counts >= n, counts - n + 1, np.minimum(counts, 1))
    keep = np.arange(len(hashes)) - np.repeat(firsts, counts) < np.repeat(made, counts)
    return mix(out[keep]), made
