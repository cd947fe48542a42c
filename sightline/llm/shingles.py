"""Hashes of words and word shingles, computed for many texts at once.

Words are runs of characters other than space, tab, line feed, vertical tab, form
feed and carriage return; the letters A to Z count as lower case. A text's
shingles are its runs of five words; a text with fewer words has one shingle, the
whole sequence, and a text without words has none.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SHINGLE_WORDS = 5
#: Bytes of text that are hashed in one go, unless a single text is longer. The arrays this takes fit a core's cache.
SLICE_BYTES = 1 << 18

_SPACES = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
_LOWER = np.where((np.arange(256) >= 65) & (np.arange(256) <= 90), np.arange(256) + 32, np.arange(256))
#: Hash values of single bytes, and the same with A to Z as lower case.
EXACT_VALUES = np.random.Generator(np.random.PCG64(5)).integers(0, 1 << 64, 256, dtype=np.uint64)
_BYTE_VALUES = EXACT_VALUES[_LOWER]
_PLACES = np.random.Generator(np.random.PCG64(6)).integers(0, 1 << 63, SHINGLE_WORDS + 1, dtype=np.uint64) * 2 + 1
_BASE = 0xD1342543DE82EF93
_powers: dict[str, np.ndarray] = {}


def mixed(x: np.ndarray, seed: int = 0) -> np.ndarray:
    """Spread hashes evenly over 64 bits, in a different way for each ``seed``."""
    x = (x + np.uint64(seed * 0x9E3779B97F4A7C15 % 2**64)) * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(31)
    x *= np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(30))


def _power(name: str, base: int, n: int) -> np.ndarray:
    if len(_powers.get(name, ())) < n:
        steps = np.full(n, base % 2**64, dtype=np.uint64)
        steps[0] = 1
        _powers[name] = np.cumprod(steps, dtype=np.uint64)
    return _powers[name][:n]


def rolling(data: np.ndarray, values: np.ndarray = _BYTE_VALUES) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
    """A function that hashes the bytes of ``data`` from each start to each stop."""
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(values[data] * _power("up", _BASE, max(1, len(data)))[:len(data)], out=sums[1:])
    down = _power("down", pow(_BASE, -1, 2**64), len(data) + 1)
    return lambda starts, stops: mixed((sums[stops] - sums[starts]) * down[starts])


@dataclass(frozen=True)
class Words:
    """The words of several texts: their hashes, their places, and where each text's words begin.

    ``starts`` and ``stops`` are byte offsets into ``data``. The words of text i are
    those from ``bounds[i]`` to ``bounds[i + 1]``.
    """

    hashes: np.ndarray
    starts: np.ndarray
    stops: np.ndarray
    bounds: np.ndarray
    data: np.ndarray


def slices(texts: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cut a column of texts into ranges of limited size: first and last row, bytes, and row offsets.

    A null text counts as empty.
    """
    texts = texts.fill_null("").cast(pa.large_string())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + SLICE_BYTES, side="right")) - 1)
        yield first, last, data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first]
        first = last


def words(data: np.ndarray, offsets: np.ndarray, values: np.ndarray = _BYTE_VALUES) -> Words:
    """Find the words of the texts that lie in ``data`` at ``offsets``, and hash them by their bytes' ``values``."""
    inside = np.zeros(len(data) + 2, dtype=bool)
    inside[1:-1] = ~_SPACES[data]
    cuts = offsets[1:-1]
    begins = inside[1:] & ~inside[:-1]
    ends = inside[:-1] & ~inside[1:]
    split = cuts[inside[cuts] & inside[cuts + 1]]
    begins[split] = True
    ends[split] = True
    starts, stops = np.flatnonzero(begins), np.flatnonzero(ends)
    return Words(rolling(data, values)(starts, stops), starts, stops, np.searchsorted(starts, offsets), data)


def shingles(found: Words) -> tuple[np.ndarray, np.ndarray]:
    """The shingles of each text in order, repeats included, and the bounds between texts."""
    counts = np.diff(found.bounds)
    numbers = np.where(counts >= SHINGLE_WORDS, counts - SHINGLE_WORDS + 1, np.minimum(counts, 1))
    bounds = np.concatenate([[0], np.cumsum(numbers)])
    text = np.repeat(np.arange(len(counts)), numbers)
    first = found.bounds[:-1][text] + np.arange(bounds[-1]) - bounds[:-1][text]
    length = np.minimum(counts[text], SHINGLE_WORDS)
    padded = np.concatenate([found.hashes, np.zeros(SHINGLE_WORDS, dtype=np.uint64)])
    total = length.astype(np.uint64) * _PLACES[SHINGLE_WORDS]
    for place in range(SHINGLE_WORDS):
        total += np.where(place < length, padded[first + place], np.uint64(0)) * _PLACES[place]
    return mixed(total), bounds


def shingle_sets(found: Words) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles of each text, ascending, and the bounds between texts."""
    hashes, bounds = shingles(found)
    text = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    order = np.lexsort((hashes, text))
    hashes, text = hashes[order], text[order]
    keep = np.ones(len(hashes), dtype=bool)
    keep[1:] = (hashes[1:] != hashes[:-1]) | (text[1:] != text[:-1])
    return hashes[keep], np.searchsorted(text[keep], np.arange(len(bounds)))
