"""Words, lines and their 64-bit hashes for whole Arrow batches of texts.

Spark hands a task its texts as Arrow string arrays.  The functions here work
on the UTF-8 bytes of such an array at once, so the cost per text is a few
array passes and no Python object is made per word.  Batches are cut into
slices of about 128 KB, which bounds the memory of the passes; only a
single text longer than that makes a larger slice.

A segment (a word, a line) is hashed as a polynomial over its bytes modulo
2**64 and then mixed.  Two different segments collide with a chance of about
2**-64.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# White space that separates words: space and the controls 9 to 13.
SPACE = np.zeros(256, bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True
# A-Z mapped to a-z; every other byte stays.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

SLICE_BYTES = 1 << 17
_BASE = 0x9E3779B97F4A7C15
_CODES = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64)
_powers = np.ones(1, np.uint64)
_inverses = np.ones(1, np.uint64)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every bit of ``h`` over the whole 64-bit word."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers 0 to n - 1 of the polynomial's base and of its inverse."""
    global _powers, _inverses
    if len(_powers) < n:
        size = max(n, SLICE_BYTES * 2)
        for name, base in (("_powers", _BASE), ("_inverses", pow(_BASE, -1, 1 << 64))):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            globals()[name] = np.cumprod(steps, dtype=np.uint64)
    return _powers, _inverses


def segment_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash ``values[start:end]`` for each pair of bounds; ``values`` is uint64."""
    powers, inverses = _power_tables(len(values) + 1)
    total = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * powers[:len(values)], out=total[1:])
    return mix((total[ends] - total[starts]) * inverses[starts] + (ends - starts).astype(np.uint64))


def range_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum ``values`` between consecutive bounds; an empty range sums to 0."""
    total = np.zeros(len(values) + 1, values.dtype if values.dtype == np.uint64 else np.int64)
    np.cumsum(values, out=total[1:])
    return total[bounds[1:]] - total[bounds[:-1]]


class Texts:
    """The bytes of a slice of texts; NULL counts as empty."""

    def __init__(self, texts: pa.Array, lower: bool = False):
        texts = pc.fill_null(texts, "")
        wide = pa.types.is_large_string(texts.type)
        _, offsets, data = texts.buffers()
        if len(texts):
            bounds = np.frombuffer(offsets, np.int64 if wide else np.int32)
            bounds = bounds[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
        else:
            bounds = np.zeros(1, np.int64)
        whole = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
        self.bytes = whole[bounds[0]:bounds[-1]]
        if lower:
            self.bytes = LOWER[self.bytes]
        self.bounds = bounds - bounds[0]

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def words(self, breaks: np.ndarray = SPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start and end of every word, and each text's first word (one bound more than texts).

        ``breaks`` marks the bytes between words.
        """
        inside = ~breaks[self.bytes]
        opens, closes = inside.copy(), inside.copy()
        opens[1:] &= ~inside[:-1]
        closes[:-1] &= ~inside[1:]
        cuts = self.bounds[1:-1]
        first, last = cuts[cuts < len(inside)], cuts[cuts > 0] - 1
        opens[first] = inside[first]
        closes[last] = inside[last]
        starts = np.flatnonzero(opens)
        return starts, np.flatnonzero(closes) + 1, np.searchsorted(starts, self.bounds)

    def lines(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        r"""Start and end of every \n-separated line, and each text's first line."""
        breaks = np.flatnonzero(self.bytes == 10)
        per_text = np.searchsorted(breaks, self.bounds)
        first = per_text + np.arange(len(self.bounds))
        n = len(breaks) + len(self)
        starts, ends = np.zeros(n, np.int64), np.zeros(n, np.int64)
        opening = np.zeros(n, bool)
        opening[first[:-1]] = True
        starts[opening], starts[~opening] = self.bounds[:-1], breaks + 1
        closing = np.zeros(n, bool)
        closing[first[1:] - 1] = True
        ends[closing], ends[~closing] = self.bounds[1:], breaks
        return starts, ends, first

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return segment_hashes(_CODES[self.bytes], starts, ends)


def slices(texts: pa.Array) -> Iterator[pa.Array]:
    """Cut an array of texts into runs of about ``SLICE_BYTES``."""
    lengths = np.asarray(pc.fill_null(pc.binary_length(texts), 0), np.int64)
    begin = 0
    while begin < len(texts):
        size = np.cumsum(lengths[begin:begin + 4096])
        end = begin + max(1, int(np.searchsorted(size, SLICE_BYTES, "right")))
        yield texts.slice(begin, end - begin)
        begin = end


def window_hashes(words: np.ndarray, first: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash every run of ``width`` words inside one text.

    Returns the index of each run's first word and the hashes.
    """
    count = len(words) - width + 1
    if count <= 0:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    whole = np.ones(count, bool)
    for cut in first[1:-1]:
        whole[max(0, cut - width + 1):cut] = False
    h = np.zeros(count, np.uint64)
    for k in range(width):
        h = h * np.uint64(_BASE) + words[k:k + count]
    at = np.flatnonzero(whole)
    return at, mix(h[at])


def repeats_in_text(hashes: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Mark hashes that occur again in the same text, and one of each equal set.

    Returns two boolean arrays: ``repeated`` and ``distinct``.
    """
    keys = hashes ^ mix(text.astype(np.uint64) + np.uint64(1))
    order = np.argsort(keys)
    ranked = keys[order]
    same = ranked[1:] == ranked[:-1]
    repeated, distinct = np.zeros(len(keys), bool), np.zeros(len(keys), bool)
    repeated[order[1:][same]] = True
    repeated[order[:-1][same]] = True
    distinct[order] = np.concatenate((np.ones(min(1, len(keys)), bool), ~same))
    return repeated, distinct
