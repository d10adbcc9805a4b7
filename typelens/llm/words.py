"""Words of whole Arrow columns of text as arrays of 64-bit hashes.

Works on the UTF-8 bytes of many texts at once, so the cost per word is a few
numpy operations on long arrays and no Python object is made for a word. The
separators are ASCII, so a byte is either part of a word or not, whatever the
characters around it.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

# Words are what stands between ASCII white space.
NOT_SPACE = np.ones(256, bool)
NOT_SPACE[[0x20, *range(0x09, 0x0E)]] = False

# Words are runs of ASCII letters and digits and of everything outside ASCII.
LETTERS_DIGITS = np.zeros(256, bool)
LETTERS_DIGITS[0x80:] = True
for _first, _last in (("0", "9"), ("A", "Z"), ("a", "z")):
    LETTERS_DIGITS[ord(_first):ord(_last) + 1] = True

_STEP = np.uint64(0x9E3779B97F4A7C15)
_CHUNK = 1 << 20

# Bytes hashed at once: few enough that all arrays over them stay in a core's own cache.
_CACHED = 1 << 14


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every output bit depends on every input bit; one to one."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


_BYTE = mix((np.arange(256, dtype=np.uint64) + np.uint64(1)) * _STEP)
_LOWERED = _BYTE.copy()
_LOWERED[ord("A"):ord("Z") + 1] = _BYTE[ord("a"):ord("z") + 1]

_BASE = int(_STEP) | 1
_INVERSE = pow(_BASE, -1, 1 << 64)
_tables: dict[int, np.ndarray] = {}


def _powers(base: int, n: int) -> np.ndarray:
    """base^0 ... base^(n-1) modulo 2^64, or more of them."""
    have = _tables.get(base)
    if have is None or len(have) < n:
        size = max(_CHUNK + 1, n)
        steps = np.full(size, base, np.uint64)
        steps[0] = 1
        have = np.multiply.accumulate(steps)
        if size <= 4 * _CHUNK:  # longer tables serve one giant word and are not kept
            _tables[base] = have
    return have


def distinct(values: np.ndarray) -> np.ndarray:
    """The different values in ascending order; much faster than np.unique on short arrays."""
    ordered = np.sort(values)
    new = np.ones(len(ordered), bool)
    np.not_equal(ordered[1:], ordered[:-1], out=new[1:])
    return ordered[new]


def places(ordered: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Like np.searchsorted, but looks up the values in their own order, which spares the cache."""
    order = np.argsort(values)
    found = np.empty(len(values), np.int64)
    found[order] = np.searchsorted(ordered, values[order])
    return found


@dataclass
class Words:
    """Words of several texts: their bytes are data[starts[i]:ends[i]], text t has words
    of_text[t]:of_text[t + 1]."""

    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    of_text: np.ndarray


def find_words(data: np.ndarray, offsets: np.ndarray, is_word: np.ndarray = NOT_SPACE,
               lower: bool = False) -> Words:
    """Words of the texts data[offsets[t]:offsets[t + 1]]; ``lower`` ignores the case of A-Z."""
    inside = np.zeros(len(data) + 1, bool)
    inside[:-1] = is_word[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    at = offsets[:-1]
    begins[at] = inside[at]
    ends_at = ~inside
    ends_at[offsets] = True
    ends_at[1:] &= inside[:-1]
    ends_at[0] = False
    starts, ends = np.flatnonzero(begins), np.flatnonzero(ends_at)
    hashes = np.empty(len(starts), np.uint64)
    table = _LOWERED if lower else _BYTE
    first = 0
    while first < len(starts):
        base = starts[first]
        last = max(first + 1, int(np.searchsorted(ends, base + _CACHED, "right")))
        size = int(ends[last - 1] - base)
        sums = np.zeros(size + 1, np.uint64)
        np.cumsum(table[data[base:base + size]] * _powers(_BASE, size)[:size], out=sums[1:])
        s, e = starts[first:last] - base, ends[first:last] - base
        hashes[first:last] = (sums[e] - sums[s]) * _powers(_INVERSE, size)[s]
        first = last
    return Words(starts, ends, mix(hashes), np.searchsorted(starts, offsets))


def windows(hashes: np.ndarray, k: int) -> np.ndarray:
    """Hash of every run of k consecutive values: entry i covers hashes[i:i + k].

    Joins the hashes of runs of 1, 2, 4, ... values, so the work grows with
    the logarithm of k. Runs that cross texts are for the caller to leave out.
    """
    n = len(hashes) - k + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    power, size, out, covered = hashes, 1, None, 0
    while True:
        if k & size:
            out = power[:n].copy() if out is None else mix(out * _STEP + power[covered:covered + n])
            covered += size
        if covered == k:
            return out
        power = mix(power[:-size] * _STEP + power[size:])
        size *= 2


class RangeHashes:
    """Hashes of ranges of a list of hashes; a part can be taken out of a range by subtraction."""

    def __init__(self, hashes: np.ndarray):
        self._sums = np.zeros(len(hashes) + 1, np.uint64)
        np.cumsum(hashes * _powers(_BASE, len(hashes))[:len(hashes)], out=self._sums[1:])

    def between(self, first: np.ndarray, last: np.ndarray, origin: np.ndarray) -> np.ndarray:
        """Hash of the values first:last by their distance from ``origin``; no origin is after its last value."""
        return (self._sums[last] - self._sums[first]) * _powers(_INVERSE, len(self._sums))[origin]


def starts_inside(of_text: np.ndarray, k: int) -> np.ndarray:
    """Whether the run of k words from each word stays in its text; as many entries as windows()."""
    n = int(of_text[-1]) - k + 1
    if n <= 0:
        return np.zeros(0, bool)
    lengths = np.diff(of_text)
    left = np.repeat(of_text[1:], lengths)[:n] - np.arange(n)
    return left >= k
