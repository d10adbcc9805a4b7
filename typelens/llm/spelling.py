"""Undo disguised spelling by decoding what was written as a noisy copy of plain text.

Look-alike signs for letters, stretched letters and letters set apart open a
lattice of possible readings. A model of three characters, counted over a corpus,
weighs them, and the Viterbi path through the lattice is the restored text.
"""

from __future__ import annotations

from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from typelens.llm.tokens import blocks_of, string_buffers

# Signs that stand for letters.
LOOKALIKES = {"0": "o", "1": "il", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "9": "g",
              "@": "a", "$": "s", "!": "i", "|": "il", "+": "t"}

# Signs between letters that are set apart.
SEPARATORS = " .-_*"

# Separators in a row that still set letters of one word apart.
MAX_APART = 3

# Cost in nats of what a writer does to plain text: put a sign for a letter, stretch a letter, set letters apart.
SIGN, STRETCH, APART = 1.0, 0.5, 1.0

# Cost of reading a double letter as a single one; most double letters are meant, unless most letters of a word are double.
DOUBLED = 12.0

# Cost of a sign that stands for itself inside a disguised word.
LITERAL = 6.0

# Readings remembered per worker; beyond it the memory starts anew.
MAX_REMEMBERED = 500_000

# Classes of characters: 0 for all that is no letter, 1 to 26 for a to z, 27 for other letters.
N_CLASSES = 28
_CLASS = np.zeros(256, np.int32)
_CLASS[0x80:] = 27
for _case in ("a", "A"):
    _CLASS[ord(_case):ord(_case) + 26] = np.arange(1, 27)

_SIGN = np.zeros(256, bool)
_SIGN[[ord(c) for c in LOOKALIKES]] = True
# Signs that often just end a word.
_POINT = np.zeros(256, bool)
_POINT[ord("!")] = True
_SEPARATOR = np.zeros(256, bool)
_SEPARATOR[[ord(c) for c in SEPARATORS]] = True
_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True


def _count(batches):
    total = np.zeros(N_CLASSES**3, np.int64)
    for batch in batches:
        data, offsets = string_buffers(batch.column("text"))
        for first, last in blocks_of(offsets):
            c = _CLASS[data[offsets[first]:offsets[last]]]
            total += np.bincount((c[:-2] * N_CLASSES + c[1:-1]) * N_CLASSES + c[2:], minlength=len(total))
    seen = np.flatnonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], ["run", "n"])


def count_characters(texts: DataFrame) -> np.ndarray:
    """How often each run of three character classes stands in the ``text`` column."""
    counts = np.zeros(N_CLASSES**3)
    runs = texts.select("text").mapInArrow(_count, "run long, n long").groupBy("run").agg(F.sum("n"))
    for run, n in runs.collect():
        counts[run] = n
    return counts.reshape(N_CLASSES, N_CLASSES, N_CLASSES)


def _suspects(data: np.ndarray) -> list[tuple[int, int]]:
    """Ranges of bytes that may be disguised: words with a sign next to a letter, a letter three times or two
    letters twice in a row, or a separator between letters, and rows of at least three single letters or signs
    set apart by one separator, up to three times each."""
    if len(data) < 5:
        return []
    kind = _CLASS[data]
    letter = kind > 0
    plain = letter & (kind < 27)
    marks = np.zeros(len(data), bool)
    marks[:-1] = _SIGN[data[:-1]] & plain[1:]
    marks[1:] |= _SIGN[data[1:]] & ~_POINT[data[1:]] & plain[:-1]
    marks[1:-1] |= _SEPARATOR[data[1:-1]] & ~_SPACE[data[1:-1]] & plain[:-2] & plain[2:]
    twice = plain[:-1] & (kind[:-1] == kind[1:])
    marks[:-2] |= twice[:-1] & twice[1:]
    marks[:-3] |= twice[:-2] & twice[2:]
    at = np.flatnonzero(marks)
    spaces = np.concatenate([[-1], np.flatnonzero(_SPACE[data]), [len(data)]])
    next_space = np.searchsorted(spaces, at)
    ranges = set(zip((spaces[next_space - 1] + 1).tolist(), spaces[next_space].tolist()))

    inked = letter | _SIGN[data]
    alone = plain | _SIGN[data]
    alone[1:] &= ~inked[:-1]
    alone[:-1] &= ~inked[1:]
    single = np.flatnonzero(alone)
    gaps = np.diff(single)
    linked = gaps <= MAX_APART + 1
    for step in range(1, MAX_APART + 1):
        between = np.minimum(single[:-1] + step, len(data) - 1)
        linked &= (gaps <= step) | (_SEPARATOR[data[between]] & (data[between] == data[single[:-1] + 1]))
    edges = np.diff(linked.astype(np.int8), prepend=0, append=0)
    first, last = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)
    long = last - first >= 2
    ranges.update(zip(single[first[long]].tolist(), (single[last[long]] + 1).tolist()))
    joined: list[tuple[int, int]] = []
    for start, end in sorted(ranges):
        if joined and start < joined[-1][1]:
            joined[-1] = joined[-1][0], max(end, joined[-1][1])
        else:
            joined.append((start, end))
    return joined


class Speller:
    """Finds the likeliest plain text behind disguised spelling."""

    def __init__(self, counts: np.ndarray):
        one = (counts.sum(axis=(0, 1)) + 1) / (counts.sum() + N_CLASSES)
        pairs = counts.sum(axis=0)
        two = (pairs + 5 * one) / (pairs.sum(axis=1, keepdims=True) + 5)
        three = (counts + 5 * two) / (counts.sum(axis=2, keepdims=True) + 5)
        self._cost = (-np.log(three)).tolist()
        self._known: dict[bytes, bytes] = {}

    @staticmethod
    def _readings(sign: str, times: int, stretched: bool) -> list[tuple[str, float]]:
        """What ``times`` copies of ``sign`` in a row may stand for, and at what cost; ``stretched`` if doubling means nothing."""
        if sign.isalpha():
            if times == 1:
                return [(sign, 0.0)]
            stretched |= times > 2
            return [(2 * sign, STRETCH if stretched else 0.0), (sign, STRETCH if stretched else DOUBLED)]
        # Digits form numbers, so several of them stand for themselves as easily as one.
        literal = LITERAL if sign.isdigit() else LITERAL * times
        readings = [(times * sign, literal if sign in LOOKALIKES else 0.0)]
        readings += [(letter * min(times, 2), SIGN) for letter in LOOKALIKES.get(sign, "")]
        if sign in SEPARATORS:
            readings.append(("", APART))
        return readings

    def decode(self, written: str) -> str:
        """The likeliest reading, in lower case."""
        paths = {(0, 0): (0.0, None)}
        runs = [(sign, sum(1 for _ in copies)) for sign, copies in groupby(written.lower())]
        letters = [times for sign, times in runs if sign.isalpha()]
        stretched = len(letters) > 2 and 3 * sum(times > 1 for times in letters) > 2 * len(letters)
        for sign, times in runs:
            reached: dict = {}
            for reading, cost in self._readings(sign, times, stretched):
                # Signs other than letters weigh once, however many there are.
                kinds = [ord(c) - 96 if "a" <= c <= "z" else 27 if c.isalpha() else 0 for c in reading]
                kinds = kinds if any(kinds) else kinds[:1]
                for (a, b), (total, path) in paths.items():
                    total += cost
                    for c in kinds:
                        total += self._cost[a][b][c]
                        a, b = b, c
                    if (a, b) not in reached or total < reached[a, b][0]:
                        reached[a, b] = total, (reading, path)
            paths = reached
        _, path = min(((total + self._cost[a][b][0], path) for (a, b), (total, path) in paths.items()), key=lambda x: x[0])
        parts = []
        while path:
            parts.append(path[0])
            path = path[1]
        return "".join(reversed(parts))

    def restore(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """UTF-8 bytes and offsets of the texts data[offsets[t]:offsets[t + 1]] with all disguise undone."""
        # A byte of white space between texts keeps words of different texts apart.
        n = np.arange(len(offsets))
        apart = np.insert(data, offsets[1:], 10)
        ends = offsets + n
        changes, parts, at = [], [], 0
        for start, end in _suspects(apart):
            piece = apart[start:end].tobytes()
            restored = self._known.get(piece)
            if restored is None:
                restored = self.decode(piece.decode("utf-8", "replace")).encode()
                if len(self._known) >= MAX_REMEMBERED:
                    self._known.clear()
                self._known[piece] = restored
            parts += [apart[at:start].tobytes(), restored]
            changes.append((end, len(restored) - len(piece)))
            at = end
        if changes:
            parts.append(apart[at:].tobytes())
            apart = np.frombuffer(b"".join(parts), np.uint8)
            places, growth = np.array(changes).T
            ends = ends + np.concatenate([[0], np.cumsum(growth)])[np.searchsorted(places, ends, "right")]
        return apart, ends


def restore_spelling(texts: pa.Array, speller: Speller) -> list[str]:
    """The texts of a string column with disguised spelling undone; null is empty."""
    data, ends = speller.restore(*string_buffers(texts))
    return [data[a:b].tobytes()[:-1].decode("utf-8", "replace") for a, b in zip(ends[:-1], ends[1:])]
