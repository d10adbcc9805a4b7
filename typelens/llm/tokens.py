"""Exact token ids of whole Arrow columns of text, fast enough for a corpus.

A byte-pair tokenizer first cuts a text at places that depend only on a few
neighbouring characters, then merges inside each piece. A text cut at such
places therefore has the ids of its pieces, one after the other. Words recur,
so each distinct piece is encoded once per worker and looked up afterwards.
"""

from __future__ import annotations

import ctypes
import os

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from typelens.llm.words import find_words, places

os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")

# Pieces remembered per worker; beyond it those that did not come back are forgotten.
MAX_REMEMBERED = 1_500_000

# Bytes encoded at once; only a single longer text exceeds it.
BLOCK_BYTES = 12 << 20

_SPACE, _WHITE, _ALNUM, _POINT = 1, 2, 4, 8
_ANY_BYTE = np.ones(256, bool)


def _byte_kinds() -> np.ndarray:
    kinds = np.zeros(256, np.uint8)
    kinds[32] = _SPACE | _WHITE
    kinds[[9, 10, 11, 12, 13, 28, 29, 30, 31]] = _WHITE
    for first, last in (("0", "9"), ("A", "Z"), ("a", "z")):
        kinds[ord(first):ord(last) + 1] = _ALNUM
    # No "|", "<" or ">": they are part of the special tokens' own strings.
    kinds[[ord(c) for c in ".,!?;:*$#%&()"]] = _POINT
    return kinds


_KINDS = _byte_kinds()


def safe_cuts(data: np.ndarray) -> np.ndarray:
    """Positions in UTF-8 bytes at which a text can be cut without changing its ids.

    Before a space that follows something other than white space, and between
    an ASCII letter or digit and a punctuation mark. Where the character before
    a space could be white space outside ASCII, there is no cut.
    """
    kinds = _KINDS[data]
    before, here = kinds[:-1], kinds[1:]
    cut = ((here & _SPACE) != 0) & ((before & _WHITE) == 0)
    cut |= ((here & _POINT) != 0) & ((before & _ALNUM) != 0)
    at = np.flatnonzero(cut) + 1
    wide = data[at - 1] >= 0x80
    if wide.any():
        second, third = data[np.maximum(at - 2, 0)], data[np.maximum(at - 3, 0)]
        at = at[~(wide & ((second == 0xC2) | ((third >= 0xE1) & (third <= 0xE3))))]
    return at


def string_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes and int64 offsets (one more than texts) of a string column; null is empty."""
    if texts.null_count:
        texts = pc.fill_null(texts, "")
    texts = texts.cast(pa.large_string())
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def then_release(batches):
    """Pass on ``batches``, then give memory that this process no longer uses back to the system.

    A worker lives on after its task, next to those of other tasks, and its allocators keep what
    they once had: after texts were encoded, more than half of its memory.
    """
    yield from batches
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim:
        trim(0)


def tokenizer_definition(name: str, folder: str | None = None) -> str:
    """JSON text of tokenizer file ``name`` in ``folder``, by default the one TOKENIZER_DIR names.

    Read where the job is planned, so that executors need no copy of the file.
    """
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def blocks_of(offsets: np.ndarray, most: int = BLOCK_BYTES):
    """Yield (first, last) ranges of texts of at most ``most`` bytes together, one text at least."""
    first, n = 0, len(offsets) - 1
    while first < n:
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + most, "right")) - 1)
        yield first, last
        first = last


class TextEncoder:
    """Encodes string columns to the ids that a ``tokenizers`` definition (its JSON text) gives."""

    _loaded: dict[str, "TextEncoder"] = {}

    def __init__(self, definition: str):
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_str(definition)
        self._pieces = pa.array([], pa.large_binary())
        self._starts = np.zeros(1, np.int64)
        self._ids = np.zeros(0, np.uint32)
        self._came_back = np.zeros(0, bool)
        # Hashes of the pieces in ascending order, and which piece each is of.
        self._hashes = np.zeros(0, np.uint64)
        self._of_hash = np.zeros(0, np.int64)

    @classmethod
    def load(cls, definition: str) -> "TextEncoder":
        """The encoder of this worker process, with what it remembers from earlier tasks."""
        if definition not in cls._loaded:
            cls._loaded.clear()
            cls._loaded[definition] = cls(definition)
        return cls._loaded[definition]

    def _forget(self) -> None:
        """Drop the pieces that did not come back since they were learnt or since the last time."""
        keep, lengths = self._came_back, np.diff(self._starts)
        self._pieces = self._pieces.filter(pa.array(keep))
        self._starts = np.concatenate([[0], np.cumsum(lengths[keep])])
        self._ids = self._ids[np.repeat(keep, lengths)]
        kept = keep[self._of_hash]
        self._hashes, self._of_hash = self._hashes[kept], (np.cumsum(keep) - 1)[self._of_hash[kept]]
        self._came_back = np.zeros(len(self._pieces), bool)

    def _look_up(self, pieces: pa.Array) -> np.ndarray:
        """Index of each distinct piece in the remembered ones, after learning new ones."""
        if len(self._pieces) + len(pieces) > MAX_REMEMBERED:
            self._forget()
        hashes = find_words(*string_buffers(pieces), _ANY_BYTE).hashes
        where, is_new = np.zeros(len(pieces), np.int64), np.ones(len(pieces), bool)
        if len(self._pieces):
            where = self._of_hash[np.minimum(places(self._hashes, hashes), len(self._hashes) - 1)]
            is_new = pc.not_equal(self._pieces.take(pa.array(where)), pieces).to_numpy(zero_copy_only=False)
            self._came_back[where[~is_new]] = True
        new = pieces.filter(pa.array(is_new))
        if not len(new):
            return where
        encoded = [e.ids for e in self._tokenizer.encode_batch_fast(
            new.cast(pa.large_string()).to_pylist(), add_special_tokens=False)]
        lengths = np.fromiter(map(len, encoded), np.int64, len(encoded))
        flat = np.fromiter((i for ids in encoded for i in ids), np.uint32, int(lengths.sum()))
        numbers = len(self._pieces) + np.arange(len(new))
        where = np.where(is_new, 0, where)
        where[is_new] = numbers
        order = np.argsort(hashes[is_new])
        hashes = hashes[is_new][order]
        at = np.searchsorted(self._hashes, hashes)
        self._hashes, self._of_hash = np.insert(self._hashes, at, hashes), np.insert(self._of_hash, at, numbers[order])
        self._pieces = pa.concat_arrays([self._pieces, new])
        self._starts = np.concatenate([self._starts, self._starts[-1] + np.cumsum(lengths)])
        self._ids = np.concatenate([self._ids, flat])
        self._came_back = np.concatenate([self._came_back, np.zeros(len(new), bool)])
        return where

    def encode(self, data: np.ndarray, offsets: np.ndarray, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids (uint32) of all texts, each followed by ``end_id``, and the texts' offsets in them."""
        n = len(offsets) - 1
        if not len(data):
            return np.full(n, end_id, np.uint32), np.arange(n + 1)
        cuts = np.zeros(len(data) + 1, bool)
        cuts[safe_cuts(data)] = True
        cuts[offsets] = True
        bounds = np.flatnonzero(cuts)
        pieces = pa.LargeBinaryArray.from_buffers(
            pa.large_binary(), len(bounds) - 1, [None, pa.py_buffer(bounds), pa.py_buffer(np.ascontiguousarray(data))])
        distinct = pieces.dictionary_encode()
        known = self._look_up(distinct.dictionary)[distinct.indices.to_numpy()]
        starts, lengths = self._starts[known], self._starts[known + 1] - self._starts[known]
        ends = np.cumsum(lengths)
        per_text = np.concatenate([[0], ends])[np.searchsorted(bounds, offsets)]
        taken = np.arange(ends[-1]) + np.repeat(starts - ends + lengths, lengths)
        out_offsets = per_text + np.arange(n + 1)
        out = np.empty(int(out_offsets[-1]), np.uint32)
        is_id = np.ones(len(out), bool)
        is_id[out_offsets[1:] - 1] = False
        out[is_id] = self._ids[taken]
        out[~is_id] = end_id
        return out, out_offsets
