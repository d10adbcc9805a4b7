"""Name the language of a text by character models, one per language.

Each language has an interpolated Kneser-Ney model of four characters, kept in
sorted arrays of the character runs seen in any language. A text belongs to the
language whose model needs the fewest nats per character.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from typelens.llm.tokens import blocks_of, string_buffers

# Characters in a run, each in 16 bits of a key.
ORDER = 4

# Labelled documents per language to learn from; more are thinned to about this number by a hash of doc_id.
TRAIN_DOCS = 4000

DISCOUNT = 0.75

# Confidence is measured over at most so many characters, as those of a text depend on each other.
COUNTED_CHARS = 40

SPACE = 32


@cache
def _letters() -> np.ndarray:
    """For each code point of 16 bits its lower-case letter, or a space."""
    table = np.full(1 << 16, SPACE, np.uint16)
    for code in range(1 << 16):
        if chr(code).isalpha():
            table[code] = min(ord(chr(code).lower()[0]), 0xFFFF)
    return table


def letter_runs(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Keys of the ORDER characters up to each character, where each text's keys end, and its letters.

    Letters are lower-cased, and all between words is one space. A text starts and ends with spaces.
    """
    text = np.frombuffer(data.tobytes().decode("utf-8", "replace").encode("utf-32-le"), np.uint32)
    starts = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])[offsets]
    codes = _letters()[np.minimum(text, 0xFFFF)]
    for place in np.flatnonzero(text > 0xFFFF):
        if chr(text[place]).isalpha():
            codes[place] = text[place] & 0x7FFF | 0x8000
    blank = codes == SPACE
    keep = ~blank
    keep[1:] |= blank[1:] & ~blank[:-1]
    letters = np.diff(np.concatenate([[0], np.cumsum(~blank)])[starts])
    ends = np.concatenate([[0], np.cumsum(keep)])[starts]
    # Spaces before each text keep its runs apart from those of the text before.
    codes = np.insert(codes[keep], np.repeat(ends[:-1], ORDER - 1), SPACE)
    ends = ends[1:] + (ORDER - 1) * np.arange(1, len(ends))
    keys = np.zeros(len(codes), np.uint64)
    for back in range(ORDER):
        keys[back:] |= codes[:len(codes) - back].astype(np.uint64) << np.uint64(16 * back)
    return keys, ends, letters


def _own_keys(keys: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """True for keys that end in a character of a text, not in the spaces before it."""
    own = np.ones(len(keys), bool)
    starts = np.concatenate([[0], ends[:-1]])
    for k in range(ORDER - 1):
        own[starts + k] = False
    return own


def _count(batches):
    """(lang, key, n) of each block and language."""
    for batch in batches:
        for lang in pc.unique(batch.column("lang")).to_pylist():
            data, offsets = string_buffers(batch.column("text").filter(pc.equal(batch.column("lang"), lang)))
            for first, last in blocks_of(offsets):
                keys, ends, _ = letter_runs(data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first])
                values, counts = np.unique(keys[_own_keys(keys, ends)], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array([lang] * len(values), pa.string()),
                                                  pa.array(values.view(np.int64)), pa.array(counts)], ["lang", "key", "n"])


@dataclass
class LanguageModels:
    """Per run length 1 ... ORDER: sorted keys, log-probability by language, and log of what is left for others.

    ``limits`` are the nats per character above which a text is unlike all training texts of a language.
    """

    languages: list[str]
    keys: list[np.ndarray]
    log_p: list[np.ndarray]
    rest: list[np.ndarray]
    limits: np.ndarray

    def score(self, keys: np.ndarray) -> np.ndarray:
        """Log-probability of each key's last character after the others, per language."""
        out, left = np.zeros((len(keys), len(self.languages)), np.float32), np.arange(len(keys))
        for size in range(ORDER, 0, -1):
            known = self.keys[size - 1]
            own = keys[left] & np.uint64((1 << 16 * size) - 1)
            at = np.minimum(np.searchsorted(known, own), len(known) - 1)
            found = known[at] == own
            out[left[found]] += self.log_p[size - 1][at[found]]
            left, own = left[~found], own[~found]
            if size > 1 and len(left):
                # The run is new in every language: go on with the share that its beginning leaves for such runs.
                begins = self.keys[size - 2]
                at = np.minimum(np.searchsorted(begins, own >> np.uint64(16)), len(begins) - 1)
                out[left] += np.where((begins[at] == own >> np.uint64(16))[:, None], self.rest[size - 2][at], 0)
        out[left] += np.log(1e-5)
        return out


def fit(counts: dict[str, tuple[np.ndarray, np.ndarray]]) -> LanguageModels:
    """Models from the sorted keys of ORDER characters of each language and how often each was seen."""
    languages = sorted(counts)
    levels = []
    for size in range(ORDER, 0, -1):
        if size < ORDER:
            # A shorter run counts once for every different character seen before it.
            counts = {lang: np.unique(keys & np.uint64((1 << 16 * size) - 1), return_counts=True)
                      for lang, (keys, _) in counts.items()}
        levels.insert(0, counts)
    models = LanguageModels(languages, [], [], [], np.full(len(languages), np.inf))
    for size, counts in enumerate(levels, 1):
        union = np.unique(np.concatenate([keys for keys, _ in counts.values()]))
        begin = union >> np.uint64(16)
        p = np.zeros((len(union), len(languages)))
        rest = np.zeros((len(models.keys[-1]), len(languages))) if size > 1 else None
        for k, lang in enumerate(languages):
            keys, seen = counts[lang]
            n = np.zeros(len(union))
            n[np.searchsorted(union, keys)] = seen
            groups, of_group = np.unique(begin, return_inverse=True)
            total, kinds = np.bincount(of_group, n), np.bincount(of_group, n > 0)
            share = np.where(total > 0, DISCOUNT * kinds / np.maximum(total, 1), 1)
            if size == 1:
                lower = np.full(len(union), 1e-5)
            else:
                shorter = np.searchsorted(models.keys[-1], union & np.uint64((1 << 16 * (size - 1)) - 1))
                lower = np.exp(models.log_p[-1][shorter, k])
                at = np.minimum(np.searchsorted(models.keys[-1], groups), len(models.keys[-1]) - 1)
                there = models.keys[-1][at] == groups
                rest[at[there], k] = np.log(share[there])
            p[:, k] = np.maximum(n - DISCOUNT, 0) / np.maximum(total[of_group], 1) + share[of_group] * lower
        if size > 1:
            models.rest.append(rest.astype(np.float32))
        models.keys.append(union)
        models.log_p.append(np.log(p).astype(np.float32))
    return models


def _mean_scores(texts: pa.Array, models: LanguageModels):
    """Yield (first text, nats per character in each language, number of characters, number of letters)."""
    data, offsets = string_buffers(texts)
    for first, last in blocks_of(offsets, 4 << 20):
        keys, ends, letters = letter_runs(data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first])
        own = _own_keys(keys, ends)
        text = np.repeat(np.arange(last - first), np.diff(ends, prepend=0))[own]
        scores = models.score(keys[own])
        sums = np.stack([np.bincount(text, column, last - first) for column in scores.T], axis=1)
        length = np.bincount(text, minlength=last - first)
        yield first, -sums / np.maximum(length, 1)[:, None], length, letters


def train(labelled: DataFrame) -> LanguageModels:
    """Models of all languages of ``labelled`` (doc_id, text, lang), from about TRAIN_DOCS documents of each."""
    labelled = labelled.where("lang IS NOT NULL AND text IS NOT NULL").select("doc_id", "text", "lang")
    sizes = labelled.groupBy("lang").agg(F.count("*").alias("docs"))
    drawn = labelled.join(F.broadcast(sizes), "lang").where(
        F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < F.lit(1_000_000 * TRAIN_DOCS) / F.col("docs")).select("text", "lang")
    counted = drawn.mapInArrow(_count, "lang string, key long, n long").groupBy("lang", "key").agg(F.sum("n").alias("n"))
    table = counted.toArrow()
    counts = {}
    for lang in pc.unique(table.column("lang")).to_pylist():
        own = table.filter(pc.equal(table.column("lang"), lang))
        keys = own.column("key").to_numpy().astype(np.int64).view(np.uint64)
        order = np.argsort(keys)
        counts[lang] = keys[order], own.column("n").to_numpy()[order]
    if not counts:
        return LanguageModels([], [], [], [], np.zeros(0))
    models = fit(counts)

    def own_language(batches):
        for batch in batches:
            for first, nats, _, letters in _mean_scores(batch.column("text"), models):
                lang = batch.column("lang").slice(first, len(nats)).to_pylist()
                value = nats[np.arange(len(nats)), [models.languages.index(x) for x in lang]]
                yield pa.RecordBatch.from_arrays([pa.array(lang, pa.string()), pa.array(value), pa.array(letters)],
                                                 ["lang", "nats", "letters"])

    high = drawn.mapInArrow(own_language, "lang string, nats double, letters long").where("letters > 20").groupBy(
        "lang").agg(F.percentile_approx("nats", 0.999, 10_000)).collect()
    for lang, limit in high:
        models.limits[models.languages.index(lang)] = 1.1 * limit
    return models


def detect_language(docs: DataFrame, models: LanguageModels) -> DataFrame:
    """Language of each text of ``docs`` (doc_id, text).

    Returns one row per row: doc_id, lang_pred, score (0 to 1, how far the
    language is ahead of the others) and unlike (whether the text fits even that
    language worse than almost all its training texts do, so that callers may
    reject it). A null text, one without letters, and any text if there was
    nothing to learn from, is ``und`` with score 0. Other columns are ignored.
    """
    schema = pa.schema([("doc_id", pa.int64()), ("lang_pred", pa.string()), ("score", pa.float64()), ("unlike", pa.bool_())])

    def predict(batches):
        for batch in batches:
            if not models.languages:
                n = len(batch)
                yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(["und"] * n, pa.string()),
                                                  pa.array(np.zeros(n)), pa.array(np.ones(n, bool))], schema=schema)
                continue
            for first, nats, length, letters in _mean_scores(batch.column("text"), models):
                best = nats.argmin(axis=1)
                lowest = nats[np.arange(len(nats)), best]
                ahead = np.exp((lowest[:, None] - nats) * np.minimum(length, COUNTED_CHARS)[:, None])
                none = letters == 0
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(first, len(nats)),
                     pa.array(np.where(none, "und", np.array(models.languages, object)[best]), pa.string()),
                     pa.array(np.where(none, 0, 1 / ahead.sum(axis=1))), pa.array(none | (lowest > models.limits[best]))],
                    schema=schema)

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).mapInArrow(
        predict, "doc_id long, lang_pred string, score double, unlike boolean")


def is_held_out(doc_id: str = "doc_id"):
    """The fourth of all documents that models do not learn from."""
    return F.crc32(F.col(doc_id).cast("string")) % 4 == 2


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document of ``documents``, learned from those that are not held out."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    found = detect_language(docs, train(docs.where(~is_held_out())))
    return found.select("doc_id", is_held_out().alias("held_out"), "lang_pred", "score", "unlike")
