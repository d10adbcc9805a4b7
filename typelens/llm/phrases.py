"""Find benchmark phrases in a corpus with positional inverted indexes.

Each task indexes its own block of documents: for every benchmark term, the
sorted list of places it stands at. A phrase is looked up from its rarest term
of the block; the places of that term, shifted to where the phrase would start,
are kept while every other term stands at its own distance. The corpus is never
shuffled: the phrases, in parts of bounded size, travel to the documents.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from typelens.llm.tokens import blocks_of, string_buffers
from typelens.llm.words import LETTERS_DIGITS, find_words

# Benchmark words searched at once; a larger benchmark is searched in parts.
PART_WORDS = 2_000_000

_SPANS = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
_FOUND = pa.schema([("doc_id", pa.int64()), ("n_words", pa.int64()), ("spans", _SPANS),
                    ("items", pa.list_(pa.string())), ("text_hash", pa.int64()), ("text", pa.string())])
_FOUND_SQL = ("doc_id long, n_words long, spans array<struct<start:int,end:int>>, items array<string>, "
              "text_hash long, text string")


@dataclass
class Phrases:
    """Distinct phrases of benchmark items: row p of ``terms`` holds term numbers, -1 past its end."""

    vocabulary: np.ndarray
    terms: np.ndarray
    lengths: np.ndarray
    items: list[str]
    of_phrase: np.ndarray
    of_item: np.ndarray


def phrases_of(items: list[str], texts: list[str | None], window: int) -> Phrases:
    """Every run of ``window`` words of each item; a shorter item is one phrase."""
    data, offsets = string_buffers(pa.array(texts, pa.string()))
    words = find_words(data, offsets, LETTERS_DIGITS, lower=True)
    vocabulary, numbers = np.unique(words.hashes, return_inverse=True)
    rows, owners = [], []
    for item, (first, last) in enumerate(zip(words.of_text[:-1], words.of_text[1:])):
        if last == first:
            continue
        n = max(1, last - first - window + 1)
        row = np.full((n, window), -1, np.int64)
        for j in range(min(window, last - first)):
            row[:, j] = numbers[first + j:first + j + n]
        rows.append(row)
        owners.append(np.full(n, item))
    if not rows:
        return Phrases(vocabulary, np.zeros((0, window), np.int64), np.zeros(0, np.int64), items,
                       np.zeros(0, np.int64), np.zeros(0, np.int64))
    terms, phrase = np.unique(np.concatenate(rows), axis=0, return_inverse=True)
    pairs = np.unique(np.stack([phrase.reshape(-1), np.concatenate(owners)], axis=1), axis=0)
    return Phrases(vocabulary, terms, (terms >= 0).sum(axis=1), items, pairs[:, 0], pairs[:, 1])


class PositionalIndex:
    """Places of each benchmark term in a block of texts; ``at`` lists them term by term."""

    def __init__(self, hashes: np.ndarray, vocabulary: np.ndarray):
        found = np.searchsorted(vocabulary, hashes)
        found[found == len(vocabulary)] = 0
        self.term = np.where(vocabulary[found] == hashes, found, -1)
        places = np.flatnonzero(self.term >= 0)
        order = np.argsort(self.term[places], kind="stable")
        self.at = places[order]
        self.first = np.searchsorted(self.term[self.at], np.arange(len(vocabulary) + 1))

    def find(self, phrases: Phrases, of_text: np.ndarray, slack: int = 0) -> tuple[np.ndarray, np.ndarray]:
        """(phrase, start) of all matches that stay in one text.

        With ``slack``, a term may stand up to so many words away from its
        place, which finds near phrases in proximity to one another.
        """
        counts = np.diff(self.first)
        df = np.where(phrases.terms >= 0, counts[phrases.terms], np.iinfo(np.int64).max)
        rarest = df.argmin(axis=1)
        rows = np.arange(len(df))
        some = df.min(axis=1) > 0
        rows, rarest = rows[some], rarest[some]
        term = phrases.terms[rows, rarest]
        n = counts[term]
        inside = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
        start = self.at[np.repeat(self.first[term], n) + inside] - np.repeat(rarest, n)
        phrase = np.repeat(rows, n)
        text = np.searchsorted(of_text, start + np.repeat(rarest, n), "right") - 1
        keep = (start >= of_text[text]) & (start + phrases.lengths[phrase] <= of_text[text + 1])
        start, phrase, text = start[keep], phrase[keep], text[keep]
        for j in range(phrases.terms.shape[1]):
            want = phrases.terms[phrase, j]
            hit = want < 0
            for shift in range(-slack, slack + 1):
                place = np.clip(start + j + shift, of_text[text], of_text[text + 1] - 1)
                hit |= self.term[place] == want
            start, phrase, text = start[hit], phrase[hit], text[hit]
        return phrase, start


def _merged(starts: np.ndarray, ends: np.ndarray) -> list[dict]:
    """Spans joined where they touch; ``starts`` ascends."""
    reach = np.maximum.accumulate(ends)
    new = np.ones(len(starts), bool)
    new[1:] = starts[1:] > reach[:-1]
    at = np.flatnonzero(new)
    last = np.append(at[1:], len(starts)) - 1
    return [{"start": int(a), "end": int(b)} for a, b in zip(starts[at], reach[last])]


def _search(batches, phrases: Phrases, slack: int, last_part: bool):
    """Add the matches of ``phrases`` to the spans and items that the batches already have."""
    for batch in batches:
        data, offsets = string_buffers(batch.column("text"))
        for first, last in blocks_of(offsets):
            block = data[offsets[first]:offsets[last]]
            words = find_words(block, offsets[first:last + 1] - offsets[first], LETTERS_DIGITS, lower=True)
            spans = batch.column("spans").slice(first, last - first).to_pylist()
            items = batch.column("items").slice(first, last - first).to_pylist()
            if len(phrases.terms) and len(words.hashes):
                phrase, start = PositionalIndex(words.hashes, phrases.vocabulary).find(
                    phrases, words.of_text, slack)
                order = np.argsort(start, kind="stable")
                phrase, start = phrase[order], start[order]
                text = np.searchsorted(words.of_text, start, "right") - 1
                cuts = np.flatnonzero(np.diff(text, prepend=-1, append=-1))
                for a, b in zip(cuts[:-1], cuts[1:]):
                    t = text[a]
                    at = start[a:b] - words.of_text[t]
                    ends = at + phrases.lengths[phrase[a:b]]
                    if spans[t]:
                        at = np.append(at, [s["start"] for s in spans[t]])
                        ends = np.append(ends, [s["end"] for s in spans[t]])
                        order = np.argsort(at, kind="stable")
                        at, ends = at[order], ends[order]
                    spans[t] = _merged(at, ends)
                    own = np.unique(phrase[a:b])
                    low, high = (np.searchsorted(phrases.of_phrase, own, side) for side in ("left", "right"))
                    who = {phrases.items[i] for x, y in zip(low, high) for i in phrases.of_item[x:y]}
                    items[t] = sorted(who.union(items[t]))
            text = batch.column("text").slice(first, last - first)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").slice(first, last - first), pa.array(np.diff(words.of_text), pa.int64()),
                 pa.array(spans, _SPANS), pa.array(items, pa.list_(pa.string())),
                 batch.column("text_hash").slice(first, last - first),
                 pa.nulls(len(text), pa.string()) if last_part else text.cast(pa.string())], schema=_FOUND)


def _parts(benchmark: DataFrame) -> list[tuple[list[str], list[str]]]:
    """The benchmark's ids and texts in parts of about PART_WORDS words; at least one part."""
    parts, size = [([], [])], 0
    rows = benchmark.select(F.col("item_id").cast("string"), F.col("text").cast("string"))
    for item, text in rows.dropna().toLocalIterator():
        if size >= PART_WORDS:
            parts.append(([], []))
            size = 0
        parts[-1][0].append(item)
        parts[-1][1].append(text)
        size += len(text) // 5 + 1
    return parts


def benchmark_hits(docs: DataFrame, benchmark: DataFrame, window: int = 10, slack: int = 0) -> DataFrame:
    """Where benchmark phrases stand in each document.

    ``docs`` has doc_id and text, ``benchmark`` has item_id and text. Words are
    runs of ASCII letters and digits and of characters outside ASCII, without
    regard to the case of A-Z. A phrase is ``window`` words in a row of one
    item, or the whole item if it has fewer. ``slack`` also accepts words up to
    so many places from where the phrase has them.

    Returns one row per row of ``docs``, with null or repeated doc_id too:
    doc_id, n_words, spans (word ranges covered by phrases, end exclusive,
    joined where they touch), items (ids, as sorted strings, of the items with a
    phrase there) and text_hash (xxhash64 of the text). Null and empty texts have no words; items without id
    or text are not searched for. Other columns are ignored.
    """
    found = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"),
                        F.expr("cast(array() AS array<struct<start:int,end:int>>)").alias("spans"),
                        F.expr("cast(array() AS array<string>)").alias("items"), F.xxhash64("text").alias("text_hash"))
    parts = _parts(benchmark)
    for k, (items, texts) in enumerate(parts):
        phrases = phrases_of(items, texts, window)
        found = found.mapInArrow(
            lambda batches, p=phrases, end=k == len(parts) - 1: _search(batches, p, slack, end), _FOUND_SQL)
    return found.drop("text")


def contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Per document of ``documents``: words inside phrases of ``benchmark`` and a digest of the items found."""
    hits = benchmark_hits(spark.read.parquet(f"{folder}/documents.parquet"),
                          spark.read.parquet(f"{folder}/benchmark.parquet"))
    n_hit = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return hits.select("doc_id", "n_words", n_hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
                       F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"), (n_hit > 0).alias("contaminated"))
