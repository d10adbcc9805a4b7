"""Tell fluent text from junk by its perplexity under a model of trusted text.

The model is a two-word modified Kneser-Ney model over the commonest words of
the trusted documents; all other words count as one unknown word. What each
word adds by itself is known in every task, and so are the commonest pairs,
which keeps them out of the shuffle. Rarer pairs travel, packed, to shards that
join them with the counts of the trusted text.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from typelens.llm.counts import broadcast_if_small, commonest
from typelens.llm.tokens import blocks_of, string_buffers, then_release
from typelens.llm.words import find_words, places
from typelens.session import ensure_checkpoint_dir

# Words with a number of their own; the last number stands for all others.
WORDS = 65_535
UNKNOWN = WORDS

# Pairs scored where the document is read.
COMMON_PAIRS = 1 << 20

# UTF-8 bytes of text whose rarer pairs meet in one shard.
SHARD_BYTES = 32 << 20

# Languages up to this number are sent to all tasks, as are trusted rows up to the next; more are joined by a shuffle.
BROADCAST_LANGUAGES = 10_000
BROADCAST_ROWS = 4_000_000

# One in so many trusted documents is kept from the model, to see how text that is new to it scores.
HELD_BACK = 4

# Words of average text added to each document, so that a few odd words do not condemn a short one.
PRIOR_WORDS = 30


@dataclass
class PairModel:
    """Log-probabilities: a pair's is alone[second] + rest[first] + its own gain, zero if never seen.

    An unknown word is also one of many: ``unlisted`` is the log of their number.
    """

    words: np.ndarray
    alone: np.ndarray
    rest: np.ndarray
    total: np.ndarray
    discounts: np.ndarray
    unlisted: float
    pairs: np.ndarray
    gains: np.ndarray

    def number(self, hashes: np.ndarray) -> np.ndarray:
        """Numbers of words given by their hashes."""
        if not len(self.words):
            return np.full(len(hashes), UNKNOWN, np.uint32)
        at = np.minimum(places(self.words, hashes), len(self.words) - 1)
        return np.where(self.words[at] == hashes, at, UNKNOWN).astype(np.uint32)

    def gain(self, pairs: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """What having been seen ``counts`` times adds to the pairs' log-probabilities."""
        first, second = pairs >> 16, pairs & 0xFFFF
        backed_off = self.rest[first] + self.alone[second]
        seen = (counts - self.discounts[np.minimum(counts, 3)]) / np.maximum(self.total[first], 1)
        return np.log(seen + np.exp(backed_off)) - backed_off


def discounts(n1: int, n2: int, n3: int, n4: int) -> np.ndarray:
    """What to take off counts of 0, 1, 2 and 3 or more, from how many pairs were seen 1 to 4 times."""
    if not (n1 and n2 and n3):
        return np.array([0, 0.5, 0.75, 0.9])
    y = n1 / (n1 + 2 * n2)
    return np.clip([0, 1 - 2 * y * n2 / n1, 2 - 3 * y * n3 / n2, 3 - 4 * y * n4 / n3], [0, 0.05, 0.1, 0.15], [0, 1, 2, 3])


def _blocks(batches):
    """Yield (batch, first text, last text, words) for blocks of texts."""
    for batch in batches:
        data, offsets = string_buffers(batch.column("text"))
        for first, last in blocks_of(offsets, 4 << 20):
            yield batch, first, last, find_words(data[offsets[first]:offsets[last]],
                                                 offsets[first:last + 1] - offsets[first])


def _pairs(numbers: np.ndarray, of_text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of neighbouring words inside texts, and the place of their second words."""
    inner = np.ones(len(numbers) + 1, bool)
    inner[of_text] = False
    at = np.flatnonzero(inner[:-1])
    return numbers[at - 1] << np.uint32(16) | numbers[at], at


def _count_words(batches):
    for _, _, _, words in _blocks(batches):
        values, counts = np.unique(words.hashes, return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array(values.view(np.int64)), pa.array(counts)], ["word", "n"])


def _count_pairs(batches, model: PairModel):
    for _, _, _, words in _blocks(batches):
        values, counts = np.unique(_pairs(model.number(words.hashes), words.of_text)[0], return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array(values.astype(np.int64)), pa.array(counts)], ["pair", "n"])


def train(trusted: DataFrame) -> tuple[PairModel, DataFrame]:
    """The model of all ``trusted`` texts, and their pair counts (pair, n) as a table that stays distributed."""
    words = trusted.mapInArrow(lambda b: then_release(_count_words(b)), "word long, n long").groupBy("word").agg(F.sum("n").alias("n")).checkpoint()
    chosen = commonest(words, WORDS).column("word").to_numpy().view(np.uint64)
    model = PairModel(np.sort(chosen), *[np.zeros(0)] * 4,
                      unlisted=math.log(max(1, words.count() - len(chosen))), pairs=np.zeros(0), gains=np.zeros(0))
    pairs = trusted.mapInArrow(lambda b: then_release(_count_pairs(b, model)), "pair long, n long").groupBy("pair").agg(
        F.sum("n").alias("n")).checkpoint()
    of_counts = dict(pairs.where("n <= 4").groupBy("n").count().collect())
    model.discounts = discounts(*(of_counts.get(n, 0) for n in (1, 2, 3, 4)))
    total, kinds, before = np.zeros(WORDS + 1), np.zeros((4, WORDS + 1)), np.zeros(WORDS + 1)
    first = pairs.groupBy(F.shiftright("pair", 16).alias("word")).agg(
        F.sum("n"), *(F.count_if(F.expr(seen)) for seen in ("n = 1", "n = 2", "n > 2")))
    for word, n, *seen in first.collect():
        total[word], kinds[1:, word] = n, seen
    for word, n in pairs.groupBy(F.expr("pair & 65535").alias("word")).count().collect():
        before[word] = n
    model.total = total
    model.rest = np.log(np.where(total > 0, model.discounts @ kinds / np.maximum(total, 1), 1))
    # Half a pair more for every word, so that none is impossible.
    model.alone = np.log((before + 0.5) / (before.sum() + 0.5 * len(before)))
    common = commonest(pairs, COMMON_PAIRS).sort_by("pair")
    values, n = common.column("pair").to_numpy(), common.column("n").to_numpy()
    model.pairs, model.gains = values.astype(np.uint32), model.gain(values, n).astype(np.float32)
    return model, pairs


def _shard_of(pair, shards: int):
    """Shard of a pair; works on columns and on arrays."""
    return (pair % 65536 * 40503 + pair) % shards


def _score_common(batches, model: PairModel, shards: int):
    """Rows per block and shard: what is known of its texts here, and the pairs to be looked up."""
    schema = pa.schema([("shard", pa.int64()), ("home", pa.int64()), ("known", pa.binary()), ("texts", pa.binary()),
                        ("pairs", pa.binary())])
    for batch, first, last, words in _blocks(batches):
        numbers = model.number(words.hashes)
        pairs, at = _pairs(numbers, words.of_text)
        known = model.alone[numbers] - model.unlisted * (numbers == UNKNOWN)
        known[at] += model.rest[pairs >> np.uint32(16)]
        common = np.zeros(len(pairs), bool)
        if len(model.pairs):
            found = np.minimum(places(model.pairs, pairs), len(model.pairs) - 1)
            common = model.pairs[found] == pairs
            known[at[common]] += model.gains[found[common]]
        lengths = np.diff(words.of_text)
        text = np.repeat(np.arange(last - first), lengths)
        sums = np.bincount(text, known, last - first)
        hashes = batch.column("text_hash").slice(first, last - first).to_numpy()
        pairs, text = pairs[~common].astype(np.int64), text[at[~common]]
        shard = _shard_of(pairs, shards)
        order = np.argsort(shard, kind="stable")
        cuts = np.searchsorted(shard[order], np.arange(shards + 1))
        home, rows = int(hashes[0]) % shards, []
        for s in np.union1d(shard, [home]).astype(int):
            own = order[cuts[s]:cuts[s + 1]]
            texts, counts = np.unique(text[own], return_counts=True)
            rows.append({"shard": s, "home": home, "texts": np.column_stack([hashes[texts], counts]).tobytes(),
                         "pairs": pairs[own].astype(np.uint32).tobytes(), "known": np.column_stack(
                             [hashes, sums.view(np.int64), lengths]).tobytes() if s == home else b""})
        yield pa.RecordBatch.from_pylist(rows, schema)


def _score_rest(asked: pa.Table, counted: pa.Table, model: PairModel) -> pa.Table:
    """What one shard knows of the texts, packed into a row for each of their homes: text, log-probability, words."""
    seen = counted.column("pair").to_numpy()
    order = np.argsort(seen)
    seen, gains = seen[order], model.gain(seen, counted.column("n").to_numpy())[order]
    found: dict[int, list[bytes]] = {}
    for row in asked.to_pylist():
        parts = found.setdefault(row["home"], [])
        parts.append(row["known"])
        texts, pairs = np.frombuffer(row["texts"], np.int64).reshape(-1, 2), np.frombuffer(row["pairs"], np.uint32)
        if len(seen) and len(pairs):
            at = np.minimum(places(seen, pairs.astype(seen.dtype)), len(seen) - 1)
            sums = np.add.reduceat(np.where(seen[at] == pairs, gains[at], 0), np.cumsum(texts[:, 1]) - texts[:, 1])
            some = sums != 0
            parts.append(np.column_stack([texts[some, 0], sums[some].view(np.int64), np.zeros(some.sum(), np.int64)]).tobytes())
    return pa.table({"home": pa.array(found, pa.int64()), "known": pa.array(map(b"".join, found.values()), pa.binary())})


def _add_up(home: pa.Table) -> pa.Table:
    """One row per text: sums over all shards, and how many copies of it they hold."""
    known = np.frombuffer(b"".join(home.column("known").to_pylist()), np.int64).reshape(-1, 3)
    texts, at = np.unique(known[:, 0], return_inverse=True)
    log_p = np.bincount(at, np.ascontiguousarray(known[:, 1]).view(np.float64), len(texts))
    # Only the entry from the text's own block has words; texts without words score 0 and need no count.
    copies = np.bincount(at[known[:, 2] > 0], minlength=len(texts))
    return pa.table({"text_hash": texts, "log_p": log_p, "n_words": np.bincount(at, known[:, 2], len(texts)).astype(np.int64),
                     "copies": copies})


def log_probability(texts: DataFrame, model: PairModel, pairs: DataFrame) -> DataFrame:
    """(text_hash, log_p, n_words) for each different text."""
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    shards = max(1, math.ceil(size / SHARD_BYTES))
    asked = texts.mapInArrow(lambda b: then_release(_score_common(b, model, shards)),
                             "shard long, home long, known binary, texts binary, pairs binary")
    counted = pairs.withColumn("shard", _shard_of(F.col("pair"), shards))
    found = asked.groupBy("shard").cogroup(counted.groupBy("shard")).applyInArrow(
        lambda a, c: _score_rest(a, c, model), "home long, known binary")
    summed = found.groupBy("home").applyInArrow(_add_up, "text_hash long, log_p double, n_words long, copies long")
    copies = F.greatest(F.sum("copies"), F.lit(1))
    return summed.groupBy("text_hash").agg(
        (F.sum("log_p") / copies).alias("log_p"), (F.sum("n_words") / copies).cast("long").alias("n_words"))


def perplexity_filter(docs: DataFrame, trusted: DataFrame, quantile: float = 0.998, slack: float = 1.3) -> DataFrame:
    """Judge documents by their perplexity under a model of the trusted ones.

    ``docs`` has doc_id, text and lang; ``trusted`` has the doc_id of every
    document to learn from. One in HELD_BACK of them is not counted into the
    model but sets the limits: that of a language is ``slack`` times the
    perplexity that the share ``quantile`` of its held-back documents stays within. Each text is scored together with
    PRIOR_WORDS words of the language's average.

    Returns one row per row of ``docs``: doc_id, text_hash (xxhash64 of the
    text), lang, n_words, perplexity, limit and kept. Null lang is a language of
    its own. A language without held-back documents has no limit and keeps all;
    texts without words are kept. Other columns are ignored.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"), "lang",
                        F.xxhash64("text").alias("text_hash"))
    trusted = trusted.select("doc_id").dropna().distinct().withColumn(
        "held_back", F.pmod(F.xxhash64("doc_id"), F.lit(HELD_BACK)) == 0)
    trusted = broadcast_if_small(trusted, BROADCAST_ROWS)
    model, pairs = train(texts.join(trusted, "doc_id").where("NOT held_back").select("text"))
    scores = log_probability(texts.select("text", "text_hash"), model, pairs)
    judged = (texts.drop("text").join(scores, "text_hash").join(trusted, "doc_id", "left")
              .withColumn("language", F.coalesce("lang", F.lit("")))).checkpoint()
    learned = judged.where("held_back AND n_words > 0")
    means = learned.groupBy("language").agg((F.sum("log_p") / F.sum("n_words")).alias("mean"))
    means = broadcast_if_small(means, BROADCAST_LANGUAGES)

    def with_perplexity(rows: DataFrame) -> DataFrame:
        mean = F.coalesce("mean", F.lit(0.0))
        return rows.join(means, "language", "left").withColumn("perplexity", F.exp(
            -(F.col("log_p") + PRIOR_WORDS * mean) / (F.col("n_words") + PRIOR_WORDS)))

    limits = with_perplexity(learned).groupBy("language").agg(
        (slack * F.percentile_approx("perplexity", quantile, 10_000)).alias("limit"))
    limits = broadcast_if_small(limits, BROADCAST_LANGUAGES)
    return with_perplexity(judged).join(limits, "language", "left").select(
        "doc_id", "text_hash", "lang", "n_words", "perplexity", "limit",
        F.coalesce(F.col("perplexity") <= F.col("limit"), F.lit(True)).alias("kept"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Perplexity and verdict for every document of ``documents``, learned from those labelled as good."""
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    return perplexity_filter(spark.read.parquet(f"{folder}/documents.parquet"),
                             labels.where("quality = 1")).drop("text_hash")
