"""Draw documents from a corpus so that they resemble a target collection.

Words and pairs of neighbouring words fall into buckets by their CRC-32. A bucket is
worth more the commoner it is in the target, compared with the corpus. A dictionary
automaton reads the text: each of its words carries its CRC and its length, from which the
CRC of a pair follows without a look at the text. A document is as good as its
buckets are on average, and noise of a fixed seed turns the best into a fair draw.
"""

from __future__ import annotations

import math
import re
import zlib

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from typelens.llm.tokens import blocks_of, string_buffers
from typelens.llm.words import LETTERS_DIGITS
from typelens.operators.ranking import global_rank
from typelens.session import ensure_checkpoint_dir

BUCKETS = 10_000

# Bytes of text that share a dictionary; it takes some ten times their size.
BLOCK_BYTES = 2 << 20

# Longer words stand in the dictionary, and in the text it reads, as a number.
LONG_WORD = 100

# Lower-cases A-Z and makes everything between words a space.
_CLEANED = np.where(LETTERS_DIGITS, np.arange(256), ord(" ")).astype(np.uint8)
_CLEANED[ord("A"):ord("Z") + 1] += 32

# Ends every text, as a word that no text has.
_END = np.frombuffer(b" \x01 ", np.uint8)


def _shifts() -> np.ndarray:
    """[k, i, b]: what byte i of a CRC, if it is b, becomes once 2^k more bytes follow."""
    values = np.arange(256, dtype=np.uint32)
    empty = zlib.crc32(b"\0")
    step = np.array([[zlib.crc32(b"\0", b << 8 * i) ^ empty for b in range(256)] for i in range(4)], np.uint32)
    steps = [step]
    while len(steps) < 32:
        steps.append(_shift(steps[-1].ravel(), steps[-1]).reshape(4, len(values)))
    return np.array(steps)


def _shift(crcs: np.ndarray, step: np.ndarray) -> np.ndarray:
    return step[0][crcs & 255] ^ step[1][crcs >> 8 & 255] ^ step[2][crcs >> 16 & 255] ^ step[3][crcs >> 24]


_SHIFTS = _shifts()


def joined_crcs(first: np.ndarray, second: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """CRC-32 of texts put together from two parts, given their own and the ``lengths`` of the second ones."""
    out = first.copy()
    for k in range(int(lengths.max(initial=0)).bit_length()):
        longer = np.flatnonzero(lengths >> k & 1)
        out[longer] = _shift(out[longer], _SHIFTS[k])
    return out ^ second


def word_payloads(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """CRC and length of every word of the texts data[offsets[t]:offsets[t + 1]], and where each text's words begin."""
    text = np.insert(_CLEANED[data], np.repeat(offsets[1:], len(_END)), np.tile(_END, len(offsets) - 1)).tobytes()
    long: dict[bytes, bytes] = {}
    text = re.sub(rb"[^ ]{%d,}" % LONG_WORD, lambda word: long.setdefault(word[0], b"\x02%d" % len(long)), b" " + text)
    payloads = {word: (zlib.crc32(word), len(word)) for word in set(text.split(b" ")) if word[:1] > b"\x02"}
    payloads |= {name: (zlib.crc32(word), len(word)) for word, name in long.items()}
    dictionary = ahocorasick.Automaton()
    dictionary.add_word(" \x01 ", -1)
    for word, (crc, length) in payloads.items():
        dictionary.add_word(f" {word.decode()} ", length << 32 | crc)
    dictionary.make_automaton()
    found = np.fromiter((payload for _, payload in dictionary.iter(text.decode())), np.int64)
    ends = np.flatnonzero(found < 0)
    words = found[found >= 0]
    return (words & 0xFFFFFFFF).astype(np.uint32), words >> 32, np.concatenate([[0], ends - np.arange(len(ends))])


def text_buckets(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(text, bucket) of every word and pair of neighbouring words, and the number of words of each text."""
    crcs, lengths, of_text = word_payloads(data, offsets)
    n_words = np.diff(of_text)
    text = np.repeat(np.arange(len(n_words)), n_words)
    after = np.flatnonzero(text[1:] == text[:-1]) + 1
    space = np.uint32(zlib.crc32(b" "))
    spaced = _shift(crcs[after - 1], _SHIFTS[0]) ^ space
    pairs = joined_crcs(spaced, crcs[after], lengths[after])
    return np.concatenate([text, text[after]]), (np.concatenate([crcs, pairs]) % BUCKETS).astype(np.int64), n_words


def _hash(batches):
    for batch in batches:
        data, offsets = string_buffers(batch.column("text"))
        for first, last in blocks_of(offsets, BLOCK_BYTES):
            text, buckets, n_words = text_buckets(data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first])
            ends = np.concatenate([[0], np.cumsum(np.bincount(text, minlength=last - first))]) * 2
            packed = pa.py_buffer(buckets[np.argsort(text, kind="stable")].astype(np.uint16))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").slice(first, last - first), pa.array(n_words),
                 pa.BinaryArray.from_buffers(pa.binary(), last - first, [None, pa.py_buffer(ends.astype(np.int32)), packed])],
                ["doc_id", "n_words", "buckets"])


def hashed_texts(docs: DataFrame) -> DataFrame:
    """doc_id, n_words and buckets (of its words and pairs, two bytes each) of every row of ``docs``; read once, then stored."""
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return texts.mapInArrow(_hash, "doc_id long, n_words long, buckets binary").checkpoint()


def _buckets_of(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """All buckets of a batch, and how many each row has."""
    column = batch.column("buckets")
    return np.frombuffer(b"".join(column.to_pylist()), np.uint16), pc.binary_length(column).to_numpy() // 2


def _count(batches):
    total = np.zeros(BUCKETS, np.int64)
    for batch in batches:
        total += np.bincount(_buckets_of(batch)[0], minlength=BUCKETS)
    some = np.flatnonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(total[some])], ["bucket", "n"])


def bucket_counts(hashed: DataFrame) -> np.ndarray:
    """How many words and pairs of all texts fall into each bucket."""
    counted = hashed.select("buckets").mapInArrow(_count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(BUCKETS)
    counts[counted.column("bucket").to_numpy()] = counted.column("n").to_numpy()
    return counts


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """A thousand times the log of how much commoner each bucket is in ``target``, rounded down."""
    of_corpus, of_target = float(corpus.sum()) + BUCKETS, float(target.sum()) + BUCKETS
    return np.array([math.floor(1000 * math.log((t + 1) * of_corpus / ((s + 1) * of_target)))
                     for s, t in zip(corpus.tolist(), target.tolist())])


def draw_like(docs: DataFrame, target: DataFrame, percent: int = 25, min_words: int = 20, seed: int = 7) -> DataFrame:
    """Draw ``percent`` % of the documents with ``min_words`` words or more, those like ``target`` likelier.

    ``docs`` has doc_id and text, ``target`` has text. Words are runs of ASCII letters and digits and of all
    characters outside ASCII; the case of A-Z does not matter.

    Returns one row per row of ``docs``: doc_id, n_features (words and pairs of neighbouring words), weight (mean
    gain of its features), score (weight and noise, which depends on ``seed`` and doc_id only) and rank
    (1, 2, ... from the highest score; ties to the smaller doc_id; null if not drawn). Texts that are null or have
    no words weigh 0. Repeated rows each count. Rows without doc_id share the same noise. Other columns are ignored.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    hashed = hashed_texts(docs)
    gains = bucket_gains(bucket_counts(hashed), bucket_counts(hashed_texts(target.withColumn("doc_id", F.lit(None)))))

    def weigh(batches):
        for batch in batches:
            buckets, n = _buckets_of(batch)
            # Sums of whole numbers far below 2^53 are exact.
            total = np.bincount(np.repeat(np.arange(len(n)), n), gains[buckets], len(n)).astype(np.int64)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("n_words"), pa.array(n, pa.int64()),
                                              pa.array(total // np.maximum(n, 1))], ["doc_id", "n_words", "n_features", "weight"])

    weighed = hashed.mapInArrow(weigh, "doc_id long, n_words long, n_features long, weight long")
    key = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit("")))
    drawn = F.conv(F.left(F.sha2(key.cast("binary"), 256), F.lit(8)), 16, 10).cast("double")
    noise = F.floor(-1000 * F.log(-F.log((drawn + 0.5) / 4294967296)))
    ranked = global_rank(weighed.withColumn("score", F.col("weight") + noise)
                         .withColumn("short", F.col("n_words") < min_words).withColumn("below", -F.col("score")),
                         ["short", "below", "doc_id"], rank_type="long")
    n_drawn = ranked.where("NOT short").count() * percent // 100
    return ranked.select("doc_id", "n_features", "weight", "score",
                         F.when(F.col("rank") <= n_drawn, F.col("rank")).alias("rank"))


def documents_like_benchmark(spark: SparkSession, folder: str) -> DataFrame:
    """Draw a quarter of ``documents`` so that they resemble the texts of ``benchmark``."""
    return draw_like(spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/benchmark.parquet"))
