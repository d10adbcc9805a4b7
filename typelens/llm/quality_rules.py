"""Keep or drop documents by fixed limits on their words, and by a classifier of labelled quality.

The classifier is a logistic regression on hashed runs of one and two words and of one to
three characters. Its answer for a text is the mean weight of all its runs, so a text
is scored by looking them up, with no list of features. Labelled documents that the
regression has not seen then turn its answers into chances, and one fixed limit applies to those.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from typelens.llm.tokens import blocks_of, string_buffers
from typelens.llm.words import NOT_SPACE, Words, find_words, mix, starts_inside, windows
from typelens.session import ensure_checkpoint_dir

# Labelled documents to learn from; more are thinned to about this number by a hash of doc_id.
TRAIN_DOCS = 6_000

# One in so many of them only turns scores into chances.
CALIBRATE = 4

# Fewer words than this fail, and so do texts with more than this percentage of words in repeated runs of RUN words.
MIN_WORDS, MAX_REPEATED, RUN = 50, 50, 3

# Chance of good quality from which a text is kept.
LEAST_CHANCE = 0.5

BUCKET_BITS = 17
BUCKETS = 1 << BUCKET_BITS

# Shares of runs are small numbers; this makes the penalty on weights mild.
SCALE, PENALTY = 100.0, 1e-3

BLOCK_BYTES = 4 << 20

_SYMBOL = np.zeros(256, bool)
_SYMBOL[[ord(c) for c in "#*$%&|<>"]] = True
_LINE = np.ones(256, bool)
_LINE[ord("\n")] = False
# A factor for each place of a run: one and two words, one to three characters.
_KEYS = [np.random.default_rng(size).integers(0, 2**63, size % 10, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
         for size in (11, 12, 21, 22, 23)]


def _per_text(mask: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """How many entries of ``mask`` are set in each range offsets[t]:offsets[t + 1]."""
    out, filled = np.zeros(len(offsets) - 1, np.int64), np.flatnonzero(np.diff(offsets))
    if len(filled):
        out[filled] = np.add.reduceat(mask, offsets[filled], dtype=np.int64)
    return out


def _text_of(parts: Words) -> np.ndarray:
    return np.repeat(np.arange(len(parts.of_text) - 1), np.diff(parts.of_text))


def measure(data: np.ndarray, offsets: np.ndarray, words: Words) -> dict[str, np.ndarray]:
    """Counts for each of the texts data[offsets[t]:offsets[t + 1]], whose ``words`` stand between ASCII white space."""
    lines = find_words(data, offsets, _LINE)
    filled = np.searchsorted(words.starts, lines.ends) > np.searchsorted(words.starts, lines.starts)
    text = _text_of(lines)[filled]
    once = np.unique(np.stack([text.astype(np.uint64), lines.hashes[filled]]), axis=1)[0].astype(np.int64) if len(text) else text
    n = len(offsets) - 1

    at = np.flatnonzero(starts_inside(words.of_text, RUN))
    runs = windows(words.hashes, RUN)[at] + mix(_text_of(words)[at].astype(np.uint64))
    _, which, counts = np.unique(runs, return_inverse=True, return_counts=True)
    repeated = np.zeros(len(words.starts), bool)
    for k in range(RUN):
        repeated[at[counts[which] > 1] + k] = True
    return {"n_words": np.diff(words.of_text), "word_chars": _per_text(NOT_SPACE[data] & (data & 0xC0 != 0x80), offsets),
            "n_symbols": _per_text(_SYMBOL[data], offsets),
            "n_dup_lines": np.bincount(text, minlength=n) - np.bincount(once, minlength=n),
            "n_repeat_words": _per_text(repeated, words.of_text)}


def hashed_runs(data: np.ndarray, offsets: np.ndarray, words: Words):
    """Yield (buckets, first, last) for runs of one and two words and of one to three characters; text t has first[t]:last[t]."""
    shift = np.uint64(64 - BUCKET_BITS)
    characters = np.frombuffer(data.tobytes().decode("utf-8", "replace").encode("utf-32-le"), np.uint32).astype(np.uint64)
    begun = np.concatenate([[0], np.cumsum(data & 0xC0 != 0x80)])[offsets]
    for values, ranges, keys in (*((words.hashes, words.of_text, k) for k in _KEYS[:2]), *((characters, begun, k) for k in _KEYS[2:])):
        run = values * keys[0]
        for k, key in enumerate(keys[1:], 1):
            run[:-k] += values[k:] * key
        yield (run >> shift).astype(np.int32), ranges[:-1], np.maximum(ranges[1:] - len(keys) + 1, ranges[:-1])


def _blocks(batches):
    for batch in batches:
        data, offsets = string_buffers(batch.column("text"))
        for first, last in blocks_of(offsets, BLOCK_BYTES):
            own, bounds = data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first]
            yield batch.slice(first, last - first), own, bounds, find_words(own, bounds)


@dataclass
class QualityModel:
    """Weights of hashed runs, and what turns their mean into a chance of good quality."""

    weights: np.ndarray
    slope: float
    offset: float

    def score(self, data: np.ndarray, offsets: np.ndarray, words: Words) -> np.ndarray:
        total, n = np.zeros(len(offsets) - 1), np.zeros(len(offsets) - 1, np.int64)
        for buckets, first, last in hashed_runs(data, offsets, words):
            filled = np.flatnonzero(last > first)
            if len(filled):
                cuts = np.stack([first[filled], last[filled]], axis=1).ravel()
                total[filled] += np.add.reduceat(np.append(self.weights[buckets], 0), cuts)[::2]
                n += last - first
        return total / np.maximum(n, 1)

    def chance(self, scores: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * scores + self.offset, -500, 500)))


def _examples(batches):
    """Labelled texts with the share of each bucket among all of their runs."""
    for batch, data, offsets, words in _blocks(batches):
        runs, indices, values = list(hashed_runs(data, offsets, words)), [], []
        for t in range(len(batch)):
            own, counts = np.unique(np.concatenate([buckets[first[t]:last[t]] for buckets, first, last in runs]), return_counts=True)
            indices.append(own)
            values.append(SCALE * counts / max(1, counts.sum()))
        kind, size = np.zeros(len(batch), np.int8), np.full(len(batch), BUCKETS, np.int32)
        features = pa.StructArray.from_arrays(
            [pa.array(kind), pa.array(size), pa.array(indices, pa.list_(pa.int32())), pa.array(values, pa.list_(pa.float64()))],
            ["type", "size", "indices", "values"])
        yield pa.RecordBatch.from_arrays([batch.column("quality"), batch.column("unseen"), features], ["quality", "unseen", "features"])


def fit_quality(docs: DataFrame, labels: DataFrame) -> QualityModel:
    """Learn quality from the ``labels`` (doc_id, quality of 0 or 1) of ``docs`` (doc_id, text).

    Labels without doc_id or quality are left out; a document with several is good if all say so.
    If the labels seen, or those kept to turn scores into chances, are not of both kinds, every text gets an even chance.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    labels = labels.dropna(subset=["doc_id", "quality"]).groupBy("doc_id").agg(F.min("quality").cast("double").alias("quality"))
    share = TRAIN_DOCS / max(1, labels.count())
    drawn = labels.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < 1_000_000 * share)
    labelled = docs.select("doc_id", F.col("text").cast("string").alias("text")).join(F.broadcast(drawn), "doc_id").withColumn(
        "unseen", F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(CALIBRATE)) == 0)
    examples = labelled.mapInArrow(_examples, T.StructType([
        T.StructField("quality", T.DoubleType()), T.StructField("unseen", T.BooleanType()),
        T.StructField("features", VectorUDT())])).checkpoint()
    if examples.select("quality", "unseen").distinct().count() < 4:
        return QualityModel(np.zeros(BUCKETS), 0, 0)
    learner = LogisticRegression(labelCol="quality", regParam=PENALTY, standardization=False, maxIter=30)
    fitted = learner.fit(examples.where("NOT unseen"))
    weights = fitted.coefficients.toArray()
    answers = fitted.setRawPredictionCol("answer").transform(examples.where("unseen")).select(
        "quality", F.array(vector_to_array("answer")[1] - fitted.intercept).alias("score"))
    steps = LogisticRegression(labelCol="quality", featuresCol="score", regParam=1e-4).fit(
        answers.withColumn("score", array_to_vector("score")))
    return QualityModel(SCALE * weights, float(steps.coefficients[0]), float(steps.intercept))


def judge_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Apply the fixed limits and ``model`` to every whole text of ``docs`` (doc_id, text).

    Words stand between ASCII white space. Returns one row per row of ``docs``: doc_id; n_words; word_chars (characters
    in words); n_symbols (any of # * $ % & | < >); n_dup_lines (lines with a word that equal an earlier line); n_repeat_words
    (words in runs of three that the text has more than once); base_failed (fewer than 50 words, or more than half of
    them repeated); chance (of good quality, 0 to 1); and kept (neither failed nor of a chance below one half). Null and
    empty texts have no words and fail. Repeated rows are judged alike. Other columns are ignored.
    """
    names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

    def judge(batches):
        for batch, data, offsets, words in _blocks(batches):
            found = measure(data, offsets, words)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *(pa.array(found[name]) for name in names),
                 pa.array(model.chance(model.score(data, offsets, words)))], ["doc_id", *names, "chance"])

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    judged = texts.mapInArrow(judge, f"doc_id long, {', '.join(f'{name} long' for name in names)}, chance double")
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED * F.col("n_words"))
    return judged.withColumn("base_failed", failed).withColumn("kept", ~failed & (F.col("chance") >= LEAST_CHANCE))


def documents_by_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Judge every document of ``documents``, after learning from its quality labels."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return judge_quality(docs, fit_quality(docs, spark.read.parquet(f"{folder}/labels.parquet")))
