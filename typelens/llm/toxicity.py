"""Score documents for toxicity after undoing disguised spelling.

What gives a text away is learned from labelled documents: words, and beginnings
of words, that stand in toxic ones far more often than chance allows. A sign
counts if it still holds among documents that stronger signs leave unexplained,
or if hardly any clean document has it. Words that merely share some texts with
an insult do neither.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from typelens.llm.language_id import is_held_out
from typelens.llm.spelling import Speller, count_characters
from typelens.llm.tokens import blocks_of, string_buffers
from typelens.llm.words import find_words, mix
from typelens.session import ensure_checkpoint_dir

# Labelled documents to learn from; more are thinned to about this number by a hash of doc_id.
TRAIN_DOCS = 20_000

# Bytes of a word's beginning that count as a sign of their own, next to the whole word.
BEGINNINGS = (4, 5, 6, 8)

# Share of toxic documents, among those left to explain, above which a sign counts.
LEAST_SHARE = 0.75

# Share of toxic documents, among all that have a sign, which is enough by itself if it is certain.
SURE_SHARE = 0.9

_LETTERS = np.zeros(256, bool)
_LETTERS[0x80:] = True
for _case in ("a", "A"):
    _LETTERS[ord(_case):ord(_case) + 26] = True


def word_signs(data: np.ndarray, offsets: np.ndarray):
    """Yield (text, sign) arrays for whole words and for each length of their beginnings."""
    words = find_words(data, offsets, _LETTERS, lower=True)
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(words.of_text))
    yield text, words.hashes
    lengths = words.ends - words.starts
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    padded = padded | ((padded >= ord("A")) & (padded <= ord("Z"))) * np.uint8(32)
    begin = np.zeros(len(text), np.uint64)
    for size in range(1, max(BEGINNINGS) + 1):
        begin |= padded[words.starts + size - 1].astype(np.uint64) << np.uint64(8 * (size - 1))
        if size in BEGINNINGS:
            long = lengths >= size
            yield text[long], mix(begin[long] + np.uint64(size))


@dataclass
class ToxicSigns:
    """Sorted signs, each with the share of toxic documents among those it explains, and the share without any."""

    signs: np.ndarray
    share: np.ndarray
    base: float

    def score(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Chance from 0 to 1 that each text is toxic, taking its signs as independent."""
        clean = np.full(len(offsets) - 1, 1 - self.base)
        if len(self.signs):
            hits = []
            for text, sign in word_signs(data, offsets):
                at = np.minimum(np.searchsorted(self.signs, sign), len(self.signs) - 1)
                found = self.signs[at] == sign
                hits.append(text[found] * len(self.signs) + at[found])
            text, at = np.divmod(np.unique(np.concatenate(hits)), len(self.signs))
            np.multiply.at(clean, text, 1 - self.share[at])
        return 1 - clean


def _restored(batches, speller: Speller):
    for batch in batches:
        data, offsets = string_buffers(batch.column("text"))
        for first, last in blocks_of(offsets):
            yield batch, first, last, *speller.restore(data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first])


def _signs_of(batches, speller: Speller):
    """Yield (toxic, text, sign), each sign once for each text of a block."""
    for batch, first, last, data, offsets in _restored(batches, speller):
        text, sign = (np.concatenate(x) for x in zip(*word_signs(data, offsets)))
        order = np.lexsort((text, sign))
        text, sign = text[order], sign[order]
        new = np.ones(len(sign), bool)
        new[1:] = (sign[1:] != sign[:-1]) | (text[1:] != text[:-1])
        yield np.asarray(batch.column("toxic").slice(first, last - first)) == 1, text[new], sign[new]


def surprise(toxic: np.ndarray, docs: np.ndarray, base: float) -> np.ndarray:
    """Log-likelihood ratio of a sign's share of toxic documents against ``base``; 0 where it is no higher."""
    share = toxic / docs
    clean = docs - toxic
    with np.errstate(divide="ignore", invalid="ignore"):
        ratio = 2 * (toxic * np.log(share / base) + np.where(clean > 0, clean * np.log((1 - share) / (1 - base)), 0))
    return np.where(share > base, ratio, 0)


def least_share(toxic: np.ndarray, docs: np.ndarray, z: float = 1.96) -> np.ndarray:
    """Lower end of the Wilson interval of the share of toxic documents."""
    share, spread = toxic / docs, z * z / docs
    return (share + spread / 2 - z * np.sqrt((share * (1 - share) + spread / 4) / docs)) / (1 + spread)


def learn_signs(labelled: DataFrame, speller: Speller) -> ToxicSigns:
    """Toxic signs of ``labelled`` (text, toxic of 0 or 1)."""
    def count(batches):
        for toxic, text, sign in _signs_of(batches, speller):
            heads = np.flatnonzero(np.diff(sign, prepend=~sign[:1]))
            if len(heads):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(sign[heads].view(np.int64)), pa.array(np.add.reduceat(toxic[text].astype(np.int64), heads)),
                     pa.array(np.diff(heads, append=len(sign)))], ["sign", "toxic", "docs"])

    sizes = labelled.agg(F.count("*"), F.sum("toxic")).first()
    n_docs, n_toxic = sizes[0], sizes[1] or 0
    nothing = ToxicSigns(np.zeros(0, np.uint64), np.zeros(0), (n_toxic + 1) / (n_docs + 2))
    if not 0 < n_toxic < n_docs:
        return nothing
    counts = labelled.mapInArrow(count, "sign long, toxic long, docs long").groupBy("sign").agg(
        F.sum("toxic").alias("toxic"), F.sum("docs").alias("docs")).checkpoint()
    often = counts.where("toxic > 2 AND 2 * toxic >= docs").toArrow()
    toxic, docs = (often.column(c).to_numpy().astype(float) for c in ("toxic", "docs"))
    # At this limit, fewer than one of all signs would pass by chance.
    value = surprise(toxic, docs, n_toxic / n_docs)
    passed = value > 2 * np.log(max(2, counts.count()))
    signs = often.column("sign").to_numpy().view(np.uint64)[passed]
    if not len(signs):
        return nothing
    order = np.argsort(signs)
    signs, value, toxic, docs = signs[order], *(x[passed][order] for x in (value, toxic, docs))
    sure = least_share(toxic, docs)

    def find(batches):
        for toxic, text, sign in _signs_of(batches, speller):
            at = np.minimum(np.searchsorted(signs, sign), len(signs) - 1)
            found = signs[at] == sign
            text, at = text[found], at[found]
            order = np.argsort(text, kind="stable")
            own = np.split(at[order], np.flatnonzero(np.diff(text[order])) + 1) if len(text) else []
            yield pa.RecordBatch.from_arrays([pa.array(toxic[np.unique(text)]), pa.array(own, pa.list_(pa.int64()))],
                                             ["toxic", "signs"])

    found = labelled.mapInArrow(find, "toxic boolean, signs array<long>").toArrow()
    is_toxic = np.asarray(found.column("toxic")).astype(bool)
    own = found.column("signs").combine_chunks()
    doc = np.repeat(np.arange(len(found)), np.asarray(own.value_lengths(), np.int64))
    sign = np.asarray(own.flatten(), np.int64)
    order = np.argsort(sign, kind="stable")
    of_sign = np.split(doc[order], np.searchsorted(sign[order], np.arange(1, len(signs))))
    open_docs, chosen, share = np.ones(len(found), bool), [], []
    for k in np.lexsort((signs, -value)):
        left = of_sign[k][open_docs[of_sign[k]]]
        if len(left) and is_toxic[left].mean() > LEAST_SHARE:
            chosen.append(k)
            share.append((is_toxic[left].sum() + 0.5) / (len(left) + 1))
            open_docs[left] = False
        elif sure[k] > SURE_SHARE:
            chosen.append(k)
            share.append(sure[k])
    order = np.argsort(chosen)
    explained = ~open_docs
    base = (n_toxic - is_toxic[explained].sum() + 0.5) / (n_docs - explained.sum() + 1)
    return ToxicSigns(signs[np.array(chosen)[order]], np.array(share)[order], float(base))


def score_toxicity(docs: DataFrame, signs: ToxicSigns, speller: Speller) -> DataFrame:
    """Chance of each text of ``docs`` (doc_id, text) to be toxic, after its spelling is restored.

    Returns one row per row: doc_id and score (0 to 1). Null and empty texts get
    the score of a text without any sign. Other columns are ignored.
    """
    def score(batches):
        for batch, first, last, data, offsets in _restored(batches, speller):
            yield pa.RecordBatch.from_arrays([batch.column("doc_id").slice(first, last - first),
                                              pa.array(signs.score(data, offsets))], ["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).mapInArrow(
        score, "doc_id long, score double")


def learn_toxicity(docs: DataFrame, labels: DataFrame) -> tuple[ToxicSigns, Speller]:
    """Signs from the ``labels`` (doc_id, toxic) of ``docs`` and a speller from the characters of all ``docs``.

    Labels without doc_id or toxic are left out; a document with several is
    toxic if one says so. Without labels of both kinds there are no signs.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    speller = Speller(count_characters(docs))
    labels = labels.dropna(subset=["doc_id", "toxic"]).groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
    share = TRAIN_DOCS / max(1, labels.count())
    drawn = labels.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < 1_000_000 * share)
    labelled = docs.select("doc_id", "text").join(F.broadcast(drawn), "doc_id").select("text", "toxic")
    return learn_signs(labelled, speller), speller


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document of ``documents``, learned from the labels of those that are not held out."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    labels = spark.read.parquet(f"{folder}/labels.parquet").where(~is_held_out())
    scored = score_toxicity(docs, *learn_toxicity(docs, labels))
    return scored.select("doc_id", is_held_out().alias("held_out"), "score",
                         (F.col("score") >= 0.3).cast("int").alias("predicted"))
