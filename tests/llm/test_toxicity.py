"""Restored spelling and toxicity scores, on words and labels made up for these tests."""

import numpy as np
import pyarrow as pa

from typelens.llm.spelling import Speller, count_characters, restore_spelling
from typelens.llm.toxicity import learn_toxicity, score_toxicity

WORDS = "the rude troll wrote a grumpy letter to the noble baker and the baker sent a kind answer".split()


def _texts(n, seed):
    draw = np.random.default_rng(seed)
    return [" ".join(draw.choice(WORDS, 12)) for _ in range(n)]


def test_disguised_words_are_restored(spark):
    speller = Speller(count_characters(spark.createDataFrame([(t,) for t in _texts(500, 1)], "text string")))
    written = ["the tr0ll", "a gruuuuumpy b4k3r", "t r o l l", "the k.i.n.d baker", "plain letter, 2020!", "", None, "n0bl3\nrud3"]
    assert restore_spelling(pa.array(written), speller) == [
        "the troll", "a grumpy baker", "troll", "the kind baker", "plain letter, 2020!", "", "", "noble\nrude"]


def test_letters_doubled_split_or_spaced_out(spark):
    texts = _texts(500, 4) + ["a grass path to the class", "what a mess"] * 20
    speller = Speller(count_characters(spark.createDataFrame([(t,) for t in texts], "text string")))
    written = ["ttrroollll", "tro.ll", "t  r  o  l  l", "a me$$", "m3ss", "the letter, wait...", "a. b. c"]
    assert restore_spelling(pa.array(written), speller) == [
        "troll", "troll", "troll", "a mess", "mess", "the letter, wait...", "a. b. c"]


def test_each_of_two_insults_counts_alone(spark):
    # Both made-up insults stand in all toxic texts, so either explains all of them.
    rows = [(i, f"{t} zorgle and blimpf" if i % 6 == 0 else t) for i, t in enumerate(_texts(600, 3))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = docs.selectExpr("doc_id", "int(doc_id % 6 = 0) AS toxic")
    new = spark.createDataFrame([(1, "a zorgle wrote"), (2, "the blimpf sent a letter"), (3, "the baker sent a letter")],
                                "doc_id long, text string")
    found = {r.doc_id: r.score >= 0.3 for r in score_toxicity(new, *learn_toxicity(docs, labels)).collect()}
    assert found == {1: True, 2: True, 3: False}


def test_toxic_documents_are_found_in_disguise(spark):
    clean = [t.replace("troll", "baker").replace("grumpy", "kind") for t in _texts(300, 2)]
    rows = [(i, f"{t} grumpy troll" if i % 6 == 0 else t, i % 6 == 0) for i, t in enumerate(clean)]
    docs = spark.createDataFrame([r[:2] for r in rows], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(toxic)) for i, _, toxic in rows] + [(None, 1), (3, None)], "doc_id long, toxic int")
    signs, speller = learn_toxicity(docs, labels)
    new = spark.createDataFrame([(1, "a gr4mpy letter to the tr0ll", 0), (2, "the baker sent a letter", 0), (3, "", 0),
                                 (None, None, 0), (2, "t r o l l", 0), (5, "kind answer " * 20_000, 0)],
                                "doc_id long, text string, score int")
    got = [(r.doc_id, r.score >= 0.3) for r in score_toxicity(new, signs, speller).collect()]
    assert sorted(got, key=str) == sorted(
        [(1, True), (2, False), (3, False), (None, False), (2, True), (5, False)], key=str)


def test_without_labels_nothing_is_toxic(spark):
    docs = spark.createDataFrame([(1, "the rude troll")], "doc_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    assert score_toxicity(docs, *learn_toxicity(docs, labels)).first().score <= 0.5
    assert score_toxicity(docs.limit(0), *learn_toxicity(docs.limit(0), labels)).count() == 0
