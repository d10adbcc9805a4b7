"""Word counts compared with a plain count, and verdicts on held-out labels."""

import os
import re

import pytest
from pyspark.sql import functions as F

from typelens.llm.quality_rules import fit_quality, judge_quality

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def brute_force(text):
    text = text or ""
    words, lines = WORD.findall(text), [line for line in text.split("\n") if WORD.search(line)]
    runs = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    repeated = {i + k for i, run in enumerate(runs) if runs.count(run) > 1 for k in range(3)}
    failed = len(words) < 50 or 100 * len(repeated) > 50 * len(words)
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated), failed)


@pytest.fixture(scope="module")
def model(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    labels = spark.read.parquet(f"{folder}/labels.parquet").where("doc_id % 4 <> 2")
    return fit_quality(spark.read.parquet(f"{folder}/documents.parquet"), labels)


def test_counts_on_odd_texts(spark, model):
    texts = ["", None, " \n\n\t", "a b c a b c", "a a a a", "same\nsame\n same\n\nsame \nsame\r", "é#ö*$ x%&|<>\n|\n|", "one two",
             "x" * 200_000, "word " * 60, " ".join(f"w{k}" for k in range(49)), " ".join(f"w{k}" for k in range(50)),
             "a b", "c a b", " ".join(f"w{k % 40}" for k in range(70)) + "\n" + "z " * 10]
    rows = [*enumerate(texts), (None, texts[4]), (3, texts[3])]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 AS n_words", "'x' AS quality")
    got = judge_quality(docs, model).drop("chance", "kept").collect()
    assert sorted(map(tuple, got), key=str) == sorted(((i, *brute_force(t)) for i, t in rows), key=str)
    assert judge_quality(docs.limit(0), model).count() == 0


def test_a_verdict_depends_on_the_text_alone(spark, model, data_root):
    docs = spark.read.parquet(os.path.join(data_root, "odd", "documents.parquet")).select("doc_id", "text")
    together = {r.doc_id: r.chance for r in judge_quality(docs.coalesce(1), model).collect()}
    apart = {r.doc_id: r.chance for r in judge_quality(docs.repartition(40), model).collect()}
    assert together.keys() == apart.keys() and all(abs(c - apart[i]) < 1e-9 for i, c in together.items())


def test_held_out_labels(spark, model, data_root):
    folder = os.path.join(data_root, "sf0.1")
    labels = spark.read.parquet(f"{folder}/labels.parquet").where("doc_id % 4 = 2")
    judged = judge_quality(spark.read.parquet(f"{folder}/documents.parquet"), model).where("NOT base_failed").join(labels, "doc_id")
    shares = {r.quality: r.right for r in judged.groupBy("quality").agg(
        F.avg((F.col("kept") == (F.col("quality") == 1)).cast("int")).alias("right")).collect()}
    assert shares[0] > 0.95 and shares[1] > 0.99


def test_labels_of_one_kind_decide_nothing(spark):
    docs = spark.createDataFrame([(k, " ".join(f"w{j}" for j in range(60))) for k in range(9)], "doc_id long, text string")
    labels = spark.createDataFrame([(k, 1) for k in range(9)] + [(None, 0), (2, None)], "doc_id long, quality int")
    for given in (labels, labels.limit(0)):
        assert {(r.chance, r.kept) for r in judge_quality(docs, fit_quality(docs, given)).collect()} == {(0.5, True)}
