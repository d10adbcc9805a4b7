import hashlib
import re

import pytest

from typelens.llm import phrases

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall("".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or ""))


def brute_force(docs, items, window=10):
    out = []
    for doc_id, text in docs:
        w, hit, found = words(text), set(), set()
        for item, phrase in items:
            p = words(phrase)
            if item is None or not p:
                continue
            for k in range(max(1, len(p) - window + 1)):
                part = p[k:k + window]
                for s in range(len(w) - len(part) + 1):
                    if w[s:s + len(part)] == part:
                        hit.update(range(s, s + len(part)))
                        found.add(str(item))
        ids = ",".join(sorted(found))
        out.append((doc_id, len(w), len(hit), len(found), hashlib.sha256(ids.encode()).hexdigest(), bool(hit)))
    return sorted(out, key=str)


# Texts made up for the test.
PHRASE = "What is the NAME of the river that runs through the old town of Überlingen, please"
ITEMS = [(1, PHRASE), (2, "short item"), (10, PHRASE + "!"), (3, ""), (4, None), (None, "no id here"), (5, "a a a")]
DOCS = [(1, f"before {PHRASE.lower()} after"), (2, "What is the name of the river that runs along the old town"),
        (3, "SHORT-item short x item short item"), (4, None), (5, ""), (6, "... !!"), (7, "a a a a a"),
        (7, "a a"), (8, "what is the name of the river that runs"), (None, "short item"), (9, PHRASE * 400)]


@pytest.mark.parametrize("part_words", [2_000_000, 10])
def test_equals_brute_force(spark, scratch, monkeypatch, part_words):
    monkeypatch.setattr(phrases, "PART_WORDS", part_words)
    docs = spark.createDataFrame(DOCS, "doc_id long, text string").selectExpr("*", "1 AS items", "'x' AS spans")
    docs.write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame(ITEMS, "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    got = sorted((tuple(r) for r in phrases.contamination(spark, scratch).collect()), key=str)
    assert got == brute_force(DOCS, ITEMS)


def test_near_phrases_within_slack(spark):
    docs = spark.createDataFrame([(1, "one two extra three four five")], "doc_id long, text string")
    items = spark.createDataFrame([("q", "one two three four five")], "item_id string, text string")
    assert phrases.benchmark_hits(docs, items).first()["spans"] == []
    assert phrases.benchmark_hits(docs, items, slack=1).first()["items"] == ["q"]


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "one two")], "doc_id long, text string")
    items = spark.createDataFrame([], "item_id long, text string")
    assert phrases.benchmark_hits(docs, items).first()["n_words"] == 2
    assert phrases.benchmark_hits(docs.limit(0), docs.withColumnRenamed("doc_id", "item_id")).count() == 0
