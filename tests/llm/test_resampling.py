"""Buckets, weights and ranks compared with a plain count of every word and pair."""

import hashlib
import math
import os
import re
import zlib
from collections import Counter

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from typelens.llm.resampling import draw_like, joined_crcs

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def _buckets(text):
    words = WORD.findall("".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or ""))
    features = words + [f"{a} {b}" for a, b in zip(words, words[1:])]
    return len(words), [zlib.crc32(f.encode()) % 10_000 for f in features]


def brute_force(rows, target):
    found = [(doc_id, *_buckets(text)) for doc_id, text in rows]
    s, t = Counter(b for _, _, own in found for b in own), Counter(b for text in target for b in _buckets(text)[1])
    gains = {b: math.floor(1000 * math.log((t[b] + 1.0) * (s.total() + 10_000.0) / ((s[b] + 1.0) * (t.total() + 10_000.0)))) for b in s}
    out = []
    for doc_id, n_words, own in found:
        weight = sum(gains[b] for b in own) // len(own) if own else 0
        h = int(hashlib.sha256(f"7:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
        out.append((n_words, doc_id, len(own), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))))
    long = sorted((r for r in out if r[0] >= 20), key=lambda r: (-r[4], r[1] is not None, r[1] or 0))
    ranks = {id(r): k + 1 for k, r in enumerate(long[:25 * len(long) // 100])}
    return sorted(((*r[1:], ranks.get(id(r))) for r in out), key=str)


@settings(deadline=None, max_examples=50)
@given(st.lists(st.tuples(st.binary(max_size=30), st.binary(max_size=300)), min_size=1, max_size=9))
def test_crc_of_joined_parts(parts):
    first, second = (np.array([zlib.crc32(p[k]) for p in parts], np.uint32) for k in (0, 1))
    assert joined_crcs(first, second, np.array([len(b) for _, b in parts])).tolist() == [zlib.crc32(a + b) for a, b in parts]


def test_odd_texts(spark):
    texts = ["One two, TWO one", "", None, " .,; ", "é" * 5000, "ein Über-Wort\x00\x01\x02 1\x7f2", "a\x01b", "x" * 300_000,
             "\x020 \x021 " + "y" * 200, " ".join(f"w{k % 97}" for k in range(40_000))]
    rows = [(k, text) for k, text in enumerate(texts)] + [(None, "no id"), (9, texts[9])]
    rows += [(100 + k, " ".join(f"w{k * j % 31}" for j in range(25))) for k in range(60)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "'x' AS score", "1 AS rank")
    target = ["w1 w2 w3 One", None, "w5 w10 w15"]
    got = draw_like(docs, spark.createDataFrame([(t,) for t in target], "text string"))
    assert sorted(map(tuple, got.collect()), key=str) == brute_force(rows, target)
    assert draw_like(docs.limit(0), docs.limit(0)).count() == 0


def test_whole_tables(spark, data_root):
    folder = os.path.join(data_root, "odd")
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    target = spark.read.parquet(f"{folder}/benchmark.parquet").select("text")
    want = brute_force([tuple(r) for r in docs.collect()], [r.text for r in target.collect()])
    assert sorted(map(tuple, draw_like(docs, target).collect()), key=str) == want
