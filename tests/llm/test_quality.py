import math
import os
import random

import numpy as np
import pytest

from typelens.llm import quality


def test_scores_equal_plain_model(spark, monkeypatch):
    monkeypatch.setattr(quality, "COMMON_PAIRS", 5)
    monkeypatch.setattr(quality, "SHARD_BYTES", 300)
    draw = random.Random(2)
    # Texts made up for the test.
    texts = [" ".join(draw.choice("the of and cat sat mat".split()) for _ in range(draw.randrange(1, 40))) for _ in range(60)]
    frame = spark.createDataFrame([(t, i) for i, t in enumerate(texts + ["", None, "unheard of"])], "text string, text_hash long")
    model, pairs = quality.train(frame.limit(60).select("text"))
    got = {r.text_hash: (r.log_p, r.n_words) for r in quality.log_probability(frame, model, pairs).collect()}
    seen, follows, words = {}, {}, {}
    for t in texts:
        w = t.split()
        for a, b in zip(w, w[1:]):
            seen[a, b] = seen.get((a, b), 0) + 1
    for (a, b), n in seen.items():
        follows.setdefault(a, []).append(n)
        words[b] = words.get(b, 0) + 1
    alone = {w: math.log((words.get(w, 0) + 0.5) / (len(seen) + 0.5 * 65536)) for t in texts for w in t.split()}
    d = model.discounts
    for i, t in enumerate(texts):
        w, want = t.split(), 0.0
        for k, b in enumerate(w):
            p = math.exp(alone[b])
            if k and w[k - 1] in follows:
                own = follows[w[k - 1]]
                n = seen.get((w[k - 1], b), 0)
                p = max(n - d[min(n, 3)], 0) / sum(own) + sum(d[min(x, 3)] for x in own) / sum(own) * p
            want += math.log(p)
        assert got[i] == (pytest.approx(want, abs=1e-6), len(w))
    assert got[60] == got[61] == (0, 0) and got[62][1] == 2


def test_junk_goes_and_good_text_stays(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    judged = {r.doc_id: r.kept for r in quality.document_quality(spark, folder).collect()}
    labels = spark.read.parquet(f"{folder}/labels.parquet").collect()
    assert np.mean([judged[r.doc_id] for r in labels if r.quality == 1]) >= 0.99
    assert np.mean([judged[r.doc_id] for r in labels if r.quality == 0]) <= 0.05


def test_odd_tables(spark):
    rows = [(1, None, None), (1, "", "en"), (2, "a b c", None), (2, "a b c", None), (None, "zz zz", "en"), (3, "x" * 90000, "en")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string").selectExpr("*", "1 AS trusted", "2 AS mean")
    for trusted in (docs.select("doc_id"), docs.select("doc_id").limit(0)):
        got = quality.perplexity_filter(docs, trusted).collect()
        assert len(got) == 6 and {r.n_words for r in got if r.doc_id == 1} == {0}
    assert quality.perplexity_filter(docs.limit(0), docs).count() == 0
