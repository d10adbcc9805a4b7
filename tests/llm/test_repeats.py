import hashlib
import os
import random
import re

import numpy as np
import pyarrow as pa
import pytest

from typelens.llm import repeats

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def brute_force(rows, window):
    words = [(i, WORD.findall(t or "")) for i, t in rows]
    first = {}
    for i, w in words:
        for s in range(len(w) - window + 1):
            run = tuple(w[s:s + window])
            first[run] = min(first.get(run, 2**63), 2**63 - 1 if i is None else i)
    out = []
    for i, w in words:
        gone = set()
        for s in range(len(w) - window + 1):
            if first[tuple(w[s:s + window])] < (2**63 - 1 if i is None else i):
                gone.update(range(s, s + window))
        kept = " ".join(x for k, x in enumerate(w) if k not in gone)
        out.append((i, len(w), len(gone), hashlib.sha256(kept.encode()).hexdigest()))
    return sorted(out, key=str)


def digests(df):
    return sorted(((r.doc_id, r.n_words, r.n_removed, hashlib.sha256(r.kept_text.encode()).hexdigest())
                   for r in df.collect()), key=str)


@pytest.mark.parametrize("shard_bytes", [16 << 20, 2000])
def test_odd_texts(spark, monkeypatch, shard_bytes):
    monkeypatch.setattr(repeats, "SHARD_BYTES", shard_bytes)
    draw = random.Random(5)
    # Texts made up for the test, of few different words, so that runs recur.
    rows = [(i, "  ".join(draw.choice(["a", "b", "ä ß"]) for _ in range(draw.randrange(40)))) for i in range(60)]
    rows += [(100, None), (101, ""), (102, " \n\t "), (None, rows[3][1]), (None, "x " * 30), (7, rows[9][1]),
             (7, rows[9][1]), (-4, "a b a b a b\na b a b"), (103, "a " * 90000), (104, "q " * 70000 + "a " * 20)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 AS shard", "'x' AS repeated")
    assert digests(repeats.remove_repeats(docs, window=6)) == brute_force(rows, 6)
    assert repeats.remove_repeats(docs.limit(0)).count() == 0


def test_common_passage_weighs_once_per_block():
    passage = " ".join(f"w{i}" for i in range(60))
    n = 500
    batch = pa.RecordBatch.from_pydict({"text": [f"{i} {passage}" for i in range(n)], "order_id": list(range(n)),
                                        "text_hash": list(range(n))})
    rows = [row for out in repeats._deal([batch], 50, 4) for row in out.to_pylist()]
    # Each text starts with a run of its own; the 11 runs of the passage are asked for once.
    assert sum(len(row["hashes"]) // 7 for row in rows) == n + 11
    runs = [np.frombuffer(row["docs"], np.int64).reshape(-1, 3)[:, 2].sum() for row in rows]
    assert sum(runs) == 12 * n


def test_whole_table(spark, data_root):
    folder = os.path.join(data_root, "odd")
    rows = [tuple(r) for r in spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()]
    assert sorted(map(tuple, repeats.without_repeats(spark, folder).collect()), key=str) == brute_force(rows, 50)
