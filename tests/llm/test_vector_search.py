import math
import os

import pytest

from typelens.llm import vector_search


def brute_force(rows, k):
    usable = [(i, [math.floor(256 * x) for x in v]) for i, v in rows
              if i is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)]
    out = []
    for n, (query, v) in enumerate(usable):
        if query % 50 == 0:
            scores = sorted((-sum(a * b for a, b in zip(v, w)), i) for m, (i, w) in enumerate(usable) if m != n)
            out += [(query, r + 1, i, -s) for r, (s, i) in enumerate(scores[:k])]
    return sorted(out)


@pytest.mark.parametrize("block_rows", [8192, 3])
def test_odd_vectors(spark, monkeypatch, block_rows):
    monkeypatch.setattr(vector_search, "BLOCK_ROWS", block_rows)
    rows = [(0, [0.5, -0.25, 0.0]), (1, [0.5, -0.25, 0.0]), (2, [0.5, -0.25, 0.0]), (3, None), (4, [0.1, None, 0.2]),
            (5, [0.1, float("nan"), 0.2]), (6, [float("inf"), 0.0, 0.0]), (7, []), (None, [1.0, 1.0, 1.0]),
            (50, [0.0, 0.0, 0.0]), (100, [-0.001, 0.999, 3.5]), (100, [1.0, 2.0, 3.0]), (8, [1.0, 2.0]), (9, [9.0] * 5)]
    vectors = spark.createDataFrame(rows, "vec_id long, vector array<double>").selectExpr(
        "*", "vec_id % 50 = 0 AS is_query", "1 AS block", "'x' AS score")
    got = vector_search.nearest_vectors(vectors, k=5, scale=256.0)
    assert sorted(map(tuple, got.collect())) == brute_force(rows, 5)
    assert vector_search.nearest_vectors(vectors.limit(0)).count() == 0


def test_whole_table(spark, data_root):
    folder = os.path.join(data_root, "odd")
    rows = [tuple(r) for r in spark.read.parquet(f"{folder}/embeddings.parquet").select("vec_id", "embedding").collect()]
    assert sorted(map(tuple, vector_search.nearest_embeddings(spark, folder).collect())) == brute_force(rows, 5)
