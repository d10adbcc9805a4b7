"""Stages of the corpus pipeline one by one, on documents made up for these tests."""

import numpy as np

import corpus_pipeline as cp

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def _docs(spark, texts):
    return spark.createDataFrame([(i, t, "en", None, None if t is None else len(t)) for i, t in texts], SCHEMA)


def _prose(seed, n=60):
    draw = np.random.default_rng(seed)
    return " ".join("".join(draw.choice(["ba", "ne", "ri", "to", "lu", "sa"], 3)) for _ in range(n))


def test_one_of_each_group_stays(spark):
    a, b = _prose(1), _prose(2)
    docs = _docs(spark, [(5, a), (3, a), (3, a), (4, a + " more"), (9, b), (None, b), (6, None), (7, ""), (3, _prose(3))])
    kept = sorted(((r.doc_id, r.text) for r in cp.drop_near_duplicates(spark, docs, "").collect()), key=str)
    assert [i for i, t in kept if t in (a, a + " more")] == [3]
    assert len([i for i, t in kept if t == b]) == 1
    assert len(kept) == 5 and {(6, None), (7, ""), (3, _prose(3))} <= set(kept)


def test_contaminated_documents_go(spark, scratch):
    question = _prose(4, 20)
    spark.createDataFrame([(1, question), (None, None)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    docs = _docs(spark, [(1, _prose(5)), (2, f"{_prose(6)} {question.upper()}"), (2, _prose(7)), (None, None)])
    kept = cp.drop_contaminated(spark, docs, scratch)
    assert kept.columns == docs.columns
    assert sorted((r.text for r in kept.collect()), key=str) == sorted([_prose(5), _prose(7), None], key=str)


def test_all_stages_run_over_given_tables(spark, data_root):
    packed = cp.run(spark, f"{data_root}/odd")
    ends = packed.groupBy("sequence_id").agg({"length": "sum", "offset": "max"}).collect()
    assert ends and all(r["sum(length)"] <= 1024 for r in ends)
    assert all(len(r.ids) == 4 * r.length for r in packed.limit(50).collect())
