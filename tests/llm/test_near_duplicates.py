import os
import random
import re

import pytest

from typelens.llm import near_duplicates

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def shingles(text, size):
    words = WORD.findall("".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or ""))
    if not words:
        return frozenset()
    return frozenset(tuple(words[i:i + size]) for i in range(max(1, len(words) - size + 1)))


def brute_force(rows, size):
    sets = [shingles(t, size) for _, t in rows]
    group = list(range(len(rows)))

    def find(x):
        while group[x] != x:
            x = group[x]
        return x

    holders = {}
    for i, s in enumerate(sets):
        for x in s:
            holders.setdefault(x, []).append(i)
    near = {(i, j) for own in holders.values() for i in own for j in own if i < j}
    for i, j in near:
        if 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j]):
            group[find(i)] = find(j)
    ids = {}
    for i, (doc_id, _) in enumerate(rows):
        ids.setdefault(find(i), []).append(doc_id)
    out = []
    for i, (doc_id, _) in enumerate(rows):
        smallest = min((d for d in ids[find(i)] if d is not None), default=None)
        out.append((doc_id, len(sets[i]), smallest, doc_id == smallest))
    return sorted(out, key=str)


def test_odd_texts_and_chains(spark):
    draw = random.Random(3)
    # Texts made up for the test: chains of copies, each a little further from the first.
    rows = []
    for g in range(12):
        words = [f"w{draw.randrange(9999)}" for _ in range(120)]
        for _ in range(12):
            rows.append((len(rows), " ".join(words)))
            words[draw.randrange(120)] = f"w{draw.randrange(9999)}"
            words[draw.randrange(120)] = f"w{draw.randrange(9999)}"
    rows += [(900, None), (901, None), (902, ""), (903, " \n"), (904, "One two"), (905, "one  TWO"), (906, "two one"),
             (-5, rows[7][1].upper()), (907, "é" * 5000), (907, "é" * 5000), (None, "no id"), (None, rows[40][1])]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 AS node", "'x' AS root")
    got = near_duplicates.near_duplicates(docs, shingle=4).drop("text_hash", "component").collect()
    assert sorted(map(tuple, got), key=str) == brute_force(rows, 4)
    assert near_duplicates.near_duplicates(docs.limit(0)).count() == 0


@pytest.mark.parametrize("links, roots", [
    ([(b"a", b"b"), (b"c", b"b"), (b"d", b"c"), (b"x", b"y")], {b"b": b"a", b"c": b"a", b"d": b"a", b"y": b"x"}),
    ([(bytes([i]), bytes([i + 1])) for i in range(40)], {bytes([i + 1]): bytes([0]) for i in range(40)}), ([], {})])
def test_components(spark, links, roots):
    got = near_duplicates.connected_components(spark.createDataFrame(links, "a binary, b binary"))
    assert {bytes(r.node): bytes(r.root) for r in got.collect()} == roots


def test_a_round_of_components_moves_the_links_twice(spark):
    links, tracker = spark.createDataFrame([(b"a", b"b"), (b"a", b"c")], "a binary, b binary"), spark.sparkContext.statusTracker()
    spark.sparkContext.setJobGroup("components", "")
    assert near_duplicates.connected_components(links).count() == 2
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    stages = {s for job in tracker.getJobIdsForGroup("components") for s in tracker.getJobInfo(job).stageIds}
    # Two rounds of three stages and a summary of two, and the count above.
    assert 0 < sum(tracker.getStageInfo(s).numCompletedTasks > 0 for s in stages if tracker.getStageInfo(s)) <= 12


def test_copies_that_are_too_different_do_not_meet(spark):
    draw = random.Random(8)
    # Texts made up for the test: all made from one, some near enough to each other and most not.
    base = [f"w{k}" for k in range(400)]
    rows = []
    for changed, n in ((5, 20), (12, 80)):
        for _ in range(n):
            words = list(base)
            for k in draw.sample(range(0, 400, 5), changed):
                words[k] = f"x{draw.randrange(10**9)}"
            rows.append((len(rows), " ".join(words)))
    texts = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "xxhash64(text) AS text_hash")
    got = near_duplicates.near_duplicates(texts, shingle=4).drop("text_hash", "component").collect()
    assert sorted(map(tuple, got), key=str) == brute_force(rows, 4)
    _, nodes, _ = near_duplicates.signed_buckets(texts, 4)
    sets = near_duplicates.shared_sets(texts, nodes, nodes, 4)
    meet = near_duplicates.similar_across(sets, nodes.selectExpr("node", "node AS root"), 80).count()
    found = [shingles(t, 4) for _, t in rows]
    similar = sum(100 * len(a & b) >= 80 * len(a | b) for i, a in enumerate(found) for b in found[:i])
    assert 0 < similar <= meet <= 2 * similar < 400


def test_whole_table(spark, data_root):
    folder = os.path.join(data_root, "odd")
    rows = [tuple(r) for r in spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()]
    got = near_duplicates.document_components(spark, folder).collect()
    assert sorted(map(tuple, got), key=str) == brute_force(rows, 4)
