"""Recurring lines, on documents made up for these tests."""

from collections import defaultdict

import numpy as np

from typelens.llm.line_templates import drop_recurring_lines


def _prose(draw, n=40):
    return " ".join(f"{'abcdefgh'[k % 8]}w{'xyzuv'[k % 5]}{chr(97 + k // 40)}" for k in draw.integers(0, 900, n))


def test_templates_go_and_all_else_stays(spark):
    draw = np.random.default_rng(5)
    names = ["ann", "bob", "cy", "dee", "eve", "flo", "gus", "hal", "ida", "jo", "kim", "lee"]
    bodies = [_prose(draw) for _ in names]
    rows = [(i, f"{body}\nPage {i} of 12\n\nThis text was sent in by {name} for all the readers of our paper\nown line of {name}", i)
            for i, (name, body) in enumerate(zip(names, bodies))]
    # Copies of one document share all lines, which does not make those templates.
    copy = f"{_prose(draw)}\n{_prose(draw)}"
    rows += [(100 + i, copy, 0) for i in range(30)]
    rows += [(7, "", 0), (None, None, 0), (8, "Page 3 of 12", 0)]
    got = drop_recurring_lines(spark.createDataFrame(rows, "doc_id long, text string, n_dropped int"), min_docs=10)
    assert got.columns == ["doc_id", "text", "n_lines", "n_dropped"]
    want = [(i, f"{body}\n\nown line of {name}", 5, 2) for i, (name, body) in enumerate(zip(names, bodies))]
    want += [(100 + i, copy, 2, 0) for i in range(30)] + [(7, "", 0, 0), (None, None, 0, 0), (8, "", 1, 1)]
    assert sorted(map(tuple, got.collect()), key=str) == sorted(want, key=str)


def test_few_documents_and_empty_tables(spark):
    docs = spark.createDataFrame([(i, "same line") for i in range(9)], "doc_id long, text string")
    assert {r.n_dropped for r in drop_recurring_lines(docs).collect()} == {0}
    assert drop_recurring_lines(docs.limit(0)).count() == 0
    numbers = spark.createDataFrame([(i, f"{i} {i * 7} {i * 9}") for i in range(20)], "doc_id long, text string")
    assert {r.n_dropped for r in drop_recurring_lines(numbers).collect()} == {0}


def test_recurring_lines_go_however_many_copies_share_them(spark):
    draw = np.random.default_rng(6)
    footer = "All readers may copy this paper for their own use"
    texts = [f"{_prose(draw)}\n{footer}" for _ in range(20)]
    # Near copies of one text, made up for the test: each has one word of its own.
    words = _prose(draw, 200).split()
    for i in range(60):
        own = list(words)
        own[draw.integers(0, 200)] = f"own{chr(97 + i % 26)}{chr(97 + i // 26)}"
        texts.append(" ".join(own[:100]) + "\n" + " ".join(own[100:]) + f"\n{footer}")
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r.text for r in drop_recurring_lines(docs).collect()}
    assert got == {i: text.removesuffix(f"\n{footer}") for i, text in enumerate(texts)}


def test_fields_are_found_in_lines_of_any_length(spark):
    draw = np.random.default_rng(7)
    names, sections = [f"name{chr(97 + k)}" for k in range(24)], ["news", "sports", "letters", "travel"]
    # Rows of a table have their bars in common, which does not make them templates.
    bodies = [f"{_prose(draw)}\nfruit | {' | '.join(_prose(draw, 4).split())}" for _ in names]
    # Bylines made up for the test; the last two begin alike and have the same number of words.
    lines = [f"Posted by {name} in {sections[k % 4]}\n"
             f"Dear reader {name} we thank you for your visit to the pages on {sections[k % 4]} and hope to see you\n"
             + (f"Sent from {name} with kind regards" if k % 2 else f"Sent from the desk of {name}") for k, name in enumerate(names)]
    docs = spark.createDataFrame([(k, f"{body}\n{line}") for k, (body, line) in enumerate(zip(bodies, lines))],
                                 "doc_id long, text string")
    assert {r.doc_id: r.text for r in drop_recurring_lines(docs).collect()} == dict(enumerate(bodies))


def test_unrelated_lines_that_begin_alike_do_not_hide_a_template(spark):
    draw = np.random.default_rng(8)
    # Bylines made up for the test. Some names are common among the other lines too.
    names = ["nameq", *(f"name{chr(97 + k % 26)}{chr(97 + k // 26)}" for k in range(39))]
    lines = [f"Posted by {name} in the sports section" for name in names]
    others = [f"Posted by {'nameq' if k % 4 == 0 else _prose(draw, 1)} {_prose(draw, 4)}" for k in range(400)]
    docs = [f"{_prose(draw)}\n{line}" for line in lines + others]
    got = drop_recurring_lines(spark.createDataFrame(list(enumerate(docs)), "doc_id long, text string")).collect()
    assert {r.doc_id for r in got if r.n_dropped} == set(range(40))


def test_repeated_lines_equal_a_plain_count(spark):
    draw = np.random.default_rng(9)
    pool = [_prose(draw, int(n)) for n in draw.integers(1, 30, 60)]
    texts = []
    for _ in range(120):
        shared = [pool[min(int(k), 59)] for k in draw.exponential(12, 4)]
        texts.append("\n".join([_prose(draw, 60), *shared, _prose(draw, 60)]))
    holders = defaultdict(set)
    for k, text in enumerate(texts):
        for line in text.split("\n"):
            holders[line].add(k)
    want = {k: "\n".join(line for line in text.split("\n") if len(holders[line]) < 10) for k, text in enumerate(texts)}
    got = drop_recurring_lines(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {r.doc_id: r.text for r in got} == want
    assert want != dict(enumerate(texts))
