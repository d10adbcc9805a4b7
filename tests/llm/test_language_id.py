"""Language of texts made of syllables that each made-up language has for its own."""

import numpy as np

from typelens.llm.language_id import detect_language, train

SYLLABLES = {"one": ["ka", "ti", "mo", "ru"], "two": ["sch", "en", "ung", "be"], "three": ["ção", "lh", "os", "em"]}


def _text(draw, lang, words=30):
    return " ".join("".join(draw.choice(SYLLABLES[lang], 3)) for _ in range(words))


def test_held_out_texts_and_odd_rows(spark):
    draw = np.random.default_rng(3)
    rows = [(i, _text(draw, lang), lang) for i, lang in enumerate(list(SYLLABLES) * 60)]
    models = train(spark.createDataFrame([*rows, (None, None, "one"), (1, "x", None)], "doc_id long, text string, lang string"))
    new = [(i, _text(draw, lang, 5), lang) for i, lang in enumerate(list(SYLLABLES) * 20)]
    odd = [(900, None, "und"), (901, "", "und"), (902, "12 + 3!", "und"), (903, _text(draw, "two", 50_000), "two")]
    docs = spark.createDataFrame([r[:2] for r in new + odd], "doc_id long, text string")
    got = {r.doc_id: r for r in detect_language(docs, models).collect()}
    assert {i: r.lang_pred for i, r in got.items()} == {i: lang for i, _, lang in new + odd}
    assert all(0 <= r.score <= 1 for r in got.values()) and got[900].score == 0
    strange = spark.createDataFrame([(1, "qxqx wzwz jyjy " * 5)], "doc_id long, text string")
    assert detect_language(strange, models).first().unlike


def test_nothing_to_learn_from(spark):
    docs = spark.createDataFrame([(1, "any")], "doc_id long, text string")
    models = train(spark.createDataFrame([], "doc_id long, text string, lang string"))
    assert detect_language(docs, models).first().lang_pred == "und"
