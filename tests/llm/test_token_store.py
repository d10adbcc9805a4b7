import os
import zlib

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from typelens.llm import token_store
from typelens.llm.tokens import tokenizer_definition


@settings(max_examples=60, deadline=None)
@given(st.lists(st.integers(0, 40), max_size=1500))
def test_wavelet_matrix_equals_array(ids):
    ids = np.array(ids, np.uint32)
    matrix = token_store.WaveletMatrix.build(ids)
    assert matrix.all_ids().tolist() == ids.tolist()
    assert matrix.access(np.arange(len(ids))).tolist() == ids.tolist()
    for token in (0, 1, 7, 40, 99):
        assert matrix.count(token) == (ids == token).sum()
        assert matrix.occurrences(token).tolist() == np.flatnonzero(ids == token).tolist()


def expected(rows, end_id):
    plain = Tokenizer.from_str(tokenizer_definition("word_bpe_49k.json"))
    start, out = 0, []
    for doc_id, text in rows:
        ids = np.array(plain.encode(text or "", add_special_tokens=False).ids + [end_id], "<u4")
        out.append((doc_id, start, len(ids), zlib.crc32(ids.tobytes())))
        start += len(ids)
    return out


def test_odd_texts(spark, scratch):
    # Texts made up for the test.
    texts = ["", None, "Hello  WORLD\n\nit's", "x" * 3000, "Ünï　code é 漢字 🙂", "a<|endoftext|>b", "same", "same",
             "Σίσυφοσ ΟΔΟΣ", "word, " * 5000]
    rows = [(7 * i - 9, t) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows[::-1], "doc_id long, text string").selectExpr("*", "1 AS shard", "2 AS tie")
    path = os.path.join(scratch, "store")
    token_store.write_token_store(docs, path, tokenizer_definition("word_bpe_49k.json"), 1)
    got = token_store.read_token_store(spark, path).drop("ids").collect()
    assert sorted(map(tuple, got)) == expected(rows, 1)
    ends = token_store.token_occurrences(spark, path, 1).orderBy("position").collect()
    assert [r.doc_id for r in ends] == [r[0] for r in rows]
    assert [r.position for r in ends] == [s + n - 1 for _, s, n, _ in expected(rows, 1)]


def test_whole_table(spark, data_root):
    folder = os.path.join(data_root, "odd")
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").orderBy("doc_id").collect()
    assert sorted(map(tuple, token_store.stored_tokens(spark, folder).collect())) == expected(docs, 1)


def test_empty_table(spark, scratch):
    docs = spark.createDataFrame([], "doc_id long, text string")
    path = os.path.join(scratch, "store")
    token_store.write_token_store(docs, path, tokenizer_definition("word_bpe_49k.json"), 1)
    assert token_store.read_token_store(spark, path).count() == 0
