import os
import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from typelens.llm import packing
from typelens.llm.tokens import tokenizer_definition


def plain_best_fit(lengths, capacity):
    rooms = []
    for n in sorted(lengths, reverse=True):
        fits = [r for r in rooms if r >= n]
        if fits:
            rooms.remove(min(fits))
        rooms.append((min(fits) if fits else capacity) - n)
    return len(rooms)


@settings(max_examples=60, deadline=None)
@given(st.lists(st.integers(1, 20), max_size=60))
def test_bins_equal_plain_best_fit(lengths):
    bins, used = packing.OpenBins(20), {}
    for n in sorted(lengths, reverse=True):
        chosen, offset = bins.place(n)
        assert offset == used.get(chosen, 0)
        used[chosen] = offset + n
    assert all(n <= 20 for n in used.values())
    assert bins.n_bins == len(used) == plain_best_fit(lengths, 20)


# Texts made up for the test.
TEXTS = ["", None, "a", "two  words\n\n and   more", "x" * 5000, "Ünï　code  text 漢字 🙂", "it's <|endoftext|> here",
         "same", "same", " lead and trail ", "word, " * 9000, "\t tabs\r\n", "a.b,c!? (d) $5"]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t) for i, t in enumerate(TEXTS)] + [(3, "again"), (None, "no id")]
    return spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 AS length", "'x' AS shard")


@pytest.mark.parametrize("shard_tokens", [8_000_000, 3000])
def test_round_trip(docs, monkeypatch, shard_tokens):
    monkeypatch.setattr(packing, "SHARD_TOKENS", shard_tokens)
    definition = tokenizer_definition("byte_bpe_50k.json")
    got = packing.pack_documents(docs, definition, 2, capacity=64, with_ids=True).collect()
    plain = Tokenizer.from_str(definition)
    want = sorted(tuple(plain.encode(t or "", add_special_tokens=False).ids + [2])
                  for t in TEXTS + ["again", "no id"])
    docs_back, sequences = {}, {}
    for r in sorted(got, key=lambda r: (r.doc_id is None, r.doc_id, r.piece)):
        ids = np.frombuffer(r.ids, "<u4")
        assert len(ids) == r.length and zlib.crc32(ids.tobytes()) == r.ids_crc32
        assert r.length == 64 or r.piece == 0
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
        if r.doc_id != 3:  # two rows have this id
            assert r.start == len(docs_back.setdefault(r.doc_id, []))
            docs_back[r.doc_id].extend(ids.tolist())
    own = [tuple(v) for v in docs_back.values()]
    assert sorted(own) == sorted(w for w in want if w in set(own))
    assert len(own) == len(TEXTS)
    for parts in sequences.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= 64


def test_empty_table(docs):
    assert packing.pack_documents(docs.limit(0), tokenizer_definition("byte_bpe_50k.json"), 2).count() == 0


def test_few_sequences(spark, data_root):
    packed = packing.packed_sequences(spark, os.path.join(data_root, "sf0.001"))
    total, used = packed.selectExpr("sum(length)", "count(DISTINCT sequence_id)").first()
    assert used <= total / 1024 * 1.01 + 1
