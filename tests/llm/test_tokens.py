import os

import numpy as np
import pyarrow as pa

from typelens.llm import tokens


def test_common_pieces_stay_remembered(monkeypatch):
    monkeypatch.setattr(tokens, "MAX_REMEMBERED", 60)
    encoder = tokens.TextEncoder(tokens.tokenizer_definition("byte_bpe_50k.json"))
    plain, asked = encoder._tokenizer, []

    class Counting:
        def encode_batch_fast(self, pieces, **options):
            asked.extend(pieces)
            return plain.encode_batch_fast(pieces, **options)

    encoder._tokenizer = Counting()
    for block in range(12):
        text = "so common words come back" + "".join(f" rare{block}x{k}" for k in range(20))
        ids, _ = encoder.encode(*tokens.string_buffers(pa.array([text])), 2)
        assert ids.tolist() == [*plain.encode(text, add_special_tokens=False).ids, 2]
        assert len(encoder._pieces) <= 60 + 25
    assert asked.count(" common") == 1 and asked.count(" rare3x4") == 1


def _resident_mb():
    with open("/proc/self/statm") as file:
        return int(file.read().split()[1]) * os.sysconf("SC_PAGE_SIZE") >> 20


def test_memory_goes_back_after_the_last_batch():
    last = []

    def batches():
        parts = [np.ones(10_000, np.uint8) for _ in range(20_000)]
        last.append(parts[-1])  # without it, all could go back by itself
        yield len(parts)

    before = _resident_mb()
    assert list(tokens.then_release(batches())) == [20_000]
    assert _resident_mb() - before < 60
