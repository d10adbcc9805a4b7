"""Remove long passages that earlier documents already have, word by word.

Every run of ``window`` words is hashed where its document is read. The hashes
are dealt into shards by value, packed into one row per shard and block of
documents, so the shuffle carries at most about nine bytes for each word of the
corpus. A shard finds, for each run of words, the first document that has it; all
later documents lose the words that the run covers. Overlapping runs join into
maximal repeats.

Copies inside one block of documents are found where it is read, and only its
first document with a run asks the shard. A passage that every document has thus
weighs on its shard once per block, not once per document.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from typelens.llm.tokens import blocks_of, string_buffers
from typelens.llm.words import find_words, mix, starts_inside, windows

# UTF-8 bytes of text whose runs of words meet in one shard.
SHARD_BYTES = 16 << 20

_ESCAPE = 0xFFFF
_KEY = ["order_id", "text_hash"]


def pack_gaps(values: np.ndarray) -> bytes:
    """Small whole numbers in two bytes each; a larger one takes two more for every 65535 in it."""
    extra = values // _ESCAPE
    out = np.full(int(len(values) + extra.sum()), _ESCAPE, np.uint16)
    out[np.cumsum(extra + 1) - 1] = values % _ESCAPE
    return out.tobytes()


def unpack_sums(packed: bytes) -> np.ndarray:
    """Running sums of the numbers that pack_gaps() packed."""
    parts = np.frombuffer(packed, np.uint16)
    return np.cumsum(parts, dtype=np.int64)[parts != _ESCAPE]


def _has_earlier(hashes: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """Whether an equal hash stands beside a smaller id."""
    if not len(hashes):
        return np.zeros(0, bool)
    order = np.argsort(hashes)
    hashes, ids = hashes[order], ids[order]
    heads = np.flatnonzero(np.append(True, hashes[1:] != hashes[:-1]))
    earlier = np.empty(len(ids), bool)
    earlier[order] = ids > np.repeat(np.minimum.reduceat(ids, heads), np.diff(heads, append=len(ids)))
    return earlier


def _rows(keys: np.ndarray, text: np.ndarray, start: np.ndarray, shard: np.ndarray, hashes: np.ndarray) -> list[dict]:
    """Runs of words packed into one row per shard; they come sorted by shard, text and start."""
    new = (np.diff(text, prepend=-1) != 0) | (np.diff(shard, prepend=-1) != 0)
    gaps = np.where(new, start, np.diff(start, prepend=0))
    cuts = np.flatnonzero(np.diff(shard, prepend=-1, append=-1))
    rows = []
    for a, b in zip(cuts[:-1], cuts[1:]):
        heads = np.flatnonzero(new[a:b])
        counts = np.diff(heads, append=b - a)
        rows.append({"shard": shard[a], "starts": pack_gaps(gaps[a:b]), "hashes": hashes[a:b].tobytes(),
                     "docs": np.column_stack([keys[text[a:b][heads]], counts]).tobytes()})
    return rows


def _deal(batches, window: int, shards: int):
    """Rows (shard, documents, how many runs of each, packed starts, low 7 bytes of the hashes).

    Runs that an earlier document of the same block has need no answer; they go without hashes to any one shard.
    """
    schema = pa.schema([("shard", pa.int32()), ("docs", pa.binary()), ("starts", pa.binary()), ("hashes", pa.binary())])
    for batch in batches:
        data, offsets = string_buffers(batch.column("text"))
        keys = np.stack([batch.column(k).to_numpy() for k in _KEY], axis=1)
        for first, last in blocks_of(offsets):
            words = find_words(data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first])
            at = np.flatnonzero(starts_inside(words.of_text, window))
            if not len(at):
                continue
            hashes = windows(words.hashes, window)[at]
            text = np.searchsorted(words.of_text, at, "right") - 1
            start = at - words.of_text[text]
            own = keys[first:last]
            known = _has_earlier(hashes, own[text, 0])
            anywhere = np.full(known.sum(), own.sum() % shards, np.int32)
            rows = _rows(own, text[known], start[known], anywhere, np.zeros((len(anywhere), 0), np.uint8))
            text, start, hashes = text[~known], start[~known], hashes[~known]
            shard = ((hashes >> np.uint64(32)) * np.uint64(shards) >> np.uint64(32)).astype(np.int32)
            order = np.argsort(shard, kind="stable")
            low = hashes[order].view(np.uint8).reshape(-1, 8)[:, :7]
            yield pa.RecordBatch.from_pylist(rows + _rows(own, text[order], start[order], shard[order], low), schema)


def _later_copies(shard: pa.Table, shards: int) -> pa.Table:
    """Starts of the runs of words that a document with a smaller order_id also has.

    All that one shard finds for the documents of one home is a single row.
    """
    docs, owners, starts, hashes, n = [], [], [], [], 0
    # Runs without hashes are known to be copies; they come last.
    for row in sorted(shard.to_pylist(), key=lambda row: not row["hashes"]):
        own = np.frombuffer(row["docs"], np.int64).reshape(-1, 3)
        counts, sums = own[:, 2], unpack_sums(row["starts"])
        heads = np.cumsum(counts) - counts
        before = np.where(heads > 0, sums[heads - 1], 0)
        starts.append((sums - np.repeat(before, counts)).astype(np.int32))
        owners.append(np.repeat(np.arange(n, n + len(own), dtype=np.int32), counts))
        wide = np.zeros((len(row["hashes"]) // 7, 8), np.uint8)
        wide[:, :7] = np.frombuffer(row["hashes"], np.uint8).reshape(-1, 7)
        hashes.append(wide.view(np.uint64).reshape(-1))
        docs.append(own[:, :2])
        n += len(own)
    docs, owners, starts, hashes = map(np.concatenate, (docs, owners, starts, hashes))
    later = np.append(np.flatnonzero(_has_earlier(hashes, docs[owners[:len(hashes)], 0])),
                      np.arange(len(hashes), len(owners)))
    owners, starts = owners[later], starts[later]
    heads = np.flatnonzero(np.diff(owners, prepend=-1))
    gaps = np.diff(starts, prepend=0)
    gaps[heads] = starts[heads]
    parts = [pack_gaps(gaps[a:b]) for a, b in zip(heads, np.append(heads[1:], len(starts)))]
    found = np.column_stack([docs[owners[heads]], [len(part) for part in parts]]).astype(np.int64)
    home = mix(found[:, 0].view(np.uint64) + mix(found[:, 1].view(np.uint64))) % np.uint64(shards)
    order = np.argsort(home, kind="stable")
    cuts = np.flatnonzero(np.diff(home[order], prepend=shards, append=shards)) if len(order) else [0]
    groups = [order[a:b] for a, b in zip(cuts[:-1], cuts[1:])]
    return pa.table({"home": pa.array([int(home[g[0]]) for g in groups], pa.int32()),
                     "docs": pa.array([found[g].tobytes() for g in groups], pa.binary()),
                     "repeated": pa.array([b"".join(parts[i] for i in g) for g in groups], pa.binary())})


def _by_document(home: pa.Table) -> pa.Table:
    """What all shards found, one row per document; rows equal in both parts of the key are equal texts."""
    found: dict[tuple[int, int], set[bytes]] = {}
    for row in home.to_pylist():
        at = 0
        for order_id, text_hash, size in np.frombuffer(row["docs"], np.int64).reshape(-1, 3).tolist():
            found.setdefault((order_id, text_hash), set()).add(row["repeated"][at:at + size])
            at += size
    return pa.table({"order_id": pa.array([k[0] for k in found], pa.int64()),
                     "text_hash": pa.array([k[1] for k in found], pa.int64()),
                     "repeated": pa.array([list(v) for v in found.values()], pa.list_(pa.binary()))})


def _keep(batches, window: int):
    schema = pa.schema([("doc_id", pa.int64()), ("n_words", pa.int64()), ("n_removed", pa.int64()),
                        ("kept_text", pa.string())])
    for batch in batches:
        data, offsets = string_buffers(batch.column("text"))
        for first, last in blocks_of(offsets):
            block = data[offsets[first]:offsets[last]].copy()
            words = find_words(block, offsets[first:last + 1] - offsets[first])
            change = np.zeros(len(words.starts) + 1, np.int64)
            for t, parts in enumerate(batch.column("repeated").slice(first, last - first).to_pylist()):
                for part in parts or ():
                    at = words.of_text[t] + unpack_sums(part)
                    change[at] += 1
                    change[at + window] -= 1
            keep = np.cumsum(change[:-1]) == 0
            kept_before = np.concatenate([[0], np.cumsum(keep)])[words.of_text]
            starts, ends = words.starts[keep], words.ends[keep]
            # One byte after each kept word becomes the space before the next one of its text.
            joined = np.ones(len(starts), bool)
            joined[kept_before[1:][np.diff(kept_before) > 0] - 1] = False
            block[ends[joined]] = 0x20
            edge = np.zeros(len(block) + 1, np.int8)
            edge[starts] += 1
            np.add.at(edge, ends + joined, -1)
            text = block[np.cumsum(edge[:-1], dtype=np.int8) > 0]
            sizes = np.concatenate([[0], np.cumsum(ends - starts + joined)])[kept_before]
            n_words = np.diff(words.of_text)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").slice(first, last - first), pa.array(n_words, pa.int64()),
                 pa.array(n_words - np.diff(kept_before), pa.int64()),
                 pa.LargeStringArray.from_buffers(last - first, pa.py_buffer(sizes.astype(np.int64)),
                                                  pa.py_buffer(text)).cast(pa.string())], schema=schema)


def remove_repeats(docs: DataFrame, window: int = 50) -> DataFrame:
    """Take out of each document the runs of ``window`` words that a document with a smaller doc_id has.

    Words stand between ASCII white space and are compared as they are. Runs are
    compared as the documents came, not as they are after removal.

    Returns one row per row of ``docs`` (doc_id, text): doc_id, n_words,
    n_removed and kept_text, the remaining words joined by single spaces. Null
    and empty texts have no words. A document without doc_id counts as later
    than all others; documents of equal doc_id remove nothing from each other.
    Other columns are ignored.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    shards = max(1, math.ceil(size / SHARD_BYTES))
    texts = texts.withColumn("order_id", F.coalesce("doc_id", F.lit(2**63 - 1))).withColumn("text_hash", F.xxhash64("text"))
    dealt = texts.mapInArrow(lambda b: _deal(b, window, shards), "shard int, docs binary, starts binary, hashes binary")
    found = dealt.groupBy("shard").applyInArrow(lambda t: _later_copies(t, shards), "home int, docs binary, repeated binary")
    repeated = found.groupBy("home").applyInArrow(_by_document, "order_id long, text_hash long, repeated array<binary>")
    return texts.join(repeated, _KEY, "left").select("doc_id", "text", "repeated").mapInArrow(
        lambda b: _keep(b, window), "doc_id long, n_words long, n_removed long, kept_text string")


def without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Words of every document of ``documents`` before and after removal of repeats, with a digest of the rest."""
    kept = remove_repeats(spark.read.parquet(f"{folder}/documents.parquet"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
