"""Store a corpus as token ids in wavelet matrices that answer queries without being unpacked.

The store is a Parquet folder. Each row is one shard: consecutive documents in
order of doc_id, and their ids as a wavelet matrix. That is one bit-plane for
each bit of an id, highest first; below each plane the ids are ordered by the
bits seen so far. With a running count of ones (``ranks``) a single id, the
number of times an id occurs and the places it occurs at can be read from a few
bits of each plane.
"""

from __future__ import annotations

import zlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from typelens.llm.tokens import TextEncoder, blocks_of, string_buffers, tokenizer_definition
from typelens.session import new_work_dir

# Bits between two stored counts of ones.
RANK_STEP = 512

_STORE = pa.schema([("shard", pa.int64()), ("n_tokens", pa.int64()), ("doc_ids", pa.list_(pa.int64())),
                    ("ends", pa.list_(pa.int64())), ("zeros", pa.list_(pa.int64())), ("planes", pa.binary()),
                    ("ranks", pa.binary())])
_STORE_SQL = ("shard long, n_tokens long, doc_ids array<long>, ends array<long>, zeros array<long>, "
              "planes binary, ranks binary")


@dataclass
class WaveletMatrix:
    """n ids below 2^levels; ``planes`` and ``ranks`` have one row per level, ``zeros`` its count of zeros."""

    n: int
    zeros: np.ndarray
    planes: np.ndarray
    ranks: np.ndarray

    @classmethod
    def build(cls, ids: np.ndarray) -> "WaveletMatrix":
        n, levels = len(ids), max(1, int(ids.max(initial=0)).bit_length())
        steps = n // RANK_STEP + 1
        planes = np.zeros((levels, steps * RANK_STEP // 8), np.uint8)
        ranks, zeros = np.zeros((levels, steps), np.uint32), np.zeros(levels, np.int64)
        ids = ids.astype(np.uint16 if levels <= 16 else np.uint32)
        for level in range(levels):
            ones = (ids >> (levels - 1 - level)) & 1 != 0
            packed = np.packbits(ones, bitorder="little")
            planes[level, :len(packed)] = packed
            per_step = np.bitwise_count(planes[level].view(np.uint64)).reshape(steps, -1).sum(axis=1)
            ranks[level, 1:] = np.cumsum(per_step)[:-1]
            rest, ids = ids[ones], ids[~ones]
            zeros[level] = len(ids)
            ids = np.concatenate([ids, rest])
        return cls(n, zeros, planes, ranks)

    @classmethod
    def from_row(cls, row: dict) -> "WaveletMatrix":
        zeros = np.asarray(row["zeros"], np.int64)
        planes = np.frombuffer(row["planes"], np.uint8).reshape(len(zeros), -1)
        return cls(row["n_tokens"], zeros, planes, np.frombuffer(row["ranks"], np.uint32).reshape(len(zeros), -1))

    def _bits(self, level: int) -> np.ndarray:
        return np.unpackbits(self.planes[level], count=self.n, bitorder="little").view(bool)

    def _ones_before(self, level: int, at: np.ndarray) -> np.ndarray:
        step = at // RANK_STEP
        total = self.ranks[level][step].astype(np.int64)
        words, left = self.planes[level].view(np.uint64), at % RANK_STEP
        for k in range(RANK_STEP // 64):
            inside = np.clip(left - 64 * k, 0, 64)
            mask = np.where(inside == 64, ~np.uint64(0),
                            (np.uint64(1) << (inside % 64).astype(np.uint64)) - np.uint64(1))
            total += np.bitwise_count(words[step * (RANK_STEP // 64) + k] & mask)
        return total

    def access(self, at: np.ndarray) -> np.ndarray:
        """Ids at the places ``at``."""
        at = np.asarray(at, np.int64)
        ids = np.zeros(len(at), np.int64)
        for level in range(len(self.zeros)):
            one = (self.planes[level][at >> 3] >> (at & 7).astype(np.uint8)) & 1 != 0
            before = self._ones_before(level, at)
            ids = 2 * ids + one
            at = np.where(one, self.zeros[level] + before, at - before)
        return ids

    def _range(self, token: int) -> tuple[int, int]:
        """Where the copies of ``token`` stand below the last plane."""
        ends = np.array([0, self.n if token >> len(self.zeros) == 0 else 0])
        for level in range(len(self.zeros)):
            before = self._ones_before(level, ends)
            one = token >> (len(self.zeros) - 1 - level) & 1
            ends = self.zeros[level] + before if one else ends - before
        return int(ends[0]), int(ends[1])

    def count(self, token: int) -> int:
        """How often ``token`` occurs."""
        first, last = self._range(token)
        return last - first

    def occurrences(self, token: int) -> np.ndarray:
        """All places of ``token``, ascending."""
        first, last = self._range(token)
        at = np.arange(first, last)
        for level in reversed(range(len(self.zeros) if last > first else 0)):
            ones = self._bits(level)
            one = token >> (len(self.zeros) - 1 - level) & 1
            at = np.flatnonzero(ones)[at - self.zeros[level]] if one else np.flatnonzero(~ones)[at]
        return at

    def all_ids(self) -> np.ndarray:
        """Every id in order, from the last plane back to the first."""
        ids = np.zeros(self.n, np.uint32)
        for level in reversed(range(len(self.zeros))):
            ones, above = self._bits(level), np.empty_like(ids)
            above[~ones] = ids[:self.zeros[level]]
            above[ones] = ids[self.zeros[level]:] | np.uint32(1 << (len(self.zeros) - 1 - level))
            ids = above
        return ids


def _encode(batches, definition: str, end_id: int):
    """One store row per block of the partition's texts; shard numbers rise with partition and block."""
    encoder, shard = TextEncoder.load(definition), TaskContext.get().partitionId() << 32
    for batch in batches:
        data, offsets = string_buffers(batch.column("text"))
        for first, last in blocks_of(offsets):
            ids, at = encoder.encode(data[offsets[first]:offsets[last]],
                                     offsets[first:last + 1] - offsets[first], end_id)
            matrix = WaveletMatrix.build(ids)
            yield pa.RecordBatch.from_pylist([{
                "shard": shard, "n_tokens": len(ids),
                "doc_ids": batch.column("doc_id").slice(first, last - first).to_pylist(), "ends": at[1:],
                "zeros": matrix.zeros, "planes": matrix.planes.tobytes(), "ranks": matrix.ranks.tobytes()}], _STORE)
            shard += 1


def write_token_store(docs: DataFrame, path: str, tokenizer: str, end_id: int) -> None:
    """Encode ``docs`` (doc_id, text), end each document with ``end_id`` and store all in order of doc_id.

    ``tokenizer`` is the definition of a ``tokenizers`` file as JSON text. Null
    and empty texts are stored as ``end_id`` alone; documents without doc_id
    come first; equal doc_ids are ordered by a hash of the text, so that many
    of them still spread over tasks. Other columns are not stored.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    ordered = texts.withColumn("tie", F.xxhash64("text")).repartitionByRange("doc_id", "tie").sortWithinPartitions(
        "doc_id", "tie")
    (ordered.mapInArrow(lambda b: _encode(b, tokenizer, end_id), _STORE_SQL)
     .write.option("compression", "zstd").parquet(path))


def _decode(batches):
    schema = pa.schema([("shard", pa.int64()), ("doc_id", pa.int64()), ("first", pa.int64()),
                        ("n_tokens", pa.int64()), ("ids_crc32", pa.int64()), ("ids", pa.binary())])
    for batch in batches:
        for i in range(len(batch)):
            row = batch.slice(i, 1).to_pylist()[0]
            ids = WaveletMatrix.from_row(row).all_ids()
            ends = np.asarray(row["ends"], np.int64)
            starts = np.concatenate([[0], ends[:-1]])
            parts = [ids[a:b].tobytes() for a, b in zip(starts, ends)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(ends), row["shard"])), pa.array(row["doc_ids"], pa.int64()), pa.array(starts),
                 pa.array(ends - starts), pa.array([zlib.crc32(p) for p in parts], pa.int64()),
                 pa.array(parts, pa.binary())], schema=schema)


def _with_shard_start(rows: DataFrame, store: DataFrame) -> DataFrame:
    """Add the number of ids in all shards before a row's own; the store has one row per some million ids."""
    before = F.sum("n_tokens").over(Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1))
    starts = store.select("shard", F.coalesce(before, F.lit(0)).alias("shard_start"))
    return rows.join(starts, "shard")


def read_token_store(spark: SparkSession, path: str) -> DataFrame:
    """Every stored document: doc_id, start (ids of all documents before it), n_tokens, ids_crc32 and ids.

    ``ids`` are little-endian unsigned 32-bit integers, and ids_crc32 is their checksum.
    """
    store = spark.read.schema(_STORE_SQL).parquet(path)
    docs = store.mapInArrow(_decode, "shard long, doc_id long, first long, n_tokens long, ids_crc32 long, ids binary")
    return _with_shard_start(docs, store).select(
        "doc_id", (F.col("shard_start") + F.col("first")).alias("start"), "n_tokens", "ids_crc32", "ids")


def token_occurrences(spark: SparkSession, path: str, token: int) -> DataFrame:
    """Places (``position`` among all stored ids, and doc_id) at which ``token`` occurs."""
    def look_up(batches):
        for batch in batches:
            for row in batch.to_pylist():
                at = WaveletMatrix.from_row(row).occurrences(token)
                doc = np.searchsorted(row["ends"], at, "right")
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(at), row["shard"])), pa.array([row["doc_ids"][d] for d in doc], pa.int64()),
                     pa.array(at)], names=["shard", "doc_id", "at"])

    store = spark.read.schema(_STORE_SQL).parquet(path)
    found = store.mapInArrow(look_up, "shard long, doc_id long, at long")
    return _with_shard_start(found, store).select("doc_id", (F.col("shard_start") + F.col("at")).alias("position"))


def stored_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Write ``documents`` as a token store, each ended by id 1, and report every document read back from it."""
    path = new_work_dir(spark, "token-store")
    write_token_store(spark.read.parquet(f"{folder}/documents.parquet"), path,
                      tokenizer_definition("word_bpe_49k.json"), end_id=1)
    return read_token_store(spark, path).drop("ids")
