"""Pack documents into training sequences of a fixed number of tokens, best fit first."""

from __future__ import annotations

import math
import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from typelens.llm.tokens import TextEncoder, blocks_of, string_buffers, then_release, tokenizer_definition
from typelens.session import ensure_checkpoint_dir

# Tokens packed together by one task: enough that its last, half-full sequences do not count.
SHARD_TOKENS = 8_000_000

_PIECES = pa.schema([("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()),
                     ("ids_crc32", pa.int64()), ("ids", pa.binary())])
_PIECES_SQL = "doc_id long, piece int, start long, length long, ids_crc32 long, ids binary"


class OpenBins:
    """Bins by remaining capacity; a segment tree over the capacities finds the tightest that fits."""

    def __init__(self, capacity: int):
        self.capacity = capacity
        self.leaves = 1 << capacity.bit_length()
        self.open = [0] * (2 * self.leaves)
        self.bins: list[list[int]] = [[] for _ in range(capacity + 1)]
        self.n_bins = 0

    def _count(self, room: int, change: int) -> None:
        node = room + self.leaves
        while node:
            self.open[node] += change
            node >>= 1

    def place(self, length: int) -> tuple[int, int]:
        """Put an item into the fullest bin it fits in, or a new one; return bin and offset."""
        node = length + self.leaves
        while not self.open[node]:
            # Go up until there is a subtree to the right, whose capacities are the next larger ones.
            while node & 1:
                node >>= 1
            if not node:
                self.n_bins += 1
                room, chosen = self.capacity, self.n_bins - 1
                break
            node += 1
        else:
            while node < self.leaves:
                node = 2 * node if self.open[2 * node] else 2 * node + 1
            room = node - self.leaves
            chosen = self.bins[room].pop()
            self._count(room, -1)
        if room > length:
            self.bins[room - length].append(chosen)
            self._count(room - length, 1)
        return chosen, self.capacity - room


def _cut(batches, definition: str, end_id: int, capacity: int, with_ids: bool):
    """Encode texts and cut those longer than ``capacity``; only the first piece may be shorter."""
    encoder = TextEncoder.load(definition)
    for batch in batches:
        data, offsets = string_buffers(batch.column("text"))
        for first, last in blocks_of(offsets):
            ids, at = encoder.encode(data[offsets[first]:offsets[last]],
                                     offsets[first:last + 1] - offsets[first], end_id)
            sizes = np.diff(at)
            pieces = -(-sizes // capacity)
            doc = np.repeat(np.arange(last - first), pieces)
            piece = np.arange(len(doc)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
            ends = sizes[doc] - (pieces[doc] - 1 - piece) * capacity
            starts = np.maximum(ends - capacity, 0)
            parts = [ids[a:b] for a, b in zip(at[doc] + starts, at[doc] + ends)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").slice(first, last - first).take(pa.array(doc)),
                 pa.array(piece, pa.int32()), pa.array(starts), pa.array(ends - starts),
                 pa.array([zlib.crc32(p) for p in parts], pa.int64()),
                 pa.array([p.tobytes() for p in parts], pa.binary()) if with_ids else pa.nulls(len(parts), pa.binary())],
                schema=_PIECES)


def _pack(shard: pa.Table, capacity: int) -> pa.Table:
    lengths = shard.column("length").to_numpy()
    bins = OpenBins(capacity)
    places = np.empty((len(lengths), 2), np.int64)
    for i in np.argsort(-lengths, kind="stable"):
        places[i] = bins.place(int(lengths[i]))
    sequence = (shard.column("shard").to_numpy().astype(np.int64) << 32) + places[:, 0]
    return shard.drop_columns(["shard"]).append_column("sequence_id", pa.array(sequence)).append_column(
        "offset", pa.array(places[:, 1]))


def pack_documents(docs: DataFrame, tokenizer: str, end_id: int, capacity: int = 1024,
                   with_ids: bool = False) -> DataFrame:
    """Place documents in as few sequences of at most ``capacity`` tokens as best fit finds.

    ``docs`` has doc_id and text; ``tokenizer`` is the definition of a
    ``tokenizers`` file as JSON text. A document is its ids and ``end_id``; one
    longer than a sequence is cut into full sequences and a shorter first piece.
    Pieces are dealt at random into shards of about SHARD_TOKENS tokens, and each
    shard is packed by best fit in order of falling length.

    Returns one row per piece: doc_id, piece (from 0), start (ids of the
    document before it), length, ids_crc32 (of the ids as little-endian unsigned
    32-bit integers), ids (those bytes, or null without ``with_ids``),
    sequence_id and offset, gapless in each sequence. A null or empty text is
    ``end_id`` alone; rows with equal or null doc_id are packed each; an empty
    table gives no rows. Other columns are ignored.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    pieces = texts.mapInArrow(lambda b: then_release(_cut(b, tokenizer, end_id, capacity, with_ids)), _PIECES_SQL)
    pieces = pieces.withColumn("draw", F.xxhash64("doc_id", "piece", "ids_crc32")).checkpoint()
    total = pieces.agg(F.sum("length")).first()[0] or 0
    shards = max(1, math.ceil(total / SHARD_TOKENS))
    return (pieces.withColumn("shard", F.pmod("draw", F.lit(shards))).drop("draw").groupBy("shard")
            .applyInArrow(lambda t: _pack(t, capacity), f"{_PIECES_SQL}, sequence_id long, offset long"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Place of every piece of ``documents`` in sequences of 1024 ids, each document ended by id 2."""
    packed = pack_documents(spark.read.parquet(f"{folder}/documents.parquet"),
                            tokenizer_definition("byte_bpe_50k.json"), end_id=2)
    return packed.drop("ids")
