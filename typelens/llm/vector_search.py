"""Exact nearest vectors by inner product, accumulated term by term."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from typelens.session import ensure_checkpoint_dir

# Vectors scored together; a block's score array has one entry for each.
BLOCK_ROWS = 8192

_BLOCK_SQL = "block int, ids binary, is_query binary, ends binary, terms binary, weights binary"


def _pack(rows: pa.Table, scale: float) -> pa.Table:
    """One row with all usable vectors of a block: for each, its non-zero terms and their whole-number weights."""
    vectors = rows.column("vector").combine_chunks()
    lengths = np.asarray(pc.fill_null(pc.list_value_length(vectors), 0), np.int64)
    values = np.asarray(pc.list_flatten(vectors).to_numpy(zero_copy_only=False), np.float64)
    owner = np.repeat(np.arange(len(rows)), lengths)
    usable = np.asarray(pc.is_valid(vectors)).astype(bool)
    usable &= np.bincount(owner[~np.isfinite(values)], minlength=len(rows)) == 0
    usable &= np.asarray(pc.is_valid(rows.column("vec_id"))).astype(bool)
    terms = np.arange(len(values)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    weights = np.floor(scale * np.where(np.isfinite(values), values, 0)).astype(np.int64)
    keep = usable[owner] & (weights != 0)
    ends = np.cumsum(np.bincount(owner[keep], minlength=len(rows)))[usable]
    ids = rows.column("vec_id").combine_chunks().fill_null(0).to_numpy()[usable]
    query = np.asarray(pc.fill_null(rows.column("is_query"), False)).astype(bool)[usable]
    parts = (ids, query, ends, terms[keep].astype(np.int32), weights[keep])
    return pa.table({"block": pa.array([rows.column("block")[0].as_py()], pa.int32()), **{
        name: pa.array([part.tobytes()], pa.binary())
        for name, part in zip(("ids", "is_query", "ends", "terms", "weights"), parts)}})


def _unpack(row: dict, prefix: str = "") -> tuple[np.ndarray, ...]:
    kinds = {"ids": np.int64, "is_query": bool, "ends": np.int64, "terms": np.int32, "weights": np.int64}
    return tuple(np.frombuffer(row[prefix + name], kind) for name, kind in kinds.items())


def best_of_block(queries, own_rows, candidates, k: int):
    """The k best candidates of one block for each query, as (query number, vec_id, score).

    ``queries`` yields (terms, weights); ``own_rows`` gives the row that is the
    query itself, or -1. Each term of a query adds its weight times the weights
    in the term's posting list to the scores of the vectors listed there.
    """
    ids, _, ends, terms, weights = candidates
    owner = np.repeat(np.arange(len(ids)), np.diff(ends, prepend=0))
    order = np.argsort(terms, kind="stable")
    first = np.searchsorted(terms[order], np.arange(int(terms.max(initial=-1)) + 2))
    postings = []
    for a, b in zip(first[:-1], first[1:]):
        at = order[a:b]
        # A list that names every vector is added as a whole.
        postings.append((slice(None) if b - a == len(ids) else owner[at], weights[at]))
    for number, ((query_terms, query_weights), own) in enumerate(zip(queries, own_rows)):
        scores = np.zeros(len(ids), np.int64)
        for term, weight in zip(query_terms.tolist(), query_weights.tolist()):
            if term < len(postings):
                listed, amounts = postings[term]
                scores[listed] += weight * amounts
        rows = np.arange(len(ids)) if own < 0 else np.delete(np.arange(len(ids)), own)
        if len(rows) > k:
            least = np.partition(scores[rows], len(rows) - k)[len(rows) - k]
            rows = rows[scores[rows] >= least]
        rows = rows[np.lexsort((ids[rows], -scores[rows]))[:k]]
        yield number, ids[rows], scores[rows]


def _score(batches, k: int):
    schema = pa.schema([("query_block", pa.int32()), ("query_row", pa.int32()), ("query_id", pa.int64()),
                        ("vec_id", pa.int64()), ("score", pa.int64())])
    for batch in batches:
        for i in range(len(batch)):
            row = batch.slice(i, 1).to_pylist()[0]
            ids, is_query, ends, terms, weights = _unpack(row, "q_")
            rows = np.flatnonzero(is_query)
            starts = np.concatenate([[0], ends])[:-1]
            queries = [(terms[starts[r]:ends[r]], weights[starts[r]:ends[r]]) for r in rows]
            own = rows if row["q_block"] == row["block"] else np.full(len(rows), -1)
            found = list(best_of_block(queries, own, _unpack(row), k))
            counts = [len(f[1]) for f in found]
            if sum(counts):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(sum(counts), row["q_block"]), pa.int32()),
                     pa.array(np.repeat(rows, counts), pa.int32()), pa.array(np.repeat(ids[rows], counts)),
                     pa.array(np.concatenate([f[1] for f in found])),
                     pa.array(np.concatenate([f[2] for f in found]))], schema=schema)


def _only_queries(batches):
    """Drop from each block all vectors that are not queries, but keep their row numbers."""
    for batch in batches:
        for row in batch.to_pylist():
            ids, is_query, ends, terms, weights = _unpack(row)
            if is_query.any():
                lengths = np.diff(ends, prepend=0)
                keep = np.repeat(is_query, lengths)
                parts = (ids, is_query, np.cumsum(lengths * is_query), terms[keep], weights[keep])
                yield pa.RecordBatch.from_arrays(
                    [pa.array([row["block"]], pa.int32()), *(pa.array([p.tobytes()], pa.binary()) for p in parts)],
                    names=["q_block", "q_ids", "q_is_query", "q_ends", "q_terms", "q_weights"])


def nearest_vectors(vectors: DataFrame, k: int = 5, scale: float = 1.0) -> DataFrame:
    """The k vectors with the highest inner product for each query, found without approximation.

    ``vectors`` has vec_id, vector (array of numbers) and is_query (boolean).
    Components are multiplied by ``scale`` and rounded down to whole numbers, so
    sums are exact as long as they stay below 2^63. Every query is scored
    against all rows but its own, block against block.

    Returns query_id, rank (from 1), vec_id and score; ties go to the smaller
    vec_id. Rows without vec_id or vector, and vectors that hold a null or
    non-finite component, take no part. Vectors of unequal length are compared
    over the components both have. Rows with equal vec_id are rows of their own.
    """
    ensure_checkpoint_dir(vectors.sparkSession)
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"),
                          F.col("vector").cast("array<double>").alias("vector"), "is_query")
    n_blocks = max(1, math.ceil(rows.count() / BLOCK_ROWS))
    draw = F.xxhash64(F.monotonically_increasing_id())
    blocks = (rows.withColumn("block", F.pmod(draw, F.lit(n_blocks)).cast("int")).groupBy("block")
              .applyInArrow(lambda t: _pack(t, scale), _BLOCK_SQL).checkpoint())
    queries = blocks.mapInArrow(_only_queries, "q_block int, q_ids binary, q_is_query binary, q_ends binary, "
                                               "q_terms binary, q_weights binary")
    meet = queries.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(n_blocks - 1)))).join(blocks, "block")
    found = meet.mapInArrow(lambda b: _score(b, k),
                            "query_block int, query_row int, query_id long, vec_id long, score long")
    best_first = Window.partitionBy("query_block", "query_row").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest rows of ``embeddings`` for every row whose vec_id is divisible by 50."""
    vectors = spark.read.parquet(f"{folder}/embeddings.parquet")
    return nearest_vectors(vectors.select("vec_id", F.col("embedding").alias("vector"),
                                          (F.col("vec_id") % 50 == 0).alias("is_query")), k=5, scale=256.0)
