"""Group near-duplicate documents by MinHash, with every link confirmed on whole texts.

Documents with the same set of shingles are one node from the start. Nodes that
agree on all minima of a band share a bucket. Members of a bucket are compared
with its most central member only, not with each other, and the links found join
into components. Where a bucket still spans several components, its members outside
the commonest one are compared with the rest, so no link is lost to the choice
of that member.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from typelens.llm.counts import broadcast_if_small
from typelens.llm.tokens import blocks_of, string_buffers, then_release
from typelens.llm.words import distinct, find_words, mix, windows
from typelens.session import ensure_checkpoint_dir

# A pair of similarity 0.8 shares none of the 25 bands with a chance of 2 in a million.
BANDS, ROWS = 25, 4

# Share of equal minima below which a pair's whole sets are not compared, five deviations below 0.8.
LIKELY = 0.6

# Share of equal minima from which texts are taken for copies where their whole sets are not compared.
COPIES = 0.7

# Texts up to this number are picked by a list sent to all tasks; more are picked by a shuffle.
BROADCAST_ROWS = 1_000_000

# Shingles hashed at once.
CACHED_VALUES = 8_192

# Counters for how often shingles occur, by their first bits. Shared counters cost time, not links.
COUNTER_BITS = 20

_draw = np.random.default_rng(20_240_607)
_FACTORS = _draw.integers(0, 2**63, BANDS * ROWS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_TERMS = _draw.integers(0, 2**63, BANDS * ROWS, dtype=np.uint64)

_NODE_SQL = "doc_id long, text_hash long, n_shingles long, node binary"


def shingle_sets(texts: pa.Array, size: int):
    """Yield (first text, sorted sets of shingle hashes) for blocks of a string column."""
    data, offsets = string_buffers(texts)
    for first, last in blocks_of(offsets, 4 << 20):
        words = find_words(data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first], lower=True)
        whole, sets = windows(words.hashes, size), []
        for a, b in zip(words.of_text[:-1], words.of_text[1:]):
            if b - a >= size:
                sets.append(distinct(whole[a:b - size + 1]))
            else:
                # A short text is one shingle, hashed apart from full ones.
                sets.append(windows(words.hashes[a:b], int(b - a)) + np.uint64(b - a) if b > a else whole[:0])
        yield first, sets


def _node(shingles: np.ndarray) -> bytes | None:
    """Sixteen bytes that stand for a set."""
    if not len(shingles):
        return None
    return np.array([shingles.sum(), mix(shingles).sum()], ">u8").tobytes()


def signatures(sets: list[np.ndarray]) -> np.ndarray:
    """Minimum of each universal hash over each set, one row per set; no set may be empty."""
    ends = np.cumsum([len(s) for s in sets])
    out = np.empty((len(sets), BANDS * ROWS), np.uint32)
    first = 0
    while first < len(sets):
        # All hashes of a few sets at a time, so that their values stay in the cache.
        before = ends[first - 1] if first else 0
        last = max(first + 1, int(np.searchsorted(ends, before + CACHED_VALUES, "right")))
        values = np.concatenate(sets[first:last])
        starts = np.concatenate([[0], ends[first:last - 1] - before])
        hashed = np.empty_like(values)
        for k, (factor, term) in enumerate(zip(_FACTORS, _TERMS)):
            np.multiply(values, factor, out=hashed)
            np.add(hashed, term, out=hashed)
            out[first:last, k] = np.minimum.reduceat(hashed, starts) >> np.uint64(32)
        first = last
    return out


def _sign(batches, size: int):
    schema = pa.schema([("doc_id", pa.int64()), ("text_hash", pa.int64()), ("n_shingles", pa.int64()),
                        ("node", pa.binary()), ("minima", pa.binary()), ("bands", pa.list_(pa.int64()))])
    for batch in batches:
        for first, sets in shingle_sets(batch.column("text"), size):
            filled = [i for i, s in enumerate(sets) if len(s)]
            minima, bands = [None] * len(sets), [None] * len(sets)
            if filled:
                signed = signatures([sets[i] for i in filled])
                keys = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), (len(filled), BANDS))
                for k in range(ROWS):
                    keys = mix(keys * np.uint64(0x9E3779B97F4A7C15) + signed[:, k::ROWS])
                for i, row, key in zip(filled, signed, keys.view(np.int64)):
                    # Half of each minimum tells two of them apart well enough; equal ones always agree.
                    minima[i], bands[i] = row.astype(np.uint16).tobytes(), key
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").slice(first, len(sets)), batch.column("text_hash").slice(first, len(sets)),
                 pa.array([len(s) for s in sets], pa.int64()), pa.array([_node(s) for s in sets], pa.binary()),
                 pa.array(minima, pa.binary()), pa.array(bands, pa.list_(pa.int64()))], schema=schema)


def _likely(batches, least: float):
    for batch in batches:
        a, b = (np.frombuffer(b"".join(batch.column(c).to_pylist()), np.uint16).reshape(len(batch), -1)
                for c in ("minima_a", "minima_b"))
        yield batch.select(["a", "b"]).filter(pa.array((a == b).mean(axis=1) >= least))


def _sets(batches, size: int):
    for batch in batches:
        for _, sets in shingle_sets(batch.column("text"), size):
            yield pa.RecordBatch.from_arrays([pa.array([_node(s) for s in sets], pa.binary()),
                                              pa.array([s.tobytes() for s in sets], pa.binary())], ["node", "shingles"])


def _linked(batches, percent: int):
    for batch in batches:
        linked = []
        for a, b in zip(batch.column("set_a"), batch.column("set_b")):
            a, b = np.frombuffer(a.as_py(), np.uint64), np.frombuffer(b.as_py(), np.uint64)
            both = np.concatenate([a, b])
            both.sort()
            shared = int((both[1:] == both[:-1]).sum())
            linked.append(100 * shared >= percent * (len(both) - shared))
        yield batch.select(["a", "b"]).filter(pa.array(linked, pa.bool_()))


def likely_links(pairs: DataFrame, nodes: DataFrame, least: float) -> DataFrame:
    """Those of ``pairs`` (a, b) that agree in the share ``least`` of their minima."""
    minima = nodes.select("node", "minima")
    return (pairs.join(minima.toDF("a", "minima_a"), "a").join(minima.toDF("b", "minima_b"), "b")
            .mapInArrow(lambda b: _likely(b, least), "a binary, b binary"))


def shared_sets(texts: DataFrame, nodes: DataFrame, shared: DataFrame, size: int) -> DataFrame:
    """(node, shingles) of every node that shares a bucket, from one text of each."""
    chosen = broadcast_if_small(nodes.join(shared.select("node").distinct(), "node", "left_semi").select(
        "first.doc_id", "first.text_hash"), BROADCAST_ROWS)
    return (texts.join(chosen, (texts["doc_id"].eqNullSafe(chosen["doc_id"])) & (texts["text_hash"] == chosen["text_hash"]), "left_semi")
            .mapInArrow(lambda b: then_release(_sets(b, size)), "node binary, shingles binary").dropDuplicates(["node"]).checkpoint())


def confirmed_links(pairs: DataFrame, nodes: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Those of ``pairs`` (a, b) whose whole shingle sets are similar enough."""
    return (likely_links(pairs, nodes, LIKELY).join(sets.toDF("a", "set_a"), "a").join(sets.toDF("b", "set_b"), "b")
            .mapInArrow(lambda b: _linked(b, percent), "a binary, b binary"))


def _count_shingles(batches):
    total = np.zeros(1 << COUNTER_BITS, np.int64)
    for batch in batches:
        shingles = np.frombuffer(b"".join(batch.column("shingles").to_pylist()), np.uint64)
        total += np.bincount((shingles >> np.uint64(64 - COUNTER_BITS)).astype(np.int64), minlength=len(total))
    some = np.flatnonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(total[some])], ["counter", "n"])


def _rarest(batches, counters: np.ndarray, percent: int):
    """The rarest shingles of each set, by which it finds smaller sets and, if ``listed``, is found by larger ones."""
    for batch in batches:
        parts = []
        for k, packed in enumerate(batch.column("shingles")):
            own = np.frombuffer(packed.as_py(), np.uint64)
            n = len(own)
            asks, is_listed = n - -(-percent * n // 100) + 1, n - -(-2 * percent * n // (100 + percent)) + 1
            order = np.lexsort((own, counters[(own >> np.uint64(64 - COUNTER_BITS)).astype(np.int64)]))[:asks]
            parts.append((own[order], np.arange(len(order)), np.full(len(order), n), np.arange(len(order)) < is_listed, np.full(len(order), k)))
        if parts:
            shingle, at, size, listed, row = (np.concatenate(part) for part in zip(*parts))
            yield pa.RecordBatch.from_arrays(
                [pa.array(shingle.view(np.int64)), pa.array(at), pa.array(size), pa.array(listed), batch.column("node").take(pa.array(row)),
                 batch.column("root").take(pa.array(row))], ["shingle", "at", "size", "listed", "node", "root"])


def similar_across(sets: DataFrame, placed: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) of the nodes of ``placed`` (node, root) that may be similar and have different roots.

    Sets are put in one order of shingles, rarest first. If two are similar, the first shingle they have in common
    stands so early in both that enough others can follow.
    """
    members = sets.join(placed, "node").checkpoint()
    counted = members.select("shingles").mapInArrow(_count_shingles, "counter long, n long").groupBy("counter").agg(
        F.sum("n").alias("n")).toArrow()
    counters = np.zeros(1 << COUNTER_BITS, np.int64)
    counters[counted.column("counter").to_numpy()] = counted.column("n").to_numpy()
    rarest = members.mapInArrow(lambda b: _rarest(b, counters, percent),
                                "shingle long, at long, size long, listed boolean, node binary, root binary").checkpoint()
    found = rarest.where("listed").select("shingle", *(F.col(c).alias(f"{c}_b") for c in ("at", "size", "node", "root")))
    enough = f"{100 + percent} * least(size - at, size_b - at_b) >= {percent} * (size + size_b)"
    return (rarest.join(found, "shingle").where("root <> root_b AND (size_b < size OR size_b = size AND node_b < node)")
            .where(enough).select(F.col("node").alias("a"), F.col("node_b").alias("b")).distinct())


def _with_least(links: DataFrame) -> DataFrame:
    """Different ``links`` (node, root), each with the smallest root that its node has."""
    return links.repartition("node").distinct().withColumn("least", F.min("root").over(Window.partitionBy("node")))


def connected_components(links: DataFrame) -> DataFrame:
    """(node, root) for every node of ``links`` (a, b) that is not its component's smallest, its root.

    Alternates two steps until nothing changes. The large star ties a node's
    larger neighbours to its smallest one; the small star does so with the node
    itself and its smaller neighbours. Each step keeps components whole, has at most as
    many links as before, and moves them once.
    """
    links = links.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")).where("node <> root")
    state = None
    while True:
        around = links.select(F.explode(F.array(
            F.struct("node", "root"), F.struct(F.col("root").alias("node"), F.col("node").alias("root")))).alias("link")).select("link.*")
        links = _with_least(around).where("root > node").select(F.col("root").alias("node"), F.least("least", "node").alias("root"))
        links = _with_least(links).select(
            F.when(F.col("root") == F.col("least"), F.col("node")).otherwise(F.col("root")).alias("node"),
            F.col("least").alias("root")).checkpoint()
        before, state = state, tuple(links.agg(F.count("*"), F.sum(F.xxhash64("node", "root").cast("decimal(20, 0)"))).first())
        if state == before:
            return links


def signed_buckets(texts: DataFrame, shingle: int) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Signatures of ``texts`` (doc_id, text, text_hash), their nodes, and (band, node, head) of all shared buckets."""
    signed = texts.mapInArrow(lambda b: then_release(_sign(b, shingle)), f"{_NODE_SQL}, minima binary, bands array<long>").checkpoint()
    nodes = signed.where("node IS NOT NULL").groupBy("node").agg(
        F.min(F.struct("doc_id", "text_hash")).alias("first"), F.first("minima").alias("minima"),
        F.first("bands").alias("bands")).checkpoint()

    band = Window.partitionBy("band")
    members = nodes.select("node", F.explode("bands").alias("band"))
    met = members.withColumn("n", F.count("*").over(band)).where("n > 1")
    # The text that copies were made from meets more of them than they meet each other.
    central = met.withColumn("meets", F.sum("n").over(Window.partitionBy("node")))
    shared = central.select("band", "node", F.max(F.struct("meets", "node")).over(band)["node"].alias("head")).checkpoint()
    return signed, nodes, shared


def _with_head(shared: DataFrame) -> DataFrame:
    return shared.where("node <> head").select(F.col("node").alias("a"), F.col("head").alias("b")).distinct()


def copy_groups(texts: DataFrame, shingle: int = 5) -> DataFrame:
    """(text_hash, origin) for each different text with words; near copies, judged by their minima, share an origin."""
    signed, nodes, shared = signed_buckets(texts, shingle)
    roots = connected_components(likely_links(_with_head(shared), nodes, COPIES))
    return signed.where("node IS NOT NULL").select("text_hash", "node").distinct().join(roots, "node", "left").select(
        "text_hash", F.xxhash64(F.coalesce("root", "node")).alias("origin"))


def near_duplicates(docs: DataFrame, shingle: int = 5, percent: int = 80) -> DataFrame:
    """Components of documents whose sets of ``shingle``-word shingles overlap by at least ``percent`` %.

    Words stand between ASCII white space; the case of A-Z does not matter. A
    text of fewer words is a single shingle. Two documents are linked if 100
    times their common shingles are at least ``percent`` times all they have.

    Returns one row per row of ``docs`` (doc_id, text): doc_id, text_hash
    (xxhash64 of the text), n_shingles, component (a key of its own), component_id
    (smallest doc_id there) and kept (whether doc_id is that). Null texts and texts without
    words have no shingles, no key, and are their own component. Rows of equal doc_id
    are compared each by its own text; a row without doc_id joins components,
    and its component_id is null only if all others there lack one too. Such a
    component keeps all its rows. Other columns are ignored.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"),
                        F.xxhash64("text").alias("text_hash"))
    signed, nodes, shared = signed_buckets(texts, shingle)
    pairs = _with_head(shared)
    sets = shared_sets(texts, nodes, shared, shingle)
    roots = connected_components(confirmed_links(pairs, nodes, sets, percent))

    # Buckets that still span components may hold links between members other than the central one.
    placed = shared.join(roots, "node", "left").select("band", "node", F.coalesce("root", "node").alias("root"))
    band = Window.partitionBy("band")
    split = placed.select("node", "root", (F.min("root").over(band) < F.max("root").over(band)).alias("split")).where("split")
    across = similar_across(sets, split.select("node", "root").distinct(), percent)
    across = across.join(pairs, (F.least(across.a, across.b) == F.least(pairs.a, pairs.b))
                         & (F.greatest(across.a, across.b) == F.greatest(pairs.a, pairs.b)), "left_anti")
    more = confirmed_links(across, nodes, sets, percent)
    roots = connected_components(roots.toDF("a", "b").unionByName(more))

    labelled = signed.drop("minima", "bands").join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    smallest = labelled.where("root IS NOT NULL").groupBy("root").agg(F.min("doc_id").alias("smallest"))
    component = F.when(F.col("root").isNull(), F.col("doc_id")).otherwise(F.col("smallest"))
    return labelled.join(smallest, "root", "left").select(
        "doc_id", "text_hash", "n_shingles", F.col("root").alias("component"), component.alias("component_id"),
        F.col("doc_id").eqNullSafe(component).alias("kept"))


def document_components(spark: SparkSession, folder: str) -> DataFrame:
    """Component of every document of ``documents``, linked by 80 % of their 4-word shingles."""
    return near_duplicates(spark.read.parquet(f"{folder}/documents.parquet"), shingle=4).drop("text_hash", "component")
