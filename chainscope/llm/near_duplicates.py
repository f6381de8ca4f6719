"""Near-duplicate documents by circulant MinHash, banding and exact verification.

Two permutations make a whole signature: one scatters the shingles over a
circle of places, the other ranks the places, and turning it by one place gives
the next coordinate.  Documents that agree in a band of coordinates are
compared on their full shingle sets, and verified pairs are joined to groups.

Documents with equal shingle sets are one node from the start.  Within a band's
bucket a few nodes, the pivots, are compared with the others; more pivots
follow only where the bucket isn't one group yet.  So a bucket of thousands of
copies needs about one comparison a copy.  Pairs of different groups are left
out only if they have none of their rarest shingles in common, as no linked pair does.
"""

from __future__ import annotations

import hashlib
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chainscope.llm.texts import Scratch, limited_broadcast, map_texts, mix, stored, table, text_bytes, word_hashes, words

# A pair at the similarity of 0.8 agrees in none of the bands once in 190,000 times.
BANDS, ROWS = 40, 6
PLACES = 1 << 20
# The lowest bits of two signatures differ in 24 places on average, give or take
# 5, for sets with 0.8 of their union in common.  Pairs that differ in many more
# are not compared further; one pair in a thousand million is lost by that.
MOST_DIFFERENT = 52
# Expected pivots of a bucket in the second round, and how many times more there are in each later one.
PIVOTS, MORE_PIVOTS = 8, 64
_AT_ONCE = 8192
# Numbers of 64 bits in the map of the cells that a set's shingles fall in.
MAP_WORDS = 16


@lru_cache(maxsize=1)
def _turned_ranks() -> np.ndarray:
    """Row p: the ranks of places p, p + 1, ... on the circle, one for each coordinate."""
    ranks = np.random.default_rng(20).permutation(PLACES).astype(np.uint32)
    return np.lib.stride_tricks.sliding_window_view(np.concatenate([ranks, ranks[:BANDS * ROWS]]), BANDS * ROWS)


def signature(shingles: np.ndarray) -> np.ndarray:
    """The MinHash coordinates of a set of hashed shingles."""
    places = (mix(shingles) & np.uint64(PLACES - 1)).astype(np.int64)
    lows = [_turned_ranks()[places[i:i + _AT_ONCE]].min(axis=0) for i in range(0, len(places), _AT_ONCE)]
    return np.minimum.reduce(lows)


def shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """The distinct hashed shingles of ``width`` words of each text, sorted; a shorter text is one shingle."""
    data, offsets = text_bytes(texts)
    starts, ends, begins = words(data, offsets)
    hashes = word_hashes(data, starts, ends)
    rolled = np.zeros(max(0, len(hashes) - width + 1), np.uint64)
    for k in range(width):
        rolled = mix(rolled ^ hashes[k:k + len(rolled)]) * np.uint64(0x9E3779B97F4A7C15)
    found = []
    for a, b in zip(begins[:-1], begins[1:]):
        if 0 < b - a < width:
            found.append(np.frombuffer(hashlib.blake2b(hashes[a:b].tobytes(), digest_size=8).digest(), np.uint64))
        else:
            found.append(np.unique(rolled[a:b - width + 1]) if b > a else np.zeros(0, np.uint64))
    return found


def _fingerprints(df: DataFrame, identifier: str, text: str, width: int) -> DataFrame:
    """Each document's set size, the digest that equal sets share, band keys and the set, six bytes a shingle."""

    def fingerprint(texts: pa.Array) -> list:
        sizes, digests, bands, low_bits, packed = [], [], [], [], []
        for s in shingle_sets(texts, width):
            sizes.append(len(s))
            digests.append(hashlib.blake2b(s.tobytes(), digest_size=16).digest() if len(s) else None)
            packed.append(s.view(np.uint8).reshape(-1, 8)[:, 2:].tobytes())
            if len(s):
                key = np.arange(BANDS, dtype=np.uint64)
                coordinates = signature(s)
                low_bits.append(np.packbits(np.append(coordinates & 1, np.zeros(16)).astype(bool)).view(np.int64))
                for column in coordinates.reshape(BANDS, ROWS).T.astype(np.uint64):
                    key = mix((key ^ column) * np.uint64(0x9E3779B97F4A7C15))
                bands.append(key.view(np.int64))
            else:
                bands.append(None)
                low_bits.append(None)
        return [pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()), pa.array(bands, pa.list_(pa.int64())),
                pa.array(low_bits, pa.list_(pa.int64())), pa.array(packed, pa.binary())]

    fields = [T.StructField("n_shingles", T.LongType()), T.StructField("digest", T.BinaryType()),
              T.StructField("bands", T.ArrayType(T.LongType())), T.StructField("low_bits", T.ArrayType(T.LongType())),
              T.StructField("shingles", T.BinaryType())]
    rows = df.select(F.col(identifier).alias("id"), F.xxhash64(text).alias("fingerprint"), F.col(text).alias("text"))
    return map_texts(rows, "text", fingerprint, fields, keep=["id", "fingerprint"])


def _are_stars(edges: DataFrame) -> bool:
    """Whether every node ``a`` has one ``b``, and no ``b`` is an ``a`` of another edge."""
    ends = edges.select(F.col("a").alias("node"), F.lit(1).alias("up"), F.lit(0).alias("down")).unionAll(edges.select("b", F.lit(0), F.lit(1)))
    return ends.groupBy("node").agg(F.sum("up").alias("up"), F.sum("down").alias("down")).where("up > 1 or (up = 1 and down > 0)").isEmpty()


def components(edges: DataFrame, stored=stored) -> DataFrame:
    """(``node``, ``root``) for every node of the edges ``a``-``b``; the root is the smallest node it is connected to.

    Every round links each node to the smallest of its neighbours, first for
    the larger ones, then for the smaller ones, until only stars are left.
    """
    edges = stored(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "edges")
    while not _are_stars(edges):
        both = edges.unionAll(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        large = stored(large, "edges")
        least = large.groupBy("a").agg(F.min("b").alias("least"))
        small = (large.join(least, "a").where("b != least").select(F.col("b").alias("a"), F.col("least").alias("b"))
                 .unionAll(least.select("a", F.col("least").alias("b"))).distinct())
        edges = stored(small, "edges")
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).unionAll(edges.select("b", "b").distinct())


def _numbers(packed: bytes) -> np.ndarray:
    """The shingles of a set that is stored in six bytes each."""
    wide = np.zeros((len(packed) // 6, 8), np.uint8)
    wide[:, 2:] = np.frombuffer(packed, np.uint8).reshape(-1, 6)
    return wide.view(np.int64).ravel()


def _sets(members: DataFrame, nodes: DataFrame, prints: DataFrame, stored) -> DataFrame:
    """``node``, set size ``n`` and set ``s`` of the nodes in ``members``."""
    wanted = limited_broadcast(stored(members.select("node").distinct(), "wanted"))
    wanted = limited_broadcast(stored(nodes.join(wanted, "node").select("node", "digest"), "wanted"))
    sets = prints.select("digest", "n_shingles", "shingles").join(wanted, "digest").groupBy("node")
    return stored(sets.agg(F.first("n_shingles").alias("n"), F.first("shingles").alias("s")), "sets")


def _verified(pairs: DataFrame, sets: DataFrame, percent: int, stored) -> DataFrame:
    """The pairs ``a``-``b`` whose full sets have ``percent`` of their union in common."""
    wanted = stored(pairs.select(F.col("a").alias("node")).union(pairs.select("b")).distinct(), "wanted")
    sets = sets.join(limited_broadcast(wanted), "node").select("node", "n", "s")
    both = (pairs.join(sets.toDF("a", "n_a", "s_a").hint("merge"), "a").join(sets.toDF("b", "n_b", "s_b").hint("merge"), "b"))

    def compare(batches):
        for batch in batches:
            keep = []
            for n_a, n_b, s_a, s_b in zip(*(batch.column(k) for k in range(2, 6))):
                common = len(np.intersect1d(_numbers(s_a.as_py()), _numbers(s_b.as_py()), assume_unique=True))
                keep.append(100 * common >= percent * (n_a.as_py() + n_b.as_py() - common))
            yield batch.select([0, 1]).filter(pa.array(keep, pa.bool_()))

    return both.select("a", "b", "n_a", "n_b", "s_a", "s_b").mapInArrow(compare, "a long, b long")


def _with_bounds(crowd: DataFrame, nodes: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """``crowd`` with what rules out pairs before their sets are read.

    ``shared`` counts the shingles that a node has in common with any other of
    the crowd; no pair has more in common than that.  ``cells`` maps where these
    fall, and ``crowded`` counts those that fall in a cell with another: a pair has at most
    as many in common as it has cells, and the ``crowded`` ones of either.  ``rare`` holds the shingles of which a linked pair has one in common at
    least: with all shingles ordered from rare to common, those at the start of
    a set that are more than the pair may lack.  Shingles that no other node of
    the crowd has come first and are left out.  Near copies that aren't linked
    differ in most of these, so few of them meet.  ``before`` holds the
    node's bands before this one: a pair that shares one of them is met there.
    """

    def spread(batches):
        for batch in batches:
            for start in range(0, len(batch), 64):
                part = batch.slice(start, 64)
                found = [_numbers(s.as_py()) for s in part.column(1)]
                owners = np.repeat(part.column(0).to_numpy(), [len(f) for f in found])
                yield pa.RecordBatch.from_arrays([pa.array(owners), pa.array(np.concatenate(found))], ["node", "shingle"])

    members = sets.join(crowd.select("node").distinct(), "node").select("node", "s")
    rows = members.mapInArrow(spread, "node long, shingle long")
    common = rows.groupBy("shingle").agg(F.count("*").alias("uses")).where("uses > 1")
    cell = F.shiftright("shingle", 20).bitwiseAND(F.lit(64 * MAP_WORDS - 1))
    bit = F.expr("shiftleft(1L, cast(cell & 63 as int))")
    maps = F.array(*[F.bit_or(F.when(F.shiftright("cell", 6) == k, bit).otherwise(F.lit(0).cast("long"))) for k in range(MAP_WORDS)])
    shared = rows.join(common, "shingle").withColumn("cell", cell).groupBy("node").agg(
        F.sort_array(F.collect_list(F.struct("uses", "shingle"))).alias("shared"), maps.alias("cells"))
    shared = shared.withColumn("crowded", F.size("shared") - sum(F.bit_count(F.col("cells")[k]) for k in range(MAP_WORDS)))
    lacking = F.col("n") - F.ceil(F.col("n") * percent / 100) + 1 - (F.col("n") - F.size("shared"))
    rare = F.slice("shared.shingle", F.lit(1), F.greatest(lacking, F.lit(0)).cast("int"))
    return (crowd.join(shared, "node").withColumn("rare", rare).where(F.size("rare") > 0).withColumn("shared", F.size("shared"))
            .join(nodes.select("node", "bands"), "node").withColumn("before", F.slice("bands", 1, F.col("place"))).drop("bands"))


def near_duplicates(df: DataFrame, identifier: str = "doc_id", text: str = "text", width: int = 5, percent: int = 80) -> DataFrame:
    """One row for each row of ``df``: ``id``, ``fingerprint`` (of the text), ``n_shingles``, ``root``, ``component_id``, ``kept``.

    Documents are linked if their sets of ``width``-word shingles share
    ``percent`` of their union.  ``root`` is the group's own key, whatever ids
    its documents have; it is null without words.  ``component_id`` is the smallest id that a
    document reaches by links, and the document that has it is ``kept``.
    Documents without words have an empty set, are linked with nothing and
    kept.  A null id is no candidate for the smallest unless all are null.
    """
    with Scratch(df.sparkSession, "near-duplicates") as keep:
        prints = keep(_fingerprints(df, identifier, text, width), "shingles")
        nodes = prints.where("digest is not null").groupBy("digest").agg(
            F.min("id").alias("first_id"), F.first("n_shingles").alias("n"), F.first("bands").alias("bands"), F.first("low_bits").alias("low_bits"))
        nodes = keep(nodes.withColumn("node", F.monotonically_increasing_id()), "nodes")
        groups = _groups(nodes, prints, percent, keep)
        named = nodes.select("digest", "node", "first_id").join(groups, "node", "left").withColumn("root", F.coalesce("root", "node"))
        named = keep(named, "named-nodes")
        smallest = named.groupBy("root").agg(F.min("first_id").alias("component"))
        component = keep(named.join(smallest, "root").select("digest", "root", "component"), "components")
        found = prints.select("id", "fingerprint", "n_shingles", "digest").join(component, "digest", "left")
        own = F.when(F.col("digest").isNull(), F.col("id")).otherwise(F.col("component"))
        return stored(found.select("id", "fingerprint", "n_shingles", "root", own.alias("component_id"), F.col("id").eqNullSafe(own).alias("kept")), "groups")


def _groups(nodes: DataFrame, prints: DataFrame, percent: int, keep) -> DataFrame:
    """(``node``, ``root``) of the nodes that have links."""
    turn = F.pmod(F.xxhash64("node"), F.lit(1 << 40)) / float(1 << 40)
    members = nodes.select(F.posexplode("bands").alias("place", "band"), "node", "n")
    buckets = members.groupBy("band").agg(F.count("*").alias("size")).where("size > 1")
    crowd = keep(members.join(buckets, "band").join(nodes.select("node", "low_bits"), "node").withColumn("turn", turn), "buckets")
    sets = _sets(crowd, nodes, prints, keep)
    differing = sum(F.bit_count(F.col("a.low_bits")[k].bitwiseXOR(F.col("b.low_bits")[k])) for k in range(4))
    near = (F.least("a.n", "b.n") * 100 >= F.greatest("a.n", "b.n") * percent) & (differing <= MOST_DIFFERENT + 12 * max(0, 80 - percent) // 10)

    # First everything is compared with the most central node of its bucket,
    # the one that shares most buckets with others: an original, if there is one.
    central = crowd.groupBy("node").agg(F.sum("size").alias("mates"))
    centres = (crowd.join(central, "node").groupBy("band").agg(F.max(F.struct("mates", "turn", "node", "n", "low_bits")).alias("c"))
               .select("band", "c.node", "c.n", "c.low_bits"))
    pairs = centres.alias("a").join(crowd.alias("b"), (F.col("a.band") == F.col("b.band")) & (F.col("a.node") != F.col("b.node")) & near)
    links, groups, done, pivots = None, None, 0.0, PIVOTS
    while True:
        pairs = keep(pairs.select(F.least("a.node", "b.node").alias("a"), F.greatest("a.node", "b.node").alias("b")).distinct(), "pairs")
        found = keep(_verified(pairs, sets, percent, keep), "links")
        if groups is None or not found.isEmpty():
            links = found if links is None else links.unionAll(found)
            groups = keep(components(links, keep), "groups")
        # What is left: nodes that have not been pivots, in buckets of several groups.
        left = (crowd.drop("root").where(F.col("turn") >= done / F.col("size")).join(groups, "node", "left")
                .withColumn("root", F.coalesce("root", "node")))
        several = left.groupBy("band").agg(F.min("root").alias("x"), F.max("root").alias("y")).where("x != y").select("band")
        crowd = keep(left.join(several, "band"), "buckets")
        if crowd.isEmpty():
            return groups
        if not done:
            crowd = keep(_with_bounds(crowd, nodes, sets, percent), "buckets")
        common = sum(F.bit_count(F.col("a.cells")[k].bitwiseAND(F.col("b.cells")[k])) for k in range(MAP_WORDS)) + F.least("a.crowded", "b.crowded")
        a, b = crowd.where(F.col("turn") < pivots / F.col("size")).alias("a"), crowd.alias("b")
        pairs = a.join(b, (F.col("a.band") == F.col("b.band")) & (F.col("a.turn") < F.col("b.turn")) & (F.col("a.root") != F.col("b.root")) & near
                       & (F.least("a.shared", "b.shared") * (100 + percent) >= (F.col("a.n") + F.col("b.n")) * percent)
                       & ~F.arrays_overlap("a.before", "b.before") & F.arrays_overlap("a.rare", "b.rare")
                       & (common * (100 + percent) >= (F.col("a.n") + F.col("b.n")) * percent))
        done, pivots = pivots, pivots * MORE_PIVOTS


def document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of near-duplicates that each document belongs to, by shingles of four words."""
    found = near_duplicates(table(spark, tables_dir, "documents"), width=4)
    return found.select(F.col("id").alias("doc_id"), "n_shingles", "component_id", "kept")
