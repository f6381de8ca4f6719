"""Prefix tree of conversations: which openings they share, and what storing each opening once saves.

The tree is a burst trie.  Containers hold the conversations below one head; a
container with too many turns bursts by its next turn, and its head becomes a
node that several tasks share.  Each remaining container is sorted and swept
into nodes by a single task, and the shared heads are summed up at the end.

A conversation is a path of fixed-width entries, one for each turn: a 128-bit
hash of role and text, then the text's length.  Equal conversations are one
row with a count from the start, so copies never make a container burst.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chainscope.llm.texts import Scratch, stored

# Bytes of a turn in a path: 16 of its hash, 4 of its text's length.
ENTRY = 20

_PART = """conv_id bigint, depth bigint, parent_conv_id bigint, n_convs bigint, n_children bigint, n_leaves bigint,
    total bigint, once bigint, ends string, head binary, above binary, last bigint"""


def _opening(path: str | Column, turns: int | Column) -> Column:
    """The first turns of a path."""
    path = F.col(path) if isinstance(path, str) else path
    return path.substr(F.lit(1), F.lit(ENTRY) * turns)


def _paths(turns: DataFrame, conversations: DataFrame | None, conv_id: str, turn: str, role: str, text: str) -> DataFrame:
    """One row per conversation: its id and its path."""
    said, by = F.coalesce(F.col(text), F.lit("")), F.coalesce(F.col(role), F.lit(""))
    entry = F.concat(F.md5(F.concat_ws(":", F.length(by), F.concat(by, said))), F.lpad(F.hex(F.length(said)), 8, "0"))
    rows = turns.select(F.col(conv_id).cast("bigint").alias("conv_id"),
                        F.struct(F.col(turn).alias("turn"), by.alias("role"), entry.alias("entry")).alias("said"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select(F.col(conv_id).cast("bigint").alias("conv_id")),
                                allowMissingColumns=True)
    entries = F.transform(F.sort_array(F.collect_list("said")), lambda x: x["entry"])
    return (rows.where("conv_id IS NOT NULL").groupBy("conv_id")
            .agg(F.unhex(F.array_join(entries, "")).alias("path")))


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sorted (path hash, id) rows to one row for each run of a hash: its first id and all ids, comma-joined."""
    for batch in batches:
        keys, ids = batch.column(0), batch.column(1).to_numpy()
        if not len(ids):
            continue
        cuts = 1 + np.flatnonzero(pc.not_equal(keys[1:], keys[:-1]).to_numpy(zero_copy_only=False))
        at = [0, *cuts.tolist(), len(ids)]
        words = ids.astype(str).tolist()
        yield pa.RecordBatch.from_arrays(
            [keys.take(pa.array(at[:-1])), pa.array(ids[at[:-1]]),
             pa.array([",".join(words[i:j]) for i, j in zip(at[:-1], at[1:])])], ["key", "first", "ids"])


def _digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sorted runs to one row per path: its smallest id and the SHA-256 of all its ids, read as a stream."""
    key = first = state = None
    for batch in batches:
        done: list[tuple[int, str]] = []
        for k, start, ids in zip(*(c.to_pylist() for c in batch.columns)):
            if k == key:
                state.update(b"," + ids.encode())
                continue
            if state is not None:
                done.append((first, state.hexdigest()))
            key, first, state = k, start, hashlib.sha256(ids.encode())
        yield pa.RecordBatch.from_pylist([{"conv_id": i, "ends": s} for i, s in done],
                                         pa.schema([("conv_id", pa.int64()), ("ends", pa.string())]))
    if state is not None:
        yield pa.RecordBatch.from_pylist([{"conv_id": first, "ends": state.hexdigest()}])


def _different(members: DataFrame) -> DataFrame:
    """One row per different path: number of conversations, smallest id, and the digest of their ids."""
    groups = members.groupBy("path").agg(F.count("*").alias("n"), F.min("conv_id").alias("conv_id"))
    digests = (members.select(F.md5("path").alias("key"), "conv_id")
               .repartitionByRange("key", "conv_id").sortWithinPartitions("key", "conv_id")
               .mapInArrow(_pack, "key string, first bigint, ids string")
               .repartition("key").sortWithinPartitions("key", "first")
               .mapInArrow(_digest, "conv_id bigint, ends string"))
    return groups.join(digests, "conv_id")


def _containers(paths: DataFrame, most_turns: int, store: Callable[[DataFrame, str], DataFrame]) -> DataFrame:
    """Adds ``depth``: the number of turns at which the path's container begins.

    The root always bursts.  Each further round looks only at the containers
    that burst in the one before.
    """
    depth, settled = 0, []
    while True:
        depth += 1
        opening = _opening("path", depth)
        full = store(paths.where(F.length("path") >= ENTRY * depth).groupBy(opening.alias("head"))
                     .agg(F.count("*").alias("n"), F.sum(F.length("path") / ENTRY).alias("turns"))
                     .where((F.col("n") > 1) & (F.col("turns") > most_turns)).select("head"), "full")
        if full.isEmpty():
            settled.append(paths.withColumn("depth", F.lit(depth)))
            break
        settled.append(paths.join(full, opening == F.col("head"), "left_anti").withColumn("depth", F.lit(depth)))
        paths = store(paths.join(full, opening == F.col("head"), "left_semi"), "burst")
    whole = settled[0]
    for part in settled[1:]:
        whole = whole.unionByName(part)
    return whole


def _sweep(rows: pa.Table) -> Iterator[pa.RecordBatch]:
    """Nodes of whole containers whose paths are sorted.

    Rows below one node stand together, so a node of depth d begins where a
    path has fewer than d turns in common with the one before.
    """
    rows = rows.combine_chunks()
    paths = rows["path"].to_pylist()
    n, ids, depth = (rows[c].to_numpy().astype(np.int64) for c in ("n", "conv_id", "depth"))
    ends = rows["ends"].to_pylist()
    entries = np.frombuffer(b"".join(paths), np.uint8).reshape(-1, ENTRY)
    turns = np.array([len(p) // ENTRY for p in paths], np.int64)
    begin = np.cumsum(turns) - turns
    upto = np.concatenate([[0], np.cumsum(np.ascontiguousarray(entries[:, 16:]).view(">u4").ravel().astype(np.int64))])

    common = np.zeros(len(n), np.int64)
    common[0] = -1
    same, d = np.arange(1, len(n)), 0
    while len(same := same[np.minimum(turns[same], turns[same - 1]) > d]):
        same = same[(entries[begin[same] + d] == entries[begin[same - 1] + d]).all(axis=1)]
        d += 1
        common[same] = d

    def tail(row: np.ndarray, first: np.ndarray | int) -> np.ndarray:
        """Length of the texts from turn ``first`` (from 1) to the end."""
        return upto[begin[row] + turns[row]] - upto[begin[row] + np.clip(first, 1, turns[row] + 1) - 1]

    every = np.arange(len(n))
    new = tail(every, np.maximum(common + 1, depth))  # texts of the nodes that a row adds to its container
    leaf = turns >= depth
    leaf[:-1] &= common[1:] < turns[:-1]
    top = (common < depth) & (turns >= depth)
    smallest = np.zeros(len(n), np.int64)

    live = every
    for d in range(int(turns.max(initial=0)) + 1):
        live = live[turns[live] >= d]
        at = np.flatnonzero(common[live] < d)
        s = live[at]
        total = lambda x: np.add.reduceat(x[live].astype(np.int64), at)
        shared, first = depth[s] > d, depth[s] == d
        least = np.minimum.reduceat(ids[live], at)
        once = total(new) + np.where(shared, 0, tail(s, d) - new[s])
        children = np.where(shared, total(top & (depth == d + 1)), total(common == d) + (turns[s] > d))
        yield pa.RecordBatch.from_arrays([
            pa.array(least), pa.array(np.full(len(s), d)), pa.array(smallest[s], mask=shared | first), pa.array(total(n)),
            pa.array(children), pa.array(total(leaf)), pa.array(np.add.reduceat(n[live] * tail(live, d), at)),
            pa.array(once), pa.array([ends[i] if turns[i] == d else None for i in s], pa.string()),
            pa.array([paths[i][:ENTRY * d] if x else None for i, x in zip(s, shared)], pa.binary()),
            pa.array([paths[i][:ENTRY * (d - 1)] if x else None for i, x in zip(s, first)], pa.binary()),
            pa.array(tail(s, d) - tail(s, d + 1) if d else np.zeros(len(s), np.int64))],
            ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "total", "once", "ends",
             "head", "above", "last"])
        smallest[live] = np.repeat(least, np.diff(np.append(at, len(live))))


def _sweep_containers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cuts the sorted rows of a task between containers and sweeps each piece."""
    held = None
    for batch in batches:
        if not batch.num_rows:
            continue
        table = pa.Table.from_batches([batch])
        held = table if held is None else pa.concat_tables([held, table])
        cut = pc.index(held["container"], held["container"][-1]).as_py()
        if cut:
            yield from _sweep(held.slice(0, cut))
            held = held.slice(cut)
    if held is not None:
        yield from _sweep(held)


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, conv_id: str = "conv_id", turn: str = "turn",
                role: str = "role", text: str = "text", most_turns: int = 200_000) -> DataFrame:
    """One row per different opening of the conversations, from the empty one (depth 0) to whole conversations.

    ``turns`` has a row per turn.  ``conversations`` may list further ids, so
    that conversations without turns count too.  ``most_turns`` bounds the
    turns of different conversations that one container holds.

    Columns: conv_id, the smallest id that begins so; depth, turns of the
    opening; parent_conv_id, that of the opening without its last turn;
    n_convs; n_children, openings one turn longer; n_leaves, openings in the
    subtree that nothing continues; saved_tokens, characters saved in the
    subtree if each shared text is stored once; ends_sha256, the SHA-256 of the
    ascending, comma-joined ids of the conversations that end here.

    Null roles and texts count as empty.  Turns are ordered by ``turn``, null
    first; rows of the same turn by role, then by a hash of their content.
    Repeated rows are turns of their own.  Rows with a null id take no part,
    and other columns are ignored.  Without conversations there are no rows.
    The turns' hashes of one conversation must fit in a task, its texts needn't.
    """
    with Scratch(turns.sparkSession, "conversation-trie") as store:
        members = store(_paths(turns, conversations, conv_id, turn, role, text), "paths")
        placed = _containers(store(_different(members), "different"), most_turns, store)
        parts = store(placed.withColumn("container", _opening("path", F.col("depth")))
                      .repartition("container").sortWithinPartitions("path")
                      .mapInArrow(_sweep_containers, _PART), "parts")
        sums = ("n_convs", "n_children", "n_leaves", "total", "once")
        heads = store(parts.where("head IS NOT NULL").groupBy("head", "depth")
                      .agg(F.min("conv_id").alias("conv_id"), F.max("ends").alias("ends"), F.max("last").alias("last"),
                           *[F.sum(c).alias(c) for c in sums]), "heads")
        # Each head's own text and place, added to every head above it.
        below = (heads.select("last", "depth", "head", F.explode(F.sequence(F.lit(0), F.col("depth").cast("int"))).alias("at"))
                 .groupBy(_opening("head", F.col("at")).alias("head"))
                 .agg(F.sum("last").alias("texts"), F.count_if(F.col("at") == F.col("depth") - 1).alias("heads")))
        heads = store(heads.join(below, "head")
                      .withColumns({"once": F.col("once") + F.col("texts"), "n_children": F.col("n_children") + F.col("heads")})
                      .withColumns({"n_leaves": F.when(F.col("n_children") == 0, 1).otherwise(F.col("n_leaves")),
                                    "above": F.when(F.col("depth") > 0, _opening("head", F.col("depth") - 1))}), "whole")
        parents = heads.select(F.col("head").alias("above"), F.col("conv_id").alias("parent_conv_id"))
        columns = ["conv_id", "depth", "parent_conv_id", *sums, "ends"]
        joined = (parts.where("head IS NULL AND above IS NOT NULL").drop("parent_conv_id", "head", "last")
                  .unionByName(heads.drop("head", "last", "texts", "heads")).join(parents, "above", "left"))
        nodes = parts.where("head IS NULL AND above IS NULL").select(columns).unionByName(joined.select(columns))
        return stored(nodes.select(
            "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves",
            (F.col("total") - F.col("once")).alias("saved_tokens"),
            F.coalesce("ends", F.sha2(F.lit(""), 256)).alias("ends_sha256")), "conversation-trie")
