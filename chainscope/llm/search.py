"""Exact top-k search by distributed histogram selection.

All candidates are scored against a block of queries.  The tasks count scores
in a histogram for each query; the summed histograms show in which bin each
query's kth highest score lies, and the next pass refines that bin.  Once the
kth score is located, one pass returns only the rows that reach it, and ties
are broken by id.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chainscope.llm.texts import table
from chainscope.session import shared_root

BINS = 256
QUERIES_PER_BLOCK = 1024
# Candidates scored at once: a block of scores has this many columns.
CANDIDATES_AT_ONCE = 512


def _vectors(batch: pa.RecordBatch, scale: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Ids and scaled integer vectors, by length; without null ids and null, empty or non-finite vectors."""
    ids, lists = batch.column(0), batch.column(1)
    usable = ids.is_valid().to_numpy(zero_copy_only=False) & lists.is_valid().to_numpy(zero_copy_only=False)
    lengths = np.where(usable, lists.value_lengths().fill_null(0).to_numpy(zero_copy_only=False), 0)
    for length in np.unique(lengths[lengths > 0]):
        rows = pa.array(np.flatnonzero(lengths == length))
        flat = lists.take(rows).flatten().cast(pa.float64()).fill_null(np.nan).to_numpy(zero_copy_only=False)
        x = np.floor(scale * flat.reshape(-1, length))
        finite = np.isfinite(x).all(axis=1)
        yield ids.take(rows).to_numpy(zero_copy_only=False)[finite], x[finite]


def _scores(batches: Iterator[pa.RecordBatch], scale: int, query_ids: np.ndarray, queries: np.ndarray
            ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Candidate ids, their scores for every query, and which of them are the query itself."""
    for batch in batches:
        for ids, x in _vectors(batch, scale):
            if x.shape[1] == queries.shape[1]:
                for i in range(0, len(ids), CANDIDATES_AT_ONCE):
                    part = ids[i:i + CANDIDATES_AT_ONCE]
                    yield part, (queries @ x[i:i + CANDIDATES_AT_ONCE].T).astype(np.int64), query_ids[:, None] == part[None, :]


def _locate(rows: DataFrame, scale: int, ids: np.ndarray, queries: np.ndarray, k: int) -> np.ndarray:
    """For each query a score that at least ``k`` candidates reach, and few more than ``k``; or one all reach."""

    def longest(batches):
        norm = max((float(np.sqrt((x * x).sum(axis=1)).max()) for b in batches for _, x in _vectors(b, scale) if len(x)), default=0.0)
        yield pa.RecordBatch.from_pydict({"norm": [norm]})

    norm = rows.mapInArrow(longest, "norm double").agg(F.max("norm")).first()[0] or 0.0
    reach = np.ceil(np.sqrt((queries * queries).sum(axis=1)) * norm).astype(np.int64) + 1
    low, width = -reach, -(-2 * reach // BINS) + 1
    while True:
        shared = rows.sparkSession.sparkContext.broadcast((ids, queries, low, width))

        def count(batches):
            own_ids, own, lows, widths = shared.value
            total = np.zeros(len(own) * (BINS + 2), np.int64)
            first = np.arange(len(own))[:, None] * (BINS + 2)
            for _, scores, same in _scores(batches, scale, own_ids, own):
                place = np.clip((scores - lows[:, None]) // widths[:, None] + 1, 0, BINS + 1)
                place[same] = 0
                total += np.bincount((place + first).ravel(), minlength=len(total))
            full = np.flatnonzero(total)
            full = full[full % (BINS + 2) > 0]
            yield pa.RecordBatch.from_pydict({"place": full, "n": total[full]})

        counts = np.zeros(len(queries) * (BINS + 2), np.int64)
        for place, n in rows.mapInArrow(count, "place long, n long").groupBy("place").agg(F.sum("n")).toLocalIterator():
            counts[place] = n
        reached = counts.reshape(len(queries), -1)[:, ::-1].cumsum(axis=1)[:, ::-1]
        bins = np.maximum((reached[:, 1:] >= k).sum(axis=1) - 1, 0)
        low = low + bins * width
        if ((width == 1) | (reached[np.arange(len(queries)), bins + 1] <= 4 * k)).all():
            return low
        width = -(-width // BINS)


def top_k_search(df: DataFrame, queries: DataFrame, k: int = 10, identifier: str = "vec_id", vector: str = "embedding",
                 scale: int = 1024) -> DataFrame:
    """The ``k`` rows of ``df`` with the highest inner product for each row of ``queries``, ties to the smaller id.

    Components are scaled and rounded down to integers, and scores are exact
    while they stay below 2**53.  Rows with a query's own id are not its
    candidates.  A row whose id is null, or whose vector is null, empty or holds
    null or non-finite components, takes no part; nor do vectors of another
    length than the query's.  A repeated query is answered once for each of its rows.
    """
    spark = df.sparkSession
    rows = df.select(F.col(identifier).cast("long").alias("id"), F.col(vector).alias("vector"))
    path = os.path.join(shared_root(spark), "outputs", f"search-{uuid.uuid4().hex}")
    schema = "query_id long, rank int, vec_id long, score long"
    spark.createDataFrame([], schema).write.parquet(path)
    stream = queries.select(F.col(identifier).cast("long"), F.col(vector)).toLocalIterator()
    while block := list(islice(stream, QUERIES_PER_BLOCK)):
        batch = pa.RecordBatch.from_arrays([pa.array([r[0] for r in block], pa.int64()),
                                            pa.array([r[1] for r in block], pa.list_(pa.float64()))], ["id", "vector"])
        for ids, vectors in _vectors(batch, scale):
            if len(ids):
                _search_block(rows, scale, ids, vectors, k).write.mode("append").parquet(path)
    return spark.read.schema(schema).parquet(path)


def _search_block(rows: DataFrame, scale: int, ids: np.ndarray, queries: np.ndarray, k: int) -> DataFrame:
    shared = rows.sparkSession.sparkContext.broadcast((ids, queries, _locate(rows, scale, ids, queries, k)))

    def select(batches):
        own_ids, own, least = shared.value
        for found, scores, same in _scores(batches, scale, own_ids, own):
            passing = (scores >= least[:, None]) & ~same
            query, column = np.nonzero(passing)
            score = scores[query, column]
            order = np.lexsort((found[column], -score, query))
            query, column, score = query[order], column[order], score[order]
            place = np.arange(len(query)) - np.searchsorted(query, query)
            query, column, score = (a[place < k] for a in (query, column, score))
            yield pa.RecordBatch.from_pydict({"query": query, "query_id": own_ids[query], "vec_id": found[column], "score": score})

    found = rows.mapInArrow(select, "query long, query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten best matches of every hundredth embedding among all others."""
    embeddings = table(spark, tables_dir, "embeddings")
    return top_k_search(embeddings, embeddings.where(F.col("vec_id") % 100 == 0), k=10)
