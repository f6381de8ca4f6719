"""Approximate answers with stated error bounds, for reports over huge tables.

* distinct counts: HyperLogLog++ (``approx_count_distinct``) per group;
* quantiles: Greenwald-Khanna summaries (``percentile_approx``) per group;
* heavy hitters: every value above a share ``s`` of all rows also exceeds
  ``s`` of the rows of at least one partition (pigeonhole), so each partition
  proposes at most ``1/s`` local candidates from a Misra-Gries summary of its
  rows, which holds ``1/s`` counters however many values there are; only those
  candidates are then counted exactly.  The shuffle carries candidates, not
  the long tail of rare values.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainscope.session import stored


def distinct_count(df: DataFrame, group: str, value: str, rel_error: float = 0.01) -> DataFrame:
    """(group, estimate) of distinct non-null ``value`` per group."""
    return df.groupBy(group).agg(F.approx_count_distinct(value, rel_error).alias("estimate"))


def quantiles(df: DataFrame, group: str, value: str, probs: list[float],
              accuracy: int = 10000) -> DataFrame:
    """(group, n_values, q) with rank error about 1/accuracy of the group size."""
    return df.where(F.col(value).isNotNull()).groupBy(group).agg(
        F.count(F.lit(1)).alias("n_values"),
        F.percentile_approx(value, probs, accuracy).alias("q"))


def _local_candidates(share: float):
    """Every value with more than ``share`` of a partition's rows, and at most ``1/share`` values in all.

    After each batch only the largest counters stay, less the largest of the
    others.  ``missed`` sums what was taken off, so no count is short by more.
    """
    most = math.ceil(1 / share)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counters: dict[str, int] = {}
        total = missed = 0
        for batch in batches:
            total += batch.num_rows
            found = batch.column(0).value_counts()
            values, counts = found.field(0), found.field(1).to_numpy()
            # A value without a counter that isn't among the batch's largest would lose all it has below.
            chosen = pc.is_in(values, pa.array(list(counters), values.type)).to_numpy(zero_copy_only=False).copy()
            chosen[np.argsort(-counts, kind="stable")[:most + 1]] = True
            for value, n in zip(values.filter(pa.array(chosen)).to_pylist(), counts[chosen].tolist()):
                counters[value] = counters.get(value, 0) + n
            if len(counters) > most:
                least = sorted(counters.values(), reverse=True)[most]
                counters = {value: n - least for value, n in counters.items() if n > least}
                missed += least
        yield pa.RecordBatch.from_pydict({"value": pa.array([v for v, n in counters.items() if n + missed > share * total], pa.string())})
    return run


def heavy_hitters(df: DataFrame, column: str, share: float) -> DataFrame:
    """(value, n_rows, total) for values with more than ``share`` of non-null rows.

    Counts are exact: candidates come from per-partition local counts and are
    then counted over the whole column with a semi-join.
    """
    values = df.select(F.col(column).alias("value")).where(F.col("value").isNotNull())
    candidates = values.mapInArrow(_local_candidates(share), "value string").distinct()
    total = values.agg(F.count(F.lit(1))).scalar()
    # Candidates are few (at most 1/share per partition) and are the hot
    # values by construction: stored, so that the planner broadcasts them and
    # the exact count is a map-side filter plus a partial count, not a shuffle
    # of the hottest keys.
    exact = (values.join(stored(candidates, "heavy-hitter-candidates"), "value", "left_semi")
             .groupBy("value").agg(F.count(F.lit(1)).alias("n_rows")))
    return (exact.withColumn("total", total)
            .where(F.col("n_rows") > F.lit(share) * F.col("total")))
