"""Append-only row stores for the streaming jobs, bucketed by a lookup key.

Rows are stored under ``root/batch=<id>/attempt=<a>/bucket=<b>`` with
``b = pmod(xxhash64(key), B)``.  A micro-batch looks up earlier rows only in
the buckets its own keys fall into (partition pruning), so the work per batch
follows the size of the batch rather than the length of the stream's history.
Only complete writes are read, so a batch is fully present or absent, and a
replayed batch writes again what an interruption left incomplete.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chainscope.sources import attempts

DEFAULT_BUCKETS = 32


def bucket_of(cols: list[Column], buckets: int) -> Column:
    return F.pmod(F.xxhash64(*cols), F.lit(buckets)).cast("int")


class BatchStore:
    """Rows appended per micro-batch, partitioned by a hash bucket of ``key``."""

    def __init__(self, spark: SparkSession, root: str, key: list[str],
                 buckets: int = DEFAULT_BUCKETS):
        self.spark = spark
        self.root = root
        self.key = key
        self.buckets = buckets

    def rows(self) -> DataFrame | None:
        """All complete batches with their ``batch`` and ``bucket``; None if they hold no rows."""
        # A write without rows has a marker and no bucket.
        full = {path.rsplit("/", 1)[0] for path in attempts.matching(self.spark, f"{self.root}/batch=*/attempt=*/bucket=*")}
        paths = [path for path in attempts.finished_attempts(self.spark, f"{self.root}/batch=*") if path in full]
        return self.spark.read.option("basePath", self.root).parquet(*paths).drop("attempt") if paths else None

    def has(self, batch_id: int) -> bool:
        return bool(attempts.finished_attempts(self.spark, f"{self.root}/batch={batch_id}"))

    def append(self, df: DataFrame, batch_id: int) -> None:
        # Clustering by bucket writes few files per bucket per batch; a bucket
        # larger than the advisory partition size is spread over several writers.
        rows = df.withColumn("bucket", bucket_of([F.col(k) for k in self.key], self.buckets)).hint("rebalance", "bucket")
        attempts.write_attempt(rows, f"{self.root}/batch={batch_id}", ("bucket",))

    def buckets_of(self, keys: DataFrame) -> list[int]:
        """Buckets that the key values in ``keys`` (same column order) fall into."""
        b = bucket_of([F.col(c) for c in keys.columns], self.buckets).alias("b")
        return [r["b"] for r in keys.select(b).distinct().collect()]

    def before(self, batch_id: int, schema_of: DataFrame, keys: DataFrame | None = None) -> DataFrame:
        """Rows of earlier batches, only from the buckets of ``keys`` when given.

        Returns an empty frame with ``schema_of``'s columns when nothing is stored.
        """
        rows = self.rows()
        if rows is None:
            return schema_of.limit(0)
        rows = rows.where(F.col("batch") < batch_id)
        if keys is not None:
            rows = rows.where(F.col("bucket").isin(self.buckets_of(keys)))
        return rows.drop("batch", "bucket")
