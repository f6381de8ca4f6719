"""A date-keyed table that is updated by merging whole days, without rewrites.

The table is a folder of Parquet partitions ``seq=0`` (the base), ``seq=1``,
... (one per merge).  A merge writes only the affected days: a new version of
each day that still has a row, and a tombstone for each day that lost it.
Readers take, per date, the row of the highest ``seq`` and drop tombstones.
Files are only ever added and only complete writes are read, so a merge that
was interrupted changes nothing and can run again.  A merge whose id is already
present is skipped, which makes re-running the same merge a no-op; the id is
part of the folder's name, so no row is read to find it.
"""

from __future__ import annotations

import hashlib
import re

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chainscope.sources import attempts


class KeyedTable:
    """Versioned rows keyed by ``key`` columns; see the module description."""

    def __init__(self, spark: SparkSession, root: str, columns: list[str],
                 key: tuple[str, ...] = ("date",)):
        self.spark = spark
        self.root = root
        self.columns = columns
        self.key = list(key)

    @staticmethod
    def _folder(merge_id: str) -> str:
        return f"merge=m{hashlib.md5(merge_id.encode()).hexdigest()}"

    def _versions(self) -> list[str]:
        return attempts.finished_attempts(self.spark, f"{self.root}/seq=*/merge=*")

    def exists(self) -> bool:
        return bool(self._versions())

    def create(self, rows: DataFrame) -> None:
        """Write the base version; fails if the table already exists."""
        if self.exists():
            raise FileExistsError(self.root)
        attempts.write_attempt(rows.select(*self.columns).withColumn("present", F.lit(True)),
                               f"{self.root}/seq=0/{self._folder('base')}")

    def has_merge(self, merge_id: str) -> bool:
        return bool(attempts.finished_attempts(self.spark, f"{self.root}/seq=*/{self._folder(merge_id)}"))

    def merge(self, rows: DataFrame, affected_days: DataFrame, merge_id: str) -> bool:
        """Replace every affected key by its row in ``rows`` (or remove it).

        Returns False when this merge was applied before.
        """
        if self.has_merge(merge_id):
            return False
        last = max((int(re.search(r"/seq=(\d+)/merge=", path)[1]) for path in self._versions()), default=0)
        days = affected_days.select(*self.key).distinct()
        versions = (days.join(rows.select(*self.columns).withColumn("present", F.lit(True)),
                              self.key, "left")
                    .withColumn("present", F.coalesce(F.col("present"), F.lit(False))))
        attempts.write_attempt(versions, f"{self.root}/seq={last + 1}/{self._folder(merge_id)}")
        return True

    def current(self, exclude_merge: str | None = None) -> DataFrame:
        """The latest row of every key that has one (optionally ignoring one merge)."""
        latest = Window.partitionBy(*self.key).orderBy(F.col("seq").desc())
        rows = self.spark.read.option("basePath", self.root).parquet(*self._versions())
        if exclude_merge is not None:
            rows = rows.where(F.col("merge") != self._folder(exclude_merge).removeprefix("merge="))
        return (rows.withColumn("_r", F.row_number().over(latest))
                .where((F.col("_r") == 1) & F.col("present")).select(*self.columns))


class DailyTable(KeyedTable):
    """A ``KeyedTable`` keyed by ``date``."""

    def __init__(self, spark: SparkSession, root: str, columns: list[str]):
        super().__init__(spark, root, columns, ("date",))


def content_id(*frames: DataFrame) -> str:
    """A fingerprint of the rows of some DataFrames, independent of row order."""
    parts = []
    for df in frames:
        h = F.xxhash64(*[F.col(c) for c in df.columns]).cast("decimal(38,0)")
        agg = df.agg(F.count(F.lit(1)).alias("n"), F.coalesce(F.sum(h), F.lit(0)).alias("s")).first()
        parts.append(f"{agg['n']}:{agg['s']}")
    return "|".join(parts)
