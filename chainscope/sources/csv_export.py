"""Lines of a CSV export on disk, numbered across its files.

An export is a folder of text files for each table, named like the table's
file (``vout.csv`` and so on).  The files continue one another in name order,
and only the first has to begin with the header.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chainscope.session import stored
from chainscope.sources.lines import REQUIRED_FIELDS
from chainscope.sources.text_io import read_lines


def numbered_lines(spark: SparkSession, folder: str, files: Iterable[str] = tuple(REQUIRED_FIELDS)) -> DataFrame:
    """(file, line_no, line) of the exports in ``folder``, each numbered from 1 across its files.

    Every task numbers the pieces of files that it reads; the pieces' line
    counts then give each its first number, so no task reads a whole export.
    The lines are stored before they are numbered: a second reading could cut
    the files elsewhere, for instance with more executors.
    """
    parts = [read_lines(spark, f"{folder.rstrip('/')}/{name}").select(
        F.lit(name).alias("file"), F.col("_metadata.file_name").alias("part"), F.col("_metadata.file_block_start").alias("start"),
        F.monotonically_increasing_id().alias("place"), "line") for name in files]
    lines = stored(reduce(DataFrame.unionByName, parts), "export-lines")
    piece = ["file", "part", "start"]
    before = Window.partitionBy("file").orderBy("part", "start").rowsBetween(Window.unboundedPreceding, -1)
    pieces = stored(lines.groupBy(*piece).agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("n"))
                    .withColumn("before", F.coalesce(F.sum("n").over(before), F.lit(0))), "export-pieces")
    return lines.join(pieces, piece).select("file", (F.col("before") + F.col("place") - F.col("first") + 1).alias("line_no"), "line")
