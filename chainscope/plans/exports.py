"""Loading a CSV export from disk: folders of text files become typed tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainscope.plans.raw import validate_lines
from chainscope.sources.csv_export import numbered_lines
from chainscope.sources.lines import PARSERS

# Columns of all exports side by side; those that an export lacks are null.
EXPORT_SCHEMA = """file string, tx_hash string, block_hash string, time bigint, hash string, value decimal(20,8), n int,
    address string, txid string, vout int, height bigint, difficulty double, date date, value_usd double"""


def typed_exports(spark: SparkSession, output_dir: str) -> DataFrame:
    """The typed tables that ``load_export`` wrote, one below the other."""
    tables = [spark.read.parquet(f"{output_dir}/typed/{name.removesuffix('.csv')}").drop("line_no").withColumn("file", F.lit(name))
              for name in PARSERS]
    empty = spark.createDataFrame([], EXPORT_SCHEMA)
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), tables, empty).select(empty.columns)


def load_export(spark: SparkSession, folder: str, output_dir: str) -> DataFrame:
    """Loads the exports in ``folder`` and returns their accepted rows.

    ``output_dir`` gets a typed table for each export under ``typed``, and the
    rejected lines with their status under ``quarantine``.  A line that equals
    the header of its export is no row, wherever it stands.  An existing output
    folder is never overwritten: the load fails before it writes there.
    """
    validate_lines(numbered_lines(spark, folder), output_dir)
    return typed_exports(spark, output_dir)
