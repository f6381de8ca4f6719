"""Hand-over formats between jobs: tuple text and CSV, each written and read back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chainscope.operators import features as feat
from chainscope.plans.features import DAILY_FEATURES_SQL, TRAINING_TABLE_SQL, training_rows
from chainscope.session import new_output_dir
from chainscope.sources.tables import Ledger
from chainscope.sources.text_io import (
    parse_tuple_fields,
    read_csv_lines,
    read_lines,
    tuple_line,
    write_csv,
    write_lines,
)

FEATURE_TUPLE_TEXT_ROUNDTRIP_SQL = DAILY_FEATURES_SQL
TRAINING_CSV_ROUNDTRIP_SQL = TRAINING_TABLE_SQL


def write_feature_tuples(features: DataFrame, path: str) -> None:
    """"('yyyy-MM-dd', n, volume, mean difficulty, blocks, total difficulty)" per day."""
    write_lines(features.select(tuple_line(features, quoted=("date",)).alias("line")), path)


def read_feature_tuples(spark: SparkSession, path: str) -> DataFrame:
    return parse_tuple_fields(read_lines(spark, path), feat.FEATURE_COLUMNS, feat.FEATURE_TYPES)


def feature_tuple_text_roundtrip(spark: SparkSession, tables_dir: str,
                                 output_dir: str | None = None) -> DataFrame:
    """Daily features written as tuple text to a new folder and read back."""
    ledger = Ledger(spark, tables_dir)
    features = feat.build_daily_features(ledger.transactions, ledger.vout, ledger.blocks)
    path = output_dir or new_output_dir(spark, "feature_tuples")
    write_feature_tuples(features, path)
    return read_feature_tuples(spark, path)


def training_csv_roundtrip(spark: SparkSession, tables_dir: str,
                           output_dir: str | None = None) -> DataFrame:
    """The training table exported as CSV with a header and loaded back."""
    path = output_dir or new_output_dir(spark, "training_csv")
    write_csv(training_rows(Ledger(spark, tables_dir)), path)
    return read_csv_lines(spark, path, feat.TRAINING_COLUMNS, feat.TRAINING_TYPES)
