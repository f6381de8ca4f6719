"""Written outputs: refuse to overwrite, keep order and values exactly."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.errors import AnalysisException

from chainscope.operators import features as feat
from chainscope.plans import activity, handover
from chainscope.sources.text_io import read_csv_lines, read_lines, write_csv


def test_monthly_text_in_month_order_and_no_overwrite(spark, sf01, out_dir):
    back = activity.monthly_counts_text(spark, sf01, out_dir)
    lines = [r["line"] for r in back.collect()]
    assert lines == sorted(lines) and lines[0].startswith("('2009-")
    with pytest.raises(AnalysisException):
        activity.monthly_counts_text(spark, sf01, out_dir)


def test_tuple_text_keeps_doubles_and_decimals(spark, out_dir):
    # Made-up feature rows with awkward numbers: long fractions, huge and tiny values.
    rows = [(dt.date(2013, 1, 2), 3, Decimal("0.00000001"), 0.1 + 0.2, 7, 1e22),
            (dt.date(2013, 1, 3), 1, Decimal("123456789.12345678"), 1.5e-9, 1, 16092660002.46485),
            (dt.date(2013, 1, 4), 2, None, 2.0, 2, 4.0)]
    schema = ", ".join(f"{c} {t}" for c, t in zip(feat.FEATURE_COLUMNS, feat.FEATURE_TYPES))
    df = spark.createDataFrame(rows, schema)
    handover.write_feature_tuples(df, out_dir)
    back = sorted(tuple(r) for r in handover.read_feature_tuples(spark, out_dir).collect())
    assert back == sorted(tuple(r) for r in df.collect())
    text = [r["line"] for r in read_lines(spark, out_dir).collect()]
    assert any("0.30000000000000004" in t for t in text)


def test_csv_keeps_null_fields(spark, out_dir):
    schema = ", ".join(f"{c} {t}" for c, t in zip(feat.TRAINING_COLUMNS, feat.TRAINING_TYPES))
    rows = [(dt.date(2013, 1, 2), 3, None, 1.25, 7, None, 10.5),
            (dt.date(2013, 1, 3), 4, Decimal("1.5"), 2.0, 1, 2.0, 11.0)]
    df = spark.createDataFrame(rows, schema)
    write_csv(df, out_dir)
    back = read_csv_lines(spark, out_dir, feat.TRAINING_COLUMNS, feat.TRAINING_TYPES)
    assert sorted(tuple(r) for r in back.collect()) == sorted(tuple(r) for r in df.collect())


def test_tuple_text_keeps_commas_inside_quotes_and_nulls(spark, out_dir):
    from chainscope.sources.text_io import parse_tuple_fields, tuple_line, write_lines

    # Made-up rows: a multi-signature address holds a comma; one address is null.
    df = spark.createDataFrame([("{A,B}", Decimal("1.5")), (None, Decimal("2")), ("{C}", None)],
                               "address string, total_btc decimal(30,8)")
    write_lines(df.select(tuple_line(df, quoted=("address",)).alias("line")), out_dir)
    back = parse_tuple_fields(read_lines(spark, out_dir), ["address", "total_btc"],
                              ["string", "decimal(30,8)"])
    assert sorted(back.collect(), key=str) == sorted(df.collect(), key=str)
