"""Raw CSV export lines: header removal, field counts, value checks, parsing.

The export is five comma-separated files with no quoting, stored one row per
line as (file, line_no, line).  A file's header is the text of its lowest
line number; the same text recurs inside the file and is removed wherever it
appears.  Lines are split on every comma, so a multi-signature address (which
holds a comma) makes its line one field too long.

Header texts are a stored table of one row per file, joined to the lines.  The
planner knows its size: for the usual few files it is broadcast, and the lines
aren't shuffled by their (few, hot) file names; any number of files works.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chainscope.functions.text import (
    field,
    field_count,
    is_finite_number,
    is_integer,
    is_iso_date,
    split_fields,
    trim_space,
)
from chainscope.session import stored

# Fields per line that each export file must have.
REQUIRED_FIELDS = {
    "transactions.csv": 5,
    "vout.csv": 4,
    "blocks.csv": 4,
    "vin.csv": 3,
    "prices.csv": 7,
}
STATUSES = ("header", "wrong_field_count", "bad_value", "accepted")


def file_headers(lines: DataFrame) -> DataFrame:
    """(``file``, ``header``): the text of each file's lowest line_no.

    The lowest line numbers are found from the two small key columns.  The
    texts are then read with a range filter on line_no, which Parquet
    statistics can skip on, and an exact join.
    """
    firsts = stored(lines.where(F.col("file").isNotNull()).groupBy("file").agg(F.min("line_no").alias("line_no")), "first_lines")
    low, high = firsts.agg(F.min("line_no"), F.max("line_no")).first()
    near = lines.where(F.col("line_no").between(low, high)).select("file", "line_no", "line")
    # Rows sharing file and line_no are copies, so any one of them will do.
    return stored(near.join(firsts, ["file", "line_no"]).groupBy("file").agg(F.first("line").alias("header")), "file_headers")


def _with_headers(lines: DataFrame, headers: DataFrame) -> tuple[DataFrame, Column]:
    """The lines with their file's header text, and whether a line equals it."""
    return lines.join(headers, "file", "left"), F.coalesce(F.col("line") == F.col("header"), F.lit(False))


def without_headers(lines: DataFrame, headers: DataFrame | None = None) -> DataFrame:
    """All lines but those that equal their file's header."""
    joined, is_header = _with_headers(lines, file_headers(lines) if headers is None else headers)
    return joined.where(~is_header).select(lines.columns)


def required_fields() -> Column:
    return F.try_element_at(F.create_map(*[x for k, v in REQUIRED_FIELDS.items()
                                           for x in (F.lit(k), F.lit(v))]), F.col("file"))


def _trimmed(parts: Column, i: int) -> Column:
    return trim_space(field(parts, i))


def values_ok(parts: Column) -> Column:
    """Typed-field checks for a line of the right length, per file."""
    f = F.col("file")

    def t(i: int) -> Column:
        return _trimmed(parts, i)

    return (F.when(f == "transactions.csv", is_finite_number(t(2)))
            .when(f == "vout.csv", is_finite_number(t(1)) & is_integer(t(2), "int"))
            .when(f == "vin.csv", is_integer(t(2), "int"))
            .when(f == "blocks.csv", is_integer(t(0), "bigint") & is_integer(t(2), "bigint")
                  & is_finite_number(t(3)))
            .when(f == "prices.csv", is_iso_date(t(0)) & is_finite_number(t(5)))
            .otherwise(F.lit(False)))


def classify(lines: DataFrame, headers: DataFrame | None = None) -> DataFrame:
    """Adds ``n_fields`` and ``status`` (header, wrong_field_count, bad_value, accepted)."""
    joined, is_header = _with_headers(lines, file_headers(lines) if headers is None else headers)
    parts = split_fields("line")
    n = field_count("line")
    status = (F.when(is_header, "header")
              .when(~F.coalesce(n == required_fields(), F.lit(False)), "wrong_field_count")
              .when(~values_ok(parts), "bad_value")
              .otherwise("accepted"))
    return joined.select(*lines.columns, n.alias("n_fields"), status.alias("status"))


def accepted(lines: DataFrame, file: str, headers: DataFrame | None = None) -> DataFrame:
    """Accepted lines of one export file (file filter first, so it prunes early)."""
    one = lines.where(F.col("file") == file)
    return classify(one, headers).where(F.col("status") == "accepted")


def _truncated_seconds(text: Column) -> Column:
    """Epoch seconds written as a decimal or exponent number, truncated toward zero."""
    return text.try_cast("double").try_cast("bigint")


def parse_transactions(ok_lines: DataFrame) -> DataFrame:
    parts = split_fields("line")
    return ok_lines.select("line_no", field(parts, 0).alias("tx_hash"),
                           field(parts, 1).alias("block_hash"),
                           _truncated_seconds(_trimmed(parts, 2)).alias("time"))


def parse_vout(ok_lines: DataFrame) -> DataFrame:
    parts = split_fields("line")
    return ok_lines.select("line_no", field(parts, 0).alias("hash"),
                           _trimmed(parts, 1).try_cast("decimal(20,8)").alias("value"),
                           _trimmed(parts, 2).try_cast("int").alias("n"),
                           field(parts, 3).alias("address"))


def parse_vin(ok_lines: DataFrame) -> DataFrame:
    parts = split_fields("line")
    return ok_lines.select("line_no", field(parts, 0).alias("txid"),
                           field(parts, 1).alias("tx_hash"),
                           _trimmed(parts, 2).try_cast("int").alias("vout"))


def parse_blocks(ok_lines: DataFrame) -> DataFrame:
    parts = split_fields("line")
    return ok_lines.select("line_no", _trimmed(parts, 0).try_cast("bigint").alias("height"),
                           field(parts, 1).alias("hash"),
                           _trimmed(parts, 2).try_cast("bigint").alias("time"),
                           _trimmed(parts, 3).try_cast("double").alias("difficulty"))


def parse_prices(ok_lines: DataFrame) -> DataFrame:
    parts = split_fields("line")
    return ok_lines.select("line_no", _trimmed(parts, 0).try_cast("date").alias("date"),
                           _trimmed(parts, 5).try_cast("double").alias("value_usd"))


PARSERS = {
    "transactions.csv": parse_transactions,
    "vout.csv": parse_vout,
    "vin.csv": parse_vin,
    "blocks.csv": parse_blocks,
    "prices.csv": parse_prices,
}


def parsed(lines: DataFrame, file: str, headers: DataFrame | None = None) -> DataFrame:
    """Typed rows of one export file's accepted lines."""
    return PARSERS[file](accepted(lines, file, headers))
