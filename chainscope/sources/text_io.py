"""Text exports: one tuple per line, and CSV with a header.

Writers refuse to overwrite: a second run into the same folder fails instead
of silently replacing an earlier result.  Readers split on commas themselves
(no quoting) because Spark's CSV reader honours quotes and keeps repeated
header lines, neither of which matches the export format.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chainscope.functions.text import field, split_fields, trim_space


def double_text(c: Column) -> Column:
    """Plain decimal text of a double that reads back to the same double.

    The shortest round-trip text is converted through a decimal so it is
    written without an exponent; values outside that decimal's range keep
    the shortest round-trip text.
    """
    shortest = c.cast("string")
    plain = F.regexp_replace(
        F.regexp_replace(shortest.try_cast("decimal(38,18)").cast("string"), "0+$", ""),
        r"\.$", ".0")
    exact = plain.try_cast("double") == c
    return F.when(c.isNull(), F.lit(None)).when(F.coalesce(exact, F.lit(False)), plain
                                                ).otherwise(shortest)


# Characters that would end a quoted field or a line, and how they are written.
ESCAPES = {"\\": "\\\\", "'": "\\'", "\n": "\\n", "\r": "\\r"}


def escaped(c: Column) -> Column:
    for character, text in ESCAPES.items():
        c = F.replace(c, F.lit(character), F.lit(text))
    return c


def unescaped(c: Column) -> Column:
    """Undoes ``escaped``: double backslashes wait as a NUL, which no export holds, while the others are read."""
    c = F.replace(c, F.lit(ESCAPES["\\"]), F.lit("\0"))
    for character in "'\n\r":
        c = F.replace(c, F.lit(ESCAPES[character]), F.lit(character))
    return F.replace(c, F.lit("\0"), F.lit("\\"))


def tuple_line(df: DataFrame, quoted: tuple[str, ...] = ()) -> Column:
    """"('a', 1, 2.5)" text of a row: quoted columns in single quotes."""
    parts = []
    for name, type_name in df.dtypes:
        c = F.col(name)
        if name in quoted:
            parts.append(F.coalesce(F.concat(F.lit("'"), escaped(c.cast("string")), F.lit("'")),
                                    F.lit("None")))
        else:
            parts.append(F.coalesce(double_text(c) if type_name == "double"
                                    else c.cast("string"), F.lit("None")))
    return F.concat(F.lit("("), F.concat_ws(", ", *parts), F.lit(")"))


def write_lines(df: DataFrame, path: str, line_col: str = "line") -> None:
    """Write one text line per row as part files; fail if ``path`` exists."""
    df.select(line_col).write.mode("errorifexists").text(path)


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Lines end at a line feed only, so a carriage return stays part of its line."""
    return spark.read.text(path, lineSep="\n").withColumnRenamed("value", "line")


# One field of a tuple line: a quoted text (which may hold commas) or a bare value.
TUPLE_FIELD_PATTERN = r"(\s*'(?:[^'\\]|\\.)*'|[^,()]+)"


def parse_tuple_fields(lines: DataFrame, names: list[str], types: list[str],
                       line_col: str = "line") -> DataFrame:
    """Parse "('a', 1, 2.5)" lines: split into fields outside quotes, strip
    quotes and white space, read ``None`` as null, and cast."""
    tokens = F.regexp_extract_all(F.col(line_col), F.lit(TUPLE_FIELD_PATTERN), 1)
    cols = []
    for i, (n, t) in enumerate(zip(names, types)):
        token = trim_space(field(tokens, i))
        quoted = token.startswith("'") & token.endswith("'")
        text = F.when(token == "None", F.lit(None)).when(
            quoted, unescaped(F.substring(token, F.lit(2), F.length(token) - 2))).otherwise(token)
        cols.append(text.try_cast(t).alias(n))
    return lines.select(*cols)


def write_csv(df: DataFrame, path: str) -> None:
    """Comma-separated text with one header line; dates as yyyy-MM-dd.

    Built as text rather than with the CSV writer so the header appears once,
    no quoting is added, and doubles keep full precision.
    """
    header = ",".join(df.columns)
    # A null is an empty field; concat_ws would otherwise drop it and shift
    # every later field.
    body = df.select(F.concat_ws(",", *[
        F.coalesce(double_text(F.col(n)) if t == "double" else F.col(n).cast("string"), F.lit(""))
        for n, t in df.dtypes]).alias("line"))
    spark = df.sparkSession
    head = spark.createDataFrame([(header,)], "line string")
    # The header goes into its own first part file, the rows into the rest.
    head.unionByName(body).write.mode("errorifexists").text(path)


def read_csv_lines(spark: SparkSession, path: str, names: list[str],
                   types: list[str]) -> DataFrame:
    """Drop header lines, keep lines with exactly len(names) fields, cast."""
    header = ",".join(names)
    lines = read_lines(spark, path).where(F.col("line") != header)
    parts = split_fields("line")
    typed = lines.where(F.size(parts) == len(names)).select(
        *[trim_space(field(parts, i)).try_cast(t).alias(n)
          for i, (n, t) in enumerate(zip(names, types))])
    return typed
