"""Mixing sources to target weights by systematic sampling.

Every document of a source has an expected number of copies.  The expected
copies are summed up along the source, one random offset is added, and a
document is emitted once for each whole number that the running total passes
at it.  So no document gets more copies than its expectation rounded up.  How
near a source comes to its target depends on the order of its documents and on
the offset; a few random ones of both are tried, and the nearest are used.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chainscope.llm.texts import stored, table

# Expected copies are summed as integers of this many units a copy, so that
# the result doesn't depend on the order of additions.
UNIT_BITS = 24
# The running total is built from the totals of small buckets of rows, and
# those from the totals of parts of many buckets, so that a source that holds most
# of the rows is summed by many tasks.
ROWS_PER_BUCKET = 256
BUCKETS_PER_PART = 4096


def text_size(text: str) -> F.Column:
    """Words of a text, separated by ASCII white space; null has none."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, source: str = "source", weights: tuple[float, ...] = (5, 2, 1),
                   share: float = 1.5, most_repeats: float = 2.0) -> DataFrame:
    """Each source's ``target`` size, from a table of sources with their ``source_size``.

    The sources, by code point with null last, take ``weights`` in turn and
    divide ``share`` times the total size among them.  None gets more than
    ``most_repeats`` times its size; what is over is divided again by weight.
    """
    turn = (F.row_number().over(Window.orderBy(F.col(source).isNull(), source)) - 1) % len(weights)
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (turn + 1).cast("int"))
    ranked = stored(sizes.withColumn("__weight", weight).withColumn("__most", most_repeats * F.col("source_size")), "source-weights")
    total = float(ranked.agg(F.sum("source_size")).first()[0] or 0) * min(share, most_repeats)
    level, full = 0.0, -1
    while True:
        at_most = F.col("__most") <= F.col("__weight") * level
        row = ranked.agg(F.count_if(at_most), F.sum(F.when(at_most, F.col("__most"))), F.sum(F.when(~at_most, F.col("__weight")))).first()
        if row[0] == full or not row[2]:
            break
        full, level = row[0], (total - (row[1] or 0.0)) / row[2]
    return ranked.withColumn("target", F.least("__most", F.col("__weight") * level)).drop("__weight", "__most")


def _running(df: DataFrame, keys: list[str], by: list[str], value: str, name: str) -> DataFrame:
    """Adds ``name``: the sum of ``value`` over the rows before each, within ``keys``."""
    before = Window.partitionBy(*keys).orderBy(*by).rowsBetween(Window.unboundedPreceding, -1)
    return df.withColumn(name, F.coalesce(F.sum(value).over(before), F.lit(0)))


def _positions(df: DataFrame, buckets: DataFrame, sums_of: DataFrame) -> DataFrame:
    """Adds ``__at``: the units of all rows before each in its group, in the random order number ``__order``.

    ``sums_of`` holds the rows of ``df`` with the columns that are summed only.
    """

    def placed(rows: DataFrame) -> DataFrame:
        rows = rows.join(buckets, "__group").withColumn("__turn", F.xxhash64("__row", "__order"))
        return rows.withColumn("__bucket", F.pmod("__turn", "__buckets")).drop("__buckets")

    keys = ["__group", "__order", "__part"]
    sums = placed(sums_of).groupBy("__group", "__order", "__bucket").agg(F.sum("__units").alias("__sum"))
    sums = stored(sums.withColumn("__part", F.floor(F.col("__bucket") / BUCKETS_PER_PART)), "bucket-sums")
    parts = _running(sums.groupBy(keys).agg(F.sum("__sum").alias("__sum")), keys[:2], keys[2:], "__sum", "__start").drop("__sum")
    starts = (_running(sums, keys, ["__bucket"], "__sum", "__inner").join(parts, keys)
              .select("__group", "__order", "__bucket", (F.col("__start") + F.col("__inner")).alias("__base")))
    keys = ["__group", "__order", "__bucket"]
    found = _running(placed(df).join(stored(starts, "bucket-starts"), keys), keys, ["__turn"], "__units", "__before")
    return found.withColumn("__at", F.col("__base") + F.col("__before")).drop("__base", "__before", "__turn", "__bucket")


def _copies(offset: F.Column) -> F.Column:
    """The whole numbers that the running total passes at a row."""
    at = F.col("__at") + offset
    return F.shiftright(at + F.col("__units"), UNIT_BITS) - F.shiftright(at, UNIT_BITS)


def systematic_sample(df: DataFrame, expected: str, group: str, size: str, identity: list[str], seed: int = 17,
                      orders: int = 8, offsets: int = 16) -> DataFrame:
    """Adds ``copies``: how often each row is emitted, ``expected`` times on average.

    ``group`` names the column within which totals are summed; null is a group
    of its own.  Of ``orders`` random orders and ``offsets`` offsets each group
    takes those with which the ``size`` of all copies comes nearest to what is
    expected.  ``identity`` should tell rows apart; rows alike in it are
    interchangeable.  A null or negative expectation counts as 0.  ``df`` is read twice.
    """
    units = F.greatest(F.lit(0), F.coalesce(F.round(F.col(expected) * (1 << UNIT_BITS)), F.lit(0))).cast("long")
    marked = df.withColumns({"__group": F.xxhash64(F.lit(seed), F.col(group).isNull(), F.col(group)), "__units": units,
                             "__row": F.xxhash64(F.lit(seed), *identity)})
    slim = stored(marked.select("__group", "__units", "__row", F.coalesce(F.col(size), F.lit(0)).alias("__size")), "expected-copies")
    buckets = stored(slim.groupBy("__group").agg(F.ceil(F.count("*") / ROWS_PER_BUCKET).alias("__buckets")), "bucket-counts")

    tried = slim.withColumn("__order", F.explode(F.sequence(F.lit(0), F.lit(orders - 1))))
    first = F.pmod(F.xxhash64("__group", "__order"), F.lit(1 << UNIT_BITS))
    offset = [F.pmod(first + (k << UNIT_BITS) // offsets, F.lit(1 << UNIT_BITS)) for k in range(offsets)]
    wanted = F.sum(F.col("__size") * (F.col("__units") / (1 << UNIT_BITS)))
    taken = [F.sum(F.col("__size") * _copies(o)).alias(f"__taken{k}") for k, o in enumerate(offset)]
    totals = _positions(tried, buckets, tried).groupBy("__group", "__order").agg(F.round(wanted).alias("__wanted"), *taken)
    nearest = F.array_min(F.array(*[F.struct(F.abs(F.col(f"__taken{k}") - F.col("__wanted")).alias("off"), "__order", o.alias("__offset"))
                                    for k, o in enumerate(offset)]))
    chosen = stored(totals.groupBy("__group").agg(F.min(nearest).alias("best")).select("__group", "best.__order", "best.__offset"), "offsets")

    found = _positions(marked.join(chosen, "__group"), buckets, slim.join(chosen, "__group"))
    return found.withColumn("copies", _copies(F.col("__offset"))).drop("__group", "__units", "__row", "__order", "__offset", "__at")


def mix_sources(df: DataFrame, text: str = "text", source: str = "source", identifier: str = "doc_id",
                weights: tuple[float, ...] = (5, 2, 1), share: float = 1.5, most_repeats: float = 2.0,
                keep: list[str] | None = None) -> DataFrame:
    """Adds ``size``, ``source_size``, ``target`` and ``copies`` to the columns in ``keep`` (by default all).

    Every row is returned; one that the mix leaves out has 0 copies.  Rows
    without text have size 0 and don't count towards a target.  The same
    rows give the same mix however they are laid out.
    """
    added = {"size", "source_size", "target", "copies"}
    keep = [c for c in (keep or df.columns) if c not in added]
    sized = df.select(*keep, *[c for c in (source, identifier) if c not in keep], text_size(text).alias("size"),
                      F.xxhash64(text).alias("__text"))
    if text not in keep:
        sized = stored(sized, "text-sizes")
    sizes = sized.groupBy(source).agg(F.sum("size").alias("source_size"))
    targets = stored(source_targets(sizes, source, weights, share, most_repeats).withColumnRenamed(source, "__source"), "source-targets")
    expected = F.col("target") / F.nullif(F.col("source_size"), F.lit(0))
    joined = sized.join(targets, F.col(source).eqNullSafe(F.col("__source"))).drop("__source").withColumn("__expected", expected)
    sampled = systematic_sample(joined, "__expected", source, "size", ["size", identifier, "__text"])
    return sampled.select(*keep, "size", "source_size", "target", "copies")


def document_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document a mix of all sources takes, against its source's size and target."""
    mixed = mix_sources(table(spark, tables_dir, "documents"), keep=["doc_id"])
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))
