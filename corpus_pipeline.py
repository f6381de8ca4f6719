"""From raw documents to a training mix: five stages, each stored before the next one reads it.

Texts without a letter are left out, recurring lines are removed, one
document of each group of near-duplicates stays, documents with benchmark
passages go, and the sources are mixed to their target weights.  Every stage
takes null values in any column, repeated rows, empty tables and further
columns, which it passes on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chainscope.llm.boilerplate import drop_recurring_lines
from chainscope.llm.decontamination import contamination
from chainscope.llm.language import fit_language_model, identify_language, mark_letters
from chainscope.llm.mixing import mix_sources
from chainscope.llm.near_duplicates import near_duplicates
from chainscope.llm.texts import stored, table


def _packed(docs: DataFrame) -> DataFrame:
    """The columns the operators use, and all others in one, so that no name can clash with theirs."""
    return docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != "text"]).alias("row"), "text", "doc_id", "source")


def _unpacked(df: DataFrame, columns: list[str]) -> list[F.Column]:
    return [F.col("text") if c == "text" else F.col("row").getField(c).alias(c) for c in columns]


def keep_known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents whose language can be told; texts that are null or have no letter go.

    Without any label to learn from no language can be told, and all texts with letters stay.
    """
    model = fit_language_model(docs)
    found = identify_language(_packed(docs), model).where("score > 0") if model.languages else mark_letters(_packed(docs)).where("has_letter")
    return found.select(_unpacked(found, docs.columns))


def remove_recurring_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Texts without the lines that recur in other documents; documents of which nothing is left go."""
    found = drop_recurring_lines(_packed(docs))
    changed = F.col("n_dropped") > 0
    columns = [F.when(changed, F.length("text")).otherwise(F.col("row.n_chars")).cast(docs.schema["n_chars"].dataType).alias(name)
               if name == "n_chars" else column for name, column in zip(docs.columns, _unpacked(found, docs.columns))]
    return found.where(~changed | (F.col("text") != "")).select(columns)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The document with the smallest id of each group; of repeated rows, one.

    Ids may be null or repeated: texts of different groups stay whatever their ids are.
    """
    keys = [F.xxhash64(F.col("doc_id").isNull(), "doc_id").alias("key"), F.xxhash64("text").alias("fingerprint")]
    groups = near_duplicates(docs).where("kept").select("root", F.xxhash64(F.col("id").isNull(), "id").alias("key"), "fingerprint")
    # The kept rows of a group have one id.  Texts without words are in no group and stay.
    alone = F.when(F.col("root").isNull(), F.col("fingerprint"))
    first = stored(groups.groupBy("root", "key", alone).agg(F.min("fingerprint").alias("fingerprint")).select("key", "fingerprint"), "kept-documents")
    rows = _packed(docs).select("row", "text", *keys).join(first.hint("merge"), ["key", "fingerprint"])
    turn = F.row_number().over(Window.partitionBy("key", "fingerprint").orderBy("key"))
    return rows.withColumn("turn", turn).where("turn = 1").select(_unpacked(rows, docs.columns))


def drop_contaminated(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents of which less than a twentieth stands in the benchmark."""
    found = contamination(_packed(docs), table(spark, tables_dir, "benchmark"), keep=["row", "text"])
    return found.where("not contaminated").select(_unpacked(found, docs.columns))


def mix_to_targets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The training mix: documents as often as their source's target asks for, numbered by ``copy``."""
    mixed = mix_sources(_packed(docs))
    return mixed.where("copies > 0").select(*_unpacked(mixed, docs.columns), F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))).alias("copy"))


STAGES = [
    ("language identification", keep_known_languages),
    ("line deduplication", remove_recurring_lines),
    ("near-duplicate removal", keep_one_of_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("source mixing", mix_to_targets),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Applies all stages to the ``documents`` of a folder of tables."""
    docs = table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
