"""Price models on the daily training table: split, features, fits, metrics.

The training table has one row per priced day, so it is small at any ledger
size; it is cached once and both models read the cached copy.  Splits use a
hash of the date, not ``randomSplit``, so they do not depend on partitioning
or seeds, and the forest trains on a fixed row layout so a fixed seed gives
the same model however the input arrived.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression, RandomForestRegressor
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chainscope.functions.hashing import md5_bucket

# Feature order of the linear model: the last two are swapped from table order.
LINEAR_FEATURES = [
    "number_transactions",
    "volume_transacted_btc",
    "blocks_average_difficulty_per_day",
    "combined_block_difficulty_per_day",
    "number_blocks",
]
# The forest leaves out the combined difficulty.
FOREST_FEATURES = [
    "number_transactions",
    "volume_transacted_btc",
    "blocks_average_difficulty_per_day",
    "number_blocks",
]
LABEL = "value_usd"
TRAIN_SHARE_PERCENT = 80
FOREST_SEED = 20130930
FOREST_LAYOUT_PARTITIONS = 8


def with_split(df: DataFrame, date_col: str = "date") -> DataFrame:
    """Adds ``split``: 'train' when md5 bucket % 100 < 80, else 'test'."""
    return df.withColumn("split", F.when(md5_bucket(date_col) % 100 < TRAIN_SHARE_PERCENT,
                                         "train").otherwise("test"))


def without_nulls(df: DataFrame) -> DataFrame:
    """Rows with no null field; NaN is a value."""
    return df.where(reduce(Column.__and__, [F.col(c).isNotNull() for c in df.columns]))


def complete_rows(df: DataFrame) -> DataFrame:
    """Rows that a model can be fitted on: no field is null or NaN."""
    return df.dropna(how="any")


def assemble(df: DataFrame, columns: list[str], out: str = "features") -> DataFrame:
    cast = df.select(*[c for c in df.columns if c not in columns],
                     *[F.col(c).cast("double").alias(c) for c in columns])
    return VectorAssembler(inputCols=columns, outputCol=out, handleInvalid="error").transform(cast)


def feature_arrays(df: DataFrame) -> DataFrame:
    """(date, label, linear_features, forest_features) as double arrays."""
    return df.select(
        "date", F.col(LABEL).cast("double").alias("label"),
        F.array(*[F.col(c).cast("double") for c in LINEAR_FEATURES]).alias("linear_features"),
        F.array(*[F.col(c).cast("double") for c in FOREST_FEATURES]).alias("forest_features"))


def fit_linear(train: DataFrame, max_iter: int = 10, reg: float = 0.3,
               l1_ratio: float = 0.8, tol: float = 1e-6, label: str = LABEL):
    """Elastic-net least squares on the five linear features, standardized."""
    lr = LinearRegression(featuresCol="features", labelCol=label, predictionCol="prediction",
                          maxIter=max_iter, regParam=reg, elasticNetParam=l1_ratio, tol=tol,
                          standardization=True, fitIntercept=True)
    return lr.fit(assemble(train, LINEAR_FEATURES))


def predict_linear(model, df: DataFrame) -> DataFrame:
    return model.transform(assemble(df, LINEAR_FEATURES))


def fixed_layout(df: DataFrame) -> DataFrame:
    """The same partitions and row order for the same rows, however they arrived."""
    order = ["date", LABEL] + FOREST_FEATURES
    return (df.repartition(FOREST_LAYOUT_PARTITIONS, "date")
            .sortWithinPartitions(*order))


def fit_forest(train: DataFrame, trees: int = 100, depth: int = 4, bins: int = 32,
               seed: int = FOREST_SEED, label: str = LABEL):
    """Regression forest: variance impurity, a third of features per split."""
    rf = RandomForestRegressor(featuresCol="features", labelCol=label, predictionCol="prediction",
                               numTrees=trees, maxDepth=depth, maxBins=bins, impurity="variance",
                               featureSubsetStrategy="onethird", subsamplingRate=1.0,
                               bootstrap=True, seed=seed)
    return rf.fit(assemble(fixed_layout(train), FOREST_FEATURES))


def predict_forest(model, df: DataFrame) -> DataFrame:
    return model.transform(assemble(df, FOREST_FEATURES))


def linear_terms(model, spark) -> DataFrame:
    """(term, coefficient) for each linear feature in vector order, then intercept."""
    rows = [(n, float(c)) for n, c in zip(LINEAR_FEATURES, model.coefficients.toArray())]
    rows.append(("intercept", float(model.intercept)))
    return spark.createDataFrame(rows, "term string, coefficient double")


def regression_summary(scored: DataFrame, label: str = "label",
                       prediction: str = "prediction") -> DataFrame:
    """(n_rows, sse, mse, r2) in one pass; r2 = 1 - SSE / sum of squares about the mean.

    r2 is null where all labels are equal.
    """
    err = F.col(label) - F.col(prediction)
    agg = scored.agg(F.count(F.lit(1)).alias("n_rows"),
                     F.sum(err * err).alias("sse"),
                     F.var_pop(label).alias("_var"))
    return agg.select("n_rows", "sse", F.try_divide("sse", "n_rows").alias("mse"),
                      (F.lit(1.0) - F.try_divide(F.col("sse"), F.col("_var") * F.col("n_rows"))).alias("r2"))


def vector_text(col: str) -> F.Column:
    """JSON array text of an ml vector, for CSV export."""
    return F.to_json(vector_to_array(F.col(col)))
