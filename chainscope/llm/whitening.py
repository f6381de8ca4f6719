"""Whitening of embeddings: their leading principal components, each scaled to variance 1.

The components come from Chebyshev-filtered subspace iteration.  The only
thing asked of the data is the product of its covariance with a narrow block of
vectors: each task multiplies its centred rows by the block and back, and the
tasks' products are summed.  A polynomial recurrence over such products damps
the unwanted part of the spectrum, QR keeps the block independent, and a
Rayleigh-Ritz step reads the components off it, until the residuals certify them.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chainscope.llm.texts import Scratch, stored, table

# Products of a block with the covariance between two Rayleigh-Ritz steps.
DEGREE = 10
# Steps that estimate the lower end of the spectrum.
BOUND_STEPS = 12
MOST_ROUNDS = 60
# A component is certified when its residual is below this share of the largest variance.
RESIDUAL = 1e-14
# Partial sums that go to the driver directly; more are first added up by a few tasks.
MOST_PARTIAL_SUMS = 32
ROWS_AT_ONCE = 8192


def _matrix(batch: pa.RecordBatch, column: int) -> np.ndarray:
    lists = batch.column(column)
    return lists.flatten().to_numpy(zero_copy_only=False).reshape(len(lists), -1)


def _sum_of(rows: DataFrame, function: Callable[[np.ndarray], np.ndarray], shape: tuple[int, ...]) -> np.ndarray:
    """Sum of what ``function`` makes of each piece of the column ``x``."""

    def part(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(shape)
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS_AT_ONCE):
                total += function(_matrix(batch.slice(at, ROWS_AT_ONCE), 0))
        yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()])], ["total"])

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum((np.frombuffer(b) for batch in batches for b in batch.column(0).to_pylist()), np.zeros(int(np.prod(shape))))
        yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()])], ["total"])

    sums = rows.select("x").mapInArrow(part, "total binary")
    tasks = rows.rdd.getNumPartitions()
    if tasks > MOST_PARTIAL_SUMS:
        sums = sums.repartition(int(tasks ** 0.5)).mapInArrow(merge, "total binary")
    return sum((np.frombuffer(bytes(r.total)) for r in sums.collect()), np.zeros(int(np.prod(shape)))).reshape(shape)


def _lower_bound(product: Callable[[np.ndarray], np.ndarray], size: int, random: np.random.Generator) -> float:
    """A value that the covariance's smallest eigenvalue is not below, from a few Lanczos steps."""
    q, before, off = random.standard_normal(size), np.zeros(size), 0.0
    q /= np.linalg.norm(q)
    diagonal, beside = [], []
    for _ in range(min(BOUND_STEPS, size)):
        r = product(q[:, None])[:, 0] - off * before
        diagonal.append(q @ r)
        r -= diagonal[-1] * q
        off = float(np.linalg.norm(r))
        beside.append(off)
        if off <= 1e-12 * abs(diagonal[0]):
            break
        before, q = q, r / off
    ritz = np.linalg.eigvalsh(np.diag(diagonal) + np.diag(beside[:-1], 1) + np.diag(beside[:-1], -1))
    return max(0.0, float(ritz[0]) - beside[-1])


def leading_components(product: Callable[[np.ndarray], np.ndarray], size: int, wanted: int, seed: int = 7
                       ) -> tuple[np.ndarray, np.ndarray]:
    """The largest eigenvalues and unit eigenvectors of a symmetric matrix known by its ``product`` with a block.

    Eigenvalues that are zero to working precision are left out.
    """
    random = np.random.default_rng(seed)
    width = min(size, 4 * wanted)
    low = _lower_bound(product, size, random) if width < size else 0.0
    block = np.linalg.qr(random.standard_normal((size, width)))[0]
    best = np.inf
    for _ in range(MOST_ROUNDS):
        image = product(block)
        values, turn = np.linalg.eigh((block.T @ image + image.T @ block) / 2)
        values, turn = values[::-1], turn[:, ::-1]
        block, image = block @ turn, image @ turn
        kept = min(wanted, int((values > size * 1e-13 * max(values[0], 0)).sum()))
        residual = np.linalg.norm(image[:, :kept] - block[:, :kept] * values[:kept], axis=0).max(initial=0)
        # Past full precision the residual only wavers.
        if residual <= RESIDUAL * values[0] or width == size or 0.5 * best < residual < 1e-11 * values[0]:
            break
        best = min(best, residual)
        cut = float(values[-1])
        if cut <= low + 1e-13 * values[0]:  # the block already spans all but noise
            block = np.linalg.qr(image)[0]
            continue
        middle, half = (cut + low) / 2, (cut - low) / 2
        # Scaled so that the largest component keeps its length.
        scale = first = half / (values[0] - middle)
        previous, block = block, (image - middle * block) * (first / half)
        for _ in range(DEGREE - 1):
            following = 1 / (2 / first - scale)
            previous, block = block, (product(block) - middle * block) * (2 * following / half) - scale * following * previous
            scale = following
        block = np.linalg.qr(block)[0]
    return values[:kept], block[:, :kept]


def _usable(df: DataFrame, vector: str, scale: int, shift: int) -> DataFrame:
    """Adds ``x``, the vector as integers, and drops rows whose vector is null or has null or non-finite entries."""
    entries = F.col(vector).cast("array<double>")
    finite = F.forall(entries, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    return (df.where(F.col(vector).isNotNull() & (F.size(vector) > 0)).where(finite)
            .withColumn("x", F.transform(entries, lambda c: F.floor(c * scale).cast("bigint") + shift)))


def whiten(df: DataFrame, components: int = 8, identifier: str = "vec_id", vector: str = "embedding",
           scale: int = 1024, shift: int = 0) -> DataFrame:
    """Each vector's coordinates on the leading principal components, scaled to variance 1.

    Vectors are turned into fixed-point integers, floor(``scale`` * entry) +
    ``shift``, so that their mean is exact whatever the order of the rows.  The
    covariance is that of all usable vectors, repeated rows included.

    One row per usable vector and component: the identifier; component, from 1
    by falling variance; n, number of vectors; deviation, the squared distance
    from the mean times n squared, exact, and null beyond 64 bits; whitened, the
    coordinate; explained, the component's share of the total variance;
    identity_error, how far the covariance of all coordinates is from the
    identity at most.

    A vector that is null or empty, or has null or non-finite entries, takes no
    part, nor does one of another length than most (the longer, if equally many).
    Components without variance are left out, so equal vectors give no rows.
    Null identifiers stay; other columns are ignored.
    """
    usable = _usable(df.select(F.col(identifier).alias("id"), F.col(vector).alias("vector")), "vector", scale, shift)
    schema = T.StructType([
        df.schema[identifier], *(T.StructField(c, t()) for c, t in (
            ("component", T.IntegerType), ("n", T.LongType), ("deviation", T.LongType), ("whitened", T.DoubleType),
            ("explained", T.DoubleType), ("identity_error", T.DoubleType)))])
    with Scratch(df.sparkSession, "whitening") as store:
        rows = store(usable.select("id", "x"), "vectors")
        usual = rows.groupBy(F.size("x").alias("size")).agg(F.count("*").alias("n")).orderBy(F.desc("n"), F.desc("size")).first()
        if usual is None:
            return df.sparkSession.createDataFrame([], schema)
        size, n = usual
        rows = rows.where(F.size("x") == size)
        entry = F.posexplode("x")
        sums = np.zeros(size, np.int64)
        for place, total in rows.select(entry).groupBy("pos").agg(F.sum("col")).collect():
            sums[place] = total

        def centred(x: np.ndarray) -> np.ndarray:
            return (n * x - sums) / n

        def product(block: np.ndarray) -> np.ndarray:
            return _sum_of(rows, lambda x: (c := centred(x)).T @ (c @ block), block.shape) / n

        values, vectors = leading_components(product, size, min(components, size))
        if not len(values):
            return df.sparkSession.createDataFrame([], schema)
        total = float(_sum_of(rows, lambda x: np.array([(centred(x) ** 2).sum()]), (1,))[0]) / n
        to_unit = vectors / np.sqrt(values)
        spread = _sum_of(rows, lambda x: (w := centred(x) @ to_unit).T @ w, (len(values), len(values))) / n
        error = float(np.abs(spread - np.eye(len(values))).max())
        return stored(rows.mapInArrow(_coordinates(n, sums, to_unit, values / total, error, schema),
                                      schema), "whitened")


def _coordinates(n: int, sums: np.ndarray, to_unit: np.ndarray, explained: np.ndarray, error: float, schema: T.StructType):
    count = len(explained)

    def exact(far: np.ndarray) -> list[int | None]:
        if np.abs(far).max(initial=0) < (2.0 ** 63 / max(far.shape[1], 1)) ** 0.5:
            return (far * far).sum(axis=1).tolist()
        totals = [sum(v * v for v in row) for row in far.tolist()]
        return [t if t < 2 ** 63 else None for t in totals]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, ROWS_AT_ONCE):
                batch = whole.slice(at, ROWS_AT_ONCE)
                far = n * _matrix(batch, 1) - sums
                rows = np.repeat(np.arange(len(far)), count)
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).take(pa.array(rows)),
                    pa.array(np.tile(np.arange(1, count + 1, dtype=np.int32), len(far))),
                    pa.array(np.full(len(rows), n)), pa.array(exact(far), pa.int64()).take(pa.array(rows)),
                    pa.array((far / n @ to_unit).ravel()), pa.array(np.tile(explained, len(far))),
                    pa.array(np.full(len(rows), error))], schema.names)

    return run


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All embeddings on their eight leading components; entries are shifted so that they are positive integers."""
    return whiten(table(spark, tables_dir, "embeddings"), components=8, shift=100_000)
