"""Array views of text columns, shared by the operators of this package.

Texts reach Python in Arrow batches.  The helpers here cut a batch into slices
of bounded size and find and hash the words of a slice with numpy, so the cost
of a word is a few array operations and no Python object.
"""

from __future__ import annotations

import hashlib
import os
import uuid
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chainscope.session import shared_root

# Bytes of text handled at once; a single longer text is a slice of its own.
SLICE_BYTES = 2_000_000

# ASCII white space: the bytes that separate words.
WHITE_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_MASKS = np.array([(1 << (8 * k)) - 1 for k in range(9)], dtype=np.uint64)
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_LONG_WORD = 64


def fold(identifier: str | Column, folds: int) -> Column:
    """Which of ``folds`` parts a row belongs to, from the CRC-32 of its id as text; null ids get 0."""
    column = F.col(identifier) if isinstance(identifier, str) else identifier
    return F.coalesce(F.crc32(column.cast("string")) % folds, F.lit(0)).cast("int")


def stored(df: DataFrame, name: str, folder: str | None = None) -> DataFrame:
    """``df`` written once to the shared folder and read back, so later steps start from the files."""
    spark = df.sparkSession
    path = os.path.join(folder or os.path.join(shared_root(spark), "outputs"), f"{name}-{uuid.uuid4().hex}")
    df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


class Scratch:
    """Stores intermediate tables in a folder of its own, which goes when the work is done or fails."""

    def __init__(self, spark: SparkSession, name: str):
        self.spark = spark
        self.folder = os.path.join(shared_root(spark), "outputs", f"{name}-{uuid.uuid4().hex}")

    def __enter__(self):
        return lambda df, name: stored(df, name, self.folder)

    def __exit__(self, *_):
        path = self.spark._jvm.org.apache.hadoop.fs.Path(self.folder)
        path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, True)


def limited_broadcast(keys: DataFrame, most: int = 2_000_000) -> DataFrame:
    """Stored rows of a few fixed-width keys, marked for broadcast if there are at most ``most``."""
    return F.broadcast(keys) if keys.count() <= most else keys.hint("merge")


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def slices(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """(start, length) of consecutive runs of texts that hold about ``limit`` bytes."""
    sizes = pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False)
    ends = np.cumsum(sizes, dtype=np.int64)
    start = 0
    while start < len(texts):
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + limit, "right")))
        yield start, stop - start
        start = stop


def map_texts(df: DataFrame, text: str, function: Callable[[pa.Array], list], fields: list[T.StructField],
              keep: list[str] | None = None, limit: int = SLICE_BYTES) -> DataFrame:
    """``keep`` (by default all columns) and the ``fields`` that ``function`` makes of each slice of texts.

    A new field replaces a column of the same name.
    """
    added = {f.name.lower() for f in fields}
    keep = [c for c in (df.columns if keep is None else keep) if c.lower() not in added]
    position = len(keep)
    schema = T.StructType([df.schema[c] for c in keep] + fields)
    names = schema.names

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, length in slices(batch.column(position), limit):
                part = batch.slice(start, length)
                new = [a if isinstance(a, pa.Array) else pa.array(a) for a in function(part.column(position))]
                yield pa.RecordBatch.from_arrays(part.columns[:position] + new, names)

    return df.select(*[F.col(f"`{c}`") for c in keep], F.col(f"`{text}`").alias("__text")).mapInArrow(run, schema)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The texts' UTF-8 bytes end to end with A-Z lower-cased, and where each text begins; null is empty."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    raw = np.frombuffer(data, dtype=np.uint8)[at[0]:at[-1]] if data is not None else np.zeros(0, np.uint8)
    return _LOWER[raw], at - at[0]


def words(data: np.ndarray, offsets: np.ndarray, separator: np.ndarray = WHITE_SPACE
          ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of the words, and the index of each text's first word (one entry more than texts)."""
    if not len(data):
        none = np.zeros(0, np.int64)
        return none, none, np.zeros(len(offsets), np.int64)
    inside = ~separator[data]
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    border = offsets[(offsets > 0) & (offsets < len(data))]
    first[border] = inside[border]
    last[border - 1] = inside[border - 1]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def mix(h: np.ndarray) -> np.ndarray:
    """Spreads each 64-bit value over all its bits; different values stay different."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each word, eight bytes at a time."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    eight = np.lib.stride_tricks.as_strided(padded.view(), shape=(len(data) + 1, 8), strides=(1, 1))
    length = ends - starts
    h = mix(length.astype(np.uint64) * _MULTIPLIER)
    rest = np.flatnonzero(length <= _LONG_WORD)
    done = 0
    while len(rest):
        chunk = np.ascontiguousarray(eight[starts[rest] + done]).view(np.uint64).ravel()
        h[rest] = mix((h[rest] ^ (chunk & _MASKS[np.minimum(length[rest] - done, 8)])) * _MULTIPLIER)
        done += 8
        rest = rest[length[rest] > done]
    for i in np.flatnonzero(length > _LONG_WORD):
        h[i] = int.from_bytes(hashlib.blake2b(data[starts[i]:ends[i]].tobytes(), digest_size=8).digest(), "little")
    return h
