"""Log-probabilities of texts from a bigram model with deleted interpolation.

The probability of a token mixes the maximum-likelihood estimates of the
bigram, the unigram and a uniform distribution.  The weights depend on how
often the preceding token was seen.  They are learned by expectation-
maximisation on a part of the training texts, predicted from the counts of the
others.  A hash of the text chooses the part, so copies of a text are never on
both sides and don't make bigrams look more reliable than they are.

Texts are handled in blocks.  A block asks for the counts of its distinct
tokens and bigrams, and the requests of all blocks are summed up by ranges of
hashed keys; thus a frequent word moves once a block, not once a use.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chainscope.llm.texts import Scratch, fold, mix, slices, stored, table, text_bytes, word_hashes, words

BLOCK_BYTES = 6_000_000
# Tokens for each range of keys that is summed up at once.
TOKENS_PER_RANGE = 2_000_000
WEIGHT_PARTS = 5  # one of so many parts of the training texts is for learning the weights
PRIOR_TOKENS = 10
CONTEXTS = 24  # buckets of context frequency, by powers of two
LEVELS = 64    # steps by which probabilities are told apart when weights are learned
_END = np.uint64(2)
_ODD = np.uint64(1)


def _packed(values: np.ndarray) -> bytes:
    return pa.compress(values.tobytes(), codec="zstd", asbytes=True)


def _unpacked(data: bytes, kind: type) -> np.ndarray:
    return np.frombuffer(pa.input_stream(pa.py_buffer(data), compression="zstd").read(), kind)


def _steps(keys: np.ndarray) -> bytes:
    """Sorted keys as their differences, which take less room."""
    return _packed(np.diff(keys, prepend=np.uint64(0)))


def _unstepped(data: bytes) -> np.ndarray:
    return np.cumsum(_unpacked(data, np.uint64), dtype=np.uint64)


def _blocks(df: DataFrame, identifier: str, text: str, held_out: str) -> DataFrame:
    """One row per block: its documents, their lengths, distinct tokens as hashes, and the texts as places in these; and its numbers of tokens.

    The texts for learning the weights are in blocks of their own.
    """
    kind = df.schema[identifier].dataType.simpleString()

    def split(batches):
        for batch in batches:
            for start, length in slices(batch.column(2), BLOCK_BYTES):
                whole = batch.slice(start, length)
                chosen = whole.column(3)
                for for_weights in (False, True):
                    part = whole.filter(pc.equal(chosen, for_weights))
                    if not len(part):
                        continue
                    data, offsets = text_bytes(part.column(2))
                    starts, ends, begins = words(data, offsets)
                    own = word_hashes(data, starts, ends) & ~_ODD
                    tokens = np.full(len(own) + len(part), _END)
                    tokens[np.arange(len(own)) + np.repeat(np.arange(len(part)), np.diff(begins))] = own
                    distinct, places = np.unique(tokens, return_inverse=True)
                    lengths = np.diff(begins) + 1
                    held_out = part.column(1).to_pylist()
                    yield pa.RecordBatch.from_pydict({
                        "ids": pa.array([part.column(0).to_pylist()], pa.list_(part.column(0).type)),
                        "held_out": pa.array([held_out], pa.list_(pa.bool_())), "for_weights": [for_weights],
                        "lengths": [lengths.astype(np.int32).tobytes()], "distinct": [_steps(distinct)],
                        "places": [_packed(places.astype(np.int32))], "tokens": [len(tokens)],
                        "training_tokens": [int(lengths[~np.array(held_out, bool)].sum())]})

    for_weights = ~F.coalesce(held_out, F.lit(False)) & (F.pmod(F.xxhash64(F.lower(text)), F.lit(WEIGHT_PARTS)) == 0)
    rows = df.select(identifier, held_out, text, for_weights)
    return rows.mapInArrow(split, f"ids array<{kind}>, held_out array<boolean>, for_weights boolean, lengths binary, "
                                 "distinct binary, places binary, tokens long, training_tokens long")


def _one_by_one(batch: pa.RecordBatch):
    """The rows of a batch, each copied to Python when its turn comes: a row holds megabytes."""
    return (batch.slice(i, 1).to_pylist()[0] for i in range(len(batch)))


def _keys(lengths: bytes, distinct: bytes, places: bytes, held_out: list) -> tuple[np.ndarray, ...]:
    """The block's distinct keys in order; per token the places of its own and its bigram's key, and whether it is for training; the lengths."""
    length = np.frombuffer(lengths, np.int32)
    known, place = _unstepped(distinct), _unpacked(places, np.int32)
    token = known[place]
    before = np.concatenate([[_END], token[:-1]])
    pairs, pair_place = np.unique(mix(before * np.uint64(0x9E3779B97F4A7C15) ^ token) | _ODD, return_inverse=True)
    keys = np.sort(np.concatenate([known, pairs]), kind="stable")
    return (keys, np.searchsorted(keys, known)[place], np.searchsorted(keys, pairs)[pair_place],
            np.repeat(~np.array(held_out, bool), length), length)


def _counts(blocks: DataFrame, ranges: int) -> DataFrame:
    """For each block and range, the training counts of its distinct keys in order; and the range's distinct tokens.

    ``apart`` has the counts in the texts for learning the weights, for the blocks of these.
    """
    shift = np.uint64(64 - (ranges.bit_length() - 1))

    def ask(batches):
        for batch in batches:
            for row in _one_by_one(batch):
                block, for_weights, *data = row.values()
                keys, own, pair, training, _ = _keys(*data)
                count = (np.bincount(own[training], minlength=len(keys)) + np.bincount(pair[training], minlength=len(keys))).astype(np.int32)
                part = (keys >> shift).astype(np.int64) if ranges > 1 else np.zeros(len(keys), np.int64)
                cuts = np.searchsorted(part, np.arange(ranges + 1))
                full = np.flatnonzero(np.diff(cuts))
                yield pa.RecordBatch.from_pydict({
                    "part": full, "block": [block] * len(full), "for_weights": [for_weights] * len(full),
                    "keys": [_steps(keys[cuts[i]:cuts[i + 1]]) for i in full],
                    "counts": [_packed(count[cuts[i]:cuts[i + 1]]) for i in full]})

    def add(asked: pd.DataFrame) -> pd.DataFrame:
        keys = [_unstepped(k) for k in asked["keys"]]
        sizes = [len(k) for k in keys]
        counts = np.concatenate([_unpacked(c, np.int32) for c in asked["counts"]])
        distinct, place = np.unique(np.concatenate(keys), return_inverse=True)
        chosen = np.repeat(asked["for_weights"].to_numpy(bool), sizes)
        total, apart = np.bincount(place, counts, len(distinct)), np.bincount(place[chosen], counts[chosen], len(distinct))
        answer = lambda sums: np.split(sums[place].astype(np.int64), np.cumsum(sizes)[:-1])
        known = np.zeros(len(asked), np.int64)
        known[0] = np.count_nonzero(total[distinct & _ODD == 0])
        return pd.DataFrame({"block": asked["block"], "part": asked["part"], "for_weights": asked["for_weights"],
                             "counts": [_packed(a) for a in answer(total)],
                             "apart": [_packed(a) if own else None for own, a in zip(asked["for_weights"], answer(apart))], "known": known})

    asked = blocks.select("block", "for_weights", "lengths", "distinct", "places", "held_out").mapInArrow(
        ask, "part long, block long, for_weights boolean, keys binary, counts binary")
    return asked.groupBy("part").applyInPandas(add, "block long, part long, for_weights boolean, counts binary, apart binary, known long")


def _estimates(row: dict, tokens: int, weight_tokens: int = 0) -> tuple[np.ndarray, ...]:
    """Per token: context bucket, bigram and unigram estimates and the token's count; the lengths.

    With ``weight_tokens``, their number, the estimates are those without the texts for learning the weights.
    """
    keys, own, pair, _, length = _keys(row["lengths"], row["distinct"], row["places"], row["held_out"])
    answers = sorted(row["answers"], key=lambda a: a["part"])
    counts = np.concatenate([_unpacked(a["counts"], np.int64) for a in answers])
    if weight_tokens:
        counts = counts - np.concatenate([_unpacked(a["apart"], np.int64) for a in answers])
    count, rest = counts[own], max(tokens - weight_tokens, 1)
    context = np.concatenate([counts[np.searchsorted(keys, [_END])], count[:-1]])
    # Buckets are those of all counts, so that the most frequent contexts have weights too.
    bucket = np.minimum(np.log2(context * (max(tokens, 1) / rest) + 1).astype(int), CONTEXTS - 1)
    return bucket, np.minimum(counts[pair] / np.maximum(context, 1), 1.0), count / rest, count, length


def _level(p: np.ndarray) -> np.ndarray:
    """0 for a probability of 0, else its place on a scale of tenths of a power of ten."""
    return np.where(p > 0, np.clip(LEVELS - 1 + 6 * np.log10(np.maximum(p, 1e-30)), 1, LEVELS - 1), 0).round().astype(int)


def learn_weights(bucket: np.ndarray, pair: np.ndarray, single: np.ndarray, n: np.ndarray, uniform: float) -> np.ndarray:
    """The weights of the three estimates for each context bucket, by expectation-maximisation."""
    start = np.array([0.3, 0.6, 0.1])
    weights = np.tile(start, (CONTEXTS, 1))
    p = np.column_stack([pair, single, np.full(len(pair), uniform)])
    for _ in range(100):
        share = weights[bucket] * p
        share *= (n / share.sum(axis=1))[:, None]
        # The first weights count as a few tokens, so that buckets with little or no evidence stay near them and no token is impossible.
        total = np.tile(PRIOR_TOKENS * start, (CONTEXTS, 1))
        np.add.at(total, bucket, share)
        weights = total / total.sum(axis=1, keepdims=True)
    return weights


def text_log_probabilities(df: DataFrame, identifier: str = "doc_id", text: str = "text", held_out: str = "held_out") -> DataFrame:
    """Log10 probabilities of all texts under a model of those that aren't ``held_out``.

    Tokens are words with A-Z lower-cased, and an end after each text; null
    counts as empty and has the end only.  Returns one row per row of ``df``:
    the id, ``held_out``, ``n_tokens``, ``n_known`` (seen in training),
    ``train_tokens``, ``base_score`` (unigrams with one added to each count)
    and ``score``.
    """
    kind = df.schema[identifier].dataType.simpleString()
    with Scratch(df.sparkSession, "language-model") as keep:
        blocks = keep(_blocks(df, identifier, text, held_out).withColumn("block", F.monotonically_increasing_id()), "blocks")
        size, tokens, weight_tokens = (n or 0 for n in blocks.agg(
            F.sum("tokens"), F.sum("training_tokens"), F.sum(F.when(F.col("for_weights"), F.col("tokens")))).first())
        ranges = 1 << max(0, int(np.ceil(np.log2(max(1, size / TOKENS_PER_RANGE)))))
        answers = keep(_counts(blocks, ranges), "counts")
        known = answers.agg(F.sum("known")).first()[0] or 0

        def counted(chosen: Column, *columns: str) -> DataFrame:
            """Blocks with their counts.  Both uses need other columns and rows, so nothing is stored in between."""
            grouped = answers.where(chosen).groupBy("block").agg(F.collect_list(F.struct("part", *columns)).alias("answers"))
            return blocks.where(chosen).join(grouped.hint("merge"), "block")

        uniform = 1 / (known + 1)

        def tally(batches):
            for batch in batches:
                for row in _one_by_one(batch):
                    bucket, pair, single, _, _ = _estimates(row, tokens, weight_tokens)
                    n = np.bincount((bucket * LEVELS + _level(pair)) * LEVELS + _level(single))
                    yield pa.RecordBatch.from_pydict({"place": np.flatnonzero(n), "n": n[n > 0]})

        cells = counted(F.col("for_weights"), "counts", "apart").mapInArrow(tally, "place long, n long").groupBy("place").agg(F.sum("n").alias("n")).toPandas()
        place = cells["place"].to_numpy(np.int64)
        chance = lambda level: np.where(level > 0, 10.0 ** ((level - LEVELS + 1) / 6), 0.0)
        weights = learn_weights(place // LEVELS ** 2, chance(place // LEVELS % LEVELS), chance(place % LEVELS), cells["n"].to_numpy(float), uniform)

        def score(batches):
            for batch in batches:
                for row in _one_by_one(batch):
                    bucket, pair, single, count, length = _estimates(row, tokens)
                    w = weights[bucket]
                    begins = np.cumsum(length) - length
                    total = lambda x: np.add.reduceat(x, begins)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(row["ids"], id_type(batch)), pa.array(row["held_out"], pa.bool_()), pa.array(length, pa.int64()),
                         pa.array(total((count > 0).astype(np.int64))), pa.array([tokens] * len(length), pa.int64()),
                         pa.array(total(np.log10((count + 1) / (tokens + known + 1)))),
                         pa.array(total(np.log10(w[:, 0] * pair + w[:, 1] * single + w[:, 2] * uniform)))],
                        [identifier, "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"])

        id_type = lambda batch: batch.schema.field("ids").type.value_type
        return stored(counted(F.lit(True), "counts").mapInArrow(score, f"`{identifier}` {kind}, held_out boolean, n_tokens long, n_known long, "
                                                "train_tokens long, base_score double, score double"), "log-probabilities")


def document_log_probabilities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely each document's text is under a model of six sevenths of the documents."""
    return text_log_probabilities(table(spark, tables_dir, "documents").withColumn("held_out", fold("doc_id", 7) == 2))
