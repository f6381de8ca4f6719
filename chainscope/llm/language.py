"""Language identification: multinomial naive Bayes over hashed character n-grams.

The model is a matrix of log-probabilities, one row per language and one
column per hashed n-gram.  It is learned from a bounded sample of labelled
texts and broadcast; every text is then scored whole.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chainscope.llm.texts import fold, map_texts, slices, table

UNDETERMINED = "und"
FEATURES = 1 << 16
ORDERS = (1, 2, 3)
# Overlapping n-grams of one text repeat each other's evidence, so a text
# weighs at most as much as this many independent ones.
MOST_EVIDENCE = 60


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]
    log_probabilities: np.ndarray  # (languages, FEATURES) float32
    log_priors: np.ndarray


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """For every code point, whether it is a letter."""
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), dtype=bool, count=0x110000)


def _ngrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Code points with each run of other characters as one space, where each text begins, and letter counts."""
    pieces = [(t or "").lower() for t in texts.to_pylist()]
    points = np.frombuffer((" " + " ".join(pieces) + " ").encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    lengths = np.fromiter(map(len, pieces), dtype=np.int64, count=len(pieces))
    begins = np.concatenate([[0], np.cumsum(lengths + 1)])
    letter = _letters()[points]
    keep = letter.copy()
    keep[0] = True
    keep[1:] |= letter[:-1]
    kept_before = np.concatenate([[0], np.cumsum(keep)])
    letters_before = np.concatenate([[0], np.cumsum(letter)])
    codes = np.where(letter, points, 32)[keep].astype(np.uint32)
    return codes, kept_before[begins], np.diff(letters_before[begins])


def _hashed(codes: np.ndarray, order: int) -> np.ndarray:
    n = max(0, len(codes) - order + 1)
    h = np.full(n, order, dtype=np.uint32)
    for k in range(order):
        h = (h ^ codes[k:k + n]) * np.uint32(0x9E3779B1)
        h ^= h >> np.uint32(15)
    return h & np.uint32(FEATURES - 1)


def fit_language_model(df: DataFrame, text: str = "text", lang: str = "lang", identifier: str = "doc_id",
                       texts_per_language: int = 4_000, max_languages: int = 250) -> LanguageModel:
    """Learns from about ``texts_per_language`` texts of each of the ``max_languages`` most frequent labels.

    The sample is chosen by a hash of the id, so it doesn't depend on the
    layout of the table.  Rows without text or label are not used.
    """
    rows = df.where(F.col(text).isNotNull() & F.col(lang).isNotNull())
    counts = {r[0]: r[1] for r in rows.groupBy(lang).count().orderBy(F.desc("count"), lang).limit(max_languages).collect()}
    languages = sorted(counts)
    if not languages:
        return LanguageModel([], np.zeros((0, FEATURES), np.float32), np.zeros(0))
    share = F.element_at(F.create_map(*[F.lit(x) for k in languages for x in (k, texts_per_language / counts[k])]), F.col(lang))
    chance = F.pmod(F.xxhash64(F.col(identifier).cast("string"), F.lit("language")), F.lit(1_000_000)) / 1_000_000
    sample = rows.where(chance < share).select(F.col(lang).alias("label"), F.col(text).alias("text")).repartition(8)

    def count(batches):
        total: dict[str, np.ndarray] = {}
        for part in (batch.slice(*run) for batch in batches for run in slices(batch.column(1))):
            codes, begins, _ = _ngrams(part.column(1))
            for i, label in enumerate(part.column(0).to_pylist()):
                own = total.setdefault(label, np.zeros(FEATURES, np.int64))
                for order in ORDERS:
                    own += np.bincount(_hashed(codes[begins[i]:begins[i + 1] + 1], order), minlength=FEATURES)
        if total:
            yield pa.RecordBatch.from_pydict({"label": list(total), "counts": [v.tobytes() for v in total.values()]})

    sums = np.ones((len(languages), FEATURES))
    for row in sample.mapInArrow(count, "label string, counts binary").toLocalIterator():
        sums[languages.index(row[0])] += np.frombuffer(row[1], dtype=np.int64)
    priors = np.array([counts[k] for k in languages], dtype=float)
    return LanguageModel(languages, np.log(sums / sums.sum(axis=1, keepdims=True)).astype(np.float32),
                         np.log(priors / priors.sum()))


def identify_language(df: DataFrame, model: LanguageModel, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Adds ``lang_pred`` and ``score``, the model's probability of it from 0 to 1.

    A text that is null or has no letter is ``und`` with score 0; so is every
    text if the model knows no language.  Equal scores go to the language that
    is first in the alphabet.
    """
    shared = df.sparkSession.sparkContext.broadcast(model)

    def score(texts: pa.Array) -> list:
        m = shared.value
        codes, begins, letters = _ngrams(texts)
        if not m.languages:
            return [pa.array([UNDETERMINED] * len(texts)), np.zeros(len(texts))]
        likelihood, n = np.zeros((len(m.languages), len(texts))), np.zeros(len(texts))
        for order in ORDERS:
            features = _hashed(codes, order)
            if not len(features):
                continue
            at = np.minimum(begins, len(features))
            n += np.diff(at)
            for k, row in enumerate(m.log_probabilities):
                total = np.concatenate([[0.0], np.cumsum(row[features], dtype=np.float64)])
                likelihood[k] += total[at[1:]] - total[at[:-1]]
        logs = likelihood * (np.minimum(n, MOST_EVIDENCE) / np.maximum(n, 1)) + m.log_priors[:, None]
        best = logs.argmax(axis=0)
        chance = 1 / np.exp(logs - logs.max(axis=0)).sum(axis=0)
        known = letters > 0
        names = np.array(m.languages, dtype=object)[best]
        names[~known] = UNDETERMINED
        return [pa.array(names, pa.string()), np.where(known, chance, 0.0)]

    return map_texts(df, text, score, [T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType())], keep)


def mark_letters(df: DataFrame, text: str = "text") -> DataFrame:
    """Adds ``has_letter``; null has none."""
    return map_texts(df, text, lambda texts: [pa.array(_ngrams(texts)[2] > 0)], [T.StructField("has_letter", T.BooleanType())])


def predicted_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, by a model that has not seen the held-out third of them."""
    documents = table(spark, tables_dir, "documents").withColumn("held_out", fold("doc_id", 3) == 1)
    model = fit_language_model(documents.where(~F.col("held_out")))
    return identify_language(documents, model, keep=["doc_id", "held_out"])
