"""Toxicity scores from a subsequence string-kernel support vector machine.

The kernel compares two words by the subsequences of three characters they
share, where up to two other characters may stand between, at a discount.  So
an insult stays similar to itself with letters inserted, left out, replaced by
look-alikes or set apart.  A set of landmark words spans the feature space
(Nyström), in which a linear machine separates insults from other words.

Labels belong to whole texts.  The insults to learn from are the fewest words
that explain the labels: those that together stand in as many toxic texts as
possible and hardly in others.  The machine then reads the harmless texts again,
and the words it takes for insults there are added to the others.  As the
decision is a sum over subsequences, the trained machine is folded into one
weight per subsequence, and a text is scored by table lookups.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chainscope.llm.texts import fold, map_texts, stored, table, text_bytes, words

DECAY = 0.5
# Places of the second and third character after the first.
PATTERNS = [(i, j) for j in range(2, 5) for i in range(1, j)]
_SKIPPED = 255


def _characters() -> np.ndarray:
    """A code below 64 for each byte: letters, look-alikes of letters, and continuation bytes of other letters."""
    codes = np.full(256, _SKIPPED, np.uint8)
    codes[97:123] = np.arange(1, 27)
    for sign, letter in {"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "@": "a", "$": "s"}.items():
        codes[ord(sign)] = ord(letter) - 96
    codes[128:192] = 27 + (np.arange(128, 192) & 31)
    return codes


_CODES = _characters()
# A character for each code, which has that code again when it is read.
_LETTERS = {code: chr(code + 96) if code < 27 else chr(128 + code - 27) for code in range(1, 59)}


def _spelled(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All words as codes with a 0 before each and at the end, the places of the zeros, and each text's first word.

    Single characters that follow each other are read as one word.
    """
    data, offsets = text_bytes(texts)
    starts, ends, begins = words(data, offsets)
    codes = _CODES[data]
    kept = codes != _SKIPPED
    before = np.concatenate([[0], np.cumsum(kept)])
    length = before[ends] - before[starts]
    new = np.ones(len(starts), bool)
    new[1:] = (length[1:] != 1) | (length[:-1] != 1)
    new[begins[:-1][begins[:-1] < len(starts)]] = True
    word = np.cumsum(new) - 1
    length = np.bincount(word, length, int(new.sum())).astype(np.int64) if len(starts) else length
    inside = np.zeros(len(data) + 1, np.int8)
    inside[starts] += 1
    inside[ends] -= 1
    codes = codes[kept & (np.cumsum(inside[:-1]) > 0)]
    zeros = np.concatenate([[0], np.cumsum(length + 1)])
    out = np.zeros(zeros[-1] + 1, np.uint32)
    out[np.arange(len(codes)) + np.repeat(np.arange(len(length)), length) + 1] = codes
    return out, zeros, np.concatenate([[0], np.cumsum(new)])[begins]


def _spellings(out: np.ndarray) -> list[str]:
    """The words of ``_spelled`` as strings: without digits and signs that stand for nothing, and in one spelling."""
    return out.astype(np.uint8).tobytes().decode("latin-1").translate(_LETTERS).split("\0")[1:-1]


def _subsequences(out: np.ndarray, zeros: np.ndarray):
    """For every pattern the subsequence at each place, and its weight: 0 where it would leave the word."""
    reach = np.repeat(zeros[1:], np.diff(zeros)) - np.arange(zeros[-1])
    for i, j in PATTERNS:
        n = max(0, zeros[-1] + 1 - j)
        yield out[:n] << 12 | out[i:i + n] << 6 | out[j:j + n], np.where(reach[:n] >= j, DECAY ** (j - 2), 0).astype(np.float32)


def _scale(zeros: np.ndarray) -> np.ndarray:
    """Brings a word's products to about 1 with itself, from its length only."""
    size = np.diff(zeros) + 1
    return 1 / np.sqrt(np.maximum(sum(np.maximum(size - j, 0) * DECAY ** (2 * (j - 2)) for _, j in PATTERNS), 1))


def word_scores(texts: pa.Array, weights: np.ndarray, bias: float) -> tuple[np.ndarray, np.ndarray]:
    """The machine's decision for every word, and each text's first word."""
    out, zeros, begins = _spelled(texts)
    total = np.zeros(zeros[-1] + 1)
    for code, weight in _subsequences(out, zeros):
        total[:len(code)] += weights[code] * weight
    return (np.add.reduceat(total, zeros[:-1]) * _scale(zeros) + bias if len(zeros) > 1 else np.zeros(0)), begins


def _similarities(strings: list[str], landmarks: list[str]) -> np.ndarray:
    """The kernel of every string with every landmark."""
    out, zeros, _ = _spelled(pa.array(landmarks))
    owner = np.repeat(np.arange(len(landmarks)), np.diff(zeros))
    row = np.full(1 << 18, -1)
    found = list(_subsequences(out, zeros))
    used = np.unique(np.concatenate([c for c, _ in found]))
    row[used] = np.arange(len(used))
    matrix = np.zeros((len(used) + 1, len(landmarks)), np.float32)
    for code, weight in found:
        np.add.at(matrix, (row[code], owner[:len(code)]), weight)
    matrix[-1] = 0
    matrix *= _scale(zeros)
    parts = []
    for i in range(0, len(strings), 1000):
        out, zeros, _ = _spelled(pa.array(strings[i:i + 1000]))
        total = np.zeros((zeros[-1], len(landmarks)), np.float32)
        for code, weight in _subsequences(out, zeros):
            total[:len(code)] += matrix[row[code[:len(total)]]] * weight[:len(total), None]
        parts.append(np.add.reduceat(total, zeros[:-1]) * _scale(zeros)[:, None])
    return np.concatenate(parts)


def fit_machine(strings: list[str], is_insult: np.ndarray, uses: np.ndarray, landmarks: list[str],
                penalty: float = 0.01) -> tuple[np.ndarray, float]:
    """Weights per subsequence and bias of a squared-hinge machine in the landmarks' feature space.

    A string counts by its ``uses``, and both kinds of strings weigh the same in all.
    """
    values, vectors = np.linalg.eigh(_similarities(landmarks, landmarks).astype(float))
    good = values > 1e-3 * values.max()
    root = vectors[:, good] / np.sqrt(values[good])
    x = np.column_stack([_similarities(strings, landmarks) @ root, np.ones(len(strings))])
    y = np.where(is_insult, 1.0, -1.0)
    cost = np.where(is_insult, 0.5 * uses / max(1, uses[is_insult].sum()), 0.5 * uses / max(1, uses[~is_insult].sum()))
    ridge = penalty * np.diag(np.append(np.ones(x.shape[1] - 1), 1e-6)) / len(landmarks)
    v = np.zeros(x.shape[1])
    for _ in range(30):  # Newton steps; the active set settles after a few
        active = y * (x @ v) < 1
        own = x[active] * cost[active, None]
        new = np.linalg.solve(own.T @ x[active] + ridge, own.T @ y[active])
        if np.allclose(new, v):
            break
        v = new
    beta = root @ v[:-1]
    out, zeros, _ = _spelled(pa.array(landmarks))
    share = np.repeat(beta * _scale(zeros), np.diff(zeros))
    weights = np.zeros(1 << 18)
    for code, weight in _subsequences(out, zeros):
        np.add.at(weights, code, weight * share[:len(code)])
    return weights.astype(np.float32), float(v[-1])


@dataclass(frozen=True)
class ToxicityModel:
    weights: np.ndarray
    bias: float
    calibration: np.ndarray


def _signs(texts: pa.Array, weights: np.ndarray, bias: float) -> np.ndarray:
    """Per text: the highest decision, how many words are found insulting, and the number of words."""
    scores, begins = word_scores(texts, weights, bias)
    result = np.zeros((len(texts), 3))
    result[:, 0] = -2
    full = np.flatnonzero(np.diff(begins))
    if len(full):
        result[full, 0] = np.clip(np.maximum.reduceat(scores, begins[full]), -2, 2)
        result[full, 1] = np.log1p(np.add.reduceat(scores > 0, begins[full], dtype=float))
        result[full, 2] = np.log1p(np.diff(begins)[full]) / 4
    return result


def _explaining_words(rows: DataFrame, most: int) -> tuple[dict[str, float], dict[str, float]]:
    """Words that explain the toxic texts, and words of the others, with their weights; from rows of ``id``, ``text`` and ``toxic``.

    A word explains toxic texts if it is ten times as frequent in them, and if
    chance would not give any of all words so many of them.
    """

    def distinct(texts: pa.Array) -> list:
        out, _, begins = _spelled(texts)
        found = _spellings(out)
        return [pa.array([sorted({w for w in found[a:b] if w}) for a, b in zip(begins[:-1], begins[1:])], pa.list_(pa.string()))]

    lists = map_texts(rows, "text", distinct, [T.StructField("words", T.ArrayType(T.StringType()))], keep=["id", "toxic"])
    found = stored(lists.select("id", "toxic", F.explode("words").alias("word")), "labelled-words")
    counts = stored(found.groupBy("word").agg(F.count_if("toxic").alias("bad"), F.count_if(~F.col("toxic")).alias("good")), "word-counts")
    bad, good = rows.agg(F.count_if("toxic"), F.count_if(~F.col("toxic"))).first()
    share, own = bad / max(1, bad + good), F.col("bad") / (F.col("bad") + F.col("good"))
    rate = F.col("bad") * max(1, good) / ((F.col("good") + 0.5) * max(1, bad))
    surprise = F.col("bad") * F.log(own / share) + F.when(F.col("good") > 0, F.col("good") * F.log((1 - own) / (1 - share))).otherwise(0)
    likely = counts.where((F.col("bad") >= 2) & (rate >= 10) & (surprise > float(np.log(max(1, counts.count())))))
    likely = likely.orderBy(F.desc("bad"), "word").limit(most).select("word")
    pairs = found.where("toxic").join(F.broadcast(likely), "word").select("word", "id").toPandas()
    texts_of = {w: set(g) for w, g in pairs.groupby("word")["id"]}
    open_texts, chosen = set().union(*texts_of.values()) if texts_of else set(), {}
    largest = max(map(len, texts_of.values()), default=0)
    for word in sorted(texts_of, key=lambda w: (-len(texts_of[w]), w)):
        gain = len(texts_of[word] & open_texts)
        if gain >= 2 or gain >= 0.5 * len(texts_of[word]) or len(texts_of[word]) >= 0.2 * largest:
            chosen[word] = float(len(texts_of[word]))
            open_texts -= texts_of[word]
    others = counts.where("good > 0 and bad <= good").orderBy(F.desc("good"), F.xxhash64("word")).limit(most)
    rare = counts.where("good > 0 and bad = 0").orderBy(F.xxhash64("word")).limit(most)
    return chosen, {r.word: 1 + float(np.log1p(r.good)) for r in others.union(rare).collect()}


def _mistaken_words(rows: DataFrame, weights: np.ndarray, bias: float, most: int) -> dict[str, float]:
    """The words of harmless texts that the machine finds most like insults, up to three of each text."""

    def highest(texts: pa.Array) -> list:
        out, _, _ = _spelled(texts)
        found, (scores, begins) = _spellings(out), word_scores(texts, weights, bias)
        result = []
        for a, b in zip(begins[:-1], begins[1:]):
            best: list[str] = []
            for k in a + np.argsort(-scores[a:b], kind="stable"):
                if scores[k] <= -0.5 or len(best) == 3:
                    break
                if found[k] and found[k] not in best:
                    best.append(found[k])
            result.append(best)
        return [pa.array(result, pa.list_(pa.string()))]

    lists = map_texts(rows.where("not toxic"), "text", highest, [T.StructField("words", T.ArrayType(T.StringType()))], keep=[])
    counts = lists.select(F.explode("words").alias("word")).groupBy("word").count()
    return {r[0]: 1.0 + r[1] for r in counts.orderBy(F.desc("count"), "word").limit(most).collect()}


def fit_toxicity_model(df: DataFrame, labels: DataFrame, identifier: str = "doc_id", text: str = "text", toxic: str = "toxic",
                       texts_per_label: int = 6_000, words_per_label: int = 6_000, landmarks: int = 256,
                       rereadings: int = 3) -> ToxicityModel | None:
    """Learns from about ``texts_per_label`` texts with each label.

    The sample is chosen by a hash of the id.  Null texts and labels are not used.
    Of its words the machine learns from up to ``words_per_label`` insults, from twice as many
    others, and from as many again at each of ``rereadings``.  A quarter
    of the texts is kept from it, to learn how likely its decisions are right.
    None if a label has no text or no word tells toxic texts apart.
    """
    known = labels.where(F.col(toxic).isNotNull()).groupBy(F.col(identifier).alias("id")).agg((F.max(toxic) == 1).alias("toxic"))
    known = stored(known.join(df.where(F.col(text).isNotNull()).select(F.col(identifier).alias("id")), "id"), "labelled")
    counts = {r[0]: r[1] for r in known.groupBy("toxic").count().collect()}
    if len(counts) < 2:
        return None
    chance = F.pmod(F.xxhash64(F.col("id").cast("string"), F.lit("toxicity")), F.lit(1_000_000)) / 1_000_000
    sample = known.where(chance < F.when(F.col("toxic"), texts_per_label / counts[True]).otherwise(texts_per_label / counts[False]))
    rows = df.select(F.col(identifier).alias("id"), F.col(text).alias("text")).where("text is not null")
    rows = stored(rows.join(F.broadcast(sample.distinct()), "id"), "labelled-texts")
    left_out = F.pmod(F.xxhash64(F.col("id").cast("string"), F.lit("calibration")), F.lit(4)) == 0
    learned = rows.where(~left_out)
    insults, others = _explaining_words(learned, words_per_label)
    if not insults or not others:
        return None
    spread = lambda w, n: [w[i] for i in np.unique(np.linspace(0, len(w) - 1, min(n, len(w))).astype(int))]
    marks = spread(list(insults), landmarks // 2) + spread(list(others), landmarks // 2)
    for reading in range(rereadings + 1):
        strings = [*insults, *others]
        uses = np.array([*insults.values(), *others.values()])
        weights, bias = fit_machine(strings, np.arange(len(strings)) < len(insults), uses, marks)
        if reading == rereadings:
            break
        mistaken = {w: n for w, n in _mistaken_words(learned, weights, bias, words_per_label).items() if w not in others and w not in insults}
        if not mistaken:
            break
        others |= mistaken
        marks += spread(list(mistaken), landmarks // 4)

    signs = map_texts(rows.where(left_out), "text", lambda t: [pa.array(list(_signs(t, weights, bias)), pa.list_(pa.float64()))],
                      [T.StructField("signs", T.ArrayType(T.DoubleType()))], keep=["toxic"]).toPandas()
    x = np.column_stack([np.stack(signs["signs"]), np.ones(len(signs))])
    y = signs["toxic"].to_numpy(bool)
    c = np.zeros(4)
    for _ in range(50):  # Newton steps of a logistic regression
        p = 1 / (1 + np.exp(-np.clip(x @ c, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + np.eye(4), x.T @ (y - p) - c)
        c = c + step
        if np.abs(step).max() < 1e-6:
            break
    return ToxicityModel(weights, bias, c)


def score_toxicity(df: DataFrame, model: ToxicityModel | None, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Adds ``score``, the chance from 0 to 1 that a text is toxic; null counts as empty, and without a model all have 0."""
    shared = df.sparkSession.sparkContext.broadcast(model)

    def score(texts: pa.Array) -> list:
        m = shared.value
        if m is None:
            return [np.zeros(len(texts))]
        signs = _signs(texts, m.weights, m.bias)
        return [1 / (1 + np.exp(-np.clip(signs @ m.calibration[:3] + m.calibration[3], -30, 30)))]

    return map_texts(df, text, score, [T.StructField("score", T.DoubleType())], keep)


def document_toxicity(spark: SparkSession, tables_dir: str, threshold: float = 0.7) -> DataFrame:
    """How likely each document is toxic, by a model that has not seen the labels of the held-out third."""
    documents = table(spark, tables_dir, "documents").withColumn("held_out", fold("doc_id", 3) == 1)
    labels = table(spark, tables_dir, "labels").where(fold("doc_id", 3) != 1)
    scored = score_toxicity(documents, fit_toxicity_model(documents.where("not held_out"), labels), keep=["doc_id", "held_out"])
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
