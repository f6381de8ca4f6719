"""Personal data in texts: e-mail and IP addresses, card and phone numbers.

Fixed patterns find the usual forms.  A character-level LSTM with CRF
transitions, trained on what the patterns found and on other spellings of it,
adds forms that no pattern covers, such as ``name (at) host dot com``.
"""

from __future__ import annotations

import hashlib
import re
import string

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chainscope.llm.tagger import Tagger, classes
from chainscope.llm.texts import map_texts, table

KINDS = ("email", "ip", "card", "phone")

_LOCAL = frozenset(string.ascii_letters + string.digits + "._%+-")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_DOTTED = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3,}+")
_DIGITS = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
# Steps of a training window.
WINDOW = 96
TEXT_BYTES_AT_ONCE = 1_000_000

Span = tuple[str, int, int]


def _luhn(digits: str) -> bool:
    values = [int(d) for d in reversed(digits)]
    return (sum(values[::2]) + sum(2 * v - 9 * (v > 4) for v in values[1::2])) % 10 == 0


def _emails(text: str) -> list[Span]:
    """Works outwards from each @, so that a long word without one is never searched again and again."""
    spans, done = [], 0
    at = text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, at) if start < at else None
        if domain:
            done = domain.end()
            spans.append(("email", start, done))
        at = text.find("@", max(at + 1, done))
    return spans


def _ips(text: str) -> list[Span]:
    spans = []
    for run in _DOTTED.finditer(text):
        parts = list(re.finditer(r"[0-9]+", run[0]))
        for i in range(0, len(parts) - 3, 4):
            if all(len(p := x[0].lstrip("0")) < 4 and int(p or 0) <= 255 for x in parts[i:i + 4]):
                spans.append(("ip", run.start() + parts[i].start(), run.start() + parts[i + 3].end()))
    return spans


def pattern_spans(text: str) -> list[Span]:
    """(kind, start, end) in code points, by kind and then by place.

    E-mail addresses have a dot in their domain, the four parts of an IP address
    are at most 255, cards have 13 to 19 digits that pass the Luhn check, and
    phone numbers begin with + and have 9 to 15 digits.
    """
    spans = _emails(text) + _ips(text)
    for m in _DIGITS.finditer(text):
        if m.end() - m.start() >= 13 and 13 <= len(digits := re.sub("[ -]", "", m[0])) <= 19 and _luhn(digits):
            spans.append(("card", m.start(), m.end()))
    return spans + [("phone", m.start(), m.end()) for m in _PHONE.finditer(text) if 9 <= sum(map(str.isdigit, m[0])) <= 15]


def _respelled(kind: str, span: str, random: np.random.Generator) -> str:
    """Another way to write a span of the same kind, with other names and digits."""
    pick = lambda *options: options[random.integers(len(options))]
    digits = "".join(str(random.integers(10)) if c.isdigit() else c for c in span)
    if kind == "email":
        word = lambda: "".join(chr(97 + c) for c in random.integers(0, 26, random.integers(2, 10)))
        dot = pick(".", " dot ", " (dot) ", "[dot]", " . ")
        at = pick(" (at) ", "[at]", " [at] ", "(at)", " @ ", " at " if "dot" in dot else "@")
        name = pick(word(), word() + pick(".", "_", dot) + word(), word() + str(random.integers(100)))
        return name + at + word() + dot + pick(word() + dot, "") + pick("com", "org", "net", "de", "fr", "es", "io", "co" + dot + "uk")
    numbers = re.findall("[0-9]+", digits)
    if kind == "ip":
        return pick("[.]", "(.)", " . ", "[dot]", " dot ").join(numbers)
    number = "".join(numbers)
    if kind == "card":
        return pick(".", "/", "_", "  ", " - ").join(number[i:i + 4] for i in range(0, len(number), 4))
    local, gap = number[-10:], pick("-", " ", ".", "/", "")
    return pick(f"({local[:3]}) {local[3:6]}{gap or '-'}{local[6:]}", f"{local[:3]}{gap or ' '}{local[3:6]}{gap or ' '}{local[6:]}",
                f"0{local[:3]}/{local[3:]}", f"00{number[:2]} {local[:3]} {local[3:]}", f"+{number[:2]}/{local[:3]}/{local[3:]}")


def fit_span_model(labelled: list[tuple[str, list[Span]]], windows: int = 6000, rounds: int = 400, seed: int = 5) -> Tagger | None:
    """Trains on texts with their labelled spans, or returns None if no text has one.

    Of the ``windows`` that it learns from, most show a span in its own or in
    another spelling; the others are places without one.
    """
    random = np.random.default_rng(seed)
    spans = [(t, s) for t, (_, own) in enumerate(labelled) for s in own]
    if not spans:
        return None
    by_kind = [[x for x in spans if x[1][0] == k] for k in KINDS]
    by_kind = [x for x in by_kind if x]
    blanks = [re.compile(r"[0-9@+]"), re.compile(r" (?:at|dot|in|on) ")]
    texts, tags = np.zeros((windows, WINDOW), np.uint8), np.zeros((windows, WINDOW), np.int8)
    for row in range(windows):
        if random.random() < 0.6:
            kind = by_kind[random.integers(len(by_kind))]
            at, (name, start, end) = kind[random.integers(len(kind))]
            text, own = labelled[at]
            new = _respelled(name, text[start:end], random) if random.random() < 0.6 else text[start:end]
            shift = len(new) - (end - start)
            text = text[max(0, start - WINDOW):start] + new + text[end:end + WINDOW]
            cut = start - max(0, start - WINDOW)
            near = [(k, s + (shift if s >= end else 0) - start + cut, e + (shift if s >= end else 0) - start + cut)
                    for k, s, e in own if e <= start or s >= end] + [(name, cut, cut + len(new))]
            left = cut + len(new) // 2 - int(random.integers(8, WINDOW - 8))
        else:
            text, near = labelled[random.integers(len(labelled))]
            places = [m.start() for m in blanks[random.integers(2)].finditer(text)] if random.random() < 0.5 else []
            left = (places[random.integers(len(places))] if places else int(random.integers(len(text) + 1))) - WINDOW // 2
        begin = max(0, -left)
        piece = classes(text[max(0, left):left + WINDOW])
        texts[row, begin:begin + len(piece)] = piece
        for kind, s, e in near:
            tags[row, max(0, s - left):max(0, e - left)] = 1 + KINDS.index(kind)
    return Tagger.train(texts, tags, 1 + len(KINDS), rounds=rounds, seed=seed)


def _telling(text: np.ndarray) -> np.ndarray:
    """Marks, in a text's character classes, what no span does without: a digit, an @, "dot", or "at" before a bracket."""
    digit, at, *letters, round_, square = classes("0@dotat)]")
    d, o, t, a, _ = letters
    marks = (text == digit) | (text == at)
    first, second, third = text[:-2], text[1:-1], text[2:]
    marks[:-2] |= (first == d) & (second == o) & (third == t) | (first == a) & (second == t) & ((third == round_) | (third == square))
    return marks


def _plausible(kind: str, span: str) -> bool:
    """What any spelling of a kind must hold, as far as it can be checked."""
    numbers = re.findall("[0-9]+", span)
    digits = "".join(numbers)
    if kind == "email":
        return len(span.split()) <= 12 and re.search(r"\w.*(@|at[)\]]|\bat\b.*dot).*\w", span, re.I) is not None
    if kind == "ip":
        return len(numbers) == 4 and all(len(n) < 4 and int(n) <= 255 for n in numbers)
    return 13 <= len(digits) <= 19 and _luhn(digits) if kind == "card" else 9 <= len(digits) <= 15


def find_personal_data(texts: list[str], model: Tagger | None) -> list[tuple[list[Span], list[Span]]]:
    """For each text the patterns' spans, and those that the model adds where no pattern matched."""
    fixed = [pattern_spans(t) for t in texts]
    if model is None:
        return [(f, []) for f in fixed]
    read, out = [classes(t) for t in texts], []
    for text, own, spans in zip(texts, fixed, model.spans(read, [_telling(r) for r in read])):
        added = []
        for tag, start, end in spans:
            while start < end and text[start].isspace():
                start += 1
            while start < end and (text[end - 1].isspace() or text[end - 1] in ".,;:!?"):
                end -= 1
            kind = KINDS[tag - 1]
            if start < end and all(e <= start or s >= end for _, s, e in own) and _plausible(kind, text[start:end]):
                added.append((kind, start, end))
        out.append((own, added))
    return out


def _written(spans: list[Span]) -> str:
    return ",".join(f"{k}:{s}:{e}" for k, s, e in sorted(spans, key=lambda x: (KINDS.index(x[0]), *x[1:])))


def training_texts(df: DataFrame, text: str, most: int, most_characters: int) -> list[str]:
    """At most ``most`` texts that may hold personal data: those with the smallest hashes, whatever the rows' order."""
    hopeful = df.select(F.col(text).alias("text")).where(F.col("text").rlike("@|[0-9][ .()-]*[0-9][ .()-]*[0-9]"))
    few = hopeful.select(F.xxhash64("text").alias("hash")).distinct().orderBy("hash").limit(most)
    found = hopeful.join(F.broadcast(few), F.xxhash64("text") == F.col("hash"), "left_semi").distinct()
    return sorted(r[0] for r in found.select(F.substring("text", 1, most_characters)).toLocalIterator())


def personal_data(df: DataFrame, text: str = "text", keep: list[str] | None = None, most_training_texts: int = 2000,
                  most_training_characters: int = 20_000) -> DataFrame:
    """``keep`` (by default all columns) and the personal data of each whole text.

    n_email, n_ip, n_card and n_phone count what the patterns find, and
    base_sha256 is the SHA-256 of it, written as ``kind:start:end``, by kind and
    place, comma-joined.  spans is the same list with the model's additions, and
    n_added their number.  Places are code points, ends exclusive.  A null text
    counts as empty.  A column with one of these names is replaced.

    The model learns from at most ``most_training_texts`` texts, labelled by the
    patterns, and from ``most_training_characters`` of each; if none of them
    holds a match, nothing is added.  It is applied to every whole text.
    """
    examples = [(t, pattern_spans(t)) for t in training_texts(df, text, most_training_texts, most_training_characters)]
    shared = df.sparkSession.sparkContext.broadcast(fit_span_model(examples))

    def find(texts: pa.Array) -> list:
        found = find_personal_data([t or "" for t in texts.to_pylist()], shared.value)
        counts = [pa.array([sum(k == kind for k, _, _ in own) for own, _ in found], pa.int64()) for kind in KINDS]
        return [*counts, [hashlib.sha256(_written(own).encode()).hexdigest() for own, _ in found],
                [_written(own + added) for own, added in found], pa.array([len(added) for _, added in found], pa.int64())]

    fields = [*(T.StructField(f"n_{k}", T.LongType()) for k in KINDS), T.StructField("base_sha256", T.StringType()),
              T.StructField("spans", T.StringType()), T.StructField("n_added", T.LongType())]
    return map_texts(df, text, find, fields, keep, TEXT_BYTES_AT_ONCE)


def document_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in all documents."""
    return personal_data(table(spark, tables_dir, "documents"), keep=["doc_id"])
