"""Removal of lines and passages that recur across documents, by a log-template tree.

Lines, and the sentences within them, are parsed as log lines are: a tree of fixed depth branches by the number
of words, then by the leading and the trailing words.  Words with digits are
variable fields.  Within a leaf all other words must agree, so lines that differ only
in their fields have one template, and those that say something else don't.  Templates found in several
unrelated documents are boilerplate.  A passage that begins or ends within a
line is a run of sentences with such templates.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chainscope.llm.texts import WHITE_SPACE, map_texts, mix, slices, stored, table, text_bytes, word_hashes, words

DEPTH = 4
LONG = 13  # words from which on a line that only two documents share, or a run of sentences, is no chance match
_FIELD = np.uint64(1)
_LINE_BREAK = np.arange(256) == 10
_DIGIT = (np.arange(256) >= 48) & (np.arange(256) < 58)
_STOP = np.isin(np.arange(256), [33, 46, 63])


@dataclass(frozen=True)
class Units:
    """Lines that have words and, right after each line of several sentences, these; all in the texts' order."""
    template: np.ndarray
    words: np.ndarray
    line: np.ndarray    # number of the line in its text
    whole: np.ndarray   # whether the unit is a line
    start: np.ndarray   # first byte in the text
    end: np.ndarray
    begins: np.ndarray  # each text's first unit, one entry more than texts


def _run_hashes(values: np.ndarray, first: np.ndarray, count: np.ndarray) -> np.ndarray:
    """A hash of each run of values, from sums of all values times powers of an odd number, which can be divided away."""
    odd = np.uint64(0x9E3779B97F4A7C15)
    powers = np.multiply.accumulate(np.full(len(values) + 1, odd))
    back = np.multiply.accumulate(np.full(len(values) + 1, np.uint64(pow(int(odd), -1, 1 << 64))))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(values) * powers[:-1], dtype=np.uint64)])
    return mix((sums[first + count] - sums[first]) * back[first])


def parse_units(texts: pa.Array, depth: int = DEPTH) -> Units:
    data, offsets = text_bytes(texts)
    starts, ends, begins = words(data, offsets, WHITE_SPACE)
    hashes = word_hashes(data, starts, ends)
    digits = np.concatenate([[0], np.cumsum(_DIGIT[data])])
    field = digits[ends] > digits[starts]
    breaks = np.concatenate([[0], np.cumsum(_LINE_BREAK[data])])
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(begins))
    number = breaks[starts] - breaks[offsets[text]]
    new_line = np.ones(len(starts), bool)
    new_line[1:] = (text[1:] != text[:-1]) | (number[1:] != number[:-1])
    new_sentence = new_line.copy()
    new_sentence[1:] |= _STOP[data[ends[:-1] - 1]]
    lines, sentences = np.flatnonzero(new_line), np.flatnonzero(new_sentence)
    line_words, sentence_words = np.diff(np.append(lines, len(starts))), np.diff(np.append(sentences, len(starts)))
    part = sentence_words < line_words[np.cumsum(new_line)[sentences] - 1]
    first = np.concatenate([lines, sentences[part]])
    order = np.argsort(first, kind="stable")
    first, count = first[order], np.concatenate([line_words, sentence_words[part]])[order]
    places = [first + place for k in range(depth) for place in (np.minimum(k, count - 1), np.maximum(count - 1 - k, 0))]
    # Lines that are mostly fields, as rows of numbers are, have no template but themselves.
    general = sum((~field[at]).astype(int) for at in places) >= depth
    leaf = mix(count.astype(np.uint64) ^ np.where(general, _run_hashes(np.where(field, _FIELD, hashes), first, count), _run_hashes(hashes, first, count)))
    for at in places:
        leaf = mix(leaf ^ np.where(field[at] & general, _FIELD, hashes[at])) * np.uint64(0x9E3779B97F4A7C15)
    base = offsets[text[first]]
    return Units(leaf.view(np.int64), count, number[first], order < len(lines), starts[first] - base, ends[first + count - 1] - base,
                 np.searchsorted(first, begins))


def _document(identifier: str, text: str) -> F.Column:
    return F.xxhash64(F.col(identifier).isNull(), identifier, F.xxhash64(text))


def document_templates(df: DataFrame, identifier: str = "doc_id", text: str = "text", least_words: int = 3, depth: int = DEPTH) -> DataFrame:
    """One row per text with its distinct ``templates``, and a ``sketch`` that only texts with the same lines share."""

    def parse(texts: pa.Array) -> list:
        units = parse_units(texts, depth)
        owner = np.repeat(np.arange(len(texts)), np.diff(units.begins))
        sketch = np.zeros(len(texts), np.uint64)
        np.add.at(sketch, owner[units.whole], mix(units.template[units.whole].view(np.uint64)))
        long = np.where(units.words >= least_words)[0]
        bounds = np.searchsorted(long, units.begins)
        return [sketch.view(np.int64), pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(units.template[long], pa.int64()))]

    fields = [T.StructField("sketch", T.LongType()), T.StructField("templates", T.ArrayType(T.LongType()))]
    rows = df.select(F.col(identifier).alias("id"), _document(identifier, text).alias("document"), F.col(text).alias("text"))
    return map_texts(rows, "text", parse, fields, keep=["id", "document"]).withColumn("templates", F.array_distinct("templates"))


def without_recurring(text: str, rows: list[tuple], own: int, found: dict[int, tuple[bool, int]], least_words: int = 3) -> tuple[str, int, int]:
    """``text`` without its recurring parts, the number of these, and how many were taken out.

    ``rows`` are the text's units: template, words, line, whole, start and end.
    ``found`` has for each template that other documents share whether these
    are many, and the key of the first document, which keeps the part; ``own``
    is this document's key.  What only few share, and passages within lines,
    stay in a text that has most of its parts from one other document: it is an
    edited copy of that one, not a text with boilerplate.
    """
    finest = [row for k, row in enumerate(rows) if not (row[3] and k + 1 < len(rows) and not rows[k + 1][3]) and row[1] >= least_words]
    origins = Counter(found[row[0]][1] for row in finest if row[0] in found)
    origins.pop(own, None)
    copy = 2 * max(origins.values(), default=0) > len(finest)

    recurring, dropped, lines, spans = 0, 0, set(), []
    gone, run = set(), []

    def close() -> None:
        nonlocal recurring, dropped
        if sum(row[1] for row in run) >= LONG:
            cut = [(row[4], row[5]) for row in run if found[row[0]][1] != own]
            recurring += 1
            dropped += bool(cut)
            spans.extend(cut)
        run.clear()

    for row in rows:
        template, n, line, whole, _, _ = row
        many, first = found.get(template, (False, own)) if n >= least_words else (False, own)
        if whole:
            close()
            if template in found and n >= least_words and (many or (n >= LONG and not copy)):
                recurring += 1
                gone.add(line)
                if first != own:
                    dropped += 1
                    lines.add(line)
        elif line not in gone:
            if template in found and n >= least_words and not copy:
                run.append(row)
            else:
                close()
    close()
    if not dropped:
        return text, recurring, 0
    kept, at, spans = [], 0, iter([*spans, (float("inf"), 0)])
    start, end = next(spans)
    for k, line in enumerate(text.encode().split(b"\n")):
        stop, pieces, done = at + len(line), [], 0
        while start < stop:
            pieces.append(line[done:start - at])
            done = end - at
            done += len(line[done:]) - len(line[done:].lstrip())
            start, end = next(spans)
        rest = b"".join([*pieces, line[done:]])
        if k not in lines and (rest.strip() or not pieces):
            kept.append(rest.rstrip() if pieces else line)
        at = stop + 1
    return b"\n".join(kept).decode(), recurring, dropped


def drop_recurring_lines(df: DataFrame, identifier: str = "doc_id", text: str = "text", least_documents: int = 3,
                         least_words: int = 3, depth: int = DEPTH, least_share: float = 1e-5) -> DataFrame:
    """``df`` with recurring lines and passages taken out of its texts, and ``n_recurring`` and ``n_dropped``.

    A line of at least ``least_words`` words recurs if its template is found in
    ``least_documents`` documents and in ``least_share`` of all, as short
    sentences meet by chance in large collections; a line or a run of sentences of ``LONG``
    words if it is found in two.  Documents with the same lines count as one.
    The document with the smallest id keeps its lines, so nothing vanishes from
    the collection.  Texts without such lines stay as they are, null included,
    and a text that consists of them becomes empty.
    """
    parsed = stored(document_templates(df, identifier, text, least_words, depth), "line-templates")
    many = max(least_documents, least_share * parsed.count())
    recurring = (parsed.select("id", "sketch", F.explode("templates").alias("template"))
                 .groupBy("template", "sketch").agg(F.min("id").alias("first"))
                 .groupBy("template").agg(F.count("*").alias("documents"), F.min("first").alias("first")).where("documents > 1")
                 .select("template", (F.col("documents") >= many).alias("many"), F.xxhash64(F.col("first").isNull(), "first").alias("first")))
    found = parsed.select("document", F.explode("templates").alias("template")).join(stored(recurring, "recurring-templates"), "template")
    marks = found.groupBy(F.col("document").alias("__document")).agg(F.collect_set(F.struct("template", "many", "first")).alias("__found"))
    rows = df.drop("n_recurring", "n_dropped")

    @F.pandas_udf("text string, n_recurring long, n_dropped long")
    def clean(texts: pd.Series, own: pd.Series, templates: pd.Series, many: pd.Series, first: pd.Series) -> pd.DataFrame:
        done, column = [], pa.array(texts, pa.string(), from_pandas=True)
        for start, length in slices(column):
            part = slice(start, start + length)
            units = parse_units(column[part], depth)
            rows = list(zip(*(a.tolist() for a in (units.template, units.words, units.line, units.whole, units.start, units.end))))
            for text, key, t, m, f, a, b in zip(*(x[part] for x in (texts, own, templates, many, first)), units.begins[:-1], units.begins[1:]):
                done.append((None, 0, 0) if t is None else
                            without_recurring(text, rows[a:b], key, dict(zip(t.tolist(), zip(m.tolist(), f.tolist()))), least_words))
        return pd.DataFrame(done, columns=["text", "n_recurring", "n_dropped"])

    # Merged by hint, so that small and large collections run by the same plan.
    joined = rows.join(stored(marks, "recurring-lines").hint("merge"), _document(identifier, text) == F.col("__document"), "left")
    marked = F.col("__found").isNotNull()
    # Spark would run a deterministic function a second time for a filter on its result.
    joined = joined.withColumn("__clean", clean.asNondeterministic()(F.when(marked, F.col(text)), F.xxhash64(F.col(identifier).isNull(), identifier),
                                                                      "__found.template", "__found.many", "__found.first"))
    return joined.select(*[F.when(F.col("__clean.n_dropped") > 0, F.col("__clean.text")).otherwise(F.col(c)).alias(c) if c == text else F.col(f"`{c}`")
                           for c in rows.columns], "__clean.n_recurring", "__clean.n_dropped")


def documents_without_boilerplate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's text without the lines that recur in other documents."""
    documents = table(spark, tables_dir, "documents").select("doc_id", "text")
    return drop_recurring_lines(documents)
