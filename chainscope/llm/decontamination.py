"""Benchmark decontamination with a distributed positional inverted index.

The index has one row for each block of documents: the block's distinct terms
and, for each, the sorted positions where it stands.  A phrase is looked up in
every block by intersecting the position lists of its terms, each shifted by
the term's place in the phrase, from the rarest term on; most phrases end at a
term that the block doesn't hold.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainscope.llm.texts import slices, stored, table, text_bytes, word_hashes, words

# Bytes between words: all ASCII but digits and letters.
BETWEEN_WORDS = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])

# Benchmark text that is searched for in one pass over the index.
PHRASE_BYTES = 2_000_000


def _terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = text_bytes(texts)
    starts, ends, begins = words(data, offsets, BETWEEN_WORDS)
    return word_hashes(data, starts, ends), begins


def build_index(df: DataFrame, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """The stored index of ``df``'s texts; ``keep`` names the columns it returns of each document.

    Words are runs of letters, digits and characters beyond ASCII, with A-Z
    lower-cased.  Null and empty texts are documents without words.
    """
    keep = df.columns if keep is None else keep

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, length in slices(batch.column(1)):
                part = batch.slice(start, length)
                terms, begins = _terms(part.column(1))
                order = np.argsort(terms, kind="stable").astype(np.int32)
                distinct, first = np.unique(terms[order], return_index=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([part.column(0).to_pylist()], pa.list_(part.column(0).type)), pa.array([np.diff(begins)], pa.list_(pa.int64())),
                     *[pa.array([a.tobytes()], pa.binary()) for a in (distinct, first.astype(np.int32), order)]],
                    ["documents", "n_words", "terms", "firsts", "positions"])

    rows = df.select(F.struct(*[F.col(f"`{c}`") for c in keep]).alias("document"), F.col(f"`{text}`").alias("text"))
    kind = rows.schema["document"].dataType.simpleString()
    made = rows.mapInArrow(index, f"documents array<{kind}>, n_words array<bigint>, terms binary, firsts binary, positions binary")
    return stored(made.withColumn("block", F.monotonically_increasing_id()), "positional-index")


def _windows(bounds: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Item, first word and length of every window; an item shorter than ``window`` is one window."""
    sizes = np.diff(bounds)
    length = np.minimum(sizes, window)
    count = np.where(sizes > 0, sizes - length + 1, 0)
    item = np.repeat(np.arange(len(sizes)), count)
    return item, bounds[item] + np.arange(len(item)) - np.repeat(np.cumsum(count) - count, count), length[item]


def _intersect(lists: list[np.ndarray], slop: int) -> tuple[np.ndarray, np.ndarray]:
    """First and last positions of the places where each term stands within ``slop`` words of its place in the phrase."""
    order = sorted(range(len(lists)), key=lambda k: len(lists[k]))
    anchor = order[0]
    at = lists[anchor].astype(np.int64)
    low, high = at, at
    for k in order[1:]:
        own, wanted = lists[k], at + (k - anchor)
        after = np.minimum(np.searchsorted(own, wanted), len(own) - 1)
        before = np.maximum(after - 1, 0)
        found = np.where(np.abs(own[before] - wanted) < np.abs(own[after] - wanted), own[before], own[after])
        near = np.abs(found - wanted) <= slop
        at, found = at[near], found[near]
        low, high = np.minimum(low[near], found), np.maximum(high[near], found)
        if not len(at):
            break
    return low, high + 1


def find_phrases(index: DataFrame, phrases: DataFrame, identifier: str = "item_id", text: str = "text",
                 window: int = 13, slop: int = 0) -> DataFrame:
    """Where the ``window``-word parts of the phrases occur in the indexed documents.

    Returns ``block`` and ``document`` (the place in the block), the phrase's
    id, and ``first`` and ``last``: a stretch of words covered by occurrences,
    ``last`` excluded.  With a ``slop`` a word may stand that many words from
    its place, which finds inserted, missing and swapped words.  The phrases
    are searched for in parts of bounded size.
    """
    phrases = phrases.where(F.col(text).isNotNull()).select(F.col(identifier).alias("phrase"), F.col(text).alias("text"))
    size = phrases.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = -(-size // PHRASE_BYTES) or 1
    part = F.pmod(F.xxhash64("phrase", "text"), F.lit(parts))
    kind = phrases.schema["phrase"].dataType
    schema = f"block long, document int, phrase {kind.simpleString()}, first int, last int"
    found = None
    for i in range(parts):
        rows = phrases.where(part == i).collect()
        terms, bounds = _terms(pa.array([r[1] for r in rows], pa.string()))
        hits = _search(index, [r[0] for r in rows], terms, _windows(bounds, window), slop, schema)
        found = hits if found is None else found.unionAll(hits)
    return found


def _search(index: DataFrame, names: list, wanted: np.ndarray, windows: tuple, slop: int, schema: str) -> DataFrame:
    shared = index.sparkSession.sparkContext.broadcast((names, wanted, windows))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, hashes, (item, start, length) = shared.value
        for batch in batches:
            for block, sizes, *data in zip(*(c.to_pylist() for c in batch.columns)):
                terms, firsts, positions = (np.frombuffer(d, t) for d, t in zip(data, (np.uint64, np.int32, np.int32)))
                if not len(terms) or not len(hashes):
                    continue
                limits = np.append(firsts, len(positions))
                ends = np.cumsum(sizes)
                place = np.minimum(np.searchsorted(terms, hashes), len(terms) - 1)
                absent = np.concatenate([[0], np.cumsum(terms[place] != hashes)])
                spans: dict[int, list] = {}
                for w in np.flatnonzero(absent[start + length] == absent[start]):
                    own = place[start[w]:start[w] + length[w]]
                    low, high = _intersect([positions[limits[p]:limits[p + 1]] for p in own], slop)
                    if len(low):
                        spans.setdefault(item[w], []).append((low, high))
                for i, found in spans.items():
                    low, high = (np.concatenate(x) for x in zip(*found))
                    document = np.searchsorted(ends, low, "right")
                    within = high <= ends[document]
                    low, high, document = low[within], high[within], document[within]
                    order = np.lexsort((high, low))
                    low, high, document = low[order], np.maximum.accumulate(high[order]), document[order]
                    if len(low):
                        new = np.concatenate([[True], (low[1:] > high[:-1]) | (document[1:] != document[:-1])])
                        first = np.flatnonzero(new)
                        last = np.append(first[1:], len(low)) - 1
                        begin = ends[document[first]] - np.array(sizes)[document[first]]
                        yield pa.RecordBatch.from_arrays(
                            [pa.array([block] * len(first), pa.int64()), pa.array(document[first], pa.int32()),
                             pa.array([ids[i]] * len(first), names_type), pa.array(low[first] - begin, pa.int32()),
                             pa.array(high[last] - begin, pa.int32())], ["block", "document", "phrase", "first", "last"])

    names_type = pa.array(names).type if any(n is not None for n in names) else pa.int64()
    return index.select("block", "n_words", "terms", "firsts", "positions").mapInArrow(search, schema)


def contamination(df: DataFrame, benchmark: DataFrame, text: str = "text", identifier: str = "item_id",
                  benchmark_text: str = "text", keep: list[str] | None = None, window: int = 13, least_share: float = 0.05) -> DataFrame:
    """How much of each document stands in the benchmark.

    Adds ``n_words``, ``n_hit`` (words inside an occurrence of ``window``
    consecutive benchmark words), ``items`` (the ids of the benchmark texts
    concerned; a null id isn't listed) and ``contaminated``: whether words were
    hit and make up ``least_share`` of the document.  Every row of ``df`` is
    returned once, repeated rows and null ids included.  The added columns
    replace those of the same name.
    """
    keep = [c for c in (df.columns if keep is None else keep) if c.lower() not in ("n_words", "n_hit", "items", "contaminated")]
    index = build_index(df, text, keep)
    spans = find_phrases(index, benchmark, identifier, benchmark_text, window)
    covered = F.aggregate(
        F.array_sort(F.collect_set(F.struct("first", "last"))), F.struct(F.lit(0).alias("n"), F.lit(0).alias("end")),
        lambda a, s: F.struct((a["n"] + F.greatest(F.lit(0), s["last"] - F.greatest(s["first"], a["end"]))).alias("n"),
                              F.greatest(a["end"], s["last"]).alias("end")), lambda a: a["n"].cast("long"))
    hits = spans.groupBy("block", "document").agg(covered.alias("n_hit"), F.collect_set("phrase").alias("items"))
    documents = index.select("block", F.posexplode(F.arrays_zip("documents", "n_words")).alias("document", "row"))
    joined = documents.join(hits, ["block", "document"], "left")
    n_hit = F.coalesce("n_hit", F.lit(0))
    none = F.array().cast(hits.schema["items"].dataType)
    return joined.select("row.documents.*", F.col("row.n_words").alias("n_words"), n_hit.alias("n_hit"), F.coalesce("items", none).alias("items"),
                         ((n_hit > 0) & (n_hit >= least_share * F.col("row.n_words"))).alias("contaminated"))


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents and the benchmark items whose passages they hold."""
    found = contamination(table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark"), keep=["doc_id"])
    names = F.array_sort(F.transform("items", lambda i: i.cast("string")))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join(names, ","), 256).alias("items_sha256"), "contaminated")
