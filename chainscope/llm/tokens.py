"""Token counts of texts under a BPE tokenizer with word ends.

Most words of a text are whole tokens.  The vocabulary strings that the
tokenizer provably turns into exactly one token are found once, on the
driver, and words that match one of them are counted by a lookup.  Only the
remaining words go through the merges, each distinct one once per worker.
"""

from __future__ import annotations

import json
import os
import unicodedata
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer, decoders

from chainscope.llm.texts import map_texts, table

WORD_END = "</w>"
# Distinct words whose counts a worker remembers beside the whole tokens.
REMEMBERED = 300_000


def whole_tokens(definition: str) -> list[str]:
    """Vocabulary strings that, as a text of their own, are encoded as exactly their one token."""
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    decoder = decoders.ByteLevel()
    vocabulary = tokenizer.get_vocab(with_added_tokens=False)
    ends = [(decoder.decode([t.removesuffix(WORD_END)]), i) for t, i in vocabulary.items() if t.endswith(WORD_END)]
    encoded = tokenizer.encode_batch([t for t, _ in ends], add_special_tokens=False)
    return [t for (t, i), e in zip(ends, encoded) if e.ids == [i]]


class TokenCounter:
    """Counts tokens as the tokenizer does, without special tokens at the ends, truncation or padding."""

    def __init__(self, definition: str, whole: list[str]):
        parts = json.loads(definition)
        kinds = [n["type"] for n in parts["normalizer"]["normalizers"]]
        splits = [p for p in parts["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split"]
        if kinds != ["NFC", "Replace", "Lowercase"] or len(splits) != 1 or parts["model"].get("end_of_word_suffix") != WORD_END:
            raise ValueError("the tokenizer isn't a lower-casing BPE with word ends")
        self.find = regex.compile(splits[0]["pattern"]["Regex"]).findall
        special = [regex.escape(t["content"]) for t in parts["added_tokens"]]
        self.special = regex.compile("|".join(special)) if special else None
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.whole = dict.fromkeys(whole, 1)
        self.known = dict(self.whole)

    def words(self, text: str) -> tuple[int, list[str]]:
        """How many special tokens a text spells out, and its other words."""
        pieces = self.special.split(text) if self.special else [text]
        found: list[str] = []
        for piece in pieces:
            # Capital sigma is lower-cased alike everywhere in a word.
            found += self.find(unicodedata.normalize("NFC", piece).replace("Σ", "σ").lower())
        return len(pieces) - 1, found

    def count(self, texts: list[str]) -> np.ndarray:
        split = [self.words(t) for t in texts]
        if len(self.known) > len(self.whole) + REMEMBERED:
            self.known = dict(self.whole)
        rest = list(set().union(*(w for _, w in split)) - self.known.keys())
        for word, encoded in zip(rest, self.tokenizer.encode_batch_fast(rest, add_special_tokens=False)):
            self.known[word] = len(encoded)
        return np.fromiter((n + sum(map(self.known.__getitem__, w)) for n, w in split), dtype=np.int64, count=len(split))


@lru_cache(maxsize=1)
def _counter(shared) -> TokenCounter:
    """One counter per worker process, kept from task to task."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return TokenCounter(*shared.value)


def count_tokens(df: DataFrame, tokenizer_file: str, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Adds ``n_bytes`` (UTF-8) and ``n_tokens``; a null text counts as empty, with no bytes and tokens."""
    with open(tokenizer_file, encoding="utf-8") as f:
        definition = f.read()
    shared = df.sparkSession.sparkContext.broadcast((definition, whole_tokens(definition)))

    def count(texts: pa.Array) -> list:
        texts = pc.fill_null(texts, "")
        return [pc.binary_length(texts).cast(pa.int64()), _counter(shared).count(texts.to_pylist())]

    return map_texts(df, text, count, [T.StructField("n_bytes", T.LongType()), T.StructField("n_tokens", T.LongType())], keep)


def document_token_counts(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None,
                          max_tokens: int = 2048) -> DataFrame:
    """Bytes and tokens of every document, and whether it is longer than a context of ``max_tokens``."""
    file = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    counted = count_tokens(table(spark, tables_dir, "documents"), file, keep=["doc_id"])
    return counted.withColumn("over_limit", F.col("n_tokens") > max_tokens)
