"""Personal data: patterns against their plain regular expressions, and a model trained on made-up addresses and numbers."""

import hashlib
import itertools
import random
import re

import numpy as np
import pytest

from chainscope.llm.personal_data import (KINDS, _luhn, _plausible, _respelled, _telling, find_personal_data, fit_span_model,
                                          pattern_spans, personal_data)
from chainscope.llm.tagger import CORE, Tagger, classes

PATTERNS = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def plain_spans(text):
    for kind in KINDS:
        for m in re.finditer(PATTERNS[kind], text):
            digits = re.sub("[^0-9]", "", m[0])
            if (kind == "email" or kind == "ip" and all(int(x) <= 255 for x in m[0].split("."))
                    or kind == "card" and 13 <= len(digits) <= 19 and _luhn(digits) or kind == "phone" and 9 <= len(digits) <= 15):
                yield kind, m.start(), m.end()


def test_patterns():
    r = random.Random(4)
    pieces = ["a", "1", "4", ".", "@", "-", " ", "+", "(", "é", "%", "12", "x@b.c", "4111111111111111", "10.0.0.1", "\n"]
    for _ in range(20_000):
        text = "".join(r.choice(pieces) for _ in range(r.randrange(30)))
        assert pattern_spans(text) == list(plain_spans(text)), text
    for long in ("1" * 300_000, "a" * 300_000, "1." * 150_000, "a@" * 150_000, "+1 " * 100_000):
        pattern_spans(long)


def made_up(r):
    """An invented text with one piece of invented personal data, and that piece."""
    word = lambda: "".join(r.choice("abcdefghilmnoprstu") for _ in range(r.randrange(2, 9)))
    card = "4" + "".join(str(r.randrange(10)) for _ in range(14))
    card += next(str(d) for d in range(10) if _luhn(card + str(d)))
    item = r.choice([f"{word()}.{word()}@{word()}.com", ".".join(str(r.randrange(256)) for _ in range(4)), card,
                     f"+{r.randrange(10, 99)} ({r.randrange(100, 999)}) {r.randrange(100, 999)}-{r.randrange(1000, 9999)}"])
    fill = lambda: " ".join(r.choice([word(), word(), word(), str(r.randrange(3000))]) for _ in range(r.randrange(60)))
    return f"{fill()} {word()} {item} {word()} {fill()}"


@pytest.fixture(scope="module")
def model():
    r = random.Random(8)
    return fit_span_model([(t, pattern_spans(t)) for t in (made_up(r) for _ in range(400))])


def test_held_out_texts_and_other_spellings(model):
    r = random.Random(9)
    texts = [made_up(r) for _ in range(300)]
    found = model.spans([classes(t) for t in texts])
    met = [any(KINDS[k - 1] == s[0] and a < s[2] and b > s[1] for k, a, b in f) for t, f in zip(texts, found) for s in pattern_spans(t)]
    assert len(met) > 200 and sum(met) > 0.95 * len(met)
    spelled, kinds, other = [], [], np.random.default_rng(3)
    for text in texts:
        for kind, start, end in pattern_spans(text)[:1]:
            new = _respelled(kind, text[start:end], other)
            if _plausible(kind, new) and not pattern_spans(new):
                spelled.append(text[:start] + new + text[end:])
                kinds.append(kind)
    added = [any(k == kind for k, _, _ in a) for kind, (_, a) in zip(kinds, find_personal_data(spelled, model))]
    assert len(added) > 80 and sum(added) > 0.8 * len(added)
    assert all(not added for _, added in find_personal_data(["", "we met at noon dot and all", "in 1998 there were 20 of 300"], model))


def test_skipped_windows_hold_nothing(model):
    r = random.Random(6)
    texts = [" ".join(r.choice(["we met at home.", "dot", "abc " * r.randrange(300), made_up(r), "jo (at) mail.com"]) for _ in range(12)) for _ in range(40)]
    every = [[(KINDS[k - 1], t[a:b]) for k, a, b in f] for t, f in zip(texts, model.spans([classes(t) for t in texts]))]
    read = [classes(t) for t in texts]
    needed = [[(KINDS[k - 1], t[a:b]) for k, a, b in f] for t, f in zip(texts, model.spans(read, [_telling(x) for x in read]))]
    plausible = lambda found: [[s for s in f if _plausible(*s)] for f in found]
    assert plausible(every) == plausible(needed) and sum(map(len, plausible(every))) > 50


def test_windows_agree_with_the_whole_text(model):
    for shift in range(0, 60, 7):
        text = "ab " * ((CORE - 40 + shift) // 3) + "anna.berg@webmail.com and more " + "ab " * 300
        (kind, start, end), = model.spans([classes(text)])[0]
        assert KINDS[kind - 1] == "email" and "berg@webmail" in text[start:end]


def test_best_path_and_skipped_windows():
    random_ = np.random.default_rng(1)
    for _ in range(300):
        moves = random_.normal(size=(3, 3)).astype(np.float32) + np.eye(3, dtype=np.float32)
        tagger = Tagger([np.zeros((1, 4), np.float32)] * 7 + [moves])
        size = np.array([5, 4, 1])
        scores = random_.normal(size=(10, 3)).astype(np.float32) + np.float32([2, 0, 0])
        place = np.cumsum(size) - size
        for row, path in enumerate(tagger._best_paths(scores, place, size)):
            own = scores[place[row]:place[row] + size[row]]
            value = lambda p: sum(s[k] for s, k in zip(own, p)) + sum(moves[a, b] for a, b in zip((0, *p), p))
            assert value(path) == pytest.approx(max(map(value, itertools.product(range(3), repeat=int(size[row])))), abs=1e-4)
            assert tagger._may_have_tags(scores, place)[row] or not path.any()


def test_columns_nulls_and_no_examples(spark):
    r = random.Random(2)
    texts = [made_up(r) for _ in range(60)] + [None, "", "é a@b.co 😀 c@d.org", "x" * 30_000 + " a@b.co"]
    df = spark.createDataFrame([(i, t, "old", 7) for i, t in enumerate(texts)], "doc_id long, text string, spans string, n_ip int")
    rows = {r.doc_id: r for r in personal_data(df).collect()}
    assert len(rows) == len(texts)
    for i, text in enumerate(texts):
        spans = list(plain_spans(text or ""))
        written = ",".join(f"{k}:{a}:{b}" for k, a, b in spans)
        assert [rows[i][f"n_{k}"] for k in KINDS] == [sum(s[0] == k for s in spans) for k in KINDS]
        assert rows[i].base_sha256 == hashlib.sha256(written.encode()).hexdigest()
        assert set(filter(None, written.split(","))) <= set(rows[i].spans.split(",")) and rows[i].n_added >= 0
    assert personal_data(df.where("false")).collect() == []
    plain = spark.createDataFrame([(1, "nothing here"), (2, None)], "doc_id long, text string")
    assert [r.spans for r in personal_data(plain).collect()] == ["", ""]
