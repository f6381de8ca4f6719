"""Operators on small made-up texts, against plain definitions; nulls, repeats and empty tables included."""

import itertools
import math
import os
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from chainscope.llm import (boilerplate, decontamination, language, mixing, near_duplicates, pages, perplexity, search, tokens,
                            toxicity)

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"


def words(n, seed, pool=400):
    r = random.Random(seed)
    return [f"w{r.randrange(pool)}" for _ in range(n)]


def documents(spark, texts, ids=None):
    ids = range(len(texts)) if ids is None else ids
    return spark.createDataFrame([(i, t, "en", f"s{k % 3}", len(t or "")) for k, (i, t) in enumerate(zip(ids, texts))], DOCUMENTS)


def test_exact_phrases_and_near_ones(spark):
    item = words(20, 1)
    texts = [" ".join(words(30, 2) + item[3:17] + words(5, 3)), " ".join(item[:12]), " ".join(words(40, 4)), None, "", " ".join(item[3:17]).upper()]
    bench = spark.createDataFrame([(7, " ".join(item)), (8, "Two, words!"), (9, None), (None, "")], "item_id long, text string")
    df = documents(spark, [*texts, "x two words y"]).withColumns({"N_words": F.lit("clash"), "items": F.lit(1)})
    rows = decontamination.contamination(df, bench).orderBy("doc_id").collect()
    assert [(r.n_words, r.n_hit, r["items"], r.contaminated) for r in rows] == [
        (49, 14, [7], True), (12, 0, [], False), (40, 0, [], False), (0, 0, [], False), (0, 0, [], False), (14, 14, [7], True), (4, 2, [8], True)]
    index = decontamination.build_index(documents(spark, ["a b x c d", "a b c d", "d c b a"]))
    phrase = spark.createDataFrame([(1, "a b c d")], "item_id long, text string")
    assert decontamination.find_phrases(index, phrase).count() == 1
    assert decontamination.find_phrases(index, phrase, slop=1).count() == 2


def test_mix_meets_targets_and_repeats(spark):
    r = random.Random(5)
    rows = [(i, " ".join(["a"] * r.randrange(1, 60)), f"s{i % 3}" if i % 7 else None) for i in range(1500)] + [(1, None, "s1"), (1, None, "s1")]
    df = spark.createDataFrame(rows, "doc_id long, text string, source string").withColumn("copies", F.lit(9))
    mixed = mixing.mix_sources(df, keep=["doc_id", "source", "copies"])
    one, two = (sorted(mixing.mix_sources(df.repartition(n), keep=["doc_id", "source"]).collect(), key=str) for n in (1, 5))
    assert one == two and len(one) == len(rows)
    totals = mixed.groupBy("source").agg(F.sum(F.col("size") * F.col("copies")).alias("taken"), F.first("target").alias("target"),
                                         F.first("source_size").alias("size"), F.max("copies").alias("most")).collect()
    assert sum(t.target for t in totals) == pytest.approx(1.5 * sum(t.size for t in totals))
    for t in totals:
        assert abs(t.taken - t.target) < 0.005 * t.target and t.most <= 2 and t.target <= 2 * t.size


def test_one_long_document_does_not_spoil_the_mix(spark):
    r = random.Random(6)
    rows = [(i, " ".join(["a"] * (5000 if i == 7 else r.randrange(1, 900))), f"s{i % 2}") for i in range(100)]
    df = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mixed = mixing.mix_sources(df, weights=(5, 1)).collect()
    for name in ("s0", "s1"):
        own = [x for x in mixed if x.source == name]
        assert abs(sum(x["size"] * x.copies for x in own) - own[0].target) < 0.03 * own[0].target
        share = own[0].target / own[0].source_size
        assert all(math.floor(share) <= x.copies <= math.ceil(share) for x in own)
    assert mixing.mix_sources(df.limit(0)).count() == 0


def test_token_counts_equal_the_library(spark):
    from tokenizers import Tokenizer
    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    texts = ["Hello, WORLD's  best\n\n10x", "", None, "ΟΔΟΣ İstanbul été", "<|endoftext|>a<|startoftext|> b", "日本語 🙂🙂 don't ''ll", "x" * 5000, "  "]
    library = Tokenizer.from_file(file)
    rows = tokens.count_tokens(documents(spark, texts), file, keep=["doc_id"]).orderBy("doc_id").collect()
    assert [(r.n_bytes, r.n_tokens) for r in rows] == [(len((t or "").encode()), len(library.encode(t or "", add_special_tokens=False).ids)) for t in texts]


def test_toxic_words_are_found_when_altered(spark):
    r = random.Random(3)
    clean = lambda: [r.choice("mellow harbour window garden silver travel market number winter letter".split()) for _ in range(15)]
    texts, marks = [], []
    for i in range(400):  # the insults are invented words
        toxic = i % 4 == 0
        texts.append(" ".join(clean() + [["gronkwit", "blarfoon"][i % 8 // 4]] * toxic + clean()))
        marks.append((i, int(toxic)))
    df, labels = documents(spark, texts), spark.createDataFrame(marks + [(5, None), (None, 1)], "doc_id long, toxic int")
    model = toxicity.fit_toxicity_model(df, labels)
    new = [" ".join(clean() + [w] + clean()) for w in ("gronkwit", "gronkxwit", "g.r.o.n.k.w.i.t", "b l a r f o o n", "BL4RF00N", "window")] + [None, ""]
    scores = [x.score for x in toxicity.score_toxicity(documents(spark, new), model).orderBy("doc_id").collect()]
    assert min(scores[:5]) > 0.7 and max(scores[5:]) < 0.3
    assert toxicity.fit_toxicity_model(df, labels.where("toxic = 0")) is None
    assert [x.score for x in toxicity.score_toxicity(documents(spark, ["a"]), None).collect()] == [0.0]


def test_log_probabilities(spark):
    texts = [" ".join(words(50, k % 20, 60)) for k in range(60)] + [None, "", "unseen Words"]
    df = documents(spark, texts).withColumn("held_out", F.col("doc_id") % 7 == 2)
    split = [(t or "").lower().split() + [None] for t in texts]
    counts = Counter(w for i, t in enumerate(split) if i % 7 != 2 for w in t)
    n, v = sum(counts.values()), len(counts)
    rows = perplexity.text_log_probabilities(df).orderBy("doc_id").collect()
    for row, t in zip(rows, split, strict=True):
        assert (row.n_tokens, row.n_known, row.train_tokens) == (len(t), sum(w in counts for w in t), n)
        assert row.base_score == pytest.approx(sum(math.log10((counts[w] + 1) / (n + v + 1)) for w in t))
    assert sum(r.score for r in rows if r.held_out) > sum(r.base_score for r in rows if r.held_out)
    assert perplexity.text_log_probabilities(df.limit(0)).count() == 0


def test_copies_do_not_raise_the_weight_of_bigrams(spark):
    texts = [" ".join(words(40, k % 30, 60)) for k in range(600)] + [" ".join(words(40, 1000 + k, 60)) for k in range(40)]
    df = documents(spark, texts).withColumn("held_out", F.col("doc_id") >= 600)
    new = perplexity.text_log_probabilities(df).where("held_out").agg(F.sum("score"), F.sum("base_score")).first()
    assert new[0] > 1.03 * new[1]


@pytest.mark.parametrize("copies, edits", [(12, 5), (60, 4)])
def test_groups_equal_those_of_all_pairs(spark, copies, edits):
    r = random.Random(8)
    texts = []
    for k in range(12 if copies < 50 else 4):
        base = words(60, k, 5000)
        for _ in range(copies):
            copy = list(base)
            for _ in range(r.randrange(edits)):
                copy[r.randrange(60)] = f"x{r.randrange(9999)}"
            texts.append(" ".join(copy))
    texts += ["one two", "One  TWO", None, "", "", texts[0]]
    ids = [*range(len(texts) - 1), 0]
    sets = []
    for t in texts:
        w = (t or "").lower().split()
        sets.append({tuple(w[k:k + 5]) for k in range(max(1, len(w) - 4))} if w else set())
    root = list(range(len(texts)))
    for a, b in itertools.combinations(range(len(texts)), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
            old, new = max(root[a], root[b]), min(root[a], root[b])
            root = [new if x == old else x for x in root]
    expected = sorted((ids[i], len(sets[i]), ids[root[i]]) for i in range(len(texts)))
    found = near_duplicates.near_duplicates(documents(spark, texts, ids))
    assert sorted((x.id, x.n_shingles, x.component_id) for x in found.collect()) == expected
    assert near_duplicates.near_duplicates(documents(spark, ["a"]).limit(0)).count() == 0


def test_search_equals_sorting_all_scores(spark):
    r = random.Random(2)
    rows = [(i, [round(r.uniform(-1, 1), 1) for _ in range(3)]) for i in range(300)] + [(1000 + i, [0.5, 0.5, 0.5]) for i in range(50)]
    odd = [(None, [1.0] * 3), (2000, None), (2100, [1.0, None, 1.0]), (2200, [float("nan")] * 3), (2300, []), (2400, [1.0] * 4)]
    df = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>")
    import numpy as np
    whole = {i: np.floor(1024 * np.array(v, np.float32).astype(float)).astype(int) for i, v in rows}
    expected = []
    for q in (i for i in whole if i % 100 == 0):
        best = sorted((-int(whole[q] @ x), i) for i, x in whole.items() if i != q)[:10]
        expected += [(q, n + 1, i, -s) for n, (s, i) in enumerate(best)]
    found = search.top_k_search(df, df.where("vec_id % 100 = 0"))
    assert sorted(map(tuple, found.collect())) == sorted(expected)


def test_recurring_lines_keep_their_first_place(spark):
    own = [" ".join(words(12, k, 9999)) for k in range(6)]
    long = " ".join(words(60, 77, 9999))
    texts = [f"{o}\nPage {k} of 99 printed\n{long}" for k, o in enumerate(own)] + [own[0] + "\nonly here", None, "", "yes\nyes"]
    rows = boilerplate.drop_recurring_lines(documents(spark, texts)).orderBy("doc_id").collect()
    assert rows[0].text == texts[0] and rows[0].n_recurring == 2
    assert [r.text for r in rows[1:6]] == own[1:] and all(r.n_dropped == 2 for r in rows[1:6])
    assert [r.text for r in rows[6:]] == texts[6:]


def test_lines_that_say_something_else_stay(spark):
    """Lines with the same first and last words, and with other words or only other numbers between them."""
    frame = lambda between: f"On Monday the mayor {between} and nobody was hurt badly"
    news = [frame(x) for x in ("a young teacher won the national chess prize", "heavy rain closed two roads and one bridge",
                               "the old market square got five new trees", "no train left the north station before noon")]
    notes = [frame(f"opened bridge number {k} for cars and for bikes") for k in range(4)]
    texts = [f"{' '.join(words(8, k, 9999))}\n{a}\n{b}" for k, (a, b) in enumerate(zip(news, notes))]
    rows = [r.text for r in boilerplate.drop_recurring_lines(documents(spark, texts)).orderBy("doc_id").collect()]
    assert rows == [texts[0], *(t.rsplit("\n", 1)[0] for t in texts[1:])]
    rare = boilerplate.drop_recurring_lines(documents(spark, [f"{t}\nHe said yes." for t in news]), least_share=1.5)
    assert rare.agg(F.sum("n_dropped")).first()[0] == 0


def test_random_lines_recur_as_defined(spark):
    """Short made-up lines against a count of the documents that hold them, numbers apart."""
    r = random.Random(12)
    line = lambda: " ".join([r.choice(["the", "old", "7", "12", "house", "stands"]) for _ in range(4)] + ["near", "here", "still", "today"])
    own = lambda: " ".join("".join(r.choice("abcdefgh") for _ in range(9)) for _ in range(9))
    texts = ["\n".join([own(), *(line() for _ in range(r.randrange(4)))]) for k in range(120)]
    form = lambda x: re.sub(r"\d+", "#", x)
    holders = {}
    for k, t in enumerate(texts):
        for x in t.split("\n"):
            holders.setdefault(form(x), set()).add(k)
    expected = ["\n".join(x for x in t.split("\n") if len(holders[form(x)]) < 3 or min(holders[form(x)]) == k) for k, t in enumerate(texts)]
    assert [x.text for x in boilerplate.drop_recurring_lines(documents(spark, texts)).orderBy("doc_id").collect()] == expected


def test_passages_within_lines_and_mostly_shared_documents(spark):
    sentence = lambda k, n=9: " ".join(words(n, k, 9999)) + "."
    passage = " ".join(sentence(k) for k in range(3))
    within = [f"{sentence(10 + k)} {sentence(20 + k)} {passage} {sentence(30 + k)} {sentence(40 + k)}" for k in range(2)]
    long = " ".join(words(20, 50, 9999))
    pair = [f"{sentence(60 + k)}\n{long}\n{sentence(70 + k)}" for k in range(2)]
    shared = "\n".join(sentence(100 + k) for k in range(20))
    mostly = [f"{shared}\n{sentence(200 + k)}" for k in range(5)]
    edited = "\n".join(sentence(300 + k, 15) for k in range(9))
    texts = [*within, *pair, *mostly, edited, edited + "\n" + sentence(400)]
    rows = [r.text for r in boilerplate.drop_recurring_lines(documents(spark, texts)).orderBy("doc_id").collect()]
    assert rows[:2] == [within[0], within[1].replace(passage + " ", "")]
    assert rows[2:4] == [pair[0], pair[1].replace(long + "\n", "")]
    assert rows[4:9] == [mostly[0], *(sentence(200 + k) for k in range(1, 5))]
    assert rows[9:] == texts[9:]


def test_article_of_a_page(spark):
    body = "".join(f"<p>Sentence {k}, which is long enough to be &amp; stay<br>part of the article.</p>" for k in range(4))
    page = f"""<html><head><title>T</title><script>"</p>"</script></head><body><nav><a>Home</a></nav><div class="cookie-notice">We use cookies.</div>
      <div id=main><h1>A  title</h1>{body}<p>Short.<ul><li>Item</ul></div><div class="comments"><p>First! A long comment, with commas, and more.</p></div>
      <aside>More</aside><footer>&copy; Us</footer>"""
    lines = ["A title", *(f"Sentence {k}, which is long enough to be & stay part of the article." for k in range(4)), "Short.", "Item"]
    df = spark.createDataFrame([(1, page), (2, None), (3, ""), (4, "<p>cut <a hr")], "page_id long, html string").withColumn("text", F.lit(1))
    assert [r.text for r in pages.extract_text(df).orderBy("page_id").collect()] == ["\n\n".join(lines), "", "", "cut"]


def test_all_parts_of_an_article_stay():
    p = lambda k: f"Part {k} has a sentence, or two, that say something. They belong to the article, all of them."
    parts = f"<div class=intro><p>{p(1)}<p>{p(2)}</div><section id=methods><h2 id=related-work>Work</h2><p>{p(3)}</section><section id=discussion><p>{p(4)}</section>"
    beside = "<div class=share>Share this</div><div class=comments><p>I think, as a reader, that this is fine. Really.</div>"
    lines = ["Title", p(1), p(2), "Work", p(3), p(4)]
    for tag in ("article", "main"):
        page = f"<body><div class=ad>Buy this, now.</div><{tag}><header class=entry-header><h1>Title</h1></header>{parts}{beside}</{tag}>"
        assert pages.main_text(page).split("\n\n") == lines
    assert pages.main_text("<div class=ad>Buy this, now. It is good.</div><article><h1>Title</h1><p>Short.</article>") == "Title\n\nShort."
    assert pages.main_text(f"<div class='content has-sidebar'><p>{p(1)}<p>{p(2)}</div>") == f"{p(1)}\n\n{p(2)}"


def test_quotes_within_values_and_titles_above_the_article():
    p = lambda k: f"Part {k} has a sentence, or two, that say something. They belong to the article, all of them."
    assert pages.main_text(f"<article><p title=it's>{p(1)}<p title='a > b'>{p(2)}<p class=\"x>y\">isn't cut</article>") == f"{p(1)}\n\n{p(2)}\n\nisn't cut"
    page = f"<body><div class=menu><a>Home</a></div><h1>Title</h1><div class=text><div class=intro><p>In short.</div><p>{p(1)}<p>{p(2)}<p>{p(3)}</div></body>"
    assert pages.main_text(page).split("\n\n") == ["Title", "In short.", p(1), p(2), p(3)]


@pytest.mark.parametrize("beside", [
    "<div class=sponsored><p>Buy this chair, it is the best. Our chairs are made by hand, and you will like them, we are sure.</div>",
    "<div id=cookie-notice><p>We use cookies, as all do. By reading on, you agree to them, and to our terms, which are long.</div>",
    "<section class='newsletter box'><p>Get our letter, once a week. No spam, ever. You can leave at any time, of course.</section>",
    "<div class=related-posts><ul><li><a href=1>How to sit, and why it matters.</a><li><a href=2>Ten chairs, tested by us.</a></ul></div>"])
def test_boxes_inside_the_article_go(beside):
    p = lambda k: f"Part {k} has a sentence, or two, that say something. They belong to the article."
    for tag in ("article", "main"):
        assert pages.main_text(f"<body><{tag}><h1>Title</h1><p>{p(1)}{beside}<p>{p(2)}</{tag}></body>") == f"Title\n\n{p(1)}\n\n{p(2)}"


def test_languages(spark):
    samples = {"aa": "the quick brown fox jumps over this lazy dog", "bb": "der schnelle braune fuchs springt über den faulen hund"}
    rows = [(i, " ".join(random.Random(i).sample(t.split(), 6)), k) for i, (k, t) in enumerate(list(samples.items()) * 40)]
    df = spark.createDataFrame(rows + [(99, None, "aa"), (98, "x", None)], "doc_id long, text string, lang string")
    model = language.fit_language_model(df)
    new = documents(spark, ["this brown dog", "Über den Hund", None, "", "123 !?"]).withColumn("score", F.lit("clash"))
    found = language.identify_language(new, model).orderBy("doc_id").collect()
    assert [r.lang_pred for r in found] == ["aa", "bb", "und", "und", "und"] and all(0 <= r.score <= 1 for r in found)
    assert language.identify_language(new, language.fit_language_model(df.limit(0))).first().lang_pred == "und"
