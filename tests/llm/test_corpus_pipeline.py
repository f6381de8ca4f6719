"""The pipeline on a few made-up documents with odd rows and further columns."""

from pyspark.sql import functions as F

import corpus_pipeline


def test_stages(spark, tmp_path):
    text = lambda k, n=40: " ".join(f"word{chr(97 + (i * k) % 26)}{chr(97 + (i + k) % 26)}{k}x" for i in range(n))
    bench = text(501, 20)
    rows = [(i, text(i), "en", f"s{i % 2}", 1) for i in range(1, 30)]
    rows += [(40, text(1), "en", "s0", 1), (41, text(2) + " end", "en", None, None), (1, text(1), "en", "s0", 1), (42, bench, "en", "s1", 1),
             (43, None, "en", "s1", 1), (44, "12 !", None, "s1", 1), (None, text(60), None, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    docs = docs.withColumn("score", F.lit(1)).withColumn("items", F.lit(2)).withColumn("row", F.lit(3))
    folder = str(tmp_path)
    spark.createDataFrame([(1, bench)], "item_id long, text string").write.parquet(folder + "/benchmark.parquet")
    left = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        columns = docs.columns
        docs = corpus_pipeline.stored(stage(spark, docs, folder), "stage")
        assert docs.columns == columns
        left.append(sorted((r.doc_id for r in docs.collect()), key=lambda i: (i is None, i)))
    clean = [*range(1, 30), None]
    assert left[0] == [1, *range(1, 30), 40, 41, 42, None] == left[1]
    assert left[2] == [*range(1, 30), 42, None] and left[3] == clean
    mixed = corpus_pipeline.mix_to_targets(spark, docs, folder)
    assert mixed.groupBy("doc_id").count().agg(F.max("count")).first()[0] <= 2
    empty = docs.limit(0)
    for _, stage in corpus_pipeline.STAGES:
        empty = stage(spark, empty, folder)
        assert empty.count() == 0


def test_texts_stay_when_no_language_is_labelled(spark, tmp_path):
    texts = ["some words", "другие слова", "12 !", "", None]
    docs = spark.createDataFrame([(i, t, None, "s", 1) for i, t in enumerate(texts)], "doc_id long, text string, lang string, source string, n_chars long")
    kept = corpus_pipeline.keep_known_languages(spark, docs, str(tmp_path))
    assert sorted(r.text for r in kept.collect()) == sorted(texts[:2])


def test_one_text_of_each_group_stays_whatever_the_ids(spark, tmp_path):
    text = lambda k: " ".join(f"w{k}x{i}" for i in range(40))
    rows = [(None, text(1)), (None, text(2)), (None, text(3)), (None, text(3) + " end"), (5, text(4)), (5, text(5)), (5, text(5)), (6, text(4)), (None, text(5))]
    docs = spark.createDataFrame([(i, t, "en", "s", 1) for i, t in rows], "doc_id long, text string, lang string, source string, n_chars long")
    kept = corpus_pipeline.keep_one_of_near_duplicates(spark, docs, str(tmp_path)).collect()
    assert sorted((r.doc_id or 0, r.text.removesuffix(" end")) for r in kept) == [(0, text(1)), (0, text(2)), (0, text(3)), (5, text(4)), (5, text(5))]


def test_each_text_is_cleaned_once(spark):
    docs = spark.createDataFrame([(i, f"one line of text {i}", "en", "web", 18) for i in range(4)],
                                 "doc_id long, text string, lang string, source string, n_chars long")
    plan = corpus_pipeline.remove_recurring_lines(spark, docs, "")._jdf.queryExecution().executedPlan().toString()
    assert plan.count("ArrowEvalPython") == 1
