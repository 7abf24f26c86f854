"""Results that must not depend on the Java locale, on the size of a side table or on having rows."""

import os

import pytest
from pyspark.sql import functions as F

from tablelearn.functions.text import lower_text
from tablelearn.plans import articles, neighbors, points
from tablelearn.sources.tables import SPECIMENS_SCHEMA


def test_lower_casing_ignores_the_java_locale(spark):
    locale = spark._jvm.java.util.Locale
    before = locale.getDefault()
    locale.setDefault(locale.forLanguageTag("tr-TR"))
    try:
        row = spark.range(1).select(F.lit("INDIGO É ΟΔΟΣ").alias("t")).select(lower_text("t"))
        assert row.first()[0] == "indigo é οδος"
    finally:
        locale.setDefault(before)


def test_word_lists_keep_order_and_texts_without_words(spark):
    texts = spark.createDataFrame([(1, "The cat, the dog: cat 7up"), (2, "the"), (3, "")],
                                  "rev_id long, text string")
    stops = spark.createDataFrame([("the",), ("the",), ("",)], "word string")
    for listed in (10, 0):  # within the token filter, and by a join
        got = {r.rev_id: (r.words, r.n_tokens)
               for r in articles.kept_word_lists(texts, stops, listed).collect()}
        assert got == {1: (["cat", "dog", "cat"], 6), 2: ([], 1), 3: ([], 0)}
        rows = articles.kept_token_rows(texts, stops, "rev_id", listed=listed)
        assert sorted(tuple(r) for r in rows.collect()) == [(1, "cat"), (1, "cat"), (1, "dog")]


@pytest.fixture
def few_specimens(spark, tmp_path):
    def write(rows):
        root = str(tmp_path / str(len(rows)))
        spark.createDataFrame(rows, SPECIMENS_SCHEMA).write.parquet(
            os.path.join(root, "specimens.parquet"))
        return root

    return write


@pytest.mark.parametrize("count", [0, 3])
def test_jobs_on_few_specimens(spark, few_specimens, count):
    labelled = few_specimens([(k, (4, [0], [float(k)]), 1.0) for k in range(count)])
    sweep = neighbors.knn_k_sweep(spark, labelled).collect()
    assert sorted(r.k for r in sweep) == list(range(1, 11))
    assert {(r.total, r.accuracy) for r in sweep} == {(0, None)}
    balance = {r.label: r["count"] for r in points.class_balance(spark, labelled).collect()}
    assert balance == ({0.0: 3, None: 0} if count else {None: 0})


def test_unlabelled_specimens_without_labelled_points(spark):
    specimens = spark.createDataFrame(
        [(k, (4, [0], [float(k)]), None) for k in range(3)], SPECIMENS_SCHEMA)
    got = neighbors.unlabelled_predictions(specimens).collect()
    assert sorted((r.specimen_id, r.predicted_label) for r in got) == [(k, None) for k in range(3)]
