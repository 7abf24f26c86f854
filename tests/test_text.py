"""Text functions on small rows built here."""

from pyspark.sql import functions as F

from tablelearn.functions.text import (
    is_kept_word, is_valid_revision, kept_words, lower_text, raw_tokens, unicode_tokens,
)
from tablelearn.plans import articles


def _one(spark, expr, value, schema="t string"):
    return spark.createDataFrame([(value,)], schema).select(expr("t").alias("r")).first()["r"]


def test_ascii_tokens_split_non_ascii_letters(spark):
    tokens = _one(spark, lambda c: raw_tokens(lower_text(c)), "  Größe été, foo_bar x9 It's")
    assert tokens == ["gr", "e", "t", "foo_bar", "x9", "it", "s"]


def test_tokens_of_empty_and_null_text(spark):
    assert _one(spark, raw_tokens, "") == []
    assert _one(spark, raw_tokens, " ,;- ") == []
    assert _one(spark, raw_tokens, None) is None


def test_unicode_tokens_keep_words_whole(spark):
    assert _one(spark, lambda c: unicode_tokens(lower_text(c)), "Größe été x_1") == \
        ["größe", "été", "x_1"]


def test_lower_case_is_unicode_and_idempotent(spark):
    text = "ΟΔΟΣ İstanbul ÀÉ ABC"
    lowered = _one(spark, lower_text, text)
    assert lowered == text.lower()
    assert lowered.split()[0].endswith("ς")
    assert _one(spark, lower_text, lowered) == lowered


def test_kept_words_filter(spark):
    # Stop lines are compared as stored: "The" and " with" never match lower-cased tokens.
    stop = ["the", "The", " with", ""]
    tokens = ["the", "cat", "a1b", "snake_case", "it", "dogs", "with", "cat"]
    df = spark.createDataFrame([(tokens,)], "t array<string>")
    assert df.select(kept_words("t", stop)).first()[0] == ["cat", "dogs", "with", "cat"]
    twice = df.select(kept_words(kept_words("t", stop), stop)).first()[0]
    assert twice == ["cat", "dogs", "with", "cat"]
    flags = spark.createDataFrame([(w,) for w in ["abc", "ab", "ab9", "a_b"]], "w string") \
        .select(is_kept_word("w", stop)).collect()
    assert [r[0] for r in flags] == [True, False, False, False]


def test_validity_rules(spark):
    rows = [("ok", None, "text"), ("<PARSE ERROR>", None, "text"), (None, None, "text"),
            ("ok", "target", "text"), ("ok", None, None), ("ok", "", "text"), ("ok", None, "")]
    df = spark.createDataFrame(rows, "title string, redirect_title string, text string")
    got = [r[0] for r in df.select(F.coalesce(is_valid_revision(), F.lit(False))).collect()]
    assert got == [True, False, False, False, False, False, True]


def test_sizes_sum_to_exploded_rows_and_sql_agrees(spark, sf001):
    totals = articles.corpus_word_totals(spark, sf001).first()
    assert totals["total_words"] == articles.explode_words(spark, sf001).count()
    api = articles.article_word_counts(spark, sf001)
    sql = articles.word_counts_sql(spark, sf001)
    assert api.exceptAll(sql).count() == 0 and sql.exceptAll(api).count() == 0
    assert api.agg(F.sum("counts")).first()[0] == totals["total_words"]


def test_approximate_vocabulary_within_five_percent(spark, sf001):
    exact = articles.distinct_words(spark, sf001).count()
    approx = articles.approx_vocabulary_size(spark, sf001).first()[0]
    assert abs(approx - exact) <= 0.05 * exact


def test_top_words_are_ranked_prefix_of_counts(spark, sf001):
    top = articles.article_top_words(spark, sf001).orderBy("rank").collect()
    counts = articles.article_word_counts(spark, sf001).orderBy(F.desc("counts"), "word") \
        .limit(5).collect()
    assert [(r["word"], r["counts"]) for r in top] == [(r["word"], r["counts"]) for r in counts]
    assert [r["rank"] for r in top] == list(range(1, len(top) + 1))


def test_tokens_match_python_on_random_text(spark):
    import random
    import re as regex
    rng = random.Random(17)
    alphabet = ("abcXYZ019_ ,.;'-\n\t[]{}=#" "ÀÉÎÕÜßàéîõüÿ" "ΑΒΣΩαβσςω" "АБЖЯабжя" "İıſKﬁ")
    texts = ["".join(rng.choice(alphabet) for _ in range(rng.randint(0, 60)))
             for _ in range(400)]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "id int, t string")
    got = {r["id"]: r["w"] for r in df.select("id", raw_tokens(lower_text("t")).alias("w"))
           .collect()}
    for i, text in enumerate(texts):
        assert got[i] == regex.findall(r"[A-Za-z0-9_]+", text.lower()), text
