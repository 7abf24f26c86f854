"""Streaming jobs over a feed built here, stopped and restarted between arrivals."""

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from tablelearn.plans.articles import clean_article_rows
from tablelearn.sources.tables import REVISIONS_SCHEMA
from tablelearn.streaming import articles as streaming


def _rows():
    # Made-up revisions: a feed repeat, a parse error, a redirect, a null text and a row
    # that arrives months after its revision time.
    t0 = dt.datetime(2024, 1, 1)
    later = dt.datetime(2024, 6, 1)
    return [
        (1, 10, "Alpha", None, t0, t0, "The quick brown fox jumps over the lazy dog"),
        (2, 10, "Alpha", None, t0 + dt.timedelta(days=1), t0 + dt.timedelta(days=1),
         "Brown dogs and brown foxes"),
        (2, 10, "Alpha", None, t0 + dt.timedelta(days=1), t0 + dt.timedelta(days=1),
         "Brown dogs and brown foxes"),
        (3, 11, "<PARSE ERROR>", None, t0, t0 + dt.timedelta(days=2), "junk text"),
        (4, 12, "Beta", "Alpha", t0, t0 + dt.timedelta(days=2), "#REDIRECT [[Alpha]]"),
        (5, 13, "Gamma", None, t0, t0 + dt.timedelta(days=3), None),
        (6, 14, "Delta", None, t0 - dt.timedelta(days=90), later, "Late Quick Foxes Über"),
    ]


def test_restarts_give_batch_results(spark):
    work = tempfile.mkdtemp(prefix="feed-")
    rows = _rows()
    stops = spark.createDataFrame([("the",), ("and",), ("over",)], "word string")
    landing = os.path.join(work, "landing")
    outputs = {name: os.path.join(work, name) for name in ("wc", "clean", "audit")}
    for i, part in enumerate((rows[:3], rows[3:5], rows[5:])):
        spark.createDataFrame(part, REVISIONS_SCHEMA).write.parquet(f"{landing}/a{i}")
        glob = f"{landing}/a*"
        streaming.start_word_counts(spark, glob, stops, outputs["wc"],
                                    outputs["wc"] + "_ck").awaitTermination()
        streaming.start_clean_articles(spark, glob, outputs["clean"],
                                       outputs["clean"] + "_ck").awaitTermination()
        streaming.start_dump_audit(spark, glob, outputs["audit"],
                                   outputs["audit"] + "_ck").awaitTermination()
    batch = spark.createDataFrame(rows, REVISIONS_SCHEMA)
    got = streaming.read_word_counts(spark, outputs["wc"])
    want = article_word_counts_df_from(batch, stops)
    assert sorted(got.collect()) == sorted(want.collect())
    clean = spark.read.parquet(outputs["clean"])
    assert sorted(clean.collect()) == sorted(clean_article_rows(batch).collect())
    audit = streaming.read_dump_audit(spark, outputs["audit"])
    totals = audit.agg(*[F.sum(c) for c in ("revisions", "parse_errors", "redirects",
                                            "null_text", "valid")]).first()
    assert tuple(totals) == (6, 1, 1, 1, 3)
    assert audit.where(F.col("day") == dt.date(2023, 10, 3)).first()["valid"] == 1


def article_word_counts_df_from(revisions, stops):
    from tablelearn.plans.articles import count_words, kept_token_rows, valid_texts
    return count_words(kept_token_rows(valid_texts(revisions), stops))


def test_overlapping_files_of_one_landing_lose_no_row(spark):
    work = tempfile.mkdtemp(prefix="overlap-")
    rows = [r for r in _rows() if r[0] in (1, 2, 6)]
    for name, part in (("a", [rows[0], rows[-1]]), ("b", rows[1:3])):
        spark.createDataFrame(part, REVISIONS_SCHEMA).coalesce(1).write.parquet(
            f"{work}/landing/{name}")
    streaming.start_clean_articles(spark, f"{work}/landing/*", f"{work}/out",
                                   f"{work}/state").awaitTermination()
    assert sorted(r.rev_id for r in spark.read.parquet(f"{work}/out").collect()) == [1, 2, 6]


def test_compacted_changelog_reads_the_same(spark):
    work = tempfile.mkdtemp(prefix="changelog-")
    log = os.path.join(work, "log")
    spark.createDataFrame([("a", 1, 0), ("b", 2, 0), ("a", 3, 1)],
                          "word string, counts long, batch_id long").write.parquet(log)
    compacted = streaming.compact_changelog(spark, log, ["word"], os.path.join(work, "compact"))
    assert sorted(compacted.select("word", "counts").collect()) == [("a", 3), ("b", 2)]
    assert {r[0] for r in compacted.select("batch_id").collect()} == {1}
    assert sorted(streaming.read_word_counts(spark, os.path.join(work, "compact")).collect()) \
        == [("a", 3), ("b", 2)]


def test_sized_conf_scales_partitions():
    from tablelearn.session import sized_conf
    small = sized_conf(10 * 1024 ** 2, 8)
    large = sized_conf(100 * 1024 ** 4, 8000)
    assert small["spark.sql.shuffle.partitions"] == "24"
    assert int(large["spark.sql.shuffle.partitions"]) == 409600
