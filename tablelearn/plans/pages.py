"""Jobs that bring the revisions of a page, or of a title, together.

One page can hold a tenth of all revisions. Its rows are reduced before every shuffle: to the newest
one, to counts by word, or to the ten best words of each task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablelearn.functions.text import PARSE_ERROR_TITLE, is_valid_revision, lower_text
from tablelearn.operators.dedupe import drop_copies
from tablelearn.plans.articles import kept_token_rows, valid_texts
from tablelearn.session import fresh_path
from tablelearn.sources.tables import (
    read_edit_stats, read_revisions, read_stop_words, write_table,
)


def newest_revisions(revisions: DataFrame) -> DataFrame:
    """The newest valid revision of every page, by ``ts`` and then ``rev_id``; a revision without
    a time is older than any other.

    The winners are found from narrow columns, with one row per page and task in the shuffle; only
    then are their texts fetched.
    """
    valid = revisions.where(is_valid_revision())
    winners = valid.groupBy("page_id").agg(F.max(F.struct("ts", "rev_id")).alias("newest")) \
        .select("newest.rev_id")
    return drop_copies(valid.join(winners, "rev_id"), "page_id", "rev_id", "title", "ts", "text")


def keywords(tokens: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` words that set each page apart, from one row ``(page_id, word)`` per occurrence.

    A word scores its occurrences on the page times the logarithm of how rare it is among the pages;
    equal scores go by the word.
    """
    counts = tokens.groupBy("page_id", "word").agg(F.count(F.lit(1)).alias("occurrences"))
    counts = write_table(counts, fresh_path(tokens.sparkSession, "page_word_counts"))
    pages = counts.select("page_id").distinct().count()
    spread = counts.groupBy("word").agg(F.count(F.lit(1)).alias("pages_with_word"))
    rarity = F.log(F.lit(pages + 1) / (F.col("pages_with_word") + F.lit(1)))
    scored = counts.join(spread, "word").withColumn(
        "score", F.round(F.col("occurrences") * rarity, 6))
    best = Window.partitionBy("page_id").orderBy(F.desc("score"), F.asc("word"))
    # Spark applies the limit in every task before it brings a page's rows together.
    return scored.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select(
        "page_id", "rank", "word", "occurrences", "pages_with_word", "score")


def plain_title(title: Column | str) -> Column:
    """A title without outer spaces and case, for comparing titles of different sources."""
    return lower_text(F.trim(title))


def reconciled_edits(edit_stats: DataFrame, revisions: DataFrame) -> DataFrame:
    """Per title of either side, the reported number of edits, the revisions found and the
    difference."""
    reported = (drop_copies(edit_stats).where(F.col("title").isNotNull())
                .groupBy(plain_title("title").alias("title"))
                .agg(F.sum("number_of_edits").alias("reported_edits")))
    titled = revisions.where(F.col("title") != F.lit(PARSE_ERROR_TITLE))
    found = (drop_copies(titled, "rev_id", "title").groupBy(plain_title("title").alias("title"))
             .agg(F.count(F.lit(1)).alias("found_revisions")))
    both = reported.join(found, "title", "full_outer").withColumn(
        "found_revisions", F.coalesce("found_revisions", F.lit(0)))
    return both.select("title", "reported_edits", "found_revisions",
                       (F.col("reported_edits") - F.col("found_revisions")).alias("difference"))


def latest_articles(spark: SparkSession, root: str) -> DataFrame:
    """The newest readable revision of every page, with its text."""
    return newest_revisions(read_revisions(spark, root))


def page_keywords(spark: SparkSession, root: str) -> DataFrame:
    """The ten words of every page that are frequent there and rare on other pages."""
    return keywords(kept_token_rows(valid_texts(read_revisions(spark, root), "page_id"),
                                    read_stop_words(spark, root), "page_id"))


def edit_count_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Edits reported per title against the revisions that the dump holds."""
    return reconciled_edits(read_edit_stats(spark, root), read_revisions(spark, root))
