"""The vocabulary as data: numbered words for sparse vectors, and daily summaries that merge."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablelearn.functions.dates import utc_date
from tablelearn.functions.text import is_valid_revision
from tablelearn.operators.ranking import rank_by_order
from tablelearn.plans.articles import article_words, kept_token_rows
from tablelearn.session import fresh_path
from tablelearn.sources.tables import read_revisions, read_stop_words, write_table

# A summary has 2^16 registers of one byte: estimates have a standard error of 0.4%.
SUMMARY_REGISTERS_LOG2 = 16


def word_slots(words: DataFrame) -> DataFrame:
    """``word`` and ``slot`` of every distinct word of ``words(rev_id, words)``, numbered from 0 in
    ascending order, as a written table."""
    distinct = words.select(F.explode("words").alias("word")).distinct()
    slots = rank_by_order(distinct, "word", rank_col="slot") \
        .select("word", F.col("slot").cast("int").alias("slot"))
    return write_table(slots, fresh_path(words.sparkSession, "vocabulary"))


def _word_counts(words: DataFrame) -> DataFrame:
    """``rev_id``, ``word`` and ``n`` for each distinct word of a list, counted as runs of the sorted
    list so that no occurrence leaves its task; an empty list gives one row without a word."""
    def start(word: Column, at: Column) -> Column:
        return F.when((at == 0) | (word != F.get("words", at - 1)), at)

    runs = words.select("rev_id", F.sort_array("words").alias("words")).select(
        "rev_id", "words", F.filter(F.transform("words", start), F.isnotnull).alias("starts"))
    return runs.select("rev_id", F.explode_outer(F.transform("starts", lambda first, run: F.struct(
        F.get("words", first).alias("word"),
        (F.coalesce(F.get("starts", run + 1), F.size("words")) - first).alias("n")))).alias("run")) \
        .select("rev_id", "run.word", "run.n")


def term_vectors(words: DataFrame, slots: DataFrame) -> DataFrame:
    """``rev_id`` and its word counts as a sparse vector ``size``, ``indices``, ``values`` over the
    vocabulary ``slots``; no words give empty arrays."""
    size = slots.count()
    # Both groupings below use this one shuffle.
    counts = _word_counts(words).join(slots, "word", "left").select("rev_id", "slot", "n") \
        .repartition("rev_id").groupBy("rev_id", "slot").agg(F.sum("n").cast("double").alias("n"))
    # An absent word has no slot, and the list leaves it out; a list is bounded by one text.
    entry = F.when(F.col("slot").isNotNull(), F.struct("slot", "n"))
    return (counts.groupBy("rev_id").agg(F.array_sort(F.collect_list(entry)).alias("entries"))
            .select("rev_id", F.lit(size).alias("size"), F.col("entries.slot").alias("indices"),
                    F.col("entries.n").alias("values")))


def day_summaries(revisions: DataFrame, stop_words: DataFrame) -> DataFrame:
    """One mergeable summary of the kept words of each UTC day: ``day`` and ``summary``.

    Words that come again can't change a summary, so copies of revisions needn't be removed, and
    late revisions may be summarised on their own: several summaries of a day merge.
    """
    dated = revisions.where(is_valid_revision() & F.col("ts").isNotNull()) \
        .select(utc_date("ts").alias("day"), "text")
    return kept_token_rows(dated, stop_words, "day").groupBy("day").agg(
        F.hll_sketch_agg("word", F.lit(SUMMARY_REGISTERS_LOG2)).alias("summary"))


def vocabulary_sizes(summaries: DataFrame) -> DataFrame:
    """Per day, the estimated number of distinct words of that day, of the 30 days up to it and of
    all days up to it. Only summaries are read, never a text."""
    merged = summaries.groupBy("day").agg(F.hll_union_agg("summary").alias("summary")) \
        .withColumn("number", F.unix_date("day"))

    def estimate(summary: Column) -> Column:
        return F.hll_sketch_estimate(summary).cast("double")

    # One window over the calendar: at any size of the dump it has one small row per day.
    by_day = Window.orderBy("number")
    spans = {"words_30_days": by_day.rangeBetween(-29, 0),
             "words_to_date": by_day.rangeBetween(Window.unboundedPreceding, 0)}
    return merged.select("day", estimate(F.col("summary")).alias("words_day"), *[
        estimate(F.hll_union_agg("summary").over(span)).alias(name)
        for name, span in spans.items()])


def article_term_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Every valid revision as a sparse vector of word counts over the corpus vocabulary."""
    words = article_words(spark, root)
    return term_vectors(words, word_slots(words))


def vocabulary_by_day(spark: SparkSession, root: str) -> DataFrame:
    """The vocabulary of every day, of its last 30 days and to date, from stored summaries."""
    summaries = day_summaries(read_revisions(spark, root), read_stop_words(spark, root))
    return vocabulary_sizes(write_table(summaries, fresh_path(spark, "day_summaries")))
