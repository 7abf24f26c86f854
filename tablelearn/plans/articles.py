"""The article-dump text jobs: audit, clean, tokenise, filter and count words.

Data flow of the word count, the central job::

    scan(rev_id, title, redirect_title, text)   filters pushed into the Parquet scan
      -> keep valid revisions
      -> drop feed copies (partial hash aggregate, shuffle on (rev_id, text))
      -> lower, split, explode, token filter    one whole-stage-codegen span
      -> partial count per word -> shuffle on word -> final count

A stop-word file of ordinary length becomes part of the token filter itself, so no token is joined and
no list of words is taken apart; one with more than ``LISTED_STOP_WORDS`` lines is removed by joins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablelearn.functions.dates import format_utc_date
from tablelearn.functions.text import (
    PARSE_ERROR_TITLE, is_kept_word, is_valid_revision, kept_words,
    lower_text, raw_tokens, unicode_tokens,
)
from tablelearn.operators.dedupe import drop_copies
from tablelearn.session import fresh_path
from tablelearn.sources.tables import read_revisions, read_stop_words, write_table

# Up to so many distinct stop words are compared inside the token filter.
LISTED_STOP_WORDS = 10_000

# ---------------------------------------------------------------------------------------------
# Building blocks over DataFrames
# ---------------------------------------------------------------------------------------------


def stop_word_set(stop_words: DataFrame) -> DataFrame:
    """The stop-word file as a set of distinct lines, exactly as stored."""
    return stop_words.select("word").distinct()


def listed_stop_words(stop_words: DataFrame, limit: int = LISTED_STOP_WORDS) -> list[str] | None:
    """The distinct stop words in order, or None if there are more than ``limit``."""
    rows = stop_word_set(stop_words).limit(limit + 1).collect()
    return None if len(rows) > limit else sorted(row.word for row in rows if row.word is not None)


def valid_texts(revisions: DataFrame, *extra: str) -> DataFrame:
    """One row per valid revision: ``rev_id``, any ``extra`` columns and ``text``."""
    return drop_copies(revisions.where(is_valid_revision()), "rev_id", *extra, "text")


def kept_token_rows(texts: DataFrame, stop_words: DataFrame, *keys: str,
                    listed: int = LISTED_STOP_WORDS) -> DataFrame:
    """One row of ``keys`` (``rev_id`` by default) and ``word`` per kept token occurrence."""
    keys = keys or ("rev_id",)
    tokens = texts.select(*keys, F.explode(raw_tokens(lower_text("text"))).alias("word"))
    stops = listed_stop_words(stop_words, listed)
    if stops is not None:
        return tokens.where(is_kept_word("word", stops))
    return tokens.where(is_kept_word("word")).join(stop_word_set(stop_words), "word", "left_anti") \
        .select(*keys, "word")


def kept_word_lists(texts: DataFrame, stop_words: DataFrame,
                    listed: int = LISTED_STOP_WORDS) -> DataFrame:
    """``(rev_id, words, n_tokens)``: each text's kept tokens in order with repeats, never null,
    and the number of all its tokens."""
    stops = listed_stop_words(stop_words, listed)
    if stops is not None:
        tokens = F.coalesce(raw_tokens(lower_text("text")), F.array().cast("array<string>"))
        return texts.select("rev_id", tokens.alias("tokens")).select(
            "rev_id", kept_words("tokens", stops).alias("words"),
            F.size("tokens").cast("int").alias("n_tokens"))
    tokens = texts.select("rev_id", F.posexplode_outer(raw_tokens(lower_text("text")))
                          .alias("pos", "word"))
    marked = tokens.join(stop_word_set(stop_words).withColumn("is_stop", F.lit(True)), "word",
                         "left")
    kept = is_kept_word("word") & F.col("is_stop").isNull()
    # Tokens that go are null here, and the list leaves nulls out; each list is bounded by one text.
    pairs = F.collect_list(F.when(kept, F.struct("pos", "word")))
    return marked.groupBy("rev_id").agg(F.array_sort(pairs)["word"].alias("words"),
                                        F.count("word").cast("int").alias("n_tokens"))


def count_words(token_rows: DataFrame) -> DataFrame:
    """``(word, counts)`` over rows of ``word``; partial counts are combined before the shuffle."""
    return token_rows.groupBy("word").agg(F.count(F.lit(1)).alias("counts"))


def revision_flags(revisions: DataFrame) -> DataFrame:
    """One row per rev_id with its delivered copies and quality flags, from narrow columns."""
    title, redirect, text = F.col("title"), F.col("redirect_title"), F.col("text")
    return revisions.groupBy("rev_id").agg(
        F.count(F.lit(1)).alias("copies"),
        F.max((title == F.lit(PARSE_ERROR_TITLE)).cast("int")).alias("parse_error"),
        F.max(redirect.isNotNull().cast("int")).alias("redirect"),
        F.max(title.isNull().cast("int")).alias("null_title"),
        F.max(text.isNull().cast("int")).alias("null_text"),
        F.max(F.coalesce(is_valid_revision(), F.lit(False)).cast("int")).alias("valid"),
    )


def clean_article_rows(revisions: DataFrame) -> DataFrame:
    """Valid revisions once each, with the UTC date as ``MM/dd/yyyy`` and lower-cased text."""
    return formatted_articles(drop_copies(revisions.where(is_valid_revision()),
                                          "rev_id", "page_id", "title", "ts", "text"))


def formatted_articles(valid: DataFrame) -> DataFrame:
    """The columns of the cleaned article table, row by row."""
    return valid.select("rev_id", "page_id", "title", format_utc_date("ts").alias("date"),
                        lower_text("text").alias("text"))


# ---------------------------------------------------------------------------------------------
# Jobs
# ---------------------------------------------------------------------------------------------


def article_word_counts(spark: SparkSession, root: str) -> DataFrame:
    """Count every kept word of the valid revisions and write the word-count table."""
    counts = count_words(kept_token_rows(valid_texts(read_revisions(spark, root)),
                                         read_stop_words(spark, root)))
    return write_table(counts, fresh_path(spark, "article_word_counts"))


def article_word_counts_df(spark: SparkSession, root: str) -> DataFrame:
    """The word counts as a lazy DataFrame, without writing them. Stop words are removed by
    a join."""
    return count_words(kept_token_rows(valid_texts(read_revisions(spark, root)),
                                       read_stop_words(spark, root), listed=0))


def article_top_words(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """The ``k`` most frequent kept words, ties broken by word: ``(rank, word, counts)``."""
    top = article_word_counts_df(spark, root).orderBy(F.desc("counts"), F.asc("word")).limit(k)
    # The ranking window sees at most k rows.
    ranked = Window.orderBy(F.desc("counts"), F.asc("word"))
    return top.select(F.row_number().over(ranked).cast("int").alias("rank"), "word", "counts")


def word_counts_sql(spark: SparkSession, root: str) -> DataFrame:
    """The word count as a SQL statement over a named view of kept tokens."""
    tokens = kept_token_rows(valid_texts(read_revisions(spark, root)),
                             read_stop_words(spark, root))
    tokens.select("word").createOrReplaceTempView("kept_words")
    return spark.sql("SELECT word, COUNT(word) AS counts FROM kept_words GROUP BY word")


def distinct_words(spark: SparkSession, root: str) -> DataFrame:
    """The vocabulary. Feed copies cannot add words, so no copy removal is needed here."""
    revisions = read_revisions(spark, root) \
        .where(is_valid_revision()).select("rev_id", "text")
    return kept_token_rows(revisions, read_stop_words(spark, root)).select("word").distinct()


def approx_vocabulary_size(spark: SparkSession, root: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of the vocabulary size (relative standard deviation ``rsd``).

    Repeated rows and words cannot move the sketch, so copies are not removed: one scan, one
    tiny sketch per task, no shuffle of the data.
    """
    revisions = read_revisions(spark, root) \
        .where(is_valid_revision()).select("rev_id", "text")
    tokens = kept_token_rows(revisions, read_stop_words(spark, root))
    return tokens.agg(F.approx_count_distinct("word", rsd).cast("double")
                      .alias("approx_distinct_words"))


def article_words(spark: SparkSession, root: str) -> DataFrame:
    """Per valid revision, its kept words in order; written as the per-revision word table."""
    lists = kept_word_lists(valid_texts(read_revisions(spark, root)), read_stop_words(spark, root))
    table = lists.select("rev_id", "words", F.size("words").cast("int").alias("n_words"))
    return write_table(table, fresh_path(spark, "article_words"))


def article_words_df(spark: SparkSession, root: str) -> DataFrame:
    lists = kept_word_lists(valid_texts(read_revisions(spark, root)), read_stop_words(spark, root))
    return lists.select("rev_id", "words", F.size("words").cast("int").alias("n_words"))


def corpus_word_totals(spark: SparkSession, root: str) -> DataFrame:
    """Kept tokens, distinct words, valid revisions and revisions with at least one word.

    One pass: every kept word occurrence (and one placeholder row per revision without words)
    is grouped by word with partial counts before the shuffle; the word groups then give the
    vocabulary size, and the first-position rows count the revisions.
    """
    words = article_words_df(spark, root)
    occurrences = words.select(F.posexplode_outer("words").alias("pos", "word"))
    per_word = occurrences.groupBy("word").agg(
        F.count("word").alias("occurrences"),
        F.count_if(F.col("pos").isNull() | (F.col("pos") == 0)).alias("revisions"),
        F.count_if(F.col("pos") == 0).alias("revisions_with_words"))
    totals = per_word.agg(
        F.coalesce(F.sum("occurrences"), F.lit(0)).cast("long").alias("total_words"),
        F.count("word").alias("distinct_words"),
        F.coalesce(F.sum("revisions"), F.lit(0)).cast("long").alias("revisions"),
        F.coalesce(F.sum("revisions_with_words"), F.lit(0)).cast("long")
        .alias("revisions_with_words"))
    return totals


def explode_words(spark: SparkSession, root: str) -> DataFrame:
    """One row per kept word occurrence with its 0-based position in the revision's list."""
    return article_words_df(spark, root).select(
        "rev_id", F.posexplode("words").alias("pos", "word")).select(
        "rev_id", F.col("pos").cast("int").alias("pos"), "word")


def first_words(spark: SparkSession, root: str) -> DataFrame:
    """The first and second kept word of every valid revision (null past the end)."""
    return article_words_df(spark, root).select(
        "rev_id", F.get("words", 0).alias("first_word"), F.get("words", 1).alias("second_word"))


def stop_word_hits(spark: SparkSession, root: str) -> DataFrame:
    """How many token occurrences each stop-word line removed from the valid revisions."""
    texts = valid_texts(read_revisions(spark, root))
    stops = read_stop_words(spark, root)
    tokens = texts.select(F.explode(raw_tokens(lower_text("text"))).alias("word"))
    return tokens.join(stop_word_set(stops), "word", "left_semi").groupBy("word").agg(F.count(F.lit(1)).alias("hits"))


def unicode_word_counts(spark: SparkSession, root: str) -> DataFrame:
    """Word counts with Unicode tokens, so accented, Greek and Cyrillic words stay whole."""
    texts = valid_texts(read_revisions(spark, root))
    stops = read_stop_words(spark, root)
    tokens = texts.select(F.explode(unicode_tokens(lower_text("text"))).alias("word"))
    return count_words(tokens.where(is_kept_word("word"))
                       .join(stop_word_set(stops), "word", "left_anti"))


def article_dump_audit(spark: SparkSession, root: str) -> DataFrame:
    """One-row quality audit of the dump: copies, parse errors, redirects, missing text, valid."""
    revisions = read_revisions(spark, root).select("rev_id", "title", "redirect_title", "text")
    flags = revision_flags(revisions)
    total = F.count(F.lit(1))
    audit = flags.agg(
        F.sum("copies").alias("delivered_rows"), total.alias("total_rows"),
        F.sum("parse_error").alias("parse_errors"), F.sum("redirect").alias("with_redirect"),
        F.sum("null_title").alias("null_title"), F.sum("null_text").alias("null_text"),
        F.sum("valid").alias("valid_rows"))
    n = F.col("total_rows")
    return audit.select(
        F.coalesce("delivered_rows", F.lit(0)).cast("long").alias("delivered_rows"),
        n.alias("total_rows"),
        (F.coalesce("delivered_rows", F.lit(0)) - n).cast("long").alias("repeated_rows"),
        F.coalesce("parse_errors", F.lit(0)).cast("long").alias("parse_errors"),
        F.try_divide(F.col("parse_errors").cast("double"), n).alias("parse_error_rate"),
        F.coalesce("with_redirect", F.lit(0)).cast("long").alias("with_redirect"),
        (n - F.coalesce("with_redirect", F.lit(0))).cast("long").alias("without_redirect"),
        F.coalesce("null_title", F.lit(0)).cast("long").alias("null_title"),
        F.coalesce("null_text", F.lit(0)).cast("long").alias("null_text"),
        F.coalesce("valid_rows", F.lit(0)).cast("long").alias("valid_rows"))


def page_revision_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per page: distinct revisions, valid ones, parse errors, redirects and the first and
    last revision time.

    Revisions are first reduced to one row per rev_id (narrow columns, no text), then grouped by
    page with partial aggregates before the shuffle, so a page holding a large share of the dump
    costs one row per task.
    """
    revisions = read_revisions(spark, root).select("rev_id", "page_id", "title",
                                                   "redirect_title", "ts", "text")
    per_rev = revisions.groupBy("rev_id").agg(
        F.max("page_id").alias("page_id"), F.max("ts").alias("ts"),
        F.max(F.coalesce(is_valid_revision(), F.lit(False)).cast("int")).alias("valid"),
        F.max((F.col("title") == F.lit(PARSE_ERROR_TITLE)).cast("int")).alias("parse_error"),
        F.max(F.col("redirect_title").isNotNull().cast("int")).alias("redirect"))
    return per_rev.groupBy("page_id").agg(
        F.count(F.lit(1)).alias("revisions"),
        F.sum("valid").cast("long").alias("valid_revisions"),
        F.coalesce(F.sum("parse_error"), F.lit(0)).cast("long").alias("parse_errors"),
        F.sum("redirect").cast("long").alias("redirects"),
        F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"))


def parse_error_rate(spark: SparkSession, root: str) -> DataFrame:
    """Share of distinct revisions whose title is the parser's error marker."""
    revisions = read_revisions(spark, root).select("rev_id", "title")
    per_rev = revisions.groupBy("rev_id").agg(
        F.max((F.col("title") == F.lit(PARSE_ERROR_TITLE)).cast("int")).alias("parse_error"))
    out = per_rev.agg(F.count(F.lit(1)).alias("total_rows"),
                      F.coalesce(F.sum("parse_error"), F.lit(0)).cast("long").alias("parse_errors"))
    return out.select("total_rows", "parse_errors",
                      F.try_divide(F.col("parse_errors").cast("double"), F.col("total_rows"))
                      .alias("parse_error_rate"))


def redirect_breakdown(spark: SparkSession, root: str) -> DataFrame:
    """Distinct revisions counted by whether they carry a redirect target."""
    revisions = read_revisions(spark, root).select("rev_id", "redirect_title")
    per_rev = revisions.groupBy("rev_id").agg(
        F.max(F.col("redirect_title").isNotNull()).alias("has_redirect"))
    return per_rev.groupBy("has_redirect").agg(F.count(F.lit(1)).alias("count"))


def article_dates(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct revision with its timestamp and UTC date as ``MM/dd/yyyy``."""
    revisions = drop_copies(read_revisions(spark, root), "rev_id", "ts")
    return revisions.select("rev_id", "ts", format_utc_date("ts").alias("date"))


def lower_text_job(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct revision's text, lower-cased."""
    revisions = drop_copies(read_revisions(spark, root), "rev_id", "text")
    return revisions.select("rev_id", lower_text("text").alias("lower_text"))


def tokenize_text(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct revision's raw tokens: lower-cased text split at non-word runs."""
    revisions = drop_copies(read_revisions(spark, root), "rev_id", "text")
    tokens = revisions.select("rev_id", raw_tokens(lower_text("text")).alias("tokens"))
    return tokens.select("rev_id", "tokens",
                         F.when(F.col("tokens").isNotNull(), F.size("tokens")).cast("int")
                         .alias("n_tokens"))


def filter_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Each revision with text: its kept tokens and how many tokens the filter removed."""
    texts = drop_copies(read_revisions(spark, root).where(F.col("text").isNotNull()),
                        "rev_id", "text")
    lists = kept_word_lists(texts, read_stop_words(spark, root))
    return lists.select("rev_id", F.col("words").alias("kept"),
                        (F.col("n_tokens") - F.size("words")).cast("int").alias("removed"))


def clean_articles(spark: SparkSession, root: str) -> DataFrame:
    """Write the cleaned article table: valid revisions once, dated and lower-cased."""
    table = clean_article_rows(read_revisions(spark, root))
    return write_table(table, fresh_path(spark, "clean_articles"))


def head_articles(spark: SparkSession, root: str, n: int = 5) -> DataFrame:
    """The ``n`` revisions with the smallest rev_id, ranked 1 to n."""
    heads = (drop_copies(read_revisions(spark, root), "rev_id", "title", "redirect_title", "ts")
             .orderBy("rev_id").limit(n))
    # The ranking window sees at most n rows.
    return heads.select(F.row_number().over(Window.orderBy("rev_id")).cast("int").alias("rank"),
                        "rev_id", "title", "redirect_title", "ts")
