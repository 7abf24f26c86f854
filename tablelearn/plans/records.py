"""Record-level jobs: people, edit counters, ratings and the stop-word file.

These show filtering on plain and nested fields, averaging, imposing a declared schema with
field metadata and shaping interaction records. Feed copies (equal person_id) are removed
after the filters, so only the qualifying rows are shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablelearn.operators.dedupe import drop_copies
from tablelearn.session import fresh_path
from tablelearn.sources.tables import (
    read_edit_stats, read_people, read_ratings, read_stop_words, write_table,
)

# The declared edit-counter schema: a title that must be present and carries its language.
EDIT_COUNTS_SCHEMA = T.StructType([
    T.StructField("title", T.StringType(), nullable=False, metadata={"language": "English"}),
    T.StructField("number_of_edits", T.LongType(), nullable=True),
    T.StructField("redacted", T.BooleanType(), nullable=True),
])


def people_older_than(spark: SparkSession, root: str, age: int = 30) -> DataFrame:
    """People older than ``age``; a null age never qualifies."""
    people = read_people(spark, root).where(F.col("age") > age)
    return drop_copies(people, "person_id", "name", "age")


def people_older_than_30(spark: SparkSession, root: str) -> DataFrame:
    return people_older_than(spark, root, 30)


def people_names_in(spark: SparkSession, root: str, country: str = "USA") -> DataFrame:
    """Names of people whose nested ``address.country`` equals ``country`` exactly."""
    people = read_people(spark, root).where(F.col("address.country") == F.lit(country))
    return drop_copies(people, "person_id", "name")


def people_names_in_usa(spark: SparkSession, root: str) -> DataFrame:
    return people_names_in(spark, root, "USA")


def people_average_age(spark: SparkSession, root: str) -> DataFrame:
    """Mean of the known ages over distinct people, with the head counts."""
    per_person = read_people(spark, root).groupBy("person_id").agg(F.max("age").alias("age"))
    return per_person.agg(F.avg("age").cast("double").alias("avg_age"),
                          F.count(F.lit(1)).alias("people"),
                          F.count("age").alias("with_age"))


def stop_word_list(spark: SparkSession, root: str) -> DataFrame:
    """The stop-word file as a set of distinct lines, exactly as stored."""
    return read_stop_words(spark, root).select("word").distinct()


def ratings_typed(spark: SparkSession, root: str) -> DataFrame:
    """Typed (user, product, rating) records; rows without a rating are left out."""
    ratings = read_ratings(spark, root).where(F.col("rating").isNotNull())
    return ratings.select(F.col("user_id").cast("long"), F.col("product_id").cast("long"),
                          F.col("rating").cast("double"))


def split_edit_counts(edit_stats: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Validate rows against :data:`EDIT_COUNTS_SCHEMA`.

    Returns ``(typed, quarantine)``: rows with a title, cast to the declared schema with the
    title non-nullable and carrying its metadata; and rows with a null title with the reason.
    """
    typed = (edit_stats.where(F.col("title").isNotNull())
             .select(_required("title").cast("string").alias("title"),
                     F.col("number_of_edits").cast("long"), F.col("redacted").cast("boolean"))
             .to(EDIT_COUNTS_SCHEMA))
    quarantine = (edit_stats.where(F.col("title").isNull())
                  .withColumn("reason", F.lit("null title")))
    return typed, quarantine


def edit_stats_typed(spark: SparkSession, root: str) -> DataFrame:
    """Impose the declared edit-count schema; quarantine rows that break it; write both."""
    typed, quarantine = split_edit_counts(read_edit_stats(spark, root))
    write_table(quarantine, fresh_path(spark, "edit_stats_quarantine"))
    written = write_table(typed, fresh_path(spark, "edit_stats_typed"))
    # Parquet reads every column back as nullable; re-assert the declared schema (a null title
    # now would mean a corrupted file and raises).
    return written.select(_required("title").alias("title"), "number_of_edits",
                          "redacted").to(EDIT_COUNTS_SCHEMA)


def _required(name: str):
    """``name`` declared non-nullable: a null raises instead of passing through."""
    return F.coalesce(F.col(name), F.raise_error(F.lit(f"null {name} in a required field")),
                      F.lit(""))
