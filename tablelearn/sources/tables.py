"""Declared schemas and readers for the input tables, and a writer for results.

Every input is one Parquet table per name under a root folder (``<root>/<name>.parquet``).
Reading with the declared schema, rather than inferring it, pins column types and lets the
Parquet scan prune every column a job does not use.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

REVISIONS_SCHEMA = T.StructType([
    T.StructField("rev_id", T.LongType()),
    T.StructField("page_id", T.LongType()),
    T.StructField("title", T.StringType()),
    T.StructField("redirect_title", T.StringType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("ingested_at", T.TimestampType()),
    T.StructField("text", T.StringType()),
])

STOP_WORDS_SCHEMA = T.StructType([T.StructField("word", T.StringType())])

EDIT_STATS_SCHEMA = T.StructType([
    T.StructField("title", T.StringType()),
    T.StructField("number_of_edits", T.LongType()),
    T.StructField("redacted", T.BooleanType()),
    T.StructField("language", T.StringType()),
])

PEOPLE_SCHEMA = T.StructType([
    T.StructField("person_id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("age", T.LongType()),
    T.StructField("address", T.StructType([
        T.StructField("city", T.StringType()),
        T.StructField("country", T.StringType()),
    ])),
])

RATINGS_SCHEMA = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("product_id", T.LongType()),
    T.StructField("rating", T.DoubleType()),
    T.StructField("rated_at", T.TimestampType()),
])

# A sparse vector stored as a struct: slots listed in ``indices`` hold ``values``; others are 0.
SPARSE_VECTOR_TYPE = T.StructType([
    T.StructField("size", T.IntegerType()),
    T.StructField("indices", T.ArrayType(T.IntegerType())),
    T.StructField("values", T.ArrayType(T.DoubleType())),
])

SPECIMENS_SCHEMA = T.StructType([
    T.StructField("specimen_id", T.LongType()),
    T.StructField("features", SPARSE_VECTOR_TYPE),
    T.StructField("label", T.DoubleType()),
])

_SCHEMAS = {
    "article_revisions": REVISIONS_SCHEMA,
    "stop_words": STOP_WORDS_SCHEMA,
    "edit_stats": EDIT_STATS_SCHEMA,
    "people": PEOPLE_SCHEMA,
    "ratings": RATINGS_SCHEMA,
    "specimens": SPECIMENS_SCHEMA,
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read ``<root>/<name>.parquet`` with its declared schema when one exists."""
    reader = spark.read
    schema = _SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(root, name))


def read_revisions(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "article_revisions")


def read_stop_words(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "stop_words")


def read_edit_stats(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "edit_stats")


def read_people(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "people")


def read_ratings(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "ratings")


def read_specimens(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "specimens")


def write_table(df: DataFrame, path: str, mode: str = "errorifexists") -> DataFrame:
    """Write ``df`` as Parquet at ``path`` and return the written table read back.

    Reading the written files back cuts the lineage: later consumers start from durable files
    instead of recomputing the job, which also makes them immune to lost executors.
    """
    df.write.mode(mode).parquet(path)
    return df.sparkSession.read.parquet(path)
