"""Streaming versions of the article jobs: running word counts, an append-only cleaned
article table and a per-day quality audit.

The feed lands as Parquet files in a folder, in arrival (``ingested_at``) order. Each job:

* reads the folder as a file stream with the declared revision schema;
* drops feed repeats with ``dropDuplicates(rev_id, ingested_at)`` under a watermark on
  ``ingested_at``, so the de-duplication state is bounded by the watermark delay while revision
  time (``ts``) may lag arrival by months without any row being dropped;
* keeps its progress (source offsets and operator state) in a checkpoint folder, so a stopped
  job resumes without losing or repeating input.

Aggregating jobs publish through ``foreachBatch`` into an append-only *changelog*: each
micro-batch appends the groups it changed, tagged with the batch id. A batch that is replayed
after a failure appends the same values under the same id, so readers that keep the latest
row per key (:func:`latest_rows`) see exactly-once results.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tablelearn.functions.dates import utc_date
from tablelearn.functions.text import PARSE_ERROR_TITLE, is_valid_revision
from tablelearn.plans.articles import formatted_articles, count_words, kept_token_rows
from tablelearn.sources.tables import REVISIONS_SCHEMA
from tablelearn.streaming.running import start_query, trigger

# How far ``ingested_at`` may run behind the newest arrival before a repeat can no longer be
# recognised. Feed repeats share their ``ingested_at``, so they are never that far apart.
REPEAT_WATERMARK = "1 day"


def revision_stream(spark: SparkSession, landing: str) -> DataFrame:
    """The landing folder as a stream of revisions, feed repeats removed.

    All files that have landed are read together: their arrival times may overlap by any length,
    and reading them one after another would drop the older rows of a later file as too late.
    """
    stream = spark.readStream.schema(REVISIONS_SCHEMA).parquet(landing)
    return (stream.withWatermark("ingested_at", REPEAT_WATERMARK)
            .dropDuplicates(["rev_id", "ingested_at"]))


def _changelog_writer(output: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch_id", F.lit(batch_id).cast("long")) \
            .write.mode("append").parquet(output)
    return write


def latest_rows(changelog: DataFrame, keys: list[str]) -> DataFrame:
    """The newest row per key of a changelog table (by ``batch_id``)."""
    newest = Window.partitionBy(*keys).orderBy(F.desc("batch_id"))
    return (changelog.withColumn("_n", F.row_number().over(newest))
            .where(F.col("_n") == 1).drop("_n", "batch_id"))


def compact_changelog(spark: SparkSession, changelog: str, keys: list[str], output: str) -> DataFrame:
    """Rewrite a changelog as its latest rows (tagged with the newest batch id) at ``output``.

    A long-running job appends one row per changed key per batch; compacting now and then
    keeps reads proportional to the number of keys. Readers switch to ``output`` afterwards.
    """
    log = spark.read.parquet(changelog)
    newest = log.agg(F.max("batch_id")).first()[0]
    latest = latest_rows(log, keys).withColumn("batch_id", F.lit(newest).cast("long"))
    latest.write.mode("errorifexists").parquet(output)
    return spark.read.parquet(output)


def start_word_counts(spark: SparkSession, landing: str, stop_words: DataFrame, output: str,
                      checkpoint: str, available_now: bool = True,
                      interval: str | None = None,
                      state_partitions: int | None = None) -> StreamingQuery:
    """Maintain word counts of the valid revisions; changed counts go to ``output``."""
    revisions = revision_stream(spark, landing)
    valid = revisions.where(is_valid_revision()).select("rev_id", "text")
    counts = count_words(kept_token_rows(valid, stop_words))
    writer = (counts.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
              .foreachBatch(_changelog_writer(output)))
    return start_query(spark, trigger(writer, available_now, interval), state_partitions)


def read_word_counts(spark: SparkSession, output: str) -> DataFrame:
    """The current word counts from the changelog written by :func:`start_word_counts`."""
    return latest_rows(spark.read.parquet(output), ["word"]).select(
        "word", F.col("counts").cast("long"))


def start_clean_articles(spark: SparkSession, landing: str, output: str, checkpoint: str,
                         available_now: bool = True, interval: str | None = None,
                         state_partitions: int | None = None) -> StreamingQuery:
    """Append cleaned valid revisions to the Parquet table at ``output`` (exactly once)."""
    revisions = revision_stream(spark, landing)
    cleaned = formatted_articles(revisions.where(is_valid_revision()))
    writer = (cleaned.writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint).option("path", output))
    return start_query(spark, trigger(writer, available_now, interval), state_partitions)


def audit_flags(revisions: DataFrame) -> DataFrame:
    """Per-revision day (UTC date of ts) and 0/1 quality flags."""
    title = F.col("title")
    return revisions.select(
        utc_date("ts").alias("day"),
        F.coalesce(title == F.lit(PARSE_ERROR_TITLE), F.lit(False)).cast("long")
        .alias("parse_error"),
        F.col("redirect_title").isNotNull().cast("long").alias("redirect"),
        F.col("text").isNull().cast("long").alias("null_text"),
        F.coalesce(is_valid_revision(), F.lit(False)).cast("long").alias("valid"))


def daily_audit(flags: DataFrame) -> DataFrame:
    return flags.groupBy("day").agg(
        F.count(F.lit(1)).alias("revisions"), F.sum("parse_error").alias("parse_errors"),
        F.sum("redirect").alias("redirects"), F.sum("null_text").alias("null_text"),
        F.sum("valid").alias("valid"))


def start_dump_audit(spark: SparkSession, landing: str, output: str, checkpoint: str,
                     available_now: bool = True, interval: str | None = None,
                     state_partitions: int | None = None) -> StreamingQuery:
    """Running per-day audit of the feed; late revisions update the day they belong to."""
    audit = daily_audit(audit_flags(revision_stream(spark, landing)))
    writer = (audit.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
              .foreachBatch(_changelog_writer(output)))
    return start_query(spark, trigger(writer, available_now, interval), state_partitions)


def read_dump_audit(spark: SparkSession, output: str) -> DataFrame:
    """The current per-day audit from the changelog written by :func:`start_dump_audit`."""
    rows = latest_rows(spark.read.parquet(output), ["day"])
    return rows.select("day", *[F.col(c).cast("long") for c in
                                ("revisions", "parse_errors", "redirects", "null_text", "valid")])
