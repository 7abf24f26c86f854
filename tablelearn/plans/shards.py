"""Points and predictions stored by shard, and joined where they lie.

Both tables have a folder per shard and, in it, one file per bucket of specimen ids. Rows of one
specimen are in the same bucket of either table, so Spark joins bucket by bucket without a shuffle,
however often the tables are scored again.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelearn.plans.models import fit_tree, predicted_labels
from tablelearn.plans.points import load_points
from tablelearn.plans.sampling import with_random_shards
from tablelearn.session import fresh_path


def write_by_shard(rows: DataFrame, name: str, buckets: int) -> DataFrame:
    """Store ``rows`` by ``shard`` and bucket of ``specimen_id``; return the stored table."""
    spark = rows.sparkSession
    table = f"{name}_{uuid.uuid4().hex[:12]}"
    (rows.repartition(buckets, "specimen_id").write.partitionBy("shard")
     .bucketBy(buckets, "specimen_id").sortBy("specimen_id")
     .option("path", fresh_path(spark, name)).saveAsTable(table))
    return spark.table(table)


def joined_shards(points: DataFrame, predictions: DataFrame) -> DataFrame:
    """Every stored point with its stored prediction, if it has one."""
    scored = predictions.select("specimen_id", "prediction").hint("merge")
    return points.join(scored, "specimen_id", "left")


def shard_scores(spark: SparkSession, root: str) -> DataFrame:
    """Per random shard, its points, those with a prediction of the decision tree, and how many of
    these are correct."""
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    points = load_points(spark, root)
    indexer, model, rows = fit_tree(points)
    predicted = predicted_labels(indexer, model, rows.where(F.col("is_test")))
    both = joined_shards(write_by_shard(with_random_shards(points), "shard_points", buckets),
                         write_by_shard(with_random_shards(predicted), "shard_predictions", buckets))
    return both.groupBy("shard").agg(
        F.count(F.lit(1)).alias("points"), F.count("prediction").alias("test_points"),
        F.count_if(F.col("prediction") == F.col("label") + F.lit(1.0)).alias("correct"))
