"""Nearest-neighbour classification jobs: holdout, sweep over k, k-fold, per shard, and
labelling unlabelled specimens.

All of them run the exact search of :mod:`tablelearn.operators.knn` as Spark joins and
vote with aggregates; no model or data set is copied into a single process.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelearn.functions.hashing import uniform
from tablelearn.operators.knn import majority_vote, nearest_neighbours
from tablelearn.operators.ranking import rank_by_uniform
from tablelearn.plans.points import featured_specimens, load_points
from tablelearn.plans.sampling import (
    SHARD_HOLDOUT_SEED, with_contiguous_folds, with_exact_split, with_random_shards,
)
from tablelearn.session import fresh_path, shared_dir
from tablelearn.sources.tables import read_specimens, write_table

K = 5
SWEEP = tuple(range(1, 11))
DIMS = 4
SHARD_TEST_SHARE = 0.25


def _durable(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared folder: it feeds the queries, the training side and the
    scoring, and later stages restart from it instead of recomputing the split."""
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def knn_scored(points: DataFrame, k: int = K) -> DataFrame:
    """Test points of the exact 30% holdout with their k-NN prediction and correctness."""
    split = _durable(with_exact_split(points))
    test = split.where(F.col("is_test"))
    neighbours = nearest_neighbours(test, split.where(~F.col("is_test")), k, DIMS)
    votes = majority_vote(neighbours)
    return (test.join(votes, test["specimen_id"] == votes["qid"], "left")
            .select("specimen_id", "label", "prediction",
                    F.coalesce((F.col("prediction") == F.col("label")).cast("int"), F.lit(0))
                    .alias("correct")))


def knn_holdout(spark: SparkSession, root: str) -> DataFrame:
    """Five-nearest-neighbour predictions for the exact 30% holdout."""
    return knn_scored(load_points(spark, root))


def knn_k_sweep(spark: SparkSession, root: str) -> DataFrame:
    """Holdout accuracy for every k from 1 to 10, from one shared top-10 neighbour table."""
    split = _durable(with_exact_split(load_points(spark, root)))
    test = split.where(F.col("is_test"))
    neighbours = nearest_neighbours(test, split.where(~F.col("is_test")), max(SWEEP), DIMS)
    votes = majority_vote(neighbours, SWEEP)
    # One row per (test point, k): the grid of test points times the ten values of k.
    per_k = test.select("specimen_id", "label",
                        F.explode(F.array(*[F.lit(k) for k in SWEEP])).alias("k"))
    scored = per_k.join(votes, (per_k["specimen_id"] == votes["qid"]) & (per_k["k"] == votes["k"]),
                        "left").select(per_k["k"].cast("int").alias("k"),
                                       (F.col("prediction") == F.col("label")).alias("hit"))
    counted = scored.groupBy("k").agg(F.count_if(F.col("hit")).alias("correct"),
                                      F.count(F.lit(1)).alias("total"))
    every_k = spark.range(min(SWEEP), max(SWEEP) + 1).select(F.col("id").cast("int").alias("k"))
    out = every_k.join(counted, "k", "left").fillna(0, ["correct", "total"])
    return out.withColumn("accuracy", F.try_divide(F.col("correct").cast("double"),
                                                   F.col("total")))


def knn_kfold(spark: SparkSession, root: str) -> DataFrame:
    """Ten-fold cross-validation of 5-NN: correct and total per fold."""
    points = _durable(with_contiguous_folds(load_points(spark, root)))
    neighbours = nearest_neighbours(points, points, K, DIMS, differ="fold")
    votes = majority_vote(neighbours)
    scored = points.join(votes, points["specimen_id"] == votes["qid"], "left")
    out = scored.groupBy("fold").agg(
        F.count_if(F.col("prediction") == F.col("label")).alias("correct"),
        F.count(F.lit(1)).alias("total"))
    return out.select("fold", "correct", "total",
                      (F.col("correct") / F.col("total")).alias("accuracy"))


def knn_per_shard(spark: SparkSession, root: str) -> DataFrame:
    """Within each random shard: hold out a quarter, classify it by 5-NN from the same shard."""
    shards = with_random_shards(load_points(spark, root), 5).withColumn(
        "_v", uniform(SHARD_HOLDOUT_SEED, "specimen_id"))
    ranked = rank_by_uniform(shards, "_v", "specimen_id", "_rank", total_col="_m",
                             partition_cols=["shard"])
    split = _durable(ranked.withColumn(
        "is_test", F.col("_rank") < F.ceil(F.lit(SHARD_TEST_SHARE) * F.col("_m"))))
    test = split.where(F.col("is_test"))
    neighbours = nearest_neighbours(test, split.where(~F.col("is_test")), K, DIMS, same=["shard"])
    votes = majority_vote(neighbours)
    scored = test.join(votes, test["specimen_id"] == votes["qid"], "left")
    return scored.groupBy("shard").agg(
        F.count_if(F.col("prediction") == F.col("label")).alias("correct"),
        F.count(F.lit(1)).alias("total"))


def unlabelled_predictions(specimens: DataFrame) -> DataFrame:
    """``(specimen_id, predicted_label, votes)`` for specimens with features and no label,
    from their five nearest labelled points (labels kept 1-based); without any labelled point
    both are null."""
    points = featured_specimens(specimens)
    train = points.where(F.col("label").isNotNull())
    queries = points.where(F.col("label").isNull())
    votes = majority_vote(nearest_neighbours(queries, train, K, DIMS))
    return queries.join(votes, queries["specimen_id"] == votes["qid"], "left").select(
        "specimen_id", F.col("prediction").alias("predicted_label"), "votes")


def knn_label_unlabelled(spark: SparkSession, root: str) -> DataFrame:
    """Label every unlabelled specimen by its five nearest labelled points; write the table."""
    table = unlabelled_predictions(read_specimens(spark, root))
    return write_table(table, fresh_path(spark, "labelled_specimens"))
