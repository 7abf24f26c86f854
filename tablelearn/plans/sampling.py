"""Reproducible splits, folds and shards of the points.

Every random choice is a seeded hash of the specimen id (:func:`uniform`), so results never
depend on row order, partitioning or repeated rows. Exact-size cuts rank rows with the
bucketed ranking operator instead of a single-task global window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablelearn.functions.hashing import uniform
from tablelearn.operators.ranking import block_of, block_start, rank_by_key, rank_by_uniform
from tablelearn.plans.points import load_points

# Hash seeds, one per purpose so that split, folds and shards are independent.
LOGISTIC_SPLIT_SEED = 0      # 25/75 holdout of the logistic models
TREE_SPLIT_SEED = 1          # 30/70 holdout of trees, forests and the nearest-neighbour jobs
SHARD_SEED = 3               # random shards
SHARD_HOLDOUT_SEED = 4       # holdout inside each shard

LOGISTIC_TEST_SHARE = 0.25
TREE_TEST_SHARE = 0.3
KNN_TEST_SHARE = 0.3


def with_random_split(points: DataFrame) -> DataFrame:
    """Append ``test_25`` (logistic holdout) and ``test_30`` (tree holdout) flags."""
    return points.withColumns({
        "test_25": uniform(LOGISTIC_SPLIT_SEED, "specimen_id") < F.lit(LOGISTIC_TEST_SHARE),
        "test_30": uniform(TREE_SPLIT_SEED, "specimen_id") < F.lit(TREE_TEST_SHARE)})


def with_exact_split(points: DataFrame, share: float = KNN_TEST_SHARE,
                     seed: int = TREE_SPLIT_SEED) -> DataFrame:
    """Append ``is_test``: the first ``floor(share * n)`` points by (hash, id) are test rows."""
    hashed = points.withColumn("_u", uniform(seed, "specimen_id"))
    ranked = rank_by_uniform(hashed, "_u", "specimen_id", "_rank", total_col="_n")
    cut = F.floor(F.lit(share) * F.col("_n"))
    return ranked.withColumn("is_test", F.col("_rank") < cut).drop("_u", "_rank", "_n")


def with_contiguous_folds(points: DataFrame, folds: int = 10) -> DataFrame:
    """Append ``fold``: consecutive blocks of points in specimen_id order."""
    ranked = rank_by_key(points, "specimen_id", "_rank", total_col="_n")
    return ranked.withColumn("fold", block_of(F.col("_rank"), F.col("_n"), folds)) \
        .drop("_rank", "_n")


def with_random_shards(points: DataFrame, shards: int = 5) -> DataFrame:
    """Append ``shard`` = floor(shards * hash)."""
    return points.withColumn(
        "shard", F.least(F.floor(uniform(SHARD_SEED, "specimen_id") * F.lit(shards)),
                         F.lit(shards - 1)).cast("int"))


def contiguous_shard_mix(points: DataFrame, shards: int = 8) -> DataFrame:
    """Label mix of ``shards`` consecutive blocks of points sorted by (label, id).

    Only the per-label counts are needed: the rows of label L occupy the rank range
    ``[offset_L, offset_L + count_L)``, and a shard's share of it is the overlap of that range
    with the shard's own. No row is ranked or moved.
    """
    per_label = points.groupBy("label").agg(F.count(F.lit(1)).alias("label_rows"))
    # Tiny windows over the per-label table (one row per class).
    earlier = Window.orderBy("label").rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy(F.lit(0))
    labels = per_label.select(
        "label", "label_rows",
        F.coalesce(F.sum("label_rows").over(earlier), F.lit(0)).alias("start"),
        F.sum("label_rows").over(everything).alias("n"))
    shard_rows = labels.select("label", "label_rows", "start", "n",
                               F.explode(F.sequence(F.lit(0), F.lit(shards - 1))).alias("shard"))
    lo = block_start(F.col("shard"), F.col("n"), shards)
    hi = block_start(F.col("shard") + F.lit(1), F.col("n"), shards)
    overlap = (F.least(hi, F.col("start") + F.col("label_rows"))
               - F.greatest(lo, F.col("start")))
    mix = shard_rows.select(F.col("shard").cast("int"), "label", overlap.alias("count"),
                            (hi - lo).alias("shard_rows"))
    return mix.where(F.col("count") > 0).select(
        "shard", "label", F.col("count").cast("long"), F.col("shard_rows").cast("long"))


def partition_profile(df: DataFrame, label: str = "label") -> DataFrame:
    """Rows and label mix of each physical partition of ``df`` as it is laid out now, to show
    skew from sorted or clustered input before a job depends on that layout."""
    return df.groupBy(F.spark_partition_id().alias("partition"), F.col(label).alias("label")) \
        .agg(F.count(F.lit(1)).alias("count"))


# ---------------------------------------------------------------------------------------------
# Jobs
# ---------------------------------------------------------------------------------------------


def random_split(spark: SparkSession, root: str) -> DataFrame:
    """Seeded 25/75 and 30/70 test flags of every point."""
    return with_random_split(load_points(spark, root)).select("specimen_id", "test_25", "test_30")


def exact_split(spark: SparkSession, root: str) -> DataFrame:
    """Holdout of exactly floor(0.3 n) points chosen by seeded hash."""
    return with_exact_split(load_points(spark, root)).select("specimen_id", "is_test")


def kfold_assign(spark: SparkSession, root: str) -> DataFrame:
    """Ten contiguous, unshuffled folds in specimen_id order."""
    return with_contiguous_folds(load_points(spark, root)).select("specimen_id", "fold")


def shard_profile(spark: SparkSession, root: str) -> DataFrame:
    """Label mix of eight contiguous shards of label-sorted points (skew from sorted input)."""
    return contiguous_shard_mix(load_points(spark, root), 8)


def random_reshard(spark: SparkSession, root: str) -> DataFrame:
    """Size and label mix of five seeded random shards."""
    shards = with_random_shards(load_points(spark, root))
    mix = shards.groupBy("shard", "label").agg(F.count(F.lit(1)).alias("count"))
    # The window runs over the aggregated (shard, label) table, not over the points.
    return mix.withColumn("shard_rows", F.sum("count").over(Window.partitionBy("shard")))
