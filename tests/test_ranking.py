"""Bucketed global ranks equal a sorted enumeration, whatever the partitioning."""

import random

from pyspark.sql import functions as F

from tablelearn.functions.hashing import uniform
from tablelearn.operators.ranking import block_of, rank_by_key, rank_by_uniform
from tablelearn.plans import sampling
from tests.oracle import data_dir


def test_rank_by_key_matches_sorting(spark):
    ids = random.Random(5).sample(range(10**12, 10**12 + 10**7), 5000)
    df = spark.createDataFrame([(i,) for i in ids], "id long").repartition(7)
    got = {r["id"]: r["rank"] for r in rank_by_key(df, "id", buckets=32).collect()}
    assert got == {i: r for r, i in enumerate(sorted(ids))}


def test_rank_by_uniform_per_partition(spark):
    df = spark.createDataFrame([(i, i % 3) for i in range(900)], "id long, g int") \
        .withColumn("u", uniform(9, "id"))
    ranked = rank_by_uniform(df, "u", "id", partition_cols=["g"], total_col="n", buckets=16)
    rows = ranked.collect()
    for g in range(3):
        mine = sorted((r["u"], r["id"], r["rank"], r["n"]) for r in rows if r["g"] == g)
        assert [m[2] for m in mine] == list(range(len(mine)))
        assert all(m[3] == 300 for m in mine)


def test_blocks_sizes(spark):
    for n in (0, 3, 10, 25, 101):
        df = spark.range(n).select(F.col("id").alias("rank"))
        sizes = {r["b"]: r["c"] for r in df.select(block_of(F.col("rank"), F.lit(n), 10)
                                                   .alias("b")).groupBy("b")
                 .agg(F.count("*").alias("c")).collect()}
        q, r = divmod(n, 10)
        assert sizes == {b: q + (1 if b < r else 0) for b in range(10) if q + (b < r) > 0}


def test_splits_do_not_depend_on_partitioning(spark):
    from tablelearn.plans.points import load_points
    points = load_points(spark, data_dir("sf0.01"))
    a = sampling.with_exact_split(points).select("specimen_id", "is_test")
    b = sampling.with_exact_split(points.repartition(13)).select("specimen_id", "is_test")
    assert a.exceptAll(b).count() == 0
    n = points.count()
    assert a.where("is_test").count() == int(0.3 * n)
    f1 = sampling.with_contiguous_folds(points).select("specimen_id", "fold")
    f2 = sampling.with_contiguous_folds(points.repartition(5)).select("specimen_id", "fold")
    assert f1.exceptAll(f2).count() == 0


def test_random_shards_mix_labels_sorted_shards_do_not(spark):
    root = data_dir("sf0.01")
    mixed = sampling.random_reshard(spark, root).groupBy("shard").count().collect()
    assert all(r["count"] == 3 for r in mixed)
    sorted_mix = sampling.shard_profile(spark, root).groupBy("shard").count().collect()
    assert sum(1 for r in sorted_mix if r["count"] == 1) >= 6
