"""Product recommendations from ratings by matrix factorisation (alternating least squares).

A predicted rating is the mean of all ratings, plus how far the user's own ratings lie above it, plus
the product of a user's and a product's factors, one of which is how far the product's ratings lie
above the mean. Few ratings move these offsets little. A user or product without ratings adds nothing.

The best products of every user are found exactly, without pairing all users with all products.
Products are sorted by the length of their factors and cut into strips; a product's rating can't
exceed the user's mean plus the product of both lengths. So users meet the longest strip first, and only
those whose tenth best product could still be beaten go on to the next ones.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.ml.recommendation import ALS
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablelearn.functions.hashing import uniform
from tablelearn.functions.vectors import dot
from tablelearn.operators.dedupe import drop_copies
from tablelearn.operators.ranking import rank_by_order
from tablelearn.session import fresh_path
from tablelearn.sources.tables import read_ratings, write_table

FACTORS = 8
REGULARISATION = 0.6
ROUNDS = 10
SEED = 7
# An offset is damped as if there were so many more ratings at the mean.
DAMPING = 10

# Users compared at once, and products in a strip.
USER_BLOCK = 1024
STRIP = 4096

HOLDOUT_SEED = 5
HOLDOUT_SHARE = 0.25


class Tastes(NamedTuple):
    """``mean`` of all ratings, ``users(user_id, offset, factors)`` and ``products(product_id,
    factors)``."""

    mean: float
    users: DataFrame
    products: DataFrame


def given_ratings(ratings: DataFrame) -> DataFrame:
    """Ratings with a value, each delivered copy once."""
    return drop_copies(ratings.where(F.col("rating").isNotNull()))


def _numbered(given: DataFrame, side: str) -> DataFrame:
    """The users or products of ``given(user_id, product_id, above)`` with their damped ``offset``
    and a 32-bit number, which the estimator wants in the place of a 64-bit id."""
    offsets = given.groupBy(f"{side}_id").agg(
        (F.sum("above") / (F.count("above") + F.lit(DAMPING))).alias(f"{side}_offset"))
    ranked = rank_by_order(offsets, f"{side}_id", rank_col=side)
    return write_table(ranked.withColumn(side, F.col(side).cast("int")),
                       fresh_path(given.sparkSession, f"{side}_offsets"))


def learn_tastes(given: DataFrame) -> Tastes:
    """Learn from ``given(user_id, product_id, rating)``; several ratings of a pair are averaged.

    Without ratings the mean is 0 and both tables are empty.
    """
    spark = given.sparkSession
    mean = given.agg(F.avg("rating")).first()[0] or 0.0
    pairs = given.groupBy("user_id", "product_id").agg(
        (F.avg("rating") - F.lit(mean)).alias("above"))
    users, products = _numbered(pairs, "user"), _numbered(pairs, "product")
    rest = F.col("above") - F.col("user_offset") - F.col("product_offset")
    rows = write_table(pairs.join(users, "user_id").join(products, "product_id")
                       .select("user", "product", rest.alias("rest")),
                       fresh_path(spark, "rating_pairs"))
    if rows.isEmpty():
        factors = [spark.createDataFrame([], "id int, features array<float>")] * 2
    else:
        model = ALS(rank=FACTORS, regParam=REGULARISATION, maxIter=ROUNDS, seed=SEED,
                    userCol="user", itemCol="product", ratingCol="rest").fit(rows)
        factors = [model.userFactors, model.itemFactors]
    users = users.join(factors[0].withColumnRenamed("id", "user"), "user").select(
        "user_id", F.col("user_offset").alias("offset"),
        F.concat("features", F.array(F.lit(1.0))).alias("factors"))
    products = products.join(factors[1].withColumnRenamed("id", "product"), "product").select(
        "product_id", F.concat("features", F.array("product_offset")).alias("factors"))
    return Tastes(mean, write_table(users, fresh_path(spark, "user_factors")),
                  write_table(products, fresh_path(spark, "product_factors")))


def _length(factors: Column) -> Column:
    return F.sqrt(F.aggregate(factors, F.lit(0.0), lambda total, x: total + x * x))


def _strips(products: DataFrame, size: int) -> DataFrame:
    """``product_id``, ``factors``, ``length``, the ``strip`` of ``size`` products in falling order
    of length, and the ``place`` in it by id."""
    ranked = rank_by_order(products.withColumn("length", _length(F.col("factors")))
                           .withColumn("shortness", -F.col("length")), "shortness", "product_id")
    strips = ranked.withColumn("strip", F.floor(F.col("rank") / size).cast("int"))
    by_id = Window.partitionBy("strip").orderBy("product_id")  # at most ``size`` rows
    return strips.select("product_id", "factors", "length", "strip",
                         (F.row_number().over(by_id) - 1).alias("place"))


def _best_of_strip(k: int, mean: float):
    def best(users: pd.DataFrame, strip: pd.DataFrame) -> pd.DataFrame:
        if users.empty or strip.empty:
            return pd.DataFrame({"user_id": [], "product_id": [], "predicted_rating": []})
        strip = strip.sort_values("place")
        factors = [np.stack(side["factors"].to_numpy()).astype(np.float64)
                   for side in (users, strip)]
        means = mean + users["offset"].to_numpy()
        predicted = np.round(means[:, None] + factors[0] @ factors[1].T, 9)
        for row, rated in enumerate(users["rated"]):
            if rated is not None:
                predicted[row, rated] = -np.inf
        order = np.argsort(-predicted, axis=1, kind="stable")[:, :k]
        row = np.repeat(np.arange(len(users)), order.shape[1])
        found = predicted[row, order.ravel()]
        kept = found > -np.inf
        return pd.DataFrame({
            "user_id": users["user_id"].to_numpy()[row[kept]],
            "product_id": strip["product_id"].to_numpy()[order.ravel()[kept]],
            "predicted_rating": found[kept]})

    return best


def best_unrated(tastes: Tastes, rated: DataFrame, k: int = 10, strip: int = STRIP,
                 user_block: int = USER_BLOCK) -> DataFrame:
    """``user_id``, ``rank``, ``product_id`` and ``predicted_rating`` of the ``k`` products that
    each user would rate highest among those not in ``rated(user_id, product_id)``; equal
    predictions by the smaller id. Users with fewer products left get all of them."""
    spark = rated.sparkSession
    products = write_table(_strips(tastes.products, strip), fresh_path(spark, "product_strips"))
    longest = products.groupBy("strip").agg(F.max("length").alias("length")).orderBy("strip")
    longest = [row.length for row in longest.collect()]  # one number per strip
    known = rated.distinct().join(products.select("product_id", "strip", "place"), "product_id") \
        .groupBy("user_id", "strip").agg(F.collect_list("place").alias("rated"))
    known = write_table(known, fresh_path(spark, "rated_places"))

    open_users = tastes.users.withColumn("length", _length(F.col("factors")))
    best = spark.createDataFrame([], "user_id long, product_id long, predicted_rating double")
    ranked = Window.partitionBy("user_id").orderBy(F.desc("predicted_rating"), "product_id")
    first = 0
    while first < len(longest):
        after = min(len(longest), 2 * first + 1)
        blocks = -(-max(1, open_users.count()) // user_block)
        meeting = F.sequence(F.lit(first), F.lit(after - 1))
        users = (open_users.withColumn("strip", F.explode(meeting))
                 .withColumn("block", F.pmod(F.xxhash64("user_id"), F.lit(blocks)).cast("int"))
                 .join(known, ["user_id", "strip"], "left")
                 .select("block", "strip", "user_id", "offset", "factors", "rated"))
        strips = (products.where(F.col("strip").between(first, after - 1))
                  .withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
                  .select("block", "strip", "product_id", "factors", "place"))
        found = users.groupBy("block", "strip").cogroup(strips.groupBy("block", "strip")) \
            .applyInPandas(_best_of_strip(k, tastes.mean), best.schema)
        best = best.union(found).withColumn("rank", F.row_number().over(ranked)) \
            .where(F.col("rank") <= k)
        best = write_table(best, fresh_path(spark, "best_products"))
        if after < len(longest):
            last = best.where(F.col("rank") == k).select(
                "user_id", F.col("predicted_rating").alias("beaten_above"))
            reachable = (F.lit(tastes.mean + 1e-6) + F.col("offset")
                         + F.col("length") * F.lit(longest[after]))
            open_users = write_table(
                open_users.join(last, "user_id", "left")
                .where(F.col("beaten_above").isNull() | (F.col("beaten_above") <= reachable))
                .drop("beaten_above"), fresh_path(spark, "open_users"))
        best, first = best.drop("rank"), after
    return best.select("user_id", F.row_number().over(ranked).alias("rank"), "product_id",
                       "predicted_rating")


def product_recommendations(spark: SparkSession, root: str) -> DataFrame:
    """Ten products for every user who has rated, best first, none of which they have rated."""
    given = given_ratings(read_ratings(spark, root))
    return best_unrated(learn_tastes(given), given.select("user_id", "product_id"))


def recommendation_holdout(spark: SparkSession, root: str) -> DataFrame:
    """Root mean squared error of the recommender and of the mean rating, on the ratings it has
    learned from and on a quarter of all user-product pairs that it hasn't seen."""
    given = given_ratings(read_ratings(spark, root)).withColumn("is_test", uniform(
        HOLDOUT_SEED, F.concat_ws(":", "user_id", "product_id")) < F.lit(HOLDOUT_SHARE))
    given = write_table(given, fresh_path(spark, "split_ratings"))
    tastes = learn_tastes(given.where(~F.col("is_test")))
    scored = (given.join(tastes.users.withColumnRenamed("factors", "user"), "user_id", "left")
              .join(tastes.products.withColumnRenamed("factors", "product"), "product_id", "left"))
    mean = F.lit(tastes.mean)
    predictions = F.explode(F.array(
        F.struct(F.lit("model").alias("method"),
                 (mean + F.coalesce("offset", F.lit(0.0))
                  + F.coalesce(dot("user", "product"), F.lit(0.0))).alias("predicted")),
        F.struct(F.lit("average").alias("method"), mean.alias("predicted"))))
    errors = scored.select("is_test", "rating", predictions.alias("own")).select(
        "is_test", "own.method", F.pow(F.col("rating") - F.col("own.predicted"), 2).alias("error"))
    methods = spark.createDataFrame([("model",), ("average",)], "method string")
    return methods.join(errors, "method", "left").groupBy("method").agg(
        F.count_if(~F.col("is_test")).alias("train_ratings"),
        F.count_if("is_test").alias("test_ratings"),
        F.sqrt(F.avg(F.when(~F.col("is_test"), F.col("error")))).alias("train_rmse"),
        F.sqrt(F.avg(F.when(F.col("is_test"), F.col("error")))).alias("test_rmse"))
