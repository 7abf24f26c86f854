"""Scoring a fixed rule on the points, so metrics can be checked without a trained model.

The rule reads slot 2 (petal length): class 0 below -0.6, class 1 below 0.6, else class 2.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelearn.operators import metrics
from tablelearn.plans.points import load_points


def rule_prediction(features: str = "features") -> Column:
    x2 = F.get(features, 2)
    return F.when(x2 < F.lit(-0.6), F.lit(0.0)).when(x2 < F.lit(0.6), F.lit(1.0)) \
        .otherwise(F.lit(2.0))


def rule_scored(points: DataFrame) -> DataFrame:
    """``(specimen_id, label, prediction, correct)`` for every point."""
    scored = points.select("specimen_id", "label", rule_prediction().alias("prediction"))
    return scored.withColumn("correct", (F.col("prediction") == F.col("label")).cast("int"))


def attach_predictions(spark: SparkSession, root: str) -> DataFrame:
    """Every point with the rule's prediction and a 0/1 correctness flag."""
    return rule_scored(load_points(spark, root))


def scored_accuracy(spark: SparkSession, root: str) -> DataFrame:
    """Share of points the rule predicts correctly."""
    return metrics.accuracy(rule_scored(load_points(spark, root)))


def scored_accuracy_sql(spark: SparkSession, root: str) -> DataFrame:
    """The same accuracy through SQL over a named view of the scored points."""
    rule_scored(load_points(spark, root)).createOrReplaceTempView("scored_points")
    return spark.sql("SELECT COUNT(*) AS rows, "
                     "CAST(COALESCE(SUM(CAST(prediction = label AS INT)), 0) AS BIGINT) AS correct, "
                     "try_divide(CAST(SUM(CAST(prediction = label AS INT)) AS DOUBLE), COUNT(*)) "
                     "AS accuracy FROM scored_points")


def scored_roc_auc(spark: SparkSession, root: str) -> DataFrame:
    """Exact ROC area of the tied score floor(10 (x2 + x3)) against label 2."""
    points = load_points(spark, root)
    scored = points.select(
        F.floor(F.lit(10.0) * (F.get("features", 2) + F.get("features", 3))).alias("score"),
        (F.col("label") == F.lit(2.0)).alias("is_positive"))
    return metrics.roc_auc(scored)


def scored_weighted_f1(spark: SparkSession, root: str) -> DataFrame:
    """Support-weighted F1, precision and recall of the rule."""
    return metrics.weighted_f1(rule_scored(load_points(spark, root)))
