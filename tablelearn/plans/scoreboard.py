"""One table comparing the holdout accuracy of every classifier the library trains."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelearn.plans import models, neighbors
from tablelearn.plans.points import load_points
from tablelearn.session import fresh_path
from tablelearn.sources.tables import write_table


def _summary(name: str, scored: DataFrame) -> DataFrame:
    return scored.agg(F.lit(name).alias("model"), F.count(F.lit(1)).alias("test_rows"),
                      F.avg((F.col("prediction") == F.col("label")).cast("double"))
                      .alias("accuracy"))


def model_scoreboard(spark: SparkSession, root: str) -> DataFrame:
    """Test rows and accuracy of both logistic encodings, the tree, the forest and 5-NN."""
    points = load_points(spark, root)
    indexer, tree, rows = models.fit_tree(points)
    forest_indexer, forest_rows = models.forest_rows(points)
    forest = models.forest().fit(forest_rows.where(~F.col("is_test")))
    parts = [
        _summary("logreg_bucketed", models.logistic_test_scores(points, "bucketed")),
        _summary("logreg_one_hot", models.logistic_test_scores(points, "one_hot")),
        _summary("decision_tree",
                 models.predicted_labels(indexer, tree, rows.where(F.col("is_test")))),
        _summary("random_forest",
                 models.predicted_labels(forest_indexer, forest,
                                          forest_rows.where(F.col("is_test")))),
        _summary("knn_5", neighbors.knn_scored(points)),
    ]
    board = parts[0]
    for part in parts[1:]:
        board = board.unionByName(part)
    return write_table(board, fresh_path(spark, "model_scoreboard"))
