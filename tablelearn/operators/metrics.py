"""Classification metrics as aggregates over scored rows.

Each metric is one or two aggregations; nothing is collected row by row. The exact ROC area
handles tied scores (a tie counts one half) and never bins scores.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablelearn.operators.ranking import bucket_count, range_bucket


def accuracy(scored: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """One row: ``rows``, ``correct`` and ``accuracy`` (null without rows)."""
    hit = (F.col(prediction) == F.col(label)).cast("int")
    out = scored.agg(F.count(F.lit(1)).alias("rows"),
                     F.coalesce(F.sum(hit), F.lit(0)).cast("long").alias("correct"))
    return out.withColumn("accuracy", F.try_divide(F.col("correct").cast("double"), F.col("rows")))


def prefix_sums(df: DataFrame, key: str, value: str, out: str,
                buckets: int | None = None) -> DataFrame:
    """For a table with unique numeric ``key``, append ``out`` = sum of ``value`` over the rows
    with a smaller key. Rows are cut into key ranges so every window task holds one range."""
    buckets = buckets or bucket_count(df)
    probabilities = [i / buckets for i in range(1, buckets)]
    edges = sorted(set(float(e) for e in df.approxQuantile(key, probabilities, 0.001))) \
        if buckets > 1 else []
    with_bucket = range_bucket(df, key, "_bucket", edges)
    totals = with_bucket.groupBy("_bucket").agg(F.sum(value).alias("_bucket_total"))
    earlier = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("_bucket", F.coalesce(F.sum("_bucket_total").over(earlier), F.lit(0))
                            .alias("_offset"))
    inside = Window.partitionBy("_bucket").orderBy(key).rowsBetween(Window.unboundedPreceding, -1)
    return (with_bucket.withColumn("_inside", F.coalesce(F.sum(value).over(inside), F.lit(0)))
            .join(F.broadcast(offsets), "_bucket")
            .withColumn(out, F.col("_offset") + F.col("_inside"))
            .drop("_bucket", "_offset", "_inside"))


def roc_auc(scored: DataFrame, score: str = "score", positive: str = "is_positive") -> DataFrame:
    """One row: ``positives``, ``negatives`` and the exact ``auc``.

    auc = P(score of a random positive > score of a random negative) + 0.5 P(equal), computed
    from per-score counts: each positive at score s beats the negatives below s and ties with
    the negatives at s.
    """
    per_score = scored.groupBy(score).agg(
        F.count_if(F.col(positive)).alias("pos"), F.count_if(~F.col(positive)).alias("neg"))
    with_below = prefix_sums(per_score, score, "neg", "neg_below")
    sums = with_below.agg(
        F.coalesce(F.sum("pos"), F.lit(0)).cast("long").alias("positives"),
        F.coalesce(F.sum("neg"), F.lit(0)).cast("long").alias("negatives"),
        F.sum(F.col("pos").cast("double") * (F.col("neg_below") + F.lit(0.5) * F.col("neg")))
        .alias("wins"))
    pairs = F.col("positives").cast("double") * F.col("negatives")
    return sums.select("positives", "negatives",
                       F.when(pairs > 0, F.col("wins") / pairs).alias("auc"))


def weighted_f1(scored: DataFrame, label: str = "label",
                prediction: str = "prediction") -> DataFrame:
    """One row: support-weighted F1, precision and recall over the label classes."""
    confusion = scored.groupBy(F.col(label).alias("l"), F.col(prediction).alias("p")).agg(
        F.count(F.lit(1)).alias("n"))
    per_label = confusion.groupBy("l").agg(
        F.sum("n").alias("support"), F.sum(F.when(F.col("l") == F.col("p"), F.col("n"))
                                           .otherwise(0)).alias("tp"))
    per_prediction = confusion.groupBy(F.col("p").alias("l")).agg(F.sum("n").alias("predicted"))
    classes = per_label.join(per_prediction, "l", "left")
    precision = F.when(F.coalesce(F.col("predicted"), F.lit(0)) > 0,
                       F.col("tp") / F.col("predicted")).otherwise(F.lit(0.0))
    recall = F.col("tp") / F.col("support")
    scores = classes.select("support", precision.alias("precision"), recall.alias("recall"))
    f1 = F.when(F.col("precision") + F.col("recall") > 0,
                F.lit(2.0) * F.col("precision") * F.col("recall")
                / (F.col("precision") + F.col("recall"))).otherwise(F.lit(0.0))
    weighted = scores.withColumn("f1", f1).agg(
        F.sum("support").alias("total"),
        F.sum(F.col("f1") * F.col("support")).alias("wf1"),
        F.sum(F.col("precision") * F.col("support")).alias("wp"),
        F.sum(F.col("recall") * F.col("support")).alias("wr"))
    return weighted.select((F.col("wf1") / F.col("total")).alias("weighted_f1"),
                           (F.col("wp") / F.col("total")).alias("weighted_precision"),
                           (F.col("wr") / F.col("total")).alias("weighted_recall"))
