"""Metrics against brute force on small scored rows with ties."""

import itertools
import random

from pyspark.sql import functions as F

from tablelearn.operators import metrics


def _auc_brute(rows):
    pos = [s for s, p in rows if p]
    neg = [s for s, p in rows if not p]
    if not pos or not neg:
        return None
    wins = sum(1.0 if a > b else 0.5 if a == b else 0.0 for a, b in itertools.product(pos, neg))
    return wins / (len(pos) * len(neg))


def test_roc_auc_with_ties_matches_pairs(spark):
    rng = random.Random(7)
    rows = [(float(rng.randint(-3, 3)), rng.random() < 0.4) for _ in range(300)]
    df = spark.createDataFrame(rows, "score double, is_positive boolean")
    got = metrics.roc_auc(df).first()
    assert got["positives"] == sum(p for _, p in rows)
    assert abs(got["auc"] - _auc_brute(rows)) < 1e-12


def test_roc_auc_many_distinct_scores_spans_buckets(spark):
    rng = random.Random(11)
    rows = [(rng.random(), rng.random() < 0.5) for _ in range(2000)]
    got = metrics.roc_auc(spark.createDataFrame(rows, "score double, is_positive boolean"))
    assert abs(got.first()["auc"] - _auc_brute(rows)) < 1e-12


def test_roc_auc_single_class_is_null(spark):
    df = spark.createDataFrame([(1.0, True), (2.0, True)], "score double, is_positive boolean")
    assert metrics.roc_auc(df).first()["auc"] is None


def test_weighted_f1_by_hand(spark):
    pairs = [(0, 0), (0, 0), (0, 1), (1, 1), (1, 0), (2, 2), (2, 1), (2, 2), (2, 3)]
    df = spark.createDataFrame([(float(a), float(b)) for a, b in pairs],
                               "label double, prediction double")
    got = metrics.weighted_f1(df).first()
    total = len(pairs)
    f1s, ps, rs = 0.0, 0.0, 0.0
    for c in {a for a, _ in pairs}:
        tp = sum(1 for a, b in pairs if a == c and b == c)
        predicted = sum(1 for _, b in pairs if b == c)
        support = sum(1 for a, _ in pairs if a == c)
        p = tp / predicted if predicted else 0.0
        r = tp / support
        f = 2 * p * r / (p + r) if p + r else 0.0
        f1s += f * support / total
        ps += p * support / total
        rs += r * support / total
    assert abs(got["weighted_f1"] - f1s) < 1e-12
    assert abs(got["weighted_precision"] - ps) < 1e-12
    assert abs(got["weighted_recall"] - rs) < 1e-12


def test_accuracy_empty_is_null(spark):
    df = spark.createDataFrame([], "label double, prediction double")
    row = metrics.accuracy(df).first()
    assert row["rows"] == 0 and row["accuracy"] is None


def test_prefix_sums_exact(spark):
    rng = random.Random(3)
    keys = rng.sample(range(100000), 3000)
    df = spark.createDataFrame([(float(k), k % 7) for k in keys], "key double, v long")
    got = {r["key"]: r["below"] for r in metrics.prefix_sums(df, "key", "v", "below").collect()}
    running = 0
    for k in sorted(keys):
        assert got[float(k)] == running
        running += k % 7
    assert df.select(F.sum("v")).first()[0] == running


def test_roc_auc_agrees_with_unbinned_evaluator(spark):
    from pyspark.ml.evaluation import BinaryClassificationEvaluator
    rng = random.Random(23)
    rows = [(float(rng.randint(0, 20)), rng.random() < 0.35) for _ in range(1500)]
    df = spark.createDataFrame(rows, "score double, is_positive boolean")
    ours = metrics.roc_auc(df).first()["auc"]
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="score", labelCol="label",
                                              metricName="areaUnderROC", numBins=0)
    theirs = evaluator.evaluate(df.withColumn("label", F.col("is_positive").cast("double")))
    assert abs(ours - theirs) < 1e-9
