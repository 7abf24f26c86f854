"""Invariants of the trained models on the sf0.01 points."""

import math

import pytest
from pyspark.sql import functions as F

from tablelearn.plans import models, points
from tablelearn.plans.sampling import with_exact_split


@pytest.fixture(scope="module")
def pts(spark, sf001):
    return points.load_points(spark, sf001).persist()


def _majority_share(df):
    counts = [r[0] for r in df.groupBy("label").count().select("count").collect()]
    return max(counts) / sum(counts)


def _accuracy(df):
    return df.select(F.avg((F.col("prediction") == F.col("label")).cast("double"))).first()[0]


def test_kmeans_centres(spark, sf001, pts):
    centres = models.kmeans_centers(spark, sf001).orderBy("cluster").collect()
    n = pts.count()
    assert len(centres) == 3 and sum(c["size"] for c in centres) == n
    xs = [r[0] for r in pts.select(F.get("features", 0)).collect()]
    ys = [r[0] for r in pts.select(F.get("features", 1)).collect()]
    for c in centres:
        assert min(xs) <= c["center_x"] <= max(xs) and min(ys) <= c["center_y"] <= max(ys)
    assert [c["center_x"] for c in centres] == sorted(c["center_x"] for c in centres)
    # Each centre is within 1% of the data range of the mean of the points nearest to it.
    own = {c: [] for c in range(3)}
    for x, y in zip(xs, ys):
        d = [(x - c["center_x"]) ** 2 + (y - c["center_y"]) ** 2 for c in centres]
        own[d.index(min(d))].append((x, y))
    for c in centres:
        members = own[c["cluster"]]
        assert len(members) == c["size"]
        mx = sum(p[0] for p in members) / len(members)
        my = sum(p[1] for p in members) / len(members)
        assert abs(mx - c["center_x"]) <= 0.01 * (max(xs) - min(xs))
        assert abs(my - c["center_y"]) <= 0.01 * (max(ys) - min(ys))


def test_kmeans_cost_never_rises(spark, sf001):
    rows = models.kmeans_convergence(spark, sf001).collect()
    costs = {}
    for r in rows:
        costs[r["max_iter"]] = r["cost"]
    steps = sorted(costs)
    assert steps == [0, 2, 4, 7, 10, 20]
    assert all(costs[a] >= costs[b] - 1e-9 for a, b in zip(steps, steps[1:]))


def test_kmeans_assign_nearest(spark, sf001):
    rows = models.kmeans_assign(spark, sf001).collect()
    assert rows and all(r["distance"] >= 0 for r in rows)


def test_logistic_models_beat_majority_and_explain_margin(spark, sf001):
    bucketed = models.logreg_bucketed(spark, sf001).persist()
    assert _accuracy(bucketed) > _majority_share(bucketed)
    assert _accuracy(models.logreg_one_hot(spark, sf001)) > _majority_share(bucketed)
    contributions = models.logreg_coefficients(spark, sf001).groupBy("specimen_id") \
        .agg(F.sum("contribution").alias("margin"))
    joined = contributions.join(bucketed, "specimen_id").collect()
    for r in joined:
        p = r["probability"]
        if 1e-12 < p < 1 - 1e-12:
            assert abs(r["margin"] - math.log(p / (1 - p))) < 1e-6
    no_intercept = models.logreg_no_intercept(spark, sf001)
    assert _accuracy(no_intercept) > _majority_share(no_intercept)


def test_tree_and_forest(spark, sf001):
    tree = models.decision_tree(spark, sf001)
    assert _accuracy(tree) > max(0.6, _majority_share(tree))
    forest = models.random_forest(spark, sf001)
    assert _accuracy(forest) > max(0.6, _majority_share(forest))
    _, model, _ = models.fit_tree(points.load_points(spark, sf001))
    assert model.depth <= 5


def test_tree_rules_reproduce_model(spark, sf001):
    rules = models.tree_rules(spark, sf001).collect()
    assert all(r["rule"].count(" AND ") <= 4 for r in rules)
    leaves = models.tree_rule_leaves(spark, sf001)
    assert leaves.where(F.col("rule_leaf") != F.col("model_leaf")).count() == 0
    _, _, rows = models.fit_tree(points.load_points(spark, sf001))
    assert sum(r["training_rows"] for r in rules) == rows.where(~F.col("is_test")).count()


def test_cross_validation_picks_one_best(spark, sf001):
    rows = models.tree_cv_search(spark, sf001).collect()
    best = [r for r in rows if r["is_best"]]
    assert len(best) == 1 and best[0]["test_accuracy"] is not None
    assert best[0]["cv_accuracy"] == max(r["cv_accuracy"] for r in rows)
    assert all(r["test_accuracy"] is None for r in rows if not r["is_best"])


def test_exact_split_size(spark, pts):
    split = with_exact_split(pts)
    assert split.where("is_test").count() == int(0.3 * pts.count())


def test_logistic_outputs_are_functions_of_the_buckets(spark, sf001):
    from tablelearn.plans import features
    buckets = features.bucketized_features(spark, sf001)
    scored = models.logreg_bucketed(spark, sf001).join(buckets, "specimen_id").collect()
    by_bucket = {}
    for r in scored:
        by_bucket.setdefault((r["length_bucket"], r["width_bucket"]), set()).add(
            round(r["probability"], 12))
    assert all(len(v) == 1 for v in by_bucket.values())
    prob = {k: next(iter(v)) for k, v in by_bucket.items()}
    for axis in (0, 1):
        pairs = sorted(prob.items(), key=lambda kv: (kv[0][1 - axis], kv[0][axis]))
        signs = set()
        for (a, pa), (b, pb) in zip(pairs, pairs[1:]):
            if a[1 - axis] == b[1 - axis] and pa != pb:
                signs.add(pb > pa)
        assert len(signs) <= 1
    margins = models.logreg_no_intercept(spark, sf001).join(buckets, "specimen_id")
    zero = margins.where((F.col("length_bucket") == 0) & (F.col("width_bucket") == 0)).collect()
    assert all(r["margin"] == 0.0 and r["prediction"] == 0.0 for r in zero)


def test_equal_features_get_equal_tree_predictions(spark, sf001, pts):
    for job in (models.decision_tree, models.random_forest):
        joined = job(spark, sf001).join(pts.select("specimen_id", "features"), "specimen_id")
        groups = joined.groupBy("features").agg(F.countDistinct("prediction").alias("n"))
        assert groups.where(F.col("n") > 1).count() == 0


def test_scoreboard_and_sweep_agree_with_their_jobs(spark, sf001):
    from tablelearn.plans import neighbors, scoreboard
    holdout = neighbors.knn_holdout(spark, sf001)
    correct = holdout.agg(F.sum("correct")).first()[0]
    total = holdout.count()
    sweep = {r["k"]: r for r in neighbors.knn_k_sweep(spark, sf001).collect()}
    assert (sweep[5]["correct"], sweep[5]["total"]) == (correct, total)
    board = {r["model"]: r for r in scoreboard.model_scoreboard(spark, sf001).collect()}
    assert board["knn_5"]["accuracy"] == correct / total
    for name, job in (("logreg_bucketed", models.logreg_bucketed),
                      ("decision_tree", models.decision_tree),
                      ("random_forest", models.random_forest)):
        scored = job(spark, sf001)
        assert board[name]["test_rows"] == scored.count()
        assert abs(board[name]["accuracy"] - _accuracy(scored)) < 1e-12


def test_stated_laws(spark, sf001, pts):
    from tablelearn.plans import sampling
    folds = [r["fold"] for r in sampling.kfold_assign(spark, sf001).orderBy("specimen_id")
             .collect()]
    assert folds == sorted(folds) and set(folds) == set(range(10))
    split = sampling.random_split(spark, sf001).agg(
        F.avg(F.col("test_25").cast("double")), F.avg(F.col("test_30").cast("double"))).first()
    assert abs(split[0] - 0.25) < 0.06 and abs(split[1] - 0.3) < 0.06
    terms = models.logreg_coefficients(spark, sf001).groupBy("term") \
        .agg(F.countDistinct("coefficient").alias("n")).collect()
    assert sorted(r["term"] for r in terms) == ["intercept", "length_bucket", "width_bucket"]
    assert all(r["n"] == 1 for r in terms)
    means = {int(r["label"]): (r["x"], r["y"]) for r in pts.groupBy("label").agg(
        F.avg(F.get("features", 0)).alias("x"), F.avg(F.get("features", 1)).alias("y")).collect()}
    assigned = models.kmeans_assign(spark, sf001).join(pts, "specimen_id").collect()
    for r in assigned:
        x, y = r["features"][0], r["features"][1]
        d2 = {c: (x - cx) ** 2 + (y - cy) ** 2 for c, (cx, cy) in means.items()}
        assert d2[r["cluster"]] <= min(d2.values()) + 1e-12
        assert abs(r["distance"] - d2[r["cluster"]] ** 0.5) < 1e-9


def test_test_rows_never_enter_cross_validation(spark, pts):
    _, rows = models._indexed(models.tree_points(pts))
    relabelled = rows.withColumn(
        "indexed", F.when(F.col("is_test"), (F.col("indexed") + 1) % 3).otherwise(F.col("indexed")))
    tree = models._tree()
    a = models._cv_search(rows, tree, tree.maxDepth, (2, 4), 3, spark).orderBy("max_depth")
    b = models._cv_search(relabelled, tree, tree.maxDepth, (2, 4), 3, spark).orderBy("max_depth")
    assert [r["cv_accuracy"] for r in a.collect()] == [r["cv_accuracy"] for r in b.collect()]


def test_raw_score_and_probability_rank_alike(spark, sf001):
    comparison = {r.model: r for r in models.logreg_comparison(spark, sf001).collect()}
    rows = models.logreg_score_auc(spark, sf001).collect()
    assert {r.model for r in rows} == comparison.keys()
    for r in rows:
        assert r.auc_raw == pytest.approx(r.auc_probability, abs=1e-9)
        assert r.auc_probability == pytest.approx(comparison[r.model].auc, abs=1e-9)
        assert r.positives + r.negatives == comparison[r.model].test_rows
