"""Trained models on the points: k-means, logistic regression, decision tree, random forest,
and cross-validated searches over tree depth.

Fitting is ``pyspark.ml``: distributed aggregates per iteration (gradients, split histograms,
cluster sums), with only model-sized values on the driver. Splits and folds are seeded hashes
of the specimen id, so every fit sees the same rows on any cluster layout. The optimisers cache
their own training input for the iterations.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.classification import (
    DecisionTreeClassifier, LogisticRegression, RandomForestClassifier,
)
from pyspark.ml.clustering import KMeans
from pyspark.ml.evaluation import MulticlassClassificationEvaluator
from pyspark.ml.feature import IndexToString
from pyspark.ml.tuning import CrossValidator, ParamGridBuilder
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablelearn.functions.hashing import uniform
from tablelearn.functions.vectors import from_ml_vector, head_slots, to_ml_vector
from tablelearn.operators import metrics
from tablelearn.operators.knn import nearest_neighbours
from tablelearn.operators.tree_rules import leaf_expression, parse_tree, rule_text
from tablelearn.plans.features import (
    bucketizer, bucket_assembler, is_tree_test, label_indexer, one_hot_assembler,
    one_hot_encoder, polynomial_expansion, with_slot_inputs,
)
from tablelearn.plans.points import SLOT_NAMES, dense_slots, load_points
from tablelearn.plans.sampling import LOGISTIC_SPLIT_SEED, LOGISTIC_TEST_SHARE
from tablelearn.session import fresh_path, sized_caches
from tablelearn.sources.tables import write_table

# k-means settings: three clusters, seed 5, at most 20 rounds, one k-means|| step.
KMEANS_K = 3
KMEANS_SEED = 5
KMEANS_MAX_ITER = 20
KMEANS_INIT_STEPS = 1
CONVERGENCE_STEPS = (0, 2, 4, 7, 10, 20)

# Logistic regression: unregularised, up to 1000 iterations.
LOGISTIC_MAX_ITER = 1000

# Tree settings: depth 5, 10 bins, Gini; forest of 20 depth-2 trees with seed 0.
TREE_MAX_DEPTH = 5
MAX_BINS = 10
FOREST_TREES = 20
FOREST_DEPTH = 2
FOREST_SEED = 0

# Cross-validation: depths searched, fold counts and the hash seed of the folds.
TREE_CV_DEPTHS = (2, 4, 6, 10)
TREE_CV_FOLDS = 5
FOREST_CV_DEPTHS = (2, 4, 8, 12)
FOREST_CV_FOLDS = 2
CV_FOLD_SEED = 2
CV_PARALLELISM = 4

# ---------------------------------------------------------------------------------------------
# k-means
# ---------------------------------------------------------------------------------------------


def _nearest(centres: list[tuple[int, float, float]], x: Column, y: Column) -> Column:
    """``struct(d2, cluster)`` of the nearest centre: smallest squared distance, then the
    smaller cluster number."""
    candidates = [F.struct(((x - F.lit(cx)) * (x - F.lit(cx)) + (y - F.lit(cy)) * (y - F.lit(cy)))
                           .alias("d2"), F.lit(c).alias("cluster"))
                  for c, cx, cy in centres]
    return F.array_min(F.array(*candidates))


def _numbered(centres) -> list[tuple[int, float, float]]:
    ordered = sorted((float(c[0]), float(c[1])) for c in centres)
    return [(i, cx, cy) for i, (cx, cy) in enumerate(ordered)]


def _xy(points: DataFrame) -> DataFrame:
    return points.select("specimen_id", F.get("features", 0).alias("x"),
                         F.get("features", 1).alias("y"))


def _kmeans(max_iter: int) -> KMeans:
    return KMeans(k=KMEANS_K, seed=KMEANS_SEED, maxIter=max_iter, initSteps=KMEANS_INIT_STEPS,
                  featuresCol="features2_vec")


def kmeans_centers(spark: SparkSession, root: str) -> DataFrame:
    """Three k-means centres of slots 0 and 1, numbered by x then y, with their sizes."""
    points = load_points(spark, root).withColumn("features2_vec",
                                                 to_ml_vector(head_slots("features", 2)))
    with sized_caches(spark):
        points.persist()
        try:
            model = _kmeans(KMEANS_MAX_ITER).fit(points)
            centres = _numbered(model.clusterCenters())
            sizes = (_xy(points).select(_nearest(centres, F.col("x"), F.col("y"))["cluster"]
                                        .alias("cluster"))
                     .groupBy("cluster").agg(F.count(F.lit(1)).alias("size")).collect())
        finally:
            points.unpersist()
    counted = {r["cluster"]: r["size"] for r in sizes}
    rows = [(c, cx, cy, int(counted.get(c, 0))) for c, cx, cy in centres]
    schema = "cluster int, center_x double, center_y double, size bigint"
    return spark.createDataFrame(rows, schema)


def kmeans_convergence(spark: SparkSession, root: str) -> DataFrame:
    """Centres and clustering cost after 0, 2, 4, 7, 10 and 20 rounds from one seeded start.

    The cost is recomputed from the returned centres (sum of squared distances to the nearest
    one) in one aggregate per fit.
    """
    points = load_points(spark, root).withColumn("features2_vec",
                                                 to_ml_vector(head_slots("features", 2)))
    rows = []
    with sized_caches(spark):
        points.persist()
        try:
            xy = _xy(points)
            for steps in CONVERGENCE_STEPS:
                centres = _numbered(_kmeans(steps).fit(points).clusterCenters())
                cost = xy.agg(F.sum(_nearest(centres, F.col("x"), F.col("y"))["d2"])).first()[0]
                rows += [(steps, c, cx, cy, float(cost or 0.0)) for c, cx, cy in centres]
        finally:
            points.unpersist()
    schema = "max_iter int, cluster int, center_x double, center_y double, cost double"
    return spark.createDataFrame(rows, schema)


def kmeans_assign(spark: SparkSession, root: str) -> DataFrame:
    """Each point's nearest class mean (slots 0 and 1) and its distance to it."""
    points = load_points(spark, root)
    means = points.groupBy("label").agg(
        F.array(F.avg(F.get("features", 0)), F.avg(F.get("features", 1))).alias("features"))
    # A join, so that the number of classes doesn't matter; ties go to the smaller class.
    nearest = nearest_neighbours(points.withColumn("features", head_slots("features", 2)), means,
                                 1, 2, train_id="label")
    return nearest.select(F.col("qid").alias("specimen_id"), F.col("tid").cast("int")
                          .alias("cluster"), F.sqrt("d2").alias("distance"))


# ---------------------------------------------------------------------------------------------
# Logistic regression
# ---------------------------------------------------------------------------------------------


def binary_points(points: DataFrame) -> DataFrame:
    """Classes 0 and 1 with the logistic holdout flag."""
    return (points.where(F.col("label") < F.lit(2.0))
            .withColumn("is_test",
                        uniform(LOGISTIC_SPLIT_SEED, "specimen_id") < F.lit(LOGISTIC_TEST_SHARE)))


def _encoded(points: DataFrame, encoding: str) -> tuple[DataFrame, str]:
    prepared = bucketizer().transform(with_slot_inputs(binary_points(points)))
    if encoding == "bucketed":
        return bucket_assembler().transform(prepared), "features_bucketized"
    encoder = one_hot_encoder().fit(prepared.where(~F.col("is_test")))
    return one_hot_assembler().transform(encoder.transform(prepared)), "features_one_hot"


def fit_logistic(points: DataFrame, encoding: str = "bucketed", intercept: bool = True):
    """Fit the logistic model on training rows; return ``(model, encoded rows, features)``."""
    encoded, features = _encoded(points, encoding)
    lr = LogisticRegression(featuresCol=features, labelCol="label", regParam=0.0,
                            elasticNetParam=0.0, maxIter=LOGISTIC_MAX_ITER, family="binomial",
                            fitIntercept=intercept)
    model = lr.fit(encoded.where(~F.col("is_test")))
    return model, encoded, features


def logistic_test_scores(points: DataFrame, encoding: str) -> DataFrame:
    """Test rows with the probability of class 1 and the 0.5-threshold prediction."""
    model, encoded, _ = fit_logistic(points, encoding)
    scored = model.transform(encoded.where(F.col("is_test")))
    probability = F.get(from_ml_vector("probability"), 1)
    return scored.select("specimen_id", "label", probability.alias("probability")).withColumn(
        "prediction", (F.col("probability") > F.lit(0.5)).cast("double"))


def logreg_bucketed(spark: SparkSession, root: str) -> DataFrame:
    """Binary logistic regression on the two bucket indices, scored on the 25% holdout."""
    return logistic_test_scores(load_points(spark, root), "bucketed")


def logreg_one_hot(spark: SparkSession, root: str) -> DataFrame:
    """The same model on one-hot buckets (six features)."""
    return logistic_test_scores(load_points(spark, root), "one_hot")


def logreg_no_intercept(spark: SparkSession, root: str) -> DataFrame:
    """Logistic regression without an intercept on the bucket indices: margin and prediction."""
    model, encoded, features = fit_logistic(load_points(spark, root), "bucketed", intercept=False)
    w0, w1 = (float(w) for w in model.coefficients.toArray())
    test = encoded.where(F.col("is_test"))
    margin = F.lit(w0) * F.col("length_bucket") + F.lit(w1) * F.col("width_bucket")
    return test.select("specimen_id", "label", margin.alias("margin")).withColumn(
        "prediction", (F.col("margin") > F.lit(0.0)).cast("double"))


def logreg_coefficients(spark: SparkSession, root: str) -> DataFrame:
    """Named coefficients of the bucketed model and each term's contribution per test row."""
    model, encoded, _ = fit_logistic(load_points(spark, root), "bucketed")
    w0, w1 = (float(w) for w in model.coefficients.toArray())
    b = float(model.intercept)
    terms = F.array(
        F.struct(F.lit("intercept").alias("term"), F.lit(b).alias("coefficient"),
                 F.lit(b).alias("contribution")),
        F.struct(F.lit("length_bucket").alias("term"), F.lit(w0).alias("coefficient"),
                 (F.lit(w0) * F.col("length_bucket")).alias("contribution")),
        F.struct(F.lit("width_bucket").alias("term"), F.lit(w1).alias("coefficient"),
                 (F.lit(w1) * F.col("width_bucket")).alias("contribution")))
    return encoded.where(F.col("is_test")).select("specimen_id", F.inline(terms))


def logreg_comparison(spark: SparkSession, root: str) -> DataFrame:
    """Accuracy, exact AUC and weighted F1 of both logistic encodings on the test rows."""
    points = load_points(spark, root)
    rows = []
    for name in ("bucketed", "one_hot"):
        with sized_caches(spark):
            scored = logistic_test_scores(points, name).persist()
        acc = metrics.accuracy(scored).first()
        auc = metrics.roc_auc(scored.select(F.col("probability").alias("score"),
                                            (F.col("label") == F.lit(1.0)).alias("is_positive"))
                              ).first()["auc"]
        f1 = metrics.weighted_f1(scored).first()["weighted_f1"]
        scored.unpersist()
        rows.append((name, int(acc["rows"]), acc["accuracy"], auc, f1))
    table = spark.createDataFrame(
        rows, "model string, test_rows bigint, accuracy double, auc double, weighted_f1 double")
    return write_table(table, fresh_path(spark, "logreg_comparison"))


def logreg_score_auc(spark: SparkSession, root: str) -> DataFrame:
    """Exact AUC of both logistic models on the test rows, ranked by raw score (the logit) and by
    probability; they differ only where different raw scores round to one probability."""
    points = load_points(spark, root)
    rows = []
    for name in ("bucketed", "one_hot"):
        model, encoded, _ = fit_logistic(points, name)
        scored = model.transform(encoded.where(F.col("is_test"))).select(
            (F.col("label") == F.lit(1.0)).alias("is_positive"),
            F.get(from_ml_vector("rawPrediction"), 1).alias("raw"),
            F.get(from_ml_vector("probability"), 1).alias("probability"))
        scored = write_table(scored, fresh_path(spark, "logistic_scores"))
        raw, probability = (metrics.roc_auc(scored, score).first()
                            for score in ("raw", "probability"))
        rows.append((name, raw["positives"], raw["negatives"], raw["auc"], probability["auc"]))
    return spark.createDataFrame(rows, "model string, positives bigint, negatives bigint, "
                                       "auc_raw double, auc_probability double")


# ---------------------------------------------------------------------------------------------
# Decision tree and random forest
# ---------------------------------------------------------------------------------------------


def tree_points(points: DataFrame) -> DataFrame:
    """1-based labels, the tree holdout flag and the dense features as an ML vector."""
    return points.select(
        "specimen_id", (F.col("label") + F.lit(1.0)).alias("label"), "features",
        to_ml_vector("features").alias("features_vec"),
        is_tree_test().alias("is_test"))


def _indexed(rows: DataFrame):
    """Index labels on training rows only; reuse the fitted index on every row."""
    indexer = label_indexer("label", "indexed").fit(rows.where(~F.col("is_test")))
    return indexer, indexer.transform(rows)


def _label_back(indexer, prediction: str = "prediction") -> IndexToString:
    return IndexToString(inputCol=prediction, outputCol="predicted_label",
                         labels=indexer.labels)


def _tree(max_depth: int = TREE_MAX_DEPTH, leaf_col: str = "") -> DecisionTreeClassifier:
    return DecisionTreeClassifier(labelCol="indexed", featuresCol="features_vec",
                                  maxDepth=max_depth, maxBins=MAX_BINS, impurity="gini",
                                  leafCol=leaf_col)


def forest(max_depth: int = FOREST_DEPTH) -> RandomForestClassifier:
    return RandomForestClassifier(labelCol="indexed", featuresCol="poly_vec",
                                  numTrees=FOREST_TREES, maxDepth=max_depth, maxBins=MAX_BINS,
                                  seed=FOREST_SEED)


def fit_tree(points: DataFrame):
    """Fit the depth-5 tree on training rows: ``(indexer, model, indexed rows)``."""
    indexer, rows = _indexed(tree_points(points))
    model = _tree(leaf_col="leaf").fit(rows.where(~F.col("is_test")))
    return indexer, model, rows


def predicted_labels(indexer, model, test: DataFrame) -> DataFrame:
    scored = _label_back(indexer).transform(model.transform(test))
    return scored.select("specimen_id", "label",
                         F.col("predicted_label").cast("double").alias("prediction"))


def decision_tree(spark: SparkSession, root: str) -> DataFrame:
    """Three-class tree on the four slots, scored on the 30% holdout (1-based labels)."""
    indexer, model, rows = fit_tree(load_points(spark, root))
    return predicted_labels(indexer, model, rows.where(F.col("is_test")))


def save_tree(points: DataFrame, path: str) -> None:
    """Fit the depth-5 tree and save it at ``path`` as a pipeline from ``features_vec`` to the
    1-based ``predicted_label``."""
    indexer, model, _ = fit_tree(points)
    PipelineModel(stages=[model, _label_back(indexer)]).save(path)


def tree_predictions(model: PipelineModel, specimens: DataFrame) -> DataFrame:
    """``specimen_id`` and ``prediction`` of every row with features, by a loaded tree."""
    dense = specimens.where(F.col("features").isNotNull()).select(
        "specimen_id", to_ml_vector(dense_slots("features")).alias("features_vec"))
    return model.transform(dense).select(
        "specimen_id", F.col("predicted_label").cast("double").alias("prediction"))


def forest_rows(points: DataFrame):
    indexer, rows = _indexed(tree_points(points))
    return indexer, polynomial_expansion("features_vec", "poly_vec").transform(rows)


def random_forest(spark: SparkSession, root: str) -> DataFrame:
    """Twenty depth-2 trees on degree-2 features, scored on the 30% holdout."""
    indexer, rows = forest_rows(load_points(spark, root))
    model = forest().fit(rows.where(~F.col("is_test")))
    return predicted_labels(indexer, model, rows.where(F.col("is_test")))


def tree_rules(spark: SparkSession, root: str) -> DataFrame:
    """The fitted tree as readable leaf rules, with the training rows each leaf receives."""
    indexer, model, rows = fit_tree(load_points(spark, root))
    leaves = parse_tree(model.toDebugString)
    labels = [float(v) for v in indexer.labels]
    counts = (model.transform(rows.where(~F.col("is_test")))
              .groupBy(F.col("leaf").cast("int").alias("leaf"))
              .agg(F.count(F.lit(1)).alias("training_rows")))
    rules = spark.createDataFrame(
        [(leaf.leaf, rule_text(leaf, SLOT_NAMES), labels[int(leaf.prediction)])
         for leaf in leaves], "leaf int, rule string, prediction double")
    return (rules.join(counts, "leaf", "left")
            .select("leaf", "rule", "prediction",
                    F.coalesce("training_rows", F.lit(0)).cast("long").alias("training_rows")))


def tree_rule_leaves(spark: SparkSession, root: str) -> DataFrame:
    """Test rows with the leaf their features reach under the published rules and the leaf
    index the model itself reports; the two columns agree."""
    _, model, rows = fit_tree(load_points(spark, root))
    leaves = parse_tree(model.toDebugString)
    scored = model.transform(rows.where(F.col("is_test")))
    return scored.select("specimen_id", leaf_expression(leaves, "features").alias("rule_leaf"),
                         F.col("leaf").cast("int").alias("model_leaf"))


# ---------------------------------------------------------------------------------------------
# Cross-validated searches
# ---------------------------------------------------------------------------------------------


def _cv_search(rows: DataFrame, estimator, depth_param, depths, folds: int, spark: SparkSession,
               base=None) -> DataFrame:
    train = rows.where(~F.col("is_test")).withColumn(
        "fold", F.least(F.floor(uniform(CV_FOLD_SEED, "specimen_id") * F.lit(folds)),
                        F.lit(folds - 1)).cast("int"))
    grid = ParamGridBuilder()
    if base:
        grid = grid.baseOn(base)
    grid = grid.addGrid(depth_param, list(depths)).build()
    evaluator = MulticlassClassificationEvaluator(labelCol="indexed", predictionCol="prediction",
                                                  metricName="accuracy")
    with sized_caches(spark):
        train.persist()
        try:
            cv = CrossValidator(estimator=estimator, estimatorParamMaps=grid, evaluator=evaluator,
                                numFolds=folds, foldCol="fold", parallelism=CV_PARALLELISM)
            fitted = cv.fit(train)
        finally:
            train.unpersist()
    means = list(fitted.avgMetrics)
    best = max(range(len(depths)), key=lambda i: (means[i], -depths[i]))
    model = fitted.bestModel
    if model.getOrDefault("maxDepth") != depths[best]:
        model = estimator.copy({depth_param: depths[best]}).fit(rows.where(~F.col("is_test")))
    test = model.transform(rows.where(F.col("is_test")))
    test_accuracy = evaluator.evaluate(test) if test.take(1) else None
    out = [(int(d), float(m), i == best, test_accuracy if i == best else None)
           for i, (d, m) in enumerate(zip(depths, means))]
    schema = T.StructType([T.StructField("max_depth", T.IntegerType()),
                           T.StructField("cv_accuracy", T.DoubleType()),
                           T.StructField("is_best", T.BooleanType()),
                           T.StructField("test_accuracy", T.DoubleType())])
    return spark.createDataFrame(out, schema)


def tree_cv_search(spark: SparkSession, root: str) -> DataFrame:
    """Five-fold search over tree depth 2, 4, 6, 10; the best depth is refit and tested."""
    _, rows = _indexed(tree_points(load_points(spark, root)))
    tree = _tree()
    return _cv_search(rows, tree, tree.maxDepth, TREE_CV_DEPTHS, TREE_CV_FOLDS, spark)


def forest_cv_search(spark: SparkSession, root: str) -> DataFrame:
    """Two-fold search over forest depth 2, 4, 8, 12 with twenty trees."""
    _, rows = forest_rows(load_points(spark, root))
    estimator = forest()
    return _cv_search(rows, estimator, estimator.maxDepth, FOREST_CV_DEPTHS, FOREST_CV_FOLDS,
                      spark, base={estimator.numTrees: FOREST_TREES})
