"""Feature engineering on the points with ``pyspark.ml`` stages.

Stages run inside the JVM. Fitted statistics (means, deviations, label order) are
model-sized; fitting them is one distributed aggregate over the points.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.feature import (
    Bucketizer, Normalizer, OneHotEncoder, PolynomialExpansion, StandardScaler, StringIndexer,
    VectorAssembler,
)
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelearn.functions.hashing import uniform
from tablelearn.functions.vectors import from_ml_vector, head_slots, norm, to_ml_vector
from tablelearn.plans.points import load_points
from tablelearn.plans.sampling import TREE_SPLIT_SEED, TREE_TEST_SHARE

# Bucket edges for the standardised slots: buckets 0-3 are [-inf, -0.5), [-0.5, 0), [0, 0.5),
# [0.5, +inf].
BUCKET_SPLITS = [-float("inf"), -0.5, 0.0, 0.5, float("inf")]



def with_first_two(points: DataFrame) -> DataFrame:
    """Append ``features2_vec``: the first two slots as an ML vector."""
    return points.withColumn("features2_vec", to_ml_vector(head_slots("features", 2)))


def with_slot_inputs(points: DataFrame) -> DataFrame:
    """Append ``sepal_length`` and ``sepal_width`` (slots 0, 1). Adding 0.0 turns a negative
    zero into zero, so that it falls in the bucket starting at 0."""
    return points.withColumns({
        "sepal_length": F.get("features", 0) + F.lit(0.0),
        "sepal_width": F.get("features", 1) + F.lit(0.0)})


def bucketizer() -> Bucketizer:
    return Bucketizer(splitsArray=[BUCKET_SPLITS, BUCKET_SPLITS],
                      inputCols=["sepal_length", "sepal_width"],
                      outputCols=["length_bucket", "width_bucket"])


def bucket_assembler() -> VectorAssembler:
    return VectorAssembler(inputCols=["length_bucket", "width_bucket"],
                           outputCol="features_bucketized")


def one_hot_encoder() -> OneHotEncoder:
    """Indicator slots per bucket with the last bucket dropped; the width comes from the bucket
    metadata (four buckets, three slots), not from the values seen."""
    return OneHotEncoder(inputCols=["length_bucket", "width_bucket"],
                         outputCols=["length_one_hot", "width_one_hot"], dropLast=True)


def one_hot_assembler() -> VectorAssembler:
    return VectorAssembler(inputCols=["length_one_hot", "width_one_hot"],
                           outputCol="features_one_hot")


def bucket_pipeline() -> Pipeline:
    return Pipeline(stages=[bucketizer(), bucket_assembler()])


def one_hot_pipeline() -> Pipeline:
    return Pipeline(stages=[bucketizer(), one_hot_encoder(), one_hot_assembler()])


def label_indexer(input_col: str = "label", output_col: str = "indexed") -> StringIndexer:
    """Labels to indices by falling frequency; equal frequencies by the label text."""
    return StringIndexer(inputCol=input_col, outputCol=output_col,
                         stringOrderType="frequencyDesc")


def polynomial_expansion(input_col: str = "features_vec",
                         output_col: str = "poly_vec") -> PolynomialExpansion:
    """All monomials of degree 1 and 2: (a, b) gives a, a*a, b, a*b, b*b."""
    return PolynomialExpansion(degree=2, inputCol=input_col, outputCol=output_col)


def is_tree_test(id_col: str = "specimen_id"):
    """The 30% holdout of the tree models, also used for the train-only scaler."""
    return uniform(TREE_SPLIT_SEED, id_col) < F.lit(TREE_TEST_SHARE)


# ---------------------------------------------------------------------------------------------
# Jobs
# ---------------------------------------------------------------------------------------------


def standard_scaled_features(spark: SparkSession, root: str) -> DataFrame:
    """Slots 0 and 1 centred and divided by their sample standard deviation over all points."""
    points = with_first_two(load_points(spark, root))
    scaler = StandardScaler(withMean=True, withStd=True, inputCol="features2_vec",
                            outputCol="scaled").fit(points)
    scaled = scaler.transform(points).select("specimen_id", from_ml_vector("scaled")
                                             .alias("standardized"))
    return scaled.select("specimen_id", "standardized",
                         F.get("standardized", 0).alias("standardized_length"))


def normalized_features(spark: SparkSession, root: str) -> DataFrame:
    """Slots 0 and 1 scaled to unit Euclidean norm (a zero vector stays zero)."""
    points = with_first_two(load_points(spark, root))
    normalizer = Normalizer(p=2.0, inputCol="features2_vec", outputCol="normalized_vec")
    out = normalizer.transform(points).select(
        "specimen_id", from_ml_vector("normalized_vec").alias("normalized"),
        norm(head_slots("features", 2), 2.0).alias("features_length"))
    return out.select("specimen_id", "normalized", "features_length",
                      norm("normalized", 2.0).alias("normalized_length"))


def bucketized_features(spark: SparkSession, root: str) -> DataFrame:
    """Bucket indices of slots 0 and 1 with the fixed splits."""
    points = with_slot_inputs(load_points(spark, root))
    return bucketizer().transform(points).select("specimen_id", "length_bucket", "width_bucket")


def assembled_buckets(points: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The two bucket indices assembled into one vector, by hand and by a fitted pipeline."""
    prepared = with_slot_inputs(points)
    by_hand = bucket_assembler().transform(bucketizer().transform(prepared))
    by_pipeline = bucket_pipeline().fit(prepared).transform(prepared)
    return by_hand, by_pipeline


def assembled_bucket_features(spark: SparkSession, root: str) -> DataFrame:
    """Bucket indices assembled into ``features_bucketized`` through a fitted pipeline."""
    _, by_pipeline = assembled_buckets(load_points(spark, root))
    return by_pipeline.select("specimen_id", "label",
                              from_ml_vector("features_bucketized").alias("features_bucketized"))


def one_hot_buckets(spark: SparkSession, root: str) -> DataFrame:
    """One-hot bucket indicators (three slots each) and their six-slot assembly."""
    prepared = with_slot_inputs(load_points(spark, root))
    encoded = one_hot_pipeline().fit(prepared).transform(prepared)
    return encoded.select("specimen_id", from_ml_vector("length_one_hot").alias("length_one_hot"),
                          from_ml_vector("width_one_hot").alias("width_one_hot"),
                          from_ml_vector("features_one_hot").alias("features_one_hot"))


def indexed_labels(spark: SparkSession, root: str) -> DataFrame:
    """1-based labels indexed by falling frequency."""
    points = load_points(spark, root).withColumn("label", F.col("label") + F.lit(1.0))
    model = label_indexer().fit(points)
    return model.transform(points).select("specimen_id", "label", "indexed")


def polynomial_features(spark: SparkSession, root: str) -> DataFrame:
    """All degree-1 and degree-2 monomials of the four slots, fourteen doubles."""
    points = load_points(spark, root).withColumn("features_vec", to_ml_vector("features"))
    expanded = polynomial_expansion().transform(points)
    return expanded.select("specimen_id", from_ml_vector("poly_vec").alias("poly_features"))


def scaler_fit_on_train(spark: SparkSession, root: str) -> DataFrame:
    """Standard scaling fitted on the training split only, applied to the held-out rows."""
    points = with_first_two(load_points(spark, root)).withColumn("is_test", is_tree_test())
    scaler = StandardScaler(withMean=True, withStd=True, inputCol="features2_vec",
                            outputCol="scaled").fit(points.where(~F.col("is_test")))
    test = points.where(F.col("is_test"))
    return scaler.transform(test).select("specimen_id",
                                         from_ml_vector("scaled").alias("standardized"))
