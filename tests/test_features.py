"""Feature stages on the small cases with known outputs."""

import math

from pyspark.ml.feature import Bucketizer, Normalizer, StandardScaler
from pyspark.sql import functions as F

from tablelearn.functions.vectors import (
    dense_from_pairs, dot, from_ml_vector, norm, sparse_from_dense, sparse_to_dense,
    to_ml_vector,
)
from tablelearn.plans import features, points


def _vectors(spark, rows):
    df = spark.createDataFrame([(i, list(map(float, r))) for i, r in enumerate(rows)],
                               "id int, a array<double>")
    return df.withColumn("v", to_ml_vector("a"))


def test_standard_scaler_sample_deviation_and_constant_slot(spark):
    df = _vectors(spark, [(2, 3), (4, 3), (0, 3)])
    model = StandardScaler(withMean=True, withStd=True, inputCol="v", outputCol="s").fit(df)
    got = [r[0] for r in model.transform(df).orderBy("id").select(from_ml_vector("s")).collect()]
    assert got == [[0.0, 0.0], [1.0, 0.0], [-1.0, 0.0]]


def test_normalizer_keeps_zero_vector(spark):
    df = _vectors(spark, [(0, 0), (3, 4)])
    out = Normalizer(p=2.0, inputCol="v", outputCol="n").transform(df).orderBy("id")
    assert [r[0] for r in out.select(from_ml_vector("n")).collect()] == [[0.0, 0.0], [0.6, 0.8]]


def test_bucket_edges_and_negative_zero(spark):
    values = [-math.inf, -0.6, -0.5, -0.0, 0.0, 0.5, math.inf, None]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "id int, x double")
    df = df.withColumn("y", F.col("x") + F.lit(0.0))
    b = Bucketizer(splits=features.BUCKET_SPLITS, inputCol="y", outputCol="b",
                   handleInvalid="keep")
    got = [r[0] for r in b.transform(df).orderBy("id").select("b").collect()]
    assert got == [0.0, 0.0, 1.0, 2.0, 2.0, 3.0, 3.0, None]


def test_one_hot_width_from_bucket_metadata(spark):
    # Only buckets 0-2 are seen, yet the encoding keeps three slots per input (four buckets).
    df = spark.createDataFrame([(i, v, v) for i, v in enumerate([-0.7, -0.2, 0.2])],
                               "specimen_id int, sepal_length double, sepal_width double")
    encoded = features.one_hot_pipeline().fit(df).transform(df).orderBy("specimen_id")
    got = [r[0] for r in encoded.select(from_ml_vector("length_one_hot")).collect()]
    assert got == [[1.0, 0.0, 0.0], [0.0, 1.0, 0.0], [0.0, 0.0, 1.0]]
    wide = encoded.select(from_ml_vector("features_one_hot")).first()[0]
    assert len(wide) == 6


def test_label_index_ties_order_by_text(spark):
    df = spark.createDataFrame([(2.0,), (10.0,), (1.0,), (1.0,)], "label double")
    model = features.label_indexer().fit(df)
    assert model.labels == ["1.0", "10.0", "2.0"]


def test_polynomial_order(spark):
    df = _vectors(spark, [(2, 3)])
    out = features.polynomial_expansion("v", "p").transform(df)
    assert out.select(from_ml_vector("p")).first()[0] == [2.0, 4.0, 3.0, 6.0, 9.0]


def test_assembled_by_hand_equals_pipeline(spark, sf001):
    by_hand, by_pipeline = features.assembled_buckets(points.load_points(spark, sf001))
    cols = ["specimen_id", from_ml_vector("features_bucketized").alias("f")]
    a, b = by_hand.select(*cols), by_pipeline.select(*cols)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_sparse_dense_round_trip(spark):
    df = spark.createDataFrame(
        [(1, (4, [0, 2], [1.5, -2.0])), (2, (4, [], [])), (3, None)],
        "id int, v struct<size:int, indices:array<int>, values:array<double>>")
    dense = df.select("id", sparse_to_dense("v").alias("d")).orderBy("id").collect()
    assert [r["d"] for r in dense] == [[1.5, 0.0, -2.0, 0.0], [0.0, 0.0, 0.0, 0.0], None]
    back = df.select(sparse_from_dense(sparse_to_dense("v")).alias("s")).orderBy("id").first()
    assert back["s"]["indices"] == [0, 2] and back["s"]["values"] == [1.5, -2.0]
    pairs = spark.createDataFrame([([1, 3], [2.0, 4.0])], "i array<int>, x array<double>")
    assert pairs.select(dense_from_pairs(4, "i", "x")).first()[0] == [0.0, 2.0, 0.0, 4.0]


def test_dot_and_norms(spark):
    df = spark.createDataFrame([([3.0, -4.0],)], "a array<double>")
    row = df.select(dot("a", "a"), norm("a", 2.0), norm("a", 1.0), norm("a", float("inf")),
                    norm("a", 3.0)).first()
    assert row[0] == 25.0 and row[1] == 5.0 and row[2] == 7.0 and row[3] == 4.0
    assert abs(row[4] - (27 + 64) ** (1 / 3)) < 1e-12


def test_feature_summary_single_pass_values(spark):
    df = spark.createDataFrame([(v,) for v in (2.0, 10.0, 1.0, 1.0)], "x double")
    row = df.agg(F.count("x"), F.avg("x"), F.stddev_samp("x"), F.min("x"), F.max("x")).first()
    assert row[0] == 4 and row[1] == 3.5 and abs(row[2] - 4.358899) < 1e-6
    assert (row[3], row[4]) == (1.0, 10.0)


def test_indexing_works_on_arrays_not_on_ml_vectors(spark):
    import pytest
    from pyspark.errors import AnalysisException
    df = _vectors(spark, [(1, 2)])
    assert df.select(F.get("a", 1)).first()[0] == 2.0
    with pytest.raises(AnalysisException):
        df.select(F.get("v", 1)).collect()
    assert df.select(F.get(from_ml_vector("v"), 1)).first()[0] == 2.0
