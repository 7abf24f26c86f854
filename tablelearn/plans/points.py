"""Labelled points from the specimen table, and the vector-column jobs over them.

A specimen's features arrive as a sparse vector ``struct<size, indices, values>``. A *point* is a
distinct specimen with both features and label: a 0-based label and a dense ``array<double>``.
All vector arithmetic here is built-in array expressions evaluated in the JVM; no Python runs
per row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelearn.functions.vectors import dot, element, head_slots, norm, sparse_to_dense
from tablelearn.operators.dedupe import drop_copies
from tablelearn.sources.tables import read_specimens

# Display names of the four measurement slots, in slot order.
SLOT_NAMES = ("sepal_length", "sepal_width", "petal_length", "petal_width")

# SQL function reading one slot of a dense vector: null for a null vector or a slot outside it.
ELEMENT_GETTER_SQL = ("CREATE OR REPLACE TEMPORARY FUNCTION vector_element("
                      "v ARRAY<DOUBLE>, i INT) RETURNS DOUBLE RETURN get(v, i)")

# The same for a sparse vector struct: 0.0 for an unlisted slot inside the vector.
SPARSE_ELEMENT_GETTER_SQL = (
    "CREATE OR REPLACE TEMPORARY FUNCTION sparse_vector_element("
    "v STRUCT<size: INT, indices: ARRAY<INT>, values: ARRAY<DOUBLE>>, i INT) RETURNS DOUBLE "
    "RETURN CASE WHEN v IS NULL OR i < 0 OR i >= v.size THEN NULL "
    "ELSE coalesce(get(v.values, array_position(v.indices, i)::INT - 1), 0.0) END")


def dense_slots(features: Column | str) -> Column:
    """The four slots of a sparse vector. A missing vector gives zeros: jobs leave such rows out, but
    Spark may apply a later filter on a model's output to them first, and models can't read nulls."""
    return F.coalesce(sparse_to_dense(features), F.array_repeat(F.lit(0.0), len(SLOT_NAMES)))


def points_from(specimens: DataFrame) -> DataFrame:
    """``(specimen_id, label, features)``: labelled specimens once each, label shifted to 0."""
    labelled = specimens.where(F.col("features").isNotNull() & F.col("label").isNotNull())
    unique = drop_copies(labelled, "specimen_id", "features", "label")
    return unique.select("specimen_id", (F.col("label") - F.lit(1.0)).alias("label"),
                         dense_slots("features").alias("features"))


def featured_specimens(specimens: DataFrame) -> DataFrame:
    """``(specimen_id, label, features)`` for every distinct specimen with features, labelled
    or not; the label is left as stored."""
    with_features = specimens.where(F.col("features").isNotNull())
    unique = drop_copies(with_features, "specimen_id", "features", "label")
    return unique.select("specimen_id", "label", sparse_to_dense("features").alias("features"))


def load_points(spark: SparkSession, root: str) -> DataFrame:
    return points_from(read_specimens(spark, root))


def with_slot_columns(points: DataFrame, features: str = "features") -> DataFrame:
    """Append the four named slot columns (``sepal_length`` ...) as doubles."""
    return points.withColumns({name: element(features, i).cast("double")
                               for i, name in enumerate(SLOT_NAMES)})


# ---------------------------------------------------------------------------------------------
# Jobs
# ---------------------------------------------------------------------------------------------


def specimen_points(spark: SparkSession, root: str) -> DataFrame:
    """Raw specimens as labelled points: 0-based label and a dense feature array."""
    return load_points(spark, root)


def feature_slots(spark: SparkSession, root: str) -> DataFrame:
    """Every listed slot of every distinct specimen's sparse vector as (slot, value)."""
    specimens = drop_copies(read_specimens(spark, root).where(F.col("features").isNotNull()),
                            "specimen_id", "features")
    pairs = F.arrays_zip(F.col("features.indices").alias("slot"),
                         F.col("features.values").alias("value"))
    return specimens.select("specimen_id", F.inline(pairs)).select(
        "specimen_id", F.col("slot").cast("int"), F.col("value").cast("double"))


def vector_self_dot(spark: SparkSession, root: str) -> DataFrame:
    """Dot product of each specimen's dense features with themselves."""
    specimens = featured_specimens(read_specimens(spark, root))
    return specimens.select("specimen_id", dot("features", "features").alias("dot"))


def vector_norm(spark: SparkSession, root: str) -> DataFrame:
    """Euclidean norm of each specimen's features."""
    specimens = featured_specimens(read_specimens(spark, root))
    return specimens.select("specimen_id", norm("features", 2.0).alias("norm"))


def vector_elements(spark: SparkSession, root: str) -> DataFrame:
    """The four slots of every point as named double columns."""
    points = with_slot_columns(load_points(spark, root))
    return points.select("specimen_id", "label", *SLOT_NAMES)


def sql_element_getter(spark: SparkSession, root: str) -> DataFrame:
    """Register a slot getter for SQL and read slot 0 through SQL over a view of the points."""
    spark.sql(ELEMENT_GETTER_SQL)
    spark.sql(SPARSE_ELEMENT_GETTER_SQL)
    load_points(spark, root).createOrReplaceTempView("points")
    return spark.sql("SELECT specimen_id, vector_element(features, 0) AS sepal_length "
                     "FROM points")


def first_two_features(spark: SparkSession, root: str) -> DataFrame:
    """The first two slots as a dense two-slot array, with the 0-based label."""
    points = load_points(spark, root)
    return points.select("specimen_id", "label", head_slots("features", 2).alias("features2"))


def elementwise_feature_sum(spark: SparkSession, root: str, slots: int = 4) -> DataFrame:
    """Slot-by-slot sum of all points' features: one row per slot, even with no points.

    One aggregate row carries every slot's sum (partial sums per task, no data shuffle); it is
    then unpivoted into ``slots`` rows.
    """
    points = load_points(spark, root)
    sums = points.agg(F.count(F.lit(1)).alias("points"),
                      *[F.sum(F.coalesce(element("features", i), F.lit(0.0))).alias(f"s{i}")
                        for i in range(slots)])
    stacked = F.explode(F.array(*[F.struct(F.lit(i).alias("slot"),
                                           F.coalesce(F.col(f"s{i}"), F.lit(0.0)).alias("total"))
                                  for i in range(slots)]))
    return sums.select(stacked.alias("s"), "points").select(
        F.col("s.slot").cast("int").alias("slot"), F.col("s.total").cast("double").alias("total"),
        "points")


def feature_summary(spark: SparkSession, root: str) -> DataFrame:
    """Count, mean, sample standard deviation, min and max of the label and slots 0 and 1."""
    points = with_slot_columns(load_points(spark, root))
    columns = ("label", "sepal_length", "sepal_width")
    stats = points.agg(F.count(F.lit(1)).alias("n"), *[
        agg(c).cast("double").alias(f"{name}_{c}") for c in columns
        for name, agg in (("mean", F.avg), ("sd", F.stddev_samp), ("min", F.min),
                          ("max", F.max))])
    rows = F.explode(F.array(*[F.struct(
        F.lit(c).alias("column"), F.col("n").alias("count"), F.col(f"mean_{c}").alias("mean"),
        F.col(f"sd_{c}").alias("stddev"), F.col(f"min_{c}").alias("min"),
        F.col(f"max_{c}").alias("max")) for c in columns]))
    return stats.select(rows.alias("r")).select("r.*")


def class_balance(spark: SparkSession, root: str) -> DataFrame:
    """Points per 0-based class, plus one row (label null) counting unlabelled specimens, which is
    there even if there are none."""
    specimens = drop_copies(read_specimens(spark, root), "specimen_id", "features", "label")
    keyed = specimens.where(F.col("label").isNull() | F.col("features").isNotNull()).select(
        (F.col("label") - F.lit(1.0)).alias("label"))
    counted = keyed.groupBy("label").agg(F.count(F.lit(1)).alias("count"))
    none = spark.range(1).select(F.lit(None).cast("double").alias("label"),
                                 F.lit(0).cast("long").alias("count"))
    return counted.union(none).groupBy("label").agg(F.sum("count").alias("count"))
