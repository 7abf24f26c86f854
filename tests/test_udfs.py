"""User-function extension points agree with the built-in expressions they could replace."""

import re

import pandas as pd
from pyspark.sql import functions as F

from tablelearn.functions.text import kept_words, raw_tokens
from tablelearn.functions.udfs import map_partitions, row_function, vectorised_function
from tablelearn.plans.sampling import partition_profile

STOP = ["the", "and"]


def _keep(words):
    return [w for w in words if len(w) >= 3 and w not in STOP and not re.search("[0-9_]", w)]


def test_row_function_equals_native_filter(spark):
    df = spark.createDataFrame([("the cat and 9 dogs_x rabbits",), ("",)], "t string")
    tokens = df.select(raw_tokens("t").alias("w"))
    python = tokens.select(row_function(_keep, "array<string>")("w").alias("k"))
    native = tokens.select(kept_words("w", STOP).alias("k"))
    assert sorted(map(tuple, (r[0] for r in python.collect()))) == \
        sorted(map(tuple, (r[0] for r in native.collect())))


def test_vectorised_function_two_arguments(spark):
    df = spark.createDataFrame([(1.0, 2.0), (3.0, -1.0)], "a double, b double")
    add = vectorised_function(lambda a, b: a + b, "double")
    assert sorted(r[0] for r in df.select(add("a", "b")).collect()) == [2.0, 3.0]


def test_map_partitions_and_partition_profile(spark):
    df = spark.range(100).select(F.col("id"), (F.col("id") % 3).cast("double").alias("label")) \
        .repartition(4)
    sizes = map_partitions(df, lambda b: pd.DataFrame({"n": [len(b)]}), "n long")
    assert sum(r[0] for r in sizes.collect()) == 100
    profile = partition_profile(df).collect()
    assert sum(r["count"] for r in profile) == 100
    assert {r["partition"] for r in profile} <= set(range(4))
