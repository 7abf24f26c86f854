"""From raw documents to packed training sequences.

Each stage is a function of (spark, docs, sf_dir): ``docs`` holds what the stage before it kept, with
the columns of the ``documents`` table, and ``sf_dir`` is the folder with the tables ``labels`` and
``benchmark``. Between stages the documents are written as Parquet and read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelearn.llm import (
    decontamination, near_duplicates, packing, personal_data, toxicity,
)
from tablelearn.llm.stored import stored
from tablelearn.sources.tables import read_table


def _without(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """``docs`` without those whose id is in ``ids``; documents without an id stay."""
    return docs.join(stored(ids.select("doc_id").distinct(), "dropped"), "doc_id", "left_anti") \
        .select(*docs.columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents with a toxicity score under 0.5; the classifier learns from ``labels``."""
    model = toxicity.fit_from_tables(read_table(spark, sf_dir, "documents"),
                                     read_table(spark, sf_dir, "labels"))
    return docs.where(toxicity.toxicity_score(model) < 0.5)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates."""
    found = near_duplicates.near_duplicates(docs)
    return _without(docs, found.where("doc_id <> component_id"))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that hold no passage of ``benchmark``."""
    return _without(docs, decontamination.leaked_passages(
        docs, read_table(spark, sf_dir, "benchmark")))


def replace_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep all documents, with surrogates in the place of personal data."""
    return personal_data.with_surrogates(docs, key="corpus")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One row per training sequence: ``sequence_id``, ``ids`` and ``doc_ids``."""
    return packing.sequences(packing.packed(
        packing.token_pieces(docs, packing.tokenizer_definition())))


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("personal data", replace_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table in ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
