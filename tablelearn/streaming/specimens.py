"""Scoring specimens with a saved decision tree as they arrive."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tablelearn.operators.dedupe import drop_copies
from tablelearn.plans.models import tree_predictions
from tablelearn.sources.tables import SPECIMENS_SCHEMA
from tablelearn.streaming.running import start_query, trigger


def start_scoring(spark: SparkSession, landing: str, model_path: str, output: str,
                  checkpoint: str, available_now: bool = True,
                  interval: str | None = None) -> StreamingQuery:
    """Append ``specimen_id`` and ``prediction`` of arriving specimens to the table at ``output``.

    The tree is loaded from ``model_path``. Every row is scored on its own, so the stream needs
    neither a shuffle nor state, however many specimens it has seen; the file sink and the
    checkpoint lose and repeat nothing across a restart.
    """
    model = PipelineModel.load(model_path)
    specimens = spark.readStream.schema(SPECIMENS_SCHEMA).parquet(landing)
    writer = (tree_predictions(model, specimens).writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint).option("path", output))
    return start_query(spark, trigger(writer, available_now, interval), None)


def read_predictions(spark: SparkSession, output: str) -> DataFrame:
    """One prediction per specimen from the table that :func:`start_scoring` writes. A specimen that
    was delivered again has equal rows there, since one model scores them all."""
    return drop_copies(spark.read.schema("specimen_id long, prediction double").parquet(output))
