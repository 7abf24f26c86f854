"""Intermediate tables in the cluster's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tablelearn.session import fresh_path
from tablelearn.sources.tables import write_table


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` under the folder named by ``spark.checkpoint.dir`` and read it back.

    What follows restarts from these files when executors are lost, and Spark knows their size, so
    it sends a small table to every task and shuffles a large one.
    """
    return write_table(df, fresh_path(df.sparkSession, name))
