"""Starting streaming queries with the settings that their checkpoints keep."""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery


def trigger(writer, available_now: bool, interval: str | None):
    if available_now:
        return writer.trigger(availableNow=True)
    if interval:
        return writer.trigger(processingTime=interval)
    return writer


def start_query(spark: SparkSession, writer, state_partitions: int | None) -> StreamingQuery:
    """Start ``writer`` with ``state_partitions`` partitions for its shuffles and state.

    The count is fixed in the checkpoint at the first start and kept on every restart, so it is
    chosen here for the job rather than inherited from whatever the session happens to hold;
    by default it is the cluster's core count. The query copies the session settings when it
    starts, so the session's own value is put back right after.
    """
    partitions = state_partitions or spark.sparkContext.defaultParallelism
    previous = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", str(partitions))
    try:
        return writer.start()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", previous)
