"""Session construction and the shared folder for written tables and checkpoints."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Settings every job relies on: adaptive execution (coalescing, skew splitting, also for cached
# tables), UTC session time and Arrow transfer for the few pandas steps.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def sized_conf(input_bytes: int, cores: int, partition_bytes: int = 256 * 1024 ** 2) -> dict:
    """Shuffle and scan settings for an input of ``input_bytes`` on ``cores`` executor cores.

    The initial shuffle partition count gives each shuffle partition about ``partition_bytes``
    of input (the dedupe shuffle moves roughly the input's text), and at least three per core;
    adaptive execution then coalesces small partitions and splits skewed ones. Scan splits stay
    at 128 MB so a task's rows (texts up to a few hundred kilobytes) fit in memory.
    """
    partitions = max(3 * cores, -(-input_bytes // partition_bytes))
    return {
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": str(partitions),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(128 * 1024 ** 2),
        "spark.sql.files.maxPartitionBytes": str(128 * 1024 ** 2),
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
    }


def build_session(master: str | None = None, app_name: str = "tablelearn",
                  shuffle_partitions: int | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the library's defaults.

    On a cluster leave ``master`` unset and let the launcher decide; ``shuffle_partitions``
    should then be sized so that a shuffle partition stays around 128-256 MB.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = dict(DEFAULT_CONF)
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Written tables and checkpoints go there, so that they survive the loss of an executor. When
    the setting is absent and Spark runs in local mode (tests, a laptop), a fresh folder is
    created and registered; on a cluster the setting is required.
    """
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir", None) or _runtime_conf(spark)
    if configured:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    folder = tempfile.mkdtemp(prefix="tablelearn-")
    spark.conf.set("spark.checkpoint.dir", folder)
    sc.setCheckpointDir(folder)
    return folder


def _runtime_conf(spark: SparkSession) -> str | None:
    try:
        return spark.conf.get("spark.checkpoint.dir", None)
    except Exception:
        return None


def fresh_path(spark: SparkSession, name: str) -> str:
    """A new, unused location under the shared folder for a table called ``name``."""
    return f"{shared_dir(spark)}/tables/{name}-{uuid.uuid4().hex[:12]}"


@contextmanager
def sized_caches(spark: SparkSession) -> Iterator[None]:
    """Let adaptive execution size the partitions of tables cached inside the block.

    Iterative fits read their cached input once per iteration. By default a cached plan keeps
    the session's raw shuffle width (for example 200 nearly empty partitions for a small
    training set), and every iteration pays for that many tasks; with this setting the cached
    table gets the coalesced partitioning adaptive execution would use anyway. The setting is
    session-wide while the block runs and is restored afterwards.
    """
    key = "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning"
    previous = spark.conf.get(key)
    spark.conf.set(key, "true")
    try:
        yield
    finally:
        spark.conf.set(key, previous)
