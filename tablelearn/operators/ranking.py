"""Global ranks and contiguous blocks without funnelling rows through one task.

A global ``row_number()`` over an unpartitioned window moves every row into a single task. Here
rows are first cut into ordered *range buckets*; each bucket is ranked by its own window task,
and a bucket's offset is the number of rows in all earlier buckets, taken from a per-bucket
count table of at most a few thousand rows. Bucket sizes stay near ``n / buckets`` as long as
the spreading key is close to unique, which holds for row ids and for seeded hashes of them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablelearn.session import fresh_path
from tablelearn.sources.tables import write_table

# Smallest number of range buckets; larger clusters get more (see :func:`bucket_count`).
DEFAULT_BUCKETS = 256


def bucket_count(df: DataFrame, minimum: int = DEFAULT_BUCKETS) -> int:
    """Range buckets for ranking ``df``: four per shuffle partition, at least ``minimum``.

    A cluster sized for its data has shuffle partitions of a few hundred megabytes, so each
    bucket's window task stays well within one executor, and the per-bucket offset table
    (one row per bucket) stays small enough to broadcast.
    """
    partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))
    return max(minimum, 4 * partitions)


def range_bucket(df: DataFrame, key_col: str, out_col: str, edges: list[float]) -> DataFrame:
    """Append ``out_col``: the number of ``edges`` (sorted, distinct) at or below the key, by a
    binary search per row. NaN keys go after every edge."""
    if not edges:
        return df.withColumn(out_col, F.lit(0))
    splits = [-float("inf"), *edges, float("inf")]
    keyed = df.withColumn("_range_key", F.col(key_col).cast("double"))
    bucketed = Bucketizer(splits=splits, inputCol="_range_key", outputCol="_range_bucket",
                          handleInvalid="keep").transform(keyed)
    return bucketed.withColumn(out_col, F.col("_range_bucket").cast("int")) \
        .drop("_range_key", "_range_bucket")


def _ranked_in_buckets(df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[Column],
                       rank_col: str, total_col: str | None,
                       partition_cols: Sequence[str] = ()) -> DataFrame:
    """Rank rows (0-based) by ``group_cols`` then ``order_cols`` within each combination of
    ``partition_cols``, given that the order of ``group_cols`` agrees with the full order.
    ``total_col`` receives the row count of the partition."""
    partition_cols = list(partition_cols)
    group_cols = partition_cols + [c for c in group_cols if c not in partition_cols]
    buckets_only = [c for c in group_cols if c not in partition_cols]
    counts = df.groupBy(*group_cols).agg(F.count(F.lit(1)).alias("_bucket_rows"))
    # The count table has one row per bucket; its running totals are computed in small tasks.
    outer = Window.partitionBy(*partition_cols) if partition_cols else Window.partitionBy(F.lit(0))
    running = outer.orderBy(*buckets_only).rowsBetween(Window.unboundedPreceding, -1)
    extra = [F.sum("_bucket_rows").over(outer).alias(total_col)] if total_col else []
    offsets = counts.select(*group_cols, F.coalesce(F.sum("_bucket_rows").over(running), F.lit(0))
                            .alias("_offset"), *extra)
    within = Window.partitionBy(*group_cols).orderBy(*order_cols)
    ranked = df.withColumn("_within", F.row_number().over(within))
    return (ranked.join(F.broadcast(offsets), list(group_cols))
            .withColumn(rank_col, (F.col("_offset") + F.col("_within") - F.lit(1)).cast("long"))
            .drop("_offset", "_within"))


def rank_by_uniform(df: DataFrame, u_col: str, id_col: str, rank_col: str = "rank",
                    buckets: int | None = None, total_col: str | None = None,
                    partition_cols: Sequence[str] = ()) -> DataFrame:
    """0-based rank of every row by ``(u_col, id_col)``, where ``u_col`` is a uniform number in
    [0, 1) such as :func:`tablelearn.functions.hashing.uniform`; separately per combination of
    ``partition_cols`` when given. Buckets are equal slices of [0, 1), so no sampling pass is
    needed."""
    buckets = buckets or bucket_count(df)
    bucket = F.least(F.floor(F.col(u_col) * F.lit(buckets)), F.lit(buckets - 1)).cast("int")
    with_bucket = df.withColumn("_bucket", bucket)
    ranked = _ranked_in_buckets(with_bucket, ["_bucket"], [F.col(u_col), F.col(id_col)], rank_col,
                                total_col, partition_cols)
    return ranked.drop("_bucket")


def rank_by_key(df: DataFrame, key_col: str, rank_col: str = "rank",
                buckets: int | None = None, relative_error: float = 0.001,
                total_col: str | None = None) -> DataFrame:
    """0-based rank of every row by a numeric, nearly unique ``key_col`` (ties broken by the
    key only, so give it unique values). Bucket edges come from approximate quantiles; any edges
    give exact ranks, good edges give even buckets."""
    buckets = buckets or bucket_count(df)
    probabilities = [i / buckets for i in range(1, buckets)]
    edges = df.approxQuantile(key_col, probabilities, relative_error) if buckets > 1 else []
    edges = sorted(set(float(e) for e in edges))
    with_bucket = range_bucket(df, key_col, "_bucket", edges)
    ranked = _ranked_in_buckets(with_bucket, ["_bucket"], [F.col(key_col)], rank_col, total_col)
    return ranked.drop("_bucket")


def rank_by_order(df: DataFrame, *order_cols: str, rank_col: str = "rank",
                  partition_cols: Sequence[str] = ()) -> DataFrame:
    """0-based rank of every row by ``order_cols`` of any type, strings included; separately per
    combination of ``partition_cols`` when given, of which there may be as many as rows.

    Sorted ranges are written once, each is ranked on its own, and a group that spans several
    ranges continues where the one before ended, so no group has to fit into one task. Rows that
    are equal in all these columns get different ranks in any order.
    """
    keys = list(partition_cols)
    ranges = df.repartitionByRange(*keys, *order_cols).withColumn("_range", F.spark_partition_id())
    ranges = write_table(ranges, fresh_path(df.sparkSession, "ranges"))
    sizes = ranges.groupBy(*keys, "_range").agg(F.count(F.lit(1)).alias("_rows"))
    # One row per range, or per key and range that holds some of its rows.
    earlier = Window.partitionBy(*keys or [F.lit(0)]).orderBy("_range") \
        .rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(*keys, "_range", F.coalesce(F.sum("_rows").over(earlier), F.lit(0))
                           .alias("_offset"))
    within = F.row_number().over(Window.partitionBy(*keys, "_range").orderBy(*order_cols))
    return (ranges.withColumn("_within", within).join(offsets, [*keys, "_range"])
            .withColumn(rank_col, F.col("_offset") + F.col("_within") - F.lit(1))
            .drop("_range", "_within", "_offset"))


def block_of(rank: Column, n: Column, blocks: int) -> Column:
    """Block number (0 to ``blocks``-1) of a 0-based rank when ``n`` ordered rows are cut into
    ``blocks`` consecutive blocks, the first ``n mod blocks`` of them one row longer."""
    q = F.floor(n / F.lit(blocks))
    r = n - q * F.lit(blocks)
    big = r * (q + F.lit(1))
    return F.when(rank < big, F.floor(rank / (q + F.lit(1)))) \
        .otherwise(r + F.floor((rank - big) / F.greatest(q, F.lit(1)))).cast("int")


def block_start(block: Column, n: Column, blocks: int) -> Column:
    """First 0-based rank of ``block`` in the cut described by :func:`block_of`."""
    q = F.floor(n / F.lit(blocks))
    r = n - q * F.lit(blocks)
    return (block * q + F.least(block, r)).cast("long")
