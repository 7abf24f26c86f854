"""Exact k-nearest-neighbour search as joins of neighbouring cells.

Neighbours of a query are the ``k`` training rows with the smallest (squared Euclidean distance,
training id). No query is paired with every training row:

1. A k-d tree cuts space into cells of about ``CELL_ROWS`` training rows. Its cuts come from a
   bounded sample of the training rows; any cuts give the same neighbours, good ones even cells.
   Each cell keeps the box around its rows and their number, and so do larger cells of the tree.
2. Queries are compared with the rows of their own cell, or of the closest ones that together hold
   ``k`` rows. That gives each query a distance within which all its neighbours lie.
3. The queries of a cell go down the tree together to the boxes within their largest distance. Each
   query is then compared with the rows of the boxes within its own distance.

A box distance is computed with the same operations, in the same order, as the distance between
rows. Rounding keeps the order of its inputs, so it can never make a box seem farther than a row in it.

Training rows at the same coordinates compete only by id, so the ``k`` smallest ids per coordinate
are kept: a coordinate repeated by a third of a table costs ``k`` rows.

``same`` columns restrict neighbours to rows with equal values (such as a shard); ``differ``
excludes rows with an equal value (such as the query's own fold).
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablelearn.session import fresh_path
from tablelearn.sources.tables import write_table

# Training rows per cell, about, and sampled rows per cell that place the cuts.
CELL_ROWS = 96
SAMPLED_ROWS = 8

# Levels of the tree, at most: bounds the sample to half a million rows. Cells of larger tables
# hold more rows.
MAX_DEPTH = 16

# Cells per larger cell, as a power of two.
GROUP_BITS = 5

INFINITY = float("inf")


def _sum_of_squares(gaps: list[Column]) -> Column:
    total = gaps[0] * gaps[0]
    for gap in gaps[1:]:
        total = total + gap * gap
    return total


def cuts(sample: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """The axis and value of each cut by node number: 1 is the root, below n lie 2n and, with the
    larger values, 2n + 1. A node is cut in the middle of the axis on which its rows spread most."""
    axes, values = np.zeros(1 << depth, dtype=int), np.full(1 << depth, INFINITY)
    parts = {1: sample}
    for node in range(1, 1 << depth):
        rows = parts.pop(node)
        if len(rows):
            ordered = np.sort(rows, axis=0)
            spread = ordered[len(rows) * 3 // 4] - ordered[len(rows) // 4]
            if not spread.any():
                spread = ordered[-1] - ordered[0]
            axis = int(spread.argmax())
            own = ordered[:, axis]
            middle = own[(len(own) - 1) // 2]
            if middle == own[-1] and own[0] < middle:
                middle = own[own < middle][-1]
            axes[node], values[node] = axis, middle
        above = rows[:, axes[node]] > values[node]
        parts[2 * node], parts[2 * node + 1] = rows[~above], rows[above]
    return axes, values


def cells_of(points: np.ndarray, axes: np.ndarray, values: np.ndarray) -> np.ndarray:
    """The number of the cell that each point lies in, below all the cuts."""
    node, rows = np.ones(len(points), dtype=int), np.arange(len(points))
    for _ in range(len(axes).bit_length() - 1):
        node = 2 * node + (points[rows, axes[node]] > values[node])
    return node


def _tree(train: DataFrame, same: list[str], columns: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The cuts for cells of about ``CELL_ROWS`` rows of the largest group of equal ``same``."""
    total, largest = train.groupBy(*same).count().agg(F.sum("count"), F.max("count")).first()
    depth = min(MAX_DEPTH, ((largest or 0) // CELL_ROWS).bit_length())
    if not depth:
        return cuts(np.empty((0, len(columns))), 0)
    share = min(1.0, (SAMPLED_ROWS << depth) / total)
    return cuts(train.select(*columns).sample(share, seed=7).toPandas().to_numpy(), depth)


def _cell(tree: tuple[np.ndarray, np.ndarray], columns: list[str]) -> Column:
    """The number of the cell that the coordinates in ``columns`` lie in."""

    @F.pandas_udf("long")
    def cell(*own: pd.Series) -> pd.Series:
        return pd.Series(cells_of(np.column_stack(own), *tree))

    return cell(*columns)


def _corners(low: str, high: str, dims: int, to: str = "") -> list[Column]:
    """Aggregates for the box around the corners or rows of a group."""
    return [edge(f"{side}{i}").alias(f"{to}{name}{i}") for i in range(dims)
            for edge, side, name in ((F.min, low, "low"), (F.max, high, "high"))]


def _levels(cells: DataFrame, same: list[str], depth: int, dims: int) -> list[DataFrame]:
    """Tables of boxes from the cells upwards: ``node``, its ``parent``, the ``low`` and ``high``
    corner, the number of ``rows``, the ``mixed_rows`` that are left without the largest group of
    equal ``_td``, and the ``first`` and ``last`` value of ``_td``."""
    keys = [*same, "node"]
    groups = cells.groupBy(*keys, "_td").agg(F.count(F.lit(1)).alias("rows"),
                                             *_corners("_t", "_t", dims))
    levels = []
    while True:
        groups = write_table(groups, fresh_path(cells.sparkSession, "neighbour_boxes"))
        # All boxes of the highest level are below the root.
        depth = max(0, depth - GROUP_BITS)
        parent = F.shiftright("node", GROUP_BITS) if depth else F.lit(1)
        levels.append(groups.groupBy(*keys).agg(
            F.sum("rows").alias("rows"), (F.sum("rows") - F.max("rows")).alias("mixed_rows"),
            F.min("_td").alias("first"), F.max("_td").alias("last"),
            *_corners("low", "high", dims)).withColumn("parent", parent))
        if not depth:
            return levels
        groups = groups.withColumn("node", parent).groupBy(*keys, "_td").agg(
            F.sum("rows").alias("rows"), *_corners("low", "high", dims))


def _usable() -> Column:
    """The rows of a box, at least, whose ``_td`` differs from ``_qd``; 0 only if there are none."""
    return F.when(F.col("first") != F.col("last"), F.col("mixed_rows")) \
        .when(F.col("first") != F.col("_qd"), F.col("rows")).otherwise(F.lit(0))


def _near(low: str, high: str, dims: int) -> Column:
    """The squared distance between a box and the closest point of the box or point given."""
    return _sum_of_squares([
        F.nanvl(F.greatest(F.col(f"low{i}") - F.col(f"{high}{i}"),
                           F.col(f"{low}{i}") - F.col(f"high{i}"), F.lit(0.0)), F.lit(0.0))
        for i in range(dims)])


def _far(low: str, high: str, dims: int) -> Column:
    """The squared distance between the farthest points of two boxes."""
    return _sum_of_squares([F.greatest(F.col(f"high{i}") - F.col(f"{low}{i}"),
                                       F.col(f"{high}{i}") - F.col(f"low{i}"))
                            for i in range(dims)])


def _first_cells(queries: DataFrame, levels: list[DataFrame], same: list[str], k: int,
                 dims: int) -> DataFrame:
    """For the queries of each ``cell`` and ``_qd``, the cells (``node``) to begin with: their own
    if it holds ``k`` usable rows, else the closest that do together."""
    group = [*same, "_qd", "cell"]
    groups = queries.groupBy(*group).agg(*_corners("_q", "_q", dims, "q"))
    own = groups.join(levels[0].withColumnRenamed("node", "cell"), [*same, "cell"]) \
        .where(_usable() >= k).select(*group, F.col("cell").alias("node"))
    closer = Window.partitionBy(*group).orderBy(
        _near("qlow", "qhigh", dims) + _far("qlow", "qhigh", dims), "node") \
        .rowsBetween(Window.unboundedPreceding, -1)
    corners = [f"q{side}{i}" for i in range(dims) for side in ("low", "high")]
    reached = groups.join(own, group, "left_anti").withColumn("node", F.lit(1))
    for level in reversed(levels):
        reached = (reached.withColumnRenamed("node", "parent").join(level, [*same, "parent"])
                   .withColumn("usable", _usable()).where("usable > 0")
                   .withColumn("closer_rows", F.coalesce(F.sum("usable").over(closer), F.lit(0)))
                   .where(F.col("closer_rows") < k).select(*group, *corners, "node"))
    return own.union(reached.select(*own.columns))


def _dealt(rows: DataFrame, *keys: str) -> DataFrame:
    """Deal rows out to all cores: a few small rows here lead to many comparisons, so their size
    says little about the work. It also keeps each join in a compiled stage of its own."""
    spark = rows.sparkSession
    tasks = max(int(spark.conf.get("spark.sql.shuffle.partitions", "200")),
                2 * spark.sparkContext.defaultParallelism)
    return rows.repartition(tasks, *keys)


def _cells_within(limited: DataFrame, levels: list[DataFrame], same: list[str],
                  dims: int) -> DataFrame:
    """Queries with every cell (``node``) that has usable rows and is within their ``limit``."""
    group = [*same, "cell"]
    corners = [f"q{side}{i}" for i in range(dims) for side in ("low", "high")]
    reached = limited.groupBy(*group).agg(
        F.max("limit").alias("widest"), *_corners("_q", "_q", dims, "q")) \
        .withColumn("node", F.lit(1))
    for level in reversed(levels):
        boxes = _dealt(reached, *group, "node").withColumnRenamed("node", "parent") \
            .join(level, [*same, "parent"]).where(_near("qlow", "qhigh", dims) <= F.col("widest"))
        reached = boxes.select(*group, "widest", *corners, "node")
    boxes = write_table(boxes.drop("parent", "widest", *corners),
                        fresh_path(limited.sparkSession, "neighbour_reach"))
    return (_dealt(limited, *group).join(_dealt(boxes, *group), group)
            .where((_near("_q", "_q", dims) <= F.col("limit")) & (_usable() > 0))
            .select(*limited.columns, "node"))


def nearest_neighbours(queries: DataFrame, train: DataFrame, k: int, dims: int, *,
                       query_id: str = "specimen_id", train_id: str = "specimen_id",
                       features: str = "features", label: str = "label",
                       same: Sequence[str] = (), differ: str | None = None) -> DataFrame:
    """``(qid, tid, label, d2, rank)`` for the ``k`` nearest training rows of every query.

    ``rank`` runs from 1 by (d2, tid). Queries with fewer than ``k`` eligible training rows get
    all of them. Features are dense ``array<double>`` of length ``dims`` without nulls; rows with
    a NaN are at no distance from others.
    """
    spark = train.sparkSession
    s_cols = [f"_s{i}" for i in range(len(same))]
    q_axes, t_axes = [[f"_{side}{i}" for i in range(dims)] for side in "qt"]

    def with_axes(rows: DataFrame, axes: list[str], *own: Column) -> DataFrame:
        rows = rows.select(*own, *[F.col(c).alias(a) for c, a in zip(same, s_cols)],
                           *[F.get(features, i).alias(a) for i, a in enumerate(axes)])
        return rows.where(~F.isnan(F.greatest(F.lit(0.0), F.lit(0.0), *axes)))

    # Without ``differ``, constants that always differ.
    t = with_axes(train, t_axes, F.col(train_id).alias("tid"), F.col(label).alias("label"),
                  (F.col(differ) if differ else F.lit(0)).alias("_td")).where("_td IS NOT NULL")
    coordinate = Window.partitionBy(*s_cols, "_td", *t_axes).orderBy("tid")
    t = t.withColumn("_r", F.row_number().over(coordinate)).where(F.col("_r") <= k).drop("_r")
    t = write_table(t, fresh_path(spark, "neighbour_rows"))
    tree = _tree(t, s_cols, t_axes)
    cells = write_table(t.withColumn("node", _cell(tree, t_axes)),
                        fresh_path(spark, "neighbour_cells"))
    levels = _levels(cells, s_cols, len(tree[0]).bit_length() - 1, dims)

    q = with_axes(queries, q_axes, F.col(query_id).alias("qid"),
                  (F.col(differ) if differ else F.lit(1)).alias("_qd"),
                  F.monotonically_increasing_id().alias("_row"))
    q = write_table(q.withColumn("cell", _cell(tree, q_axes)),
                    fresh_path(spark, "neighbour_queries"))
    d2 = _sum_of_squares([F.col(a) - F.col(b) for a, b in zip(q_axes, t_axes)])

    # The closest row of each of k parts: the farthest of these k rows is a limit.
    part = F.pmod(F.hash("tid"), F.lit(k))
    loosest = F.when(F.count(F.lit(1)) >= k, F.max("d2")).otherwise(INFINITY)
    closest = [F.coalesce(F.min(F.when(F.col("part") == i, F.col("d2"))), loosest)
               for i in range(k)]
    first = q.join(_first_cells(q, levels, s_cols, k, dims), [*s_cols, "_qd", "cell"])
    limited = (_dealt(first, *s_cols, "node")
               .join(cells.withColumn("part", part), [*s_cols, "node"]).where("_qd <> _td")
               .withColumn("d2", d2).groupBy(*q.columns)
               .agg(F.nanvl(F.array_max(F.array(*closest)), F.lit(INFINITY)).alias("limit")))
    limited = write_table(limited, fresh_path(spark, "neighbour_limits"))

    by_query = Window.partitionBy("_row").orderBy("d2", "tid")
    within = _cells_within(limited, levels, s_cols, dims)
    return (_dealt(within, *s_cols, "node").join(cells, [*s_cols, "node"])
            .where((F.col("_qd") != F.col("_td")) & (d2 <= F.col("limit")))
            .select("_row", "qid", "tid", "label", d2.alias("d2"))
            .withColumn("rank", F.row_number().over(by_query)).where(F.col("rank") <= k)
            .drop("_row"))


def majority_vote(neighbours: DataFrame, ks: Sequence[int] | None = None) -> DataFrame:
    """Most frequent neighbour label per query (ties to the smaller label), with its votes.

    Without ``ks``: ``(qid, prediction, votes)`` over all neighbours given. With ``ks``: one
    row per (qid, k) voting among the neighbours of rank <= k.
    """
    if ks is None:
        counted = neighbours.groupBy("qid", "label").agg(F.count(F.lit(1)).alias("_votes"))
        best = counted.groupBy("qid").agg(
            F.min(F.struct((-F.col("_votes")).alias("nv"), F.col("label").alias("l"))).alias("b"))
        return best.select("qid", F.col("b.l").alias("prediction"),
                           (-F.col("b.nv")).cast("int").alias("votes"))
    exploded = neighbours.select("qid", "label", "rank",
                                 F.explode(F.array(*[F.lit(k) for k in ks])).alias("k")) \
        .where(F.col("rank") <= F.col("k"))
    counted = exploded.groupBy("qid", "k", "label").agg(F.count(F.lit(1)).alias("_votes"))
    best = counted.groupBy("qid", "k").agg(
        F.min(F.struct((-F.col("_votes")).alias("nv"), F.col("label").alias("l"))).alias("b"))
    return best.select("qid", F.col("k").cast("int").alias("k"), F.col("b.l").alias("prediction"),
                       (-F.col("b.nv")).cast("int").alias("votes"))
