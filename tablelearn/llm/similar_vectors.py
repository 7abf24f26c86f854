"""All pairs of similar embeddings by an epsilon grid order join.

On unit vectors a cosine of at least ``similarity`` means a distance of at most epsilon. The vectors
are projected on their leading principal axes, sorted by the grid cells of width epsilon that they
fall in, and cut into blocks. Two blocks are compared only if their bounding boxes are within
epsilon; within a pair of blocks, intervals of the sequence are halved recursively and skipped on
the same grounds, since a projection never lengthens a distance. What remains is compared by matrix
products, in double precision wherever single precision leaves a doubt.

Equal vectors are compared once and counted with their number. A pair of blocks returns sums and one
link per vector and interval, which is enough to connect them, never the single pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import PCA
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelearn.llm.components import connected_components
from tablelearn.llm.stored import stored
from tablelearn.sources.tables import read_table

AXES = 3
#: Vectors in a block, and in an interval that is no longer halved.
BLOCK = 2048
INTERVAL = 512
#: More than the rounding error of a single-precision product of unit vectors.
DOUBT = 1e-4


def _usable(vector: Column) -> Column:
    """Without missing or infinite components, and not all zero."""
    broken = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return vector.isNotNull() & ~broken & F.exists(vector, lambda x: x != 0)


def unit_vectors(flat: np.ndarray, count: int) -> np.ndarray:
    vectors = flat.reshape(count, -1).astype(np.float64)
    vectors /= np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _apart(first: np.ndarray, second: np.ndarray) -> float:
    """Squared distance of the bounding boxes of two sets of points."""
    gap = np.maximum(first.min(axis=0) - second.max(axis=0),
                     second.min(axis=0) - first.max(axis=0))
    return float((np.maximum(gap, 0) ** 2).sum())


class BlockJoin:
    """Links between two blocks of unit vectors, or within one if ``second`` is ``first``."""

    def __init__(self, first: tuple, second: tuple, axes: np.ndarray, similarity: float):
        self.similarity, self.limit = similarity, 2 - 2 * similarity + 1e-9
        self.same = first is second
        self.sides = first, second  # ids, copies, vectors
        self.points = [side[2] @ axes for side in self.sides]
        self.single = [side[2].astype(np.float32) for side in self.sides]
        self.links = [np.zeros(len(side[0]), dtype=np.int64) for side in self.sides]
        self.labels = [first[0].copy(), second[0].copy()]
        if self.same:
            self.labels[1], self.links[1] = self.labels[0], self.links[0]
        self.edges: list[np.ndarray] = []
        self._join(slice(0, len(first[0])), slice(0, len(second[0])))

    def _join(self, a: slice, b: slice) -> None:
        if self.same and a.start > b.start \
                or _apart(self.points[0][a], self.points[1][b]) > self.limit:
            return
        if max(a.stop - a.start, b.stop - b.start) <= INTERVAL:
            self._compare(a, b)
            return
        for left in _halves(a):
            for right in _halves(b):
                self._join(left, right)

    def _compare(self, a: slice, b: slice) -> None:
        if (self.single[0][a] @ self.single[1][b].T).max() < self.similarity - DOUBT:
            return
        linked = self.sides[0][2][a] @ self.sides[1][2][b].T >= self.similarity
        within = self.same and a == b
        if within:
            np.fill_diagonal(linked, False)
        if not linked.any():
            return
        self.links[0][a] += linked @ self.sides[1][1][b]
        if not within:
            self.links[1][b] += linked.T @ self.sides[0][1][a]
        first, second = self.labels[0][a], self.labels[1][b]
        none = np.iinfo(np.int64).max
        while True:  # the smallest label spreads over the links
            before = first.sum(), second.sum()
            np.minimum(first, np.where(linked, second, none).min(axis=1), out=first)
            np.minimum(second, np.where(linked.T, first, none).min(axis=1), out=second)
            if before == (first.sum(), second.sum()):
                break
        for side, part, labels, own in ((0, a, first, linked.any(axis=1)),
                                        (1, b, second, linked.any(axis=0))):
            self.edges.append(np.stack([self.sides[side][0][part][own], labels[own]]))

    def rows(self) -> pa.RecordBatch:
        """``id``, ``other`` and ``links``: connections with 0 links, and each vector's number of
        links in a row that connects it with itself."""
        edges = np.unique(np.concatenate([np.zeros((2, 0), dtype=np.int64), *self.edges], axis=1),
                          axis=1)
        ids = [side[0][links > 0] for side, links in zip(self.sides, self.links)]
        links = [links[links > 0] for links in self.links]
        if self.same:
            ids, links = ids[:1], links[:1]
        return pa.RecordBatch.from_arrays([
            pa.array(np.concatenate([edges[0], *ids])), pa.array(np.concatenate([edges[1], *ids])),
            pa.array(np.concatenate([np.zeros(edges.shape[1], dtype=np.int64), *links]))],
            names=["id", "other", "links"])


def _halves(part: slice) -> list[slice]:
    if part.stop - part.start <= INTERVAL:
        return [part]
    middle = (part.start + part.stop) // 2
    return [slice(part.start, middle), slice(middle, part.stop)]


def _blocks(classes: DataFrame, axes: np.ndarray, epsilon: float) -> DataFrame:
    """The vectors in grid order, in blocks with their bounding box on the principal axes."""
    @F.pandas_udf("array<int>")
    def cells(vectors):
        if not len(vectors):
            return vectors
        points = unit_vectors(np.concatenate(vectors.to_numpy()), len(vectors)) @ axes
        return type(vectors)(list(np.floor(points / epsilon).astype(np.int32)))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, BLOCK):
                own = batch.slice(start, BLOCK)
                ids, copies = (own.column(k).to_numpy() for k in (0, 1))
                flat = own.column(2).flatten().to_numpy(zero_copy_only=False)
                points = unit_vectors(flat, len(ids)) @ axes
                yield pa.RecordBatch.from_arrays(
                    [pa.array([ids.min()]), pa.array([points.min(axis=0)]),
                     pa.array([points.max(axis=0)]), pa.array([ids.tobytes()]),
                     pa.array([copies.tobytes()]),
                     pa.array([flat.astype(np.float64).tobytes()], pa.binary())],
                    names=["block", "low", "high", "ids", "copies", "vectors"])

    return (classes.withColumn("cells", cells("embedding"))
            .repartitionByRange("cells", "class_id").sortWithinPartitions("cells", "class_id")
            .select("class_id", "copies", "embedding")
            .mapInArrow(cut, "block bigint, low array<double>, high array<double>, ids binary, "
                             "copies binary, vectors binary"))


def _block_pairs(blocks: DataFrame, epsilon: float) -> DataFrame:
    """Pairs ``a`` <= ``b`` of blocks whose bounding boxes are within epsilon."""
    def reaching(name: str, margin: int) -> DataFrame:
        cell = [F.floor(F.col(edge)[0] / epsilon) for edge in ("low", "high")]
        return blocks.select(
            F.col("block").alias(name), F.struct("low", "high").alias(f"{name}_box"),
            F.explode(F.sequence(cell[0] - margin, cell[1] + margin)).alias("cell"))

    gaps = F.transform(F.arrays_zip("a_box.low", "a_box.high", F.col("b_box.low").alias("l"),
                                    F.col("b_box.high").alias("h")), lambda side: F.greatest(
        side["low"] - side["h"], side["l"] - side["high"], F.lit(0.0)))
    distance = F.aggregate(gaps, F.lit(0.0), lambda total, gap: total + gap * gap)
    return (reaching("a", 0).join(reaching("b", 1), "cell").where("a <= b")
            .where(distance <= epsilon ** 2 + 1e-9).select("a", "b").distinct())


def _principal_axes(classes: DataFrame, size: int) -> np.ndarray:
    """The leading principal axes of the vectors after scaling them to length 1."""
    vector = F.col("embedding").cast("array<double>")
    largest = F.array_max(F.transform(vector, F.abs))  # first, as squares of tiny values vanish
    length = F.sqrt(F.aggregate("scaled", F.lit(0.0), lambda total, x: total + x * x))
    unit = (classes.select(vector.alias("vector"), largest.alias("largest"))
            .select(F.transform("vector", lambda x: x / F.col("largest")).alias("scaled"))
            .select("scaled", length.alias("length"))
            .select(array_to_vector(F.transform("scaled", lambda x: x / F.col("length")))
                    .alias("unit")))
    if len(unit.head(2)) < 2:
        return np.eye(size)[:, :AXES]
    return PCA(k=min(AXES, size), inputCol="unit").fit(unit).pc.toArray()


def _links(classes: DataFrame, size: int, similarity: float) -> DataFrame:
    """``id``, ``other`` and ``links`` as in :meth:`BlockJoin.rows`, for vectors of one size."""
    epsilon = float(np.sqrt(2 - 2 * similarity))
    axes = _principal_axes(classes, size)
    blocks = stored(_blocks(classes, axes, epsilon), "blocks")
    sides = [blocks.select(F.col("block").alias(side), F.struct("ids", "copies", "vectors")
                           .alias(f"{side}_side")) for side in ("a", "b")]

    def joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def side(content: dict) -> tuple:
            ids = np.frombuffer(content["ids"], dtype=np.int64)
            return (ids, np.frombuffer(content["copies"], dtype=np.int64),
                    unit_vectors(np.frombuffer(content["vectors"]), len(ids)))

        for batch in batches:
            for row in range(batch.num_rows):
                a, b, *content = (batch.column(k)[row].as_py() for k in range(4))
                first = side(content[0])
                yield BlockJoin(first, first if a == b else side(content[1]), axes,
                                similarity).rows()

    pairs = stored(_block_pairs(blocks, epsilon), "block-pairs")
    return stored(pairs.join(sides[0], "a").join(sides[1], "b")
                   .select("a", "b", "a_side", "b_side")
                   .mapInArrow(joined, "id bigint, other bigint, links bigint"), "links")


def similar_vectors(embeddings: DataFrame, similarity: float = 0.9) -> DataFrame:
    """``vec_id``, ``n_links`` (other vectors with a cosine of at least ``similarity``) and
    ``component_id`` (the smallest id reachable over links) of every row.

    A vector that is missing or zero, or has missing or non-finite components, links with nothing,
    and vectors of different sizes don't link. Rows need an id to be linked.
    """
    vector = F.col("embedding")
    usable = _usable(vector) & F.col("vec_id").isNotNull()
    # Unusable vectors get no key; a hash would skip their missing components.
    keyed = embeddings.select("vec_id", "embedding", *[
        F.when(usable, F.xxhash64(F.lit(name), F.size(vector), vector)).alias(name)
        for name in ("high", "low")])
    classes = stored(keyed.where("high IS NOT NULL").groupBy("high", "low").agg(
        F.min("vec_id").alias("class_id"), F.count("*").alias("copies"),
        F.first("embedding").alias("embedding")), "vectors")
    sizes = [row[0] for row in classes.select(F.size("embedding")).distinct().collect()]
    if not sizes:
        return embeddings.select("vec_id", F.lit(0).cast("long").alias("n_links"),
                                 F.col("vec_id").alias("component_id"))
    found = reduce(DataFrame.union, [
        _links(classes.where(F.size("embedding") == size), size, similarity)
        for size in sorted(sizes)])
    links = found.groupBy(F.col("id").alias("class_id")).agg(F.sum("links").alias("links"))
    components = connected_components(found.select(F.col("id").alias("a"),
                                                   F.col("other").alias("b")))
    own = (classes.select("high", "low", "class_id", "copies").join(links, "class_id", "left")
           .join(components.withColumnRenamed("id", "class_id"), "class_id", "left")
           .select("high", "low", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1)
                   .alias("n_links"), F.coalesce("component", "class_id").alias("component_id")))
    return keyed.select("vec_id", "high", "low").join(own, ["high", "low"], "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"),
        F.when(F.col("vec_id").isNotNull(), F.coalesce("component_id", "vec_id"))
        .alias("component_id"))


def embedding_links(spark: SparkSession, root: str) -> DataFrame:
    """Every vector with its number of links at a cosine of 0.9, its component, and whether it is
    the one that the component keeps."""
    return similar_vectors(read_table(spark, root, "embeddings")) \
        .withColumn("kept", F.col("vec_id") == F.col("component_id"))
