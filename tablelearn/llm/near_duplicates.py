"""Near-duplicate documents by MinHash.

One hash per shingle fills all bins of a document's signature (one-permutation hashing); an empty
bin borrows from a bin chosen at random among the filled ones (optimal densification). Documents
that agree on a band of bins share a bucket. Documents with equal shingle sets are one class from
the start, and a bucket first compares its classes only with two centres: the class that shares the
most buckets with others, usually the original of a family of edited copies, and the one with the
smallest id. That joins most families, with pairs that grow with the members of a bucket, not with
their square. Buckets whose classes still lie in different components, such as those of a long chain
of versions, are then compared in full: in groups of bounded size, each with one matrix product,
which returns the components that it joins and never the single pairs. A pair links only if the full
shingle sets confirm it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from tablelearn.llm.components import connected_components
from tablelearn.llm.key_filter import may_be_in
from tablelearn.llm.shingles import Shingler, mixed, shared
from tablelearn.llm.stored import stored
from tablelearn.sources.tables import read_table

BANDS = 25
BAND_BINS = 5
BINS = BANDS * BAND_BINS

#: Shingles on either side of a group that is compared at once; a set counts for some more.
GROUP_SIZE = 400_000
SET_COST = 200

SKETCH = T.StructType([
    T.StructField("n_shingles", T.LongType()),
    T.StructField("digest", T.BinaryType()),
    T.StructField("bands", T.ArrayType(T.LongType())),
])


class Signer:
    """Signatures of shingle sets and the bucket keys of their bands."""

    def __init__(self):
        # For each bin, the order in which it looks at the others while it is empty itself.
        self._order = np.random.default_rng(11).random((BINS, BINS)).argsort(axis=1)
        self._limits = np.array([k * 2**64 // BINS for k in range(BINS)], dtype=np.uint64)
        self._odd = mixed(np.arange(1, BINS + 1, dtype=np.uint64)) | np.uint64(1)

    def signature(self, shingles: np.ndarray) -> np.ndarray:
        """The smallest shingle in each bin; ``shingles`` is sorted and not empty."""
        first = np.searchsorted(shingles, self._limits)
        filled = np.diff(first, append=len(shingles)) > 0
        if not filled.all():
            looked = filled[self._order].argmax(axis=1)
            lender = self._order[np.arange(BINS), looked]
            first = np.where(filled, first, first[lender])
        return shingles[first]

    def bands(self, shingles: np.ndarray) -> np.ndarray:
        parts = (self.signature(shingles) * self._odd).reshape(BANDS, BAND_BINS)
        keys = mixed(parts.sum(axis=1, dtype=np.uint64) + np.arange(BANDS, dtype=np.uint64))
        return keys.view(np.int64)


@F.pandas_udf(SKETCH)
def _sketch(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
    shingler, signer = Shingler(), Signer()
    for texts in batches:
        rows = [(len(own), xxhash.xxh3_128_digest(own.tobytes()), signer.bands(own))
                if len(own) else (0, None, None) for own in shingler.sets(texts)]
        yield pd.DataFrame(rows, columns=SKETCH.names)


def _confirm(percent: int):
    @F.pandas_udf("boolean")
    def confirmed(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        shingler = Shingler()
        for first, second in batches:
            found = []
            for a, b in zip(shingler.sets(first), shingler.sets(second)):
                both = shared(a, b)
                found.append(100 * both >= percent * (len(a) + len(b) - both))
            yield pd.Series(found, dtype=bool)

    return confirmed


@F.pandas_udf(T.BinaryType())
def _shingles(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
    shingler = Shingler()
    for texts in batches:
        yield pd.Series([own.tobytes() for own in shingler.sets(texts)], dtype=object)


def shared_counts(sets: list[np.ndarray], columns: int = 8192) -> np.ndarray:
    """How many shingles each two of ``sets`` have in common; each set with itself, its size."""
    sizes = np.array([len(own) for own in sets])
    owner = np.repeat(np.arange(len(sets)), sizes)
    _, number, copies = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    common = copies > 1
    place = np.cumsum(common) - 1
    owner, number = owner[common[number]], place[number[common[number]]]
    order = np.argsort(number, kind="stable")
    owner, number = owner[order], number[order]
    counts = np.zeros((len(sets), len(sets)))
    for start in range(0, int(common.sum()), columns):
        part = slice(*np.searchsorted(number, [start, start + columns]))
        holds = np.zeros((len(sets), columns), dtype=np.float32)
        holds[owner[part], number[part] - start] = 1
        counts += holds @ holds.T
    np.fill_diagonal(counts, sizes)
    return counts


def _joined_components(percent: int):
    def joined(group: pd.DataFrame) -> pd.DataFrame:
        component = group["component"].to_numpy()
        counts = shared_counts([np.frombuffer(own, dtype=np.uint64) for own in group["shingles"]])
        sizes = counts.diagonal()
        linked = (100 * counts >= percent * (sizes[:, None] + sizes - counts)) \
            | (component[:, None] == component)
        lowest, before = component, None
        while before is None or (lowest != before).any():
            before = lowest
            lowest = np.where(linked, before, np.iinfo(np.int64).max).min(axis=1)
        return pd.DataFrame({"a": component, "b": lowest})[component != lowest].drop_duplicates()

    return joined


def _first_pairs(members: DataFrame) -> DataFrame:
    """Pairs ``a`` < ``b`` of class ids: each member of a bucket with the bucket's two centres."""
    centres = members.groupBy("bucket").agg(
        F.max_by("class_id", F.struct("company", -F.col("class_id"))).alias("hub"),
        F.min("class_id").alias("first"))
    return (members.join(centres, "bucket")
            .select("class_id", F.explode(F.array("hub", "first")).alias("centre"))
            .where("class_id <> centre")
            .select(F.least("class_id", "centre").alias("a"),
                    F.greatest("class_id", "centre").alias("b")).distinct())


def _open_groups(members: DataFrame, components: DataFrame) -> DataFrame:
    """``bucket``, ``left``, ``right``, ``class_id`` and ``component``: groups in which all pairs
    between separate components of a bucket meet.

    Every such pair has a member outside the bucket's largest component. These are dealt to the
    left parts of the bucket and all its members to the right ones, by the size of their sets; each
    left part meets each right one. Of buckets with the same members only one is compared.
    """
    members = members.join(components, "class_id")
    weight = F.sum(F.col("n_shingles") + SET_COST)
    buckets = (members.groupBy("bucket", "component").agg(
        weight.alias("weight"), *[F.bit_xor(F.xxhash64("class_id", F.lit(k))).alias(f"members_{k}")
                                  for k in (1, 2)])
        .groupBy("bucket").agg(
            F.max_by("component", F.struct("weight", "component")).alias("largest"),
            F.sum("weight").alias("all"), (F.sum("weight") - F.max("weight")).alias("others"),
            F.bit_xor("members_1").alias("members_1"), F.bit_xor("members_2").alias("members_2"))
        .where("others > 0").groupBy("members_1", "members_2")
        .agg(F.min(F.struct("bucket", "largest", "all", "others")).alias("own")).select("own.*"))

    def parts(side: str):
        return F.ceil(F.col(side) / GROUP_SIZE)

    def part(side: str):
        return F.pmod(F.xxhash64("class_id", F.lit(side)), parts(side))

    def meetings(side: str, left, right):
        return F.transform(F.sequence(F.lit(0).cast("long"), parts(side) - 1),
                           lambda k: F.struct(left(k).alias("left"), right(k).alias("right")))

    as_other = meetings("all", lambda k: part("others"), lambda k: k)
    as_any = meetings("others", lambda k: k, lambda k: part("all"))
    return members.join(buckets, "bucket").select("bucket", "class_id", "component", F.inline(
        F.when(F.col("component") == F.col("largest"), as_any)
        .otherwise(F.array_union(as_other, as_any))))


def _merged(components: DataFrame, links: DataFrame) -> DataFrame:
    """``components`` after joining those that ``links(a, b)`` name."""
    joined = connected_components(links).select(
        F.col("id").alias("component"), F.col("component").alias("joined"))
    return stored(components.join(joined, "component", "left").select(
        "class_id", F.coalesce("joined", "component").alias("component")), "components")


def _components(classes: DataFrame, texts: DataFrame, percent: int) -> DataFrame:
    """``class_id`` and ``component`` of all classes; ``texts`` has a text for each class id."""
    rows = classes.select("class_id", "n_shingles", F.explode("bands").alias("bucket"))
    sizes = rows.groupBy("bucket").agg(F.count("*").alias("size")).where("size > 1")
    own = Window.partitionBy("class_id")  # at most one row per band
    members = stored(rows.join(sizes, "bucket").select(
        "class_id", "bucket", "n_shingles", F.sum("size").over(own).alias("company")), "buckets")
    pairs = stored(_first_pairs(members), "pairs")
    ids = pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()
    paired = texts.where(may_be_in(ids, "doc_id"))
    sides = [paired.select(F.col("doc_id").alias(side), F.col("text").alias(f"{side}_text"))
             for side in ("a", "b")]
    links = (pairs.join(sides[0], "a").join(sides[1], "b")
             .where(_confirm(percent)("a_text", "b_text")).select("a", "b"))
    components = _merged(classes.select("class_id", F.col("class_id").alias("component")), links)

    groups = stored(_open_groups(members, components), "groups")
    if groups.isEmpty():
        return components
    ids = groups.select(F.col("class_id").alias("doc_id")).distinct()
    sets = stored(texts.where(may_be_in(ids, "doc_id")).join(ids, "doc_id")
                  .select(F.col("doc_id").alias("class_id"), _shingles("text").alias("shingles")),
                  "shingle-sets")
    links = groups.join(sets, "class_id").groupBy("bucket", "left", "right").applyInPandas(
        _joined_components(percent), "a long, b long")
    return _merged(components, links)


def near_duplicates(documents: DataFrame, percent: int = 80) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` of every row of ``documents``.

    Documents are linked when their shingle sets have at least ``percent`` hundredths of their
    union in common, and ``component_id`` is the smallest ``doc_id`` reachable over links. A text
    that is missing or has no words links with nothing. Rows that repeat an id count as one
    document. A row without an id has no component.
    """
    texts = documents.select("doc_id", "text")
    sketches = stored(texts.select("doc_id", _sketch("text").alias("own"))
                      .select("doc_id", "own.*"), "sketches")
    classes = (sketches.where("doc_id IS NOT NULL AND digest IS NOT NULL").groupBy("digest")
               .agg(F.min("doc_id").alias("class_id"), F.first("n_shingles").alias("n_shingles"),
                    F.first("bands").alias("bands")))
    classes = stored(classes, "classes")
    classes = classes.select("digest", "class_id").join(
        _components(classes, texts, percent), "class_id").select("digest", "component")
    return sketches.join(classes, "digest", "left").select(
        "doc_id", "n_shingles",
        F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id"))
        .alias("component_id"))


def document_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Every document with its shingle count, its component at a similarity of 0.85 and whether
    it is the one that its component keeps."""
    found = near_duplicates(read_table(spark, root, "documents"), percent=85)
    return found.withColumn("kept", F.col("doc_id") == F.col("component_id"))
