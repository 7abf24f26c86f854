"""Benchmark passages that leaked into documents.

Both sides are read as lower-cased runs of letters and digits and as the hashes of their five-word
shingles. A document is compared with an item through windows of exactly the item's length:

1. Every shingle of every document is looked up among the items' shingles. A hit says where the
   window starts if the item was copied there. A window without a single hit has a similarity of
   zero and needs no fingerprint.
2. Each window gets a 64-bit SimHash of its shingles, in which repeated shingles weigh more.
3. Multi-index hashing finds all items within ``RADIUS`` bits: of the four 16-bit blocks at least
   one differs in no more than four bits. Items store their blocks with up to three bits flipped,
   windows with up to one, so equal keys cover all four. Bags with a similarity of 0.8 differ in
   about ten bits, and in more than the radius once in some thousand cases.
4. The similarity of the two shingle bags, sum of minima over sum of maxima, decides.

Everything is built from Spark's own functions.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelearn.llm.stored import stored
from tablelearn.sources.tables import read_table

SHINGLE_WORDS = 5
BLOCKS = 4
BLOCK_BITS = 64 // BLOCKS
ITEM_FLIPS = 3
WINDOW_FLIPS = 1
#: Largest number of differing bits that the blocks are sure to find.
RADIUS = (ITEM_FLIPS + WINDOW_FLIPS + 1) * BLOCKS - 1


def word_shingles(text: Column) -> Column:
    """Hashes of all runs of five words in order; empty for a text with fewer or none."""
    words = F.split(F.lower(text), r"[^\p{L}\p{N}]+")
    words = F.filter(words, lambda word: word != "")
    return F.transform(F.array(words), lambda own: F.when(
        F.size(own) >= SHINGLE_WORDS,
        F.transform(F.sequence(F.lit(1), F.size(own) - (SHINGLE_WORDS - 1)),
                    lambda at: F.xxhash64(*[F.get(own, at + (k - 1))
                                            for k in range(SHINGLE_WORDS)])))
        .otherwise(F.array().cast("array<bigint>")))[0]


def simhash(shingles: Column) -> Column:
    """For each bit, whether most of the shingles have it set."""
    def bit(position: Column) -> Column:
        ones = F.aggregate(shingles, F.lit(0), lambda total, shingle: total + F.getbit(
            shingle, position))
        return F.when(2 * ones > F.size(shingles),
                      F.call_function("shiftleft", F.lit(1).cast("long"), position)).otherwise(0)

    return F.aggregate(F.sequence(F.lit(0), F.lit(63)), F.lit(0).cast("long"),
                       lambda built, position: built.bitwiseOR(bit(position)))


def _block_keys(fingerprint: Column, flips: int) -> Column:
    """Keys of all blocks with up to ``flips`` bits flipped."""
    masks = [sum(1 << bit for bit in bits) for count in range(flips + 1)
             for bits in combinations(range(BLOCK_BITS), count)]
    blocks = F.array(*[
        F.shiftrightunsigned(fingerprint, BLOCK_BITS * k).bitwiseAND((1 << BLOCK_BITS) - 1)
        + F.lit(k << BLOCK_BITS) for k in range(BLOCKS)])
    return F.flatten(F.transform(blocks, lambda block: F.transform(
        F.array(*[F.lit(mask).cast("long") for mask in masks]),
        lambda mask: block.bitwiseXOR(mask))))


def _numbered(shingles: Column) -> Column:
    """Tell repeats apart, so that set operations count them."""
    return F.transform(shingles, lambda shingle, at: F.xxhash64(shingle, F.size(F.filter(
        F.slice(shingles, F.lit(1), at), lambda earlier: earlier == shingle))))


def _similarity(first: Column, second: Column) -> Column:
    both = F.size(F.array_intersect(first, second))
    return both / (F.size(first) + F.size(second) - both)


def leaked_passages(documents: DataFrame, benchmark: DataFrame,
                    similarity: float = 0.8) -> DataFrame:
    """One row per document and benchmark item whose texts share a passage: ``doc_id``,
    ``item_id``, ``similarity``, and the best window as ``first_word`` (from 0) and ``words``.

    Items of fewer than five words are too short to tell a leak from chance and match nothing,
    like missing texts. Rows that repeat an id are searched like others; the best window counts.
    """
    items = stored(
        benchmark.select("item_id", word_shingles(F.col("text")).alias("shingles"))
        .where(F.size("shingles") > 0)
        .select("item_id", "shingles", simhash(F.col("shingles")).alias("fingerprint")), "items")
    anchors = stored(
        items.select(F.size("shingles").alias("length"), F.posexplode("shingles"))
        .select(F.col("col").alias("shingle"), "length", F.col("pos").alias("offset")).distinct(),
        "anchors")

    read = documents.select("doc_id", F.xxhash64("text").alias("text_key"),
                            word_shingles(F.col("text")).alias("shingles"))
    hits = (read.select("text_key", F.size("shingles").alias("total"), F.posexplode("shingles"))
            .withColumnRenamed("col", "shingle").join(anchors, "shingle")
            .select("text_key", "length", F.greatest(
                F.least(F.col("pos") - F.col("offset"), F.col("total") - F.col("length")),
                F.lit(0)).alias("start")))
    starts = stored(hits.groupBy("text_key").agg(
        F.collect_set(F.struct("start", "length")).alias("windows")), "windows")

    windows = (read.join(starts, "text_key")
               .select("doc_id", "shingles", F.explode("windows").alias("window"))
               .select("doc_id", F.col("window.start").alias("start"),
                       F.slice("shingles", F.col("window.start") + 1, F.col("window.length"))
                       .alias("shingles")))
    windows = stored(windows.withColumn("fingerprint", simhash(F.col("shingles"))), "fingerprints")

    near = (windows.select("fingerprint").distinct()
            .select("fingerprint", F.explode(_block_keys(F.col("fingerprint"), WINDOW_FLIPS)).alias("key"))
            .join(items.select("item_id", F.col("fingerprint").alias("item_fingerprint"),
                               F.explode(_block_keys(F.col("fingerprint"), ITEM_FLIPS))
                               .alias("key")), "key")
            .where(F.bit_count(F.col("fingerprint").bitwiseXOR(F.col("item_fingerprint")))
                   <= RADIUS)
            .select("fingerprint", "item_id").distinct())
    compared = (windows.join(near, "fingerprint")
                .join(items.select("item_id", _numbered(F.col("shingles")).alias("item_bag")),
                      "item_id")
                .withColumn("similarity",
                            _similarity(_numbered(F.col("shingles")), F.col("item_bag")))
                .where(F.col("similarity") >= similarity))
    best = F.max(F.struct("similarity", -F.col("start"), F.size("shingles"))).alias("best")
    return compared.groupBy("doc_id", "item_id").agg(best).select(
        "doc_id", "item_id", "best.similarity", (-F.col("best.col2")).alias("first_word"),
        (F.col("best.col3") + (SHINGLE_WORDS - 1)).alias("words"))


def document_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Every benchmark passage found in ``documents``, see :func:`leaked_passages`."""
    return leaked_passages(read_table(spark, root, "documents"),
                           read_table(spark, root, "benchmark"))
