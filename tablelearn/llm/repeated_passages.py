"""Passages that repeat across documents, kept once.

Texts are cut at line breaks and after sentences, and every unit is compared by a digest of its
lower-cased letters and digits, so that punctuation and spacing don't matter. Of all units with the
same digest the earliest is ranked first, in the order of document ids and positions. A run of
neighbouring units that all have an earlier occurrence is cut out if it has enough words; shorter
runs repeat by chance and stay. For the same reason a chance match of two digests does no harm.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tablelearn.llm.key_filter import KeyFilter, may_be_in
from tablelearn.llm.stored import stored
from tablelearn.sources.tables import read_table

#: Runs with fewer words always stay.
MIN_WORDS = 20
#: Units end after a line break, or after a sentence and the white space behind it.
UNIT_END = r"(?<=\n)|(?<=[.!?]\s)(?=\S)"


def units(text: Column) -> Column:
    """The text in pieces that add up to it."""
    return F.split(text, UNIT_END)


def _repeated_units(documents: DataFrame) -> DataFrame:
    """``doc_id``, ``unit`` (its number), ``at`` (the same, counting pieces without words), ``digest``
    and ``words`` of units whose digest recurs, and perhaps of a few others.

    Nearly all units are unique. So digests alone are counted first, and the second reading of the
    texts keeps only what recurs; the join that follows shuffles little.
    """
    def plain(content: Column, at: Column) -> Column:
        return F.struct(at.alias("at"), F.trim(F.regexp_replace(
            F.lower(content), r"[^\p{L}\p{N}]+", " ")).alias("plain"))

    # Blank lines and lines of marks get no number, so they don't part the units around them.
    worded = F.filter(F.transform(units(F.col("text")), plain), lambda own: own["plain"] != "")
    own = documents.where("doc_id IS NOT NULL AND text IS NOT NULL") \
        .select("doc_id", worded.alias("own"))
    digests = F.transform("own.plain", lambda plain: F.xxhash64(plain))
    recurring = own.select(F.explode(digests).alias("digest")).groupBy("digest").count() \
        .where("count > 1").select("digest")
    known = KeyFilter(stored(recurring, "recurring"), "digest")

    def kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = [batch.column(k) for k in (1, 2, 3)]
            digest, at, words = (own.flatten().to_numpy() for own in lists)
            lengths = np.diff(lists[0].offsets.to_numpy())
            found = np.nonzero(known.may_hold(digest))[0]
            row = np.repeat(np.arange(len(lengths)), lengths)
            unit = np.arange(len(digest)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(row[found])),
                 *(pa.array(own[found]) for own in (unit, at, digest, words))],
                ["doc_id", "unit", "at", "digest", "words"])

    words = F.transform("own.plain", lambda plain: F.size(F.split(plain, " ")))
    return own.select(F.col("doc_id").cast("long"), digests.alias("digest"), F.col("own.at"),
                      words.alias("words")) \
        .mapInArrow(kept, "doc_id long, unit long, at int, digest long, words int")


def repeated_runs(documents: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """``doc_id``, ``first`` and ``last`` unit (from 0) of every run that is to go, and
    ``first_doc_id``, the earliest document with one of its units. Rows without an id take no
    part."""
    read = stored(_repeated_units(documents), "units")
    # Copies meet as minima of each task's units; a join splits a digest with very many of them.
    earliest = stored(read.groupBy("digest").agg(F.min(F.struct("doc_id", "unit")).alias("earliest")),
                      "earliest")
    repeats = read.join(earliest, "digest").where("struct(doc_id, unit) > earliest") \
        .select("doc_id", "unit", "at", "words", F.col("earliest.doc_id").alias("first_doc_id")) \
        .repartition("doc_id").distinct()
    in_order = F.row_number().over(Window.partitionBy("doc_id").orderBy("unit"))
    return (repeats.withColumn("run", F.col("unit") - in_order).groupBy("doc_id", "run")
            .agg(F.min("at").alias("first"), F.max("at").alias("last"),
                 F.sum("words").alias("words"), F.min("first_doc_id").alias("first_doc_id"))
            .where(F.col("words") >= min_words).drop("run", "words"))


def without_repeats(documents: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """``doc_id``, ``text`` without the passages seen earlier, and ``removed``: the ``start`` and
    ``length`` in the original text of each, in characters, with the earliest document that has it.

    Texts without repeats, empty and missing ones come back unchanged, with an empty list. Rows
    that repeat an id count as one document.
    """
    runs = stored(repeated_runs(documents, min_words).groupBy("doc_id").agg(
        F.array_sort(F.collect_list(F.struct("first", "last", "first_doc_id"))).alias("runs")),
        "runs")

    def characters(own: Column, start: Column, count: Column) -> Column:
        return F.length(F.array_join(F.slice(own, start + 1, count), ""))

    def cut(own: Column) -> Column:
        kept = F.filter(own, lambda unit, at: ~F.exists(
            "runs", lambda run: (run["first"] <= at) & (at <= run["last"])))
        return F.struct(F.array_join(kept, "").alias("text"), F.transform("runs", lambda run: F.struct(
            characters(own, F.lit(0), run["first"]).alias("start"),
            characters(own, run["first"], run["last"] - run["first"] + 1).alias("length"),
            run["first_doc_id"].alias("first_doc_id"))).alias("removed"))

    none = F.array().cast("array<struct<start: int, length: int, first_doc_id: bigint>>")
    whole = F.struct(F.col("text"), none.alias("removed"))
    changed = F.transform(F.array(units(F.col("text"))), cut)[0]
    texts = documents.select("doc_id", "text", may_be_in(runs, "doc_id").alias("may_change"))
    touched = texts.where("may_change").join(runs, "doc_id", "left").select(
        "doc_id", F.when(F.col("runs").isNull(), whole).otherwise(changed).alias("own"))
    untouched = texts.where("NOT may_change").select("doc_id", whole.alias("own"))
    return touched.union(untouched).select("doc_id", "own.text", "own.removed")


def document_repeats(spark: SparkSession, root: str) -> DataFrame:
    """Every document without the passages that an earlier document, or an earlier part of the
    same one, already has."""
    return without_repeats(read_table(spark, root, "documents"))
