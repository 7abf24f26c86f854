"""Held-out rows and bounded training samples.

A document is held out when ``crc32`` of its id as text is divisible by five. Models are fitted on
a sample of the other rows whose size is bounded by a parameter, so that it fits the Spark driver
at any corpus size; everything else in this package covers all rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def is_held_out(doc_id: str = "doc_id") -> Column:
    return F.crc32(F.col(doc_id).cast("string")) % 5 == 0


def _fraction(doc_id: str) -> Column:
    """A number in [0, 1) that depends only on the document's id."""
    return F.pmod(F.xxhash64(F.col(doc_id), F.lit("sample")), F.lit(1 << 30)) / F.lit(float(1 << 30))


def sample_per_class(labelled: DataFrame, label: str, rows: int) -> DataFrame:
    """About ``rows`` rows of each value of ``label``, at most 1.5 times as many.

    ``labelled`` holds ``doc_id`` and ``label``; rows without a label are left out. One count by
    class sets the share that each class contributes, and ids decide which rows belong to it.
    """
    labelled = labelled.where(F.col(label).isNotNull())
    counts = labelled.groupBy(label).count().limit(1000).collect()
    share = F.lit(0.0)
    for value, count in counts:
        share = F.when(F.col(label) == F.lit(value), F.lit(min(1.0, rows / count))).otherwise(share)
    return labelled.where(_fraction("doc_id") < share).limit(int(rows * 1.5) * max(1, len(counts)))


def labelled_texts(documents: DataFrame, labels: DataFrame, label: str, rows: int) -> DataFrame:
    """``doc_id``, ``text``, ``lang`` and ``label`` of a bounded sample outside the held-out rows.

    The sampled ids are few by construction, so they are sent to the scan of ``documents`` and no
    text is shuffled.
    """
    known = labels.select("doc_id", label).where(~is_held_out())
    chosen = sample_per_class(known, label, rows)
    return documents.select("doc_id", "text", "lang").join(F.broadcast(chosen), "doc_id")
