"""Document quality, learned from pairs by the Bradley-Terry model.

A document's score is a weighted sum of simple measures of its text, each cut into ranges so that
the weight can rise and fall with the measure. The chance that one document is preferred to another
is the logistic function of the difference of their scores, and the weights are those that make the
preferences most likely, with every labelled document in several pairs. The cut between good and poor
documents is the score quantile that equals the share of poor ones among the labelled documents; scores
are shifted so that it reads 0.3. Ranges, weights and cut are found by Spark jobs over all labelled
documents; the Spark driver receives only counts and the model.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import Vectors, VectorUDT
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablelearn.functions.hashing import uniform
from tablelearn.llm.samples import is_held_out
from tablelearn.llm.stored import stored
from tablelearn.operators.ranking import rank_by_uniform
from tablelearn.sources.tables import read_table

RANGES = 12
THRESHOLD = 0.3
#: Pairs for each document of the more frequent label.
PARTNERS = 4
#: Characters whose share of the text is a measure, by group.
GROUPS = [b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b"#$%&*@^~=+<>{}[]\\_", b"|", b"!?",
          b".", b",", b"\n"]
_GROUP_OF = np.zeros((256, len(GROUPS)))
for _column, _characters in enumerate(GROUPS):
    _GROUP_OF[list(_characters), _column] = 1


MEASURES = len(GROUPS) + 4


def measures(texts: Iterable[str | None]) -> np.ndarray:
    """One row per text: shares of character groups, length, and how words vary and repeat."""
    rows = []
    for text in texts:
        data = (text or "").encode("utf-8", "replace")
        words = data.split()
        count = max(1, len(words))
        shares = np.bincount(np.frombuffer(data, dtype=np.uint8), minlength=256) @ _GROUP_OF
        repeats = sum(map(bytes.__eq__, words, words[1:]))
        rows.append([*(shares / count), np.log1p(len(words)), len(data) / count,
                     len(set(words)) / count ** 0.8, repeats / count])
    return np.array(rows).reshape(-1, MEASURES)


@dataclass
class QualityModel:
    """Range limits of every measure, a weight per range, and the cut between good and poor."""

    limits: np.ndarray
    weights: np.ndarray
    cut: float = 0.0

    def ranges(self, own: np.ndarray) -> np.ndarray:
        """The number of the range, among those of all measures, that each measure falls in."""
        return np.column_stack([
            np.searchsorted(limits, values, side="left") + RANGES * column
            for column, (values, limits) in enumerate(zip(own.T, self.limits))])

    def raw(self, texts: Iterable[str | None]) -> np.ndarray:
        return self.weights[self.ranges(measures(texts))].sum(axis=1)

    def scores(self, texts: Iterable[str | None]) -> np.ndarray:
        shifted = self.raw(texts) - self.cut + np.log(THRESHOLD / (1 - THRESHOLD))
        return 1 / (1 + np.exp(-np.clip(shifted, -30, 30)))


@F.pandas_udf(T.ArrayType(T.DoubleType()))
def _measures(texts: pd.Series) -> pd.Series:
    return pd.Series(list(measures(texts)))


@F.udf(VectorUDT())
def _difference(one, other):
    """The ranges of one document less those of another, as a vector over all ranges."""
    return Vectors.sparse(MEASURES * RANGES, {
        at: sign for a, b in zip(one, other) if a != b for at, sign in ((a, 1.0), (b, -1.0))})


def _pairs(ranged: DataFrame, good: int, poor: int) -> DataFrame:
    """``label`` and ``features`` of pairs of a good and a poor document. Each document of the more
    frequent label meets ``PARTNERS`` of the other, which take turns. In every second pair the
    poor document comes first, with label 0."""
    ranked = stored(rank_by_uniform(ranged.withColumn("draw", uniform(5, "doc_id")), "draw", "doc_id",
                                    partition_cols=["good"]), "quality_ranks")
    turns = F.explode(F.sequence(F.lit(0), F.lit(PARTNERS - 1)))
    many = ranked.where(F.col("good") == (good >= poor)).select("rank", "ranges", turns.alias("turn")) \
        .select("ranges", "turn", ((F.col("rank") * PARTNERS + F.col("turn")) % min(good, poor))
                .alias("rank"))
    few = ranked.where(F.col("good") != (good >= poor)).select("rank", F.col("ranges").alias("other"))
    many_first = F.col("turn") % 2 == 0
    return many.join(few, "rank").select(
        (many_first == (good >= poor)).cast("double").alias("label"),
        _difference(F.when(many_first, F.col("ranges")).otherwise(F.col("other")),
                    F.when(many_first, F.col("other")).otherwise(F.col("ranges"))).alias("features"))


def fit_measured(labelled: DataFrame, poor_share: float | None = None) -> QualityModel:
    """Fit on all rows of ``doc_id``, ``measures`` and ``good``. Rows of one kind only leave all
    weights at zero. ``poor_share`` is the share of poor documents to expect, by default that of
    the rows."""
    shares = [i / RANGES for i in range(1, RANGES)]
    found = labelled.agg(F.count_if("good"), F.count_if(~F.col("good")), *[
        F.percentile_approx(F.get("measures", i), shares, 2000) for i in range(MEASURES)]).first()
    good, poor, *limits = found
    model = QualityModel(np.array([own or [0.0] * len(shares) for own in limits]),
                         np.zeros(MEASURES * RANGES))
    if not good or not poor:
        model.cut = -5.0
        return model

    @F.pandas_udf("array<int>")
    def ranges(own: pd.Series) -> pd.Series:
        return pd.Series(list(model.ranges(np.stack(own))))

    ranged = stored(labelled.select("doc_id", "good", ranges("measures").alias("ranges")),
                    "quality_ranges")
    fitted = LogisticRegression(fitIntercept=False, standardization=False, regParam=1e-4,
                                tol=1e-4) \
        .fit(_pairs(ranged, good, poor))
    model.weights = fitted.coefficients.toArray()

    weights = F.array(*map(F.lit, model.weights.tolist()))
    raw = F.aggregate("ranges", F.lit(0.0), lambda total, at: total + F.get(weights, at))
    # Scores in thousandths take few values, however many documents there are.
    counts = ranged.groupBy("good", F.round(raw, 3).alias("raw")).count().orderBy("raw").toPandas()
    poor_share = poor / (good + poor) if poor_share is None else poor_share
    weight = counts["count"] * np.where(counts["good"], (1 - poor_share) / good, poor_share / poor)
    at = int(np.searchsorted(weight.cumsum(), poor_share - 1e-9))
    model.cut = float(counts["raw"][at:at + 2].mean())
    return model


def fit_quality(texts: list[str], good: np.ndarray, poor_share: float) -> QualityModel:
    """Fit on texts at hand, as :func:`fit_measured` does on tables of any size."""
    rows = [(k, text, bool(own)) for k, (text, own) in enumerate(zip(texts, good))]
    labelled = SparkSession.active().createDataFrame(rows, "doc_id long, text string, good boolean")
    return fit_measured(labelled.withColumn("measures", _measures("text")), poor_share)


def quality_score(model: QualityModel, text: str = "text") -> Column:
    """Score from 0 to 1 of the whole text; a missing text is scored as an empty one."""

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series(model.scores(batch))

    return score(F.col(text))


def fit_from_tables(documents: DataFrame, labels: DataFrame) -> QualityModel:
    """Fit on all labelled documents outside the held-out rows. Texts are measured where they are
    read, so only their measures are shuffled."""
    known = labels.where(~is_held_out() & F.col("quality").isNotNull()) \
        .select("doc_id", (F.col("quality") == 1).alias("good"))
    measured = documents.where(~is_held_out()).select("doc_id", _measures("text").alias("measures"))
    return fit_measured(stored(measured.join(known, "doc_id"), "quality_measures"))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """``doc_id``, ``held_out``, ``score`` and ``predicted`` (score of at least 0.3) of every
    document. Missing and empty texts score as texts without words."""
    documents = read_table(spark, root, "documents")
    model = fit_from_tables(documents, read_table(spark, root, "labels"))
    return documents.select("doc_id", is_held_out().alias("held_out"),
                            quality_score(model).alias("score")) \
        .withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))
