"""Toxic documents, found by a small convolutional network over hashed word embeddings.

A word is embedded as the mean of the vectors of three hashed features: the word, its first four
and its last four letters, so that inflected forms share most of their meaning. Filters one, two
and three words wide slide over the whole text, each keeps its strongest response, and a logistic
layer turns these into a probability. The network is trained in numpy on a bounded sample. The
threshold is set for each language on rows kept out of the training, with the language guessed
from the words, and scores are shifted so that every language's threshold reads 0.5.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelearn.llm.samples import is_held_out, labelled_texts
from tablelearn.llm.words import WordTable, text_blocks
from tablelearn.sources.tables import read_table

BUCKETS = 1 << 15
DIMENSIONS = 8
FILTERS = 6
WIDTHS = (1, 2, 3)
EDGES = ".,;:!?\"'()[]{}<>|*#$%&-_/\\=+~`«»„“”’…"
#: Positions convolved at once; a text may span several blocks.
BLOCK = 1 << 16


def word_features(words: list[str]) -> np.ndarray:
    """Three feature buckets per word; bucket 0 is free for the padding between texts."""
    found = []
    for word in words:
        word = word.strip(EDGES).lower()
        found += (crc32(word.encode("utf-8", "replace")),
                  crc32(word[:4].encode("utf-8", "replace"), 1),
                  crc32(word[-4:].encode("utf-8", "replace"), 2))
    return 1 + np.array(found, dtype=np.int64).reshape(-1, 3) % (BUCKETS - 1)


@dataclass
class ToxicityModel:
    """Embeddings, filters (one row block per width and offset), output layer, language guesser
    (log share of each feature by language) and the logit of each language's threshold."""

    embeddings: np.ndarray
    filters: np.ndarray
    output: np.ndarray
    bias: float
    language_words: np.ndarray
    thresholds: np.ndarray

    def word_rows(self, words: list[str]) -> np.ndarray:
        """A word's share in each filter response, and its language scores."""
        features = word_features(words)
        vectors = self.embeddings[features].mean(axis=1)
        return np.hstack([vectors @ self.filters, self.language_words[features[:, 0]]])

    def logits(self, table: WordTable, texts: list[str]) -> np.ndarray:
        numbers, starts = table.number(texts)
        pooled = np.zeros((len(texts), len(WIDTHS) * FILTERS), dtype=np.float32)
        languages = np.zeros((len(texts), self.language_words.shape[1]), dtype=np.float64)
        reach = max(WIDTHS) - 1
        for low in range(0, len(numbers), BLOCK):
            high = min(low + BLOCK, len(numbers))
            rows = table.rows[numbers[low:high + reach]]
            first = np.searchsorted(starts, low, side="right") - 1
            inner = np.searchsorted(starts, high, side="left")
            edges = np.maximum(starts[first:inner], low) - low
            filled = np.append(edges[1:], high - low) > edges
            owner, edges = np.arange(first, inner)[filled], edges[filled]
            ends = np.minimum(starts[1:][owner] - low, len(rows))
            responses = _responses(rows[:, :self.filters.shape[1]], high - low, edges, ends)
            peak = np.maximum.reduceat(responses, edges, axis=0)
            pooled[owner] = np.maximum(pooled[owner], peak)
            languages[owner] += np.add.reduceat(
                rows[:high - low, self.filters.shape[1]:].astype(np.float64), edges, axis=0)
        guess = languages.argmax(axis=1)
        return pooled @ self.output + self.bias - self.thresholds[guess]


def _responses(shares: np.ndarray, count: int, edges: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Filter responses at the first ``count`` positions; a filter never reaches past the end of
    its text. ``shares`` holds each word's part in every filter and offset."""
    left = np.repeat(ends, np.diff(np.append(edges, count))) - np.arange(count)
    found, column = [], 0
    for width in WIDTHS:
        response = np.zeros((count, FILTERS), dtype=np.float32)
        for offset in range(width):
            part = shares[offset:offset + count, column:column + FILTERS]
            response[:len(part)] += part
            column += FILTERS
        response[left < width] = 0
        found.append(response)
    return np.hstack(found)


def _log_odds(features: list[np.ndarray], toxic: np.ndarray) -> np.ndarray:
    """How many standard errors a feature is over-represented in toxic texts."""
    seen = np.zeros((2, BUCKETS))
    for own, label in zip(features, toxic):
        seen[int(label)][np.unique(own)] += 1
    clean, bad = seen[0] + 0.5, seen[1] + 0.5
    odds = np.log(bad / (toxic.sum() + 1)) - np.log(clean / ((1 - toxic).sum() + 1))
    return odds / np.sqrt(1 / clean + 1 / bad)


def fit_toxicity(texts: list[str], toxic: np.ndarray, languages: list[str | None],
                 epochs: int = 10, batch: int = 32, rate: float = 0.02) -> ToxicityModel:
    """Train the network with Adam on texts labelled 0 or 1.

    One embedding dimension starts as the feature's log odds, which spares the max pooling a long
    search for the few telling words. Every fifth text only sets the thresholds. Without texts of
    both labels the model gives every document a score below 0.5.
    """
    rng = np.random.default_rng(7)
    table = WordTable(word_features)
    numbers, starts = table.number(texts)
    features = [table.rows[numbers[a:b]] for a, b in zip(starts, starts[1:])]
    toxic = np.asarray(toxic, dtype=np.float64)
    names = sorted({name for name in languages if name}) or ["und"]
    language_words = np.ones((BUCKETS, len(names)))
    for own, name in zip(features, languages):
        if name and len(own):
            np.add.at(language_words, (own[:, 0], names.index(name)), 1)
    language_words = np.log(language_words / language_words.sum(axis=0)).astype(np.float32)

    columns = FILTERS * sum(WIDTHS)
    model = ToxicityModel(
        rng.normal(0, 0.05, (BUCKETS, DIMENSIONS)).astype(np.float32),
        rng.normal(0, 0.2, (DIMENSIONS, columns)).astype(np.float32),
        np.full(len(WIDTHS) * FILTERS, 0.3, dtype=np.float32), -2.0,
        language_words, np.zeros(len(names)))
    order = rng.permutation(len(texts))
    tuning, training = order[::5], np.delete(order, np.s_[::5])
    if not len(training) or len(set(toxic[training])) < 2:
        model.output[:], model.bias = 0, -5.0
        return model
    model.embeddings[:, 0] = np.clip(
        _log_odds([features[i] for i in training], toxic[training]), -1, 6) / 3
    model.embeddings[0] = 0
    model.filters[0] = np.abs(model.filters[0]) + 0.2

    state = [np.zeros_like(x) for x in (model.embeddings, model.filters, model.output)]
    speed = [np.zeros_like(x) for x in state]
    for step in range(epochs * (-(-len(training) // batch))):
        chosen = rng.choice(training, min(batch, len(training)), replace=False)
        chosen = [i for i in chosen if len(features[i])]
        if not chosen:
            continue
        own = np.concatenate([features[i] for i in chosen])
        lengths = np.array([len(features[i]) for i in chosen])
        ends = lengths.cumsum()
        starts = ends - lengths
        vectors = model.embeddings[own].mean(axis=1)
        responses = _responses(vectors @ model.filters, len(own), starts, ends)
        peak = np.maximum.reduceat(responses, starts, axis=0)
        pooled = np.maximum(peak, 0)
        error = 1 / (1 + np.exp(-(pooled @ model.output + model.bias))) - toxic[chosen]
        error /= len(chosen)

        gradients = [np.zeros_like(model.embeddings), np.zeros_like(model.filters),
                     pooled.T @ error]
        back = np.outer(error, model.output) * (peak > 0)
        at = np.stack([start + responses[start:end].argmax(axis=0)
                       for start, end in zip(starts, ends)])
        column = 0
        for group, width in enumerate(WIDTHS):
            pick = slice(group * FILTERS, (group + 1) * FILTERS)
            for offset in range(width):
                where = np.minimum(at[:, pick] + offset, len(own) - 1)
                flow = back[:, pick]
                gradients[1][:, column:column + FILTERS] += np.einsum(
                    "nfd,nf->df", vectors[where], flow)
                toward = flow[..., None] * model.filters[:, column:column + FILTERS].T / 3
                for part in range(3):
                    np.add.at(gradients[0], own[where, part], toward)
                column += FILTERS
        model.bias -= rate * 5 * float(error.sum())
        for k, weights in enumerate((model.embeddings, model.filters, model.output)):
            state[k] += 0.1 * (gradients[k] - state[k])
            speed[k] += 0.01 * (gradients[k] ** 2 - speed[k])
            weights -= rate * (state[k] / (1 - 0.9 ** (step + 1))
                               / (np.sqrt(speed[k] / (1 - 0.99 ** (step + 1))) + 1e-6))
    model.thresholds = _thresholds(model, [texts[i] for i in tuning], toxic[tuning])
    return model


def _thresholds(model: ToxicityModel, texts: list[str], toxic: np.ndarray) -> np.ndarray:
    """The logit, by guessed language, that labels most of these texts rightly; the middle of the
    best range. A language with few texts of either label takes the threshold of all of them."""
    table = WordTable(model.word_rows)
    numbers, starts = table.number(texts)
    scores = model.logits(table, texts)
    words = table.rows[:, model.filters.shape[1]:]
    guess = np.array([words[numbers[a:b]].sum(axis=0).argmax() if b > a else 0
                      for a, b in zip(starts, starts[1:])])

    def best(chosen: np.ndarray) -> float:
        cuts = np.unique(np.append(scores[chosen], [-4.0, 4.0]))
        cuts = (cuts[1:] + cuts[:-1]) / 2
        right = [np.mean((scores[chosen] > cut) == toxic[chosen]) for cut in cuts]
        top = cuts[np.isclose(right, np.max(right))]
        return float(np.clip((top[0] + top[-1]) / 2, -4, 4))

    overall = best(np.arange(len(texts))) if len(texts) else 0.0
    return np.array([
        best(np.flatnonzero(guess == k))
        if min((toxic[guess == k] == label).sum() for label in (0, 1)) >= 20 else overall
        for k in range(len(model.thresholds))])


def toxicity_score(model: ToxicityModel, text: str = "text") -> Column:
    """Score from 0 to 1 of the whole text; a missing text is scored as an empty one."""

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        table = WordTable(model.word_rows)
        for batch in batches:
            logits = [model.logits(table, block) for block in text_blocks(batch)]
            logits = np.concatenate(logits) if logits else np.zeros(0)
            yield pd.Series(1 / (1 + np.exp(-np.clip(logits, -30, 30))))

    return score(F.col(text))


def fit_from_tables(documents: DataFrame, labels: DataFrame, rows: int = 1000) -> ToxicityModel:
    """Fit on about ``rows`` labelled documents of each label outside the held-out rows."""
    sample = labelled_texts(documents, labels, "toxic", rows).toPandas().sort_values("doc_id")
    return fit_toxicity([text or "" for text in sample["text"]], sample["toxic"].to_numpy(),
                        list(sample["lang"]))


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """``doc_id``, ``held_out``, ``score`` and ``predicted`` (score of at least 0.5) of every
    document. Missing and empty texts score as texts without words."""
    documents = read_table(spark, root, "documents")
    model = fit_from_tables(documents, read_table(spark, root, "labels"))
    scored = documents.select("doc_id", is_held_out().alias("held_out"),
                              toxicity_score(model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
