"""The languages of a text, word by word.

The script of a word's letters leaves only the languages that are written in it. Among these, each
word is scored by how common the word, its first and its last three letters are in a language's
training texts. The Viterbi algorithm then labels all words so that their scores add up best, where
every change of language costs a penalty: single foreign-looking words stay with their neighbours,
while longer passages in another language become spans of their own. The language with the most
words is that of the document.
"""

from __future__ import annotations

import re
from bisect import bisect
from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelearn.llm.samples import is_held_out, sample_per_class
from tablelearn.llm.words import WordTable, text_blocks
from tablelearn.sources.tables import read_table

BUCKETS = 1 << 16
EDGES = ".,;:!?\"'()[]{}<>|*#$%&-_/\\=+~`«»„“”’…"
#: What a change of language between two words costs, in natural logarithms.
SWITCH_PENALTY = 12.0
#: The most that a single word says for or against a language.
WORD_LIMIT = 6.0
#: First code points of the Unicode ranges that hold the letters of a script, and the script.
SCRIPTS = [
    (0x0000, "latin"), (0x0370, "greek"), (0x0400, "cyrillic"), (0x0530, "armenian"),
    (0x0590, "hebrew"), (0x0600, "arabic"), (0x0900, "devanagari"), (0x0980, "indic"),
    (0x0E00, "thai"), (0x0E80, "other"), (0x1100, "hangul"), (0x1200, "other"),
    (0x1E00, "latin"), (0x1F00, "greek"), (0x2000, "other"), (0x3040, "kana"),
    (0x3100, "han"), (0xAC00, "hangul"), (0xD7B0, "other"), (0xF900, "han"), (0xFB00, "other"),
    (0x20000, "han"),
]
SCRIPT_NAMES = sorted({name for _, name in SCRIPTS})
_STARTS = [start for start, _ in SCRIPTS]

#: One or two letters of scripts that don't put spaces between words; each such pair is a word here.
UNSPACED = re.compile("[\u0E00-\u0EFF\u1000-\u109F\u1780-\u17FF\u3040-\u30FF\u3400-\u4DBF"
                      "\u4E00-\u9FFF\uF900-\uFAFF\U00020000-\U0003FFFF]{1,2}")

RESULT = ("lang string, score double, "
          "spans array<struct<lang: string, first_word: int, words: int>>")


def spaced(text: str) -> str:
    """The text with spaces in runs of letters that have none, so that a long clause has more to
    say than a single word."""
    return text if text.isascii() else UNSPACED.sub(r" \g<0> ", text)


def _describe(words: list[str]) -> np.ndarray:
    """Three feature buckets and the script's number; -1 for a word without letters."""
    found = []
    for word in words:
        word = word.strip(EDGES).lower()
        letter = next((char for char in word if char.isalpha()), None)
        script = -1 if letter is None else SCRIPT_NAMES.index(
            SCRIPTS[bisect(_STARTS, ord(letter)) - 1][1])
        found += (crc32(word.encode("utf-8", "replace")),
                  crc32(word[:3].encode("utf-8", "replace"), 1),
                  crc32(word[-3:].encode("utf-8", "replace"), 2), script)
    found = np.array(found, dtype=np.int64).reshape(-1, 4)
    found[:, :3] %= BUCKETS
    return found


def best_labels(scores: np.ndarray, starts: np.ndarray, penalty: float) -> np.ndarray:
    """The best label of every word of several texts, which begin at ``starts``.

    All texts advance together, one word at a time, the longest first.
    """
    lengths = np.diff(starts)
    order = np.argsort(-lengths, kind="stable")
    first, lengths = starts[:-1][order], lengths[order]
    steps = int(lengths[0]) if len(lengths) else 0
    alive = np.searchsorted(-lengths, -np.arange(steps), side="left")
    own = np.arange(scores.shape[1], dtype=np.int8)
    source = np.empty(scores.shape, dtype=np.int8)
    value = np.zeros((len(lengths), scores.shape[1]))
    rows = np.arange(len(lengths))
    for step in range(steps):
        count = alive[step]
        at, before = first[:count] + step, value[:count]
        best = before.argmax(axis=1)
        switched = (before[rows[:count], best] - penalty)[:, None]
        change = switched > before
        source[at] = np.where(change, best[:, None], own)
        value[:count] = np.where(change, switched, before) + scores[at]
    labels = np.empty(len(scores), dtype=np.int8)
    current = value.argmax(axis=1).astype(np.int8)
    for step in reversed(range(steps)):
        at = first[:alive[step]] + step
        labels[at] = current[:alive[step]]
        current[:alive[step]] = source[at, labels[at]]
    return labels


@dataclass
class LanguageModel:
    """Languages, the most frequent first; how much a feature speaks for each of them; and which
    of them is written in each script."""

    languages: list[str]
    features: np.ndarray
    scripts: np.ndarray

    def word_scores(self, words: list[str]) -> np.ndarray:
        """One column per language, and whether the word has letters."""
        described = _describe(words)
        scores = self.features[described[:, :3]].sum(axis=1)
        scores = np.maximum(scores - scores.max(axis=1, keepdims=True), -WORD_LIMIT)
        script = described[:, 3]
        written = self.scripts[script]
        scores = np.where(written | ~written.any(axis=1, keepdims=True), scores, -5 * WORD_LIMIT)
        scores[(script < 0) | ~written.any(axis=1)] = 0
        return np.column_stack([scores, script >= 0]).astype(np.float32)

    def predict(self, table: WordTable, texts: list[str]) -> Iterator[tuple]:
        """Language, share of the words with letters that are in it, and spans of each text."""
        numbers, starts = table.number(map(spaced, texts))
        rows = table.rows[numbers]
        lettered = rows[:, -1] > 0
        labels = best_labels(rows[:, :-1], starts, SWITCH_PENALTY)
        for start, end in zip(starts, starts[1:]):
            own = labels[start:end]
            votes = np.bincount(own[lettered[start:end]], minlength=len(self.languages))
            if not votes.sum() or self.languages == ["und"]:
                yield "und", 0.0, []
                continue
            cuts = np.flatnonzero(np.diff(own, prepend=-1))
            spans = [{"lang": self.languages[own[cut]], "first_word": int(cut),
                      "words": int(after - cut)}
                     for cut, after in zip(cuts, np.append(cuts[1:], len(own)))]
            yield self.languages[votes.argmax()], votes.max() / votes.sum(), spans


def fit_languages(texts: list[str], languages: list[str]) -> LanguageModel:
    """Count the features of each language's texts. Without any, every text is ``und``."""
    names = sorted(set(languages), key=lambda name: (-languages.count(name), name)) or ["und"]
    counts = np.zeros((BUCKETS, len(names)))
    scripts = np.zeros((len(SCRIPT_NAMES), len(names)))
    table = WordTable(_describe)
    numbers, starts = table.number(map(spaced, texts))
    for language, start, end in zip(languages, starts, starts[1:]):
        own, column = table.rows[numbers[start:end]], names.index(language)
        own = own[own[:, 3] >= 0]
        counts[:, column] += np.bincount(own[:, :3].ravel(), minlength=BUCKETS)
        scripts[:, column] += np.bincount(own[:, 3], minlength=len(SCRIPT_NAMES))
    shares = (counts + 0.5) / (counts.sum(axis=0) + 0.5 * BUCKETS)
    written = scripts >= 0.05 * np.maximum(scripts.sum(axis=0), 1)
    return LanguageModel(names, np.log(shares).astype(np.float32), written)


def language_of(model: LanguageModel, text: str = "text") -> Column:
    """A struct of ``lang``, ``score`` and ``spans`` of the whole text; ``und``, 0 and no span for
    a text that is missing or has no letter."""

    @F.pandas_udf(RESULT)
    def predicted(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        table = WordTable(model.word_scores)
        for batch in batches:
            found = [row for block in text_blocks(batch) for row in model.predict(table, block)]
            yield pd.DataFrame(found, columns=["lang", "score", "spans"])

    return predicted(F.col(text))


def fit_from_documents(documents: DataFrame, rows: int = 600) -> LanguageModel:
    """Fit on about ``rows`` documents of each language outside the held-out rows."""
    known = documents.select("doc_id", "text", "lang").where(~is_held_out()).where(
        "text IS NOT NULL")
    sample = sample_per_class(known, "lang", rows).toPandas().sort_values("doc_id")
    return fit_languages(list(sample["text"]), list(sample["lang"]))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """``doc_id``, ``held_out``, ``lang_pred``, ``score`` and the number of single-language spans
    of every document."""
    documents = read_table(spark, root, "documents")
    own = language_of(fit_from_documents(documents))
    return documents.select("doc_id", is_held_out().alias("held_out"), own.alias("own")).select(
        "doc_id", "held_out", F.col("own.lang").alias("lang_pred"), "own.score",
        F.size("own.spans").alias("spans"))
