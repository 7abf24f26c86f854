"""Spelling variants of frequent words, found over a reduced alphabet.

Letters are hashed to a few symbols. Words that differ by one edit differ by at most one edit after
that, too; so the full one-edit neighbourhood of every reduced word is generated, which is much
smaller than that of the word itself, and joined with the reduced vocabulary. What meets there is
compared letter by letter.

A bitmap of fixed size with the reduced vocabulary goes to all tasks, so that neighbours that no word
has are dropped before they are shuffled. However full it gets, it never drops a word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablelearn.llm.key_filter import KeyFilter
from tablelearn.llm.shingles import mixed
from tablelearn.llm.stored import stored

#: Maximal runs of ASCII and Latin-1 letters.
WORD = "[A-Za-zÀ-ÿ]+"
MIN_LENGTH = 7
MIN_COUNT = 2
#: A variant's form is at least so many times as frequent.
RATIO = 10

SYMBOLS = 8
#: An odd factor that spreads over all 64 bits.
BASE = np.uint64(0x9E3779B97F4A7C15)


def runs(text: Column) -> Column:
    """The words of a text with A-Z lower-cased; other letters stay as they are."""
    lower = F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.regexp_extract_all(lower, F.lit(WORD), 0)


def count_words(documents: DataFrame, min_length: int = MIN_LENGTH,
                min_count: int = MIN_COUNT) -> DataFrame:
    """``word`` and ``n``, its occurrences in all texts, of long and recurring words."""
    return (documents.select(F.explode(runs(F.col("text"))).alias("word"))
            .where(F.length("word") >= min_length)
            .groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= min_count))


def reduced(words: np.ndarray) -> np.ndarray:
    """The symbols (from 1) of equally long words, one row each."""
    points = np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    symbols = mixed(points.astype(np.uint64)) % np.uint64(SYMBOLS) + np.uint64(1)
    return symbols.reshape(len(words), -1)


def neighbourhood(symbols: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Keys of all sequences within one edit of each row of ``symbols``, each once: the rows that
    they belong to, and the keys. The rows' own keys come first.

    A key is a polynomial in the symbols, so an edit only needs the sums before and after its place.
    """
    rows, length = symbols.shape
    # The weight of a symbol falls with its place.
    weight = np.cumprod(np.r_[np.uint64(1), np.full(length, BASE)], dtype=np.uint64)[::-1]
    before = np.zeros((rows, length + 1), dtype=np.uint64)
    for k in range(length):
        before[:, k + 1] = before[:, k] * BASE + symbols[:, k]
    after = before[:, -1:] - before * weight
    yield np.arange(rows), mixed(before[:, -1])

    # Removing either of two equal neighbours gives the same, and so does adding one beside it.
    first = np.c_[np.ones(rows, dtype=bool), symbols[:, 1:] != symbols[:, :-1]]
    removed = before[:, :-1] * weight[1:] + after[:, 1:]
    yield np.nonzero(first)[0], mixed(removed[first])
    for symbol in np.arange(1, SYMBOLS + 1, dtype=np.uint64):
        other = symbols != symbol
        replaced = before[:, :-1] * weight[:-1] + symbol * weight[1:] + after[:, 1:]
        yield np.nonzero(other)[0], mixed(replaced[other])
        other = np.c_[other, np.ones(rows, dtype=bool)]
        added = before * weight * BASE + symbol * weight + after
        yield np.nonzero(other)[0], mixed(added[other])


def _equally_long(words: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The words of each length and their symbols."""
    words = np.array(words.to_pylist(), dtype=object)
    lengths = np.array([len(word) for word in words], dtype=np.int64)
    for length in np.unique(lengths):
        own = words[lengths == length]
        yield own, reduced(own)


def _with_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for words, symbols in _equally_long(batch.column(0)):
            _, keys = next(neighbourhood(symbols))
            yield pa.RecordBatch.from_arrays([pa.array(words, pa.string()),
                                              pa.array(keys.view(np.int64))], ["word", "key"])


def near_words(vocabulary: DataFrame) -> DataFrame:
    """``word``, ``other`` and ``other_n`` for all pairs of words of ``vocabulary(word, n)`` that
    differ by exactly one inserted, deleted or replaced letter; each pair from both sides."""
    keys = vocabulary.select("word").mapInArrow(_with_keys, "word string, key long")
    keyed = stored(keys.join(vocabulary, "word"), "reduced-words")
    known_keys = KeyFilter(keyed, "key")

    def neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words, symbols in _equally_long(batch.column(0)):
                for rows, keys in neighbourhood(symbols):
                    known = known_keys.may_hold(keys)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(words[rows[known]], pa.string()),
                         pa.array(keys[known].view(np.int64))], ["word", "key"])

    reduced_words = keyed.select("key", F.col("word").alias("other"), F.col("n").alias("other_n"))
    return (keyed.select("word").mapInArrow(neighbours, "word string, key long")
            .join(reduced_words, "key").where(F.levenshtein("word", "other", 1) == 1)
            .select("word", "other", "other_n"))


def _roots(forms: DataFrame) -> DataFrame:
    """``word`` and ``root``, the end of its chain of ``forms(word, form)``. Each step goes twice as
    far, and counts grow along a chain, so it ends soon."""
    roots = stored(forms.select("word", F.col("form").alias("root")), "roots")
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = stored(roots.join(further, "root", "left").select(
            "word", F.coalesce("next", "root").alias("root"),
            F.col("next").isNotNull().alias("moved")), "roots")
        if roots.where("moved").isEmpty():
            return roots.select("word", "root")


def spelling_variants(documents: DataFrame, ratio: int = RATIO) -> DataFrame:
    """Every long, recurring word of all texts with its usual spelling.

    ``n`` is the number of occurrences of ``word`` and ``n_near`` of words that differ from it by one
    letter. The most frequent of these (the smallest among equals) is its ``form``, with ``form_n``
    occurrences, if it occurs at least ``ratio`` times as often; else both are null. ``root`` is where
    the forms of forms end, or the word itself. Missing and empty texts have no words.
    """
    vocabulary = stored(count_words(documents), "vocabulary")
    best = near_words(vocabulary).groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct(-F.col("other_n"), "other")).alias("best"))
    usual = F.when(-F.col("best.col1") >= F.lit(ratio) * F.col("n"), F.col("best"))
    words = stored(vocabulary.join(best, "word", "left").withColumn("usual", usual).select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.col("usual.other").alias("form"), (-F.col("usual.col1")).alias("form_n")), "variants")
    return words.join(_roots(words.where("form IS NOT NULL")), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
