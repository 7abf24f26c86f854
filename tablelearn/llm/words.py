"""Numbering the words of a stream of texts, so that numpy can work on whole batches."""

from __future__ import annotations

from collections.abc import Callable, Iterable

import numpy as np


class WordTable(dict):
    """Row numbers of words in a growing numpy table.

    Texts repeat their words, so ``describe`` works out a word's row only once; the table starts
    afresh between batches when it exceeds ``limit`` words, which bounds the memory of a task.
    """

    def __init__(self, describe: Callable[[list[str]], np.ndarray], limit: int = 100_000):
        super().__init__()
        self._describe, self._limit = describe, limit
        self._fresh: list[str] = []
        self.rows = describe([])

    def __missing__(self, word: str) -> int:
        self[word] = number = len(self)
        self._fresh.append(word)
        return number

    def number(self, texts: Iterable[str]) -> tuple[np.ndarray, np.ndarray]:
        """The row numbers of all words of ``texts``, one text after another, and where each text
        starts, with the total at the end."""
        if len(self) > self._limit:
            self.clear()
            self.rows = self._describe([])
        numbers: list[int] = []
        starts = [0]
        for text in texts:
            numbers.extend(map(self.__getitem__, text.split()))
            starts.append(len(numbers))
        if self._fresh:
            self.rows = np.concatenate([self.rows, self._describe(self._fresh)])
            self._fresh = []
        return np.asarray(numbers, dtype=np.int64), np.asarray(starts, dtype=np.int64)


def text_blocks(texts: Iterable[str | None], characters: int = 500_000) -> Iterable[list[str]]:
    """Consecutive texts in lists of about ``characters``; a missing text counts as empty."""
    block, size = [], 0
    for text in texts:
        text = text or ""
        block.append(text)
        size += len(text) + 1
        if size >= characters:
            yield block
            block, size = [], 0
    if block:
        yield block
