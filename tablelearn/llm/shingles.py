"""Sets of word shingles as sorted 64-bit hashes, for comparing whole texts.

Words are runs of anything but ASCII white space, with A-Z lower-cased. A text's set holds its
distinct runs of five words; a text with fewer words has one shingle, its whole word sequence; a
text without words has none.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import xxhash

from tablelearn.llm.words import WordTable, text_blocks

SHINGLE_WORDS = 5


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread differences of 64-bit values over all their bits."""
    values = (values ^ (values >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    values = (values ^ (values >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return values ^ (values >> np.uint64(33))


def _word_hashes(words: list[bytes]) -> np.ndarray:
    return np.array([xxhash.xxh3_64_intdigest(word) for word in words], dtype=np.uint64)


class Shingler:
    """Turns texts into shingle sets, remembering the hashes of words between calls."""

    def __init__(self, words: int = SHINGLE_WORDS):
        self._words = words
        self._table = WordTable(_word_hashes)
        self._odd = mixed(np.arange(1, words + 1, dtype=np.uint64)) | np.uint64(1)

    def sets(self, texts: Iterable[str | None]) -> Iterator[np.ndarray]:
        """The sorted distinct shingles of each text."""
        for block in text_blocks(texts):
            yield from self._block([text.encode("utf-8", "surrogatepass").lower()
                                    for text in block])

    def _block(self, texts: list[bytes]) -> Iterator[np.ndarray]:
        numbers, starts = self._table.number(texts)
        hashes = self._table.rows[numbers]
        full = max(0, len(hashes) - self._words + 1)
        rolled = np.zeros(full, dtype=np.uint64)
        for offset, factor in enumerate(self._odd):
            rolled += hashes[offset:offset + full] * factor
        rolled = mixed(rolled)
        for start, end in zip(starts, starts[1:]):
            if end - start >= self._words:
                yield np.unique(rolled[start:end - self._words + 1])
            elif end > start:
                short = (hashes[start:end] * self._odd[:end - start]).sum(dtype=np.uint64)
                yield mixed(np.array([short + np.uint64(end - start)]))
            else:
                yield np.zeros(0, dtype=np.uint64)


def shared(first: np.ndarray, second: np.ndarray) -> int:
    """How many shingles two sets have in common."""
    if len(first) > len(second):
        first, second = second, first
    if not len(first):
        return 0
    at = np.minimum(np.searchsorted(second, first), len(second) - 1)
    return int((second[at] == first).sum())
