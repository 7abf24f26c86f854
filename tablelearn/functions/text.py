"""Text cleaning and tokenising expressions.

Lower-casing follows the full Unicode default case mapping (a capital sigma at the end of a word
becomes a final sigma). It runs under the UNICODE collation, because plain ``lower`` follows the
locale of the Java process, which turns ``I`` into a dotless letter under a Turkish one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# The title the dump parser writes for a row it could not read.
PARSE_ERROR_TITLE = "<PARSE ERROR>"

# Token separators: any run of characters other than ASCII letters, digits and underscore
# (the meaning of ``\W+`` in Java's default, ASCII-only regular expressions).
ASCII_SEPARATORS = "[^A-Za-z0-9_]+"

# Tokens themselves: maximal runs of ASCII letters, digits and underscore. Extracting them
# gives the same tokens as splitting at separators and dropping empty ones, about three times
# faster and without empty tokens.
ASCII_WORD = "[A-Za-z0-9_]+"

# Unicode-aware tokens: maximal runs of letters (L), numbers (N) or underscore.
UNICODE_TOKEN = r"[\p{L}\p{N}_]+"

# A kept word has at least this many characters.
MIN_WORD_LENGTH = 3

# A kept word contains none of these characters (ASCII digits and underscore).
JUNK_CHARACTERS = "[0-9_]"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_valid_revision(title: Column | str = "title", redirect_title: Column | str = "redirect_title",
                      text: Column | str = "text") -> Column:
    """A revision worth analysing: parsed, titled, not a redirect and carrying text."""
    title, redirect_title, text = _col(title), _col(redirect_title), _col(text)
    return (title.isNotNull() & (title != F.lit(PARSE_ERROR_TITLE))
            & redirect_title.isNull() & text.isNotNull())


def lower_text(text: Column | str) -> Column:
    """Unicode lower-casing; null stays null."""
    return F.collate(F.lower(F.collate(_col(text), "UNICODE")), "UTF8_BINARY")


def raw_tokens(text: Column | str, pattern: str = ASCII_WORD) -> Column:
    """The text's tokens in order: maximal runs of ``pattern`` characters (ASCII word
    characters by default), so separators never produce empty tokens; null text gives null."""
    return F.regexp_extract_all(_col(text), F.lit(pattern), 0)


def unicode_tokens(text: Column | str, pattern: str = UNICODE_TOKEN) -> Column:
    """Every maximal match of ``pattern`` (letters, numbers, underscore by default)."""
    return F.regexp_extract_all(_col(text), F.lit(pattern), 0)


def is_kept_word(word: Column | str, stop_words: Sequence[str] | None = None) -> Column:
    """The token filter: long enough, free of digits and underscores, and not a stop word.

    ``stop_words`` are compared exactly as stored (case and spaces kept). Pass ``None`` when the
    stop words are removed by a join instead.
    """
    word = _col(word)
    keep = (F.length(word) >= MIN_WORD_LENGTH) & ~word.rlike(JUNK_CHARACTERS)
    if stop_words:
        keep = keep & ~word.isin(list(stop_words))
    return keep


def kept_words(tokens: Column | str, stop_words: Sequence[str] | None) -> Column:
    """Keep, in order and with repeats, the tokens that pass :func:`is_kept_word`."""
    return F.filter(_col(tokens), lambda t: is_kept_word(t, stop_words))
