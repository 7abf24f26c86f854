"""Removing rows a feed delivered more than once.

The feeds repeat rows as exact copies (every column equal). Removing them as ``distinct`` over
the columns a job needs plans as a partial hash aggregate before the shuffle, so copies inside one
input split never cross the network, and only the projected columns are shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def drop_copies(df: DataFrame, *columns: str) -> DataFrame:
    """One row per distinct combination of ``columns`` (all columns when none are given).

    Include the row key among ``columns``; since copies are equal rows, the result has one row
    per key.
    """
    projected = df.select(*columns) if columns else df
    return projected.distinct()
