"""Seeded pseudo-random numbers derived from row ids.

``uniform(seed, id)`` reads the first 8 hex digits of ``md5('<seed>:<id>')`` as an unsigned
32-bit integer and divides by 2^32. It depends only on the id, never on row order or
partitioning, so splits, folds and shards are reproducible on any cluster layout, and the same
number can be computed by other SQL engines.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def uniform(seed: int, id_col: Column | str) -> Column:
    """A double in [0, 1) fixed by ``seed`` and the row id."""
    ident = F.col(id_col) if isinstance(id_col, str) else id_col
    digest = F.md5(F.concat(F.lit(f"{seed}:"), ident.cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") / F.lit(4294967296.0)
