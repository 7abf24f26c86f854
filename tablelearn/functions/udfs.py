"""Extension points for a user's own Python logic, for what built-in expressions cannot say.

Every job in this library uses built-in expressions, which stay in the JVM and in whole-stage
code generation. When a user's rule cannot be written that way, these wrappers pick the fast
Python paths: Arrow-batched transfer for row functions, pandas batches for vectorised ones and
for whole partitions.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType


def row_function(fn: Callable, return_type: DataType | str):
    """A column function applying ``fn`` to one row's arguments (one or more columns), with
    Arrow-batched transfer between the JVM and Python."""
    return F.udf(fn, return_type, useArrow=True)


def vectorised_function(fn: Callable[..., pd.Series], return_type: DataType | str):
    """A column function applying ``fn`` to whole pandas Series batches."""
    return F.pandas_udf(fn, return_type)


def map_partitions(df: DataFrame, fn: Callable[[pd.DataFrame], pd.DataFrame],
                   schema: str) -> DataFrame:
    """Apply ``fn`` to every Arrow batch of every partition; ``schema`` describes its output."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield fn(batch)
    return df.mapInPandas(run, schema)
