"""Vector columns as ``array<double>``, with conversions to and from ML vectors.

Arrays keep the arithmetic in the JVM as ordinary expressions; ``pyspark.ml`` stages get
``VectorUDT`` columns through :func:`to_ml_vector` and hand them back through
:func:`from_ml_vector`.
"""

from __future__ import annotations

from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def sparse_to_dense(vector: Column | str) -> Column:
    """Dense array from a ``struct<size, indices, values>``; unlisted slots are 0.0."""
    v = _col(vector)
    slots = F.sequence(F.lit(0), v["size"] - 1)
    dense = F.transform(
        slots,
        lambda i: F.coalesce(F.get(v["values"], (F.array_position(v["indices"], i) - 1).cast("int")),
                             F.lit(0.0)))
    return F.when(v.isNull(), F.lit(None)).when(v["size"] <= 0, F.array().cast("array<double>")) \
        .otherwise(dense)


def dense_from_pairs(size: int, indices: Column | str, values: Column | str) -> Column:
    """Dense array of ``size`` slots from parallel index and value arrays."""
    idx, vals = _col(indices), _col(values)
    return F.transform(
        F.sequence(F.lit(0), F.lit(size - 1)),
        lambda i: F.coalesce(F.get(vals, (F.array_position(idx, i) - 1).cast("int")), F.lit(0.0)))


def sparse_from_dense(vector: Column | str) -> Column:
    """``struct<size, indices, values>`` listing the non-zero slots of a dense array."""
    v = _col(vector)
    pairs = F.filter(F.arrays_zip(F.sequence(F.lit(0), F.size(v) - 1).alias("i"), v.alias("x")),
                     lambda p: p["x"] != F.lit(0.0))
    return F.struct(F.size(v).alias("size"),
                    F.transform(pairs, lambda p: p["i"]).alias("indices"),
                    F.transform(pairs, lambda p: p["x"]).alias("values"))


def dot(a: Column | str, b: Column | str) -> Column:
    """Dot product of two equal-length arrays."""
    products = F.zip_with(_col(a), _col(b), lambda x, y: x * y)
    return F.aggregate(products, F.lit(0.0), lambda acc, x: acc + x)


def norm(a: Column | str, p: float = 2.0) -> Column:
    """p-norm of an array (p >= 1; ``float('inf')`` gives the largest magnitude)."""
    a = _col(a)
    if p == float("inf"):
        return F.aggregate(a, F.lit(0.0), lambda acc, x: F.greatest(acc, F.abs(x)))
    if p == 1.0:
        return F.aggregate(a, F.lit(0.0), lambda acc, x: acc + F.abs(x))
    if p == 2.0:
        return F.sqrt(F.aggregate(a, F.lit(0.0), lambda acc, x: acc + x * x))
    total = F.aggregate(a, F.lit(0.0), lambda acc, x: acc + F.pow(F.abs(x), F.lit(p)))
    return F.pow(total, F.lit(1.0 / p))


def element(a: Column | str, i: int | Column) -> Column:
    """Element at a 0-based index; null outside the array instead of an error."""
    return F.get(_col(a), i if isinstance(i, Column) else F.lit(i))


def head_slots(a: Column | str, n: int) -> Column:
    """The first ``n`` slots as a dense array."""
    return F.slice(_col(a), 1, n)


def squared_distance(a: Column | str, b: Column | str) -> Column:
    """Squared Euclidean distance between two equal-length arrays."""
    diffs = F.zip_with(_col(a), _col(b), lambda x, y: (x - y) * (x - y))
    return F.aggregate(diffs, F.lit(0.0), lambda acc, x: acc + x)


def to_ml_vector(a: Column | str) -> Column:
    """``array<double>`` to a dense ``pyspark.ml`` vector."""
    return array_to_vector(_col(a))


def from_ml_vector(v: Column | str) -> Column:
    """Any ``pyspark.ml`` vector (dense or sparse) to a dense ``array<double>``."""
    return vector_to_array(_col(v), "float64")
