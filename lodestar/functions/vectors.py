"""Dense-vector column expressions over ``array<double>`` columns.

ML vectors (``VectorUDT``) are converted once with ``vector_to_array`` so that
every expression below stays inside whole-stage code generation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Up to this many weights the dot product is unrolled into literal products;
# wider models use one higher-order ``aggregate`` over ``zip_with``.
UNROLL_LIMIT = 32
# Beyond this the weights are one text literal, which Spark parses once, instead of a literal each.
LITERAL_LIMIT = 1000


def as_double_array(col: Column, data_type: T.DataType) -> Column:
    """View a features column of any supported type as ``array<double>``."""
    from pyspark.ml.functions import vector_to_array
    from pyspark.ml.linalg import VectorUDT

    if isinstance(data_type, VectorUDT):
        return vector_to_array(col)
    if isinstance(data_type, T.ArrayType) and isinstance(data_type.elementType, T.NumericType):
        return col.cast("array<double>")
    raise TypeError(f"features must be a vector or a numeric array, got {data_type.simpleString()}")


def sparse_parts(col: Column, data_type: T.DataType) -> tuple[Column, Column, Column]:
    """Size, indices and values of a features column; sparse vectors are never filled up."""
    from pyspark.ml.linalg import VectorUDT

    if not isinstance(data_type, VectorUDT):
        values = as_double_array(col, data_type)
        return F.size(values), _indices(values), values
    vector = F.unwrap_udt(col)
    values = vector["values"]
    dense = vector["type"] == 1
    return (F.when(dense, F.size(values)).otherwise(vector["size"]),
            F.when(dense, _indices(values)).otherwise(vector["indices"]), values)


def _indices(values: Column) -> Column:
    return F.transform(values, lambda _, i: i)


def has_no_null(vec: Column) -> Column:
    return ~F.exists(vec, lambda x: x.isNull())


def all_finite(vec: Column) -> Column:
    """True when no element is null, NaN or infinite."""
    inf = F.lit(float("inf"))
    return F.forall(vec, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != inf))


def scorable(vec: Column, length: Column | int) -> Column:
    """A vector can be scored when non-null, of the model's length, with no null."""
    length = F.lit(length) if isinstance(length, int) else length
    return vec.isNotNull() & (F.size(vec) == length) & has_no_null(vec)


def dot_literal(vec: Column, weights: Sequence[float]) -> Column:
    """``vec . weights`` for fixed weights; callers guard the length."""
    if len(weights) <= UNROLL_LIMIT:
        total = F.lit(0.0)
        for j, w in enumerate(weights):
            total = total + vec[j] * F.lit(float(w))
        return total
    if len(weights) > LITERAL_LIMIT:
        return dot(vec, F.split(F.lit(",".join(repr(float(w)) for w in weights)), ",").cast("array<double>"))
    return dot(vec, F.array(*[F.lit(float(w)) for w in weights]))


def dot(vec: Column, weights: Column) -> Column:
    """``vec . weights`` for two array columns of equal length."""
    products = F.zip_with(vec, weights, lambda x, w: x * w)
    return F.aggregate(products, F.lit(0.0), lambda acc, v: acc + v)


def linear_score(vec: Column, weights: Sequence[float], bias: float) -> Column:
    """``weights . vec + bias`` when the vector is scorable, else null."""
    score = dot_literal(vec, weights) + F.lit(float(bias))
    return F.when(scorable(vec, len(weights)), score)


def append_one(vec: Column) -> Column:
    """Append the constant 1.0 so a bias becomes an ordinary weight (null stays null)."""
    return F.array_append(vec, F.lit(1.0))
