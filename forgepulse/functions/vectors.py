"""Dot products of vectors stored as separate columns or as arrays."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def dot_product(left: Sequence[str], right: Sequence[str]) -> Column:
    """Compute the dot product of two vectors, each stored as one column per dimension."""
    return F.expr(
        " + ".join(["0D", *(f"{a} * {b}" for a, b in zip(left, right, strict=True))])
    )


def array_dot_product(left: Column, right: Column) -> Column:
    """Compute the dot product of two equal-length arrays."""
    products = F.zip_with(left, right, lambda a, b: a * b)
    return F.aggregate(products, F.lit(0.0), lambda total, product: total + product)
