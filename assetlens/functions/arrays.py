"""Element-wise weighting of vector columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def weighted_terms(values: Column | str, weights: Sequence[float], op: str = "product") -> Column:
    """Combine the leading elements of an array with ``weights`` element by element.

    The result is cut to the shorter of the array and the weights and holds
    doubles; a NULL element stays NULL and a NULL array gives NULL.
    ``op="product"`` multiplies each element by its weight; ``op="add"`` adds
    the weight instead, as the historical helper did.
    """
    if op not in ("product", "add"):
        raise ValueError("op must be 'product' or 'add'")
    col = F.col(values) if isinstance(values, str) else values
    w = F.array(*[F.lit(float(x)) for x in weights]) if weights else F.array().cast("array<double>")
    head = F.slice(col, 1, len(weights)) if weights else F.slice(col, 1, 0)

    def combine(x: Column, i: Column) -> Column:
        weight = F.element_at(w, i + 1)
        return x.cast("double") * weight if op == "product" else x.cast("double") + weight

    return F.transform(head, combine)


def total(values: Column | str) -> Column:
    """Sum of a numeric array's elements as a double (NULL elements count as 0)."""
    col = F.col(values) if isinstance(values, str) else values
    return F.aggregate(col, F.lit(0.0), lambda acc, x: acc + F.coalesce(x.cast("double"), F.lit(0.0)))
