"""Column expressions shared by the operators on vectors."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def usable(vector: Column) -> Column:
    """True for an array that has numbers only: not null, not empty, and no
    null, NaN or infinite component."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce((F.size(vector) > 0) & finite, F.lit(False))


def stepped(vector: Column, steps: int) -> Column:
    """Each component as a whole number of ``1 / steps``, rounded down. What a
    long can't hold becomes its nearest end."""
    return F.transform(vector, lambda x: F.floor(x * steps))
