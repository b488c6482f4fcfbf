"""Plan-shaping helpers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def fence(df: DataFrame) -> DataFrame:
    """Return ``df`` unchanged, with a generator node on top of its plan.

    The optimizer pushes a filter through projections by substituting each
    column with the expression that defines it. For columns derived from an
    expensive parse, a filter on a derived reason would then repeat the
    parse once per reference. Filters cannot pass the generator, so they
    stay above the one evaluation of every column.
    """
    return df.select(F.inline(F.array(F.struct(*[F.col(c) for c in df.columns]))))
