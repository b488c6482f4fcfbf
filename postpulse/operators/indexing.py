"""A dense 0-based row index in a given order, without a global window.

A window with no partition key would pull every row into one task. Instead
the rows are range-partitioned and sorted, each row gets a position inside
its partition, and per-partition offsets turn that into the global index.
The offsets come from one count per partition (a list as long as the
partition count, the same bookkeeping ``zipWithIndex`` does), joined back
by broadcast. The sorted rows are checkpointed first so positions cannot
change between the two passes.
"""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_LOW_BITS = 33  # monotonically_increasing_id keeps the row position in 33 bits


def with_row_index(df: DataFrame, order: list[Column | str], name: str = "row_index") -> DataFrame:
    ordered = df.orderBy(*order).withColumn("_mid", F.monotonically_increasing_id())
    ordered = ordered.checkpoint(eager=True)
    part = F.shiftright("_mid", _LOW_BITS)
    counts = sorted(
        (r[0], r[1]) for r in ordered.groupBy(part.alias("_part")).agg(F.count(F.lit(1))).collect()
    )
    starts = [0, *accumulate(n for _, n in counts)][:-1]
    offsets = df.sparkSession.createDataFrame(
        [(p, s) for (p, _), s in zip(counts, starts)], "_part bigint, _start bigint"
    )
    pos = F.col("_mid").bitwiseAND(F.lit((1 << _LOW_BITS) - 1))
    return (
        ordered.withColumn("_part", part)
        .join(F.broadcast(offsets), "_part")
        .withColumn(name, (F.col("_start") + pos).cast("bigint"))
        .drop("_part", "_start", "_mid")
    )
