"""Windows over a post's snapshots within some time, without holding a whole
history in one task.

A pinned megathread can own a large share of all snapshots, and a window by
post would sort them all in one task. Here a history is cut into spans of
time, each a partition of its own, and a row close to the edge of its span is
copied into the next one, so that every row finds all its neighbours in time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

MINUTE = 60_000_000
# A span lasts this many times the longest look, so few rows stand at an edge.
SPAN_LOOKS = 8


def with_neighbours(rows: DataFrame, columns: dict[str, tuple[Column, int, int]], key: str = "post_id", at: str = "fetched_at") -> DataFrame:
    """``rows`` and, for each name in ``columns``, an aggregate over the rows of
    the same key whose time is between two offsets in microseconds (both
    included) of its own. ``columns[name]`` is (aggregate, from, to)."""
    back = max(0, *[-low for _, low, _ in columns.values()])
    ahead = max(0, *[high for _, _, high in columns.values()])
    span = SPAN_LOOKS * max(back, ahead)
    time = F.unix_micros(at)
    spot = lambda t: F.floor(t / F.lit(span)).cast("bigint")
    copies = rows.withColumn("_time", time).withColumn("_span", F.explode(F.sequence(spot(time - ahead), spot(time + back))))
    near = Window.partitionBy(key, "_span").orderBy("_time")
    found = copies.select("*", *[value.over(near.rangeBetween(low, high)).alias(name) for name, (value, low, high) in columns.items()])
    return found.where(F.col("_span") == spot(F.col("_time"))).drop("_time", "_span")
