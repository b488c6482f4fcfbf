"""Posts that take off: a score that jumps within an hour."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postpulse.operators.reach import MINUTE, with_neighbours

MIN_GAIN = 100
MINUTES = 60
ALERT_COLUMNS = ["post_id", "subreddit", "title", "alert_at", "score", "gain"]
ALERT_DDL = "post_id string, subreddit string, title string, alert_at timestamp, score int, gain bigint"


def surging_snapshots(snapshots: DataFrame, min_gain: int = MIN_GAIN, minutes: int = MINUTES) -> DataFrame:
    """Snapshots whose score is at least ``min_gain`` above that of an earlier
    one of the same post, fetched at most ``minutes`` before. ``gain`` counts
    from the lowest score in that time.

    ``snapshots`` holds one row per post and fetch time; those without a score
    are ignored.
    """
    if min_gain < 1 or minutes <= 0:
        raise ValueError("min_gain and minutes must be at least 1")
    scored = snapshots.where(F.col("score").isNotNull())
    near = with_neighbours(scored, {"_lowest": (F.min("score"), -minutes * MINUTE, -1)})
    gain = F.col("score").cast("bigint") - F.col("_lowest")
    return near.where(gain >= min_gain).select(
        "post_id", "subreddit", "title", F.col("fetched_at").alias("alert_at"), "score", gain.alias("gain")
    )


def first_surges(surging: DataFrame) -> DataFrame:
    """One row per post: its earliest surge. Of several rows for that moment,
    the one with the largest gain has seen the most snapshots."""
    first = F.min(F.struct("alert_at", (-F.col("gain")).alias("_loss"), "subreddit", "title", "score", "gain")).alias("_f")
    return surging.groupBy("post_id").agg(first).select("post_id", *[F.col(f"_f.{c}").alias(c) for c in ALERT_COLUMNS[1:]])


# Reference SQL (DuckDB) over a table ``snapshots`` with one row per post and
# fetch time: the first surge of each post at the default settings.
FIRST_SURGES_SQL = f"""
WITH gains AS (
  SELECT b.post_id, b.subreddit, b.title, b.fetched_at AS alert_at, b.score, b.score::BIGINT - min(a.score) AS gain
  FROM snapshots a JOIN snapshots b ON a.post_id = b.post_id AND a.fetched_at < b.fetched_at
       AND a.fetched_at >= b.fetched_at - INTERVAL {MINUTES} MINUTE
  WHERE a.score IS NOT NULL AND b.score IS NOT NULL
  GROUP BY b.post_id, b.subreddit, b.title, b.fetched_at, b.score HAVING gain >= {MIN_GAIN}
)
SELECT * FROM gains QUALIFY row_number() OVER (PARTITION BY post_id ORDER BY alert_at) = 1
"""
