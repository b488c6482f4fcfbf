"""Snapshots followed from landed listing through the message log to Bronze."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

STAGES = ("landed", "logged", "stored")


def tracked_snapshots(landed: DataFrame, logged: DataFrame, stored: DataFrame) -> DataFrame:
    """Each snapshot key once, with its community (the lowest name given with
    it) and whether each stage holds it.

    One aggregation over all three instead of joins: copies combine before
    the shuffle, and a post with very many snapshots spreads by fetch time.
    """
    seen = [
        rows.select("post_id", "fetched_at", "subreddit", *[F.lit(stage == own).alias(stage) for stage in STAGES])
        for own, rows in zip(STAGES, (landed, logged, stored))
    ]
    return reduce(DataFrame.unionByName, seen).groupBy("post_id", "fetched_at").agg(
        F.min("subreddit").alias("subreddit"), *[F.bool_or(stage).alias(stage) for stage in STAGES]
    )


def lost_at():
    """The stage a snapshot never reached although it left the one before:
    'logged', 'stored', or NULL."""
    landed, logged, stored = (F.col(stage) for stage in STAGES)
    return F.when(logged & ~stored, F.lit("stored")).when(landed & ~logged & ~stored, F.lit("logged"))


def delivery_audit(tracked: DataFrame) -> DataFrame:
    """Per UTC day and community: snapshots, those each stage holds, those
    that never got into the log, and those that never got from it to Bronze."""
    return tracked.groupBy(F.to_date("fetched_at").alias("day"), "subreddit").agg(
        F.count(F.lit(1)).alias("snapshots"),
        *[F.count_if(stage).alias(stage) for stage in STAGES],
        F.count_if(lost_at() == "logged").alias("unlogged"),
        F.count_if(lost_at() == "stored").alias("unstored"),
    )
