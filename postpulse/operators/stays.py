"""How long posts hold their place in their community's top listing."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Polls of one community whose listings are compared in one task at most.
POLLS_AT_ONCE = 1000


def numbered_polls(scanned: DataFrame) -> DataFrame:
    """Each poll that lists a post, numbered in its community by time, with
    the time of the community's next poll and what it lists.

    Polls are numbered within a day and days are lined up by their counts, so
    a community polled far more often than others isn't sorted in one task.
    """
    entry = F.struct("post_id", "position")
    polls = scanned.where(F.col("post_id").isNotNull()).groupBy("subreddit", "fetched_at").agg(F.collect_set(entry).alias("entries"))
    polls = polls.withColumn("day", F.to_date("fetched_at")).checkpoint()
    in_order = Window.partitionBy("subreddit").orderBy("day")
    days = polls.groupBy("subreddit", "day").agg(F.count(F.lit(1)).alias("_polls"), F.min("fetched_at").alias("_first"))
    days = days.select(
        "subreddit", "day",
        F.coalesce(F.sum("_polls").over(in_order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_before"),
        F.lead("_first").over(in_order).alias("_next_day"),
    )
    in_day = Window.partitionBy("subreddit", "day").orderBy("fetched_at")
    polls = polls.select("*", F.row_number().over(in_day).alias("_in_day"), F.lead("fetched_at").over(in_day).alias("_next"))
    return polls.join(days, ["subreddit", "day"]).select(
        "subreddit", "fetched_at", "entries",
        (F.col("_before") + F.col("_in_day")).alias("poll"), F.coalesce("_next", "_next_day").alias("next_at"),
    )


def top_list_stays(scanned: DataFrame) -> DataFrame:
    """One row per longest run of consecutive polls of a community that list
    the same post. ``scanned`` holds the children of successful responses, as
    :func:`postpulse.sources.listings.listing_scan` returns them.

    Runs are found among a bounded number of polls first and then joined
    where one ends right before the next begins: a post pinned for good takes
    no more room than one row per such stretch.
    """
    listed = numbered_polls(scanned).select("subreddit", "fetched_at", "poll", "next_at", F.inline("entries"))
    listed = listed.withColumn("_stretch", F.floor(F.col("poll") / POLLS_AT_ONCE))
    stretch = ["subreddit", "post_id", "_stretch"]
    # A post may stand twice in one poll; equal polls have equal ranks.
    run = F.col("poll") - F.dense_rank().over(Window.partitionBy(*stretch).orderBy("poll"))
    last = F.max(F.struct("poll", "fetched_at", "next_at")).alias("last")
    runs = listed.withColumn("_run", run).groupBy(*stretch, "_run").agg(
        F.min(F.struct("poll", "fetched_at")).alias("first"), last, F.min("position").alias("position")
    )
    of_post = Window.partitionBy("subreddit", "post_id").orderBy("first.poll")
    starts = F.coalesce(F.col("first.poll") != F.lag("last.poll").over(of_post) + 1, F.lit(True))
    stay = F.sum(F.col("_starts").cast("int")).over(of_post)
    stays = runs.withColumn("_starts", starts).withColumn("_stay", stay).groupBy("subreddit", "post_id", "_stay").agg(
        F.min("first").alias("first"), F.max("last").alias("last"), F.min("position").alias("best_position")
    )
    return stays.select(
        "subreddit", "post_id",
        F.col("first.fetched_at").alias("entered_at"),
        F.col("last.fetched_at").alias("last_listed_at"),
        F.col("last.next_at").alias("left_at"),
        (F.col("last.poll") - F.col("first.poll") + 1).cast("bigint").alias("polls"),
        "best_position",
    )
