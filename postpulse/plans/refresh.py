"""The refresh: Bronze to Silver to Gold, once or replayed over history."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postpulse.functions import rules
from postpulse.operators import merges, rollups, snapshots, tagging

CYCLE_MINUTES = 15
_NEVER = 1 << 62


def refresh_silver(bronze: DataFrame, silver: DataFrame) -> DataFrame:
    """Silver after one cycle: merged from the newest snapshots, then every
    row with a missing tag rule-tagged (no cap)."""
    merged = merges.silver_upsert(silver, snapshots.latest_snapshot(bronze, snapshots.SILVER_INPUTS))
    return tagging.tag_backlog(merged, limit=None)


def refresh_gold(gold: DataFrame, tagged_silver: DataFrame) -> DataFrame:
    """Gold after one cycle: the roll-up of the tagged Silver upserted."""
    return merges.gold_upsert(gold, rollups.hourly_rollup(tagged_silver))


def refresh_gold_of(gold: DataFrame, before: DataFrame, after: DataFrame, touched: DataFrame) -> DataFrame:
    """Gold after a merge that changed the posts ``touched`` only: the hours
    and communities they left or entered are rolled up anew, nothing else."""
    bucket = [F.date_trunc("hour", "last_seen_at").alias("bucket_start"), F.col("subreddit")]
    moved = [silver.join(touched, "post_id", "left_semi").select(*bucket) for silver in (before, after)]
    changed = moved[0].union(moved[1]).distinct()
    dated = after.withColumn("bucket_start", F.date_trunc("hour", "last_seen_at"))
    return refresh_gold(gold, dated.join(changed, ["bucket_start", "subreddit"], "left_semi"))


def refresh_cycle(warehouse, notes: dict[str, str] | None = None) -> None:
    """Run one refresh on a warehouse and publish Silver and Gold together.

    Gold is rolled up from the Silver version just written. If another job
    publishes meanwhile, this one fails and can run again. ``notes`` go into
    the commit marker.
    """
    warehouse.begin()
    gold_before = warehouse.gold()
    silver = refresh_silver(warehouse.bronze(), warehouse.silver())
    warehouse.publish(silver=silver, gold=lambda fresh: refresh_gold(gold_before, fresh), notes=notes)


def gold_history_replay(bronze: DataFrame, cycle_minutes: int = CYCLE_MINUTES) -> DataFrame:
    """Gold as refresh cycles every ``cycle_minutes`` would have left it,
    replaying all of Bronze from an empty warehouse.

    The cycles are not run one by one. A snapshot fetched at t is first seen
    by the cycle at the next boundary after t, so each post's Silver row is
    piecewise constant: one state per cycle slot holding its newest
    snapshot. A post enters Silver at its first state with a community and
    title, which fix its community, title and rule tags from then on. Each
    state belongs to the hour bucket of its fetch time until the post's next
    state. A bucket's final Gold row is the roll-up of the states whose
    interval ends last: those alive at the last cycle that produced the
    bucket. Buckets whose states all moved on stay as that cycle left them.
    """
    slot_us = cycle_minutes * 60 * 1_000_000
    slot = F.floor(F.unix_micros("fetched_at") / F.lit(slot_us)).cast("bigint")
    per_slot = (
        bronze.where(F.col("post_id").isNotNull())
        .withColumn("_slot", slot)
        .groupBy("post_id", "_slot")
        .agg(F.max(F.struct("fetched_at", "subreddit", "title", "score", "num_comments")).alias("_s"))
    )
    valid = F.col("_s.subreddit").isNotNull() & F.col("_s.title").isNotNull()
    entry_state = F.struct("_slot", F.col("_s.subreddit").alias("sub"), F.col("_s.title").alias("title"))
    whole_post = Window.partitionBy("post_id")
    in_order = Window.partitionBy("post_id").orderBy("_slot")
    states = per_slot.select(
        "post_id",
        "_slot",
        "_s",
        F.min(F.when(valid, entry_state)).over(whole_post).alias("_e"),
        F.lead("_slot").over(in_order).alias("_next"),
    ).where(F.col("_e").isNotNull() & (F.col("_slot") >= F.col("_e._slot")))
    states = states.select(
        F.date_trunc("hour", F.col("_s.fetched_at")).alias("bucket_start"),
        F.col("_e.sub").alias("subreddit"),
        F.col("_s.score").alias("score"),
        F.col("_s.num_comments").alias("num_comments"),
        (rules.sentiment_of(F.col("_e.title")) == "positive").alias("_positive"),
        F.coalesce(F.col("_next"), F.lit(_NEVER)).alias("_end"),
    )
    per_end = states.groupBy("bucket_start", "subreddit", "_end").agg(
        F.count(F.lit(1)).cast("int").alias("post_count"),
        F.avg("score").alias("avg_score"),
        F.median("score").cast("double").alias("median_score"),
        F.avg("num_comments").alias("avg_comments"),
        F.avg(F.when(F.col("_positive"), 1.0).otherwise(0.0)).alias("pct_positive"),
    )
    measures = ["post_count", "avg_score", "median_score", "avg_comments", "pct_positive"]
    final = per_end.groupBy("bucket_start", "subreddit").agg(
        F.max(F.struct("_end", *measures)).alias("_m")
    )
    return final.select("bucket_start", "subreddit", *[F.col(f"_m.{m}").alias(m) for m in measures])


# Reference SQL (DuckDB) over the input tables: one refresh's Silver.
REFRESH_CYCLE_SQL = f"""
WITH m AS ({merges.SILVER_UPSERT_SQL})
SELECT post_id, subreddit, title, author, score, num_comments, upvote_ratio, domain,
       CASE WHEN sentiment IS NULL OR topic_tag IS NULL THEN {rules.sentiment_sql('title')}
            ELSE sentiment END AS sentiment,
       CASE WHEN sentiment IS NULL OR topic_tag IS NULL THEN {rules.topic_sql('title')}
            ELSE topic_tag END AS topic_tag,
       created_utc, last_seen_at
FROM m
"""
