"""Keyed merges between layers, expressed as joins.

Silver and Gold are keyed tables; without an in-place MERGE each merge is a
join that produces the whole next version of the layer. Sides are chosen by
row-present flags, never by ``coalesce``, so a newer NULL measure still
overwrites an older value.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postpulse import schemas
from postpulse.operators.rollups import HOURLY_ROLLUP_SQL
from postpulse.operators.snapshots import DESCRIPTIVE, LATEST_SNAPSHOT_SQL, SILVER_INPUTS

# Silver columns a newer snapshot updates; all others keep their first value.
MOVING = ("score", "num_comments", "upvote_ratio")


def silver_upsert(silver: DataFrame, latest: DataFrame, only_newer: bool = False) -> DataFrame:
    """Merge each post's newest snapshot into Silver.

    ``latest`` holds at most one Bronze-shaped row per post. Known posts take
    the snapshot's score, num_comments, upvote_ratio and fetch time
    (``last_seen_at``), NULLs included; every other column, tags included,
    keeps its Silver value. Unknown posts are inserted with empty tags unless
    their community or title is NULL. Silver rows without a snapshot stay.
    With ``only_newer`` a known post changes only when the snapshot is newer
    than its ``last_seen_at`` (for incremental merges of late data).
    """
    s = silver.select(*schemas.SILVER_COLUMNS).withColumn("_in_s", F.lit(True))
    b = latest.select(
        "post_id",
        *[F.col(c).alias(f"_b_{c}") for c in ("subreddit", "title", "author", "domain", "created_utc")],
        *[F.col(c).alias(f"_b_{c}") for c in MOVING],
        F.col("fetched_at").alias("_b_fetched_at"),
        F.lit(True).alias("_in_b"),
    )
    j = s.join(b, "post_id", "full_outer")
    in_s = F.col("_in_s").isNotNull()
    in_b = F.col("_in_b").isNotNull()
    take_b = in_b & ~in_s
    update = in_s & in_b
    if only_newer:
        update = update & (
            F.col("last_seen_at").isNull() | (F.col("_b_fetched_at") > F.col("last_seen_at"))
        )

    def kept(c: str):
        return F.when(take_b, F.col(f"_b_{c}")).otherwise(F.col(c)).alias(c)

    def moving(c: str):
        return F.when(take_b | update, F.col(f"_b_{c}")).otherwise(F.col(c)).alias(c)

    merged = j.where(in_s | (F.col("_b_subreddit").isNotNull() & F.col("_b_title").isNotNull()))
    return merged.select(
        "post_id",
        kept("subreddit"),
        kept("title"),
        kept("author"),
        moving("score"),
        moving("num_comments"),
        moving("upvote_ratio"),
        kept("domain"),
        F.col("sentiment"),
        F.col("topic_tag"),
        kept("created_utc"),
        F.when(take_b | update, F.col("_b_fetched_at")).otherwise(F.col("last_seen_at")).alias(
            "last_seen_at"
        ),
    )


def silver_changelog(silver: DataFrame, latest: DataFrame) -> DataFrame:
    """The rows a merge of ``latest`` into Silver inserts or changes, with
    the four moving measures before and after.

    Follows :func:`silver_upsert`: a post absent from Silver is an insert
    when its snapshot has a community and a title; a known post is an update
    when its score, num_comments, upvote_ratio or last-seen time would
    change, compared NULL-safely so a measure turning NULL counts. Silver
    rows without a snapshot never change, so only posts with a snapshot are
    looked up: a left join on ``post_id`` with one row per post on each side.
    """
    pairs = [(c, c) for c in MOVING] + [("last_seen_at", "fetched_at")]
    s = silver.select(
        "post_id", *[F.col(old).alias(f"_s_{old}") for old, _ in pairs], F.lit(True).alias("_in_s")
    )
    j = latest.join(s, "post_id", "left")
    known = F.col("_in_s").isNotNull()
    differs = reduce(lambda a, b: a | b, [~F.col(f"_s_{old}").eqNullSafe(F.col(new)) for old, new in pairs])
    insert = ~known & F.col("subreddit").isNotNull() & F.col("title").isNotNull()
    return j.where(insert | (known & differs)).select(
        "post_id",
        F.when(known, F.lit("update")).otherwise(F.lit("insert")).alias("change"),
        *[
            col
            for old, new in pairs
            for col in (F.col(f"_s_{old}").alias(f"old_{old}"), F.col(new).alias(f"new_{old}"))
        ],
    )


def silver_merge_newer(silver: DataFrame, latest: DataFrame) -> DataFrame:
    """Incremental merge that lets a post enter Silver from any titled snapshot.

    ``latest`` comes from :func:`snapshots.latest_with_titled` over the rows
    of the posts being merged. Known posts take the newest snapshot's measures
    when it is newer than their ``last_seen_at``. An unknown post is inserted
    when one of its snapshots has a community and title: those descriptive
    columns come from the newest such snapshot, the measures from the newest
    snapshot overall.
    """
    described = {c: F.coalesce(F.col(f"_titled.{c}"), F.col(c)) for c in DESCRIPTIVE}
    return silver_upsert(silver, latest.select(*[described.get(c, F.col(c)).alias(c) for c in SILVER_INPUTS]), only_newer=True)


def gold_upsert(gold: DataFrame, rollup: DataFrame) -> DataFrame:
    """Replace matching buckets, insert new ones, keep the buckets the roll-up lacks."""
    fresh = rollup.select(*schemas.GOLD_COLUMNS)
    frozen = gold.select(*schemas.GOLD_COLUMNS).join(fresh, schemas.GOLD_KEY, "left_anti")
    return fresh.unionByName(frozen)


def frozen_buckets(gold: DataFrame, rollup: DataFrame) -> DataFrame:
    """Gold rows whose bucket the current roll-up no longer produces."""
    return gold.select(*schemas.GOLD_COLUMNS).join(
        rollup.select(*schemas.GOLD_KEY), schemas.GOLD_KEY, "left_anti"
    )


def apply_tags(silver: DataFrame, results: DataFrame) -> DataFrame:
    """Set both tags of each Silver row that has a result, as given.

    ``results`` holds at most one (post_id, sentiment, topic) row per post;
    ids unknown to Silver change nothing.
    """
    r = results.select(
        "post_id",
        F.col("sentiment").alias("_r_sentiment"),
        F.col("topic").alias("_r_topic"),
        F.lit(True).alias("_hit"),
    )
    j = silver.select(*schemas.SILVER_COLUMNS).join(r, "post_id", "left")
    hit = F.col("_hit").isNotNull()
    return j.select(
        *[
            F.when(hit, F.col("_r_sentiment")).otherwise(F.col("sentiment")).alias(c)
            if c == "sentiment"
            else F.when(hit, F.col("_r_topic")).otherwise(F.col("topic_tag")).alias(c)
            if c == "topic_tag"
            else F.col(c)
            for c in schemas.SILVER_COLUMNS
        ]
    )


# Reference SQL (DuckDB) over the input tables.

SILVER_UPSERT_SQL = f"""
WITH b AS ({LATEST_SNAPSHOT_SQL})
SELECT coalesce(s.post_id, b.post_id) AS post_id,
       CASE WHEN s.post_id IS NULL THEN b.subreddit ELSE s.subreddit END AS subreddit,
       CASE WHEN s.post_id IS NULL THEN b.title ELSE s.title END AS title,
       CASE WHEN s.post_id IS NULL THEN b.author ELSE s.author END AS author,
       CASE WHEN b.post_id IS NULL THEN s.score ELSE b.score END AS score,
       CASE WHEN b.post_id IS NULL THEN s.num_comments ELSE b.num_comments END AS num_comments,
       CASE WHEN b.post_id IS NULL THEN s.upvote_ratio ELSE b.upvote_ratio END AS upvote_ratio,
       CASE WHEN s.post_id IS NULL THEN b.domain ELSE s.domain END AS domain,
       s.sentiment, s.topic_tag,
       CASE WHEN s.post_id IS NULL THEN b.created_utc ELSE s.created_utc END AS created_utc,
       CASE WHEN b.post_id IS NULL THEN s.last_seen_at ELSE b.fetched_at END AS last_seen_at
FROM silver_posts s FULL OUTER JOIN b ON s.post_id = b.post_id
WHERE s.post_id IS NOT NULL OR (b.subreddit IS NOT NULL AND b.title IS NOT NULL)
"""

SILVER_CHANGELOG_SQL = f"""
WITH b AS ({LATEST_SNAPSHOT_SQL})
SELECT b.post_id, CASE WHEN s.post_id IS NULL THEN 'insert' ELSE 'update' END AS change,
       s.score AS old_score, b.score AS new_score,
       s.num_comments AS old_num_comments, b.num_comments AS new_num_comments,
       s.upvote_ratio AS old_upvote_ratio, b.upvote_ratio AS new_upvote_ratio,
       s.last_seen_at AS old_last_seen_at, b.fetched_at AS new_last_seen_at
FROM b LEFT JOIN silver_posts s ON s.post_id = b.post_id
WHERE (s.post_id IS NULL AND b.subreddit IS NOT NULL AND b.title IS NOT NULL)
   OR (s.post_id IS NOT NULL AND (s.score IS DISTINCT FROM b.score
       OR s.num_comments IS DISTINCT FROM b.num_comments
       OR s.upvote_ratio IS DISTINCT FROM b.upvote_ratio
       OR s.last_seen_at IS DISTINCT FROM b.fetched_at))
"""

GOLD_UPSERT_SQL = f"""
WITH r AS ({HOURLY_ROLLUP_SQL})
SELECT * FROM r
UNION ALL
SELECT g.* FROM gold_hourly g ANTI JOIN r USING (bucket_start, subreddit)
"""

FROZEN_GOLD_BUCKETS_SQL = f"""
WITH r AS ({HOURLY_ROLLUP_SQL})
SELECT g.* FROM gold_hourly g ANTI JOIN r USING (bucket_start, subreddit)
"""
