"""Hourly roll-ups and sketches over Silver and the message log."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Relative accuracy of percentile sketches: 1/10000 of the group's rows.
SKETCH_ACCURACY = 10000


def _bucketed(silver: DataFrame) -> DataFrame:
    return silver.withColumn("bucket_start", F.date_trunc("hour", "last_seen_at"))


def _positive_share():
    return F.avg(F.when(F.col("sentiment") == "positive", 1.0).otherwise(0.0)).alias("pct_positive")


def hourly_rollup(silver: DataFrame) -> DataFrame:
    """Per hour of last-seen time and community: count, mean and exact median
    score, mean comments and the positive share (untagged rows count)."""
    return (
        _bucketed(silver)
        .groupBy("bucket_start", "subreddit")
        .agg(
            F.count(F.lit(1)).cast("int").alias("post_count"),
            F.avg("score").alias("avg_score"),
            F.median("score").cast("double").alias("median_score"),
            F.avg("num_comments").alias("avg_comments"),
            _positive_share(),
        )
    )


def hourly_rollup_approx(silver: DataFrame, accuracy: int = SKETCH_ACCURACY) -> DataFrame:
    """``hourly_rollup`` with a sketched median: fixed memory per bucket."""
    return (
        _bucketed(silver)
        .groupBy("bucket_start", "subreddit")
        .agg(
            F.count(F.lit(1)).cast("int").alias("post_count"),
            F.avg("score").alias("avg_score"),
            F.percentile_approx("score", 0.5, accuracy).cast("double").alias("median_score"),
            F.avg("num_comments").alias("avg_comments"),
            _positive_share(),
        )
    )


def score_quantiles_approx(silver: DataFrame, accuracy: int = SKETCH_ACCURACY) -> DataFrame:
    """Sketched 50th, 90th and 99th percentile of current scores per community."""
    q = F.percentile_approx("score", [0.5, 0.9, 0.99], accuracy)
    return (
        silver.groupBy("subreddit")
        .agg(F.count("score").alias("n"), q.alias("_q"))
        .select(
            "subreddit",
            "n",
            F.col("_q")[0].alias("p50"),
            F.col("_q")[1].alias("p90"),
            F.col("_q")[2].alias("p99"),
        )
    )


def distinct_posts_approx(snapshots: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per UTC day and community: HyperLogLog estimate of distinct posts and
    the exact snapshot count."""
    return (
        snapshots.withColumn("day", F.to_date("fetched_at"))
        .groupBy("day", "subreddit")
        .agg(
            F.approx_count_distinct("post_id", rsd).alias("posts"),
            F.count(F.lit(1)).alias("snapshots"),
        )
    )


def heavy_posts(snapshots: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Posts holding at least ``min_share`` of all messages.

    Counts are exact: per-post partial counts are combined map-side, so the
    hot post costs one row per task. The total is a scalar subquery over the
    same per-post counts, so Spark reuses their shuffle instead of reading
    the input again.
    """
    per_post = snapshots.groupBy("post_id").agg(F.count(F.lit(1)).alias("messages"))
    total = per_post.select(F.sum("messages")).scalar()
    return per_post.where(F.col("messages") >= F.lit(min_share) * total).select(
        "post_id", "messages", (F.col("messages") / total).alias("share")
    )


def gold_silver_reconcile(silver: DataFrame, gold: DataFrame) -> DataFrame:
    """Per community: Silver rows versus the post count Gold holds."""
    s = silver.groupBy("subreddit").agg(F.count(F.lit(1)).alias("silver_posts"))
    g = gold.groupBy("subreddit").agg(
        F.sum("post_count").cast("bigint").alias("gold_posts"),
        F.count(F.lit(1)).alias("gold_buckets"),
    )
    j = s.join(g, s["subreddit"].eqNullSafe(g["subreddit"]), "full_outer").select(
        F.coalesce(s["subreddit"], g["subreddit"]).alias("subreddit"),
        F.coalesce("silver_posts", F.lit(0)).cast("bigint").alias("silver_posts"),
        F.coalesce("gold_posts", F.lit(0)).cast("bigint").alias("gold_posts"),
        F.coalesce("gold_buckets", F.lit(0)).cast("bigint").alias("gold_buckets"),
    )
    return j.withColumn("excess", F.col("gold_posts") - F.col("silver_posts"))


# Reference SQL (DuckDB) over the input tables.
HOURLY_ROLLUP_SQL = """
SELECT date_trunc('hour', last_seen_at) AS bucket_start, subreddit,
       CAST(count(*) AS INTEGER) AS post_count,
       sum(score)::DOUBLE / count(score) AS avg_score,
       quantile_cont(score, 0.5) AS median_score,
       sum(num_comments)::DOUBLE / count(num_comments) AS avg_comments,
       avg(CASE WHEN sentiment = 'positive' THEN 1.0 ELSE 0.0 END)::DOUBLE AS pct_positive
FROM silver_posts
GROUP BY 1, 2
"""

GOLD_SILVER_RECONCILE_SQL = """
WITH s AS (SELECT subreddit, count(*) AS n FROM silver_posts GROUP BY 1),
     g AS (SELECT subreddit, sum(post_count) AS p, count(*) AS b FROM gold_hourly GROUP BY 1)
SELECT coalesce(s.subreddit, g.subreddit) AS subreddit,
       coalesce(s.n, 0)::BIGINT AS silver_posts,
       coalesce(g.p, 0)::BIGINT AS gold_posts,
       coalesce(g.b, 0)::BIGINT AS gold_buckets,
       (coalesce(g.p, 0) - coalesce(s.n, 0))::BIGINT AS excess
FROM s FULL OUTER JOIN g ON s.subreddit = g.subreddit
"""
