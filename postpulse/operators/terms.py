"""What people start to talk about: title terms on the rise."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

TERM = r"[\p{L}\p{Nd}][\p{L}\p{Nd}\p{M}]*"
DAYS_BEFORE = 7


def trending_terms(silver: DataFrame, limit: int = 25) -> DataFrame:
    """Per UTC day of creation and community, the terms whose share of posts
    rose most over that of the seven days before.

    Posts are counted per day before anything looks back, so the sliding sums
    run over one row per day, not over posts. Shares of one day and community
    have the same two denominators, so cross-multiplied counts order their
    differences exactly; ties go to the term that sorts first.
    """
    if limit < 1:
        raise ValueError("limit must be at least 1")
    posts = silver.where(F.col("created_utc").isNotNull()).select(
        F.to_date("created_utc").alias("day"), "subreddit", F.array_distinct(F.regexp_extract_all(F.lower("title"), F.lit(TERM), F.lit(0))).alias("terms")
    )
    day_number = F.unix_date("day")

    def before(keys: list[str], count: str):
        return F.sum(count).over(Window.partitionBy(*keys).orderBy(day_number).rangeBetween(-DAYS_BEFORE, -1))

    sizes = posts.groupBy("day", "subreddit").agg(F.count(F.lit(1)).alias("_all"))
    sizes = sizes.withColumn("_all_before", before(["subreddit"], "_all")).where(F.col("_all_before").isNotNull())
    counts = posts.select("day", "subreddit", F.explode("terms").alias("term")).groupBy("day", "subreddit", "term").agg(F.count(F.lit(1)).alias("posts"))
    counts = counts.withColumn("prior_posts", F.coalesce(before(["subreddit", "term"], "posts"), F.lit(0)).cast("bigint"))
    wide = lambda c: F.col(c).cast("decimal(19,0)")
    rise = wide("posts") * wide("_all_before") - wide("prior_posts") * wide("_all")
    rising = counts.join(sizes, ["day", "subreddit"]).withColumn("_rise", rise).where(F.col("_rise") > 0)
    rank = F.row_number().over(Window.partitionBy("day", "subreddit").orderBy(F.desc("_rise"), "term"))
    return rising.withColumn("rank", rank).where(F.col("rank") <= limit).select(
        "day", "subreddit", "rank", "term", "posts", "prior_posts",
        (F.col("posts") / F.col("_all")).alias("share"), (F.col("prior_posts") / F.col("_all_before")).alias("prior_share"),
    )


# Reference SQL (DuckDB) over the input tables.
TRENDING_TERMS_SQL = rf"""
WITH p AS (
  SELECT created_utc::DATE AS day, subreddit,
         list_distinct(regexp_extract_all(lower(title), '{TERM}')) AS terms
  FROM silver_posts WHERE created_utc IS NOT NULL
), days AS (SELECT day, subreddit, count(*) AS n FROM p GROUP BY ALL
), sizes AS (
  SELECT d.day, d.subreddit, any_value(d.n) AS n, sum(e.n) AS n_before
  FROM days d JOIN days e ON e.subreddit = d.subreddit AND e.day BETWEEN d.day - {DAYS_BEFORE} AND d.day - 1 GROUP BY ALL
), c AS (SELECT day, subreddit, term, count(*) AS posts FROM (SELECT day, subreddit, unnest(terms) AS term FROM p) GROUP BY ALL
), prior AS (
  SELECT c.day, c.subreddit, c.term, any_value(c.posts) AS posts, coalesce(sum(b.posts), 0)::BIGINT AS prior_posts
  FROM c LEFT JOIN c b ON b.subreddit = c.subreddit AND b.term = c.term AND b.day BETWEEN c.day - {DAYS_BEFORE} AND c.day - 1 GROUP BY ALL
), ranked AS (
  SELECT day, subreddit, term, posts, prior_posts, n, n_before,
         row_number() OVER (PARTITION BY day, subreddit ORDER BY posts * n_before - prior_posts * n DESC, term) AS rank
  FROM prior JOIN sizes USING (day, subreddit) WHERE posts * n_before > prior_posts * n
)
SELECT day, subreddit, rank::INTEGER AS rank, term, posts, prior_posts, posts / n AS share, prior_posts / n_before AS prior_share
FROM ranked WHERE rank <= 25
"""
