"""Dashboard reports over Silver and Gold.

Every report takes an explicit ``as_of`` (the dashboard's "now"), a
trailing ``hours_back`` window and a community selection. The cutoff is
not aligned to the hour: Silver reports keep rows seen after the cutoff,
while the Gold series drops a bucket that starts before it. All results
are lazy DataFrames; pivots use explicit columns so no job runs to
discover them.
"""

from __future__ import annotations

import re
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postpulse import schemas
from postpulse.operators.snapshots import trailing_window

DEFAULT_HOURS = 24
TOP_POSTS = 25
DEFAULT_SELECTION = 5

# Trailing periods for top posts per community, in hours ("all" has no bound).
TIME_WINDOWS = {"hour": 1, "day": 24, "week": 7 * 24, "month": 30 * 24, "year": 365 * 24, "all": None}


def community_list(silver: DataFrame) -> DataFrame:
    """Distinct communities, ascending in binary (case-sensitive) order."""
    return silver.select("subreddit").distinct().orderBy("subreddit")


def default_communities(silver: DataFrame, n: int = DEFAULT_SELECTION) -> DataFrame:
    """The first ``n`` communities of the sorted list."""
    return community_list(silver).limit(n)


def _check_hours(hours_back: int) -> int:
    if not 1 <= int(hours_back) <= 168:
        raise ValueError("hours_back must be between 1 and 168")
    return int(hours_back)


def _selected(df: DataFrame, silver: DataFrame, communities: list[str] | None) -> DataFrame:
    """Rows of ``df`` in the selection; None selects the default communities."""
    if communities is None:
        return df.join(F.broadcast(default_communities(silver)), "subreddit", "left_semi")
    if len(communities) == 0:
        return df.limit(0)
    return df.where(F.col("subreddit").isin(*communities))


def recent_filter(
    silver: DataFrame, as_of, hours_back: int = DEFAULT_HOURS, communities: list[str] | None = None
) -> DataFrame:
    """Silver rows seen at or after ``as_of - hours_back`` in the selection."""
    hours = _check_hours(hours_back)
    recent = silver.where(trailing_window("last_seen_at", as_of, hours))
    return _selected(recent, silver, communities).select(*schemas.SILVER_COLUMNS)


def _positive():
    return F.avg(F.when(F.col("sentiment") == "positive", 1.0).otherwise(0.0))


def headline_metrics(recent: DataFrame) -> DataFrame:
    """One row: posts, mean score, mean comments, positive share."""
    return recent.agg(
        F.count(F.lit(1)).alias("posts"),
        F.avg("score").alias("avg_score"),
        F.avg("num_comments").alias("avg_comments"),
        _positive().alias("pct_pos"),
    )


def headline_format(metrics: DataFrame) -> DataFrame:
    """Headline metrics as text: whole numbers, halves to even, and a percentage."""

    def whole(c):
        return F.bround(c, 0).cast("bigint").cast("string")

    return metrics.select(
        F.col("posts").cast("string").alias("posts"),
        whole(F.col("avg_score")).alias("avg_score"),
        whole(F.col("avg_comments")).alias("avg_comments"),
        F.concat(whole(F.col("pct_pos") * 100), F.lit("%")).alias("pct_pos"),
    )


def sentiment_mix(recent: DataFrame) -> DataFrame:
    """Posts per community and sentiment, untagged rows left out."""
    return (
        recent.where(F.col("sentiment").isNotNull())
        .groupBy("subreddit", "sentiment")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def sentiment_pivot(mix: DataFrame) -> DataFrame:
    """Community-by-label matrix of the allowed labels; empty cells are 0."""
    cells = [
        F.sum(F.when(F.col("sentiment") == label, F.col("n")).otherwise(0)).cast("bigint").alias(label)
        for label in sorted(schemas.ALLOWED_SENTIMENTS)
    ]
    return mix.groupBy("subreddit").agg(*cells)


def sentiment_trend(silver: DataFrame) -> DataFrame:
    """Per UTC day of last sighting and community: Silver rows, one count per
    allowed label, `other` for labels off the list and `untagged` for none.

    The label counts add up to `posts`. One grouped aggregation: partial
    counts are combined map-side, so the shuffle carries one row per
    (task, day, community) whatever the skew of a community.
    """
    labels = sorted(schemas.ALLOWED_SENTIMENTS)
    sentiment = F.col("sentiment")
    return silver.groupBy(F.to_date("last_seen_at").alias("day"), "subreddit").agg(
        F.count(F.lit(1)).alias("posts"),
        *[F.count(F.when(sentiment == label, 1)).alias(label) for label in labels],
        F.count(F.when(~sentiment.isin(*labels), 1)).alias("other"),
        F.count(F.when(sentiment.isNull(), 1)).alias("untagged"),
    )


def hourly_series(
    gold: DataFrame,
    silver: DataFrame,
    as_of,
    hours_back: int = DEFAULT_HOURS,
    communities: list[str] | None = None,
) -> DataFrame:
    """Gold buckets starting at or after the cutoff, oldest first."""
    hours = _check_hours(hours_back)
    recent = gold.where(trailing_window("bucket_start", as_of, hours))
    return (
        _selected(recent, silver, communities)
        .select("bucket_start", "subreddit", "post_count", "avg_score")
        .orderBy("bucket_start", "subreddit")
    )


def hourly_volume_pivot(series: DataFrame, communities: list[str]) -> DataFrame:
    """Hour-by-community matrix of summed post counts; empty cells are 0.

    One column per listed community, named by it. Names that differ only in
    case would be ambiguous column names and are refused.
    """
    folded = [c.lower() for c in communities]
    if len(set(folded)) != len(folded):
        raise ValueError("community names differing only in case cannot be pivot columns")
    cells = [
        F.sum(F.when(F.col("subreddit") == name, F.col("post_count")).otherwise(0)).cast("bigint").alias(name)
        for name in communities
    ]
    return series.groupBy("bucket_start").agg(*cells).orderBy("bucket_start")


def top_posts(recent: DataFrame, n: int = TOP_POSTS) -> DataFrame:
    """The ``n`` highest scores, NULL scores last, ties by post_id."""
    return (
        recent.orderBy(F.desc_nulls_last("score"), F.asc("post_id"))
        .limit(n)
        .select(
            "post_id",
            "subreddit",
            "title",
            "author",
            "score",
            "num_comments",
            "sentiment",
            "topic_tag",
            "last_seen_at",
        )
    )


def top_per_community(silver: DataFrame, as_of, limit: int = 25, time_window: str = "day") -> DataFrame:
    """Per community, the top ``limit`` posts by score among posts created
    in the trailing period. The rank filter lets Spark keep only the top
    rows of each community before the shuffle."""
    if not 1 <= int(limit) <= 100:
        raise ValueError("limit must be between 1 and 100")
    if time_window not in TIME_WINDOWS:
        raise ValueError(f"time_window must be one of {', '.join(TIME_WINDOWS)}")
    hours = TIME_WINDOWS[time_window]
    posts = silver if hours is None else silver.where(trailing_window("created_utc", as_of, hours))
    rank = F.row_number().over(
        Window.partitionBy("subreddit").orderBy(F.desc_nulls_last("score"), F.asc("post_id"))
    )
    return (
        posts.select("subreddit", "post_id", "score", "created_utc", rank.alias("rank"))
        .where(F.col("rank") <= int(limit))
        .select("subreddit", F.col("rank").cast("int").alias("rank"), "post_id", "score", "created_utc")
    )


VIEW_NAMES = {"bronze": "bronze_snapshots", "silver": "silver_posts", "gold": "gold_hourly"}

# What may hold a question mark that is no parameter, and the parameter itself.
_SQL_PIECE = re.compile(r"""'(?:\\.|[^'\\])*'|"(?:\\.|[^"\\])*"|`[^`]*`|--[^\n]*|/\*.*?\*/|\?""", re.DOTALL)


def named_markers(sql: str) -> tuple[str, list[str]]:
    """``sql`` with each positional ``?`` as a named marker, and their names:
    PySpark 4.1 binds five or more positional arguments out of order."""
    names: list[str] = []

    def named(piece: re.Match) -> str:
        if piece[0] != "?":
            return piece[0]
        names.append(f"_p{len(names)}")
        return f":{names[-1]}"

    return _SQL_PIECE.sub(named, sql), names


def table_query(spark, layers: dict[str, DataFrame], sql: str, params: list | tuple = ()) -> DataFrame:
    """Read-only SQL over the layers with positional ``?`` parameters.

    The text is run as a subquery, where only a query parses: statements that
    write or change anything are refused before they run.
    """
    for layer, df in layers.items():
        df.createOrReplaceTempView(VIEW_NAMES[layer])
    text, names = named_markers(sql.strip().removesuffix(";"))
    if len(names) != len(params):
        raise ValueError(f"the query has {len(names)} parameters but {len(params)} were given")
    return spark.sql(f"SELECT * FROM (\n{text}\n)", args=dict(zip(names, params)))


# Reference SQL (DuckDB) over the input tables, with the jobs' defaults:
# as_of is Silver's newest last_seen_at, a 24-hour window, and the first five
# communities of the sorted list.
_RECENT = """
WITH params AS (SELECT max(last_seen_at) AS as_of FROM silver_posts),
sel AS (SELECT DISTINCT subreddit FROM silver_posts ORDER BY subreddit LIMIT 5),
recent AS (
  SELECT s.* FROM silver_posts s, params
  WHERE s.last_seen_at >= params.as_of - INTERVAL 24 HOUR
    AND s.subreddit IN (SELECT subreddit FROM sel)
)
"""

RECENT_FILTER_SQL = _RECENT + "SELECT * FROM recent"

HEADLINE_METRICS_SQL = _RECENT + """
SELECT count(*) AS posts, avg(score) AS avg_score, avg(num_comments) AS avg_comments,
       avg(CASE WHEN sentiment = 'positive' THEN 1.0 ELSE 0.0 END)::DOUBLE AS pct_pos
FROM recent
"""

HEADLINE_FORMAT_SQL = f"""
SELECT CAST(posts AS VARCHAR) AS posts,
       CAST(CAST(round_even(avg_score, 0) AS BIGINT) AS VARCHAR) AS avg_score,
       CAST(CAST(round_even(avg_comments, 0) AS BIGINT) AS VARCHAR) AS avg_comments,
       CAST(CAST(round_even(pct_pos * 100, 0) AS BIGINT) AS VARCHAR) || '%' AS pct_pos
FROM ({HEADLINE_METRICS_SQL})
"""

SENTIMENT_MIX_SQL = _RECENT + """
SELECT subreddit, sentiment, count(*) AS n FROM recent
WHERE sentiment IS NOT NULL GROUP BY 1, 2
"""

SENTIMENT_PIVOT_SQL = f"""
SELECT subreddit,
       sum(CASE WHEN sentiment = 'negative' THEN n ELSE 0 END)::BIGINT AS negative,
       sum(CASE WHEN sentiment = 'neutral' THEN n ELSE 0 END)::BIGINT AS neutral,
       sum(CASE WHEN sentiment = 'positive' THEN n ELSE 0 END)::BIGINT AS positive
FROM ({SENTIMENT_MIX_SQL}) GROUP BY subreddit
"""

SENTIMENT_TREND_SQL = """
SELECT CAST(last_seen_at AS DATE) AS day, subreddit, count(*) AS posts,
       count(*) FILTER (WHERE sentiment = 'negative') AS negative,
       count(*) FILTER (WHERE sentiment = 'neutral') AS neutral,
       count(*) FILTER (WHERE sentiment = 'positive') AS positive,
       count(*) FILTER (WHERE sentiment NOT IN ('negative', 'neutral', 'positive')) AS other,
       count(*) FILTER (WHERE sentiment IS NULL) AS untagged
FROM silver_posts GROUP BY 1, 2
"""

COMMUNITY_LIST_SQL = "SELECT DISTINCT subreddit FROM silver_posts ORDER BY subreddit"

DEFAULT_COMMUNITIES_SQL = COMMUNITY_LIST_SQL + " LIMIT 5"

HOURLY_SERIES_SQL = """
WITH params AS (SELECT max(last_seen_at) AS as_of FROM silver_posts),
sel AS (SELECT DISTINCT subreddit FROM silver_posts ORDER BY subreddit LIMIT 5)
SELECT g.bucket_start, g.subreddit, g.post_count, g.avg_score
FROM gold_hourly g, params
WHERE g.bucket_start >= params.as_of - INTERVAL 24 HOUR
  AND g.subreddit IN (SELECT subreddit FROM sel)
ORDER BY g.bucket_start, g.subreddit
"""

TOP_POSTS_SQL = _RECENT + """
SELECT post_id, subreddit, title, author, score, num_comments, sentiment, topic_tag, last_seen_at
FROM recent ORDER BY score DESC NULLS LAST, post_id LIMIT 25
"""

TOP_PER_COMMUNITY_SQL = """
WITH params AS (SELECT max(last_seen_at) AS as_of FROM silver_posts)
SELECT subreddit, CAST(rk AS INTEGER) AS rank, post_id, score, created_utc FROM (
  SELECT s.*, row_number() OVER (
    PARTITION BY subreddit ORDER BY score DESC NULLS LAST, post_id) AS rk
  FROM silver_posts s, params WHERE s.created_utc >= params.as_of - INTERVAL 24 HOUR
) WHERE rk <= 25
"""
