"""Operators over stored snapshots (Bronze).

One post can hold a large share of all snapshots (a pinned megathread), so
per-post reductions are written as aggregations of ``max(struct(...))``:
Spark combines them map-side before the shuffle and a hot post never lands
whole in one task. Order-dependent steps (``lag``) split each post by hour
first and stitch hour boundaries from per-hour summaries.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postpulse import schemas


def _newest(by: list[str], order: str, cols: list[str], df: DataFrame) -> DataFrame:
    """One row per ``by`` key: the row with the greatest ``order`` value.

    Ties on ``order`` resolve to the greatest remaining values, so the
    choice is a whole stored row and deterministic.
    """
    rest = [c for c in cols if c not in by and c != order]
    top = F.max(F.struct(F.col(order), *[F.col(c) for c in rest])).alias("_top")
    return df.groupBy(*by).agg(top).select(
        *by, F.col(f"_top.{order}").alias(order), *[F.col(f"_top.{c}").alias(c) for c in rest]
    )


# What Silver keeps of a snapshot.
SILVER_INPUTS = (
    "post_id", "subreddit", "title", "author", "score", "num_comments", "upvote_ratio", "domain", "created_utc", "fetched_at",
)


def latest_snapshot(bronze: DataFrame, columns: tuple[str, ...] = tuple(schemas.BRONZE_COLUMNS)) -> DataFrame:
    """The given columns of the newest stored snapshot of each post; no
    others are read."""
    return _newest(["post_id"], "fetched_at", list(columns), bronze).select(*columns)


DESCRIPTIVE = ("subreddit", "title", "author", "domain", "created_utc")


def latest_with_titled(rows: DataFrame) -> DataFrame:
    """What Silver keeps of each post's newest snapshot, plus ``_titled``: the
    descriptive columns of its newest snapshot that has a community and a
    title (NULL when none has)."""
    titled = F.col("subreddit").isNotNull() & F.col("title").isNotNull()
    rest = [c for c in SILVER_INPUTS if c not in ("post_id", "fetched_at")]
    newest = F.max(F.struct("fetched_at", *rest)).alias("_top")
    newest_titled = F.max(F.when(titled, F.struct("fetched_at", *DESCRIPTIVE))).alias("_titled")
    return rows.groupBy("post_id").agg(newest, newest_titled).select(
        *[F.col(c if c == "post_id" else f"_top.{c}").alias(c) for c in SILVER_INPUTS],
        "_titled",
    )


def to_silver_rows(latest: DataFrame) -> DataFrame:
    """Bronze-shaped rows in the Silver shape with empty tags.

    Rows without a community or title cannot enter Silver and are dropped.
    """
    return latest.where(F.col("subreddit").isNotNull() & F.col("title").isNotNull()).select(
        "post_id",
        "subreddit",
        "title",
        "author",
        "score",
        "num_comments",
        "upvote_ratio",
        "domain",
        F.lit(None).cast("string").alias("sentiment"),
        F.lit(None).cast("string").alias("topic_tag"),
        "created_utc",
        F.col("fetched_at").alias("last_seen_at"),
    )


def silver_project(bronze: DataFrame) -> DataFrame:
    """Silver as built from Bronze on an empty warehouse."""
    return to_silver_rows(latest_snapshot(bronze, SILVER_INPUTS))


def bronze_dedup(bronze: DataFrame) -> DataFrame:
    """One whole stored row per snapshot key (post_id, fetched_at)."""
    return _newest(["post_id", "fetched_at"], "score", bronze.columns, bronze).select(*bronze.columns)


def bronze_duplicate_keys(bronze: DataFrame) -> DataFrame:
    """Snapshot keys stored more than once: how many rows, how many distinct rows."""
    versions = bronze.groupBy(*schemas.BRONZE_COLUMNS).agg(F.count(F.lit(1)).alias("n"))
    return (
        versions.groupBy("post_id", "fetched_at")
        .agg(F.sum("n").alias("rows"), F.count(F.lit(1)).alias("versions"))
        .where(F.col("rows") >= 2)
    )


def with_previous(df: DataFrame, key: str, order: str, cols: list[str]) -> DataFrame:
    """Add ``prev_<col>`` holding each column of the previous row of the same key.

    Rows must be unique on (key, order). Each key is split by the hour of
    ``order``: the lag runs within (key, hour), and the first row of an hour
    takes its predecessor from the last row of the key's previous hour with
    data, found over one summary row per (key, hour).
    """
    hour = F.date_trunc("hour", F.col(order))
    df = df.where(F.col(key).isNotNull())
    staged = df.withColumn("_hour", hour)
    inner = Window.partitionBy(key, "_hour").orderBy(order)
    staged = staged.select(
        "*",
        F.lag(F.col(order)).over(inner).alias("_prev_in_hour"),
        *[F.lag(F.col(c)).over(inner).alias(f"_lag_{c}") for c in cols],
    )
    last = F.max(F.struct(F.col(order), *[F.col(c) for c in cols])).alias("_last")
    per_hour = df.withColumn("_hour", hour).groupBy(key, "_hour").agg(last)
    across = Window.partitionBy(key).orderBy("_hour")
    per_hour = per_hour.select(key, "_hour", F.lag("_last").over(across).alias("_before"))
    joined = staged.join(per_hour, [key, "_hour"], "left")
    first_in_hour = F.col("_prev_in_hour").isNull()
    out = joined.select(
        *df.columns,
        *[
            F.when(first_in_hour, F.col(f"_before.{c}")).otherwise(F.col(f"_lag_{c}")).alias(f"prev_{c}")
            for c in cols
        ],
        F.when(first_in_hour, F.col(f"_before.{order}")).otherwise(F.col("_prev_in_hour")).alias(
            f"prev_{order}"
        ),
    )
    return out


def post_trajectory(bronze: DataFrame) -> DataFrame:
    """Score and comment growth between consecutive snapshots of each post."""
    snaps = bronze_dedup(bronze.select("post_id", "fetched_at", "score", "num_comments"))
    prev = with_previous(snaps, "post_id", "fetched_at", ["score", "num_comments"])
    return prev.select(
        "post_id",
        "fetched_at",
        "score",
        (F.col("score") - F.col("prev_score")).cast("int").alias("score_delta"),
        (F.col("num_comments") - F.col("prev_num_comments")).cast("int").alias("comment_delta"),
    )


def post_lifetime(bronze: DataFrame) -> DataFrame:
    """Per post: first and last fetch, distinct fetches, peak and last score."""
    per_key = bronze.groupBy("post_id", "fetched_at").agg(F.max("score").alias("score"))
    return per_key.groupBy("post_id").agg(
        F.min("fetched_at").alias("first_seen"),
        F.max("fetched_at").alias("last_seen"),
        F.count(F.lit(1)).alias("snapshots"),
        F.max("score").alias("peak_score"),
        F.max(F.struct("fetched_at", "score"))["score"].alias("last_score"),
    )


def title_edit_history(bronze: DataFrame) -> DataFrame:
    """Posts with two or more distinct titles, with their first and last title."""
    titled = bronze.where(F.col("title").isNotNull())
    per_title = titled.groupBy("post_id", "title").agg(
        F.min("fetched_at").alias("first_at"), F.max("fetched_at").alias("last_at")
    )
    return (
        per_title.groupBy("post_id")
        .agg(
            F.count(F.lit(1)).cast("int").alias("versions"),
            F.min(F.struct("first_at", "title"))["title"].alias("first_title"),
            F.max(F.struct("last_at", "title"))["title"].alias("last_title"),
        )
        .where(F.col("versions") >= 2)
    )


def stale_titles(silver: DataFrame, bronze: DataFrame) -> DataFrame:
    """Silver posts whose stored title differs from the newest snapshot's title."""
    newest = (
        bronze.where(F.col("title").isNotNull())
        .groupBy("post_id")
        .agg(F.max(F.struct("fetched_at", "title")).alias("_n"))
        .select(
            "post_id",
            F.col("_n.title").alias("latest_title"),
            F.col("_n.fetched_at").alias("latest_fetched_at"),
        )
    )
    return (
        silver.select("post_id", F.col("title").alias("silver_title"))
        .join(newest, "post_id")
        .where(~F.col("silver_title").eqNullSafe(F.col("latest_title")))
        .select("post_id", "silver_title", "latest_title", "latest_fetched_at")
    )


def community_daily(bronze: DataFrame) -> DataFrame:
    """Per UTC day and community: distinct posts, distinct snapshots, best score."""
    rows = bronze.where(F.col("subreddit").isNotNull()).withColumn("day", F.to_date("fetched_at"))
    per_key = rows.groupBy("day", "subreddit", "post_id", "fetched_at").agg(
        F.max("score").alias("score")
    )
    per_post = per_key.groupBy("day", "subreddit", "post_id").agg(
        F.count(F.lit(1)).alias("snaps"), F.max("score").alias("score")
    )
    return per_post.groupBy("day", "subreddit").agg(
        F.count(F.lit(1)).alias("posts"),
        F.sum("snaps").alias("snapshots"),
        F.max("score").alias("max_score"),
    )


def trailing_window(ts: Column | str, as_of, hours_back: int) -> Column:
    """``ts`` within ``hours_back`` hours before ``as_of`` (no upper bound)."""
    col = F.col(ts) if isinstance(ts, str) else ts
    cutoff = F.lit(as_of).cast("timestamp") - F.make_dt_interval(hours=F.lit(int(hours_back)))
    return col >= cutoff


def rising_posts(bronze: DataFrame, as_of, hours_back: int = 24, top: int = 25) -> DataFrame:
    """The posts whose score grew most between their oldest and newest snapshot
    inside the window ``[as_of - hours_back, as_of]``."""
    end = F.lit(as_of).cast("timestamp")
    window = bronze.where(
        trailing_window("fetched_at", as_of, hours_back)
        & (F.col("fetched_at") <= end)
        & F.col("score").isNotNull()
    )
    per_post = window.groupBy("post_id").agg(
        F.min(F.struct("fetched_at", "score")).alias("_first"),
        F.max(F.struct("fetched_at", "score", "subreddit")).alias("_last"),
    )
    return (
        per_post.where(F.col("_first.fetched_at") < F.col("_last.fetched_at"))
        .select(
            "post_id",
            F.col("_last.subreddit").alias("subreddit"),
            F.col("_first.score").alias("first_score"),
            F.col("_last.score").alias("last_score"),
            (F.col("_last.score").cast("bigint") - F.col("_first.score").cast("bigint")).alias("gain"),
        )
        .orderBy(F.desc("gain"), F.asc("post_id"))
        .limit(top)
    )


def capture_delay(bronze: DataFrame) -> DataFrame:
    """Per community: how soon after creation posts are first captured.

    A post's first capture is its earliest stored snapshot (ties resolve to
    the smallest community, then creation time, NULLs lowest); its delay is
    that fetch time minus its creation time, both in whole seconds (negative
    when the clocks disagree), so that a community's median holds one count
    for each second of delay, not one value for each post. Posts whose first snapshot lacks a community or a
    creation time are left out. Per community: posts, exact median and mean
    delay.
    """
    first = bronze.groupBy("post_id").agg(
        F.min(F.struct("fetched_at", "subreddit", "created_utc")).alias("_f")
    )
    delay = F.unix_seconds(F.col("_f.fetched_at")) - F.unix_seconds(F.col("_f.created_utc"))
    captured = first.where(F.col("_f.subreddit").isNotNull() & F.col("_f.created_utc").isNotNull()).select(
        F.col("_f.subreddit").alias("subreddit"), delay.alias("delay")
    )
    return captured.groupBy("subreddit").agg(
        F.count(F.lit(1)).alias("posts"),
        F.median("delay").cast("double").alias("median_delay_seconds"),
        F.avg("delay").alias("avg_delay_seconds"),
    )



def community_trend(bronze: DataFrame) -> DataFrame:
    """Per UTC fetch day and community: posts seen, posts seen for the first
    time, and the exact median and mean score change of the posts seen.

    A post's value for a day is its newest snapshot fetched that day (ties
    resolve to the higher score, then the larger community, NULLs lowest);
    its change is that score minus its value on the previous day it was
    seen, so a post seen for the first time has no change. The day's
    community is that newest snapshot's; days whose snapshot lacks one, and
    snapshots without a fetch time, are left out. Changes involving a NULL
    score are left out of the median and mean.

    Each post is first reduced to one row per day by an aggregation that
    combines map-side, so the window that pairs consecutive days holds only
    a post's days, however many snapshots a hot post has.
    """
    day = F.to_date("fetched_at")
    daily = (
        bronze.where(F.col("fetched_at").isNotNull())
        .groupBy("post_id", day.alias("day"))
        .agg(F.max(F.struct("fetched_at", "score", "subreddit")).alias("_d"))
    )
    by_post = Window.partitionBy("post_id").orderBy("day")
    changes = daily.select(
        "day",
        F.col("_d.subreddit").alias("subreddit"),
        (F.col("_d.score") - F.lag("_d.score").over(by_post)).alias("change"),
        F.lag("day").over(by_post).isNull().alias("_first"),
    )
    return (
        changes.where(F.col("subreddit").isNotNull())
        .groupBy("day", "subreddit")
        .agg(
            F.count(F.lit(1)).alias("posts"),
            F.count_if("_first").alias("new_posts"),
            F.median("change").cast("double").alias("median_score_change"),
            F.avg("change").alias("avg_score_change"),
        )
    )

# Reference SQL (DuckDB) over the input tables. Where the semantics allow any
# of several tied rows, the SQL names the row these operators pick: the one
# that sorts last field by field, NULLs lowest.
_BRONZE_TIEBREAK = ", ".join(
    f"{c} DESC NULLS LAST" for c in schemas.BRONZE_COLUMNS if c not in ("post_id", "fetched_at")
)

LATEST_SNAPSHOT_SQL = f"""
SELECT {", ".join(schemas.BRONZE_COLUMNS)}
FROM (
  SELECT *, row_number() OVER (
    PARTITION BY post_id ORDER BY fetched_at DESC, {_BRONZE_TIEBREAK}) AS rn
  FROM bronze_snapshots
) WHERE rn = 1
"""

SILVER_PROJECT_SQL = f"""
SELECT post_id, subreddit, title, author, score, num_comments, upvote_ratio, domain,
       CAST(NULL AS VARCHAR) AS sentiment, CAST(NULL AS VARCHAR) AS topic_tag,
       created_utc, fetched_at AS last_seen_at
FROM ({LATEST_SNAPSHOT_SQL}) WHERE subreddit IS NOT NULL AND title IS NOT NULL
"""

BRONZE_DUPLICATE_KEYS_SQL = """
SELECT post_id, fetched_at, sum(n) AS rows, count(*) AS versions
FROM (SELECT *, count(*) AS n FROM bronze_snapshots GROUP BY ALL)
GROUP BY post_id, fetched_at HAVING sum(n) >= 2
"""

POST_LIFETIME_SQL = """
SELECT post_id, min(fetched_at) AS first_seen, max(fetched_at) AS last_seen,
       count(*) AS snapshots, max(score) AS peak_score,
       (array_agg(score ORDER BY fetched_at DESC))[1] AS last_score
FROM (SELECT post_id, fetched_at, max(score) AS score FROM bronze_snapshots GROUP BY ALL)
GROUP BY post_id
"""

TITLE_EDIT_HISTORY_SQL = """
SELECT post_id, CAST(count(*) AS INTEGER) AS versions,
       arg_min(title, (first_at, title)) AS first_title,
       arg_max(title, (last_at, title)) AS last_title
FROM (SELECT post_id, title, min(fetched_at) AS first_at, max(fetched_at) AS last_at
      FROM bronze_snapshots WHERE title IS NOT NULL GROUP BY ALL)
GROUP BY post_id HAVING count(*) >= 2
"""

STALE_TITLES_SQL = """
WITH newest AS (
  SELECT post_id, arg_max(title, (fetched_at, title)) AS latest_title,
         max(fetched_at) AS latest_fetched_at
  FROM bronze_snapshots WHERE title IS NOT NULL GROUP BY post_id
)
SELECT s.post_id, s.title AS silver_title, n.latest_title, n.latest_fetched_at
FROM silver_posts s JOIN newest n USING (post_id)
WHERE s.title IS DISTINCT FROM n.latest_title
"""

COMMUNITY_DAILY_SQL = """
SELECT day, subreddit, count(*) AS posts, sum(snaps) AS snapshots, max(score) AS max_score
FROM (
  SELECT CAST(fetched_at AS DATE) AS day, subreddit, post_id,
         count(DISTINCT fetched_at) AS snaps, max(score) AS score
  FROM bronze_snapshots WHERE subreddit IS NOT NULL GROUP BY ALL
) GROUP BY day, subreddit
"""

RISING_POSTS_SQL = """
WITH w AS (
  SELECT * FROM bronze_snapshots
  WHERE score IS NOT NULL
    AND fetched_at >= (SELECT max(fetched_at) FROM bronze_snapshots) - INTERVAL 24 HOUR
    AND fetched_at <= (SELECT max(fetched_at) FROM bronze_snapshots)
), p AS (
  SELECT post_id,
         min(fetched_at) AS f0, max(fetched_at) AS f1,
         (array_agg(score ORDER BY fetched_at, score))[1] AS first_score,
         (array_agg(score ORDER BY fetched_at DESC, score DESC, subreddit DESC NULLS LAST))[1]
           AS last_score,
         (array_agg(subreddit ORDER BY fetched_at DESC, score DESC, subreddit DESC NULLS LAST))[1]
           AS subreddit
  FROM w GROUP BY post_id
)
SELECT post_id, subreddit, first_score, last_score,
       CAST(last_score AS BIGINT) - first_score AS gain
FROM p WHERE f0 < f1
ORDER BY gain DESC, post_id LIMIT 25
"""

CAPTURE_DELAY_SQL = """
WITH f AS (
  SELECT post_id, subreddit, created_utc, fetched_at, row_number() OVER (
    PARTITION BY post_id ORDER BY fetched_at, subreddit NULLS FIRST, created_utc NULLS FIRST) AS rn
  FROM bronze_snapshots
), d AS (
  SELECT subreddit, floor(epoch(fetched_at)) - floor(epoch(created_utc)) AS delay
  FROM f WHERE rn = 1 AND subreddit IS NOT NULL AND created_utc IS NOT NULL
)
SELECT subreddit, count(*) AS posts, quantile_cont(delay, 0.5)::DOUBLE AS median_delay_seconds,
       avg(delay)::DOUBLE AS avg_delay_seconds
FROM d GROUP BY subreddit
"""

COMMUNITY_TREND_SQL = """
WITH d AS (
  SELECT post_id, CAST(fetched_at AS DATE) AS day, score, subreddit, row_number() OVER (
    PARTITION BY post_id, CAST(fetched_at AS DATE)
    ORDER BY fetched_at DESC, score DESC NULLS LAST, subreddit DESC NULLS LAST) AS rn
  FROM bronze_snapshots WHERE fetched_at IS NOT NULL
), c AS (
  SELECT day, subreddit,
         score - lag(score) OVER (PARTITION BY post_id ORDER BY day) AS change,
         lag(day) OVER (PARTITION BY post_id ORDER BY day) IS NULL AS is_first
  FROM d WHERE rn = 1
)
SELECT day, subreddit, count(*) AS posts, count(*) FILTER (WHERE is_first) AS new_posts,
       quantile_cont(change, 0.5)::DOUBLE AS median_score_change, avg(change)::DOUBLE AS avg_score_change
FROM c WHERE subreddit IS NOT NULL GROUP BY day, subreddit
"""
