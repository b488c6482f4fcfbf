"""Communities that share authors."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Author values that name nobody.
NOBODY = ("", "[deleted]")


def community_overlap(silver: DataFrame) -> DataFrame:
    """Pairs of communities with a common author: the authors of each, those
    in both, and their share of the authors in either.

    Authors who post in the same communities are counted together before any
    pair is formed, so the many who keep to a few communities cost one row per
    combination, not one per author.
    """
    members = silver.where(F.col("author").isNotNull() & ~F.col("author").isin(*NOBODY)).select("subreddit", "author").distinct()
    sizes = members.groupBy("subreddit").agg(F.count(F.lit(1)).alias("authors"))
    together = members.groupBy("author").agg(F.sort_array(F.collect_set("subreddit")).alias("_all")).where(F.size("_all") > 1)
    together = together.groupBy("_all").agg(F.count(F.lit(1)).alias("_authors"))
    firsts = together.select("_all", "_authors", F.posexplode("_all").alias("_at", "subreddit_a"))
    later = F.slice("_all", F.col("_at") + 2, F.size("_all"))
    pairs = firsts.select("subreddit_a", "_authors", F.explode(later).alias("subreddit_b"))
    shared = pairs.groupBy("subreddit_a", "subreddit_b").agg(F.sum("_authors").alias("shared"))
    for side in ("a", "b"):
        shared = shared.join(sizes.select(F.col("subreddit").alias(f"subreddit_{side}"), F.col("authors").alias(f"authors_{side}")), f"subreddit_{side}")
    either = F.col("authors_a") + F.col("authors_b") - F.col("shared")
    return shared.select("subreddit_a", "subreddit_b", "authors_a", "authors_b", "shared", (F.col("shared") / either).alias("overlap"))


# Reference SQL (DuckDB) over the input tables.
COMMUNITY_OVERLAP_SQL = """
WITH m AS (SELECT DISTINCT subreddit, author FROM silver_posts WHERE author NOT IN ('', '[deleted]')),
n AS (SELECT subreddit, count(*) AS authors FROM m GROUP BY ALL),
p AS (
  SELECT a.subreddit AS subreddit_a, b.subreddit AS subreddit_b, count(*) AS shared
  FROM m a JOIN m b ON a.author = b.author AND a.subreddit < b.subreddit GROUP BY ALL
)
SELECT subreddit_a, subreddit_b, a.authors AS authors_a, b.authors AS authors_b, shared,
       shared / (a.authors + b.authors - shared) AS overlap
FROM p JOIN n a ON a.subreddit = subreddit_a JOIN n b ON b.subreddit = subreddit_b
"""
