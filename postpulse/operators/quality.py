"""Data-quality checks of the three layers and of the message log.

Parquet tables enforce neither NOT NULL nor keys, so the layers' declared
constraints are checked by jobs that count violations per rule.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postpulse import schemas
from postpulse.sources import messages as M

LAYER_RULES = {
    "bronze": (schemas.BRONZE_REQUIRED, schemas.BRONZE_KEY),
    "silver": (schemas.SILVER_REQUIRED, schemas.SILVER_KEY),
    "gold": (schemas.GOLD_REQUIRED, schemas.GOLD_KEY),
}


def layer_violations(layer: str, df: DataFrame) -> DataFrame:
    """Rows (layer, rule, column, violations) for one layer, zeros included."""
    required, key = LAYER_RULES[layer]
    nulls = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in required])
    stack = ", ".join(f"'{c}', `{c}`" for c in required)
    null_rows = nulls.selectExpr(f"stack({len(required)}, {stack}) as (column, violations)").select(
        F.lit(layer).alias("layer"), F.lit("null").alias("rule"), "column", "violations"
    )
    dup_rows = (
        df.groupBy(*key)
        .agg(F.count(F.lit(1)).alias("_n"))
        .agg(F.count_if(F.col("_n") > 1).alias("violations"))
        .select(
            F.lit(layer).alias("layer"),
            F.lit("duplicate_key").alias("rule"),
            F.lit(None).cast("string").alias("column"),
            "violations",
        )
    )
    return null_rows.unionByName(dup_rows)


def constraint_check(bronze: DataFrame, silver: DataFrame, gold: DataFrame) -> DataFrame:
    """NULLs in required columns and repeated keys, per layer, rule and column."""
    parts = [
        layer_violations("bronze", bronze),
        layer_violations("silver", silver),
        layer_violations("gold", gold),
    ]
    return reduce(DataFrame.unionByName, parts).where(F.col("violations") > 0)


def gold_bucket_check(gold: DataFrame) -> DataFrame:
    """Gold buckets breaking their own invariants, with the first failing check."""
    problem = (
        F.when(F.col("bucket_start") != F.date_trunc("hour", "bucket_start"), F.lit("not_hour"))
        .when(F.col("bucket_start").isNull(), F.lit("not_hour"))
        .when(F.col("post_count").isNull() | (F.col("post_count") < 1), F.lit("bad_count"))
        .when(
            F.col("avg_score").isNull() | F.col("median_score").isNull() | F.col("avg_comments").isNull(),
            F.lit("null_measure"),
        )
        .when(~F.col("pct_positive").between(0, 1), F.lit("bad_share"))
        .when(F.col("avg_comments") < 0, F.lit("negative_comments"))
    )
    return gold.select("bucket_start", "subreddit", problem.alias("problem")).where(
        F.col("problem").isNotNull()
    )


def late_messages(decoded_with_time: DataFrame, min_delay_hours: float = 1) -> DataFrame:
    """Accepted messages published at least ``min_delay_hours`` after their fetch."""
    micros = F.unix_micros("timestamp") - F.unix_micros("fetched_at")
    return decoded_with_time.where(micros >= F.lit(int(min_delay_hours * 3600 * 1_000_000))).select(
        "partition",
        "offset",
        "post_id",
        "fetched_at",
        F.floor(micros / 1_000_000).cast("bigint").alias("delay_seconds"),
    )


def replay_audit(messages: DataFrame, stored: DataFrame) -> DataFrame:
    """Per partition of the log: accepted, rejected, re-published copies,
    conflicting copies, keys already stored, and new first arrivals.

    "Earlier" is over the whole log. A message is a copy when an earlier
    accepted message has its key and the same parsed payload, a conflict
    when an earlier one has its key but no earlier one its payload.

    Only counts per partition are needed, so nothing is joined back to the
    messages: per partition, copies are the accepted messages minus the
    first arrivals of each (key, payload), conflicts are those first
    arrivals minus the first arrivals of each key, and the key firsts split
    into stored and new. Every step is an aggregation combined map-side, so
    a key re-published any number of times never gathers in one task.
    """
    classified = M.classify(messages)
    accepted = F.col("reason").isNull()
    payload = F.struct(*[F.col(c) for c in schemas.BRONZE_COLUMNS])
    # The log is parsed once: every count below is a roll-up of this grain,
    # and Spark reuses its shuffle for both roll-ups.
    grain = classified.groupBy(
        "partition",
        accepted.alias("_ok"),
        *[F.when(accepted, F.col(c)).alias(c) for c in schemas.BRONZE_KEY],
        F.when(accepted, payload).alias("_payload"),
    ).agg(F.count(F.lit(1)).alias("_n"), F.min("offset").alias("_offset"))
    per_partition = grain.groupBy("partition").agg(
        F.sum("_n").alias("messages"),
        F.coalesce(F.sum(F.when(~F.col("_ok"), F.col("_n"))), F.lit(0)).alias("rejected"),
        F.coalesce(F.sum(F.when(F.col("_ok"), F.col("_n"))), F.lit(0)).alias("_accepted"),
    )
    payload_firsts = (
        grain.where(F.col("_ok"))
        .groupBy(*schemas.BRONZE_KEY, "_payload")
        .agg(F.min(F.struct("partition", F.col("_offset").alias("offset"))).alias("_first"))
    )
    key_firsts = payload_firsts.groupBy(*schemas.BRONZE_KEY).agg(F.min("_first").alias("_first"))
    stored_keys = stored.select(*schemas.BRONZE_KEY).distinct().withColumn("_stored", F.lit(True))
    key_counts = (
        key_firsts.join(stored_keys, schemas.BRONZE_KEY, "left")
        .groupBy(F.col("_first.partition").alias("partition"))
        .agg(
            F.count(F.lit(1)).alias("_key_firsts"),
            F.count_if(F.col("_stored").isNotNull()).alias("already_stored"),
        )
    )
    payload_counts = payload_firsts.groupBy(F.col("_first.partition").alias("partition")).agg(
        F.count(F.lit(1)).alias("_payload_firsts")
    )
    joined = (
        per_partition.join(payload_counts, "partition", "left")
        .join(key_counts, "partition", "left")
        .na.fill(0, ["_payload_firsts", "_key_firsts", "already_stored"])
    )
    return joined.select(
        "partition",
        "messages",
        "rejected",
        (F.col("_accepted") - F.col("_payload_firsts")).alias("copies"),
        (F.col("_payload_firsts") - F.col("_key_firsts")).alias("conflicts"),
        F.col("already_stored").cast("bigint").alias("already_stored"),
        (F.col("_key_firsts") - F.col("already_stored")).alias("new"),
    )

def _constraint_sql(layer: str, table: str) -> str:
    required, key = LAYER_RULES[layer]
    nulls = " UNION ALL ".join(
        f"SELECT '{layer}' AS layer, 'null' AS rule, '{c}' AS \"column\", count_if({c} IS NULL) AS violations "
        f"FROM {table}"
        for c in required
    )
    cols = ", ".join(key)
    dups = (
        f"SELECT '{layer}', 'duplicate_key', NULL, count(*) "
        f"FROM (SELECT {cols} FROM {table} GROUP BY ALL HAVING count(*) > 1)"
    )
    return f"{nulls} UNION ALL {dups}"


# Reference SQL (DuckDB) over the input tables.
CONSTRAINT_CHECK_SQL = f"""
SELECT * FROM (
  {_constraint_sql("bronze", "bronze_snapshots")}
  UNION ALL {_constraint_sql("silver", "silver_posts")}
  UNION ALL {_constraint_sql("gold", "gold_hourly")}
) WHERE violations > 0
"""

GOLD_BUCKET_CHECK_SQL = """
SELECT bucket_start, subreddit, problem FROM (
  SELECT bucket_start, subreddit,
    CASE
      WHEN bucket_start IS NULL OR bucket_start <> date_trunc('hour', bucket_start) THEN 'not_hour'
      WHEN post_count IS NULL OR post_count < 1 THEN 'bad_count'
      WHEN avg_score IS NULL OR median_score IS NULL OR avg_comments IS NULL THEN 'null_measure'
      WHEN pct_positive < 0 OR pct_positive > 1 THEN 'bad_share'
      WHEN avg_comments < 0 THEN 'negative_comments'
    END AS problem
  FROM gold_hourly
) WHERE problem IS NOT NULL
"""
