"""Title tagging: keyword rules, the untagged backlog, model batches.

The rules run as column expressions. A user-supplied model runs as
distributed batch inference: the backlog is packed into JSON requests of a
fixed size, each request is answered inside ``mapInPandas`` (one model
handle per partition), the raw answers are stored once, and every later
step parses the stored answers with JVM-side JSON functions. A batch whose
answer is unusable falls back to the rules for all of its posts.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postpulse import schemas
from postpulse.functions import coerce as C
from postpulse.functions import rules
from postpulse.operators.indexing import with_row_index
from postpulse.operators.merges import apply_tags

# Largest capped backlog that is joined back to Silver by broadcast.

# Instruction sent along with each request; it names the allowed labels.
INSTRUCTION = (
    "Label each post title. sentiment is one of: "
    + ", ".join(schemas.ALLOWED_SENTIMENTS)
    + ". topic is one of: "
    + ", ".join(schemas.ALLOWED_TOPICS)
    + '. Answer with JSON {"results": [{"post_id", "sentiment", "topic"}]} only.'
)

RESPONSE_DDL = "batch_no bigint, request string, model string, called_at timestamp, response string, error string"


# -- rules -------------------------------------------------------------
def rule_tags(silver: DataFrame) -> DataFrame:
    return silver.select(
        "post_id",
        rules.sentiment_of("title").alias("sentiment"),
        rules.topic_of("title").alias("topic_tag"),
    )


def rule_coverage(silver: DataFrame) -> DataFrame:
    counted = silver.agg(
        F.count(F.lit(1)).alias("titles"),
        F.count_if(rules.matches_any_rule("title")).alias("matched"),
    )
    return counted.select(
        "titles",
        "matched",
        F.when(F.col("titles") > 0, F.col("matched") / F.col("titles")).alias("share"),
    )


def off_list_labels(silver: DataFrame) -> DataFrame:
    s_off = F.col("sentiment").isNotNull() & ~F.col("sentiment").isin(*schemas.ALLOWED_SENTIMENTS)
    t_off = F.col("topic_tag").isNotNull() & ~F.col("topic_tag").isin(*schemas.ALLOWED_TOPICS)
    return silver.where(s_off | t_off).select(
        "post_id", "sentiment", "topic_tag", s_off.alias("sentiment_off"), t_off.alias("topic_off")
    )


# -- backlog -----------------------------------------------------------
def is_untagged() -> Column:
    return F.col("sentiment").isNull() | F.col("topic_tag").isNull()


def untagged_backlog(silver: DataFrame, limit: int | None = 200) -> DataFrame:
    """Posts with a missing tag in post_id order, the first ``limit`` of them."""
    backlog = silver.where(is_untagged()).select("post_id", "title").orderBy("post_id")
    return backlog if limit is None else backlog.limit(int(limit))


def tag_backlog(silver: DataFrame, limit: int | None = 200) -> DataFrame:
    """Rule-tag the first ``limit`` backlog posts (all of them with no cap)."""
    sentiment = rules.sentiment_of("title")
    topic = rules.topic_of("title")
    if limit is None:
        chosen = is_untagged()
        return silver.select(
            *[
                F.when(chosen, sentiment).otherwise(F.col(c)).alias(c)
                if c == "sentiment"
                else F.when(chosen, topic).otherwise(F.col(c)).alias(c)
                if c == "topic_tag"
                else F.col(c)
                for c in schemas.SILVER_COLUMNS
            ]
        )
    picked = untagged_backlog(silver, limit).select("post_id", F.lit(True).alias("_pick"))
    j = silver.join(picked, "post_id", "left")
    chosen = F.col("_pick").isNotNull()
    return j.select(
        *[
            F.when(chosen, sentiment).otherwise(F.col(c)).alias(c)
            if c == "sentiment"
            else F.when(chosen, topic).otherwise(F.col(c)).alias(c)
            if c == "topic_tag"
            else F.col(c)
            for c in schemas.SILVER_COLUMNS
        ]
    )


def drain_plan(silver: DataFrame, limit: int = 200) -> DataFrame:
    """Backlog posts with the capped cycle that tags them.

    Tagging never adds to the backlog, so cycle i of repeated capped runs
    takes exactly the backlog posts ranked [(i-1)*limit, i*limit) by post_id.
    """
    if limit < 1:
        raise ValueError("limit must be at least 1")
    backlog = silver.where(is_untagged()).select("post_id")
    ranked = with_row_index(backlog, ["post_id"], "_rank")
    return ranked.select("post_id", (F.floor(F.col("_rank") / limit) + 1).cast("int").alias("cycle"))


def drain_report(plan: DataFrame, limit: int = 200) -> DataFrame:
    """Per cycle: posts tagged and backlog posts left after it.

    Every cycle but the last tags exactly ``limit`` posts, so the backlog
    left after cycle i is the total minus i * limit (never below zero); the
    total is a scalar subquery over the per-cycle counts.
    """
    per_cycle = plan.groupBy("cycle").agg(F.count(F.lit(1)).alias("tagged"))
    total = per_cycle.select(F.sum("tagged")).scalar()
    left = F.greatest(total - F.col("cycle").cast("bigint") * int(limit), F.lit(0))
    return per_cycle.select("cycle", "tagged", left.cast("bigint").alias("remaining"))


# -- requests and model calls -------------------------------------------
def tag_requests(silver: DataFrame, batch_size: int = 50) -> DataFrame:
    """Pack the whole backlog, in post_id order, into JSON requests of
    ``batch_size`` posts: candidate k goes to batch floor(k / batch_size)."""
    if batch_size < 1:
        raise ValueError("batch_size must be at least 1")
    backlog = silver.where(is_untagged()).select("post_id", "title")
    ranked = with_row_index(backlog, ["post_id"], "_k")
    posts = F.sort_array(F.collect_list(F.struct("post_id", "title")))
    return (
        ranked.withColumn("batch_no", F.floor(F.col("_k") / batch_size).cast("bigint"))
        .groupBy("batch_no")
        .agg(F.count(F.lit(1)).cast("int").alias("post_count"), posts.alias("_posts"))
        .select(
            "batch_no",
            "post_count",
            F.to_json(F.struct(F.col("_posts").alias("posts")), {"ignoreNullFields": "false"}).alias(
                "request"
            ),
        )
    )


def call_model(
    requests: DataFrame,
    model: Callable[[], Callable[[str, str], str]],
    model_name: str,
    tasks: int = 32,
) -> DataFrame:
    """Answer every request with a user-supplied text model, in up to
    ``tasks`` tasks: the requests are few and small, and the calls are slow.

    ``model`` is a factory called once per partition; the handle it returns
    takes (instruction, request JSON) and returns the model's text. A call
    that raises is recorded with its error and a NULL response. Store the
    result before parsing it, or every action calls the model again.
    """

    def answer(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        handle = model()
        for pdf in batches:
            responses, errors, stamps = [], [], []
            for request in pdf["request"]:
                try:
                    responses.append(handle(INSTRUCTION, request))
                    errors.append(None)
                except Exception as exc:  # a failed call falls back to the rules
                    responses.append(None)
                    errors.append(f"{type(exc).__name__}: {exc}")
                stamps.append(pd.Timestamp.now(tz="UTC"))
            yield pd.DataFrame(
                {
                    "batch_no": pdf["batch_no"],
                    "request": pdf["request"],
                    "model": model_name,
                    "called_at": stamps,
                    "response": responses,
                    "error": errors,
                }
            )

    return requests.select("batch_no", "request").repartition(tasks, "batch_no").mapInPandas(answer, RESPONSE_DDL)


# -- answers ------------------------------------------------------------
def _result_ok(x: Column) -> Column:
    return (
        C.is_object(x)
        & C.field(x, "post_id").isNotNull()
        & C.field(x, "sentiment").isNotNull()
        & C.field(x, "topic").isNotNull()
    )


def classify_calls(calls: DataFrame) -> DataFrame:
    """Each recorded call with its outcome: 'usable', 'empty' or 'failed'."""
    doc = C.whole_json("response")
    staged = calls.withColumn("_doc", doc)
    d = F.col("_doc")
    results = C.field(d, "results")
    items = F.try_variant_get(results, "$", "array<variant>")
    valid_items = F.forall(items, _result_ok)
    outcome = (
        F.when(F.col("error").isNotNull() | F.col("response").isNull(), F.lit("failed"))
        .when(F.col("response") == "", F.lit("empty"))
        .when(~C.is_object(d), F.lit("failed"))
        .when(results.isNull(), F.lit("empty"))
        .when(~C.is_array(results) | ~F.coalesce(valid_items, F.lit(False)), F.lit("failed"))
        .otherwise(F.lit("usable"))
    )
    return staged.withColumn("outcome", outcome)


def tag_response_parse(calls: DataFrame, key: str = "batch_id") -> DataFrame:
    """One row per result of every usable answer, values exactly as given."""
    usable = classify_calls(calls).where(F.col("outcome") == "usable")
    items = F.try_variant_get(C.field(F.col("_doc"), "results"), "$", "array<variant>")
    exploded = usable.select(key, F.posexplode(items).alias("position", "_r"))
    r = F.col("_r")

    def text(name: str) -> Column:
        v = C.field(r, name)
        return F.when(~C.is_json_null(v), C.as_text(v))

    return exploded.select(
        key,
        F.col("position").cast("int").alias("position"),
        text("post_id").alias("post_id"),
        text("sentiment").alias("sentiment"),
        text("topic").alias("topic"),
    )


def request_posts(calls: DataFrame, key: str = "batch_id") -> DataFrame:
    """The posts of every request with their 0-based place in it."""
    posts = F.try_variant_get(F.try_parse_json("request"), "$.posts", "array<variant>")
    exploded = calls.select(key, F.posexplode(posts).alias("position", "_p"))
    p = F.col("_p")

    def text(name: str) -> Column:
        v = C.field(p, name)
        return F.when(~C.is_json_null(v), C.as_text(v))

    return exploded.select(
        key,
        F.col("position").cast("int").alias("position"),
        text("post_id").alias("post_id"),
        text("title").alias("title"),
    )


def tag_with_fallback(calls: DataFrame, key: str = "batch_id") -> DataFrame:
    """Model tags of usable answers; rule tags for every post of a failed call."""
    model_rows = tag_response_parse(calls, key).withColumn("source", F.lit("model"))
    failed = classify_calls(calls).where(F.col("outcome") == "failed").drop("_doc", "outcome")
    fallback = request_posts(failed, key).select(
        key,
        "position",
        "post_id",
        rules.sentiment_of("title").alias("sentiment"),
        rules.topic_of("title").alias("topic"),
        F.lit("rules").alias("source"),
    )
    return model_rows.unionByName(fallback)


def last_result_per_post(results: DataFrame, calls: DataFrame, key: str = "batch_id") -> DataFrame:
    """The last result per post_id, ordering results by call time, call key
    and position."""
    timed = results.join(calls.select(key, "called_at"), key)
    last = F.max(F.struct("called_at", key, "position", "sentiment", "topic")).alias("_last")
    return timed.groupBy("post_id").agg(last).select(
        "post_id", F.col("_last.sentiment").alias("sentiment"), F.col("_last.topic").alias("topic")
    )


def tag_writeback(silver: DataFrame, calls: DataFrame, key: str = "batch_id") -> DataFrame:
    """Silver with the tags of every recorded call written back, last result winning."""
    results = tag_with_fallback(calls, key)
    return apply_tags(silver, last_result_per_post(results, calls, key))


def model_rule_agreement(calls: DataFrame, key: str = "batch_id") -> DataFrame:
    """Per model: results on titles of their own batch, and how often they
    agree with the rules."""
    parsed = tag_response_parse(calls, key)
    titles = (
        request_posts(calls, key)
        .groupBy(key, "post_id")
        .agg(F.min(F.struct("position", "title"))["title"].alias("title"))
    )
    joined = parsed.join(titles, [key, "post_id"]).join(calls.select(key, "model"), key)
    s_agree = F.col("sentiment") == rules.sentiment_of("title")
    t_agree = F.col("topic") == rules.topic_of("title")
    per_model = joined.groupBy("model").agg(
        F.count(F.lit(1)).alias("results"),
        F.count_if(s_agree).alias("sentiment_agree"),
        F.count_if(t_agree).alias("topic_agree"),
    )
    return per_model.select(
        "*",
        (F.col("sentiment_agree") / F.col("results")).alias("sentiment_share"),
        (F.col("topic_agree") / F.col("results")).alias("topic_share"),
    )


def tag_call_health(calls: DataFrame, key: str = "batch_id") -> DataFrame:
    """Per model: calls by outcome, posts requested, posts that fell back to
    rules, and posts of usable calls that no result names."""
    classified = classify_calls(calls)
    n_posts = F.coalesce(
        F.size(F.try_variant_get(F.try_parse_json("request"), "$.posts", "array<variant>")), F.lit(0)
    )
    n_posts = F.when(n_posts < 0, F.lit(0)).otherwise(n_posts)
    per_model = classified.groupBy("model").agg(
        F.count(F.lit(1)).alias("calls"),
        F.count_if(F.col("outcome") == "usable").alias("usable"),
        F.count_if(F.col("outcome") == "empty").alias("empty"),
        F.count_if(F.col("outcome") == "failed").alias("failed"),
        F.sum(n_posts).cast("bigint").alias("requested_posts"),
        F.sum(F.when(F.col("outcome") == "failed", n_posts).otherwise(0)).cast("bigint").alias(
            "fallback_posts"
        ),
    )
    usable = classified.where(F.col("outcome") == "usable").drop("_doc", "outcome")
    answered = tag_response_parse(usable, key).select(key, "post_id").distinct()
    missing = (
        request_posts(usable, key)
        .join(answered, [key, "post_id"], "left_anti")
        .join(calls.select(key, "model"), key)
        .groupBy("model")
        .agg(F.count(F.lit(1)).alias("missing_posts"))
    )
    return per_model.join(missing, "model", "left").select(
        "model",
        "calls",
        "usable",
        "empty",
        "failed",
        "requested_posts",
        "fallback_posts",
        F.coalesce("missing_posts", F.lit(0)).cast("bigint").alias("missing_posts"),
    )


# Reference SQL (DuckDB) over the input tables.
RULE_SENTIMENT_SQL = f"SELECT post_id, {rules.sentiment_sql('title')} AS sentiment FROM silver_posts"

RULE_TOPIC_SQL = f"SELECT post_id, {rules.topic_sql('title')} AS topic FROM silver_posts"

RULE_TAGS_SQL = (
    f"SELECT post_id, {rules.sentiment_sql('title')} AS sentiment, "
    f"{rules.topic_sql('title')} AS topic_tag FROM silver_posts"
)

RULE_COVERAGE_SQL = f"""
SELECT titles, matched, CASE WHEN titles > 0 THEN matched / titles END AS share
FROM (SELECT count(*) AS titles, count_if({rules.any_rule_sql('title')}) AS matched FROM silver_posts)
"""

OFF_LIST_LABELS_SQL = """
SELECT post_id, sentiment, topic_tag,
       coalesce(sentiment NOT IN ('positive', 'neutral', 'negative'), false) AS sentiment_off,
       coalesce(topic_tag NOT IN ('tooling', 'career', 'showcase', 'news', 'question', 'other'), false)
         AS topic_off
FROM silver_posts
WHERE sentiment NOT IN ('positive', 'neutral', 'negative')
   OR topic_tag NOT IN ('tooling', 'career', 'showcase', 'news', 'question', 'other')
"""

UNTAGGED_BACKLOG_SQL = """
SELECT post_id, title FROM silver_posts
WHERE sentiment IS NULL OR topic_tag IS NULL ORDER BY post_id LIMIT 200
"""

TAG_BACKLOG_SQL = f"""
WITH pick AS ({UNTAGGED_BACKLOG_SQL})
SELECT s.post_id, s.subreddit, s.title, s.author, s.score, s.num_comments, s.upvote_ratio, s.domain,
       CASE WHEN p.post_id IS NOT NULL THEN {rules.sentiment_sql('s.title')} ELSE s.sentiment END
         AS sentiment,
       CASE WHEN p.post_id IS NOT NULL THEN {rules.topic_sql('s.title')} ELSE s.topic_tag END
         AS topic_tag,
       s.created_utc, s.last_seen_at
FROM silver_posts s LEFT JOIN pick p ON s.post_id = p.post_id
"""

BACKLOG_DRAIN_SQL = """
WITH b AS (
  SELECT (row_number() OVER (ORDER BY post_id) - 1) // 200 + 1 AS cycle
  FROM silver_posts WHERE sentiment IS NULL OR topic_tag IS NULL
), c AS (SELECT CAST(cycle AS INTEGER) AS cycle, count(*) AS tagged FROM b GROUP BY 1)
SELECT cycle, tagged,
       ((SELECT count(*) FROM b) - sum(tagged) OVER (ORDER BY cycle))::BIGINT AS remaining
FROM c
"""
