"""Landed listing responses: parse, normalise, quarantine.

A listing response is one HTTP body per community and poll; its posts sit
at ``data.children[*].data``. Bodies are parsed once to VARIANT, children
are exploded with their position, and the scraper's field rules become one
projection. Nothing leaves the JVM.

Field rules for a child's ``data`` (a default applies only when the key is
absent; a JSON null is different):

==============  ===================  ===========  ==================================
output          absent               JSON null    other values
==============  ===================  ===========  ==================================
title           ''                   NULL         as text
author          '[deleted]'          NULL         as text
score, comments 0                    reject       numbers truncate, booleans 0/1,
                                                  whole-number text; else reject;
                                                  beyond 32 bits reject
upvote_ratio    0.0                  reject       number or numeric text
permalink       bare prefix          'None'       prefix + path
url, domain     ''                   NULL         as text
flags           false                false        truthiness
flair           NULL                 NULL         link_flair_text as text
created_utc     1970-01-01           reject       epoch seconds (number); text rejects
==============  ===================  ===========  ==================================
"""

from __future__ import annotations

from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postpulse import schemas
from postpulse.functions import coerce as C
from postpulse.functions.plan import fence

PERMALINK_PREFIX = "https://reddit.com"

_NUMERIC = ("score", "num_comments", "upvote_ratio", "created_utc")


def is_http_error(status: Column | str = "status") -> Column:
    col = F.col(status) if isinstance(status, str) else status
    return col.between(400, 599)


def failed_response_filter(responses: DataFrame) -> DataFrame:
    """Responses that are not HTTP errors (4xx, 5xx); the body is not inspected."""
    return responses.where(~is_http_error() | F.col("status").isNull())


def _parsed(responses: DataFrame) -> DataFrame:
    return responses.withColumn("_doc", C.whole_json("body"))


def _children(parsed: DataFrame) -> DataFrame:
    """One row per element of ``data.children`` with its 0-based position."""
    kids = F.try_variant_get("_doc", "$.data.children", "array<variant>")
    return parsed.select("*", F.posexplode(kids).alias("position", "_child"))


def listing_scan(responses: DataFrame) -> DataFrame:
    """One row per child of every parseable body, before any field rule."""
    kids = _children(_parsed(responses))
    child = F.col("_child")
    kind = C.field(child, "kind")
    pid = F.try_variant_get(child, "$.data.id", "variant")
    return kids.select(
        "subreddit",
        "fetched_at",
        F.col("position").cast("int").alias("position"),
        F.when(C.is_text(kind), C.as_text(kind)).alias("kind"),
        F.when(C.is_text(pid), C.as_text(pid)).alias("post_id"),
    )


_FIELDS = (
    "id", "title", "author", "score", "num_comments", "upvote_ratio", "permalink",
    "url", "over_18", "is_video", "domain", "link_flair_text", "created_utc",
)


def classify_children(responses: DataFrame) -> DataFrame:
    """Every landed response, parsed once: one row per child of a usable
    response, with its normalised fields and the reason it cannot become a
    post (``reject_reason``, as the ingest sees it) or is skipped as
    malformed (``skip_reason``); and one row without a position for each
    response that has no children, with ``response_reason`` 'http_error' or
    'bad_body' when it is rejected as a whole.

    Each JSON path is extracted once into a column; the field rules then
    read those columns.
    """
    http_error = F.coalesce(is_http_error(), F.lit(False))
    parsed = (
        responses.select("*", http_error.alias("_http_error"))
        .select("*", F.when(~F.col("_http_error"), C.whole_json("body")).alias("_doc"))
        .select("*", C.kind(F.col("_doc")).alias("_doc_kind"))
    )
    doc = F.col("_doc")
    data = C.field(doc, "data")
    children = C.field(data, "children")
    unreachable = (data.isNotNull() & ~C.is_object(data)) | (children.isNotNull() & ~C.is_array(children))
    response_reason = F.when(F.col("_http_error"), F.lit("http_error")).when(
        ~C.is_object(doc, F.col("_doc_kind")) | unreachable, F.lit("bad_body")
    )
    parsed = parsed.select("*", response_reason.alias("response_reason"))
    kids_array = F.when(
        F.col("response_reason").isNull(), F.try_variant_get(doc, "$.data.children", "array<variant>")
    )
    kids = parsed.select(
        "subreddit", "fetched_at", "status", "response_reason",
        F.posexplode_outer(kids_array).alias("position", "_child"),
    )
    kids = kids.select(
        "subreddit",
        "fetched_at",
        "status",
        "response_reason",
        F.col("position").cast("int").alias("position"),
        "_child",
        C.kind(F.col("_child")).alias("_child_kind"),
    )
    kids = kids.select("*", C.field(F.col("_child"), "data").alias("_data"))
    kids = kids.select("*", C.kind(F.col("_data")).alias("_data_kind"))
    kids = C.staged_fields(kids, "_data", list(_FIELDS), "_c")

    def v(name: str) -> Column:
        return F.col(f"_cv_{name}")

    def k(name: str) -> Column:
        return F.col(f"_ck_{name}")

    def text_or(name: str, default: str) -> Column:
        return (
            F.when(v(name).isNull(), F.lit(default))
            .when(k(name) == "VOID", F.lit(None))
            .otherwise(C.as_text(v(name)))
        )

    def number_or(name: str, default, coerce) -> Column:
        return F.when(v(name).isNull(), F.lit(default)).otherwise(coerce(v(name)))

    created_us = F.when(v("created_utc").isNull(), F.lit(0)).otherwise(
        C.epoch_micros(v("created_utc"), k("created_utc"))
    )
    values = {
        "post_id": F.when(k("id") == "VOID", F.lit(None)).otherwise(C.as_text(v("id"))),
        "title": text_or("title", ""),
        "author": text_or("author", "[deleted]"),
        "score": number_or("score", 0, C.loose_int).cast("int"),
        "num_comments": number_or("num_comments", 0, C.loose_int).cast("int"),
        "upvote_ratio": number_or("upvote_ratio", 0.0, C.loose_double).cast("double"),
        "permalink": F.concat(
            F.lit(PERMALINK_PREFIX),
            F.when(v("permalink").isNull(), F.lit(""))
            .when(k("permalink") == "VOID", F.lit("None"))
            .otherwise(C.as_text(v("permalink"))),
        ),
        "url": text_or("url", ""),
        "over_18": C.truthy(v("over_18"), k("over_18")),
        "is_video": C.truthy(v("is_video"), k("is_video")),
        "domain": text_or("domain", ""),
        "flair": F.when(k("link_flair_text") == "VOID", F.lit(None)).otherwise(
            C.as_text(v("link_flair_text"))
        ),
        "created_utc": F.timestamp_micros(created_us),
    }
    staged = kids.select(
        "subreddit",
        "fetched_at",
        "status",
        "response_reason",
        "position",
        C.is_object(F.col("_child"), F.col("_child_kind")).alias("_child_obj"),
        C.is_object(F.col("_data"), F.col("_data_kind")).alias("_data_obj"),
        v("id").isNotNull().alias("_has_id"),
        C.is_text(v("id"), k("id")).alias("_id_is_text"),
        (k("title") == "VOID").alias("_title_null"),
        *[v(n).isNotNull().alias(f"_has_{n}") for n in _NUMERIC],
        *[col.alias(name) for name, col in values.items()],
    )
    bad_field = reduce(
        lambda acc, cond: acc | cond,
        [F.col(f"_has_{n}") & F.col(n).isNull() for n in _NUMERIC],
    )
    reason = (
        F.when(~F.col("_child_obj") | ~F.col("_data_obj"), F.lit("bad_child"))
        .when(~F.col("_id_is_text"), F.lit("no_id"))
        .when(bad_field | F.col("_title_null"), F.lit("bad_field"))
    )
    skip = (
        F.when(~F.col("_child_obj"), F.lit(None))
        .when(~F.col("_data_obj") | ~F.col("_has_id"), F.lit("no_id"))
        .when(bad_field, F.lit("bad_field"))
    )
    return fence(staged.withColumn("reject_reason", reason).withColumn("skip_reason", skip))


def _children_of_good(classified: DataFrame) -> DataFrame:
    return classified.where(F.col("response_reason").isNull() & F.col("position").isNotNull())


def _post_columns() -> list[Column]:
    return [F.col(c) for c in schemas.BRONZE_COLUMNS]


def post_normalize(responses: DataFrame) -> DataFrame:
    """Field rules applied to each child whose ``data`` object has an ``id``
    key and passes the coercions; a null title stays NULL here."""
    kids = _children_of_good(classify_children(responses))
    return kids.where(F.col("_child_obj") & F.col("skip_reason").isNull()).select(*_post_columns())


def malformed_filter(responses: DataFrame) -> DataFrame:
    """Object children skipped as malformed, with 'no_id' or 'bad_field'."""
    kids = _children_of_good(classify_children(responses))
    return kids.where(F.col("_child_obj") & F.col("skip_reason").isNotNull()).select(
        "subreddit", "fetched_at", "position", F.col("skip_reason").alias("reason")
    )


def kept_posts(classified: DataFrame) -> DataFrame:
    """Posts from the output of :func:`classify_children`."""
    return _children_of_good(classified).where(F.col("reject_reason").isNull()).select(*_post_columns())


def child_rejects(classified: DataFrame) -> DataFrame:
    """Rejected children from the output of :func:`classify_children`."""
    return _children_of_good(classified).where(F.col("reject_reason").isNotNull()).select(
        "subreddit",
        "fetched_at",
        "status",
        "position",
        F.when(F.col("_id_is_text"), F.col("post_id")).alias("post_id"),
        F.col("reject_reason").alias("reason"),
    )


def response_rejects(classified: DataFrame) -> DataFrame:
    """Rejected responses from the output of :func:`classify_children`."""
    return classified.where(F.col("response_reason").isNotNull()).select(
        "subreddit",
        "fetched_at",
        "status",
        F.lit(None).cast("int").alias("position"),
        F.lit(None).cast("string").alias("post_id"),
        F.col("response_reason").alias("reason"),
    )


def listing_ingest(responses: DataFrame) -> DataFrame:
    """Typed post snapshots from landed responses: failed responses, bad
    bodies and children that break a rule give nothing."""
    return kept_posts(classify_children(responses))


def listing_rejects(responses: DataFrame, classified: DataFrame | None = None) -> DataFrame:
    """One row per response or child that cannot become a post, with a reason.

    A response is rejected as 'http_error' (status 4xx or 5xx) or 'bad_body'
    (not a JSON object, or ``data`` / ``data.children`` of the wrong type);
    an object body without ``data`` or ``children`` is an idle poll and
    gives nothing. Children are rejected as 'bad_child', 'no_id' or
    'bad_field'.
    """
    if classified is None:
        classified = classify_children(responses)
    return response_rejects(classified).unionByName(child_rejects(classified))


def split_communities(communities: str | list[str] | None) -> list[str] | None:
    """A comma-separated list, split on commas and not trimmed."""
    if communities is None or isinstance(communities, list):
        return communities
    if communities == "":
        return []
    return communities.split(",")


def _selection(spark, names: list[str]) -> DataFrame:
    """Each listed community with how often it is listed."""
    listed = spark.createDataFrame([(n,) for n in names], "subreddit string")
    return listed.groupBy("subreddit").agg(F.count(F.lit(1)).alias("_times"))


def select_communities(responses: DataFrame, names: list[str] | None) -> DataFrame:
    """Landed responses of the listed communities (exact names); without a
    list, those of every named community."""
    if names is None:
        return responses.where(F.col("subreddit").isNotNull())
    if not names:
        return responses.limit(0)
    return responses.join(F.broadcast(_selection(responses.sparkSession, names)), "subreddit", "left_semi")


def repeat_by_selection(posts: DataFrame, names: list[str] | None) -> DataFrame:
    """Each post once per time its community is listed; unlisted communities
    drop. Without a list, every post once."""
    if names is None:
        return posts
    if not names:
        return posts.limit(0)
    times = F.broadcast(_selection(posts.sparkSession, names))
    repeated = posts.join(times, "subreddit").withColumn(
        "_copy", F.explode(F.sequence(F.lit(1), F.col("_times")))
    )
    return repeated.select(*schemas.BRONZE_COLUMNS)


def stage_listings(responses: DataFrame, target: str) -> DataFrame:
    """Parse landed responses once: kept posts go to ``target/posts``
    partitioned by fetch date, rejects to ``target/rejects``. Returns the
    stored posts."""
    classified = classify_children(responses).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        (
            kept_posts(classified)
            .withColumn("fetch_date", F.to_date("fetched_at"))
            .write.partitionBy("fetch_date")
            .parquet(f"{target}/posts")
        )
        listing_rejects(responses, classified).write.parquet(f"{target}/rejects")
    finally:
        classified.unpersist()
    stored = responses.sparkSession.read.schema(schemas.BRONZE_PARTITIONED).parquet(f"{target}/posts")
    return stored.select(*schemas.BRONZE_COLUMNS)


def listing_union(responses: DataFrame, communities: str | list[str] | None = None) -> DataFrame:
    """Posts of the configured communities (default: all), concatenated with duplicates kept.

    A name listed twice contributes its posts twice; names match exactly.
    The selection is a parameter list, so it is broadcast.
    """
    names = split_communities(communities)
    return repeat_by_selection(listing_ingest(select_communities(responses, names)), names)


def poll_health(responses: DataFrame) -> DataFrame:
    """Per UTC day and community: landed polls, HTTP errors, bad bodies,
    idle polls (a usable body without children), children seen and posts
    kept. A response landed twice counts twice, as its posts do in the ingest.

    One pass over the classified children: a response with children has
    exactly one child at position 0, and one without children has a single
    row without a position.
    """
    pos = F.col("position")
    return (
        classify_children(responses)
        .withColumn("day", F.to_date("fetched_at"))
        .groupBy("day", "subreddit")
        .agg(
            F.count_if((pos == 0) | pos.isNull()).alias("polls"),
            F.count_if(F.col("response_reason") == "http_error").alias("http_errors"),
            F.count_if(F.col("response_reason") == "bad_body").alias("bad_bodies"),
            F.count_if(pos.isNull() & F.col("response_reason").isNull()).alias("idle_polls"),
            F.count(pos).alias("children"),
            F.count_if(pos.isNotNull() & F.col("reject_reason").isNull()).alias("posts"),
        )
    )



# Reference SQL (DuckDB) over the input tables.
FAILED_RESPONSE_FILTER_SQL = """
SELECT * FROM listing_responses WHERE status IS NULL OR NOT (status BETWEEN 400 AND 599)
"""
