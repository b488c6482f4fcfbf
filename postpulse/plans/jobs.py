"""Runnable jobs: each takes a session and the folder holding the input
tables and returns the job's result as a DataFrame.

Jobs that must write (versioned layers, quarantine, published messages,
stream checkpoints) do so in a new folder below ``spark.checkpoint.dir``
and return what they wrote, read back. Report jobs take an explicit
``as_of``; by default it is the newest time the data holds, since a
warehouse is reported on as of its last refresh.
"""

from __future__ import annotations

import logging
from collections.abc import Callable
from datetime import datetime, timedelta

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postpulse import schemas
from postpulse.functions import rules
from postpulse.operators import (
    delivery, drift, forecasts, merges, overlap, quality, reports, rollups, snapshots, stays, surges, tagging, terms, title_tagger,
)
from postpulse.plans import compaction, drain, refresh, scheduled, takedowns
from postpulse.session import fresh_dir, use_utc
from postpulse.sources import listings as L
from postpulse.sources import messages as M
from postpulse.sources import tables as T
from postpulse.sources.warehouse import Warehouse, fetch_dates, gathered_by_date
from postpulse.streaming import ingest


log = logging.getLogger("postpulse")


def _newest(df: DataFrame, column: str):
    """The greatest value of a time column (one-row aggregate)."""
    return df.agg(F.max(column)).first()[0]


def _attached(folder: str) -> dict[str, str]:
    return {
        "bronze": T.table_path(folder, T.BRONZE),
        "silver": T.table_path(folder, T.SILVER),
        "gold": T.table_path(folder, T.GOLD),
    }


def warehouse_on(spark: SparkSession, folder: str, label: str) -> Warehouse:
    """A new warehouse whose existing content is the folder's three layers."""
    return Warehouse(spark, fresh_dir(spark, label), attached=_attached(folder))


# -- listings ---------------------------------------------------------------
def listing_scan(spark: SparkSession, folder: str) -> DataFrame:
    """One row per child of every parseable listing body, with its position, kind and text id, before any field rule."""
    return L.listing_scan(T.listings(use_utc(spark), folder))


def failed_response_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Landed responses that are not HTTP errors, unchanged, so one failing community does not stop the others."""
    return L.failed_response_filter(T.listings(use_utc(spark), folder))


def post_normalize(spark: SparkSession, folder: str) -> DataFrame:
    """Listing children with an id, after the field rules and coercions; a null title stays NULL here."""
    return L.post_normalize(T.listings(use_utc(spark), folder))


def malformed_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Object children skipped as malformed ('no_id' or 'bad_field'), so their siblings survive."""
    return L.malformed_filter(T.listings(use_utc(spark), folder))


def poll_health(spark: SparkSession, folder: str) -> DataFrame:
    """Per UTC day and community: polls landed, HTTP errors, bad bodies, idle polls, children seen and posts kept."""
    return L.poll_health(T.listings(use_utc(spark), folder))


def top_list_stays(spark: SparkSession, folder: str) -> DataFrame:
    """Each unbroken stay of a post in its community's top listing: when it came and left, and its best position."""
    return stays.top_list_stays(L.listing_scan(L.failed_response_filter(T.listings(use_utc(spark), folder))))


def listing_field_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Per UTC day and field of the listed posts: how many lack it, and the JSON types it comes in."""
    return drift.listing_field_drift(T.listings(use_utc(spark), folder))


def listing_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine rows for responses and children that cannot become posts, each with one reason."""
    return L.listing_rejects(T.listings(use_utc(spark), folder))


def listing_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Typed post snapshots from landed listings, staged partitioned by fetch date with rejects quarantined."""
    use_utc(spark)
    return L.stage_listings(T.listings(spark, folder), fresh_dir(spark, "listing_ingest"))


def listing_union(spark: SparkSession, folder: str, communities: str | None = None) -> DataFrame:
    """Posts of a comma-separated community list (default: every community present), duplicates kept."""
    return L.listing_union(T.listings(use_utc(spark), folder), communities)


def listing_publish(
    spark: SparkSession,
    folder: str,
    communities: str | None = None,
    sink: str = "parquet",
    target: str | None = None,
) -> DataFrame:
    """Scrape job: stage the configured communities' posts (quarantining
    rejects), publish each as a keyed message, and report per community."""
    use_utc(spark)
    responses = T.listings(spark, folder)
    work = fresh_dir(spark, "listing_publish")
    names = L.split_communities(communities)
    staged = L.stage_listings(L.select_communities(responses, names), work)
    posts = L.repeat_by_selection(staged, names)
    M.publish(M.encode(posts).select("key", "value"), target or f"{work}/topic", sink=sink)
    counts = posts.groupBy("subreddit").agg(F.count(F.lit(1)).alias("queued"))
    counts.write.parquet(f"{work}/fetch_counts")
    counts = spark.read.parquet(f"{work}/fetch_counts")
    for row in counts.orderBy("subreddit").collect():
        log.info("fetched and queued %d posts from %s", row.queued, row.subreddit)
    return counts


# -- messages ---------------------------------------------------------------
def message_encode(spark: SparkSession, folder: str) -> DataFrame:
    """Each Bronze row as a keyed message: UTF-8 post id key, full post record as UTF-8 JSON value."""
    return M.encode(T.bronze(use_utc(spark), folder))


def message_publish(spark: SparkSession, folder: str, sink: str = "parquet", target: str | None = None) -> DataFrame:
    """Publish every Bronze row as a message (offline topic folder by default); returns the count queued."""
    use_utc(spark)
    queued = M.publish(
        M.encode(T.bronze(spark, folder)).select("key", "value"),
        target or fresh_dir(spark, "message_publish"),
        sink=sink,
    )
    log.info("queued %d messages", queued)
    return spark.createDataFrame([(queued,)], "queued bigint")


def message_decode(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted messages of the log as typed snapshots with their partition and offset."""
    return M.decode(T.messages(use_utc(spark), folder))


def message_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Messages that cannot become snapshots, with the first failing reason."""
    return M.rejects(T.messages(use_utc(spark), folder))


def new_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    """First arrivals of accepted snapshot keys not yet stored in Bronze, with their position in the log."""
    use_utc(spark)
    decoded = M.decode(T.messages(spark, folder))
    return M.new_snapshots(decoded, T.bronze(spark, folder)).select(
        "post_id", "fetched_at", "partition", "offset", "score", "num_comments", "title"
    )


def _load(wh: Warehouse, decoded: DataFrame) -> None:
    """Append the accepted snapshots that Bronze doesn't hold yet."""
    firsts = M.first_arrivals(decoded).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        stored = wh.bronze(fetch_dates(firsts)).select(*schemas.BRONZE_KEY)
        fresh = firsts.join(stored, schemas.BRONZE_KEY, "left_anti")
        wh.append_bronze(gathered_by_date(fresh.select(*schemas.BRONZE_COLUMNS)))
    finally:
        firsts.unpersist()


def bronze_append(spark: SparkSession, folder: str) -> DataFrame:
    """Batch load of the message log into Bronze; returns the whole Bronze."""
    use_utc(spark)
    wh = warehouse_on(spark, folder, "bronze_append")
    _load(wh, M.decode(T.messages(spark, folder)))
    return wh.bronze()


def takedown_run(spark: SparkSession, folder: str) -> DataFrame:
    """Remove the posts that deletion requests name from Bronze and Silver, then load the message log; returns the whole Bronze."""
    use_utc(spark)
    wh = warehouse_on(spark, folder, "takedown_run")
    decoded = M.decode(T.messages(spark, folder)).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        takedowns.take_down(wh, T.takedown_requests(spark, folder), decoded)
        _load(wh, decoded)
    finally:
        decoded.unpersist()
    return wh.bronze()


def bronze_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """Load listing posts straight into Bronze; returns the appended rows."""
    use_utc(spark)
    wh = warehouse_on(spark, folder, "bronze_backfill")
    posts = L.stage_listings(T.listings(spark, folder), f"{wh.root}/staging")
    firsts = snapshots.bronze_dedup(posts)
    stored = wh.bronze(fetch_dates(posts)).select(*schemas.BRONZE_KEY)
    wh.append_bronze(firsts.join(stored, schemas.BRONZE_KEY, "left_anti"))
    return wh.appended_bronze()


def bronze_compaction(spark: SparkSession, folder: str, fetch_date: str | None = None) -> DataFrame:
    """Bronze stored by fetch date, one date (default: every one) rewritten into few files sorted by post; returns all of it."""
    use_utc(spark)
    wh = Warehouse(spark, fresh_dir(spark, "bronze_compaction"))
    wh.append_bronze(T.bronze(spark, folder))
    compaction.compact(wh, None if fetch_date is None else [fetch_date])
    return wh.bronze()


def warehouse_init(spark: SparkSession, folder: str) -> DataFrame:
    """Create missing layers on a warehouse whose existing content is the folder's layers; row count per layer."""
    use_utc(spark)
    wh = warehouse_on(spark, folder, "warehouse_init")
    wh.init()
    return wh.init()


# -- streams ----------------------------------------------------------------
def _log_pattern(folder: str) -> str:
    return T.table_path(folder, T.MESSAGES) + "*"


def message_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Mirror the message log through a checkpointed stream; returns every message exactly once."""
    use_utc(spark)
    work = fresh_dir(spark, "message_stream")
    source = ingest.message_source(spark, _log_pattern(folder))
    ingest.mirror_stream(source, f"{work}/topic", f"{work}/checkpoint")
    return spark.read.schema(schemas.MESSAGE).parquet(f"{work}/topic")


def stream_bronze_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the log into Bronze (rejects quarantined); returns the rows the stream appended."""
    use_utc(spark)
    wh = Warehouse(spark, fresh_dir(spark, "stream_bronze_ingest"), attached={"bronze": T.table_path(folder, T.BRONZE)})
    source = ingest.message_source(spark, _log_pattern(folder))
    ingest.bronze_ingest_stream(source, wh, f"{wh.root}/_checkpoint", f"{wh.root}/_quarantine")
    return wh.appended_bronze()


def stream_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the log into Bronze while keeping Silver and Gold current; returns Silver's moving columns."""
    use_utc(spark)
    wh = warehouse_on(spark, folder, "stream_refresh")
    source = ingest.message_source(spark, _log_pattern(folder))
    ingest.bronze_ingest_stream(
        source, wh, f"{wh.root}/_checkpoint", f"{wh.root}/_quarantine", refresh_layers=True
    )
    return wh.silver().select("post_id", "score", "num_comments", "upvote_ratio", "last_seen_at")


def stream_snapshot_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the log into one row per snapshot key, first arrival winning; returns the table."""
    use_utc(spark)
    work = fresh_dir(spark, "stream_snapshot_dedup")
    source = ingest.message_source(spark, _log_pattern(folder))
    ingest.snapshot_dedup_stream(source, f"{work}/snapshots", f"{work}/checkpoint")
    return ingest.SnapshotDedup(f"{work}/snapshots").read(spark)


def stream_snapshot_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct snapshots and posts per community and fetch hour, from the streamed key table."""
    return ingest.snapshot_rate(stream_snapshot_dedup(spark, folder))


def stream_surge_alerts(spark: SparkSession, folder: str, min_gain: int = surges.MIN_GAIN, minutes: int = surges.MINUTES) -> DataFrame:
    """Stream the log and report each post once its score jumps by ``min_gain`` within ``minutes``."""
    use_utc(spark)
    work = fresh_dir(spark, "stream_surge_alerts")
    alerts = ingest.SurgeAlerts(work, min_gain, minutes)
    ingest.surge_alert_stream(ingest.message_source(spark, _log_pattern(folder)), alerts, f"{work}/checkpoint")
    return alerts.read(spark)


# -- quality ----------------------------------------------------------------
def constraint_check(spark: SparkSession, folder: str) -> DataFrame:
    """Violations of each layer's required columns and keys, counted per rule."""
    use_utc(spark)
    return quality.constraint_check(T.bronze(spark, folder), T.silver(spark, folder), T.gold(spark, folder))


def bronze_duplicate_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Bronze keys stored more than once, with how many rows and distinct rows."""
    return snapshots.bronze_duplicate_keys(T.bronze(use_utc(spark), folder))


def bronze_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Write the cleaned Bronze to a new location and return it."""
    use_utc(spark)
    target = fresh_dir(spark, "bronze_dedup")
    (
        snapshots.bronze_dedup(T.bronze(spark, folder))
        .withColumn("fetch_date", F.to_date("fetched_at"))
        .write.partitionBy("fetch_date")
        .parquet(target)
    )
    return spark.read.schema(schemas.BRONZE_PARTITIONED).parquet(target).select(
        *schemas.BRONZE_COLUMNS
    )


def gold_bucket_check(spark: SparkSession, folder: str) -> DataFrame:
    """Gold buckets breaking their invariants, with the first failing check."""
    return quality.gold_bucket_check(T.gold(use_utc(spark), folder))


def late_messages(spark: SparkSession, folder: str, min_delay_hours: float = 1) -> DataFrame:
    """Accepted messages published at least ``min_delay_hours`` after their fetch, with the delay in seconds."""
    use_utc(spark)
    accepted = M.classify(T.messages(spark, folder)).where(F.col("reason").isNull())
    return quality.late_messages(accepted, min_delay_hours)


def replay_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Per log partition: messages, rejects, re-published copies, conflicts, keys already stored, new keys."""
    use_utc(spark)
    return quality.replay_audit(T.messages(spark, folder), T.bronze(spark, folder))


def delivery_audit(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Per UTC day and community, snapshots that landed, were logged and were stored, and those lost on the way.

    The keys of lost snapshots are written to ``target`` (default: a new
    shared folder), by the stage they never reached, to be sent again."""
    use_utc(spark)
    tracked = delivery.tracked_snapshots(
        L.listing_ingest(T.listings(spark, folder)), M.decode(T.messages(spark, folder)), T.bronze(spark, folder)
    ).checkpoint()
    lost = tracked.withColumn("missing_from", delivery.lost_at()).where(F.col("missing_from").isNotNull())
    target = target or fresh_dir(spark, "delivery_audit")
    lost.select("post_id", "fetched_at", "subreddit", "missing_from").write.partitionBy("missing_from").parquet(target)
    log.info("keys of lost snapshots are in %s", target)
    return delivery.delivery_audit(tracked)


def stage_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Work per stage: posts fetched and messages accepted per community, and tag results."""
    use_utc(spark)
    fetched = (
        L.listing_ingest(T.listings(spark, folder))
        .groupBy("subreddit")
        .agg(F.count(F.lit(1)).alias("n"))
        .select(F.lit("fetched").alias("stage"), "subreddit", "n")
    )
    published = (
        M.decode(T.messages(spark, folder))
        .groupBy("subreddit")
        .agg(F.count(F.lit(1)).alias("n"))
        .select(F.lit("published").alias("stage"), "subreddit", "n")
    )
    tagged = (
        tagging.tag_with_fallback(T.tag_calls(spark, folder))
        .agg(F.count(F.lit(1)).alias("n"))
        .select(F.lit("tagged").alias("stage"), F.lit(None).cast("string").alias("subreddit"), "n")
    )
    return fetched.unionByName(published).unionByName(tagged).where(F.col("n") > 0)


# -- snapshots --------------------------------------------------------------
def latest_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """The newest stored snapshot of each post."""
    return snapshots.latest_snapshot(T.bronze(use_utc(spark), folder))


def silver_project(spark: SparkSession, folder: str) -> DataFrame:
    """Silver as built from Bronze on an empty warehouse: newest snapshot per post, tags empty."""
    return snapshots.silver_project(T.bronze(use_utc(spark), folder))


def post_trajectory(spark: SparkSession, folder: str) -> DataFrame:
    """Score and comment change between consecutive distinct snapshots of each post."""
    return snapshots.post_trajectory(T.bronze(use_utc(spark), folder))


def post_lifetime(spark: SparkSession, folder: str) -> DataFrame:
    """Per post: first and last fetch, distinct fetches, peak score and last score."""
    return snapshots.post_lifetime(T.bronze(use_utc(spark), folder))


def title_edit_history(spark: SparkSession, folder: str) -> DataFrame:
    """Posts whose title changed across snapshots, with their first and last title."""
    return snapshots.title_edit_history(T.bronze(use_utc(spark), folder))


def stale_titles(spark: SparkSession, folder: str) -> DataFrame:
    """Silver posts whose stored title differs from the newest snapshot's title."""
    use_utc(spark)
    return snapshots.stale_titles(T.silver(spark, folder), T.bronze(spark, folder))


def capture_delay(spark: SparkSession, folder: str) -> DataFrame:
    """Per community: how many seconds after creation posts are first captured."""
    return snapshots.capture_delay(T.bronze(use_utc(spark), folder))


def community_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Per UTC day and community: posts seen, first-time posts, and the median and mean day-over-day score change."""
    return snapshots.community_trend(T.bronze(use_utc(spark), folder))


def community_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Per UTC day and community: distinct posts, distinct snapshots and the best score."""
    return snapshots.community_daily(T.bronze(use_utc(spark), folder))


def rising_posts(spark: SparkSession, folder: str, as_of=None, hours_back: int = 24) -> DataFrame:
    """The 25 posts whose score grew most inside a trailing window (default: the newest fetch time)."""
    use_utc(spark)
    bronze = T.bronze(spark, folder)
    as_of = as_of or _newest(bronze, "fetched_at")
    return snapshots.rising_posts(bronze, as_of, hours_back)


def score_forecast(spark: SparkSession, folder: str, cutoff=None) -> DataFrame:
    """Each recent snapshot's score forecast for one hour on, learnt from histories before ``cutoff`` (default: the last week is forecast)."""
    use_utc(spark)
    bronze = T.bronze(spark, folder)
    newest = None if cutoff else _newest(bronze, "fetched_at")
    # An empty table has no newest time, and nothing to forecast either.
    return forecasts.score_forecast(bronze, cutoff or (newest - timedelta(days=7) if newest else datetime(1970, 1, 1)))


def trending_terms(spark: SparkSession, folder: str, limit: int = 25) -> DataFrame:
    """Per UTC day and community, the title terms whose share of new posts rose most over the seven days before."""
    return terms.trending_terms(T.silver(use_utc(spark), folder), limit)


# -- merges and roll-ups ----------------------------------------------------
def silver_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Merge Bronze's newest snapshots into Silver, written as a new version."""
    use_utc(spark)
    wh = warehouse_on(spark, folder, "silver_upsert")
    merged = merges.silver_upsert(wh.silver(), snapshots.latest_snapshot(wh.bronze(), snapshots.SILVER_INPUTS))
    wh.publish(silver=merged)
    return wh.silver()


def silver_changelog(spark: SparkSession, folder: str) -> DataFrame:
    """The Silver rows the next merge from Bronze inserts or changes, with old and new moving measures."""
    use_utc(spark)
    return merges.silver_changelog(T.silver(spark, folder), snapshots.latest_snapshot(T.bronze(spark, folder), snapshots.SILVER_INPUTS))


def hourly_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Per hour of last-seen time and community: count, mean and exact median score, mean comments, positive share."""
    return rollups.hourly_rollup(T.silver(use_utc(spark), folder))


def hourly_rollup_approx(spark: SparkSession, folder: str) -> DataFrame:
    """The hourly roll-up with a sketched median, for very large buckets."""
    return rollups.hourly_rollup_approx(T.silver(use_utc(spark), folder))


def score_quantiles_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Sketched 50th, 90th and 99th percentile of current scores per community."""
    return rollups.score_quantiles_approx(T.silver(use_utc(spark), folder))


def distinct_posts_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Per UTC day and community of the log: estimated distinct posts and exact accepted messages."""
    return rollups.distinct_posts_approx(M.decode(T.messages(use_utc(spark), folder)))


def heavy_posts_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Posts holding at least one percent of the accepted messages, with their counts and shares."""
    return rollups.heavy_posts(M.decode(T.messages(use_utc(spark), folder)))


def gold_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the roll-up of Silver into Gold, written as a new version."""
    use_utc(spark)
    wh = warehouse_on(spark, folder, "gold_upsert")
    wh.publish(gold=merges.gold_upsert(wh.gold(), rollups.hourly_rollup(wh.silver())))
    return wh.gold()


def frozen_gold_buckets(spark: SparkSession, folder: str) -> DataFrame:
    """Gold buckets the current Silver no longer produces, left as earlier merges wrote them."""
    use_utc(spark)
    return merges.frozen_buckets(T.gold(spark, folder), rollups.hourly_rollup(T.silver(spark, folder)))


def gold_silver_reconcile(spark: SparkSession, folder: str) -> DataFrame:
    """Per community: Silver rows against the post count Gold holds, and the excess."""
    use_utc(spark)
    return rollups.gold_silver_reconcile(T.silver(spark, folder), T.gold(spark, folder))


def refresh_cycle(spark: SparkSession, folder: str) -> DataFrame:
    """One full refresh on the folder's layers; returns the new Silver."""
    use_utc(spark)
    wh = warehouse_on(spark, folder, "refresh_cycle")
    refresh.refresh_cycle(wh)
    return wh.silver()


def scheduled_run(spark: SparkSession, folder: str, communities: str | None = None) -> DataFrame:
    """One whole run from landed listings to Gold; returns the buckets it refreshed."""
    use_utc(spark)
    return scheduled.scheduled_run(warehouse_on(spark, folder, "scheduled_run"), T.listings(spark, folder), communities)


def gold_history_replay(spark: SparkSession, folder: str) -> DataFrame:
    """Gold as 15-minute refresh cycles over all of Bronze would have left it, from an empty warehouse."""
    return refresh.gold_history_replay(T.bronze(use_utc(spark), folder))


# -- reports ----------------------------------------------------------------
def _report_inputs(spark: SparkSession, folder: str, as_of):
    use_utc(spark)
    silver = T.silver(spark, folder)
    return silver, (as_of or _newest(silver, "last_seen_at"))


def recent_filter(spark, folder, as_of=None, hours_back=24, communities=None) -> DataFrame:
    """Silver rows seen within the trailing window in the selected communities."""
    silver, as_of = _report_inputs(spark, folder, as_of)
    return reports.recent_filter(silver, as_of, hours_back, communities)


def headline_metrics(spark, folder, as_of=None, hours_back=24, communities=None) -> DataFrame:
    """One row over the recent window: posts, mean score, mean comments, positive share."""
    return reports.headline_metrics(recent_filter(spark, folder, as_of, hours_back, communities))


def headline_format(spark, folder, as_of=None, hours_back=24, communities=None) -> DataFrame:
    """The headline metrics as display text: whole numbers (halves to even) and a percentage."""
    return reports.headline_format(headline_metrics(spark, folder, as_of, hours_back, communities))


def sentiment_mix(spark, folder, as_of=None, hours_back=24, communities=None) -> DataFrame:
    """Posts per community and stored sentiment in the recent window, untagged posts left out."""
    return reports.sentiment_mix(recent_filter(spark, folder, as_of, hours_back, communities))


def sentiment_pivot(spark, folder, as_of=None, hours_back=24, communities=None) -> DataFrame:
    """The sentiment mix as a community-by-label matrix of the allowed labels."""
    return reports.sentiment_pivot(sentiment_mix(spark, folder, as_of, hours_back, communities))


def sentiment_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Per UTC day and community: Silver posts last seen that day, counted per sentiment label."""
    return reports.sentiment_trend(T.silver(use_utc(spark), folder))


def community_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of communities that share authors, and how strongly."""
    return overlap.community_overlap(T.silver(use_utc(spark), folder))


def community_list(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct communities of Silver in binary ascending order."""
    return reports.community_list(T.silver(use_utc(spark), folder))


def default_communities(spark: SparkSession, folder: str) -> DataFrame:
    """The first five communities of the sorted list: the dashboard's default selection."""
    return reports.default_communities(T.silver(use_utc(spark), folder))


def hourly_series(spark, folder, as_of=None, hours_back=24, communities=None) -> DataFrame:
    """Gold buckets starting in the recent window for the selection, oldest first."""
    silver, as_of = _report_inputs(spark, folder, as_of)
    return reports.hourly_series(T.gold(spark, folder), silver, as_of, hours_back, communities)


def hourly_volume_pivot(spark, folder, as_of=None, hours_back=24, communities=None) -> DataFrame:
    """Hour-by-community matrix of summed Gold post counts in the recent window, empty cells 0."""
    silver, as_of = _report_inputs(spark, folder, as_of)
    if communities is None:
        communities = [r[0] for r in reports.default_communities(silver).collect()]
    series = reports.hourly_series(T.gold(spark, folder), silver, as_of, hours_back, communities)
    return reports.hourly_volume_pivot(series, communities)


def top_posts(spark, folder, as_of=None, hours_back=24, communities=None) -> DataFrame:
    """The 25 highest-scoring posts of the recent window, NULL scores last, ties by post id."""
    return reports.top_posts(recent_filter(spark, folder, as_of, hours_back, communities))


def top_per_community(spark, folder, as_of=None, limit=25, time_window="day") -> DataFrame:
    """Per community, the top posts by score among posts created in a trailing period."""
    silver, as_of = _report_inputs(spark, folder, as_of)
    return reports.top_per_community(silver, as_of, limit, time_window)


# How each community's recent posts compare with what Gold holds of it.
COMMUNITY_PULSE_QUERY = """
WITH usual AS (
  SELECT subreddit, sum(post_count * avg_score) / sum(post_count) AS usual_score
  FROM gold_hourly WHERE bucket_start < ? GROUP BY subreddit
)
SELECT s.subreddit, count(*) AS posts, avg(s.score) AS score, max(u.usual_score) AS usual_score
FROM silver_posts s LEFT JOIN usual u ON u.subreddit = s.subreddit
WHERE s.last_seen_at >= ?
GROUP BY s.subreddit
ORDER BY s.subreddit
"""


def table_query(spark, folder, sql: str | None = None, params=None, as_of=None, hours_back=24) -> DataFrame:
    """Read-only SQL over the layers with positional parameters (default: each community's recent scores beside its usual ones)."""
    silver, as_of = _report_inputs(spark, folder, as_of)
    layers = {"bronze": T.bronze(spark, folder), "silver": silver, "gold": T.gold(spark, folder)}
    if sql is None:
        cutoff = as_of - timedelta(hours=hours_back)
        sql, params = COMMUNITY_PULSE_QUERY, [cutoff, cutoff]
    return reports.table_query(spark, layers, sql, params or [])


# -- tagging ----------------------------------------------------------------
def rule_sentiment(spark: SparkSession, folder: str) -> DataFrame:
    """Keyword-rule sentiment of every Silver title."""
    silver = T.silver(use_utc(spark), folder)
    return silver.select("post_id", rules.sentiment_of("title").alias("sentiment"))


def rule_topic(spark: SparkSession, folder: str) -> DataFrame:
    """Keyword-rule topic of every Silver title."""
    silver = T.silver(use_utc(spark), folder)
    return silver.select("post_id", rules.topic_of("title").alias("topic"))


def rule_tags(spark: SparkSession, folder: str) -> DataFrame:
    """Both keyword-rule tags of every Silver title; stored tags are ignored."""
    return tagging.rule_tags(T.silver(use_utc(spark), folder))


def rule_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Share of Silver titles holding at least one keyword hint."""
    return tagging.rule_coverage(T.silver(use_utc(spark), folder))


def off_list_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Silver posts whose stored tags fall outside the allowed label sets."""
    return tagging.off_list_labels(T.silver(use_utc(spark), folder))


def untagged_backlog(spark: SparkSession, folder: str, limit: int | None = 200) -> DataFrame:
    """Posts with a missing tag in post id order, up to ``limit`` (None: all)."""
    return tagging.untagged_backlog(T.silver(use_utc(spark), folder), limit)


def tag_requests(spark: SparkSession, folder: str, batch_size: int = 50) -> DataFrame:
    """The whole backlog packed into JSON model requests of ``batch_size`` posts, in post id order."""
    return tagging.tag_requests(T.silver(use_utc(spark), folder), batch_size)


def tag_response_parse(spark: SparkSession, folder: str) -> DataFrame:
    """One row per result of every usable recorded model answer, values as given."""
    return tagging.tag_response_parse(T.tag_calls(use_utc(spark), folder))


def tag_with_fallback(spark: SparkSession, folder: str) -> DataFrame:
    """Model tags of usable answers and rule tags for every post of a failed call."""
    return tagging.tag_with_fallback(T.tag_calls(use_utc(spark), folder))


def model_rule_agreement(spark: SparkSession, folder: str) -> DataFrame:
    """Per model: results on their own batch's titles and how often they agree with the rules."""
    return tagging.model_rule_agreement(T.tag_calls(use_utc(spark), folder))


def tag_call_health(spark: SparkSession, folder: str) -> DataFrame:
    """Per model: calls by outcome, posts requested, fallen back to rules, and left unanswered."""
    return tagging.tag_call_health(T.tag_calls(use_utc(spark), folder))


def tag_writeback(spark: SparkSession, folder: str) -> DataFrame:
    """Write recorded tag results into Silver as a new version."""
    use_utc(spark)
    wh = warehouse_on(spark, folder, "tag_writeback")
    calls = T.tag_calls(spark, folder)
    wh.publish(silver=tagging.tag_writeback(wh.silver(), calls))
    log.info("applied %d tag results", tagging.tag_with_fallback(calls).count())
    return wh.silver()


def tag_backlog(spark: SparkSession, folder: str, limit: int | None = 200) -> DataFrame:
    """Rule-tag up to ``limit`` backlog posts, written as a new Silver version."""
    use_utc(spark)
    wh = warehouse_on(spark, folder, "tag_backlog")
    silver = wh.silver()
    chosen = tagging.untagged_backlog(silver, limit).count()
    wh.publish(silver=tagging.tag_backlog(silver, limit))
    log.info("tagged %d posts by the keyword rules", chosen)
    return wh.silver()


def tagger_training(spark: SparkSession, folder: str, cutoff: datetime | None = None) -> DataFrame:
    """Train a title tagger on reviews from before ``cutoff`` (default: seven days before the newest one) and tag the titles reviewed later.

    The tagger is stored, and Silver's backlog is tagged with it as a new version."""
    use_utc(spark)
    wh = warehouse_on(spark, folder, "tagger_training")
    reviews = T.title_reviews(spark, folder)
    if cutoff is None:
        cutoff = (_newest(reviews, "reviewed_at") or datetime.max) - timedelta(days=7)
    start = F.lit(cutoff).cast("timestamp")
    title_tagger.learn(reviews.where(F.col("reviewed_at") < start)).write.parquet(f"{wh.root}/title_tagger")
    tagger = spark.read.parquet(f"{wh.root}/title_tagger")
    silver = wh.silver()
    found = title_tagger.tag_titles(silver.where(tagging.is_untagged()), tagger)
    wh.publish(silver=merges.apply_tags(silver, found.withColumnRenamed("topic_tag", "topic")))
    return title_tagger.tag_titles(reviews.where(F.col("reviewed_at") >= start), tagger).select("review_id", "sentiment", "topic_tag")


def backlog_drain(spark: SparkSession, folder: str, limit: int = 200) -> DataFrame:
    """Capped tagging cycles until the backlog is empty; one row per cycle."""
    use_utc(spark)
    wh = warehouse_on(spark, folder, "backlog_drain")
    return tagging.drain_report(drain.drain_backlog(wh, limit), limit)


def model_tag_backlog(
    spark: SparkSession,
    folder: str,
    model: Callable | None = None,
    model_name: str = "user-model",
    batch_size: int = 50,
) -> DataFrame:
    """Tag the whole backlog with ``model`` (a factory, see
    :func:`tagging.call_model`), falling back to the rules per failed batch,
    and write the tags to a new Silver version. With no model the rules tag
    everything and no Python runs."""
    use_utc(spark)
    wh = warehouse_on(spark, folder, "model_tag_backlog")
    silver = wh.silver()
    if model is None:
        wh.publish(silver=tagging.tag_backlog(silver, limit=None))
        return wh.silver()
    requests = tagging.tag_requests(silver, batch_size)
    answers_path = f"{wh.root}/_tag_calls"
    tagging.call_model(requests, model, model_name).write.parquet(answers_path)
    calls = spark.read.parquet(answers_path)
    wh.publish(silver=tagging.tag_writeback(silver, calls, key="batch_no"))
    return wh.silver()


def tag_model(spark: SparkSession, folder: str, model: Callable, model_name: str = "user-model", batch_size: int = 50) -> DataFrame:
    """Send every backlog request to ``model`` and store the raw answers."""
    use_utc(spark)
    requests = tagging.tag_requests(T.silver(spark, folder), batch_size)
    target = fresh_dir(spark, "tag_model")
    tagging.call_model(requests, model, model_name).write.parquet(target)
    return spark.read.parquet(target)
