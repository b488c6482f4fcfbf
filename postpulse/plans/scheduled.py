"""One scheduled run, from landed listings to refreshed Gold buckets.

A run parses the listings (rejects are quarantined with a reason), publishes
the posts as messages, stores the snapshots that Bronze lacks, and refreshes
Silver and Gold. It may die between any two steps: every step can be done
again, and before a run appends to Bronze it writes down what it will append.
The next run takes over what an unfinished one wrote down, so the buckets
those snapshots belong to are reported once, by the run that finishes.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postpulse import schemas
from postpulse.operators import snapshots
from postpulse.plans import refresh
from postpulse.sources import listings as L
from postpulse.sources import messages as M
from postpulse.sources import storage
from postpulse.sources.warehouse import PublishConflict, Warehouse, fetch_dates, new_name

log = logging.getLogger("postpulse")

PUBLISH_ATTEMPTS = 5
# Key of a commit marker: the marker after which the last finished run began.
LAST_RUN = "last_run"


def unfinished(warehouse: Warehouse) -> list[str]:
    """Snapshots written down by runs that began after the last finished one."""
    finished = int(warehouse.state().get(LAST_RUN, -1))
    folder = f"{warehouse.root}/runs"
    began = lambda run: int(run.removeprefix("v").split("-")[0])
    later = [run for run in storage.child_names(warehouse.spark, folder) if began(run) > finished]
    return [f"{folder}/{run}/fresh" for run in later if storage.exists(warehouse.spark, f"{folder}/{run}/fresh/_SUCCESS")]


def refreshed_gold(warehouse: Warehouse, stored: DataFrame) -> DataFrame:
    """Gold rows with a post whose newest snapshot is among ``stored``."""
    moment = stored.select("post_id", F.col("fetched_at").alias("last_seen_at"))
    posts = warehouse.silver().join(moment, ["post_id", "last_seen_at"], "left_semi")
    buckets = posts.select(F.date_trunc("hour", "last_seen_at").alias("bucket_start"), "subreddit").distinct()
    return warehouse.gold().join(buckets, ["bucket_start", "subreddit"], "left_semi")


def scheduled_run(warehouse: Warehouse, responses: DataFrame, communities: str | None = None, topic: str | None = None, sink: str = "parquet") -> DataFrame:
    """Take ``responses`` of the listed communities (default: all) through all
    layers; returns the refreshed Gold buckets.

    ``topic`` is the message topic's folder or, with ``sink='kafka'``, the
    brokers. A run that is repeated publishes its messages again: readers of
    the log drop copies anyway.
    """
    spark = warehouse.spark
    warehouse.begin()
    began, left_over = warehouse.newest()[0], unfinished(warehouse)
    work = f"{warehouse.root}/runs/{new_name(began)}"
    names = L.split_communities(communities)
    staged = L.stage_listings(L.select_communities(responses, names), work)
    posts = L.repeat_by_selection(staged, names)
    M.publish(M.encode(posts).select("key", "value"), topic or f"{warehouse.root}/topic", sink=sink)

    stored_keys = lambda dates: warehouse.bronze(dates).select(*schemas.BRONZE_KEY)
    new = snapshots.bronze_dedup(posts).join(stored_keys(fetch_dates(posts)), schemas.BRONZE_KEY, "left_anti")
    new.write.parquet(f"{work}/fresh")
    noted = spark.read.schema(schemas.BRONZE).parquet(f"{work}/fresh", *left_over)
    dates = fetch_dates(noted)
    missing = snapshots.bronze_dedup(noted).join(stored_keys(dates), schemas.BRONZE_KEY, "left_anti")
    warehouse.append_bronze(missing, dates)

    for attempt in range(1, PUBLISH_ATTEMPTS + 1):
        try:
            refresh.refresh_cycle(warehouse, notes={LAST_RUN: str(began)})
            break
        except PublishConflict as conflict:
            if attempt == PUBLISH_ATTEMPTS:
                raise
            log.info("refreshing again: %s", conflict)
    return refreshed_gold(warehouse, noted)
