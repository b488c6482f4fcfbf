"""Removal of posts on request, for good.

The removed posts are put on a list in the same commit that publishes Silver
without them. From then on every load skips them, so replaying the message
log doesn't bring them back. Their rows in Bronze go next, by rewriting the
fetch dates that hold any. A run that dies in between is finished by the next
one. Gold keeps its totals. Replaced files are no longer read, but hold the
rows until their owner deletes them.
"""

from __future__ import annotations

import logging
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postpulse.operators.overlap import NOBODY
from postpulse.sources.warehouse import APPENDED, EDITION, REMOVED, TAKEN_OVER, Warehouse, fetch_dates, new_name

log = logging.getLogger("postpulse")


def named_posts(requests: DataFrame, sources: list[DataFrame]) -> DataFrame:
    """Ids of the posts that requests name: by id, or by an author that any
    row of ``sources`` gives for them. Text must match exactly."""
    asked = requests.where(F.col("value").isNotNull())
    authors = asked.where((F.col("kind") == "author") & ~F.col("value").isin(*NOBODY)).select(F.col("value").alias("author")).distinct()
    written = reduce(DataFrame.unionByName, [rows.select("post_id", "author") for rows in sources])
    by_author = written.join(authors, "author", "left_semi").select("post_id")
    return asked.where(F.col("kind") == "post").select(F.col("value").alias("post_id")).unionByName(by_author).distinct()


def take_down(warehouse: Warehouse, requests: DataFrame, accepted: DataFrame) -> None:
    """Remove every post named by ``requests`` from Silver and Bronze.

    ``accepted`` holds the snapshots of the message log: a post may have been
    written by a named author there only."""
    warehouse.begin()
    silver = warehouse.silver()
    named = named_posts(requests, [warehouse.bronze(), silver, accepted])
    more = warehouse.without_removed(named).checkpoint()
    if not more.isEmpty():
        name = new_name()
        path = f"{warehouse.root}/removed/{name}"
        warehouse.removed_posts().unionByName(more).write.parquet(path)
        removed = warehouse.spark.read.schema("post_id string").parquet(path)
        warehouse.publish(silver=silver.join(removed, "post_id", "left_anti"), notes={REMOVED: name})
    purge_bronze(warehouse)


def purge_bronze(warehouse: Warehouse) -> None:
    """Rewrite the fetch dates that hold rows of removed posts without them.

    An attached table can't be changed, so its other rows are taken over into
    the warehouse's own Bronze and the table is no longer read. Fails if rows
    were appended to one of the dates meanwhile: run it again."""
    warehouse.begin()
    stored = warehouse.bronze()
    hit = stored.join(warehouse.removed_posts(), "post_id", "left_semi")
    dates = fetch_dates(hit)
    if not dates:
        return
    take_over = warehouse.attached_bronze() is not None
    if take_over:
        dates = fetch_dates(stored)
    name = new_name()
    kept = warehouse.without_removed(warehouse.bronze(dates)).withColumn("fetch_date", F.to_date("fetched_at"))
    kept.hint("rebalance", "fetch_date").write.partitionBy("fetch_date").parquet(f"{warehouse.bronze_path}/edition={name}")
    changes = {f"{EDITION}{d}": name for d in dates} | ({TAKEN_OVER: name} if take_over else {})
    warehouse.commit(changes, [TAKEN_OVER, *[f"{key}{d}" for d in dates for key in (EDITION, APPENDED)]])
    log.info("rewrote %d fetch dates without removed posts", len(dates))
