"""Draining the tagging backlog in capped cycles, all in one job.

Tagging never adds to the backlog, so the cycle that tags a post is known up
front. Instead of one copy of Silver per cycle, the tags that each cycle sets
are written once with its number: Silver as it stood after any cycle is the
Silver the drain began with and the tags set until then.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postpulse.functions import rules
from postpulse.operators import merges, tagging
from postpulse.sources.warehouse import Warehouse

CYCLE_TAGS = "post_id string, cycle int, sentiment string, topic string"


def drain_backlog(warehouse: Warehouse, limit: int = 200) -> DataFrame:
    """Tag the whole backlog by the keyword rules, ``limit`` posts a cycle, and
    publish the tagged Silver. Returns the tags with the cycle that set them."""
    warehouse.begin()
    silver = warehouse.silver()
    titles = silver.where(tagging.is_untagged()).select("post_id", rules.sentiment_of("title").alias("sentiment"), rules.topic_of("title").alias("topic"))
    tags = tagging.drain_plan(silver, limit).join(titles, "post_id").select("post_id", "cycle", "sentiment", "topic")
    # Sorted by cycle, so that reading up to a cycle skips the row groups after it.
    path = f"{warehouse.root}/drain"
    tags.repartitionByRange("cycle", "post_id").sortWithinPartitions("cycle", "post_id").write.parquet(path)
    tags = warehouse.spark.read.schema(CYCLE_TAGS).parquet(path)
    warehouse.publish(silver=silver_after(silver, tags))
    return tags


def silver_after(silver: DataFrame, tags: DataFrame, cycle: int | None = None) -> DataFrame:
    """Silver as it stood after ``cycle`` (default: the last), from the Silver
    before the drain and the tags that :func:`drain_backlog` returned."""
    until = tags if cycle is None else tags.where(F.col("cycle") <= cycle)
    return merges.apply_tags(silver, until)
