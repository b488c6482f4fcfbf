"""Stable shards by rendezvous hashing.

Every shard draws a pseudo-random number for a record's key, scaled by the
shard's weight, and the record goes to the highest draw. The draw of a shard
does not depend on the other shards, so one more shard takes records only
into itself, and each shard holds a share of the keys near its weight.

Defined results: a null key is a key like any other; rows of equal keys share
a shard and are told apart by their other columns; exact copies take
neighbouring slots in any order; an empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from postpulse.llm.texts import table, text_of

SHARDS = 24
BUCKETS = 1024


def rendezvous(key: Column, weights: list[float]) -> Column:
    """The shard of ``key`` among ``len(weights)`` shards of these weights."""
    draws = []
    for shard, weight in enumerate(weights):
        # 52 bits as a number strictly between 0 and 1.
        uniform = (F.shiftrightunsigned(F.xxhash64(F.lit(shard), key), 12) + F.lit(0.5)) / F.lit(float(2**52))
        draws.append(F.struct((F.lit(-float(weight)) / F.log(uniform)).alias("draw"), F.lit(shard).alias("shard")))
    return F.array_max(F.array(*draws)).shard


def with_slots(rows: DataFrame, shard: str, order: list[str], buckets: int = BUCKETS) -> DataFrame:
    """``rows`` with ``slot``, numbering each shard's rows from 0 without gaps.

    A shard can outgrow one task, so its rows are numbered within ``buckets``
    hash buckets, and the buckets' sizes (one row per shard and bucket) say
    where each bucket's numbers start.
    """
    # The hash is salted: the shard depends on a hash of the same key.
    parts = rows.withColumn("bucket", F.pmod(F.xxhash64(F.lit("slot"), *order), F.lit(buckets)))
    sizes = parts.groupBy(shard, "bucket").agg(F.count("*").alias("n"))
    before = Window.partitionBy(shard).orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select(shard, "bucket", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("first"))
    within = Window.partitionBy(shard, "bucket").orderBy(*order)
    numbered = parts.withColumn("at", F.row_number().over(within) - 1)
    return numbered.join(starts, [shard, "bucket"]).withColumn("slot", F.col("first") + F.col("at")).drop("bucket", "first", "at")


def document_shards(spark: SparkSession, folder: str, shards: int = SHARDS) -> DataFrame:
    """Size, checksum, shard and slot of every document, and its shard once
    there is one more."""
    text = text_of("text")
    rows = table(spark, folder, "documents").select(
        "doc_id",
        (F.octet_length(text) + 8).cast("long").alias("size"),
        F.crc32(F.encode(text, "UTF-8")).alias("text_crc32"),
        F.lit("key").alias("law"),
        rendezvous(F.col("doc_id"), [1.0] * shards).alias("shard"),
        rendezvous(F.col("doc_id"), [1.0] * (shards + 1)).alias("grown_shard"),
    )
    placed = with_slots(rows, "shard", ["doc_id", "text_crc32"])
    return placed.select("doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard")
