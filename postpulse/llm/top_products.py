"""Exact search for the highest inner products, by length buckets.

Every query meets every vector, in blocks: the queries and the vectors are
dealt evenly into groups, and a task takes one group of each. It sorts its
vectors by length and cuts them into buckets of similar length. Once a query
has ``k`` scores, the lowest of them and the length of a bucket say which
cosine a vector there needs to get in. Where that cosine is low, only the
lengths can rule vectors out; where it is high, each of the query's largest
coordinates leaves a narrow range to the vector's, and most vectors miss one.
What is left is multiplied out in whole numbers, so the scores are exact. The
best of all groups are the result.

A query is sent once per group of vectors and the other way round: the rows
shuffled are ``2 / group_rows`` of the products asked for. Larger groups mean
less shuffle and more memory for each task.

Defined results: vectors that are null or empty, or hold null or non-finite
numbers, take no part; only vectors of equally many components meet; of equal
scores, the smaller id comes first; scores beyond 64 bits become the nearest
end of that range; rows that share a query's id are one query and never its
answer; an empty table gives an empty result; other columns are left alone.
"""

from __future__ import annotations

import math
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from postpulse.llm.texts import table
from postpulse.llm.vector_columns import stepped, usable

STEPS = 1024
BEST = 10
GROUP_ROWS = 8_192
BUCKET_ROWS = 512
# A bucket ends where vectors get shorter than this share of its longest.
SIMILAR_LENGTH = 0.9
# From this cosine on, coordinates rule out more than they cost to compare.
COORDINATES_FROM = 0.6
COORDINATES = 4
ROUNDING = 1e-9
LONG = 2**63


def exact_products(queries: np.ndarray, vectors: np.ndarray, paired: bool) -> np.ndarray:
    """Products of whole-number vectors, row by row (``paired``) or all with
    all. Doubles are exact as long as no sum can leave their 53 bits."""
    largest = np.linalg.norm(queries.astype(float), axis=1).max(initial=0) * np.linalg.norm(vectors.astype(float), axis=1).max(initial=0)
    small = largest < 2**52
    q, v = (queries.astype(float), vectors.astype(float)) if small else (queries.astype(object), vectors.astype(object))
    found = (q * v).sum(axis=1) if paired else q @ v.T
    return found.astype("int64") if small else np.clip(found, -LONG, LONG - 1).astype("int64")


def length_buckets(lengths: np.ndarray) -> list[slice]:
    """Runs of similar length in lengths that fall."""
    buckets, start = [], 0
    while start < len(lengths):
        similar = int(np.searchsorted(-lengths, -SIMILAR_LENGTH * lengths[start], side="right"))
        end = min(start + BUCKET_ROWS, max(similar, start + 1))
        buckets.append(slice(start, end))
        start = end
    return buckets


def within_coordinates(query: np.ndarray, cosine: float, directions: np.ndarray) -> np.ndarray:
    """Rows of ``directions`` that may reach ``cosine`` with ``query``, told by
    the query's largest coordinates. All are of length 1."""
    largest = np.argsort(-np.abs(query))[:COORDINATES]
    angle, spread = np.arccos(np.clip(query[largest], -1, 1)), np.arccos(min(1.0, cosine))
    low, high = np.cos(np.minimum(np.pi, angle + spread)), np.cos(np.maximum(0, angle - spread))
    seen = directions[:, largest]
    return np.flatnonzero(((seen >= low - ROUNDING) & (seen <= high + ROUNDING)).all(axis=1))


def search(asked: pd.DataFrame, stored: pd.DataFrame, k: int) -> pd.DataFrame:
    """The ``k`` best of ``stored`` for each row of ``asked``."""
    if asked.empty or stored.empty:
        return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
    queries, vectors = np.stack(asked.x.to_numpy()), np.stack(stored.x.to_numpy())
    query_ids, ids = asked.id.to_numpy(), stored.id.to_numpy()
    query_lengths = np.linalg.norm(queries.astype(float), axis=1)
    lengths = np.linalg.norm(vectors.astype(float), axis=1)
    order = np.argsort(-lengths, kind="stable")
    vectors, ids, lengths = vectors[order], ids[order], lengths[order]
    unit = lambda rows, by: rows / np.maximum(by, 1)[:, None]
    pointed = unit(queries, query_lengths)

    best = pd.DataFrame({"query": np.array([], "int64"), "vec_id": np.array([], "int64"), "score": np.array([], "int64")})
    lowest = np.full(len(queries), -np.inf)
    for bucket in length_buckets(lengths):
        longest = lengths[bucket.start]
        open_ = np.flatnonzero(lowest <= query_lengths * longest * (1 + ROUNDING))
        if not len(open_):
            break
        needed = lowest[open_] / np.maximum(query_lengths[open_] * longest, 1e-300)
        if np.median(needed) >= COORDINATES_FROM:
            directions = unit(vectors[bucket], lengths[bucket])
            likely = [within_coordinates(pointed[i], cosine, directions) for i, cosine in zip(open_, needed)]
            q, v = np.repeat(open_, list(map(len, likely))), np.concatenate(likely) + bucket.start
            scores = exact_products(queries[q], vectors[v], paired=True)
        else:
            least = np.min(lowest[open_] / np.maximum(query_lengths[open_], 1e-300))
            end = bucket.start + int(np.searchsorted(-lengths[bucket], -least * (1 - ROUNDING) if least > 0 else 0, side="right"))
            products = exact_products(queries[open_], vectors[bucket.start : end], paired=False)
            q, v = np.nonzero(products >= lowest[open_][:, None])
            scores, q, v = products[q, v], open_[q], v + bucket.start
        fit = (scores >= lowest[q]) & (ids[v] != query_ids[q])
        found = pd.DataFrame({"query": q[fit], "vec_id": ids[v[fit]], "score": scores[fit]})
        best = pd.concat([best, found]).sort_values(["query", "score", "vec_id"], ascending=[True, False, True])
        best = best[best.groupby("query").cumcount() < k]
        last = best.groupby("query").score.agg(["size", "min"])
        full = last[last["size"] == k]
        lowest[full.index] = full["min"]
    return best.assign(query_id=query_ids[best["query"]])[["query_id", "vec_id", "score"]]


def top_products(rows: DataFrame, asks: Column, k: int = BEST, id_: str = "vec_id", vector: str = "embedding", steps: int = STEPS, group_rows: int = GROUP_ROWS) -> DataFrame:
    """``query_id``, ``rank``, ``vec_id`` and ``score`` of the ``k`` vectors
    with the highest inner product with each row for which ``asks`` holds.
    Components count in whole ``1 / steps``."""
    groups = max(1, math.ceil(rows.count() / group_rows))
    blocks = max(1, math.ceil(rows.filter(asks).count() / group_rows))
    wide = rows.select(F.col(id_).cast("long").alias("id"), F.coalesce(asks, F.lit(False)).alias("asks"), F.col(vector).cast("array<double>").alias("v"))
    whole = wide.filter(usable(F.col("v")) & F.col("id").isNotNull()).select("id", "asks", stepped(F.col("v"), steps).alias("x"), F.size("v").alias("size"))
    dealt = lambda parts: F.pmod(F.xxhash64("id", "x"), F.lit(parts)).cast("int")
    every = lambda parts: F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))
    asked = whole.filter("asks").select("id", "x", "size", dealt(blocks).alias("block"), every(groups).alias("group"))
    stored = whole.select("id", "x", "size", dealt(groups).alias("group"), every(blocks).alias("block"))
    cell = ["size", "block", "group"]
    found = asked.groupBy(*cell).cogroup(stored.groupBy(*cell)).applyInPandas(partial(search, k=k), "query_id bigint, vec_id bigint, score bigint")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The ten vectors with the highest inner product with each hundredth one."""
    return top_products(table(spark, folder, "embeddings"), F.col("vec_id") % 100 == 0)
