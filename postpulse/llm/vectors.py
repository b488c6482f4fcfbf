"""Near-duplicate embeddings by product quantisation.

Vectors of unit length go to the inverted list of their nearest coarse
centre. What is left after the centre is cut into subspaces, and each part is
coded as its nearest codebook entry. A query looks its distances to the codes
up in a table and computes the exact cosine only where that distance, less
the error the code is known to make, is small enough.

A query probes every list that can hold a partner: the lists whose boundary
with its own is no farther than the distance the cosine allows. Together with
the known errors this finds every link, whatever the centres are; they decide
only the work. They are fitted on ``SAMPLE`` vectors.

Equal vectors of a label are one vector from here on. A list above ``BLOCK``
vectors is split, and each part meets the queries of each other part in a
task of its own.

Defined results: vectors that are null, zero, or hold null or non-finite
numbers, and vectors without a label, link with nothing; vectors of different
lengths never link; repeated ids are separate rows; an empty table gives an
empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postpulse.llm.components import components
from postpulse.llm.texts import stored, table

COSINE = 0.98
LISTS = 64
SUBSPACES = 8
CODES = 32
SAMPLE = 10_000
BLOCK = 4_000
CODED = "id bigint, label int, weight bigint, unit array<double>, list int, home boolean, codes array<int>, error double"


def nearest(x: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Squared distances of each row of ``x`` to each centre."""
    return np.maximum(0, (x**2).sum(1)[:, None] - 2 * x @ centres.T + (centres**2).sum(1))


def centres_of(x: np.ndarray, count: int, rounds: int = 10) -> np.ndarray:
    """k-means from evenly spaced rows of ``x``."""
    centres = x[np.linspace(0, len(x) - 1, min(count, len(x))).astype(int)].copy()
    for _ in range(rounds):
        own = nearest(x, centres).argmin(1)
        for k in np.unique(own):
            centres[k] = x[own == k].mean(0)
    return centres


def fit(sample: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """Coarse centres, and a codebook for each subspace of the residuals."""
    coarse = centres_of(sample, LISTS)
    left = sample - coarse[nearest(sample, coarse).argmin(1)]
    return coarse, [centres_of(part, CODES) for part in np.array_split(left, min(SUBSPACES, sample.shape[1]), axis=1)]


def encode(batches: Iterator[pd.DataFrame], models: dict[int, tuple], reach: float) -> Iterator[pd.DataFrame]:
    """Each vector once for its own list, with its code, and once for every
    other list it has to search."""
    for batch in batches:
        for size, rows in batch.groupby(batch.unit.map(len)):
            coarse, books = models[size]
            x = np.stack(rows.unit.to_numpy())
            far = nearest(x, coarse)
            own = far.argmin(1)
            left = x - coarse[own]
            parts = np.array_split(left, len(books), axis=1)
            codes = np.stack([nearest(p, b).argmin(1) for p, b in zip(parts, books)], axis=1)
            coded = np.concatenate([b[c] for b, c in zip(books, codes.T)], axis=1)
            error = np.linalg.norm(left - coded, axis=1)
            between = np.sqrt(nearest(coarse, coarse))[own]
            border = (far - far[np.arange(len(x)), own][:, None]) / np.maximum(2 * between, 1e-12)
            probe = (border <= reach + 1e-6) & (between > 0)
            probe[np.arange(len(x)), own] = True
            at, lists = np.nonzero(probe)
            out = rows.iloc[at][["id", "label", "weight", "unit"]]
            yield out.assign(list=lists, home=lists == own[at], codes=list(codes[at]), error=error[at])


def search(key: tuple, group: pd.DataFrame, models: dict[int, tuple], cosine: float, reach: float) -> pd.DataFrame:
    """Links from the queries of a task to the stored vectors of its list."""
    stored_, asked = group[group.stored], group[group.asked]
    found: list[pd.DataFrame] = []
    if len(stored_):
        coarse, books = models[len(group.unit.iloc[0])]
        codes, error = np.stack(stored_.codes.to_numpy()), stored_.error.to_numpy()
        units, ids, weights = np.stack(stored_.unit.to_numpy()), stored_.id.to_numpy(), stored_.weight.to_numpy()
        for at in range(0, len(asked), 256):
            part = asked.iloc[at : at + 256]
            x = np.stack(part.unit.to_numpy())
            parts = np.array_split(x - coarse[key[1]], len(books), axis=1)
            looked_up = sum(nearest(p, b)[:, c] for p, b, c in zip(parts, books, codes.T))
            q, s = np.nonzero(np.sqrt(looked_up) <= reach + error + 1e-6)
            exact = np.einsum("ij,ij->i", x[q], units[s])
            own = part.id.to_numpy()
            linked = (exact >= cosine) & (own[q] != ids[s])
            q, s = q[linked], s[linked]
            if len(q):
                pairs = pd.DataFrame({"a": own[q], "b": ids[s], "n": weights[s]})
                found.append(pairs.groupby("a", as_index=False).agg(b=("b", "min"), n=("n", "sum")))
                # The smallest partner of each query does not connect them all.
                found.append(spanning(own[q], ids[s]))
    return pd.concat(found)[["a", "b", "n"]] if found else pd.DataFrame({"a": [], "b": [], "n": []})


def spanning(a: np.ndarray, b: np.ndarray) -> pd.DataFrame:
    """Links with n = 0 that connect what the pairs connect, one per vector."""
    parent: dict[int, int] = {}

    def top(i: int) -> int:
        while parent.setdefault(i, i) != i:
            parent[i] = parent[parent[i]]
            i = parent[i]
        return i

    for x, y in zip(a.tolist(), b.tolist()):
        x, y = top(x), top(y)
        parent[max(x, y)] = min(x, y)
    return pd.DataFrame([(i, top(i), 0) for i in parent], columns=["a", "b", "n"])


def near_vectors(rows: DataFrame, id_: str = "vec_id", vector: str = "embedding", label: str = "label", cosine: float = COSINE) -> DataFrame:
    """``id``, ``n_links`` and ``component`` of each row."""
    reach = float(np.sqrt(2 - 2 * cosine))
    wide = rows.select(F.col(id_).cast("long").alias("id"), F.col(label).cast("int").alias("label"), F.col(vector).cast("array<double>").alias("v"))
    length = F.sqrt(F.aggregate("v", F.lit(0.0), lambda s, x: s + x * x))
    finite = F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = F.coalesce(F.col("label").isNotNull() & F.col("id").isNotNull() & (F.size("v") > 0) & finite & (length > 0), F.lit(False))
    measured = wide.withColumn("length", F.when(usable, length))
    units = stored(measured.select("id", "label", F.when(F.col("length").isNotNull(), F.transform("v", lambda x: x / F.col("length"))).alias("unit")), "vectors")

    classes = units.filter("unit IS NOT NULL").groupBy("label", "unit").agg(F.min("id").alias("id"), F.count("*").alias("weight"))
    classes = stored(classes, "vector-classes")
    models = {}
    for size in [r[0] for r in classes.select(F.size("unit")).distinct().collect()]:
        chosen = classes.filter(F.size("unit") == size).orderBy(F.xxhash64("id")).limit(SAMPLE).select("unit").toPandas()
        models[size] = fit(np.stack(chosen.unit.to_numpy()))
    coded = classes.select("id", "label", "weight", "unit").mapInPandas(partial(encode, models=models, reach=reach), CODED)
    coded = stored(coded.withColumn("size", F.size("unit")), "vector-codes")

    lists = ["label", "list", "size"]
    parts = coded.groupBy(*lists).agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("parts"))
    placed = coded.join(parts, lists).withColumn("own", F.pmod(F.xxhash64("id"), F.col("parts")).cast("int"))
    every = F.sequence(F.lit(0), F.col("parts") - 1)
    # Part i of the stored vectors meets part j of the queries in task (i, j).
    as_query = placed.withColumn("i", F.explode(every)).withColumn("j", F.col("own")).withColumn("asked", F.lit(True)).withColumn("stored", F.lit(False))
    as_stored = placed.filter("home").withColumn("j", F.explode(every)).withColumn("i", F.col("own")).withColumn("asked", F.lit(False)).withColumn("stored", F.lit(True))
    find = lambda key, group: search(key, group, models, cosine, reach)
    links = as_query.unionByName(as_stored).groupBy(*lists, "i", "j").applyInPandas(find, "a bigint, b bigint, n bigint")
    links = stored(links, "vector-links")

    counts = links.groupBy(F.col("a").alias("first")).agg(F.sum("n").alias("others"))
    joined = components(links.select("a", "b")).withColumnRenamed("id", "first")
    named = classes.withColumnRenamed("id", "first").join(counts, "first", "left").join(joined, "first", "left")
    result = units.join(named, ["label", "unit"], "left")
    n_links = F.coalesce("others", F.lit(0)) + F.coalesce(F.col("weight") - 1, F.lit(0))
    return result.select("id", n_links.alias("n_links"), F.coalesce("component", "first", "id").alias("component"))


def near_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Embeddings of one label that point the same way."""
    near = near_vectors(table(spark, folder, "embeddings"))
    return near.select(F.col("id").alias("vec_id"), "n_links", F.col("component").alias("component_id"), F.coalesce(F.col("id") == F.col("component"), F.lit(True)).alias("kept"))
