"""Whitening of embeddings: principal components scaled to unit variance.

Each number becomes a whole number of ``1 / steps``, so that sums over all
rows are exact in any order; a constant added to all of them changes no result. The fit sees every distinct vector once: tasks
add up products of their vectors, and only the sums, one row for each pair of
dimensions, come together. From them follow the exact scatter matrix, its
exact characteristic polynomial (tasks take some primes each), the largest
eigenvalues and their eigenvectors (see :mod:`exact_spectrum`). A second pass
over the distinct vectors measures how far the covariance of the whitened
values is from the identity, and a last one whitens every row.

Defined results: rows whose vector is null or empty, or holds null or
non-finite numbers, are dropped; vectors with equally many dimensions are
fitted and whitened among themselves; directions without variance have no
component, so equal vectors alone give no rows; deviations beyond 64 bits
become the largest long; rows with a repeated id are separate; an empty table
gives an empty result; other columns are left alone.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from decimal import Decimal
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postpulse.llm.exact_spectrum import ROOT_BITS, characteristic_residues, combined, eigenvectors, largest_roots, primes_for
from postpulse.llm.texts import stored, table
from postpulse.llm.vector_columns import stepped, usable

STEPS = 64
COMPONENTS = 16
PRIMES_A_TASK = 16
LONG = 2**63 - 1

# The sum at (i, j) in two parts that cannot overflow; j = -1 holds the sum of
# dimension i, and i = j = -1 the number of vectors.
SUMS = "size int, i int, j int, high decimal(38,0), low decimal(38,0)"
WHITENED = "id bigint, component int, n bigint, deviation bigint, whitened double, explained double"


@dataclass(frozen=True)
class Whitener:
    """The fit of the vectors of one size."""

    n: int
    sums: list[int]
    directions: np.ndarray
    variances: np.ndarray
    explained: np.ndarray

    def centred(self, x: np.ndarray) -> np.ndarray:
        """``n * x - sums``, in longs where they surely suffice."""
        small = self.n * np.abs(x.astype(float)).max(initial=0) < 2**61 and max(map(abs, self.sums)) < 2**61
        kind = "int64" if small else object
        return self.n * x.astype(kind) - np.array(self.sums, kind)

    def whiten(self, centred: np.ndarray) -> np.ndarray:
        return (centred / self.n).astype(float) @ self.directions.T / np.sqrt(self.variances)


def whole(values: np.ndarray, terms: int) -> np.ndarray:
    """``values`` as doubles if a sum of ``terms`` products stays exact in
    them, else as Python's whole numbers."""
    largest = float(np.abs(values.astype(float)).max(initial=0))
    return values.astype(float if largest**2 * terms < 2**52 else object)


def add_products(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """One task's sums over its vectors."""
    totals: dict[int, np.ndarray] = {}
    for batch in batches:
        for size, rows in batch.groupby(batch.x.map(len)):
            x = whole(np.stack(rows.x.to_numpy()), len(rows))
            # A dimension that is always 1 turns sums and count into products.
            x = np.hstack([x, np.ones((len(x), 1), x.dtype)])
            products = np.array([[int(p) for p in row] for row in x.T @ x], object)
            totals[size] = totals.get(size, 0) + products
    for size, total in totals.items():
        at = [(i, j) for i in range(size + 1) for j in range(i, size + 1)]
        values = [total[i, j] for i, j in at]
        name = lambda k: -1 if k == size else k
        yield pd.DataFrame({
            "size": size, "i": [name(i) for i, _ in at], "j": [name(j) for _, j in at],
            "high": [Decimal(v >> 64) for v in values], "low": [Decimal(v % 2**64) for v in values],
        })


def polynomial(spark: SparkSession, matrix: list[list[int]]) -> list[int]:
    """The characteristic polynomial of ``matrix``, the primes spread over tasks."""
    primes = primes_for(matrix)
    tasks = -(-len(primes) // PRIMES_A_TASK)

    def residues(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for start in range(0, len(batch), PRIMES_A_TASK):
                own = batch.prime.tolist()[start : start + PRIMES_A_TASK]
                yield pd.DataFrame({"prime": own, "residues": list(characteristic_residues(matrix, own))})

    spread = spark.range(0, len(primes), 1, tasks).select(F.get(F.lit(primes), F.col("id").cast("int")).alias("prime"))
    found = spread.mapInPandas(residues, "prime bigint, residues array<bigint>").toPandas()
    return combined(np.stack(found.residues.to_numpy()), found.prime.tolist())


def fit(distinct: DataFrame, components: int = COMPONENTS) -> dict[int, Whitener]:
    """A whitener for each size of vector in ``distinct`` (x), whose rows differ."""
    sums = distinct.mapInPandas(add_products, SUMS).groupBy("size", "i", "j").agg(F.sum("high").alias("high"), F.sum("low").alias("low"))
    totals: dict[int, dict[tuple[int, int], int]] = {}
    for r in sums.collect():
        totals.setdefault(r.size, {})[r.i, r.j] = (int(r.high) << 64) + int(r.low)
    whiteners = {}
    for size, total in totals.items():
        n, added = total[-1, -1], [total[i, -1] for i in range(size)]
        scatter = [[n * total[min(i, j), max(i, j)] - added[i] * added[j] for j in range(size)] for i in range(size)]
        trace = sum(scatter[i][i] for i in range(size))
        if trace:
            roots = largest_roots(polynomial(distinct.sparkSession, scatter), components)
            variances = np.array([r / (n * n << ROOT_BITS) for r in roots])
            whiteners[size] = Whitener(n, added, eigenvectors(scatter, roots), variances, np.array([r / (trace << ROOT_BITS) for r in roots]))
    return whiteners


def largest_error(distinct: DataFrame, whiteners: dict[int, Whitener]) -> float:
    """How far the covariance of the whitened ``distinct`` is from the identity."""

    def products(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for size, rows in batch.groupby(batch.x.map(len)):
                if fitted := whiteners.get(size):
                    w = fitted.whiten(fitted.centred(np.stack(rows.x.to_numpy())))
                    i, j = np.indices((w.shape[1], w.shape[1])).reshape(2, -1)
                    yield pd.DataFrame({"size": size, "i": i, "j": j, "share": (w.T @ w / fitted.n).ravel()})

    covariance = distinct.mapInPandas(products, "size int, i int, j int, share double").groupBy("size", "i", "j").agg(F.sum("share").alias("c"))
    apart = F.abs(F.col("c") - F.when(F.col("i") == F.col("j"), 1.0).otherwise(0.0))
    return covariance.agg(F.coalesce(F.max(apart), F.lit(0.0))).first()[0]


def whiten_rows(batches: Iterator[pd.DataFrame], whiteners: dict[int, Whitener]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for size, rows in batch.groupby(batch.x.map(len)):
            if fitted := whiteners.get(size):
                centred = fitted.centred(np.stack(rows.x.to_numpy()))
                wide = float(np.abs(centred.astype(float)).max()) ** 2 * size >= 2**62
                squares = ((centred.astype(object) if wide else centred) ** 2).sum(axis=1)
                whitened, count = fitted.whiten(centred), len(fitted.variances)
                yield pd.DataFrame({
                    "id": np.repeat(rows.id.to_numpy(), count),
                    "component": np.tile(np.arange(1, count + 1), len(rows)),
                    "n": fitted.n,
                    "deviation": np.repeat([min(int(s), LONG) for s in squares], count),
                    "whitened": whitened.ravel(),
                    "explained": np.tile(fitted.explained, len(rows)),
                })


def whiten(rows: DataFrame, id_: str = "vec_id", vector: str = "embedding", steps: int = STEPS, components: int = COMPONENTS) -> DataFrame:
    """One row per vector and component: ``id``, ``component``, ``n``,
    ``deviation``, ``whitened``, ``explained`` and ``identity_error``."""
    wide = rows.select(F.col(id_).cast("long").alias("id"), F.col(vector).cast("array<double>").alias("v"))
    numbers = wide.filter(usable(F.col("v"))).select("id", stepped(F.col("v"), steps).alias("x"))
    distinct = stored(numbers.select("x").distinct(), "distinct-vectors")
    whiteners = fit(distinct, components)
    error = largest_error(distinct, whiteners)
    return numbers.mapInPandas(partial(whiten_rows, whiteners=whiteners), WHITENED).withColumn("identity_error", F.lit(error))


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The sixteen strongest components of every embedding, each of unit variance."""
    return whiten(table(spark, folder, "embeddings")).withColumnRenamed("id", "vec_id")
