"""Exact product search and whitening against brute force on rows made up here."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from postpulse.llm import top_products as search
from postpulse.llm.exact_spectrum import characteristic_residues, combined, largest_roots, primes_for
from postpulse.llm.whitening import whiten

NAN, INF = float("nan"), float("inf")


def best_of(rows, asks, k, steps):
    whole = {i: [math.floor(steps * x) for x in v] for i, v in rows if v and all(x is not None and math.isfinite(x) for x in v)}
    limit = lambda s: max(-(2**63), min(2**63 - 1, s))
    for i, q in whole.items():
        if asks(i):
            found = sorted((-limit(sum(a * b for a, b in zip(q, v))), j) for j, v in whole.items() if j != i and len(v) == len(q))
            yield from ((i, rank, j, -score) for rank, (score, j) in enumerate(found[:k], 1))


@pytest.mark.parametrize("spread", [0.0, 0.3, 2.0])
def test_top_products_equal_brute_force(spark, spread):
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(20, 8))
    rows = []
    for i in range(1500):
        v = centres[i % 20] + rng.normal(size=8) * 0.1
        rows.append((i, (v / np.linalg.norm(v) * np.exp(spread * rng.normal())).tolist()))
    rows += [(1600, None), (1610, []), (1620, [NAN] * 8), (1630, [INF] * 8), (1640, [None] * 8), (1650, [0.0] * 8), (1660, [1.0, 2.0]), (1670, [3.0, -1.0])]
    rows += [(1680 + i, rows[i][1]) for i in range(5)]
    frame = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>").withColumn("score", F.lit(1))
    found = search.top_products(frame, F.col("vec_id") % 10 == 0, k=7, group_rows=400)
    assert sorted(map(tuple, found.collect())) == sorted(best_of(rows, lambda i: i % 10 == 0, 7, search.STEPS))


def test_top_products_of_huge_numbers(spark):
    rows = [(0, [1e300, 1.0]), (10, [1e300, -1.0]), (1, [-1e300, 0.0]), (2, [3e12, 5.0]), (3, [1.0, 1.0])]
    rows = [(i, [max(-(2.0**52), min(2.0**52, x)) for x in v]) for i, v in rows]
    frame = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>")
    found = search.top_products(frame, F.col("vec_id") % 10 == 0)
    assert sorted(map(tuple, found.collect())) == sorted(best_of(rows, lambda i: i % 10 == 0, 10, search.STEPS))
    assert search.top_products(frame.limit(0), F.lit(True)).count() == 0


def test_coordinates_keep_every_vector_within_reach():
    rng = np.random.default_rng(6)
    directions = rng.normal(size=(4000, 3))
    directions /= np.linalg.norm(directions, axis=1)[:, None]
    for query in directions[:50]:
        for cosine in (-0.5, 0.3, 0.9):
            kept = set(search.within_coordinates(query, cosine, directions).tolist())
            assert kept >= set(np.flatnonzero(directions @ query >= cosine).tolist())


def test_polynomial_and_roots_are_exact():
    matrix = [[2, 0, 0, 0], [0, 2, 0, 0], [0, 0, 5, 0], [0, 0, 0, 0]]
    primes = primes_for(matrix)
    coefficients = combined(characteristic_residues(matrix, primes), primes)
    assert coefficients == [0, -20, 24, -9, 1]
    assert largest_roots(coefficients, 16) == [5 << 64, 2 << 64, 2 << 64]


def test_whitening(spark):
    rng = np.random.default_rng(7)
    mixed = rng.normal(size=(300, 20)) @ rng.normal(size=(20, 20))
    mixed[:, 19] = mixed[:, 18]
    rows = [(i, v.tolist()) for i, v in enumerate(mixed)] + [(300, mixed[0].tolist()), (301, mixed[0].tolist())]
    rows += [(400, None), (401, []), (402, [NAN] * 20), (403, [None] * 20), (404, [1.0]), (405, [1.0])]
    frame = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>").withColumn("component", F.lit(9))
    got = whiten(frame).toPandas()
    x = np.floor(64 * mixed)
    values, vectors = np.linalg.eigh(np.cov(x.T, bias=True))
    assert len(got) == 302 * 16 and set(got.n) == {300}
    table = got.pivot(index="id", columns="component", values="whitened").to_numpy()
    want = (x - x.mean(0)) @ vectors[:, ::-1][:, :16] / np.sqrt(values[::-1][:16])
    signs = np.sign((table[:300] * want).sum(0))
    assert np.abs(table[:300] * signs - want).max() < 1e-8
    assert (table[300] == table[0]).all() and (table[301] == table[0]).all()
    explained = got.drop_duplicates("component").sort_values("component").explained.to_numpy()
    assert np.allclose(explained, values[::-1][:16] / values.sum(), rtol=1e-9)
    deviation = ((300 * x - x.sum(0)).astype(object) ** 2).sum(1)
    assert got[got.component == 1].sort_values("id").deviation.tolist()[:300] == [int(d) for d in deviation]
    assert got.identity_error.nunique() == 1 and got.identity_error[0] < 1e-9


def test_whitening_of_few_or_huge_rows(spark):
    frame = spark.createDataFrame([(1, [2.0**55, 1.0]), (2, [0.0, 3.0]), (3, [-(2.0**55), 0.5])], "vec_id int, embedding array<double>")
    got = whiten(frame).collect()
    assert len(got) == 6 and got[0].identity_error < 1e-6 and max(r.deviation for r in got) == 2**63 - 1
    assert whiten(frame.limit(1)).count() == whiten(frame.limit(0)).count() == 0
