"""Surges, score forecasts and rising terms against plain Python."""

import datetime as dt
import os
import random
import re
import unicodedata
from collections import Counter
from fractions import Fraction
from statistics import median

import duckdb
import pytest
from pyspark.sql import functions as F

from postpulse import schemas
from postpulse.operators import forecasts, surges, terms
from postpulse.plans import jobs
from postpulse.session import fresh_dir
from postpulse.sources import messages as M
from postpulse.sources import tables as T
from postpulse.streaming import ingest
from tests.test_streaming import LogFolder

START = dt.datetime(2026, 10, 5)
SNAPSHOTS = "post_id string, subreddit string, title string, fetched_at timestamp, score int"


def histories(seed, posts=30):
    """Invented snapshots: some minutes apart, some at equal distances of an hour."""
    rng = random.Random(seed)
    for p in range(posts):
        at, score = START + dt.timedelta(minutes=rng.randrange(2000)), rng.randrange(50)
        for k in range(rng.randrange(1, 40)):
            yield f"p{p}", "py", f"title {k}", at, None if rng.random() < 0.05 else score
            at += dt.timedelta(minutes=rng.choice([1, 15, 30, 60, 61, 400]), microseconds=rng.choice([0, 1]))
            score += rng.choice([-5, 0, 20, 60, 100])


def first_surges(rows, min_gain=100, minutes=60):
    found = {}
    for post, sub, title, at, score in rows:
        past = [s for p, _, _, t, s in rows if p == post and s is not None and dt.timedelta(0) < at - t <= dt.timedelta(minutes=minutes)]
        if score is not None and past and score - min(past) >= min_gain and (post not in found or at < found[post][2]):
            found[post] = (sub, title, at, score, score - min(past))
    return {(post, *rest) for post, rest in found.items()}


def test_surges_equal_brute_force(spark):
    rows = list(histories(1))
    frame = spark.createDataFrame(rows, SNAPSHOTS)
    for min_gain, minutes in ((100, 60), (1, 15), (300, 600)):
        want = first_surges(rows, min_gain, minutes)
        assert want == set(map(tuple, surges.first_surges(surges.surging_snapshots(frame, min_gain, minutes)).collect()))
        assert want


def as_messages(spark, rows, first_offset):
    """Snapshots as accepted messages of one log partition."""
    blank = {f.name: F.lit(None).cast(f.dataType) for f in schemas.BRONZE}
    full = spark.createDataFrame(rows, SNAPSHOTS)
    full = full.select(*[F.col(c) if c in full.columns else blank[c].alias(c) for c in schemas.BRONZE_COLUMNS])
    encoded = M.encode(full).select("key", "value").collect()
    return spark.createDataFrame(
        [(r.key, r.value, "posts", 0, first_offset + i, START, 0) for i, r in enumerate(encoded)], schemas.MESSAGE
    )


def test_alerts_do_not_depend_on_the_order_of_arrival(spark):
    rows = list(histories(2))
    want = first_surges(rows)
    random.Random(3).shuffle(rows)
    alerts = ingest.SurgeAlerts(fresh_dir(spark, "alerts"))
    batches = [as_messages(spark, rows[i::4], i * 10_000) for i in range(4)]
    for epoch, batch in enumerate(batches):
        alerts(batch, epoch)
    assert set(map(tuple, alerts.read(spark).collect())) == want
    stored = spark.read.parquet(alerts.alerts).count()
    # A batch delivered again repeats neither a snapshot nor an alert.
    alerts(batches[1], 1)
    assert spark.read.parquet(alerts.alerts).count() == stored
    assert set(map(tuple, alerts.read(spark).collect())) == want


def test_alert_stream_resumes(spark, sf001):
    log = LogFolder(spark, sf001, 3).land(1)
    work = fresh_dir(spark, "alert-stream")
    alerts = ingest.SurgeAlerts(work, min_gain=20)
    for landed in (1, 3):
        log.land(landed)
        ingest.surge_alert_stream(ingest.message_source(spark, log.path, max_per_trigger=1), alerts, f"{work}/checkpoint")
    got = sorted((r.post_id, r.alert_at, r.title, r.score, r.gain) for r in alerts.read(spark).collect())
    firsts = M.first_arrivals(M.decode(T.messages(spark, sf001))).select("post_id", "subreddit", "title", "fetched_at", "score")
    snapshots = firsts.toPandas()
    con = duckdb.connect()
    con.register("snapshots", snapshots)
    want = con.execute(surges.FIRST_SURGES_SQL.replace(f">= {surges.MIN_GAIN}", ">= 20")).fetchall()
    assert got == sorted((p, at, title, score, gain) for p, _, title, at, score, gain in want)
    assert got


def test_forecast_halves_the_error_of_no_growth(spark, data_root):
    rows = jobs.score_forecast(spark, os.path.join(data_root, "sf0.1")).where("actual IS NOT NULL").collect()
    assert len(rows) >= 500
    assert median(abs(r.forecast - r.actual) for r in rows) <= 0.75 * median(abs(r.score - r.actual) for r in rows)


def test_forecast_rows_and_what_they_depend_on(spark, sf001):
    bronze = T.bronze(spark, sf001)
    cutoff = dt.datetime(2026, 10, 16)
    got = {(r.post_id, r.fetched_at): r for r in forecasts.score_forecast(bronze, cutoff).collect()}
    lowest = {}
    for r in bronze.where("score IS NOT NULL").select("post_id", "fetched_at", "score").collect():
        lowest.setdefault(r.post_id, {}).setdefault(r.fetched_at, []).append(r.score)
    want = {}
    for post, snaps in lowest.items():
        for at in snaps:
            if at >= cutoff:
                later = [t for t in snaps if dt.timedelta(hours=1) <= t - at <= dt.timedelta(hours=2)]
                want[post, at] = (min(snaps[at]), min(snaps[min(later)]) if later else None)
    assert {k: (r.score, r.actual) for k, r in got.items()} == want
    # Other posts' rows from the cutoff on teach nothing.
    some = sorted({p for p, _ in want})[:40]
    changed = bronze.withColumn("score", F.when((F.col("fetched_at") >= cutoff) & ~F.col("post_id").isin(some), 9999).otherwise(F.col("score")))
    again = {(r.post_id, r.fetched_at): r.forecast for r in forecasts.score_forecast(changed, cutoff).collect()}
    assert all(again[k] == got[k].forecast for k in got if k[0] in some)
    assert forecasts.score_forecast(bronze.limit(0), cutoff).count() == 0


def rising_terms(posts, limit):
    found = lambda title: set(re.findall(r"[^\W_][^\W_]*", "".join(c if unicodedata.category(c)[0] in "LM" or unicodedata.category(c) == "Nd" else " " for c in title.lower())))
    for day, sub in {(d, s) for d, s, _ in posts}:
        own = [found(t) for d, s, t in posts if (d, s) == (day, sub)]
        before = [found(t) for d, s, t in posts if s == sub and 1 <= (day - d).days <= 7]
        if before:
            now, past = Counter(w for t in own for w in t), Counter(w for t in before for w in t)
            rise = {w: Fraction(n, len(own)) - Fraction(past[w], len(before)) for w, n in now.items()}
            ranked = sorted((-r, w.encode()) for w, r in rise.items() if r > 0)[:limit]
            yield from ((day, sub, i, w.decode(), now[w.decode()], past[w.decode()]) for i, (_, w) in enumerate(ranked, 1))


def test_rising_terms_equal_brute_force(spark):
    rng = random.Random(6)
    words = ["Rust", "rust", "PY3", "été", "日本", "café", "a_b", "!!", "x-ray", "٣٤", "Straße", "b", "c", "d"]
    # The second community has days without posts, and one gap of over a week.
    days = {"py": range(12), "rare": [0, 1, 3, 14, 20]}
    posts = [(START.date() + dt.timedelta(days=d), sub, " ".join(rng.choices(words, k=rng.randrange(5)))) for sub, ds in days.items() for d in ds for _ in range(rng.randrange(1, 9))]
    rows = [(sub, title, dt.datetime.combine(day, dt.time(rng.randrange(24), 59))) for day, sub, title in posts] + [("py", "no time", None)]
    frame = spark.createDataFrame(rows, "subreddit string, title string, created_utc timestamp")
    got = terms.trending_terms(frame, 5).collect()
    assert sorted(tuple(r)[:6] for r in got) == sorted(rising_terms(posts, 5))
    with pytest.raises(ValueError):
        terms.trending_terms(frame, 0)
