"""Refresh cycles: a two-cycle history, idempotence, and the history replay
checked against literally running every 15-minute cycle."""

import datetime as dt
import statistics

import pyarrow.parquet as pq
import pytest

from postpulse import schemas
from postpulse.functions import rules
from postpulse.operators import merges, rollups, snapshots
from postpulse.plans import refresh
from postpulse.session import fresh_dir
from postpulse.sources import messages as M
from postpulse.sources.warehouse import Warehouse

DAY = dt.datetime(2026, 10, 5)


def at(hh, mm):
    return DAY.replace(hour=hh, minute=mm)


def bronze_rows(spark, rows):
    full = [
        (pid, sub, title, "u", score, comments, 0.9, f"/r/{pid}", "", False, False, "d", None, DAY, fetched)
        for pid, sub, title, score, comments, fetched in rows
    ]
    return spark.createDataFrame(full, schemas.BRONZE)


CYCLE_1 = [
    ("a", "py", "I shipped a dbt plugin", 10, 1, at(10, 45)),
    ("b", "py", "Debugging Airflow", 20, 3, at(10, 45)),
    ("c", "ml", "Which editor?", 5, 0, at(10, 45)),
]
CYCLE_2 = [
    ("a", "py", "Great tool but broken", 40, 5, at(11, 0)),
    ("c", "ml", "Which editor?", 7, 2, at(11, 0)),
    ("d", "py", "LAUNCH day", 1, 0, at(11, 0)),
    ("b", "py", "Debugging Airflow", 999, 3, at(10, 45)),
    ("b", "py", "Debugging Airflow", 2, 0, at(10, 30)),
]


def test_two_cycle_history(spark):
    wh = Warehouse(spark, fresh_dir(spark, "two-cycle"))
    wh.init()
    wh.append_bronze(bronze_rows(spark, CYCLE_1))
    refresh.refresh_cycle(wh)
    gold_1 = {(r.bucket_start, r.subreddit): r for r in wh.gold().collect()}
    py_1 = gold_1[(at(10, 0), "py")]
    assert (py_1.post_count, py_1.avg_score, py_1.median_score, py_1.avg_comments, py_1.pct_positive) == (2, 15.0, 15.0, 2.0, 0.5)

    incoming = bronze_rows(spark, CYCLE_2).withColumn("partition", M.F.lit(0)).withColumn(
        "offset", M.F.monotonically_increasing_id()
    )
    wh.append_bronze(M.new_snapshots(incoming, wh.bronze()).select(*schemas.BRONZE_COLUMNS))
    assert wh.bronze().count() == 7
    refresh.refresh_cycle(wh)

    silver = {r.post_id: r for r in wh.silver().collect()}
    assert {k: (v.title, v.score, v.num_comments, v.sentiment, v.topic_tag, v.last_seen_at) for k, v in silver.items()} == {
        "a": ("I shipped a dbt plugin", 40, 5, "positive", "showcase", at(11, 0)),
        "b": ("Debugging Airflow", 20, 3, "negative", "tooling", at(10, 45)),
        "c": ("Which editor?", 7, 2, "neutral", "question", at(11, 0)),
        "d": ("LAUNCH day", 1, 0, "positive", "news", at(11, 0)),
    }
    gold = {
        (r.bucket_start, r.subreddit): (r.post_count, r.avg_score, r.median_score, r.avg_comments, r.pct_positive)
        for r in wh.gold().collect()
    }
    assert gold == {
        (at(10, 0), "py"): (1, 20.0, 20.0, 3.0, 0.0),
        (at(10, 0), "ml"): (1, 5.0, 5.0, 0.0, 0.0),
        (at(11, 0), "py"): (2, 20.5, 20.5, 2.5, 1.0),
        (at(11, 0), "ml"): (1, 7.0, 7.0, 2.0, 0.0),
    }
    assert sum(v[0] for v in gold.values()) == 5

    before = (sorted(wh.silver().collect()), sorted(wh.gold().collect()))
    refresh.refresh_cycle(wh)
    assert (sorted(wh.silver().collect()), sorted(wh.gold().collect())) == before


def test_second_writer_from_the_same_version_fails(spark):
    root = fresh_dir(spark, "writers")
    first, second = Warehouse(spark, root), Warehouse(spark, root)
    first.init()
    silver = second.silver()
    refresh.refresh_cycle(first)
    with pytest.raises(RuntimeError, match="another job"):
        second.publish(silver=silver)
    second.begin()
    second.publish(silver=second.silver())


def test_refresh_runs_after_one_that_died(spark):
    wh = Warehouse(spark, fresh_dir(spark, "dead"))
    wh.init()

    def dies(fresh):
        raise KeyboardInterrupt

    with pytest.raises(KeyboardInterrupt):
        wh.publish(silver=wh.silver(), gold=dies)
    refresh.refresh_cycle(Warehouse(spark, wh.root))


def _none_low(v):
    return (v is not None, v if v is not None else 0)


def brute_force_replay(rows, minutes=15):
    """Run every refresh cycle literally: at each quarter-hour boundary,
    merge the newest stored snapshot of each post into Silver, tag, roll up,
    upsert Gold."""
    step = dt.timedelta(minutes=minutes)
    first = min(r["fetched_at"] for r in rows)
    last = max(r["fetched_at"] for r in rows)
    t = dt.datetime(first.year, first.month, first.day, first.hour) + step
    while t <= first:
        t += step
    silver, gold = {}, {}
    ordered = sorted(rows, key=lambda r: r["fetched_at"])
    seen = 0
    while True:
        while seen < len(ordered) and ordered[seen]["fetched_at"] < t:
            seen += 1
        latest = {}
        for r in ordered[:seen]:
            key = (r["fetched_at"], _none_low(r["subreddit"]), _none_low(r["title"]),
                   _none_low(r["score"]), _none_low(r["num_comments"]))
            if r["post_id"] not in latest or key > latest[r["post_id"]][0]:
                latest[r["post_id"]] = (key, r)
        for pid, (_, r) in latest.items():
            if pid in silver:
                silver[pid].update(score=r["score"], num_comments=r["num_comments"], last_seen_at=r["fetched_at"])
            elif r["subreddit"] is not None and r["title"] is not None:
                silver[pid] = dict(subreddit=r["subreddit"], title=r["title"], score=r["score"],
                                   num_comments=r["num_comments"], last_seen_at=r["fetched_at"])
        buckets = {}
        for p in silver.values():
            hour = p["last_seen_at"].replace(minute=0, second=0, microsecond=0)
            buckets.setdefault((hour, p["subreddit"]), []).append(p)
        for key, posts in buckets.items():
            scores = [p["score"] for p in posts if p["score"] is not None]
            comments = [p["num_comments"] for p in posts if p["num_comments"] is not None]
            positive = [_python_sentiment(p["title"]) == "positive" for p in posts]
            gold[key] = (
                len(posts),
                sum(scores) / len(scores) if scores else None,
                float(statistics.median(scores)) if scores else None,
                sum(comments) / len(comments) if comments else None,
                sum(positive) / len(posts),
            )
        if t > last:
            return gold
        t += step


def _python_sentiment(title):
    text = (title or "").lower()
    if any(h in text for h in rules.NEGATIVE_HINTS):
        return "negative"
    if any(h in text for h in rules.POSITIVE_HINTS):
        return "positive"
    return "neutral"


def _compare(spark_gold, expected):
    got = {
        (r.bucket_start, r.subreddit): (r.post_count, r.avg_score, r.median_score, r.avg_comments, r.pct_positive)
        for r in spark_gold.collect()
    }
    assert set(got) == set(expected)
    for key, want in expected.items():
        have = got[key]
        assert have[0] == want[0], key
        for h, w in zip(have[1:], want[1:]):
            assert (h is None and w is None) or abs(h - w) < 1e-9, (key, have, want)


def test_history_replay_on_built_rows(spark):
    rows = CYCLE_1 + CYCLE_2[:3] + [
        ("a", "py", None, 50, 6, at(12, 5)),
        ("e", None, "orphan", 3, 0, at(12, 10)),
        ("e", "ml", "thanks all", 4, None, at(12, 20)),
        ("b", "py", "Debugging Airflow", None, 3, at(13, 59)),
    ]
    df = bronze_rows(spark, rows)
    expected = brute_force_replay([r.asDict() for r in df.collect()])
    _compare(refresh.gold_history_replay(df), expected)


def test_history_replay_matches_literal_cycles(spark, sf0001):
    path = f"{sf0001}/bronze_snapshots.parquet"
    rows = pq.read_table(path).to_pylist()
    for r in rows:
        for c in ("fetched_at", "created_utc"):
            if r[c] is not None:
                r[c] = r[c].replace(tzinfo=None)
    expected = brute_force_replay(rows)
    _compare(refresh.gold_history_replay(spark.read.schema(schemas.BRONZE).parquet(path)), expected)


def test_silver_upsert_updates_only_moving_measures(spark):
    silver = spark.createDataFrame(
        [("a", "py", "old title", "u", 1, 1, 0.1, "d", "neutral", "news", DAY, at(9, 0)),
         ("z", "py", "untouched", "u", 1, 1, 0.1, "d", None, None, DAY, at(9, 0))],
        schemas.SILVER,
    )
    latest = snapshots.latest_snapshot(bronze_rows(spark, [
        ("a", "ml", "new title", None, 4, at(10, 0)),
        ("n", "py", None, 1, 1, at(10, 0)),
        ("m", "py", "new post", 2, 2, at(10, 0)),
    ]))
    out = {r.post_id: r for r in merges.silver_upsert(silver, latest).collect()}
    assert sorted(out) == ["a", "m", "z"]
    a = out["a"]
    assert (a.subreddit, a.title, a.score, a.num_comments, a.sentiment, a.last_seen_at) == (
        "py", "old title", None, 4, "neutral", at(10, 0))
    assert out["m"].sentiment is None and out["z"].title == "untouched"
    guarded = {r.post_id: r for r in merges.silver_upsert(
        silver.withColumn("last_seen_at", M.F.lit(at(11, 0))), latest, only_newer=True).collect()}
    assert guarded["a"].score == 1


def test_gold_upsert_keeps_frozen_buckets(spark):
    gold = spark.createDataFrame(
        [(at(9, 0), "py", 3, 1.0, 1.0, 1.0, 0.0), (at(10, 0), "py", 9, 9.0, 9.0, 9.0, 1.0)], schemas.GOLD
    )
    silver = spark.createDataFrame(
        [("a", "py", "t", "u", 4, 2, 0.5, "d", "positive", "x", DAY, at(10, 30))], schemas.SILVER
    )
    out = {(r.bucket_start, r.post_count) for r in merges.gold_upsert(gold, rollups.hourly_rollup(silver)).collect()}
    assert out == {(at(9, 0), 3), (at(10, 0), 1)}
