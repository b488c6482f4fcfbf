"""Stays in the top listing, field types and lost snapshots against plain Python."""

import datetime as dt
import json
import os
import random
from collections import Counter, defaultdict

import pytest

from postpulse import schemas
from postpulse.operators import drift, stays
from postpulse.plans import jobs
from postpulse.session import fresh_dir
from postpulse.sources import listings as L
from postpulse.sources import messages as M
from postpulse.sources import tables as T

FOLDERS = ["sf0.01", "odd"]
START = dt.datetime(2026, 10, 5, 22)


def expected_stays(scanned):
    polls = defaultdict(lambda: defaultdict(dict))
    for r in scanned:
        if r.post_id is not None:
            posts = polls[r.subreddit][r.fetched_at]
            posts[r.post_id] = min(r.position, posts.get(r.post_id, r.position))
    for sub, by_time in polls.items():
        times = sorted(by_time)
        for post in {p for posts in by_time.values() for p in posts}:
            run = []
            for i, at in enumerate([*times, None]):
                if at is not None and post in by_time[at]:
                    run.append(at)
                elif run:
                    yield sub, post, run[0], run[-1], at, len(run), min(by_time[t][post] for t in run)
                    run = []


@pytest.mark.parametrize("folder_name", FOLDERS)
def test_stays_of_landed_listings(spark, data_root, folder_name):
    folder = os.path.join(data_root, folder_name)
    scanned = L.listing_scan(L.failed_response_filter(T.listings(spark, folder))).collect()
    want = Counter(expected_stays(scanned))
    assert want and Counter(map(tuple, jobs.top_list_stays(spark, folder).collect())) == want


def test_stays_run_on_across_days_and_stretches(spark, monkeypatch):
    monkeypatch.setattr(stays, "POLLS_AT_ONCE", 4)
    rng = random.Random(1)
    # Invented polls, one every 45 minutes; "pin" is always listed, once twice.
    rows = [("py", START + dt.timedelta(minutes=45 * i), 0, None, "pin") for i in range(90)] + [("py", START, 5, None, "pin")]
    rows += [("py", START + dt.timedelta(minutes=45 * i), rng.randrange(1, 9), None, f"p{p}") for i in range(90) for p in range(4) if rng.random() < 0.7]
    scanned = spark.createDataFrame(rows + rows[:9], "subreddit string, fetched_at timestamp, position int, kind string, post_id string")
    got = Counter(map(tuple, stays.top_list_stays(scanned).collect()))
    assert got == Counter(expected_stays(scanned.collect()))
    assert ("py", "pin", START, START + dt.timedelta(minutes=45 * 89), None, 90, 0) in got
    assert stays.top_list_stays(scanned.limit(0)).count() == 0


def json_type(value):
    if value is None:
        return "nulls"
    return {str: "texts", bool: "booleans", int: "numbers", float: "numbers", dict: "nested", list: "nested"}[type(value)]


def expected_fields(responses):
    children, found = Counter(), defaultdict(Counter)
    for r in {(r.subreddit, r.fetched_at): r for r in responses if not 400 <= r.status <= 599}.values():
        try:
            kids = json.loads(r.body)["data"]["children"]
        except (ValueError, KeyError, TypeError):
            continue
        for kid in kids if isinstance(kids, list) else []:
            if isinstance(kid, dict) and isinstance(kid.get("data"), dict):
                children[r.fetched_at.date()] += 1
                for name, value in kid["data"].items():
                    found[r.fetched_at.date(), name][json_type(value)] += 1
    for (day, name), types in found.items():
        counts = [types[t] for t in ("nulls", "texts", "numbers", "booleans", "nested")]
        yield day, name, children[day], children[day] - sum(counts), *counts


@pytest.mark.parametrize("folder_name", FOLDERS)
def test_field_types_of_landed_listings(spark, data_root, folder_name):
    folder = os.path.join(data_root, folder_name)
    want = sorted(expected_fields(T.listings(spark, folder).collect()))
    assert want and sorted(map(tuple, jobs.listing_field_drift(spark, folder).collect())) == want


def test_field_types_of_odd_children(spark):
    data = ['{"a":1,"a":"x","b c":null,"$.d":[],"":{}}', '{"a":true,"É":1e400}', '{"a":2.5}', "{}", "null", "[1]", '"a"']
    body = '{"data":{"children":[%s,3,null,{"kind":"t3"}]}}' % ",".join('{"data":%s}' % d for d in data)
    other = [(s, b) for s, b in ((200, "[]"), (200, '{"data":{"children":{}}}'), (200, "{"), (200, None), (503, body))]
    rows = [("py", START, 200, body)] * 2 + [("py", START + dt.timedelta(minutes=i), *r) for i, r in enumerate(other, 1)]
    got = {r.field: tuple(r)[2:] for r in drift.listing_field_drift(spark.createDataFrame(rows, schemas.LISTING)).collect()}
    assert got == {
        "a": (4, 1, 0, 1, 1, 1, 0), "b c": (4, 3, 1, 0, 0, 0, 0), "$.d": (4, 3, 0, 0, 0, 0, 1), "": (4, 3, 0, 0, 0, 0, 1), "É": (4, 3, 0, 0, 1, 0, 0),
    }


@pytest.mark.parametrize("folder_name", FOLDERS)
def test_lost_snapshots_are_counted_and_written(spark, data_root, folder_name):
    folder = os.path.join(data_root, folder_name)
    sources = L.listing_ingest(T.listings(spark, folder)), M.decode(T.messages(spark, folder)), T.bronze(spark, folder)
    names, stages = defaultdict(set), []
    for rows in sources:
        stages.append(set())
        for r in rows.select("post_id", "fetched_at", "subreddit").collect():
            stages[-1].add((r.post_id, r.fetched_at))
            names[r.post_id, r.fetched_at].add(r.subreddit)
    landed, logged, stored = stages
    unlogged, unstored = landed - logged - stored, logged - stored
    want = defaultdict(lambda: [0] * 6)
    for key, given in names.items():
        sub = min((s.encode() for s in given if s is not None), default=None)
        counts = want[key[1].date(), sub and sub.decode()]
        for i, part in enumerate((names, landed, logged, stored, unlogged, unstored)):
            counts[i] += key in part
    target = fresh_dir(spark, "lost")
    got = {(r.day, r.subreddit): list(r)[2:] for r in jobs.delivery_audit(spark, folder, target).collect()}
    assert got == dict(want)
    written = spark.read.parquet(target).collect()
    assert {(r.post_id, r.fetched_at) for r in written if r.missing_from == "logged"} == unlogged
    assert {(r.post_id, r.fetched_at) for r in written if r.missing_from == "stored"} == unstored
    assert len(written) == len(unlogged) + len(unstored) > 0
