"""Commit markers, compaction and whole runs: two writers at once, and runs
that die between any two steps."""

import datetime as dt
import os
from concurrent.futures import ThreadPoolExecutor

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from postpulse import schemas
from postpulse.operators import rollups
from postpulse.plans import compaction, jobs, refresh, scheduled
from postpulse.session import fresh_dir
from postpulse.sources import listings as L
from postpulse.sources import messages as M
from postpulse.sources import storage
from postpulse.sources import tables as T
from postpulse.sources.warehouse import PublishConflict, Warehouse
from tests.test_refresh import CYCLE_1, CYCLE_2, bronze_rows


def as_bag(df):
    return sorted(map(repr, df.collect()))


def test_one_of_many_publishes_a_name(spark):
    root = fresh_dir(spark, "names")
    with ThreadPoolExecutor(8) as pool:
        for k in range(5):
            won = list(pool.map(lambda i: storage.publish_text(spark, f"{root}/{k}", str(i) * 1000), range(8)))
            assert won.count(True) == 1
            assert storage.read_text(spark, f"{root}/{k}") == str(won.index(True)) * 1000
    assert storage.child_names(spark, root) == ["0", "1", "2", "3", "4"]


def test_writers_at_once_lose_no_update(spark):
    root = fresh_dir(spark, "at-once")
    Warehouse(spark, root).init()
    Warehouse(spark, root).append_bronze(bronze_rows(spark, CYCLE_1))
    refresh.refresh_cycle(Warehouse(spark, root))

    def raise_score(post):
        """Add 100 to one post's score, again and again until it is published."""
        wh = Warehouse(spark, root)
        while True:
            wh.begin()
            score = F.when(F.col("post_id") == post, F.col("score") + 100).otherwise(F.col("score"))
            try:
                return wh.publish(silver=wh.silver().withColumn("score", score))
            except PublishConflict:
                pass

    with ThreadPoolExecutor(3) as pool:
        list(pool.map(raise_score, ["a", "b", "c", "a"]))
    assert {r.post_id: r.score for r in Warehouse(spark, root).silver().collect()} == {"a": 210, "b": 120, "c": 105}


def test_init_makes_empty_layers_and_keeps_full_ones(spark, sf001):
    wh = Warehouse(spark, fresh_dir(spark, "init"))
    assert {(r.layer, r.row_count) for r in wh.init().collect()} == {("bronze", 0), ("silver", 0), ("gold", 0)}
    assert [wh.bronze().schema, wh.silver().schema, wh.gold().schema] == [schemas.BRONZE, schemas.SILVER, schemas.GOLD]
    wh.append_bronze(bronze_rows(spark, CYCLE_1))
    assert {r.layer: r.row_count for r in wh.init().collect()}["bronze"] == len(CYCLE_1)
    counts = {r.layer: r.row_count for r in jobs.warehouse_init(spark, sf001).collect()}
    assert counts == {"bronze": T.bronze(spark, sf001).count(), "silver": T.silver(spark, sf001).count(), "gold": T.gold(spark, sf001).count()}


def files_by_date(wh):
    """Files that readers see of each fetch date."""
    found = {}
    for (path,) in wh.appended_bronze().select(F.input_file_name()).distinct().collect():
        found.setdefault(path.split("fetch_date=")[1].split("/")[0], []).append(path.removeprefix("file://").removeprefix("file:"))
    return {date: sorted(paths) for date, paths in found.items()}


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_compaction_keeps_every_row(spark, data_root, name):
    bronze = T.bronze(spark, os.path.join(data_root, name))
    wh = Warehouse(spark, fresh_dir(spark, "compaction"))
    wh.append_bronze(bronze.repartition(5))
    before = files_by_date(wh)
    chosen, *others = sorted(before)
    compaction.compact(wh, [chosen, "1999-01-01"])
    after = files_by_date(wh)
    assert len(after[chosen]) < len(before[chosen]) and all(after[d] == before[d] for d in others)

    # Files small enough that a date needs several.
    compaction.compact(wh, file_bytes=20_000)
    assert as_bag(wh.bronze()) == as_bag(bronze)
    for date, paths in files_by_date(wh).items():
        assert len(paths) <= len(before[date])
        ids = sorted([pq.read_table(p, columns=["post_id"]).column(0).to_pylist() for p in paths], key=lambda i: (i[0], i[-1]))
        assert all(i == sorted(i) for i in ids)
        assert all(a[-1] <= b[0] for a, b in zip(ids, ids[1:]))
    # Nothing to do the second time.
    number = wh.newest()[0]
    compaction.compact(wh)
    assert wh.newest()[0] == number


def test_appends_during_a_compaction_are_kept(spark, monkeypatch):
    wh = Warehouse(spark, fresh_dir(spark, "race"))
    wh.append_bronze(bronze_rows(spark, CYCLE_1))
    real = compaction.fingerprint

    def append_meanwhile(rows):
        monkeypatch.setattr(compaction, "fingerprint", real)
        found = real(rows)
        Warehouse(spark, wh.root).append_bronze(bronze_rows(spark, CYCLE_2))
        return found

    monkeypatch.setattr(compaction, "fingerprint", append_meanwhile)
    with pytest.raises(PublishConflict):
        compaction.compact(wh)
    assert wh.bronze().count() == len(CYCLE_1 + CYCLE_2)
    compaction.compact(wh)
    wh.append_bronze(bronze_rows(spark, CYCLE_1))
    assert wh.bronze().count() == len(CYCLE_1 + CYCLE_2 + CYCLE_1)


def on_tables(spark, folder, label):
    return jobs.warehouse_on(spark, folder, label)


def test_scheduled_run(spark, sf0001):
    wh, responses = on_tables(spark, sf0001, "run"), T.listings(spark, sf0001)
    got = scheduled.scheduled_run(wh, responses).collect()
    posts, bronze = L.listing_union(responses).collect(), T.bronze(spark, sf0001)
    known = {(r.post_id, r.fetched_at) for r in bronze.select(*schemas.BRONZE_KEY).collect()}
    new = {(r.post_id, r.fetched_at) for r in posts} - known
    appended = [(r.post_id, r.fetched_at) for r in wh.appended_bronze().collect()]
    assert sorted(appended) == sorted(new) and new

    # The buckets of posts whose newest snapshot is new, over the whole new Silver.
    buckets = {(r.last_seen_at.replace(minute=0, second=0, microsecond=0), r.subreddit) for r in wh.silver().collect() if (r.post_id, r.last_seen_at) in new}
    want = {(r.bucket_start, r.subreddit): r for r in rollups.hourly_rollup(wh.silver()).collect()}
    assert {(r.bucket_start, r.subreddit): repr(r) for r in got} == {b: repr(want[b]) for b in buckets}
    assert M.read_published(spark, f"{wh.root}/topic").count() == len(posts)
    assert scheduled.scheduled_run(wh, responses).count() == 0
    assert wh.appended_bronze().count() == len(new)


@pytest.mark.parametrize(
    "place, step, after",
    [(L, "stage_listings", True), (M, "publish", True), (Warehouse, "commit", False), (Warehouse, "append_bronze", True), (refresh, "refresh_silver", True)],
)
def test_run_after_one_that_died(spark, sf0001, monkeypatch, place, step, after):
    wh, responses, real = on_tables(spark, sf0001, "died"), T.listings(spark, sf0001), getattr(place, step)

    def dies(*args, **kwargs):
        if after:
            real(*args, **kwargs)
        raise KeyboardInterrupt

    with monkeypatch.context() as patched, pytest.raises(KeyboardInterrupt):
        patched.setattr(place, step, dies)
        scheduled.scheduled_run(wh, responses)
    whole = on_tables(spark, sf0001, "whole")
    assert as_bag(scheduled.scheduled_run(wh, responses)) == as_bag(scheduled.scheduled_run(whole, responses))
    assert as_bag(wh.gold()) == as_bag(whole.gold())
