"""Streaming jobs over a file-backed message log: restart from the
checkpoint, replayed batches, and late snapshots."""

import datetime as dt
import os

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from postpulse import schemas
from postpulse.operators import rollups
from postpulse.plans import refresh
from postpulse.session import fresh_dir
from postpulse.sources import messages as M
from postpulse.sources import tables as T
from postpulse.sources.warehouse import Warehouse
from postpulse.streaming import ingest


class LogFolder:
    """The message log cut into ``parts`` files in arrival order, landed in a
    folder one file at a time, as a topic's segments arrive."""

    def __init__(self, spark, folder, parts):
        self.path = fresh_dir(spark, "log").removeprefix("file:")
        os.makedirs(self.path)
        table = pq.read_table(os.path.join(folder, "post_messages.parquet"))
        table = table.sort_by([("partition", "ascending"), ("offset", "ascending")])
        size = (table.num_rows + parts - 1) // parts
        self.slices = [table.slice(i * size, size) for i in range(parts)]
        self.paths = []

    def land(self, upto):
        while len(self.paths) < upto:
            path = os.path.join(self.path, f"part-{len(self.paths):03d}.parquet")
            pq.write_table(self.slices[len(self.paths)], path)
            self.paths.append(path)
        return self


def split_log(spark, folder, parts):
    log = LogFolder(spark, folder, parts).land(parts)
    return log.path, log.paths


def expected_new_keys(spark, folder):
    decoded = M.decode(T.messages(spark, folder))
    return {(r.post_id, r.fetched_at) for r in M.new_snapshots(decoded, T.bronze(spark, folder)).collect()}


def test_ingest_survives_restart_and_replay(spark, sf001):
    log = LogFolder(spark, sf001, 4).land(2)
    source = log.path
    wh = Warehouse(spark, fresh_dir(spark, "ingest"), attached={"bronze": T.table_path(sf001, T.BRONZE)})
    ck, quarantine = f"{wh.root}/_checkpoint", f"{wh.root}/_quarantine"
    ingest.bronze_ingest_stream(ingest.message_source(spark, source, max_per_trigger=1), wh, ck, quarantine)
    first_run = wh.appended_bronze().count()
    log.land(4)
    ingest.bronze_ingest_stream(ingest.message_source(spark, source, max_per_trigger=1), wh, ck, quarantine)
    appended = wh.appended_bronze()
    keys = [(r.post_id, r.fetched_at) for r in appended.select("post_id", "fetched_at").collect()]
    assert 0 < first_run < len(keys)
    assert len(keys) == len(set(keys))
    assert set(keys) == expected_new_keys(spark, sf001)

    # A batch delivered again (as after a failure before the commit) adds nothing.
    writer = ingest.BronzeIngest(wh, quarantine)
    writer(spark.read.schema(schemas.MESSAGE).parquet(log.paths[0]), 0)
    assert wh.appended_bronze().count() == len(keys)
    rejected = spark.read.parquet(quarantine).count()
    assert rejected == M.rejects(T.messages(spark, sf001)).count()


def test_micro_batch_adds_one_small_file_per_date(spark, sf001):
    wh = Warehouse(spark, fresh_dir(spark, "files"))
    ingest.bronze_ingest_stream(
        ingest.message_source(spark, split_log(spark, sf001, 4)[0]), wh, f"{wh.root}/_checkpoint", f"{wh.root}/_quarantine"
    )
    stored = wh.appended_bronze().select(F.to_date("fetched_at").alias("day"), F.input_file_name().alias("file"))
    files = {r.day: r.n for r in stored.groupBy("day").agg(F.count_distinct("file").alias("n")).collect()}
    assert len(files) > 1 and set(files.values()) == {1}


def test_log_in_one_file_is_decoded_by_several_tasks(spark, sf001):
    wh = Warehouse(spark, fresh_dir(spark, "spread"))
    batch = spark.read.schema(schemas.MESSAGE).parquet(split_log(spark, sf001, 1)[0]).coalesce(1)
    ingest.BronzeIngest(wh, f"{wh.root}/_quarantine")(batch, 0)
    rejected = spark.read.parquet(f"{wh.root}/_quarantine").select(F.input_file_name()).distinct()
    assert rejected.count() > 1


def test_late_snapshot_is_kept_and_late_copy_dropped(spark):
    wh = Warehouse(spark, fresh_dir(spark, "late"))
    writer = ingest.BronzeIngest(wh, f"{wh.root}/_quarantine")
    row = ("p", "py", "t", "u", 1, 1, 0.5, "", "", False, False, "", None, None, dt.datetime(2026, 10, 20, 8))
    early = spark.createDataFrame([row], schemas.BRONZE)
    encoded = M.encode(early).select("key", "value")

    def batch(offset, value_df):
        return value_df.select(
            "key", "value", F.lit("posts").alias("topic"), F.lit(0).alias("partition"),
            F.lit(offset).cast("bigint").alias("offset"), F.lit(dt.datetime(2026, 10, 25)).alias("timestamp"),
            F.lit(0).alias("timestampType"),
        )

    writer(batch(0, encoded), 0)
    late = spark.createDataFrame([row[:-1] + (dt.datetime(2026, 10, 1, 8),)], schemas.BRONZE)
    writer(batch(1, M.encode(late).select("key", "value")), 1)
    writer(batch(2, encoded), 2)
    got = sorted(r.fetched_at for r in wh.appended_bronze().collect())
    assert got == [dt.datetime(2026, 10, 1, 8), dt.datetime(2026, 10, 20, 8)]


def test_stream_refresh_keeps_newest_measures(spark, sf001):
    source, _ = split_log(spark, sf001, 3)
    attached = {n: T.table_path(sf001, t) for n, t in (("bronze", T.BRONZE), ("silver", T.SILVER), ("gold", T.GOLD))}
    wh = Warehouse(spark, fresh_dir(spark, "refresh"), attached=attached)
    ingest.bronze_ingest_stream(
        ingest.message_source(spark, source, max_per_trigger=1), wh,
        f"{wh.root}/_checkpoint", f"{wh.root}/_quarantine", refresh_layers=True,
    )
    silver = {r.post_id: r for r in wh.silver().collect()}
    stored = wh.bronze()
    newest = {r.post_id: r.fetched_at for r in stored.groupBy("post_id").agg(F.max("fetched_at").alias("fetched_at")).collect()}
    original = {r.post_id: r.last_seen_at for r in T.silver(spark, sf001).collect()}
    touched = {r.post_id for r in M.decode(T.messages(spark, sf001)).select("post_id").distinct().collect()}
    for pid in touched:
        if pid in silver:
            want = max(t for t in (newest.get(pid), original.get(pid)) if t is not None)
            assert silver[pid].last_seen_at == want, pid
    assert silver.keys() >= original.keys()
    assert wh.silver().where("sentiment IS NULL OR topic_tag IS NULL").count() == 0


def test_snapshot_dedup_stream_restarts_without_double_counting(spark, sf001):
    log = LogFolder(spark, sf001, 3).land(2)
    source = log.path
    work = fresh_dir(spark, "dedup")
    ingest.snapshot_dedup_stream(ingest.message_source(spark, source), f"{work}/t", f"{work}/ck")
    log.land(3)
    ingest.snapshot_dedup_stream(ingest.message_source(spark, source), f"{work}/t", f"{work}/ck")
    got = ingest.SnapshotDedup(f"{work}/t").read(spark)
    firsts = M.first_arrivals(M.decode(T.messages(spark, sf001)), ["post_id", "fetched_at", "subreddit", "score", "num_comments"])
    want = sorted(firsts.select(*ingest.DEDUP_COLUMNS).collect())
    assert sorted(got.select(*ingest.DEDUP_COLUMNS).collect()) == want
    rate = ingest.snapshot_rate(got)
    assert rate.agg(F.sum("snapshots")).first()[0] == len(want)


def test_stream_refresh_matches_newest_snapshots(spark, sf001):
    """Brute force: each post's newest snapshot over stored Bronze plus the
    accepted stream, where newer than its Silver row."""
    from postpulse.operators import snapshots
    from postpulse.plans import jobs

    got = {r.post_id: tuple(r)[1:] for r in jobs.stream_refresh(spark, sf001).collect()}
    bronze = T.bronze(spark, sf001)
    firsts = M.first_arrivals(M.decode(T.messages(spark, sf001))).select(*schemas.BRONZE_COLUMNS)
    appended = firsts.join(bronze.select(*schemas.BRONZE_KEY), schemas.BRONZE_KEY, "left_anti")
    latest = {r.post_id: r for r in snapshots.latest_snapshot(bronze.unionByName(appended)).collect()}
    silver = {r.post_id: r for r in T.silver(spark, sf001).collect()}
    expected = {}
    for pid in set(silver) | {r.post_id for r in firsts.select("post_id").distinct().collect()}:
        s, b = silver.get(pid), latest.get(pid)
        if s is not None and (b is None or b.fetched_at <= s.last_seen_at):
            expected[pid] = (s.score, s.num_comments, s.upvote_ratio, s.last_seen_at)
        else:
            expected[pid] = (b.score, b.num_comments, b.upvote_ratio, b.fetched_at)
    assert got == expected


def test_mirror_stream_holds_every_message_once_across_restarts(spark, sf001):
    log = LogFolder(spark, sf001, 3).land(1)
    work = fresh_dir(spark, "mirror")
    for parts in (1, 2, 3, 3):
        log.land(parts)
        ingest.mirror_stream(ingest.message_source(spark, log.path), f"{work}/topic", f"{work}/ck")
    out = spark.read.schema(schemas.MESSAGE).parquet(f"{work}/topic")
    keys = [(r.partition, r.offset) for r in out.select("partition", "offset").collect()]
    assert len(keys) == len(set(keys)) == T.messages(spark, sf001).count()


def test_restart_merges_only_what_arrives_and_bronze_posts_stay_out(spark):
    """Posts invented here: one in every layer, one known to Bronze alone, one
    that the stream names while Bronze holds a newer snapshot of it."""
    day = dt.datetime(2026, 10, 20, 8)

    def snapshot(post, score, hours):
        return (post, "py", "t", "u", score, 1, 0.5, "", "", False, False, "", None, day, day + dt.timedelta(hours=hours))

    def message(offset, *row):
        encoded = M.encode(spark.createDataFrame([snapshot(*row)], schemas.BRONZE)).select("key", "value").first()
        return spark.createDataFrame([(encoded.key, encoded.value, "posts", 0, offset, day, 0)], schemas.MESSAGE)

    wh = Warehouse(spark, fresh_dir(spark, "outsiders"))
    wh.init()
    wh.append_bronze(spark.createDataFrame([snapshot("known", 1, 0)], schemas.BRONZE))
    refresh.refresh_cycle(wh)
    wh.append_bronze(spark.createDataFrame([snapshot("known", 2, 1), snapshot("alone", 3, 1), snapshot("named", 9, 50)], schemas.BRONZE))
    ingest.catch_up(wh)
    state = wh.newest()
    assert {r.post_id: r.score for r in wh.silver().collect()} == {"known": 2}

    writer = ingest.BronzeIngest(wh, f"{wh.root}/_quarantine", refresh_layers=True)
    writer(message(0, "named", 5, 2), 0)
    assert {r.post_id: r.score for r in wh.silver().collect()} == {"known": 2, "named": 9}
    writer(message(1, "known", 4, 3), 1)
    assert {r.post_id: r.score for r in wh.silver().collect()} == {"known": 4, "named": 9}

    # Gold equals a full roll-up wherever Silver has posts; the hour that was left stays.
    gold = {tuple(r) for r in wh.gold().collect()}
    assert gold >= {tuple(r) for r in rollups.hourly_rollup(wh.silver()).collect()}
    assert {r.bucket_start.hour for r in wh.gold().collect()} == {8, 9, 10, 11}

    # Nothing was appended behind the stream's back, so a restart merges nothing.
    before = wh.newest()
    ingest.catch_up(wh)
    assert wh.newest() == before and before[0] > state[0]
    wh.append_bronze(spark.createDataFrame([snapshot("known", 7, 5)], schemas.BRONZE))
    ingest.catch_up(wh)
    assert {r.post_id: r.score for r in wh.silver().collect()} == {"known": 7, "named": 9}
