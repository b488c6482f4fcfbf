"""The keyed message codec: round trip, strict decoding, admission."""

import datetime as dt
import json

from pyspark.sql import functions as F

from postpulse import schemas
from postpulse.sources import messages as M
from postpulse.sources import tables as T

FETCHED = dt.datetime(2026, 10, 5, 12, 0, 0, 123456)


def snapshot_rows(spark, rows):
    return spark.createDataFrame(rows, schemas.BRONZE)


def test_round_trip_keeps_microseconds_unicode_and_nulls(spark):
    rows = [
        ("p1", "py", "Über café 数据 😀", None, 5, None, 0.5, None, "", True, False, None, None,
         dt.datetime(2026, 10, 1), FETCHED),
        ("p2", "py", "x", "u", None, 1, None, "/r/x", "u", None, None, "d", "⭐ Weekly",
         None, dt.datetime(2026, 10, 5, 12, 0, 0)),
    ]
    encoded = M.encode(snapshot_rows(spark, rows))
    value = json.loads(encoded.orderBy("post_id").first().value.decode("utf-8"))
    assert sorted(value) == sorted(schemas.BRONZE_COLUMNS)
    assert value["fetched_at"] == "2026-10-05T12:00:00.123456+00:00" and value["author"] is None
    messages = encoded.select(
        "key", "value", F.lit("t").alias("topic"), F.lit(0).alias("partition"),
        F.monotonically_increasing_id().alias("offset"), F.current_timestamp().alias("timestamp"),
        F.lit(0).alias("timestampType"),
    )
    decoded = M.decode(messages).select(*schemas.BRONZE_COLUMNS)
    assert sorted(decoded.collect()) == sorted(snapshot_rows(spark, rows).collect())


def _messages(spark, values):
    rows = [(b"k", v, "posts", 0, i, dt.datetime(2026, 10, 5), 0) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, schemas.MESSAGE)


def _record(**changes):
    record = {
        "post_id": "p", "subreddit": "py", "title": "t", "author": "a", "score": 1,
        "num_comments": 2, "upvote_ratio": 0.5, "permalink": "https://reddit.com/x", "url": "u",
        "over_18": False, "is_video": False, "domain": "d", "flair": None,
        "created_utc": "2026-10-01T00:00:00+00:00", "fetched_at": "2026-10-05T12:00:00.5+00:00",
    }
    record.update(changes)
    return {k: v for k, v in record.items() if v != "<drop>"}


def test_reject_reasons(spark):
    # Made-up damaged messages, one per rule.
    values = [
        json.dumps(_record()).encode(),
        json.dumps(_record(flair="<drop>", extra=1)).encode(),
        json.dumps(_record(score="4")).encode(),
        b"\xff\xfe{",
        b"",
        b'{"post_id": ',
        b"[1, 2]",
        json.dumps(_record(score="<drop>")).encode(),
        json.dumps(_record(title=None)).encode(),
        json.dumps(_record(score=2**32)).encode(),
        json.dumps(_record(fetched_at="yesterday")).encode(),
        json.dumps(_record(upvote_ratio="high")).encode(),
        json.dumps(_record(score=3.5)).encode(),
        json.dumps(_record(over_18="false")).encode(),
        json.dumps(_record(created_utc=None, score=None, upvote_ratio="0.7")).encode(),
        json.dumps(_record(fetched_at="2026-10-05T12:00:00")).encode(),
    ]
    df = _messages(spark, values)
    reasons = {r.offset: r.reason for r in M.rejects(df).collect()}
    assert reasons == {
        3: "not_utf8", 4: "not_json", 5: "not_json", 6: "not_json", 7: "missing_key",
        8: "null_required", 9: "bad_type", 10: "bad_type", 11: "bad_type", 12: "bad_type",
        13: "bad_type",
    }
    decoded = {r.offset: r for r in M.decode(df).collect()}
    assert sorted(decoded) == [0, 1, 2, 14, 15]
    assert decoded[2].score == 4 and decoded[1].flair is None
    assert decoded[0].fetched_at == dt.datetime(2026, 10, 5, 12, 0, 0, 500000)
    assert decoded[14].created_utc is None and decoded[14].upvote_ratio == 0.7
    assert decoded[15].fetched_at == dt.datetime(2026, 10, 5, 12, 0, 0)


def test_decode_and_rejects_cover_every_message(spark, sf001):
    log = T.messages(spark, sf001)
    assert M.decode(log).count() + M.rejects(log).count() == log.count()


def test_first_arrival_wins_and_stored_keys_are_skipped(spark):
    base = _record()
    later = _record(score=99)
    values = [json.dumps(later).encode(), json.dumps(base).encode(), json.dumps(_record(post_id="q")).encode()]
    rows = [
        (b"p", values[0], "posts", 3, 10, dt.datetime(2026, 10, 5), 0),
        (b"p", values[1], "posts", 3, 4, dt.datetime(2026, 10, 5), 0),
        (b"q", values[2], "posts", 1, 0, dt.datetime(2026, 10, 5), 0),
    ]
    decoded = M.decode(spark.createDataFrame(rows, schemas.MESSAGE))
    firsts = {r.post_id: r for r in M.first_arrivals(decoded).collect()}
    assert firsts["p"].offset == 4 and firsts["p"].score == 1
    stored = spark.createDataFrame([("q", dt.datetime(2026, 10, 5, 12, 0, 0, 500000))], "post_id string, fetched_at timestamp")
    fresh = M.new_snapshots(decoded, stored).collect()
    assert [r.post_id for r in fresh] == ["p"]


def test_publish_keeps_equal_keys_in_one_partition(spark, sf0001, tmp_path):
    from postpulse.session import fresh_dir

    bronze = T.bronze(spark, sf0001)
    target = fresh_dir(spark, "publish-test")
    queued = M.publish(M.encode(bronze).select("key", "value"), target, partitions=4)
    assert queued == bronze.count()
    written = M.read_published(spark, target)
    assert written.count() == queued
    spread = written.groupBy("key").agg(F.countDistinct("partition").alias("n")).where("n > 1")
    assert spread.count() == 0
