"""Model answers, fallback, write-back, request packing and backlog cycles."""

import datetime as dt
import json

from pyspark.sql import functions as F

from postpulse import schemas
from postpulse.operators import tagging
from postpulse.plans import drain, jobs

T0 = dt.datetime(2026, 10, 22, 0, 0)
REQUEST = json.dumps({"posts": [{"post_id": "a", "title": "I shipped a dbt plugin"},
                                {"post_id": "b", "title": "Which editor?"}]})


def calls(spark, rows):
    return spark.createDataFrame(
        [(i + 1, T0 + dt.timedelta(minutes=i), "m", REQUEST, resp, err) for i, (resp, err) in enumerate(rows)],
        schemas.TAG_CALL,
    )


def ok(*results):
    return json.dumps({"results": [dict(zip(("post_id", "sentiment", "topic"), r)) for r in results]})


RULES_A = ("a", "positive", "showcase", "rules")
RULES_B = ("b", "neutral", "question", "rules")


def outcome(spark, response, error=None):
    df = tagging.tag_with_fallback(calls(spark, [(response, error)]))
    return sorted((r.post_id, r.sentiment, r.topic, r.source) for r in df.collect())


def test_model_answers_and_fallbacks(spark):
    assert outcome(spark, ok(("a", "negative", "news"), ("b", "neutral", "other"))) == [
        ("a", "negative", "news", "model"), ("b", "neutral", "other", "model")]
    assert outcome(spark, None, "APIConnectionError: reset") == [RULES_A, RULES_B]
    assert outcome(spark, "not json at all") == [RULES_A, RULES_B]
    assert outcome(spark, '```json\n{"results": []}\n```') == [RULES_A, RULES_B]
    assert outcome(spark, json.dumps({"results": [{"post_id": "a", "sentiment": "x", "topic": "y"},
                                                  {"post_id": "b", "sentiment": "x"}]})) == [RULES_A, RULES_B]
    assert outcome(spark, "") == []
    assert outcome(spark, "{}") == []
    assert outcome(spark, ok(("a", "mixed", "news"))) == [("a", "mixed", "news", "model")]
    assert outcome(spark, '{"results": "abc"}') == [RULES_A, RULES_B]
    assert outcome(spark, "[1]") == [RULES_A, RULES_B]


def test_classes(spark):
    df = calls(spark, [(ok(("a", "x", "y")), None), ("", None), (None, "boom"), ('{"results": [', None)])
    got = [r.outcome for r in tagging.classify_calls(df).orderBy("batch_id").collect()]
    assert got == ["usable", "empty", "failed", "failed"]


def silver(spark, rows):
    full = [(pid, "py", title, "u", 1, 0, 0.5, "d", s, t, T0, T0) for pid, title, s, t in rows]
    return spark.createDataFrame(full, schemas.SILVER)


def test_writeback_last_result_wins_and_unknown_ids_do_nothing(spark):
    s = silver(spark, [("a", "I shipped", None, None), ("b", "Which?", "neutral", None), ("c", "x", "neutral", "other")])
    df = calls(spark, [
        (ok(("a", "negative", "news"), ("zz", "positive", "news")), None),
        (ok(("a", "mixed", "other"), ("a", "positive", "Tooling ")), None),
        (None, "failed"),
    ])
    out = {r.post_id: (r.sentiment, r.topic_tag) for r in tagging.tag_writeback(s, df).collect()}
    assert out == {"a": ("positive", "showcase"), "b": ("neutral", "question"), "c": ("neutral", "other")}
    out = {r.post_id: (r.sentiment, r.topic_tag) for r in tagging.tag_writeback(s, df.where("batch_id < 3")).collect()}
    assert out["a"] == ("positive", "Tooling ") and out["b"] == ("neutral", None)


def test_requests_pack_in_post_id_order(spark):
    rows = [(f"p{i:03d}", f"title {i}" if i % 7 else None, None, None) for i in range(23)]
    s = silver(spark, rows + [("t000", "tagged", "neutral", "other")])
    req = tagging.tag_requests(s, batch_size=5).orderBy("batch_no").collect()
    assert [r.post_count for r in req] == [5, 5, 5, 5, 3]
    posts = [p for r in req for p in json.loads(r.request)["posts"]]
    assert [p["post_id"] for p in posts] == [f"p{i:03d}" for i in range(23)]
    assert posts[0]["title"] is None and posts[1]["title"] == "title 1"


def test_backlog_cap_and_drain(spark):
    rows = [(f"p{i:02d}", "Great", None if i % 2 else "neutral", None if i % 3 else "other") for i in range(20)]
    s = silver(spark, rows)
    backlog = [r.post_id for r in tagging.untagged_backlog(s, None).collect()]
    capped = tagging.tag_backlog(s, limit=4)
    still = [r.post_id for r in tagging.untagged_backlog(capped, None).collect()]
    assert still == backlog[4:]
    report = tagging.drain_report(tagging.drain_plan(s, 4), 4).orderBy("cycle").collect()
    assert [(r.cycle, r.tagged, r.remaining) for r in report] == [
        (i + 1, min(4, len(backlog) - 4 * i), max(0, len(backlog) - 4 * (i + 1)))
        for i in range((len(backlog) + 3) // 4)
    ]
    drained = tagging.tag_backlog(s, limit=None)
    assert drained.where("sentiment IS NULL OR topic_tag IS NULL").count() == 0
    assert drained.where("post_id = 'p00'").first().sentiment == "neutral"


def test_call_model_runs_once_per_request(spark):
    s = silver(spark, [(f"p{i}", "Great", None, None) for i in range(7)])
    requests = tagging.tag_requests(s, batch_size=3)

    def factory():
        def answer(instruction, request):
            posts = json.loads(request)["posts"]
            if posts[0]["post_id"] == "p3":
                raise TimeoutError("made-up outage for the test")
            return json.dumps({"results": [{"post_id": p["post_id"], "sentiment": "neutral", "topic": "news"} for p in posts]})
        return answer

    answers = tagging.call_model(requests, factory, "test-model").orderBy("batch_no").collect()
    assert [a.error is None for a in answers] == [True, False, True]
    stored = spark.createDataFrame(answers)
    tags = tagging.tag_with_fallback(stored, key="batch_no")
    by_source = dict(tags.groupBy("source").count().collect())
    assert by_source == {"model": 4, "rules": 3}


def test_health_and_agreement(spark):
    df = calls(spark, [
        (ok(("a", "positive", "showcase"), ("zz", "neutral", "other")), None),
        ("", None),
        (None, "boom"),
    ])
    h = tagging.tag_call_health(df).first()
    assert (h.calls, h.usable, h.empty, h.failed) == (3, 1, 1, 1)
    assert (h.requested_posts, h.fallback_posts, h.missing_posts) == (6, 2, 1)
    a = tagging.model_rule_agreement(df).first()
    assert (a.results, a.sentiment_agree, a.topic_agree) == (1, 1, 1)


def test_off_list_labels(spark):
    s = silver(spark, [("a", "t", "Positive", "news"), ("b", "t", "neutral ", "meta"), ("c", "t", None, "other"), ("d", "t", "neutral", None)])
    got = sorted((r.post_id, r.sentiment_off, r.topic_off) for r in tagging.off_list_labels(s).collect())
    assert got == [("a", True, False), ("b", True, True)]


def test_silver_after_each_cycle_equals_repeated_runs(spark, sf0001):
    wh = jobs.warehouse_on(spark, sf0001, "drain")
    before = wh.silver()
    limit = before.where(tagging.is_untagged()).count() // 3
    tags = drain.drain_backlog(wh, limit)
    silver = before
    for cycle in range(1, 5):
        silver = tagging.tag_backlog(silver, limit).checkpoint()
        assert sorted(map(repr, drain.silver_after(before, tags, cycle).collect())) == sorted(map(repr, silver.collect())), cycle
    assert silver.where(tagging.is_untagged()).count() == 0
    assert sorted(map(repr, wh.silver().collect())) == sorted(map(repr, silver.collect()))
