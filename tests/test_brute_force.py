"""Jobs without reference SQL, checked against plain-Python readings of
their rules on the sf0.01 tables and the odd copy."""

import collections
import datetime as dt
import json
import math
import os

import pyarrow.parquet as pq
import pytest

from postpulse.functions import rules
from postpulse.plans import jobs
from tests import brute


def _naive(v):
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return v


def _table(folder, name):
    rows = pq.read_table(os.path.join(folder, f"{name}.parquet")).to_pylist()
    return [{k: _naive(v) for k, v in r.items()} for r in rows]


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


@pytest.fixture(scope="module")
def decoded(folder):
    out, rejected = [], []
    for m in _table(folder, "post_messages"):
        reason, rec = brute.decode_message(m["value"])
        if reason:
            rejected.append((m["partition"], m["offset"], reason))
        else:
            out.append({**rec, "partition": m["partition"], "offset": m["offset"], "timestamp": m["timestamp"]})
    return out, rejected


def test_message_decode(spark, folder, decoded):
    accepted, _ = decoded
    cols = ["partition", "offset", *brute.FIELDS]
    want = sorted(tuple(r[c] for c in cols) for r in accepted)
    got = sorted(tuple(_naive(v) for v in r) for r in jobs.message_decode(spark, folder).select(*cols).collect())
    assert got == want


def test_message_rejects(spark, folder, decoded):
    _, rejected = decoded
    got = sorted((r.partition, r.offset, r.reason) for r in jobs.message_rejects(spark, folder).collect())
    assert got == sorted(rejected)


def _first_arrivals(accepted):
    firsts = {}
    for r in sorted(accepted, key=lambda r: (r["partition"], r["offset"])):
        firsts.setdefault((r["post_id"], r["fetched_at"]), r)
    return firsts


def test_new_snapshots(spark, folder, decoded):
    stored = {(r["post_id"], r["fetched_at"]) for r in _table(folder, "bronze_snapshots")}
    firsts = _first_arrivals(decoded[0])
    want = sorted((k[0], k[1], r["partition"], r["offset"]) for k, r in firsts.items() if k not in stored)
    got = sorted((r.post_id, r.fetched_at, r.partition, r.offset) for r in jobs.new_snapshots(spark, folder).collect())
    assert got == want


def test_bronze_append_keeps_prior_rows_and_adds_new_keys(spark, folder, decoded):
    bronze = _table(folder, "bronze_snapshots")
    stored = {(r["post_id"], r["fetched_at"]) for r in bronze}
    new = [k for k in _first_arrivals(decoded[0]) if k not in stored]
    out = jobs.bronze_append(spark, folder)
    assert out.count() == len(bronze) + len(new)
    keys = collections.Counter((r.post_id, r.fetched_at) for r in out.select("post_id", "fetched_at").collect())
    assert all(keys[k] == 1 for k in new)


def test_late_messages(spark, folder, decoded):
    want = []
    for r in decoded[0]:
        delay = (r["timestamp"] - r["fetched_at"]).total_seconds()
        if delay >= 3600:
            want.append((r["partition"], r["offset"], r["post_id"], r["fetched_at"], math.floor(delay)))
    got = [tuple(r) for r in jobs.late_messages(spark, folder).collect()]
    assert sorted(got) == sorted(want)


def test_replay_audit(spark, folder, decoded):
    accepted, rejected = decoded
    stored = {(r["post_id"], r["fetched_at"]) for r in _table(folder, "bronze_snapshots")}
    counts = collections.defaultdict(collections.Counter)
    for m in _table(folder, "post_messages"):
        counts[m["partition"]]["messages"] += 1
    for p, _, _ in rejected:
        counts[p]["rejected"] += 1
    seen_keys, seen_payloads = set(), set()
    for r in sorted(accepted, key=lambda r: (r["partition"], r["offset"])):
        key = (r["post_id"], r["fetched_at"])
        payload = tuple(r[f] for f in brute.FIELDS)
        if payload in seen_payloads:
            kind = "copies"
        elif key in seen_keys:
            kind = "conflicts"
        elif key in stored:
            kind = "already_stored"
        else:
            kind = "new"
        seen_keys.add(key)
        seen_payloads.add(payload)
        counts[r["partition"]][kind] += 1
    names = ["messages", "rejected", "copies", "conflicts", "already_stored", "new"]
    want = sorted((p, *[c[n] for n in names]) for p, c in counts.items())
    got = sorted(tuple(r) for r in jobs.replay_audit(spark, folder).collect())
    assert got == want


def _calls(folder):
    return _table(folder, "tag_calls")


def _request_posts(call):
    try:
        return json.loads(call["request"]).get("posts") or []
    except ValueError:
        return []


def test_tag_parse_and_fallback(spark, folder):
    want_parse, want_all = [], []
    for c in _calls(folder):
        outcome, results = brute.call_outcome(c["response"], c["error"])
        if outcome == "usable":
            for i, r in enumerate(results):
                row = (c["batch_id"], i, brute.as_text(r["post_id"]), brute.as_text(r["sentiment"]), brute.as_text(r["topic"]))
                want_parse.append(row)
                want_all.append(row + ("model",))
        elif outcome == "failed":
            for i, p in enumerate(_request_posts(c)):
                title = (p.get("title") or "").lower()
                s = "negative" if any(h in title for h in rules.NEGATIVE_HINTS) else (
                    "positive" if any(h in title for h in rules.POSITIVE_HINTS) else "neutral")
                t = next((lab for lab, hints in rules.TOPIC_RULES if any(h in title for h in hints)), "other")
                want_all.append((c["batch_id"], i, p.get("post_id"), s, t, "rules"))
    got_parse = sorted(tuple(r) for r in jobs.tag_response_parse(spark, folder).collect())
    got_all = sorted(tuple(r) for r in jobs.tag_with_fallback(spark, folder).collect())
    assert got_parse == sorted(want_parse)
    assert got_all == sorted(want_all)


def test_tag_call_health(spark, folder):
    per_model = collections.defaultdict(collections.Counter)
    for c in _calls(folder):
        outcome, results = brute.call_outcome(c["response"], c["error"])
        posts = _request_posts(c)
        m = per_model[c["model"]]
        m["calls"] += 1
        m[outcome] += 1
        m["requested_posts"] += len(posts)
        if outcome == "failed":
            m["fallback_posts"] += len(posts)
        if outcome == "usable":
            named = {brute.as_text(r["post_id"]) for r in results}
            m["missing_posts"] += sum(1 for p in posts if p.get("post_id") not in named)
    names = ["calls", "usable", "empty", "failed", "requested_posts", "fallback_posts", "missing_posts"]
    want = sorted((model, *[c[n] for n in names]) for model, c in per_model.items())
    got = sorted(tuple(r) for r in jobs.tag_call_health(spark, folder).collect())
    assert got == want


def test_sketches_stay_within_their_bounds(spark, folder):
    silver = _table(folder, "silver_posts")
    by_community = collections.defaultdict(list)
    for r in silver:
        if r["score"] is not None:
            by_community[r["subreddit"]].append(r["score"])
    for row in jobs.score_quantiles_approx(spark, folder).collect():
        scores = sorted(by_community.get(row.subreddit, []))
        n = len(scores)
        assert row.n == n
        for q, value in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            if n == 0:
                assert value is None
                continue
            ranks = [i + 1 for i, s in enumerate(scores) if s == value]
            assert any(abs(r - math.ceil(q * n)) <= 0.01 * n + 1 for r in ranks), (row.subreddit, q)
    exact = {(r.bucket_start, r.subreddit): r for r in jobs.hourly_rollup(spark, folder).collect()}
    buckets = collections.defaultdict(list)
    for r in silver:
        if r["score"] is not None:
            buckets[(r["last_seen_at"].replace(minute=0, second=0, microsecond=0), r["subreddit"])].append(r["score"])
    for row in jobs.hourly_rollup_approx(spark, folder).collect():
        key = (row.bucket_start, row.subreddit)
        assert row.post_count == exact[key].post_count
        scores = sorted(buckets.get(key, []))
        if not scores:
            assert row.median_score is None
            continue
        n = len(scores)
        ranks = [i + 1 for i, s in enumerate(scores) if s == row.median_score]
        assert any(abs(r - (n + 1) / 2) <= 0.01 * n + 1 for r in ranks)


def test_distinct_and_heavy_posts(spark, folder, decoded):
    accepted, _ = decoded
    groups = collections.defaultdict(list)
    for r in accepted:
        groups[(r["fetched_at"].date(), r["subreddit"])].append(r["post_id"])
    got = {(r.day, r.subreddit): (r.posts, r.snapshots) for r in jobs.distinct_posts_approx(spark, folder).collect()}
    assert set(got) == set(groups)
    for key, ids in groups.items():
        exact = len(set(ids))
        assert abs(got[key][0] - exact) <= 0.1 * exact and got[key][1] == len(ids)
    total = len(accepted)
    per_post = collections.Counter(r["post_id"] for r in accepted)
    heavy = {r.post_id: r.messages for r in jobs.heavy_posts_approx(spark, folder).collect()}
    assert {p for p, n in per_post.items() if n >= 0.01 * total} <= set(heavy)
    assert all(per_post[p] >= 0.009 * total and abs(n - per_post[p]) <= 0.001 * total for p, n in heavy.items())


def test_stage_counts(spark, folder, decoded):
    got = {(r.stage, r.subreddit): r.n for r in jobs.stage_counts(spark, folder).collect()}
    published = collections.Counter(r["subreddit"] for r in decoded[0])
    assert {k[1]: v for k, v in got.items() if k[0] == "published"} == dict(published)
    assert got.get(("tagged", None), 0) == jobs.tag_with_fallback(spark, folder).count()
