"""Silver changelog on hand-built Silver and newest-snapshot rows."""

import datetime as dt

from postpulse import schemas
from postpulse.operators import merges

T0 = dt.datetime(2026, 10, 22, 9, 0)
T1 = dt.datetime(2026, 10, 22, 10, 0)


def rows_of(schema, items):
    names = schema.fieldNames()
    out = []
    for item in items:
        values = {c: None for c in names}
        values.update(item)
        out.append(tuple(values[c] for c in names))
    return out


def test_reports_inserts_and_real_changes_only(spark):
    silver = spark.createDataFrame(
        rows_of(schemas.SILVER, [
            dict(post_id="same", subreddit="a", title="t", score=5, num_comments=1, upvote_ratio=0.5, last_seen_at=T0),
            dict(post_id="score", subreddit="a", title="t", score=5, num_comments=1, upvote_ratio=0.5, last_seen_at=T0),
            dict(post_id="to_null", subreddit="a", title="t", score=5, num_comments=1, upvote_ratio=0.5, last_seen_at=T0),
            dict(post_id="later", subreddit="a", title="t", score=5, num_comments=1, upvote_ratio=0.5, last_seen_at=T0),
            dict(post_id="silver_only", subreddit="a", title="t", score=9, num_comments=9, upvote_ratio=0.9, last_seen_at=T0),
        ]),
        schemas.SILVER,
    )
    latest = spark.createDataFrame(
        rows_of(schemas.BRONZE, [
            dict(post_id="same", subreddit="a", title="t", score=5, num_comments=1, upvote_ratio=0.5, fetched_at=T0),
            dict(post_id="score", subreddit="a", title="t", score=7, num_comments=1, upvote_ratio=0.5, fetched_at=T0),
            dict(post_id="to_null", subreddit="a", title="t", score=5, num_comments=1, upvote_ratio=None, fetched_at=T0),
            dict(post_id="later", subreddit="a", title="t", score=5, num_comments=1, upvote_ratio=0.5, fetched_at=T1),
            dict(post_id="new", subreddit="b", title="n", score=1, num_comments=0, upvote_ratio=1.0, fetched_at=T1),
            dict(post_id="untitled", subreddit="b", title=None, score=1, num_comments=0, upvote_ratio=1.0, fetched_at=T1),
        ]),
        schemas.BRONZE,
    )
    got = {r.post_id: r for r in merges.silver_changelog(silver, latest).collect()}
    assert set(got) == {"score", "to_null", "later", "new"}
    assert (got["score"].change, got["score"].old_score, got["score"].new_score) == ("update", 5, 7)
    assert (got["to_null"].old_upvote_ratio, got["to_null"].new_upvote_ratio) == (0.5, None)
    assert (got["later"].old_last_seen_at, got["later"].new_last_seen_at) == (T0, T1)
    assert got["new"].change == "insert"
    assert (got["new"].old_score, got["new"].new_score) == (None, 1)


def test_changelog_is_the_difference_the_merge_makes(spark, sf001):
    from postpulse.operators import snapshots
    from postpulse.sources import tables

    silver = tables.silver(spark, sf001)
    latest = snapshots.latest_snapshot(tables.bronze(spark, sf001))
    cols = ["post_id", "score", "num_comments", "upvote_ratio", "last_seen_at"]
    merged = merges.silver_upsert(silver, latest).select(*cols)
    changed = merged.exceptAll(silver.select(*cols))
    log = merges.silver_changelog(silver, latest).select(
        "post_id", *[f"new_{c}" for c in cols[1:]]
    )
    assert sorted(changed.collect()) == sorted(log.collect())
