"""Day-over-day community trend on hand-built Bronze rows."""

import datetime as dt

from postpulse import schemas
from postpulse.operators import snapshots

D1 = dt.datetime(2026, 10, 20)


def bronze(spark, rows):
    """Snapshots from (post_id, subreddit, score, fetched_at); other fields fixed."""
    full = []
    for post_id, subreddit, score, fetched_at in rows:
        values = {c: None for c in schemas.BRONZE.fieldNames()}
        values.update(post_id=post_id, subreddit=subreddit, title="t", score=score, fetched_at=fetched_at)
        full.append(tuple(values[c] for c in schemas.BRONZE.fieldNames()))
    return spark.createDataFrame(full, schemas.BRONZE)


def at(day, hour):
    return D1 + dt.timedelta(days=day, hours=hour)


def test_changes_against_the_previous_day_seen(spark):
    rows = [
        ("p1", "a", 5, at(0, 10)),
        ("p1", "a", 8, at(0, 12)),
        ("p2", "a", 3, at(0, 11)),
        ("p3", None, 1, at(0, 9)),
        # the same snapshot key twice with different scores: the higher one counts
        ("p1", "a", 20, at(1, 8)),
        ("p1", "a", 18, at(1, 8)),
        ("p2", "b", 1, at(1, 9)),
        ("p1", "a", None, at(2, 7)),
        ("p3", "a", 4, at(2, 6)),
        ("p2", "b", 50, None),
    ]
    got = {
        (r.day, r.subreddit): (r.posts, r.new_posts, r.median_score_change, r.avg_score_change)
        for r in snapshots.community_trend(bronze(spark, rows)).collect()
    }
    assert got == {
        (D1.date(), "a"): (2, 2, None, None),
        (at(1, 0).date(), "a"): (1, 0, 12.0, 12.0),
        (at(1, 0).date(), "b"): (1, 0, -2.0, -2.0),
        (at(2, 0).date(), "a"): (2, 0, 3.0, 3.0),
    }


def test_median_of_many_posts_is_exact(spark):
    changes = [7, -3, 0, 12, 5, 5, 100, -40]
    rows = []
    for i, change in enumerate(changes):
        rows.append((f"q{i}", "c", 10, at(0, 1)))
        rows.append((f"q{i}", "c", 10 + change, at(1, 1)))
    out = snapshots.community_trend(bronze(spark, rows)).where("day = date'2026-10-21'").collect()
    assert len(out) == 1
    ordered = sorted(changes)
    assert out[0].median_score_change == (ordered[3] + ordered[4]) / 2
    assert out[0].avg_score_change == sum(changes) / len(changes)
    assert (out[0].posts, out[0].new_posts) == (len(changes), 0)
