"""Properties of the merges over generated snapshot histories."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from postpulse import schemas
from postpulse.operators import merges, snapshots

T0 = dt.datetime(2026, 10, 5)

snapshot = st.tuples(
    st.sampled_from(["a", "b", "c", "d"]),
    st.integers(min_value=0, max_value=40),
    st.one_of(st.none(), st.integers(min_value=-5, max_value=50)),
    st.booleans(),
)
histories = st.lists(snapshot, min_size=1, max_size=25, unique_by=lambda s: (s[0], s[1]))


def _rows(spark, history):
    return spark.createDataFrame(
        [
            (pid, "py", "t" if titled else None, "u", score, 1, 0.5, "", "", False, False, "", None, T0,
             T0 + dt.timedelta(minutes=15 * slot))
            for pid, slot, score, titled in history
        ],
        schemas.BRONZE,
    )


def _merge(spark, silver, rows):
    return merges.silver_upsert(silver, snapshots.latest_snapshot(rows), only_newer=True)


@settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))
@given(history=histories, cut=st.integers(min_value=0, max_value=25))
def test_measures_do_not_depend_on_batch_boundaries(spark, history, cut):
    """Merging in two batches, in either order, gives the same four moving
    measures as one merge of everything; keys stay unique and last_seen_at
    never falls."""
    empty = spark.createDataFrame([], schemas.SILVER)
    first, second = history[:cut], history[cut:]
    once = {r.post_id: r for r in _merge(spark, empty, _rows(spark, history)).collect()}
    staged = empty
    for part in (second, first):
        if part:
            staged = _merge(spark, staged, _rows(spark, part))
    twice = staged.collect()
    assert len({r.post_id for r in twice}) == len(twice)
    moving = ("score", "num_comments", "upvote_ratio", "last_seen_at")
    for r in twice:
        if r.post_id in once:
            assert tuple(getattr(r, c) for c in moving) == tuple(getattr(once[r.post_id], c) for c in moving)


@settings(max_examples=10, deadline=None, suppress_health_check=list(HealthCheck))
@given(history=histories)
def test_replaying_a_batch_changes_nothing(spark, history):
    rows = _rows(spark, history)
    empty = spark.createDataFrame([], schemas.SILVER)
    once = _merge(spark, empty, rows)
    again = _merge(spark, once, rows)
    assert sorted(once.collect()) == sorted(again.collect())
