"""Posts removed on request stay away, whatever is loaded or cut short."""

import os
from collections import Counter

import pytest

from postpulse import schemas
from postpulse.plans import jobs, takedowns
from postpulse.session import fresh_dir
from postpulse.sources import messages as M
from postpulse.sources import tables as T
from postpulse.sources.warehouse import Warehouse
from postpulse.streaming import ingest
from tests.test_refresh import CYCLE_1, bronze_rows


def expected_names(spark, folder):
    requests = T.takedown_requests(spark, folder).collect()
    posts = {r.value for r in requests if r.kind == "post"}
    authors = {r.value for r in requests if r.kind == "author"} - {None, "", "[deleted]"}
    for rows in (T.bronze(spark, folder), T.silver(spark, folder), M.decode(T.messages(spark, folder))):
        posts |= {r.post_id for r in rows.select("post_id", "author").collect() if r.author in authors}
    return posts - {None}


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_bronze_is_a_full_load_without_the_named_posts(spark, data_root, folder_name):
    folder = os.path.join(data_root, folder_name)
    gone = expected_names(spark, folder)
    loaded = jobs.bronze_append(spark, folder).collect()
    want = Counter(r for r in loaded if r.post_id not in gone)
    assert 0 < sum(want.values()) < len(loaded)
    assert Counter(jobs.takedown_run(spark, folder).collect()) == want


def requests_for(spark, *named):
    """Invented requests."""
    return spark.createDataFrame([(i, None, kind, value) for i, (kind, value) in enumerate(named)], schemas.TAKEDOWN)


def ids(rows):
    return {r.post_id for r in rows.select("post_id").collect()}


def test_removed_posts_stay_away(spark, sf001, monkeypatch):
    silver = T.silver(spark, sf001)
    wh = Warehouse(spark, fresh_dir(spark, "removals"), attached={"bronze": T.table_path(sf001, T.BRONZE), "silver": T.table_path(sf001, T.SILVER)})
    accepted = M.decode(T.messages(spark, sf001))
    posts = sorted(ids(accepted) & ids(silver) & ids(wh.bronze()))[:3]
    asked = requests_for(spark, *[("post", p) for p in posts], ("post", posts[0]), ("author", "[deleted]"), ("author", None), ("ask", posts[0] + "x"))
    others = ids(wh.bronze()) - set(posts)

    # The run dies once Silver is published; the next one finishes it.
    with monkeypatch.context() as broken:
        broken.setattr(takedowns, "purge_bronze", lambda _: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            takedowns.take_down(wh, asked, accepted)
    assert ids(wh.silver()) == ids(silver) - set(posts)
    takedowns.take_down(wh, asked, accepted)
    assert ids(wh.bronze()) == others

    # Another run changes nothing.
    before = wh.newest()
    takedowns.take_down(wh, asked, accepted)
    assert wh.newest() == before

    # Neither does a load or a stream of the whole log bring them back.
    source = ingest.message_source(spark, T.table_path(sf001, T.MESSAGES) + "*")
    ingest.bronze_ingest_stream(source, wh, f"{wh.root}/_checkpoint", f"{wh.root}/_quarantine", refresh_layers=True)
    assert not (ids(wh.bronze()) | ids(wh.silver())) & set(posts)
    assert ids(wh.bronze()) == (others | ids(accepted)) - set(posts)


def test_only_dates_with_removed_posts_are_rewritten(spark):
    wh = Warehouse(spark, fresh_dir(spark, "own-rows"))
    wh.init()
    wh.append_bronze(bronze_rows(spark, CYCLE_1))
    rows, nothing = wh.bronze().collect(), T.empty(spark, schemas.BRONZE)
    state = wh.newest()[1]
    takedowns.take_down(wh, requests_for(spark, ("post", "unknown")), nothing)
    assert Counter(wh.bronze().collect()) == Counter(rows)
    assert {k: v for k, v in wh.newest()[1].items() if k.startswith("edition/")} == {k: v for k, v in state.items() if k.startswith("edition/")}
    first = rows[0].post_id
    takedowns.take_down(wh, requests_for(spark, ("post", first)), nothing)
    assert Counter(wh.bronze().collect()) == Counter(r for r in rows if r.post_id != first)
    wh.append_bronze(bronze_rows(spark, CYCLE_1))
    assert first not in ids(wh.bronze())
