"""The title tagger: better than the rules, and swayed by nothing but what it learns from."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from postpulse import schemas
from postpulse.operators import title_tagger
from postpulse.plans import jobs
from postpulse.session import fresh_dir
from postpulse.sources import tables as T
from postpulse.sources.warehouse import Warehouse

SHORT = "title string, sentiment string, topic string"


def test_fewer_errors_than_the_rules(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    tags = jobs.tagger_training(spark, folder).withColumnRenamed("sentiment", "found")
    both = tags.join(T.title_reviews(spark, folder), "review_id")
    for found, reviewed, rule, allowed in (
        ("found", "sentiment", title_tagger.rules.sentiment_of, schemas.ALLOWED_SENTIMENTS),
        ("topic_tag", "topic", title_tagger.rules.topic_of, schemas.ALLOWED_TOPICS),
    ):
        judged = both.where(F.col(reviewed).isin(*allowed))
        wrong, by_rule, rows = judged.agg(F.count_if(F.col(found) != F.col(reviewed)), F.count_if(rule("title") != F.col(reviewed)), F.count(F.lit(1))).first()
        assert rows >= 300 and wrong <= 0.75 * by_rule


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_every_later_review_and_the_backlog_get_allowed_tags(spark, data_root, folder_name, monkeypatch):
    folder = os.path.join(data_root, folder_name)
    made = []
    monkeypatch.setattr(jobs, "warehouse_on", lambda s, f, label: made.append(Warehouse(s, fresh_dir(s, label), attached=jobs._attached(f))) or made[0])
    reviews = T.title_reviews(spark, folder).collect()
    cutoff = max(r.reviewed_at for r in reviews) - dt.timedelta(days=7)
    got = jobs.tagger_training(spark, folder).collect()
    assert sorted(r.review_id for r in got) == sorted(r.review_id for r in reviews if r.reviewed_at >= cutoff)
    assert all(r.sentiment in schemas.ALLOWED_SENTIMENTS and r.topic_tag in schemas.ALLOWED_TOPICS for r in got)
    before = {r.post_id: r for r in T.silver(spark, folder).collect()}
    after = {r.post_id: r for r in made[0].silver().collect()}
    assert before.keys() == after.keys()
    for post, old in before.items():
        if old.sentiment is None or old.topic_tag is None:
            assert after[post].sentiment in schemas.ALLOWED_SENTIMENTS and after[post].topic_tag in schemas.ALLOWED_TOPICS
        else:
            assert after[post] == old


def test_unlearnt_kinds_fall_back_to_the_rules(spark):
    titles = spark.createDataFrame([(1, "A bug in spark"), (2, None), (3, ""), (4, "zebra"), (5, "zebra")], "n int, title string")
    tag = lambda reviews: {r.n: (r.sentiment, r.topic_tag) for r in title_tagger.tag_titles(titles, title_tagger.learn(spark.createDataFrame(reviews, SHORT))).collect()}
    plain = {1: ("negative", "tooling"), 2: ("neutral", "other"), 3: ("neutral", "other"), 4: ("neutral", "other"), 5: ("neutral", "other")}
    assert tag([]) == tag([("zebra", "Positive", None)]) == plain
    reviews = [("Zebra!", "positive", "fauna"), ("a zebra", "positive", None), ("a bug", "negative", None), ("x", "negative", None), ("y", "negative", None)]
    learnt = tag(reviews)
    assert learnt == tag(reviews[::-1])
    assert learnt[4] == learnt[5] == ("positive", "other") and learnt[1] == ("negative", "tooling") and learnt[3] == learnt[2]
