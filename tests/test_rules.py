"""Keyword tagging rules on hand-worked titles."""

import pytest
from pyspark.sql import functions as F

from postpulse.functions import rules

TITLES = [
    ("I shipped a dbt plugin", "positive", "showcase"),
    ("Great tool but broken", "negative", "other"),
    ("Debugging Airflow", "negative", "tooling"),
    ("Spark job tuning", "neutral", "career"),
    ("LAUNCH day", "positive", "news"),
    ("Here again?", "neutral", "news"),
    ("Which editor?", "neutral", "question"),
    ("New gloves", "positive", "other"),
    (None, "neutral", "other"),
    ("", "neutral", "other"),
    ("HOW DO I  stop WTF errors", "negative", "question"),
    ("Open Source release", "neutral", "showcase"),
    ("Über café — 数据 😀 thanks", "positive", "other"),
]


@pytest.mark.parametrize("title,sentiment,topic", TITLES)
def test_rule_tags(spark, title, sentiment, topic):
    df = spark.createDataFrame([(title,)], "title string")
    row = df.select(rules.sentiment_of("title").alias("s"), rules.topic_of("title").alias("t")).first()
    assert (row.s, row.t) == (sentiment, topic)


def test_rules_match_plain_python(spark):
    """The column expressions agree with a direct Python reading of the rules."""
    titles = [t for t, _, _ in TITLES] + ["bugfix", "Hiring?", "i made it", "snowflake ga", "KAFKA"]

    def expected(title):
        text = (title or "").lower()
        if any(h in text for h in rules.NEGATIVE_HINTS):
            s = "negative"
        elif any(h in text for h in rules.POSITIVE_HINTS):
            s = "positive"
        else:
            s = "neutral"
        topic = next((label for label, hints in rules.TOPIC_RULES if any(h in text for h in hints)), "other")
        return s, topic

    df = spark.createDataFrame([(t,) for t in titles], "title string")
    got = df.select("title", rules.sentiment_of("title"), rules.topic_of("title")).collect()
    for title, s, t in got:
        assert (s, t) == expected(title), title


def test_rules_stay_in_the_jvm(spark):
    df = spark.createDataFrame([("x",)], "title string").select(rules.topic_of("title"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "ArrowEval" not in plan


def test_any_rule(spark):
    df = spark.createDataFrame([("nothing here",), ("a ga b",), (None,)], "title string")
    got = [r[0] for r in df.select(rules.matches_any_rule("title")).collect()]
    assert got == [False, True, False]
