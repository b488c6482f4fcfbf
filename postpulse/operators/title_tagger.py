"""A title tagger learnt from titles that people tagged by hand.

Naive Bayes: each word, pair of neighbouring words and keyword-rule label of a
title speaks for the labels it was seen with. What is learnt are plain counts,
and titles are scored in whole numbers, so neither the order of the rows nor
their spread over tasks can change a tag.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postpulse import schemas
from postpulse.functions import rules

LABELS = {"sentiment": schemas.ALLOWED_SENTIMENTS, "topic_tag": schemas.ALLOWED_TOPICS}
REVIEWED = {"sentiment": "sentiment", "topic_tag": "topic"}
RULES = {"sentiment": rules.sentiment_of, "topic_tag": rules.topic_of}
WORD = r"[\p{L}\p{N}]+|[?!]"
# The clue that every title has; its counts are those of the labels themselves.
ANY_TITLE = ""
# Added to each count, so that a clue never seen with a label doesn't rule it out.
SMOOTHING = 0.3
# Scores are whole multiples of this part of a natural logarithm.
PARTS = 2**20


def clues(title: Column) -> Column:
    """The distinct clues of a title (NULL counts as empty)."""
    words = F.regexp_extract_all(rules.folded_title(title), F.lit(WORD), F.lit(0))
    pairs = F.zip_with(words, F.slice(words, 2, F.greatest(F.size(words), F.lit(1))), lambda a, b: F.concat_ws(" ", a, b))
    by_rule = [F.concat(F.lit(f"{tag}="), rule(title)) for tag, rule in RULES.items()]
    return F.array_distinct(F.concat(F.array(F.lit(ANY_TITLE), *by_rule), words, pairs))


def learn(reviews: DataFrame) -> DataFrame:
    """The tagger: for each clue, how many reviewed titles with it have each
    allowed label. Other labels are ignored."""
    seen = reviews.select(F.explode(clues(F.col("title"))).alias("clue"), *set(REVIEWED.values()))
    return seen.groupBy("clue").agg(
        *[F.count_if(F.col(REVIEWED[tag]) == label).alias(f"{tag}_{label}") for tag, labels in LABELS.items() for label in labels]
    )


def tag_titles(rows: DataFrame, tagger: DataFrame) -> DataFrame:
    """``rows`` with the ``sentiment`` and ``topic_tag`` the tagger gives each
    title, in place of any they had. Where it has learnt no label of a kind,
    the keyword rules decide.

    Each distinct title is scored once."""
    totals = tagger.where(F.col("clue") == ANY_TITLE).first()
    known = {tag: [label for label in labels if totals and totals[f"{tag}_{label}"]] for tag, labels in LABELS.items()}
    columns = {f"{tag}_{label}": totals[f"{tag}_{label}"] for tag, labels in known.items() for label in labels}

    def weight(name: str, total: int) -> Column:
        share = F.log(F.col(name) + SMOOTHING) - math.log(total + 2 * SMOOTHING)
        return F.round(share * PARTS).cast("bigint").alias(name)

    def best(tag: str) -> Column:
        if not known[tag]:
            return RULES[tag](F.col("_title"))
        scores = [
            F.struct((F.coalesce(F.col(f"{tag}_{label}"), F.lit(0)) + round(math.log(columns[f"{tag}_{label}"]) * PARTS)).alias("score"), F.lit(-place).alias("place"), F.lit(label).alias("label"))
            for place, label in enumerate(known[tag])
        ]
        return F.array_max(F.array(*scores))["label"]

    weights = tagger.where(F.col("clue") != ANY_TITLE).select("clue", *[weight(*item) for item in columns.items()])
    text = F.coalesce("title", F.lit(""))
    titles = rows.select(text.alias("_title")).distinct()
    scored = titles.select("_title", F.explode(clues(F.col("_title"))).alias("clue")).join(weights, "clue", "left")
    scored = scored.groupBy("_title").agg(F.count(F.lit(1)).alias("_clues"), *[F.sum(name).alias(name) for name in columns])
    tags = scored.select("_title", *[best(tag).alias(tag) for tag in LABELS])
    return rows.drop(*LABELS).withColumn("_title", text).join(tags, "_title").drop("_title")
