"""Quality filtering by weak supervision.

Each rule looks at one measure of a text and votes "bad" (-1) or "good" (1),
or abstains (0). Two or three rules look at each kind of damage, so that their
agreement shows which of them to trust. Expectation-maximisation over the
counts of distinct vote patterns estimates how often each rule casts each
vote on good and on bad texts; a text is kept when the posterior probability
that it is good reaches the threshold. A rule that cries out over good and bad
texts alike loses its say.

Defined results: a null text counts as empty; a text below the base minimum
(``base_failed``) is never kept; equal texts get equal results, so repeated
rows stay repeated; an empty table gives an empty result; every input column
travels inside one struct, so its names cannot clash with the measures.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postpulse.functions.plan import fence
from postpulse.llm.texts import stored, table, text_of, words_of

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
THRESHOLD = 0.5
ROUNDS = 100
# What is believed of a rule before any text is seen, and how many texts of
# each class that belief weighs: shares of good and of bad texts with each vote.
BELIEF = {-1: (0.02, 0.3), 0: (0.08, 0.1), 1: (0.9, 0.6)}
BELIEF_TEXTS = 20
# Chance that a text is good at the start, by its number of bad votes.
START = (0.98, 0.5, 0.02)
WINDOW_WORDS = 50

MEASURES = [
    "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
    "n_lines", "n_window_words", "n_capitals", "n_marks", "n_plain_words", "n_upper_words",
]
# Where words start and end.
FIRST, LAST = r"(?<![^\x20\x09-\x0D])", r"(?![^\x20\x09-\x0D])"
PLAIN_WORD = rf"{FIRST}\p{{L}}[\p{{L}}\p{{M}}]*+[.,;:!?]?+{LAST}"
UPPER_WORD = rf"{FIRST}(?:[^\p{{Ll}}\p{{Lu}}\x20\x09-\x0D]*+\p{{Lu}}){{2}}[^\p{{Ll}}\x20\x09-\x0D]*+{LAST}"


def measure(docs: DataFrame, text: str = "text", carry: str = "*") -> DataFrame:
    """Per row of ``docs``: its columns ``carry`` as struct ``document``, and
    the measures of its whole text. A narrow step: nothing is shuffled.

    The fences keep the optimizer from moving an array's definition into a
    lambda over it, where it would run again for each element."""
    words = docs.select(F.struct(carry).alias("document"), text_of(text).alias("body"))
    words = fence(words.select("*", words_of(F.col("body")).alias("words")))
    # Equality of words and lines is told by 64-bit hashes.
    hashed = fence(words.select("*", F.transform("words", lambda word: F.xxhash64(word)).alias("hashes")))
    triples = F.transform(
        F.sequence(F.lit(0), F.size("hashes") - 3),
        lambda i: F.xxhash64(F.get("hashes", i), F.get("hashes", i + 1), F.get("hashes", i + 2)),
    )
    lines = F.filter(F.split("body", "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    no_triples = F.array().cast("array<bigint>")
    parts = fence(
        hashed.select(
            "*",
            F.when(F.size("hashes") >= 3, triples).otherwise(no_triples).alias("triples"),
            F.transform(lines, lambda line: F.xxhash64(line)).alias("lines"),
        )
    )
    # Only texts that repeat a triple pay for finding where the repeats stand.
    repeats = F.size(F.array_distinct("triples")) < F.size("triples")
    ordered = F.sort_array(F.transform("triples", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    parts = fence(parts.select("*", F.when(repeats, ordered).alias("ordered")))
    twice = F.filter(
        "ordered",
        lambda e, j: (e.h == F.get("ordered", j - 1).h) | F.coalesce(e.h == F.get("ordered", j + 1).h, F.lit(False)),
    )
    parts = fence(parts.select("*", F.sort_array(F.transform(twice, lambda e: e.i)).alias("starts")))
    # A repeated triple covers three words, less those the next one covers.
    covered = F.aggregate(
        F.transform("starts", lambda p, j: F.least(F.lit(3), F.coalesce(F.get("starts", j + 1) - p, F.lit(3)))),
        F.lit(0),
        lambda total, n: total + n,
    )
    window = lambda k: F.size(F.array_distinct(F.slice("hashes", k * WINDOW_WORDS + 1, WINDOW_WORDS)))
    windows = F.sequence(F.lit(0), F.ceil(F.size("hashes") / WINDOW_WORDS).cast("int"))
    without = lambda pattern: F.length("body") - F.length(F.regexp_replace("body", pattern, ""))
    measures = parts.select(
        "document",
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        without(r"[#*$%&|<>]").cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.coalesce(covered, F.lit(0)).cast("long").alias("n_repeat_words"),
        F.size("lines").cast("long").alias("n_lines"),
        F.aggregate(windows, F.lit(0), lambda total, k: total + window(k)).cast("long").alias("n_window_words"),
        without(r"\p{Lu}").cast("long").alias("n_capitals"),
        without(r"[^\p{L}\p{M}\p{N}\x20\x09-\x0D]").cast("long").alias("n_marks"),
        F.regexp_count("body", F.lit(PLAIN_WORD)).cast("long").alias("n_plain_words"),
        F.regexp_count("body", F.lit(UPPER_WORD)).cast("long").alias("n_upper_words"),
    )
    return fence(measures)


def base_failed() -> Column:
    """Too few words, or more than half of them in repeated triples."""
    return (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))


def rule_votes() -> dict[str, Column]:
    """Each rule's vote on a text's measures. None depends on its length."""
    words = F.greatest(F.col("n_words"), F.lit(1))
    per_word = lambda name: F.col(name) / words

    def high(measure: Column, bad: float, good: float) -> Column:
        """Bad above one bound, good below the other."""
        return F.when(measure > bad, -1).when(measure < good, 1).otherwise(0).cast("int")

    def low(measure: Column, bad: float, good: float) -> Column:
        return high(-measure, -bad, -good)

    return {
        # Text that says the same again.
        "variety": low(per_word("n_window_words"), 0.45, 0.65),
        "repeats": high(per_word("n_repeat_words"), 0.2, 0.05),
        "lines": high(F.col("n_dup_lines") / F.greatest(F.col("n_lines"), F.lit(1)), 0.3, 0.01),
        # Marks where words should be.
        "symbols": high(per_word("n_symbols"), 0.1, 0.01),
        "marks": high(per_word("n_marks"), 0.6, 0.3),
        "plain_words": low(per_word("n_plain_words"), 0.6, 0.85),
        # Shouting.
        "capitals": high(per_word("n_capitals"), 1.0, 0.3),
        "upper_words": high(per_word("n_upper_words"), 0.3, 0.05),
        "word_length": high(F.abs(per_word("word_chars") - 6), 3.0, 2.5),
    }


@dataclass(frozen=True)
class VoteModel:
    """``log_odds[rule][vote]``: how far the vote moves the odds for "good"."""

    prior_log_odds: float
    log_odds: dict[str, dict[int, float]]

    def posterior(self) -> Column:
        """Probability that the row's text is good, from its vote columns."""
        total = F.lit(self.prior_log_odds)
        for rule, by_vote in self.log_odds.items():
            vote = F.col(f"votes.{rule}")
            total = total + F.when(vote == -1, by_vote[-1]).when(vote == 1, by_vote[1]).otherwise(by_vote[0])
        return 1 / (1 + F.exp(-total))


def fit_votes(patterns: list[tuple[tuple[int, ...], int]], rules: list[str], rounds: int = ROUNDS) -> VoteModel:
    """Expectation-maximisation of a two-class model with independent rules.

    ``patterns`` holds each distinct vote pattern with its row count: at most
    3 to the power of the number of rules, whatever the table's size. The
    start takes a text for bad when two rules say so. From there the share of
    good texts and what each vote is worth follow from the votes alone; that a
    rule abstains is a vote as well. A belief worth ``BELIEF_TEXTS`` texts keeps
    tables of a few rows from leaping to conclusions.
    """
    good = [START[min(votes.count(-1), len(START) - 1)] for votes, _ in patterns]
    total = sum(n for _, n in patterns)
    for _ in range(rounds):
        kept = sum(g * n for g, (_, n) in zip(good, patterns))
        share = (kept + BELIEF_TEXTS) / (total + 1.25 * BELIEF_TEXTS)
        start, odds = math.log(share / (1 - share)), {}
        for k, rule in enumerate(rules):
            odds[rule] = {}
            for vote, (of_good, of_bad) in BELIEF.items():
                n_vote = sum(n for votes, n in patterns if votes[k] == vote)
                n_good = sum(g * n for g, (votes, n) in zip(good, patterns) if votes[k] == vote)
                share_good = (n_good + of_good * BELIEF_TEXTS) / (kept + BELIEF_TEXTS)
                share_bad = (n_vote - n_good + of_bad * BELIEF_TEXTS) / (total - kept + BELIEF_TEXTS)
                odds[rule][vote] = math.log(share_good / share_bad)
        before = good
        moved = [start + sum(odds[rule][vote] for rule, vote in zip(rules, votes)) for votes, _ in patterns]
        good = [1 / (1 + math.exp(-max(-500.0, min(500.0, x)))) for x in moved]
        if max((abs(a - b) for a, b in zip(before, good)), default=0.0) < 1e-6:
            break
    return VoteModel(start, odds)


def judge(docs: DataFrame, text: str = "text", carry: str = "*", threshold: float = THRESHOLD) -> DataFrame:
    """Struct ``document``, measures, ``votes``, ``base_failed``, posterior
    ``quality`` and the verdict ``kept`` of every row.

    The measures are stored once; the pattern counts and the verdicts both
    read them, so the texts are read a single time.
    """
    rules = rule_votes()
    measured = measure(docs, text, carry).select("*", F.struct(*[v.alias(k) for k, v in rules.items()]).alias("votes"))
    measured = stored(measured, "quality")
    patterns = [(tuple(r.votes), r.n) for r in measured.groupBy("votes").agg(F.count("*").alias("n")).orderBy("votes").collect()]
    judged = measured.select("*", base_failed().alias("base_failed"), fit_votes(patterns, list(rules)).posterior().alias("quality"))
    return judged.select("*", (~F.col("base_failed") & (F.col("quality") >= threshold)).alias("kept"))


def keep_good(docs: DataFrame, text: str = "text", threshold: float = THRESHOLD) -> DataFrame:
    """The rows of ``docs`` judged good, with their own columns."""
    return judge(docs, text, threshold=threshold).filter("kept").select("document.*")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Measures and verdict of every document."""
    judged = judge(table(spark, folder, "documents"), carry="doc_id")
    return judged.select("document.doc_id", *MEASURES[:5], "base_failed", "kept", "quality")
