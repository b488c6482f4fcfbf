"""Keyword tagging rules as JVM-side column expressions.

A title is lower-cased (a NULL title counts as empty) and tested for plain
substrings: no tokenising and no word boundaries, so "debugging" holds
"bug" and "again" holds "ga". Everything stays inside whole-stage codegen;
no Python runs per row.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

# Sentiment hints. A title with any negative hint is negative, otherwise
# positive with any positive hint, otherwise neutral.
NEGATIVE_HINTS = ("broken", "bug", "error", "fail", "horrible", "issue", "stuck", "wtf")
POSITIVE_HINTS = ("amazing", "excited", "great", "launch", "love", "shipped", "thanks")

# Topic rules in priority order; the first label with a matching hint wins,
# and a title matching none is "other".
TOPIC_RULES = (
    ("showcase", ("i built", "i made", "i shipped", "open source", "showcase")),
    ("career", ("career", "fired", "hiring", "interview", "job", "salary")),
    ("tooling", ("airflow", "dbt", "duckdb", "kafka", "pandas", "snowflake", "spark")),
    ("news", ("announc", "ga", "launch", "release", "version")),
    ("question", ("?", "anyone", "help", "how do i")),
)


def folded_title(title: Column | str) -> Column:
    """Lower-cased title with NULL as the empty string."""
    col = F.col(title) if isinstance(title, str) else title
    return F.lower(F.coalesce(col, F.lit("")))


def contains_any(text: Column, hints: tuple[str, ...]) -> Column:
    """True when ``text`` holds any of ``hints`` as a literal substring."""
    return reduce(lambda acc, h: acc | text.contains(h), hints[1:], text.contains(hints[0]))


def sentiment_of(title: Column | str) -> Column:
    """Rule sentiment of a title: negative beats positive, else neutral."""
    text = folded_title(title)
    return (
        F.when(contains_any(text, NEGATIVE_HINTS), F.lit("negative"))
        .when(contains_any(text, POSITIVE_HINTS), F.lit("positive"))
        .otherwise(F.lit("neutral"))
    )


def topic_of(title: Column | str) -> Column:
    """Rule topic of a title: the first matching rule's label, else other."""
    text = folded_title(title)
    chain = None
    for label, hints in TOPIC_RULES:
        cond = contains_any(text, hints)
        chain = F.when(cond, F.lit(label)) if chain is None else chain.when(cond, F.lit(label))
    return chain.otherwise(F.lit("other"))


def matches_any_rule(title: Column | str) -> Column:
    """True when the title holds any sentiment or topic hint."""
    hints = NEGATIVE_HINTS + POSITIVE_HINTS
    for _, topic_hints in TOPIC_RULES:
        hints = hints + topic_hints
    return contains_any(folded_title(title), hints)


def _sql_any(text: str, hints: tuple[str, ...]) -> str:
    return "(" + " OR ".join(f"contains({text}, '{h}')" for h in hints) + ")"


def sentiment_sql(title: str) -> str:
    """The sentiment rule as SQL text (DuckDB and Spark SQL)."""
    text = f"lower(coalesce({title}, ''))"
    return (
        f"CASE WHEN {_sql_any(text, NEGATIVE_HINTS)} THEN 'negative' "
        f"WHEN {_sql_any(text, POSITIVE_HINTS)} THEN 'positive' ELSE 'neutral' END"
    )


def topic_sql(title: str) -> str:
    """The topic rule as SQL text (DuckDB and Spark SQL)."""
    text = f"lower(coalesce({title}, ''))"
    arms = " ".join(f"WHEN {_sql_any(text, hints)} THEN '{label}'" for label, hints in TOPIC_RULES)
    return f"CASE {arms} ELSE 'other' END"


def any_rule_sql(title: str) -> str:
    text = f"lower(coalesce({title}, ''))"
    hints = NEGATIVE_HINTS + POSITIVE_HINTS
    for _, topic_hints in TOPIC_RULES:
        hints = hints + topic_hints
    return _sql_any(text, hints)
