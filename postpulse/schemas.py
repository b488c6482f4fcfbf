"""Declared schemas of every table the warehouse reads or writes.

Schemas are declared, never inferred, and never migrated.
"""

from __future__ import annotations

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

_TYPES: dict[str, DataType] = {
    "string": StringType(),
    "int": IntegerType(),
    "bigint": LongType(),
    "double": DoubleType(),
    "boolean": BooleanType(),
    "timestamp": TimestampType(),
    "date": DateType(),
    "binary": BinaryType(),
}


def struct(ddl: str) -> StructType:
    """A StructType from flat ``name type, ...`` text (no session needed)."""
    fields = []
    for part in ddl.split(","):
        name, kind = part.split()
        fields.append(StructField(name, _TYPES[kind], True))
    return StructType(fields)

LISTING_DDL = "subreddit string, fetched_at timestamp, status int, body string"

MESSAGE_DDL = (
    "key binary, value binary, topic string, partition int, offset bigint, "
    "timestamp timestamp, timestampType int"
)

BRONZE_DDL = (
    "post_id string, subreddit string, title string, author string, score int, "
    "num_comments int, upvote_ratio double, permalink string, url string, "
    "over_18 boolean, is_video boolean, domain string, flair string, "
    "created_utc timestamp, fetched_at timestamp"
)

SILVER_DDL = (
    "post_id string, subreddit string, title string, author string, score int, "
    "num_comments int, upvote_ratio double, domain string, sentiment string, "
    "topic_tag string, created_utc timestamp, last_seen_at timestamp"
)

GOLD_DDL = (
    "bucket_start timestamp, subreddit string, post_count int, avg_score double, "
    "median_score double, avg_comments double, pct_positive double"
)

TAG_CALL_DDL = (
    "batch_id bigint, called_at timestamp, model string, request string, "
    "response string, error string"
)

TITLE_REVIEW_DDL = "review_id bigint, reviewed_at timestamp, post_id string, title string, sentiment string, topic string"

TAKEDOWN_DDL = "request_id bigint, requested_at timestamp, kind string, value string"

LISTING = struct(LISTING_DDL)
MESSAGE = struct(MESSAGE_DDL)
BRONZE = struct(BRONZE_DDL)
SILVER = struct(SILVER_DDL)
GOLD = struct(GOLD_DDL)
TAG_CALL = struct(TAG_CALL_DDL)
TITLE_REVIEW = struct(TITLE_REVIEW_DDL)
TAKEDOWN = struct(TAKEDOWN_DDL)

# Bronze as stored: with its fetch-date partition column.
BRONZE_PARTITIONED = struct(BRONZE_DDL + ", fetch_date date")
# Bronze in a warehouse, where a rewritten date is a new edition.
BRONZE_STORED = struct(BRONZE_DDL + ", edition string, fetch_date date")

BRONZE_COLUMNS = BRONZE.fieldNames()
SILVER_COLUMNS = SILVER.fieldNames()
GOLD_COLUMNS = GOLD.fieldNames()
MESSAGE_COLUMNS = MESSAGE.fieldNames()

BRONZE_KEY = ["post_id", "fetched_at"]
SILVER_KEY = ["post_id"]
GOLD_KEY = ["bucket_start", "subreddit"]

# Columns each layer requires to be non-NULL, besides its key.
BRONZE_REQUIRED = ["post_id", "subreddit", "title", "fetched_at"]
SILVER_REQUIRED = ["post_id", "subreddit", "title", "last_seen_at"]
GOLD_REQUIRED = [
    "bucket_start", "subreddit", "post_count", "avg_score", "median_score", "avg_comments",
]

# The labels a tagger may emit; anything else is "off-list".
ALLOWED_SENTIMENTS = ("positive", "neutral", "negative")
ALLOWED_TOPICS = ("tooling", "career", "showcase", "news", "question", "other")

# The message topic posts are published to.
POST_TOPIC = "posts"
