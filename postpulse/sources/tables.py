"""Readers for the landed inputs and stored layers, always with declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from postpulse import schemas

# Names of the tables a data folder holds.
LISTINGS = "listing_responses"
MESSAGES = "post_messages"
BRONZE = "bronze_snapshots"
SILVER = "silver_posts"
GOLD = "gold_hourly"
TAG_CALLS = "tag_calls"
TITLE_REVIEWS = "title_reviews"
TAKEDOWNS = "takedown_requests"

_SCHEMAS: dict[str, StructType] = {
    LISTINGS: schemas.LISTING,
    MESSAGES: schemas.MESSAGE,
    BRONZE: schemas.BRONZE,
    SILVER: schemas.SILVER,
    GOLD: schemas.GOLD,
    TAG_CALLS: schemas.TAG_CALL,
    TITLE_REVIEWS: schemas.TITLE_REVIEW,
    TAKEDOWNS: schemas.TAKEDOWN,
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one table of a data folder with its declared schema."""
    return spark.read.schema(_SCHEMAS[name]).parquet(table_path(folder, name))


def listings(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, LISTINGS)


def messages(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, MESSAGES)


def bronze(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, BRONZE)


def silver(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, SILVER)


def gold(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, GOLD)


def tag_calls(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, TAG_CALLS)


def title_reviews(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, TITLE_REVIEWS)


def takedown_requests(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, TAKEDOWNS)


def empty(spark: SparkSession, schema: StructType) -> DataFrame:
    return spark.createDataFrame([], schema)
