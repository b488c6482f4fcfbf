"""Which fields listed posts carry, day by day, and with which JSON types."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postpulse.functions import coerce as C
from postpulse.sources.listings import failed_response_filter


def _fields(child: Column) -> Column:
    """Name and type of each field of a child's ``data``, led by one entry
    without a name for the child itself; NULL if it has no such object."""
    values = F.map_entries(F.try_variant_get(child, "$.data", "map<string,variant>"))
    named = F.transform(values, lambda e: F.struct(e["key"].alias("field"), F.coalesce(C.kind(e["value"]), F.lit("VOID")).alias("kind")))
    itself = F.struct(F.lit(None).cast("string").alias("field"), F.lit("OBJECT").alias("kind"))
    return F.concat(F.array(itself), named)


def listing_field_drift(responses: DataFrame) -> DataFrame:
    """Per UTC day and field: the day's listed posts, how many lack the field,
    and how many hold a null, text, number, boolean or nested value in it.

    Bodies are read where they lie. Only names and types are compared between
    tasks, to count a response that landed twice once.
    """
    parsed = failed_response_filter(responses).select("subreddit", "fetched_at", C.whole_json("body").alias("_doc"))
    children = parsed.select("subreddit", "fetched_at", F.try_variant_get("_doc", "$.data.children", "array<variant>").alias("_children"))
    found = F.flatten(F.filter(F.transform("_children", _fields), lambda fields: fields.isNotNull()))
    once = children.select("subreddit", "fetched_at", found.alias("_found")).groupBy("subreddit", "fetched_at").agg(F.any_value("_found", F.lit(True)).alias("_found"))
    entries = once.select(F.to_date("fetched_at").alias("day"), F.inline("_found"))
    kind = F.col("kind")
    types = {
        "nulls": kind == "VOID",
        "texts": kind == "STRING",
        "numbers": C.is_number(kind, kind),
        "booleans": kind == "BOOLEAN",
        "nested": kind.startswith("OBJECT") | kind.startswith("ARRAY"),
    }
    counts = entries.groupBy("day", "field").agg(F.count(F.lit(1)).alias("_with"), *[F.count_if(test).alias(name) for name, test in types.items()])
    children_of_day = F.max(F.when(F.col("field").isNull(), F.col("_with"))).over(Window.partitionBy("day"))
    return counts.withColumn("children", children_of_day).where(F.col("field").isNotNull()).select(
        "day", "field", "children", (F.col("children") - F.col("_with")).alias("absent"), *types
    )
