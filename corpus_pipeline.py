"""Turn raw documents into packed training sequences.

Each stage is a function of (spark, docs, folder) that returns a DataFrame;
it works on all that the stage before it kept. All but the last return the
columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from postpulse.llm import jaccard_join, packing, personal_data, quality
from postpulse.llm.texts import stored, table
from postpulse.llm.tokens import tokenizer_definition


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that the quality rules reject."""
    return quality.keep_good(docs)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return jaccard_join.keep_first(docs)


def hide_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace personal data in the texts by its kind."""
    return personal_data.redact(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Deal the documents' token ids to training sequences."""
    return packing.pack(docs, tokenizer_definition())


STAGES = [
    ("quality rules", keep_good),
    ("near copies", keep_one_of_each),
    ("personal data", hide_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents of ``folder``; each result is written to
    the shared checkpoint folder and read back by the next stage."""
    docs = table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
