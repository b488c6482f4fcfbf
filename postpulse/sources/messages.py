"""The keyed post message log: encode, publish, decode, admit.

A message's key is the UTF-8 post id and its value the 15-field post record
as UTF-8 JSON. Decoding is strict: every field but ``flair`` must be
present with the right type, and a message that fails lands in a
quarantine with one reason instead of stopping ingestion.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from postpulse import schemas
from postpulse.functions import coerce as C
from postpulse.functions.plan import fence

# JSON options that keep the snapshot key exact: NULL fields are written as
# null, and times keep microseconds and a numeric UTC offset.
ENCODE_OPTIONS = {
    "ignoreNullFields": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSxxx",
}

TEXT_FIELDS = ("post_id", "subreddit", "title", "author", "permalink", "url", "domain", "flair")
REQUIRED_NON_NULL = ("post_id", "subreddit", "title", "fetched_at")
REJECT_REASONS = ("not_utf8", "not_json", "missing_key", "null_required", "bad_type")

# ISO-8601 date-time, with or without fraction and offset.
ISO_TIME = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:?\d{2})?$"
WHOLE_TEXT = r"^\s*[+-]?\d+\s*$"


def encode(snapshots: DataFrame) -> DataFrame:
    """Snapshots as (key, value) messages; post_id and fetched_at kept for checks."""
    record = F.to_json(F.struct(*[F.col(c) for c in schemas.BRONZE_COLUMNS]), ENCODE_OPTIONS)
    return snapshots.select(
        "post_id",
        "fetched_at",
        F.encode("post_id", "UTF-8").alias("key"),
        F.encode(record, "UTF-8").alias("value"),
    )


def _iso_time(v: Column, k: Column) -> Column:
    text = C.as_text(v)
    return F.when(C.is_text(v, k) & text.rlike(ISO_TIME), text.try_cast("timestamp"))


def _whole_int(v: Column, k: Column) -> Column:
    """A whole number or whole-number text within 32 bits, else NULL."""
    num = F.try_variant_get(v, "$", "decimal(38,28)")
    whole = (k == "BIGINT") | (C.is_text(v, k) & C.as_text(v).rlike(WHOLE_TEXT)) | (C.is_number(v, k) & (num == F.floor(num)))
    return F.when(whole, F.try_variant_get(v, "$", "int"))


def _ratio(v: Column, k: Column) -> Column:
    return F.when(C.is_number(v, k) | C.is_text(v, k), C.loose_double(v, k))


def classify(messages: DataFrame) -> DataFrame:
    """Every message with its decoded fields and a reject reason (NULL if accepted).

    The value is validated and parsed once, each field is extracted once,
    and the typed values are computed once before the reason is derived.
    """
    cols = schemas.BRONZE_COLUMNS
    text = F.col("value").cast("string")
    # A missing value is not invalid UTF-8: it is an empty message (not_json).
    staged = messages.select("*", F.coalesce(F.is_valid_utf8(text), F.lit(True)).alias("_utf8"))
    staged = staged.select("*", F.when(F.col("_utf8"), C.whole_json(text)).alias("_doc"))
    staged = staged.select("*", C.kind(F.col("_doc")).alias("_doc_kind"))
    staged = C.staged_fields(staged, "_doc", cols, "_m")

    def v(c: str) -> Column:
        return F.col(f"_mv_{c}")

    def k(c: str) -> Column:
        return F.col(f"_mk_{c}")

    values = {c: F.when(C.is_text(v(c), k(c)), C.as_text(v(c))) for c in TEXT_FIELDS}
    values["score"] = _whole_int(v("score"), k("score"))
    values["num_comments"] = _whole_int(v("num_comments"), k("num_comments"))
    values["upvote_ratio"] = _ratio(v("upvote_ratio"), k("upvote_ratio"))
    for flag in ("over_18", "is_video"):
        values[flag] = F.when(C.is_boolean(v(flag), k(flag)), F.try_variant_get(v(flag), "$", "boolean"))
    values["created_utc"] = _iso_time(v("created_utc"), k("created_utc"))
    values["fetched_at"] = _iso_time(v("fetched_at"), k("fetched_at"))
    typed = staged.select(
        "*", *[values[c].cast(schemas.BRONZE[c].dataType).alias(f"_t_{c}") for c in cols]
    )

    def t(c: str) -> Column:
        return F.col(f"_t_{c}")

    missing = reduce(lambda a, b: a | b, [v(c).isNull() for c in cols if c != "flair"])
    null_required = reduce(lambda a, b: a | b, [k(c) == "VOID" for c in REQUIRED_NON_NULL])

    def nullable(c: str, ok: Column) -> Column:
        return v(c).isNull() | (k(c) == "VOID") | ok

    good_type = C.is_text(v("post_id"), k("post_id")) & C.is_text(v("subreddit"), k("subreddit"))
    good_type = good_type & C.is_text(v("title"), k("title")) & t("fetched_at").isNotNull()
    for c in ("author", "permalink", "url", "domain", "flair"):
        good_type = good_type & nullable(c, C.is_text(v(c), k(c)))
    for c in ("score", "num_comments", "upvote_ratio", "created_utc", "over_18", "is_video"):
        good_type = good_type & nullable(c, t(c).isNotNull())

    reason = (
        F.when(~F.col("_utf8"), F.lit("not_utf8"))
        .when(~C.is_object(F.col("_doc"), F.col("_doc_kind")), F.lit("not_json"))
        .when(missing, F.lit("missing_key"))
        .when(null_required, F.lit("null_required"))
        .when(~good_type, F.lit("bad_type"))
    )
    return fence(
        typed.select(
            *[F.col(c) for c in messages.columns],
            *[t(c).alias(c) for c in cols],
            reason.alias("reason"),
        )
    )


def decode(messages: DataFrame) -> DataFrame:
    """Accepted messages as typed snapshots with their partition and offset."""
    return (
        classify(messages)
        .where(F.col("reason").isNull())
        .select("partition", "offset", *schemas.BRONZE_COLUMNS)
    )


def rejects(messages: DataFrame) -> DataFrame:
    """Messages that cannot become snapshots, each with the first failing reason."""
    return (
        classify(messages)
        .where(F.col("reason").isNotNull())
        .select("partition", "offset", "key", "reason")
    )


def first_arrivals(decoded: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """One row per snapshot key: the accepted message with the lowest
    (partition, offset), even when later copies differ.

    Written as an aggregation of ``min(struct(partition, offset, ...))`` so
    re-published copies of a hot key combine map-side before the shuffle.
    """
    cols = cols or schemas.BRONZE_COLUMNS
    rest = [c for c in cols if c not in ("post_id", "fetched_at", "partition", "offset")]
    first = F.min(F.struct("partition", "offset", *rest)).alias("_first")
    return decoded.groupBy("post_id", "fetched_at").agg(first).select(
        "post_id",
        "fetched_at",
        F.col("_first.partition").alias("partition"),
        F.col("_first.offset").alias("offset"),
        *[F.col(f"_first.{c}").alias(c) for c in rest],
    )


def new_snapshots(decoded: DataFrame, stored: DataFrame) -> DataFrame:
    """First arrivals whose (post_id, fetched_at) is not stored yet."""
    firsts = first_arrivals(decoded)
    return firsts.join(stored.select(*schemas.BRONZE_KEY), schemas.BRONZE_KEY, "left_anti")


def publish(
    messages: DataFrame,
    target: str,
    sink: str = "parquet",
    topic: str = schemas.POST_TOPIC,
    partitions: int = 12,
    options: dict[str, str] | None = None,
) -> int:
    """Publish (key, value) messages; returns the number queued.

    ``sink='kafka'`` writes to a broker (``target`` is the bootstrap
    servers) with all-replica acknowledgement, idempotence, Snappy and a
    50 ms linger; the broker's key partitioner keeps equal keys together.
    Any other sink writes an offline topic folder at ``target``: a message's
    partition is a hash of its key modulo ``partitions``, written as one
    folder per partition, so every message with one key lies in one
    partition however many tasks write.
    """
    obs = Observation("published")
    counted = messages.observe(obs, F.count(F.lit(1)).alias("queued"))
    if sink == "kafka":
        writer = (
            counted.select("key", "value")
            .write.format("kafka")
            .option("kafka.bootstrap.servers", target)
            .option("topic", topic)
            .option("kafka.acks", "all")
            .option("kafka.enable.idempotence", "true")
            .option("kafka.compression.type", "snappy")
            .option("kafka.linger.ms", "50")
        )
        for k, v in (options or {}).items():
            writer = writer.option(k, v)
        writer.save()
    else:
        part = F.pmod(F.xxhash64("key"), F.lit(partitions)).cast("int")
        (
            counted.select("key", "value", F.lit(topic).alias("topic"), part.alias("partition"))
            .write.mode("append")
            .partitionBy("partition")
            .format(sink)
            .save(target)
        )
    return int(obs.get["queued"])


def read_published(spark: SparkSession, target: str) -> DataFrame:
    """An offline topic folder written by :func:`publish`."""
    return spark.read.schema("key binary, value binary, topic string, partition int").parquet(target)
