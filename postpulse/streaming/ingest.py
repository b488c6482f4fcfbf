"""Structured Streaming jobs over the post message log.

Sources: a Kafka topic (``format='kafka'``: earliest offsets on first start,
the checkpoint afterwards) or, offline, Parquet files of the same columns
(a folder or a glob). Progress lives in the checkpoint and state lives in
keyed tables, never in an expiring state store: snapshot deduplication
must hold for arbitrarily late copies, so each micro-batch anti-joins its
keys against the stored keys of the batch's fetch dates only.

Every micro-batch writer is idempotent, so a batch that is replayed after a
failure (Spark commits the offsets only after ``foreachBatch`` returns)
writes nothing twice.
"""

from __future__ import annotations

import logging
from datetime import timedelta

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postpulse import schemas
from postpulse.plans import refresh
from postpulse.operators import merges, snapshots, surges, tagging
from postpulse.sources import messages as M
from postpulse.sources import storage
from postpulse.sources.warehouse import LAST_APPEND, PublishConflict, Warehouse, fetch_dates, gathered_by_date, new_name

log = logging.getLogger("postpulse")

PUBLISH_ATTEMPTS = 5
# Keys of a commit marker: the last append that Silver holds, and the folder of
# the posts known to Bronze alone.
MERGED, OUTSIDERS = "merged", "outsiders"

DEDUP_DDL = (
    "post_id string, fetched_at timestamp, partition int, offset bigint, subreddit string, "
    "score int, num_comments int"
)
DEDUP_COLUMNS = [part.split(" ")[0] for part in DEDUP_DDL.split(", ")]


def message_source(
    spark: SparkSession,
    path: str,
    fmt: str = "parquet",
    topic: str = schemas.POST_TOPIC,
    max_per_trigger: int | None = None,
) -> DataFrame:
    """The post topic as a stream with the seven message columns."""
    if fmt == "kafka":
        reader = (
            spark.readStream.format("kafka")
            .option("kafka.bootstrap.servers", path)
            .option("subscribe", topic)
            .option("startingOffsets", "earliest")
            .option("failOnDataLoss", "true")
        )
        if max_per_trigger:
            reader = reader.option("maxOffsetsPerTrigger", max_per_trigger)
        return reader.load().select(*schemas.MESSAGE_COLUMNS)
    reader = spark.readStream.schema(schemas.MESSAGE).format(fmt)
    if max_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_per_trigger)
    return reader.load(path)


def _run(stream_writer, checkpoint: str, available_now: bool, interval: str | None):
    writer = stream_writer.option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif interval:
        writer = writer.trigger(processingTime=interval)
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


def mirror_stream(source: DataFrame, sink: str, checkpoint: str, available_now: bool = True):
    """Copy the topic to a Parquet folder, exactly once across restarts."""
    return _run(source.writeStream.format("parquet").option("path", sink), checkpoint, available_now, None)


class BronzeIngest:
    """foreachBatch writer: decode, quarantine rejects, append new snapshot keys
    to Bronze, and optionally refresh Silver and Gold from the batch's posts."""

    def __init__(self, warehouse: Warehouse, quarantine: str, refresh_layers: bool = False):
        self.warehouse = warehouse
        self.quarantine = quarantine
        self.refresh_layers = refresh_layers

    def __call__(self, batch: DataFrame, epoch_id: int) -> None:
        # Streams plan with a fixed number of partitions for the sake of their
        # state. This one has none, so its partitions may follow the data.
        batch.sparkSession.conf.set("spark.sql.adaptive.enabled", "true")
        rejected = F.col("reason").isNotNull()
        # Decoding is most of the work, and a log may come in few or uneven parts.
        spread = batch.select("partition", "offset", "key", "value").repartition("partition", "offset")
        classified = M.classify(spread).select(
            "partition", "offset", F.when(rejected, F.col("key")).alias("key"), "reason", *schemas.BRONZE_COLUMNS
        ).persist()
        try:
            (
                classified.where(rejected)
                .select("partition", "offset", "key", "reason")
                .write.mode("overwrite")
                .parquet(f"{self.quarantine}/epoch={epoch_id}")
            )
            accepted = classified.where(~rejected).select("partition", "offset", *schemas.BRONZE_COLUMNS)
            firsts = M.first_arrivals(accepted).persist()
            try:
                dates = fetch_dates(firsts)
                before = self.warehouse.newest()[1].get(LAST_APPEND, "")
                stored = self.warehouse.bronze(dates)
                if self.refresh_layers:
                    keys = firsts.select(*schemas.BRONZE_KEY)
                    stored = stored.select(*snapshots.SILVER_INPUTS).join(keys, schemas.BRONZE_KEY, "left_semi").persist()
                try:
                    fresh = firsts.join(stored.select(*schemas.BRONZE_KEY), schemas.BRONZE_KEY, "left_anti")
                    appended = self.warehouse.append_bronze(gathered_by_date(fresh), dates)
                    if self.refresh_layers:
                        self._refresh(firsts, stored, before, appended)
                finally:
                    stored.unpersist()
            finally:
                firsts.unpersist()
        finally:
            classified.unpersist()

    def _refresh(self, firsts: DataFrame, stored: DataFrame, before: str, appended: str) -> None:
        """Merge Silver from the Bronze rows of the batch's keys, newer only,
        rule-tag untagged posts, upsert the Gold buckets that changed, and
        publish both together.

        Those rows are the ones ``stored`` before the batch and the batch's
        accepted rows, so what was just written need not be read back. The
        stored ones (not just the newly appended ones) feed the merge, so a
        retry after a failure between the Bronze and Silver writes still merges
        them; the accepted ones let a post whose stored copy lacks a title
        enter Silver, and so do the snapshots that a post outside Silver had
        when the stream began.
        """
        wh = self.warehouse
        touched = firsts.select("post_id").distinct().persist()
        try:
            for _ in range(PUBLISH_ATTEMPTS):
                wh.begin()
                state, silver_before, gold_before = wh.state(), wh.silver(), wh.gold()
                rows = stored.unionByName(firsts.select(*snapshots.SILVER_INPUTS))
                rows = rows.unionByName(outsiders(wh).join(touched, "post_id", "left_semi"))
                rows = wh.without_removed(rows)
                merged = tagging.tag_backlog(merges.silver_merge_newer(silver_before, snapshots.latest_with_titled(rows)), limit=None)
                # Silver holds all of Bronze as long as nobody else has appended.
                notes = {MERGED: appended} if state.get(MERGED) == before else {}
                try:
                    wh.publish(
                        silver=merged,
                        gold=lambda fresh: refresh.refresh_gold_of(gold_before, silver_before, fresh, touched),
                        notes=notes,
                    )
                    return
                except PublishConflict as conflict:
                    log.info("merging the micro-batch again: %s", conflict)
        finally:
            touched.unpersist()
        raise PublishConflict(f"other jobs keep publishing to {wh.root}")


def outsiders(warehouse: Warehouse) -> DataFrame:
    """The newest snapshots of posts that were not in Silver when the stream
    began. They enter with their first accepted message."""
    folder = warehouse.state().get(OUTSIDERS)
    if not folder:
        rows = warehouse.spark.createDataFrame([], schemas.BRONZE)
    else:
        rows = warehouse.spark.read.schema(schemas.BRONZE).parquet(f"{warehouse.root}/outsiders/{folder}")
    return rows.select(*snapshots.SILVER_INPUTS)


def catch_up(warehouse: Warehouse) -> None:
    """Bring the posts in Silver up to their newest stored snapshot, tag those
    without tags and rebuild Gold, unless Silver already holds all appends.

    Each micro-batch merges only the posts it touches, which keeps Silver
    equal to the newest stored snapshot of every post only if that held
    before the stream started; this establishes it. It adds no posts: those
    known to Bronze alone are set aside until a message names them.
    """
    warehouse.begin()
    state = warehouse.state()
    last = state.get(LAST_APPEND, "")
    if state.get(MERGED) == last:
        return
    silver, gold_before = warehouse.silver(), warehouse.gold()
    latest = snapshots.latest_snapshot(warehouse.bronze(), snapshots.SILVER_INPUTS).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        folder = new_name()
        latest.join(silver, "post_id", "left_anti").write.parquet(f"{warehouse.root}/outsiders/{folder}")
        known = latest.join(silver, "post_id", "left_semi")
        warehouse.publish(
            silver=tagging.tag_backlog(merges.silver_upsert(silver, known, only_newer=True), limit=None),
            gold=lambda fresh: refresh.refresh_gold(gold_before, fresh),
            notes={MERGED: last, OUTSIDERS: folder},
        )
    finally:
        latest.unpersist()


def bronze_ingest_stream(
    source: DataFrame,
    warehouse: Warehouse,
    checkpoint: str,
    quarantine: str,
    refresh_layers: bool = False,
    available_now: bool = True,
    interval: str | None = None,
):
    """Stream messages into Bronze (and, with ``refresh_layers``, keep Silver
    and Gold current after each micro-batch, starting from a catch-up merge
    of what Bronze already holds)."""
    if refresh_layers:
        catch_up(warehouse)
    writer = source.writeStream.foreachBatch(BronzeIngest(warehouse, quarantine, refresh_layers))
    return _run(writer, checkpoint, available_now, interval)


class SnapshotDedup:
    """foreachBatch writer keeping one row per snapshot key, first arrival
    winning, in a table partitioned by fetch date."""

    def __init__(self, table: str):
        self.table = table

    def stored(self, spark: SparkSession, dates: list) -> DataFrame:
        if not storage.exists(spark, self.table) or not dates:
            return spark.createDataFrame([], DEDUP_DDL)
        schema = f"{DEDUP_DDL}, fetch_date date"
        return (
            spark.read.schema(schema)
            .option("basePath", self.table)
            .parquet(self.table)
            .where(F.col("fetch_date").isin(dates))
        )

    def __call__(self, batch: DataFrame, epoch_id: int) -> None:
        spark = batch.sparkSession
        accepted = M.decode(batch)
        cols = ["partition", "offset", "subreddit", "score", "num_comments"]
        firsts = M.first_arrivals(accepted, ["post_id", "fetched_at", *cols]).persist()
        try:
            dates = fetch_dates(firsts)
            stored = self.stored(spark, dates).select(*schemas.BRONZE_KEY)
            fresh = firsts.join(stored, schemas.BRONZE_KEY, "left_anti")
            (
                fresh.select(*DEDUP_COLUMNS)
                .withColumn("fetch_date", F.to_date("fetched_at"))
                .write.mode("append")
                .partitionBy("fetch_date")
                .parquet(self.table)
            )
        finally:
            firsts.unpersist()

    def read(self, spark: SparkSession) -> DataFrame:
        if not storage.exists(spark, self.table):
            return spark.createDataFrame([], DEDUP_DDL)
        schema = f"{DEDUP_DDL}, fetch_date date"
        return spark.read.schema(schema).option("basePath", self.table).parquet(self.table).drop("fetch_date")


def snapshot_dedup_stream(source: DataFrame, table: str, checkpoint: str, available_now: bool = True):
    """Stream the log into a table of distinct snapshot keys (state never expires)."""
    return _run(source.writeStream.foreachBatch(SnapshotDedup(table)), checkpoint, available_now, None)


class SurgeAlerts:
    """foreachBatch writer that reports posts whose score jumps.

    Time is the fetch time, so a snapshot that arrives days late counts where
    it belongs: it can only add a surge or raise the gain of a known one,
    never take one back. Each micro-batch therefore looks only at the posts
    and dates it touches and adds the alerts that are new or larger. The
    alerts of a replayed batch are all known, so none is repeated.
    """

    SNAPSHOT_DDL = "post_id string, fetched_at timestamp, subreddit string, title string, score int"

    def __init__(self, table: str, min_gain: int = surges.MIN_GAIN, minutes: int = surges.MINUTES):
        self.snapshots, self.alerts = f"{table}/snapshots", f"{table}/alerts"
        self.min_gain, self.minutes = min_gain, minutes

    def _stored(self, spark: SparkSession, path: str, ddl: str, day: str, dates: list | None = None) -> DataFrame:
        """The rows of a stored table, of some dates only if given."""
        if not storage.exists(spark, path) or dates == []:
            return spark.createDataFrame([], ddl)
        rows = spark.read.schema(f"{ddl}, {day} date").option("basePath", path).parquet(path)
        return (rows if dates is None else rows.where(F.col(day).isin(dates))).drop(day)

    def __call__(self, batch: DataFrame, epoch_id: int) -> None:
        spark = batch.sparkSession
        columns = [part.split(" ")[0] for part in self.SNAPSHOT_DDL.split(", ")]
        firsts = M.first_arrivals(M.decode(batch), [*columns, "partition", "offset"]).select(*columns).persist()
        try:
            dates = fetch_dates(firsts)
            stored = self._stored(spark, self.snapshots, self.SNAPSHOT_DDL, "fetch_date", dates)
            fresh = firsts.join(stored.select(*schemas.BRONZE_KEY), schemas.BRONZE_KEY, "left_anti")
            fresh.withColumn("fetch_date", F.to_date("fetched_at")).write.mode("append").partitionBy("fetch_date").parquet(self.snapshots)

            reach = -(-self.minutes // (24 * 60))
            around = sorted({date + timedelta(days=k) for date in dates for k in range(-reach, reach + 1)})
            history = self._stored(spark, self.snapshots, self.SNAPSHOT_DDL, "fetch_date", around)
            touched = history.join(firsts.select("post_id").distinct(), "post_id", "left_semi")
            found = surges.surging_snapshots(touched, self.min_gain, self.minutes)
            known = self._stored(spark, self.alerts, surges.ALERT_DDL, "alert_date", around)
            known = known.groupBy("post_id", "alert_at").agg(F.max("gain").alias("_known"))
            new = found.join(known, ["post_id", "alert_at"], "left").where(F.col("_known").isNull() | (F.col("gain") > F.col("_known")))
            (
                new.select(*surges.ALERT_COLUMNS)
                .withColumn("alert_date", F.to_date("alert_at"))
                .write.mode("append")
                .partitionBy("alert_date")
                .parquet(self.alerts)
            )
        finally:
            firsts.unpersist()

    def read(self, spark: SparkSession) -> DataFrame:
        """The first surge of each post, as far as the stream has got."""
        return surges.first_surges(self._stored(spark, self.alerts, surges.ALERT_DDL, "alert_date"))


def surge_alert_stream(source: DataFrame, alerts: SurgeAlerts, checkpoint: str, available_now: bool = True, interval: str | None = None):
    """Watch the log for posts that take off."""
    return _run(source.writeStream.foreachBatch(alerts), checkpoint, available_now, interval)


def snapshot_rate(dedup: DataFrame) -> DataFrame:
    """Distinct snapshots and posts per community and hour of fetch time."""
    per_post = (
        dedup.withColumn("hour_start", F.date_trunc("hour", "fetched_at"))
        .groupBy("hour_start", "subreddit", "post_id")
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    return per_post.groupBy("hour_start", "subreddit").agg(
        F.sum("_n").cast("bigint").alias("snapshots"), F.count(F.lit(1)).alias("posts")
    )
