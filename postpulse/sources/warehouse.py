"""The three-layer warehouse on plain Parquet.

Layout below the warehouse root::

    bronze/edition=<e>/fetch_date=YYYY-MM-DD/...   append-only snapshots
    silver/<folder>/...                            one immutable folder per version
    gold/<folder>/bucket_date=.../...              one immutable folder per version
    _commits/<number>                              what is current from then on

Parquet has no MERGE or UPDATE, so a keyed merge writes the whole new layer
to a fresh version folder and then publishes it by a commit marker. Readers
take the newest marker, so they never see a half-written layer and a job never
overwrites what it is reading. Markers are numbered, appear whole and never
replace one another; before a job adds the next, it checks that nothing it
built upon has changed since it began, and fails otherwise. So of two jobs
that start together, none undoes the other's work: one publishes, the other
runs again. Folder names are unique, so what a dead run left behind is in
nobody's way. Silver and Gold of one refresh are published by one marker, so
readers see them together.

Bronze grows by appends. Each fetch date is read from one edition; rewriting a
date (see :mod:`postpulse.plans.compaction`) writes a new edition of it and
the marker switches readers over. Replaced files stay until their owner
deletes them. A table format with MERGE (Delta Lake, Iceberg) would replace
all of this; the operators above this module would not change.

Existing tables can be attached read-only: an attached Bronze is read
together with the appended folder, until its rows are taken over (see
:mod:`postpulse.plans.takedowns`), and attached Silver and Gold serve as
version 0.

Posts removed on request are on a list in ``removed/<folder>``, which every
load heeds.
"""

from __future__ import annotations

import json
import uuid
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postpulse import schemas
from postpulse.sources import storage

FIRST_EDITION = "first"
# Keys of a commit marker: the folders of Silver and Gold, the last append to
# Bronze, and, for each fetch date, its edition and its own last append.
SILVER, GOLD, LAST_APPEND, EDITION, APPENDED = "silver", "gold", "last_append", "edition/", "appended/"
# The list of removed posts, and whether the attached Bronze was taken over.
REMOVED, TAKEN_OVER = "removed", "taken_over"


class PublishConflict(RuntimeError):
    """Another job has changed what this one built upon; run it again."""


def new_name(number: int = 0) -> str:
    """A folder name nobody else uses."""
    return f"v{number:08d}-{uuid.uuid4().hex[:12]}"


def fetch_dates(rows: DataFrame) -> list:
    """Distinct UTC fetch dates of a load: a short list that names the Bronze
    partitions it belongs to."""
    return [r[0] for r in rows.select(F.to_date("fetched_at")).distinct().collect()]


def gathered_by_date(rows: DataFrame) -> DataFrame:
    """``rows`` with those of one fetch date brought together, so that a load
    adds as few files per date as its size needs, however many tasks it had."""
    return rows.withColumn("fetch_date", F.to_date("fetched_at")).hint("rebalance", "fetch_date").drop("fetch_date")


@dataclass
class Warehouse:
    spark: SparkSession
    root: str
    attached: dict[str, str] = field(default_factory=dict)
    base: dict[str, str] | None = field(default=None, init=False)

    # -- locations -----------------------------------------------------
    @property
    def bronze_path(self) -> str:
        return f"{self.root}/bronze"

    def _version_path(self, layer: str, version: str) -> str:
        return f"{self.root}/{layer}/{version}"

    @property
    def _commits(self) -> str:
        return f"{self.root}/_commits"

    # -- commits -------------------------------------------------------
    def begin(self) -> None:
        """Start a job: what it reads from here on is what it builds upon."""
        self.base = None

    def newest(self) -> tuple[int, dict[str, str]]:
        """Number and content of the newest commit marker."""
        numbers = [int(n) for n in storage.child_names(self.spark, self._commits) if n.isdigit()]
        if not numbers:
            return 0, {}
        return max(numbers), json.loads(storage.read_text(self.spark, f"{self._commits}/{max(numbers):08d}"))

    def state(self) -> dict[str, str]:
        """What is current, noted as what this job builds upon."""
        state = self.newest()[1]
        if self.base is None:
            self.base = state
        return state

    def commit(self, changes: dict[str, str], built_upon: list[str]) -> None:
        """Make ``changes`` current unless one of the keys ``built_upon`` has
        changed since this job began. Changes to other keys are kept."""
        base = self.base if self.base is not None else self.state()
        while True:
            number, now = self.newest()
            if changed := [key for key in built_upon if now.get(key) != base.get(key)]:
                raise PublishConflict(f"another job changed {', '.join(changed)} of {self.root}; run this one again")
            if storage.publish_text(self.spark, f"{self._commits}/{number + 1:08d}", json.dumps({**now, **changes})):
                self.begin()
                return

    # -- reads ---------------------------------------------------------
    def _read_layer(self, layer: str, schema, version: str) -> DataFrame:
        if not version:
            if layer in self.attached:
                return self.spark.read.schema(schema).parquet(self.attached[layer])
            return self.spark.createDataFrame([], schema)
        return (
            self.spark.read.schema(schema)
            .parquet(self._version_path(layer, version))
            .select(*schema.fieldNames())
        )

    def silver(self) -> DataFrame:
        return self._read_layer("silver", schemas.SILVER, self.state().get(SILVER, ""))

    def gold(self) -> DataFrame:
        return self._read_layer("gold", schemas.GOLD, self.state().get(GOLD, ""))

    def bronze(self, dates: list | None = None) -> DataFrame:
        """All stored snapshots, or those fetched on the given UTC dates only:
        the attached table plus every appended row.

        The appended folder is pruned by its ``fetch_date`` partitions; the
        attached table by a ``fetched_at`` range that reaches the Parquet
        scan as a pushed filter.
        """
        attached_path = self.attached_bronze()
        if dates == [] or (attached_path is None and not storage.exists(self.spark, self.bronze_path)):
            return self.spark.createDataFrame([], schemas.BRONZE)
        appended = self.appended_bronze(dates)
        if attached_path is None:
            return appended
        attached = self.spark.read.schema(schemas.BRONZE).parquet(attached_path)
        if dates:
            attached = attached.where(
                (F.col("fetched_at") >= F.lit(min(dates)).cast("timestamp"))
                & (F.col("fetched_at") < F.date_add(F.lit(max(dates)), 1).cast("timestamp"))
                & F.to_date("fetched_at").isin(dates)
            )
        return attached.unionByName(appended)

    def attached_bronze(self) -> str | None:
        """The attached Bronze table, if it is still read."""
        return None if TAKEN_OVER in self.state() else self.attached.get("bronze")

    def removed_posts(self) -> DataFrame:
        """Ids of the posts removed for good."""
        folder = self.state().get(REMOVED)
        if not folder:
            return self.spark.createDataFrame([], "post_id string")
        return self.spark.read.schema("post_id string").parquet(f"{self.root}/removed/{folder}")

    def without_removed(self, rows: DataFrame) -> DataFrame:
        """``rows`` but for those of removed posts."""
        if REMOVED not in self.state():
            return rows
        return rows.join(self.removed_posts(), "post_id", "left_anti").select(*rows.columns)

    def _edition(self) -> Column:
        """The current edition of the row's fetch date."""
        rewritten = {key.removeprefix(EDITION): name for key, name in self.state().items() if key.startswith(EDITION)}
        if not rewritten:
            return F.lit(FIRST_EDITION)
        names = F.create_map(*[F.lit(x) for pair in rewritten.items() for x in pair])
        return F.coalesce(names[F.col("fetch_date").cast("string")], F.lit(FIRST_EDITION))

    def appended_bronze(self, dates: list | None = None) -> DataFrame:
        """The rows in the warehouse's own Bronze folder."""
        if not storage.exists(self.spark, self.bronze_path):
            return self.spark.createDataFrame([], schemas.BRONZE)
        stored = self.spark.read.schema(schemas.BRONZE_STORED).option("basePath", self.bronze_path).parquet(self.bronze_path)
        stored = stored.where(F.col("edition") == self._edition())
        if dates is not None:
            stored = stored.where(F.col("fetch_date").isin(dates))
        return stored.select(*schemas.BRONZE_COLUMNS)

    # -- writes --------------------------------------------------------
    def append_bronze(self, rows: DataFrame, dates: list | None = None) -> str:
        """Append snapshot rows to Bronze, partitioned by UTC fetch date.

        ``dates`` names the fetch dates in ``rows`` if the caller knows them.
        Rows of removed posts are left out. Fails if one of the dates was
        rewritten meanwhile, as the rows then went to files that are no longer
        read, or if posts were removed. Returns the name of the append.
        """
        dates = fetch_dates(rows) if dates is None else dates
        self.begin()
        dated = self.without_removed(rows.select(*schemas.BRONZE_COLUMNS)).withColumn("fetch_date", F.to_date("fetched_at"))
        dated.withColumn("edition", self._edition()).write.mode("append").partitionBy("edition", "fetch_date").parquet(self.bronze_path)
        name = new_name()
        self.commit({LAST_APPEND: name} | {f"{APPENDED}{d}": name for d in dates}, [REMOVED, *[f"{EDITION}{d}" for d in dates]])
        return name

    def publish(self, silver: DataFrame | None = None, gold=None, notes: dict[str, str] | None = None) -> None:
        """Write new Silver and/or Gold versions, then publish both with one marker.

        ``gold`` may be a DataFrame or a function of the freshly written
        Silver, so Gold is computed from the stored rows rather than by
        re-running Silver's plan. A layer passed as None keeps its current
        version. The new folders are complete before the marker appears, and
        the inputs may be read from the current versions: those are never
        touched. ``notes`` are kept in the marker. Fails if another job has
        published Silver or Gold since this one first read a layer.
        """
        current = self.state().get(SILVER, "")
        name = new_name(self.newest()[0] + 1)
        changes = dict(notes or {})
        if silver is not None:
            current = changes[SILVER] = name
            silver.select(*schemas.SILVER_COLUMNS).write.mode("errorifexists").parquet(self._version_path("silver", name))
        if gold is not None:
            changes[GOLD] = name
            rows = gold(self._read_layer("silver", schemas.SILVER, current)) if callable(gold) else gold
            (
                rows.select(*schemas.GOLD_COLUMNS)
                .withColumn("bucket_date", F.to_date("bucket_start"))
                .write.mode("errorifexists")
                .partitionBy("bucket_date")
                .parquet(self._version_path("gold", name))
            )
        self.commit(changes, [SILVER, GOLD])

    def init(self) -> DataFrame:
        """Create each missing layer empty with its declared schema.

        Existing layers keep their rows. Returns one row per layer with its
        row count; calling it again changes nothing.
        """
        if "bronze" not in self.attached and not storage.exists(self.spark, self.bronze_path):
            self.append_bronze(self.spark.createDataFrame([], schemas.BRONZE))
        state = self.state()
        need_silver = SILVER not in state and "silver" not in self.attached
        need_gold = GOLD not in state and "gold" not in self.attached
        if need_silver or need_gold:
            self.publish(
                silver=self.spark.createDataFrame([], schemas.SILVER) if need_silver else None,
                gold=self.spark.createDataFrame([], schemas.GOLD) if need_gold else None,
            )
        counts = [
            ("bronze", self.bronze().count()),
            ("silver", self.silver().count()),
            ("gold", self.gold().count()),
        ]
        return self.spark.createDataFrame(counts, "layer string, row_count bigint")
