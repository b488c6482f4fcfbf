"""Compaction of Bronze: one fetch date at a time, into few sorted files.

Loads and micro-batches leave many small files, each with rows of any post.
Rewritten, a date lies in as few files as its size needs, sorted by post, so
that one post's history is in one or two files and the row-group statistics
skip the rest. Readers switch from a date's old files to its new ones with one
commit marker, once the new ones are known to hold the same rows.
"""

from __future__ import annotations

import logging
import math
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postpulse import schemas
from postpulse.sources import storage
from postpulse.sources.warehouse import APPENDED, EDITION, FIRST_EDITION, Warehouse, new_name

log = logging.getLogger("postpulse")

FILE_BYTES = 128 * 1024 * 1024
DATES_AT_ONCE = 4
# Key of a commit marker: the last append that a rewritten date holds.
COMPACTED = "compacted/"
# Rows of one post may fill several files, so its fetch times cut it too.
ORDER = ["post_id", "fetched_at"]


def fingerprint(rows: DataFrame) -> tuple:
    """Number of rows and the sum of their hashes, whatever their order."""
    hashes = F.sum(F.xxhash64(*schemas.BRONZE_COLUMNS).cast("decimal(38,0)"))
    return tuple(rows.agg(F.count(F.lit(1)), hashes).first())


def compact_date(warehouse: Warehouse, date: str, file_bytes: int = FILE_BYTES) -> None:
    """Rewrite one fetch date, unless nothing was appended since the last time.

    Fails if rows were appended meanwhile: run it again."""
    warehouse.begin()
    state = warehouse.state()
    last = state.get(f"{APPENDED}{date}", "")
    edition = f"{warehouse.bronze_path}/edition={state.get(f'{EDITION}{date}', FIRST_EDITION)}"
    sizes = storage.data_files(warehouse.spark, f"{edition}/fetch_date={date}")
    if not sizes or state.get(f"{COMPACTED}{date}") == last:
        return
    rows = warehouse.appended_bronze([date])
    files = min(len(sizes), math.ceil(sum(sizes) / file_bytes))
    name = new_name()
    target = f"{warehouse.bronze_path}/edition={name}/fetch_date={date}"
    rows.repartitionByRange(files, *ORDER).sortWithinPartitions(*ORDER).write.parquet(target)
    before, after = fingerprint(rows), fingerprint(warehouse.spark.read.schema(schemas.BRONZE).parquet(target))
    if before != after:
        raise RuntimeError(f"{date} was not rewritten: {before} rows and hashes before, {after} after")
    warehouse.commit({f"{EDITION}{date}": name, f"{COMPACTED}{date}": last}, [f"{EDITION}{date}", f"{APPENDED}{date}"])
    log.info("%s: %d files became at most %d", date, len(sizes), files)


def compact(warehouse: Warehouse, dates: list[str] | None = None, file_bytes: int = FILE_BYTES) -> None:
    """Rewrite the given fetch dates (default: all), each by itself and a few
    at once. A date is done once it is published, whatever becomes of others."""
    if dates is None:
        editions = storage.child_names(warehouse.spark, warehouse.bronze_path)
        folders = {name for e in editions if e.startswith("edition=") for name in storage.child_names(warehouse.spark, f"{warehouse.bronze_path}/{e}")}
        dates = sorted(name.removeprefix("fetch_date=") for name in folders if name.startswith("fetch_date="))
    one = lambda date: compact_date(Warehouse(warehouse.spark, warehouse.root, warehouse.attached), str(date), file_bytes)
    with ThreadPoolExecutor(DATES_AT_ONCE) as pool:
        list(pool.map(one, dates))
    warehouse.begin()
