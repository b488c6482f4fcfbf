"""Small file-system helpers over the Hadoop FileSystem of the session.

They work on any Hadoop-compatible store (HDFS, object stores, local
paths) and are used only for markers and listings; data always moves
through DataFrame readers and writers.
"""

from __future__ import annotations

import logging
import uuid

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

log = logging.getLogger("postpulse")


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, jpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs_and_path(spark, path)
    return bool(fs.exists(jpath))


def child_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly below ``path`` (empty if it is absent)."""
    fs, jpath = _fs_and_path(spark, path)
    if not fs.exists(jpath):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(jpath))


def data_files(spark: SparkSession, path: str) -> list[int]:
    """Sizes in bytes of the Parquet files directly below ``path``."""
    fs, jpath = _fs_and_path(spark, path)
    if not fs.exists(jpath):
        return []
    return [status.getLen() for status in fs.listStatus(jpath) if status.getPath().getName().endswith(".parquet")]


def publish_text(spark: SparkSession, path: str, text: str) -> bool:
    """Let a small file appear with all its text; False when it already exists.

    The text is written beside it and then takes its name. Of several jobs
    that try at once, exactly one succeeds on HDFS, whose renames never
    replace a file, and on local or mounted disks, where a hard link is made.
    Other stores may not guarantee that: there, let one job publish at a time.
    """
    jvm = spark.sparkContext._jvm
    fs, target = _fs_and_path(spark, path)
    draft = jvm.org.apache.hadoop.fs.Path(f"{path}.{uuid.uuid4().hex}.draft")
    out = fs.create(draft, False)
    out.write(bytearray(text.encode()))
    out.close()
    try:
        if fs.getUri().getScheme() == "file":
            local = lambda p: jvm.java.io.File(fs.makeQualified(p).toUri().getPath()).toPath()
            jvm.java.nio.file.Files.createLink(local(target), local(draft))
            return True
        if fs.getUri().getScheme() != "hdfs":
            log.warning("%s may not keep two jobs from publishing at once", fs.getUri())
        return not fs.exists(target) and bool(fs.rename(draft, target))
    except Py4JJavaError:
        if fs.exists(target):
            return False
        raise
    finally:
        fs.delete(draft, False)


def read_text(spark: SparkSession, path: str) -> str:
    """The text of a small file."""
    fs, jpath = _fs_and_path(spark, path)
    stream = fs.open(jpath)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()
