"""Shared folders for files a job writes: stream checkpoints, outputs and table locations.

Jobs write only below the session's ``spark.checkpoint.dir``, the folder every
executor of the cluster can reach. If the setting is unset, a session that runs on this
machine alone (master ``local``) gets a fresh temporary folder; on a cluster it is an error.
"""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

_CONF = "spark.checkpoint.dir"
_LISTING = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


def shared_root(spark: SparkSession) -> str:
    """The session's checkpoint folder."""
    root = spark.conf.get(_CONF, None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
            raise ValueError(f"set {_CONF} to a folder that every executor can reach")
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="tallyline-"))
        root = spark.sparkContext.getCheckpointDir()
    return root.rstrip("/")


def new_folder(spark: SparkSession, label: str) -> str:
    """A path for a new folder under the shared root, unique to this call."""
    return f"{shared_root(spark)}/tallyline/{label}-{uuid.uuid4().hex[:12]}"


def folder_exists(spark: SparkSession, path: str) -> bool:
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    return folder.getFileSystem(spark._jsc.hadoopConfiguration()).exists(folder)


@contextmanager
def few_listing_tasks(spark: SparkSession) -> Iterator[None]:
    """Lists many paths in a few tasks for each core, where Spark starts up to 10,000 tasks each time.

    Each batch of a file stream lists its new files so, by the setting at that moment.
    """
    before = spark.conf.get(_LISTING)
    spark.conf.set(_LISTING, 4 * spark.sparkContext.defaultParallelism)
    try:
        yield
    finally:
        spark.conf.set(_LISTING, before)


@contextmanager
def many_small_files(spark: SparkSession) -> Iterator[None]:
    """Writes and lists a table of many small files at less cost for each.

    Hadoop writes no hidden checksum file beside each file on a local disk (other file systems
    have none), and Spark lists the folders in few tasks.
    """
    folder = spark._jvm.org.apache.hadoop.fs.Path(shared_root(spark))
    files = folder.getFileSystem(spark._jsc.hadoopConfiguration())
    files.setWriteChecksum(False)
    try:
        with few_listing_tasks(spark):
            yield
    finally:
        files.setWriteChecksum(True)
