"""Expire superseded versions after a retention period that outlasts any running reader.

A run deletes only the folders it published itself, which keeps the storage use of a long-running
writer stable. Folders from earlier runs are marked as expired instead, and
:func:`find_expired_folders` lists them for the storage owner to delete.
"""

import time
from collections.abc import Iterable, Iterator, Sequence
from datetime import timedelta

from pyspark.sql import SparkSession

from wickmill.sources.folders import HadoopPath, unpublish

RETENTION_SETTING = "spark.wickmill.retentionHours"
DEFAULT_RETENTION = timedelta(days=7)
_EXPIRED_MARKER = "_expired"


def get_retention_cutoff(
    spark: SparkSession, retention: timedelta | None = None
) -> float:
    """Return the cutoff in Unix time. Versions superseded at or before it have expired.

    ``retention`` defaults to the session's ``RETENTION_SETTING``, or one week if that is unset.
    """
    if retention is None:
        hours = spark.conf.get(RETENTION_SETTING, None)
        retention = (
            DEFAULT_RETENTION if hours is None else timedelta(hours=float(hours))
        )
    if retention < timedelta():
        raise ValueError("a retention period cannot be negative")
    return time.time() - retention.total_seconds()


def count_past_retention(spark: SparkSession, folders: Sequence[str]) -> int:
    """Count the folders, given oldest first, published before :func:`get_retention_cutoff`."""
    cutoff = get_retention_cutoff(spark)
    # Marking a folder as expired updates its modification time, so search from the newest.
    for count in range(len(folders), 0, -1):
        if HadoopPath(spark, folders[count - 1]).modified_at() <= cutoff:
            return count
    return 0


def delete_or_mark_expired(spark: SparkSession, folders: Iterable[str]) -> None:
    """Delete each folder if this run published it, and otherwise mark it as expired."""
    for path in folders:
        if not unpublish(spark, path) and HadoopPath(spark, path).exists():
            HadoopPath(spark, f"{path}/{_EXPIRED_MARKER}").create()


def find_expired_folders(spark: SparkSession, root: str) -> Iterator[str]:
    """Recursively yield the folders under ``root`` marked as expired. No store still reads them."""
    names = HadoopPath(spark, root).subfolders()
    if _EXPIRED_MARKER in names:
        yield root
        return
    for name in names:
        yield from find_expired_folders(spark, f"{root}/{name}")
