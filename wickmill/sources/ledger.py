"""Detect new and changed files in a landing folder from their metadata, without opening them."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, lit, timestamp_micros, unix_micros

from wickmill.sources.archive import PartitionedArchive
from wickmill.sources.landing import relative_landing_path, read_files
from wickmill.sources.scratch import materialize
from wickmill.sources.stores import KeyedTable, SnapshotTable

_LEDGER_SCHEMA = "path string, length bigint, modified_at timestamp"


@dataclass(frozen=True)
class FileLedger:
    """Tracks the size and modification time of each file in a subfolder as of its last load.

    A job calls :meth:`changes`, loads those files, and then calls :meth:`record`. If a file changes
    in between, or its load is interrupted, it is picked up again on the next run.
    """

    spark: SparkSession
    landing: str
    subfolder: str
    folder: str
    names: str = "*"

    def listing(self) -> DataFrame:
        """List ``path``, full ``location``, ``length`` and ``modified_at`` for non-empty files."""
        reader = self.spark.read.options(
            pathGlobFilter=self.names, recursiveFileLookup=True
        )
        return reader.load(f"{self.landing}/{self.subfolder}", "binaryFile").select(
            relative_landing_path(self.spark, self.landing).alias("path"),
            col("path").alias("location"),
            "length",
            col("modificationTime").alias("modified_at"),
        )

    def changes(self, with_vanished: bool = False) -> DataFrame:
        """Return new and modified files. ``known`` is true for files already in the ledger.

        If ``with_vanished`` is set, deleted or emptied files are included, with length 0 and a
        null modification time.
        """
        entries = self._entries().read().toDF("path", "old_length", "old_time")
        files = self.listing().join(
            entries, "path", "full" if with_vanished else "left"
        )
        files = files.fillna({"length": 0}).withColumn("known", isnotnull("old_length"))
        changed = files.where(
            "NOT (length <=> old_length AND modified_at <=> old_time)"
        )
        return materialize(changed.drop("old_length", "old_time"))

    def contents(self, files: DataFrame) -> DataFrame:
        """Read the ``path`` and ``content`` of the given files from the listing."""
        recent = read_files(
            self.spark,
            self.landing,
            self.subfolder,
            self.names,
            build_modified_since_filter(files),
        )
        return recent.join(files, "path", "left_semi")

    def versions(self, files: DataFrame) -> DataFrame:
        """Like :meth:`contents`, but add a ``version_id`` that increases with every call.

        Deleted files have empty content.
        """
        scans = SnapshotTable(self.spark, f"{self.folder}/scans")
        scans.replace(files)
        contents_df = (
            files.select("path").join(self.contents(files), "path", "left").fillna("")
        )
        return contents_df.withColumn("version_id", lit(scans.version()).cast("bigint"))

    def record(self, files: DataFrame) -> None:
        """Mark the given file changes as loaded."""
        self._entries().upsert(files)

    def _entries(self) -> KeyedTable:
        return KeyedTable(self.spark, f"{self.folder}/ledger", _LEDGER_SCHEMA, ["path"])


def build_modified_since_filter(files: DataFrame) -> Column:
    """Build a scan filter that lets Spark skip files older than the oldest one in ``files``."""
    min_modified_micros = files.agg(unix_micros(F.min("modified_at"))).first()[0]
    since = timestamp_micros(lit(min_modified_micros).cast("bigint"))
    return col("_metadata.file_modification_time") >= since


def replace_by_path(
    table: KeyedTable | PartitionedArchive, df: DataFrame, changes: DataFrame
) -> None:
    """Upsert the rows of changed files, deleting a file's old rows even if it has no new ones."""
    table.upsert(df, clearing=changes.where("known"))
