"""A partitioned archive table that supports appends and key lookups without a full table scan."""

import time
import uuid
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_and,
    coalesce,
    col,
    collect_set,
    concat_ws,
    count,
    explode,
    format_string,
    isnotnull,
    isnull,
    lit,
    spark_partition_id,
    substring_index,
    trunc,
    when,
)
from pyspark.sql.types import StructType

from wickmill.functions.shapes import conform_to_schema
from wickmill.sources.folders import HadoopPath, publishing
from wickmill.sources.retention import get_retention_cutoff, delete_or_mark_expired
from wickmill.sources.scratch import materialized
from wickmill.sources.stores import KeyedTable, create_empty_df


def by_day(moment: str) -> Column:
    """Cast a date or local timestamp column to a date, for daily archive partitions."""
    return col(moment).cast("date")


def by_year(moment: str) -> Column:
    """Truncate a date or local timestamp column to the year, for yearly archive partitions."""
    return trunc(by_day(moment), "year")


@dataclass(frozen=True)
class PartitionedArchive:
    """A table partitioned by time ``period``, with a manifest that maps keys to folders.

    A key identifies a group of rows, such as a snapshot or an imported file, and is never null.
    Each write is range-partitioned by key, one folder per range, and is committed once the
    manifest lists its folders. There is no compaction: a folder is rewritten only when one of its
    keys is replaced, and the old folder is kept for the ``retention`` period.

    If ``cohort`` is set, keys with different values in that column never share a folder, and no
    key is split across folders. Set ``frees_emptied`` to expire a folder as soon as all its keys
    are deleted; this only protects readers of the remaining keys.

    Only folder names are collected to the driver, as happens whenever Spark plans a scan.
    """

    spark: SparkSession
    path: str
    schema: str
    keys: Sequence[str]
    period: Column
    sort_by: Sequence[str] = ()
    cohort: str | None = None
    retention: timedelta | None = None
    frees_emptied: bool = False

    def version(self) -> int:
        """Return the latest committed version, or -1 if there is none."""
        return self._entries().version()

    def manifest(self) -> DataFrame:
        """Return the ``period`` and ``row_count`` of each active key and ``folder`` pair."""
        return self._entries().read().where(isnull("retired_at")).drop("retired_at")

    def read(self, since: date | None = None, until: date | None = None) -> DataFrame:
        """Read all rows, or only the periods starting between ``since`` and ``until`` inclusive."""
        entries = self.manifest()
        entries = entries.where(col("period") >= since) if since else entries
        return self._scan(entries.where(col("period") <= until) if until else entries)

    def lookup(self, wanted: DataFrame) -> DataFrame:
        """Return the rows for the keys in ``wanted``, scanning only folders that contain them."""
        keys = list(self.keys)
        df = self._scan(self.manifest().join(wanted.select(keys), keys, "left_semi"))
        return df.join(wanted.select(keys), keys, "left_semi").select(df.columns)

    def missing(self, df: DataFrame) -> DataFrame:
        """Return the rows of ``df`` whose key is not in the archive."""
        return df.join(self.manifest().select(*self.keys), list(self.keys), "left_anti")

    def add(self, df: DataFrame) -> None:
        """Insert rows with new keys. Existing keys are skipped, so retries are idempotent."""
        self._release_unlisted()
        self._entries().upsert(self._write(self.missing(df)))

    def upsert(self, df: DataFrame, clearing: DataFrame | None = None) -> None:
        """Upsert by key. Old rows of keys in ``clearing`` are deleted even without replacements."""
        self._release_unlisted()
        new_entries = self._write(df)
        drop_keys = new_entries.select(*self.keys)
        if clearing is not None:
            drop_keys = drop_keys.union(clearing.select(*self.keys))
        self._commit(new_entries, drop_keys)

    def remove(self, drop_keys: DataFrame) -> None:
        """Delete all rows for the given keys."""
        self._release_unlisted()
        self._commit(create_empty_df(self.spark, self._entries().schema), drop_keys)

    def worth_removing(self, candidates: DataFrame) -> DataFrame:
        """Return the candidate keys whose folders are eligible for a rewrite.

        A folder is eligible if at least half of its rows would be deleted, or if it is older than
        the retention period. Deleting a key rewrites the rest of its folder, so this limits write
        amplification however often it runs, while still covering every key within that period.
        """
        root = f"{self.path}/writes"
        cutoff = get_retention_cutoff(self.spark, self.retention)
        names = HadoopPath(self.spark, root).names()
        old_writes = [
            n
            for n in names
            if HadoopPath(self.spark, f"{root}/{n}").modified_at() <= cutoff
        ]
        is_past_retention = substring_index("folder", "/", 1).isin(old_writes)
        flagged = (
            candidates.select(*self.keys)
            .distinct()
            .withColumn("is_unwanted", lit(True))
        )
        entries = self.manifest().join(flagged, list(self.keys), "left")
        drop_ratio = F.sum(when(col("is_unwanted"), col("row_count"))) / F.sum(
            "row_count"
        )
        folder_stats = entries.groupBy("folder").agg(drop_ratio.alias("share"))
        eligible = folder_stats.where((col("share") >= 0.5) | is_past_retention)
        return (
            entries.where("is_unwanted")
            .join(eligible, "folder", "left_semi")
            .select(*self.keys)
        )

    def expire(self) -> None:
        """Expire retired folders past retention, and write directories with no folders left."""
        table = self._entries()
        cutoff = get_retention_cutoff(self.spark, self.retention)
        entries = table.read().withColumn(
            "is_due", (col("retired_at") <= cutoff).eqNullSafe(True)
        )
        writes = entries.groupBy(substring_index("folder", "/", 1).alias("name")).agg(
            collect_set(when(col("is_due"), col("folder"))).alias("due"),
            bool_and("is_due").alias("wholly"),
        )
        names = when(col("wholly"), array("name")).otherwise(col("due"))
        if expired := writes.select(explode(names)).collect():
            delete_or_mark_expired(
                self.spark, (f"{self.path}/writes/{name}" for (name,) in expired)
            )
            table.upsert(
                create_empty_df(self.spark, table.schema),
                clearing=entries.where("is_due"),
            )

    def _entries(self) -> KeyedTable:
        """Return the table that backs the manifest.

        A replaced folder has one tombstone entry, with a null key and ``retired_at`` in Unix time.
        """
        key_ddl = StructType(
            [StructType.fromDDL(self.schema)[key] for key in self.keys]
        ).toDDL()
        schema = f"folder string, period date, {key_ddl}, row_count bigint, retired_at double"
        return KeyedTable(self.spark, f"{self.path}/manifest", schema, ["folder"])

    def _scan(self, entries: DataFrame) -> DataFrame:
        names = sorted(
            row.folder for row in entries.select("folder").distinct().collect()
        )
        if not names:
            return create_empty_df(self.spark, self.schema)
        paths = (f"{self.path}/writes/{name}" for name in names)
        return self.spark.read.schema(self.schema).parquet(*paths)

    def _write(self, df: DataFrame) -> DataFrame:
        """Write ``df`` to new folders and return their uncommitted manifest entries."""
        write_id = f"{self.version() + 1}-{uuid.uuid4().hex}"
        sort_cols = [*self.keys, *self.sort_by]
        period = coalesce(self.period.cast("string"), lit("undated"))
        range_cols = sort_cols
        part_id = spark_partition_id()
        if self.cohort:
            range_cols = [self.cohort, *self.keys]
            part_id = concat_ws("_", part_id, self.cohort)
        sorted_df = (
            conform_to_schema(df, self.schema)
            .withColumn("period", period)
            .repartitionByRange("period", *range_cols)
            .withColumn("part", part_id)
            .sortWithinPartitions("period", "part", *sort_cols)
        )
        with publishing(self.spark, f"{self.path}/writes/{write_id}") as staging_dir:
            sorted_df.write.partitionBy("period", "part").parquet(staging_dir)
        written_df = self.spark.read.schema(sorted_df.schema).parquet(
            f"{self.path}/writes/{write_id}"
        )
        folder = format_string(f"{write_id}/period=%s/part=%s", "period", "part").alias(
            "folder"
        )
        entries = written_df.groupBy(folder, col("period").try_cast("date"), *self.keys)
        return entries.agg(count("*").alias("row_count"))

    def _commit(self, new_entries: DataFrame, drop_keys: DataFrame) -> None:
        """Commit new entries and retire folders with a dropped key, rewriting their other keys."""
        if self.version() < 0:
            self._entries().upsert(new_entries)
            return
        keys, manifest = list(self.keys), self.manifest()
        drop_keys = (
            drop_keys.select(keys).distinct().withColumn("is_dropped", lit(True))
        )
        stale_folders = manifest.join(drop_keys, keys, "left_semi").select("folder")
        affected = manifest.join(stale_folders, "folder", "left_semi").join(
            drop_keys, keys, "left"
        )
        with materialized(affected, self.spark) as old_entries:
            if not (retained := old_entries.where(isnull("is_dropped"))).isEmpty():
                rewritten = self._write(
                    self._scan(retained).join(retained.select(keys), keys, "left_semi")
                )
                new_entries = new_entries.unionByName(
                    rewritten, allowMissingColumns=True
                )
            can_expire_now = bool_and(isnotnull("is_dropped")) & lit(self.frees_emptied)
            retired_at = (
                when(can_expire_now, 0.0).otherwise(time.time()).alias("retired_at")
            )
            tombstones = old_entries.groupBy("folder").agg(retired_at)
            self._entries().upsert(
                tombstones.unionByName(new_entries, allowMissingColumns=True)
            )
        self.expire()

    def _release_unlisted(self) -> None:
        """Clean up orphaned writes from an interrupted commit. They were never visible to readers."""
        root = HadoopPath(self.spark, f"{self.path}/writes")
        next_prefix = f"{self.version() + 1}-"
        delete_or_mark_expired(
            self.spark,
            (f"{root.path}/{n}" for n in root.names() if n.startswith(next_prefix)),
        )
