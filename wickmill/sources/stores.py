"""Storage for job output: append-only logs, overwritten snapshots and keyed upsert tables.

Every write atomically publishes one new directory and leaves existing ones unchanged. An
interrupted job therefore never exposes a partial write, and active readers keep their files until
the replacement is older than the retention period (see :mod:`wickmill.sources.retention`).
Each store supports one writer at a time. Stores with a schema match input columns by name and
fill missing columns with null.
"""

import uuid
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from urllib.parse import quote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_set,
    concat_ws,
    isnull,
    lit,
    pmod,
    xxhash64,
    year,
)
from pyspark.sql.types import LongType, StructField, StructType

from wickmill.sources.folders import HadoopPath, publishing
from wickmill.sources.retention import count_past_retention, delete_or_mark_expired

CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss",
}
_FORMAT_OPTIONS = {"parquet": {}, "text": {}, "csv": CSV_OPTIONS}
# Internal KeyedTable columns: two partition columns and the tombstone flag.
_YEAR = "year"
_BUCKET = "bucket"
_CLEARED = "cleared"
_MAX_BROADCAST_KEYS = 500_000


@dataclass(frozen=True)
class AppendLog:
    """An append-only Parquet table in which each batch ID is written at most once."""

    spark: SparkSession
    path: str
    schema: StructType | str
    partition_by: Sequence[str] = ()

    def append(self, rows: DataFrame, batch_id: int | str | None = None) -> None:
        """Append the rows unless the batch already exists. Generate a unique ID if none is given."""
        batch_id = uuid.uuid4().hex if batch_id is None else batch_id
        if not self.has(batch_id):
            with publishing(self.spark, self._folder(batch_id)) as staging_dir:
                _write(
                    rows.to(_to_struct_type(self.schema)),
                    staging_dir,
                    "parquet",
                    self.partition_by,
                )

    def has(self, batch_id: int | str) -> bool:
        """Return whether the batch has been written."""
        return HadoopPath(self.spark, self._folder(batch_id)).exists()

    def read(self, batch_id: int | str | None = None) -> DataFrame:
        """Read all rows, or those of one batch. A log that was never written to is empty."""
        if batch_id is None and not self._has_batches():
            return create_empty_df(self.spark, self.schema)
        schema = _to_struct_type(self.schema)
        folder = self.path if batch_id is None else self._folder(batch_id)
        return self.spark.read.schema(schema).parquet(folder).select(*schema.names)

    def _folder(self, batch_id: int | str) -> str:
        return f"{self.path}/batch={quote(str(batch_id), safe='')}"

    def _has_batches(self) -> bool:
        return any(
            name.startswith("batch=")
            for name in HadoopPath(self.spark, self.path).names()
        )


@dataclass(frozen=True)
class SnapshotTable:
    """A table that is fully replaced on every run. The highest ``version=N`` is current."""

    spark: SparkSession
    path: str

    def replace(self, rows: DataFrame, file_format: str = "parquet") -> DataFrame:
        """Write the rows as a new version and return a DataFrame that reads it."""
        with self.next_version() as staging_dir:
            _write(rows, staging_dir, file_format)
        return self.read(rows.schema, file_format)

    def read(
        self, schema: StructType | str | None = None, file_format: str = "parquet"
    ) -> DataFrame:
        """Read the current version."""
        options = _FORMAT_OPTIONS[file_format]
        return self.spark.read.load(self.current(), file_format, schema, **options)

    @contextmanager
    def next_version(self) -> Iterator[str]:
        """Yield a staging directory and atomically publish it as the next version on exit."""
        versions = _list_versions(self.spark, self.path)
        folders = [
            f"{self.path}/version={n}"
            for n in (*versions, max(versions, default=-1) + 1)
        ]
        with publishing(self.spark, folders[-1]) as staging_dir:
            yield staging_dir
        delete_or_mark_expired(
            self.spark, folders[: count_past_retention(self.spark, folders[1:])]
        )

    def version(self) -> int:
        """Return the current version number, or -1 if nothing has been written."""
        return max(_list_versions(self.spark, self.path), default=-1)

    def current(self) -> str:
        """Return the directory of the current version."""
        if (version := self.version()) < 0:
            raise FileNotFoundError(f"nothing has been written to {self.path}")
        return f"{self.path}/version={version}"


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table in which an upsert replaces all rows for the keys it contains.

    An upsert writes only the incoming rows. Reads filter out rows superseded by a later version,
    and changes are compacted every ``compact_after`` versions to keep reads cheap.
    Keys must not be null.

    A ``bucketed`` table is partitioned by a hash of its first key, with the bucket count set by
    the first writer's shuffle partition count. ``by_year`` names a date key whose year is also
    used for partitioning, with fewer buckets per year. Lookups read, and compactions rewrite,
    only the affected partitions. ``partition_by`` may only contain key columns.

    Set ``bulky`` when rows are large relative to their keys. Reads then count the updated keys and
    broadcast them if there are few enough, avoiding a shuffle. With ``onward``, an upsert replaces
    everything from its minimum value of the last key onward, such as a symbol's rows from a given
    date. Only those lower bounds are joined, so the broadcast stays small even for large writes.

    Set ``many_keys`` to prevent broadcasting keys. Spark estimates their size from their share of
    the columns, although long random keys account for most of a compressed file.
    """

    spark: SparkSession
    path: str
    schema: StructType | str
    keys: Sequence[str]
    file_format: str = "parquet"
    partition_by: Sequence[str] = ()
    sort_by: Sequence[Column | str] = ()
    compact_after: int = 16
    bucketed: bool = False
    by_year: str | None = None
    bulky: bool = False
    onward: bool = False
    many_keys: bool = False

    @classmethod
    def of_sheets(
        cls,
        template_df: DataFrame,
        path: str,
        keys: Sequence[str],
        sort_by: Sequence[str],
    ) -> "KeyedTable":
        """Create a sorted CSV table, partitioned by key, with the schema of ``template_df``."""
        return cls(
            template_df.sparkSession,
            path,
            template_df.schema,
            keys,
            "csv",
            keys,
            sort_by,
        )

    def version(self) -> int:
        """Return the latest version number, or -1 if nothing has been written."""
        return max(_list_versions(self.spark, f"{self.path}/changes"), default=-1)

    def upsert(
        self,
        rows: DataFrame,
        version: int | None = None,
        clearing: DataFrame | None = None,
    ) -> bool:
        """Upsert rows by key. Skip the write and return False if ``version`` is not newer.

        In a Parquet table, existing rows for the keys in ``clearing`` are deleted even if ``rows``
        has no replacements for them.
        """
        latest_version = self.version()
        version = latest_version + 1 if version is None else version
        if version <= latest_version:
            return False
        rows = rows.to(_to_struct_type(self.schema))
        if clearing is not None:
            tombstones = clearing.select(*self.keys, lit(True).alias(_CLEARED))
            rows = rows.unionByName(tombstones, allowMissingColumns=True)
        self._publish(rows, "changes", version)
        if len(pending_dirs := self._pending(version)) >= self.compact_after:
            changed_partitions = set().union(*map(self._partitions_in, pending_dirs))
            compacted_dirs = [
                folder
                for name, folder in self._compacted(version).items()
                if name in changed_partitions
            ]
            self._publish(
                self._merged(compacted_dirs, pending_dirs),
                "compacted",
                version,
                changed_partitions,
            )
        self._expire(version)
        return True

    def read(self, version: int | None = None) -> DataFrame:
        """Read the current rows, or the rows as of an unexpired version."""
        return self._current(version, lit(True))

    def near(self, wanted: DataFrame, version: int | None = None) -> DataFrame:
        """Like :meth:`read`, but pruned to the partitions that could contain keys in ``wanted``.

        All years are scanned if ``wanted`` lacks the ``by_year`` column.
        """
        if not self.bucketed or self.version() < 0:
            return self.read(version)
        partition_exprs = self._places()
        if self.by_year not in wanted.columns:
            partition_exprs.pop(_YEAR, None)
        partitions = wanted.agg(
            collect_set(concat_ws("/", *partition_exprs.values()))
        ).first()[0]
        return self._current(version, concat_ws("/", *partition_exprs).isin(partitions))

    def lookup(self, wanted: DataFrame, version: int | None = None) -> DataFrame:
        """Return the stored rows whose keys appear in ``wanted``."""
        keys = list(self.keys)
        return self.near(wanted, version).join(
            self._hinted(wanted.select(keys)), keys, "left_semi"
        )

    def newer_than_stored(
        self, rows: DataFrame, order_col: str, or_same: bool = False
    ) -> DataFrame:
        """Return rows with a new key or a later ``order_col`` (or an equal one, if ``or_same``)."""
        incoming = col(f"own.{order_col}")
        stored = col(f"other.{order_col}")
        is_stale = [
            *self._same_key(),
            incoming < stored if or_same else incoming <= stored,
        ]
        return rows.alias("own").join(
            self.lookup(rows).alias("other"), is_stale, "left_anti"
        )

    def reaches_back_to(self, version: int) -> bool:
        """Return whether the changes for this version, and thus all later ones, are retained."""
        return version in _list_versions(self.spark, f"{self.path}/changes")

    def written_after(self, version: int) -> DataFrame:
        """Return all rows written after the given version, including superseded rows."""
        if version >= 0 and not self.reaches_back_to(version):
            raise FileNotFoundError(
                f"the changes of {self.path} do not reach back to {version}"
            )
        versions = _list_versions(self.spark, f"{self.path}/changes")
        change_dirs = [self._folder("changes", n) for n in versions if n > version]
        return self._visible(self._scan("changes", change_dirs))

    def _hinted(self, keys_df: DataFrame) -> DataFrame:
        return keys_df.hint("merge") if self.many_keys else keys_df

    def _same_key(self) -> list[Column]:
        return [col(f"own.{key}") == col(f"other.{key}") for key in self.keys]

    def _folder(self, subdir: str, version: int) -> str:
        return f"{self.path}/{subdir}/version={version}"

    def _compactions(self, version: int) -> list[int]:
        return [
            n
            for n in _list_versions(self.spark, f"{self.path}/compacted")
            if n <= version
        ]

    def _pending(self, version: int) -> list[str]:
        """Return the directories of uncompacted changes up to ``version``."""
        base_version = max(self._compactions(version), default=-1)
        change_versions = _list_versions(self.spark, f"{self.path}/changes")
        return [
            self._folder("changes", n)
            for n in change_versions
            if base_version < n <= version
        ]

    def _compacted(self, version: int) -> dict[str, str]:
        """Map each partition to its most recently compacted directory as of ``version``."""
        folders = [self._folder("compacted", n) for n in self._compactions(version)]
        return {
            name: folder + name
            for folder in folders
            for name in self._partitions_in(folder)
        }

    def _current(self, version: int | None, wanted: Column) -> DataFrame:
        change_versions = _list_versions(self.spark, f"{self.path}/changes") or [-1]
        version = change_versions[-1] if version is None else version
        if 0 <= version < change_versions[0] and self._compactions(change_versions[0]):
            raise FileNotFoundError(f"version {version} of {self.path} has expired")
        return self._merged(
            [*self._compacted(version).values()], self._pending(version), wanted
        )

    def _merged(
        self,
        compacted_dirs: list[str],
        pending_dirs: list[str],
        wanted: Column | str = "true",
    ) -> DataFrame:
        """Apply pending upserts and deletes to the partitions matching the ``wanted`` filter."""
        if compacted_dirs:
            rows = self._scan("compacted", compacted_dirs).where(wanted)
        else:
            rows = self._scan("changes", pending_dirs[:1]).where(wanted)
            pending_dirs = pending_dirs[1:]
        if not pending_dirs:
            return self._visible(rows)
        changes = self._scan("changes", pending_dirs).where(wanted)
        key_versions = changes.groupBy(*self.keys).agg(
            F.max("version").alias("version")
        )
        is_superseded = [col("own.version") < col("other.version"), *self._same_key()]
        if self.onward:
            *series_keys, range_key = self.keys
            key_versions = changes.groupBy(*series_keys, "version").agg(
                F.min(range_key).alias(range_key)
            )
            is_superseded[-1] = col(f"own.{range_key}") >= col(f"other.{range_key}")
        if self.bulky and key_versions.count() <= _MAX_BROADCAST_KEYS:
            key_versions = broadcast(key_versions)
        rows = rows.unionByName(changes).alias("own")
        return self._visible(
            rows.join(
                self._hinted(key_versions).alias("other"), is_superseded, "left_anti"
            )
        )

    def _visible(self, rows: DataFrame) -> DataFrame:
        live_rows = rows.where(isnull(_CLEARED)) if _CLEARED in rows.columns else rows
        return live_rows.select(*_to_struct_type(self.schema).names)

    def _scan(self, subdir: str, folders: list[str]) -> DataFrame:
        schema = StructType(
            [*_to_struct_type(self.schema), StructField("version", LongType())]
        )
        if self.file_format == "parquet":
            schema.add(_CLEARED, "boolean")
        for partition_col in self._labels():
            schema.add(partition_col, "long")
        if not folders:
            return create_empty_df(self.spark, schema)
        options = {
            "basePath": f"{self.path}/{subdir}",
            **_FORMAT_OPTIONS[self.file_format],
        }
        return self.spark.read.load(folders, self.file_format, schema, **options)

    def _labels(self) -> list[str]:
        return [
            name
            for name, enabled in ((_YEAR, self.by_year), (_BUCKET, self.bucketed))
            if enabled
        ]

    def _places(self) -> dict[str, Column]:
        return {
            n: year(self.by_year) if n == _YEAR else self._bucket()
            for n in self._labels()
        }

    def _bucket(self) -> Column:
        """Return the bucket expression.

        The first call persists the bucket count in the name of an empty marker directory.
        """
        if not (
            bucket_counts := _list_partition_numbers(self.spark, self.path, "buckets")
        ):
            shuffle_partitions = int(
                self.spark.conf.get("spark.sql.shuffle.partitions")
            )
            bucket_counts = [
                shuffle_partitions // 8 + 1 if self.by_year else shuffle_partitions
            ]
            HadoopPath(self.spark, f"{self.path}/buckets={bucket_counts[0]}").create()
        return pmod(xxhash64(self.keys[0]), lit(bucket_counts[0]))

    def _partitions_in(self, folder: str) -> list[str]:
        """List partition paths relative to a version directory, or ``[""]`` if unpartitioned."""
        paths = [""]
        for partition_col in (*self._labels(), *self.partition_by):
            children = (
                (path, n)
                for path in paths
                for n in HadoopPath(self.spark, folder + path).names()
            )
            paths = [
                f"{path}/{name}"
                for path, name in children
                if name.startswith(f"{partition_col}=")
            ]
        return paths

    def _publish(
        self,
        rows: DataFrame,
        subdir: str,
        version: int,
        required_partitions: Iterable = (),
    ) -> None:
        partition_by = [*self._labels(), *self.partition_by]
        with publishing(self.spark, self._folder(subdir, version)) as staging_dir:
            rows = rows.select(
                "*", *(expr.alias(name) for name, expr in self._places().items())
            )
            _write(rows, staging_dir, self.file_format, partition_by, self.sort_by)
            for partition in required_partitions:
                HadoopPath(self.spark, staging_dir + partition).create()

    def _expire(self, latest_version: int) -> None:
        """Expire data superseded by a compaction past retention, keeping what a replay needs."""
        compacted_versions = self._compactions(latest_version - 1)
        folders = [self._folder("compacted", n) for n in compacted_versions]
        if not (num_past_retention := count_past_retention(self.spark, folders)):
            return
        base_version = compacted_versions[num_past_retention - 1]
        change_versions = _list_versions(self.spark, f"{self.path}/changes")
        delete_or_mark_expired(
            self.spark,
            (self._folder("changes", n) for n in change_versions if n < base_version),
        )
        live_dirs = set(self._compacted(base_version).values())
        for folder in folders[: num_past_retention - 1]:
            partitions = {folder + name for name in self._partitions_in(folder)}
            delete_or_mark_expired(
                self.spark,
                partitions - live_dirs if partitions & live_dirs else [folder],
            )


def create_empty_df(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create an empty DataFrame that the optimizer can eliminate from joins and unions."""
    columns = [
        lit(None).cast(field.dataType).alias(field.name)
        for field in _to_struct_type(schema)
    ]
    return spark.range(0).select(*columns).where(lit(False))


def _write(
    rows: DataFrame,
    folder: str,
    file_format: str,
    partition_by: Sequence[str] = (),
    sort_by: Sequence[Column | str] = (),
) -> None:
    if partition_by:
        # Rebalancing avoids small files while still splitting skewed partitions.
        # Text output needs one file per partition so that lines stay with their header.
        single_file = file_format == "text"
        rows = (
            rows.repartition(*partition_by)
            if single_file
            else rows.hint("rebalance", *partition_by)
        )
        rows = rows.sortWithinPartitions(*partition_by, *sort_by)
    writer = rows.write.partitionBy(*partition_by).options(
        **_FORMAT_OPTIONS[file_format]
    )
    writer.save(folder, file_format)


def _list_versions(spark: SparkSession, path: str) -> list[int]:
    return _list_partition_numbers(spark, path, "version")


def _list_partition_numbers(
    spark: SparkSession, path: str, partition_col: str
) -> list[int]:
    entries = (name.partition("=") for name in HadoopPath(spark, path).names())
    return sorted(int(number) for name, _, number in entries if name == partition_col)


def _to_struct_type(schema: StructType | str) -> StructType:
    return (
        StructType.fromDDL(schema) if isinstance(schema, str) else schema.toNullable()
    )
