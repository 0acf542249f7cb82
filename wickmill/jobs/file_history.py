"""Store the recent version history of price and result files that are overwritten in place.

Versions share directories, so the file count scales with data size rather than version count.
Versions superseded at about the same time are stored together, and their directory is deleted when
the last one expires. Data files are immutable: versions that outlive the rest of their directory
are copied to a new one, and the old directory remains readable for the session's retention period.
A catalog lists the retained versions. Rows are written before their catalog entry is added and
deleted after it is removed, so every listed version is readable even if a run is interrupted.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    floor,
    isnull,
    lead,
    lit,
    timestamp_diff,
    when,
)

from wickmill.functions.numeric import finite_or_null, is_true
from wickmill.operators.sizing import estimate_task_count
from wickmill.sources.archive import PartitionedArchive, by_year
from wickmill.sources.csv_files import split_file_lines, parse_typed_rows
from wickmill.sources.layouts import BAR_FILES, RESULT_FILES
from wickmill.sources.retention import DEFAULT_RETENTION
from wickmill.sources.scratch import materialized
from wickmill.sources.stores import KeyedTable

_VERSION_SCHEMA = "version_id bigint, path string, modified_at timestamp_ntz"
_VALUE_COLUMN_TYPES = {
    "line_no": "int",
    "account": "string",
    **RESULT_FILES.types,
    **BAR_FILES.types,
}
# Buckets of superseded versions per retention period: one per hour for a one-week retention.
_NUM_EXPIRY_BUCKETS = 168
_BYTES_PER_TASK = 8 << 20


def read_retained_versions(spark: SparkSession, output: str) -> DataFrame:
    """Return the readable versions. ``superseded_at`` is null for a path's current version."""
    return _get_catalog_table(spark, output).read().drop("latest_change")


def read_version_rows(versions: DataFrame, output: str) -> DataFrame:
    """Return the typed rows for a subset of :func:`read_retained_versions`.

    Columns that belong to the other file type are null.
    """
    spark = versions.sparkSession
    retained = read_retained_versions(spark, output).join(
        versions, "version_id", "left_semi"
    )
    return _get_row_archive(spark, output).lookup(retained).drop("cohort")


def summarize_versions(spark: SparkSession, output: str) -> DataFrame:
    """Return each retained version with its ``row_count`` and ``value_sum`` of closes or P&L."""
    versions = read_retained_versions(spark, output)
    value = finite_or_null(coalesce("close", "pnl"))
    rows = read_version_rows(versions, output)
    stats = rows.groupBy("version_id").agg(
        count("*").alias("row_count"),
        coalesce(F.sum(value), lit(0.0)).alias("value_sum"),
    )
    return versions.join(stats, "version_id", "left")


def store_versions(
    versions: DataFrame, output: str, retention: timedelta = DEFAULT_RETENTION
) -> None:
    """Apply file versions (``version_id``, ``path``, ``modified_at``, ``content``) in ID order.

    A version with rows supersedes the previous one. Versions that have no rows or are no newer than
    their path's current version are ignored, so replaying a batch is idempotent. A version expires
    once it was superseded more than ``retention`` before the latest change to any file, so expiry
    is based on file modification times rather than wall-clock time. Expired rows are cleaned up as
    described in :mod:`wickmill.sources.retention`.
    """
    if retention < timedelta():
        raise ValueError("a retention period cannot be negative")
    spark = versions.sparkSession
    catalog = _get_catalog_table(spark, output)
    archive = _get_row_archive(spark, output)
    # Repartition for parallelism: parsing is expensive per byte and a batch may span few files.
    num_partitions = max(
        spark.sparkContext.defaultParallelism,
        estimate_task_count(versions, _BYTES_PER_TASK),
    )
    repartitioned = versions.repartition(num_partitions, "version_id")
    prices, results = (
        parse_typed_rows(
            split_file_lines(repartitioned, spec), spec, "version_id", "modified_at"
        )
        for spec in (BAR_FILES, RESULT_FILES)
    )
    with materialized(
        prices.unionByName(results, allowMissingColumns=True), spark
    ) as parsed:
        # Filter after materializing; otherwise Spark would reparse each line for every check.
        valid_rows = parsed.where(isnull("reason"))
        with materialized(
            _get_changed_path_versions(catalog.read(), valid_rows, retention), spark
        ) as catalog_updates:
            new_versions = catalog_updates.where("is_new").select(
                "version_id", _compute_expiry_bucket(retention)
            )
            archive.add(valid_rows.join(new_versions, "version_id"))
            catalog.upsert(catalog_updates)
    expired = archive.manifest().join(catalog.read(), "version_id", "left_anti")
    with materialized(archive.worth_removing(expired), spark) as to_remove:
        if to_remove.isEmpty():
            archive.expire()
        else:
            archive.remove(to_remove)


def _compute_expiry_bucket(retention: timedelta) -> Column:
    """Return a bucket ID shared by versions with similar expiry times; null for current ones."""
    epoch_seconds = timestamp_diff(
        "SECOND", lit("1970").cast("timestamp_ntz"), "superseded_at"
    )
    return floor(
        epoch_seconds / max(1, retention.total_seconds() / _NUM_EXPIRY_BUCKETS)
    ).alias("cohort")


def _get_catalog_table(spark: SparkSession, output: str) -> KeyedTable:
    """Return the version catalog.

    ``latest_change`` is the maximum ``modified_at`` of a path's versions, including expired ones.
    """
    schema = (
        f"{_VERSION_SCHEMA}, superseded_at timestamp_ntz, latest_change timestamp_ntz"
    )
    return KeyedTable(spark, f"{output}/file_history/catalog", schema, ["path"])


def _get_row_archive(spark: SparkSession, output: str) -> PartitionedArchive:
    value_fields = (
        f"{name} {data_type}" for name, data_type in _VALUE_COLUMN_TYPES.items()
    )
    return PartitionedArchive(
        spark,
        f"{output}/file_history/rows",
        ", ".join([_VERSION_SCHEMA, *value_fields, "cohort bigint"]),
        keys=["version_id"],
        period=by_year("modified_at"),
        sort_by=["line_no"],
        cohort="cohort",
        frees_emptied=True,
    )


def _get_changed_path_versions(
    stored: DataFrame, incoming: DataFrame, retention: timedelta
) -> DataFrame:
    """Return the retained versions of each path that has a new or expired version.

    ``is_new`` flags the newly added versions.
    """
    path_window = Window.partitionBy("path")
    is_new = col("is_new")
    current_version = F.max(when(~is_new, col("version_id"))).over(path_window)
    incoming_versions = incoming.select("version_id", "path", "modified_at").distinct()
    incoming_versions = incoming_versions.withColumns(
        {"latest_change": col("modified_at"), "is_new": lit(True)}
    )
    next_modified_at = lead("modified_at").over(path_window.orderBy("version_id"))
    entries = (
        stored.withColumn("is_new", lit(False))
        .unionByName(incoming_versions, allowMissingColumns=True)
        .withColumn("is_replay", is_new & is_true(col("version_id") <= current_version))
        .where("NOT is_replay")
        .withColumn("superseded_at", coalesce("superseded_at", next_modified_at))
        .withColumn("latest_change", F.max("latest_change").over(path_window))
    )
    expiry_cutoff = entries.agg(F.max("latest_change") - lit(retention)).scalar()
    return (
        entries.withColumn("expires", is_true(col("superseded_at") < expiry_cutoff))
        .withColumn("is_revised", bool_or(is_new | col("expires")).over(path_window))
        .where("is_revised AND NOT expires")
    )
