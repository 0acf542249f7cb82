"""Sync a bar table with price files that are overwritten on every download."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    isnotnull,
    isnull,
    lag,
    lit,
    max_by,
    struct,
    when,
)

from wickmill.operators.bars import BAR_KEY
from wickmill.schemas import BARS
from wickmill.session import run_concurrently
from wickmill.sources.csv_files import (
    QUARANTINE_SCHEMA,
    split_file_lines,
    parse_typed_rows,
)
from wickmill.sources.layouts import BAR_FILES
from wickmill.sources.ledger import FileLedger
from wickmill.sources.scratch import materialized
from wickmill.sources.stores import KeyedTable

_VALUE_COLUMNS = [name for name in BAR_FILES.types if name != "date"]


def synced_bars(spark: SparkSession, output: str) -> KeyedTable:
    """Return the table of each symbol's bars as of its ``version_id``.

    ``changed_in`` is the version in which a bar last changed.
    """
    schema = f"{BARS}, version_id bigint, changed_in bigint"
    return KeyedTable(
        spark, f"{output}/synced_bars/rows", schema, ["symbol"], bucketed=True
    )


def get_sync_quarantine_table(spark: SparkSession, output: str) -> KeyedTable:
    """The bad lines and unknown headers of each version of a price file."""
    schema = f"{QUARANTINE_SCHEMA}, version_id bigint"
    key_columns = ["path", "version_id"]
    return KeyedTable(spark, f"{output}/synced_bars/quarantine", schema, key_columns)


def sync_bar_folder(spark: SparkSession, landing_dir: str, output: str) -> DataFrame:
    """Apply the price files changed since the last call and return all :func:`synced_bars` rows."""
    ledger = FileLedger(
        spark, landing_dir, BAR_FILES.folder, f"{output}/synced_bars", "*_yearly.csv"
    )
    changed_files = ledger.changes()
    if not changed_files.isEmpty():
        apply_bar_versions(ledger.versions(changed_files), output)
        ledger.record(changed_files)
    return synced_bars(spark, output).read()


def apply_bar_versions(versions: DataFrame, output: str) -> None:
    """Apply file versions (``version_id``, ``path``, ``content``) as if processed sequentially.

    A version with bars replaces its symbol's entire history, keeping the last line for duplicate
    dates. Versions that have no bars or are no newer than the stored one are ignored, so replaying
    a batch is idempotent.
    """
    spark = versions.sparkSession
    table = synced_bars(spark, output)
    quarantine = get_sync_quarantine_table(spark, output)
    lines = split_file_lines(
        versions.select("version_id", "path", "content"), BAR_FILES
    )

    def replace_histories(rows: DataFrame) -> None:
        incoming = rows.where(isnull("reason") & isnotnull("date"))
        stored = table.lookup(incoming.select("symbol").distinct())
        with materialized(_build_version_lineage(incoming, stored), spark) as lineage:
            table.upsert(_get_latest_histories(incoming, stored, lineage))

    with materialized(
        parse_typed_rows(lines, BAR_FILES, "version_id"), spark
    ) as parsed:
        run_concurrently(
            spark,
            lambda: replace_histories(parsed),
            lambda: quarantine.upsert(parsed.where(isnotnull("reason"))),
        )


def _build_version_lineage(incoming: DataFrame, stored: DataFrame) -> DataFrame:
    """Return the stored and newer versions of each symbol that has a new version.

    ``before`` is the preceding version and ``last`` is the symbol's latest version.
    """
    key_columns = ["symbol", "version_id"]
    incoming_versions = incoming.select(*key_columns, lit(False).alias("is_stored"))
    symbol_window = Window.partitionBy("symbol")
    stored_version = F.max(when(col("is_stored"), col("version_id"))).over(
        symbol_window
    )
    return (
        incoming_versions.union(stored.select(*key_columns, lit(True)))
        .groupBy(*key_columns)
        .agg(bool_or("is_stored").alias("is_stored"))
        .withColumns(
            {"applied": stored_version, "last": F.max("version_id").over(symbol_window)}
        )
        .where("applied IS NULL OR (version_id >= applied AND last > applied)")
        .withColumn(
            "before", lag("version_id").over(symbol_window.orderBy("version_id"))
        )
    )


def _get_latest_histories(
    incoming: DataFrame, stored: DataFrame, lineage: DataFrame
) -> DataFrame:
    """Return the bars of each symbol's latest version, tracking changes separately per date."""
    bar = struct(*_VALUE_COLUMNS)
    incoming_bars = incoming.groupBy(*BAR_KEY, "version_id").agg(
        max_by(bar, "line_no").alias("bar")
    )
    stored_bars = stored.select(*BAR_KEY, "version_id", bar.alias("bar"), "changed_in")
    version_window = Window.partitionBy(*BAR_KEY).orderBy("version_id")
    is_unchanged = (lag("version_id").over(version_window) == col("before")) & (
        lag("bar").over(version_window) == col("bar")
    )
    change_version = when(is_unchanged, None).otherwise(
        coalesce("changed_in", "version_id")
    )
    return (
        incoming_bars.unionByName(stored_bars, allowMissingColumns=True)
        .withColumn("is_stored", isnotnull("changed_in"))
        .join(lineage, ["symbol", "version_id", "is_stored"])
        .withColumn("change", change_version)
        .withColumn("changed_in", F.max("change").over(version_window))
        .where("version_id = last")
        .select(*BAR_KEY, "bar.*", "version_id", "changed_in")
    )
