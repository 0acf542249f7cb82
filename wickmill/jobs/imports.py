"""Jobs that load new and changed files from a landing directory into typed tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, col, isnotnull, isnull, regexp_replace

from wickmill.operators import broker_pages
from wickmill.operators.broker_pages import FILL_PAGES, OPTION_PAGES
from wickmill.operators.options import SNAPSHOT_KEY
from wickmill.schemas import FILLS_SCHEMA, OPTION_CONTRACTS_SCHEMA
from wickmill.session import run_concurrently
from wickmill.sources.archive import PartitionedArchive, by_day
from wickmill.sources.csv_files import QUARANTINE_SCHEMA, parse_lines, scan_lines
from wickmill.sources.landing import encode_partition_value
from wickmill.sources.layouts import FILL_FILES, FILL_HEADER, CsvSourceSpec
from wickmill.sources.ledger import (
    FileLedger,
    build_modified_since_filter,
    replace_by_path,
)
from wickmill.sources.scratch import materialize, materialized
from wickmill.sources.stores import KeyedTable


def get_import_archive(
    spark: SparkSession, output: str, spec: CsvSourceSpec
) -> PartitionedArchive:
    """Return the archive of a CSV source's typed rows, partitioned by day or year."""
    path = f"{output}/imported/{spec.folder}/rows"
    return PartitionedArchive(
        spark, path, spec.schema(), ["path"], spec.period(), ["line_no"]
    )


def get_line_quarantine_table(
    spark: SparkSession, output: str, spec: CsvSourceSpec
) -> KeyedTable:
    """The bad lines and unknown headers of one kind of file, each with its reason."""
    path = f"{output}/imported/{spec.folder}/quarantine"
    return KeyedTable(spark, path, QUARANTINE_SCHEMA, ["path"])


def get_page_quarantine_table(
    spark: SparkSession, output: str, subfolder: str
) -> KeyedTable:
    """Return the table of a subfolder's unreadable JSON responses, with reasons."""
    path = f"{output}/imported/{subfolder}/quarantine"
    return KeyedTable(spark, path, "path string, reason string", ["path"])


def option_snapshots(spark: SparkSession, output: str) -> PartitionedArchive:
    """Return the archive of contracts from each fetch run, partitioned by day."""
    schema = f"{OPTION_CONTRACTS_SCHEMA}, position int, complete boolean"
    path = f"{output}/option_snapshots"
    return PartitionedArchive(
        spark, path, schema, SNAPSHOT_KEY, by_day("snapshot_ts"), ["position"]
    )


def option_runs(spark: SparkSession, output: str) -> KeyedTable:
    """Return the table of fetch runs with their saved ``contracts`` count and ``complete`` flag."""
    schema = "underlying_symbol string, snapshot_ts timestamp_ntz, contracts long, complete boolean"
    return KeyedTable(spark, f"{output}/option_runs", schema, SNAPSHOT_KEY)


def import_csv_files(
    spark: SparkSession, landing_dir: str, output: str, spec: CsvSourceSpec
) -> DataFrame:
    """Load a CSV source's new and changed files and return all :func:`get_import_archive` rows.

    An appended or rewritten file replaces its previously loaded rows. Rows from a deleted or
    emptied file are retained, so files can be archived once loaded.
    """
    table = get_import_archive(spark, output, spec)
    quarantine = get_line_quarantine_table(spark, output, spec)
    ledger = _get_file_ledger(spark, landing_dir, output, spec.folder, "*.csv")
    changed_files = ledger.changes()
    if changed_files.isEmpty():
        return table.read()
    recent_lines = scan_lines(
        spark, landing_dir, spec, build_modified_since_filter(changed_files)
    )
    with (
        materialized(
            recent_lines.join(changed_files, "path", "left_semi"), spark
        ) as lines,
        materialized(parse_lines(lines, spec), spark) as rows,
    ):
        run_concurrently(
            spark,
            lambda: replace_by_path(table, rows.where(isnull("reason")), changed_files),
            lambda: replace_by_path(
                quarantine, rows.where(isnotnull("reason")), changed_files
            ),
        )
    ledger.record(changed_files)
    return table.read()


def ingest_option_pages(
    spark: SparkSession, landing_dir: str, output: str
) -> DataFrame:
    """Upsert the snapshot of each fetch run with a new or changed page and return all snapshots.

    The whole run is reprocessed, so a late-arriving page completes its snapshot. A run without
    contracts neither creates nor replaces a snapshot. Also updates :func:`option_runs` and
    :func:`get_page_quarantine_table`.
    """
    snapshots = option_snapshots(spark, output)
    runs_table = option_runs(spark, output)
    ledger = _get_file_ledger(spark, landing_dir, output, OPTION_PAGES, "*.json")
    changed_files = ledger.changes()
    if changed_files.isEmpty():
        return snapshots.read()
    run_dir = regexp_replace("path", "/[^/]*$", "").alias("run")
    run_files = (
        ledger.listing()
        .select("*", run_dir)
        .join(changed_files.select(run_dir).distinct(), "run")
    )
    pages = materialize(
        broker_pages.option_pages(ledger.contents(materialize(run_files)))
    )
    quarantine = get_page_quarantine_table(spark, output, OPTION_PAGES)
    page_order, _ = run_concurrently(
        spark,
        lambda: materialize(
            broker_pages.resolve_page_order(broker_pages.extract_page_metadata(pages))
        ),
        lambda: replace_by_path(
            quarantine, pages.where(isnotnull("reason")), changed_files
        ),
    )
    runs = broker_pages.summarize_runs(page_order)
    non_empty_runs = runs.where(col("contracts") > 0)
    new_empty_runs = runs.where(col("contracts") == 0).join(
        runs_table.read(), SNAPSHOT_KEY, "left_anti"
    )
    run_concurrently(
        spark,
        lambda: snapshots.upsert(
            broker_pages.parse_contracts(pages, page_order, non_empty_runs)
        ),
        lambda: runs_table.upsert(non_empty_runs.unionByName(new_empty_runs)),
    )
    ledger.record(changed_files)
    return snapshots.read()


def export_daily_fills(
    spark: SparkSession, landing_dir: str, output: str, day: date | None = None
) -> DataFrame:
    """Replace each account's daily fills with its latest valid fetch and return all stored fills.

    Upserts ``daily_fills`` and its export ``daily_fills_csv`` by account and day, and updates
    :func:`get_page_quarantine_table`. An empty or failed fetch replaces nothing. Only new and
    changed responses are read, limited to ``day`` if given.
    """
    key_columns = ["account", "day"]
    schema = f"account string, day date, position int, {FILLS_SCHEMA}, fetched_at timestamp_ntz"
    table = PartitionedArchive(
        spark, f"{output}/daily_fills", schema, key_columns, by_day("day"), ["position"]
    )
    ledger = _get_file_ledger(
        spark, landing_dir, output, FILL_PAGES, f"{day}_*.json" if day else "*.json"
    )
    changed_files = ledger.changes()
    if changed_files.isEmpty():
        return table.read().drop("fetched_at")
    fetches = materialize(
        broker_pages.parse_fill_responses(ledger.contents(changed_files))
    )
    quarantine = get_page_quarantine_table(spark, output, FILL_PAGES)
    replace_by_path(quarantine, fetches.where(isnotnull("reason")), changed_files)

    valid_fetches = fetches.where(isnull("reason") & (array_size("elements") > 0))
    latest_fetches = valid_fetches.groupBy(*key_columns).agg(
        F.max("fetched_at").alias("fetched_at")
    )
    # Track each export's source fetch in a separate table to avoid scanning the stored fills.
    export_state = KeyedTable(
        spark, f"{ledger.folder}/exported", latest_fetches.schema, key_columns
    )
    pending = materialize(
        export_state.newer_than_stored(latest_fetches, "fetched_at", or_same=True)
    )
    if not pending.isEmpty():
        fills = materialize(
            broker_pages.parse_fills(
                valid_fetches.join(pending, pending.columns, "left_semi")
            )
        )
        csv_rows = fills.select(
            *FILL_FILES.export_columns(FILL_HEADER),
            encode_partition_value("account").alias("account"),
            "day",
        )
        csv_table = KeyedTable.of_sheets(
            csv_rows, f"{output}/daily_fills_csv", key_columns, ["Date"]
        )
        run_concurrently(
            spark,
            lambda: csv_table.upsert(csv_rows),
            lambda: table.upsert(fills),
            lambda: export_state.upsert(pending),
        )
    ledger.record(changed_files)
    return table.read().drop("fetched_at")


def _get_file_ledger(
    spark: SparkSession, landing_dir: str, output: str, subfolder: str, file_glob: str
) -> FileLedger:
    return FileLedger(
        spark, landing_dir, subfolder, f"{output}/imported/{subfolder}", file_glob
    )
