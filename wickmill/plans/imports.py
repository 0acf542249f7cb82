"""Raw file ingestion. Each import first restores its files from the archive to a landing directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from wickmill.jobs import bar_sync, file_history, imports
from wickmill.operators import broker_pages
from wickmill.operators.performance import headline_figures
from wickmill.operators.trades import with_pnl
from wickmill.sources import layouts
from wickmill.sources.landing import audit_files, restore_files
from wickmill.sources.replay import split_into_batches
from wickmill.sources.scratch import materialize, create_scratch_dir
from wickmill.sources.tables import read_table


def landed_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit each archived file to detect schema drift and corruption before loading."""
    return audit_files(read_table(spark, data_dir, "landed_files"))


def bar_files_import(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import the per-symbol price files, in both layouts, into one table."""
    return _run_csv_import(spark, data_dir, layouts.BAR_FILES)


def bar_files_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all price file versions and return the bars with the version that last changed each."""
    output_dir = create_scratch_dir(spark)
    file_versions = read_table(spark, data_dir, "file_versions")
    file_versions = file_versions.where(
        col("path").startswith(f"{layouts.BAR_FILES.folder}/")
    )
    for batch_df in split_into_batches(file_versions, col("version_id")):
        bar_sync.apply_bar_versions(batch_df, output_dir)
    return bar_sync.synced_bars(spark, output_dir).read()


def stored_version_expiry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the price and result file versions left when superseded ones expire after a week."""
    output_dir = create_scratch_dir(spark)
    for batch_df in split_into_batches(
        read_table(spark, data_dir, "file_versions"), col("version_id")
    ):
        file_history.store_versions(batch_df, output_dir)
    return file_history.summarize_versions(spark, output_dir)


def trade_log_files_import(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import all accounts' order logs into one table."""
    return _run_csv_import(spark, data_dir, layouts.TRADE_LOG_FILES)


def prediction_files_import(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import all accounts' prediction logs, in both layouts, into one table."""
    return _run_csv_import(spark, data_dir, layouts.PREDICTION_FILES)


def result_files_import(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import all accounts' result files into one table with normalised order statuses."""
    return _run_csv_import(spark, data_dir, layouts.RESULT_FILES)


def account_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's summary metrics, with PnL computed from the prices in its result file."""
    return headline_figures(with_pnl(result_files_import(spark, data_dir)), "account")


def fill_files_import(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import the exported fills, in both layouts, into one table partitioned by trading day."""
    return _run_csv_import(spark, data_dir, layouts.FILL_FILES)


def option_files_import(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import the timestamped option files into one snapshot table."""
    return _run_csv_import(spark, data_dir, layouts.OPTION_FILES)


def option_snapshot_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the broker's paginated option responses and return the main snapshot columns."""
    landing_dir = _restore_landing_dir(spark, data_dir, broker_pages.OPTION_PAGES)
    return imports.ingest_option_pages(
        spark, landing_dir, create_scratch_dir(spark)
    ).select(
        "underlying_symbol",
        "snapshot_ts",
        "position",
        "complete",
        "id",
        "symbol",
        "tradable",
        "expiration_date",
        "type",
        "strike_price",
        "open_interest",
        "close_price",
    )


def option_fetch_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each archived option fetch's contract count and whether its pagination completed."""
    pages = broker_pages.option_pages(read_table(spark, data_dir, "landed_files"))
    page_metadata = materialize(broker_pages.extract_page_metadata(pages))
    return broker_pages.summarize_runs(broker_pages.resolve_page_order(page_metadata))


def daily_fills_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each account's daily fills from the latest successful fetch for each day."""
    landing_dir = _restore_landing_dir(spark, data_dir, broker_pages.FILL_PAGES)
    return imports.export_daily_fills(spark, landing_dir, create_scratch_dir(spark))


def _run_csv_import(
    spark: SparkSession, data_dir: str, kind: layouts.CsvSourceSpec
) -> DataFrame:
    landing_dir = _restore_landing_dir(spark, data_dir, kind.folder)
    return imports.import_csv_files(spark, landing_dir, create_scratch_dir(spark), kind)


def _restore_landing_dir(spark: SparkSession, data_dir: str, subfolder: str) -> str:
    landing_dir = create_scratch_dir(spark)
    restore_files(read_table(spark, data_dir, "landed_files"), landing_dir, subfolder)
    return landing_dir
