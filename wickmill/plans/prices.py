"""Query plans for price refreshes, upserts, validation and watchlist coverage."""

from pyspark.sql import DataFrame, SparkSession

from wickmill.jobs import prices
from wickmill.learning.scoring import MODEL_FEATURES
from wickmill.operators import universe
from wickmill.operators.bars import BAR_KEY
from wickmill.operators.vendor import check_downloads
from wickmill.schemas import OHLCV_COLUMNS
from wickmill.sources.scratch import create_scratch_dir
from wickmill.sources.tables import read_table, read_tables


def history_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each symbol's stored history after its latest successful 15-year download."""
    vendor_df = read_table(spark, data_dir, "vendor_history")
    return prices.refresh_history(vendor_df, create_scratch_dir(spark))


def download_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each price download as good, empty or failed to identify symbols to retry."""
    downloads_df = check_downloads(read_table(spark, data_dir, "vendor_history"))
    return downloads_df.select(
        "symbol", "fetched_at", "row_count", "bad_dates", "outcome"
    )


def bar_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored bars that are duplicated, suspect or unusable."""
    return prices.validate_bars(
        read_table(spark, data_dir, "bars"), create_scratch_dir(spark)
    )


def bars_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert vendor rows into the bar table and return each bar with its change type."""
    bars_df, vendor_df = read_tables(spark, data_dir, "bars", "vendor_history")
    output_dir = create_scratch_dir(spark)
    prices.store_bars(bars_df, output_dir)
    return prices.merge_vendor_bars(vendor_df, output_dir).select(
        *BAR_KEY, *OHLCV_COLUMNS, "change"
    )


def asset_status_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each watchlist symbol exists and is tradable at the broker."""
    return universe.get_asset_status(
        *read_tables(spark, data_dir, "watchlist", "assets")
    )


def symbol_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which watchlist symbols have price data and a model of each type."""
    watchlist_df, bars_df, models_df = read_tables(
        spark, data_dir, "watchlist", "bars", "models"
    )
    return universe.coverage(watchlist_df, bars_df, models_df, list(MODEL_FEATURES))


def watchlist_lookback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the last 15 years of bars for the watchlist symbols."""
    return universe.get_watchlist_history(
        *read_tables(spark, data_dir, "watchlist", "bars")
    )
