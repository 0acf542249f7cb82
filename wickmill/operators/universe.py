"""Watchlist filters, asset status and data coverage. Symbols are always matched exactly."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, explode, lit, when

from wickmill.functions.numeric import finite_or_null
from wickmill.operators.bars import (
    BAR_KEY,
    as_of_date,
    deduplicate_bars,
    within_lookback,
)
from wickmill.schemas import PRICE_COLUMNS

# Lookback periods in calendar days: fifteen years for training and one month for the RSI rule.
HISTORY_DAYS = 5479
RECENT_DAYS = 30

Symbols = Sequence[str] | DataFrame | None


def get_watchlist_symbols(watchlist: DataFrame) -> DataFrame:
    """Return the distinct non-null symbols across all watchlists."""
    return watchlist.select("symbol").dropna().distinct()


def filter_by_symbols(
    df: DataFrame, symbols: Symbols, symbol_col: str = "symbol"
) -> DataFrame:
    """Filter rows by a list or DataFrame of symbols; None keeps all rows."""
    if symbols is None:
        return df
    if isinstance(symbols, DataFrame):
        return df.join(
            get_watchlist_symbols(symbols).toDF(symbol_col), symbol_col, "left_semi"
        )
    return df.where(col(symbol_col).isin(_as_list(symbols)))


def to_symbols_df(spark: SparkSession, symbols: Symbols) -> DataFrame:
    """Convert a list or DataFrame of symbols to a deduplicated DataFrame, which is empty for None."""
    if not isinstance(symbols, DataFrame):
        symbol_array = lit(_as_list(symbols or ())).cast("array<string>")
        symbols = spark.range(1, numPartitions=1).select(
            explode(symbol_array).alias("symbol")
        )
    return get_watchlist_symbols(symbols)


def get_asset_status(watchlist: DataFrame, assets: DataFrame) -> DataFrame:
    """Report whether each watchlist symbol is in the broker's asset list and is tradable."""
    flagged_assets = assets.withColumn("found", lit(True))
    return (
        get_watchlist_symbols(watchlist)
        .join(flagged_assets, "symbol", "left")
        .fillna({"found": False})
        .select("symbol", "found", "tradable", "status", "asset_class")
    )


def coverage(
    watchlist: DataFrame, bars: DataFrame, models: DataFrame, model_names: Sequence[str]
) -> DataFrame:
    """Report the availability and freshness of bars and models per watchlist symbol and model name."""
    bar_stats = bars.groupBy("symbol").agg(
        count_distinct("date").alias("bar_days"), F.max("date").alias("last_date")
    )
    status = (
        when(col("bar_days") == 0, "no_bars")
        .when(col("trained_at").isNull(), "no_model")
        .otherwise("covered")
    )
    join_keys = ["symbol", "model_name"]
    return (
        get_watchlist_symbols(watchlist)
        .join(bar_stats, "symbol", "left")
        .fillna({"bar_days": 0})
        .withColumn("model_name", explode(lit(list(model_names))))
        .join(models.select(*join_keys, "trained_at"), join_keys, "left")
        .select(
            *join_keys, "bar_days", "last_date", "trained_at", status.alias("status")
        )
    )


def get_watchlist_history(
    watchlist: DataFrame,
    bars: DataFrame,
    as_of: date | None = None,
    lookback_days: int = HISTORY_DAYS,
) -> DataFrame:
    """Return the watchlist symbols' bars within the lookback; ``recent`` flags the last 30 days."""
    end_date = as_of_date(bars, as_of)
    return filter_by_symbols(
        deduplicate_bars(bars.where(within_lookback(end_date, lookback_days))),
        watchlist,
    ).select(
        *BAR_KEY,
        *(finite_or_null(col(name)).alias(name) for name in PRICE_COLUMNS),
        "volume",
        within_lookback(end_date, RECENT_DAYS).alias("recent"),
    )


def _as_list(symbols: Sequence[str]) -> list[str]:
    return [symbols] if isinstance(symbols, str) else list(symbols)
