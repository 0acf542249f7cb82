"""Clean and validate daily bars."""

import math
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_sub,
    first,
    isnan,
    lit,
    rank,
    row_number,
    spark_partition_id,
)

from wickmill.functions.numeric import all_of, any_of, is_true, is_finite
from wickmill.operators.series import history
from wickmill.operators.sizing import estimate_bar_task_count
from wickmill.schemas import OHLCV_COLUMNS, PRICE_COLUMNS

BAR_KEY = ["symbol", "date"]
ERROR_CHECKS = ("missing_value", "infinite_value")
WARNING_CHECKS = ("nonpositive_price", "inverted_range", "no_volume")


def has_usable_values() -> Column:
    """True where all prices and the volume are non-null and finite. Supports Parquet pushdown."""
    has_finite_prices = all_of(
        (col(name) > -math.inf) & (col(name) < math.inf) for name in PRICE_COLUMNS
    )
    return has_finite_prices & col("volume").isNotNull()


def deduplicate_bars(bars: DataFrame) -> DataFrame:
    """Keep one row per symbol and date, assuming rows with the same key are exact duplicates.

    Duplicates are dropped map-side, before the shuffle. Each symbol is left with at most one row
    per calendar day, which bounds the size of every downstream per-symbol window and group.
    """
    return bars.dropDuplicates(BAR_KEY)


def get_usable_bars(bars: DataFrame) -> DataFrame:
    """Return deduplicated bars that are valid indicator input: symbol, date, prices and volume."""
    usable_bars = bars.where(has_usable_values()).select(*BAR_KEY, *OHLCV_COLUMNS)
    num_partitions = estimate_bar_task_count(usable_bars)
    return (
        _deduplicate_by_symbol(usable_bars, num_partitions)
        if num_partitions
        else deduplicate_bars(usable_bars)
    )


def as_of_date(bars: DataFrame, as_of: date | None = None) -> Column:
    """Return ``as_of`` as a column, defaulting to the latest date in ``bars``."""
    return lit(as_of) if as_of else bars.agg(F.max("date")).scalar()


def within_lookback(as_of: Column, days: int) -> Column:
    """True for rows dated from ``days`` calendar days before ``as_of`` to ``as_of``, inclusive."""
    return col("date").between(date_sub(as_of, days), as_of)


def check_bars(bars: DataFrame) -> DataFrame:
    """Deduplicate bars and add a ``copies`` count, a flag per quality check, and ``quarantined``.

    Errors would corrupt indicators, so they quarantine the bar; warnings only flag it as suspect.
    """
    first_values = [
        first(name).alias(name) for name in bars.columns if name not in BAR_KEY
    ]
    prices = [col(name) for name in PRICE_COLUMNS]
    high = col("high")
    low = col("low")
    volume = col("volume")
    checks = {
        "missing_value": any_of(p.isNull() | isnan(p) for p in prices)
        | volume.isNull(),
        "infinite_value": any_of(F.abs(p) == math.inf for p in prices),
        "nonpositive_price": any_of(is_finite(p) & (p <= 0) for p in prices),
        "inverted_range": is_finite(high) & is_finite(low) & (high < low),
        "no_volume": volume <= 0,
    }
    return (
        bars.groupBy(*BAR_KEY)
        .agg(*first_values, count("*").alias("copies"))
        .withColumns({name: is_true(check) for name, check in checks.items()})
        .withColumn("quarantined", any_of(col(name) for name in ERROR_CHECKS))
    )


def _deduplicate_by_symbol(bars: DataFrame, num_partitions: int) -> DataFrame:
    """Like :func:`deduplicate_bars`, but partitioned by symbol and with bounded memory per task.

    A scan task may read millions of bars, so map-side aggregation is avoided. Duplicates from the
    same source partition are dropped after the first shuffle, and the few that remain across source
    partitions are dropped after the second.
    """
    salted_key = [*BAR_KEY, "source_task"]
    return (
        bars.withColumn("source_task", spark_partition_id())
        .repartition(num_partitions, *salted_key)
        .dropDuplicates(salted_key)
        .select(bars.columns)
        .repartition(num_partitions, "symbol")
        .withColumn("is_first", row_number().over(history()) == rank().over(history()))
        .where("is_first")
        .select(bars.columns)
    )
