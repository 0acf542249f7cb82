"""Approximate aggregations. Sketches are merged map-side, so skewed groups add no extra cost."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    count,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    lit,
    percentile_approx,
    posexplode,
)

DEFAULT_PERCENTILES = (5, 25, 50, 75, 95)


def approximate_quantiles(
    df: DataFrame,
    key_col: str,
    value_col: str,
    percentiles: Sequence[int] = DEFAULT_PERCENTILES,
    rank_error: float = 0.001,
) -> DataFrame:
    """Return one row per key and percentile with the approximate quantile as ``value``.

    The quantile is always one of the input values. ``n`` is the exact count of non-null values.
    """
    probabilities = [percentile / 100 for percentile in percentiles]
    estimates = percentile_approx(value_col, probabilities, round(1 / rank_error))
    return (
        df.groupBy(key_col)
        .agg(count(value_col).alias("n"), estimates.alias("estimates"))
        .select(key_col, "n", posexplode("estimates").alias("index", "value"))
        .select(
            key_col, get(lit(list(percentiles)), "index").alias("percent"), "n", "value"
        )
    )


def approximate_distinct(value_col: str, precision: int = 13) -> Column:
    """Return a HyperLogLog distinct-count aggregate, with a standard error near 1% by default."""
    return hll_sketch_estimate(hll_sketch_agg(value_col, precision))
