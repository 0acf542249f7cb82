"""Backtest the trading strategies over all stored prices. No orders are placed or logged."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from wickmill.learning import scoring
from wickmill.operators import strategies
from wickmill.operators.bars import get_usable_bars
from wickmill.operators.features import (
    FULL28,
    SERVING_FORMULAS,
    FeatureFormulas,
    with_features,
)
from wickmill.operators.signals import BUFFERED, OrderRules, with_bracket_prices
from wickmill.operators.sizing import repartition_by_symbol
from wickmill.session import run_concurrently
from wickmill.sources.scratch import materialized
from wickmill.sources.stores import SnapshotTable


def run_backtest(
    bars_df: DataFrame,
    models: DataFrame,
    output: str,
    rules: OrderRules = BUFFERED,
    formulas: FeatureFormulas = SERVING_FORMULAS,
) -> DataFrame:
    """Simulate the seven-bar models' bracket strategy and the RSI strategy; return the positions.

    Profit is overstated: every entry is assumed to fill at its order price with no transaction
    costs, and models also score their own training data. Overwrites ``positions``, ``totals`` and
    ``equity`` under ``backtest``, and writes invalid models to ``rejected_models``.
    """
    spark = bars_df.sparkSession

    def write_snapshot(table_name: str, df: DataFrame) -> DataFrame:
        return SnapshotTable(spark, f"{output}/{table_name}").replace(df)

    with materialized(get_usable_bars(bars_df), spark) as materialized_df:
        usable_bars_df = repartition_by_symbol(materialized_df)
        valid_models_df = scoring.filter_valid_models(models, scoring.DIRECTION_7)
        features_df = with_features(
            usable_bars_df.join(valid_models_df, "symbol", "left_semi"), formulas
        )
        margins_df = scoring.with_margins(
            features_df, valid_models_df, FULL28, ["date", "close"]
        )
        scored_df = margins_df.withColumn(
            "prob_up", scoring.margin_to_probability(col("margin"))
        )
        priced_df = with_bracket_prices(scored_df, rules)
        brackets_df = strategies.simulate_bracket_positions(
            usable_bars_df, priced_df, rules.quantity
        )
        positions_df = write_snapshot(
            "backtest/positions",
            brackets_df.union(strategies.simulate_rsi_positions(usable_bars_df)),
        )
    run_concurrently(
        spark,
        lambda: write_snapshot(
            "backtest/totals", strategies.summarize_strategies(positions_df)
        ),
        lambda: write_snapshot(
            "backtest/equity", strategies.compute_strategy_equity(positions_df)
        ),
        lambda: write_snapshot("rejected_models", scoring.rejected_models(models)),
    )
    return positions_df
