"""Jobs that reconcile trades and publish reports."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, struct

from wickmill.functions.market_time import trading_day
from wickmill.learning.metrics import (
    classification_metrics,
    logged_outcomes,
    report_blocks,
)
from wickmill.operators import performance
from wickmill.operators.bars import get_usable_bars
from wickmill.operators.trades import reconcile
from wickmill.session import run_concurrently
from wickmill.sources.layouts import RESULT_FILES, RESULT_HEADER
from wickmill.sources.scratch import materialized
from wickmill.sources.stores import SnapshotTable

# Builders for the dashboard's trade panels, keyed by output table name.
TRADE_PANELS = {
    "equity_curve": performance.equity_curve,
    "symbol_pnl_ranking": performance.symbol_ranking,
    "weekday_pnl": performance.weekday_averages,
    "pnl_histogram": performance.pnl_histogram,
    "pnl_density": performance.pnl_density,
    "recent_trades": performance.recent_trades,
    "scaled_trades": performance.scaled_trades,
}


def reconcile_trades(
    trade_log: DataFrame, updates: DataFrame, output: str
) -> DataFrame:
    """Overwrite ``trade_results`` and its export ``trade_results_csv``, and return the results."""
    spark = trade_log.sparkSession
    results = SnapshotTable(spark, f"{output}/trade_results").replace(
        reconcile(trade_log, updates)
    )
    csv_rows = results.select(*RESULT_FILES.export_columns(RESULT_HEADER))
    SnapshotTable(spark, f"{output}/trade_results_csv").replace(csv_rows, "csv")
    return results


def build_dashboard(results: DataFrame, fills: DataFrame, output: str) -> DataFrame:
    """Rebuild ``dashboard`` from a set of reconciled trades and return its headline metrics.

    Each version contains ``headline``, ``latest_fills`` and the ``TRADE_PANELS``. They are computed
    from one materialized copy of the trades and published together, so they are always consistent.
    """
    spark = results.sparkSession
    dashboard = SnapshotTable(spark, f"{output}/dashboard")
    latest_fills = performance.fills_on(fills)
    fill_stats = latest_fills.agg(
        struct(
            trading_day(F.max("ts")).alias("fill_day"), count("*").alias("fill_count")
        )
    )
    with materialized(
        results, spark
    ) as trades, dashboard.next_version() as version_dir:
        totals = performance.headline_figures(trades)
        headline = totals.withColumn("fills", fill_stats.scalar())
        headline = headline.select(*totals.columns, "fills.*")

        def write_panel(
            name: str, build_panel: Callable[[DataFrame], DataFrame], df: DataFrame
        ) -> None:
            build_panel(df).write.parquet(f"{version_dir}/{name}")

        run_concurrently(
            spark,
            *(
                partial(write_panel, name, build_panel, trades)
                for name, build_panel in TRADE_PANELS.items()
            ),
            partial(
                write_panel, "latest_fills", performance.recent_fills, latest_fills
            ),
            lambda: headline.write.parquet(f"{version_dir}/headline"),
        )
    return spark.read.schema(headline.schema).parquet(f"{dashboard.current()}/headline")


def publish_classification_report(
    metrics: DataFrame, output: str, note: str, key_column: str = "symbol"
) -> DataFrame:
    """Overwrite the ``metrics`` table and the text ``report``, and return the stored metrics."""
    spark = metrics.sparkSession
    stored_metrics = SnapshotTable(spark, f"{output}/metrics").replace(metrics)
    SnapshotTable(spark, f"{output}/report").replace(
        report_blocks(stored_metrics, note, key_column), "text"
    )
    return stored_metrics


def evaluate_predictions(
    predictions: DataFrame, bars: DataFrame, output: str
) -> DataFrame:
    """Publish per-symbol classification metrics for logged predictions of a seven-bar gain."""
    metrics = classification_metrics(
        logged_outcomes(predictions, get_usable_bars(bars)), times="times"
    )
    return publish_classification_report(
        metrics, f"{output}/logged_predictions", "logged predictions"
    )
