"""Export the prediction log and the trade log as append-only CSV logs."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, substring_index

from wickmill.functions.money import format_six_decimals
from wickmill.functions.numeric import finite_or_null
from wickmill.sources.csv_logs import CsvLog
from wickmill.sources.layouts import (
    PREDICTION_FILES,
    PREDICTION_HEADER,
    TRADE_LOG_FILES,
    TRADE_LOG_HEADER,
    CsvSourceSpec,
)


def get_prediction_csv_log(spark: SparkSession, output: str) -> CsvLog:
    """Return the CSV log of exported predictions."""
    return CsvLog(spark, f"{output}/prediction_log_csv", PREDICTION_HEADER)


def get_trade_csv_log(spark: SparkSession, output: str) -> CsvLog:
    """Return the CSV log of exported orders."""
    return CsvLog(spark, f"{output}/trade_log_csv", TRADE_LOG_HEADER)


def export_predictions(predictions: DataFrame, output: str, batch: int | str) -> None:
    """Append a batch of predictions, with probabilities formatted to six decimal places.

    A batch that was already exported is skipped.
    """
    formatted_columns = _format_csv_columns(PREDICTION_FILES) | {
        "prob_up": format_six_decimals(col("prob_up"))
    }
    export_columns = PREDICTION_FILES.export_columns(PREDICTION_HEADER)
    csv_rows = predictions.withColumns(formatted_columns).select(export_columns)
    get_prediction_csv_log(predictions.sparkSession, output).append(csv_rows, batch)


def export_trades(trades: DataFrame, output: str, batch: int | str) -> None:
    """Append a batch of logged orders. A batch that was already exported is skipped."""
    formatted_columns = _format_csv_columns(TRADE_LOG_FILES)
    csv_rows = trades.withColumns(formatted_columns).select(
        TRADE_LOG_FILES.export_columns(TRADE_LOG_HEADER)
    )
    get_trade_csv_log(trades.sparkSession, output).append(csv_rows, batch)


def read_exported_lines(spark: SparkSession, output: str) -> DataFrame:
    """Read both CSV logs into a single DataFrame with one row per line."""
    common_columns = col("DateTime").alias("date_time"), col("Symbol").alias("symbol")
    predictions = get_prediction_csv_log(spark, output).read()
    predictions = predictions.select(
        lit("predictions").alias("log_name"),
        *common_columns,
        col("ProbUp").alias("prob_up"),
        col("Close").cast("double").alias("close"),
        col("Mode").alias("mode"),
    )
    trades = get_trade_csv_log(spark, output).read()
    trades = trades.select(
        lit("trades").alias("log_name"),
        *common_columns,
        col("Prediction").cast("double").alias("prediction"),
        col("Qty").cast("int").alias("qty"),
        col("Price").cast("double").alias("price"),
        col("StopLoss").cast("double").alias("stop_loss"),
        col("TakeProfit").cast("double").alias("take_profit"),
        col("OrderID").alias("order_id"),
    )
    return predictions.unionByName(trades, allowMissingColumns=True)


def _format_csv_columns(spec: CsvSourceSpec) -> dict[str, Column]:
    """Return expressions that format each of the source's columns as a string.

    Timestamps are truncated to seconds. Finite numbers round-trip exactly; others become null.
    """

    def format_value(value: Column, data_type: str) -> Column:
        if data_type == "timestamp_ntz":
            return substring_index(value.cast("string"), ".", 1)
        return (finite_or_null(value) if data_type == "double" else value).cast(
            "string"
        )

    return {
        name: format_value(col(name), data_type)
        for name, data_type in spec.types.items()
    }
