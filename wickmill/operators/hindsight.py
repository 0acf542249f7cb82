"""Retrospective metrics from realised prices: prediction calibration and maximum drawdown."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_add,
    explode,
    first,
    floor,
    least,
    lit,
    sequence,
    struct,
    try_divide,
    when,
)

from wickmill.operators.labels import GAIN_LABELS, forward_return, gain_label
from wickmill.operators.series import history, lead_bars, full_history_window


def compute_calibration(
    predictions: DataFrame,
    valid_bars: DataFrame,
    label: str = "gain_7",
    num_bins: int = 10,
    max_age_days: int = 5,
) -> DataFrame:
    """Compute the observed positive rate of ``label`` for each bin of logged ``prob_up``.

    A prediction is evaluated against its symbol's last bar before the day it was logged, provided
    that bar is at most ``max_age_days`` old and its forward return is known. ``scores`` counts the
    distinct predictions with a probability in [0, 1], and ``judged`` counts those with an outcome.
    The other metrics cover only the latter. ``brier`` is the Brier score: the mean squared error
    between probability and outcome.

    Predictions are pre-aggregated by symbol, day and bin, so a busy symbol cannot skew the join.
    """
    probability = col("prob_up")
    outcome = col("outcome")
    score_count = col("scores")
    bin_index = least(floor(probability * num_bins), lit(num_bins - 1)).alias("band")
    daily_scores = (
        predictions.where(probability.between(0, 1))
        .select("symbol", "ts", "prob_up")
        .distinct()
        .groupBy("symbol", col("ts").cast("date").alias("day"), bin_index)
        .agg(
            count("*").alias("scores"),
            F.sum(probability).alias("chances"),
            F.sum(probability * probability).alias("squares"),
        )
    )
    last_valid_day = least(lead_bars("date"), date_add("date", max_age_days))
    outcomes = (
        valid_bars.select(
            "symbol",
            sequence(date_add("date", 1), last_valid_day).alias("days"),
            gain_label(label, unknown=None).alias("outcome"),
            forward_return(GAIN_LABELS[label][0]).alias("gain"),
        )
        .where(outcome.isNotNull())
        .select("symbol", explode("days").alias("day"), "outcome", "gain")
    )
    evaluated_count = F.sum(when(outcome.isNotNull(), score_count).otherwise(0))

    def mean_over_evaluated(total: Column) -> Column:
        return try_divide(F.sum(when(outcome.isNotNull(), total)), evaluated_count)

    return (
        daily_scores.join(outcomes, ["symbol", "day"], "left")
        .groupBy("band")
        .agg(
            F.sum(score_count).alias("scores"),
            evaluated_count.alias("judged"),
            mean_over_evaluated(col("chances")).alias("mean_prob_up"),
            mean_over_evaluated(outcome * score_count).alias("gain_rate"),
            mean_over_evaluated(col("gain") * score_count).alias("mean_return"),
            mean_over_evaluated(
                col("squares") + outcome * (score_count - 2 * col("chances"))
            ).alias("brier"),
        )
    )


def compute_max_drawdowns(valid_bars: DataFrame) -> DataFrame:
    """Compute each symbol's maximum drawdown as a fraction of its running peak close.

    Only positive closes are included. Ties resolve to the earliest trough, and ``peak_date`` is
    the last day at the preceding peak. ``recovery_date`` is the first later close at or above the
    peak, if any. A symbol that never declined has a ``drawdown`` of 0 and null dates.
    """
    close, date = col("close"), col("date")
    running_window = history().rowsBetween(Window.unboundedPreceding, Window.currentRow)
    drawdown_struct = struct((close / col("peak.close")).alias("left"), date, "peak")
    trough = first("worst")
    has_drawdown = first("worst")["left"] < 1
    is_recovered = (date > col("worst.date")) & (close >= col("worst.peak.close"))
    return (
        valid_bars.where(close > 0)
        .withColumn("peak", F.max(struct(close, date)).over(running_window))
        .withColumn("worst", F.min(drawdown_struct).over(full_history_window()))
        .groupBy("symbol")
        .agg(
            (1 - trough["left"]).alias("drawdown"),
            when(has_drawdown, trough["peak"]["date"]).alias("peak_date"),
            when(has_drawdown, trough["date"]).alias("trough_date"),
            when(has_drawdown, F.min(when(is_recovered, date))).alias("recovery_date"),
        )
    )
