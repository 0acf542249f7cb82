"""Queries that train models and evaluate saved models and logged predictions."""

from datetime import datetime
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit, row_number, when

from wickmill.jobs import (
    forests,
    pooled_training,
    prices,
    reporting,
    trading,
    training,
    validation,
)
from wickmill.jobs.importance import report_importance
from wickmill.learning import scoring
from wickmill.learning.examples import TRAIN_FRACTION, build_linear_examples
from wickmill.learning.linear import fit_linear, predict_linear
from wickmill.learning.metrics import regression_metrics
from wickmill.learning.per_symbol import cross_validate
from wickmill.operators.bars import BAR_KEY, get_usable_bars
from wickmill.operators.features import CORE19, LINEAR4, SERVING_FORMULAS, feature_rows
from wickmill.operators.labels import forward_return
from wickmill.operators.series import history
from wickmill.operators.splits import is_train, time_split
from wickmill.session import run_concurrently
from wickmill.sources.scratch import materialize, create_scratch_dir
from wickmill.sources.tables import read_table, read_tables


def linear_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear model of the three-bar return per symbol and report its holdout errors."""
    return training.train_linear(_read_bars(spark, data_dir), create_scratch_dir(spark))


def pooled_linear_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and evaluate one baseline linear model of the three-bar return across all symbols."""
    return training.evaluate_linear(
        build_linear_examples(get_usable_bars(_read_bars(spark, data_dir)))
    )


def linear_holdout_sample(
    spark: SparkSession, data_dir: str, size: int = 5
) -> DataFrame:
    """Return linear predictions and actual returns for each symbol's first ``size`` holdout rows."""
    examples = materialize(
        build_linear_examples(get_usable_bars(_read_bars(spark, data_dir)))
    )
    models = fit_linear(examples.where(is_train()), LINEAR4, "symbol")
    predictions = predict_linear(
        examples.where(~is_train()), models, LINEAR4, "symbol"
    ).select(
        "symbol",
        row_number().over(history()).alias("position"),
        "date",
        col("target").alias("actual"),
        col("prediction").alias("predicted"),
    )
    return predictions.where(col("position") <= size)


def forest_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a random forest per symbol and score each bar."""
    return training.train_forests(
        _read_bars(spark, data_dir), create_scratch_dir(spark)
    )


def boosted_three_bar_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune a boosted three-bar classifier per symbol and score each bar in-sample."""
    return _train_boosted(spark, data_dir, training.THREE_BAR)


def boosted_seven_bar_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune and save a boosted seven-bar trading model per symbol, then score each bar."""
    return _train_boosted(spark, data_dir, training.SEVEN_BAR)


def boosted_return_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a boosted regressor per symbol, then predict each bar's seven-bar return."""
    return _train_boosted(spark, data_dir, training.SEVEN_BAR_RETURN)


def grid_search_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a grid search for each symbol's trading model.

    Report the cross-validated F1 of all 32 hyperparameter combinations and identify the best.
    """
    recipe = training.SEVEN_BAR
    train_df = recipe.training_rows(
        recipe.prepare(get_usable_bars(_read_bars(spark, data_dir)))
    )
    return materialize(cross_validate(train_df, recipe.candidates, recipe.goal))


def pooled_direction_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train one classifier across all symbols and score each bar, even for short histories."""
    return pooled_training.train_pooled_direction(
        _read_bars(spark, data_dir), create_scratch_dir(spark)
    )


def pooled_return_boosting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a pooled return model and report training and holdout error per boosting iteration."""
    return pooled_training.train_pooled_returns(
        _read_bars(spark, data_dir), create_scratch_dir(spark)
    )


def walk_forward_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each bar with the yearly model active on its date, and report each model's training rows."""
    return validation.walk_forward(
        _read_bars(spark, data_dir), create_scratch_dir(spark)
    )


def purged_cross_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each labelled bar's role and score in five folds purged of overlapping labels."""
    return validation.cross_validate_purged(
        _read_bars(spark, data_dir), create_scratch_dir(spark)
    )


def saved_forest_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge vendor revisions and score the bars with saved forests trained on pre-revision data.

    The status is 'fresh' from a symbol's first new or revised bar onward and 'unchanged' before it.
    """
    bars, vendor_history = read_tables(spark, data_dir, "bars", "vendor_history")
    output_dir = create_scratch_dir(spark)

    def merge_prices() -> DataFrame:
        prices.store_bars(bars, output_dir)
        return prices.merge_vendor_bars(vendor_history, output_dir)

    merged, _ = run_concurrently(
        spark, merge_prices, lambda: forests.save_forests(bars, output_dir)
    )
    first_change_dates = (
        merged.where("change <> 'kept'")
        .groupBy("symbol")
        .agg(F.min("date").alias("since"))
    )
    status = (
        when(isnull("prob_up"), "no_model")
        .when(col("date") >= col("since"), "fresh")
        .otherwise("unchanged")
    )
    scored = forests.score_with_forests(merged, output_dir, output_dir).join(
        first_change_dates, "symbol", "left"
    )
    return scored.select(
        *BAR_KEY,
        "close",
        status.alias("status"),
        "trained_through",
        "prob_up",
        "prediction"
    )


def permutation_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train random forests and pooled models, then rank features by permutation importance."""
    bars = _read_bars(spark, data_dir)
    output_dir = create_scratch_dir(spark)
    training_jobs = {
        "forest_training": ("forest", forests.save_forests),
        "pooled_direction_training": (
            "pooled_direction",
            pooled_training.train_pooled_direction,
        ),
        "pooled_return_boosting": (
            "pooled_return",
            pooled_training.train_pooled_returns,
        ),
        "pooled_linear_training": ("pooled_linear", None),
    }

    def train_and_rank(name: str) -> DataFrame:
        model_type, train_fn = training_jobs[name]
        if train_fn:
            train_fn(bars, output_dir)
        return report_importance(bars, output_dir, model_type).select(
            lit(name).alias("model_name"), "*"
        )

    rankings = run_concurrently(
        spark, *(partial(train_and_rank, name) for name in training_jobs)
    )
    return reduce(DataFrame.union, rankings)


def history_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each symbol's full history with its saved models."""
    bars, models = read_tables(spark, data_dir, "bars", "models")
    return trading.score_all_history(bars, models, create_scratch_dir(spark))


def top_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each saved model's top 15 features by split count."""
    return scoring.rank_features_by_split_count(read_table(spark, data_dir, "models"))


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision, recall, F1 and accuracy of logged predictions against actual outcomes."""
    predictions, bars = read_tables(spark, data_dir, "prediction_log", "bars")
    return reporting.evaluate_predictions(predictions, bars, create_scratch_dir(spark))


def regression_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute error metrics for each saved return model on the last 20% of its symbol's history."""
    bars, models = read_tables(spark, data_dir, "bars", "models")
    with_target = get_usable_bars(bars).withColumn("target", forward_return(7))
    labelled_df = feature_rows(
        with_target, CORE19, SERVING_FORMULAS, ["target"]
    ).dropna(subset=["target"])
    test_df = labelled_df.withColumn("split", time_split(TRAIN_FRACTION)).where(
        ~is_train()
    )
    regressors = scoring.filter_valid_models(models, scoring.RETURN_7)
    scored = scoring.with_margins(test_df, regressors, CORE19, ["target"])
    return regression_metrics(
        scored.withColumnRenamed("margin", "prediction"), "symbol"
    )


def _read_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "bars")


def _train_boosted(
    spark: SparkSession, data_dir: str, recipe: training.Recipe
) -> DataFrame:
    bars = _read_bars(spark, data_dir)
    return training.train_boosted(
        bars, create_scratch_dir(spark), recipe, datetime.now()
    )
