"""Feature sets, labels and splits for the models."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import row_number, year

from wickmill.jobs import feature_store, prices, training
from wickmill.operators import features, labels, splits
from wickmill.operators.bars import BAR_KEY, get_usable_bars
from wickmill.operators.features import BASE13, CORE19, FULL28, SERVING_FORMULAS
from wickmill.operators.series import history
from wickmill.operators.sketches import approximate_quantiles
from wickmill.sources.scratch import create_scratch_dir
from wickmill.sources.tables import read_table


def features_linear4(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the linear model's four features and its three-bar return target."""
    return features.linear_feature_rows(_read_usable_bars(spark, data_dir))


def features_base13(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the random forest's 13 training features."""
    return features.feature_rows(_read_usable_bars(spark, data_dir), BASE13)


def features_core19(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 19 training features for the three-bar classifier and the return regressor."""
    return features.feature_rows(_read_usable_bars(spark, data_dir), CORE19)


def features_full28(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the trading model's 28 training features and the feature list, then read them back."""
    return feature_store.store_features(
        read_table(spark, data_dir, "bars"), create_scratch_dir(spark)
    )


def features_core19_serving(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 19 features using the serving formulas."""
    return features.feature_rows(
        _read_usable_bars(spark, data_dir), CORE19, SERVING_FORMULAS
    )


def features_full28_serving(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 28 features using the serving formulas."""
    return features.feature_rows(
        _read_usable_bars(spark, data_dir), FULL28, SERVING_FORMULAS
    )


def latest_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each symbol's latest feature row for scoring, along with its staleness in bars."""
    return features.latest_feature_rows(
        _read_usable_bars(spark, data_dir), FULL28, SERVING_FORMULAS
    )


def train_serve_skew(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the skew between features computed with the training and the serving formulas."""
    return features.measure_training_serving_skew(_read_usable_bars(spark, data_dir))


def feature_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the vendor's new and corrected bars and return the backfilled feature table."""
    output_dir = create_scratch_dir(spark)
    prices.store_bars(read_table(spark, data_dir, "bars"), output_dir)
    feature_store.update_features(spark, output_dir)
    prices.merge_vendor_bars(read_table(spark, data_dir, "vendor_history"), output_dir)
    return feature_store.update_features(spark, output_dir)


def forward_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute every model's label or target for each bar."""
    return _read_usable_bars(spark, data_dir).select(
        *BAR_KEY,
        labels.rise_label(3).alias("up_3"),
        labels.gain_label("gain_3").alias("gain_3"),
        labels.gain_label("gain_7").alias("gain_7"),
        labels.forward_return(7).alias("return_7"),
        labels.padded_forward_return(3).alias("return_3_padded"),
    )


def time_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each bar to train or test under chronological 80/20 and 75/25 splits per symbol."""
    return _read_usable_bars(spark, data_dir).select(
        *BAR_KEY,
        row_number().over(history()).alias("position"),
        splits.time_split(0.8).alias("split_80"),
        splits.time_split(0.75).alias("split_75"),
    )


def stratified_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each bar's seven-bar label and its stratified cross-validation fold."""
    labelled_df = _read_usable_bars(spark, data_dir).select(
        *BAR_KEY, labels.gain_label("gain_7").alias("label")
    )
    return labelled_df.withColumn("fold", splits.assign_stratified_fold())


def class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report class counts and the positive class weight per symbol for both gain labels."""
    return training.report_class_balance(
        read_table(spark, data_dir, "bars"), create_scratch_dir(spark)
    )


def return_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate market-wide seven-bar return quantiles per year, to assess thresholds and brackets."""
    returns_df = _read_usable_bars(spark, data_dir).select(
        year("date").alias("year"), labels.forward_return(7).alias("return_7")
    )
    return approximate_quantiles(returns_df, "year", "return_7")


def _read_usable_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    return get_usable_bars(read_table(spark, data_dir, "bars"))
