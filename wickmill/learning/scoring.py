"""Score feature rows with each symbol's saved tree ensembles."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    desc,
    exp,
    explode,
    inline,
    isnotnull,
    isnull,
    lit,
    row_number,
    struct,
    when,
)

from wickmill.functions.numeric import any_of, to_indicator
from wickmill.functions.shapes import conform_to_schema
from wickmill.learning.kernels import call_java_udf
from wickmill.operators.bars import get_usable_bars
from wickmill.operators.features import (
    CORE19,
    FULL28,
    SERVING_FORMULAS,
    FeatureFormulas,
    with_training_and_serving_features,
    latest_feature_rows,
    with_features,
)
from wickmill.operators.signals import BUFFERED, probability_signal
from wickmill.operators.universe import get_watchlist_symbols
from wickmill.schemas import TREE_NODES_TYPE
from wickmill.sources.scratch import materialize

# Supported model names and the ordered feature list that each one requires.
DIRECTION_7 = "direction_7"
DIRECTION_3 = "direction_3"
RETURN_7 = "return_7"
MODEL_FEATURES = {DIRECTION_7: FULL28, DIRECTION_3: CORE19, RETURN_7: CORE19}
MODEL_KEY = ["symbol", "model_name"]
_ENSEMBLE_SCHEMA = f"model_name string, features array<string>, base_score double, nodes {TREE_NODES_TYPE}"


def assemble_model_inputs(features: Sequence[str]) -> Column:
    """Assemble the feature columns into the single float32 array that the trees take as input."""
    return array(*features).cast("array<float>").alias("inputs")


def with_model_inputs(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Replace the feature columns with :func:`assemble_model_inputs`, halving their size.

    Returns ``df`` unchanged if it already has an ``inputs`` column.
    """
    if "inputs" in df.columns:
        return df
    return df.select("*", assemble_model_inputs(features)).drop(*features)


def margin_to_probability(margin: Column) -> Column:
    """Convert a classifier's margin to the probability of a price increase (sigmoid)."""
    return 1 / (1 + exp(-margin))


def predict_class(probability: Column) -> Column:
    """Return 1 where the probability of a price increase exceeds 0.5."""
    return to_indicator(probability > 0.5)


def with_prediction(scores: DataFrame) -> DataFrame:
    """Add a ``prediction`` column with the class predicted from ``prob_up``."""
    return scores.withColumn("prediction", predict_class(col("prob_up")))


def get_model_rejection_reason() -> Column:
    """Return the reason a row of the models table is invalid, or null if it is valid."""
    model_name = col("model_name")
    has_expected_features = any_of(
        (model_name == known_name) & col("features").eqNullSafe(lit(list(features)))
        for known_name, features in MODEL_FEATURES.items()
    )
    return when(~model_name.isin(*MODEL_FEATURES), "unknown_name").when(
        ~has_expected_features, "wrong_features"
    )


def filter_valid_models(models: DataFrame, model_name: str | None = None) -> DataFrame:
    """Return the valid models, optionally restricted to ``model_name``."""
    selected_models = (
        models.where(col("model_name") == model_name) if model_name else models
    )
    return selected_models.where(get_model_rejection_reason().isNull())


def rejected_models(models: DataFrame) -> DataFrame:
    """Return the symbol, model name and rejection ``reason`` of each invalid model."""
    return models.select(
        *MODEL_KEY, get_model_rejection_reason().alias("reason")
    ).dropna()


def with_margins(
    df: DataFrame,
    models: DataFrame,
    features: Sequence[str],
    passthrough_cols: Sequence[str],
    key_cols: Sequence[str] = ("symbol",),
) -> DataFrame:
    """Score each row with every model that matches it on ``key_cols``.

    Returns ``key_cols``, ``passthrough_cols``, ``model_name`` and ``margin``. A model may use any
    subset of ``features``, and skips rows that are missing a feature it uses.
    """
    ensembles = conform_to_schema(
        models, f"{models.select(*key_cols).schema.toDDL()}, {_ENSEMBLE_SCHEMA}"
    )
    model_fields = {
        name: col(f"model.{name}") for name in ("features", "base_score", "nodes")
    }
    margins = call_java_udf(
        df.sparkSession,
        "Margins",
        inputs=col("rows.inputs"),
        offered=list(features),
        **model_fields,
    )
    joined_df = join_models_with_grouped_rows(
        with_model_inputs(df, features), ensembles, passthrough_cols, key_cols
    )
    return explode_row_margins(joined_df, margins, *key_cols, "model.model_name").where(
        isnotnull("margin")
    )


def join_models_with_grouped_rows(
    df: DataFrame,
    models: DataFrame,
    passthrough_cols: Sequence[str],
    key_cols: Sequence[str],
) -> DataFrame:
    """Join each ``model`` to a ``rows`` array of its matching rows' ``inputs`` and ``kept`` fields.

    Grouping first means each model is shuffled once rather than once per row. Only the first of
    ``key_cols`` is an equi-join key, so rows already partitioned by it are not shuffled again.
    """
    collected_rows = collect_list(
        struct("inputs", struct(*passthrough_cols).alias("kept"))
    ).alias("rows")
    join_key, *other_keys = key_cols
    key_conditions = [
        col(key).between(col(f"model.{key}"), col(f"model.{key}")) for key in other_keys
    ]
    # Tree nodes take many times their stored size in memory, so a broadcast join is unsafe.
    ensembles = models.select(col(join_key).alias("owner"), struct("*").alias("model"))
    grouped_df = df.groupBy(*key_cols).agg(collected_rows)
    return grouped_df.join(
        ensembles.hint("merge"), [col(join_key) == col("owner"), *key_conditions]
    )


def explode_row_margins(
    joined_df: DataFrame, margins: Column, *group_cols: str
) -> DataFrame:
    """Explode the output of :func:`join_models_with_grouped_rows` to one row per input and model.

    Returns ``group_cols``, the passthrough columns and ``margin``.
    """
    row_with_margin = inline(arrays_zip(col("rows.kept"), margins.alias("margin")))
    exploded_df = joined_df.select(*group_cols, row_with_margin.alias("kept", "margin"))
    return exploded_df.select(*exploded_df.columns[:-2], "kept.*", "margin")


def score_history(
    usable_bars: DataFrame,
    models: DataFrame,
    formulas: FeatureFormulas = SERVING_FORMULAS,
) -> DataFrame:
    """Score every complete feature row with each valid model for its symbol.

    ``score`` is the predicted return for a return model. For a classifier it is the probability of
    a price increase, and ``prediction`` holds the predicted class.
    """
    margins = with_margins(
        with_features(usable_bars, formulas),
        filter_valid_models(models),
        FULL28,
        ["date"],
    )
    is_return_model = col("model_name") == RETURN_7
    margin = col("margin")
    return margins.select(
        *MODEL_KEY,
        "date",
        when(is_return_model, margin)
        .otherwise(margin_to_probability(margin))
        .alias("score"),
        when(~is_return_model, predict_class(margin_to_probability(margin))).alias(
            "prediction"
        ),
    )


def compute_signal_disagreement(usable_bars: DataFrame, models: DataFrame) -> DataFrame:
    """Count, per direction model, the bars where serving and training formulas give different signals.

    ``changed`` counts all differences, and ``reversed`` counts flips between buy and short.
    """
    classifiers = filter_valid_models(models.where(col("model_name") != RETURN_7))
    features_df = with_training_and_serving_features(usable_bars)
    scores = with_margins(features_df, classifiers, FULL28, ["date", "served"])

    def aggregate_signal(is_served: bool) -> Column:
        return F.max(when(col("served") == is_served, probability_signal(BUFFERED)))

    serving_signal = col("served")
    training_signal = col("trained")
    neither_is_hold = (serving_signal != "hold") & (training_signal != "hold")
    return (
        scores.withColumn("prob_up", margin_to_probability(col("margin")))
        .groupBy(*MODEL_KEY, "date")
        .agg(
            aggregate_signal(True).alias("served"),
            aggregate_signal(False).alias("trained"),
        )
        .dropna()
        .groupBy(*MODEL_KEY)
        .agg(
            count("*").alias("scored_bars"),
            count_if(serving_signal != training_signal).alias("changed"),
            count_if((serving_signal != training_signal) & neither_is_hold).alias(
                "reversed"
            ),
        )
    )


def score_latest(
    watchlist: DataFrame,
    bars: DataFrame,
    models: DataFrame,
    model_name: str,
    formulas: FeatureFormulas = SERVING_FORMULAS,
) -> DataFrame:
    """Score the latest feature row of each watchlist symbol.

    Every symbol gets a ``status``. If it is 'scored', the date, close and margin are populated.
    Otherwise it gives the reason: 'no_bars', 'no_model', 'bad_model' or 'no_features'.
    Features are computed only for watchlist symbols with a valid model.
    """
    features = MODEL_FEATURES[model_name]
    selected_models = models.where(col("model_name") == model_name)
    symbols_with_bars = (
        bars.select("symbol").distinct().withColumn("has_bars", lit(True))
    )
    model_validity = selected_models.select(
        "symbol", get_model_rejection_reason().isNull().alias("model_is_valid")
    )
    skip_reason = (
        when(col("has_bars").isNull(), "no_bars")
        .when(col("model_is_valid").isNull(), "no_model")
        .when(~col("model_is_valid"), "bad_model")
    )
    watchlist_symbols = materialize(
        get_watchlist_symbols(watchlist)
        .join(symbols_with_bars, "symbol", "left")
        .join(model_validity, "symbol", "left")
        .select("symbol", skip_reason.alias("obstacle"))
    )

    eligible_symbols = watchlist_symbols.where(isnull("obstacle"))
    usable_bars = get_usable_bars(bars).join(eligible_symbols, "symbol", "left_semi")
    latest_features = latest_feature_rows(usable_bars, features, formulas)
    eligible_models = selected_models.join(eligible_symbols, "symbol", "left_semi")
    scores = with_margins(latest_features, eligible_models, features, ["date", "close"])
    status = coalesce(
        "obstacle", when(isnull("date"), "no_features").otherwise("scored")
    )
    return watchlist_symbols.join(scores, "symbol", "left").select(
        "symbol", status.alias("status"), "date", "close", "margin"
    )


def rank_features_by_split_count(models: DataFrame, top_n: int = 15) -> DataFrame:
    """Return each model's ``top_n`` features ranked by split count, breaking ties by name."""
    rank_window = Window.partitionBy(*MODEL_KEY).orderBy(desc("split_count"), "feature")
    return (
        models.select(*MODEL_KEY, explode("nodes.feature").alias("feature"))
        .dropna(subset=["feature"])
        .groupBy(*MODEL_KEY, "feature")
        .agg(count("*").alias("split_count"))
        .select(
            *MODEL_KEY,
            row_number().over(rank_window).alias("rank"),
            "feature",
            "split_count",
        )
        .where(col("rank") <= top_n)
    )
