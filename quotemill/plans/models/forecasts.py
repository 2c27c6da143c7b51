"""Volatility and large-move forecasts, trained across all assets with Spark ML.

Both jobs train on examples whose label was known before ``cutoff``, save the model under
``models`` in the warehouse, score the later days with the saved model, and store an evaluation report
comparing it with a baseline. Features use only trailing windows, so there is no look-ahead bias.
"""

from datetime import date

from pyspark.ml import Estimator
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    col,
    count,
    count_if,
    exp,
    greatest,
    lit,
    log,
    row_number,
    sqrt,
    try_divide,
    when,
)

from quotemill.jobs import job
from quotemill.operators.ranking import with_running_totals
from quotemill.plans.warehouse.daily import (
    ASSET_DAY_KEY,
    asset_date_window,
    read_daily,
    filter_valid_returns,
)
from quotemill.session import checkpointed
from quotemill.settings import CRYPTO
from quotemill.sources.warehouse import Warehouse

DEFAULT_CUTOFF = date(2024, 2, 26)

# Number of returns required for the features (including the current one) and for the forward volatility label.
LOOKBACK_DAYS = 20
HORIZON_DAYS = 5

LARGE_MOVE_THRESHOLD = 0.05

# Added before taking logarithms, because a pegged coin's volatility is zero.
_LOG_OFFSET = 0.001

_WEIGHT_DECIMALS = 9


@job
def volatility_forecast(
    spark: SparkSession,
    source: str,
    *,
    cutoff: date = DEFAULT_CUTOFF,
    warehouse: str | None = None
) -> DataFrame:
    """Forecast each asset's volatility over its next five daily returns, for dates on or after ``cutoff``.

    The regression is fitted in log space, so it predicts the median, which suits mean absolute error.
    Falls back to trailing volatility if the training set is empty or its labels are constant.
    """
    wh = Warehouse(spark, warehouse)
    examples_df = checkpointed(
        examples(filter_valid_returns(read_daily(spark, source, "asset_type")))
    )
    train_df = examples_df.filter(col("actual_known") < cutoff)
    test_df = examples_df.filter(col("price_date") >= cutoff)
    (has_label_variance,) = train_df.agg(F.min("actual") < F.max("actual")).first()
    if not has_label_variance:
        scored_df = test_df.withColumn("forecast", col("volatility_20"))
    else:
        regression = LinearRegression(solver="normal", regParam=1e-4)
        log_forecast = _train_linear_model(
            wh, "volatility_forecast", regression, train_df, _log_with_offset("actual")
        )
        scored_df = test_df.withColumn(
            "forecast", greatest(exp(log_forecast) - _LOG_OFFSET, lit(0.0))
        )
    wh.store("volatility_forecast_report", evaluate_forecasts(scored_df, train_df))
    return scored_df.select(*ASSET_DAY_KEY, "actual", "forecast")


@job
def big_move_classifier(
    spark: SparkSession,
    source: str,
    *,
    cutoff: date = DEFAULT_CUTOFF,
    warehouse: str | None = None
) -> DataFrame:
    """Predict the probability that an asset's next daily move is at least 5%, for dates on or after ``cutoff``.

    Falls back to the asset's trailing rate of such moves if the training set is empty.
    """
    wh = Warehouse(spark, warehouse)
    examples_df = checkpointed(
        examples(filter_valid_returns(read_daily(spark, source, "asset_type")))
    )
    train_df = examples_df.filter(col("move_known") < cutoff)
    test_df = examples_df.filter(col("price_date") >= cutoff)
    if train_df.isEmpty():
        scored_df = test_df.withColumn("probability", col("big_move_share"))
    else:
        regression = LogisticRegression(family="binomial", regParam=1e-4)
        log_odds = _train_linear_model(
            wh,
            "big_move_classifier",
            regression,
            train_df,
            col("big_move").cast("double"),
        )
        scored_df = test_df.withColumn("probability", 1 / (1 + exp(-log_odds)))
    wh.store("big_move_classifier_report", evaluate_classifier(scored_df, train_df))
    return scored_df.select(*ASSET_DAY_KEY, "big_move", "probability")


def examples(returns_df: DataFrame) -> DataFrame:
    """Build one example per return with enough history: features, both labels and the date each label became known."""
    daily_return = col("return_1d")

    def rolling_mean(value: Column, start: int, end: int = 0) -> Column:
        return avg(value).over(asset_date_window().rowsBetween(start, end))

    def lead(value: Column, offset: int) -> Column:
        return F.lead(value, offset).over(asset_date_window())

    horizon_end_date = lead(col("price_date"), HORIZON_DAYS)
    is_large_move = F.abs(daily_return) >= LARGE_MOVE_THRESHOLD
    examples_df = returns_df.select(
        *ASSET_DAY_KEY,
        "asset_type",
        row_number().over(asset_date_window()).alias("number"),
        sqrt(rolling_mean(daily_return * daily_return, 1 - HORIZON_DAYS)).alias(
            "volatility_5"
        ),
        sqrt(rolling_mean(daily_return * daily_return, 1 - LOOKBACK_DAYS)).alias(
            "volatility_20"
        ),
        rolling_mean(F.abs(daily_return), Window.unboundedPreceding).alias(
            "usual_move"
        ),
        rolling_mean(is_large_move.cast("double"), 1 - LOOKBACK_DAYS).alias(
            "big_move_share"
        ),
        when(
            horizon_end_date.isNotNull(),
            sqrt(rolling_mean(daily_return * daily_return, 1, HORIZON_DAYS)),
        ).alias("actual"),
        horizon_end_date.alias("actual_known"),
        lead(is_large_move, 1).alias("big_move"),
        lead(col("price_date"), 1).alias("move_known"),
    )
    return examples_df.filter(col("number") >= LOOKBACK_DAYS).drop("number")


def evaluate_forecasts(scored_df: DataFrame, train_df: DataFrame) -> DataFrame:
    """Compute the mean absolute error of the model and of a baseline that predicts each class's mean training label."""
    class_means_df = train_df.groupBy("asset_type").agg(avg("actual").alias("baseline"))
    return scored_df.join(broadcast(class_means_df), "asset_type", "left").agg(
        count("actual").alias("examples"),
        avg(F.abs(col("forecast") - col("actual"))).alias("mean_absolute_error"),
        avg(F.abs(col("baseline") - col("actual"))).alias(
            "baseline_mean_absolute_error"
        ),
    )


def evaluate_classifier(scored_df: DataFrame, train_df: DataFrame) -> DataFrame:
    """Compute ROC AUC and mean squared error (Brier score) for the model and two baselines."""
    base_rate = train_df.agg(avg(col("big_move").cast("double"))).scalar()
    predictors = {
        "model": col("probability"),
        "trailing_volatility": col("volatility_20"),
        "training_rate": base_rate,
    }
    score_counts_df = (
        scored_df.filter(col("big_move").isNotNull())
        .withColumns(predictors)
        .unpivot("big_move", list(predictors), "predictor", "score")
        .groupBy("predictor", "score")
        .agg(
            count_if("big_move").cast("double").alias("big"),
            count_if(~col("big_move")).alias("small"),
        )
    )
    positives = col("big")
    negatives = col("small")
    score = col("score")
    concordant_pairs = F.sum(positives * (col("small_through") - negatives / 2))
    return (
        with_running_totals(score_counts_df, ["predictor"], "score", ["small"])
        .groupBy("predictor")
        .agg(
            try_divide(concordant_pairs, F.sum(positives) * F.sum(negatives)).alias(
                "roc_area"
            ),
            (
                F.sum(positives * (1 - score) ** 2 + negatives * score**2)
                / F.sum(positives + negatives)
            ).alias("mean_squared_error"),
        )
    )


def _train_linear_model(
    wh: Warehouse,
    model_name: str,
    estimator: Estimator,
    train_df: DataFrame,
    label: Column,
) -> Column:
    """Fit and save a linear model, then return a scoring expression built from the reloaded model.

    The last digits of each weight depend on floating-point summation order during training, so the
    weights are rounded to make the scores reproducible.
    """
    is_crypto = (col("asset_type") == CRYPTO).cast("double")
    features = [
        _log_with_offset("volatility_5"),
        _log_with_offset("volatility_20"),
        _log_with_offset("usual_move"),
        is_crypto,
    ]
    model_path = (wh.root / "models" / model_name).path
    model = estimator.fit(
        train_df.select(
            array_to_vector(array(*features)).alias("features"), label.alias("label")
        )
    )
    model.write().overwrite().save(model_path)

    loaded_model = type(model).load(model_path)
    weights = (
        round(float(weight), _WEIGHT_DECIMALS)
        for weight in (loaded_model.intercept, *loaded_model.coefficients)
    )
    return sum(
        weight * feature for weight, feature in zip(weights, [lit(1.0), *features])
    )


def _log_with_offset(col_name: str) -> Column:
    return log(col(col_name) + _LOG_OFFSET)
