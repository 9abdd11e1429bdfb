"""Log-linear nightly rate model with room, hotel and seasonal effects, plus prediction intervals.

Length of stay explains most of the variance in amount, and a tree spends most of its splits on it.
Normalizing by length of stay first gives a smaller, more accurate model.
"""

from functools import partial

from pyspark.ml.feature import SQLTransformer
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from nightledger.concurrency import run_concurrently
from nightledger.models.features import (
    FEATURES,
    FOLDS,
    LABEL,
    split_train_test,
    materialize_split,
    with_fold,
)
from nightledger.models.fitted import FittedModel, fit_linear
from nightledger.models.forest import PREDICTED_PRICE
from nightledger.operators.joins import union_all

COVERAGE = 0.9
MIN_ROWS_FOR_INTERVALS = 20

_PRIOR_ROWS = 1.0


def fit_nightly_rate(training: DataFrame) -> FittedModel:
    """Regress the log nightly rate on one-hot features and log length of stay, which captures long-stay discounts.

    The log scale limits the influence of outliers such as mistyped amounts. Predictions estimate the geometric mean
    rate rather than the arithmetic mean.
    """
    log_transformer = SQLTransformer(
        statement="SELECT *, ln(duration_of_stay) AS log_nights FROM __THIS__"
    )
    agg_df = training.groupBy(*FEATURES).agg(
        F.count("*").alias("weight"), F.avg(F.log(_nightly_rate())).alias("label")
    )
    categorical_cols = [name for name in FEATURES if name != "duration_of_stay"]
    regressor = LinearRegression(solver="l-bfgs", tol=1e-5)
    stages = fit_linear(
        log_transformer.transform(agg_df),
        ["log_nights"],
        categorical_cols,
        regressor,
        _PRIOR_ROWS,
    )
    return FittedModel.of(log_transformer, *stages) if stages else FittedModel.of()


def score_nightly_rate(df: DataFrame, model: FittedModel) -> DataFrame:
    """Add ``predicted_rate`` (per night) and ``predicted_price`` (for the whole stay)."""
    rate = F.exp("log_rate")
    prediction_exprs = {
        "predicted_rate": rate,
        PREDICTED_PRICE: rate * F.col("duration_of_stay"),
    }
    return model.score(df, "log_rate").withColumns(prediction_exprs).drop("log_rate")


def predict_nightly_rates(split_df: DataFrame) -> DataFrame:
    """Fit on the training set and return the actual and predicted nightly rate for each test row."""
    train_df, test_df = split_train_test(split_df)
    return score_nightly_rate(test_df, fit_nightly_rate(train_df)).select(
        "booking_id",
        "duration_of_stay",
        _nightly_rate().alias("nightly_rate"),
        "predicted_rate",
        PREDICTED_PRICE,
    )


def predict_intervals(split_df: DataFrame, coverage: float = COVERAGE) -> DataFrame:
    """Compute a cross-conformal prediction interval for each test row and flag amounts outside it.

    Each training fold is scored by a model fitted on the other folds. Quantiles of the out-of-fold actual-to-predicted
    ratio scale the full model's predictions into bounds, so intervals widen with the price. With fewer than 20
    training rows the quantiles cannot be estimated, and no rows are returned.
    """
    train_df, test_df = split_train_test(with_fold(split_df))
    if train_df.count() < MIN_ROWS_FOR_INTERVALS:
        train_df = train_df.limit(0)

    def predict_out_of_fold(fold: int) -> DataFrame:
        is_held_out = F.col("fold") == fold
        return score_nightly_rate(
            train_df.filter(is_held_out),
            fit_nightly_rate(train_df.filter(~is_held_out)),
        )

    fit_tasks = [
        partial(fit_nightly_rate, train_df),
        *[partial(predict_out_of_fold, fold) for fold in range(FOLDS)],
    ]
    model, *out_of_fold_dfs = run_concurrently(split_df.sparkSession, fit_tasks)
    amount = F.col(LABEL).cast("double")
    prediction = F.col(PREDICTED_PRICE)
    tail_prob = (1 - coverage) / 2
    quantiles_df = union_all(out_of_fold_dfs).agg(
        F.percentile_approx(amount / prediction, [tail_prob, 1 - tail_prob])
    )
    lower_ratio, upper_ratio = quantiles_df.first()[0] or (1.0, 1.0)
    lower_bound = prediction * min(lower_ratio, 1.0)
    upper_bound = prediction * max(upper_ratio, 1.0)
    return score_nightly_rate(test_df, model).select(
        "booking_id",
        LABEL,
        prediction,
        lower_bound.alias("lower_price"),
        upper_bound.alias("upper_price"),
        (~amount.between(lower_bound, upper_bound)).alias("unusual"),
    )


def _nightly_rate() -> Column:
    return F.col(LABEL).cast("double") / F.col("duration_of_stay")


def nightly_rate_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the predicted nightly rate for each test booking."""
    return predict_nightly_rates(materialize_split(spark, data_dir))


def price_prediction_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a 90% prediction interval for each test booking, flagging amounts outside it."""
    return predict_intervals(materialize_split(spark, data_dir))
