"""Evaluation of the random forest price model: baseline comparison, depth tuning and out-of-time backtesting."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from nightledger.concurrency import run_concurrently
from nightledger.functions.dates import month_start, timestamp_ntz_literal
from nightledger.functions.ratios import sum_or_zero
from nightledger.models.features import (
    FEATURES,
    FOLDS,
    LABEL,
    filter_labelled,
    price_train_test_split,
    split_train_test,
    materialize_split,
    with_fold,
)
from nightledger.models.forest import (
    PREDICTED_PRICE,
    fit_forest,
    fit_forest_on_aggregates,
    predict_prices,
)
from nightledger.operators.joins import lookup_join, union_all
from nightledger.plans.silver import bookings_enriched
from nightledger.sources.scratch import materialize

TUNING_DEPTHS = (2, 5, 8)
BACKTEST_START = "2025-07-01"

_BASELINE_PRICE = "baseline_price"


def regression_metrics(
    split_df: DataFrame,
    scored_test_df: DataFrame,
    prediction_col: str = PREDICTED_PRICE,
) -> DataFrame:
    """Return one row with the train and test row counts of ``split_df``, and the test set's R-squared and RMSE."""
    return _aggregate_metrics(
        union_all(
            [split_df.select("split"), scored_test_df.select(LABEL, prediction_col)]
        ),
        prediction_col,
    )


def held_out_metrics(scored_df: DataFrame) -> DataFrame:
    """Compute :func:`regression_metrics` in a single scan when both splits are already scored."""
    return _aggregate_metrics(
        scored_df.withColumn(LABEL, F.when(F.col("split") == "test", F.col(LABEL))),
        PREDICTED_PRICE,
    )


def _aggregate_metrics(df: DataFrame, prediction_col: str) -> DataFrame:
    mse = _mean_squared_error(prediction_col)
    return df.agg(
        F.count_if(F.col("split") == "train").alias("train_rows"),
        F.count_if(F.col("split") == "test").alias("test_rows"),
        (1 - F.try_divide(mse, F.var_pop(LABEL))).alias("r2"),
        F.sqrt(mse).alias("rmse"),
    )


def with_baseline(df: DataFrame, train_df: DataFrame) -> DataFrame:
    """Add ``baseline_price``: the mean training amount per length of stay, falling back to the overall mean."""
    means_df = train_df.groupBy("duration_of_stay").agg(
        _mean_amount().alias(_BASELINE_PRICE)
    )
    joined_df = lookup_join(df, means_df, ["duration_of_stay"], "left")
    return joined_df.withColumn(
        _BASELINE_PRICE,
        F.coalesce(_BASELINE_PRICE, train_df.agg(_mean_amount()).scalar()),
    )


def baseline_metrics(split_df: DataFrame) -> DataFrame:
    """Evaluate the length-of-stay baseline on the test set."""
    train_df, test_df = split_train_test(split_df)
    return regression_metrics(
        split_df, with_baseline(test_df, train_df), _BASELINE_PRICE
    )


def forest_metrics(split_df: DataFrame) -> DataFrame:
    """Fit the random forest on the training set and evaluate it on the test set."""
    train_df, test_df = split_train_test(split_df)
    return regression_metrics(split_df, predict_prices(test_df, fit_forest(train_df)))


def tune_depth(train_df: DataFrame, depths: Sequence[int] = TUNING_DEPTHS) -> DataFrame:
    """Cross-validate the maximum tree depth. Return one row per depth and fold, flagging the best depth as ``chosen``.

    The input is scanned once and aggregated by fold and feature combination, retaining the label variance.
    All fitting and scoring runs on these aggregates.
    """
    spark = train_df.sparkSession
    agg_df = (
        with_fold(train_df)
        .groupBy("fold", *FEATURES)
        .agg(
            F.count("*").alias("weight"),
            F.sum(LABEL).alias("amount"),
            F.var_pop(LABEL).alias("variance"),
        )
    )
    agg_df = materialize(agg_df, "folds")

    def aggregate_train_folds(fold: int) -> DataFrame:
        sum_exprs = [F.sum(name).alias(name) for name in ("weight", "amount")]
        return materialize(
            agg_df.filter(F.col("fold") != fold).groupBy(*FEATURES).agg(*sum_exprs),
            "cells",
        )

    def evaluate_fold(depth: int, fold: int) -> DataFrame:
        is_held_out = F.col("fold") == fold
        scored_df = fit_forest_on_aggregates(train_agg_dfs[fold], depth).score(
            agg_df.filter(is_held_out), PREDICTED_PRICE
        )
        residual = F.col("amount").cast("double") / F.col("weight") - F.col(
            PREDICTED_PRICE
        )
        errors_df = scored_df.select(
            (F.col("weight") * (F.col("variance") + residual * residual)).alias(
                "squared_error"
            )
        )
        scored_count = sum_or_zero(F.when(is_held_out, F.col("weight")))
        return union_all([agg_df, errors_df]).agg(
            F.lit(depth).alias("max_depth"),
            F.lit(fold).alias("fold"),
            sum_or_zero(F.when(~is_held_out, F.col("weight"))).alias("fit_rows"),
            scored_count.alias("scored_rows"),
            F.sqrt(F.try_divide(F.sum("squared_error"), scored_count)).alias("rmse"),
        )

    train_agg_dfs = run_concurrently(
        spark, [partial(aggregate_train_folds, fold) for fold in range(FOLDS)]
    )
    trial_dfs = run_concurrently(
        spark,
        [
            partial(evaluate_fold, depth, fold)
            for depth in depths
            for fold in range(FOLDS)
        ],
    )
    results_df = materialize(union_all(trial_dfs), "trials")
    mean_rmse_df = results_df.groupBy("max_depth").agg(F.avg("rmse").alias("mean"))
    best = mean_rmse_df.orderBy(F.asc_nulls_last("mean"), "max_depth").first()
    return results_df.withColumn("chosen", F.col("max_depth") == best.max_depth)


def backtest(enriched_df: DataFrame, start_date: str = BACKTEST_START) -> DataFrame:
    """Fit the forest and baseline on check-ins before ``start_date`` and report monthly errors from then on."""
    checkin = F.col("checkin_date")
    features_df = filter_labelled(enriched_df).select(
        *FEATURES,
        LABEL,
        month_start(checkin).alias("checkin_month"),
        (checkin < timestamp_ntz_literal(start_date)).alias("past")
    )
    features_df = materialize(features_df, "features")
    train_df = features_df.filter("past")
    test_df = features_df.filter("not past")
    return (
        with_baseline(predict_prices(test_df, fit_forest(train_df)), train_df)
        .groupBy("checkin_month")
        .agg(
            F.count("*").alias("row_count"),
            _mean_amount().alias("mean_amount"),
            F.sqrt(_mean_squared_error(_BASELINE_PRICE)).alias("baseline_rmse"),
            F.avg(PREDICTED_PRICE).alias("mean_prediction"),
            F.sqrt(_mean_squared_error(PREDICTED_PRICE)).alias("rmse"),
        )
    )


def _mean_amount() -> Column:
    """Compute the mean amount as a double, because Spark rounds the decimal average to six places."""
    return F.try_divide(F.sum(LABEL).cast("double"), F.count(LABEL))


def _mean_squared_error(prediction_col: str) -> Column:
    return F.avg(F.pow(F.col(LABEL) - F.col(prediction_col), 2))


def price_baseline_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return R-squared and RMSE of the length-of-stay baseline on the test set."""
    return baseline_metrics(materialize_split(spark, data_dir))


def price_model_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return R-squared and RMSE of the random forest on the test set."""
    return forest_metrics(materialize_split(spark, data_dir))


def price_model_tuning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune the random forest's maximum depth using only the training set."""
    return tune_depth(split_train_test(price_train_test_split(spark, data_dir))[0])


def price_model_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly backtest metrics for a random forest trained on earlier stays."""
    return backtest(bookings_enriched(spark, data_dir))
