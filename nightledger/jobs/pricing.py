"""Price model job: train the random forest, score all eligible bookings, and publish predictions and metrics."""

import logging
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, Row

from nightledger.concurrency import run_concurrently
from nightledger.models import diagnostics
from nightledger.models.evaluation import held_out_metrics
from nightledger.models.features import filter_labelled, split_train_test, with_split
from nightledger.models.fitted import FittedModel
from nightledger.models.forest import (
    feature_importance,
    fit_forest_on_aggregates,
    predict_prices,
    aggregate_by_features,
)
from nightledger.plans.silver import enrich_bookings
from nightledger.schemas import GOLD
from nightledger.sources.scratch import materialized
from nightledger.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)

PREDICTIONS_TABLE = "booking_predictions"
METRICS_TABLE = "price_model_metrics"


class PriceModelResult(NamedTuple):
    """The fitted random forest and its metrics: row counts, and R-squared and RMSE on the test set."""

    forest: FittedModel
    metrics: Row


def publish_predictions(
    warehouse: Warehouse, bookings: DataFrame, rooms: DataFrame, hotels: DataFrame
) -> PriceModelResult:
    """Overwrite two gold tables: enriched bookings with features and ``predicted_price``, and the model metrics."""
    labelled_df = filter_labelled(enrich_bookings(bookings, rooms, hotels))
    with materialized(
        aggregate_by_features(with_split(labelled_df), "split"), "cells"
    ) as aggregates_df:
        forest = fit_forest_on_aggregates(split_train_test(aggregates_df)[0])
        warehouse.write(
            GOLD,
            PREDICTIONS_TABLE,
            predict_prices(labelled_df, forest, aggregates_df),
            "Bookings with predicted prices",
        )

    metrics_df = held_out_metrics(with_split(warehouse.read(GOLD, PREDICTIONS_TABLE)))
    warehouse.write(
        GOLD,
        METRICS_TABLE,
        metrics_df,
        "Quality of the predicted prices on held-out bookings",
    )
    metrics = warehouse.read(GOLD, METRICS_TABLE).first()
    logger.info(
        "Price forest on %d test rows: R2 %s, RMSE %s",
        metrics.test_rows,
        metrics.r2,
        metrics.rmse,
    )
    return PriceModelResult(forest, metrics)


def publish_diagnostics(warehouse: Warehouse, forest: FittedModel) -> None:
    """Overwrite the gold tables for the model's diagnostic charts, using this forest's published predictions."""
    residuals_df = diagnostics.with_residual(
        split_train_test(with_split(warehouse.read(GOLD, PREDICTIONS_TABLE)))[1]
    )
    tables = [
        (
            "price_residual_spread",
            diagnostics.residual_spread(residuals_df),
            "Held-out errors by predicted price",
        ),
        (
            "price_residual_histogram",
            diagnostics.residual_histogram(residuals_df),
            "Held-out errors in equal bins",
        ),
        (
            "price_residual_density",
            diagnostics.residual_density(residuals_df),
            "Density of the held-out errors",
        ),
        (
            "price_feature_importance",
            feature_importance(warehouse.spark, forest),
            "What matters most to the price",
        ),
    ]
    run_concurrently(
        warehouse.spark, [partial(warehouse.write, GOLD, *table) for table in tables]
    )
