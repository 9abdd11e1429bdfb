"""Random forest price model: 100 regression trees that predict a booking's amount from seven features.

Bookings with identical features always share a leaf, and a split's gain depends only on their count and mean
amount. The forest is therefore fitted on one weighted row per feature combination, and each tree bootstraps
those aggregates. All bookings contribute, but the cost after aggregation does not grow with the input row count.
"""

import math

import pyarrow as pa
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nightledger.models.encoding import FEATURES_COLUMN, fit_encoder, get_feature_names
from nightledger.models.features import (
    CATEGORICAL_FEATURES,
    FEATURES,
    LABEL,
    NUMERIC_FEATURES,
    SEED,
    price_train_test_split,
    filter_scorable,
    split_train_test,
)
from nightledger.models.fitted import FittedModel
from nightledger.operators.joins import lookup_join
from nightledger.operators.layout import repartition_across_cores
from nightledger.operators.ranking import top_k
from nightledger.plans.silver import bookings_enriched
from nightledger.sources.scratch import cached, materialize, materialized

PREDICTED_PRICE = "predicted_price"

NUM_TREES = 100
MAX_DEPTH = 8
TOP_FEATURES = 15

_CELLS_PER_TASK = 50_000
_MIN_TASKS = 8


def aggregate_by_features(df: DataFrame, *keys: str) -> DataFrame:
    """Group by ``keys`` and all features, with the row count as ``weight`` and the exact label sum as ``amount``."""
    return df.groupBy(*keys, *FEATURES).agg(
        F.count("*").alias("weight"), F.sum(LABEL).alias("amount")
    )


def fit_forest(train_df: DataFrame, max_depth: int = MAX_DEPTH) -> FittedModel:
    """Fit the encoder and random forest on all rows of ``train_df``."""
    with materialized(aggregate_by_features(train_df), "cells") as agg_df:
        return fit_forest_on_aggregates(agg_df, max_depth)


def fit_forest_on_aggregates(
    agg_df: DataFrame, max_depth: int = MAX_DEPTH
) -> FittedModel:
    """Fit the encoder and random forest on the materialized output of :func:`aggregate_by_features`.

    Bootstrap sampling depends on partitioning and row order, so the aggregates are repartitioned and sorted by
    feature values. This keeps the samples deterministic across input orderings, clusters and task retries.
    """
    group_count = agg_df.count()
    if not group_count:
        return FittedModel.of()
    partitioned_df = (
        agg_df.withColumn("label", F.col("amount").cast("double") / F.col("weight"))
        .repartition(
            max(_MIN_TASKS, math.ceil(group_count / _CELLS_PER_TASK)), *FEATURES
        )
        .sortWithinPartitions(*FEATURES)
    )
    encoder = fit_encoder(agg_df, NUMERIC_FEATURES, CATEGORICAL_FEATURES)
    regressor = RandomForestRegressor(
        weightCol="weight",
        numTrees=NUM_TREES,
        maxDepth=max_depth,
        featureSubsetStrategy="all",
        seed=SEED,
    )
    with cached(
        encoder.transform(partitioned_df).select(FEATURES_COLUMN, "label", "weight")
    ) as encoded_df:
        return FittedModel.of(*encoder.stages, regressor.fit(encoded_df))


def predict_prices(
    df: DataFrame, model: FittedModel, agg_df: DataFrame | None = None
) -> DataFrame:
    """Add ``predicted_price`` to rows with no null features.

    Traversing 100 trees costs far more per row than a join, so each distinct feature combination is scored once and
    joined back. Combinations come from ``agg_df`` (the aggregates of ``df``) if given, or from a second scan of ``df``.
    """
    combinations_df = repartition_across_cores(
        (df if agg_df is None else agg_df).select(*FEATURES).distinct()
    )
    return lookup_join(
        df,
        model.score(combinations_df.sortWithinPartitions(*FEATURES), PREDICTED_PRICE),
        FEATURES,
    )


def feature_importance(
    spark: SparkSession, model: FittedModel, k: int = TOP_FEATURES
) -> DataFrame:
    """Return the top ``k`` encoded features by importance (share of the reduction in squared error)."""
    names, importances = [], []
    if model.is_trained:
        names = get_feature_names(model.pipeline)
        importances = model.pipeline.stages[-1].featureImportances.toArray()
    arrow_table = pa.table(
        {
            "feature": pa.array(names, pa.string()),
            "importance": pa.array(importances, pa.float64()),
        }
    )
    ranked_df = top_k(
        spark.createDataFrame(arrow_table), [F.desc("importance"), "feature"], k
    )
    return ranked_df.select("position", "feature", "importance")


def estimate_missing_amounts(enriched_df: DataFrame, model: FittedModel) -> DataFrame:
    """Predict ``estimated_amount`` for scorable bookings whose amount is null."""
    unlabelled_df = (
        filter_scorable(enriched_df)
        .filter(F.isnull(LABEL))
        .select("booking_id", "hotel_id", "status", *FEATURES)
    )
    estimates_df = predict_prices(materialize(unlabelled_df, "unpriced"), model)
    return estimates_df.withColumnRenamed(PREDICTED_PRICE, "estimated_amount")


def train_forest_from_dir(spark: SparkSession, data_dir: str) -> FittedModel:
    """Fit the random forest on the training split of the data in ``data_dir``."""
    return fit_forest(split_train_test(price_train_test_split(spark, data_dir))[0])


def price_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the random forest's 15 most important encoded features."""
    return feature_importance(spark, train_forest_from_dir(spark, data_dir))


def missing_amount_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the missing or discarded amounts that are excluded from the revenue KPIs."""
    return estimate_missing_amounts(
        bookings_enriched(spark, data_dir), train_forest_from_dir(spark, data_dir)
    )
