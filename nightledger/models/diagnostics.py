"""Residual diagnostics for the random forest on the test set: scatter plot, histogram and density tables."""

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from nightledger.functions.ratios import sum_or_zero
from nightledger.models.features import LABEL, split_train_test, materialize_split
from nightledger.models.fitted import FittedModel
from nightledger.models.forest import PREDICTED_PRICE, fit_forest, predict_prices
from nightledger.operators.joins import union_all
from nightledger.sources.scratch import materialize

BAND_WIDTH = 100
HISTOGRAM_BINS = 50
DENSITY_POINTS = 200

# A Gaussian kernel underflows to 0 in double precision this many standard deviations from its centre.
_KERNEL_CUTOFF = 39


def with_residual(scored_df: DataFrame) -> DataFrame:
    """Add ``residual`` (actual minus predicted amount), which is positive for an underestimate."""
    return scored_df.withColumn("residual", F.col(LABEL) - F.col(PREDICTED_PRICE))


def residuals(test_df: DataFrame, model: FittedModel) -> DataFrame:
    """Return the booking ID, length of stay, amount, prediction and residual for each test row."""
    return with_residual(
        predict_prices(test_df, model).select(
            "booking_id", "duration_of_stay", LABEL, PREDICTED_PRICE
        )
    )


def residual_spread(residuals_df: DataFrame, band_width: int = BAND_WIDTH) -> DataFrame:
    """Compute the mean and standard deviation of the residuals per predicted price band."""
    return residuals_df.groupBy(
        (F.floor(F.col(PREDICTED_PRICE) / band_width) * band_width).alias("band_start")
    ).agg(
        F.count("*").alias("row_count"),
        (F.sum(LABEL).cast("double") / F.count("*")).alias("mean_amount"),
        F.avg("residual").alias("mean_residual"),
        F.stddev_samp("residual").alias("stddev_residual"),
    )


def residual_histogram(
    residuals_df: DataFrame, num_bins: int = HISTOGRAM_BINS
) -> DataFrame:
    """Count residuals in equal-width bins between their minimum and maximum, including empty bins."""
    residual = F.col("residual")
    index = F.col("index")
    values_df = materialize(residuals_df.select(residual), "residuals")
    count, min_value, max_value = (
        values_df.agg(F.count(residual), F.min(residual), F.max(residual))
        .fillna(0)
        .first()
    )

    def bin_edge(edge_index: Column) -> Column:
        return _grid_point(edge_index, min_value, max_value, num_bins)

    # Floating-point division can be off by one bin near an edge, so correct the index against the output bin edges.
    estimated_index = F.floor(
        F.try_divide((residual - min_value) * num_bins, F.lit(max_value - min_value))
    )
    corrected_index = (
        index
        - (residual < bin_edge(index)).cast("int")
        + (residual >= bin_edge(index + 1)).cast("int")
    )
    binned_df = values_df.withColumn("index", estimated_index).withColumn(
        "index", F.least(F.coalesce(corrected_index, F.lit(0)), F.lit(num_bins - 1))
    )
    return (
        union_all([binned_df, _index_range(values_df, num_bins if count else 0)])
        .groupBy(index)
        .agg(F.count(residual).alias("row_count"))
        .select(
            (index + 1).cast("int").alias("bin_no"),
            bin_edge(index).alias("bin_start"),
            bin_edge(index + 1).alias("bin_end"),
            "row_count",
        )
    )


def residual_density(
    residuals_df: DataFrame, num_points: int = DENSITY_POINTS
) -> DataFrame:
    """Compute a Gaussian kernel density estimate of the residuals on a uniform grid, with Scott's bandwidth.

    Each residual contributes only to grid points within the kernel cutoff, and the contributions are partially
    aggregated before the shuffle.
    """
    residual = F.col("residual")
    index = F.col("index")
    values_df = materialize(residuals_df.select(residual), "residuals")
    count, min_value, max_value, stddev = values_df.agg(
        F.count(residual), F.min(residual), F.max(residual), F.stddev_samp(residual)
    ).first()
    if min_value == max_value:
        schema = "point_no int, residual double, density double, bandwidth double"
        return residuals_df.sparkSession.createDataFrame([], schema)

    bandwidth = stddev * count ** (-1 / 5)
    step = (max_value - min_value) / (num_points - 1)
    point = _grid_point(index, min_value, max_value, num_points - 1)
    nearest = F.floor((residual - min_value) / step)
    radius = math.ceil(_KERNEL_CUTOFF * bandwidth / step) + 1
    grid_indices = F.sequence(
        F.greatest(nearest - radius, F.lit(0)),
        F.least(nearest + radius, F.lit(num_points - 1)),
    )
    return (
        union_all(
            [
                values_df.withColumn("index", F.explode(grid_indices)),
                _index_range(values_df, num_points),
            ]
        )
        .groupBy(index)
        .agg(
            sum_or_zero(F.exp(F.pow((point - residual) / bandwidth, 2) / -2)).alias(
                "mass"
            )
        )
        .select(
            (index + 1).cast("int").alias("point_no"),
            point.alias("residual"),
            (F.col("mass") / (count * bandwidth * math.sqrt(2 * math.pi))).alias(
                "density"
            ),
            F.lit(bandwidth).alias("bandwidth"),
        )
    )


def _grid_point(index: Column, start: float, stop: float, num_steps: int) -> Column:
    return F.when(index == num_steps, float(stop)).otherwise(
        start + index * ((stop - start) / num_steps)
    )


def _index_range(df: DataFrame, count: int) -> DataFrame:
    return df.sparkSession.range(0, count, 1, 1).toDF("index")


def price_model_residuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the random forest's residual for each test booking."""
    train_df, test_df = split_train_test(materialize_split(spark, data_dir))
    return residuals(test_df, fit_forest(train_df))


def price_residual_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the random forest's residual statistics by predicted price band."""
    return residual_spread(price_model_residuals(spark, data_dir))


def price_residual_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a 50-bin histogram of the test residuals, used to check for bias."""
    return residual_histogram(price_model_residuals(spark, data_dir))


def price_residual_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the kernel density estimate of the test residuals."""
    return residual_density(price_model_residuals(spark, data_dir))
