"""Approximate statistics for large tables, computed with bounded-size sketches.

Global aggregations first merge per-task sketches into a few hundred buckets, so that no single task
has to merge the sketches from the entire cluster.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from nightledger.functions.dates import month_start
from nightledger.functions.ratios import sum_or_zero
from nightledger.functions.rows import stack_rows
from nightledger.functions.text import is_blank
from nightledger.operators.grains import aggregate_grouping_sets
from nightledger.operators.joins import union_all
from nightledger.operators.layout import add_optimizer_barrier
from nightledger.operators.rules import drop_null_rows, filter_status
from nightledger.plans.silver import silver_bookings
from nightledger.schemas import EXPECTED_COLUMNS, CONFIRMED
from nightledger.sources.raw import read_all_raw

MERGE_BUCKETS = 256

# 2^14 HyperLogLog registers give distinct counts a standard error of 0.8%.
DISTINCT_SKETCH_BITS = 14

# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 5_000
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

# Tracking this many items keeps the count error below 0.03% of all rows. A 0.45% threshold therefore
# includes every customer above 0.5% and none below 0.4%.
MAX_TRACKED_ITEMS = 10_000
MIN_FREQUENT_SHARE = 0.0045

GUEST_GRAINS = {
    "hotel_month": ("hotel_id", "checkin_month"),
    "hotel": ("hotel_id",),
    "month": ("checkin_month",),
    "total": (),
}


def profile_text_columns(
    df: DataFrame, table_name: str, columns: Sequence[str]
) -> DataFrame:
    """Compute each column's null count, blank count, max length and approximate distinct count in one scan."""
    partial_aggs, final_aggs = [], []
    for name in columns:
        column = F.col(name)
        partial_aggs.append(
            F.struct(
                F.count_if(column.isNull()).alias("nulls"),
                F.count_if(is_blank(column)).alias("blanks"),
                F.max(F.length(column)).alias("longest"),
                _distinct_sketch(column).alias("sketch"),
            ).alias(name)
        )
        final_aggs.append(
            {
                "table_name": table_name,
                "column_name": name,
                "row_count": sum_or_zero("_rows"),
                "null_count": sum_or_zero(column["nulls"]),
                "blank_count": sum_or_zero(column["blanks"]),
                "max_length": F.max(column["longest"]),
                "distinct_estimate": _merged_estimate(column["sketch"]),
            }
        )
    return (
        _with_merge_bucket(df)
        .groupBy("_lane")
        .agg(F.count("*").alias("_rows"), *partial_aggs)
        .agg(stack_rows(*final_aggs))
    )


def estimate_distinct_guests(bookings: DataFrame) -> DataFrame:
    """Estimate distinct customers with confirmed bookings per hotel and month.

    Rollups merge the sketches to avoid double counting.
    """
    stays = filter_status(bookings, CONFIRMED).withColumn(
        "checkin_month", month_start(F.col("checkin_date"))
    )
    hotel_month_sketches = (
        drop_null_rows(
            add_optimizer_barrier(stays, "checkin_month"),
            ["hotel_id", "customer_id", "checkin_month"],
        )
        .groupBy("hotel_id", "checkin_month")
        .agg(
            F.count("*").alias("rows"),
            _distinct_sketch(F.col("customer_id")).alias("sketch"),
        )
    )
    return aggregate_grouping_sets(
        hotel_month_sketches,
        GUEST_GRAINS,
        sum_or_zero("rows").alias("row_count"),
        _merged_estimate(F.col("sketch")).alias("guests_estimate"),
    )


def estimate_amount_quantiles(bookings: DataFrame) -> DataFrame:
    """Estimate the median, 90th and 99th percentile booking amount per sales channel and currency."""
    quantiles = F.percentile_approx(
        "total_amount", list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    return (
        bookings.groupBy("source", "currency")
        .agg(
            F.count("total_amount").alias("row_count"),
            *[quantiles[index].alias(name) for index, name in enumerate(QUANTILES)],
        )
        .filter("row_count > 0")
    )


def estimate_frequent_customers(
    bookings: DataFrame, min_share: float = MIN_FREQUENT_SHARE
) -> DataFrame:
    """Find customers whose estimated share of bookings is at least ``min_share``, using a top-k sketch."""
    top_k = int(1 / min_share) + 1
    bucket_sketches = (
        _with_merge_bucket(
            drop_null_rows(bookings, ["customer_id"]).select("customer_id")
        )
        .groupBy("_lane")
        .agg(
            F.count("*").alias("rows"),
            F.expr(
                f"approx_top_k_accumulate(customer_id, {MAX_TRACKED_ITEMS}) as sketch"
            ),
        )
    )
    # Group by a constant so that approx_top_k_combine never runs on an empty partition, where it fails.
    return (
        bucket_sketches.groupBy(F.lit("all"))
        .agg(
            F.sum("rows").alias("total_rows"),
            F.expr(f"approx_top_k_combine(sketch, {MAX_TRACKED_ITEMS}) as sketch"),
        )
        .selectExpr(f"inline(approx_top_k_estimate(sketch, {top_k}))", "total_rows")
        .toDF("customer_id", "rows_estimate", "total_rows")
        .filter(F.col("rows_estimate") >= min_share * F.col("total_rows"))
    )


def _with_merge_bucket(df: DataFrame) -> DataFrame:
    return df.withColumn("_lane", F.spark_partition_id() % MERGE_BUCKETS)


def _distinct_sketch(column: Column) -> Column:
    """Build an HLL sketch of non-null values, hashing them first because the sketch skips empty strings."""
    return F.hll_sketch_agg(
        F.when(column.isNotNull(), F.xxhash64(column)), DISTINCT_SKETCH_BITS
    )


def _merged_estimate(sketch: Column) -> Column:
    return F.hll_sketch_estimate(F.hll_union_agg(sketch, allowDifferentLgConfigK=True))


def approx_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every text column in the five raw tables."""
    raw_tables = read_all_raw(spark, data_dir)
    return union_all(
        profile_text_columns(raw_tables[entity], entity, columns)
        for entity, columns in EXPECTED_COLUMNS.items()
    )


def approx_distinct_guests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct customers by hotel and month, by hotel, by month and overall."""
    return estimate_distinct_guests(silver_bookings(spark, data_dir))


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper percentiles of booking amounts."""
    return estimate_amount_quantiles(silver_bookings(spark, data_dir))


def approx_frequent_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find high-volume customers, such as tour operators, that can skew customer value metrics."""
    return estimate_frequent_customers(silver_bookings(spark, data_dir))
