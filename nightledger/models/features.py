"""The price model's seven features, label and train/test split."""

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from nightledger.functions.dates import checkin_month, checkin_weekday, stay_days
from nightledger.functions.ratios import sum_or_zero
from nightledger.functions.rows import stack_rows
from nightledger.operators.joins import lookup_join
from nightledger.operators.layout import add_optimizer_barrier
from nightledger.operators.rules import drop_null_rows, filter_positive
from nightledger.plans.silver import (
    bookings_enriched,
    silver_bookings,
    silver_hotels,
    silver_rooms,
)
from nightledger.sources.scratch import materialize

NUMERIC_FEATURES = ("duration_of_stay", "max_occupancy", "booking_month", "stars")
CATEGORICAL_FEATURES = ("room_type_desc", "country", "day_of_week_checkin")
FEATURES = (*NUMERIC_FEATURES, *CATEGORICAL_FEATURES)
LABEL = "total_amount"

SEED = 42
TEST_PERCENT = 20
FOLDS = 3

_STAY_FEATURES = ("duration_of_stay", "booking_month", "day_of_week_checkin")
_ROOM_FEATURES = ("max_occupancy", "room_type_desc")
_HOTEL_FEATURES = ("stars", "country")


def with_stay_features(bookings_df: DataFrame) -> DataFrame:
    """Add the length of stay in whole days, and the check-in month and weekday."""
    checkin = F.col("checkin_date")
    return bookings_df.withColumns(
        {
            "duration_of_stay": stay_days(checkin, F.col("checkout_date")),
            "booking_month": checkin_month(checkin),
            "day_of_week_checkin": checkin_weekday(checkin),
        }
    )


def filter_scorable(enriched_df: DataFrame) -> DataFrame:
    """Return enriched bookings with no null features and a stay of at least one day. The amount may be null."""
    non_null_df = drop_null_rows(enriched_df, [*_ROOM_FEATURES, *_HOTEL_FEATURES])
    return filter_positive(
        add_optimizer_barrier(with_stay_features(non_null_df), *_STAY_FEATURES, LABEL),
        ["duration_of_stay"],
    )


def filter_labelled(enriched_df: DataFrame) -> DataFrame:
    """Return bookings that pass :func:`filter_scorable` and have a positive amount, regardless of status."""
    return filter_positive(filter_scorable(enriched_df), [LABEL])


def booking_hash(seed: int = SEED) -> Column:
    """Return a deterministic hash of the seed and booking ID, using MD5 so it is reproducible outside Spark."""
    digest = F.md5(F.concat(F.lit(f"{seed}:"), F.col("booking_id")))
    return F.conv(digest.substr(1, 8), 16, 10).cast("long")


def with_split(
    df: DataFrame, test_percent: int = TEST_PERCENT, seed: int = SEED
) -> DataFrame:
    """Add ``split`` (``train`` or ``test``). Rows with the same booking ID share a split; null IDs go to ``train``."""
    return df.withColumn(
        "split",
        F.when(booking_hash(seed) % 100 < test_percent, "test").otherwise("train"),
    )


def split_train_test(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the training and test sets based on the ``split`` column."""
    return df.filter(F.col("split") == "train"), df.filter(F.col("split") == "test")


def with_fold(df: DataFrame) -> DataFrame:
    """Add a zero-based ``fold`` column for cross-validation."""
    return df.withColumn(
        "fold", F.coalesce(booking_hash() % FOLDS, F.lit(0)).cast("int")
    )


def compute_attrition(
    bookings_df: DataFrame, rooms_df: DataFrame, hotels_df: DataFrame
) -> DataFrame:
    """Compute the row count and total amount remaining after each step from clean bookings to feature rows.

    All steps are computed in a single pass by tracking how many rows each booking produces at each step.
    """

    def all_not_null(*columns: str) -> Column:
        return reduce(and_, map(F.isnotnull, columns))

    rooms_df = rooms_df.select(
        "room_id", all_not_null(*_ROOM_FEATURES).alias("room_complete")
    )
    hotels_df = hotels_df.groupBy("hotel_id").agg(
        F.count("*").alias("listings"),
        F.count_if(all_not_null(*_HOTEL_FEATURES)).alias("complete_listings"),
    )
    has_room = F.isnotnull("room_complete")
    complete_count = F.when(
        F.col("room_complete") & all_not_null("duration_of_stay", LABEL),
        F.col("complete_listings"),
    )
    positive_duration_count = F.when(F.col("duration_of_stay") > 0, complete_count)
    counts_by_step = {
        "bookings": F.lit(1),
        "with_room": F.when(has_room, 1),
        "with_hotel": F.when(has_room, F.col("listings")),
        "complete": complete_count,
        "positive_duration": positive_duration_count,
        "positive_amount": F.when(F.col(LABEL) > 0, positive_duration_count),
    }
    totals = [
        {
            "step_no": step_no,
            "step": step,
            "row_count": sum_or_zero(row_count),
            "amount_sum": sum_or_zero(row_count * F.col(LABEL)).cast("double"),
        }
        for step_no, (step, row_count) in enumerate(counts_by_step.items(), start=1)
    ]
    joined_df = lookup_join(
        lookup_join(with_stay_features(bookings_df), rooms_df, ["room_id"], "left"),
        hotels_df,
        ["hotel_id"],
        "left",
    )
    return joined_df.agg(stack_rows(*totals))


def price_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the features and label of every booking eligible for price model training."""
    return filter_labelled(bookings_enriched(spark, data_dir)).select(
        "booking_id", *FEATURES, LABEL
    )


def price_train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feature rows with an approximately 80/20 train/test split."""
    return with_split(price_features(spark, data_dir))


def materialize_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize :func:`price_train_test_split` so fitting and scoring do not recompute the cleaning and joins."""
    return materialize(price_train_test_split(spark, data_dir), "features")


def price_feature_attrition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many bookings remain after each preprocessing step of the price model."""
    return compute_attrition(
        silver_bookings(spark, data_dir),
        silver_rooms(spark, data_dir),
        silver_hotels(spark, data_dir),
    )
