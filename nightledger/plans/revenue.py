"""Revenue, cancellation and occupancy time series for the dashboard's charts."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from nightledger.functions.dates import calendar_day, month_start, months_apart
from nightledger.functions.ratios import safe_divide, sum_or_zero
from nightledger.operators.grains import aggregate_grouping_sets
from nightledger.operators.joins import lookup_join, union_all
from nightledger.operators.layout import add_optimizer_barrier, prepare_shuffle_reuse
from nightledger.operators.rules import (
    cast_to_double,
    drop_null_rows,
    fill_nulls_with_zero,
    filter_status,
)
from nightledger.operators.running import with_running_aggregates
from nightledger.plans.kpis import (
    cancellation_measures,
    compute_daily_totals,
    revenue_measures,
)
from nightledger.plans.silver import (
    latest_bookings,
    silver_bookings,
    silver_hotels,
    silver_rooms,
)
from nightledger.schemas import CANCELLED, CONFIRMED

WEEK_DAYS = 7

# Use whole weeks so that year-over-year comparisons align on the same weekday.
YEAR_DAYS = 52 * WEEK_DAYS

ROLLUP_GRAINS = {
    "month": ("country", "hotel_id", "checkin_month"),
    "hotel": ("country", "hotel_id"),
    "country": ("country",),
    "total": (),
}


def compute_daily_trend(daily_totals: DataFrame) -> DataFrame:
    """Fill date gaps in exact daily totals and add a 7-day moving average, running total and prior-year revenue.

    Windows are partitioned by year. Each row is also copied into the next year's partition to provide lookback rows.
    """
    year_index = F.floor(F.unix_date("date") / YEAR_DAYS)
    filled = _fill_missing_dates(daily_totals).withColumn("year", year_index)
    filled = with_running_aggregates(
        filled, [], "year", ["date"], {"running_revenue": F.col("gross_revenue")}
    )
    year_window = Window.partitionBy("year").orderBy("date")
    week_window = year_window.rowsBetween(1 - WEEK_DAYS, Window.currentRow)
    trend = (
        filled.withColumn("year", F.explode(F.array(year_index, year_index + 1)))
        .withColumn(
            "avg_7_days",
            safe_divide(
                F.sum("gross_revenue").over(week_window), F.count("*").over(week_window)
            ),
        )
        .withColumn(
            "revenue_year_before", F.lag("gross_revenue", YEAR_DAYS).over(year_window)
        )
        .filter(F.col("year") == year_index)
        .select(
            "date",
            "gross_revenue",
            "bookings_count",
            "avg_7_days",
            "running_revenue",
            "revenue_year_before",
        )
    )
    return cast_to_double(
        trend, "gross_revenue", "running_revenue", "revenue_year_before"
    )


def roll_up_revenue(bookings: DataFrame, hotels: DataFrame) -> DataFrame:
    """Roll up confirmed revenue by month, hotel, country and total. The hotel join never drops or fans out rows."""
    monthly_totals = (
        filter_status(bookings, CONFIRMED)
        .groupBy("hotel_id", month_start(F.col("checkin_date")).alias("checkin_month"))
        .agg(*revenue_measures("gross_revenue"))
    )
    hotel_countries = hotels.groupBy("hotel_id").agg(F.min("country").alias("country"))
    return aggregate_grouping_sets(
        lookup_join(monthly_totals, hotel_countries, ["hotel_id"], "left"),
        ROLLUP_GRAINS,
        F.sum("gross_revenue").cast("double").alias("gross_revenue"),
        sum_or_zero("bookings_count").alias("bookings_count"),
    )


def compute_monthly_cancellations(bookings: DataFrame) -> DataFrame:
    """Compute the cancellation rate, cancelled value and prior-month rate per sales channel and check-in month."""
    cancelled_value = sum_or_zero(
        F.when(F.col("status") == CANCELLED, F.col("total_amount"))
    )
    monthly_totals = bookings.groupBy(
        "source", month_start(F.col("checkin_date")).alias("checkin_month")
    ).agg(
        *cancellation_measures(),
        cancelled_value.cast("double").alias("cancelled_value")
    )
    source_window = Window.partitionBy("source").orderBy("checkin_month")
    is_consecutive = (
        months_apart(F.lag("checkin_month").over(source_window), F.col("checkin_month"))
        == 1
    )
    return monthly_totals.withColumn(
        "previous_rate_pct",
        F.when(is_consecutive, F.lag("cancellation_rate_pct").over(source_window)),
    )


def compute_nightly_occupancy(bookings: DataFrame, rooms: DataFrame) -> DataFrame:
    """Compute rooms sold and revenue per hotel and night. Each stay's amount is allocated evenly across its nights."""
    nightly_totals = (
        _explode_nights(bookings)
        .groupBy("hotel_id", "night")
        .agg(
            F.count("*").alias("stay_count"),
            F.count_distinct("room_id").alias("rooms_sold"),
            F.sum("rate").alias("revenue"),
        )
    )
    return _with_room_count(nightly_totals, rooms).select(
        "hotel_id",
        F.date_from_unix_date("night").alias("night"),
        "stay_count",
        "rooms_sold",
        "room_count",
        safe_divide(F.col("rooms_sold"), F.col("room_count")).alias("occupancy"),
        "revenue",
    )


def compute_monthly_performance(bookings: DataFrame, rooms: DataFrame) -> DataFrame:
    """Compute occupancy, average daily rate (ADR) and revenue per available room (RevPAR) per hotel and month.

    Only the latest version of each booking is used, and a double-booked room counts as occupied once per night.
    ADR is the mean over booked nights with a non-null amount, or null if there are none.
    """
    required_columns = (
        "hotel_id",
        "room_id",
        "checkin_date",
        "checkout_date",
        "total_amount",
        "status",
    )
    month = F.col("month")
    monthly_totals = (
        _explode_nights(latest_bookings(bookings, *required_columns))
        .groupBy("hotel_id", month_start(F.date_from_unix_date("night")).alias("month"))
        .agg(
            F.count_distinct("room_id", "night").alias("nights_sold"),
            F.sum("rate").alias("revenue"),
            F.avg("rate").alias("average_daily_rate"),
        )
    )
    nights_available = F.col("room_count") * F.dayofmonth(F.last_day(month))
    return _with_room_count(monthly_totals, rooms).select(
        "hotel_id",
        month,
        "nights_sold",
        nights_available.alias("nights_available"),
        "revenue",
        safe_divide(F.col("nights_sold"), nights_available).alias("occupancy"),
        "average_daily_rate",
        safe_divide(F.col("revenue"), nights_available).alias(
            "revenue_per_available_room"
        ),
    )


def compute_late_arriving_revenue(bookings: DataFrame) -> DataFrame:
    """Compute confirmed revenue and its cumulative share by check-in month and landing delay in months."""
    months_late = F.greatest(
        months_apart(F.col("checkin_month"), calendar_day(F.col("landed_at"))), F.lit(0)
    )
    stays = filter_status(bookings, CONFIRMED).withColumn(
        "checkin_month", month_start(F.col("checkin_date"))
    )
    totals = (
        drop_null_rows(add_optimizer_barrier(stays, "checkin_month"), ["checkin_month"])
        .groupBy("checkin_month", months_late.alias("months_late"))
        .agg(*revenue_measures("gross_revenue"))
    )
    month_window = Window.partitionBy("checkin_month")
    revenue = F.sum(F.coalesce("gross_revenue", F.lit(0)))
    cumulative_share = safe_divide(
        revenue.over(month_window.orderBy("months_late")), revenue.over(month_window)
    )
    return cast_to_double(
        totals.withColumn("share_known", cumulative_share), "gross_revenue"
    )


def _explode_nights(bookings: DataFrame) -> DataFrame:
    """Explode confirmed stays that have a hotel id into one row per ``night`` (epoch days) with a prorated ``rate``."""
    date_columns = {
        "arrival": calendar_day(F.col("checkin_date")),
        "departure": calendar_day(F.col("checkout_date")),
    }
    stays = drop_null_rows(
        filter_status(bookings, CONFIRMED), ["hotel_id"]
    ).withColumns(date_columns)
    rate = F.col("total_amount").cast("double") / F.datediff("departure", "arrival")
    night = F.explode(F.sequence(F.unix_date("arrival"), F.unix_date("departure") - 1))
    return (
        add_optimizer_barrier(stays, *date_columns)
        .filter("arrival < departure")
        .withColumn("rate", rate)
        .withColumn("night", night)
    )


def _with_room_count(hotel_totals: DataFrame, rooms: DataFrame) -> DataFrame:
    room_counts = rooms.groupBy("hotel_id").agg(F.count("room_id").alias("room_count"))
    return fill_nulls_with_zero(
        lookup_join(hotel_totals, room_counts, ["hotel_id"], "left"), ["room_count"]
    )


def _fill_missing_dates(daily_totals: DataFrame) -> DataFrame:
    """Return daily totals for every date from the first to the last, filling gaps with 0."""
    dated_totals = drop_null_rows(prepare_shuffle_reuse(daily_totals), ["date"])
    date_range = dated_totals.agg(
        F.sequence(F.unix_date(F.min("date")), F.unix_date(F.max("date"))).alias("days")
    )
    date_spine = date_range.select(F.explode("days").alias("day")).select(
        F.date_from_unix_date("day").alias("date")
    )
    measures = [
        sum_or_zero(name).alias(name) for name in ("gross_revenue", "bookings_count")
    ]
    return union_all([dated_totals, date_spine]).groupBy("date").agg(*measures)


def revenue_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the gap-filled daily revenue time series."""
    return compute_daily_trend(compute_daily_totals(silver_bookings(spark, data_dir)))


def revenue_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return confirmed revenue at the total, country, hotel and month grains."""
    return roll_up_revenue(
        silver_bookings(spark, data_dir), silver_hotels(spark, data_dir)
    )


def cancellation_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cancellations per sales channel and month."""
    return compute_monthly_cancellations(silver_bookings(spark, data_dir))


def hotel_nightly_occupancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return occupancy and earned revenue per hotel and night."""
    return compute_nightly_occupancy(
        silver_bookings(spark, data_dir), silver_rooms(spark, data_dir)
    )


def hotel_monthly_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly occupancy, ADR and RevPAR for comparing hotels of different sizes."""
    return compute_monthly_performance(
        silver_bookings(spark, data_dir), silver_rooms(spark, data_dir)
    )


def revenue_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how late-arriving bookings restate each month's revenue over time."""
    return compute_late_arriving_revenue(silver_bookings(spark, data_dir))
