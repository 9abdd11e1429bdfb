"""Data quality reports on the effect of the cleaning rules and on the issues that remain after cleaning."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from nightledger.functions.parsing import parse_amount
from nightledger.functions.ratios import sum_or_zero
from nightledger.functions.rows import stack_rows
from nightledger.functions.text import is_blank
from nightledger.operators.joins import lookup_join, union_all
from nightledger.operators.rules import drop_null_rows
from nightledger.operators.running import with_running_aggregates
from nightledger.plans import kpis, silver
from nightledger.schemas import (
    EXPECTED_COLUMNS,
    ENTITY_KEYS,
    INVALID_COUNTRY,
    VALID_CURRENCIES,
)
from nightledger.sources.raw import read_all_raw

# Maps each child table to the parent tables that its foreign keys reference.
PARENT_TABLES = {
    "bookings": ("hotels", "rooms", "customers"),
    "rooms": ("hotels",),
    "payments": ("bookings",),
}


def summarise_rule_hits(raw_tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count the rows that each cleaning rule checks and the rows that it drops, repairs or flags."""
    country = F.col("country")
    payments = _with_parsed_columns(raw_tables["payments"], amount=parse_amount)
    return union_all(
        [
            _count_rule_hits(
                raw_tables["hotels"],
                "hotels",
                {"country_dropped": country.isNull() | (country == INVALID_COUNTRY)},
            ),
            _count_duplicates(raw_tables["rooms"], "rooms"),
            _count_duplicates(raw_tables["customers"], "customers"),
            _count_rule_hits(
                raw_tables["customers"],
                "customers",
                {"blank_email": is_blank(F.col("email"))},
            ),
            _count_rule_hits(
                _parse_bookings(raw_tables["bookings"]),
                "bookings",
                {
                    "unreadable_date": _is_unparseable("checkin_date")
                    | _is_unparseable("checkout_date"),
                    "inverted_dates": _has_inverted_dates(),
                    "unreadable_amount": _is_unparseable("total_amount"),
                    "negative_amount": _negative(),
                    "invalid_currency": _has_invalid_currency(),
                },
            ),
            _count_rule_hits(
                payments,
                "payments",
                {
                    "unreadable_amount": _is_unparseable("amount"),
                    "invalid_currency": _has_invalid_currency(),
                },
            ),
            _count_payment_flags(raw_tables["payments"], raw_tables["bookings"]),
        ]
    )


def booking_faults(raw_bookings: DataFrame) -> DataFrame:
    """Return one row per booking value that cleaning nulls or swaps, with its raw value."""
    violations = {
        "checkin_date": F.when(_is_unparseable("checkin_date"), "unreadable").when(
            _has_inverted_dates(), "inverted"
        ),
        "checkout_date": F.when(_is_unparseable("checkout_date"), "unreadable"),
        "total_amount": F.when(_is_unparseable("total_amount"), "unreadable").when(
            _negative(), "negative"
        ),
        "currency": F.when(_has_invalid_currency(), "invalid"),
    }
    checks = [
        {"column_name": name, "fault": violation, "raw_value": F.col(name)}
        for name, violation in violations.items()
    ]
    check_results = _parse_bookings(raw_bookings).select(
        "booking_id", "landed_at", stack_rows(*checks)
    )
    return drop_null_rows(check_results, ["fault"])


def find_broken_references(raw_tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return foreign keys in the clean tables that have no clean parent row, with their row count and cause.

    Child and parent keys are matched in one aggregation instead of five joins, which avoids skew from hot keys.
    Raw tables are used where possible, since cleaning never changes a key and only removes keys entirely from hotels.
    """
    child_tables = {
        "bookings": raw_tables["bookings"],
        "rooms": silver.clean_rooms(raw_tables["rooms"]),
        "payments": raw_tables["payments"],
    }

    def unpivot_keys(
        df: DataFrame, parents: tuple[str, ...], count_column: str
    ) -> DataFrame:
        keys = [
            {"column_name": ENTITY_KEYS[name], "missing_key": F.col(ENTITY_KEYS[name])}
            for name in parents
        ]
        return df.select(stack_rows(*keys), F.lit(1).alias(count_column))

    key_dfs = [
        unpivot_keys(child_tables[child], parents, child)
        for child, parents in PARENT_TABLES.items()
    ]
    key_dfs += [
        unpivot_keys(raw_tables[parent], (parent,), "kept")
        for parent in ("rooms", "customers", "bookings")
    ]
    key_dfs += [
        unpivot_keys(silver.clean_hotels(raw_tables["hotels"]), ("hotels",), "kept"),
        unpivot_keys(raw_tables["hotels"], ("hotels",), "sent"),
    ]

    is_null_key = F.col("missing_key").isNull()
    cause = (
        F.when(is_null_key, "null_key")
        .when(F.col("sent") > 0, "removed")
        .otherwise("unknown")
    )
    return (
        union_all(key_dfs)
        .groupBy("column_name", "missing_key")
        .agg(
            *[
                F.count(count_column).alias(count_column)
                for count_column in (*PARENT_TABLES, "kept", "sent")
            ]
        )
        .filter(is_null_key | (F.col("kept") == 0))
        .select(
            "*",
            stack_rows(
                *[
                    {"child_table": child, "row_count": F.col(child)}
                    for child in PARENT_TABLES
                ]
            ),
        )
        .filter("row_count > 0")
        .select(
            "child_table",
            "column_name",
            "missing_key",
            "row_count",
            cause.alias("cause"),
        )
    )


def repeated_keys(raw_tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return duplicate keys with their row count and number of distinct versions.

    Rows are compared by a SHA-256 hash truncated to 128 bits, which keeps long notes out of the shuffle.
    """
    row_hashes = union_all(
        drop_null_rows(raw_tables[entity], [key]).select(
            F.lit(entity).alias("table_name"),
            F.col(key).alias("key_value"),
            F.unhex(
                F.sha2(F.to_json(F.array(*EXPECTED_COLUMNS[entity])), 256).substr(1, 32)
            ).alias("version"),
            "landed_at",
        )
        for entity, key in ENTITY_KEYS.items()
    )
    return (
        row_hashes.groupBy("table_name", "key_value", "version")
        .agg(
            F.count("*").alias("copies"),
            F.min("landed_at").alias("first"),
            F.max("landed_at").alias("last"),
        )
        .groupBy("table_name", "key_value")
        .agg(
            F.sum("copies").alias("row_count"),
            F.count("*").alias("version_count"),
            F.min("first").alias("first_landed"),
            F.max("last").alias("last_landed"),
        )
        .filter("row_count > 1")
    )


def find_hotel_mismatches(bookings: DataFrame, rooms: DataFrame) -> DataFrame:
    """Return the count and value of bookings whose room belongs to a different hotel, per pair of hotels."""
    room_totals = bookings.groupBy(
        "room_id", F.col("hotel_id").alias("booked_hotel_id")
    ).agg(F.count("*").alias("rows"), F.sum("total_amount").alias("amount"))
    return (
        lookup_join(
            room_totals,
            rooms.select("room_id", F.col("hotel_id").alias("room_hotel_id")),
            ["room_id"],
        )
        .filter("booked_hotel_id <> room_hotel_id")
        .groupBy("booked_hotel_id", "room_hotel_id")
        .agg(
            F.sum("rows").alias("row_count"),
            F.sum("amount").cast("double").alias("amount_sum"),
        )
    )


def compare_kpi_versions(bookings: DataFrame, customers: DataFrame) -> DataFrame:
    """Measure the impact on each KPI of the legacy batch rules, which drop null groups and report null sums as 0."""
    hotel_totals = bookings.groupBy("hotel_id").agg(
        sum_or_zero("total_amount").alias("total_bookings_value")
    )
    return union_all(
        [
            _measure_legacy_rule_impact(
                "kpi_daily_revenue",
                kpis.compute_daily_totals(bookings),
                "gross_revenue",
                "date",
            ),
            _measure_legacy_rule_impact(
                "kpi_cancellation_rate",
                kpis.cancellation_rate(bookings),
                "total_bookings",
                "source",
            ),
            _measure_legacy_rule_impact(
                "kpi_collection_rate", hotel_totals, "total_bookings_value", "hotel_id"
            ),
            _measure_legacy_rule_impact(
                "kpi_customer_value",
                kpis.compute_customer_totals(bookings, customers),
                "revenue_sum",
                *EXPECTED_COLUMNS["customers"],
            ),
        ]
    )


def _measure_legacy_rule_impact(
    table_name: str, kpi: DataFrame, value_column: str, *group_keys: str
) -> DataFrame:
    has_null_key = F.exists(F.array(*group_keys), F.isnull)
    return kpi.agg(
        F.lit(table_name).alias("table_name"),
        F.count("*").alias("row_count"),
        F.count_if(has_null_key).alias("dropped_rows"),
        sum_or_zero(F.when(has_null_key, F.col(value_column)))
        .cast("double")
        .alias("dropped_value"),
        F.count_if(~has_null_key & F.isnull(value_column)).alias("zeroed_rows"),
    )


def _with_parsed_columns(
    raw: DataFrame, **parsers: Callable[[Column], Column]
) -> DataFrame:
    """Add a ``read_<column>`` column with the parsed, unrepaired value of each given column."""
    return raw.withColumns(
        {f"read_{name}": parse(F.col(name)) for name, parse in parsers.items()}
    )


def _parse_bookings(raw: DataFrame) -> DataFrame:
    return _with_parsed_columns(raw, **silver.BOOKING_PARSERS)


def _is_unparseable(column: str) -> Column:
    return F.isnotnull(column) & F.isnull(f"read_{column}")


def _has_inverted_dates() -> Column:
    return F.col("read_checkin_date") > F.col("read_checkout_date")


def _negative() -> Column:
    return F.col("read_total_amount") < 0


def _has_invalid_currency() -> Column:
    return ~F.col("currency").isin(*VALID_CURRENCIES)


def _count_rule_hits(
    df: DataFrame, table_name: str, rules: Mapping[str, Column]
) -> DataFrame:
    hit_counts = [
        F.count_if(condition).alias(rule) for rule, condition in rules.items()
    ]
    return _unpivot_rule_counts(
        df.agg(F.count("*").alias("rows_checked"), *hit_counts), table_name
    )


def _unpivot_rule_counts(rule_counts: DataFrame, table_name: str) -> DataFrame:
    return rule_counts.unpivot("rows_checked", None, "rule", "rows_hit").select(
        F.lit(table_name).alias("table_name"), "rule", "rows_checked", "rows_hit"
    )


def _count_duplicates(df: DataFrame, entity: str) -> DataFrame:
    key_counts = df.groupBy(ENTITY_KEYS[entity]).count()
    return key_counts.agg(
        F.lit(entity).alias("table_name"),
        F.lit("repeat_dropped").alias("rule"),
        sum_or_zero("count").alias("rows_checked"),
        sum_or_zero(F.col("count") - 1).alias("rows_hit"),
    )


def _count_payment_flags(raw_payments: DataFrame, raw_bookings: DataFrame) -> DataFrame:
    """Count the rows and quality flags of the clean payments without materialising their join to bookings.

    Row and orphan counts are products of per-key counts. When a key's payment amounts and booking totals are sorted
    together, each payment exceeds the totals that precede it. That running count is computed in buckets of similar
    amounts.
    """
    bookings = drop_null_rows(silver.clean_bookings(raw_bookings), ["booking_id"])
    amounts = union_all(
        [
            bookings.selectExpr(
                "booking_id", "total_amount as value", "true as is_total"
            ),
            silver.parse_payments(raw_payments).selectExpr(
                "booking_id", "amount as value", "false as is_total"
            ),
        ]
    )
    value = F.col("value")
    is_total = F.col("is_total")
    value_counts = amounts.groupBy(
        "booking_id", value, F.floor(16 * F.asinh(value)).alias("block")
    ).agg(F.count_if(is_total).alias("totals"), F.count_if(~is_total).alias("payments"))
    running_measures = {"lower_totals": F.when(value.isNotNull(), F.col("totals"))}
    key_counts = (
        with_running_aggregates(
            value_counts,
            ["booking_id"],
            "block",
            [value],
            running_measures,
            include_current=False,
        )
        .groupBy("booking_id")
        .agg(
            F.sum("payments").alias("payments"),
            F.sum("totals").alias("totals"),
            sum_or_zero(F.when(value.isNull(), F.col("totals"))).alias("null_totals"),
            F.sum(F.col("payments") * F.col("lower_totals")).alias("excessive"),
        )
    )
    rule_counts = key_counts.agg(
        sum_or_zero(F.expr("payments * greatest(totals, 1)")).alias("rows_checked"),
        sum_or_zero(F.expr("payments * if(totals = 0, 1, null_totals)")).alias(
            "orphan"
        ),
        sum_or_zero("excessive").alias("over_amount"),
    )
    return _unpivot_rule_counts(rule_counts, "payments")


def dq_rule_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of rows affected by each cleaning rule."""
    return summarise_rule_hits(read_all_raw(spark, data_dir))


def dq_broken_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hotel, room, customer and booking foreign keys that have no parent row."""
    return find_broken_references(read_all_raw(spark, data_dir))


def dq_repeated_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate keys, distinguishing exact duplicates from conflicting versions."""
    return repeated_keys(read_all_raw(spark, data_dir))


def dq_hotel_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the revenue that the KPIs and the price model attribute to a hotel that does not own the room."""
    return find_hotel_mismatches(
        silver.silver_bookings(spark, data_dir), silver.silver_rooms(spark, data_dir)
    )


def kpi_version_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the differences between the current KPIs and those produced by the legacy batch rules."""
    return compare_kpi_versions(
        silver.silver_bookings(spark, data_dir),
        silver.silver_customers(spark, data_dir),
    )
