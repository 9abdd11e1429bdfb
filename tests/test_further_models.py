"""Holdout evaluation of the nightly rate, prediction interval, cancellation risk, segmentation and forecast models."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from nightledger.models import (
    cancellation,
    encoding,
    evaluation,
    features_sql,
    forecast,
    nightly_rate,
    segments,
)
from nightledger.models.features import split_train_test, materialize_split
from nightledger.plans import kpis_sql, silver_sql
from tests.compare import assert_same_rows, connect_duckdb, collect_rows
from tests.exports import make_booking, write_exports


def rmse(errors):
    return np.sqrt(np.mean(np.square(errors)))


def compute_roc_auc(labels, scores):
    positives = labels.sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * (~labels).sum()
    )


@pytest.fixture(scope="module")
def baseline(spark, medium):
    return evaluation.price_baseline_metrics(spark, medium).first()


def test_nightly_rate_model_outperforms_baseline(spark, medium, baseline):
    pdf = nightly_rate.nightly_rate_model(spark, medium).toPandas()
    assert len(pdf) == baseline.test_rows
    assert (pdf.predicted_rate > 0).all()
    assert (
        rmse(pdf.predicted_price - pdf.nightly_rate * pdf.duration_of_stay)
        <= 0.6 * baseline.rmse
    )


def test_nightly_rate_model_is_robust_to_outlier_amount(spark, medium, baseline):
    df = materialize_split(spark, medium)
    outlier_df = (
        split_train_test(df)[0]
        .orderBy("booking_id")
        .limit(1)
        .withColumn("total_amount", F.lit(10**11))
    )
    pdf = nightly_rate.predict_nightly_rates(df.union(outlier_df)).toPandas()
    assert (
        rmse(pdf.predicted_price - pdf.nightly_rate * pdf.duration_of_stay)
        <= 0.6 * baseline.rmse
    )


def test_prediction_intervals_have_90_percent_coverage_and_widen_with_price(
    spark, medium, baseline
):
    pdf = (
        nightly_rate.price_prediction_intervals(spark, medium)
        .toPandas()
        .sort_values("predicted_price")
    )
    amount = pdf.total_amount.astype(float)
    midpoint = len(pdf) // 2
    is_covered = amount.between(pdf.lower_price, pdf.upper_price)
    width = pdf.upper_price - pdf.lower_price
    assert len(pdf) == baseline.test_rows
    assert (is_covered != pdf.unusual).all()
    assert pdf.predicted_price.between(pdf.lower_price, pdf.upper_price).all()
    assert 0.86 <= is_covered.mean() <= 0.94
    assert (
        min(is_covered.iloc[:midpoint].mean(), is_covered.iloc[midpoint:].mean())
        >= 0.82
    )
    assert width.iloc[:midpoint].mean() < width.iloc[midpoint:].mean()
    assert rmse(amount - pdf.predicted_price) < baseline.rmse


def test_prediction_intervals_require_20_training_rows(spark, small):
    train_df, test_df = split_train_test(materialize_split(spark, small))
    for size, expected in [(19, 0), (20, test_df.count())]:
        assert (
            nightly_rate.predict_intervals(
                train_df.orderBy("booking_id").limit(size).union(test_df)
            ).count()
            == expected
        )


def test_cancellation_risk_is_calibrated_and_outperforms_channel_baseline(
    spark, medium
):
    pdf = cancellation.cancellation_risk_model(spark, medium).toPandas()
    labels_sql = f"""
        SELECT booking_id, source, status = 'cancelled' AS was_cancelled, {features_sql.BOOKING_HASH} % 100 < 20 AS test
        FROM ({silver_sql.LATEST_BOOKINGS}) WHERE status IN ('confirmed', 'cancelled')
    """
    connection = connect_duckdb(medium)
    holdout_rows = connection.sql(
        f"SELECT * EXCLUDE (test) FROM ({labels_sql}) WHERE test"
    ).fetchall()
    assert_same_rows(pdf.iloc[:, :3].itertuples(index=False), holdout_rows)

    rates = connection.sql(
        f"SELECT source, avg(was_cancelled::INT) FROM ({labels_sql}) WHERE NOT test GROUP BY 1"
    )
    baseline_risk = pdf.source.map(dict(rates.fetchall()).get)
    assert pdf.risk.between(0, 1).all()
    assert pdf.risk.mean() == pytest.approx(pdf.was_cancelled.mean(), abs=0.03)
    assert compute_roc_auc(pdf.was_cancelled, pdf.risk) > compute_roc_auc(
        pdf.was_cancelled, baseline_risk
    )


def test_cancellation_model_distinguishes_channels_and_stay_lengths(spark):
    bookings_df = spark.range(6_000).selectExpr(
        "if(id < 5000, string(id), 'portal') as source",
        "timestamp_ntz'2024-01-01' as checkin_date",
        "checkin_date + make_dt_interval(if(id % 2 = 0, 31, 90)) as checkout_date",
        "100.00 as total_amount",
        "id >= 5000 or id % 8 = 1 as was_cancelled",
    )
    df = cancellation.risk_features(bookings_df)
    model = cancellation.fit_cancellation_risk(df)
    assert (
        sum(
            name.startswith("channel_")
            for name in encoding.get_feature_names(model.pipeline)
        )
        == 5_001
    )
    risks = dict(
        collect_rows(
            model.score(df.filter("source = 'portal'"), "risk").select(
                "duration_of_stay", "risk"
            )
        )
    )
    assert 0.9 < risks[31] < risks[90]


def test_encoder_raises_when_categories_exceed_max_slots(spark, monkeypatch):
    monkeypatch.setattr(encoding, "MAX_SLOTS", 5)
    assert (
        len(
            encoding.get_feature_names(encoding.fit_encoder(spark.range(5), [], ["id"]))
        )
        == 5
    )
    with pytest.raises(ValueError, match="more than 5"):
        encoding.fit_encoder(spark.range(6), [], ["id"])


@pytest.mark.parametrize("folder", ["small", "medium"])
def test_segments_are_compact_and_ordered(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    pdf = segments.customer_segments(spark, data_dir).toPandas()
    expected_sql = f"""
        SELECT customer_id, ln(1 + bookings_count), ln(1 + avg_ticket)
        FROM ({kpis_sql.CUSTOMER_VALUE}) WHERE avg_ticket IS NOT NULL
    """
    assert_same_rows(
        pdf.iloc[:, :3].itertuples(index=False),
        connect_duckdb(data_dir).sql(expected_sql).fetchall(),
    )

    points = pdf[["log_bookings", "log_ticket"]]
    centroids = points.groupby(pdf.segment).mean()
    squared_distances = ((points.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(
        axis=2
    )
    assert centroids.index.tolist() == [1, 2, 3, 4, 5]
    assert centroids.log_ticket.is_monotonic_increasing
    assert np.mean(squared_distances.argmin(axis=1) == pdf.segment - 1) >= 0.97
    assert (
        squared_distances[pdf.index, pdf.segment - 1].mean()
        <= 0.4 * points.var(ddof=0).sum()
    )


@pytest.mark.parametrize(
    "tickets", [[5], [5, 80, 900], [1, 1.001, 1.002, 1.003, 10**9]]
)
def test_small_input_yields_one_segment_per_distinct_customer(spark, tickets):
    values = ", ".join(
        f"('{i}', 1, {ticket}d)" for i, ticket in list(enumerate(tickets, start=1)) * 2
    )
    customers_df = spark.sql(
        f"VALUES {values} AS t(customer_id, bookings_count, avg_ticket)"
    )
    assert all(
        int(row[0]) == row[-1]
        for row in collect_rows(segments.segment_customers(customers_df))
    )


def test_forecast_outperforms_trailing_four_week_mean(spark, medium):
    pdf = forecast.revenue_forecast(spark, medium).toPandas()
    hotel_revenue_sql = f"""
        SELECT hotel_id, coalesce(sum(total_amount) FILTER (day BETWEEN -28 AND -1), 0)::DOUBLE / 28 AS recent,
               coalesce(sum(total_amount) FILTER (day BETWEEN 0 AND 27), 0)::DOUBLE AS actual
        FROM (SELECT *, checkin_date::DATE - DATE '2025-10-01' AS day FROM ({silver_sql.CLEAN_BOOKINGS}))
        WHERE status = 'confirmed' AND hotel_id IS NOT NULL GROUP BY hotel_id HAVING min(day) < 0
    """
    hotel_revenue = connect_duckdb(medium).sql(hotel_revenue_sql).fetchall()
    actual = pdf.groupby("hotel_id").agg({"date": "nunique", "actual_revenue": "sum"})
    assert_same_rows(
        actual.itertuples(), [(hotel, 28, total) for hotel, _, total in hotel_revenue]
    )

    naive_forecast = pdf.hotel_id.map(
        {hotel: trailing_mean for hotel, trailing_mean, _ in hotel_revenue}
    )
    assert rmse(pdf.forecast_revenue - pdf.actual_revenue) < rmse(
        naive_forecast - pdf.actual_revenue
    )


def test_forecast_does_not_leak_future_data(spark, tmp_path):
    past = [
        make_booking("b", f"2025-09-{day:02}", None, total_amount="70")
        for day in range(1, 31)
    ]
    future = [
        make_booking("b", "2025-10-01", None, total_amount="9000", hotel_id=hotel)
        for hotel in ("H", "new")
    ]
    pdf = forecast.revenue_forecast(
        spark, write_exports(tmp_path, bookings=past + future)
    ).toPandas()
    assert pdf.forecast_revenue.tolist() == pytest.approx([70] * 28)


@pytest.mark.parametrize("days", [14, 100, 364, 455])
def test_forecast_captures_weekly_seasonality(days):
    series = np.resize([1.0, 2, 3, 4, 5, 6, 7], days + 28)
    assert forecast.forecast_daily_totals(
        np.arange(-days, 0), series[:days], 28
    ) == pytest.approx(series[days:], rel=0.15)


def test_annual_seasonality_uses_all_years_and_tolerates_outlier_date():
    days = np.arange(-1_500, 28)
    series = 100 * np.exp(np.sin(2 * np.pi * days / 365.25))
    is_observed = (days < -500) | ((days >= -20) & (days < 0))
    history = np.append(-700_000, days[is_observed]), np.append(
        10**6, series[is_observed]
    )
    assert forecast.forecast_daily_totals(*history, 28) == pytest.approx(
        series[-28:], rel=0.1
    )


MODELS = [
    nightly_rate.nightly_rate_model,
    nightly_rate.price_prediction_intervals,
    cancellation.cancellation_risk_model,
    segments.customer_segments,
    forecast.revenue_forecast,
]


@pytest.fixture(scope="module")
def uniform(tmp_path_factory):
    """Write exports whose bookings differ only by booking ID."""
    return write_exports(
        tmp_path_factory.mktemp("uniform"),
        hotels=[{"hotel_id": "H", "stars": "3", "country": "IT"}],
        rooms=[{"room_id": "R", "room_type_desc": "Solo", "max_occupancy": "1"}],
        customers=[{"customer_id": "guest of b1"}],
        bookings=[
            make_booking(f"b{i}", "2024-01-01", "2024-01-02", total_amount="80")
            for i in range(40)
        ],
    )


@pytest.mark.parametrize("model", MODELS, ids=lambda model: model.__name__)
@pytest.mark.parametrize("folder", ["awkward", "uniform", "empty"])
def test_model_outputs_are_finite_and_non_negative_on_edge_cases(
    spark, request, model, folder
):
    numeric_pdf = (
        model(spark, request.getfixturevalue(folder)).toPandas().select_dtypes(float)
    )
    assert numeric_pdf.empty == (folder == "empty")
    assert (np.isfinite(numeric_pdf) & (numeric_pdf >= 0)).all(axis=None)
