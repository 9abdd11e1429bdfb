"""Tests for the random forest price model on held-out data, with diagnostics checked against NumPy."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from nightledger.jobs.trials import booking_predictions
from nightledger.models import diagnostics, evaluation, features_sql
from nightledger.models import forest as price_forest
from nightledger.models.features import FEATURES, split_train_test, materialize_split
from nightledger.models.fitted import FittedModel
from nightledger.plans.silver import bookings_enriched, silver_hotels, silver_rooms
from nightledger.streaming.scoring import read_scored_bookings, start_price_scoring
from tests.compare import (
    assert_matches_sql,
    assert_same_rows,
    connect_duckdb,
    collect_rows,
)
from tests.exports import stream_random_batches, write_exports


@pytest.fixture(scope="module")
def rows(spark, small):
    return materialize_split(spark, small)


@pytest.fixture(scope="module")
def forest(rows):
    return price_forest.fit_forest(split_train_test(rows)[0])


def create_residuals_df(spark, values):
    return spark.createDataFrame(pa.table({"residual": pa.array(values, pa.float64())}))


def test_forest_outperforms_baseline_and_metrics_match_residuals(rows, forest):
    residuals_df = diagnostics.residuals(split_train_test(rows)[1], forest)
    metrics = evaluation.regression_metrics(rows, residuals_df).first()
    baseline = evaluation.baseline_metrics(rows).first()
    assert metrics.rmse <= 0.9 * baseline.rmse
    assert metrics.r2 >= 0.85

    pdf = residuals_df.toPandas().astype({"total_amount": float})
    assert metrics[:2] == baseline[:2] == (rows.count() - len(pdf), len(pdf))
    assert pdf.residual.tolist() == pytest.approx(
        (pdf.total_amount - pdf.predicted_price).tolist()
    )
    assert metrics.rmse == pytest.approx(np.sqrt(np.mean(pdf.residual**2)))
    assert metrics.r2 == pytest.approx(1 - metrics.rmse**2 / np.var(pdf.total_amount))

    bands = pdf.groupby((pdf.predicted_price // 100 * 100).astype(int))
    expected = [
        (
            start,
            len(band),
            band.total_amount.mean(),
            band.residual.mean(),
            band.residual.std(),
        )
        for start, band in bands
    ]
    assert_same_rows(
        diagnostics.residual_spread(residuals_df),
        [row if row[1] > 1 else (*row[:4], None) for row in expected],
    )


@pytest.mark.usefixtures("unusual_session")
def test_predictions_are_independent_of_row_order_and_test_labels(
    spark, small, rows, forest, tmp_path
):
    is_test = f"{features_sql.BOOKING_HASH} % 100 < 20 AND regexp_full_match(total_amount, '[1-9][0-9.]*')"
    connection = connect_duckdb(small)
    write_exports(tmp_path)
    for table in ("hotels", "rooms"):
        connection.sql(f"FROM {table}").to_parquet(str(tmp_path / f"{table}.parquet"))
    altered_sql = f"SELECT * REPLACE (if({is_test}, '99999', total_amount) AS total_amount) FROM bookings ORDER BY notes, 5"
    connection.sql(altered_sql).to_parquet(str(tmp_path / "bookings.parquet"))

    predictions_df = booking_predictions(spark, str(tmp_path))
    assert_matches_sql(
        predictions_df.drop("predicted_price"), features_sql.FEATURE_ROWS, str(tmp_path)
    )
    expected_df = price_forest.predict_prices(rows, forest)
    assert_same_rows(
        predictions_df.drop("total_amount"), expected_df.drop("total_amount", "split")
    )


def test_scoring_distinct_feature_combinations_matches_per_row_scoring(rows, forest):
    unseen_country_df = rows.withColumn(
        "country", F.when(F.col("booking_month") < 4, "").otherwise(F.col("country"))
    )
    scored_rows = collect_rows(price_forest.predict_prices(unseen_country_df, forest))
    assert_same_rows(scored_rows, forest.score(unseen_country_df, "predicted_price"))
    min_amount, max_amount = (
        split_train_test(rows)[0]
        .agg(F.min("total_amount"), F.max("total_amount"))
        .first()
    )
    assert all(min_amount <= row[-1] <= max_amount for row in scored_rows)


def test_duration_of_stay_has_highest_feature_importance(spark, forest):
    importances = collect_rows(price_forest.feature_importance(spark, forest, k=1_000))
    assert importances[0][:2] == (1, "duration_of_stay")
    assert sum(row[2] for row in importances) == pytest.approx(1)
    assert "day_of_week_checkin_4" in {row[1] for row in importances}
    assert importances == sorted(importances, key=lambda row: (-row[2], row[1]))
    assert (
        collect_rows(price_forest.feature_importance(spark, forest)) == importances[:15]
    )


def test_missing_amounts_are_estimated(spark, small, forest):
    estimates_df = price_forest.estimate_missing_amounts(
        bookings_enriched(spark, small), forest
    )
    missing_amounts_sql = f"""
        SELECT booking_id, hotel_id, status, {", ".join(FEATURES)}
        FROM ({features_sql.STAY_FEATURES}) WHERE duration_of_stay > 0 AND total_amount IS NULL
    """
    assert_matches_sql(
        estimates_df.filter("estimated_amount > 0").drop("estimated_amount"),
        missing_amounts_sql,
        small,
    )


def test_streaming_scoring_with_saved_model_matches_batch(
    spark, small, rows, forest, store, tmp_path
):
    forest.save(str(tmp_path / "model"))
    static_inputs = (
        silver_rooms(spark, small),
        silver_hotels(spark, small),
        FittedModel.load(str(tmp_path / "model")),
    )
    for (stream,) in stream_random_batches(spark, small, tmp_path, "bookings"):
        start_price_scoring(stream, *static_inputs, store).awaitTermination()
    streamed_df = read_scored_bookings(store)
    assert_same_rows(
        streamed_df,
        price_forest.predict_prices(rows, forest).select(streamed_df.columns),
    )


def test_cross_validation_fold_metrics_match_standalone_fit(rows, small):
    train_df = split_train_test(rows)[0]
    trials = {
        row[:2]: row[2:]
        for row in collect_rows(evaluation.tune_depth(train_df, depths=(1, 4)))
    }
    assert {trial for trial, result in trials.items() if result[-1]} == {
        (4, 0),
        (4, 1),
        (4, 2),
    }

    in_fold = F.expr(
        "cast(conv(left(md5('42:' || booking_id), 8), 16, 10) as long) % 3 <=> 1"
    )
    fold_train_df = train_df.filter(~in_fold)
    validation_df = train_df.filter(in_fold)
    residuals = (
        diagnostics.residuals(
            validation_df, price_forest.fit_forest(fold_train_df, max_depth=4)
        )
        .toPandas()
        .residual
    )
    assert trials[4, 1][:3] == pytest.approx(
        (fold_train_df.count(), len(residuals), np.sqrt(np.mean(residuals**2)))
    )


def test_deeper_trees_have_lower_rmse_in_every_fold(spark, small):
    rmse = {
        (row.max_depth, row.fold): row.rmse
        for row in evaluation.price_model_tuning(spark, small).collect()
    }
    assert sorted(rmse) == [(depth, fold) for depth in (2, 5, 8) for fold in range(3)]
    assert all(max(rmse[5, fold], rmse[8, fold]) < rmse[2, fold] for fold in range(3))


def test_backtest_outperforms_baseline_on_holdout_months(spark, small):
    backtest_df = evaluation.price_model_backtest(spark, small)
    holdout_sql = f"""
        SELECT date_trunc('month', checkin_date)::DATE AS checkin_month, count(*) AS row_count,
               avg(total_amount) AS mean_amount
        FROM ({features_sql.STAY_FEATURES})
        WHERE duration_of_stay > 0 AND total_amount > 0 AND checkin_date >= '2025-07-01' GROUP BY 1
    """
    pdf = backtest_df.toPandas()
    assert_same_rows(
        pdf.iloc[:, :3].itertuples(index=False),
        connect_duckdb(small).sql(holdout_sql).fetchall(),
    )
    assert (pdf.row_count * pdf.rmse**2).sum() < (
        pdf.row_count * pdf.baseline_rmse**2
    ).sum()


@pytest.mark.parametrize(
    "values",
    [np.random.default_rng(1).normal(3, 40, 2_000), np.linspace(0.1, 0.7, 151)],
)
def test_histogram_and_density_match_numpy(spark, values):
    counts, edges = np.histogram(values, 50)
    histogram_df = diagnostics.residual_histogram(create_residuals_df(spark, values))
    assert_same_rows(histogram_df, zip(range(1, 51), edges, edges[1:], counts.tolist()))

    points = np.linspace(values.min(), values.max(), 200)
    bandwidth = values.std(ddof=1) * len(values) ** -0.2
    kernels = np.exp(-(((points[:, None] - values) / bandwidth) ** 2) / 2) / (
        bandwidth * np.sqrt(2 * np.pi)
    )
    density_df = diagnostics.residual_density(create_residuals_df(spark, values))
    assert_same_rows(
        density_df, zip(range(1, 201), points, kernels.mean(axis=1), [bandwidth] * 200)
    )


def test_constant_residuals_fall_in_first_bin_and_yield_empty_density(spark):
    constant_df = create_residuals_df(spark, [2.5] * 3)
    expected = [(bin_no, 2.5, 2.5, 3 if bin_no == 1 else 0) for bin_no in range(1, 51)]
    assert_same_rows(diagnostics.residual_histogram(constant_df), expected)
    assert diagnostics.residual_density(constant_df).isEmpty()


@pytest.mark.parametrize(
    "report",
    [
        booking_predictions,
        diagnostics.price_model_residuals,
        diagnostics.price_residual_spread,
        diagnostics.price_residual_histogram,
        diagnostics.price_residual_density,
        evaluation.price_model_backtest,
        price_forest.price_feature_importance,
        price_forest.missing_amount_estimates,
    ],
    ids=lambda report: report.__name__,
)
def test_reports_are_empty_without_training_rows(spark, empty, report):
    assert report(spark, empty).isEmpty()


def test_metrics_are_null_without_training_rows(spark, rows, empty):
    test_df = split_train_test(rows)[1]
    assert collect_rows(evaluation.forest_metrics(test_df)) == [
        (0, test_df.count(), None, None)
    ]
    expected = [
        (depth, fold, 0, 0, None, depth == 2)
        for depth in (2, 5, 8)
        for fold in range(3)
    ]
    assert_same_rows(evaluation.price_model_tuning(spark, empty), expected)
