"""Predict each booking's cancellation probability from its sales channel, stay length, season, weekday and amount."""

from pyspark.ml.classification import LogisticRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nightledger.models.features import split_train_test, with_split, with_stay_features
from nightledger.models.fitted import FittedModel, fit_linear
from nightledger.plans.silver import latest_bookings, silver_bookings
from nightledger.schemas import CANCELLED, CONFIRMED
from nightledger.sources.scratch import materialize

_NUMERIC = ("log_nights", "nights_unknown", "price_band", "price_unknown")
_CATEGORICAL = ("channel", "booking_month", "day_of_week_checkin")
_PRIOR_ROWS = 2.0


def risk_features(bookings: DataFrame) -> DataFrame:
    """Add the model's low-cardinality features. Missing values are flagged rather than dropped."""
    nights = F.col("duration_of_stay")
    amount = F.col("total_amount")
    return with_stay_features(bookings).withColumns(
        {
            "channel": F.coalesce(
                F.concat(F.lit("named "), "source"), F.lit("unknown")
            ),
            "log_nights": F.log1p(F.coalesce(nights, F.lit(0))),
            "nights_unknown": nights.isNull(),
            "price_band": F.floor(F.log2(F.coalesce(amount, F.lit(0)) + 1)),
            "price_unknown": amount.isNull(),
        }
    )


def fit_cancellation_risk(train_df: DataFrame) -> FittedModel:
    """Fit a logistic regression of ``was_cancelled`` on :func:`risk_features`."""
    label = F.col("was_cancelled").cast("double").alias("label")
    weighted_df = train_df.groupBy(*_NUMERIC, *_CATEGORICAL, label).agg(
        F.count("*").alias("weight")
    )
    regression = LogisticRegression(family="binomial", standardization=False, tol=1e-5)
    return FittedModel.of(
        *fit_linear(weighted_df, _NUMERIC, _CATEGORICAL, regression, _PRIOR_ROWS)
    )


def predict_cancellations(bookings: DataFrame) -> DataFrame:
    """Return predicted risk and actual outcome for held-out bookings whose latest status is confirmed or cancelled."""
    latest_df = latest_bookings(
        bookings, "checkin_date", "checkout_date", "total_amount", "status", "source"
    )
    status = F.col("status")
    labeled_df = risk_features(
        latest_df.filter(status.isin(CONFIRMED, CANCELLED))
    ).select(
        "booking_id",
        "source",
        (status == CANCELLED).alias("was_cancelled"),
        *_NUMERIC,
        *_CATEGORICAL
    )
    train_df, test_df = split_train_test(
        materialize(with_split(labeled_df), "features")
    )
    return (
        fit_cancellation_risk(train_df)
        .score(test_df, "risk")
        .select("booking_id", "source", "was_cancelled", "risk")
    )


def cancellation_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the predicted cancellation probability for each held-out booking."""
    return predict_cancellations(silver_bookings(spark, data_dir))
