"""Top-down forecasting of daily revenue per hotel.

A single hotel's daily revenue is too noisy to estimate seasonality, so one model with trend, seasonal and weekday
terms is fitted to the chain's full history. Its forecast is allocated to hotels by historical revenue share. Both
steps use exponentially decaying weights with a one-year half-life.
"""

from datetime import date

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from nightledger.functions.ratios import safe_divide, sum_or_zero
from nightledger.operators.layout import add_optimizer_barrier
from nightledger.operators.rules import drop_null_rows
from nightledger.plans.kpis import compute_daily_totals
from nightledger.plans.revenue import WEEK_DAYS
from nightledger.plans.silver import silver_bookings
from nightledger.sources.scratch import materialize

FORECAST_START = date(2025, 10, 1)
HORIZON_DAYS = 28

_DAYS_PER_YEAR = 365.25
_FOURIER_ORDER = 4
# L2 penalties, in equivalent days of data: one for trend and seasonality, and one for weekday effects.
_PRIOR_DAYS, _WEEKDAY_PRIOR_DAYS = 5.0, 0.02
_NEWTON_STEPS = 50


def forecast_revenue(
    bookings_df: DataFrame,
    start_date: date = FORECAST_START,
    horizon: int = HORIZON_DAYS,
) -> DataFrame:
    """Return daily forecast and actual confirmed revenue from ``start_date`` for each hotel with earlier stays."""
    if horizon < 1:
        raise ValueError("The horizon must be at least one day.")
    day = F.col("day")
    revenue = F.col("gross_revenue")
    daily_df = compute_daily_totals(
        drop_null_rows(bookings_df, ["hotel_id"]), "hotel_id"
    ).select("hotel_id", F.datediff("date", F.lit(start_date)).alias("day"), revenue)
    daily_df = materialize(
        add_optimizer_barrier(daily_df, "day").filter(day < horizon), "daily"
    )

    # Only one row per calendar day is collected to the driver.
    chain_totals = (
        daily_df.filter(day < 0)
        .groupBy(day)
        .agg(sum_or_zero(revenue).cast("double").alias("total"))
        .toArrow()
    )
    days, totals = (column.to_numpy() for column in chain_totals.sort_by("day").columns)
    share = safe_divide(
        sum_or_zero(revenue * _recency_weight(day)),
        F.lit(float((totals * _recency_weight(days)).sum())),
    )
    return (
        daily_df.filter(day < 0)
        .groupBy("hotel_id")
        .agg(share.alias("share"))
        .select(
            "*",
            F.posexplode(F.lit(forecast_daily_totals(days, totals, horizon))).alias(
                "day", "chain_revenue"
            ),
        )
        .join(daily_df.filter(day >= 0), ["hotel_id", "day"], "left")
        .select(
            "hotel_id",
            F.date_add(F.lit(start_date), day).alias("date"),
            F.coalesce(revenue.cast("double"), F.lit(0.0)).alias("actual_revenue"),
            (F.col("share") * F.col("chain_revenue")).alias("forecast_revenue"),
        )
    )


def forecast_daily_totals(
    days: np.ndarray, totals: np.ndarray, horizon: int
) -> list[float]:
    """Forecast ``horizon`` daily totals starting at day 0 using L2-regularized Poisson regression.

    ``days`` must be negative offsets in ascending order. Missing days less than a week after an observed day are
    zero-filled. The rest of a longer gap, such as the centuries after a mistyped year, is treated as inactivity and
    excluded because it carries no information about demand.
    """
    train_days = np.unique(days[:, None] + np.arange(WEEK_DAYS))
    train_days = train_days[train_days < 0]
    revenue = np.zeros(len(train_days))
    weights = _recency_weight(train_days)
    revenue[np.searchsorted(train_days, days)] = totals
    if not (weights * revenue).any():
        return [0.0] * horizon

    mean_revenue = np.average(revenue, weights=weights)
    design = _design_matrix(train_days)
    penalty = np.repeat(
        [1e-9, _WEEKDAY_PRIOR_DAYS, _PRIOR_DAYS], [1, WEEK_DAYS, 1 + 2 * _FOURIER_ORDER]
    )
    coefficients = np.zeros(len(penalty))
    for _ in range(_NEWTON_STEPS):
        expected = np.exp(design @ coefficients)
        gradient = (
            weights * (revenue / mean_revenue - expected)
        ) @ design - penalty * coefficients
        step = np.linalg.solve(
            np.einsum("d,di,dj->ij", weights * expected, design, design)
            + np.diag(penalty),
            gradient,
        )
        coefficients += step / max(1, np.abs(step).max())
    return (
        mean_revenue * np.exp(_design_matrix(np.arange(horizon)) @ coefficients)
    ).tolist()


def _recency_weight(day: np.ndarray | Column) -> np.ndarray | Column:
    return 2.0 ** (day / _DAYS_PER_YEAR)


def _design_matrix(days: np.ndarray) -> np.ndarray:
    """Build one row per day with an intercept, one-hot weekday, saturating trend and yearly Fourier terms."""
    angles = (
        2 * np.pi / _DAYS_PER_YEAR * np.outer(days, np.arange(1, _FOURIER_ORDER + 1))
    )
    trend = 2 * np.tanh(days / (2 * _DAYS_PER_YEAR))
    weekdays = np.eye(WEEK_DAYS)[days % WEEK_DAYS]
    return np.column_stack(
        [np.ones(len(days)), weekdays, trend, np.sin(angles), np.cos(angles)]
    )


def revenue_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a four-week daily revenue forecast per hotel, alongside actuals."""
    return forecast_revenue(silver_bookings(spark, data_dir))
