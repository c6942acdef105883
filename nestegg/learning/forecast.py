"""Forecast daily transaction volume."""

from __future__ import annotations

from datetime import date, timedelta

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, to_date

from nestegg.functions.money import is_not_deleted
from nestegg.functions.times import day
from nestegg.operators.frames import create_literal_df

# Half-life of the exponential decay applied to observation weights.
HALF_LIFE_DAYS = 182
# Approximate spacing of the trend's knots, which widens further into the past. The forecast trend is flat.
KNOT_SPACING_DAYS = 91
KNOT_SPACING_GROWTH = 1.2
# Shrink coefficients towards zero. Each penalty is equivalent to that many days with no observed effect.
RIDGE_PENALTIES = {"level": 0.01, "weekday": 0.1, "day_of_month": 2.0}
# Downweight outliers such as outages or promotions: this multiple of the median absolute residual halves the weight.
OUTLIER_THRESHOLD = 3.5
REFIT_ITERATIONS = 8


def forecast_volume(
    transactions: DataFrame, start_date: date, horizon_days: int = 28
) -> DataFrame:
    """Return daily ``actual`` and ``forecast`` counts from ``start_date``, fitting on all earlier dates.

    Counts are aggregated in Spark, so only one row per day is collected to the driver, regardless of table size.
    """
    forecast_dates = [start_date + timedelta(offset) for offset in range(horizon_days)]
    active_txns = transactions.filter(
        is_not_deleted()
        & (col("txn_timestamp") < day(start_date + timedelta(horizon_days)))
    )
    counts = dict(active_txns.groupBy(to_date("txn_timestamp")).count().collect())
    history_dates = (
        start_date - timedelta(days_ago)
        for days_ago in range(
            (start_date - min(counts, default=start_date)).days, 0, -1
        )
    )
    history = {dt: counts.get(dt, 0) for dt in history_dates}
    rows = [
        (dt, counts.get(dt, 0), forecast)
        for dt, forecast in zip(forecast_dates, extrapolate(history, forecast_dates))
    ]
    return create_literal_df(
        transactions.sparkSession,
        {"date_day": "date", "actual": "bigint", "forecast": "double"},
        rows,
    )


def extrapolate(history: dict[date, int], forecast_dates: list[date]) -> list[float]:
    """Forecast counts by robust regression of log counts on trend, weekday and day-of-month effects."""
    if not history:
        return [0.0] * len(forecast_dates)
    dates = [*history, *forecast_dates]
    last_observed = max(history)
    ages = np.array([max((last_observed - dt).days, 0) for dt in dates])
    design, penalty = _build_design_matrix(dates, ages)
    x_train = design[: len(history)]
    x_forecast = design[len(history) :]
    log_counts = np.log1p(list(history.values()))
    recency_weights = 0.5 ** (ages[: len(history)] / HALF_LIFE_DAYS)

    def weighted_median(values: np.ndarray) -> float:
        return np.quantile(values, 0.5, weights=recency_weights, method="inverted_cdf")

    baseline = weighted_median(log_counts)
    weights = recency_weights
    for _ in range(REFIT_ITERATIONS):
        coefficients = np.linalg.solve(
            (x_train.T * weights) @ x_train + penalty,
            (x_train.T * weights) @ (log_counts - baseline),
        )
        abs_residuals = np.abs(log_counts - baseline - x_train @ coefficients)
        weights = recency_weights / (
            1
            + (
                abs_residuals
                / (OUTLIER_THRESHOLD * max(weighted_median(abs_residuals), 1e-3))
            )
            ** 2
        )
    return np.expm1(baseline + x_forecast @ coefficients).clip(min=0).tolist()


def _build_design_matrix(
    dates: list[date], ages: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the design matrix, with one row per date, and the ridge penalty matrix."""
    knot_coords = np.log1p(
        (KNOT_SPACING_GROWTH - 1) * ages / KNOT_SPACING_DAYS
    ) / np.log(KNOT_SPACING_GROWTH)
    blocks = {
        "level": (
            1 - np.abs(knot_coords[:, None] - np.arange(np.ceil(knot_coords.max()) + 1))
        ).clip(min=0),
        "weekday": np.eye(7)[[dt.weekday() for dt in dates]],
        "day_of_month": np.eye(31)[[dt.day - 1 for dt in dates]],
    }
    penalties = np.concatenate(
        [
            np.full(block.shape[1], RIDGE_PENALTIES[name])
            for name, block in blocks.items()
        ]
    )
    return np.hstack(list(blocks.values())), np.diag(penalties)
