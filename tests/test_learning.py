"""Tests that the ML models beat their baselines on held-out data without data leakage."""

from __future__ import annotations

import math
from datetime import date, timedelta
from decimal import Decimal

import numpy as np
import pandas as pd
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql.functions import col, datediff, lit, md5, to_date, when

from nestegg.dataset import Dataset
from nestegg.functions.money import is_not_deleted
from nestegg.learning import anomalies, cancellation, forecast, lapse, segments
from nestegg.learning.classifier import with_probability
from nestegg.tables import RAW_PLANS, RAW_TRANSACTIONS
from tests.rows import (
    create_table_df,
    collect_by_key,
    may,
    payment,
    plan,
    collect_records,
)

CUTOFF = date(2025, 5, 1)


@pytest.fixture(scope="module")
def usual(spark, data_dir):
    return Dataset(spark, data_dir / "sf0.1").read_all(RAW_TRANSACTIONS, RAW_PLANS)


@pytest.fixture(scope="module")
def odd(spark, odd_folder):
    return Dataset(spark, odd_folder).read_all(RAW_TRANSACTIONS, RAW_PLANS)


def area_under_roc(scores: pd.Series, labels: pd.Series) -> float:
    is_positive = labels.astype(bool)
    positives = is_positive.sum()
    negatives = (~is_positive).sum()
    return (scores.rank()[is_positive].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


def filter_before_cutoff(transactions):
    return transactions.filter(col("txn_timestamp") < may(1))


def test_cancellation_model_meets_holdout_auc_and_reproduces_scores_after_reload(
    usual, tmp_path
):
    transactions, plans = usual
    scores, metrics = cancellation.score_plans(
        plans, transactions, str(tmp_path / "model")
    )
    held_out = scores.filter(col("role") == "test").toArrow().to_pandas()
    auc = area_under_roc(held_out.cancel_probability, held_out.cancelled)
    assert auc >= 0.62
    assert (metrics.examples, metrics.area_under_roc) == (
        len(held_out),
        pytest.approx(auc, abs=0.005),
    )
    model = PipelineModel.load(str(tmp_path / "model"))
    rescored_df = with_probability(
        model, cancellation.plan_examples(plans, transactions), "again"
    )
    assert collect_by_key(rescored_df, "plan_id", "again") == pytest.approx(
        collect_by_key(scores, "plan_id", "cancel_probability")
    )


def test_cancellation_scores_ignore_holdout_labels_and_later_transactions(
    odd, tmp_path
):
    transactions, plans = odd
    scores, _ = cancellation.score_plans(plans, transactions, str(tmp_path / "first"))
    is_held_out = md5("plan_id") < "4"
    masked_timestamps = dict.fromkeys(
        ["updated_at", "deleted_at", "extracted_at"], lit(may(1))
    )
    masked_plans = plans.withColumns(
        {"status": when(~is_held_out, col("status")), **masked_timestamps}
    )
    age_days = datediff(to_date("txn_timestamp"), "start_date")
    early_txns = transactions.join(
        plans.select("plan_id", "start_date"), "plan_id"
    ).filter(age_days.between(0, 29))
    rescored_df, _ = cancellation.score_plans(
        masked_plans, early_txns.drop("start_date"), str(tmp_path / "second")
    )
    expected = collect_by_key(scores, "plan_id", "cancel_probability")
    assert collect_by_key(
        rescored_df, "plan_id", "cancel_probability"
    ) == pytest.approx(expected, abs=1e-6)
    assert len(expected) == plans.dropna(subset="start_date").count() and all(
        0 < p < 1 for p in expected.values()
    )


def test_lapse_model_beats_recency_baseline(usual, tmp_path):
    savers = (
        lapse.score_savers(*usual, CUTOFF, str(tmp_path / "model"))
        .toArrow()
        .to_pandas()
    )
    baseline_auc = area_under_roc(savers.days_since_last, savers.lapsed)
    assert (
        area_under_roc(savers.lapse_probability, savers.lapsed) >= baseline_auc + 0.01
    )
    assert PipelineModel.load(str(tmp_path / "model")).stages


def test_lapse_scores_ignore_data_after_cutoff(odd, tmp_path):
    transactions, plans = odd
    scores = lapse.score_savers(transactions, plans, CUTOFF, str(tmp_path / "first"))
    plan_columns = ["product_type", "frequency", "start_date", "end_date"]
    masked_plans = plans.withColumns(
        {name: when(col("start_date") < CUTOFF, col(name)) for name in plan_columns}
    )
    rescored_df = lapse.score_savers(
        filter_before_cutoff(transactions),
        masked_plans,
        CUTOFF,
        str(tmp_path / "second"),
    )
    expected = collect_by_key(scores, "user_id", "lapse_probability")
    assert collect_by_key(rescored_df, "user_id", "lapse_probability") == pytest.approx(
        expected, abs=1e-6
    )


def test_lapse_examples_respect_activity_and_label_window_boundaries(spark):
    times_by_user = {
        "stays": [may(1, seconds=-1), may(31, seconds=-1)],
        "lapses": [may(-89), may(31)],
        "long gone": [may(-89, seconds=-1), may(2)],
        "newcomer": [may(1)],
    }
    payments = [
        payment(f"{name} {ts}", ts, plan_id=name)
        for name in times_by_user
        for ts in times_by_user[name]
    ]
    plans = create_table_df(
        spark, RAW_PLANS, [plan(name, name) for name in times_by_user]
    )
    examples = lapse.saver_examples(
        create_table_df(spark, RAW_TRANSACTIONS, payments), plans, CUTOFF
    )
    latest_df = examples.filter(col("cutoff") == CUTOFF)
    assert collect_by_key(latest_df, "user_id", "days_since_last", "lapsed") == {
        "stays": (1, False),
        "lapses": (90, True),
    }


def test_lapse_examples_include_oldest_transactions(spark):
    payments = create_table_df(spark, RAW_TRANSACTIONS, [payment("t1", may(-3_000))])
    examples = lapse.saver_examples(
        payments, create_table_df(spark, RAW_PLANS, [plan("p1")]), CUTOFF
    )
    assert collect_by_key(examples, "days_since_last", "lapsed") == {
        1: True,
        31: True,
        61: True,
    }


def test_segments_have_low_inertia_and_match_nearest_stored_centroid(warehouse, usual):
    savers = (
        segments.segment_savers(warehouse, segments.saver_behaviour(*usual))
        .toArrow()
        .to_pandas()
    )
    features = savers[list(segments.FEATURES)]
    scaled = (features - features.mean()) / features.std(ddof=0)
    inertia = (
        ((scaled - scaled.groupby(savers.segment).transform("mean")) ** 2).sum().sum()
    )
    assert (
        set(savers.segment) == set(range(5))
        and inertia <= 0.45 * (scaled**2).sum().sum()
    )
    distances = np.zeros((len(savers), 5))
    for centroid in collect_records(warehouse.read(segments.SEGMENT_CENTRES)):
        scaled_feature = (features[centroid["feature"]] - centroid["mean"]) / centroid[
            "deviation"
        ]
        distances[:, centroid["segment"]] += (
            scaled_feature - centroid["scaled_centre"]
        ) ** 2
    assert distances.argmin(axis=1).tolist() == savers.segment.tolist()


def test_saver_behaviour_aggregates_non_deleted_transactions(spark):
    payments = [
        payment("t1", amount=Decimal(-3), currency="usd", rate=Decimal(2)),
        payment("t2", side="SELL", plan_id="p2"),
        payment("t3", rate=None, side="sell ", currency=" USD"),
        payment("t4", None, side=None, currency="EUR"),
        payment("deleted", deleted_at=may(2)),
        payment("ownerless", plan_id="p3"),
    ]
    plans = create_table_df(
        spark, RAW_PLANS, [plan("p1"), plan("p2", deleted_at=may(2)), plan("p3", None)]
    )
    behaviour = segments.saver_behaviour(
        create_table_df(spark, RAW_TRANSACTIONS, payments), plans
    )
    expected = pytest.approx((math.log(5), math.log(27), 0.25, 0.5))
    assert collect_by_key(behaviour, "user_id", *segments.FEATURES) == {"u1": expected}


def test_forecast_beats_trailing_mean_without_leakage(usual):
    transactions, _ = usual
    daily = forecast.forecast_volume(transactions, CUTOFF).toArrow().to_pandas()
    counts = dict(
        transactions.filter(is_not_deleted())
        .groupBy(to_date("txn_timestamp"))
        .count()
        .collect()
    )
    baseline = sum(counts.get(CUTOFF - timedelta(lag), 0) for lag in range(1, 29)) / 28
    assert daily.actual.tolist() == [
        counts.get(CUTOFF + timedelta(offset), 0) for offset in range(28)
    ]
    assert (daily.forecast - daily.actual).abs().mean() <= 0.75 * (
        daily.actual - baseline
    ).abs().mean()
    history_only_forecast = forecast.forecast_volume(
        filter_before_cutoff(transactions), CUTOFF
    )
    assert [
        row.forecast for row in history_only_forecast.collect()
    ] == daily.forecast.tolist()


def test_forecast_learns_weekly_seasonality_despite_outage():
    def seasonal_count(day: date) -> int:
        return 400 if day.weekday() > 4 else 1_000

    history = {
        day: seasonal_count(day)
        for day in (CUTOFF - timedelta(lag) for lag in range(200, 0, -1))
    }
    forecast_dates = [CUTOFF + timedelta(offset) for offset in range(28)]
    predicted = forecast.extrapolate(
        history | {CUTOFF - timedelta(3): 0}, forecast_dates
    )
    assert predicted == pytest.approx(
        list(map(seasonal_count, forecast_dates)), rel=0.02
    )
    assert forecast.extrapolate({}, forecast_dates) == [0] * 28


def test_forecast_uses_old_history_but_is_robust_to_leading_zero_counts():
    history = {CUTOFF - timedelta(lag): 1_000 for lag in range(800, 0, -1)}
    (baseline,) = forecast.extrapolate(history, [CUTOFF])
    assert (
        forecast.extrapolate(history | {CUTOFF - timedelta(700): 1_001}, [CUTOFF])[0]
        > baseline
    )
    leading_zeros = {CUTOFF - timedelta(lag): 0 for lag in range(20_000, 800, -1)}
    assert forecast.extrapolate(leading_zeros | history, [CUTOFF]) == pytest.approx(
        [baseline], rel=0.01
    )


def test_per_plan_outliers_rank_first_by_anomaly_score(any_session):
    amounts = {"small": Decimal(10), "large": Decimal(5_000)}
    inliers = [
        payment(
            f"{name} {day} {minute}",
            may(day, hours=9, minutes=minute),
            plan_id=name,
            amount=amount,
        )
        for name, amount in amounts.items()
        for day in range(1, 29)
        for minute in range(3)
    ]
    outliers = [
        payment("amount", may(5, hours=9), plan_id="small", amount=amounts["large"]),
        payment("rate", may(6, hours=9), plan_id="small", rate=Decimal(100)),
        payment("timing", may(7, hours=2), plan_id="small"),
    ]
    transactions = create_table_df(
        any_session, RAW_TRANSACTIONS, [*inliers, *outliers, {"txn_id": "blank"}]
    )
    plans = create_table_df(
        any_session, RAW_PLANS, [plan(name, name) for name in amounts]
    )
    ranked = collect_records(
        anomalies.rank_transactions(transactions, plans).orderBy("position")
    )
    assert [row["position"] for row in ranked] == list(range(1, len(inliers) + 5))
    assert all(
        row["txn_id"] == row["main_reason"] and row["anomaly_score"] > 3
        for row in ranked[:3]
    )
    assert all(0 <= row["anomaly_score"] < 1 for row in ranked[3:])
