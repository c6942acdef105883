"""Reports that depend only on a warehouse's raw tables and can run for any reporting date."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import DataFrame

from nestegg.analytics import (
    estimates,
    holdings,
    savers,
    savings_plans,
    statements,
    volumes,
)
from nestegg.learning import anomalies, forecast
from nestegg.operators.frames import Frames
from nestegg.quality import audit, constraints, profiles, suspects
from nestegg.tables import RAW_TABLES
from nestegg.warehouse import Snapshot


@dataclass(frozen=True)
class RawLayer:
    """The raw tables from a single commit, together with the reporting date."""

    users: DataFrame
    plans: DataFrame
    transactions: DataFrame
    today: date

    @property
    def by_name(self) -> Frames:
        return {
            table.name: df
            for table, df in zip(
                RAW_TABLES, (self.users, self.plans, self.transactions)
            )
        }


def _build_last_month_statements(raw: RawLayer) -> DataFrame:
    last_month_end = raw.today.replace(day=1) - timedelta(days=1)
    return statements.build_monthly_statements(
        raw.transactions, raw.plans, last_month_end, last_month_end
    )


def _compute_adherence_to_date(raw: RawLayer) -> DataFrame:
    return savings_plans.adherence(
        raw.plans, raw.transactions, through=raw.today - timedelta(days=1)
    )


# Each report has the same name and columns as a predefined query.
REPORTS: dict[str, Callable[[RawLayer], DataFrame]] = {
    "activation_funnel": lambda raw: savers.compute_conversion_funnel(
        raw.users, raw.plans, raw.transactions
    ),
    "approx_amount_percentiles": lambda raw: estimates.estimate_amount_percentiles(
        raw.transactions
    ),
    "approx_busiest_plans": lambda raw: estimates.find_heavy_hitter_plans(
        raw.transactions
    ),
    "audit_sample": lambda raw: audit.stratified_sample(raw.transactions),
    "cohort_retention": lambda raw: savers.compute_cohort_retention(
        raw.transactions, raw.plans
    ),
    "daily_fx_rates": lambda raw: volumes.compute_daily_rates(raw.transactions),
    "daily_transaction_volume": lambda raw: volumes.compute_daily_volume(
        raw.transactions
    ),
    "daily_volume_anomalies": lambda raw: suspects.flag_volume_anomalies(
        raw.transactions
    ),
    "daily_volume_forecast": lambda raw: forecast.forecast_volume(
        raw.transactions, raw.today
    ),
    "dq_not_null_failures": lambda raw: constraints.find_missing_values(
        raw.transactions, raw.plans
    ),
    "dq_orphan_keys": lambda raw: constraints.find_orphan_keys(
        raw.transactions, raw.plans, raw.users
    ),
    "dq_unaccepted_values": lambda raw: constraints.find_unaccepted_codes(
        raw.transactions, raw.plans
    ),
    "duplicate_payment_suspects": lambda raw: suspects.find_duplicate_payments(
        raw.transactions
    ),
    "fx_holding_gains": lambda raw: holdings.compute_holding_gains(raw.transactions),
    "fx_rate_outliers": lambda raw: suspects.find_rate_outliers(raw.transactions),
    "load_history": lambda raw: profiles.profile_load_history(raw.by_name),
    "open_plans_by_day": lambda raw: savings_plans.open_plans(raw.plans),
    "plan_contribution_adherence": _compute_adherence_to_date,
    "plan_progress": lambda raw: savings_plans.progress(raw.plans, raw.transactions),
    "plan_rollover_chains": lambda raw: savings_plans.find_rollover_chains(raw.plans),
    "plan_running_balance": lambda raw: savings_plans.build_ledger(raw.transactions),
    "raw_column_profile": lambda raw: profiles.profile_columns(raw.by_name),
    "rolling_active_users": lambda raw: savers.count_active_users(
        raw.transactions, raw.plans
    ),
    "similar_user_groups": lambda raw: suspects.group_similar_users(raw.users),
    "top_savers_by_state": lambda raw: savers.get_top_savers(
        raw.transactions, raw.plans, raw.users
    ),
    "transaction_anomaly_scores": lambda raw: anomalies.rank_transactions(
        raw.transactions, raw.plans
    ),
    "transaction_volume_cube": lambda raw: volumes.build_volume_cube(
        raw.transactions, raw.plans, raw.users
    ),
    "user_engagement_summary": lambda raw: savers.compute_user_engagement(
        raw.users, raw.plans, raw.transactions, raw.today
    ),
    "user_monthly_statement": _build_last_month_statements,
}


def build_report(snapshot: Snapshot, name: str, report_date: date) -> DataFrame:
    """Build the named report. Statements cover the last full month, and the forecast starts on ``report_date``."""
    return REPORTS[name](RawLayer(*map(snapshot.read, RAW_TABLES), report_date))
