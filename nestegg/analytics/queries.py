"""Dashboard queries, each computed from the raw tables in a dataset directory."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from nestegg.analytics import (
    estimates,
    holdings,
    savers,
    savings_plans,
    statements,
    volumes,
)
from nestegg.dataset import FIRST_MONTH, LAST_FULL_MONTH, LAST_LOAD_DATE, Dataset
from nestegg.tables import RAW_PLANS, RAW_TABLES, RAW_TRANSACTIONS, RAW_USERS


def daily_transaction_volume(spark: SparkSession, folder: str) -> DataFrame:
    """Return transaction counts and naira values for each calendar day."""
    return volumes.compute_daily_volume(Dataset(spark, folder).read(RAW_TRANSACTIONS))


def transaction_volume_cube(spark: SparkSession, folder: str) -> DataFrame:
    """Return transaction counts, user counts and value by month, state and plan type, with all subtotals."""
    return volumes.build_volume_cube(
        *Dataset(spark, folder).read_all(RAW_TRANSACTIONS, RAW_PLANS, RAW_USERS)
    )


def daily_fx_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Return daily exchange rates derived from booked transactions."""
    return volumes.compute_daily_rates(Dataset(spark, folder).read(RAW_TRANSACTIONS))


def user_engagement_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Return each user's plan counts, activity and transaction values as of the last load."""
    return savers.compute_user_engagement(
        *Dataset(spark, folder).read_all(*RAW_TABLES), LAST_LOAD_DATE
    )


def rolling_active_users(spark: SparkSession, folder: str) -> DataFrame:
    """Return exact daily, weekly and monthly active user counts for each day."""
    return savers.count_active_users(
        *Dataset(spark, folder).read_all(RAW_TRANSACTIONS, RAW_PLANS)
    )


def cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Return monthly user retention, with cohorts defined by month of first transaction."""
    return savers.compute_cohort_retention(
        *Dataset(spark, folder).read_all(RAW_TRANSACTIONS, RAW_PLANS)
    )


def activation_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """Count how many of each month's new users open, fund and complete a plan."""
    return savers.compute_conversion_funnel(
        *Dataset(spark, folder).read_all(*RAW_TABLES)
    )


def top_savers_by_state(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top ten users by net savings in each state."""
    return savers.get_top_savers(
        *Dataset(spark, folder).read_all(RAW_TRANSACTIONS, RAW_PLANS, RAW_USERS)
    )


def plan_progress(spark: SparkSession, folder: str) -> DataFrame:
    """Return each plan's progress towards its target and when the target was first reached."""
    return savings_plans.progress(
        *Dataset(spark, folder).read_all(RAW_PLANS, RAW_TRANSACTIONS)
    )


def plan_running_balance(spark: SparkSession, folder: str) -> DataFrame:
    """Return each plan's running naira balance after every transaction."""
    return savings_plans.build_ledger(Dataset(spark, folder).read(RAW_TRANSACTIONS))


def fx_holding_gains(spark: SparkSession, folder: str) -> DataFrame:
    """Return each plan's realised and unrealised FX gains in naira, using FIFO cost basis."""
    return holdings.compute_holding_gains(Dataset(spark, folder).read(RAW_TRANSACTIONS))


def plan_contribution_adherence(spark: SparkSession, folder: str) -> DataFrame:
    """Return each plan's adherence to its contribution schedule through the day before the last load."""
    tables = Dataset(spark, folder).read_all(RAW_PLANS, RAW_TRANSACTIONS)
    return savings_plans.adherence(*tables, through=LAST_LOAD_DATE - timedelta(days=1))


def open_plans_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """Return open plan counts and total target amounts by day and plan type."""
    return savings_plans.open_plans(Dataset(spark, folder).read(RAW_PLANS))


def plan_rollover_chains(spark: SparkSession, folder: str) -> DataFrame:
    """Map each plan to the root of its renewal chain."""
    return savings_plans.find_rollover_chains(Dataset(spark, folder).read(RAW_PLANS))


def user_monthly_statement(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return statements per user and currency for all complete months."""
    dataset = Dataset(spark, folder)
    monthly_statements = statements.build_monthly_statements(
        *dataset.read_all(RAW_TRANSACTIONS, RAW_PLANS), FIRST_MONTH, LAST_FULL_MONTH
    )
    return dataset.warehouse().replace(statements.STATEMENTS, monthly_statements)


def approx_active_users(spark: SparkSession, folder: str) -> DataFrame:
    """Write daily sketches and merge them to estimate active users by month, quarter and year."""
    dataset = Dataset(spark, folder)
    sketches = estimates.daily_user_sketches(
        *dataset.read_all(RAW_TRANSACTIONS, RAW_PLANS)
    )
    return estimates.estimate_users_by_period(
        dataset.warehouse().replace(estimates.DAILY_USER_SKETCHES, sketches)
    )


def approx_amount_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the median and upper percentiles of transaction amounts by currency and side."""
    return estimates.estimate_amount_percentiles(
        Dataset(spark, folder).read(RAW_TRANSACTIONS)
    )


def approx_busiest_plans(spark: SparkSession, folder: str) -> DataFrame:
    """Return plans that account for more than 1% of a month's transactions."""
    return estimates.find_heavy_hitter_plans(
        Dataset(spark, folder).read(RAW_TRANSACTIONS)
    )
