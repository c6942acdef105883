"""Rank transactions for review by amount, rate and timing anomaly scores.

Each of the three scores approximates a z-score. A plan's baseline is estimated from its other
transactions with the same currency and side. The fewer it has, the more the baseline shrinks towards
the owner's other plans, and then towards the global baseline. The baselines are computed from sums, so
the cost is linear in row count even for the largest plan.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    datediff,
    desc,
    floor,
    get,
    greatest,
    hour,
    lit,
    log,
    log1p,
    nullif,
    rint,
    sqrt,
    struct,
    to_date,
    try_divide,
    when,
)

from nestegg.functions.money import currency, is_not_deleted, coalesce_zero, side
from nestegg.models.staging import get_plan_owners
from nestegg.operators.frames import alias_columns
from nestegg.operators.joins import lookup_join
from nestegg.operators.windows import with_row_number
from nestegg.quality.suspects import with_median_rate
from nestegg.session import materialize, materialize_if_large

# Weight of the parent group's prior, as a pseudo-count of transactions.
PRIOR_TRANSACTIONS = 3
# Minimum standard deviation of log amounts, so tiny changes to a fixed instalment are not flagged as anomalies.
MIN_AMOUNT_SPREAD = 0.25
TYPICAL_RATE_DEVIATION = 0.05
TIME_OF_DAY_BUCKETS = 6

_TRANSACTION_TYPE_COLUMNS = ("currency", "side")
_AMOUNT_STAT_COLUMNS = ("sized", "size_sum", "size_squares")
_TIME_BUCKET_COLUMNS = tuple(
    f"in_part_{bucket}" for bucket in range(TIME_OF_DAY_BUCKETS)
)
_STAT_COLUMNS = (*_AMOUNT_STAT_COLUMNS, "timed", *_TIME_BUCKET_COLUMNS)

GroupStats = Mapping[str, Column]


def rank_transactions(transactions: DataFrame, plans: DataFrame) -> DataFrame:
    """Return non-deleted transactions with three component scores, a combined score and a rank.

    ``position`` ranks the most anomalous first. Missing values score 0, and negative amounts are treated as zero.
    """
    amount = col("amount")
    timestamp = col("txn_timestamp")
    active_txns = transactions.filter(is_not_deleted()).select(
        "txn_id",
        "rate",
        *alias_columns(
            plan_id=_coalesce_empty(col("plan_id")),
            currency=_coalesce_empty(currency()),
            side=_coalesce_empty(side()),
        ),
        *alias_columns(
            size=log1p(when(amount < 0, 0).otherwise(amount)),
            transaction_date=to_date(timestamp),
        ),
        floor(hour(timestamp) * TIME_OF_DAY_BUCKETS / 24).cast("int").alias("part"),
    )
    enriched_df = lookup_join(
        with_median_rate(active_txns, active_txns),
        _build_plan_profiles(active_txns, plans),
        "plan_id",
        *_TRANSACTION_TYPE_COLUMNS,
    )
    score_exprs = {
        "amount": _amount_score(),
        "rate": _rate_score(),
        "timing": _timing_score(),
    }
    scored_df = enriched_df.select(
        "txn_id",
        nullif("plan_id", lit("")).alias("plan_id"),
        "user_id",
        *(
            coalesce_zero(score, "double").alias(f"{reason}_score")
            for reason, score in score_exprs.items()
        ),
    )
    scores = {reason: col(f"{reason}_score") for reason in score_exprs}
    max_score = greatest(*scores.values())
    summary_columns = {
        # Round to six decimals so floating-point summation order does not affect how ties are ranked.
        "anomaly_score": rint(
            sqrt(sum(score * score for score in scores.values())) * 1e6
        )
        / 1e6,
        "main_reason": coalesce(
            *(when(score == max_score, reason) for reason, score in scores.items())
        ),
    }
    result_df = materialize(scored_df.withColumns(summary_columns), "anomaly-scores")
    return with_row_number(result_df, [desc("anomaly_score"), "txn_id"], "position")


def _coalesce_empty(column: Column) -> Column:
    return coalesce(column, lit(""))


def _build_plan_profiles(active_txns: DataFrame, plans: DataFrame) -> DataFrame:
    """Return the owner, term, amount statistics, priors and time-of-day shares per plan and transaction type."""
    plan_stats, owner_stats, global_stats = (
        {name: coalesce_zero(col(level)[name], "double") for name in _STAT_COLUMNS}
        for level in ("plan", "owner", "everybody")
    )
    other_plan_stats = {
        name: greatest(owner_stats[name] - plan_stats[name], lit(0))
        for name in _STAT_COLUMNS
    }
    global_prior = _smoothed_mean_and_variance(
        global_stats,
        global_stats["size_sum"] / greatest(global_stats["sized"], lit(1)),
        lit(1),
    )
    mean, variance = _smoothed_mean_and_variance(other_plan_stats, *global_prior)

    def estimate_share(bucket_col: str) -> Column:
        """Return the smoothed leave-one-out share of the plan's transactions in a time-of-day bucket."""
        prior = lit(1 / TIME_OF_DAY_BUCKETS)
        for stats in (global_stats, other_plan_stats):
            prior = _shrink_to_prior(stats[bucket_col], stats["timed"], prior)
        return _shrink_to_prior(
            plan_stats[bucket_col] - 1, plan_stats["timed"] - 1, prior
        )

    profiles = _aggregate_stats_by_level(active_txns, plans).select(
        "plan_id",
        *_TRANSACTION_TYPE_COLUMNS,
        "user_id",
        "start_date",
        "end_date",
        *(plan_stats[name].alias(name) for name in _AMOUNT_STAT_COLUMNS),
        *alias_columns(
            prior_mean=mean,
            prior_variance=variance,
            shares=array(*map(estimate_share, _TIME_BUCKET_COLUMNS)),
        ),
    )
    return materialize(profiles, "habits")


def _aggregate_stats_by_level(active_txns: DataFrame, plans: DataFrame) -> DataFrame:
    """Aggregate ``_STAT_COLUMNS`` at plan, owner and global level for each plan and transaction type."""
    log_amount = col("size")
    time_bucket = col("part")
    agg_exprs = [
        F.count(log_amount),
        F.sum(log_amount),
        F.sum(log_amount * log_amount),
        F.count(time_bucket),
    ]
    agg_exprs += [
        count_if(time_bucket == bucket) for bucket in range(TIME_OF_DAY_BUCKETS)
    ]
    by_plan = active_txns.groupBy("plan_id", *_TRANSACTION_TYPE_COLUMNS).agg(
        struct(*alias_columns(**dict(zip(_STAT_COLUMNS, agg_exprs)))).alias("plan")
    )
    plan_owners = get_plan_owners(plans, "start_date", "end_date")
    stats_df = by_plan = materialize(
        by_plan.join(plan_owners, "plan_id", "left"), "plan-sums"
    )
    totals = struct(*(F.sum(col("plan")[name]).alias(name) for name in _STAT_COLUMNS))
    for level, keys in {
        "owner": ("user_id", *_TRANSACTION_TYPE_COLUMNS),
        "everybody": _TRANSACTION_TYPE_COLUMNS,
    }.items():
        stats_df = lookup_join(
            stats_df,
            materialize_if_large(
                by_plan.groupBy(*keys).agg(totals.alias(level)), "group-sums"
            ),
            *keys,
        )
    return stats_df


def _shrink_to_prior(observed_sum: Column, count: Column, prior: Column) -> Column:
    return (observed_sum + PRIOR_TRANSACTIONS * prior) / (count + PRIOR_TRANSACTIONS)


def _smoothed_mean_and_variance(
    stats: GroupStats, prior_mean: Column, prior_variance: Column
) -> tuple[Column, Column]:
    """Return the mean and variance of a group's log amounts, shrunk towards the priors."""
    count, total, sum_squares = (stats[name] for name in _AMOUNT_STAT_COLUMNS)
    squared_deviations = sum_squares - total * total / greatest(count, lit(1))
    return _shrink_to_prior(total, count, prior_mean), _shrink_to_prior(
        squared_deviations, greatest(count - 1, lit(0)), prior_variance
    )


def _amount_score() -> Column:
    """Return the log amount's leave-one-out z-score, so a transaction cannot bias its own plan's baseline."""
    log_amount = col("size")
    leave_one_out_stats = {
        name: col(name) - contribution
        for name, contribution in zip(
            _AMOUNT_STAT_COLUMNS, (1, log_amount, log_amount * log_amount)
        )
    }
    mean, variance = _smoothed_mean_and_variance(
        leave_one_out_stats, col("prior_mean"), col("prior_variance")
    )
    return F.abs(log_amount - mean) / sqrt(
        greatest(variance, lit(MIN_AMOUNT_SPREAD**2))
    )


def _rate_score() -> Column:
    rate = col("rate").cast("double")
    median = col("median_rate").cast("double")
    return (
        try_divide(F.abs(rate - median), greatest(F.abs(rate), F.abs(median)))
        / TYPICAL_RATE_DEVIATION
    )


def _timing_score() -> Column:
    """Score how rare the time of day is and how far the date falls outside the plan's term."""
    rarity = greatest(-2 * log(get("shares", "part") * TIME_OF_DAY_BUCKETS), lit(0))
    days_early = datediff("start_date", "transaction_date")
    days_late = datediff("transaction_date", "end_date")
    return sqrt(rarity + log1p(greatest(days_early, days_late, lit(0))) ** 2)
