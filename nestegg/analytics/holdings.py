"""Naira gains on each plan's foreign currency holdings, using FIFO cost basis.

Sales are never matched to individual lots. Under FIFO, the units sold are always the first N purchased,
so running sums are enough to identify them. This lets a plan of any size be processed in parallel
slices.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    datediff,
    greatest,
    least,
    lit,
    to_date,
    when,
)

from nestegg.functions.money import (
    AMOUNT_TOTAL_TYPE,
    FOREIGN_CURRENCIES,
    SIDES,
    VALUE_TOTAL_TYPE,
    currency,
    is_not_deleted,
    side,
    sum_or_zero,
)
from nestegg.operators.frames import alias_columns, all_not_null
from nestegg.operators.windows import (
    SlicedWindow,
    group_min,
    group_sum,
    lower_median,
    running_min,
    running_sum,
)

CLOSING_DAYS = 7
# Precision is high enough for any holding, but low enough to multiply by a rate without rounding.
_UNITS_TYPE = "decimal(26,2)"


def compute_holding_gains(transactions: DataFrame) -> DataFrame:
    """Compute units held, cost basis, and realised and unrealised gains per plan and foreign currency.

    Units sold in excess of the holding are reported as ``uncovered_amount`` and never offset against later purchases.
    """
    is_trade = (
        currency().isin(*FOREIGN_CURRENCIES)
        & side().isin(*SIDES)
        & (col("amount") > 0)
        & (col("rate") > 0)
    )
    signed_units = when(side() == "buy", col("amount")).otherwise(-col("amount"))
    trades = transactions.filter(
        is_not_deleted() & all_not_null("plan_id", "txn_timestamp") & is_trade
    ).select(
        "plan_id",
        "txn_timestamp",
        "txn_id",
        "rate",
        *alias_columns(currency=currency(), units=signed_units),
    )
    rate, held_units = col("rate"), col("held")
    # Realised gain is the proceeds of covered sales minus the cost of purchased units no longer held.
    realised_gain = (held_units - col("units") - col("uncovered")).cast(
        _UNITS_TYPE
    ) * rate
    holdings = (
        _with_held_and_uncovered_units(trades)
        .groupBy("plan_id", "currency")
        .agg(
            *alias_columns(
                held_amount=sum_or_zero(held_units, AMOUNT_TOTAL_TYPE),
                held_cost=sum_or_zero(held_units * rate),
            ),
            *alias_columns(
                uncovered_amount=sum_or_zero("uncovered", AMOUNT_TOTAL_TYPE),
                realised_gain=sum_or_zero(realised_gain),
            ),
        )
    )
    unrealised_gain = col("held_amount").cast(_UNITS_TYPE) * col("closing_rate") - col(
        "held_cost"
    )
    with_rates = holdings.join(
        broadcast(_compute_closing_rates(trades)), "currency"
    ).select(*holdings.columns, "closing_rate")
    return with_rates.withColumn(
        "unrealised_gain", unrealised_gain.cast(VALUE_TOTAL_TYPE)
    )


def _with_held_and_uncovered_units(trades: DataFrame) -> DataFrame:
    """Add ``held`` (a purchase's units remaining after all trades) and ``uncovered`` (a sale's oversold units).

    Uncovered units are the amount by which a sale takes the net position below its previous running minimum.
    """
    units, net_position = col("units"), col("net")
    bought_units = greatest(units, lit(0))
    window = SlicedWindow(trades, ["plan_id", "currency"], ["txn_timestamp", "txn_id"])
    with_totals = window.scan(
        trades,
        net=running_sum(units),
        bought=running_sum(bought_units),
        sold=group_sum(bought_units - units),
    )
    with_minimums = window.scan(
        window.rescannable(with_totals),
        low_before=running_min(net_position - units),
        lowest=group_min(net_position),
    )
    consumed_units = col("sold") - _clamp_to_zero(-col("lowest"))
    held_units = _clamp_to_zero(least(bought_units, col("bought") - consumed_units))
    return with_minimums.withColumns(
        {
            "held": held_units,
            "uncovered": _clamp_to_zero(col("low_before") - net_position),
        }
    )


def _compute_closing_rates(trades: DataFrame) -> DataFrame:
    """Compute each currency's lower median rate over the ``CLOSING_DAYS`` days ending on its last trade date.

    There are few foreign currencies, so the result is small enough to broadcast.
    """
    trade_date = to_date("txn_timestamp")
    last_dates = trades.groupBy("currency").agg(F.max(trade_date).alias("last_date"))
    recent_trades = trades.join(broadcast(last_dates), "currency").filter(
        datediff("last_date", trade_date) < CLOSING_DAYS
    )
    return lower_median(recent_trades, ["currency"], "rate").withColumnRenamed(
        "rate", "closing_rate"
    )


def _clamp_to_zero(units: Column) -> Column:
    return greatest(units, lit(0)).cast(_UNITS_TYPE)
