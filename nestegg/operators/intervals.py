"""Daily aggregates over date intervals."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    date_add,
    date_sub,
    explode,
    greatest,
    inline,
    lead,
    least,
    lit,
    sequence,
    struct,
    when,
)

from nestegg.functions.times import CALENDAR_END, CALENDAR_START, day
from nestegg.operators.frames import alias_columns


def aggregate_intervals_by_day(
    intervals: DataFrame, keys: Sequence[str], weight_columns: Sequence[str] = ()
) -> DataFrame:
    """Count ``open`` and ``starting`` intervals and sum weights per key and covered calendar ``date_day``.

    An interval runs from ``first_day`` through ``last_day``, and is open-ended if ``last_day`` is null. Each one
    emits a start event and an end event (on the day after it ends), so the cost is independent of its length
    and the size of each key's running-sum window is bounded by the calendar.
    """
    start_date = greatest("first_day", day(CALENDAR_START))
    end_date = least("last_day", day(CALENDAR_END))
    start_event = struct(
        *alias_columns(
            step_day=start_date, sign=lit(1), starts=start_date == col("first_day")
        )
    )
    end_event = struct(
        *alias_columns(step_day=date_add(end_date, 1), sign=lit(-1), starts=lit(False))
    )
    deltas = (
        intervals.filter(col("first_day").isNotNull() & (start_date <= end_date))
        .select(*keys, *weight_columns, inline(array(start_event, end_event)))
        .groupBy(*keys, "step_day")
        .agg(
            *alias_columns(open=F.sum("sign"), starting=count_if("starts")),
            *(
                F.sum(when(col("sign") > 0, col(name)).otherwise(-col(name))).alias(
                    name
                )
                for name in weight_columns
            ),
        )
    )
    window = Window.partitionBy(*keys).orderBy("step_day")
    running_sums = {
        name: F.sum(name).over(window) for name in ("open", *weight_columns)
    }
    totals = deltas.withColumns(
        {**running_sums, "next_step": lead("step_day").over(window)}
    ).filter(col("open") > 0)
    daily_totals = totals.withColumn(
        "date_day", explode(sequence("step_day", date_sub("next_step", 1)))
    )
    starting_count = when(
        col("date_day") == col("step_day"), col("starting")
    ).otherwise(0)
    return daily_totals.select(
        *keys, "date_day", "open", starting_count.alias("starting"), *weight_columns
    )
