"""Derive consumption from cumulative counters.

Raw rows are first aggregated map-side into time buckets. The windows that compute the deltas
therefore process at most 8,784 rows per site and year, regardless of polling frequency.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from meterlake.functions.clock import HOUR, seconds_between
from meterlake.operators.neighbourhood import apply_range_window
from meterlake.operators.ordered import BY_TIME, BY_TIME_ONLY, Axis, with_previous
from meterlake.operators.reshape import max_aggregates


def delta_columns(previous_col: str, columns: Sequence[str]) -> dict[str, Column]:
    """Build ``gap_s`` and ``delta_NAME`` as the current row minus the ``previous_col`` struct."""
    deltas = {
        f"delta_{name}": F.col(name) - F.col(previous_col)[name] for name in columns
    }
    return {"gap_s": seconds_between(F.col(previous_col)["time"], "time"), **deltas}


def with_deltas(
    df: DataFrame, columns: Sequence[str], axis: Axis = BY_TIME
) -> DataFrame:
    """Add the ``previous`` row as a struct, plus ``gap_s`` and ``delta_NAME`` relative to it."""
    return with_previous(df, columns, axis).withColumns(
        delta_columns("previous", columns)
    )


def bucket_counter_max(
    df: DataFrame, counters: Sequence[str], bucket: Column
) -> DataFrame:
    """Return each counter's maximum per site and bucket."""
    return df.groupBy("site_id", bucket).agg(*max_aggregates(counters))


def bucket_counter_min(
    df: DataFrame,
    counters: Sequence[str],
    bucket_cols: Sequence[Column],
    *extra_aggs: Column,
) -> DataFrame:
    """Return ``first_time`` and each counter's minimum, computed independently, per site and bucket."""
    min_aggs = [
        F.min("time").alias("first_time"),
        *(F.min(name).alias(name) for name in counters),
    ]
    return df.groupBy("site_id", *bucket_cols).agg(*min_aggs, *extra_aggs)


def bucket_deltas_backward(
    buckets_df: DataFrame,
    order_col: str,
    outputs: Mapping[str, str],
    keys: Sequence[str] = BY_TIME.keys,
) -> DataFrame:
    """Add the delta from the previous existing bucket for each ``{name: counter}`` in ``outputs``.

    The delta is attributed to the later bucket, including all energy from a preceding outage.
    """
    window = Window.partitionBy(*keys).orderBy(order_col)
    return buckets_df.withColumns(
        {
            name: F.col(counter) - F.lag(counter).over(window)
            for name, counter in outputs.items()
        }
    )


def bucket_deltas_forward(
    buckets_df: DataFrame, outputs: Mapping[str, str]
) -> DataFrame:
    """Add ``gap_s`` and the delta to the next existing bucket for each ``{name: counter}``.

    The delta is attributed to the earlier bucket. Expects the output of ``bucket_counter_min``.
    """
    window = Window.partitionBy("site_id").orderBy("first_time")
    gap = seconds_between("first_time", F.lead("first_time").over(window))
    deltas = {
        name: F.lead(counter).over(window) - F.col(counter)
        for name, counter in outputs.items()
    }
    return buckets_df.withColumns({"gap_s": gap, **deltas})


def is_regular_interval(
    gap: Column, nominal_s: int = HOUR, tolerance_s: int = 5
) -> Column:
    """Check whether a gap is strictly within the tolerance of its nominal length; never null."""
    return F.coalesce(F.abs(gap - nominal_s) < tolerance_s, F.lit(False))


def resample_counter(
    points_df: DataFrame, step_s: int, max_gap_s: int, per: Sequence[str] = ()
) -> DataFrame:
    """Resample ``counter`` to fixed periods, returning the delta ``kwh`` per ``period_start``.

    Values at period boundaries are exact readings or are linearly interpolated between points
    at most ``max_gap_s`` apart. Periods missing a boundary value are dropped. Series are keyed
    by site and the ``per`` columns, and timestamps must be unique within a series.
    """

    def add_period_deltas(df: DataFrame, window: WindowSpec) -> DataFrame:
        time_s = F.unix_seconds("time")
        prev_s = F.col("_then")
        boundary_s = F.col("_mark") * step_s
        counter = F.col("counter")
        prev_counter = F.col("_earlier")
        # Emit the boundaries since the previous point; after an outage, only one exactly at this point.
        first = (
            F.floor(
                F.when(time_s - prev_s <= max_gap_s, prev_s).otherwise(time_s - 1)
                / step_s
            )
            + 1
        )
        last = F.floor(time_s / step_s)
        interpolated = prev_counter + (counter - prev_counter) * (
            boundary_s - prev_s
        ) / (time_s - prev_s)
        boundary_window = window.orderBy("_mark")
        is_adjacent = F.col("_mark") - F.lag("_mark").over(boundary_window) == 1
        return (
            df.withColumns(
                {
                    "_then": F.lag(time_s).over(window),
                    "_earlier": F.lag(counter).over(window),
                }
            )
            .withColumn(
                "_mark", F.explode(F.when(first <= last, F.sequence(first, last)))
            )
            .withColumn(
                "_at_mark",
                F.when(boundary_s == time_s, counter).otherwise(interpolated),
            )
            .withColumn(
                "kwh",
                F.when(
                    is_adjacent,
                    F.col("_at_mark") - F.lag("_at_mark").over(boundary_window),
                ),
            )
        )

    # Look back two gaps: a period's start may be interpolated one gap earlier than its end.
    periods_df = apply_range_window(
        points_df, 2 * max_gap_s + step_s, 0, add_period_deltas, BY_TIME_ONLY.per(*per)
    )
    period_start = F.timestamp_seconds((F.col("_mark") - 1) * step_s)
    valid_df = periods_df.filter(F.col("kwh").isNotNull())
    return valid_df.select("site_id", *per, period_start.alias("period_start"), "kwh")
