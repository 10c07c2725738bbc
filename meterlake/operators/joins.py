"""Skew-tolerant joins: salted lookup, as-of and nearest-timestamp."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, WindowSpec
from pyspark.sql import functions as F

from meterlake.operators.neighbourhood import apply_range_window
from meterlake.operators.ordered import (
    BY_TIME,
    BY_TIME_ONLY,
    Axis,
    previous_non_null,
    next_non_null,
    with_preceding_max,
)

DEFAULT_SALT_BUCKETS = 8


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    salt_by: str = "time",
    salt_buckets: int = DEFAULT_SALT_BUCKETS,
) -> DataFrame:
    """Run a salted inner, left, semi or anti join with a lookup table that grows with the fleet.

    Spark broadcasts the lookup while it is small enough. Above that size, salting spreads a
    hot key over several tasks. It also gives each side its own shuffle, which adaptive query
    execution needs in order to split any remaining skewed partitions.
    """
    salted_df = df.withColumn("_salt", F.pmod(F.hash(salt_by), F.lit(salt_buckets)))
    replicated_df = lookup_df.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), F.lit(salt_buckets - 1)))
    )
    return salted_df.join(replicated_df, [*on, "_salt"], how).drop("_salt")


def asof_join(
    left_df: DataFrame, right_df: DataFrame, output_col: str, axis: Axis = BY_TIME
) -> DataFrame:
    """Add to each left row the latest strictly earlier right row in its series, as a struct.

    Both sides are unioned and sorted, which avoids a range join and allows unbounded lookback.
    """
    payload_cols = [
        column for column in right_df.columns if column not in (*axis.keys, *axis.order)
    ]
    packed_df = right_df.select(
        *axis.keys, *axis.order, F.struct(*axis.order, *payload_cols).alias("_fact")
    )
    combined_df = left_df.unionByName(packed_df, allowMissingColumns=True)
    combined_df = combined_df.withColumn("_is_fact", F.col("_fact").isNotNull())
    left_first_axis = replace(axis, order=(*axis.order, "_is_fact"))
    matched_df = with_preceding_max(
        combined_df, output_col, F.col("_fact"), left_first_axis
    )
    return matched_df.filter(~F.col("_is_fact")).select(*left_df.columns, output_col)


def nearest_join(
    left_df: DataFrame,
    right_df: DataFrame,
    output_col: str,
    tolerance_s: int,
    axis: Axis = BY_TIME_ONLY,
) -> DataFrame:
    """Add to each left row the right row nearest in ``time``, as a struct; null beyond the tolerance.

    Ties resolve to the earlier row. ``right_df`` must have unique timestamps within a series.
    """
    right_struct = F.struct(
        *(column for column in right_df.columns if column not in axis.keys)
    )
    packed_df = right_df.select(*axis.keys, "time", right_struct.alias("_fact"))
    tolerance_us = tolerance_s * 1_000_000

    def add_nearest_match(df: DataFrame, window: WindowSpec) -> DataFrame:
        prev_gap_us = F.unix_micros("time") - F.unix_micros("_before.time")
        next_gap_us = F.unix_micros("_after.time") - F.unix_micros("time")
        prev_match = F.when(
            prev_gap_us <= F.least(next_gap_us, F.lit(tolerance_us)), F.col("_before")
        )
        neighbours = {
            "_before": previous_non_null("_fact", window),
            "_after": next_non_null("_fact", window),
        }
        nearest = prev_match.when(next_gap_us <= tolerance_us, F.col("_after"))
        return df.withColumns(neighbours).withColumn(output_col, nearest)

    combined_df = left_df.unionByName(packed_df, allowMissingColumns=True)
    matched_df = apply_range_window(
        combined_df, tolerance_s, tolerance_s, add_nearest_match, axis
    )
    return matched_df.filter(F.col("_fact").isNull()).select(
        *left_df.columns, output_col
    )
