"""Downsample a series to a piecewise linear approximation within a tolerance."""

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterlake.functions.clock import utc_date


def downsample_by_day(
    df: DataFrame, keys: Sequence[str], value_col: str, tolerance: float
) -> DataFrame:
    """Drop points that lie within ``tolerance`` of the line between their retained neighbours.

    Each UTC day is downsampled independently and retains its endpoints. Timestamps must be unique
    whole seconds, so a day has at most 86,400 points. Each segment is greedily extended to its
    farthest valid endpoint, so no retained point is redundant.
    """
    # Sensor values are quantized in binary steps, so points often lie exactly at the tolerance.
    # Add an epsilon so that floating-point rounding does not determine whether they are dropped.
    tolerance += 1e-10

    def find_segment_end(times: np.ndarray, values: np.ndarray, start: int) -> int:
        # Each intermediate point narrows the range of feasible slopes for a longer segment.
        look_ahead = 64
        while True:
            stop = start + 1 + look_ahead
            dt = times[start + 1 : stop] - times[start]
            dy = values[start + 1 : stop] - values[start]
            min_slopes = np.maximum.accumulate((dy - tolerance) / dt)
            max_slopes = np.minimum.accumulate((dy + tolerance) / dt)
            if stop >= len(times) or min_slopes[-1] > max_slopes[-1]:
                is_feasible = (min_slopes <= dy / dt) & (dy / dt <= max_slopes)
                return start + 1 + int(np.flatnonzero(is_feasible)[-1])
            look_ahead *= 4

    def select_indexes(times: np.ndarray, values: np.ndarray) -> list[int]:
        indexes = [0]
        while indexes[-1] < len(times) - 1:
            indexes.append(find_segment_end(times, values, indexes[-1]))
        return indexes

    @F.pandas_udf("array<int>")
    def select_indexes_udf(times: pd.Series, values: pd.Series) -> pd.Series:
        return pd.Series(map(select_indexes, times, values), dtype=object)

    point = F.struct(
        F.unix_micros("time").alias("micros"), F.col(value_col).alias("value")
    )
    daily_df = df.groupBy(*keys, utc_date("time")).agg(
        F.sort_array(F.collect_list(point)).alias("_points")
    )
    indexed_df = daily_df.withColumn(
        "_indexes", select_indexes_udf("_points.micros", "_points.value")
    )
    downsampled_df = indexed_df.select(
        *keys, F.inline(F.transform("_indexes", lambda i: F.col("_points")[i]))
    )
    return downsampled_df.select(
        *keys,
        F.timestamp_micros("micros").alias("time"),
        F.col("value").alias(value_col)
    )
