"""Bounded window operations on series that are too large for a single task.

Each series is partitioned into time tiles that are processed independently. Rows near a tile
boundary are either replicated into the adjacent tile as context or reprocessed in a second pass.
"""

from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from meterlake.functions.clock import DAY, seconds_between
from meterlake.operators.ordered import BY_TIME, Axis

WEEK = 7 * DAY

WindowTransform = Callable[[DataFrame, WindowSpec], DataFrame]


def apply_range_window(
    df: DataFrame,
    before_s: int,
    after_s: int,
    transform: WindowTransform,
    axis: Axis = BY_TIME,
) -> DataFrame:
    """Apply ``transform(df, window)`` with the given seconds of context before and after each row.

    The window uses the axis's keys and ordering. The transform must pass through unknown columns.
    """
    time_s = F.unix_seconds("time")
    tiles = F.sequence(
        F.floor((time_s - after_s) / DAY), F.floor((time_s + before_s) / DAY)
    )
    tiled_df = df.select(
        "*", F.floor(time_s / DAY).alias("_home"), F.explode(tiles).alias("_tile")
    )
    result_df = transform(
        tiled_df, Window.partitionBy(*axis.keys, "_tile").orderBy(*axis.order)
    )
    return result_df.where(F.col("_tile") == F.col("_home")).drop("_tile", "_home")


def with_recent_previous(
    df: DataFrame, columns: Sequence[str], max_gap_s: int
) -> DataFrame:
    """Like ``with_previous``, but null beyond ``max_gap_s``. The bounded lookback avoids a join."""

    def add_previous(tiled_df: DataFrame, window: WindowSpec) -> DataFrame:
        recent = F.when(
            seconds_between("previous.time", "time") <= max_gap_s, F.col("previous")
        )
        previous = F.lag(F.struct(*BY_TIME.order, *columns)).over(window)
        return tiled_df.withColumn("previous", previous).withColumn("previous", recent)

    return apply_range_window(df, max_gap_s, 0, add_previous)


def apply_row_window(
    df: DataFrame,
    preceding: int,
    following: int,
    transform: WindowTransform,
    axis: Axis = BY_TIME,
    tile_s: int = WEEK,
) -> DataFrame:
    """Like ``apply_range_window``, but with a row-based frame that ignores time gaps.

    Interior rows are computed within their tile. Boundary rows are computed in one window per
    series, with at most ``2 * (preceding + following)`` rows per tile at any polling frequency.
    """
    tile_window = Window.partitionBy(*axis.keys, "_tile").orderBy(*axis.order)
    full_tile_window = tile_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    row_number = F.row_number().over(tile_window)
    numbered_df = df.withColumn(
        "_tile", F.floor(F.unix_seconds("time") / tile_s)
    ).withColumns(
        {
            "_earlier": row_number - 1,
            "_later": F.count("*").over(full_tile_window) - row_number,
        }
    )
    is_interior = (F.col("_earlier") >= preceding) & (F.col("_later") >= following)
    boundary_df = numbered_df.where(
        F.least("_earlier", "_later") < preceding + following
    )
    boundary_result_df = transform(
        boundary_df, Window.partitionBy(*axis.keys).orderBy("_tile", "_earlier")
    )
    combined_df = (
        transform(numbered_df, tile_window)
        .where(is_interior)
        .union(boundary_result_df.where(~is_interior))
    )
    return combined_df.drop("_tile", "_earlier", "_later")


def centred_window_bounds(width: int) -> tuple[int, int]:
    """Return the preceding and following row counts. As in pandas, even widths have one more preceding."""
    return width // 2, (width - 1) // 2


def centred_mean(
    value: Column | str,
    window: WindowSpec,
    width: int,
    min_values: int | None = None,
    bounded: bool = False,
) -> Column:
    """Return the centred mean over ``width`` rows; null below ``min_values`` non-nulls (default: all).

    Spark recomputes a sliding frame for every row. Set ``bounded`` to subtract two cumulative
    sums instead, provided that no value is large enough to cause precision loss in later rows.
    """
    preceding, following = centred_window_bounds(width)

    def aggregate_over_frame(aggregate: Column) -> Column:
        if not bounded:
            return aggregate.over(window.rowsBetween(-preceding, following))
        total_to_end = aggregate.over(
            window.rowsBetween(Window.unboundedPreceding, following)
        )
        total_before_start = aggregate.over(
            window.rowsBetween(Window.unboundedPreceding, -preceding - 1)
        )
        return total_to_end - F.zeroifnull(total_before_start)

    count = aggregate_over_frame(F.count(value))
    has_min_values = count >= (width if min_values is None else min_values)
    return F.when(
        has_min_values, F.try_divide(aggregate_over_frame(F.sum(value)), count)
    )


class RollingMeanSpec(NamedTuple):
    """A centred mean of a numeric column over ``width`` rows, requiring ``min_values`` non-nulls."""

    column: str
    width: int
    min_values: int | None = None


def rolling_means(
    df: DataFrame, specs: Mapping[str, RollingMeanSpec], axis: Axis = BY_TIME
) -> DataFrame:
    """Add several named rolling means in one pass. The sort key must be unique within a series."""
    if any(
        not 1 <= (spec.min_values or spec.width) <= spec.width
        for spec in specs.values()
    ):
        raise ValueError("a mean needs from 1 to width values")

    def add_means(tiled_df: DataFrame, window: WindowSpec) -> DataFrame:
        return tiled_df.withColumns(
            {
                name: centred_mean(column, window, *sizes)
                for name, (column, *sizes) in specs.items()
            }
        )

    max_width = max(spec.width for spec in specs.values())
    return apply_row_window(df, *centred_window_bounds(max_width), add_means, axis)


def rolling_mean(
    df: DataFrame, column: str, width: int, min_values: int | None = None
) -> DataFrame:
    """Deduplicate polls and add ``COLUMN_mean``, a pandas-style centred rolling mean.

    The mean is null with fewer than ``min_values`` non-null values (default: ``width``).
    """
    return rolling_means(
        df.distinct(), {f"{column}_mean": RollingMeanSpec(column, width, min_values)}
    )
