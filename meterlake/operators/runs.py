"""Gaps-and-islands operators: find runs of equal values and merge overlapping or nearby intervals."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from meterlake.functions.clock import seconds_between
from meterlake.operators.ordered import BY_TIME, Axis

Aggregate = Callable[[Column | str], Column]


def first_value(column: Column | str) -> Column:
    """Return the value in a run's first row, even if null. For use in ``find_runs`` measures."""
    return F.min_by(column, "_place")


def last_value(column: Column | str) -> Column:
    """Return the value in a run's last row, even if null. For use in ``find_runs`` measures."""
    return F.max_by(column, "_place")


def _run_id(is_continuation: Column, window: WindowSpec) -> Column:
    start_flag = F.when(is_continuation, 0).otherwise(1)
    return F.sum(start_flag).over(
        window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )


def find_runs(
    df: DataFrame,
    label_col: str,
    measures: Mapping[str, tuple[Aggregate, Column | str]] | None = None,
    max_gap_s: int | None = None,
    keep: Column | None = None,
    axis: Axis = BY_TIME,
    starts: Column | None = None,
) -> DataFrame:
    """Return one row per maximal run of consecutive rows with the same ``label_col`` value.

    A gap of more than ``max_gap_s`` also starts a new run. So does a row for which ``starts``
    is true, which lets callers filter out rows from the interior of a chunk.

    The result has the axis's keys, the label, ``first_seq``, ``first_time``, ``last_time``,
    ``n`` and the ``measures``, for the runs where ``keep`` is true. A measure's aggregate is
    applied to rows and again to partial results: use ``min``, ``max``, ``sum``,
    ``first_value`` or ``last_value``.

    Runs are detected per chunk. Only a chunk's first and last segments can cross a boundary,
    so at most two rows per chunk enter the window over the whole series.
    """
    measures = {
        "first_seq": (first_value, "seq"),
        "first_time": (F.min, "time"),
        "last_time": (F.max, "time"),
        "n": (F.sum, F.lit(1)),
        **(measures or {}),
    }
    keep = F.lit(True) if keep is None else keep

    def continues_run(start_col: str, end_col: str, window: WindowSpec) -> Column:
        same_label = F.col(label_col) == F.lag(label_col).over(window)
        if max_gap_s is None:
            return same_label
        return same_label & (
            seconds_between(F.lag(end_col).over(window), start_col) <= max_gap_s
        )

    chunk_window = axis.within_chunk
    is_continuation = continues_run("time", "time", chunk_window)
    if starts is not None:
        is_continuation &= ~starts
    numbered_df = axis.cut(df).select(
        "*",
        F.row_number().over(chunk_window).alias("_place"),
        F.lead("time").over(chunk_window).isNull().alias("_closes"),
        _run_id(is_continuation, chunk_window).alias("_piece"),
    )
    segments_df = numbered_df.groupBy(*axis.chunk_keys, "_piece", label_col).agg(
        F.max("_closes").alias("_closes"),
        *(
            aggregate(column).alias(name)
            for name, (aggregate, column) in measures.items()
        ),
    )

    # Boundary segments share one partition per series (null ``_lane``); the rest partition by chunk.
    is_first_segment = F.col("_piece") == 1
    is_boundary = is_first_segment | F.col("_closes")
    merge_window = Window.partitionBy(*axis.keys, "_lane").orderBy(axis.chunk, "_piece")
    should_merge = is_first_segment & continues_run(
        "first_time", "last_time", merge_window
    )
    return (
        segments_df.filter(is_boundary | keep)
        .withColumns(
            {
                "_lane": F.when(~is_boundary, F.col(axis.chunk)),
                "_place": F.col(axis.chunk),
            }
        )
        .withColumn("_run", _run_id(should_merge, merge_window))
        .groupBy(*axis.keys, "_lane", "_run", label_col)
        .agg(
            *(aggregate(name).alias(name) for name, (aggregate, _) in measures.items())
        )
        .filter(keep)
        .drop("_lane", "_run")
    )


def merge_intervals(
    intervals_df: DataFrame, keys: Sequence[str], max_gap_s: int, sum_col: str
) -> DataFrame:
    """Merge intervals (``first_time``, ``last_time``) that overlap or are within ``max_gap_s``.

    ``sum_col`` is summed per merged interval. Each series is a single window partition, so
    pass intervals that are already merged per day rather than raw rows.
    """
    window = Window.partitionBy(*keys).orderBy("first_time", "last_time")
    prev_max_end = F.max("last_time").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    should_merge = (
        F.unix_micros("first_time") - F.unix_micros(prev_max_end)
        <= max_gap_s * 1_000_000
    )
    return (
        intervals_df.withColumn("_run", _run_id(should_merge, window))
        .groupBy(*keys, "_run")
        .agg(
            F.min("first_time").alias("first_time"),
            F.max("last_time").alias("last_time"),
            F.sum(sum_col).alias(sum_col),
        )
        .drop("_run")
    )
