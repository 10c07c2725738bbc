"""Order-dependent operations on series that are too large for a single task.

A window partitioned by site would send a high-volume site's entire history to one task.
Instead, each series is split into chunks and the window runs per chunk. Cross-chunk state
comes from a map-side aggregate with one row per chunk, and only those summaries pass
through a window over the whole series. Results match an unchunked window, regardless of
gaps between chunks.

Results retain the axis's chunk column and stay partitioned by it, so a downstream operator
on the same axis needs no additional shuffle.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from meterlake.functions.clock import DAY


@dataclass(frozen=True)
class Axis:
    """The partition keys, sort order and chunking expression of a series.

    ``keys`` and ``order`` columns must be non-null. ``chunk_sql`` must be non-decreasing in sort order.
    """

    keys: tuple[str, ...]
    order: tuple[str, ...]
    chunk: str
    chunk_sql: str

    def per(self, *keys: str) -> "Axis":
        """Return a copy of this axis with additional partition keys."""
        return replace(self, keys=self.keys + keys)

    def cut(self, df: DataFrame) -> DataFrame:
        """Add the chunk column if it is not already present."""
        if self.chunk in df.columns:
            return df
        return df.withColumn(self.chunk, F.expr(self.chunk_sql))

    @property
    def chunk_keys(self) -> list[str]:
        return [*self.keys, self.chunk]

    @property
    def position(self) -> Column:
        """The sort key as a single column."""
        # Don't wrap a single column in a struct, so that Spark can use hash aggregation.
        return F.struct(*self.order) if len(self.order) > 1 else F.col(self.order[0])

    @property
    def within_chunk(self) -> WindowSpec:
        return Window.partitionBy(*self.chunk_keys).orderBy(*self.order)

    @property
    def across_chunks(self) -> WindowSpec:
        return Window.partitionBy(*self.keys).orderBy(self.chunk)


# A site polls at most once a second, so both kinds of chunk stay below 100,000 polls.
BY_TIME = Axis(("site_id",), ("time", "seq"), "_day", f"unix_seconds(time) div {DAY}")
BY_SEQ = Axis(("site_id",), ("seq",), "_block", "seq div 65536")
BY_TIME_ONLY = replace(BY_TIME, order=("time",))


class _ChunkedColumnSpec(NamedTuple):
    """Expressions that compute one output column from within-chunk and cross-chunk results."""

    inside: Column
    summary: Column
    outside: Callable[[str], Column]
    combine: Callable[[str, str], Column] = F.coalesce


def _apply_chunked_window(
    df: DataFrame, axis: Axis, specs: dict[str, _ChunkedColumnSpec]
) -> DataFrame:
    # Spark would infer this not-null filter only for the summary branch. Applying it to both
    # keeps their plans identical, so an upstream shuffle is reused.
    df = axis.cut(df)
    for key in axis.chunk_keys:
        df = df.filter(F.col(key).isNotNull())
    carry_cols = {name: f"_carried_{name}" for name in specs}
    summary_df = df.groupBy(*axis.chunk_keys).agg(
        *(spec.summary.alias(name) for name, spec in specs.items())
    )
    cross_chunk_df = summary_df.select(
        *axis.chunk_keys,
        *(spec.outside(name).alias(carry_cols[name]) for name, spec in specs.items()),
    )
    return (
        df.withColumns({name: spec.inside for name, spec in specs.items()})
        .join(cross_chunk_df, axis.chunk_keys, "left")
        .withColumns(
            {name: spec.combine(name, carry_cols[name]) for name, spec in specs.items()}
        )
        .drop(*carry_cols.values())
    )


def _earlier(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def previous_non_null(column: str, window: WindowSpec) -> Column:
    """Return the last non-null value before the current row in the window."""
    return F.last(column, ignorenulls=True).over(_earlier(window))


def next_non_null(column: str, window: WindowSpec) -> Column:
    """Return the first non-null value after the current row in the window."""
    # ``first`` over the following rows would rescan the frame for every row.
    return F.expr(f"lead(`{column}`) ignore nulls").over(window)


def with_previous(
    df: DataFrame, columns: Sequence[str], axis: Axis = BY_TIME
) -> DataFrame:
    """Add ``previous``, a struct of the preceding row's order columns and ``columns``.

    It is null on the first row of a series. The sort key must be unique within a series.
    """
    row = F.struct(*axis.order, *columns)
    spec = _ChunkedColumnSpec(
        inside=F.lag(row).over(axis.within_chunk),
        summary=F.max(row),
        outside=lambda last_row: F.lag(last_row).over(axis.across_chunks),
    )
    if set(df.columns) <= {*axis.chunk_keys, *axis.order, *columns}:
        # The summaries also need every column, so they can reuse the window's shuffle.
        df = axis.cut(df).repartition(*axis.chunk_keys)
    return _apply_chunked_window(df, axis, {"previous": spec})


def with_non_null_neighbours(
    df: DataFrame, columns: Sequence[str], axis: Axis
) -> DataFrame:
    """Add ``NAME_before`` and ``NAME_after``, each column's previous and next non-null values."""
    specs = {}
    for column in columns:
        non_null_position = F.when(F.col(column).isNotNull(), axis.position)
        specs[f"{column}_before"] = _ChunkedColumnSpec(
            inside=previous_non_null(column, axis.within_chunk),
            summary=F.max_by(column, non_null_position),
            outside=lambda chunk_last: previous_non_null(
                chunk_last, axis.across_chunks
            ),
        )
        specs[f"{column}_after"] = _ChunkedColumnSpec(
            inside=next_non_null(column, axis.within_chunk),
            summary=F.min_by(column, non_null_position),
            outside=lambda chunk_first: next_non_null(chunk_first, axis.across_chunks),
        )
    return _apply_chunked_window(df, axis, specs)


def with_preceding_max(
    df: DataFrame, output_col: str, value: Column, axis: Axis
) -> DataFrame:
    """Add the maximum ``value`` over the preceding rows of the series; null if there is none."""
    spec = _ChunkedColumnSpec(
        inside=F.max(value).over(_earlier(axis.within_chunk)),
        summary=F.max(value),
        outside=lambda chunk_max: F.max(chunk_max).over(_earlier(axis.across_chunks)),
        combine=F.greatest,
    )
    return _apply_chunked_window(df, axis, {output_col: spec})


def with_preceding_sum(
    df: DataFrame, output_col: str, value: Column, axis: Axis
) -> DataFrame:
    """Add the sum of ``value`` over the preceding rows of the series; 0 if there are none."""
    spec = _ChunkedColumnSpec(
        inside=F.sum(value).over(_earlier(axis.within_chunk)),
        summary=F.sum(value),
        outside=lambda chunk_sum: F.sum(chunk_sum).over(_earlier(axis.across_chunks)),
        combine=lambda local_sum, offset: F.zeroifnull(local_sum)
        + F.zeroifnull(offset),
    )
    return _apply_chunked_window(df, axis, {output_col: spec})


def assign_poll_seq(df: DataFrame, tie_breakers: Sequence[str]) -> DataFrame:
    """Add a zero-based ``seq`` per site, in time order, to rows without poll sequence numbers."""
    axis = replace(BY_TIME, order=("time", *tie_breakers))
    return with_preceding_sum(df, "seq", F.lit(1), axis).drop(axis.chunk)


def latest(
    df: DataFrame,
    keys: Sequence[str] = BY_TIME.keys,
    order: Sequence[str] = BY_TIME.order,
) -> DataFrame:
    """Return the latest row per series, or overall if ``keys`` is empty, preserving null values.

    Rows that tie on ``order`` must be duplicates. Each task emits only one row per series.
    """
    descending_order = [F.desc(name) for name in order]
    if not keys:
        # A single-column scan finds the maximum, which lets the full scan skip most of the data.
        is_latest = F.col(order[0]) == df.select(F.max(order[0])).scalar()
        return df.filter(is_latest).orderBy(descending_order).limit(1)
    row_number = F.row_number().over(
        Window.partitionBy(*keys).orderBy(descending_order)
    )
    return (
        df.withColumn("_place", row_number).filter(F.col("_place") == 1).drop("_place")
    )
