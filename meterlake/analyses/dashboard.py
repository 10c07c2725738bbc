"""Queries for the five dashboard panels, and downsampled series for long time ranges.

Sorting range-partitions each panel by site and time, which spreads a skewed site over many tasks.
Filters on a panel's site or time are pushed down through the sort to the scan.
"""

from collections.abc import Callable
from datetime import UTC, datetime, time, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterlake.functions import clock
from meterlake.functions.clock import DAY, DEFAULT_ZONE, HOUR
from meterlake.functions.values import level
from meterlake.operators.ordered import latest
from meterlake.operators.reshape import distinct_polls, melt, select_series
from meterlake.operators.thinning import downsample_by_day
from meterlake.schema import (
    BOILER_ROOM,
    HEAT_PUMP_POWER,
    OUTDOOR,
    POLL_FIELDS,
    TEMPERATURES,
)
from meterlake.sources.tables import Scope

DEFAULT_SPAN = timedelta(hours=6)
DAYTIME = (time(4), time(20))
PLOT_ORDER = ("site_id", "time", "seq")

GRAPH_TEMPERATURES = tuple(name for name in TEMPERATURES if name != BOILER_ROOM)
GRID_FREQUENCY = "frequency_1"
GRID_VOLTAGE = "l1_voltage_1"
CURRENT_VALUES = (*GRAPH_TEMPERATURES, GRID_FREQUENCY, GRID_VOLTAGE)


def with_local_calendar(rows: DataFrame, zone: str = DEFAULT_ZONE) -> DataFrame:
    """Add local time, date, hour and day-of-month columns for tools without time zone support."""
    return rows.withColumns(
        {
            "local_time": clock.local_time("time", zone),
            "local_date": clock.local_date("time", zone),
            "local_hour": clock.local_hour("time", zone),
            "day_of_month": F.dayofmonth(clock.local_date("time", zone)),
        }
    )


def order_by_time(rows: DataFrame) -> DataFrame:
    """Sort by site and time."""
    return rows.orderBy(*PLOT_ORDER)


def outdoor_trend(readings: DataFrame, scope: Scope) -> DataFrame:
    """Return the outdoor temperature within a scope from ``resolve_dashboard_scope``."""
    return order_by_time(select_series(scope.apply(readings), OUTDOOR))


def temperatures_power(readings: DataFrame) -> DataFrame:
    """Return the raw values of all six temperatures and the heat pump power."""
    return order_by_time(
        select_series(readings, *TEMPERATURES, heat_pump_kw=HEAT_PUMP_POWER)
    )


def temperature_graph(readings: DataFrame, zone: str = DEFAULT_ZONE) -> DataFrame:
    """Return ``graph_points`` sorted for plotting."""
    return graph_points(order_by_time(readings), zone)


def graph_points(readings: DataFrame, zone: str = DEFAULT_ZONE) -> DataFrame:
    """Select the five graph temperatures with the local time and a daytime flag."""
    return readings.select(
        "site_id",
        "seq",
        "time",
        clock.local_time("time", zone).alias("local_time"),
        *GRAPH_TEMPERATURES,
        clock.in_daily_band("time", *DAYTIME, zone).alias("in_band"),
    )


def outdoor_extremes(readings: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Return the min and max outdoor temperature per day. The dashboard uses UTC days, not local."""
    return readings.groupBy(
        "site_id", clock.floor_time("time", DAY).alias("day_start")
    ).agg(
        F.min(OUTDOOR).alias("outdoor_min"),
        F.max(OUTDOOR).alias("outdoor_max"),
        *extra_aggs,
    )


def daily_extremes(readings: DataFrame) -> DataFrame:
    """Return ``outdoor_extremes`` sorted for plotting."""
    return outdoor_extremes(readings).orderBy("site_id", "day_start")


def current_values(readings: DataFrame) -> DataFrame:
    """Return the latest row per site, rounded for display. Nulls are kept to expose failures."""
    return latest(select_series(readings, *CURRENT_VALUES)).select(
        "site_id",
        "time",
        *(F.round(name, 1).alias(name) for name in GRAPH_TEMPERATURES),
        F.round(GRID_FREQUENCY, 2).alias("grid_frequency"),
        F.round(GRID_VOLTAGE, 1).alias("grid_voltage"),
    )


def resolve_dashboard_scope(
    site: int | None = None,
    start: datetime | None = None,
    end: datetime | None = None,
    now: datetime | None = None,
) -> Scope:
    """Build the dashboard's scan filter, defaulting to the six hours up to ``now`` (or the current time)."""
    end = end or now or datetime.now(UTC)
    return Scope(site, start or end - DEFAULT_SPAN, end)


def _unpivot_panel_series(points: DataFrame, **panels: tuple[str, ...]) -> DataFrame:
    """Unpivot to one row per point, panel and series. Nulls are kept so they render as gaps."""
    stack_args = [
        f"'{panel}', '{name}', {name}"
        for panel, series in panels.items()
        for name in series
    ]
    stack_expr = (
        f"stack({len(stack_args)}, {', '.join(stack_args)}) as (panel, series, value)"
    )
    return points.selectExpr(*POLL_FIELDS, stack_expr)


def site_dashboard(
    readings: DataFrame, scope: Scope, zone: str = DEFAULT_ZONE
) -> DataFrame:
    """Return the data for all five panels within a scope from ``resolve_dashboard_scope``.

    Each series is sorted by ascending time. Daily extremes use the day's UTC midnight as ``time``
    and its maximum poll sequence number as ``seq``.
    """
    polls = distinct_polls(
        scope.apply(readings), *CURRENT_VALUES, BOILER_ROOM, HEAT_PUMP_POWER
    )
    line_series = _unpivot_panel_series(
        polls,
        outdoor_trend=(OUTDOOR,),
        temperatures_power=(*TEMPERATURES, HEAT_PUMP_POWER),
        temperature_graph=GRAPH_TEMPERATURES,
    )
    daily = outdoor_extremes(polls, F.max("seq").alias("seq")).withColumnRenamed(
        "day_start", "time"
    )
    in_band = F.when(
        F.col("panel") == "temperature_graph",
        clock.in_daily_band("time", *DAYTIME, zone),
    )
    return (
        line_series.union(
            _unpivot_panel_series(latest(polls), current_values=CURRENT_VALUES)
        )
        .union(
            _unpivot_panel_series(daily, daily_extremes=("outdoor_min", "outdoor_max"))
        )
        .orderBy("panel", "series", *PLOT_ORDER)
        .withColumns({"local_time": clock.local_time("time", zone), "in_band": in_band})
        .select(
            "site_id",
            "panel",
            "series",
            "seq",
            "time",
            "local_time",
            "value",
            "in_band",
        )
    )


def _unpivot_measurements(
    summary: DataFrame, keys: list[str], series: tuple[str, ...]
) -> DataFrame:
    """Unpivot one struct column per series into one row per series.

    Unpivoting after aggregation avoids multiplying the raw rows.
    """
    return melt(summary, keys, series).select(*keys, "measurement", "value.*")


def classify_thresholds(readings: DataFrame) -> DataFrame:
    """Count green, red and null readings per site and temperature, with the first and last red time."""

    def aggregate_levels(name: str) -> Column:
        colour = level(F.col(name))
        red_time = F.when(colour == "red", F.col("time"))
        return F.struct(
            F.count_if(colour == "green").alias("green_rows"),
            F.count(red_time).alias("red_rows"),
            F.count_if(colour.isNull()).alias("null_rows"),
            F.min(red_time).alias("first_red"),
            F.max(red_time).alias("last_red"),
        ).alias(name)

    site_stats = readings.groupBy("site_id").agg(*map(aggregate_levels, TEMPERATURES))
    return _unpivot_measurements(site_stats, ["site_id"], TEMPERATURES)


def downsample_series(
    readings: DataFrame, series: tuple[str, ...] = (*TEMPERATURES, HEAT_PUMP_POWER)
) -> DataFrame:
    """Compute count, min, max and mean per UTC hour and day. Days are rolled up from the hours."""

    def aggregate_raw(name: str) -> Column:
        stats_sql = f"count({name}) n, min({name}) lowest, max({name}) highest, sum({name}) total"
        return F.expr(f"struct({stats_sql}) as {name}")

    def roll_up_hourly(name: str) -> Column:
        min_max_sql = f"min({name}.lowest) lowest, max({name}.highest) highest"
        return F.expr(
            f"struct(sum({name}.n) n, {min_max_sql}, sum({name}.total) total) as {name}"
        )

    def aggregate_by_bucket(
        rows: DataFrame, grain: str, seconds: int, agg_fn: Callable
    ) -> DataFrame:
        grouped = rows.groupBy(
            "site_id", clock.floor_time("time", seconds).alias("time")
        )
        return grouped.agg(F.lit(grain).alias("grain"), *map(agg_fn, series))

    hourly = aggregate_by_bucket(readings, "hour", HOUR, aggregate_raw)
    all_grains = hourly.union(aggregate_by_bucket(hourly, "day", DAY, roll_up_hourly))
    return (
        _unpivot_measurements(all_grains, ["site_id", "grain", "time"], series)
        .filter(F.col("n") > 0)
        .select(
            "site_id",
            "measurement",
            "grain",
            F.col("time").alias("bucket_start"),
            "n",
            F.col("lowest").alias("min_value"),
            F.col("highest").alias("max_value"),
            F.try_divide("total", "n").alias("mean_value"),
        )
    )


def thin_series(
    readings: DataFrame, column: str = OUTDOOR, tolerance: float = 0.5
) -> DataFrame:
    """Downsample a series to the points needed to plot it within ``tolerance``.

    Duplicate timestamps are resolved by keeping the poll with the highest sequence number.
    """
    non_null_readings = readings.dropna(subset=column)
    points = non_null_readings.groupBy("site_id", "time").agg(
        F.max_by(column, "seq").alias(column)
    )
    return downsample_by_day(points, ["site_id"], column, tolerance)
