"""Materialized dashboard panel tables, refreshed together with a blue-green swap.

The target has two slots. A refresh overwrites the standby slot and then gives it a higher version
than the active one, which switches readers over. At most two versions exist at any time.
"""

from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterlake.analyses import dashboard
from meterlake.functions.clock import DEFAULT_ZONE
from meterlake.sources.files import SharedPath

_SLOTS = ("panels-a", "panels-b")
_REFRESH_MARKER = "_refresh"


def _get_standby_and_active_slots(
    spark: SparkSession, target: str
) -> list[tuple[int, str]]:
    """Return (version, path) for the standby and active slots. An unwritten slot has version 0."""
    paths = (f"{target}/{slot}" for slot in _SLOTS)
    return sorted(
        (int((SharedPath(spark, p) / _REFRESH_MARKER).read_bytes() or 0), p)
        for p in paths
    )


def refresh_dashboard(
    readings: DataFrame, target: str, now: datetime, zone: str = DEFAULT_ZONE
) -> None:
    """Write all five panel tables to the standby slot, then activate it in a single step.

    A file-based DataFrame keeps the file list it was created with, so all panels reflect the same
    snapshot of the wide table even during concurrent appends.
    """
    spark = readings.sparkSession
    if unexpected_names := set(SharedPath(spark, target).names()) - set(_SLOTS):
        raise FileExistsError(
            f"{target} holds other data, such as {min(unexpected_names)}"
        )
    (_, standby_path), (active_version, _) = _get_standby_and_active_slots(
        spark, target
    )

    def write_panel(name: str, df: DataFrame) -> DataFrame:
        df.write.parquet(f"{standby_path}/{name}", "overwrite")
        return spark.read.schema(df.schema).parquet(f"{standby_path}/{name}")

    # Sort the history once. The graph preserves that order, and the small panels scan less data.
    history = write_panel("temperatures_power", dashboard.temperatures_power(readings))
    graph = dashboard.graph_points(history, zone)
    write_panel("temperature_graph", graph.sortWithinPartitions(*dashboard.PLOT_ORDER))
    write_panel(
        "outdoor_trend",
        dashboard.outdoor_trend(history, dashboard.resolve_dashboard_scope(now=now)),
    )
    write_panel("daily_extremes", dashboard.daily_extremes(history))
    write_panel("current_values", dashboard.current_values(readings))
    (SharedPath(spark, standby_path) / _REFRESH_MARKER).write_bytes(
        str(active_version + 1).encode()
    )


def read_dashboard(spark: SparkSession, target: str) -> dict[str, DataFrame]:
    """Read the panels of the last completed refresh. They stay valid through one more refresh."""
    _, (version, active_path) = _get_standby_and_active_slots(spark, target)
    if not version:
        raise FileNotFoundError(f"no dashboard has been written to {target}")
    names = (
        name
        for name in SharedPath(spark, active_path).names()
        if name != _REFRESH_MARKER
    )
    return {name: spark.read.parquet(f"{active_path}/{name}") for name in names}


def describe_panels(panels: dict[str, DataFrame]) -> DataFrame:
    """Return the row count and time range for each site and panel."""
    panel_times = (
        df.withColumnRenamed("day_start", "time")
        .withColumn("panel", F.lit(name))
        .select("site_id", "panel", "time")
        for name, df in panels.items()
    )
    return (
        reduce(DataFrame.unionByName, panel_times)
        .groupBy("site_id", "panel")
        .agg(
            F.count("*").alias("n"),
            F.min("time").alias("first_time"),
            F.max("time").alias("last_time"),
        )
    )
