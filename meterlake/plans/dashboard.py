"""Queries for dashboard panels and long-range chart series."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterlake.analyses import dashboard
from meterlake.functions.clock import DEFAULT_ZONE
from meterlake.jobs import dashboard as stored
from meterlake.operators.neighbourhood import RollingMeanSpec, rolling_means
from meterlake.operators.ordered import latest
from meterlake.operators.reshape import distinct_polls, stack_labelled
from meterlake.schema import HEAT_PUMP_POWER, OUTDOOR, POLL_FIELDS, SUPPLY
from meterlake.session import new_workspace_path
from meterlake.sources.tables import (
    DEFAULT_COLUMNS,
    Excerpt,
    Folder,
    Scope,
    as_filtered_folder,
    load,
)

# Default to fixed timestamps so that query results are reproducible.
AS_OF = datetime(2025, 3, 31, 23, tzinfo=UTC)
DEFAULT_TIME_RANGE = datetime(2025, 3, 29, 6, tzinfo=UTC), datetime(
    2025, 3, 31, 18, tzinfo=UTC
)


def _with_default_range(folder: Folder, start: datetime, end: datetime) -> Excerpt:
    """Fill in missing time bounds, defaulting to ``end`` and a duration of ``end - start``."""
    base_path, scan_filter = as_filtered_folder(folder)
    duration = end - start
    end = scan_filter.end or end
    return Excerpt(
        base_path, Scope(scan_filter.site, scan_filter.start or end - duration, end)
    )


def panel_outdoor_trend(
    spark: SparkSession, folder: Folder, now: datetime = AS_OF
) -> DataFrame:
    """Return outdoor temperature over a time range, by default the six hours up to ``now``."""
    filtered_folder = _with_default_range(folder, now - dashboard.DEFAULT_SPAN, now)
    return dashboard.outdoor_trend(
        load(spark, filtered_folder, "readings"), filtered_folder.scope
    )


def site_dashboard(
    spark: SparkSession, folder: Folder, zone: str = DEFAULT_ZONE
) -> DataFrame:
    """Return a site's five panels over a time range. Defaults to the site with the most polls."""
    filtered_folder = _with_default_range(folder, *DEFAULT_TIME_RANGE)
    readings = load(spark, filtered_folder, "readings")
    poll_counts = distinct_polls(readings).groupBy("site_id").count()
    top_site = poll_counts.orderBy(F.desc("count"), "site_id").first()
    return dashboard.site_dashboard(
        readings, Scope(site=top_site and top_site.site_id), zone
    )


def rolling_mean(spark: SparkSession, folder: Folder) -> DataFrame:
    """Compute 5- and 60-poll rolling means of outdoor and supply temperature and heat pump power."""
    columns = (OUTDOOR, SUPPLY, HEAT_PUMP_POWER)
    windows = {"mean_5": (5, 5), "mean_60": (60, 55)}
    specs = {
        f"{name}_{window}": RollingMeanSpec(name, *windows[window])
        for name in columns
        for window in windows
    }
    smoothed_df = rolling_means(
        distinct_polls(load(spark, folder, "readings"), *columns), specs
    )
    series = {
        name: {"value": name} | {window: f"{name}_{window}" for window in windows}
        for name in columns
    }
    return stack_labelled(smoothed_df, list(POLL_FIELDS), "measurement", series)


def panel_temperatures_power(spark: SparkSession, folder: Folder) -> DataFrame:
    """Return the full history of all six temperatures and heat pump power."""
    return dashboard.temperatures_power(load(spark, folder, "readings"))


def panel_daily_extremes(spark: SparkSession, folder: Folder) -> DataFrame:
    """Compute the minimum and maximum outdoor temperature per UTC day."""
    return dashboard.daily_extremes(load(spark, folder, "readings"))


def panel_current_values(spark: SparkSession, folder: Folder) -> DataFrame:
    """Return each site's current temperatures, grid frequency and voltage, rounded for display."""
    return dashboard.current_values(load(spark, folder, "readings"))


def panel_temperature_graph(
    spark: SparkSession, folder: Folder, zone: str = DEFAULT_ZONE
) -> DataFrame:
    """Return the full history of five temperatures, flagging the 04:00 to 20:00 time band."""
    return dashboard.temperature_graph(load(spark, folder, "readings"), zone)


def refresh_dashboard(
    spark: SparkSession, folder: Folder, now: datetime = AS_OF, zone: str = DEFAULT_ZONE
) -> DataFrame:
    """Write all five panels from one snapshot of the readings and return a summary of each."""
    output_path = new_workspace_path(spark, "dashboard")
    stored.refresh_dashboard(load(spark, folder, "readings"), output_path, now, zone)
    return stored.describe_panels(stored.read_dashboard(spark, output_path))


def classify_thresholds(spark: SparkSession, folder: Folder) -> DataFrame:
    """Report how often each temperature is green (below 80 degrees) or red (80 and above)."""
    return dashboard.classify_thresholds(load(spark, folder, "readings"))


def latest_rows(spark: SparkSession, folder: Folder) -> DataFrame:
    """Return the latest row for each site, with all columns."""
    return latest(load(spark, folder, "readings"))


def latest_row(spark: SparkSession, folder: Folder) -> DataFrame:
    """Return the latest row across all sites, to check data freshness."""
    return latest(
        load(spark, folder, "readings"), keys=[], order=["time", "seq", "site_id"]
    )


def with_local_calendar(
    spark: SparkSession, folder: Folder, zone: str = DEFAULT_ZONE
) -> DataFrame:
    """Return the supply temperature with local time, date, hour and day-of-month columns."""
    return dashboard.with_local_calendar(
        load(spark, folder, "readings").select(*DEFAULT_COLUMNS), zone=zone
    )


def downsample_panel_series(spark: SparkSession, folder: Folder) -> DataFrame:
    """Downsample temperatures and heat pump power to hourly and daily buckets for long ranges."""
    return dashboard.downsample_series(load(spark, folder, "readings"))


def thin_outdoor_series(spark: SparkSession, folder: Folder) -> DataFrame:
    """Simplify the outdoor temperature series for plotting, with a 0.5 degree tolerance."""
    return dashboard.thin_series(load(spark, folder, "readings"))
