"""Streaming jobs replayed over stored tables in micro-batches, with a restart after each batch."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from meterlake.jobs.collector import quarantine_table
from meterlake.session import new_workspace_path
from meterlake.sources.catalog import Catalog
from meterlake.sources.tables import Folder, load, readings_table
from meterlake.streaming import flows, ingest, messages, panels, sequences
from meterlake.streaming.collector import StreamCollector
from meterlake.streaming.replay import backfill, replay


def stream_collector(spark: SparkSession, folder: Folder) -> DataFrame:
    """Combine streams of meter responses and 1-Wire dumps into wide rows with deltas."""
    workspace = new_workspace_path(spark, "collector")
    collector = StreamCollector(
        Catalog.load(spark, folder),
        load(spark, folder, "sensors"),
        readings_table(spark, f"{workspace}/readings"),
        quarantine_table(spark, f"{workspace}/quarantine"),
    )
    replay(spark, folder, ["register_frames", "w1_dumps"], collector.follow)
    collector.settle()
    return collector.table.read()


def stream_ingest_readings(spark: SparkSession, folder: Folder) -> DataFrame:
    """Load uploaded wide rows into the central table, deduplicating by poll."""
    return backfill(
        ingest.UploadedReadings(spark, new_workspace_path(spark, "readings")), folder
    )


def stream_assemble_polls(spark: SparkSession, folder: Folder) -> DataFrame:
    """Aggregate the meter response stream into one row per poll, including incomplete polls."""
    catalog = Catalog.load(spark, folder)
    return backfill(
        ingest.MeterPolls(spark, new_workspace_path(spark, "polls"), catalog), folder
    )


def stream_temperatures(spark: SparkSession, folder: Folder) -> DataFrame:
    """Route thermometer messages by topic and store them as named series."""
    rules = load(spark, folder, "route_rules")
    output_path = new_workspace_path(spark, "temperatures")
    stream_fn = partial(flows.stream_temperatures, rules=rules, target=output_path)
    replay(spark, folder, ["sensor_messages"], stream_fn)
    return flows.read_series(spark, output_path, flows.TEMPERATURE_POINTS_SCHEMA)


def stream_electrical(spark: SparkSession, folder: Folder) -> DataFrame:
    """Decode grid frequency and voltage from the stream of frames and store them as series."""
    output_path = new_workspace_path(spark, "electrical")
    replay(
        spark,
        folder,
        ["register_frames"],
        partial(flows.stream_electrical, target=output_path),
    )
    return flows.read_series(spark, output_path, flows.ELECTRICAL_POINTS_SCHEMA)


def stream_deltas(spark: SparkSession, folder: Folder) -> DataFrame:
    """Compute deltas between consecutive incoming readings, flagging out-of-order timestamps."""
    return backfill(
        sequences.Deltas(spark, new_workspace_path(spark, "deltas")),
        folder,
        arrival="seq",
    )


def stream_threshold_changes(spark: SparkSession, folder: Folder) -> DataFrame:
    """Raise or clear an alert when the supply or hot water temperature crosses 80 degrees."""
    alert_job = sequences.ThresholdAlerts(spark, new_workspace_path(spark, "alerts"))
    return backfill(alert_job, folder, arrival="seq")


def stream_latest_values(spark: SparkSession, folder: Folder) -> DataFrame:
    """Incrementally update each site's latest values."""
    return backfill(
        panels.LatestValues(spark, new_workspace_path(spark, "latest")), folder
    )


def stream_daily_extremes(spark: SparkSession, folder: Folder) -> DataFrame:
    """Incrementally update the daily minimum and maximum outdoor temperature."""
    return backfill(
        panels.DailyExtremes(spark, new_workspace_path(spark, "extremes")), folder
    )


def stream_daily_consumption(spark: SparkSession, folder: Folder) -> DataFrame:
    """Incrementally update daily energy; late-arriving readings also correct the following day."""
    return backfill(
        panels.DailyConsumption(spark, new_workspace_path(spark, "consumption")), folder
    )


def stream_trailing_range(spark: SparkSession, folder: Folder) -> DataFrame:
    """Maintain a trailing six-hour window of outdoor temperature readings."""
    return backfill(
        panels.TrailingRange(spark, new_workspace_path(spark, "trailing")), folder
    )


def stream_sensor_uptime(spark: SparkSession, folder: Folder) -> DataFrame:
    """Sessionize each thermometer's messages into periods of continuous uptime."""
    return backfill(
        messages.SensorUptime(spark, new_workspace_path(spark, "uptime")), folder
    )


def stream_supply_return_spread(spark: SparkSession, folder: Folder) -> DataFrame:
    """Join streaming supply and return temperatures by minute."""
    rules = load(spark, folder, "route_rules")
    output_path = new_workspace_path(spark, "spread")
    return backfill(messages.SupplyReturnSpread(spark, output_path, rules), folder)
