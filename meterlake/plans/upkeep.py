"""Batch jobs that repair a working copy of the readings or derive tables from them."""

from pyspark.sql import DataFrame, SparkSession

from meterlake.jobs import repair, series
from meterlake.session import new_workspace_path
from meterlake.sources.store import Table
from meterlake.sources.tables import Folder, append_readings, load, readings_table


def _copy_readings_table(spark: SparkSession, folder: Folder) -> Table:
    table = readings_table(spark, new_workspace_path(spark, "readings"))
    append_readings(load(spark, folder, "readings"), table)
    return table


def repair_short_intervals(spark: SparkSession, folder: Folder) -> DataFrame:
    """Back up the readings, then null the deltas of rows less than 30 s from the previous row."""
    table = _copy_readings_table(spark, folder)
    repair.repair_short_intervals(
        table, repair.backup_table(spark, new_workspace_path(spark, "backup"))
    )
    return table.read()


def rebuild_stored_deltas(spark: SparkSession, folder: Folder) -> DataFrame:
    """Recompute stored deltas invalidated by late-arriving rows and return the corrections."""
    return repair.rebuild_stored_deltas(_copy_readings_table(spark, folder))


def write_measurement_series(spark: SparkSession, folder: Folder) -> DataFrame:
    """Unpivot the wide table into the long-format table and list the series written."""
    table = series.points_table(spark, new_workspace_path(spark, "points"))
    series.write_measurements(load(spark, folder, "readings"), table)
    return series.list_series(table.read())


def merge_temperature_feeds(spark: SparkSession, folder: Folder) -> DataFrame:
    """Merge collector readings and the message feed into one value per thermometer and minute."""
    table = series.minute_values_table(spark, new_workspace_path(spark, "minutes"))
    input_dfs = (
        load(spark, folder, name) for name in ("readings", "sensor_messages", "sensors")
    )
    series.merge_temperature_feeds(*input_dfs, table)
    return table.read()
