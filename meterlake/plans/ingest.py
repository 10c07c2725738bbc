"""Batch jobs that load captures and archives into new tables."""

from pyspark.sql import DataFrame, SparkSession

from meterlake.functions.clock import DEFAULT_ZONE
from meterlake.jobs import archives, collector
from meterlake.schema import BOILER_ROOM, OUTDOOR, TOTAL_COUNTERS
from meterlake.session import new_workspace_path
from meterlake.sources import exports, logs
from meterlake.sources.catalog import Catalog
from meterlake.sources.history import History
from meterlake.sources.tables import Folder, load, readings_table, table_path


def assemble_readings(spark: SparkSession, folder: Folder) -> DataFrame:
    """Pivot each captured poll into a wide row, including partial values from rejected polls."""
    return collector.captured_polls(
        load(spark, folder, "register_frames"),
        load(spark, folder, "w1_dumps"),
        Catalog.load(spark, folder),
        load(spark, folder, "sensors"),
    )


def ingest_readings(spark: SparkSession, folder: Folder) -> DataFrame:
    """Ingest captures missing from the readings as wide rows, with deltas from the previous row."""
    workspace = new_workspace_path(spark, "ingest")
    job = collector.Collector(
        Catalog.load(spark, folder),
        load(spark, folder, "sensors"),
        readings_table(spark, f"{workspace}/readings"),
        collector.quarantine_table(spark, f"{workspace}/quarantine"),
        archive=History(spark, table_path(folder, "readings")),
    )
    job.ingest(load(spark, folder, "register_frames"), load(spark, folder, "w1_dumps"))
    return job.table.read()


def rejected_polls(spark: SparkSession, folder: Folder) -> DataFrame:
    """Return the polls that the collector rejects, with their failed reads."""
    return collector.rejected_polls(assemble_readings(spark, folder))


def attach_previous_row(spark: SparkSession, folder: Folder) -> DataFrame:
    """Join each captured poll to the latest stored row that precedes it."""
    frames = load(spark, folder, "register_frames")
    return collector.attach_previous(
        frames, History(spark, table_path(folder, "readings"))
    )


def load_table_exports(spark: SparkSession, folder: Folder) -> DataFrame:
    """Load text exports of both wide table schema versions and quarantine invalid lines."""
    workspace = new_workspace_path(spark, "exports")
    table = archives.exports_table(spark, f"{workspace}/readings")
    quarantine = archives.invalid_lines_table(spark, f"{workspace}/quarantine")
    archives.load_table_exports(load(spark, folder, "export_lines"), table, quarantine)
    return table.read().drop(*archives.ORIGIN)


def exports_as_readings(spark: SparkSession, folder: Folder) -> DataFrame:
    """Convert text exports to wide table rows with sequence numbers, for use in any report."""
    return exports.exports_as_readings(load(spark, folder, "export_lines"))


def merge_exported_history(spark: SparkSession, folder: Folder) -> DataFrame:
    """Backfill a copy of the readings with samples found only in legacy exports."""
    workspace = new_workspace_path(spark, "history")
    history = archives.history_table(spark, f"{workspace}/history")
    quarantine = archives.invalid_lines_table(spark, f"{workspace}/quarantine")
    readings = load(spark, folder, "readings")
    lines = load(spark, folder, "export_lines")
    archives.merge_exported_history(readings, lines, history, quarantine)
    key_columns = "site_id", "origin", "origin_id", "time"
    return history.read().select(*key_columns, OUTDOOR, BOILER_ROOM, *TOTAL_COUNTERS)


def write_daily_logs(
    spark: SparkSession, folder: Folder, zone: str = DEFAULT_ZONE
) -> DataFrame:
    """Write all temperatures to one text log per site and local day, then read them back."""
    output_path = new_workspace_path(spark, "logs")
    logs.write_daily_logs(load(spark, folder, "w1_dumps"), output_path, zone=zone)
    return logs.scan_daily_logs(spark, output_path)


def read_daily_logs(
    spark: SparkSession, folder: Folder, zone: str = DEFAULT_ZONE
) -> DataFrame:
    """Load archived text logs into a typed table with UTC timestamps; quarantine invalid lines."""
    workspace = new_workspace_path(spark, "logged")
    table = archives.logs_table(spark, f"{workspace}/temperatures")
    quarantine = archives.invalid_lines_table(spark, f"{workspace}/quarantine")
    archives.load_daily_logs(
        load(spark, folder, "log_lines"), table, quarantine, zone=zone
    )
    return table.read()
