"""Command-line interface: ``python -m meterlake COMMAND --help``.

Each command is a function in this module whose keyword-only parameters become CLI options.
"""

import argparse
import inspect
import zlib
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from meterlake import plans
from meterlake.analyses import appliances, captures
from meterlake.analyses.dashboard import resolve_dashboard_scope, site_dashboard
from meterlake.functions.clock import DEFAULT_ZONE
from meterlake.jobs import archives, collector, compaction, dashboard, repair, series
from meterlake.operators.neighbourhood import rolling_mean
from meterlake.schema import INPUT_SCHEMAS, POLL_FIELDS, POLL_KEY, READINGS_SCHEMA
from meterlake.session import build_session
from meterlake.sources import logs
from meterlake.sources.catalog import Catalog
from meterlake.sources.database import Database
from meterlake.sources.history import History
from meterlake.sources.site_files import scan_device_tree, scan_log_files
from meterlake.sources.tables import (
    DEFAULT_COLUMNS,
    Excerpt,
    Scope,
    load,
    readings_table,
    scan,
    scan_readings,
)
from meterlake.streaming import flows, ingest, messages, panels, sequences
from meterlake.streaming.collector import StreamCollector
from meterlake.streaming.feeds import DEFAULT_PERIOD_S, Schedule, read_feed

LIVE_TABLES = {
    "readings": ingest.UploadedReadings,
    "meter-polls": ingest.MeterPolls,
    "deltas": sequences.Deltas,
    "threshold-alerts": sequences.ThresholdAlerts,
    "latest-values": panels.LatestValues,
    "daily-extremes": panels.DailyExtremes,
    "daily-consumption": panels.DailyConsumption,
    "trailing-range": panels.TrailingRange,
    "sensor-uptime": messages.SensorUptime,
    "supply-return-spread": messages.SupplyReturnSpread,
}

_TIME = {
    "type": datetime.fromisoformat,
    "help": "ISO time, UTC unless it says otherwise",
}
OPTIONS = {
    "tables": {"help": "folder with the input tables as NAME.parquet"},
    "source": {"help": "file or folder to read"},
    "frames": {"help": "file or folder of meter responses"},
    "dumps": {"help": "file or folder of thermometer texts"},
    "rules": {"help": "Parquet table of routing rules"},
    "file_format": {
        "choices": ["parquet", "json"],
        "help": "format of the captured input",
    },
    "target": {"help": "folder of the table to write"},
    "quarantine": {"help": "folder of the table for rejected input"},
    "archive": {"help": "earlier readings kept outside the target"},
    "backup": {"help": "folder of the backup table"},
    "checkpoint": {"help": "shared folder in which the stream records its progress"},
    "period": {
        "type": int,
        "help": "seconds between batches; 0 works off the backlog and stops",
    },
    "files_per_batch": {
        "type": int,
        "help": "split a backlog into batches of this many files",
    },
    "zone": {"help": "time zone of the sites"},
    "now": _TIME,
    "start": _TIME,
    "end": _TIME,
    "site": {"type": int, "help": "the site to show"},
    "today": {
        "type": date.fromisoformat,
        "help": "the first UTC date that is not finished",
    },
    "file_mb": {"type": int, "help": "target size of a file"},
    "wiring": {"help": "Parquet table of each site's appliances and their phases"},
    "column": {"help": "a numeric column of the wide table"},
    "width": {"type": int, "help": "polls in each mean"},
    "min_values": {
        "type": int,
        "help": "values that a mean needs; by default the width",
    },
    "name": {
        "choices": sorted(plans.all_queries()),
        "metavar": "NAME",
        "help": "see 'list'",
    },
    "raw": {"action": "store_true", "help": "the source is the sites' own text files"},
    "site_id": {"type": int, "help": "the id to give the site"},
    "kind": {"choices": list(LIVE_TABLES)},
    "quantity": {"help": "such as total_power"},
    "meter": {"type": int, "help": "1 is the heat pump, 2 the household"},
    "columns": {"nargs": "+", "help": "columns of the wide table"},
}


def query(
    spark: SparkSession,
    *,
    name: str,
    tables: str,
    site: int | None = None,
    start: datetime | None = None,
    end: datetime | None = None,
    now: datetime | None = None,
    zone: str = DEFAULT_ZONE,
) -> DataFrame:
    """Run a named query, optionally filtered by site and time range."""
    query_fn = plans.all_queries()[name]
    settings = {"now": now or datetime.now(UTC), "zone": zone}
    accepted_params = settings.keys() & inspect.signature(query_fn).parameters.keys()
    filtered_tables = Excerpt(tables, Scope(site, start, end))
    return query_fn(
        spark, filtered_tables, **{key: settings[key] for key in accepted_params}
    )


def show_dashboard(
    spark: SparkSession,
    *,
    source: str,
    site: int,
    start: datetime | None = None,
    end: datetime | None = None,
    now: datetime | None = None,
    zone: str = DEFAULT_ZONE,
) -> DataFrame:
    """Show all five dashboard panels for a site, defaulting to the last six hours."""
    scope = resolve_dashboard_scope(site, start, end, now)
    return site_dashboard(
        scan(spark, source, READINGS_SCHEMA, scope=scope), scope, zone
    )


def smooth(
    spark: SparkSession,
    *,
    source: str,
    column: str,
    width: int,
    min_values: int | None = None,
) -> DataFrame:
    """Compute the centred rolling mean of a column in the wide table."""
    return rolling_mean(
        scan_readings(spark, source, [*POLL_FIELDS, column]), column, width, min_values
    )


def disaggregate(
    spark: SparkSession, *, source: str, wiring: str, zone: str = DEFAULT_ZONE
) -> DataFrame:
    """Break down daily household energy by appliance, using owner-provided wiring data."""
    wiring_df = scan(spark, wiring, INPUT_SCHEMAS["appliance_wiring"])
    return appliances.disaggregate_appliances(
        scan(spark, source, READINGS_SCHEMA), zone, wiring_df
    )


def lookup(spark: SparkSession, *, tables: str, quantity: str, meter: int) -> DataFrame:
    """Read one quantity of one meter from the captured responses."""
    frames = load(spark, tables, "register_frames")
    return captures.lookup_quantity(
        frames, Catalog.load(spark, tables), quantity, meter
    )


def scan_devices(spark: SparkSession, *, source: str) -> DataFrame:
    """Read thermometer files laid out as SITE_ID/.../DEVICE_ID/w1_slave."""
    return scan_device_tree(spark, source)


def collect(
    spark: SparkSession,
    *,
    frames: str,
    dumps: str,
    tables: str,
    target: str,
    quarantine: str,
    archive: str | None = None,
    file_format: str = "parquet",
) -> None:
    """Ingest raw captures into the wide table."""
    archive_index = f"{target}/_archive-spans-{zlib.crc32(str(archive).encode()):x}"
    collector.Collector(
        Catalog.load(spark, tables),
        load(spark, tables, "sensors"),
        readings_table(spark, target),
        collector.quarantine_table(spark, quarantine),
        History(spark, archive, archive_index) if archive else None,
    ).ingest(
        scan(spark, frames, INPUT_SCHEMAS["register_frames"], file_format),
        scan(spark, dumps, INPUT_SCHEMAS["w1_dumps"], file_format),
    )


def write_logs(
    spark: SparkSession,
    *,
    dumps: str,
    target: str,
    zone: str = DEFAULT_ZONE,
    file_format: str = "parquet",
) -> None:
    """Append thermometer values to a text log per site and day."""
    logs.write_daily_logs(
        scan(spark, dumps, INPUT_SCHEMAS["w1_dumps"], file_format), target, zone
    )


def load_logs(
    spark: SparkSession,
    *,
    source: str,
    target: str,
    quarantine: str,
    zone: str = DEFAULT_ZONE,
    raw: bool = False,
) -> None:
    """Load archived log lines into a typed table."""
    lines = (
        scan_log_files(spark, source)
        if raw
        else scan(spark, source, INPUT_SCHEMAS["log_lines"])
    )
    quarantine_table = archives.invalid_lines_table(spark, quarantine)
    archives.load_daily_logs(
        lines, archives.logs_table(spark, target), quarantine_table, zone
    )


def load_exports(
    spark: SparkSession,
    *,
    source: str,
    target: str,
    quarantine: str,
    raw: bool = False,
    site_id: int | None = None,
) -> None:
    """Load a table of export lines, or raw SITE_ID/NAME.csv files, into a wide table."""
    tables = archives.exports_table(spark, target), archives.invalid_lines_table(
        spark, quarantine
    )
    if raw:
        archives.load_export_files(source, *tables, site_id)
    else:
        archives.load_table_exports(
            scan(spark, source, INPUT_SCHEMAS["export_lines"]), *tables
        )


def merge_exports(
    spark: SparkSession, *, tables: str, target: str, quarantine: str
) -> None:
    """Merge readings into a history table and backfill missing samples from exports."""
    archives.merge_exported_history(
        load(spark, tables, "readings"),
        load(spark, tables, "export_lines"),
        archives.history_table(spark, target),
        archives.invalid_lines_table(spark, quarantine),
    )


def load_readings(spark: SparkSession, *, source: str, target: str) -> None:
    """Insert polls from plain Parquet files into the wide table, skipping existing keys."""
    polls = scan(spark, source, READINGS_SCHEMA).distinct()
    readings_table(spark, target).open().insert_new(polls, POLL_KEY)


def write_series(spark: SparkSession, *, source: str, target: str) -> None:
    """Unpivot wide rows into the long-format table, with one series per signal."""
    series.write_measurements(
        scan(spark, source, READINGS_SCHEMA), series.points_table(spark, target)
    )


def merge_temperatures(spark: SparkSession, *, tables: str, target: str) -> None:
    """Merge the collector and message feeds into one value per thermometer and minute."""
    inputs = (
        load(spark, tables, name) for name in ("readings", "sensor_messages", "sensors")
    )
    series.merge_temperature_feeds(*inputs, series.minute_values_table(spark, target))


def update_daily_stats(
    spark: SparkSession, *, source: str, target: str, zone: str = DEFAULT_ZONE
) -> DataFrame:
    """Update the daily statistics table from a batch of wide rows."""
    stats = series.DailyStats(spark, target, zone)
    stats.apply(scan(spark, source, READINGS_SCHEMA))
    return stats.days.read()


def repair_intervals(spark: SparkSession, *, target: str, backup: str) -> None:
    """Back up the wide table and null out deltas where the poll interval is too short."""
    repair.repair_short_intervals(
        readings_table(spark, target), repair.backup_table(spark, backup)
    )


def rebuild_deltas(spark: SparkSession, *, target: str) -> DataFrame:
    """Fix incorrect deltas in the wide table and list the corrections."""
    return repair.rebuild_stored_deltas(readings_table(spark, target))


def compact(
    spark: SparkSession,
    *,
    target: str,
    today: date | None = None,
    file_mb: int = compaction.TARGET_FILE_BYTES >> 20,
) -> None:
    """Compact the wide table's completed daily partitions and print the rewritten dates."""
    table = readings_table(spark, target)
    today = today or datetime.now(UTC).date()
    print(*compaction.compact_wide_table(table, today, file_mb << 20), sep="\n")


def refresh_dashboard(
    spark: SparkSession,
    *,
    source: str,
    target: str,
    now: datetime | None = None,
    zone: str = DEFAULT_ZONE,
) -> DataFrame:
    """Overwrite the five panel tables and summarize their contents."""
    readings = scan(spark, source, READINGS_SCHEMA)
    dashboard.refresh_dashboard(readings, target, now or datetime.now(UTC), zone)
    return dashboard.describe_panels(dashboard.read_dashboard(spark, target))


def database_append(spark: SparkSession, *, source: str) -> None:
    """Append wide rows to the database configured by spark.meterlake.database.*."""
    database = Database.from_settings(spark)
    database.create_table()
    database.append(scan(spark, source, READINGS_SCHEMA))


def database_scan(
    spark: SparkSession,
    *,
    columns: Sequence[str] = DEFAULT_COLUMNS,
    site: int | None = None,
    start: datetime | None = None,
    end: datetime | None = None,
) -> DataFrame:
    """Read columns from the database configured by spark.meterlake.database.*."""
    return Database.from_settings(spark).scan(columns, Scope(site, start, end))


def database_import(spark: SparkSession, *, site_id: int) -> DataFrame:
    """Read a single-site database table and convert it to the wide table schema."""
    return Database.from_settings(spark).scan_single_site(site_id)


def stream_collect(
    spark: SparkSession,
    *,
    frames: str,
    dumps: str,
    tables: str,
    target: str,
    quarantine: str,
    checkpoint: str,
    period: int = DEFAULT_PERIOD_S,
    file_format: str = "parquet",
    files_per_batch: int | None = None,
) -> StreamingQuery:
    """Continuously ingest raw captures into the wide table."""
    job = StreamCollector(
        Catalog.load(spark, tables),
        load(spark, tables, "sensors"),
        readings_table(spark, target),
        collector.quarantine_table(spark, quarantine),
    )
    streaming_query = job.follow(
        read_feed(spark, frames, "register_frames", file_format, files_per_batch),
        read_feed(spark, dumps, "w1_dumps", file_format, files_per_batch),
        Schedule(checkpoint, period),
    )
    if not period:
        streaming_query.awaitTermination()
        job.settle()
    return streaming_query


def stream_table(
    spark: SparkSession,
    *,
    kind: str,
    source: str,
    target: str,
    checkpoint: str,
    period: int = DEFAULT_PERIOD_S,
    file_format: str = "parquet",
    files_per_batch: int | None = None,
    tables: str = ".",
) -> StreamingQuery:
    """Continuously update the wide table or a live view from uploaded files."""
    lookup_loaders = {
        "meter-polls": lambda: [Catalog.load(spark, tables)],
        "supply-return-spread": lambda: [load(spark, tables, "route_rules")],
    }
    live_table = LIVE_TABLES[kind](spark, target, *lookup_loaders.get(kind, list)())
    feed = read_feed(spark, source, live_table.feed, file_format, files_per_batch)
    return live_table.follow(feed, Schedule(checkpoint, period))


def stream_temperatures(
    spark: SparkSession,
    *,
    source: str,
    rules: str,
    target: str,
    checkpoint: str,
    period: int = DEFAULT_PERIOD_S,
    file_format: str = "parquet",
    files_per_batch: int | None = None,
) -> StreamingQuery:
    """Continuously route thermometer messages into named series."""
    feed = read_feed(spark, source, "sensor_messages", file_format, files_per_batch)
    routes = scan(spark, rules, INPUT_SCHEMAS["route_rules"])
    return flows.stream_temperatures(feed, routes, target, Schedule(checkpoint, period))


def stream_electrical(
    spark: SparkSession,
    *,
    frames: str,
    target: str,
    checkpoint: str,
    period: int = DEFAULT_PERIOD_S,
    file_format: str = "parquet",
    files_per_batch: int | None = None,
) -> StreamingQuery:
    """Continuously store grid frequency and voltage."""
    feed = read_feed(spark, frames, "register_frames", file_format, files_per_batch)
    return flows.stream_electrical(feed, target, Schedule(checkpoint, period))


COMMANDS = (
    query,
    show_dashboard,
    smooth,
    disaggregate,
    lookup,
    scan_devices,
    collect,
    write_logs,
    load_logs,
    load_exports,
    merge_exports,
    load_readings,
    write_series,
    merge_temperatures,
    update_daily_stats,
    repair_intervals,
    rebuild_deltas,
    compact,
    refresh_dashboard,
    database_append,
    database_scan,
    database_import,
    stream_collect,
    stream_table,
    stream_temperatures,
    stream_electrical,
)


def _add_options(parser: argparse.ArgumentParser, command: Callable) -> None:
    signature = inspect.signature(command)
    for name, parameter in list(signature.parameters.items())[1:]:
        required = parameter.default is parameter.empty
        kwargs = {"required": True} if required else {"default": parameter.default}
        parser.add_argument(f"--{name.replace('_', '-')}", **OPTIONS[name], **kwargs)
    if signature.return_annotation is DataFrame:
        parser.add_argument(
            "--output", help="new folder for the result; else some rows are shown"
        )
    parser.set_defaults(command=command)


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="meterlake")
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    subparsers.add_parser("list", help="List the named queries.").set_defaults(
        command=None
    )
    for command in COMMANDS:
        name = command.__name__.replace("_", "-")
        help_text = command.__doc__
        _add_options(
            subparsers.add_parser(name, help=help_text, description=help_text), command
        )
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    options = vars(_parser().parse_args(argv))
    command = options.pop("command")
    output = options.pop("output", None)
    if command is None:
        for name, query_fn in sorted(plans.all_queries().items()):
            print(f"{name:34} {query_fn.__doc__}")
        return
    result = command(spark or build_session(f"meterlake {command.__name__}"), **options)
    if isinstance(result, StreamingQuery):
        result.awaitTermination()
    elif output:
        result.write.parquet(output)
    elif result is not None:
        result.show(truncate=False)
