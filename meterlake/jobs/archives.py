"""Ingestion of historical text archives: table exports and daily logs.

Each line is either loaded into a typed table or quarantined with a reason. Lines are keyed
by site and ``line_id``, so loads are idempotent. Archives are bulk-loaded and never
rewritten, so their tables are partitioned by month.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampNTZType

from meterlake.functions.clock import DEFAULT_ZONE, utc_date
from meterlake.functions.thermometers import LOGGED_CELSIUS
from meterlake.schema import (
    BOOLEAN,
    LONG,
    STRING,
    TIMESTAMP,
    VALUES,
    double_fields,
    build_schema,
)
from meterlake.session import materialize
from meterlake.sources.exports import parse_export_lines
from meterlake.sources.logs import parse_log_lines
from meterlake.sources.site_files import scan_export_files
from meterlake.sources.store import Table, monthly_partitioning

_LINE_KEY = {"line_id": LONG, "site_id": LONG}
# Lineage columns, populated for lines read from raw site files.
ORIGIN = {"file_name": STRING, "line_no": LONG}

EXPORTED_READINGS = build_schema(
    _LINE_KEY | {"time": TIMESTAMP}, **double_fields(VALUES), **ORIGIN
)
LOGGED_TEMPERATURES = build_schema(
    _LINE_KEY
    | {"local_time": TimestampNTZType(), "time": TIMESTAMP, "ambiguous": BOOLEAN}
    | {"device_id": STRING, "celsius": LOGGED_CELSIUS}
)
MERGED_HISTORY = build_schema(
    {"site_id": LONG, "origin": STRING, "origin_id": LONG, "time": TIMESTAMP},
    **double_fields(VALUES)
)
INVALID_LINES = build_schema(_LINE_KEY | {"line": STRING, "reason": STRING}, **ORIGIN)


def exports_table(spark: SparkSession, path: str) -> Table:
    """Return the table of exported wide rows, keyed by site and source line."""
    return Table(spark, path, EXPORTED_READINGS, monthly_partitioning(utc_date("time")))


def logs_table(spark: SparkSession, path: str) -> Table:
    """Return the table of logged temperatures, with both local and UTC timestamps."""
    return Table(
        spark, path, LOGGED_TEMPERATURES, monthly_partitioning(utc_date("time"))
    )


def history_table(spark: SparkSession, path: str) -> Table:
    """Return the history table: ``stored`` rows keyed by ``seq``, ``export`` rows by line ID."""
    return Table(spark, path, MERGED_HISTORY, monthly_partitioning(utc_date("time")))


def invalid_lines_table(spark: SparkSession, path: str) -> Table:
    """Return the quarantine table of raw invalid lines and their rejection reasons."""
    return Table(spark, path, INVALID_LINES)


def _filter_valid(parsed: DataFrame) -> DataFrame:
    return parsed.filter(F.col("reason").isNull())


def _insert(lines: DataFrame, table: Table) -> None:
    columns = [name for name in lines.columns if name in table.schema.names]
    table.open().insert_new(lines.select(columns), list(_LINE_KEY))


def _quarantine_invalid(parsed: DataFrame, quarantine: Table) -> None:
    _insert(parsed.filter(F.col("reason").isNotNull()), quarantine)


def _load(parsed: DataFrame, table: Table, quarantine: Table) -> None:
    parsed = materialize(parsed)
    _insert(_filter_valid(parsed), table)
    _quarantine_invalid(parsed, quarantine)


def load_table_exports(lines: DataFrame, table: Table, quarantine: Table) -> None:
    """Load export lines in either format; the legacy format leaves the last six columns null."""
    _load(parse_export_lines(lines), table, quarantine)


def load_export_files(
    source: str, table: Table, quarantine: Table, site_id: int | None = None
) -> DataFrame:
    """Load the files found by ``scan_export_files`` and return a per-line load report.

    The report contains each line's origin, its number of ``fields``, a ``loaded`` flag, and
    the values stored for it in the table.
    """
    lines = scan_export_files(table.spark, source, site_id)
    load_table_exports(lines, table, quarantine)
    field_count = F.regexp_count("line", F.lit(",")) + 1
    line_metadata = lines.select(*_LINE_KEY, *ORIGIN, field_count.alias("fields"))
    return line_metadata.join(
        table.read().drop(*ORIGIN), list(_LINE_KEY), "left"
    ).select(
        "site_id",
        *ORIGIN,
        "fields",
        F.isnotnull("time").alias("loaded"),
        "time",
        *VALUES
    )


def load_daily_logs(
    lines: DataFrame, table: Table, quarantine: Table, zone: str = DEFAULT_ZONE
) -> None:
    """Load log lines, interpreting their timestamps as local time in ``zone``."""
    _load(parse_log_lines(lines, zone), table, quarantine)


def merge_exported_history(
    readings: DataFrame, lines: DataFrame, history: Table, quarantine: Table
) -> None:
    """Copy the readings into ``history`` and backfill it from exports.

    Exports have no poll sequence numbers, so a line is inserted only if no row exists for its
    site and time. Lines sharing that key are deduplicated, keeping the lowest ``line_id``.
    """
    stored = readings.distinct().withColumnRenamed("seq", "origin_id")
    stored = stored.withColumn("origin", F.lit("stored"))
    history.open().insert_new(stored, ["site_id", "origin", "origin_id"])
    parsed = materialize(parse_export_lines(lines))
    first_line = F.min_by(
        F.struct(F.col("line_id").alias("origin_id"), *VALUES), "line_id"
    )
    samples = (
        _filter_valid(parsed).groupBy("site_id", "time").agg(first_line.alias("line"))
    )
    exported = samples.select(
        "site_id", "time", F.lit("export").alias("origin"), "line.*"
    )
    history.insert_new(exported, ["site_id", "time"])
    _quarantine_invalid(parsed, quarantine)
