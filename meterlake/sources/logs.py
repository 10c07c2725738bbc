"""Read and write daily text logs of thermometer readings.

Each line has the local time, device ID and temperature in Celsius, separated by two spaces::

    2025-01-15--13-05-09  28-0123456789ab  23.18
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterlake.functions import clock
from meterlake.functions.clock import DEFAULT_ZONE
from meterlake.functions.thermometers import DEVICE_ID, LOGGED_CELSIUS, logged_celsius
from meterlake.operators.reshape import conform_to_schema
from meterlake.schema import DATE, LONG, STRING, build_schema

SEPARATOR = "  "

_LOG_SCHEMA = build_schema({}, site_id=LONG, local_date=DATE, line=STRING)

_TIMESTAMP_PATTERN = (
    r"\A([0-9]{4}-[0-9]{2}-[0-9]{2})--([0-9]{2})-([0-9]{2})-([0-9]{2})\z"
)

# Older loggers wrote zero as "0" and omitted the leading zero before the decimal point.
_VALUE_PATTERN = r"\A(?:0|-?[0-9]{0,5}\.[0-9]{2})\z"


def format_log_lines(dumps: DataFrame, zone: str = DEFAULT_ZONE) -> DataFrame:
    """Format each thermometer payload as a log ``line``. Unparseable payloads get an empty value."""
    dashed_time = F.translate(clock.format_time("time", zone), ":", "-")
    timestamp = F.replace(dashed_time, F.lit(" "), F.lit("--"))
    value = F.coalesce(logged_celsius("payload").cast("string"), F.lit(""))
    return dumps.select(
        "site_id",
        clock.local_date("time", zone).alias("local_date"),
        "time",
        F.concat_ws(SEPARATOR, timestamp, "device_id", value).alias("line"),
    )


def write_daily_logs(dumps: DataFrame, folder: str, zone: str = DEFAULT_ZONE) -> None:
    """Append to the logs under ``folder/site_id=.../local_date=.../``; each run adds files."""
    partition_columns = "site_id", "local_date"
    (
        format_log_lines(dumps, zone)
        .hint("rebalance", *partition_columns)
        .sortWithinPartitions(*partition_columns, "time", "line")
        .drop("time")
        .write.mode("append")
        .partitionBy(*partition_columns)
        .text(folder)
    )


def scan_daily_logs(spark: SparkSession, folder: str) -> DataFrame:
    """Read every line written by ``write_daily_logs`` and extract its device ID and temperature."""
    lines = spark.read.text(folder, lineSep="\n").withColumnRenamed("value", "line")
    line_pattern = rf"(?s)\A[^ ]*{SEPARATOR}(.*){SEPARATOR}([^ ]*)\z"
    return conform_to_schema(lines, _LOG_SCHEMA).select(
        "site_id",
        "local_date",
        F.regexp_extract("line", line_pattern, 1).alias("device_id"),
        F.regexp_extract("line", line_pattern, 2)
        .try_cast(LOGGED_CELSIUS)
        .alias("celsius"),
        "line",
    )


def parse_log_lines(lines: DataFrame, zone: str = DEFAULT_ZONE) -> DataFrame:
    """Parse each ``line`` into typed columns and add a ``reason`` that is null for valid lines.

    Logs have no UTC offset. A time in the repeated hour at the end of DST resolves to the
    earlier instant and is flagged as ``ambiguous``.
    """
    stripped_line = F.regexp_replace("line", r"\r\z", "")
    timestamp, device_id, value = (F.get("_fields", i) for i in range(3))
    wall_clock = F.when(
        timestamp.rlike(_TIMESTAMP_PATTERN),
        F.regexp_replace(timestamp, _TIMESTAMP_PATTERN, "$1 $2:$3:$4"),
    )
    reason = (
        F.when(F.col("line").isin("", "\r"), "empty")
        .when(F.size("_fields") != 3, "field_count")
        .when(F.col("time").isNull(), "bad_time")
        .when(~device_id.rlike(rf"\A{DEVICE_ID}\z"), "bad_device")
        .when(value == "", "no_value")
        .when(~value.rlike(_VALUE_PATTERN), "bad_value")
    )
    return (
        lines.withColumn("_fields", F.split(stripped_line, SEPARATOR))
        .withColumn("_wall_clock", clock.parse_utc(wall_clock))
        .withColumn("time", clock.local_to_utc(F.col("_wall_clock"), zone))
        .select(
            *lines.columns,
            clock.local_time("time", zone).alias("local_time"),
            "time",
            clock.is_repeated_local_time("time", zone).alias("ambiguous"),
            device_id.alias("device_id"),
            value.try_cast(LOGGED_CELSIUS).alias("celsius"),
            reason.alias("reason"),
        )
    )
