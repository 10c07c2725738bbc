"""Parse CSV exports of the wide table in the legacy and current schemas."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterlake.functions.clock import parse_utc
from meterlake.operators.ordered import assign_poll_seq
from meterlake.schema import ORIGINAL_VALUES, READINGS_SCHEMA, VALUES
from meterlake.session import materialize

FIELD_COUNTS = (1 + len(ORIGINAL_VALUES), 1 + len(VALUES))

# Every field after the timestamp is \N for null or a plain decimal number. A cast alone would
# also accept padding, "NaN" and hexadecimal.
_VALUE_FIELDS_PATTERN = (
    r"\A[^,]*+(?:,(?:\\N|-?[0-9]++(?:\.[0-9]++)?(?:[eE][-+]?[0-9]++)?))*+\z"
)


def parse_export_lines(lines: DataFrame) -> DataFrame:
    """Add ``time``, the value columns, and a ``reason`` that is null unless the line is invalid."""
    line = F.col("line")
    numbers = F.transform(F.split(line, ","), lambda field: field.try_cast("double"))
    has_overflow = F.exists("_numbers", lambda number: F.abs(number) == float("inf"))
    reason = (
        F.when(line == "", "empty")
        .when(line.startswith("time,"), "header")
        .when(~F.size("_numbers").isin(*FIELD_COUNTS), "field_count")
        .when(F.col("time").isNull(), "bad_time")
        .when(~line.rlike(_VALUE_FIELDS_PATTERN) | has_overflow, "bad_number")
    )
    time = parse_utc(F.substring_index(line, ",", 1))
    value_columns = (
        F.get("_numbers", i).alias(name) for i, name in enumerate(VALUES, start=1)
    )
    parsed_df = lines.withColumns({"time": time, "_numbers": numbers})
    return parsed_df.select(
        *lines.columns, "time", *value_columns, reason.alias("reason")
    )


def exports_as_readings(lines: DataFrame) -> DataFrame:
    """Convert valid lines to wide table rows, so that every report can run on an export.

    Identical lines are deduplicated per site, and ``seq`` is assigned in time order.
    """
    deduplicated_df = lines.groupBy("site_id", "line").agg(
        F.min("line_id").alias("line_id")
    )
    valid_df = materialize(parse_export_lines(deduplicated_df).drop("line")).filter(
        F.col("reason").isNull()
    )
    return assign_poll_seq(valid_df, ["line_id"]).select(READINGS_SCHEMA.names)
