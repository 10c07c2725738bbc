from datetime import datetime, time, timedelta
from zoneinfo import ZoneInfo

import pytest
from pyspark.sql import functions as F

from meterlake.functions import clock
from meterlake.functions.values import level, mask_outliers
from tests.building import at, readings, collect_dicts, collect_sorted_tuples

# Start dates covering DST transitions in the tested and session time zones, plus the Unix epoch.
TRANSITION_DATES = (
    "2024-10-26",
    "2025-03-29",
    "2025-03-08",
    "2025-04-05",
    "2024-11-02",
    "1969-12-31",
)


def evaluate(spark, *columns):
    aliased_columns = (column.alias(f"c{i}") for i, column in enumerate(columns))
    return tuple(collect_dicts(spark.range(1).select(*aliased_columns))[0].values())


@pytest.mark.parametrize(
    "zone", ["Europe/Berlin", "UTC", "Asia/Kathmandu", "Australia/Lord_Howe"]
)
def test_calendar_functions_match_zoneinfo(spark, zone):
    timestamps = sorted(
        at(day, step * 900 - 0.25) for day in TRANSITION_DATES for step in range(192)
    )
    calendar_df = readings(spark, [{"time": t} for t in timestamps]).select(
        "time",
        clock.local_time("time", zone).alias("wall"),
        clock.local_date("time", zone).alias("date"),
        clock.local_hour("time", zone).alias("hour"),
        clock.utc_offset_seconds("time", zone).alias("offset"),
        clock.format_time("time", zone).alias("text"),
        clock.is_repeated_local_time("time", zone).alias("repeats"),
        clock.floor_time("time", clock.HOUR).alias("hour_start"),
    )

    def make_expected_row(timestamp):
        local = timestamp.astimezone(ZoneInfo(zone))
        return (
            timestamp,
            local.replace(tzinfo=None),
            local.date(),
            local.hour,
            local.utcoffset() // timedelta(seconds=1),
            f"{local:%Y-%m-%d %H:%M:%S}",
            local.utcoffset() != local.replace(fold=1).utcoffset(),
            timestamp.replace(minute=0, second=0, microsecond=0),
        )

    assert collect_sorted_tuples(calendar_df) == [
        make_expected_row(timestamp) for timestamp in timestamps
    ]


@pytest.mark.parametrize(
    "text, moment",
    [
        ("2024-10-27 02:30:00", at("2024-10-27 00:30")),
        ("2024-10-27 03:00:00", at("2024-10-27 02:00")),
        ("2025-03-30 02:30:00", None),
        ("2025-02-29 12:00:00", None),
        ("2025-01-01 23:59:60", None),
        ("2025-01-01 12:00:00\n", None),
    ],
)
def test_parses_local_time_to_utc(spark, text, moment):
    assert evaluate(spark, clock.local_to_utc(clock.parse_utc(F.lit(text)))) == (
        moment,
    )


def test_naive_literals_are_utc(spark):
    assert evaluate(spark, clock.timestamp_literal(datetime(2025, 3, 30, 2, 30))) == (
        at("2025-03-30 02:30"),
    )


def test_daily_band_is_half_open_and_may_span_midnight(spark):
    timestamps = [
        at(f"2025-01-01 {t}") for t in ("02:59:59.9", "03:00", "18:59:59", "19:00")
    ]
    bands_df = readings(spark, [{"time": t} for t in timestamps]).select(
        "seq",
        clock.in_daily_band("time", time(4), time(20)).alias("day"),
        clock.in_daily_band("time", time(20), time(4)).alias("night"),
    )
    assert collect_sorted_tuples(bands_df) == [
        (0, False, True),
        (1, True, False),
        (2, True, False),
        (3, False, True),
    ]


def test_level_thresholds_are_inclusive(spark):
    values = [F.lit(v).cast("double") for v in (59.9, 60, 79.9, 80, None)]
    assert evaluate(spark, *map(level, values)) == (
        "green",
        "green",
        "green",
        "red",
        None,
    )
    custom_levels = (level(value, {80: "red", 60: "amber"}) for value in values)
    assert evaluate(spark, *custom_levels) == ("green", "amber", "amber", "red", None)


def test_outliers_are_set_to_null_not_clamped(spark):
    masked = (mask_outliers(F.lit(value), 0.1) for value in (-0.2, -0.1, 0.1, 0.11))
    assert evaluate(spark, *masked) == (None, -0.1, 0.1, None)
