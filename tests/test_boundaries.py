"""Boundary-value tests for the reports, with hand-computed expected results."""

from datetime import date, datetime

import pytest
from pytest import approx

from meterlake.analyses import (
    consumption,
    dashboard,
    fleet,
    heating,
    quality,
    routing,
    weather,
)
from meterlake.jobs import collector
from meterlake.operators.neighbourhood import rolling_mean
from meterlake.schema import (
    HEAT_PUMP_ENERGY,
    HEAT_PUMP_POWER,
    HOT_WATER,
    HOUSE_ENERGY,
    HOUSE_PHASE_COUNTERS,
    OUTDOOR,
    RETURN,
    SUPPLY,
)
from meterlake.sources.history import History
from tests.building import (
    CATALOG,
    at,
    make_dump_text,
    make_poll_frames,
    readings,
    table,
    collect_sorted_tuples,
)

# Most cases cross UTC midnight, which is the chunk boundary for time series.
START = "2025-01-15 23:50"


def polls(spark, columns, *points):
    """Build readings from (seconds since START, values...) tuples, duplicating every row."""
    df = readings(
        spark, [{"time": at(START, s), **dict(zip(columns, v))} for s, *v in points]
    )
    return df.union(df)


@pytest.mark.parametrize(
    "start, compat, expected",
    [
        ("2024-10-26 23:00", False, {1: None, 2: 1.5, 3: 4}),
        ("2024-10-26 23:00", True, {1: None, 2: 3, 3: 4}),
        ("2025-03-29 23:00", False, {0: None, 1: 1, 3: 2, 4: 4}),
        ("2025-03-29 23:00", True, {0: None, 1: 1, 3: 2, 4: 4}),
    ],
)
def test_hourly_profile_handles_dst_transitions(spark, start, compat, expected):
    rows = [{"time": at(start, 3600 * n), HOUSE_ENERGY: 2**n} for n in range(4)]
    profile_df = consumption.hourly_consumption_profile(
        readings(spark, rows), compat=compat
    )
    assert dict(collect_sorted_tuples(profile_df, "hour", "house_kwh")) == expected


def test_regular_hour_requires_deviation_under_five_seconds(spark):
    df = polls(
        spark, ["l1_energy_2"], (0, 5), (60, 4), (3604, 6), (7209, 9), (10_804, 1)
    )
    hours = collect_sorted_tuples(
        consumption.hourly_phase_energy(df), "local_hour", "gap_s", "l1_kwh", "regular"
    )
    assert hours == [
        (0, 3604, 2, True),
        (1, 3605, 3, False),
        (2, 3595, -8, False),
        (3, None, None, False),
    ]


def test_row_deltas_order_by_time_then_seq_and_propagate_nulls(spark):
    df = polls(
        spark, ["l1_energy_1"], (600, 7), (0, 5), (600, 6), (700, None), (10**7, 9)
    )
    assert collect_sorted_tuples(
        quality.row_deltas(df), "seq", "previous_seq", "gap_s", "delta_l1_energy_1"
    ) == [
        (0, 1, 600, 2),
        (1, None, None, None),
        (2, 0, 0, -1),
        (3, 2, 100, None),
        (4, 3, 10**7 - 700, None),
    ]


def test_slope_is_null_for_duplicate_timestamp(spark):
    slopes_df = heating.derivative(
        polls(spark, [SUPPLY], (570, 30), (600, 31), (600, 35), (720, 34))
    )
    assert collect_sorted_tuples(slopes_df, "seq", "slope") == [
        (0, None),
        (1, 2),
        (2, None),
        (3, -0.5),
    ]


def test_attach_previous_matches_strictly_earlier_row_and_excludes_same_poll(
    spark, tmp_path
):
    polls(
        spark, [HEAT_PUMP_ENERGY], (-(10**7), 1), (600, None), (600, 3)
    ).write.parquet(f"{tmp_path}/r")
    poll_offsets = [(-1, -(10**7)), (1, 599), (2, 900), (7, 600)]
    frames_df = table(
        spark,
        "register_frames",
        [make_poll_frames(n, at(START, s), 0)[0] for n, s in poll_offsets],
    )
    joined_df = collector.attach_previous(frames_df, History(spark, f"{tmp_path}/r"))
    expected = [(-1, None, None), (1, 0, 1), (2, 1, None), (7, 2, 3)]
    assert (
        collect_sorted_tuples(joined_df, "seq", "previous_seq", "previous_energy_1")
        == expected
    )


def test_rejected_polls_list_only_missing_values(spark):
    valid_frames, corrupt_frames = (
        make_poll_frames(seq, at(START, 0.9), 1) for seq in (1, 2)
    )
    nan_override = {"words": [32704, 0]}
    frames = [
        *valid_frames,
        valid_frames[0] | nan_override,
        corrupt_frames[0] | nan_override,
        *corrupt_frames[1:],
    ]
    texts = {1: make_dump_text(12345678, "NO"), 2: make_dump_text(123456789)}
    dumps = [
        {"seq": n, "time": at(START), "device_id": "a", "payload": texts[n]}
        for n in texts
    ]
    captured_df = collector.captured_polls(
        table(spark, "register_frames", frames),
        table(spark, "w1_dumps", dumps),
        CATALOG,
        table(spark, "sensors", [{"device_id": "a", "measurement": OUTDOOR}]),
    )
    expected = [(1, 2, at(START), 2, f"{OUTDOOR},frequency_1")]
    assert collect_sorted_tuples(collector.rejected_polls(captured_df)) == expected


def test_sampling_gap_must_exceed_two_and_a_half_times_lower_median(spark):
    df = polls(
        spark, [], *((seconds,) for seconds in (400, 460, 520, 580, 730, 881, 1091))
    )
    gaps = collect_sorted_tuples(
        quality.sampling_gaps(df), "gap_s", "usual_s", "missed_polls"
    )
    assert gaps == [(151, 60, 2), (210, 60, 3)]


def test_stuck_thermometer_requires_ten_rows_and_three_hours(spark):
    seconds = [*range(0, 10_800, 1200), 10_799, 10_800]
    points = [
        (s, None if s == 10_799 else 1, 2 + (s == 10_800), 3 + (s < 2400))
        for s in seconds
    ]
    stuck_df = quality.stuck_thermometers(
        polls(spark, [OUTDOOR, SUPPLY, RETURN], *points)
    )
    assert collect_sorted_tuples(stuck_df, "measurement", "n", "value") == [
        (OUTDOOR, 10, 1)
    ]


def test_voltage_range_is_inclusive_and_excursions_allow_900_second_gaps(spark):
    points = (
        (0, 207),
        (1, 206.9),
        (500, None),
        (901, 200),
        (1802, 206),
        (1803, 253.1),
        (1804, 253),
    )
    excursions_df = quality.voltage_excursions(polls(spark, ["l2_voltage_1"], *points))
    expected = [(1, "low", 2, 200), (4, "low", 1, 206), (5, "high", 1, 253.1)]
    assert (
        collect_sorted_tuples(excursions_df, "first_seq", "kind", "n", "worst_voltage")
        == expected
    )


def test_heat_pump_run_requires_power_above_half_a_kilowatt(spark):
    columns = [HEAT_PUMP_POWER, HEAT_PUMP_ENERGY, SUPPLY, RETURN]
    df = polls(
        spark,
        columns,
        (0, 0.5, 0),
        (1, 0.6, 1, 35, 30),
        (901, 3, 2.5, 40, 33),
        (1802, 3),
    )
    runs = collect_sorted_tuples(
        heating.heat_pump_runs(df), "first_seq", "n", "kwh", "max_supply", "mean_spread"
    )
    assert runs == [(1, 2, 1.5, 40, 6), (3, 1, None, None, None)]


def test_reheat_requires_two_steep_intervals_and_two_degree_rise(spark):
    points = (
        (-60, 39),
        (540, 40, 1),
        (600, 41),
        (660, 42, 3),
        (720, 42),
        (780, 50),
        (840, 50),
    )
    df = polls(spark, [HOT_WATER, HEAT_PUMP_ENERGY], *points, (900, 51), (960, 51.9))
    reheats = collect_sorted_tuples(
        heating.hot_water_reheats(df),
        "first_seq",
        "start_celsius",
        "end_celsius",
        "kwh",
    )
    assert reheats == [(1, 40, 42, 2)]


def test_power_integration_uses_1_to_900_second_intervals_and_skips_counter_resets(
    spark,
):
    points = (0, 1, 10), (900, 3, 11), (900, 9, 12), (1801, 9, 13), (1861, 9, 0)
    daily_df = quality.power_vs_counter(
        polls(spark, [HEAT_PUMP_POWER, HEAT_PUMP_ENERGY], *points)
    )
    assert collect_sorted_tuples(daily_df) == [
        (1, 1, date(2025, 1, 16), 900, 0.5, 1, 0.5)
    ]


def test_load_curve_includes_0_to_50_kwh_and_breaks_ties_by_lowest_site_id(spark):
    rows = [
        {"site_id": site, "time": at(START, 3600 * hour), HOUSE_ENERGY: kwh * hour}
        for site, kwh in enumerate([50.5, 0, 50, 50, -1])
        for hour in (0, 1, 3)
    ]
    expected = [(2, at("2025-01-16"), 3, 100, approx(100 / 3), 50, 2)]
    assert collect_sorted_tuples(fleet.load_curve(readings(spark, rows))) == expected


def test_setting_change_effect_compares_fourteen_days_before_and_after(spark):
    rows = [
        {
            "time": at("2025-01-20", day * 86400 + s),
            OUTDOOR: day,
            HEAT_PUMP_ENERGY: kwh * s,
        }
        for day, kwh in {-15: 99, -14: 2, -2: 1, -1: 4, 0: 6, 13: 8, 14: 99}.items()
        for s in (0, 1)
    ]
    changes_df = table(
        spark, "setting_changes", [{"change_id": 5, "valid_from": date(2025, 1, 20)}]
    )
    effect_df = weather.setting_change_effect(changes_df, readings(spark, rows))
    assert collect_sorted_tuples(effect_df) == [
        (5, 1, date(2025, 1, 20), 2, 2, 3, 7, -7.5, 6.5, 4)
    ]


def test_daily_quality_counts_defects_after_deduplication(spark):
    df = polls(
        spark, ["delta_time", OUTDOOR], (600, 30, 85), (599, 29.9, 85.1), (600, None)
    )
    columns = "utc_date", "n", "repeats", "short_intervals", "clock_behind", "power_on"
    assert collect_sorted_tuples(quality.daily_data_quality(df), *columns) == [
        (date(2025, 1, 15), 1, 1, 1, 1, 0),
        (date(2025, 1, 16), 2, 2, 0, 0, 1),
    ]


def test_cooling_rate_band_starts_at_4am_and_allows_two_hour_gaps(spark):
    band_start = 3 * 3600 + 600
    df = polls(
        spark,
        [HOT_WATER],
        (band_start - 7800, 52),
        (band_start - 600, 50),
        (band_start, 49),
        (band_start + 7201, 48),
    )
    bands = collect_sorted_tuples(
        heating.cooling_rate_by_band(df), "in_band", "covered_s", "kelvin_per_hour"
    )
    assert bands == [(False, 7200, -1), (True, 600, -6)]


def test_red_threshold_includes_eighty_degrees(spark):
    counts_df = dashboard.classify_thresholds(
        polls(spark, [SUPPLY], (0, 79.9), (1, 80), (2, None))
    )
    assert collect_sorted_tuples(counts_df.filter("red_rows > 0")) == [
        (1, SUPPLY, 2, 2, 2, at(START, 1), at(START, 1))
    ]


def test_top_consumption_days_break_ties_by_earliest_date(spark):
    points = (
        (day * 86400 + s, kwh * s)
        for day, kwh in enumerate([1, 2, 3, 2])
        for s in (0, 1)
    )
    top_days_df = weather.top_consumption_days(
        polls(spark, [HEAT_PUMP_ENERGY], *points)
    )
    assert [
        day.day for _, day in collect_sorted_tuples(top_days_df, "place", "local_date")
    ] == [18, 17, 19]


def test_heaviest_phase_breaks_ties_by_lowest_phase_number(spark):
    df = polls(
        spark, [*HOUSE_PHASE_COUNTERS, HOUSE_ENERGY], (0, 0, 0, 0, 0), (900, 1, 2, 2, 6)
    )
    shares = collect_sorted_tuples(
        consumption.phase_shares(df),
        "unexplained_kwh",
        "heaviest_phase",
        "heaviest_share",
    )
    assert shares == [(1, "L2", 0.4)]


def test_near_miss_topic_differs_only_by_padding_or_ascii_case(spark):
    messages_df = table(
        spark,
        "sensor_messages",
        [{"time": at(START), "topic": t} for t in ("AB", "Ä", "X", None)],
    )
    rules_df = table(
        spark,
        "route_rules",
        [{"topic": t, "measurement": "m"} for t in (" ab", "ä", "X")],
    )
    assert collect_sorted_tuples(
        routing.unrouted_topics(messages_df, rules_df), "topic", "near_miss"
    ) == [("AB", True), ("Ä", False)]


def test_even_width_rolling_mean_uses_row_window_with_extra_preceding_row(spark):
    df = polls(
        spark, [OUTDOOR], (0, 1), (600, 2), (10**7, None), (10**8, 6), (10**8, 10)
    )
    means = collect_sorted_tuples(
        rolling_mean(df, OUTDOOR, 4, 3), "seq", f"{OUTDOOR}_mean"
    )
    assert means == [(0, None), (1, None), (2, 3), (3, 6), (4, None)]
    with pytest.raises(ValueError, match="width"):
        rolling_mean(df, OUTDOOR, 4, 5)


def test_dashboard_uses_inclusive_six_hour_range_and_given_time_zone(spark):
    df = polls(spark, [OUTDOOR], (-1, 9), (0, 1), (600, 2), (21_600, None), (21_601, 9))
    dashboard_df = dashboard.site_dashboard(
        df, dashboard.resolve_dashboard_scope(1, now=at(START, 21_600)), "UTC"
    )

    def collect_points(panel, series, *columns):
        return collect_sorted_tuples(
            dashboard_df.filter(f"panel = '{panel}' and series = '{series}'"),
            "seq",
            *columns,
        )

    assert collect_points("outdoor_trend", OUTDOOR, "value") == [
        (1, 1),
        (2, 2),
        (3, None),
    ]
    assert collect_points("temperature_graph", OUTDOOR, "in_band") == [
        (1, False),
        (2, False),
        (3, True),
    ]
    assert collect_points("current_values", OUTDOOR, "value") == [(3, None)]
    assert collect_points("daily_extremes", "outdoor_max", "local_time", "value") == [
        (1, datetime(2025, 1, 15), 1),
        (3, datetime(2025, 1, 16), 2),
    ]
