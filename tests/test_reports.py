"""Test report queries against hand-calculated results."""

from datetime import date

import pytest
from pytest import approx

from meterlake.analyses import consumption, dashboard, heating, quality, weather
from meterlake.plans import all_queries
from meterlake.schema import HEAT_PUMP_ENERGY, HOT_WATER, OUTDOOR
from tests.building import at, readings, collect_dicts, collect_sorted_tuples


def series(spark, column, points):
    return readings(spark, [{"time": time, column: value} for time, value in points])


@pytest.mark.parametrize("compat, hour_8", [(False, 4.0), (True, 1.0)])
def test_phase_profile_uses_only_on_the_hour_readings(spark, compat, hour_8):
    points = {
        "2022-06-01 06:00:00": 10,
        "2022-06-01 06:30:00": 10.5,
        "2022-06-01 07:00:04": 11,
        "2022-06-01 08:00:09": 13,
        "2022-06-01 09:00:05": 16,
        "2022-06-01 10:00:00": 20,
        "2022-07-01 06:00:00": 100,
        "2022-07-01 07:00:00": 107,
    }
    df = series(spark, "l1_energy_2", ((at(time), kwh) for time, kwh in points.items()))
    profile = consumption.phase_load_profile(df, compat=compat)
    assert collect_sorted_tuples(profile, "hour", "l1_kwh", "l2_kwh") == [
        ("10", 3.0, None),
        ("8", hour_8, None),
    ]


@pytest.mark.parametrize(
    "start, polls, compat, expected",
    [
        ("2022-10-29 23:00", 5, False, {"1": 1, "2": 1, "3": 1}),
        ("2022-10-29 23:00", 5, True, {"1": 1, "2": 2, "3": 1}),
        ("2022-03-27 00:00", 3, False, {"1": 1, "3": 1}),
        ("2022-03-27 00:00", 3, True, {"3": 1}),
    ],
)
def test_phase_profile_across_dst_transitions(spark, start, polls, compat, expected):
    df = series(spark, "l1_energy_2", ((at(start, 3600 * i), i) for i in range(polls)))
    profile = consumption.phase_load_profile(df, compat=compat)
    assert dict(collect_sorted_tuples(profile, "hour", "l1_kwh")) == expected


@pytest.fixture
def four_days(spark):
    points = [
        ("01 05:00", -1, 100),
        ("01 17:00", 1, 120),
        ("01 23:30", 4, 122),
        ("02 17:00", 6, 138),
        ("03 05:00", 9, 140),
        ("03 17:00", 11, 149),
        ("04 05:00", 14, 150),
        ("04 17:00", 16, 151),
    ]
    rows = [
        {"time": at(f"2022-01-{t}"), OUTDOOR: c, HEAT_PUMP_ENERGY: e}
        for t, c, e in points
    ]
    return readings(spark, rows)


def test_daily_consumption_uses_local_days(four_days):
    days = collect_sorted_tuples(
        consumption.daily_consumption(four_days), "local_date", "heat_pump_kwh"
    )
    assert [kwh for _, kwh in days] == [None, 18, 11, 2]
    days = collect_sorted_tuples(
        consumption.daily_consumption(four_days, "UTC"), "local_date", "heat_pump_kwh"
    )
    assert [kwh for _, kwh in days] == [None, 16, 11, 2]


def test_daily_extremes_use_utc_days(four_days):
    extremes = collect_sorted_tuples(
        dashboard.daily_extremes(four_days), "outdoor_min", "outdoor_max"
    )
    assert extremes == [(-1, 4), (6, 6), (9, 11), (14, 16)]


def test_regression_excludes_day_with_exactly_one_kwh(four_days):
    (fit,) = collect_sorted_tuples(
        weather.temperature_consumption_fit(four_days), "n", "r", "slope", "intercept"
    )
    assert fit == approx((3, -0.987829, -1.1, 20.5), abs=1e-6)


@pytest.mark.parametrize(
    "temperatures, energies, expected",
    [
        ([3], [5], (None, None)),
        ([0.1] * 3, [5, 6, 7], (None, None)),
        ([1, 2], [5, 5], (None, 0)),
    ],
)
def test_regression_returns_null_for_zero_variance(
    spark, temperatures, energies, expected
):
    rows = [
        {
            "time": at("2025-01-01", day * 86400 + end),
            OUTDOOR: celsius,
            HEAT_PUMP_ENERGY: kwh * end,
        }
        for day, (celsius, kwh) in enumerate(zip(temperatures, energies))
        for end in (0, 1)
    ]
    fit = weather.temperature_consumption_fit(readings(spark, rows))
    assert collect_sorted_tuples(fit, "r", "slope") == [expected]


def test_slopes_are_per_minute_and_masked_when_steep(spark):
    points = [
        (0, 50),
        (60, 49.9375),
        (89, 49.9375),
        (119, 50.9375),
        (119, 51),
        (239, None),
    ]
    df = series(spark, HOT_WATER, ((at("2025-01-01 23:59", s), c) for s, c in points))
    rates = collect_sorted_tuples(
        heating.hot_water_cooling_rate(df), "seq", "water_slope", "water_slope_masked"
    )
    assert [slope for _, slope, _ in rates] == [None, -0.0625, 0, 2, None, None]
    assert [masked for _, _, masked in rates] == [None, -0.0625, 0, None, None, None]


def test_counter_glitches_and_restarts(spark):
    values = [100, 101, 0, 102, None, 1, 3, 2]
    points = ((at("2025-01-05", i * 60), kwh) for i, kwh in enumerate(values))
    df = series(spark, HEAT_PUMP_ENERGY, points)
    drops = collect_sorted_tuples(quality.counter_drops(df), "seq", "kind")
    assert drops == [(2, "glitch"), (5, "restart"), (7, "open")]
    assert collect_sorted_tuples(
        consumption.monthly_consumption(df), "kwh", "n", "restarts"
    ) == [(4, 5, 2)]


def test_quarter_hours_interpolate_gaps_up_to_two_hours_across_midnight(spark):
    seconds = [0, 7200, 14_400, 21_601, 21_700]
    start = "2025-01-01 20:01"
    df = series(spark, HEAT_PUMP_ENERGY, ((at(start, s), s / 900) for s in seconds))
    quarters = collect_sorted_tuples(
        consumption.quarter_hour_consumption(df), "quarter_start", "kwh"
    )
    assert quarters == [(at("2025-01-01 20:15", 900 * i), approx(1)) for i in range(15)]


def test_display_values_round_half_away_from_zero(spark):
    values = {
        OUTDOOR: -1.25,
        HOT_WATER: 33.25,
        "frequency_1": 49.995,
        "l1_voltage_1": 230.15,
    }
    display_df = dashboard.current_values(
        readings(spark, [{"time": at("2025-01-01"), **values}])
    )
    columns = OUTDOOR, HOT_WATER, "grid_frequency", "grid_voltage"
    assert collect_sorted_tuples(display_df, *columns) == [(-1.3, 33.3, 50.0, 230.2)]


def test_degree_day_ranking_assigns_same_rank_to_ties(spark):
    rows = [
        {
            "site_id": site,
            "time": at(f"2025-01-10 {time}"),
            OUTDOOR: 0,
            HEAT_PUMP_ENERGY: counter,
        }
        for site, kwh in enumerate([10, 40, 40, 20])
        for time, counter in [("00:00", 0), ("20:00", kwh)]
    ]
    ranking = weather.degree_day_ranking(readings(spark, rows))
    assert collect_sorted_tuples(ranking, "site_id", "fleet_rank") == [
        (0, 4),
        (1, 1),
        (2, 1),
        (3, 3),
    ]
    assert set(collect_sorted_tuples(ranking, "month_start", "degree_days")) == {
        (date(2025, 1, 1), 20)
    }


@pytest.mark.parametrize(
    "name, order",
    [
        ("panel_outdoor_trend", ["time"]),
        ("panel_temperatures_power", ["time"]),
        ("panel_temperature_graph", ["time"]),
        ("panel_daily_extremes", ["day_start"]),
        ("temperature_vs_consumption", ["local_date", "location"]),
    ],
)
def test_chart_queries_return_sorted_rows(spark, folders, name, order):
    rows = collect_dicts(all_queries()[name](spark, folders["rough"]))
    sort_keys = [[row[column] for column in ("site_id", *order)] for row in rows]
    assert sort_keys and sort_keys == sorted(sort_keys)
