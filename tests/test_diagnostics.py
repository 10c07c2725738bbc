"""Tests for fault detection and appliance disaggregation on synthetic and field trial data."""

import random
from collections import Counter
from datetime import date

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pytest import approx

from meterlake.analyses.appliances import POWERS, disaggregate_appliances
from meterlake.analyses.faults import RULES, detect_heating_faults
from meterlake.schema import (
    CIRCULATION,
    HEAT_PUMP_ENERGY,
    HEAT_PUMP_POWER,
    HOT_WATER,
    HOUSE_ENERGY,
    OUTDOOR,
    RETURN,
    SUPPLY,
)
from meterlake.sources.tables import load
from tests.building import at, readings, collect_dicts, table, collect_sorted_tuples

LOCAL_MIDNIGHT = "2024-12-31 23:00"


def make_heating_history(site, fault, faulty_days):
    """Generate five days of five-minute polls, with occasional nulls and power-on values."""
    rng, energy, rows = random.Random(site), 100.0, []
    for poll in range(5 * 288):
        active_fault = fault if poll // 288 + 1 in faulty_days else None
        running_by_fault = {
            "short_cycling": poll % 3 == 0,
            "idle_in_cold": 0,
            "nonstop_in_mild_weather": 1,
        }
        is_running = running_by_fault.get(active_fault, poll % 18 < 6)
        is_circulating = {
            "circulation_stuck_on": True,
            "circulation_stuck_off": False,
        }.get(active_fault, 4 <= poll // 12 % 24 < 20)
        spread = {"swapped_thermometers": -5, "no_heat_delivered": 0.2}.get(
            active_fault, 5
        ) * is_running
        tank_celsius = 30 if active_fault == "tank_not_heated" else 48
        energy += 0.25 * is_running
        row = {
            OUTDOOR: 14 if active_fault == "nonstop_in_mild_weather" else 2,
            RETURN: 30,
            SUPPLY: 30 + spread,
            HOT_WATER: tank_celsius,
            CIRCULATION: tank_celsius - 5 if is_circulating else 18,
        }
        if rng.random() < 0.05:
            row[rng.choice(list(row))] = rng.choice([None, 85, 127.937])
        meter_values = {
            HEAT_PUMP_POWER: 3 if is_running else 0.02,
            HEAT_PUMP_ENERGY: energy,
        }
        rows.append(
            row
            | meter_values
            | {"site_id": site, "time": at(LOCAL_MIDNIGHT, poll * 300)}
        )
    return rows


def test_detects_each_fault_only_on_affected_days(spark):
    faults = [None, *RULES]
    rows = [
        row
        for site, f in enumerate(faults)
        for row in make_heating_history(site, f, {2, 3, 5})
    ]
    result_df = detect_heating_faults(
        readings(spark, rows), table(spark, "setting_changes", [])
    )
    healthy_rows = collect_sorted_tuples(
        result_df.filter("site_id = 0"), "fault", "status", "days"
    )
    assert healthy_rows == [(fault, "sound", 5) for fault in sorted(RULES)]
    failing_df = result_df.filter("status = 'failing'")
    assert collect_sorted_tuples(
        failing_df, "site_id", "fault", "first_date", "last_date", "days"
    ) == [
        (site, fault, date(2025, 1, first), date(2025, 1, last), last - first + 1)
        for site, fault in enumerate(faults)
        for first, last in [(2, 3), (5, 5)]
        if fault
    ]


def test_fault_references_latest_setting_change_within_lookback(spark):
    dates = [date(2024, 12, 30), date(2024, 12, 31), date(2025, 1, 6), None]
    changes = [{"change_id": i, "valid_from": day} for i, day in enumerate(dates)]
    df = readings(spark, make_heating_history(1, "short_cycling", {1, 5}))
    result_df = detect_heating_faults(df, table(spark, "setting_changes", changes))
    cycles_per_hour = approx(4, abs=0.1)
    expected = [
        (date(2025, 1, 1), cycles_per_hour, 1),
        (date(2025, 1, 5), cycles_per_hour, None),
    ]
    assert (
        collect_sorted_tuples(
            result_df.filter("status = 'failing'"),
            "first_date",
            "evidence",
            "change_id",
        )
        == expected
    )


def test_rule_is_unchecked_when_input_is_mostly_null(spark):
    rows = [
        row | {HEAT_PUMP_ENERGY: None, HOT_WATER: None}
        for row in make_heating_history(1, None, ())
    ]
    rows[100] |= {HEAT_PUMP_ENERGY: 100, HOT_WATER: 35}
    result_df = detect_heating_faults(
        readings(spark, rows), table(spark, "setting_changes", [])
    )
    unchecked_faults = [
        "circulation_stuck_off",
        "circulation_stuck_on",
        "idle_in_cold",
        "tank_not_heated",
    ]
    assert collect_sorted_tuples(
        result_df.filter("status != 'sound'"), "fault", "status", "days"
    ) == [(fault, "unchecked", 5) for fault in unchecked_faults]


@pytest.mark.parametrize("every, status", [(3, "failing"), (12, "unchecked")])
def test_infers_short_cycling_from_counter_unless_polls_are_too_sparse(
    spark, every, status
):
    df = readings(spark, make_heating_history(1, "short_cycling", range(9))[::every])
    result_df = detect_heating_faults(df, table(spark, "setting_changes", []))
    assert collect_sorted_tuples(
        result_df.filter("fault = 'short_cycling'"), "status", "days"
    ) == [(status, 5)]


@pytest.fixture
def trial(spark, folders):
    return lambda name: spark.read.parquet(f"{folders['large sample']}/{name}.parquet")


def test_detected_faults_match_service_visit_findings(spark, trial):
    intervals_df = detect_heating_faults(
        trial("trial_readings"), table(spark, "setting_changes", [])
    )
    daily_df = intervals_df.withColumn(
        "day", F.explode(F.sequence("first_date", "last_date"))
    )
    detected_faults = set(
        collect_sorted_tuples(
            daily_df.filter("status = 'failing'"), "site_id", "day", "fault"
        )
    )
    visits = set(
        collect_sorted_tuples(
            trial("service_visits").dropna(), "site_id", "local_date", "finding"
        )
    )
    for fault in {finding for *_, finding in visits} - {"none"}:
        reported_faults = {visit for visit in visits if visit[2] == fault}
        assert len(reported_faults & detected_faults) >= 0.75 * len(
            reported_faults
        ), fault
    healthy_days = {visit[:2] for visit in visits if visit[2] == "none"}
    assert len(
        healthy_days & {detection[:2] for detection in detected_faults}
    ) <= 0.1 * len(healthy_days)


def make_household_readings(spark, loads, minutes=range(1440)):
    """Build per-minute readings on a noisy base load; ``loads`` are (phase, start, minutes, kW)."""
    rng = random.Random(0)
    rows = []
    for minute in minutes:
        row = {name: rng.uniform(0.08, 0.12) for name in POWERS}
        for phase, start, duration, kw in loads:
            row[POWERS[phase - 1]] += kw * (start <= minute < start + duration)
        rows.append(row | {"time": at(LOCAL_MIDNIGHT, minute * 60)})
    return readings(spark, rows)


def energy_by_appliance(df, wiring_df=None):
    rows = collect_dicts(disaggregate_appliances(df, wiring=wiring_df))
    return {
        row["appliance"]: (row["uses"], approx(row["kwh"], rel=0.04)) for row in rows
    }


def test_disaggregates_overlapping_appliances(spark):
    dryer_across_utc_midnight = (1, 30, 90, 2.8)
    overlapping_dishwasher = (1, 50, 20, 1.8)
    cooker = [(1, 700, 30, 1.2), (2, 700, 45, 2.0)]
    other_loads = [(1, 900, 20, 1.8), (2, 500, 15, 2.0), (3, 400, 2, 2.4)]
    df = make_household_readings(
        spark,
        [dryer_across_utc_midnight, overlapping_dishwasher, *cooker, *other_loads],
    )
    assert energy_by_appliance(df.union(df)) == {
        "dryer": (1, 4.2),
        "dishwasher": (2, 1.2),
        "cooker": (1, 2.1),
        "washing_machine": (1, 0.5),
        "other_large_load": (1, 0.08),
        "background": (0, 7.2),
        "unattributed": (0, 0),
    }


def test_power_steps_are_not_paired_across_an_outage(spark):
    df = make_household_readings(
        spark, [(1, 30, 120, 2.8)], [*range(61), *range(120, 181)]
    )
    assert set(energy_by_appliance(df)) == {"background", "unattributed"}


@pytest.mark.parametrize("data", ["sample", "rough"])
def test_daily_shares_sum_to_one(spark, folders, data):
    share_totals = Counter()
    for row in collect_dicts(
        disaggregate_appliances(load(spark, folders[data], "readings"))
    ):
        assert row["kwh"] >= 0
        if row["kwh"]:
            share_totals[row["site_id"], row["local_date"]] += row["share"]
    assert share_totals and list(share_totals.values()) == approx(
        [1] * len(share_totals)
    )


@pytest.mark.parametrize("period, covered_s", [(1, 86_400), (15, 86_400), (60, 0)])
def test_daily_energy_sums_to_counter_delta(spark, period, covered_s):
    dryer = (1, 600, 60, 2.8)
    overnight_ev_charge = (3, 1200, 480, 3.7)
    minute = (F.unix_seconds("time") - at(LOCAL_MIDNIGHT).timestamp()) / 60
    counter = 50 + minute * 0.3 / 60
    for _, start, duration, kw in (dryer, overnight_ev_charge):
        counter += (
            F.least(F.greatest(minute - start, F.lit(0)), F.lit(duration)) * kw / 60
        )
    df = make_household_readings(
        spark, [dryer, overnight_ev_charge], range(-period, 2880, period)
    )
    result_df = disaggregate_appliances(df.withColumn(HOUSE_ENERGY, counter)).cache()
    assert collect_sorted_tuples(
        result_df.groupBy("local_date", "covered_s").sum("kwh")
    ) == [
        (date(2024, 12, 31), 0, 0),
        (date(2025, 1, 1), covered_s, approx(7.2 + 2.8 + 3.7 * (240 - period) / 60)),
        (date(2025, 1, 2), covered_s, approx(7.2 + 3.7 * (240 + period) / 60)),
    ]
    totals = dict(collect_sorted_tuples(result_df.groupBy("appliance").sum("kwh")))
    expected = (
        {"dryer": 2.8, "other_large_load": 29.6}
        if covered_s
        else {"unattributed": 46.8}
    )
    assert {name: totals[name] for name in expected} == approx(expected, rel=0.04)


def test_wiring_table_overrides_default_appliance_phases(spark):
    df = make_household_readings(
        spark, [(1, 100, 60, 2.8), (3, 300, 60, 2.5), (2, 500, 30, 2.0)]
    )
    wiring_rows = [{"appliance": "dryer", "phase": "L3"}] * 2 + [
        {"appliance": "washing_machine"}
    ]
    usage = energy_by_appliance(df, table(spark, "appliance_wiring", wiring_rows))
    assert [
        usage[name] for name in ("other_large_load", "dryer", "washing_machine")
    ] == [
        (1, 2.8),
        (1, 2.5),
        (1, 1.0),
    ]


def test_appliance_estimates_match_submeters(trial):
    window = Window.partitionBy("site_id", "appliance").orderBy("local_date")
    has_next_day = F.lead("local_date").over(window) == F.date_add("local_date", 1)
    daily_kwh = F.when(
        has_next_day, F.lead("counter_kwh").over(window) - F.col("counter_kwh")
    )
    metered_df = (
        trial("appliance_counters").distinct().withColumn("used", daily_kwh).dropna()
    )
    estimated_df = disaggregate_appliances(
        trial("trial_readings"), wiring=trial("appliance_wiring")
    )
    joined_df = metered_df.join(
        estimated_df, ["site_id", "local_date", "appliance"], "left"
    )
    relative_error = F.sum(F.abs(F.zeroifnull("kwh") - F.col("used"))) / F.sum("used")
    errors = dict(
        collect_sorted_tuples(
            joined_df.groupBy("appliance").agg(relative_error.alias("error"))
        )
    )
    assert len(errors) == 4 and max(errors.values()) < 0.6, errors
