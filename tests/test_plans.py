"""Tests for physical plan properties that only matter at scale."""

import re

import pytest
from pyspark.sql import functions as F

from meterlake.analyses import quality
from meterlake.operators.joins import lookup_join
from meterlake.plans import all_queries
from meterlake.schema import COUNTERS
from meterlake.sources.tables import Excerpt, Scope
from tests.building import at

QUERIES = all_queries()

POLL_LEVEL_QUERIES = [
    "cooling_rate_by_band",
    "counter_drops",
    "daily_data_quality",
    "derivative",
    "detect_heating_faults",
    "disaggregate_appliances",
    "flow_vs_collector",
    "heat_pump_runs",
    "hot_water_cooling_rate",
    "hot_water_reheats",
    "monthly_consumption",
    "power_vs_counter",
    "quarter_hour_consumption",
    "rolling_mean",
    "row_deltas",
    "sampling_gaps",
    "stuck_thermometers",
    "voltage_excursions",
]


@pytest.fixture
def plan_of(large, folders, capsys):
    def explain_query(name, scan_filter=Scope()):
        QUERIES[name](large, Excerpt(folders["rough"], scan_filter)).explain()
        return re.sub(r"#\d+L?", "", capsys.readouterr().out)

    return explain_query


@pytest.mark.parametrize("name", POLL_LEVEL_QUERIES)
def test_poll_level_windows_are_partitioned_by_chunk(plan_of, name):
    plan = plan_of(name)
    partition_specs = re.findall(
        r"windowspecdefinition\(([\w, ]*?)\b(?:time|seq) ASC", plan
    )
    assert partition_specs and all(
        re.search(r"\b_(day|block|tile)\b", keys) for keys in partition_specs
    )
    assert not re.search("SinglePartition|Broadcast|Cartesian|Python|Pandas", plan)


@pytest.mark.parametrize(
    "name, shuffles",
    [
        ("decode_float_registers", 0),
        ("parse_w1_dumps", 0),
        ("classify_thresholds", 1),
        ("heating_curve_fit", 1),
        ("latest_rows", 1),
        ("phase_load_profile", 2),
        ("hourly_consumption_profile", 2),
        ("compare_consumption_definitions", 2),
        ("forecast_household_load", 2),
        ("quarter_hour_consumption", 2),
        ("heat_pump_runs", 3),
        ("stuck_thermometers", 3),
        ("voltage_excursions", 3),
    ],
)
def test_plan_has_one_scan_and_expected_shuffle_count(plan_of, name, shuffles):
    plan = plan_of(name)
    assert (plan.count("FileScan"), plan.count("Exchange ")) == (1, shuffles)


@pytest.mark.parametrize(
    "name, shuffles",
    [
        ("hot_water_cooling_rate", 3),
        ("rolling_mean", 3),
        ("row_deltas", 4),
        ("sampling_gaps", 6),
    ],
)
def test_executed_plan_reuses_one_scan_across_branches(
    large, folders, capsys, name, shuffles
):
    result = QUERIES[name](large, folders["rough"])
    result.collect()
    result.explain()
    final_plan = capsys.readouterr().out.partition("== Initial Plan ==")[0]
    assert (final_plan.count("FileScan"), final_plan.count("- Exchange ")) == (
        1,
        shuffles,
    )


@pytest.mark.parametrize(
    "name", sorted(name for name in QUERIES if name.startswith("panel_"))
)
def test_panels_push_down_site_and_time_filters(plan_of, name):
    plan = plan_of(name, Scope(7, at("2025-03-30"), at("2025-03-31")))
    pushed_filters = re.search(r"PushedFilters: \[(.*?)\]", plan)[1]
    filters = "EqualTo(site_id,7)", "GreaterThanOrEqual(time,", "LessThanOrEqual(time,"
    assert all(predicate in pushed_filters for predicate in filters)


def test_caller_filter_is_pushed_down_through_panel_sort(large, folders, capsys):
    QUERIES["panel_temperatures_power"](large, folders["rough"]).where(
        "site_id = 3"
    ).explain()
    assert "EqualTo(site_id,3)" in capsys.readouterr().out


@pytest.mark.parametrize(
    "name, filters",
    [
        ("panel_outdoor_trend", ["GreaterThanOrEqual(time,", "LessThanOrEqual(time,"]),
        ("lookup_quantity", ["EqualTo(meter,1)", "EqualTo(address,28)"]),
        ("heating_curve_fit", ["GreaterThan(total_power_1,0.5)"]),
    ],
)
def test_filters_are_pushed_down(plan_of, name, filters):
    pushed_filters = re.search(r"PushedFilters: \[(.*?)\]", plan_of(name))[1]
    assert all(predicate in pushed_filters for predicate in filters)


@pytest.mark.parametrize(
    "name, columns",
    [
        (
            "phase_load_profile",
            {"site_id", "time", "l1_energy_2", "l2_energy_2", "l3_energy_2"},
        ),
        ("cooling_rate_by_band", {"site_id", "seq", "time", "warmwassertemperatur"}),
        ("sampling_gaps", {"site_id", "time"}),
    ],
)
def test_unused_columns_are_pruned(plan_of, name, columns):
    schemas = re.findall(r"ReadSchema: struct<(.*)>", plan_of(name))
    assert {
        field.split(":")[0] for schema in schemas for field in schema.split(",")
    } == columns


def test_single_site_does_not_cause_partition_skew(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    polls = session.range(80_000).select(
        F.floor(F.col("id") / 1e9).alias("site_id"),
        F.col("id").alias("seq"),
        F.timestamp_seconds(F.col("id") * 120).alias("time"),
        *(F.col("id").cast("double").alias(name) for name in COUNTERS),
    )
    sites = session.range(3).toDF("site_id")
    for result in (quality.row_deltas(polls), lookup_join(polls, sites, ["site_id"])):
        partition_sizes = [
            row["count"]
            for row in result.groupBy(F.spark_partition_id()).count().collect()
        ]
        assert sum(partition_sizes) == 80_000 and max(partition_sizes) < 0.4 * 80_000
