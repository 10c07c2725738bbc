"""Data quality checks on the wide table: outages, clock steps, counter faults and stuck sensors."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from meterlake.functions import clock
from meterlake.functions.clock import DEFAULT_ZONE, HOUR
from meterlake.functions.thermometers import POWER_ON_CELSIUS
from meterlake.functions.values import any_null
from meterlake.operators.counters import delta_columns, with_deltas
from meterlake.operators.neighbourhood import apply_range_window
from meterlake.operators.ordered import (
    BY_SEQ,
    BY_TIME,
    BY_TIME_ONLY,
    previous_non_null,
    next_non_null,
    with_preceding_max,
    with_non_null_neighbours,
)
from meterlake.operators.ranking import lower_median
from meterlake.operators.reshape import (
    unpivot_by_meter,
    distinct_polls,
    melt,
    stack_labelled,
)
from meterlake.operators.runs import find_runs
from meterlake.schema import (
    CHANNELS,
    COUNTERS,
    HEAT_PUMP_POWER,
    HOUSE_POWER,
    METERS,
    PHASES,
    POLL_FIELDS,
    TEMPERATURES,
    TOTAL_COUNTERS,
)

# Rows stored less than this long after the previous row are double polls with unusable deltas.
MIN_INTERVAL_S = 30

# Nominal 230 V with the permitted grid tolerance of 10%.
VOLTAGE_BAND = (207.0, 253.0)
VOLTAGES = tuple(f"{phase}_voltage_1" for phase in PHASES)
PHASE_COUNTERS = tuple(name for name in COUNTERS if name not in TOTAL_COUNTERS)


def row_deltas(
    readings: DataFrame, counters: Sequence[str] = PHASE_COUNTERS
) -> DataFrame:
    """Compute time and counter deltas between polls. Counter resets yield negative deltas."""
    return with_deltas(distinct_polls(readings, *counters), counters).select(
        *POLL_FIELDS,
        F.col("previous.seq").alias("previous_seq"),
        "gap_s",
        *(f"delta_{name}" for name in counters),
    )


def sampling_gaps(readings: DataFrame, factor: float = 2.5) -> DataFrame:
    """Find gaps longer than ``factor`` times the site's median gap and estimate missed polls."""
    times = readings.select("site_id", "time").distinct()
    gaps = with_deltas(times, [], BY_TIME_ONLY).filter(F.col("gap_s").isNotNull())
    median_gaps = lower_median(
        gaps, ["site_id"], "gap_s", "usual_s", per=[BY_TIME.chunk]
    )
    return (
        gaps.join(median_gaps, BY_TIME.chunk_keys)
        .filter(F.col("gap_s") > factor * F.col("usual_s"))
        .select(
            "site_id",
            F.col("previous.time").alias("gap_start"),
            F.col("time").alias("gap_end"),
            "gap_s",
            "usual_s",
            (F.floor(F.try_divide("gap_s", "usual_s") + 0.5) - 1).alias("missed_polls"),
        )
    )


def daily_data_quality(readings: DataFrame) -> DataFrame:
    """Count duplicate polls and polls with each type of defect, per site and UTC day."""
    defects = {
        "short_intervals": F.col("delta_time") < MIN_INTERVAL_S,
        "meters_missing": any_null(CHANNELS),
        "temperatures_missing": any_null(TEMPERATURES),
        "power_on": F.lit(POWER_ON_CELSIUS).isin(*map(F.col, TEMPERATURES)),
    }
    # Shuffle four flags instead of their 37 source columns.
    polls = readings.withColumns(defects).groupBy(*POLL_FIELDS, *defects).count()
    return (
        with_preceding_max(polls, "newest_time", F.col("time"), BY_SEQ)
        .groupBy("site_id", clock.utc_date("time").alias("utc_date"))
        .agg(
            F.count("*").alias("n"),
            F.sum(F.col("count") - 1).alias("repeats"),
            F.count_if("short_intervals").alias("short_intervals"),
            F.count_if(F.col("time") < F.col("newest_time")).alias("clock_behind"),
            F.count_if("meters_missing").alias("meters_missing"),
            F.count_if("temperatures_missing").alias("temperatures_missing"),
            F.count_if("power_on").alias("power_on"),
        )
    )


def counter_drops(readings: DataFrame, counters: Sequence[str] = COUNTERS) -> DataFrame:
    """Classify counter drops as a ``glitch`` if the next reading recovers, else a ``restart``.

    A drop in the counter's last reading cannot be classified yet and is labelled ``open``.
    """
    polls = with_non_null_neighbours(
        distinct_polls(readings, *counters), counters, BY_SEQ
    )
    any_drop = F.expr(" or ".join(f"{name} < {name}_before" for name in counters))
    variants = {
        name: {
            "value_before": f"{name}_before",
            "value": name,
            "value_after": f"{name}_after",
        }
        for name in counters
    }
    before = F.col("value_before")
    after = F.col("value_after")
    kind = (
        F.when(after >= before, "glitch")
        .when(after < before, "restart")
        .otherwise("open")
    )
    return (
        stack_labelled(polls.filter(any_drop), list(POLL_FIELDS), "channel", variants)
        .filter(F.col("value") < before)
        .select(
            "site_id",
            "channel",
            "seq",
            "time",
            before,
            "value",
            after,
            kind.alias("kind"),
        )
    )


def stuck_thermometers(
    readings: DataFrame, min_rows: int = 10, min_duration_s: int = 3 * HOUR
) -> DataFrame:
    """Find long runs in which a thermometer reports exactly the same value."""

    def mask_isolated_values(name: str) -> Column:
        """Null out values that differ from both neighbours, so the unpivot skips most values."""
        value = F.col(name)
        chunk_window = BY_TIME.within_chunk
        has_changed = value != previous_non_null(name, chunk_window)
        is_isolated = (
            has_changed
            & (value != next_non_null(name, chunk_window))
            & F.lit(min_rows > 1)
        )
        point = F.struct(value.alias("celsius"), has_changed.alias("changed"))
        return F.when(is_isolated | value.isNull(), None).otherwise(point)

    polls = BY_TIME.cut(distinct_polls(readings, *TEMPERATURES))
    polls = polls.withColumns(
        {name: mask_isolated_values(name) for name in TEMPERATURES}
    )
    points = melt(polls, [*POLL_FIELDS, BY_TIME.chunk], TEMPERATURES).select(
        "*", "value.*"
    )
    meets_min_duration = (
        clock.seconds_between("first_time", "last_time") >= min_duration_s
    )
    runs = find_runs(
        points,
        "celsius",
        keep=(F.col("n") >= min_rows) & meets_min_duration,
        axis=BY_TIME.per("measurement"),
        starts=F.col("changed"),
    )
    columns = "site_id", "measurement", "first_seq", "first_time", "last_time", "n"
    return runs.select(*columns, F.col("celsius").alias("value"))


def voltage_excursions(readings: DataFrame, max_gap_s: int = 900) -> DataFrame:
    """Find runs in which a phase's voltage is too ``low`` or too ``high``."""
    min_voltage, max_voltage = VOLTAGE_BAND
    value, kind = F.col("value"), F.col("kind")

    def mask_consecutive_normal(name: str) -> Column:
        """Keep only the first of consecutive normal values, since only it can end an excursion.

        Nearly all values are normal, so the unpivot skips most of the data.
        """
        previous = previous_non_null(name, BY_TIME.within_chunk)
        both_normal = F.col(name).between(*VOLTAGE_BAND) & previous.between(
            *VOLTAGE_BAND
        )
        return F.when(both_normal, None).otherwise(F.col(name))

    polls = BY_TIME.cut(distinct_polls(readings, *VOLTAGES))
    polls = polls.withColumns(
        {name: mask_consecutive_normal(name) for name in VOLTAGES}
    )
    voltages = melt(
        polls, [*POLL_FIELDS, BY_TIME.chunk], VOLTAGES, "channel"
    ).withColumn(
        "kind",
        F.when(value < min_voltage, "low")
        .when(value > max_voltage, "high")
        .otherwise("normal"),
    )
    aggregations = {"lowest": (F.min, value), "highest": (F.max, value)}
    runs = find_runs(
        voltages,
        "kind",
        aggregations,
        max_gap_s,
        keep=kind != "normal",
        axis=BY_TIME.per("channel"),
    )
    worst_voltage = F.when(kind == "low", F.col("lowest")).otherwise(F.col("highest"))
    columns = "site_id", "channel", "first_seq", "kind", "first_time", "last_time", "n"
    return runs.select(*columns, worst_voltage.alias("worst_voltage"))


def power_vs_counter(
    readings: DataFrame, zone: str = DEFAULT_ZONE, max_gap_s: int = 900
) -> DataFrame:
    """Compare the trapezoidal integral of power with the counter delta, per meter and local day."""
    samples = {}
    for meter in METERS:
        kw = F.col(f"total_power_{meter}")
        kwh = F.col(f"total_energy_{meter}")
        sample = F.struct("time", kw.alias("kw"), kwh.alias("kwh"))
        samples[f"sample_{meter}"] = F.when(kw.isNotNull() & kwh.isNotNull(), sample)

    def add_previous_samples(df: DataFrame, window: WindowSpec) -> DataFrame:
        return df.withColumns(
            {f"{name}_before": previous_non_null(name, window) for name in samples}
        )

    polls = distinct_polls(readings, HEAT_PUMP_POWER, HOUSE_POWER, *TOTAL_COUNTERS)
    paired = apply_range_window(
        polls.withColumns(samples), max_gap_s, 0, add_previous_samples
    )
    intervals = (
        unpivot_by_meter(
            paired, ["site_id"], current="sample_{}", previous="sample_{}_before"
        )
        .select("site_id", "meter", "current.*", "previous")
        .withColumns(delta_columns("previous", ["kwh"]))
    )
    trapezoid = (F.col("kw") + F.col("previous.kw")) / 2 * F.col("gap_s") / HOUR
    return (
        intervals.filter(
            F.col("gap_s").between(1, max_gap_s) & (F.col("delta_kwh") >= 0)
        )
        .groupBy("site_id", "meter", clock.local_date("time", zone).alias("local_date"))
        .agg(
            F.sum("gap_s").alias("covered_s"),
            F.sum(trapezoid).alias("power_kwh"),
            F.sum("delta_kwh").alias("counter_kwh"),
        )
        .withColumn("ratio", F.try_divide("power_kwh", "counter_kwh"))
    )
