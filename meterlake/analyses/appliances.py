"""Disaggregate household energy by appliance using step changes in per-phase power.

Based on G. W. Hart, "Nonintrusive appliance load monitoring" (1992): a step down is matched to
an earlier step up of similar size, and the pair is classified by phase, size and duration.
Only large, resistive loads can be detected, such as the heating element of a dishwasher.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from meterlake.functions import clock
from meterlake.functions.clock import DAY, DEFAULT_ZONE, HOUR, MINUTE
from meterlake.operators.counters import delta_columns
from meterlake.operators.joins import lookup_join
from meterlake.operators.neighbourhood import apply_range_window, with_recent_previous
from meterlake.operators.ordered import BY_SEQ, BY_TIME, with_previous
from meterlake.operators.reshape import distinct_polls, stack_labelled
from meterlake.schema import HOUSE_ENERGY, PHASES, POLL_FIELDS


class Signature(NamedTuple):
    """An appliance's default phases, power range and run time range."""

    appliance: str
    phases: tuple[str, ...]
    kw: tuple[float, float]
    minutes: tuple[float, float]


# A load is labelled by its first match. Multi-phase signatures require two phases to switch on at once.
SIGNATURES = (
    Signature("cooker", PHASES, (0.8, 2.1), (0, 120)),
    Signature("dryer", ("l1",), (2.35, 3.2), (0, 180)),
    Signature("dishwasher", ("l1",), (1.6, 2.35), (7, 22)),
    Signature("washing_machine", ("l2",), (1.6, 2.35), (12, 50)),
    Signature("dishwasher", ("l1",), (1.6, 2.35), (22, 50)),
)

POWERS = tuple(f"{phase}_power_2" for phase in PHASES)
MIN_STEP_KW = 0.6
# A longer gap can hide a full on/off cycle, so its energy is left unattributed.
MAX_GAP_S = 16 * MINUTE
# Loads that stay on for more than a day count as background.
MAX_ON_S = DAY

# Ratio between logarithmic step size buckets. Steps in adjacent buckets count as similar in size.
SIZE_CLASS_FACTOR = 1.15


def _detect_power_steps(intervals: DataFrame) -> DataFrame:
    """Return the large power steps per phase, with the end time of the most recent outage."""
    step_cols = dict(zip(PHASES, (f"delta_{name}" for name in POWERS)))
    phases_up = sum(
        (F.col(step_col) >= MIN_STEP_KW).cast("int") for step_col in step_cols.values()
    )
    variants = {phase: {"step": step_col} for phase, step_col in step_cols.items()}
    stacked = stack_labelled(
        intervals, [*POLL_FIELDS, phases_up.alias("phases_up")], "phase", variants
    )
    is_after_outage = F.col("step").isNull()
    is_large_step = F.abs("step") >= MIN_STEP_KW

    def with_outage_end(df: DataFrame, window: WindowSpec) -> DataFrame:
        return df.withColumn(
            "resumed", F.max(F.when(is_after_outage, F.col("time"))).over(window)
        )

    events = stacked.filter(is_after_outage | is_large_step)
    return apply_range_window(events, MAX_ON_S, 0, with_outage_end).filter(
        is_large_step
    )


def _with_matching_step(power_steps: DataFrame) -> DataFrame:
    """Add ``partner``, the previous step of similar size on the same phase with no outage in between.

    Each step is replicated into the adjacent size buckets so that ``lag`` can find its match.
    Unmatched steps are dropped.
    """
    size_bucket = F.floor(F.log(SIZE_CLASS_FACTOR, F.abs("step")))
    replicated = power_steps.withColumn(
        "size", F.explode(F.sequence(size_bucket - 1, size_bucket + 1))
    )

    def with_previous_step(df: DataFrame, window: WindowSpec) -> DataFrame:
        step = F.struct("time", "seq", "step", "phases_up")
        return df.withColumn("partner", F.lag(step).over(window))

    paired = apply_range_window(
        replicated, MAX_ON_S, 0, with_previous_step, BY_TIME.per("phase", "size")
    )
    is_within_lookback = clock.seconds_between("partner.time", "time") <= MAX_ON_S
    has_no_outage = F.col("resumed").isNull() | (
        F.col("partner.time") >= F.col("resumed")
    )
    return paired.filter(
        (F.col("size") == size_bucket) & is_within_lookback & has_no_outage
    )


def _activations(intervals: DataFrame) -> DataFrame:
    """Return one row per on/off cycle, with ``time``, ``kw``, ``seconds`` and ``phases_up``."""
    return (
        _with_matching_step(_detect_power_steps(intervals))
        .filter((F.col("step") < 0) & (F.col("partner.step") > 0))
        .groupBy("site_id", "phase", "partner")
        .agg(F.min(F.struct("time", "seq", "step")).alias("off"))
        .select(
            *("site_id", "phase", "partner.time", "partner.phases_up"),
            F.least(F.col("partner.step"), -F.col("off.step")).alias("kw"),
            clock.seconds_between("partner.time", "off.time").alias("seconds"),
        )
    )


def _label_appliances(
    loads: DataFrame, wiring: DataFrame | None, signatures: Sequence[Signature]
) -> DataFrame:
    """Add ``appliance``. Default phases apply if a site has no wiring entries or an entry has no phase."""
    if wiring is None:
        loads = loads.withColumn("notes", F.lit(None).cast("array<string>"))
    else:
        wiring_notes = F.collect_set(
            F.concat_ws(" ", "appliance", F.lower("phase"))
        ).alias("notes")
        loads = lookup_join(
            loads, wiring.groupBy("site_id").agg(wiring_notes), ["site_id"], "left"
        )
    appliance = F.lit("other_large_load")
    for name, phases, kw_range, minutes_range in reversed(signatures):
        uses_default_phases = F.coalesce(F.array_contains("notes", name), F.lit(True))
        matches_override = F.array_contains(
            "notes", F.concat_ws(" ", F.lit(name), "phase")
        )
        matches_signature = F.col("kw").between(*kw_range) & (
            F.col("seconds") / MINUTE
        ).between(*minutes_range)
        matches_signature &= F.col("phases_up") >= min(len(phases), 2)
        matches_wiring = matches_override | (
            uses_default_phases & F.col("phase").isin(*phases)
        )
        appliance = F.when(matches_wiring & matches_signature, name).otherwise(
            appliance
        )
    return loads.withColumn("appliance", appliance)


def _split_energy_by_day(loads: DataFrame, zone: str) -> DataFrame:
    """Split each load's energy at local midnight. ``began`` is set only on the first day's row."""
    first_day_s = F.least("seconds", DAY - clock.seconds_of_day("time", zone))
    day_offset = F.explode(
        F.sequence(F.lit(0), (F.col("seconds") > first_day_s).cast("int"))
    )
    seconds = F.when(F.col("later") == 0, first_day_s).otherwise(
        F.col("seconds") - first_day_s
    )
    return loads.withColumn("later", day_offset).select(
        "site_id",
        F.date_add(clock.local_date("time", zone), F.col("later")).alias("local_date"),
        "appliance",
        F.when(F.col("later") == 0, F.col("time")).alias("began"),
        (F.col("kw") * seconds / HOUR).alias("explained"),
    )


def _day_totals(readings: DataFrame, intervals: DataFrame, zone: str) -> DataFrame:
    """Aggregate household energy per site and local day.

    ``counted`` sums the positive counter deltas in poll sequence order, excluding spurious zeros
    and counter resets. ``observed`` is the power integrated over ``covered_s`` seconds.
    """
    local_date = clock.local_date("time", zone).alias("local_date")
    counters = distinct_polls(readings.filter(F.col(HOUSE_ENERGY) != 0), HOUSE_ENERGY)
    delta = F.col(HOUSE_ENERGY) - F.col("previous")[HOUSE_ENERGY]
    counter_deltas = with_previous(counters, ["time", HOUSE_ENERGY], BY_SEQ).select(
        "site_id", local_date, F.when(delta >= 0, delta).alias("counted")
    )
    previous_kw = F.greatest(sum(F.col("previous")[name] for name in POWERS), F.lit(0))
    interval_power = intervals.select(
        "site_id", local_date, "gap_s", previous_kw.alias("kw")
    )
    return (
        counter_deltas.unionByName(interval_power, allowMissingColumns=True)
        .groupBy("site_id", "local_date")
        .agg(
            F.sum("counted").alias("counted"),
            F.zeroifnull(F.sum(F.col("kw") * F.col("gap_s") / HOUR)).alias("observed"),
            F.zeroifnull(F.sum("gap_s")).alias("covered_s"),
        )
    )


def disaggregate_appliances(
    readings: DataFrame,
    zone: str = DEFAULT_ZONE,
    wiring: DataFrame | None = None,
    signatures: Sequence[Signature] = SIGNATURES,
) -> DataFrame:
    """Return ``uses``, ``kwh`` and ``share`` per site, appliance and local day with household data.

    Each day's rows sum to the household counter delta since the last reading before that day,
    falling back to integrated power if there is no counter. ``covered_s`` is the time during which
    polls were frequent enough to detect steps. Energy in that time not assigned to an appliance is
    ``background``; the remainder is ``unattributed``. The optional ``wiring`` table maps each
    site's ``appliance`` to its ``phase``.
    """
    # Spark would infer the site_id not-null filter for only one consumer of ``intervals``.
    # Applying it explicitly lets both consumers share one scan.
    valid_readings = readings.filter(F.col("site_id").isNotNull()).dropna(
        subset=list(POWERS)
    )
    intervals = with_recent_previous(
        distinct_polls(valid_readings, *POWERS), POWERS, MAX_GAP_S
    )
    intervals = intervals.withColumns(delta_columns("previous", POWERS))
    appliances = (
        _split_energy_by_day(
            _label_appliances(_activations(intervals), wiring, signatures), zone
        )
        .groupBy("site_id", "local_date", "appliance")
        .agg(
            F.count_distinct("began").alias("uses"),
            F.sum("explained").alias("explained"),
        )
    )
    residuals = _day_totals(readings, intervals, zone).withColumn(
        "appliance", F.explode(F.lit(["background", "unattributed"]))
    )

    day_window = Window.partitionBy("site_id", "local_date")
    observed_kwh = F.max("observed").over(day_window)
    detected_kwh = F.sum("explained").over(day_window)
    total_kwh = F.coalesce(F.max("counted").over(day_window), observed_kwh)
    explained_kwh = F.least(F.zeroifnull(detected_kwh), total_kwh)
    covered_kwh = F.greatest(F.least(observed_kwh, total_kwh), explained_kwh)
    kwh = (
        F.when(F.col("appliance") == "background", covered_kwh - explained_kwh)
        .when(F.col("appliance") == "unattributed", total_kwh - covered_kwh)
        .otherwise(
            F.zeroifnull(F.try_divide(F.col("explained") * explained_kwh, detected_kwh))
        )
    )
    breakdown = appliances.unionByName(residuals, allowMissingColumns=True).select(
        *("site_id", "local_date", "appliance"),
        F.zeroifnull("uses").alias("uses"),
        kwh.alias("kwh"),
        F.try_divide(kwh, total_kwh).alias("share"),
        F.max("covered_s").over(day_window).alias("covered_s"),
    )
    return breakdown.dropna(subset="covered_s")
