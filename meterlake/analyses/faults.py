"""Rule-based fault detection for heating systems.

Signals are aggregated per site and local day. A rule is evaluated only on days when its input
signals cover enough hours; other days are reported as unchecked. Rules require most of a day's
polls to agree, so a single bad reading does not trigger a fault.
"""

from datetime import time
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterlake.analyses.heating import RUNNING_ABOVE_KW
from meterlake.functions import clock
from meterlake.functions.clock import DEFAULT_ZONE, HOUR
from meterlake.functions.thermometers import mask_invalid_temperature
from meterlake.functions.values import span
from meterlake.operators.ordered import BY_TIME, previous_non_null
from meterlake.operators.reshape import distinct_polls, melt
from meterlake.schema import (
    CIRCULATION,
    HEAT_PUMP_ENERGY,
    HEAT_PUMP_POWER,
    HOT_WATER,
    OUTDOOR,
    RETURN,
    SUPPLY,
)


class Rule(NamedTuple):
    """SQL expressions over ``daily_signals``: precondition, failure condition and evidence metric."""

    applies: str
    fails: str
    evidence: str


RULES = {
    # At most one start can be detected per polling interval.
    "short_cycling": Rule(
        "power_hours >= 3 and power_polls >= 3 * power_hours",
        "starts >= 2.2 * power_hours",
        "starts / power_hours",
    ),
    "swapped_thermometers": Rule(
        "spread_hours >= 4", "reversed_share >= 0.8", "spread"
    ),
    "no_heat_delivered": Rule("spread_hours >= 4", "level_share >= 0.8", "spread"),
    "circulation_stuck_on": Rule("night_hours >= 4", "night_flow >= 0.9", "night_flow"),
    "circulation_stuck_off": Rule("day_hours >= 8", "day_flow <= 0.1", "day_flow"),
    "tank_not_heated": Rule(
        "tank_hours >= 20", "tank_rise < 2 and tank_min < 40", "tank_min"
    ),
    # A heat pump that provides no space heating may still heat the tank twice a day.
    "idle_in_cold": Rule(
        "least(power_hours, counter_hours, outdoor_hours) >= 18 and outdoor < 8",
        "starts <= 4 and duty <= 0.1 and kwh < 5",
        "kwh",
    ),
    "nonstop_in_mild_weather": Rule(
        "least(power_hours, outdoor_hours) >= 20",
        "duty >= 0.95 and outdoor > 10",
        "duty",
    ),
}

# The circulation pump runs from 04:00 to 20:00; these ranges allow for the pipe's thermal lag.
PUMP_ON = (time(5), time(20))
PUMP_OFF = (time(22), time(4))

# While water circulates, the return temperature is within this many degrees of the tank's.
CIRCULATING_WITHIN_KELVIN = 10.0
WARM_TANK_CELSIUS = 38.0

# A run or pause between polls is inferred if the counter delta deviates from the expected energy
# by more than 20% plus this margin.
UNOBSERVED_RUN_KWH = 0.04


def _pump_started_since(prev_poll: Column) -> Column:
    """Return whether the pump started since ``prev_poll``, even if both polls show the same state."""
    kw = F.col(HEAT_PUMP_POWER)
    elapsed_hours = clock.seconds_between(prev_poll["time"], "time") / HOUR
    delta_kwh = F.col(HEAT_PUMP_ENERGY) - prev_poll[HEAT_PUMP_ENERGY]
    prev_kw = prev_poll[HEAT_PUMP_POWER]
    has_paused = (
        delta_kwh < 0.8 * F.least(kw, prev_kw) * elapsed_hours - UNOBSERVED_RUN_KWH
    )
    has_run = (
        delta_kwh > 1.2 * F.greatest(kw, prev_kw) * elapsed_hours + UNOBSERVED_RUN_KWH
    )
    is_running = kw > RUNNING_ABOVE_KW
    return F.when(prev_kw > RUNNING_ABOVE_KW, is_running & has_paused).when(
        prev_kw.isNotNull(), is_running | has_run
    )


def daily_signals(readings: DataFrame, zone: str = DEFAULT_ZONE) -> DataFrame:
    """Compute the metrics used by the fault rules, per site and local day.

    ``NAME_hours`` counts the hours of the day in which that signal has a non-null value.
    """
    temperature_cols = OUTDOOR, SUPPLY, RETURN, HOT_WATER, CIRCULATION
    day_window = BY_TIME.within_chunk
    is_running = F.col(HEAT_PUMP_POWER) > RUNNING_ABOVE_KW
    meter_reading = F.when(
        is_running.isNotNull(), F.struct("time", HEAT_PUMP_POWER, HEAT_PUMP_ENERGY)
    )
    polls = (
        distinct_polls(readings, HEAT_PUMP_POWER, HEAT_PUMP_ENERGY, *temperature_cols)
        .withColumns(
            {name: mask_invalid_temperature(name) for name in temperature_cols}
        )
        .withColumn(HEAT_PUMP_ENERGY, F.nullif(HEAT_PUMP_ENERGY, F.lit(0.0)))
        .withColumns(
            {BY_TIME.chunk: clock.local_date("time", zone), "meter": meter_reading}
        )
        .withColumns(
            {
                "before": previous_non_null("meter", day_window),
                "low": F.min(HOT_WATER).over(day_window),
            }
        )
    )
    spread = F.when(is_running, F.col(SUPPLY) - F.col(RETURN))
    circulation_temp_drop = F.col(HOT_WATER) - F.col(CIRCULATION)
    is_circulating = F.when(
        F.col(HOT_WATER) >= WARM_TANK_CELSIUS,
        circulation_temp_drop < CIRCULATING_WITHIN_KELVIN,
    ).cast("int")
    day_flow = F.when(clock.in_daily_band("time", *PUMP_ON, zone), is_circulating)
    night_flow = F.when(clock.in_daily_band("time", *PUMP_OFF, zone), is_circulating)
    signals = {
        "power": is_running,
        "counter": HEAT_PUMP_ENERGY,
        "outdoor": OUTDOOR,
        "tank": HOT_WATER,
    }
    signals |= {"spread": spread, "day": day_flow, "night": night_flow}
    hour_bit = F.call_function("shiftleft", F.lit(1), clock.local_hour("time", zone))
    return polls.groupBy("site_id", F.col(BY_TIME.chunk).alias("local_date")).agg(
        *(
            F.bit_count(F.bit_or(F.nvl2(signal, hour_bit, F.lit(0)))).alias(
                f"{name}_hours"
            )
            for name, signal in signals.items()
        ),
        F.count(is_running).alias("power_polls"),
        F.avg(OUTDOOR).alias("outdoor"),
        span(HEAT_PUMP_ENERGY).alias("kwh"),
        F.avg(is_running.cast("int")).alias("duty"),
        F.count_if(_pump_started_since(F.col("before"))).alias("starts"),
        F.avg(spread).alias("spread"),
        F.avg((spread <= -1).cast("int")).alias("reversed_share"),
        F.avg((F.abs(spread) < 1).cast("int")).alias("level_share"),
        F.min(HOT_WATER).alias("tank_min"),
        F.max(F.col(HOT_WATER) - F.col("low")).alias("tank_rise"),
        F.avg(day_flow).alias("day_flow"),
        F.avg(night_flow).alias("night_flow"),
    )


def detect_heating_faults(
    readings: DataFrame,
    changes: DataFrame,
    zone: str = DEFAULT_ZONE,
    rules: dict[str, Rule] = RULES,
    lookback_days: int = 3,
) -> DataFrame:
    """Group days into periods of constant ``status`` (failing, sound or unchecked) per site and fault.

    Every day with readings belongs to exactly one period per fault. ``evidence`` is the mean of the
    rule's metric. ``change_id`` is the latest settings change up to ``lookback_days`` before
    the period started, which may have caused or fixed the fault.
    """

    def evaluate_rule(rule: Rule) -> Column:
        applies = F.expr(rule.applies)
        fails = F.expr(rule.fails)
        status = F.when(applies & fails, "failing").when(applies & ~fails, "sound")
        evidence = F.when(applies, F.expr(rule.evidence).cast("double"))
        return F.struct(
            status.otherwise("unchecked").alias("status"), evidence.alias("evidence")
        )

    daily = daily_signals(readings, zone).withColumns(
        dict(zip(rules, map(evaluate_rule, rules.values())))
    )
    rule_results = melt(daily, ["site_id", "local_date"], list(rules), "fault").select(
        "*", "value.*"
    )
    fault_window = Window.partitionBy("site_id", "fault").orderBy("local_date")
    status_periods = (
        rule_results.withColumn(
            "turns", F.col("status") != F.lag("status").over(fault_window)
        )
        .withColumn("spell", F.count_if("turns").over(fault_window))
        .groupBy("site_id", "fault", "spell", "status")
        .agg(
            F.min("local_date").alias("first_date"),
            F.max("local_date").alias("last_date"),
            F.count("*").alias("days"),
            F.avg("evidence").alias("evidence"),
        )
    )
    recent_changes = (
        changes.withColumn("age", F.explode(F.sequence(F.lit(0), F.lit(lookback_days))))
        .groupBy("site_id", F.date_add("valid_from", F.col("age")).alias("first_date"))
        .agg(F.max(F.struct("valid_from", "change_id"))["change_id"].alias("change_id"))
    )
    return status_periods.join(
        recent_changes, ["site_id", "first_date"], "left"
    ).select(
        "site_id",
        "fault",
        "status",
        "first_date",
        "last_date",
        "days",
        "evidence",
        "change_id",
    )
