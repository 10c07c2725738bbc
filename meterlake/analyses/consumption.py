"""Energy consumption per hour, day, month and quarter hour, from cumulative meter counters.

Three definitions of consumption are in use, and their results differ around outages:

* forward: the next hour's minimum minus this hour's, if the two are an hour apart;
* backward: a bucket's maximum minus the previous bucket's, regardless of the gap between them;
* range: a day's maximum minus its minimum, which misses the energy between two days.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterlake.functions import clock
from meterlake.functions.clock import DEFAULT_ZONE, HOUR
from meterlake.functions.values import span
from meterlake.operators.counters import (
    bucket_counter_max,
    bucket_counter_min,
    bucket_deltas_backward,
    bucket_deltas_forward,
    is_regular_interval,
    resample_counter,
)
from meterlake.operators.ordered import BY_SEQ, with_non_null_neighbours
from meterlake.operators.reshape import unpivot_by_meter, distinct_polls, stack_labelled
from meterlake.schema import (
    HEAT_PUMP_ENERGY,
    HOUSE_ENERGY,
    HOUSE_PHASE_COUNTERS,
    PHASES,
    TOTAL_COUNTERS,
)

PHASE_KWH = {
    f"{phase}_kwh": counter for phase, counter in zip(PHASES, HOUSE_PHASE_COUNTERS)
}
HOUSE_KWH = PHASE_KWH | {"total_kwh": HOUSE_ENERGY}
METER_KWH = {"heat_pump_kwh": HEAT_PUMP_ENERGY, "house_kwh": HOUSE_ENERGY}

# Chart labels for the heat pump and the household.
HEAT_PUMP_LABEL, HOUSE_LABEL = "wp", "haus"


def _hour_start() -> Column:
    return clock.floor_time("time", HOUR).alias("hour_start")


def _local_date(zone: str) -> Column:
    return clock.local_date("time", zone).alias("local_date")


def _shift_to_local_time(readings: DataFrame, zone: str) -> DataFrame:
    """Shift ``time`` so that its UTC representation equals the wall-clock time in ``zone``."""
    return readings.withColumn("time", F.from_utc_timestamp("time", zone))


def mean_by_hour_of_day(
    hourly: DataFrame, hour: Column, columns: list[str]
) -> DataFrame:
    """Average ``columns`` by hour of day, returning up to 24 rows per site."""
    mean_exprs = (F.avg(name).alias(name) for name in columns)
    return hourly.groupBy("site_id", hour.alias("hour")).agg(*mean_exprs)


def hourly_meter_readings(readings: DataFrame, zone: str = DEFAULT_ZONE) -> DataFrame:
    """Return the household counters at the start of each UTC hour, with the mean poll time.

    ``mean_second`` is the polls' mean local time of day; ``local_hour`` is its hour.
    """
    mean_second = F.avg(clock.seconds_of_day("time", zone)).alias("mean_second")
    hourly = bucket_counter_min(
        readings, list(HOUSE_KWH.values()), [_hour_start()], mean_second
    )
    return hourly.withColumn("local_hour", (F.col("mean_second") / HOUR).cast("int"))


def hourly_phase_energy(
    readings: DataFrame, zone: str = DEFAULT_ZONE, tolerance_s: int = 5
) -> DataFrame:
    """Compute household energy per UTC hour from forward deltas.

    ``regular`` is true if the gap to the next bucket is one hour, within ``tolerance_s``.
    """
    hourly = bucket_counter_min(readings, list(HOUSE_KWH.values()), [_hour_start()])
    offset_minutes = clock.utc_offset_seconds("hour_start", zone) / clock.MINUTE
    return bucket_deltas_forward(hourly, HOUSE_KWH).select(
        "site_id",
        "hour_start",
        clock.local_date("hour_start", zone).alias("local_date"),
        clock.local_hour("hour_start", zone).alias("local_hour"),
        offset_minutes.cast("int").alias("utc_offset_minutes"),
        "first_time",
        "gap_s",
        *HOUSE_KWH,
        is_regular_interval(F.col("gap_s"), HOUR, tolerance_s).alias("regular"),
    )


def phase_load_profile(
    readings: DataFrame,
    zone: str = DEFAULT_ZONE,
    tolerance_s: int = 5,
    compat: bool = False,
) -> DataFrame:
    """Average the household's forward energy deltas per phase and local ``hour`` (a string column).

    ``compat`` reproduces legacy reports, which grouped by day of month and wall-clock hour. This
    merges different months and the repeated autumn DST hour, and drops an hour in spring.
    """
    bucket_keys = [_hour_start()]
    if compat:
        readings = _shift_to_local_time(readings, zone)
        zone = "UTC"
        bucket_keys = [
            F.dayofmonth(clock.utc_date("time")),
            clock.local_hour("time", zone),
        ]
    hourly = bucket_counter_min(readings, HOUSE_PHASE_COUNTERS, bucket_keys)
    deltas = bucket_deltas_forward(hourly, PHASE_KWH)
    regular_deltas = deltas.filter(
        is_regular_interval(F.col("gap_s"), HOUR, tolerance_s)
    )
    hour = clock.local_hour("first_time", zone).cast("string")
    return mean_by_hour_of_day(regular_deltas, hour, list(PHASE_KWH))


def hourly_consumption(readings: DataFrame) -> DataFrame:
    """Return both meters' backward energy deltas and maximum counter values per UTC hour."""
    hourly = bucket_counter_max(readings, TOTAL_COUNTERS, _hour_start())
    return bucket_deltas_backward(hourly, "hour_start", METER_KWH)


def hourly_consumption_profile(
    readings: DataFrame, zone: str = DEFAULT_ZONE, compat: bool = False
) -> DataFrame:
    """Average both meters' backward energy deltas by local hour of day.

    ``compat`` groups by wall-clock hour like the legacy reports, merging the repeated autumn DST hour.
    """
    if compat:
        readings = _shift_to_local_time(readings, zone)
        zone = "UTC"
    hour = clock.local_hour("hour_start", zone)
    return mean_by_hour_of_day(hourly_consumption(readings), hour, list(METER_KWH))


def daily_consumption(readings: DataFrame, zone: str = DEFAULT_ZONE) -> DataFrame:
    """Return both meters' backward energy deltas per local day. Counter resets yield negative values."""
    daily = bucket_counter_max(readings, TOTAL_COUNTERS, _local_date(zone))
    return bucket_deltas_backward(daily, "local_date", METER_KWH).drop(*TOTAL_COUNTERS)


def unpivot_meters(report: DataFrame) -> DataFrame:
    """Unpivot a report's two energy columns into ``loc`` and ``kwh`` for grouped bar charts."""
    id_cols = [name for name in report.columns if name not in METER_KWH]
    variants = {
        HEAT_PUMP_LABEL: {"kwh": "heat_pump_kwh"},
        HOUSE_LABEL: {"kwh": "house_kwh"},
    }
    return stack_labelled(report, id_cols, "loc", variants)


def monthly_consumption(readings: DataFrame, zone: str = DEFAULT_ZONE) -> DataFrame:
    """Compute energy per meter and local month as the sum of positive counter deltas.

    Deltas follow poll sequence order and skip zero readings, so the result is robust to lagging
    clocks, spurious zeros and meter replacements.
    """
    polls = distinct_polls(readings, *TOTAL_COUNTERS).withColumns(
        {counter: F.nullif(counter, F.lit(0.0)) for counter in TOTAL_COUNTERS}
    )
    paired = with_non_null_neighbours(polls, TOTAL_COUNTERS, BY_SEQ)
    month = F.trunc(clock.local_date("time", zone), "month").alias("month_start")
    delta = F.col("now") - F.col("before")
    return (
        unpivot_by_meter(
            paired,
            ["site_id", month],
            now="total_energy_{}",
            before="total_energy_{}_before",
        )
        .filter(delta.isNotNull())
        .groupBy("site_id", "meter", "month_start")
        .agg(
            F.sum(F.greatest(delta, F.lit(0.0))).alias("kwh"),
            F.count("*").alias("n"),
            F.count_if(delta < 0).alias("restarts"),
        )
    )


def quarter_hour_consumption(
    readings: DataFrame, max_gap_s: int = 2 * HOUR
) -> DataFrame:
    """Compute energy per meter and UTC quarter hour, interpolating gaps up to ``max_gap_s``."""
    max_by_timestamp = bucket_counter_max(readings, TOTAL_COUNTERS, F.col("time"))
    points = unpivot_by_meter(
        max_by_timestamp, ["site_id", "time"], counter="total_energy_{}"
    ).dropna()
    resampled = resample_counter(points, HOUR // 4, max_gap_s, per=["meter"])
    return resampled.withColumnRenamed("period_start", "quarter_start")


def phase_shares(readings: DataFrame, zone: str = DEFAULT_ZONE) -> DataFrame:
    """Return household energy per local day and phase, and the residual of total minus phase sum."""
    daily = (
        readings.dropna(subset=list(HOUSE_KWH.values()))
        .groupBy("site_id", _local_date(zone))
        .agg(*(span(counter).alias(name) for name, counter in HOUSE_KWH.items()))
    )
    l1, l2, l3 = map(F.col, PHASE_KWH)
    phase_sum = l1 + l2 + l3
    phase_max = F.greatest(l1, l2, l3)
    heaviest_phase = (
        F.when(l1 == phase_max, "L1").when(l2 == phase_max, "L2").otherwise("L3")
    )
    return daily.withColumns(
        {
            "unexplained_kwh": F.col("total_kwh") - phase_sum,
            "heaviest_phase": F.when(phase_sum != 0, heaviest_phase),
            "heaviest_share": F.try_divide(phase_max, phase_sum),
        }
    )


def compare_consumption_definitions(
    readings: DataFrame, zone: str = DEFAULT_ZONE
) -> DataFrame:
    """Compute household energy per local day under all three definitions in a single scan."""
    hourly = readings.groupBy("site_id", _hour_start(), _local_date(zone)).agg(
        F.min("time").alias("first_time"),
        F.min(HOUSE_ENERGY).alias("lowest"),
        F.max(HOUSE_ENERGY).alias("highest"),
    )
    forward_delta = F.when(is_regular_interval(F.col("gap_s")), F.col("growth"))
    daily = (
        bucket_deltas_forward(hourly, {"growth": "lowest"})
        .groupBy("site_id", "local_date")
        .agg(
            F.max("highest").alias("day_highest"),
            (F.max("highest") - F.min("lowest")).alias("range_kwh"),
            F.sum(forward_delta).alias("forward_kwh"),
            F.count(forward_delta).alias("forward_hours"),
        )
    )
    return bucket_deltas_backward(
        daily, "local_date", {"backward_kwh": "day_highest"}
    ).select(
        "site_id",
        "local_date",
        "range_kwh",
        "backward_kwh",
        "forward_kwh",
        "forward_hours",
    )
