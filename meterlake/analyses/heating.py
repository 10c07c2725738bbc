"""Poll-level heating analyses: tank cooling, reheats and heat pump runs."""

from pyspark.sql import DataFrame, WindowSpec
from pyspark.sql import functions as F

from meterlake.analyses.dashboard import DAYTIME
from meterlake.functions import clock
from meterlake.functions.clock import DEFAULT_ZONE, HOUR
from meterlake.functions.values import RED_FROM_CELSIUS, mask_outliers, per_minute
from meterlake.operators.counters import delta_columns, with_deltas
from meterlake.operators.neighbourhood import (
    centred_mean,
    centred_window_bounds,
    apply_row_window,
    with_recent_previous,
)
from meterlake.operators.regression import least_squares
from meterlake.operators.reshape import distinct_polls
from meterlake.operators.runs import find_runs, first_value, last_value
from meterlake.schema import (
    HEAT_PUMP_ENERGY,
    HEAT_PUMP_POWER,
    HOT_WATER,
    OUTDOOR,
    POLL_FIELDS,
    RETURN,
    SUPPLY,
)

# An idle tank changes more slowly than this; steeper slopes indicate heating or water draw-off.
STEEP_KELVIN_PER_MINUTE = 0.1
RUNNING_ABOVE_KW = 0.5
MAX_RUN_GAP_S = 900


def with_derivative(polls: DataFrame, column: str, *extra_columns: str) -> DataFrame:
    """Apply ``with_deltas`` and add ``slope``, the change per minute since the previous poll."""
    slope = per_minute(F.col(f"delta_{column}"), F.col("gap_s"))
    return with_deltas(polls, [column, *extra_columns]).withColumn("slope", slope)


def derivative(readings: DataFrame, column: str = SUPPLY) -> DataFrame:
    """Return a signal and its ``slope``, which is null for a site's first poll or tied times."""
    return with_derivative(distinct_polls(readings, column), column).select(
        *POLL_FIELDS, column, "slope"
    )


def hot_water_cooling_rate(
    readings: DataFrame,
    water_rows: int = 5,
    slope_rows: int = 60,
    min_slopes: int = 55,
    max_slope: float = STEEP_KELVIN_PER_MINUTE,
) -> DataFrame:
    """Compute supply and hot water slopes in K/min, and the tank's smoothed standing loss.

    Steep hot water slopes are masked before smoothing. Both means use centred, row-based windows.
    """

    def add_smoothed_slopes(df: DataFrame, window: WindowSpec) -> DataFrame:
        gap = clock.seconds_between(F.lag("time").over(window), "time")
        slopes = {
            name: per_minute(F.col(column) - F.lag(column).over(window), gap)
            for name, column in {
                "supply_slope": SUPPLY,
                "water_slope": HOT_WATER,
            }.items()
        }
        standing_loss = centred_mean(
            "water_slope_masked", window, slope_rows, min_slopes, bounded=True
        )
        return (
            df.withColumns(
                {"water_smooth": centred_mean(HOT_WATER, window, water_rows)} | slopes
            )
            .withColumn(
                "water_slope_masked", mask_outliers(F.col("water_slope"), max_slope)
            )
            .withColumn("water_slope_smooth", standing_loss)
        )

    preceding, following = centred_window_bounds(max(water_rows, slope_rows))
    polls = distinct_polls(readings, SUPPLY, HOT_WATER)
    # The first slope in the window needs one extra preceding row for its lag.
    return apply_row_window(polls, preceding + 1, following, add_smoothed_slopes).drop(
        SUPPLY, HOT_WATER
    )


def cooling_rate_by_band(
    readings: DataFrame, zone: str = DEFAULT_ZONE, max_gap_s: int = 2 * HOUR
) -> DataFrame:
    """Compute tank standing loss in K/h per local day, inside and outside the daytime band."""
    delta_kelvin = F.col(f"delta_{HOT_WATER}")
    return (
        with_recent_previous(
            distinct_polls(readings, HOT_WATER), [HOT_WATER], max_gap_s
        )
        .withColumns(delta_columns("previous", [HOT_WATER]))
        .filter(
            F.abs(per_minute(delta_kelvin, F.col("gap_s"))) <= STEEP_KELVIN_PER_MINUTE
        )
        .groupBy(
            "site_id",
            clock.local_date("time", zone).alias("local_date"),
            clock.in_daily_band("time", *DAYTIME, zone).alias("in_band"),
        )
        .agg(
            F.count("*").alias("n"),
            F.sum("gap_s").alias("covered_s"),
            (F.sum(delta_kelvin) / (F.sum("gap_s") / HOUR)).alias("kelvin_per_hour"),
        )
    )


def hot_water_reheats(
    readings: DataFrame, min_steps: int = 2, min_rise: float = 2.0
) -> DataFrame:
    """Find runs of steep tank temperature rises and the heat pump energy each consumed."""
    polls = distinct_polls(
        readings.dropna(subset=HOT_WATER), HOT_WATER, HEAT_PUMP_ENERGY
    )
    is_rising = F.coalesce(F.col("slope") > STEEP_KELVIN_PER_MINUTE, F.lit(False))
    steps = with_derivative(polls, HOT_WATER, HEAT_PUMP_ENERGY).withColumn(
        "rising", is_rising
    )
    previous = F.col("previous")
    aggregations = {
        "start_seq": (first_value, previous["seq"]),
        "start_time": (first_value, previous["time"]),
        "start_celsius": (first_value, previous[HOT_WATER]),
        "start_energy": (first_value, previous[HEAT_PUMP_ENERGY]),
        "end_celsius": (last_value, HOT_WATER),
        "end_energy": (last_value, HEAT_PUMP_ENERGY),
    }
    rise = F.col("end_celsius") - F.col("start_celsius")
    is_reheat = F.col("rising") & (F.col("n") >= min_steps) & (rise >= min_rise)
    return find_runs(steps, "rising", aggregations, keep=is_reheat).select(
        "site_id",
        F.col("start_seq").alias("first_seq"),
        F.col("start_time").alias("first_time"),
        "last_time",
        "start_celsius",
        "end_celsius",
        (F.col("end_energy") - F.col("start_energy")).alias("kwh"),
    )


def heat_pump_runs(readings: DataFrame, max_gap_s: int = MAX_RUN_GAP_S) -> DataFrame:
    """Find continuous heat pump runs, with their energy and temperature statistics."""
    columns = HEAT_PUMP_POWER, HEAT_PUMP_ENERGY, SUPPLY, RETURN
    polls = distinct_polls(readings.dropna(subset=HEAT_PUMP_POWER), *columns)
    polls = polls.withColumn("running", F.col(HEAT_PUMP_POWER) > RUNNING_ABOVE_KW)
    spread = F.col(SUPPLY) - F.col(RETURN)
    aggregations = {
        "energy_min": (F.min, HEAT_PUMP_ENERGY),
        "energy_max": (F.max, HEAT_PUMP_ENERGY),
        "max_supply": (F.max, SUPPLY),
        "spread_sum": (F.sum, spread),
        "spread_rows": (F.sum, spread.isNotNull().cast("int")),
    }
    return find_runs(
        polls, "running", aggregations, max_gap_s, keep=F.col("running")
    ).select(
        "site_id",
        "first_seq",
        "first_time",
        "last_time",
        "n",
        (F.col("energy_max") - F.col("energy_min")).alias("kwh"),
        "max_supply",
        F.try_divide("spread_sum", "spread_rows").alias("mean_spread"),
    )


def heating_curve_fit(readings: DataFrame, min_rows: int = 10) -> DataFrame:
    """Regress each site's supply temperature on outdoor temperature while the pump runs."""
    is_valid = (F.col(OUTDOOR) < RED_FROM_CELSIUS) & (F.col(SUPPLY) < RED_FROM_CELSIUS)
    running = readings.filter(is_valid & (F.col(HEAT_PUMP_POWER) > RUNNING_ABOVE_KW))
    fit = least_squares(OUTDOOR, SUPPLY)
    has_fit = (fit.n >= min_rows) & (fit.x_span >= 1)
    return running.groupBy("site_id").agg(
        fit.n.alias("n"),
        F.when(has_fit, fit.slope).alias("slope"),
        F.when(has_fit, fit.intercept).alias("intercept"),
        F.when(has_fit, fit.rmse).alias("rmse"),
    )
