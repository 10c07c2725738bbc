"""Analyses of daily heat pump energy consumption as a function of temperature.

All analyses first aggregate to one row per site and local day, so per-site windows are small.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterlake.functions import clock
from meterlake.functions.clock import DEFAULT_ZONE, HOUR
from meterlake.functions.values import span
from meterlake.operators.ranking import with_rank
from meterlake.operators.regression import (
    fit_hinge,
    fit_least_absolute_deviations,
    least_squares,
)
from meterlake.operators.reshape import stack_labelled
from meterlake.schema import BOILER_ROOM, HEAT_PUMP_ENERGY, HEAT_PUMP_POWER, OUTDOOR
from meterlake.session import materialize

# Chart labels of the two locations whose temperature may explain consumption.
LOCATIONS = {"Außentemperatur": "outdoor_mean", "Heizungsraum": "boiler_room_mean"}

# At or below the minimum the heat pump was idle; above the maximum the counter misread.
MIN_DAILY_KWH, MAX_DAILY_KWH = 1.0, 200.0
FULL_DAY_S = 20 * HOUR
MIN_DAYS_TO_FIT = 10

# A range smaller than this is rounding noise, so the regression is undefined.
VARIATION_EPSILON = 1e-9

# Degree days sum room minus outdoor temperature over days colder than the heating limit.
ROOM_CELSIUS, HEATING_LIMIT_CELSIUS = 20.0, 15.0

HEATING_LIMITS = tuple(8 + step / 2 for step in range(29))
MAX_KWH_PER_KELVIN = 50.0


def daily_stats(readings: DataFrame, zone: str = DEFAULT_ZONE) -> DataFrame:
    """Compute unweighted mean temperatures and heat pump counter range per site and local day."""
    return readings.groupBy(
        "site_id", clock.local_date("time", zone).alias("local_date")
    ).agg(
        F.count("*").alias("n"),
        F.avg(OUTDOOR).alias("outdoor_mean"),
        F.avg(BOILER_ROOM).alias("boiler_room_mean"),
        F.min(HEAT_PUMP_ENERGY).alias("energy_min"),
        F.max(HEAT_PUMP_ENERGY).alias("energy_max"),
        span(HEAT_PUMP_ENERGY).alias("kwh"),
    )


def _aggregate_daily(readings: DataFrame, zone: str, *extra_aggs: Column) -> DataFrame:
    return readings.groupBy(
        "site_id", clock.local_date("time", zone).alias("local_date")
    ).agg(
        F.avg(OUTDOOR).alias("temperature"),
        span(HEAT_PUMP_ENERGY).alias("kwh"),
        *extra_aggs,
    )


def filter_valid_days(days: DataFrame, min_kwh: float = MIN_DAILY_KWH) -> DataFrame:
    """Keep days on which the heat pump was active and the temperature is not null."""
    return days.filter((F.col("kwh") > min_kwh) & F.col("temperature").isNotNull())


def get_complete_days(readings: DataFrame, zone: str = DEFAULT_ZONE) -> DataFrame:
    """Return days suitable for training, with near-complete coverage and plausible energy."""
    observed_s = span(F.unix_seconds("time")).alias("observed_s")
    days = _aggregate_daily(
        readings.dropna(subset=[OUTDOOR, HEAT_PUMP_ENERGY]), zone, observed_s
    )
    is_valid = (F.col("observed_s") >= FULL_DAY_S) & (F.col("kwh") <= MAX_DAILY_KWH)
    return filter_valid_days(days).filter(is_valid).drop("observed_s")


def _points(readings: DataFrame, zone: str) -> DataFrame:
    variants = {label: {"temperature": mean} for label, mean in LOCATIONS.items()}
    id_columns = ["site_id", "local_date", "kwh"]
    points = stack_labelled(
        daily_stats(readings, zone), id_columns, "location", variants
    )
    return filter_valid_days(points)


def temperature_vs_consumption(
    readings: DataFrame, zone: str = DEFAULT_ZONE
) -> DataFrame:
    """Return scatter points of daily energy against both temperatures, with fitted values."""
    fit = least_squares(
        "temperature", "kwh", over=Window.partitionBy("site_id", "location")
    )
    fitted = F.when(fit.x_span >= VARIATION_EPSILON, fit.at("temperature")).alias(
        "fitted_kwh"
    )
    key = ["site_id", "local_date", "location"]
    return (
        _points(readings, zone).select(*key, "temperature", "kwh", fitted).orderBy(key)
    )


def temperature_consumption_fit(
    readings: DataFrame, zone: str = DEFAULT_ZONE
) -> DataFrame:
    """Regress daily energy on temperature per site and location, with Pearson correlation."""
    fit = least_squares("temperature", "kwh")
    has_fit = fit.x_span >= VARIATION_EPSILON
    r = F.when(has_fit & (fit.y_span >= VARIATION_EPSILON), fit.r)
    return (
        _points(readings, zone)
        .groupBy("site_id", "location")
        .agg(
            fit.n.alias("n"),
            r.alias("r"),
            F.when(has_fit, fit.slope).alias("slope"),
            F.when(has_fit, fit.intercept).alias("intercept"),
            (r * r).alias("r2"),
        )
    )


def top_consumption_days(
    readings: DataFrame, zone: str = DEFAULT_ZONE, top_n: int = 5
) -> DataFrame:
    """Return each site's ``top_n`` days by energy with weather, breaking ties by earliest date."""
    extra_aggs = F.min(OUTDOOR).alias("outdoor_min"), F.max(HEAT_PUMP_POWER).alias(
        "peak_kw"
    )
    rank_window = Window.partitionBy("site_id").orderBy(F.desc("kwh"), "local_date")
    return (
        _aggregate_daily(readings, zone, *extra_aggs)
        .filter(F.col("kwh") > MIN_DAILY_KWH)
        .select(
            "site_id",
            F.row_number().over(rank_window).alias("place"),
            "local_date",
            "kwh",
            F.col("temperature").alias("outdoor_mean"),
            "outdoor_min",
            "peak_kw",
        )
        .filter(F.col("place") <= top_n)
    )


def degree_day_ranking(readings: DataFrame, zone: str = DEFAULT_ZONE) -> DataFrame:
    """Rank sites across the fleet by monthly energy per heating degree day, highest first."""
    monthly = (
        get_complete_days(readings, zone)
        .filter(F.round("temperature", 6) < HEATING_LIMIT_CELSIUS)
        .groupBy("site_id", F.trunc("local_date", "month").alias("month_start"))
        .agg(
            F.count("*").alias("days"),
            F.sum("kwh").alias("kwh"),
            F.sum(ROOM_CELSIUS - F.col("temperature")).alias("degree_days"),
        )
        .withColumn("kwh_per_degree_day", F.col("kwh") / F.col("degree_days"))
    )
    score = F.round("kwh_per_degree_day", 6)
    return with_rank(
        materialize(monthly),
        "fleet_rank",
        ["month_start"],
        score,
        band=0.01,
        salt_by="site_id",
    )


def unusual_consumption_days(
    readings: DataFrame, zone: str = DEFAULT_ZONE, min_score: float = 2.0
) -> DataFrame:
    """Find days more than ``min_score`` RMSEs from the site's regression on temperature."""
    fit = least_squares("temperature", "kwh", over=Window.partitionBy("site_id"))
    expected = fit.at("temperature")
    has_fit = (fit.n >= MIN_DAYS_TO_FIT) & (fit.x_span >= 1) & (fit.rmse >= 0.001)
    score = F.when(has_fit, F.try_divide(F.col("kwh") - expected, fit.rmse))
    scored = get_complete_days(readings, zone).withColumns(
        {"expected_kwh": expected, "score": score}
    )
    return scored.filter(F.abs("score") > min_score)


def robust_consumption_trend(
    readings: DataFrame, zone: str = DEFAULT_ZONE, min_days: int = 5
) -> DataFrame:
    """Fit a least absolute deviations regression per site, which is robust to outlier days."""
    site_window = Window.partitionBy("site_id")
    temperature_range = F.max("temperature").over(site_window) - F.min(
        "temperature"
    ).over(site_window)
    can_fit = (F.count("*").over(site_window) >= min_days) & (temperature_range >= 1)
    days = filter_valid_days(_aggregate_daily(readings, zone)).withColumn(
        "has_line", can_fit
    )
    return fit_least_absolute_deviations(
        days.filter("has_line"), ["site_id"], "temperature", "kwh"
    )


def fit_heating_limit(
    days: DataFrame, limits: tuple[float, ...] = HEATING_LIMITS
) -> DataFrame:
    """Fit a hinge model per site: a base load plus energy per degree below the heating limit."""
    return fit_hinge(
        days, ["site_id"], "temperature", "kwh", limits, MAX_KWH_PER_KELVIN
    ).select(
        "site_id",
        "n",
        F.col("knot").alias("heating_limit"),
        F.col("base").alias("base_kwh"),
        F.col("slope").alias("kwh_per_kelvin"),
        "rmse",
    )


def heating_limit_fit(readings: DataFrame, zone: str = DEFAULT_ZONE) -> DataFrame:
    """Return ``fit_heating_limit`` results for sites with enough complete days."""
    return fit_heating_limit(get_complete_days(readings, zone)).filter(
        F.col("n") >= MIN_DAYS_TO_FIT
    )


def setting_change_effect(
    changes: DataFrame,
    readings: DataFrame,
    zone: str = DEFAULT_ZONE,
    period_days: int = 14,
) -> DataFrame:
    """Compare mean daily energy and temperature before and after each dated setting change.

    The effective date belongs to the after period. Each change is exploded to its surrounding
    dates, which turns the range join into an equi-join.
    """
    offsets = F.sequence(F.lit(-period_days), F.lit(period_days - 1))
    change_days = (
        changes.filter(F.col("valid_from").isNotNull())
        .select(
            "change_id", "site_id", "valid_from", F.explode(offsets).alias("offset")
        )
        .withColumn("local_date", F.date_add("valid_from", F.col("offset")))
        .join(
            filter_valid_days(_aggregate_daily(readings, zone)),
            ["site_id", "local_date"],
            "left",
        )
    )
    periods = {"before": F.col("offset") < 0, "after": F.col("offset") >= 0}
    metrics = {
        "days": (F.count, "kwh"),
        "kwh": (F.avg, "kwh"),
        "outdoor": (F.avg, "temperature"),
    }
    comparison = change_days.groupBy("change_id", "site_id", "valid_from").agg(
        *(
            aggregate(F.when(in_period, F.col(column))).alias(f"{metric}_{period}")
            for metric, (aggregate, column) in metrics.items()
            for period, in_period in periods.items()
        )
    )
    return comparison.withColumn("kwh_change", F.col("kwh_after") - F.col("kwh_before"))
