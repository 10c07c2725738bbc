"""Per-site models that are scored on held-out data.

Each model is fitted with aggregates over a site's hours or days, so one job can fit a separate
model for each of a million sites. Held-out values are masked before fitting.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterlake.analyses.weather import (
    HEATING_LIMIT_CELSIUS,
    MIN_DAYS_TO_FIT,
    get_complete_days,
)
from meterlake.functions import clock
from meterlake.functions.clock import DAY, DEFAULT_ZONE, HOUR
from meterlake.functions.thermometers import mask_invalid_temperature
from meterlake.operators.ordered import previous_non_null, next_non_null
from meterlake.operators.regression import least_squares
from meterlake.operators.reshape import distinct_polls
from meterlake.schema import BOILER_ROOM, HOUSE_POWER, OUTDOOR, POLL_FIELDS

BOILER_ROOM_RANGE = (-20.0, 60.0)

# Ridge penalty added to a regressor's variance, in K². Shrinks the otherwise unstable
# slope towards zero for sites with very little temperature variation.
RIDGE = 0.25


def _is_among_latest(order_by: str, count: Column | int, min_rows: int) -> Column:
    site_window = Window.partitionBy("site_id")
    recency_rank = F.row_number().over(site_window.orderBy(F.desc(order_by)))
    return (F.count("*").over(site_window) >= min_rows) & (recency_rank <= count)


def predict_daily_consumption(
    readings: DataFrame, zone: str = DEFAULT_ZONE
) -> DataFrame:
    """Predict energy for each site's latest 20% of complete days, regressing on heating degrees."""
    site_window = Window.partitionBy("site_id")
    is_test = _is_among_latest(
        "local_date", F.floor(F.count("*").over(site_window) / 5), MIN_DAYS_TO_FIT
    )
    heating_degrees = F.greatest(
        HEATING_LIMIT_CELSIUS - F.col("temperature"), F.lit(0.0)
    )
    is_training = ~F.col("is_test")
    fit = least_squares("training_cold", "training_kwh", over=site_window, ridge=RIDGE)
    return (
        get_complete_days(readings, zone)
        .withColumns({"is_test": is_test, "cold": heating_degrees})
        .withColumns(
            {f"training_{c}": F.when(is_training, F.col(c)) for c in ("cold", "kwh")}
        )
        .withColumn("predicted_kwh", F.greatest(fit.at("cold"), F.lit(0.0)))
        .filter("is_test")
        .select("site_id", "local_date", "temperature", "kwh", "predicted_kwh")
    )


def forecast_household_load(
    readings: DataFrame,
    zone: str = DEFAULT_ZONE,
    horizon: int = 24,
    min_hours: int = 192,
) -> DataFrame:
    """Forecast each site's latest reported hours using its historical median by hour of day.

    Appliance peaks skew the mean, so the median has a lower absolute error. Hours of the day
    with no training data fall back to the site's overall median.
    """
    hourly = (
        readings.dropna(subset=HOUSE_POWER)
        .groupBy("site_id", clock.floor_time("time", HOUR).alias("hour_start"))
        .agg(F.avg(HOUSE_POWER).alias("actual_kw"))
        .withColumn("is_test", _is_among_latest("hour_start", horizon, min_hours))
        .withColumn("hour", clock.local_hour("hour_start", zone))
    )
    median = F.median(F.when(~F.col("is_test"), F.col("actual_kw")))
    predicted = F.coalesce(
        median.over(Window.partitionBy("site_id", "hour")),
        median.over(Window.partitionBy("site_id")),
    )
    forecast = hourly.withColumn("predicted_kw", predicted).filter("is_test")
    return forecast.select("site_id", "hour_start", "actual_kw", "predicted_kw")


def _hourly_estimates(hourly: DataFrame, min_training_rows: int) -> DataFrame:
    """Regress room on outdoor temperature per site, correcting with the nearest hourly residuals.

    Residuals are weighted by inverse distance in time. A constant weight on a zero correction
    makes the estimate converge to the regression prediction far from any observed hour.
    """
    site_window = Window.partitionBy("site_id")
    time_window = site_window.orderBy("hour")
    fit = least_squares("training_outdoor", "room", over=site_window, ridge=RIDGE)
    mean_outdoor = F.coalesce(F.avg("outdoor").over(site_window), F.lit(0.0))
    is_observed = F.col("room").isNotNull()
    residual = F.struct("hour", (F.col("room") - F.col("on_line")).alias("kelvin"))

    weighted_residuals = F.lit(0.0)
    total_weight = F.lit(1 / DAY)
    for neighbour in map(F.col, ("before", "own", "after")):
        weight = 1 / (
            F.abs(clock.seconds_between(neighbour["hour"], "hour")) + HOUR / 4
        )
        weighted_residuals += F.zeroifnull(weight * neighbour["kelvin"])
        total_weight += F.zeroifnull(weight)

    return (
        hourly.withColumn("outdoor", F.coalesce("outdoor", mean_outdoor))
        .withColumn("training_outdoor", F.when(is_observed, F.col("outdoor")))
        .withColumns(
            {"on_line": fit.at("outdoor"), "site_rows": F.sum("rows").over(site_window)}
        )
        .withColumn("own", F.when(is_observed, residual))
        .withColumns(
            {
                "before": previous_non_null("own", time_window),
                "after": next_non_null("own", time_window),
            }
        )
        .filter(F.col("site_rows") >= min_training_rows)
        .select(
            "site_id",
            "hour",
            (F.col("on_line") + weighted_residuals / total_weight).alias("estimate"),
        )
    )


def impute_boiler_room(
    readings: DataFrame,
    hold_out_every_hours: int | None = 4,
    min_training_rows: int = 50,
) -> DataFrame:
    """Impute null boiler room temperatures (``kind`` is ``missing``).

    By default, valid values in every fourth UTC hour are held out and estimated too (``test``)
    to measure the error. Pass ``hold_out_every_hours=None`` to train on all valid values.
    """
    is_valid = F.coalesce(F.col(BOILER_ROOM).between(*BOILER_ROOM_RANGE), F.lit(False))
    is_held_out = F.lit(False)
    if hold_out_every_hours:
        is_held_out = clock.local_hour("time", "UTC") % hold_out_every_hours == 0
    kind = F.when(F.col(BOILER_ROOM).isNull(), "missing").when(
        is_valid & is_held_out, "test"
    )
    polls = distinct_polls(
        readings.dropna(subset=OUTDOOR), OUTDOOR, BOILER_ROOM
    ).withColumns({"hour": clock.floor_time("time", HOUR), "kind": kind})
    training_value = F.when(is_valid & ~is_held_out, F.col(BOILER_ROOM))
    hourly = polls.groupBy("site_id", "hour").agg(
        F.avg(mask_invalid_temperature(OUTDOOR)).alias("outdoor"),
        F.avg(training_value).alias("room"),
        F.count(training_value).alias("rows"),
    )
    return (
        polls.filter(F.col("kind").isNotNull())
        .join(_hourly_estimates(hourly, min_training_rows), ["site_id", "hour"])
        .select(*POLL_FIELDS, "kind", BOILER_ROOM, "estimate")
    )
