"""Reports and models of the heat pump, the hot water tank and the weather."""

from pyspark.sql import DataFrame, SparkSession

from meterlake.analyses import faults, forecasts, heating, weather
from meterlake.functions.clock import DEFAULT_ZONE
from meterlake.sources.tables import Folder, load


def daily_stats(
    spark: SparkSession, folder: Folder, zone: str = DEFAULT_ZONE
) -> DataFrame:
    """Compute daily mean temperatures and counter range, including days the trend excludes."""
    return weather.daily_stats(load(spark, folder, "readings"), zone)


def temperature_vs_consumption(
    spark: SparkSession, folder: Folder, zone: str = DEFAULT_ZONE
) -> DataFrame:
    """Return daily heat pump energy against outdoor and boiler room temperature, with the trend."""
    return weather.temperature_vs_consumption(load(spark, folder, "readings"), zone)


def temperature_consumption_fit(
    spark: SparkSession, folder: Folder, zone: str = DEFAULT_ZONE
) -> DataFrame:
    """Compute the correlation and linear fit of daily heat pump energy against both temperatures."""
    return weather.temperature_consumption_fit(load(spark, folder, "readings"), zone)


def robust_consumption_trend(
    spark: SparkSession, folder: Folder, zone: str = DEFAULT_ZONE
) -> DataFrame:
    """Fit a trend of daily energy on outdoor temperature that is robust to outliers from faults."""
    return weather.robust_consumption_trend(load(spark, folder, "readings"), zone)


def heating_limit_fit(
    spark: SparkSession, folder: Folder, zone: str = DEFAULT_ZONE
) -> DataFrame:
    """Estimate each site's base load, heating energy per degree and heating limit temperature."""
    return weather.heating_limit_fit(load(spark, folder, "readings"), zone)


def top_consumption_days(
    spark: SparkSession, folder: Folder, zone: str = DEFAULT_ZONE
) -> DataFrame:
    """Return each site's top five days by heat pump energy, with their weather."""
    return weather.top_consumption_days(load(spark, folder, "readings"), zone)


def unusual_consumption_days(
    spark: SparkSession, folder: Folder, zone: str = DEFAULT_ZONE
) -> DataFrame:
    """Find days whose heat pump energy is an outlier given the outdoor temperature."""
    return weather.unusual_consumption_days(load(spark, folder, "readings"), zone)


def degree_day_ranking(
    spark: SparkSession, folder: Folder, zone: str = DEFAULT_ZONE
) -> DataFrame:
    """Rank sites each month by energy per heating degree day, to normalize for weather."""
    return weather.degree_day_ranking(load(spark, folder, "readings"), zone)


def setting_change_effect(
    spark: SparkSession, folder: Folder, zone: str = DEFAULT_ZONE
) -> DataFrame:
    """Compare energy and weather in the two weeks before and after each setting change."""
    changes = load(spark, folder, "setting_changes")
    return weather.setting_change_effect(changes, load(spark, folder, "readings"), zone)


def predict_daily_consumption(
    spark: SparkSession, folder: Folder, zone: str = DEFAULT_ZONE
) -> DataFrame:
    """Return predicted and actual heat pump energy for each site's most recent days."""
    return forecasts.predict_daily_consumption(load(spark, folder, "readings"), zone)


def derivative(spark: SparkSession, folder: Folder) -> DataFrame:
    """Compute the per-minute change in supply temperature between consecutive readings."""
    return heating.derivative(load(spark, folder, "readings"))


def hot_water_cooling_rate(spark: SparkSession, folder: Folder) -> DataFrame:
    """Compute smoothed supply and hot water temperature slopes to show the tank's cooling rate."""
    return heating.hot_water_cooling_rate(load(spark, folder, "readings"))


def cooling_rate_by_band(
    spark: SparkSession, folder: Folder, zone: str = DEFAULT_ZONE
) -> DataFrame:
    """Compute the tank's cooling rate inside and outside the 04:00 to 20:00 time band."""
    return heating.cooling_rate_by_band(load(spark, folder, "readings"), zone)


def hot_water_reheats(spark: SparkSession, folder: Folder) -> DataFrame:
    """Return each tank reheat cycle with its energy consumption."""
    return heating.hot_water_reheats(load(spark, folder, "readings"))


def heat_pump_runs(spark: SparkSession, folder: Folder) -> DataFrame:
    """Return each heat pump run with its duration, energy and temperatures."""
    return heating.heat_pump_runs(load(spark, folder, "readings"))


def heating_curve_fit(spark: SparkSession, folder: Folder) -> DataFrame:
    """Fit each site's heating curve as a linear regression of supply on outdoor temperature."""
    return heating.heating_curve_fit(load(spark, folder, "readings"))


def impute_boiler_room(spark: SparkSession, folder: Folder) -> DataFrame:
    """Impute missing boiler room temperatures, plus held-out values for evaluation."""
    return forecasts.impute_boiler_room(load(spark, folder, "readings"))


def detect_heating_faults(
    spark: SparkSession, folder: Folder, zone: str = DEFAULT_ZONE
) -> DataFrame:
    """Detect episodes of short cycling, stuck circulation, swapped sensors and other faults."""
    changes = load(spark, folder, "setting_changes")
    return faults.detect_heating_faults(
        load(spark, folder, "readings"), changes, zone=zone
    )
