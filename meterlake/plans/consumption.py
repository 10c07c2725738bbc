"""Energy reports per site and for the fleet."""

from pyspark.sql import DataFrame, SparkSession

from meterlake.analyses import appliances, consumption, fleet, forecasts
from meterlake.functions.clock import DEFAULT_ZONE
from meterlake.sources.tables import Folder, load


def phase_load_profile(
    spark: SparkSession, folder: Folder, zone: str = DEFAULT_ZONE
) -> DataFrame:
    """Compute mean household energy per phase by local hour of day."""
    return consumption.phase_load_profile(load(spark, folder, "readings"), zone)


def phase_load_profile_compat(
    spark: SparkSession, folder: Folder, zone: str = DEFAULT_ZONE
) -> DataFrame:
    """Compute the phase load profile by day of month and wall-clock time, as in legacy reports."""
    return consumption.phase_load_profile(
        load(spark, folder, "readings"), compat=True, zone=zone
    )


def hourly_phase_energy(
    spark: SparkSession, folder: Folder, zone: str = DEFAULT_ZONE
) -> DataFrame:
    """Compute hourly household energy per phase, flagging the hours used in the load profile."""
    return consumption.hourly_phase_energy(load(spark, folder, "readings"), zone)


def bucket_counter_min(
    spark: SparkSession, folder: Folder, zone: str = DEFAULT_ZONE
) -> DataFrame:
    """Return the household counter readings at the start of each hour, for billing."""
    return consumption.hourly_meter_readings(load(spark, folder, "readings"), zone)


def bucket_counter_max(spark: SparkSession, folder: Folder) -> DataFrame:
    """Return both end-of-hour total counters and the hourly energy that the profile averages."""
    return consumption.hourly_consumption(load(spark, folder, "readings"))


def hourly_consumption_profile(
    spark: SparkSession, folder: Folder, zone: str = DEFAULT_ZONE
) -> DataFrame:
    """Compute mean heat pump and household energy by local hour of day."""
    return consumption.hourly_consumption_profile(load(spark, folder, "readings"), zone)


def hourly_consumption_profile_compat(
    spark: SparkSession, folder: Folder, zone: str = DEFAULT_ZONE
) -> DataFrame:
    """Compute the hourly profile by wall-clock hour, unpivoted by meter, as in legacy charts."""
    profile = consumption.hourly_consumption_profile(
        load(spark, folder, "readings"), compat=True, zone=zone
    )
    return consumption.unpivot_meters(profile)


def daily_consumption(
    spark: SparkSession, folder: Folder, zone: str = DEFAULT_ZONE
) -> DataFrame:
    """Compute heat pump and household energy per local day."""
    return consumption.daily_consumption(load(spark, folder, "readings"), zone)


def unpivot_meters(
    spark: SparkSession, folder: Folder, zone: str = DEFAULT_ZONE
) -> DataFrame:
    """Unpivot daily energy to one labelled row per meter, for grouped bar charts."""
    return consumption.unpivot_meters(daily_consumption(spark, folder, zone))


def monthly_consumption(
    spark: SparkSession, folder: Folder, zone: str = DEFAULT_ZONE
) -> DataFrame:
    """Compute monthly energy per meter, handling outages, spurious zeros and meter replacements."""
    return consumption.monthly_consumption(load(spark, folder, "readings"), zone)


def quarter_hour_consumption(spark: SparkSession, folder: Folder) -> DataFrame:
    """Resample energy to 15-minute intervals, regardless of the site's polling interval."""
    return consumption.quarter_hour_consumption(load(spark, folder, "readings"))


def phase_shares(
    spark: SparkSession, folder: Folder, zone: str = DEFAULT_ZONE
) -> DataFrame:
    """Measure the balance of daily household energy across the three phases."""
    return consumption.phase_shares(load(spark, folder, "readings"), zone)


def compare_consumption_definitions(
    spark: SparkSession, folder: Folder, zone: str = DEFAULT_ZONE
) -> DataFrame:
    """Compare the three definitions of daily consumption, to explain why reports differ."""
    return consumption.compare_consumption_definitions(
        load(spark, folder, "readings"), zone
    )


def fleet_load_curve(spark: SparkSession, folder: Folder) -> DataFrame:
    """Compute fleet-wide hourly energy, with the highest-consuming site."""
    return fleet.load_curve(load(spark, folder, "readings"))


def approx_load_quantiles(
    spark: SparkSession, folder: Folder, zone: str = DEFAULT_ZONE
) -> DataFrame:
    """Compute approximate fleet-wide power quantiles by local hour of day."""
    return fleet.load_quantiles(load(spark, folder, "readings"), zone)


def approx_reporting_sites(spark: SparkSession, folder: Folder) -> DataFrame:
    """Estimate the distinct count of reporting sites per day and over the trailing week."""
    return fleet.reporting_sites(load(spark, folder, "readings"))


def cluster_load_profiles(
    spark: SparkSession, folder: Folder, zone: str = DEFAULT_ZONE
) -> DataFrame:
    """Cluster households into four groups by the shape of their daily load profile."""
    return fleet.cluster_load_profiles(load(spark, folder, "readings"), zone)


def forecast_household_load(
    spark: SparkSession, folder: Folder, zone: str = DEFAULT_ZONE
) -> DataFrame:
    """Return forecast and actual power for each household's latest 24 reported hours."""
    return forecasts.forecast_household_load(load(spark, folder, "readings"), zone)


def disaggregate_appliances(
    spark: SparkSession, folder: Folder, zone: str = DEFAULT_ZONE
) -> DataFrame:
    """Disaggregate daily household energy by appliance, using step changes in per-phase power."""
    return appliances.disaggregate_appliances(load(spark, folder, "readings"), zone)
