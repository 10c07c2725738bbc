"""Data quality checks for the stored readings."""

from pyspark.sql import DataFrame, SparkSession

from meterlake.analyses import quality
from meterlake.functions.clock import DEFAULT_ZONE
from meterlake.sources.tables import Folder, load


def row_deltas(spark: SparkSession, folder: Folder) -> DataFrame:
    """Compute the deltas of the six phase counters between consecutive readings."""
    return quality.row_deltas(load(spark, folder, "readings"))


def sampling_gaps(spark: SparkSession, folder: Folder) -> DataFrame:
    """Detect each site's outages relative to its typical polling interval."""
    return quality.sampling_gaps(load(spark, folder, "readings"))


def daily_data_quality(spark: SparkSession, folder: Folder) -> DataFrame:
    """Report duplicates, short intervals, clock jumps and missing values per site and day."""
    return quality.daily_data_quality(load(spark, folder, "readings"))


def counter_drops(spark: SparkSession, folder: Folder) -> DataFrame:
    """Classify each energy counter decrease as a spurious reading or a counter reset."""
    return quality.counter_drops(load(spark, folder, "readings"))


def stuck_thermometers(spark: SparkSession, folder: Folder) -> DataFrame:
    """Find periods in which a thermometer reports exactly the same value for hours."""
    return quality.stuck_thermometers(load(spark, folder, "readings"))


def voltage_excursions(spark: SparkSession, folder: Folder) -> DataFrame:
    """Find periods in which a phase's voltage deviates from 230 V by more than 10%."""
    return quality.voltage_excursions(load(spark, folder, "readings"))


def power_vs_counter(
    spark: SparkSession, folder: Folder, zone: str = DEFAULT_ZONE
) -> DataFrame:
    """Reconcile each meter's integrated power with its energy counter delta."""
    return quality.power_vs_counter(load(spark, folder, "readings"), zone)
