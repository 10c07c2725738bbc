"""Fleet-wide metrics. Groups are few and large, so they rely on map-side partial aggregation."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterlake.functions import clock
from meterlake.functions.clock import DEFAULT_ZONE, HOUR
from meterlake.operators.clustering import k_means
from meterlake.operators.counters import bucket_counter_max, bucket_deltas_backward
from meterlake.operators.reshape import unpivot_by_meter
from meterlake.schema import HOUSE_POWER, METERS, TOTAL_COUNTERS

QUANTILES = {"p05": 0.05, "p50": 0.5, "p95": 0.95, "p99": 0.99}

# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000

# HyperLogLog with 2**14 registers has a standard error of 0.8 percent.
SKETCH_LG_K = 14


def load_curve(readings: DataFrame, max_hourly_kwh: float = 50.0) -> DataFrame:
    """Aggregate hourly energy over all heat pumps and all households, with the top-consuming site.

    Excludes hours that follow an outage and out-of-range deltas that indicate a counter fault.
    """
    hour_start = clock.floor_time("time", HOUR).alias("hour_start")
    hourly = bucket_counter_max(readings, TOTAL_COUNTERS, hour_start)
    delta_cols = {
        f"kwh_{meter}": counter for meter, counter in zip(METERS, TOTAL_COUNTERS)
    }
    previous_hour = F.lag("hour_start").over(
        Window.partitionBy("site_id").orderBy("hour_start")
    )
    consecutive_hours = (
        bucket_deltas_backward(hourly, "hour_start", delta_cols)
        .withColumn("gap_s", clock.seconds_between(previous_hour, "hour_start"))
        .filter(F.col("gap_s") == HOUR)
    )
    return (
        unpivot_by_meter(consecutive_hours, ["site_id", "hour_start"], kwh="kwh_{}")
        .filter(F.col("kwh").between(0, max_hourly_kwh))
        .groupBy("meter", "hour_start")
        .agg(
            F.count("*").alias("sites"),
            F.sum("kwh").alias("total_kwh"),
            F.avg("kwh").alias("mean_kwh"),
            F.max("kwh").alias("peak_kwh"),
            F.min(F.struct(-F.col("kwh"), "site_id"))["site_id"].alias("peak_site_id"),
        )
    )


def load_quantiles(readings: DataFrame, zone: str = DEFAULT_ZONE) -> DataFrame:
    """Compute approximate quantiles of each meter's power by local hour of day."""
    readings_with_hour = readings.withColumn("hour", clock.local_hour("time", zone))
    quantiles = F.percentile_approx("kw", list(QUANTILES.values()), QUANTILE_ACCURACY)
    return (
        unpivot_by_meter(readings_with_hour, ["hour"], kw="total_power_{}")
        .dropna()
        .groupBy("meter", "hour")
        .agg(
            F.count("*").alias("n"),
            *(quantiles[i].alias(name) for i, name in enumerate(QUANTILES)),
        )
    )


def reporting_sites(readings: DataFrame) -> DataFrame:
    """Estimate the number of distinct reporting sites per UTC date and trailing 7-day window.

    Raw rows are aggregated into one HLL sketch per date; weekly counts union those sketches.
    """
    daily_sketches = readings.groupBy(clock.utc_date("time").alias("day")).agg(
        F.count("*").alias("rows"),
        F.hll_sketch_agg("site_id", SKETCH_LG_K).alias("sites"),
    )
    is_same_day = F.col("age") == 0
    return (
        daily_sketches.withColumn("age", F.explode(F.sequence(F.lit(0), F.lit(6))))
        .groupBy(F.date_add("day", F.col("age")).alias("utc_date"))
        .agg(
            F.max(F.when(is_same_day, F.col("rows"))).alias("n"),
            F.max(F.when(is_same_day, F.hll_sketch_estimate("sites"))).alias(
                "sites_day"
            ),
            F.hll_sketch_estimate(F.hll_union_agg("sites")).alias("sites_week"),
        )
        .filter(F.col("n").isNotNull())
    )


def load_profiles(readings: DataFrame, zone: str = DEFAULT_ZONE) -> DataFrame:
    """Return each household's mean load for the 24 local hours, normalized to sum to 1."""
    hourly_means = (
        readings.dropna(subset=HOUSE_POWER)
        .groupBy("site_id", clock.local_hour("time", zone).alias("hour"))
        .agg(F.avg(HOUSE_POWER).alias("kw"))
    )
    return (
        hourly_means.groupBy("site_id")
        .agg(F.sort_array(F.collect_list(F.struct("hour", "kw")))["kw"].alias("means"))
        .withColumn("total", F.aggregate("means", F.lit(0.0), lambda acc, kw: acc + kw))
        .filter((F.size("means") == 24) & (F.col("total") > 0))
        .select(
            "site_id",
            F.transform("means", lambda kw: kw / F.col("total")).alias("profile"),
        )
    )


def cluster_load_profiles(
    readings: DataFrame, zone: str = DEFAULT_ZONE, k: int = 4
) -> DataFrame:
    """Group households into ``k`` clusters by running k-means on their normalized load profiles."""
    return k_means(load_profiles(readings, zone), "profile", "site_id", k)
