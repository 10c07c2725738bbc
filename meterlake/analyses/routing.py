"""Route thermometer messages by topic and reconcile them with the collector's readings."""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterlake.functions.clock import utc_date
from meterlake.functions.thermometers import topic_of
from meterlake.operators.joins import nearest_join, lookup_join
from meterlake.operators.reshape import distinct_polls
from meterlake.schema import OUTDOOR, OUTDOOR_SERIES

TOPIC_KEY = ["site_id", "topic"]


def route_by_sensor(messages: DataFrame, rules: DataFrame) -> DataFrame:
    """Emit one point for every rule that matches a message. Supports streaming DataFrames."""
    routed = lookup_join(
        messages.filter(F.col("payload").isNotNull()), rules, TOPIC_KEY
    )
    return routed.select(
        "site_id", "measurement", "time", F.col("payload").alias("value")
    )


def rules_from_sensors(sensors: DataFrame) -> DataFrame:
    """Build rules that route each thermometer's messages to its column name in the wide table."""
    return sensors.select(
        "site_id", topic_of("device_id").alias("topic"), "measurement"
    ).dropna()


def normalize_sensor_ids(sensors: DataFrame, rules: DataFrame) -> DataFrame:
    """Return each thermometer with its topic and the series that the topic is routed to."""
    series_names = F.sort_array(F.collect_set("measurement")).alias("series")
    series = F.coalesce("series", F.array().cast("array<string>")).alias("series")
    return (
        sensors.withColumn("topic", topic_of("device_id"))
        .join(rules.groupBy(TOPIC_KEY).agg(series_names), TOPIC_KEY, "left")
        .select("site_id", "measurement", "device_id", "topic", series)
    )


def _normalize_topic(topic: str) -> Column:
    # Avoid ``upper``: it also converts non-ASCII letters, where a mismatch is not a simple typo.
    return F.translate(F.trim(topic), string.ascii_lowercase, string.ascii_uppercase)


def unrouted_topics(messages: DataFrame, rules: DataFrame) -> DataFrame:
    """Find topics with no matching rule; a ``near_miss`` differs only by case or padding."""
    topics = (
        messages.filter(F.col("topic").isNotNull())
        .groupBy(TOPIC_KEY)
        .agg(
            F.count("*").alias("messages"),
            F.min("time").alias("first_time"),
            F.max("time").alias("last_time"),
        )
    )
    normalized_rules = rules.select(
        "site_id", _normalize_topic("topic").alias("tidy")
    ).distinct()
    return (
        topics.join(rules.select(TOPIC_KEY).distinct(), TOPIC_KEY, "left_anti")
        .withColumn("tidy", _normalize_topic("topic"))
        .join(
            normalized_rules.withColumn("near_miss", F.lit(True)),
            ["site_id", "tidy"],
            "left",
        )
        .fillna(False, "near_miss")
        .drop("tidy")
    )


def flow_vs_collector(
    readings: DataFrame, messages: DataFrame, rules: DataFrame, tolerance_s: int = 60
) -> DataFrame:
    """Compare stored outdoor readings with the nearest message in time, per site and UTC day."""
    outdoor_rules = rules.filter(F.col("measurement") == OUTDOOR_SERIES).distinct()
    outdoor_messages = (
        route_by_sensor(messages, outdoor_rules)
        .groupBy("site_id", "time")
        .agg(F.min("value").alias("value"))
    )
    polls = distinct_polls(readings.dropna(subset=OUTDOOR), OUTDOOR)
    difference = F.col("message.value") - F.col(OUTDOOR)
    return (
        nearest_join(polls, outdoor_messages, "message", tolerance_s)
        .filter(F.col("message").isNotNull())
        .groupBy("site_id", utc_date("time").alias("utc_date"))
        .agg(
            F.count("*").alias("n"),
            F.avg(difference).alias("mean_diff"),
            F.avg(F.abs(difference)).alias("mean_abs_diff"),
            F.max(F.abs(difference)).alias("max_abs_diff"),
        )
    )
