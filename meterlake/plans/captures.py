"""Queries that decode and audit raw captures and the message feed."""

from pyspark.sql import DataFrame, SparkSession

from meterlake.analyses import captures, routing
from meterlake.session import new_workspace_path
from meterlake.sources import payloads
from meterlake.sources.catalog import Catalog
from meterlake.sources.tables import Folder, load


def decode_float_registers(spark: SparkSession, folder: Folder) -> DataFrame:
    """Decode each meter response as a 32-bit float and label it with its channel."""
    frames = load(spark, folder, "register_frames")
    return captures.decode_float_registers(frames, Catalog.load(spark, folder))


def decode_int_registers(spark: SparkSession, folder: Folder) -> DataFrame:
    """Decode single-word meter responses as unsigned and signed integers."""
    return captures.decode_int_registers(load(spark, folder, "register_frames"))


def lookup_quantity(
    spark: SparkSession, folder: str, quantity: str = "total_power", meter: int = 1
) -> DataFrame:
    """Return one quantity of one meter for all sites. Defaults to heat pump power."""
    frames = load(spark, folder, "register_frames")
    return captures.lookup_quantity(
        frames, Catalog.load(spark, folder), quantity, meter
    )


def channel_read_rates(spark: SparkSession, folder: Folder) -> DataFrame:
    """Compute the read success rate per site and meter channel."""
    frames = load(spark, folder, "register_frames")
    return captures.channel_read_rates(frames, Catalog.load(spark, folder))


def export_meter_payloads(spark: SparkSession, folder: Folder) -> DataFrame:
    """Export each meter's polls as JSON messages, then read back and explode the payloads."""
    frames = load(spark, folder, "register_frames")
    output_path = new_workspace_path(spark, "payloads")
    payloads.write_messages(
        payloads.build_meter_messages(frames, Catalog.load(spark, folder)), output_path
    )
    return payloads.explode_payloads(payloads.read_messages(spark, output_path))


def parse_w1_dumps(spark: SparkSession, folder: Folder) -> DataFrame:
    """Parse each 1-Wire dump into a temperature in degrees and a checksum status."""
    return captures.parse_w1_dumps(load(spark, folder, "w1_dumps"))


def parse_w1_truncated(spark: SparkSession, folder: Folder) -> DataFrame:
    """Parse each 1-Wire dump as logged and as stored, to find mismatches between the archives."""
    return captures.parse_w1_truncated(load(spark, folder, "w1_dumps"))


def label_sensors(spark: SparkSession, folder: Folder) -> DataFrame:
    """Label captured temperatures with each site's sensor names. Includes rejected polls."""
    labelled_df = captures.label_sensors(
        load(spark, folder, "w1_dumps"), load(spark, folder, "sensors")
    )
    return labelled_df.dropna(subset="measurement")


def thermometer_health(spark: SparkSession, folder: Folder) -> DataFrame:
    """Report unparseable dumps, checksum failures and power-on values per thermometer."""
    dumps = load(spark, folder, "w1_dumps")
    return captures.thermometer_health(dumps, load(spark, folder, "sensors"))


def normalize_sensor_ids(spark: SparkSession, folder: Folder) -> DataFrame:
    """Return each registered sensor's ID in both formats, with the series it is routed to."""
    sensors = load(spark, folder, "sensors")
    return routing.normalize_sensor_ids(sensors, load(spark, folder, "route_rules"))


def route_by_sensor(spark: SparkSession, folder: Folder) -> DataFrame:
    """Route stored messages using the current rules, to backfill a series after a rule fix."""
    messages = load(spark, folder, "sensor_messages")
    return routing.route_by_sensor(messages, load(spark, folder, "route_rules"))


def unrouted_topics(spark: SparkSession, folder: Folder) -> DataFrame:
    """Find topics whose messages are dropped because no routing rule matches them."""
    messages = load(spark, folder, "sensor_messages")
    return routing.unrouted_topics(messages, load(spark, folder, "route_rules"))


def flow_vs_collector(spark: SparkSession, folder: Folder) -> DataFrame:
    """Measure the outdoor temperature discrepancy between the two ingestion paths."""
    input_dfs = (
        load(spark, folder, name)
        for name in ("readings", "sensor_messages", "route_rules")
    )
    return routing.flow_vs_collector(*input_dfs)
