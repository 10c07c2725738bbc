"""Decode and audit raw meter and thermometer captures."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterlake.functions import thermometers
from meterlake.functions.clock import floor_time
from meterlake.functions.registers import decode_float, decode_int, float_status
from meterlake.operators.joins import lookup_join
from meterlake.operators.reshape import melt, spread
from meterlake.schema import POLL_FIELDS, POLL_KEY
from meterlake.sources.catalog import Catalog

_FRAME_KEY = (*POLL_FIELDS, "meter", "address")


def decode_float_registers(frames: DataFrame, catalog: Catalog) -> DataFrame:
    """Decode each frame as a float with a status. Frames not in the catalog get a null channel."""
    return frames.select(
        *_FRAME_KEY,
        catalog.channel().alias("channel"),
        float_status("words").alias("status"),
        decode_float("words").alias("value"),
    )


def decode_int_registers(frames: DataFrame) -> DataFrame:
    """Decode single-word frames, such as the bus number, as both unsigned and signed integers."""
    return frames.filter(F.array_size("words") == 1).select(
        *_FRAME_KEY,
        decode_int("words").alias("unsigned_value"),
        decode_int("words", signed=True).alias("signed_value"),
    )


def lookup_quantity(
    frames: DataFrame, catalog: Catalog, quantity: str, meter: int
) -> DataFrame:
    """Return one quantity of one meter for all sites. The filter is pushed down to the scan."""
    address = catalog.address_of(quantity, meter)
    return frames.filter(
        (F.col("meter") == meter) & (F.col("address") == address)
    ).select(
        *POLL_KEY,
        floor_time("time").alias("time"),
        F.lit(f"{quantity}_{meter}").alias("channel"),
        decode_float("words").alias("value"),
    )


def parse_w1_dumps(dumps: DataFrame) -> DataFrame:
    """Parse thermometer payloads into degrees Celsius. Checksum failures are flagged but kept."""
    return dumps.select(
        *POLL_FIELDS,
        "device_id",
        thermometers.celsius("payload").alias("celsius"),
        thermometers.checksum_ok("payload").alias("crc_ok"),
    )


def parse_w1_truncated(dumps: DataFrame) -> DataFrame:
    """Parse thermometer payloads at log precision; ``agrees`` flags a match with the wide table.

    The two values differ by less than 0.01 degrees unless the payload is corrupt.
    """
    logged = F.col("logged_celsius")
    stored = F.col("stored_celsius")
    values_match = F.coalesce(
        F.abs(stored - logged) < 0.0095, logged.isNull() & stored.isNull()
    )
    return dumps.select(
        *POLL_FIELDS,
        "device_id",
        thermometers.logged_celsius("payload").alias("logged_celsius"),
        thermometers.celsius("payload").alias("stored_celsius"),
    ).withColumn("agrees", values_match)


def label_registers(frames: DataFrame, catalog: Catalog) -> DataFrame:
    """Decode frames into ``measurement`` and ``value`` columns.

    Frames not in the catalog are kept with a null measurement so that their poll is not lost.
    """
    value = decode_float("words").alias("value")
    return frames.select(*POLL_FIELDS, catalog.channel().alias("measurement"), value)


def label_sensors(dumps: DataFrame, sensors: DataFrame) -> DataFrame:
    """Label thermometer payloads like ``label_registers``, using the per-site sensor lookup table."""
    values = dumps.select(
        *POLL_FIELDS, "device_id", thermometers.celsius("payload").alias("value")
    )
    labelled = lookup_join(values, sensors, ["site_id", "device_id"], "left")
    return labelled.select(*POLL_FIELDS, "measurement", "value")


def channel_read_rates(frames: DataFrame, catalog: Catalog) -> DataFrame:
    """Count the polls with a response and those with a decoded value, per site and channel."""
    # After pivoting, each channel is null (no response), false (not decodable) or true (decoded).
    outcomes = label_registers(frames, catalog).withColumn(
        "value", F.col("value").isNotNull()
    )
    polls = outcomes.groupBy(*POLL_KEY).agg(*spread(catalog.channels))
    count_exprs = (
        F.expr(
            f"struct(count({name}) as answered, count_if({name}) as decoded) as {name}"
        )
        for name in catalog.channels
    )
    site_counts = polls.groupBy("site_id").agg(
        F.count("*").alias("polls"), *count_exprs
    )
    return (
        melt(site_counts, ["site_id", "polls"], catalog.channels, "channel")
        .select("site_id", "channel", "polls", "value.*")
        .withColumn("read_rate", F.col("decoded") / F.col("polls"))
    )


def thermometer_health(dumps: DataFrame, sensors: DataFrame) -> DataFrame:
    """Return names and error counts per configured or captured device, ignoring duplicate dumps."""
    device_key = ["site_id", "device_id"]
    count_exprs = {
        "dumps": F.count("*"),
        "unreadable": F.count_if(F.col("celsius").isNull()),
        "power_on": F.count_if(F.col("celsius") == thermometers.POWER_ON_CELSIUS),
        "crc_failed": F.count_if(~F.col("crc_ok")),
    }
    device_counts = (
        parse_w1_dumps(dumps.distinct())
        .groupBy(device_key)
        .agg(*(expr.alias(name) for name, expr in count_exprs.items()))
    )
    names = F.array_join(F.sort_array(F.collect_set("measurement")), ",").alias("names")
    return (
        sensors.groupBy(device_key)
        .agg(names)
        .join(device_counts, device_key, "full")
        .fillna(0, list(count_exprs))
    )
