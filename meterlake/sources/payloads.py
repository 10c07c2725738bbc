"""Meter polls as JSON messages with a key-value payload, one message per line."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import MapType

from meterlake.functions.registers import decode_float
from meterlake.operators.reshape import spread
from meterlake.schema import DOUBLE, LONG, POLL_KEY, STRING, TIMESTAMP, build_schema
from meterlake.sources.catalog import Catalog

MESSAGE_SCHEMA = build_schema(
    {"site_id": LONG, "seq": LONG, "meter": LONG, "time": TIMESTAMP},
    payload=MapType(STRING, DOUBLE),
)

# Spark's default format would truncate timestamps to milliseconds.
_JSON_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
}


def build_meter_messages(frames: DataFrame, catalog: Catalog) -> DataFrame:
    """Build one message per poll and meter with any decoded value, keeping the max across retries."""
    quantities = list(catalog.addresses)
    decoded_columns = {
        "measurement": catalog.quantity(),
        "value": decode_float("words"),
    }
    quantity_map = F.map_from_arrays(F.lit(quantities), F.array(*quantities))
    return (
        frames.withColumns(decoded_columns)
        .dropna(subset=list(decoded_columns))
        .groupBy(*POLL_KEY, "meter")
        .agg(F.min("time").alias("time"), *spread(quantities))
        .withColumn(
            "payload", F.map_filter(quantity_map, lambda _, value: value.isNotNull())
        )
        .select(MESSAGE_SCHEMA.names)
    )


def write_messages(messages: DataFrame, folder: str) -> None:
    """Write messages as JSON Lines to ``folder``, which must not exist yet."""
    messages.write.options(**_JSON_OPTIONS).json(folder)


def read_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Read the output of ``write_messages``. Malformed lines raise instead of becoming null rows."""
    return (
        spark.read.schema(MESSAGE_SCHEMA)
        .options(mode="FAILFAST", **_JSON_OPTIONS)
        .json(folder)
    )


def explode_payloads(messages: DataFrame) -> DataFrame:
    """Explode payloads into one row per message and quantity."""
    entry = F.explode("payload").alias("quantity", "value")
    return messages.select(*POLL_KEY, "meter", "time", entry)
