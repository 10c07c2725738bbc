"""Two stateless streaming flows that store individual signals as named series.

They write through Spark's file sink, whose metadata log guarantees exactly-once output. Each
flow needs its own sink directory.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.streaming import StreamingQuery

from meterlake.analyses.routing import route_by_sensor
from meterlake.functions.clock import utc_date
from meterlake.functions.registers import decode_float
from meterlake.schema import DATE, DOUBLE, LONG, STRING, TIMESTAMP, build_schema
from meterlake.streaming.feeds import Schedule

# Series name by meter and register address: grid frequency and the voltage of phase 1.
ELECTRICAL_SERIES = {(2, 20): "Frequenz", (2, 14): "Spannung"}
WRITERS_PER_SERIES = 2

_POINT_FIELDS = {"measurement": STRING, "time": TIMESTAMP, "value": DOUBLE}
TEMPERATURE_POINTS_SCHEMA = build_schema({"site_id": LONG} | _POINT_FIELDS)
ELECTRICAL_POINTS_SCHEMA = build_schema({"site_id": LONG, "seq": LONG} | _POINT_FIELDS)
_PARTITION_SCHEMA = build_schema({"series": STRING, "date": DATE})


def _series_partition_value(measurement: Column) -> Column:
    """Build a path-safe partition value, since user-entered names can contain any character."""
    sanitized = F.substring(F.regexp_replace(measurement, "[^A-Za-z0-9]", "_"), 1, 40)
    return F.concat_ws("-", sanitized, F.hex(F.crc32(F.encode(measurement, "UTF-8"))))


def _store(points: DataFrame, target: str, schedule: Schedule) -> StreamingQuery:
    partition_cols = {
        "series": _series_partition_value(F.col("measurement")),
        "date": utc_date("time"),
    }
    # Without repartitioning, every task would write a file for every series. The salt spreads a
    # common series over several tasks to limit skew.
    salt = F.pmod(F.hash("site_id", "time"), F.lit(WRITERS_PER_SERIES))
    repartitioned_df = points.withColumns(partition_cols).repartition(
        *partition_cols, salt
    )
    writer = repartitioned_df.writeStream.partitionBy(*partition_cols)
    return schedule.start(writer.format("parquet").option("path", target))


def read_series(
    spark: SparkSession, target: str, schema: StructType, measurement: str | None = None
) -> DataFrame:
    """Read a flow's stored points, optionally pruned to a single measurement."""
    points = spark.read.schema(StructType([*schema, *_PARTITION_SCHEMA])).parquet(
        target
    )
    if measurement is not None:
        partition_filter = F.col("series") == _series_partition_value(
            F.lit(measurement)
        )
        points = points.filter(partition_filter & (F.col("measurement") == measurement))
    return points.select(schema.names)


def stream_temperatures(
    messages: DataFrame, rules: DataFrame, target: str, schedule: Schedule
) -> StreamingQuery:
    """Store each thermometer message under the name of every rule that matches its topic."""
    return _store(route_by_sensor(messages, rules), target, schedule)


def electrical_points(
    frames: DataFrame, series: Mapping[tuple[int, int], str] = ELECTRICAL_SERIES
) -> DataFrame:
    """Decode frames of the selected registers into series points, dropping undecodable ones."""
    measurement = F.lit(None).cast("string")
    is_selected = F.lit(False)
    for (meter, address), name in series.items():
        matches = (F.col("meter") == meter) & (F.col("address") == address)
        measurement = F.when(matches, name).otherwise(measurement)
        is_selected = is_selected | matches
    decoded_cols = {"measurement": measurement, "value": decode_float("words")}
    points = frames.filter(is_selected).withColumns(decoded_cols)
    return points.filter(F.col("value").isNotNull()).select(
        ELECTRICAL_POINTS_SCHEMA.names
    )


def stream_electrical(
    frames: DataFrame, target: str, schedule: Schedule
) -> StreamingQuery:
    """Store the household meter's grid frequency and voltage."""
    return _store(electrical_points(frames), target, schedule)
