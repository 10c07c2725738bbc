"""Tables derived from the readings: long-format points, merged temperatures and daily stats."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterlake.analyses.routing import route_by_sensor, rules_from_sensors
from meterlake.analyses.weather import daily_stats
from meterlake.functions import clock
from meterlake.functions.clock import DEFAULT_ZONE, MINUTE
from meterlake.operators.reshape import distinct_polls, melt, select_series
from meterlake.schema import (
    BOILER_ROOM,
    CHANNELS,
    DATE,
    DOUBLE,
    HEAT_PUMP_ENERGY,
    LONG,
    OUTDOOR,
    POLL_FIELDS,
    POLL_KEY,
    STRING,
    TEMPERATURES,
    TIMESTAMP,
    double_fields,
    build_schema,
)
from meterlake.session import materialize
from meterlake.sources.store import (
    Partitioning,
    Table,
    daily_partitioning,
    repartition_by_range,
    monthly_partitioning,
)

SIGNALS = (*CHANNELS, *TEMPERATURES)
POINTS = build_schema(POLL_FIELDS | {"measurement": STRING, "value": DOUBLE})
# Every series repeats the polls' seq and time values, which compress well with delta encoding.
_DELTA_ENCODED = {
    "parquet.writer.version": "v2",
    "parquet.enable.dictionary#seq": "false",
    "parquet.enable.dictionary#time": "false",
}

_MINUTE_KEY = {"site_id": LONG, "measurement": STRING, "minute_start": TIMESTAMP}
MINUTE_VALUES = build_schema(
    _MINUTE_KEY | {"origin": STRING, "time": TIMESTAMP, "value": DOUBLE}
)
COLLECTOR, FLOW = "collector", "flow"

_DAILY_INPUTS = (OUTDOOR, BOILER_ROOM, HEAT_PUMP_ENERGY)
DAILY_STATS = build_schema(
    {"site_id": LONG, "local_date": DATE, "n": LONG},
    **double_fields(
        ["outdoor_mean", "boiler_room_mean", "energy_min", "energy_max", "kwh"]
    ),
)


def points_table(spark: SparkSession, path: str) -> Table:
    """Return the long-format points table, partitioned by measurement and month."""
    partition_label = F.concat_ws(
        ".", "measurement", monthly_partitioning(clock.utc_date("time")).label
    )
    return Table(
        spark, path, POINTS, Partitioning("series", partition_label), _DELTA_ENCODED
    )


def write_measurements(
    readings: DataFrame, table: Table, signals: Sequence[str] = SIGNALS
) -> None:
    """Unpivot each poll's non-null values into points and insert those not already stored."""
    # Shuffle and sort once, before the unpivot expands each poll to 36 rows. Range partitioning
    # gives each task only a few months to write and splits a large month evenly.
    sort_cols = ["_month", "site_id", "time", "seq"]
    month = F.trunc(clock.utc_date("time"), "month")
    df = select_series(readings, *signals).withColumn("_month", month)
    partitioned = repartition_by_range(df, sort_cols, df.count())
    polls = distinct_polls(partitioned, "_month", *signals).sortWithinPartitions(
        sort_cols
    )
    points = melt(polls, list(POLL_FIELDS), signals)
    table.open().insert_new(points, [*POLL_KEY, "measurement"], ordered=True)


def read_measurement(table: Table, measurement: str) -> DataFrame:
    """Read one measurement from the points table, pruning all other partitions."""
    return table.read(
        partition
        for partition in table.parts()
        if partition.startswith(f"{measurement}.")
    )


def list_series(points: DataFrame) -> DataFrame:
    """Return the count, time range, and min, max and latest values per site and measurement."""
    # Encode (time, seq) as one numeric key. A struct key would make Spark sort all points.
    sort_key = F.expr(f"cast(unix_micros(time) as decimal(19, 0)) * {1 << 64} + seq")
    return points.groupBy("site_id", "measurement").agg(
        F.count("*").alias("n"),
        F.min("time").alias("first_time"),
        F.max("time").alias("last_time"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
        F.max_by("value", sort_key).alias("last_value"),
    )


def minute_values_table(spark: SparkSession, path: str) -> Table:
    """Return the table holding one value and its source feed per site, thermometer and minute."""
    return Table(spark, path, MINUTE_VALUES, daily_partitioning("minute_start"))


def collector_temperatures(readings: DataFrame) -> DataFrame:
    """Unpivot the wide table's temperatures into a feed for ``merge_temperatures``."""
    return melt(
        readings, ["site_id", "time", F.lit(COLLECTOR).alias("origin")], TEMPERATURES
    )


def flow_temperatures(messages: DataFrame, sensors: DataFrame) -> DataFrame:
    """Convert messages from the listed thermometers into a feed for ``merge_temperatures``."""
    return route_by_sensor(messages, rules_from_sensors(sensors)).withColumn(
        "origin", F.lit(FLOW)
    )


def merge_temperatures(feed: DataFrame, table: Table) -> None:
    """Upsert a feed by minute, preferring collector rows, then latest time, then highest value.

    Keeping the top-ranked row makes the merge idempotent and independent of feed order.
    """
    candidates = feed.withColumn("minute_start", clock.floor_time("time", MINUTE))
    priority_order = [
        (F.col("origin") == COLLECTOR).desc(),
        *map(F.desc, ("time", "value", "origin")),
    ]
    table.open().upsert(candidates, list(_MINUTE_KEY), prefer=priority_order)


def merge_temperature_feeds(
    readings: DataFrame, messages: DataFrame, sensors: DataFrame, table: Table
) -> None:
    """Upsert the flow feed, then the collector feed."""
    merge_temperatures(flow_temperatures(messages, sensors), table)
    merge_temperatures(collector_temperatures(readings), table)


class DailyStats:
    """A ``daily_stats`` table updated incrementally from overlapping batches of readings.

    A stored mean does not record which rows it includes, so its input columns are stored
    too, deduplicated by poll. Only the days present in a batch are recomputed.
    """

    def __init__(self, spark: SparkSession, path: str, zone: str = DEFAULT_ZONE):
        self.zone = zone
        self.days = Table(
            spark, f"{path}/days", DAILY_STATS, monthly_partitioning("local_date")
        )
        self._date = clock.local_date("time", zone)
        polls_schema = build_schema(POLL_FIELDS, **double_fields(_DAILY_INPUTS))
        date_partitioning = Partitioning("local_date", self._date.cast("string"))
        self._polls = Table(spark, f"{path}/polls", polls_schema, date_partitioning)

    def apply(self, batch: DataFrame) -> None:
        """Ingest a batch of wide rows, which may include rows from earlier batches."""
        self._polls.open().insert_new(distinct_polls(batch, *_DAILY_INPUTS), POLL_KEY)
        # Recompute every day in the batch, new or not, so a retry completes an interrupted run.
        key_cols = ["site_id", "local_date"]
        affected_days = batch.select(
            "site_id", self._date.alias("local_date")
        ).distinct()
        stats = daily_stats(self._polls.read_beside(batch), self.zone)
        self.days.open().upsert(
            materialize(stats.join(affected_days, key_cols, "left_semi")), key_cols
        )
