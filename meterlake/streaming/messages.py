"""Live views of thermometer messages: uptime sessions and the heating supply/return spread."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterlake.analyses.routing import TOPIC_KEY, route_by_sensor
from meterlake.functions.clock import MINUTE, floor_time, utc_date
from meterlake.operators.reshape import max_aggregates
from meterlake.operators.runs import merge_intervals
from meterlake.schema import (
    DOUBLE,
    LONG,
    RETURN_SERIES,
    STRING,
    SUPPLY_SERIES,
    TIMESTAMP,
    build_schema,
)
from meterlake.sources.store import daily_partitioning
from meterlake.streaming.feeds import MicroBatch
from meterlake.streaming.live import DAILY_COMPACTION_BATCHES, Ledger, LiveTable

# At one message per minute, a single lost message does not end a session; two in a row do.
MAX_SILENCE_S = 150


class SensorUptime(LiveTable):
    """Sessions of continuous reporting per topic. A late message can merge two sessions."""

    feed = "sensor_messages"

    def __init__(self, spark: SparkSession, path: str, max_gap_s: int = MAX_SILENCE_S):
        self._silence_s = max_gap_s
        session_fields = {
            "first_time": TIMESTAMP,
            "last_time": TIMESTAMP,
            "messages": LONG,
        }
        schema = build_schema({"site_id": LONG, "topic": STRING} | session_fields)
        self.table = Ledger(
            spark, path, schema, daily_partitioning("last_time"), self._joined
        )

    def _joined(self, sessions: DataFrame) -> DataFrame:
        return merge_intervals(sessions, TOPIC_KEY, self._silence_s, "messages")

    def _spells_per_day(self, messages: DataFrame) -> DataFrame:
        # Messages in a bucket as wide as the max gap share a session, so they aggregate map-side.
        buckets = messages.groupBy(
            *TOPIC_KEY, floor_time("time", self._silence_s).alias("slot")
        ).agg(
            F.min("time").alias("first_time"),
            F.max("time").alias("last_time"),
            F.count("*").alias("messages"),
        )
        buckets_by_day = buckets.withColumn("day", utc_date("slot"))
        return merge_intervals(
            buckets_by_day, [*TOPIC_KEY, "day"], self._silence_s, "messages"
        ).drop("day")

    def absorb(self, batch_df: DataFrame, batch: MicroBatch) -> None:
        self.table.add(
            self._spells_per_day(batch_df.dropna(subset=["topic", "payload"])), batch
        )


class SupplyReturnSpread(LiveTable):
    """The latest supply and return temperature per minute, and the difference between them.

    Values are paired by aggregation rather than a join, so either side can be arbitrarily late.
    """

    feed = "sensor_messages"
    _KEY = {"site_id": LONG, "minute_start": TIMESTAMP}
    _SIDES = {"last_supply": SUPPLY_SERIES, "last_return": RETURN_SERIES}

    def __init__(self, spark: SparkSession, path: str, rules: DataFrame):
        self._rules = rules.filter(
            F.col("measurement").isin(*self._SIDES.values())
        ).distinct()
        side_fields = dict.fromkeys(
            self._SIDES, build_schema({}, time=TIMESTAMP, value=DOUBLE)
        )
        schema = build_schema(self._KEY, **side_fields)
        self.table = Ledger(
            spark,
            path,
            schema,
            daily_partitioning("minute_start"),
            self._newest,
            DAILY_COMPACTION_BATCHES,
        )

    def _newest(self, df: DataFrame) -> DataFrame:
        return df.groupBy(*self._KEY).agg(*max_aggregates(list(self._SIDES)))

    def absorb(self, batch_df: DataFrame, batch: MicroBatch) -> None:
        side_cols = (
            F.when(F.col("measurement") == series, F.struct("time", "value")).alias(
                side
            )
            for side, series in self._SIDES.items()
        )
        minute_start = floor_time("time", MINUTE).alias("minute_start")
        candidates = route_by_sensor(batch_df, self._rules).select(
            "site_id", minute_start, *side_cols
        )
        self.table.add(self._newest(candidates), batch)

    def current(self) -> DataFrame:
        return (
            self.table.combined()
            .select(
                *self._KEY,
                F.col("last_supply.value").alias("supply_celsius"),
                F.col("last_return.value").alias("return_celsius"),
            )
            .dropna()
            .withColumn("spread", F.col("supply_celsius") - F.col("return_celsius"))
        )
