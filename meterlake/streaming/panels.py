"""Dashboard tables, updated incrementally as readings arrive."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meterlake.analyses.consumption import HEAT_PUMP_LABEL, HOUSE_LABEL
from meterlake.analyses.dashboard import CURRENT_VALUES, DEFAULT_SPAN, outdoor_extremes
from meterlake.functions import clock
from meterlake.functions.clock import DEFAULT_ZONE
from meterlake.operators.counters import bucket_counter_max
from meterlake.operators.ordered import latest
from meterlake.operators.reshape import stack_labelled
from meterlake.schema import (
    DATE,
    DOUBLE,
    HEAT_PUMP_ENERGY,
    HOUSE_ENERGY,
    LONG,
    OUTDOOR,
    POLL_FIELDS,
    STRING,
    TIMESTAMP,
    TOTAL_COUNTERS,
    double_fields,
    build_schema,
)
from meterlake.session import materialize
from meterlake.sources.store import Table, monthly_partitioning
from meterlake.streaming.feeds import MicroBatch
from meterlake.streaming.live import Ledger, LiveTable


class LatestValues(LiveTable):
    """The latest row for each site."""

    columns = (*POLL_FIELDS, *CURRENT_VALUES)

    def __init__(self, spark: SparkSession, path: str):
        self.table = Table(
            spark, path, build_schema(POLL_FIELDS, **double_fields(CURRENT_VALUES))
        )

    def absorb(self, batch_df: DataFrame, batch: MicroBatch) -> None:
        # Nearly every site is in every batch, so the full table is no larger than a batch.
        self.table.upsert(
            materialize(latest(self.table.read().unionByName(batch_df))), ["site_id"]
        )


class DailyExtremes(LiveTable):
    """Minimum and maximum outdoor temperature per UTC day."""

    columns = ("site_id", "time", OUTDOOR)
    _KEY = {"site_id": LONG, "day_start": TIMESTAMP}

    def __init__(self, spark: SparkSession, path: str):
        schema = build_schema(self._KEY, outdoor_min=DOUBLE, outdoor_max=DOUBLE)
        self.table = Ledger(
            spark,
            path,
            schema,
            monthly_partitioning(clock.utc_date("day_start")),
            self._widest,
        )

    def _widest(self, daily_df: DataFrame) -> DataFrame:
        return daily_df.groupBy(*self._KEY).agg(
            F.min("outdoor_min").alias("outdoor_min"),
            F.max("outdoor_max").alias("outdoor_max"),
        )

    def absorb(self, batch_df: DataFrame, batch: MicroBatch) -> None:
        daily_df = materialize(outdoor_extremes(batch_df))
        stored_df = self._widest(
            self.table.read_beside(daily_df).join(
                daily_df, list(self._KEY), "left_semi"
            )
        )
        self.table.add(
            self._widest(stored_df.unionByName(daily_df)).subtract(stored_df), batch
        )


class DailyConsumption(LiveTable):
    """Energy use per local day for both meters. A late reading also corrects the following day."""

    columns = ("site_id", "time", *TOTAL_COUNTERS)
    _KEY = {"site_id": LONG, "local_date": DATE, "loc": STRING}
    _SERIES = ["site_id", "loc"]
    _METERS = {
        HEAT_PUMP_LABEL: {"counter_max": HEAT_PUMP_ENERGY},
        HOUSE_LABEL: {"counter_max": HOUSE_ENERGY},
    }

    def __init__(self, spark: SparkSession, path: str, zone: str = DEFAULT_ZONE):
        self._date = clock.local_date("time", zone).alias("local_date")
        schema = build_schema(
            self._KEY, **double_fields(["counter_max", "kwh", "counter_before"])
        )
        self.table = Ledger(
            spark, path, schema, monthly_partitioning("local_date"), self._newest
        )

    def _newest(self, daily_df: DataFrame) -> DataFrame:
        return latest(daily_df, list(self._KEY), ["batch"])

    def _stored_around(self, incoming_df: DataFrame) -> DataFrame:
        """Read the incoming sites' days from the batch's first month on, plus a prior day if needed.

        Each day stores the preceding counter value, so older partitions are read only when a
        new day has no predecessor in the recent ones.
        """
        months = self.table.parts()
        first_month = min(self.table.parts_of(incoming_df), default="")
        first_dates = incoming_df.groupBy("site_id").agg(
            F.min("local_date").alias("first_date")
        )
        recent_df = self.table.read(month for month in months if month >= first_month)
        recent_df = materialize(self._newest(recent_df.join(first_dates, "site_id")))
        unmatched_sites = first_dates.join(
            recent_df.filter("local_date <= first_date"), "site_id", "left_anti"
        )
        earlier_months = [month for month in months if month < first_month]
        if earlier_months and not unmatched_sites.isEmpty():
            older_df = self.table.read(earlier_months).join(unmatched_sites, "site_id")
            recent_df = recent_df.unionByName(
                latest(older_df, self._SERIES, ["local_date", "batch"])
            )
        return recent_df

    def absorb(self, batch_df: DataFrame, batch: MicroBatch) -> None:
        maxima = materialize(bucket_counter_max(batch_df, TOTAL_COUNTERS, self._date))
        incoming_df = stack_labelled(
            maxima, ["site_id", "local_date"], "loc", self._METERS
        )
        counters = F.struct("counter_max", "counter_before")
        stored_df = self._stored_around(maxima).withColumn("was", counters)
        previous = F.lag(F.struct("counter_max")).over(
            Window.partitionBy(self._SERIES).orderBy("local_date")
        )
        daily_df = (
            incoming_df.unionByName(stored_df, allowMissingColumns=True)
            .repartition(*self._SERIES)
            .groupBy(*self._KEY)
            .agg(F.max("counter_max").alias("counter_max"), F.max("was").alias("was"))
            .withColumn(
                "counter_before",
                F.nvl2(previous, previous["counter_max"], "was.counter_before"),
            )
            .withColumn("kwh", F.col("counter_max") - F.col("counter_before"))
        )
        self.table.add(
            daily_df.filter(~F.col("was").eqNullSafe(counters)).drop("was"), batch
        )

    def current(self) -> DataFrame:
        return super().current().drop("counter_before")


class TrailingRange(LiveTable):
    """Outdoor temperature over a trailing window that ends at the latest reading of any site.

    Expired rows are filtered out on read and deleted by the next compaction.
    """

    columns = (*POLL_FIELDS, OUTDOOR)

    def __init__(self, spark: SparkSession, path: str, span: timedelta = DEFAULT_SPAN):
        self._span_us = span // timedelta(microseconds=1)
        self.table = Ledger(
            spark,
            path,
            build_schema(POLL_FIELDS, **double_fields([OUTDOOR])),
            combine=self._trailing,
        )

    def _trailing(self, df: DataFrame) -> DataFrame:
        window_start = F.timestamp_micros(F.unix_micros(F.max("time")) - self._span_us)
        return df.filter(F.col("time") >= df.select(window_start).scalar())

    def absorb(self, batch_df: DataFrame, batch: MicroBatch) -> None:
        self.table.add(self._trailing(batch_df), batch)
